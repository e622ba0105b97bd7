import pytest

from civicprep.sources.folders import materialize
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return corpus.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return materialize(corpus.documents(spark, odd_rows).repartition(2))
