"""Command-line interface for the corpus operators: ``python -m civicprep.llm QUERY TABLES RESULT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from civicprep.llm import queries
from civicprep.session import build_session
from civicprep.sources.tables import write_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.jaccard_groups,
        queries.source_mix,
        queries.toxicity_severity,
        queries.quality_verdicts,
        queries.secret_findings,
        queries.bpe_round_trip,
        queries.nearest_vectors,
        queries.unigram_token_counts,
        queries.formatted_chats,
        queries.stored_token_ids,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query, creating a Spark session if none is provided."""
    parser = ArgumentParser(
        prog="civicprep.llm",
        description="Run one corpus query over a folder of tables.",
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("tables", help="a folder of <name>.parquet")
    parser.add_argument("result", help="a new Parquet table")
    parser.add_argument(
        "--store",
        help="for stored_token_ids: keep the token store here, not in scratch storage",
    )
    arguments = parser.parse_args(argv)
    query = QUERIES[arguments.query]
    if arguments.store and query is not queries.stored_token_ids:
        parser.error(f"{arguments.query} writes no token store")
    options = {"output": arguments.store} if arguments.store else {}
    write_table(
        query(spark or build_session(), arguments.tables, **options), arguments.result
    )


if __name__ == "__main__":
    main()
