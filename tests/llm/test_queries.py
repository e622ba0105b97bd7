"""Test the corpus queries on sample and empty tables, and check their physical plans."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from civicprep.llm import queries
from civicprep.llm.__main__ import main
from civicprep.statements import render_statement
from tests.comparing import assert_matches_sql, assert_rows_equal, get_executed_plan
from tests.llm import brute_force
from tests.running import started_ahead


def audited_chats(spark, tables):
    return queries.audit_chats(queries.formatted_chats(spark, tables))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    rows = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="module")
def check_without_rows(request, spark, tables, tmp_path_factory):
    empty_tables_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents", "labels", "embeddings", "conversations"):
        pq.write_table(
            pq.read_table(f"{tables}/{name}.parquet").slice(0, 0),
            empty_tables_dir / f"{name}.parquet",
        )

    def assert_empty_result(query) -> None:
        assert query(spark, str(empty_tables_dir)).collect() == []

    with started_ahead(request, assert_empty_result) as await_result:
        yield await_result


@pytest.mark.parametrize("query", [queries.jaccard_groups, queries.nearest_vectors])
def test_results_match_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), render_statement(query.__name__), tables)


def test_secret_counts_and_digests_match_brute_force(spark, tables, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = sorted(
            brute_force.find_known_secrets(text, whole_matches=True),
            key=lambda span: span[1],
        )
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert_rows_equal(queries.secret_findings(spark, tables).drop("spans"), expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These keys and passwords are fake test values.
    cases = [
        ("token=hunter2", (1, 0, 0), "assign:0:13"),
        ('😀 "PassWord" : "hunter2"', (1, 0, 0), "assign:3:23"),
        ("api_key=AKIA" + "Z" * 16, (1, 1, 0), "assign:0:28,access:8:28"),
        ("0" * 23 + "apikey=hunter2", (1, 0, 1), "hex:0:24,assign:23:37"),
        ("secret=short passwd:longer", (1, 0, 0), "assign:13:26"),
        ("token=token = hunter2", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    documents = pa.table(
        {"doc_id": range(len(cases)), "text": [text for text, _, _ in cases]}
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = [
        (doc_id, *counts, sha256(spans), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows_equal(queries.secret_findings(spark, str(tmp_path)), expected)


def test_bpe_digests_match_reference_tokenizer(spark, tables, texts):
    reference = load_tokenizer(queries.WORD_TOKENIZER)
    expected = []
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, tables), expected)


def test_stored_token_id_checksums_match_reference_tokenizer(
    spark, tables, texts, tmp_path
):
    reference = load_tokenizer(queries.BYTE_TOKENIZER)
    expected = []
    offset = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*reference.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    main(
        [
            "stored_token_ids",
            tables,
            f"{tmp_path}/result",
            "--store",
            f"{tmp_path}/store",
        ],
        spark,
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), expected)
    assert (tmp_path / "store" / "manifest.json").exists()


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(queries.quality_verdicts, 0), (queries.secret_findings, 0), (audited_chats, 1)],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, tables, query, shuffles
):
    plan = get_executed_plan(query(spark, tables))
    assert (plan.count("FileScan"), len(re.findall(r"\bExchange ", plan))) == (
        1,
        shuffles,
    )
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.jaccard_groups,
        queries.source_mix,
        queries.toxicity_severity,
        queries.quality_verdicts,
        queries.secret_findings,
        queries.bpe_round_trip,
        queries.nearest_vectors,
        queries.unigram_token_counts,
        audited_chats,
        queries.stored_token_ids,
    ],
)
def test_empty_input_returns_empty_result(check_without_rows, query):
    check_without_rows(query=query)
