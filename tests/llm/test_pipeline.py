"""Test each pipeline stage on the previous stage's output, starting from edge-case rows. The password is fake."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicprep.llm.queries import WORD_TOKENIZER
from civicprep.sources.folders import materialize
from corpus_pipeline import STAGES
from tests.llm import brute_force
from tests.llm.corpus import VOCABULARY, documents

CLEAN_TEXT = " ".join(VOCABULARY[:80])
TEXT_WITH_SECRET = " ".join(VOCABULARY[100:130]) + " password = 'hunter2-not-real'"


@pytest.fixture(scope="module")
def after(spark, odd_rows) -> dict[str, list]:
    injected_rows = [
        (900, CLEAN_TEXT, "a"),
        (901, CLEAN_TEXT.title(), "B"),
        (902, f"{CLEAN_TEXT} more", None),
        (903, TEXT_WITH_SECRET, "a"),
    ]
    docs_df = materialize(
        documents(spark, odd_rows + injected_rows).withColumn(
            "n_chars", F.lit(None).cast("bigint")
        )
    )
    rows_by_stage = {"input": docs_df.collect()}
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def test_all_stages_except_last_preserve_columns(after):
    for name, _ in STAGES[:-1]:
        assert all(
            row.asDict().keys() == after["input"][0].asDict().keys()
            for row in after[name]
        )
        assert all(
            row["size"] == {"extra": "size"} and row["a.b"] == {"extra": "a.b"}
            for row in after[name]
        )


def test_quality_rules_drop_rejected_documents(after):
    valid_rows = (
        row for row in after["input"] if not brute_force.broken_rules(row.text)
    )
    assert Counter(row[:3] for row in after["quality_rules"]) == Counter(
        row[:3] for row in valid_rows
    )


def test_deduplication_keeps_one_document_per_group(after):
    groups = brute_force.jaccard_groups(after["quality_rules"])
    doc_id_counts = Counter(row.doc_id for row in after["jaccard_join"])
    assert doc_id_counts == Counter({component_id for _, _, component_id in groups})
    assert 900 in doc_id_counts and not {901, 902} & set(doc_id_counts)


def test_secret_scan_redacts_only_secrets(after):
    expected = {
        row.doc_id: row.text.replace("hunter2-not-real", "[SECRET]")
        for row in after["jaccard_join"]
    }
    assert {row.doc_id: row.text for row in after["secret_scan"]} == expected
    assert all(row.n_chars == len(row.text) for row in after["secret_scan"])


def test_source_mix_upsamples_small_sources_within_budget(after):
    input_counts, mixed_counts = (
        Counter(row[:3] for row in after[name])
        for name in ("secret_scan", "source_mix")
    )
    assert set(mixed_counts) <= set(input_counts) and max(mixed_counts.values()) == 3
    word_totals = [
        sum(len(brute_force.words(row[1])) for row in row_counts.elements())
        for row_counts in (mixed_counts, input_counts)
    ]
    assert word_totals == sorted(word_totals)


def test_every_mixed_row_is_encoded(after):
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    )
    expected = Counter(
        (row.doc_id, *reference.encode(row.text).ids) for row in after["source_mix"]
    )
    assert Counter((row.doc_id, *row.ids) for row in after["bpe_encoding"]) == expected
