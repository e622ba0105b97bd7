"""Test the quality filter cascade against the brute-force reference. All texts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from civicprep.llm import quality
from civicprep.sources.folders import materialize
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import VOCABULARY, create_documents_df


@pytest.fixture(scope="module")
def texts(odd_rows) -> list[str | None]:
    rng = random.Random(0)
    fragments = ["ab ", "cd ", "Ab ", "\n", "\n", "\r\n", " ", "#", "<b> ", "😀é "]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)
    ]
    boundary_texts = [
        " ".join(VOCABULARY[:count] + VOCABULARY[:5]) for count in (44, 45)
    ]
    return (
        [row[1] for row in odd_rows]
        + random_texts
        + boundary_texts
        + [" ".join(VOCABULARY[:9]), " ".join(VOCABULARY[:10])]
    )


def test_metrics_and_rule_results_match_brute_force(spark, texts):
    rows = (
        quality.evaluate_quality(materialize(create_documents_df(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts, strict=True):
        assert {
            name: row[name] for name in quality.METRICS
        } == brute_force.compute_quality_metrics(text)
        assert row.rejected_by in (
            brute_force.broken_rules(text) or {None}
        ) and row.kept == (row.rejected_by is None)
    assert [row.kept for row in rows[-4:]] == [False, True, False, True]


def test_filter_preserves_valid_rows_regardless_of_rule_order(odd_docs, odd_rows):
    filtered_df = quality.filter_by_quality(
        odd_docs, quality.RULES[::-1], sample_rows=0
    )
    assert filtered_df.columns == odd_docs.columns
    assert_rows_equal(
        filtered_df.select(filtered_df.columns[:3]),
        [row for row in odd_rows if not brute_force.broken_rules(row[1])],
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    clean_words = VOCABULARY[:40]
    words_with_symbols, repeated_passages = [
        f"{word}#" for word in clean_words
    ], clean_words[:8] * 5
    texts = (
        [words_with_symbols] * 10
        + [words_with_symbols[:3]] * 30
        + [repeated_passages] * 20
        + [clean_words] * 40
    )
    rule_order = [
        rule.name
        for rule in quality.order_rules(
            create_documents_df(spark, map(" ".join, texts))
        )
    ]
    assert rule_order[:3] == ["too_short", "many_symbols", "repeated_passages"]


def test_expensive_rule_runs_first_when_no_other_rule_rejects(spark):
    assert (
        quality.order_rules(create_documents_df(spark, [" ".join(VOCABULARY[:8] * 5)]))[
            0
        ]
        is quality.REPEATED_PASSAGES
    )


def test_filter_short_circuits_after_first_rejection(spark):
    raising_rule = quality.QualityRule(
        "trap",
        ("n_words",),
        lambda n: F.when(n < 10, F.raise_error("reached")).otherwise(False),
    )
    docs_df = materialize(
        create_documents_df(spark, ["too short", " ".join(VOCABULARY[:10])])
    )
    assert_rows_equal(
        quality.filter_by_quality(
            docs_df, [quality.TOO_SHORT, raising_rule], sample_rows=0
        ).select("doc_id"),
        [(1,)],
    )
