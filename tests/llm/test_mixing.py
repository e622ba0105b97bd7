"""Test source mixing against targets from the reference implementation. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicprep.llm.mixing import Mix
from civicprep.session import temporary_settings
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_random_words

MAX_DOC_LENGTH = 20


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(0)
    # The emoji sorts after U+FFFD by code point, but before it in UTF-16.
    sources = ["hot"] * 600 + ["B", "a", "\ufffd", None] * 150 + ["😀"] * 4
    rows = [
        (
            doc_id,
            " ".join(generate_random_words(rng, rng.randint(1, MAX_DOC_LENGTH))),
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    return rows + [
        rows[-1],
        rows[0],
        rows[0],
        (-1, None, "a"),
        (-2, " ", "wordless"),
        (None, "no id", "a"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows) -> Mix:
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return Mix.of(documents(spark, rows))


def words_per_source(rows) -> dict:
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(brute_force.words(text))
    return sizes


def test_each_source_is_within_tolerance_of_capped_target(mix, rows):
    sizes = words_per_source(rows)
    targets = brute_force.compute_source_targets(sizes)
    expected = [
        (doc_id, len(brute_force.words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_rows_equal(mix.report().drop("taken", "source"), expected)
    report = mix.report().collect()
    assert targets["😀"] == 3 * sizes["😀"]
    assert 0 <= sizes.total() - sum(row.taken for row in report) < MAX_DOC_LENGTH
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=2 * MAX_DOC_LENGTH
        )
        epochs = {row.taken / row.size for row in source_rows if row.size} or {0}
        assert epochs <= {0, 1, 2, 3} and max(epochs) - min(epochs) <= 1


def test_mixed_rows_match_report_and_prefixes_match_target_proportions(
    spark, mix, rows
):
    mixed = mix.documents()
    assert mixed.columns == documents(spark, rows).columns
    mixed, expected_counts = mixed.collect(), Counter()
    for row in mix.report().where("taken > 0").collect():
        expected_counts[row.doc_id] += row.taken // row.size
    assert Counter(row.doc_id for row in mixed) == expected_counts
    sizes = words_per_source(rows)
    for prefix_sizes in map(words_per_source, (mixed[:100], mixed[:500])):
        for source, target in brute_force.compute_source_targets(sizes).items():
            assert prefix_sizes[source] == pytest.approx(
                target * prefix_sizes.total() / sizes.total(), abs=2 * MAX_DOC_LENGTH
            )


def test_partitions_are_balanced_by_word_count_and_preserve_order(spark, mix, rows):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        single_partition_rows = mix.documents().collect()
    partitioned_rows = mix.documents().select("*", F.spark_partition_id()).collect()
    assert [row[:-1] for row in partitioned_rows] == single_partition_rows
    words_per_partition = words_per_source(
        (row.doc_id, row.text, row[-1]) for row in partitioned_rows
    )
    assert list(words_per_partition.values()) == pytest.approx(
        [words_per_source(rows).total() / 8] * 8, abs=2 * MAX_DOC_LENGTH
    )


def test_skips_text_aggregation_when_input_has_no_duplicate_rows(spark):
    mixed_df = Mix.of(
        documents(spark, [(1, "one two", "a"), (1, "three", "a")]), budget_share=2
    ).documents()
    assert "Aggregate" not in get_executed_plan(mixed_df)
    assert Counter(row.text for row in mixed_df.collect()) == {"one two": 2, "three": 2}


def test_mix_is_deterministic_regardless_of_partitioning(spark, mix, rows):
    assert_rows_equal(
        Mix.of(documents(spark, rows[::-1]).coalesce(1)).report(),
        mix.report().collect(),
    )


def test_oversized_budget_is_capped_at_max_epochs(odd_docs, odd_rows):
    report_df = Mix.of(odd_docs, budget_share=5, max_epochs=2).report()
    assert_rows_equal(
        report_df.select("doc_id", "taken"),
        [(row[0], 2 * len(brute_force.words(row[1]))) for row in odd_rows],
    )
