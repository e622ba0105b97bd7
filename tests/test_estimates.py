"""Tests comparing sketches, approximate percentiles and samples with exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicprep.operators.sampling import stratified_sample
from civicprep.operators.sketches import find_frequent_rows
from civicprep.plans.analysis.queries import approx_days_to_close
from civicprep.plans.profiling.queries import (
    approx_distinct_per_column,
    frequent_addresses,
)
from civicprep.plans.quality.queries import review_sample
from civicprep.sources.tables import (
    VIOLATION_COLUMNS,
    VIOLATION_TEXT_COLUMNS,
    read_table,
)
from tests.by_hand import label, to_date
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module", params=["ordinary", "odd"])
def tables(request, data_dir, odd_tables) -> str:
    return odd_tables if request.param == "odd" else str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def violations(spark, tables):
    return read_table(spark, tables, "violations").collect()


def stratum_of(row) -> tuple:
    return label(row.borough), {"a": 1, "b": 2, "c": 3}.get(
        label(row.violation_class), 0
    )


def test_distinct_estimates_are_within_five_percent(spark, tables, violations):
    distinct_values = defaultdict(set)
    for row in violations:
        inspection_date = to_date(row.inspection_date)
        for column in VIOLATION_TEXT_COLUMNS:
            for period in (
                "all",
                str(inspection_date.year) if inspection_date else "undated",
            ):
                distinct_values[column, period].add(label(row[column]))
    estimates = {
        row[:2]: row.distinct_estimate
        for row in approx_distinct_per_column(spark, tables).collect()
    }
    assert estimates.keys() == distinct_values.keys()
    for key, values in distinct_values.items():
        exact_count = len(values - {None})
        assert abs(estimates[key] - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def assert_frequent_item_estimates(estimates: dict, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {
        item for item, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.0005 * total
        assert abs(estimate - exact_counts[item]) <= 0.0005 * total


def test_frequent_addresses_are_within_error_bounds(spark, tables, violations):
    addresses = (
        (label(row.borough), label(row.street_name), label(row.house_number))
        for row in violations
    )
    estimates = {
        tuple(row[:3]): row.row_estimate
        for row in frequent_addresses(spark, tables).collect()
    }
    assert_frequent_item_estimates(estimates, Counter(filter(all, addresses)))


def test_frequent_rows_are_within_error_bounds_when_sketch_overflows(spark):
    exact_counts = Counter({-size: size for size in (100_000, 401, 400, 300, 199, 150)})
    exact_counts.update(range(400_000 - exact_counts.total()))
    heavy_hitters_df = spark.createDataFrame(
        exact_counts.most_common(6), "id bigint, size int"
    )
    heavy_hitters_df = heavy_hitters_df.select(
        "id", F.explode(F.sequence(F.lit(1), "size"))
    ).select("id")
    df = heavy_hitters_df.union(spark.range(len(exact_counts) - 6)).repartition(6)
    assert_frequent_item_estimates(
        dict(find_frequent_rows(df, 0.001, 0.0005).collect()), exact_counts
    )


def test_days_to_close_percentiles_are_within_rank_error(spark, tables, violations):
    durations_by_stratum = defaultdict(list)
    for row in set(violations):
        start = to_date(row.inspection_date)
        end = to_date(row.current_status_date)
        if (
            label(row.violation_status) in ("close", "n")
            and start
            and end
            and end >= start
        ):
            durations_by_stratum[stratum_of(row)].append((end - start).days)
    result = {
        (row.borough, row.class_code): row
        for row in approx_days_to_close(spark, tables).collect()
    }
    assert result.keys() == durations_by_stratum.keys()
    for stratum, durations in durations_by_stratum.items():
        assert result[stratum].violations == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), result[stratum][-3:]):
            assert estimate in durations
            assert sum(duration <= estimate for duration in durations) >= (
                quantile - 0.005
            ) * len(durations)
            assert sum(duration < estimate for duration in durations) <= (
                quantile + 0.005
            ) * len(durations)


def test_review_sample_has_exact_stratum_sizes_and_complete_rows(
    spark, tables, violations, tmp_path
):
    rows_by_id = {row.violation_id: row for row in violations}
    stratum_sizes = Counter(map(stratum_of, rows_by_id.values()))
    sampled_rows = review_sample(spark, tables, f"{tmp_path}/extract").collect()
    sample_sizes = Counter(
        stratum_of(rows_by_id[violation_id])
        for violation_id in {row.violation_id for row in sampled_rows}
    )
    assert sample_sizes == {
        stratum: math.ceil(size / 50) for stratum, size in stratum_sizes.items()
    }
    assert len(sampled_rows) == sample_sizes.total()
    for row in sampled_rows:
        stratum = stratum_of(rows_by_id[row.violation_id])
        assert row[1:] == (
            *stratum,
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )
    written_df = spark.read.parquet(f"{tmp_path}/extract").select(*VIOLATION_COLUMNS)
    assert_rows_equal(
        written_df, [rows_by_id[row.violation_id] for row in sampled_rows]
    )


def test_sample_selects_smallest_hashes_regardless_of_row_order(spark):
    df = spark.range(300_001).withColumn("stratum", F.lit(None).cast("string"))
    expected = df.orderBy(F.xxhash64(F.lit(0), "id")).limit(6001).select("id").collect()
    assert_rows_equal(
        stratified_sample(df.union(df).repartition(5), ["stratum"], "id", 50).select(
            "id"
        ),
        expected,
    )
    assert abs(sum(row.id < 150_000 for row in expected) - 3000) <= 2.5 * math.sqrt(
        6001
    )
