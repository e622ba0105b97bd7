"""Tests for physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from civicprep.catalog import QUERIES
from civicprep.operators import joins
from civicprep.operators.joins import null_safe_join, join_lookup
from civicprep.operators.keyed import deduplicate_within_batches
from civicprep.operators.numbering import number_lines
from civicprep.plans.exports import (
    HOUSING_PROFILER,
    SHOOTING_PROFILER,
    SHOOTING_CLEANING_RULES,
    build_housing_cleaning_rules,
)
from civicprep.plans.prepare.staging import repair_housing
from civicprep.session import temporary_settings
from civicprep.sources.tables import read_table
from tests.comparing import assert_rows_equal, get_executed_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.001")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("source", "job", "expected"),
    [
        ("housing_raw", repair_housing, 0),
        ("housing_indexed", HOUSING_PROFILER.missing_coordinates, 0),
        ("shooting_indexed", SHOOTING_PROFILER.missing_coordinates, 0),
        ("housing_indexed", build_housing_cleaning_rules().clean, 1),
        ("shooting_indexed", SHOOTING_CLEANING_RULES.clean, 1),
        (
            "housing_indexed",
            lambda lines: HOUSING_PROFILER.summarize(HOUSING_PROFILER.cut(lines)),
            1,
        ),
    ],
)
def test_preparation_scans_once_and_stays_in_the_jvm(
    spark, tables, source, job, expected
):
    plan = get_executed_plan(job(read_table(spark, tables, source)))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, expected)
    assert not re.search("Python|Arrow|Pandas|Join", plan)
    assert plan.count("split(line") == 1


def test_line_numbering_avoids_single_partition_and_broadcast(spark, tables):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            number_lines(read_table(spark, tables, "shooting_raw"))
        )
    assert "SinglePartition" not in plan and "Broadcast" not in plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are duplicates with a null key."""
    return spark.range(0, 90_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )


def test_small_lookup_table_is_broadcast(spark, skewed):
    with temporary_settings(spark, NO_BROADCAST_CONF):
        assert (
            count_shuffles(
                get_executed_plan(
                    join_lookup(skewed, spark.range(9).toDF("key"), ["key"], "inner")
                )
            )
            == 0
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    lookup = (
        skewed.groupBy("key")
        .count()
        .where("key % 2 = 0" if how == "left_anti" else "key % 2 <=> 0 OR key IS NULL")
    )
    with temporary_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined = join_lookup(skewed, lookup, ["key"], how)
        assert_rows_equal(
            joined, null_safe_join(skewed, lookup, ["key"], how).collect()
        )
        hot_key_counts = (
            joined.select("key", F.spark_partition_id().alias("task"))
            .where("key IS NULL")
            .groupBy("task")
            .count()
        )
        assert hot_key_counts.agg(F.max("count")).first()[0] < 10_000


def test_aqe_splits_skewed_partitions_when_joining_an_aggregate(spark, skewed):
    df = skewed.withColumn("load", F.rand(0))
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with temporary_settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined = null_safe_join(df, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined.select(F.sum(F.col("load") * F.col("count")))
        )


def test_batch_deduplication_does_not_shuffle(spark):
    deduplicated = deduplicate_within_batches(
        spark.range(0, 9000, numPartitions=3).selectExpr("nullif(id % 2, 0) AS key")
    )
    assert count_shuffles(get_executed_plan(deduplicated)) == 0
    assert deduplicated.count() == 6


@pytest.mark.parametrize("name", ["top_values_per_column", "worst_streets"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, tables, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(QUERIES[name](spark, tables))
    )


@pytest.mark.parametrize(
    "name",
    ["severity_rollup", "approx_days_to_close", "value_shapes", "frequent_addresses"],
)
def test_unused_description_column_is_pruned(spark, tables, name):
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": "9999",
        "spark.sql.debug.maxToStringFields": "99",
    }
    with temporary_settings(spark, full_plan_conf):
        plan = get_executed_plan(QUERIES[name](spark, tables))
    assert plan.count("FileScan") == 1 and "description" not in plan
