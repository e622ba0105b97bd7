"""Tests for stored tables with replayed, regrouped and late-arriving batches."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from civicprep.operators import joins
from civicprep.plans.quality.queries import typed_violations
from civicprep.plans.register.stores import CleanedHousingStore, ViolationRegister
from civicprep.session import temporary_settings
from civicprep.sources.stored import (
    BatchTable,
    BucketedBatchTable,
    SortedBatchTable,
    get_latest_by_key,
)
from civicprep.sources.tables import read_tables
from civicprep.statements import render_statement
from tests.building import table
from tests.comparing import assert_matches_sql, assert_rows_equal, get_executed_plan


def updates(spark, *changes):
    rows = (
        {
            "update_id": update_id,
            "violation_id": key,
            "changed_at": datetime(2025, 4, day),
            "withdrawn": withdrawn,
        }
        for update_id, key, day, withdrawn in changes
    )
    return table(spark, "violation_updates", rows)


def test_stale_updates_do_not_overwrite_or_restore_rows(spark, tmp_path):
    register = ViolationRegister(spark, f"{tmp_path}/first")
    register.start(
        table(spark, "violations", ({"violation_id": key} for key in (1, 2, 3, 3)))
    )
    register.merge(
        updates(spark, (10, 1, 5, None), (11, 2, 5, True), (12, 4, 5, False))
    )
    stale_df = updates(spark, (20, 1, 4, False), (21, 2, 4, False), (9, 4, 5, True))
    for store in (register, register.compact(f"{tmp_path}/compacted")):
        store.merge(stale_df)
        assert_rows_equal(
            store.read().select("violation_id", "update_id"),
            [(1, 10), (3, None), (4, 12)],
        )
    register.merge(updates(spark, (5, 2, 6, False)))
    assert_rows_equal(
        register.read().where("violation_id = 2").select("update_id"), [(5,)]
    )


def test_compacted_register_is_read_without_join_or_shuffle(
    spark, odd_tables, tmp_path
):
    violations_df, updates_df = read_tables(
        spark, odd_tables, "violations", "violation_updates"
    )
    register = ViolationRegister(spark, f"{tmp_path}/first")
    register.start(violations_df)
    register.merge(updates_df)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        compacted_df = register.compact(f"{tmp_path}/compacted").read()
        assert not re.search("Join|Exchange", get_executed_plan(compacted_df))
    assert_matches_sql(
        compacted_df, render_statement("merge_violation_updates"), odd_tables
    )


def test_reading_updated_register_does_not_shuffle_base_table(
    spark, odd_tables, tmp_path
):
    (violations_df,) = read_tables(spark, odd_tables, "violations")
    register = ViolationRegister(spark, f"{tmp_path}/it's 100% new")
    register.start(violations_df)
    register.merge(updates(spark, (10, 1, 5, False)))
    plan = get_executed_plan(register.read())
    assert re.search(
        r"SortMergeJoin .*LeftAnti\n((?!.*Exchange).*\n)*.*FileScan .*Bucketed: true",
        plan,
    )
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


@pytest.mark.parametrize("base", ["bucketed", "plain", "empty"])
def test_upserts_preserve_null_and_duplicate_keys_for_any_base_table(
    spark, tmp_path, base
):
    schema = "id bigint, value string"
    edge_cases = [
        (None, "a"),
        (None, "a"),
        (None, None),
        (-1, "b"),
        (-1, "b"),
        (-2, "c"),
        (-2, None),
        (-3, "d"),
        (-3, "e"),
    ]
    rows = (
        [] if base == "empty" else edge_cases + [(key, str(key)) for key in range(2000)]
    )
    bucketed_table = BucketedBatchTable(spark, str(tmp_path), schema, key="id")
    if base == "plain":
        BatchTable(spark, str(tmp_path), schema).publish(
            spark.createDataFrame(rows, schema).distinct(), 0
        )
    bucketed_table.start(spark.createDataFrame(rows, schema))
    assert_rows_equal(bucketed_table.read_newest(), set(rows))
    for upsert_rows in ([(-3, "f"), (7, "g"), (-9, "h")], [(None, "i"), (7, "j")]):
        bucketed_table.publish(spark.createDataFrame(upsert_rows, schema).coalesce(1))
        assert_rows_equal(
            bucketed_table.read_newest(),
            get_latest_by_key(bucketed_table.read(), ["id"]).collect(),
        )


def test_only_hot_keys_are_deduplicated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 500)
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id DIV 3) AS key", "id = 0 AS value"
    )
    deduplicated_df = joins.deduplicate_hot_keys(skewed_df, ["key"])
    assert_rows_equal(
        deduplicated_df.groupBy(F.isnull("key")).count(), [(True, 2), (False, 6000)]
    )


def test_small_key_lookup_avoids_full_scan(spark, tmp_path):
    history = SortedBatchTable(spark, str(tmp_path), "id bigint", order=["id"])
    history.publish(spark.range(0, 1_000_000, numPartitions=2))
    history.publish(spark.sql("VALUES (7L), (NULL) AS later(id)"))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = history.read_matching(
            spark.sql("VALUES (7L), (7L), (612345L), (NULL), (-4L) AS wanted(id)")
        )
        assert_rows_equal(matched_df, [(7, 0), (7, 1), (612345, 0), (None, 1)])
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 4 <= scan.metrics().apply("numOutputRows").value() < 5000
    assert history.read_matching(spark.range(0, 1_000_000, 100)).count() == 10_000


def test_large_key_lookup_runs_no_more_jobs_than_small_lookup(spark, tmp_path):
    history = SortedBatchTable(spark, str(tmp_path), "id bigint", order=["id"])
    history.publish(spark.range(20_000).select(F.xxhash64("id").alias("id")))

    def count_lookup_jobs(lookup_df, job_group: str) -> int:
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            history.read_matching(lookup_df)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    keys_df = history.read_one(0)
    assert (
        0
        < count_lookup_jobs(keys_df, "many keys")
        <= count_lookup_jobs(keys_df.where("id % 1000 = 0"), "few keys")
    )


def test_lookup_prunes_keys_above_max_of_earlier_batches(spark, tmp_path):
    history = SortedBatchTable(spark, str(tmp_path), "id bigint", order=["id"])
    null_key_df = spark.sql("SELECT CAST(NULL AS bigint) AS id")
    history.publish(spark.range(100).union(null_key_df))
    history.publish(spark.range(98, 9000).union(null_key_df))
    matched_df = history.read_matching(history.read_one(1), before=1)
    assert_rows_equal(matched_df, [(98, 0), (99, 0), (None, 0)])
    assert re.search(r"Filter .*id#\d+L <= 99\)", get_executed_plan(matched_df))
    assert history.read_matching(history.read_one(0), before=0).isEmpty()


def test_merge_is_idempotent_and_independent_of_batching(spark, odd_tables, tmp_path):
    violations_df, updates_df = read_tables(
        spark, odd_tables, "violations", "violation_updates"
    )
    for remainder in (2, 0, 2, 1, 0):
        register = ViolationRegister(spark, str(tmp_path))
        register.start(violations_df)
        register.merge(updates_df.where(F.col("update_id") % 3 == remainder))
    assert_matches_sql(
        register.read(), render_statement("merge_violation_updates"), odd_tables
    )
    assert spark.read.parquet(str(tmp_path)).where("batch IN (3, 5)").isEmpty()


def test_merge_into_uninitialized_register_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ViolationRegister(spark, str(tmp_path)).merge(updates(spark))


def test_incremental_file_ingestion_is_idempotent(spark, odd_tables, tmp_path):
    staged_df, raw_df = read_tables(spark, odd_tables, "housing_indexed", "housing_raw")
    store = CleanedHousingStore(spark, str(tmp_path))
    store.start(staged_df)
    for file_name in ("a.csv", "b.csv", "a.csv", "c.csv"):
        store.add(raw_df.where(F.col("file_name") == file_name))
    assert_matches_sql(
        store.read(), render_statement("append_housing_delivery"), odd_tables
    )


def test_typed_table_is_overwritten_and_partitioned_by_year(
    spark, odd_tables, tmp_path
):
    typed_violations(spark, odd_tables, f"{tmp_path}/typed")
    rerun_df = typed_violations(spark, odd_tables, f"{tmp_path}/typed")
    written_df = spark.read.parquet(f"{tmp_path}/typed")
    assert_matches_sql(
        written_df.drop("inspection_year"),
        render_statement("typed_violations"),
        odd_tables,
    )
    null_year_df = written_df.where("inspection_year IS NULL")
    assert "PartitionFilters: [isnull(inspection_year" in get_executed_plan(
        null_year_df
    )
    assert null_year_df.count() == rerun_df.where("inspection_date IS NULL").count() > 0


def test_typed_table_does_not_overwrite_unrelated_files(spark, odd_tables, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        typed_violations(spark, odd_tables, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]
