"""Query wrappers for the streaming jobs. Each replays a stored table in deliveries and returns the final output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicprep.plans.codes import load_severity_codes
from civicprep.plans.records import arrival_time
from civicprep.sources.folders import create_scratch_folder, scratch_scope
from civicprep.sources.tables import read_table, read_tables
from civicprep.streaming import changes, preparation, shooting_runs
from civicprep.streaming.replay import NUM_DELIVERIES, assign_delivery_number, replay


def _run_replay(
    df: DataFrame, arrival_order: Column, start: Callable[..., StreamingQuery]
) -> str:
    """Replay ``df`` through a streaming job in ``arrival_order`` and return the job's output folder."""
    output = create_scratch_folder(df.sparkSession, "stream")
    with scratch_scope(df.sparkSession):
        replay(
            df,
            assign_delivery_number(df, arrival_order, NUM_DELIVERIES),
            lambda inbox: start(inbox, output, follow=True),
        )
    return output


def stream_clean_housing(spark: SparkSession, tables: str) -> DataFrame:
    """Repair, clean and deduplicate raw housing lines as they arrive."""
    start = partial(
        preparation.start_clean_housing,
        spark,
        severities=load_severity_codes(spark, tables),
    )
    output = _run_replay(
        read_table(spark, tables, "housing_raw"), F.col("line_pos"), start
    )
    return preparation.read_cleaned_housing(spark, output)


def stream_index_shooting(spark: SparkSession, tables: str) -> DataFrame:
    """Index raw shooting lines as they arrive, numbering them consecutively across deliveries."""
    start = partial(preparation.start_index_shooting, spark)
    output = _run_replay(
        read_table(spark, tables, "shooting_raw"), F.col("line_pos"), start
    )
    return preparation.read_indexed_shooting(spark, output)


def stream_profile_shooting(spark: SparkSession, tables: str) -> DataFrame:
    """Update the shooting null counts and date range as raw lines arrive."""
    start = partial(preparation.start_profile_shooting, spark)
    output = _run_replay(
        read_table(spark, tables, "shooting_raw"), F.col("line_pos"), start
    )
    return preparation.read_shooting_reports(spark, output)


def stream_open_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a running count of open violations per borough and severity."""
    violations, updates = read_tables(spark, tables, "violations", "violation_updates")
    start = partial(
        changes.start_open_counts,
        violations,
        severities=load_severity_codes(spark, tables),
    )
    return changes.read_open_counts(spark, _run_replay(updates, arrival_time(), start))


def stream_daily_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the change feed by day and borough: volume, closures, missing coordinates and late arrivals."""
    updates = read_table(spark, tables, "violation_updates")
    output = _run_replay(
        updates, arrival_time(), partial(changes.start_daily_changes, spark)
    )
    return changes.read_daily_changes(spark, output)


def stream_reopen_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Detect reopened violations, even when their updates arrive out of order."""
    violations, updates = read_tables(spark, tables, "violations", "violation_updates")
    output = _run_replay(
        updates, arrival_time(), partial(changes.start_reopen_alerts, violations)
    )
    return changes.read_reopen_alerts(spark, output)


def stream_shooting_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Track runs of shootings at most a week apart in the same grid cell as reports arrive."""
    start = partial(shooting_runs.start_shooting_runs, spark)
    output = _run_replay(
        read_table(spark, tables, "shootings"), F.col("incident_key"), start
    )
    return shooting_runs.read_shooting_runs(spark, output)
