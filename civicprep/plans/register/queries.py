"""Query entry points that run the register jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.plans.codes import load_severity_codes
from civicprep.plans.records import arrival_time
from civicprep.plans.register import history
from civicprep.plans.register.stores import CleanedHousingStore, ViolationRegister
from civicprep.sources.folders import create_scratch_prefix
from civicprep.sources.tables import read_table, read_tables, write_table
from civicprep.streaming.replay import assign_delivery_number


def append_housing_delivery(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest the backlog of raw files, then the latest file, into the cleaned table at ``output``, and return it."""
    staged, raw = read_tables(spark, tables, "housing_indexed", "housing_raw")
    store = CleanedHousingStore(
        spark,
        output or create_scratch_prefix(spark, "cleaned"),
        load_severity_codes(spark, tables),
    )
    store.start(staged)
    is_latest = F.col("file_name") == F.lit(raw.agg(F.max("file_name")).first()[0])
    store.add(raw.where(~is_latest))
    store.add(raw.where(is_latest))
    return store.read()


def merge_violation_updates(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge the change feed into the register at ``output``, batched by arrival time, and return the result."""
    register = ViolationRegister(
        spark, output or create_scratch_prefix(spark, "register")
    )
    register.start(read_table(spark, tables, "violations"))
    updates = read_table(spark, tables, "violation_updates")
    batch_col = assign_delivery_number(updates, arrival_time(), batches)
    for batch_id in range(batches):
        register.merge(updates.where(batch_col == batch_id))
    return register.read()


def violation_status_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each violation's statuses and their validity periods to ``output``, and return them."""
    violations, updates = read_tables(spark, tables, "violations", "violation_updates")
    periods = history.build_status_periods(
        violations, updates, load_severity_codes(spark, tables)
    )
    return write_table(periods, output or create_scratch_prefix(spark, "history"))


def update_column_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return a column-level audit trail of the changes made by each update."""
    return history.detect_column_changes(
        *read_tables(spark, tables, "violations", "violation_updates")
    )
