"""The two stored tables that are updated incrementally in batches.

Each batch writes only new or changed rows; ingesting a batch never rewrites either table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.operators.encoding import Codes
from civicprep.operators.joins import null_safe_join, join_lookup
from civicprep.operators.keyed import last_per_key
from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.exports import (
    CLEANED_HOUSING_COLUMNS,
    CLEANED_HOUSING_SCHEMA,
    build_housing_cleaning_rules,
)
from civicprep.plans.prepare.cleaned import clean_raw_housing_lines
from civicprep.plans.records import UPDATE_ORDER, snapshot_to_updates, is_withdrawn
from civicprep.sources.folders import materialize, publishing, scratch_scope
from civicprep.sources.stored import BATCH_COLUMN, BatchTable, BucketedBatchTable
from civicprep.sources.tables import SCHEMAS, VIOLATION_COLUMNS


def _require_initial_load(table: BatchTable) -> None:
    if not table.holds(0):
        raise FileNotFoundError(f"No starting table has been written at {table.path}")


class CleanedHousingStore:
    """The distinct cleaned housing rows, each with the ``first_file`` it appeared in."""

    def __init__(
        self, spark: SparkSession, path: str, severities: Codes = SEVERITY_CODES
    ):
        self._table = BatchTable(
            spark, path, f"{CLEANED_HOUSING_SCHEMA}, first_file string"
        )
        self._recipe = build_housing_cleaning_rules(severities)

    def start(self, numbered_lines: DataFrame) -> None:
        """Initialize the table from the cleaned staged lines, with a null ``first_file``. No-op if initialized."""
        cleaned = self._recipe.finish(self._recipe.values(numbered_lines)).distinct()
        self._table.publish(
            cleaned.withColumn("first_file", F.lit(None).cast("string")), 0
        )

    def add(self, delivery: DataFrame) -> None:
        """Clean raw files and insert the rows that are not stored yet. This operation is idempotent."""
        _require_initial_load(self._table)
        columns = list(CLEANED_HOUSING_COLUMNS)
        incoming = clean_raw_housing_lines(delivery, self._recipe, "file_name")
        with scratch_scope(delivery.sparkSession):
            incoming = materialize(
                incoming.groupBy(columns).agg(F.min("file_name").alias("first_file"))
            )
            # Semi-join first so that a small delivery can be broadcast and the stored table is only scanned.
            existing = null_safe_join(
                self._table.read().select(columns),
                incoming.select(columns),
                columns,
                "left_semi",
            )
            self._table.publish(
                null_safe_join(incoming, existing, columns, "left_anti")
            )

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._table.read().drop(BATCH_COLUMN)


class ViolationRegister:
    """The current row of every violation, with the ``update_id`` that last changed it.

    A withdrawal is stored as a tombstone version and filtered out on read, so a late-arriving
    older update is still recognized as stale and does not restore the violation.
    """

    _VERSION_SCHEMA = "update_id bigint, changed_at timestamp_ntz, withdrawn boolean"

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SCHEMAS['violations']}, {self._VERSION_SCHEMA}"
        self._table = BucketedBatchTable(spark, path, schema, key="violation_id")

    def start(self, violations: DataFrame) -> None:
        """Initialize the register from a snapshot, with one row per violation. No-op if initialized."""
        self._table.start(snapshot_to_updates(violations))

    def merge(self, updates: DataFrame) -> None:
        """Upsert each violation's latest update if it is newer than the stored version. This operation is idempotent."""
        _require_initial_load(self._table)
        version = F.struct(*UPDATE_ORDER)
        incoming = updates.select(
            *VIOLATION_COLUMNS,
            "update_id",
            "changed_at",
            is_withdrawn().alias("withdrawn"),
        )
        # Every update supersedes the snapshot, so only compare against stored updates for the same violations.
        stored_updates = (
            self._table.read()
            .where(F.isnotnull("update_id"))
            .select("violation_id", *UPDATE_ORDER)
        )
        matching_updates = join_lookup(
            stored_updates,
            updates.select("violation_id").distinct(),
            ["violation_id"],
            "left_semi",
        )
        latest_stored = matching_updates.groupBy("violation_id").agg(
            F.max(version).alias("stored")
        )
        joined = last_per_key(incoming, ["violation_id"], UPDATE_ORDER).join(
            latest_stored, "violation_id", "left"
        )
        self._table.publish(
            joined.where(F.isnull("stored") | (version > F.col("stored"))).drop(
                "stored"
            )
        )

    def read(self) -> DataFrame:
        """Return the current register, excluding withdrawn violations."""
        return (
            self._versions()
            .where(~F.col("withdrawn"))
            .select(*VIOLATION_COLUMNS, "update_id")
        )

    def compact(self, path: str) -> ViolationRegister:
        """Copy the register to ``path`` without superseded versions, as one base batch readable with a plain scan."""
        with publishing(self._table.spark, path) as staging_path:
            replace(self._table, path=staging_path).start(self._versions())
        return ViolationRegister(self._table.spark, path)

    def _versions(self) -> DataFrame:
        _require_initial_load(self._table)
        if self._table.numbers() == [0]:
            return self._table.read_one(0)
        return self._table.read_newest()
