"""Streaming jobs for the violations change feed, whose updates can be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicprep.functions.geo import parse_location
from civicprep.functions.text import label
from civicprep.operators.encoding import Codes
from civicprep.operators.ordered_groups import OrderedGroups
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.codes import CLOSED, OPEN, SEVERITY_CODES
from civicprep.plans.records import (
    UPDATE_ORDER,
    snapshot_to_updates,
    is_rent_impairing,
    is_withdrawn,
    open_code,
    with_severity,
)
from civicprep.sources.folders import materialize
from civicprep.sources.stored import (
    BATCH_COLUMN,
    BatchTable,
    SortedBatchTable,
    VersionedTable,
    get_latest_by_key,
)
from civicprep.streaming.inbox import (
    MAX_BATCH_BYTES,
    foreach_batch_with_cleanup,
    deduplicate_stream,
    read_inbox,
    start,
    use_rocksdb_state_store,
)

LATENESS_THRESHOLD = "24 HOURS"

_VERSION_SCHEMA = "violation_id bigint, changed_at timestamp_ntz, update_id bigint"
_VIOLATION_STATE_TYPE = "struct<borough string, severity int, impairs_rent boolean>"


def _version_table(
    spark: SparkSession, path: str, extra_schema: str
) -> SortedBatchTable:
    return SortedBatchTable(
        spark,
        path,
        f"{_VERSION_SCHEMA}, {extra_schema}",
        order=("violation_id", "update_id"),
    )


def start_daily_changes(
    spark: SparkSession,
    inbox: str,
    output: str,
    follow: bool = False,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Count updates, closures, missing locations and late arrivals per day and borough in ``<output>/days``.

    Each update is counted once, by its change date, so a late update corrects a previously stored day.
    """
    flags = {
        "closed_updates": open_code() == CLOSED,
        "withdrawals": is_withdrawn(),
        "unlocated": parse_location().isNull(),
        "late_updates": F.col("received_at")
        > F.col("changed_at") + F.expr(f"INTERVAL {LATENESS_THRESHOLD}"),
    }
    feed = read_inbox(spark, inbox, "violation_updates", max_batch_bytes)
    updates = select_with_pushdown_barrier(
        feed,
        "update_id",
        change_date=F.to_date("changed_at"),
        borough=label("borough"),
        **flags,
    )
    daily_counts = deduplicate_stream(updates, ["update_id"]).groupBy(
        "change_date", "borough"
    )
    daily_counts = daily_counts.agg(
        F.count("*").alias("updates"), *(F.count_if(name).alias(name) for name in flags)
    )

    # Spark commits a batch's state when its rows are read, so materialize them even if the batch is being replayed.
    table = _daily_counts_table(spark, output)
    writer = foreach_batch_with_cleanup(
        daily_counts,
        lambda batch_df, batch_id: table.publish(materialize(batch_df), batch_id),
    )
    with use_rocksdb_state_store(spark):
        return start(writer.outputMode("complete"), output, follow)


def read_daily_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily counts maintained by :func:`start_daily_changes`."""
    return _daily_counts_table(spark, output).read()


def _daily_counts_table(spark: SparkSession, output: str) -> VersionedTable:
    counts_schema = "updates bigint, closed_updates bigint, withdrawals bigint, unlocated bigint, late_updates bigint"
    return VersionedTable(
        spark, f"{output}/days", f"change_date date, borough string, {counts_schema}"
    )


def start_open_counts(
    violations: DataFrame,
    inbox: str,
    output: str,
    follow: bool = False,
    severities: Codes = SEVERITY_CODES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Maintain the number of open violations per borough and severity in ``<output>/counts``.

    When a batch contains a newer version of a violation, the new state is stored with the state it replaces.
    The counts are then updated incrementally from those deltas. The snapshot is read only on the first start.
    """
    spark = violations.sparkSession
    transitions_table = _version_table(
        spark,
        f"{output}/moves",
        f"standing {_VIOLATION_STATE_TYPE}, replaced {_VIOLATION_STATE_TYPE}",
    )
    counts_table = _count_table(spark, output)

    def compute_states(versions: DataFrame) -> DataFrame:
        """Compute ``standing``, the group each version is counted in, or null if it is not counted."""
        group = F.struct(
            label("borough").alias("borough"),
            "severity",
            is_rent_impairing().alias("impairs_rent"),
        )
        state = F.when((open_code() == OPEN) & ~is_withdrawn(), group)
        return select_with_pushdown_barrier(
            with_severity(versions, severities),
            "violation_id",
            *UPDATE_ORDER,
            standing=state,
        )

    def publish_transitions_and_counts(
        transitions: DataFrame, batch_number: int
    ) -> None:
        transitions_table.publish(transitions, batch_number)
        previous_counts = (
            counts_table.read_one(batch_number - 1)
            if batch_number
            else counts_table.no_rows()
        )
        counts_table.publish(
            _apply_count_deltas(
                previous_counts, transitions_table.read_one(batch_number)
            ),
            batch_number,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_states = transitions_table.read_matching(batch_df.select("violation_id"))
        versions = stored_states.unionByName(
            compute_states(batch_df), allowMissingColumns=True
        )
        version = F.struct(*UPDATE_ORDER)
        stored_version = F.when(F.isnotnull(BATCH_COLUMN), version)
        latest_states = versions.groupBy("violation_id").agg(
            F.max(version).alias("newest"),
            F.max(stored_version).alias("newest_stored"),
            F.max_by("standing", version).alias("standing"),
            F.max_by("standing", stored_version).alias("replaced"),
        )
        updated_states = latest_states.where(
            ~F.col("newest").eqNullSafe(F.col("newest_stored"))
        )
        publish_transitions_and_counts(
            updated_states.select("violation_id", "newest.*", "standing", "replaced"),
            batch_id + 1,
        )

    # Uncounted violations need no stored row, since any update supersedes the snapshot.
    publish_transitions_and_counts(
        compute_states(snapshot_to_updates(violations))
        .where(F.isnotnull("standing"))
        .distinct(),
        0,
    )
    return start(
        foreach_batch_with_cleanup(
            read_inbox(spark, inbox, "violation_updates", max_batch_bytes),
            process_batch,
        ),
        output,
        follow,
    )


def _apply_count_deltas(counts: DataFrame, transitions: DataFrame) -> DataFrame:
    signed_states = transitions.select(
        F.stack(F.lit(2), "standing", F.lit(1), "replaced", F.lit(-1)).alias(
            "group", "sign"
        )
    )
    rent_delta = F.col("sign") * F.col("group.impairs_rent").cast("int")
    deltas = signed_states.where(F.isnotnull("group")).select(
        "group.borough", "group.severity", "sign", rent_delta
    )
    totals = counts.union(deltas).groupBy("borough", "severity")
    totals = totals.agg(
        *(F.sum(name).alias(name) for name in ("open_violations", "rent_impairing"))
    )
    return totals.where(F.col("open_violations") > 0)


def read_open_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the open violation counts maintained by :func:`start_open_counts`."""
    return _count_table(spark, output).read()


def _count_table(spark: SparkSession, output: str) -> VersionedTable:
    schema = (
        "borough string, severity int, open_violations bigint, rent_impairing bigint"
    )
    return VersionedTable(spark, f"{output}/counts", schema)


def start_reopen_alerts(
    violations: DataFrame,
    inbox: str,
    output: str,
    follow: bool = False,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Maintain alerts for updates that reopened a closed violation in ``<output>/alerts``.

    A late update can fall between two known versions and so raise, change or retract the alert for
    the next version. Each batch therefore re-evaluates its own updates and their successors, and
    stores only those results. The snapshot is read only on the first start.
    """
    spark = violations.sparkSession
    versions_table = _version_table(
        spark, f"{output}/versions", "building_id bigint, is_open boolean"
    )
    alerts_table = _alert_table(spark, output)

    def select_status_updates(df: DataFrame) -> DataFrame:
        df = df.where(open_code().isin(OPEN, CLOSED) & ~is_withdrawn())
        return df.select(
            "violation_id",
            *UPDATE_ORDER,
            "building_id",
            (open_code() == OPEN).alias("is_open"),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_number = batch_id + 1
        versions_table.publish(select_status_updates(batch_df).distinct(), batch_number)
        history = versions_table.read_matching(
            versions_table.read_one(batch_number).select("violation_id")
        )
        deduplicated = history.groupBy(history.drop(BATCH_COLUMN).columns).agg(
            (F.min(BATCH_COLUMN) == batch_number).alias("is_new")
        )
        ordered_groups = OrderedGroups.of(
            deduplicated,
            ["violation_id"],
            UPDATE_ORDER,
            sized_by=history.where(F.col(BATCH_COLUMN) > 0),
        )
        transitions = ordered_groups.with_previous(
            "before", "is_open", "changed_at", "is_new"
        ).rows
        affected = transitions.where(
            F.col("is_open")
            & (F.col("is_new") | F.col("before.is_new"))
            & F.isnotnull("before")
        )
        alert_updates = affected.select(
            "update_id",
            "violation_id",
            "building_id",
            F.col("before.changed_at").alias("closed_at"),
            F.col("changed_at").alias("reopened_at"),
            (~F.col("before.is_open")).alias("is_alert"),
        )
        alerts_table.publish(alert_updates, batch_id)

    # An open snapshot row can never precede an alert, so only closed ones are stored.
    versions_table.publish(
        select_status_updates(snapshot_to_updates(violations))
        .where(~F.col("is_open"))
        .distinct(),
        0,
    )
    return start(
        foreach_batch_with_cleanup(
            read_inbox(spark, inbox, "violation_updates", max_batch_bytes),
            process_batch,
        ),
        output,
        follow,
    )


def _alert_table(spark: SparkSession, output: str) -> BatchTable:
    timestamp_fields = "closed_at timestamp_ntz, reopened_at timestamp_ntz"
    schema = f"update_id bigint, violation_id bigint, building_id bigint, {timestamp_fields}, is_alert boolean"
    return BatchTable(spark, f"{output}/alerts", schema)


def read_reopen_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the active alerts as of the last batch processed by :func:`start_reopen_alerts`."""
    return (
        get_latest_by_key(_alert_table(spark, output).read(), ["update_id"])
        .where("is_alert")
        .drop("is_alert")
    )
