"""Build each violation's change history from the snapshot and the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions.text import label
from civicprep.operators.column_stats import column_name_at
from civicprep.operators.encoding import Codes
from civicprep.operators.joins import join_lookup
from civicprep.operators.ordered_groups import OrderedGroups
from civicprep.plans.records import (
    UPDATE_ORDER,
    union_snapshot_and_updates,
    is_withdrawn,
)
from civicprep.sources.folders import materialize
from civicprep.sources.tables import VIOLATION_TEXT_COLUMNS


def build_status_periods(
    violations: DataFrame, updates: DataFrame, severities: Codes
) -> DataFrame:
    """Build an SCD Type 2 history with one row per violation and period of unchanged status and withdrawn flag.

    ``valid_from`` is null for a period that starts with the snapshot, and ``valid_to`` is null for the current one.
    """
    state = F.struct(
        label("current_status").alias("status"), is_withdrawn().alias("withdrawn")
    )
    versions = union_snapshot_and_updates(violations, updates).select(
        "violation_id", *UPDATE_ORDER, state.alias("state")
    )
    periods = (
        OrderedGroups.of(
            versions.distinct(), ["violation_id"], UPDATE_ORDER, sized_by=updates
        )
        .with_previous("before", "state")
        .where(~F.col("state").eqNullSafe(F.col("before.state")))
        .with_number("period_number")
        .with_next("after", "changed_at")
        .rows
    )
    return severities.encode(periods, "state.status", into="severity").select(
        "violation_id",
        F.col("period_number").cast("int").alias("period_number"),
        "state.status",
        "severity",
        "state.withdrawn",
        F.col("changed_at").alias("valid_from"),
        F.col("after.changed_at").alias("valid_to"),
    )


def detect_column_changes(violations: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per update and changed text column, with the old and new values.

    Ignores withdrawals and changes that affect only case, padding or the representation of a missing value.
    """
    updates = updates.where(~is_withdrawn())
    updated_violations = join_lookup(
        violations,
        updates.select("violation_id").distinct(),
        ["violation_id"],
        "left_semi",
    )
    fields = F.array(*VIOLATION_TEXT_COLUMNS).alias("fields")
    versions = materialize(
        union_snapshot_and_updates(updated_violations, updates)
        .select("violation_id", *UPDATE_ORDER, fields)
        .distinct()
    )
    ordered_versions = OrderedGroups.of(versions, ["violation_id"], UPDATE_ORDER)
    transitions = ordered_versions.with_previous("before", "fields").rows.where(
        F.isnotnull("before")
    )

    exploded = transitions.select(
        "update_id",
        "violation_id",
        "before",
        F.posexplode("fields").alias("column_id", "new"),
    )
    old = F.get("before.fields", "column_id")
    new = F.col("new")
    return exploded.where(
        ~old.eqNullSafe(new) & ~label(old).eqNullSafe(label(new))
    ).select(
        "update_id",
        column_name_at(VIOLATION_TEXT_COLUMNS).alias("column_name"),
        "violation_id",
        old.alias("old_value"),
        new.alias("new_value"),
    )
