"""Shared column expressions and transformations for the violation, update and victim tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.geo import parse_location
from civicprep.functions.text import null_if_missing
from civicprep.operators.encoding import Codes
from civicprep.operators.keyed import mode_per_key
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.codes import CLASS_CODES, DIED, FLAG_CODES, MURDER_CODES, YES

ADDRESS_COLUMNS = ("borough", "street_name", "house_number")

# Updates are applied in this order, regardless of arrival order.
UPDATE_ORDER = ("changed_at", "update_id")


def class_code() -> Column:
    """Return the code of a violation's hazard class."""
    return CLASS_CODES.code("violation_class")


def open_code() -> Column:
    """Return a flag code indicating whether a violation is open, closed or neither."""
    return FLAG_CODES.code("violation_status")


def is_rent_impairing() -> Column:
    """Return whether a violation is flagged as rent-impairing."""
    return FLAG_CODES.code("rent_impairing") == YES


def with_severity(df: DataFrame, severities: Codes) -> DataFrame:
    """Add the ``severity`` of each violation's or update's status."""
    return severities.encode(
        df.withColumn("severity", null_if_missing("current_status")), "severity"
    )


def arrival_time() -> Column:
    """Return an update's arrival time in microseconds since the epoch."""
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "received_at"
    )


def is_withdrawn() -> Column:
    """Return whether a version withdraws its violation from the register, treating null as false."""
    return F.col("withdrawn").eqNullSafe(True)


def murder_code() -> Column:
    """Return a victim's outcome code: survived, died or unknown."""
    return MURDER_CODES.code("statistical_murder_flag")


def is_fatal() -> Column:
    """Return whether a victim is known to have died."""
    return murder_code() == DIED


def deduplicate_violations(
    violations: DataFrame, *kept: str, **derived_cols: Column
) -> DataFrame:
    """Return one row per violation with the given columns, projecting first to reduce the shuffle size."""
    return select_with_pushdown_barrier(
        violations, "violation_id", *kept, **derived_cols
    ).distinct()


def snapshot_to_updates(violations: DataFrame) -> DataFrame:
    """Convert snapshot rows to the update schema. Their null ``changed_at`` sorts before every real update."""
    return violations.withColumns(
        {
            "update_id": F.lit(None).cast("bigint"),
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "withdrawn": F.lit(False),
        }
    )


def union_snapshot_and_updates(violations: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the snapshot rows with the updates, keeping duplicates."""
    return snapshot_to_updates(violations).unionByName(updates.drop("received_at"))


def get_victims_with_coordinates(
    shootings: DataFrame, *kept: str, **derived_cols: Column
) -> DataFrame:
    """Return the given columns for victims with a non-null ``place``. Identical rows are separate victims."""
    return select_with_pushdown_barrier(
        shootings, *kept, place=parse_location(), **derived_cols
    ).where(F.col("place").isNotNull())


def get_building_coordinates(violations: DataFrame) -> DataFrame:
    """Return each ``building_id`` with the most frequent ``place`` among its violations."""
    with_building_id = violations.where(F.col("building_id").isNotNull())
    return mode_per_key(
        deduplicate_violations(with_building_id, "building_id", place=parse_location()),
        ["building_id"],
        "place",
    )
