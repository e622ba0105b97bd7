"""Alignment of both datasets to a common schema and their overlapping date range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.dates import date_literal, to_date
from civicprep.functions.geo import parse_location
from civicprep.functions.text import label
from civicprep.operators.encoding import Codes
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.exports import (
    HOUSING_PROFILER,
    SHOOTING_PROFILER,
    SHOOTING_CLEANING_RULES,
    build_housing_cleaning_rules,
)

HOUSING, SHOOTING = "housing", "shooting"


def overlapping_date_range(left: DataFrame, right: DataFrame) -> tuple[Column, Column]:
    """Return the start and end of the overlap of two tables' ``day`` ranges; both are null if there is none."""
    left_range, right_range = (
        df.agg(F.min("day"), F.max("day")) for df in (left, right)
    )
    starts, ends = zip(*left_range.union(right_range).collect())
    if None in starts or max(starts) > min(ends):
        return date_literal(None), date_literal(None)
    return date_literal(max(starts)), date_literal(min(ends))


def build_cleaned_events(
    housing_lines: DataFrame, shooting_lines: DataFrame, severities: Codes
) -> DataFrame:
    """Clean both sets of indexed lines and union them into one typed table; ``dataset`` identifies the source."""
    housing = select_with_pushdown_barrier(
        build_housing_cleaning_rules(severities).clean(housing_lines),
        dataset=F.lit(HOUSING),
        event_date=to_date("InspectionDate"),
        borough=label("Borough"),
        place=parse_location("Latitude", "Longitude"),
        severity=F.col("CurrentStatus"),
        open_code=F.col("ViolationStatus"),
    )
    shooting = select_with_pushdown_barrier(
        SHOOTING_CLEANING_RULES.clean(shooting_lines),
        dataset=F.lit(SHOOTING),
        event_date=to_date("OCCUR_DATE"),
        borough=label("BORO"),
        place=parse_location("Latitude", "Longitude"),
        murder_code=F.col("STATISTICAL_MURDER_FLAG"),
    )
    return housing.unionByName(shooting, allowMissingColumns=True)


def build_aligned_events(
    housing_lines: DataFrame, shooting_lines: DataFrame, severities: Codes
) -> DataFrame:
    """Return the cleaned events within both profiled date ranges, adding ``window_start`` and ``window_end``."""
    start, end = overlapping_date_range(
        HOUSING_PROFILER.days(housing_lines), SHOOTING_PROFILER.days(shooting_lines)
    )
    events = build_cleaned_events(housing_lines, shooting_lines, severities)
    return events.where(F.col("event_date").between(start, end)).withColumns(
        {"window_start": start, "window_end": end}
    )
