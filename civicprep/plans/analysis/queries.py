"""Analysis queries over a directory of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civicprep.plans.analysis import (
    alignment,
    areas,
    backlog,
    maps,
    summaries,
    surroundings,
)
from civicprep.plans.codes import load_severity_codes
from civicprep.sources.tables import read_table, read_tables

_STAGED_TABLES = ("housing_indexed", "shooting_indexed")
_PARSED_TABLES = ("violations", "shootings")


def align_date_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Return both cleaned datasets in a common schema, filtered to their overlapping date range for scoring."""
    events = alignment.build_aligned_events(
        *read_tables(spark, tables, *_STAGED_TABLES), load_severity_codes(spark, tables)
    )
    return events.select(
        "dataset",
        "event_date",
        "borough",
        "place.*",
        "severity",
        "murder_code",
        "window_start",
        "window_end",
    )


def shooting_postcodes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each shooting to a postcode area for comparison with the housing data."""
    return areas.incident_postcodes(
        *read_tables(spark, tables, "shootings", "postcode_areas")
    )


def postcode_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every postcode area on housing conditions and safety over the overlapping date range."""
    events = alignment.build_aligned_events(
        *read_tables(spark, tables, *_STAGED_TABLES), load_severity_codes(spark, tables)
    )
    return areas.score_areas(events, read_table(spark, tables, "postcode_areas"))


def grid_heat_map(spark: SparkSession, tables: str) -> DataFrame:
    """Build heat map layers of the cleaned violations and shootings at three grid resolutions."""
    events = alignment.build_cleaned_events(
        *read_tables(spark, tables, *_STAGED_TABLES), load_severity_codes(spark, tables)
    )
    return maps.build_heat_map(events)


def shooting_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Group adjacent grid cells with high shooting counts into hotspots of arbitrary shape."""
    return maps.find_hotspots(read_table(spark, tables, "shootings"))


def smooth_cell_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Smooth shooting counts over neighbouring cells to avoid abrupt score changes at cell boundaries."""
    return maps.compute_cell_risks(*read_tables(spark, tables, *_PARSED_TABLES))


def violation_shooting_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the yearly correlation between violation and shooting counts across grid cells."""
    return maps.compute_yearly_correlation(*read_tables(spark, tables, *_PARSED_TABLES))


def shootings_near_buildings(spark: SparkSession, tables: str) -> DataFrame:
    """Count the shooting victims within walking distance of each building that has violations."""
    return surroundings.count_victims_near_buildings(
        *read_tables(spark, tables, *_PARSED_TABLES)
    )


def nearest_building(spark: SparkSession, tables: str) -> DataFrame:
    """Find the nearest building to each shooting location."""
    return surroundings.find_nearest_buildings(
        *read_tables(spark, tables, *_PARSED_TABLES)
    )


def monthly_borough_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Count violations and shootings per borough and month, with trailing 12-month totals."""
    return summaries.compute_monthly_trends(
        *read_tables(spark, tables, *_PARSED_TABLES)
    )


def monthly_open_backlog(
    spark: SparkSession, tables: str, as_of: date = backlog.SNAPSHOT_DAY
) -> DataFrame:
    """Compute the count and median age of unresolved violations at each past month end, per borough and class."""
    return backlog.monthly_backlog(read_table(spark, tables, "violations"), as_of)


def worst_streets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 streets in each borough by total severity of open violations."""
    return summaries.worst_streets(
        read_table(spark, tables, "violations"), load_severity_codes(spark, tables)
    )


def severity_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate violations by borough, class and year, including all subtotals."""
    return summaries.build_severity_cube(
        read_table(spark, tables, "violations"), load_severity_codes(spark, tables)
    )


def approx_days_to_close(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of the days taken to close a violation, per borough and class."""
    return summaries.compute_days_to_close_percentiles(
        read_table(spark, tables, "violations")
    )
