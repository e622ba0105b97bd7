"""Metrics per grid cell. The city grid has a fixed size, so the data is small after the first aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.functions.geo import to_grid_cell, parse_location
from civicprep.operators.grid import CELL, with_grid_component, with_smoothed_value
from civicprep.operators.joins import join_lookup
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.analysis.alignment import HOUSING, SHOOTING
from civicprep.plans.codes import DIED, OPEN
from civicprep.plans.records import deduplicate_violations, get_victims_with_coordinates
from civicprep.sources.folders import materialize

# Resolutions in cells per degree. Powers of two ensure that finer cells nest exactly within coarser ones.
HEAT_MAP_GRIDS = (64, 256, 1024)

# Risks are at least 1, so this bounds the relative error too.
RISK_CONVERGENCE_TOLERANCE = 1e-5


def build_heat_map(
    events: DataFrame, resolutions: Sequence[int] = HEAT_MAP_GRIDS
) -> DataFrame:
    """Aggregate cleaned events per grid cell at several resolutions. Coarser layers are rolled up from the finest."""
    max_resolution = max(resolutions)
    valid_severity = F.when(F.col("severity") >= 0, F.col("severity"))
    aggregations = {
        "housing_rows": F.count_if(F.col("dataset") == HOUSING),
        "open_rows": F.count_if(F.col("open_code") == OPEN),
        "severity_total": F.sum(valid_severity),
        "rated_rows": F.count(valid_severity),
        "shooting_rows": F.count_if(F.col("dataset") == SHOOTING),
        "murder_rows": F.count_if(F.col("murder_code") == DIED),
    }
    finest_layer = events.where(F.isnotnull("place")).groupBy(
        to_grid_cell("place", max_resolution).alias("fine")
    )
    finest_layer = finest_layer.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )

    scale = F.col("cells_per_degree") / max_resolution
    cell_keys = (
        F.floor(F.col("fine")[axis] * scale).cast("int").alias(axis) for axis in CELL
    )
    layers = finest_layer.withColumn(
        "cells_per_degree", F.explode(F.lit(list(resolutions)))
    ).groupBy("cells_per_degree", *cell_keys)
    return layers.agg(
        F.sum("housing_rows").alias("housing_rows"),
        F.sum("open_rows").alias("open_rows"),
        F.try_divide(F.sum("severity_total"), F.sum("rated_rows")).alias(
            "mean_severity"
        ),
        F.sum("shooting_rows").alias("shooting_rows"),
        F.sum("murder_rows").alias("murder_rows"),
    )


def _count_victims_per_cell(locations: DataFrame) -> DataFrame:
    cells = locations.groupBy(to_grid_cell("place").alias("cell")).agg(
        F.sum("victims").alias("victims")
    )
    return cells.select("cell.*", "victims")


def find_hotspots(shootings: DataFrame) -> DataFrame:
    """Find cells whose victim count exceeds the mean over non-empty cells, and group adjacent ones into hotspots."""
    cells = materialize(
        _count_victims_per_cell(
            get_victims_with_coordinates(shootings, victims=F.lit(1))
        )
    )
    cell_count, victim_count = cells.agg(F.count("*"), F.sum("victims")).first()
    hotspot_cells = cells.where(F.col("victims") * cell_count > F.lit(victim_count))
    hotspot_keys = ["hotspot_row", "hotspot_col"]
    labelled_cells = with_grid_component(hotspot_cells, *hotspot_keys)
    totals = labelled_cells.groupBy(*hotspot_keys).agg(
        F.count("*").alias("hotspot_cells"), F.sum("victims").alias("hotspot_victims")
    )
    return join_lookup(labelled_cells, totals, hotspot_keys)


def compute_cell_risks(violations: DataFrame, shootings: DataFrame) -> DataFrame:
    """Compute the risk of each cell with a violation or victim: victim count plus one, smoothed over its neighbours."""
    violation_locations = select_with_pushdown_barrier(
        violations, place=parse_location(), victims=F.lit(0)
    ).where(F.isnotnull("place"))
    cells = _count_victims_per_cell(
        violation_locations.unionByName(
            get_victims_with_coordinates(shootings, victims=F.lit(1))
        )
    )
    return with_smoothed_value(
        cells, F.col("victims") + 1, "risk", RISK_CONVERGENCE_TOLERANCE
    )


def compute_yearly_correlation(
    violations: DataFrame, shootings: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation between per-cell violation and victim counts for each year.

    The population is all cells with an event in any year. Cells that are empty in a given year add
    nothing to its sums, so they are counted but never materialized. The sums use exact arithmetic, so
    zero variance is detected and yields null.
    """
    housing = deduplicate_violations(
        violations,
        place=parse_location(),
        event_year=F.year(to_date("inspection_date")),
    )
    victims = get_victims_with_coordinates(
        shootings, event_year=F.year(to_date("occur_date"))
    )
    events = housing.unionByName(victims, allowMissingColumns=True).dropna(
        subset=["place", "event_year"]
    )
    x = F.count("violation_id").alias("x")
    y = F.count_if(F.isnull("violation_id")).alias("y")
    counts = materialize(
        events.groupBy("event_year", to_grid_cell("place").alias("cell")).agg(x, y)
    )
    cell_count = F.lit(counts.select("cell").distinct().count()).cast("bigint")

    def compute_scaled_covariance(left_column: str, right_column: str) -> Column:
        left_decimal = F.col(left_column).cast("decimal(18, 0)")
        return (
            cell_count * F.sum(left_decimal * F.col(right_column))
            - F.sum(left_decimal) * F.sum(right_column)
        ).cast("double")

    scaled_stddev_product = F.sqrt(
        compute_scaled_covariance("x", "x") * compute_scaled_covariance("y", "y")
    )
    yearly_stats = counts.groupBy("event_year").agg(
        cell_count.alias("cells"),
        F.sum("x").alias("violations"),
        F.sum("y").alias("victims"),
        F.try_divide(compute_scaled_covariance("x", "y"), scaled_stddev_product).alias(
            "correlation"
        ),
    )
    return yearly_stats.where((F.col("violations") > 0) & (F.col("victims") > 0))
