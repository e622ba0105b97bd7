"""Exact radius aggregation and nearest-neighbour search, without enumerating every pair in range.

Point density in a city rises with data volume, so the number of pairs within a fixed radius grows
quadratically. Targets are therefore indexed in a tree of grid cells whose depth adapts to local density.
A dense cell is represented by a few bounding balls with pre-aggregated totals, and a search expands only
the balls it cannot accept or prune as a whole. Each tree level is one equi-join with low fan-out.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.geo import (
    METRES_PER_DEGREE,
    chord_to_arc_m,
    to_grid_cell,
    arc_to_chord_m,
    to_cartesian,
    euclidean_distance_m,
)
from civicprep.operators.joins import null_safe_join, join_lookup
from civicprep.sources.folders import materialize, materialize_concurrently

# A cell with more points than this is split into a 4x4 grid of subcells.
MAX_CELL_PLACES = 64
_DIVISIONS = 4

# Added to every ball's radius so that floating-point error cannot leave a point outside its ball.
_MARGIN_M = 1e-6

Aggregations = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes in each ``cell`` at one grid resolution: leaf points, or balls that each bound a ``subcell``."""

    nodes: DataFrame
    is_last: bool


def with_totals_within(
    origins: DataFrame, targets: DataFrame, radius_m: float, aggregations: Aggregations
) -> DataFrame:
    """Add to each origin the aggregates of the targets at most ``radius_m`` away; null if there are none.

    Both inputs need a ``place``, which must be unique among the targets. ``aggregations`` maps each target
    column to an aggregate function that can merge its own partial results, such as ``sum`` or ``max``.
    """
    origins, targets = materialize_concurrently(origins, targets)
    frontier = _find_cells_in_radius(origins, radius_m)
    match_dfs = []
    is_within = F.col("far_m") <= F.col("reach_m")
    for level in _build_tree_levels(targets, radius_m, aggregations):
        candidates_df = _join_candidate_nodes(frontier, level)
        match_dfs.append(candidates_df.where(is_within).select("place", *aggregations))
        if not level.is_last:
            frontier = materialize(_expand_nodes(candidates_df.where(~is_within)))
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    return join_lookup(
        origins,
        reduce(DataFrame.union, match_dfs).groupBy("place").agg(*agg_exprs),
        ["place"],
    )


def with_nearest(
    origins: DataFrame, targets: DataFrame, id_col: str, radius_m: float
) -> DataFrame:
    """Add to each origin the nearest target's id and ``distance_m``; null if none is within ``radius_m``.

    Both inputs need a ``place``. Distance ties go to the smallest id.
    """
    origins, targets = materialize_concurrently(
        origins, targets.groupBy("place").agg(F.min(id_col).alias(id_col))
    )
    frontier = _find_cells_in_radius(origins, radius_m)
    match_dfs = []
    is_leaf = F.isnull("subcell")
    for level in _build_tree_levels(targets, radius_m, {id_col: F.min}):
        candidates_df = _join_candidate_nodes(frontier, level)
        if not level.is_last:
            # At least one target lies within the smallest upper bound, so shrink the search radius to it.
            radii_df = candidates_df.groupBy("place").agg(
                F.min(F.least("far_m", "reach_m")).alias("reach_m")
            )
            candidates_df = materialize(
                _join_candidate_nodes(
                    null_safe_join(
                        frontier.drop("reach_m"), radii_df, ["place"], "inner"
                    ),
                    level,
                )
            )
            frontier = _expand_nodes(candidates_df.where(~is_leaf))
        match_dfs.append(
            candidates_df.where(is_leaf).select(
                "place", F.struct("far_m", id_col).alias("match")
            )
        )
    nearest_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("place")
        .agg(F.min("match").alias("match"))
    )
    nearest_df = nearest_df.select(
        "place", f"match.{id_col}", chord_to_arc_m("match.far_m").alias("distance_m")
    )
    return join_lookup(origins, nearest_df, ["place"])


def _root_cells_per_degree(radius_m: float) -> float:
    """Return the root grid resolution, at which the cell height equals the search radius (at least 1 m)."""
    return METRES_PER_DEGREE / max(radius_m, 1.0)


def _build_tree_levels(
    targets: DataFrame, radius_m: float, aggregations: Aggregations
) -> Iterator[_TreeLevel]:
    """Yield the tree levels from the root down. Target points are distinct, so subdivision terminates."""
    cells_per_degree = _root_cells_per_degree(radius_m)
    while True:
        targets = targets.withColumn(
            "cell", to_grid_cell("place", cells_per_degree, "bigint")
        )
        dense_cells_df = (
            targets.groupBy("cell")
            .count()
            .where(F.col("count") > MAX_CELL_PLACES)
            .select("cell")
        )
        if dense_cells_df.isEmpty():
            yield _TreeLevel(_build_leaf_nodes(targets), is_last=True)
            return
        dense_cells_df = materialize(dense_cells_df)
        leaves_df = _build_leaf_nodes(
            join_lookup(targets, dense_cells_df, ["cell"], "left_anti")
        )
        targets = materialize(
            join_lookup(targets, dense_cells_df, ["cell"], "left_semi")
        )
        cells_per_degree *= _DIVISIONS
        yield _TreeLevel(
            materialize(
                leaves_df.unionByName(
                    _build_ball_nodes(targets, cells_per_degree, aggregations)
                )
            ),
            is_last=False,
        )


def _build_leaf_nodes(targets: DataFrame) -> DataFrame:
    null_subcell = F.lit(None).cast(targets.schema["cell"].dataType)
    node_columns = {
        "subcell": null_subcell,
        "centre": to_cartesian("place"),
        "spread_m": F.lit(0.0),
    }
    return targets.withColumns(node_columns).drop("place")


def _build_ball_nodes(
    targets: DataFrame, cells_per_degree: float, aggregations: Aggregations
) -> DataFrame:
    """Return each subcell's aggregates and the ball that circumscribes the bounding box of its points."""
    points_df = targets.withColumns(
        {
            "subcell": to_grid_cell("place", cells_per_degree, "bigint"),
            "point": to_cartesian("place"),
        }
    )
    centre = F.struct(
        *(
            ((F.min(f"point.{axis}") + F.max(f"point.{axis}")) / 2).alias(axis)
            for axis in "xyz"
        )
    )
    corner = F.struct(*(F.max(f"point.{axis}").alias(axis) for axis in "xyz"))
    return points_df.groupBy("cell", "subcell").agg(
        centre.alias("centre"),
        (euclidean_distance_m(centre, corner) + _MARGIN_M).alias("spread_m"),
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
    )


def _find_cells_in_radius(origins: DataFrame, radius_m: float) -> DataFrame:
    """Return each distinct origin ``place``, its search radius ``reach_m``, and every root ``cell`` it may overlap."""
    latitude = F.col("place.latitude")
    longitude = F.col("place.longitude")
    lat_delta = (radius_m + _MARGIN_M) / METRES_PER_DEGREE
    lon_delta = lat_delta / F.cos(F.radians(F.abs(latitude) + lat_delta))

    def explode_cell_range(centre: Column, delta: Column | float) -> Column:
        first, last = (
            F.floor(bound * _root_cells_per_degree(radius_m))
            for bound in (centre - delta, centre + delta)
        )
        return F.explode(F.sequence(first, last))

    points_df = origins.select("place").distinct()
    cells_df = points_df.withColumn(
        "cell_row", explode_cell_range(latitude, lat_delta)
    ).withColumn("cell_col", explode_cell_range(longitude, lon_delta))
    chord_radius_m = F.lit(arc_to_chord_m(radius_m))
    return cells_df.select(
        "place",
        chord_radius_m.alias("reach_m"),
        F.struct("cell_row", "cell_col").alias("cell"),
    )


def _join_candidate_nodes(frontier: DataFrame, level: _TreeLevel) -> DataFrame:
    """Join each origin to the nodes in range, adding ``far_m``, an upper bound on the distance to their points."""
    joined_df = join_lookup(
        frontier.withColumn("point", to_cartesian("place")),
        level.nodes,
        ["cell"],
        "inner",
    )
    centre_distance_m = euclidean_distance_m("point", "centre")
    node_radius_m = F.col("spread_m")
    candidates_df = joined_df.where(
        centre_distance_m - node_radius_m <= F.col("reach_m")
    )
    return candidates_df.withColumn("far_m", centre_distance_m + node_radius_m).drop(
        "cell", "point", "centre", "spread_m"
    )


def _expand_nodes(ball_nodes_df: DataFrame) -> DataFrame:
    return ball_nodes_df.select("place", "reach_m", F.col("subcell").alias("cell"))
