"""Point-in-polygon lookup by ray casting, implemented as an equi-join with the polygons' edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.geo import EAST, NORTH, SOUTH, WEST
from civicprep.functions.text import NUMBER_PATTERN
from civicprep.operators.joins import join_lookup
from civicprep.sources.folders import materialize_concurrently

_POINT_PATTERN = f"{NUMBER_PATTERN} {NUMBER_PATTERN}"
_POLYGON_PATTERN = rf"\APOLYGON \(\({_POINT_PATTERN}(?:, {_POINT_PATTERN})*+\)\)\z"

# Edges are indexed by short, wide tiles: rays run east, so it is tile height that adds false candidates.
_BANDS_PER_DEGREE = 512
_STRIPS_PER_DEGREE = 32


def _latitude_band(latitude: Column) -> Column:
    return F.floor(latitude * _BANDS_PER_DEGREE)


def _longitude_strip(longitude: Column) -> Column:
    return F.floor(longitude * _STRIPS_PER_DEGREE)


def _index_edges_by_tile(
    areas_df: DataFrame, name_col: str, boundary_col: str
) -> DataFrame:
    """Index each edge by every city tile from which a ray inside its polygon's bounding box could cross it."""
    points = F.regexp_extract_all(boundary_col, F.lit(_POINT_PATTERN), 0)
    xs, ys = F.col("xs"), F.col("ys")
    rings_df = areas_df.where(F.col(boundary_col).rlike(_POLYGON_PATTERN)).select(
        name_col,
        F.transform(
            points, lambda point: F.substring_index(point, " ", 1).cast("double")
        ).alias("xs"),
        F.transform(
            points, lambda point: F.substring_index(point, " ", -1).cast("double")
        ).alias("ys"),
    )
    is_closed = (F.get(xs, 0) == F.get(xs, F.size(xs) - 1)) & (
        F.get(ys, 0) == F.get(ys, F.size(ys) - 1)
    )
    edge_structs = F.transform(
        xs,
        lambda x, i: F.struct(
            x.alias("x1"),
            F.get(ys, i).alias("y1"),
            F.get(xs, i + 1).alias("x2"),
            F.get(ys, i + 1).alias("y2"),
        ),
    )
    closed_rings_df = rings_df.where(is_closed).withColumn("west", F.array_min(xs))
    edges_df = closed_rings_df.select(name_col, "west", F.inline(edge_structs)).where(
        F.col("y1") != F.col("y2")
    )

    south = F.greatest(F.least("y1", "y2"), F.lit(SOUTH))
    north = F.least(F.greatest("y1", "y2"), F.lit(NORTH))
    west = F.greatest("west", F.lit(WEST))
    east = F.least(F.greatest("x1", "x2"), F.lit(EAST))
    return (
        edges_df.where((south <= north) & (west <= east))
        .withColumn(
            "band", F.explode(F.sequence(_latitude_band(south), _latitude_band(north)))
        )
        .withColumn(
            "strip",
            F.explode(F.sequence(_longitude_strip(west), _longitude_strip(east))),
        )
        .drop("west")
    )


def with_enclosing_area(
    df: DataFrame, areas_df: DataFrame, name_col: str, boundary_col: str = "boundary"
) -> DataFrame:
    """Add the name of the area containing each row's ``place``: the minimum name if several do, null if none.

    A boundary must be a WKT ``POLYGON ((longitude latitude, ...))`` with one closed ring; others are
    ignored. A point is inside if a ray cast due east from it crosses the ring an odd number of times.
    Each distinct point is tested once, against only the few edges indexed by its tile.
    """
    y = F.col("place.latitude")
    x = F.col("place.longitude")
    x1, y1, x2, y2 = map(F.col, ("x1", "y1", "x2", "y2"))
    crosses_edge = ((y1 > y) != (y2 > y)) & (
        x < x1 + F.try_divide((y - y1) * (x2 - x1), y2 - y1)
    )

    df, edges_df = materialize_concurrently(
        df, _index_edges_by_tile(areas_df, name_col, boundary_col)
    )
    points_df = (
        df.select("place")
        .distinct()
        .withColumns({"band": _latitude_band(y), "strip": _longitude_strip(x)})
    )
    crossings_df = join_lookup(points_df, edges_df, ["band", "strip"], "inner").where(
        crosses_edge
    )
    matches_df = (
        crossings_df.groupBy("place", name_col)
        .count()
        .where(F.col("count").bitwiseAND(1) == 1)
    )
    return join_lookup(
        df, matches_df.groupBy("place").agg(F.min(name_col).alias(name_col)), ["place"]
    )
