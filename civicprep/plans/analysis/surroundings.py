"""Distance-based spatial joins between buildings and shootings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.operators.proximity import with_nearest, with_totals_within
from civicprep.plans.records import (
    get_building_coordinates,
    is_fatal,
    get_victims_with_coordinates,
)

WALKING_DISTANCE_M = 250
MAX_LINK_DISTANCE_M = 500


def count_victims_near_buildings(
    violations: DataFrame, shootings: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return victim and death counts and the latest shooting date within ``radius_m`` of each geocoded building."""
    victims = get_victims_with_coordinates(
        shootings, died=is_fatal(), day=to_date("occur_date")
    )
    locations = victims.groupBy("place").agg(
        F.count("*").alias("victims"),
        F.count_if("died").alias("deaths"),
        F.max("day").alias("last_date"),
    )
    aggregations = {"victims": F.sum, "deaths": F.sum, "last_date": F.max}
    buildings = with_totals_within(
        get_building_coordinates(violations), locations, radius_m, aggregations
    )
    return buildings.select("building_id", "place.*", *aggregations).fillna(
        0, ["victims", "deaths"]
    )


def find_nearest_buildings(
    violations: DataFrame, shootings: DataFrame, radius_m: float = MAX_LINK_DISTANCE_M
) -> DataFrame:
    """Return the victim count and the nearest building within ``radius_m`` for each shooting location."""
    locations = (
        get_victims_with_coordinates(shootings)
        .groupBy("place")
        .agg(F.count("*").alias("victims"))
    )
    nearest = with_nearest(
        locations, get_building_coordinates(violations), "building_id", radius_m
    )
    return nearest.select("place.*", "victims", "building_id", "distance_m")
