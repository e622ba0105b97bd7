"""Impute coordinates for rows where they are missing or invalid."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.geo import (
    distance_m,
    make_location,
    point_to_place,
    parse_location,
)
from civicprep.functions.text import label
from civicprep.operators.joins import join_lookup
from civicprep.operators.keyed import mode_per_key
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.records import deduplicate_violations
from civicprep.sources.folders import materialize

COORDINATE_TOLERANCE_M = 50

_STREET_KEY = ("street_name", "postcode")


def _coalesce_coordinates(candidates: Mapping[str, str]) -> list[Column]:
    """Return ``source``, ``latitude`` and ``longitude`` from the first non-null candidate location column."""
    source = F.coalesce(
        *(F.when(F.isnotnull(column), name) for name, column in candidates.items()),
        F.lit("none")
    )
    location = F.coalesce(*candidates.values())
    return [
        source.alias("source"),
        location["latitude"].alias("latitude"),
        location["longitude"].alias("longitude"),
    ]


def impute_coordinates(
    df: DataFrame, reference_df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols`` and coordinates, imputing missing ones from ``reference_df`` by building, then street.

    Both inputs must have one row per violation, with ``building_id``, ``place`` and normalized street and postcode.
    Only rows with missing coordinates go through the joins.
    """
    with_coords = reference_df.where(F.isnotnull("place"))
    missing_coords = df.where(F.isnull("place"))
    buildings = mode_per_key(
        with_coords.dropna(subset="building_id"), ["building_id"], "place"
    )
    centroid = make_location(F.avg("place.latitude"), F.avg("place.longitude"))
    streets = (
        with_coords.dropna(subset=_STREET_KEY)
        .groupBy(*_STREET_KEY)
        .agg(centroid.alias("street_place"))
    )
    joined = join_lookup(
        missing_coords,
        buildings.withColumnRenamed("place", "building_place"),
        ["building_id"],
    )
    joined = join_lookup(joined, streets, _STREET_KEY, sized_by=missing_coords)

    imputed = joined.select(
        *keep_cols,
        *_coalesce_coordinates({"building": "building_place", "street": "street_place"})
    )
    return (
        df.where(F.isnotnull("place"))
        .select(*keep_cols, *_coalesce_coordinates({"own": "place"}))
        .union(imputed)
    )


def impute_violation_coordinates(violations: DataFrame) -> DataFrame:
    """Return each violation's coordinates, falling back to its building's mode, then its street's mean."""
    street_cols = {name: label(name) for name in _STREET_KEY}
    facts = materialize(
        deduplicate_violations(
            violations, "building_id", place=parse_location(), **street_cols
        )
    )
    return impute_coordinates(facts, facts, "violation_id")


def reconcile_victim_coordinates(shootings: DataFrame) -> DataFrame:
    """Locate each victim from the coordinate columns, falling back to the point string, then the swapped columns."""
    locations = select_with_pushdown_barrier(
        shootings,
        "incident_key",
        columns=parse_location(),
        point=point_to_place("lon_lat"),
        swapped=parse_location("longitude", "latitude"),
    )
    is_mismatch = (distance_m("columns", "point") > COORDINATE_TOLERANCE_M).eqNullSafe(
        True
    )
    coordinate_cols = _coalesce_coordinates(
        {name: name for name in ("columns", "point", "swapped")}
    )
    return locations.select(
        "incident_key", *coordinate_cols, is_mismatch.alias("disagrees")
    )
