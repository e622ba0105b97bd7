"""Build the curated violations table, one current, typed row per defect, by chaining all cleaning steps.

The wide tables are scanned once. A single shuffle of narrow typed rows both deduplicates them and applies the
change feed, and every later step reads that materialized result. Street names and building ids are corrected
through lookup tables that contain only the values that change.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions.text import label
from civicprep.operators.encoding import Codes
from civicprep.operators.joins import join_lookup
from civicprep.operators.keyed import last_per_key
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.quality.coordinates import impute_coordinates
from civicprep.plans.quality.doubles import (
    ENTRY_KEY,
    group_buildings_from_facts,
    defect_key_columns,
    group_duplicate_entries,
    building_match_columns,
)
from civicprep.plans.quality.streets import build_street_name_mapping_from_facts
from civicprep.plans.quality.typed import publish_by_year, typed_columns
from civicprep.plans.records import (
    UPDATE_ORDER,
    union_snapshot_and_updates,
    is_withdrawn,
    with_severity,
)
from civicprep.sources.folders import (
    release_materialized,
    materialize,
    materialize_with_cleanup,
    scratch_scope,
)


def _get_current_violations(
    violations: DataFrame, updates: DataFrame, severities: Codes
) -> DataFrame:
    """Return the columns needed for cleaning from each violation's latest version, unless it is a withdrawal."""
    versions = with_severity(
        union_snapshot_and_updates(violations, updates), severities
    )
    columns = typed_columns() | building_match_columns() | defect_key_columns()
    projected = select_with_pushdown_barrier(
        versions,
        "violation_id",
        "building_id",
        *UPDATE_ORDER,
        withdrawn=is_withdrawn(),
        **columns
    )
    latest = last_per_key(projected, ["violation_id"], UPDATE_ORDER)
    return latest.where(~F.col("withdrawn")).drop("withdrawn", *UPDATE_ORDER)


def _standardize_streets(facts: DataFrame) -> DataFrame:
    standard_name = label("standard_name")
    corrections = (
        build_street_name_mapping_from_facts(facts)
        .where(~standard_name.eqNullSafe(F.col("street_name")))
        .drop("violations")
    )
    joined = join_lookup(facts, materialize(corrections), ["borough", "street_name"])
    return joined.withColumn(
        "street_name", F.nvl2("standard_name", standard_name, "street_name")
    ).drop("standard_name")


def _resolve_building_ids(facts: DataFrame) -> DataFrame:
    corrections = (
        group_buildings_from_facts(facts)
        .where(F.col("group_id") != F.col("building_id"))
        .drop("violations")
    )
    joined = join_lookup(
        facts.drop("house_number", "structure_number"),
        materialize(corrections),
        ["building_id"],
    )
    return joined.withColumn("building_id", F.coalesce("group_id", "building_id")).drop(
        "group_id"
    )


def _mark_duplicate_entries(facts: DataFrame) -> DataFrame:
    """Add ``entries``, the number of entries a row represents, or null if it duplicates an earlier entry."""
    joined = join_lookup(facts, materialize(group_duplicate_entries(facts)), ENTRY_KEY)
    is_first = F.col("first_violation_id") == F.col("violation_id")
    entry_count = F.when(F.isnull("group_size"), 1).when(is_first, F.col("group_size"))
    return joined.withColumn("entries", entry_count).drop(
        *defect_key_columns(), "first_violation_id", "group_size"
    )


def curate(violations: DataFrame, updates: DataFrame, severities: Codes) -> DataFrame:
    """Merge updates, standardize streets, resolve building ids, deduplicate entries and impute coordinates.

    In addition to the typed columns, ``place_source`` gives the source of a row's coordinates and ``entries`` the
    number of current violations it represents. Dropped duplicates still contribute coordinates to the imputation.
    Rows with no coordinates, date or building are kept.
    """
    facts = materialize(_get_current_violations(violations, updates, severities))
    for step in (_standardize_streets, _resolve_building_ids, _mark_duplicate_entries):
        previous = facts
        facts = materialize_with_cleanup(facts.sparkSession, partial(step, facts))
        release_materialized(previous)
    output_cols = facts.drop("place", "entries").columns
    imputed = impute_coordinates(
        facts.dropna(subset="entries"), facts, *output_cols, "entries"
    )
    return imputed.select(
        *output_cols,
        "latitude",
        "longitude",
        F.col("source").alias("place_source"),
        "entries"
    )


def publish_curated(
    violations: DataFrame, updates: DataFrame, severities: Codes, path: str
) -> DataFrame:
    """Write or replace the curated table at ``path``, partitioned by inspection year, and return it."""
    with scratch_scope(violations.sparkSession):
        return publish_by_year(
            curate(violations, updates, severities), path, "_CURATED_VIOLATIONS"
        )
