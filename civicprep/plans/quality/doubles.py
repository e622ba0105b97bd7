"""Detect duplicate defects and buildings that are recorded under different ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.functions.text import label
from civicprep.operators.components import with_component
from civicprep.operators.joins import join_lookup
from civicprep.operators.keyed import with_run_start
from civicprep.plans.records import ADDRESS_COLUMNS, deduplicate_violations
from civicprep.sources.folders import materialize

MAX_DAYS_BETWEEN_ENTRIES = 14

_DEFECT_KEY = ("building_id", "apartment", "wording")
ENTRY_KEY = (*_DEFECT_KEY, "inspection_date")
_REQUIRED_MATCH_COLUMNS = ("building_id", "wording", "inspection_date")


def defect_key_columns() -> dict[str, Column]:
    """Return a defect's key within its building. The description is SHA-256 hashed to avoid shuffling the full text."""
    return {
        "apartment": label("apartment"),
        "wording": F.unhex(F.sha2(label("description"), 256)),
    }


def building_match_columns() -> dict[str, Column]:
    """Return the normalized columns used to match a building across ids."""
    return {name: label(name) for name in (*ADDRESS_COLUMNS, "structure_number")}


def group_duplicate_entries(
    facts: DataFrame, max_gap_days: int = MAX_DAYS_BETWEEN_ENTRIES
) -> DataFrame:
    """Return ``first_violation_id`` and ``group_size`` for each ``ENTRY_KEY`` in a duplicate group.

    ``facts`` must have one row per violation. To avoid pairwise comparisons, each defect's entries are
    aggregated to one row per day and then sessionized.
    """
    entries = facts.dropna(subset=_REQUIRED_MATCH_COLUMNS)
    daily_counts = entries.groupBy(*ENTRY_KEY).agg(
        F.min("violation_id").alias("first_id"), F.count("*").alias("entries")
    )
    run_window = Window.partitionBy(*_DEFECT_KEY, "run_start")
    groups = with_run_start(
        daily_counts, _DEFECT_KEY, "inspection_date", max_gap_days
    ).select(
        *ENTRY_KEY,
        F.min_by("first_id", "inspection_date")
        .over(run_window)
        .alias("first_violation_id"),
        F.sum("entries").over(run_window).alias("group_size"),
    )
    return groups.where(F.col("group_size") > 1)


def find_duplicate_entries(
    violations: DataFrame, max_gap_days: int = MAX_DAYS_BETWEEN_ENTRIES
) -> DataFrame:
    """Find violations that share building, apartment and description with another inspected within ``max_gap_days``.

    Matches are grouped transitively.
    """
    with_building_id = violations.where(F.isnotnull("building_id"))
    entries = deduplicate_violations(
        with_building_id,
        "building_id",
        inspection_date=to_date("inspection_date"),
        **defect_key_columns(),
    )
    entries = materialize(entries.dropna(subset=_REQUIRED_MATCH_COLUMNS))
    duplicates = join_lookup(
        entries, group_duplicate_entries(entries, max_gap_days), ENTRY_KEY, "inner"
    )
    return duplicates.select("violation_id", "first_violation_id", "group_size")


def group_buildings_from_facts(facts: DataFrame) -> DataFrame:
    """Return each ``building_id`` with its ``violations`` count and ``group_id``.

    ``facts`` must have one row per violation, with the building match columns. Ids that share an address or a
    structure number are linked to the smallest of them rather than pairwise, so a placeholder address used by
    a million ids produces only a million edges.
    """
    address = F.array(*ADDRESS_COLUMNS).alias("address")
    structure = F.array("structure_number").alias("structure")
    counts = materialize(
        facts.dropna(subset="building_id")
        .groupBy("building_id", address, structure)
        .count()
    )

    match_keys = counts.select(
        "building_id", F.explode(F.array("address", "structure")).alias("mark")
    )
    match_keys = match_keys.where(F.forall("mark", F.isnotnull))
    id_ranges = match_keys.groupBy("mark").agg(
        F.min("building_id").alias("smallest"), F.max("building_id").alias("largest")
    )
    shared_keys = id_ranges.where(F.col("smallest") < F.col("largest"))
    edges = join_lookup(match_keys, shared_keys, ["mark"], "inner").select(
        "building_id", "smallest"
    )

    buildings = counts.groupBy("building_id").agg(F.sum("count").alias("violations"))
    return with_component(buildings, "building_id", edges, "group_id")


def group_buildings(violations: DataFrame) -> DataFrame:
    """Group the building ids that are connected by shared addresses or structure numbers."""
    with_building_id = violations.where(F.isnotnull("building_id"))
    grouped = group_buildings_from_facts(
        deduplicate_violations(
            with_building_id, "building_id", **building_match_columns()
        )
    )
    totals = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("violations").alias("group_violations")
    )
    return join_lookup(grouped.select("building_id", "group_id"), totals, ["group_id"])
