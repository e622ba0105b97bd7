"""Map abbreviated and misspelled street names to their canonical spelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.text import ColumnOrName, label
from civicprep.operators.similarity import edit_distance_join
from civicprep.plans.records import deduplicate_violations
from civicprep.sources.folders import materialize

ABBREVIATIONS = {"st": "street", "ave": "avenue", "rd": "road"}
MAX_EDIT_DISTANCE = 2

# A spelling is replaced only by one that is at least this many times as common.
MIN_FREQUENCY_RATIO = 5


def normalize_street_name(street: ColumnOrName) -> Column:
    """Collapse repeated spaces in a street label and expand an abbreviated suffix."""
    normalized = F.regexp_replace(street, " {2,}", " ")
    for abbreviation, expansion in ABBREVIATIONS.items():
        normalized = F.regexp_replace(
            normalized, rf" {abbreviation}\z", f" {expansion}"
        )
    return normalized


def build_street_name_mapping(violations: DataFrame) -> DataFrame:
    """Return the violation count and ``standard_name`` for each borough and street name."""
    return build_street_name_mapping_from_facts(
        deduplicate_violations(
            violations, borough=label("borough"), street_name=label("street_name")
        )
    )


def build_street_name_mapping_from_facts(facts: DataFrame) -> DataFrame:
    """Build the mapping from one row per violation, with ``borough`` and ``street_name`` normalized by ``label``.

    The standard name is the closest spelling in the borough that is much more frequent, or else the name's own
    normalized form. Digits must match, because "upper 14 street" is not a misspelling of "upper 15 street".
    """
    street_names = facts.select("borough", "street_name").dropna()
    streets = street_names.groupBy("borough", "street_name").agg(
        F.count("*").alias("violations")
    )
    streets = materialize(
        streets.withColumn("form", normalize_street_name("street_name"))
    )

    spellings = streets.groupBy("borough", "form").agg(
        F.sum("violations").alias("uses")
    )
    spellings = spellings.withColumn("digits", F.regexp_replace("form", "[^0-9]+", ""))
    common_spellings = spellings.where(
        F.col("uses") >= MIN_FREQUENCY_RATIO
    ).withColumnsRenamed({"form": "rival", "uses": "rival_uses"})
    pairs = edit_distance_join(
        spellings,
        "form",
        common_spellings,
        "rival",
        ["borough", "digits"],
        MAX_EDIT_DISTANCE,
    )
    candidates = pairs.where(F.col("rival_uses") >= MIN_FREQUENCY_RATIO * F.col("uses"))
    best_matches = candidates.groupBy("borough", "form").agg(
        F.min_by("rival", F.struct("edits", -F.col("rival_uses"), "rival")).alias(
            "rival"
        )
    )
    standard_name = F.coalesce("rival", "form").alias("standard_name")
    mapped = streets.join(best_matches, ["borough", "form"], "left")
    return mapped.select("borough", "street_name", "violations", standard_name)
