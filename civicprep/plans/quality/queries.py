"""Query entry points that run the data-quality jobs on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.plans.codes import load_severity_codes
from civicprep.plans.quality import (
    coordinates,
    curated,
    doubles,
    extract,
    postcodes,
    streets,
    typed,
    validation,
)
from civicprep.sources.folders import create_scratch_prefix
from civicprep.sources.tables import read_table, read_tables


def typed_violations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish one row per violation with typed dates, numbers and codes to ``output``, partitioned by year."""
    violations = read_table(spark, tables, "violations")
    path = output or create_scratch_prefix(spark, "typed")
    return typed.publish_typed(
        violations, load_severity_codes(spark, tables), path
    ).drop("inspection_year")


def shooting_incidents(spark: SparkSession, tables: str) -> DataFrame:
    """Return one typed row per shooting incident, preserving the counts that the cleaned table loses."""
    return typed.aggregate_incidents(read_table(spark, tables, "shootings"))


def validate_violations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined rows to ``output`` and return one row per violation and failed rule."""
    violations, areas = read_tables(spark, tables, "violations", "postcode_areas")
    path = output or create_scratch_prefix(spark, "validated")
    validated = validation.publish_validated(
        violations, areas, load_severity_codes(spark, tables), path
    )
    quarantined = validated.where(F.col("verdict") == validation.QUARANTINED)
    return quarantined.select("violation_id", F.explode("broken_rules").alias("rule"))


def fill_housing_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each violation's coordinates, imputing missing ones from its building or street where possible."""
    return coordinates.impute_violation_coordinates(
        read_table(spark, tables, "violations")
    )


def recover_shooting_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each victim's coordinates from the first valid source, and flag sources that disagree."""
    return coordinates.reconcile_victim_coordinates(
        read_table(spark, tables, "shootings")
    )


def correct_violation_postcodes(spark: SparkSession, tables: str) -> DataFrame:
    """Confirm, fill in or correct each violation's postcode and borough from its enclosing area."""
    return postcodes.reconcile_postcodes(
        *read_tables(spark, tables, "violations", "postcode_areas")
    )


def standardize_street_names(spark: SparkSession, tables: str) -> DataFrame:
    """Map each street name to its canonical spelling, so that rows for the same street group together."""
    return streets.build_street_name_mapping(read_table(spark, tables, "violations"))


def double_entered_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Return violations that record the same defect under different ids, which exact deduplication misses."""
    return doubles.find_duplicate_entries(read_table(spark, tables, "violations"))


def building_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return the groups of building ids that refer to the same building."""
    return doubles.group_buildings(read_table(spark, tables, "violations"))


def publish_curated_violations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish one current, typed and cleaned row per distinct defect to ``output``, partitioned by year."""
    violations, updates = read_tables(spark, tables, "violations", "violation_updates")
    path = output or create_scratch_prefix(spark, "curated")
    return curated.publish_curated(
        violations, updates, load_severity_codes(spark, tables), path
    ).drop("inspection_year")


def review_sample(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Return a deterministic 1-in-50 sample of each borough and class, and write its full rows to ``output``."""
    sample = extract.publish_stratified_sample(
        read_table(spark, tables, "violations"),
        output or create_scratch_prefix(spark, "extract"),
    )
    return sample.select(
        "violation_id",
        F.col("borough_label").alias("borough"),
        "class_code",
        "stratum_size",
        "weight",
    )
