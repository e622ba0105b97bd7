"""Jobs that write the cleaned tables.

Each job returns its output folder. With ``resume``, a completed output is skipped instead of raising an error.
"""

from pyspark.sql import DataFrame, SparkSession

from civicprep.operators.cleaning import SORT_TEXT, CleaningConfig
from civicprep.operators.encoding import Codes
from civicprep.operators.ragged import with_placeholder_index
from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.exports import (
    SHOOTING_CLEANING_RULES,
    build_housing_cleaning_rules,
)
from civicprep.plans.prepare.staging import repair_housing
from civicprep.sources.folders import should_write_output
from civicprep.sources.lines import read_lines, write_csv, write_sorted_csv


def clean_raw_housing_lines(
    raw: DataFrame, config: CleaningConfig, *passthrough_columns: str
) -> DataFrame:
    """Clean each valid raw housing line without deduplicating, for jobs that need no row index.

    The repair step lowercases the lines, so the distinct rows exactly match the full pipeline's output.
    """
    return config.finish(
        config.values(with_placeholder_index(repair_housing(raw)), *passthrough_columns)
    )


def run_clean(
    spark: SparkSession,
    config: CleaningConfig,
    source: str,
    prefix: str,
    resume: bool = False,
) -> str:
    """Clean indexed lines and write them as CSV to ``<prefix>_cleaned``."""
    path = f"{prefix}_cleaned"
    if should_write_output(spark, path, resume):
        write_csv(config.clean(read_lines(spark, source)), path)
    return path


def run_clean_housing(
    spark: SparkSession,
    source: str,
    prefix: str,
    resume: bool = False,
    severities: Codes = SEVERITY_CODES,
) -> str:
    """Write the distinct geolocated violations, with their codes and a point geometry, to ``<prefix>_cleaned``."""
    return run_clean(
        spark, build_housing_cleaning_rules(severities), source, prefix, resume
    )


def run_clean_shooting(
    spark: SparkSession, source: str, prefix: str, resume: bool = False
) -> str:
    """Write the distinct geolocated shootings, with the murder flag encoded, to ``<prefix>_cleaned``."""
    return run_clean(spark, SHOOTING_CLEANING_RULES, source, prefix, resume)


def run_export(
    spark: SparkSession, config: CleaningConfig, source: str, prefix: str
) -> str:
    """Clean numbered lines into the one sorted file ``<prefix>_sorted/cleaned.csv``."""
    path = f"{prefix}_sorted"
    write_sorted_csv(
        config.clean_sortable(read_lines(spark, source)), SORT_TEXT, path, "cleaned.csv"
    )
    return path


def run_export_housing(
    spark: SparkSession, source: str, prefix: str, severities: Codes = SEVERITY_CODES
) -> str:
    """Export the cleaned violations as a single sorted CSV file in ``<prefix>_sorted``."""
    return run_export(spark, build_housing_cleaning_rules(severities), source, prefix)


def run_export_shooting(spark: SparkSession, source: str, prefix: str) -> str:
    """Export the cleaned shootings as a single sorted CSV file in ``<prefix>_sorted``."""
    return run_export(spark, SHOOTING_CLEANING_RULES, source, prefix)
