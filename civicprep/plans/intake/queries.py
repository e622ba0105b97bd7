"""Ingestion jobs exposed as queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from civicprep.operators.realignment import realign
from civicprep.plans.codes import load_severity_codes
from civicprep.plans.exports import NUMBERED_HOUSING
from civicprep.plans.intake import fates, inspection, loading, recovery
from civicprep.sources.folders import create_scratch_prefix
from civicprep.sources.tables import read_table, read_tables, table_path


def _get_raw_and_scratch_paths(
    spark: SparkSession, tables: str, export: str
) -> tuple[str, str]:
    return table_path(tables, f"{export}_raw"), create_scratch_prefix(spark, export)


def load_housing_table(spark: SparkSession, tables: str) -> DataFrame:
    """Load well-formed raw housing lines into a 41-column table and quarantine the rest."""
    return loading.run_load_housing(
        spark, *_get_raw_and_scratch_paths(spark, tables, "housing")
    )


def load_shooting_table(spark: SparkSession, tables: str) -> DataFrame:
    """Load every raw shooting line into a 21-column table, along with its field count."""
    return loading.run_load_shooting(
        spark, *_get_raw_and_scratch_paths(spark, tables, "shooting")
    )


def validate_delivery_files(spark: SparkSession, tables: str) -> DataFrame:
    """Check the headers, field counts and quoting of each delivered file."""
    return inspection.check_files(
        *read_tables(spark, tables, "housing_raw", "shooting_raw")
    )


def extract_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure per-field data drift between the staged extract and a new housing delivery."""
    return inspection.compute_housing_drift(
        *read_tables(spark, tables, "housing_indexed", "housing_raw")
    )


def audit_row_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Check staged row numbers for gaps, duplicates and invalid values to detect lost or duplicated lines."""
    return inspection.find_row_number_errors(
        *read_tables(spark, tables, "housing_indexed", "shooting_indexed")
    )


def rejoin_broken_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw housing records, merging those split by a quoted newline into a single line."""
    return recovery.run_rejoin_housing(
        spark, *_get_raw_and_scratch_paths(spark, tables, "housing")
    )


def realign_shifted_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Realign fields shifted by unquoted commas in the staged housing lines."""
    return realign(read_table(spark, tables, "housing_indexed"), NUMBERED_HOUSING)


def realign_unquoted_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Realign fields in the housing extract whose quotes were stripped, leaving many lines misaligned."""
    return realign(read_table(spark, tables, "housing_shifted"), NUMBERED_HOUSING)


def clean_housing_lossless(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw housing export, retaining the valid records that quote repair drops."""
    paths = _get_raw_and_scratch_paths(spark, tables, "housing")
    return recovery.run_clean_housing_lossless(
        spark, *paths, load_severity_codes(spark, tables)
    )


def housing_line_fates(spark: SparkSession, tables: str) -> DataFrame:
    """Report the outcome of each raw housing line in the preparation pipeline."""
    paths = _get_raw_and_scratch_paths(spark, tables, "housing")
    return fates.run_housing_fates(spark, *paths, load_severity_codes(spark, tables))


def shooting_line_fates(spark: SparkSession, tables: str) -> DataFrame:
    """Report the outcome of each raw shooting line in the preparation pipeline."""
    return fates.run_shooting_fates(
        spark, *_get_raw_and_scratch_paths(spark, tables, "shooting")
    )
