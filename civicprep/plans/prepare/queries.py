"""Query wrappers for the preparation jobs. Each writes its job's output to scratch storage and reads it back."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.operators.numbering import parse_row_index, with_running_total
from civicprep.operators.ragged import drop_header_lines, quote_histogram
from civicprep.plans.codes import load_severity_codes
from civicprep.plans.exports import (
    CLEANED_HOUSING_SCHEMA,
    CLEANED_SHOOTING_SCHEMA,
    RAW_HOUSING,
)
from civicprep.plans.prepare import cleaned, full_run, reports, staging
from civicprep.session import run_concurrently
from civicprep.sources.folders import create_scratch_folder, create_scratch_prefix
from civicprep.sources.lines import read_csv, read_delivery, read_lines, read_report
from civicprep.sources.tables import read_table, table_path


def preprocess_housing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw housing lines, lowercased and repaired so that every comma is a field delimiter."""
    output_path = staging.run_preprocess_housing(
        spark,
        table_path(tables, "housing_raw"),
        create_scratch_prefix(spark, "housing"),
    )
    return read_lines(spark, output_path)


def index_housing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the repaired housing lines with consecutive row indexes in source order."""
    output_path = staging.run_index_housing(
        spark,
        table_path(tables, "housing_raw"),
        create_scratch_prefix(spark, "housing"),
    )
    return parse_row_index(read_lines(spark, output_path))


def index_shooting(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw shooting lines with consecutive row indexes in source order."""
    output_path = staging.run_index_shooting(
        spark,
        table_path(tables, "shooting_raw"),
        create_scratch_prefix(spark, "shooting"),
    )
    return parse_row_index(read_lines(spark, output_path))


def profile_housing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the four housing reports: missing values, date range, rows without coordinates and statuses."""
    source = table_path(tables, "housing_indexed")
    prefix = create_scratch_prefix(spark, "housing")
    return reports.read_profile(
        spark, reports.run_profile_housing(spark, source, prefix)
    )


def profile_shooting(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three shooting reports: missing values, date range and rows without coordinates."""
    source = table_path(tables, "shooting_indexed")
    prefix = create_scratch_prefix(spark, "shooting")
    return reports.read_profile(
        spark, reports.run_profile_shooting(spark, source, prefix)
    )


def clean_housing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct geolocated violations, with class, severity and flag codes and a point geometry."""
    source = table_path(tables, "housing_indexed")
    prefix = create_scratch_prefix(spark, "housing")
    output_path = cleaned.run_clean_housing(
        spark, source, prefix, severities=load_severity_codes(spark, tables)
    )
    return read_csv(spark, output_path, CLEANED_HOUSING_SCHEMA)


def clean_shooting(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct geolocated shootings, with the murder flag encoded and thousands separators removed."""
    source = table_path(tables, "shooting_indexed")
    prefix = create_scratch_prefix(spark, "shooting")
    return read_csv(
        spark,
        cleaned.run_clean_shooting(spark, source, prefix),
        CLEANED_SHOOTING_SCHEMA,
    )


def prepare_all(spark: SparkSession, tables: str) -> DataFrame:
    """Run the full pipeline on both raw exports and return every data line of its ten outputs."""
    output_path = create_scratch_folder(spark, "prepared")
    sources = table_path(tables, "housing_raw"), table_path(tables, "shooting_raw")
    full_run.run_prepare_all(
        spark, *sources, output_path, severities=load_severity_codes(spark, tables)
    )
    return full_run.read_outputs(spark, output_path)


def export_cleaned_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Return the lines of both sorted single-file exports, numbered in file order."""

    def export_dataset(dataset: str, job: Callable[..., str], *job_args) -> DataFrame:
        output_path = job(
            spark,
            table_path(tables, f"{dataset}_indexed"),
            create_scratch_prefix(spark, dataset),
            *job_args,
        )
        return read_delivery(spark, output_path).withColumn("dataset", F.lit(dataset))

    housing, shooting = run_concurrently(
        spark,
        lambda: export_dataset(
            "housing", cleaned.run_export_housing, load_severity_codes(spark, tables)
        ),
        lambda: export_dataset("shooting", cleaned.run_export_shooting),
    )
    numbered = with_running_total(
        housing.union(shooting), "line_number", F.lit(1), "line_pos", by=["dataset"]
    )
    return numbered.select("dataset", "line_number", "line")


def _run_single_report(
    spark: SparkSession, tables: str, export: str, report: str
) -> str:
    """Write a single report and return its output folder."""
    profile_job = (
        reports.run_profile_housing
        if export == "housing"
        else reports.run_profile_shooting
    )
    return profile_job(
        spark,
        table_path(tables, f"{export}_indexed"),
        create_scratch_prefix(spark, export),
        only=report,
    )[report]


def _run_null_count_report(spark: SparkSession, tables: str, export: str) -> DataFrame:
    report = read_report(
        spark, _run_single_report(spark, tables, export, reports.NULLS)
    )
    return report.select(
        F.col("item").alias("column_name"),
        F.col("value").cast("bigint").alias("null_count"),
    )


def _run_date_range_report(spark: SparkSession, tables: str, export: str) -> DataFrame:
    return read_report(
        spark, _run_single_report(spark, tables, export, reports.DATES)
    ).toDF("bound", "date")


def _run_missing_coordinates_report(
    spark: SparkSession, tables: str, export: str
) -> DataFrame:
    report = read_report(
        spark, _run_single_report(spark, tables, export, reports.MISSING_COORDINATES)
    )
    return report.select(F.col("value").cast("bigint").alias("row_index"))


def housing_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values per field position in the housing lines, to help decide which columns to drop."""
    return _run_null_count_report(spark, tables, "housing")


def shooting_null_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values per field position in the shooting lines, to help decide which columns to drop."""
    return _run_null_count_report(spark, tables, "shooting")


def housing_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Return the earliest and latest inspection dates."""
    return _run_date_range_report(spark, tables, "housing")


def shooting_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Return the earliest and latest shooting dates."""
    return _run_date_range_report(spark, tables, "shooting")


def housing_missing_coords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row indexes of housing lines with missing coordinates."""
    return _run_missing_coordinates_report(spark, tables, "housing")


def shooting_missing_coords(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row indexes of shooting lines with missing coordinates."""
    return _run_missing_coordinates_report(spark, tables, "shooting")


def housing_status_values(spark: SparkSession, tables: str) -> DataFrame:
    """Return the distinct status values, which are used to build the severity table."""
    return read_lines(
        spark, _run_single_report(spark, tables, "housing", reports.STATUSES)
    ).toDF("value")


def quote_segment_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Count raw housing lines by number of quote segments; the repair step keeps only those with 1 or 3."""
    return quote_histogram(
        drop_header_lines(read_table(spark, tables, "housing_raw"), RAW_HOUSING)
    )


def quoted_line_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw housing lines with exactly one quoted segment, which the repair step will rewrite."""
    return staging.find_lines_to_rewrite(read_table(spark, tables, "housing_raw"))
