"""Queries that expose each preparation step individually, for tracing its effect on a line or value.

Steps that preserve row identity include ``line_pos``, so their results can be joined back to the input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicprep.functions.dates import to_date
from civicprep.operators import cleaning, ragged
from civicprep.operators.encoding import Codes
from civicprep.operators.numbering import with_row_index
from civicprep.operators.ordered_groups import with_sort_rank
from civicprep.plans.codes import (
    CLASS_CODES,
    FLAG_CODES,
    MURDER_CODES,
    load_severity_codes,
)
from civicprep.plans.exports import (
    CLEANED_SHOOTING_SCHEMA,
    NUMBERED_HOUSING,
    NUMBERED_SHOOTING,
    RAW_HOUSING,
    SHOOTING_CLEANING_RULES,
    build_housing_cleaning_rules,
)
from civicprep.sources.folders import create_scratch_prefix
from civicprep.sources.lines import (
    read_csv,
    read_lines,
    read_report,
    write_csv,
    write_lines,
    write_report,
)
from civicprep.sources.tables import read_table


def scan_plain_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Split housing lines on every comma into 42 columns, plus the field count."""
    return ragged.parse_lines(
        read_table(spark, tables, "housing_indexed"), NUMBERED_HOUSING, "line_pos"
    )


def scan_quoted_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Split shooting lines on unquoted commas into 22 columns, plus the field count."""
    return ragged.parse_lines(
        read_table(spark, tables, "shooting_indexed"), NUMBERED_SHOOTING, "line_pos"
    )


def drop_header_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Drop header rows from the raw housing lines, including headers repeated mid-file."""
    return ragged.drop_header_lines(
        read_table(spark, tables, "housing_raw"), RAW_HOUSING
    )


def repair_quoted_commas(spark: SparkSession, tables: str) -> DataFrame:
    """Repair raw housing lines that contain a single quoted section, leaving other lines unchanged."""
    return ragged.repair_quotes(drop_header_rows(spark, tables)).select(
        "line_pos", "line"
    )


def row_index(spark: SparkSession, tables: str) -> DataFrame:
    """Assign consecutive row indexes to the raw housing lines in source order, excluding headers."""
    return with_row_index(
        drop_header_rows(spark, tables).select("line_pos", "file_name"), "line_pos"
    )


def filter_min_width(spark: SparkSession, tables: str) -> DataFrame:
    """Return the position, row index and field count of housing lines that have all their fields."""
    df = build_housing_cleaning_rules().whole_rows(
        read_table(spark, tables, "housing_indexed"), "line_pos"
    )
    return df.select("line_pos", ragged.INDEX, "width")


def project_housing(spark: SparkSession, tables: str) -> DataFrame:
    """Select the raw values of the ten housing columns retained by cleaning."""
    rules = build_housing_cleaning_rules()
    df = rules.whole_rows(read_table(spark, tables, "housing_indexed"), "line_pos")
    return df.select("line_pos", *rules.columns)


def project_shooting(spark: SparkSession, tables: str) -> DataFrame:
    """Select the raw values of the eight shooting columns retained by cleaning."""
    df = SHOOTING_CLEANING_RULES.whole_rows(
        read_table(spark, tables, "shooting_indexed"), "line_pos"
    )
    return df.select("line_pos", *SHOOTING_CLEANING_RULES.columns)


def normalize_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Normalize all missing values in the selected housing columns to ``(null)``."""
    return cleaning.mark_missing(
        project_housing(spark, tables), build_housing_cleaning_rules().columns
    )


def strip_quotes_commas(spark: SparkSession, tables: str) -> DataFrame:
    """Strip surrounding quotes and thousands separators from the selected shooting columns."""
    return cleaning.strip_punctuation(
        project_shooting(spark, tables), SHOOTING_CLEANING_RULES.columns
    )


def lowercase(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase the values of the selected shooting columns."""
    return cleaning.lowercase(
        project_shooting(spark, tables), SHOOTING_CLEANING_RULES.columns
    )


def parse_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw inspection date with its parsed value."""
    return project_housing(spark, tables).select(
        "line_pos", "InspectionDate", to_date("InspectionDate").alias("date")
    )


def _with_code_columns(
    df: DataFrame, codes: Codes, columns: Sequence[str]
) -> DataFrame:
    df = df.select("line_pos", *columns)
    for name in columns:
        df = codes.encode(df, name, into=f"{name}_code")
    return df


def encode_class(spark: SparkSession, tables: str) -> DataFrame:
    """Return each hazard class with its code."""
    return _with_code_columns(project_housing(spark, tables), CLASS_CODES, ["Class"])


def encode_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each status with its severity code."""
    return _with_code_columns(
        project_housing(spark, tables),
        load_severity_codes(spark, tables),
        ["CurrentStatus"],
    )


def encode_open_flags(spark: SparkSession, tables: str) -> DataFrame:
    """Return the open and rent-impairing flags with their codes."""
    return _with_code_columns(
        project_housing(spark, tables), FLAG_CODES, ["ViolationStatus", "RentImpairing"]
    )


def encode_murder_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Return each murder flag with its code."""
    return _with_code_columns(
        project_shooting(spark, tables), MURDER_CODES, ["STATISTICAL_MURDER_FLAG"]
    )


def require_coords_housing(spark: SparkSession, tables: str) -> DataFrame:
    """Return the normalized housing rows that have a latitude and a longitude."""
    rules = build_housing_cleaning_rules(load_severity_codes(spark, tables))
    return cleaning.drop_incomplete_rows(
        rules.tidy(project_housing(spark, tables), "line_pos"), rules.required
    )


def require_coords_shooting(spark: SparkSession, tables: str) -> DataFrame:
    """Return the normalized shooting rows that have a longitude and a point."""
    normalized_df = SHOOTING_CLEANING_RULES.tidy(
        project_shooting(spark, tables), "line_pos"
    )
    return cleaning.drop_incomplete_rows(
        normalized_df, SHOOTING_CLEANING_RULES.required
    )


def make_point(spark: SparkSession, tables: str) -> DataFrame:
    """Return the coordinates of each valid housing row with the point built from them."""
    coordinates_df = require_coords_housing(spark, tables).select(
        "line_pos", "Latitude", "Longitude"
    )
    return cleaning.with_point(coordinates_df, "Latitude", "Longitude")


def dedup_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the normalized shooting rows, preserving their original case."""
    return require_coords_shooting(spark, tables).drop("line_pos").distinct()


def sort_records(spark: SparkSession, tables: str) -> DataFrame:
    """Return the cleaned shooting rows with their rank in the sorted output."""
    df = SHOOTING_CLEANING_RULES.clean_sortable(
        read_table(spark, tables, "shooting_indexed")
    )
    return with_sort_rank(df, [cleaning.SORT_TEXT], "sort_rank").drop(
        cleaning.SORT_TEXT
    )


def sink_text(spark: SparkSession, tables: str) -> DataFrame:
    """Write the raw shooting lines to text files and read them back."""
    path = create_scratch_prefix(spark, "lines")
    write_lines(read_table(spark, tables, "shooting_raw").select("line"), path)
    return read_lines(spark, path)


def sink_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the quote histogram of the raw housing lines as a tab-separated report and read it back."""
    path = create_scratch_prefix(spark, "report")
    write_report(ragged.quote_histogram(drop_header_rows(spark, tables)), path)
    return read_report(spark, path)


def sink_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write one cleaned row per valid shooting line to CSV, keeping duplicates, and read the rows back."""
    path = create_scratch_prefix(spark, "rows")
    write_csv(
        SHOOTING_CLEANING_RULES.finish(
            SHOOTING_CLEANING_RULES.values(
                read_table(spark, tables, "shooting_indexed")
            )
        ),
        path,
    )
    return read_csv(spark, path, CLEANED_SHOOTING_SCHEMA)
