"""Column profiling queries over a folder of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.functions.text import label
from civicprep.operators import column_stats, sketches
from civicprep.operators.column_stats import ColumnSet
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.codes import load_severity_codes
from civicprep.plans.profiling.code_gaps import count_unmapped_values
from civicprep.plans.profiling.sparse_columns import (
    MAX_MISSING_SHARE,
    write_pruned_tables,
)
from civicprep.plans.records import ADDRESS_COLUMNS, deduplicate_violations
from civicprep.sources.folders import create_scratch_folder
from civicprep.sources.tables import VIOLATION_TEXT_COLUMNS, read_table, read_tables

PARSED_TABLES = ("violations", "shootings")
TYPED_TABLES = ("orders", "lineitem", "events")
FORMATTED_COLUMNS = (
    "house_number",
    "postcode",
    "apartment",
    "inspection_date",
    "latitude",
    "longitude",
)
RELATED_COLUMNS = (
    "boro_id",
    "borough",
    "street_name",
    "street_code",
    "postcode",
    "neighborhood",
    "order_number",
    "violation_class",
    "current_status_id",
    "current_status",
    "violation_status",
)


def _read_tables_by_name(
    spark: SparkSession, tables: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables, name) for name in names}


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute missing and distinct counts, min and max values, and lengths for every text column."""
    return column_stats.describe_text(
        ColumnSet(_read_tables_by_name(spark, tables, *PARSED_TABLES))
    )


def top_values_per_column(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent values of every text column, as a basis for code tables."""
    return column_stats.top_labels(
        ColumnSet(_read_tables_by_name(spark, tables, *PARSED_TABLES))
    )


def infer_column_types(spark: SparkSession, tables: str) -> DataFrame:
    """Infer a data type for every text column from all of its values."""
    return column_stats.infer_types(
        ColumnSet(_read_tables_by_name(spark, tables, *PARSED_TABLES))
    )


def value_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Count the format patterns of addresses, dates and coordinates, to reveal unusual formats."""
    columns = ColumnSet(
        {
            "violations": read_table(spark, tables, "violations").select(
                *FORMATTED_COLUMNS
            )
        }
    )
    return column_stats.value_shapes(columns).drop("table_name")


def date_quality_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the values in each date column that parse strictly, only leniently, with rollover or not at all."""
    parsed_dfs = _read_tables_by_name(spark, tables, *PARSED_TABLES)
    date_columns = {
        name: [column for column in df.columns if column.endswith("_date")]
        for name, df in parsed_dfs.items()
    }
    return column_stats.audit_dates(ColumnSet(parsed_dfs, date_columns)).drop(
        "table_name"
    )


def missing_patterns(spark: SparkSession, tables: str) -> DataFrame:
    """Report which housing columns have missing values in the same rows."""
    return column_stats.missing_patterns(read_table(spark, tables, "violations"))


def missing_share_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each shooting column's missing rate by year, to reveal columns that were not always collected."""
    shootings = read_table(spark, tables, "shootings")
    return column_stats.missing_rates_by(
        shootings, "occur_year", F.year(to_date("occur_date"))
    )


def column_dependencies(spark: SparkSession, tables: str) -> DataFrame:
    """Measure approximate functional dependencies between housing columns, for redundancy and consistency checks."""
    labels = deduplicate_violations(
        read_table(spark, tables, "violations"),
        **{name: label(name) for name in RELATED_COLUMNS}
    )
    return column_stats.profile_dependencies(labels.drop("violation_id"))


def unmapped_code_values(spark: SparkSession, tables: str) -> DataFrame:
    """Count the values that are missing from the code tables and silently fall back to the default code."""
    return count_unmapped_values(
        *read_tables(spark, tables, *PARSED_TABLES), load_severity_codes(spark, tables)
    )


def profile_typed_tables(
    spark: SparkSession, tables: str, names: Sequence[str] = TYPED_TABLES
) -> DataFrame:
    """Profile the missing values, distinct values and date ranges of typed tables."""
    return column_stats.describe_typed(_read_tables_by_name(spark, tables, *names))


def drop_sparse_columns(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_share: float = MAX_MISSING_SHARE,
) -> DataFrame:
    """Report which text columns are complete enough to keep, and write the pruned tables under ``output``."""
    parsed_dfs = _read_tables_by_name(spark, tables, *PARSED_TABLES)
    return write_pruned_tables(
        parsed_dfs, output or create_scratch_folder(spark, "narrowed"), max_share
    )


def approx_distinct_per_column(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct count of every housing column, per inspection year and overall."""
    period = F.coalesce(
        F.year(to_date("inspection_date")).cast("string"), F.lit("undated")
    )
    return sketches.estimate_distinct_labels(
        read_table(spark, tables, "violations"), VIOLATION_TEXT_COLUMNS, period
    )


def frequent_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Return the addresses that account for at least 0.1% of the housing rows, with estimated row counts."""
    addresses = select_with_pushdown_barrier(
        read_table(spark, tables, "violations"),
        **{name: label(name) for name in ADDRESS_COLUMNS}
    )
    return sketches.find_frequent_rows(
        addresses.dropna(), min_share=0.001, tolerance=0.0005
    )
