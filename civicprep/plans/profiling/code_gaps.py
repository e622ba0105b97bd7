"""Detection of values that have no mapping in the code tables."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions.text import null_if_missing
from civicprep.operators.encoding import Codes
from civicprep.plans.codes import CLASS_CODES, FLAG_CODES, MURDER_CODES


def _find_unmapped_values(
    df: DataFrame, column: str, codes: Codes, *passthrough_columns: str
) -> DataFrame:
    values = df.select(*passthrough_columns, null_if_missing(column).alias("value"))
    unmapped = (
        replace(codes, default=None)
        .encode(values, "value", into="code")
        .where(F.isnull("code"))
    )
    return unmapped.select(
        *passthrough_columns,
        F.lit(column).alias("column_name"),
        F.lower("value").alias("value"),
        F.lit(codes.default).alias("default_code"),
    )


def count_unmapped_values(
    violations: DataFrame, shootings: DataFrame, severities: Codes
) -> DataFrame:
    """Count violations and victims for each value that silently falls back to its column's default code.

    Mapped values are filtered out during the scan, so only the few unmapped ones are shuffled.
    """
    codes_by_column = {
        "violation_class": CLASS_CODES,
        "current_status": severities,
        "violation_status": FLAG_CODES,
        "rent_impairing": FLAG_CODES,
    }
    unmapped_dfs = (
        _find_unmapped_values(violations, column, codes, "violation_id")
        for column, codes in codes_by_column.items()
    )
    housing_unmapped = (
        reduce(DataFrame.union, unmapped_dfs).distinct().drop("violation_id")
    )
    unmapped = housing_unmapped.union(
        _find_unmapped_values(shootings, "statistical_murder_flag", MURDER_CODES)
    )
    counts = unmapped.groupBy("column_name", "value", "default_code").agg(
        F.count("*").alias("value_count")
    )
    return counts.select("column_name", "value", "value_count", "default_code")
