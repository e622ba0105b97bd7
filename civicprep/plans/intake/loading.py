"""Load the raw exports into tables with named columns."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.functions.fields import (
    has_well_formed_fields,
    is_well_formed,
    quoted_cut,
    unwrap,
)
from civicprep.functions.text import null_if_missing, to_id
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.operators.ragged import Layout, drop_header_lines
from civicprep.plans.exports import RAW_HOUSING, RAW_SHOOTING
from civicprep.sources.lines import read_delivery
from civicprep.sources.tables import (
    SHOOTING_COLUMNS,
    VIOLATION_COLUMNS,
    VIOLATION_ID_COLUMNS,
    write_table,
    write_tables,
)


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a ``fields`` array, preserving enclosing quotes."""
    return select_with_pushdown_barrier(lines, "*", fields=quoted_cut("line"))


def csv_error_reason(layout: Layout) -> Column:
    """Validate ``line`` and ``fields`` as strict CSV of the layout's width; return the error, or null if valid."""
    return (
        F.when(~is_well_formed("line"), "malformed_quotes")
        .when(F.size("fields") < layout.width, "too_few_fields")
        .when(F.size("fields") > layout.width, "too_many_fields")
    )


def _named_fields(
    column_names: Sequence[str], id_columns: Collection[str]
) -> list[Column]:
    fields = {
        name: F.get("fields", position) for position, name in enumerate(column_names)
    }
    return [
        (to_id(field) if name in id_columns else field).alias(name)
        for name, field in fields.items()
    ]


def parse_housing(delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the non-header lines, returning violation rows and rejected lines with a ``reason``.

    Lines are filtered before being split into fields, so each is split only in its own branch.
    """
    lines = drop_header_lines(delivery, RAW_HOUSING)
    has_id = to_id(unwrap(F.substring_index("line", ",", 1))).isNotNull()
    is_valid = has_id & has_well_formed_fields("line", RAW_HOUSING.width)
    values = F.transform(F.transform("fields", unwrap), null_if_missing)
    accepted = with_fields(lines.where(is_valid)).withColumn("fields", values)
    reason = F.coalesce(csv_error_reason(RAW_HOUSING), F.lit("bad_violation_id"))
    return (
        accepted.select(
            "line_pos", *_named_fields(VIOLATION_COLUMNS, VIOLATION_ID_COLUMNS)
        ),
        with_fields(lines.where(~is_valid)).select(
            "file_name", "line_pos", reason.alias("reason"), "line"
        ),
    )


def parse_shooting(delivery: DataFrame) -> DataFrame:
    """Parse every non-header line into a row regardless of its field count, which is recorded in ``width``."""
    lines = with_fields(
        drop_header_lines(delivery, RAW_SHOOTING).select("line_pos", "line")
    )
    lines = lines.withColumn("fields", F.transform("fields", unwrap))
    return lines.select(
        "line_pos",
        F.size("fields").alias("width"),
        *_named_fields(SHOOTING_COLUMNS, ["incident_key"]),
    )


def run_load_housing(spark: SparkSession, source: str, prefix: str) -> DataFrame:
    """Write well-formed housing lines to ``<prefix>_table`` and the others to ``<prefix>_quarantine``."""
    accepted, rejected = parse_housing(read_delivery(spark, source))
    return write_tables(
        {f"{prefix}_table": accepted, f"{prefix}_quarantine": rejected}
    )[0]


def run_load_shooting(spark: SparkSession, source: str, prefix: str) -> DataFrame:
    """Parse every shooting line into columns and write the result to ``<prefix>_table``."""
    return write_table(parse_shooting(read_delivery(spark, source)), f"{prefix}_table")
