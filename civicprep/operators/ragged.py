"""Operators for parsing ragged CSV lines into tables.

Spark's CSV reader cannot distinguish a short line from one with empty trailing fields, strips quotes
that profiling needs, and supports only one header per file. These operators preserve that information.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.fields import (
    flatten_quoted_field,
    split_on_commas,
    quote_segments,
    quoted_cut,
    starts_with_field,
)
from civicprep.functions.text import ColumnOrName, named
from civicprep.operators.projection import select_with_pushdown_barrier

INDEX = "INDEX"

# Lines without quotes have one segment, and lines with one non-trailing quoted section have three.
REPAIRABLE_SEGMENTS = (1, 3)


@dataclass(frozen=True)
class Layout:
    """The columns of a CSV line format, and whether splitting is quote-aware."""

    columns: tuple[str, ...]
    quoted: bool

    @property
    def width(self) -> int:
        """The number of fields in a complete line."""
        return len(self.columns)

    def position(self, column: str) -> int:
        """Return the zero-based index of a column."""
        return self.columns.index(column)

    def cut(self, line: ColumnOrName) -> Column:
        """Split a line into an array of fields."""
        return quoted_cut(line) if self.quoted else split_on_commas(line)

    def is_header(self, line: ColumnOrName = "line") -> Column:
        """Check whether a raw line starts with the name of the first column."""
        return starts_with_field(line, self.columns[0])


def drop_header_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Drop header lines wherever they occur in the input."""
    return lines.where(~layout.is_header())


def with_placeholder_index(lines: DataFrame) -> DataFrame:
    """Prepend a 0 index to each line, for jobs that expect an index field but never read it."""
    return lines.withColumn("line", F.concat(F.lit("0,"), "line"))


def parse_lines(
    lines: DataFrame, layout: Layout, *passthrough_columns: str
) -> DataFrame:
    """Parse lines into the layout's columns plus ``width``, the number of fields found.

    Missing fields are null, and extra fields are ignored.
    """
    split_df = select_with_pushdown_barrier(
        lines, *passthrough_columns, fields=layout.cut("line")
    )
    column_exprs = (
        f"get(fields, {position}) AS `{name}`"
        for position, name in enumerate(layout.columns)
    )
    return split_df.selectExpr(
        *passthrough_columns, *column_exprs, "size(fields) AS width"
    )


def drop_header_rows(parsed_df: DataFrame, column: str) -> DataFrame:
    """Drop parsed rows in which the value of ``column`` equals the column name."""
    return parsed_df.where(~named(column).eqNullSafe(column))


def filter_by_min_width(parsed_df: DataFrame, min_width: int) -> DataFrame:
    """Drop parsed rows that had fewer than ``min_width`` fields."""
    return parsed_df.where(F.col("width") >= min_width)


def quote_histogram(lines: DataFrame) -> DataFrame:
    """Count lines by their number of quote segments."""
    return lines.groupBy(quote_segments("line").alias("segments")).agg(
        F.count("*").alias("line_count")
    )


def filter_by_quote_segments(
    lines: DataFrame, allowed_counts: Collection[int]
) -> DataFrame:
    """Keep the lines whose number of quote segments is in ``allowed_counts``."""
    return lines.where(quote_segments("line").isin(*allowed_counts))


def repair_quotes(lines: DataFrame) -> DataFrame:
    """Make lines with one quoted section safe to split on every comma. Other lines are unchanged."""
    repaired = F.when(
        quote_segments("line") == 3, flatten_quoted_field("line")
    ).otherwise(F.col("line"))
    return lines.withColumn("line", repaired)
