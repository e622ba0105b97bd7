"""Column-level cleaning transformations and a configurable pipeline that chains them."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.fields import join_fields, strip_quotes_and_commas
from civicprep.functions.text import NULL_TEXT, is_blank, is_missing, named
from civicprep.operators.encoding import Codes
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.operators.ragged import (
    Layout,
    drop_header_rows,
    filter_by_min_width,
    parse_lines,
)

SORT_TEXT = "sort_text"


def _transform_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: transform(named(name)) for name in columns})


def mark_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize all missing values to ``(null)``. Other values are left unchanged, including their whitespace."""
    return _transform_columns(
        df, columns, lambda value: F.when(is_blank(value), NULL_TEXT).otherwise(value)
    )


def markers_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the ``(null)`` marker with null."""
    return _transform_columns(
        df, columns, lambda value: F.when(value != NULL_TEXT, value)
    )


def strip_punctuation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove surrounding quotes and all commas, so that values can be written as unquoted CSV."""
    return _transform_columns(df, columns, strip_quotes_and_commas)


def lowercase(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert values to lowercase."""
    return _transform_columns(df, columns, F.lower)


def all_present(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when no column is missing. ``(null)`` is matched case-insensitively."""
    return reduce(
        and_, (~is_missing(F.lower(named(name))) for name in columns), F.lit(True)
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of the given columns."""
    return df.where(all_present(columns))


def with_point(
    df: DataFrame, first_col: str, second_col: str, output_col: str = "POINT"
) -> DataFrame:
    """Add a ``POINT (<first_col> <second_col>)`` column. Coordinates stay strings to preserve their exact digits."""
    return df.withColumn(
        output_col,
        F.concat(F.lit("POINT ("), first_col, F.lit(" "), second_col, F.lit(")")),
    )


@dataclass(frozen=True)
class CleaningConfig:
    """Cleaning rules for one format of numbered lines. Use ``dataclasses.replace`` to override a rule.

    Attributes:
        layout: the column layout of the input lines.
        columns: the columns to keep, in output order.
        codes: the code table for each encoded output column; the others remain strings.
        required: the columns that must have a value for a row to be kept.
        point: the two coordinate columns to combine into a trailing ``POINT`` column, if any.
        sort_suffix: the suffix appended to each row's sort key.
    """

    layout: Layout
    columns: tuple[str, ...]
    codes: Mapping[str, Codes]
    required: tuple[str, ...]
    point: tuple[str, str] | None = None
    sort_suffix: str = ""

    @property
    def text_columns(self) -> list[str]:
        """The output columns that are not encoded."""
        return [name for name in self.columns if name not in self.codes]

    def clean(self, lines: DataFrame) -> DataFrame:
        """Clean numbered lines in one scan and one shuffle, with map-side deduplication before the shuffle.

        Rows are deduplicated before lowercasing, so rows that differ only in case appear as duplicates.
        """
        return self.finish(self.values(lines).distinct())

    def clean_sortable(self, lines: DataFrame) -> DataFrame:
        """Clean numbered lines and add the unique ``sort_text`` key used to order deliveries."""
        return self.finish(
            self.values(lines).distinct().withColumn(SORT_TEXT, self.sort_text())
        )

    def whole_rows(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        """Parse lines into columns, dropping headers and lines with too few fields."""
        rows = drop_header_rows(
            parse_lines(lines, self.layout, *extra_cols), self.layout.columns[0]
        )
        return filter_by_min_width(rows, self.layout.width)

    def tidy(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the configured columns from parsed rows and encode or normalize each. No rows are dropped."""
        rows = df.select(*extra_cols, *self.columns)
        for name, codes in self.codes.items():
            rows = codes.encode(rows, name)
        return select_with_pushdown_barrier(
            strip_punctuation(mark_missing(rows, self.text_columns), self.text_columns),
            "*",
        )

    def values(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the normalized values of each valid line, which form its deduplication key."""
        return drop_incomplete_rows(
            self.tidy(self.whole_rows(lines, *extra_cols), *extra_cols), self.required
        )

    def sort_text(self) -> Column:
        """Concatenate a row's normalized values into a sort key."""
        return F.concat(join_fields(self.columns), F.lit(self.sort_suffix))

    def finish(self, df: DataFrame) -> DataFrame:
        """Format normalized rows for output: lowercase strings, restore nulls, and add the point if configured."""
        rows = markers_to_null(lowercase(df, self.text_columns), self.text_columns)
        return with_point(rows, *self.point) if self.point else rows
