"""Data profiling of raw, unvalidated numbered lines by field position."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.dates import format_date, to_date
from civicprep.functions.text import is_blank, is_missing, to_id
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.operators.ragged import Layout


def pad_fields(fields: Column, width: int) -> Column:
    """Right-pad ``fields`` with nulls to at least ``width`` elements."""
    padding = F.array_repeat(F.lit(None).cast("string"), width - F.size(fields))
    return F.when(F.size(fields) < width, F.concat(fields, padding)).otherwise(fields)


@dataclass(frozen=True)
class LineProfiler:
    """Profiler for numbered lines with a given layout.

    Attributes:
        layout: the columns of the lines; the first is the row number.
        date_column: the column whose range is reported.
        coordinate_columns: the latitude and longitude columns.
        status_column: the column whose distinct values are listed, if any.
        marker_is_coordinate: whether the coordinate audit accepts the string ``(null)`` as a coordinate.
        dates_in_headers: whether to include dates from lines that start like a header.
    """

    layout: Layout
    date_column: str
    coordinate_columns: tuple[str, str]
    status_column: str | None = None
    marker_is_coordinate: bool = False
    dates_in_headers: bool = False

    def null_counts(self, lines: DataFrame) -> DataFrame:
        """Count missing values per position, including fields absent from short lines. Zero counts are omitted."""
        fields_df = self._data_rows(lines).select(self._each_field())
        return null_report(
            fields_df.where(is_missing("value")).select(
                "position", F.lit(1).alias("missing")
            )
        )

    def date_range(self, lines: DataFrame) -> DataFrame:
        """Return the ``FirstDate`` and ``LastDate`` rows; both dates are null if no line has one."""
        return date_report(
            self.days(lines).select("day", "day").toDF("first_date", "last_date")
        )

    def days(self, lines: DataFrame) -> DataFrame:
        """Parse each line's date into ``day``, which is null if the line has none."""
        parsed_df = self.cut(lines) if self.dates_in_headers else self._data_rows(lines)
        return parsed_df.select(to_date(self._field(self.date_column)).alias("day"))

    def status_values(self, lines: DataFrame) -> DataFrame:
        """Return the distinct statuses, lowercased but untrimmed so that inconsistent spellings stay visible."""
        return status_report(
            self._data_rows(lines).select(
                F.lower(self._field(self.status_column)).alias("status")
            )
        )

    def missing_coordinates(self, lines: DataFrame) -> DataFrame:
        """Return the ``row_index`` of lines that lack a coordinate or look truncated right after the coordinates."""
        is_absent = is_blank if self.marker_is_coordinate else is_missing
        latitude, longitude = map(self._field, self.coordinate_columns)
        last_position = max(map(self.layout.position, self.coordinate_columns))
        trailing_text = F.array_join(
            F.slice("fields", last_position + 2, F.size("fields")), ""
        )
        invalid_df = self._data_rows(lines).where(
            is_absent(latitude) | is_absent(longitude) | (trailing_text == "")
        )
        return invalid_df.select(
            to_id(F.get("fields", 0), signed=True).alias("row_index")
        )

    def cut(self, lines: DataFrame) -> DataFrame:
        """Split each line into a ``fields`` array."""
        return select_with_pushdown_barrier(lines, fields=self.layout.cut("line"))

    def summarize(self, parsed_df: DataFrame) -> DataFrame:
        """Aggregate parsed lines, batch or streaming, into a summary for the null, date and status reports.

        A single aggregation produces one row per position and one per distinct status.
        """
        position = F.col("position")
        value = F.col("value")
        is_data = F.col("is_data")
        is_date_field = (position == self.layout.position(self.date_column)) & (
            is_data | F.lit(self.dates_in_headers)
        )
        is_status_field = F.lit(False)
        if self.status_column:
            is_status_field = (
                position == self.layout.position(self.status_column)
            ) & is_data
        is_missing_value = is_data & is_missing(value)
        fields_df = parsed_df.select("fields", self._is_data().alias("is_data")).select(
            "is_data", self._each_field()
        )
        relevant_df = fields_df.where(
            is_missing_value | is_date_field | is_status_field
        ).select(
            "position",
            F.lower(F.when(is_status_field, value)).alias("status"),
            is_missing_value.alias("missing"),
            to_date(F.when(is_date_field, value)).alias("day"),
        )
        return relevant_df.groupBy("position", "status").agg(
            F.count_if("missing").alias("missing"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )

    def _field(self, column: str) -> Column:
        return F.get("fields", self.layout.position(column))

    def _each_field(self) -> Column:
        return F.posexplode(pad_fields(F.col("fields"), self.layout.width)).alias(
            "position", "value"
        )

    def _is_data(self) -> Column:
        return F.get("fields", 0) != self.layout.columns[0]

    def _data_rows(self, lines: DataFrame) -> DataFrame:
        return self.cut(lines).where(self._is_data())


def null_report(summary: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for each position with missing values in a summary."""
    counts_df = (
        summary.where(F.col("missing") > 0)
        .groupBy("position")
        .agg(F.sum("missing").alias("null_count"))
    )
    return counts_df.select(
        F.concat(F.lit("Column"), "position").alias("column_name"), "null_count"
    )


def date_report(summary: DataFrame) -> DataFrame:
    """Return ``bound`` and ``date`` for the earliest and latest dates in a summary."""
    bounds_df = summary.agg(
        format_date(F.min("first_date")).alias("FirstDate"),
        format_date(F.max("last_date")).alias("LastDate"),
    )
    return bounds_df.unpivot([], ["FirstDate", "LastDate"], "bound", "date")


def status_report(summary: DataFrame) -> DataFrame:
    """Return the distinct non-null statuses in a summary as ``value``."""
    return summary.select(F.col("status").alias("value")).dropna().distinct()
