"""Column expressions for splitting, validating and repairing CSV lines.

No pattern backtracks, so lines of any length are processed in linear time and constant stack space.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicprep.functions.text import (
    NULL_TEXT,
    ColumnOrName,
    as_column,
    remove_substring,
)

# Each run of quoted segments must span a whole field; an escaped quote ("") matches as two adjacent segments.
_WELL_FORMED_LINE_PATTERN = r'\A(?>[^"]*)(?>(?<![^,])(?>"[^"]*")++(?![^,])[^"]*)*+\z'
_STRICT_FIELD_PATTERN = r'(?>(?>"[^"]*")++|[^",]*+)'


def has_unbalanced_quotes(line: ColumnOrName) -> Column:
    """Return whether the line contains an odd number of quotes."""
    return (
        F.octet_length(line) - F.octet_length(remove_substring(line, '"'))
    ).bitwiseAND(1) == 1


def split_on_commas(line: ColumnOrName) -> Column:
    """Split on every comma, keeping empty fields."""
    return F.split(line, ",")


def quoted_cut(line: ColumnOrName) -> Column:
    """Split on each comma followed by an even number of quotes. Quotes are preserved in the fields."""

    def mark_delimiters(segment: Column, quotes_after: Column) -> Column:
        # A newline is a safe temporary delimiter because a line never contains one.
        return F.when(
            quotes_after % 2 == 0, F.replace(segment, F.lit(","), F.lit("\n"))
        ).otherwise(segment)

    segments = F.reverse(F.transform(F.reverse(F.split(line, '"')), mark_delimiters))
    return F.split(F.array_join(segments, '"'), "\n")


def is_well_formed(line: ColumnOrName) -> Column:
    """Return whether every field either has no quotes or is quoted with its inner quotes doubled."""
    return as_column(line).rlike(_WELL_FORMED_LINE_PATTERN)


def has_well_formed_fields(line: ColumnOrName, field_count: int) -> Column:
    """Return whether the line is well formed and has exactly ``field_count`` fields, without splitting it."""
    return as_column(line).rlike(
        rf"\A(?>{_STRICT_FIELD_PATTERN},){{{field_count - 1}}}{_STRICT_FIELD_PATTERN}\z"
    )


def unwrap(field: ColumnOrName) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes. Other fields are unchanged."""
    field = as_column(field)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def strip_quotes_and_commas(field: ColumnOrName) -> Column:
    """Remove one leading quote, one trailing quote and all commas: ``"1,006,343"`` becomes ``1006343``."""
    field = as_column(field)
    return remove_substring(
        F.when(field.contains('"'), F.regexp_replace(field, r'\A"|"\z', "")).otherwise(
            field
        ),
        ",",
    )


def starts_with_field(line: ColumnOrName, text: str) -> Column:
    """Return whether the text before the line's first comma or quote is exactly ``text``."""
    line = as_column(line)
    return (line == text) | line.startswith(text + ",") | line.startswith(text + '"')


def quote_segments(line: ColumnOrName) -> Column:
    """Count the quote-delimited segments in a line, ignoring trailing empty segments.

    An empty line has one segment, and a line containing only quotes has none.
    """
    line = as_column(line)
    stripped_line = F.when(
        line.endswith('"'), F.regexp_replace(line, r'(?<!")"++\z', "")
    ).otherwise(line)
    quote_count = F.octet_length(stripped_line) - F.octet_length(
        remove_substring(line, '"')
    )
    return F.when(line == "", 1).when(stripped_line == "", 0).otherwise(quote_count + 1)


def flatten_quoted_field(line: ColumnOrName) -> Column:
    """Remove the quotes, and the commas between them, from a three-segment line."""

    def strip_quoted_commas(segment: Column, quotes_before: Column) -> Column:
        return F.when(quotes_before == 1, remove_substring(segment, ",")).otherwise(
            segment
        )

    return F.array_join(F.transform(F.split(line, '"'), strip_quoted_commas), "")


def join_fields(values: Iterable[ColumnOrName]) -> Column:
    """Join values with commas, unquoted, writing null as the ``(null)`` marker."""
    null_marker = F.lit(NULL_TEXT)
    return F.concat_ws(
        ",",
        *(F.coalesce(as_column(value).cast("string"), null_marker) for value in values),
    )
