"""Column expressions for missing values, labels and numbers in exported text."""

import json
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

NULL_TEXT = "(null)"
NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?+"

# Padding characters are the space and all control characters below it (0x00-0x20).
_PADDING = "".join(map(chr, range(ord(" ") + 1)))
_PADDING_PATTERN = r"[\x00-\x20]*+"


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal. Passing it as JSON takes one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _has_leading_padding(value: Column) -> Column:
    return value < "!"


def trim(value: ColumnOrName) -> Column:
    """Remove leading and trailing spaces and control characters."""
    value = as_column(value)
    # Trimming by a character set is slow; checking the first and last bytes skips it for most values.
    has_trailing_padding = F.substring(value.cast("binary"), -1, 1) < F.lit(b"!")
    return F.when(
        _has_leading_padding(value) | has_trailing_padding,
        F.btrim(value, F.lit(_PADDING)),
    ).otherwise(value)


def is_blank(value: ColumnOrName) -> Column:
    """Return whether the value is null, empty or only padding."""
    value = as_column(value)
    return value.isNull() | (
        _has_leading_padding(value) & (F.btrim(value, F.lit(_PADDING)) == "")
    )


def is_missing(value: ColumnOrName) -> Column:
    """Return whether the value is blank or exactly the exports' ``(null)`` marker."""
    value = as_column(value)
    return is_blank(value) | (value == NULL_TEXT)


def null_if_missing(value: ColumnOrName) -> Column:
    """Replace missing values with null, leaving other values unchanged."""
    return F.when(~is_missing(value), as_column(value))


def label(value: ColumnOrName) -> Column:
    """Trim and lowercase the value for grouping and comparison. Missing values become null."""
    return F.when(~is_missing(value), F.lower(trim(value)))


def to_number(value: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. Return null for exponents, ``NaN`` and thousands separators."""
    value = as_column(value)
    is_plain_decimal = value.rlike(
        rf"\A{_PADDING_PATTERN}{NUMBER_PATTERN}{_PADDING_PATTERN}\z"
    )
    return F.when(is_plain_decimal, value).cast("double")


def to_id(value: ColumnOrName, signed: bool = False) -> Column:
    """Parse an ID of 1 to 18 digits, which always fits in a bigint. Return null for padded or invalid input."""
    value = as_column(value)
    sign_pattern = "[+-]?" if signed else ""
    return F.when(value.rlike(rf"\A{sign_pattern}[0-9]{{1,18}}\z"), value).cast(
        "bigint"
    )


def remove_substring(value: ColumnOrName, substring: str) -> Column:
    """Remove every occurrence of ``substring`` from the value."""
    return F.replace(value, F.lit(substring))


def shape(value: ColumnOrName) -> Column:
    """Return the value's format mask: digits become ``9``, ASCII letters become ``A``, the rest is unchanged."""
    return F.translate(
        value,
        string.digits + string.ascii_letters,
        "9" * len(string.digits) + "A" * len(string.ascii_letters),
    )
