"""Lenient parsing of month/day/year dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicprep.functions.text import ColumnOrName, as_column, is_missing

EARLIEST_DATE = date(1600, 1, 1)
LATEST_DATE = date(9999, 12, 31)

_LENIENT_PATTERN = r"\A[ \t]*+[0-9]{1,4}/[0-9]{1,4}/[0-9]{4}(?![0-9])"
_STRICT_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _extract_date_parts(value: ColumnOrName) -> tuple[Column, Column, Column]:
    """Extract the raw month, day and year. All are null if the string does not start with a date."""
    value = as_column(value)
    date_text = F.when(value.rlike(_LENIENT_PATTERN), value)
    month_and_day = F.substring_index(date_text, "/", 2)
    month, day = (F.substring_index(month_and_day, "/", count) for count in (1, -1))
    year = F.substring(date_text, F.octet_length(month_and_day) + 2, 4)
    return month.cast("int"), day.cast("int"), year.cast("int")


def to_date(value: ColumnOrName) -> Column:
    """Parse a month/day/year string as a date. Invalid input returns null and never raises.

    Zero padding is optional and trailing text is ignored. Out-of-range months, then days, roll over,
    so ``02/30/2020`` is 1 March 2020. A result outside the years 1600 to 9999 is null.
    """
    month, day, year = _extract_date_parts(value)
    year_start = F.make_date(year, F.lit(1), F.lit(1))
    parsed_date = F.date_add(F.add_months(year_start, month - 1), day - 1)
    return F.when(
        parsed_date.between(date_literal(EARLIEST_DATE), date_literal(LATEST_DATE)),
        parsed_date,
    )


def date_literal(day: date | None) -> Column:
    """Return a date literal that does not depend on the process time zone."""
    return F.lit(day.isoformat() if day else None).cast("date")


def format_date(day: ColumnOrName) -> Column:
    """Format a date as ``MM/dd/yyyy`` to match the exports."""
    return F.date_format(day, "MM/dd/yyyy")


def classify_date_parse(value: ColumnOrName, parsed_date: ColumnOrName) -> Column:
    """Classify the outcome of parsing ``value`` as missing, unparsable, rolled, strict or lenient."""
    value = as_column(value)
    parsed_date = as_column(parsed_date)
    month, day, _ = _extract_date_parts(value)
    return (
        F.when(is_missing(value), "missing")
        .when(parsed_date.isNull(), "unparsable")
        .when((F.month(parsed_date) != month) | (F.day(parsed_date) != day), "rolled")
        .when(value.rlike(_STRICT_PATTERN), "strict")
        .otherwise("lenient")
    )
