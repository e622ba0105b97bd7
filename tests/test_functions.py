"""Tests comparing column expressions with pure-Python reference implementations."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.functions import dates, fields, geo, text
from civicprep.operators import encoding
from civicprep.plans.codes import CLASS_CODES, FLAG_CODES, MURDER_CODES, SEVERITY_CODES
from civicprep.session import temporary_settings
from civicprep.sources.tables import read_table
from tests import by_hand
from tests.building import (
    EXTREME_DATES,
    EDGE_CASE_DATES,
    EDGE_CASE_NUMBERS,
    EDGE_CASE_STRINGS,
)
from tests.comparing import assert_rows_equal

VALUES = [
    *EDGE_CASE_STRINGS,
    *EDGE_CASE_DATES,
    *EXTREME_DATES,
    *EDGE_CASE_NUMBERS,
    "ΟΔΟΣ İ",
    "x\N{NO-BREAK SPACE}",
    "a\x1f",
    "!",
    "\x015\x02",
]
SHORT_LINES = [
    "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
]


def apply_column_function(spark, function, values) -> dict:
    df = create_small_dataframe(
        spark, [(value,) for value in values], "value string"
    ).repartition(2)
    return dict(df.select("value", function("value")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", [text.label, text.to_number, dates.to_date])
def test_value_parsing_matches_reference(spark, function, ansi):
    expected = {value: getattr(by_hand, function.__name__)(value) for value in VALUES}
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_column_function(spark, function, VALUES) == expected


@pytest.mark.parametrize(
    "function", [fields.quoted_cut, fields.quote_segments, fields.is_well_formed]
)
def test_csv_parsing_matches_reference_on_all_short_lines(spark, function):
    expected = {line: getattr(by_hand, function.__name__)(line) for line in SHORT_LINES}
    assert apply_column_function(spark, function, SHORT_LINES) == expected


def test_very_long_lines_do_not_cause_stack_overflow(spark):
    many_fields = ",".join(['"a,""b"""'] * 100_000)
    many_quotes = '"' * 400_000 + ',x,"y"'
    lines = [many_fields, many_quotes]
    assert apply_column_function(
        spark, lambda line: F.size(fields.quoted_cut(line)), lines
    ) == {many_fields: 100_000, many_quotes: 3}
    assert all(apply_column_function(spark, fields.is_well_formed, lines).values())
    assert apply_column_function(spark, fields.quote_segments, lines) == {
        line: by_hand.count_quote_segments(line) for line in lines
    }


def test_dates_roll_over_months_then_days(spark):
    expected = {
        "02/30/2020": date(2020, 3, 1),
        "13/00/2020": date(2020, 12, 31),
        "12/32/2023": date(2024, 1, 1),
    }
    assert apply_column_function(spark, dates.to_date, expected) == expected


def test_classify_date_parse(spark):
    expected = {
        " ": "missing",
        "1/2/20": "unparsable",
        "02/29/2021": "rolled",
        "1/367/2020": "rolled",
        "02/29/2020": "strict",
        "2/29/2020": "lenient",
        "02/29/2020 ": "lenient",
    }
    assert (
        apply_column_function(
            spark,
            lambda value: dates.classify_date_parse(value, dates.to_date(value)),
            expected,
        )
        == expected
    )


def test_to_id_rejects_whitespace_and_bigint_overflow(spark):
    expected = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        " 7": None,
        "-7": None,
        "7\N{LINE SEPARATOR}": None,
    }
    assert apply_column_function(spark, text.to_id, expected) == expected
    assert apply_column_function(
        spark, lambda value: text.to_id(value, signed=True), ["-7", "+7"]
    ) == {"-7": -7, "+7": 7}


def test_wkt_point_is_parsed_longitude_first(spark):
    expected = {
        " Point (-73.9 40.7)": (40.7, -73.9),
        "POINT (40.7 -73.9)": None,
        "POINT (-73.9  40.7)": None,
    }
    assert apply_column_function(spark, geo.point_to_place, expected) == expected


def test_code_tables(spark):
    for code_table, expected in (
        (CLASS_CODES, {" c ": 3, "A": 1, "I": 0, None: 0}),
        (FLAG_CODES, {"Open": 1, "Y": 1, "close": 0, "n": 0, "Closed": -1, "": -1}),
        (MURDER_CODES, {"TRUE": 1, "false": 0, " true": 2, '"true"': 2, "Y": 2}),
        (
            SEVERITY_CODES,
            {
                f"\t{status.upper()}\t": code
                for status, code in SEVERITY_CODES.codes.items()
            },
        ),
    ):
        assert apply_column_function(spark, code_table.code, expected) == expected


def test_built_in_severities_match_stored_table(spark, data_dir):
    assert_rows_equal(
        read_table(spark, str(data_dir / "sf0.001"), "status_codes"),
        SEVERITY_CODES.codes.items(),
    )


@pytest.mark.parametrize("entries", [0, 3, encoding.MAX_INLINE_CODES + 1])
def test_load_codes_handles_any_table_size(spark, entries):
    code_table = encoding.load_codes(
        spark.range(entries).selectExpr("concat('s', id)", "int(id)"), default=-1
    )
    values_df = create_small_dataframe(
        spark, [(" S2",), ("other",), (None,)], "value string"
    )
    assert isinstance(code_table, encoding.JoinedCodeTable) == (
        entries > encoding.MAX_INLINE_CODES
    )
    assert_rows_equal(
        code_table.encode(values_df, "value", into="code"),
        [(" S2", 2 if entries else -1), ("other", -1), (None, -1)],
    )
