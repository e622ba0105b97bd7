"""Tests for column profiling on tables other than the housing and shooting exports."""

from datetime import date

from civicprep.frames import create_small_dataframe
from civicprep.operators.column_stats import (
    ColumnSet,
    describe_text,
    describe_typed,
    infer_types,
)
from civicprep.plans.profiling.sparse_columns import write_pruned_tables
from civicprep.session import temporary_settings
from tests.comparing import assert_rows_equal


def test_profiles_any_type_and_ignores_session_time_zone(spark):
    df = spark.sql("""
        SELECT * FROM VALUES
            (timestamp'1969-12-31 23:59:59Z', date'2020-02-29', 1.50, array(1), named_struct('a b', 1), X'00'),
            (timestamp'2024-01-01 00:00:00Z', NULL, 1.5, array(1), NULL, X'')
        AS t(instant, day, price, list, nested, bytes)
        """)
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        assert_rows_equal(
            describe_typed({"t": df}).drop("table_name", "row_count"),
            [
                ("instant", 0, 2, date(1969, 12, 31), date(2024, 1, 1)),
                ("day", 1, 1, date(2020, 2, 29), date(2020, 2, 29)),
                ("price", 0, 1, None, None),
                ("list", 0, 1, None, None),
                ("nested", 1, 1, None, None),
                ("bytes", 0, 2, None, None),
            ],
        )


def test_supports_column_names_with_dots_and_spaces(spark):
    df = create_small_dataframe(
        spark, [("é😀", 1), (" ", 2)], "text string, n int"
    ).toDF("no. of `rooms`", "n")
    profile_df = describe_text(ColumnSet({"numbers only": spark.range(3), "t": df}))
    assert_rows_equal(
        profile_df, [("t", "no. of `rooms`", 2, 1, 1, "é😀", "é😀", 2, 2, 2.0)]
    )


def test_inferred_type_must_match_95_percent_of_values(spark):
    rows = [("7", "7", "007", "1.5", " False ")] * 18 + [
        ("-0", "x", "007", "2", "N"),
        ("x", "x", "1", "x", "falsest"),
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "just string, short string, zeros string, mixed string, flag string",
    )
    assert_rows_equal(
        infer_types(ColumnSet({"t": df})).select("column_name", "inferred_type"),
        [
            ("just", "integer"),
            ("short", "text"),
            ("zeros", "text"),
            ("mixed", "decimal"),
            ("flag", "boolean"),
        ],
    )


def test_pruned_tables_are_deduplicated_on_retained_columns(spark, tmp_path):
    rows = [(i, "aA"[i % 2], "x") for i in range(18)] + [
        (18, "a", ""),
        (19, "(null)", None),
    ]
    df = create_small_dataframe(spark, rows, "id int, full string, sparse string")
    decisions_df = write_pruned_tables(
        {"some": df, "none": df.drop("full")}, str(tmp_path)
    )
    assert_rows_equal(
        decisions_df,
        [
            ("some", "full", 0.05, True, 3),
            ("some", "sparse", 0.1, False, 3),
            ("none", "sparse", 0.1, False, 0),
        ],
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/some"), [("a",), ("A",), (None,)])
