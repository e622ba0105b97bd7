"""Tests for the valid and quarantined violation tables and the shuffle needed to write them."""

import re

from pyspark.sql import functions as F

from civicprep.operators.projection import distinct_text_rows
from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.quality.validation import publish_validated, with_failed_rules
from civicprep.session import temporary_settings
from civicprep.sources.tables import (
    VIOLATION_ID_COLUMNS,
    VIOLATION_TEXT_COLUMNS,
    read_tables,
)
from tests.building import BYTE_ORDER_MARK, EDGE_CASE_STRINGS, table
from tests.comparing import assert_rows_equal, get_executed_plan


def as_bytes(violations_df):
    return violations_df.select(
        *VIOLATION_ID_COLUMNS, *map(F.hex, VIOLATION_TEXT_COLUMNS)
    )


def test_text_columns_are_shuffled_once_as_a_single_field(spark, odd_tables):
    violations_df, areas_df = read_tables(
        spark, odd_tables, "violations", "postcode_areas"
    )
    validated_df = with_failed_rules(violations_df, areas_df, SEVERITY_CODES)
    (shuffle_keys,) = re.findall(
        r"\bExchange hashpartitioning\((.*?)\)", get_executed_plan(validated_df)
    )
    assert not set(re.findall(r"(\w+)#", shuffle_keys)) & set(VIOLATION_TEXT_COLUMNS)
    with temporary_settings(spark, {"spark.sql.debug.maxToStringFields": "99"}):
        assert (
            validated_df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("from_json")
            == 1
        )


def test_every_distinct_row_is_written_once_and_unchanged(spark, odd_tables, tmp_path):
    violations_df, areas_df = read_tables(
        spark, odd_tables, "violations", "postcode_areas"
    )
    # Synthetic edge cases: null or duplicate IDs, JSON-like strings and invalid UTF-8 bytes.
    texts = (
        *EDGE_CASE_STRINGS,
        "null",
        '["a",null]',
        "\\u0041",
        "a\r\nb",
        BYTE_ORDER_MARK,
    )
    edge_df = table(
        spark,
        "violations",
        ({"violation_id": key, "story": text} for key in (None, 1) for text in texts),
    )
    for story, block in (("FF", "41"), ("FE", "41"), ("C3", "A9")):
        corrupt_cols = {
            "story": F.unhex(F.lit(story)).cast("string"),
            "block": F.unhex(F.lit(block)).cast("string"),
        }
        violations_df = violations_df.unionByName(edge_df).unionByName(
            edge_df.withColumns(corrupt_cols)
        )
    written_df = publish_validated(
        violations_df, areas_df, SEVERITY_CODES, f"{tmp_path}/checked"
    )
    assert written_df.columns == [*violations_df.columns, "broken_rules", "verdict"]
    assert_rows_equal(
        as_bytes(written_df), as_bytes(violations_df.distinct()).collect()
    )
    assert publish_validated(
        violations_df.limit(0), areas_df, SEVERITY_CODES, f"{tmp_path}/none"
    ).isEmpty()


def test_each_matching_postcode_row_produces_a_validation_result(spark):
    violations_df = table(
        spark,
        "violations",
        [{"violation_id": 1, "postcode": "10001", "borough": "North"}] * 2,
    )
    area_rows = (
        {"postcode": "10001", "borough": borough}
        for borough in ("North", "North", "South")
    )
    validated_df = with_failed_rules(
        violations_df, table(spark, "postcode_areas", area_rows), SEVERITY_CODES
    )
    assert_rows_equal(
        validated_df.select(F.array_contains("broken_rules", "wrong_borough")),
        [(False,), (False,), (True,)],
    )


def test_very_long_string_is_not_truncated(spark):
    df = spark.range(1).select(
        F.repeat(F.col("id").cast("string"), 21_000_000).alias("text")
    )
    assert_rows_equal(distinct_text_rows(df).select(F.length("text")), [(21_000_000,)])
