"""Tests that force the large-scale plans (salting, group slicing, cell subdivision) on the small edge-case tables."""

import pytest

from civicprep.catalog import QUERIES
from civicprep.operators import encoding, joins, ordered_groups, proximity
from civicprep.statements import render_statement
from tests.comparing import assert_matches_sql
from tests.running import started_ahead


@pytest.fixture(scope="module")
def check_as_if_large(request, spark, odd_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](session, odd_tables), render_statement(name), odd_tables
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(joins, "ROWS_PER_SALT", 2)
        patch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
        patch.setattr(ordered_groups, "MAX_GROUP_ROWS", 3)
        patch.setattr(proximity, "MAX_CELL_PLACES", 4)
        patch.setattr(encoding, "MAX_INLINE_CODES", 5)
        with started_ahead(request, check_query) as wait_for_case:
            yield wait_for_case


@pytest.mark.parametrize(
    "name",
    [
        "housing_line_fates",
        "rejoin_broken_records",
        "validate_violations",
        "unmapped_code_values",
        "fill_housing_coordinates",
        "double_entered_violations",
        "building_identity_groups",
        "violation_status_history",
        "update_column_changes",
        "shooting_postcodes",
        "shootings_near_buildings",
        "stream_clean_housing",
        "stream_reopen_alerts",
    ],
)
def test_large_scale_plan_matches_reference_sql(check_as_if_large, name):
    check_as_if_large(name=name)
