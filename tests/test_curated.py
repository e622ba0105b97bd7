"""Tests comparing the curated table with its cleaning steps run sequentially in DuckDB. Inline rows are synthetic."""

from datetime import datetime

import duckdb
import pytest

from civicprep.operators import joins
from civicprep.plans.quality.queries import publish_curated_violations
from civicprep.statements import render_statement
from tests import by_hand
from tests.building import write_input_tables
from tests.comparing import assert_rows_equal

STANDARDIZED_STREETS_SQL = f"""
SELECT v.* REPLACE (coalesce(standard, street_name) AS street_name)
FROM violations AS v
LEFT JOIN names ON district = ({render_statement("label", "borough")}) AND street = ({render_statement("label", "street_name")})
"""
RESOLVED_BUILDINGS_SQL = f"""
SELECT v.* REPLACE (group_id AS building_id)
FROM violations AS v LEFT JOIN ({render_statement("building_identity_groups")}) AS g ON v.building_id = g.building_id
"""
DEDUPLICATED_AND_GEOCODED_SQL = f"""
SELECT typed.* EXCLUDE (latitude, longitude), filled.latitude, filled.longitude, source, coalesce(group_size, 1)
FROM ({render_statement("typed_violations")}) AS typed
JOIN ({render_statement("fill_housing_coordinates")}) AS filled USING (violation_id)
LEFT JOIN ({render_statement("double_entered_violations")}) USING (violation_id)
WHERE coalesce(first_violation_id, violation_id) = violation_id
"""


def compute_expected_curated_rows(tables_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in ("violations", "violation_updates", "status_codes"):
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create(name)
        connection.execute(
            f"CREATE OR REPLACE TABLE violations AS {render_statement('merge_violation_updates')}"
        )
        street_rows = connection.sql(
            "SELECT violation_id, borough, street_name FROM violations"
        ).fetchall()
        connection.execute(
            "CREATE TABLE names (district TEXT, street TEXT, uses BIGINT, standard TEXT)"
        )
        connection.executemany(
            "INSERT INTO names VALUES (?, ?, ?, ?)", by_hand.standard_names(street_rows)
        )
        for cleaning_sql in (STANDARDIZED_STREETS_SQL, RESOLVED_BUILDINGS_SQL):
            connection.execute(f"CREATE OR REPLACE TABLE violations AS {cleaning_sql}")
        rows = connection.sql(DEDUPLICATED_AND_GEOCODED_SQL).fetchall()
    assert sum(row[-1] for row in rows) == len(street_rows)
    return rows


@pytest.mark.parametrize("odd", [False, True])
def test_curated_table_matches_sequential_cleaning_steps(
    spark, data_dir, odd_tables, odd
):
    tables_dir = odd_tables if odd else str(data_dir / "sf0.01")
    assert_rows_equal(
        publish_curated_violations(spark, tables_dir),
        compute_expected_curated_rows(tables_dir),
    )


def test_salted_joins_produce_same_table(spark, odd_tables, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    assert_rows_equal(
        publish_curated_violations(spark, odd_tables),
        compute_expected_curated_rows(odd_tables),
    )


def test_cleaning_steps_are_chained_and_rerun_overwrites_table(spark, tmp_path):
    common_fields = {
        "borough": "North",
        "house_number": "7",
        "description": "Mend door",
        "inspection_date": "01/10/2024",
    }
    coordinates = {"latitude": "40.7", "longitude": "-73.9"}
    violations = [
        {
            **common_fields,
            "violation_id": 1,
            "building_id": 20,
            "street_name": "Oak St",
        },
        {
            **common_fields,
            "violation_id": 2,
            "building_id": 10,
            "street_name": "Elm Road",
        },
        {
            **common_fields,
            "violation_id": 3,
            "building_id": 5,
            "street_name": "Oak Street",
        },
        {"violation_id": 4},
    ]
    timestamps = dict.fromkeys(("changed_at", "received_at"), datetime(2025, 4, 1))
    updates = [
        {
            **violations[1],
            **timestamps,
            **coordinates,
            "update_id": 1,
            "street_name": "OAK STREET",
        },
        {**violations[2], **timestamps, "update_id": 2, "withdrawn": True},
    ]
    tables_dir = write_input_tables(
        tmp_path, {"violations": violations * 2, "violation_updates": updates}
    )
    for _ in range(2):
        publish_curated_violations(spark, tables_dir, f"{tables_dir}/curated")
    columns = (
        "violation_id",
        "building_id",
        "street_name",
        "latitude",
        "place_source",
        "entries",
    )
    expected = [
        (1, 10, "oak street", 40.7, "building", 2),
        (4, None, None, None, "none", 1),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tables_dir}/curated").select(*columns), expected
    )
