"""Test proximity searches, point-in-polygon lookups and grid smoothing against brute-force results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.functions.geo import make_location
from civicprep.operators import grid, proximity
from civicprep.operators.polygons import with_enclosing_area
from civicprep.plans.analysis.queries import smooth_cell_risk
from civicprep.statements import render_statement
from tests import by_hand
from tests.comparing import assert_matches_sql, assert_rows_equal


def places(spark, points):
    df = create_small_dataframe(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "id int, y double, x double",
    )
    return df.select("id", make_location(F.col("y"), F.col("x")).alias("place"))


def generate_clustered_points(seed: int) -> list[tuple[float, float]]:
    """Generate increasingly dense clusters of points around one center, plus a distant outlier."""
    rng = random.Random(seed)
    stddevs = [stddev for stddev in (0.03, 0.003, 0.0002) for _ in range(120)]
    return [
        (rng.gauss(40.7, stddev), rng.gauss(-73.9, stddev)) for stddev in stddevs
    ] + [(40.4 + seed / 50, -74.3)]


@pytest.fixture(params=[12, 1000], ids=["deep", "flat"])
def cell_limit(request, monkeypatch):
    monkeypatch.setattr(proximity, "MAX_CELL_PLACES", request.param)


@pytest.mark.usefixtures("cell_limit")
def test_aggregates_targets_within_radius(spark):
    origins = generate_clustered_points(1) * 2
    targets = generate_clustered_points(2)
    targets_df = places(spark, targets).select(
        "place", F.lit(1).alias("found"), F.col("id").alias("last")
    )
    result = proximity.with_totals_within(
        places(spark, origins), targets_df, 250, {"found": F.sum, "last": F.max}
    )
    ids_within_radius = (
        [
            i
            for i, target in enumerate(targets)
            if by_hand.distance_m(origin, target) <= 250
        ]
        for origin in origins
    )
    expected = [
        (origin_id, len(ids) or None, max(ids, default=None))
        for origin_id, ids in enumerate(ids_within_radius)
    ]
    assert_rows_equal(result.drop("place"), expected)


@pytest.mark.usefixtures("cell_limit")
def test_finds_nearest_target_within_radius(spark):
    origins = generate_clustered_points(3) + generate_clustered_points(4)[:5]
    targets = generate_clustered_points(4) * 2
    targets_df = places(spark, targets).withColumnRenamed("id", "target")
    result = proximity.with_nearest(
        places(spark, origins), targets_df, "target", 500
    ).collect()
    assert len(result) == len(origins)
    for row in result:
        distance, target = min(
            (by_hand.distance_m(origins[row.id], point), i)
            for i, point in enumerate(targets)
        )
        expected = (
            (target, pytest.approx(distance, abs=1e-6))
            if distance <= 500
            else (None, None)
        )
        assert (row.target, row.distance_m) == expected


def test_point_in_polygon_handles_concave_overlapping_and_invalid_polygons(spark):
    boundaries = [
        ("a open ring", "POLYGON ((-75 40, -73 40, -73 42, -75 42))"),
        (
            "b notched",
            "POLYGON ((-74 40.5, -73.8 40.5, -73.8 40.7, -73.9 40.6, -74 40.7, -74 40.5))",
        ),
        (
            "c square",
            "POLYGON ((-73.85 40.5, -73.7 40.5, -73.7 40.55, -73.85 40.55, -73.85 40.5))",
        ),
        ("d absent", None),
    ]
    expected = {
        (40.55, -73.9): "b notched",
        (40.6, -73.95): "b notched",
        (40.65, -73.9): None,
        (40.52, -73.82): "b notched",
        (40.52, -73.75): "c square",
        (40.6, -74.001): None,
    }
    areas = create_small_dataframe(spark, boundaries, "name string, boundary string")
    result = with_enclosing_area(places(spark, expected), areas, "name")
    assert {tuple(row.place): row.name for row in result.collect()} == expected


def solve_exact_smoothing(
    base_values: dict[tuple[int, int], float],
) -> dict[tuple[int, int], float]:
    cells = list(base_values)
    weights = np.array(
        [[max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1 for b in cells] for a in cells],
        dtype=float,
    )
    weights += np.diag(weights.sum(axis=1) == 0)
    weights /= weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            cells,
            np.linalg.solve(
                2 * np.eye(len(cells)) - weights, list(base_values.values())
            ),
        )
    )


def test_smoothing_matches_exact_solution_across_tile_boundaries(spark):
    rng = random.Random(5)
    cells = {(rng.randrange(-2, 2), rng.randrange(-200, 200)) for _ in range(1100)} | {
        (90, 90)
    }
    base_values = {cell: rng.choice((1, 1, 1, 40)) for cell in cells} | {(0, 63): 10**9}
    df = create_small_dataframe(
        spark,
        [(*cell, base) for cell, base in base_values.items()],
        "cell_row int, cell_col int, base int",
    )
    result = grid.with_smoothed_value(df, F.col("base"), "smooth", 1e-5).collect()
    assert len(result) == len(base_values)
    assert {row[:2]: row.smooth for row in result} == pytest.approx(
        solve_exact_smoothing(base_values), abs=1e-5
    )


def test_cell_risk_matches_exact_solution_on_edge_case_rows(spark, odd_tables):
    result = smooth_cell_risk(spark, odd_tables)
    assert_matches_sql(
        result.drop("risk"), render_statement("victims_per_inhabited_cell"), odd_tables
    )
    rows_by_cell = {(row.cell_row, row.cell_col): row for row in result.collect()}
    expected = solve_exact_smoothing(
        {cell: row.victims + 1 for cell, row in rows_by_cell.items()}
    )
    assert {cell: row.risk for cell, row in rows_by_cell.items()} == pytest.approx(
        expected, rel=1e-4
    )
