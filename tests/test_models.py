"""Tests for model accuracy on held-out rows and model behavior with limited training data."""

from datetime import datetime
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.operators import learning
from civicprep.operators.surprise import with_surprisal
from civicprep.plans.models import gap_filling, oddities, outlook, queries, statuses
from civicprep.session import run_concurrently
from civicprep.sources.tables import (
    SHOOTING_TEXT_COLUMNS,
    VIOLATION_TEXT_COLUMNS,
    read_table,
    read_tables,
)
from civicprep.statements import render_statement
from tests import by_hand
from tests.building import table
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture(scope="module")
def tables(data_dir) -> str:
    return str(data_dir / "sf0.01")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    n_positive = is_positive.sum()
    return (
        (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~is_positive).sum()
    )


@pytest.mark.parametrize(
    ("query", "facts", "outputs"),
    [
        (queries.predict_violation_class, "known_classes", ["predicted_class"]),
        (queries.predict_murder_flag, "known_outcomes", ["death_probability"]),
        (
            queries.fit_plane_to_degrees,
            "plane_coordinates",
            ["fitted_latitude", "fitted_longitude"],
        ),
        (queries.predict_slow_closure, "known_closures", ["slow_probability"]),
        (queries.cluster_buildings, "building_shares", ["cluster_id"]),
        (
            queries.forecast_monthly_violations,
            "actual_monthly_violations",
            ["forecast"],
        ),
    ],
)
def test_every_edge_case_row_gets_a_prediction(
    spark, odd_tables, query, facts, outputs
):
    result = query(spark, odd_tables)
    assert_matches_sql(result.drop(*outputs), render_statement(facts), odd_tables)
    assert result.select(outputs).toPandas().notna().all(axis=None)


def test_violation_classifier_beats_majority_class_baseline(spark, tables):
    pdf = queries.predict_violation_class(spark, tables).toPandas().dropna()
    held_out = pdf[pdf.held_out]
    majority = pdf[~pdf.held_out].known_class.mode()[0]
    assert (held_out.predicted_class == held_out.known_class).mean() >= (
        held_out.known_class == majority
    ).mean() + 0.3


def test_death_probabilities_meet_auc_threshold_and_match_base_rate(spark, data_dir):
    pdf = (
        queries.predict_murder_flag(spark, str(data_dir / "sf0.1"))
        .where("held_out AND murder_code < 2")
        .toPandas()
    )
    assert area_under_roc(pdf.murder_code, pdf.death_probability) >= 0.66
    assert pdf.death_probability.mean() == pytest.approx(
        pdf.murder_code.mean(), abs=0.03
    )


def test_death_probabilities_ignore_race_and_held_out_labels(spark, data_dir):
    victims = read_table(spark, str(data_dir / "sf0.001"), "shootings")
    flag = F.when(F.col("incident_key") % 5 == 0, "true").otherwise(
        F.col("statistical_murder_flag")
    )
    altered = victims.withColumns(
        {"vic_race": flag, "perp_race": flag, "statistical_murder_flag": flag}
    )
    expected = gap_filling.predict_deaths(victims).drop("murder_code").collect()
    assert_rows_equal(gap_filling.predict_deaths(altered).drop("murder_code"), expected)


def test_slow_closure_model_meets_auc_threshold(spark, tables):
    pdf = (
        queries.predict_slow_closure(spark, tables)
        .where("held_out AND slow IS NOT NULL")
        .toPandas()
    )
    assert area_under_roc(pdf.slow, pdf.slow_probability) >= 0.67


def test_training_uses_at_most_one_feature_per_category(spark, monkeypatch):
    original_fit, models = LogisticRegression.fit, []

    def fit_and_record(estimator, train_df):
        models.append(original_fit(estimator, train_df))
        return models[-1]

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_record)
    df = spark.range(2000).withColumn("owner", (F.col("id") % 500).cast("string"))
    assert (
        learning.with_probability(df, ["owner"], F.col("id") % 3 == 0, "chance", 3)
        .dropna()
        .count()
        == 2000
    )
    (model,) = models
    assert 450 <= model.numFeatures <= 500


def test_dropping_unused_hash_buckets_preserves_probabilities(spark):
    labeled = [
        (f"o{n % 60}", f"k{n % 47}", n % 60 < 20 or n % 7 == 0) for n in range(60 * 47)
    ]
    labeled += [(None, None, True), ("o1", None, False)]
    unlabeled = [(f"new{n}", "k1" if n % 2 else None, None) for n in range(200)]
    df = create_small_dataframe(
        spark, labeled + unlabeled, "owner string, kind string, slow boolean"
    )
    hashed = FeatureHasher(
        inputCols=["owner", "kind"], outputCol="features", numFeatures=1024
    ).transform(df)
    train_df = hashed.withColumn("label", F.col("slow").cast("double")).dropna(
        subset="label"
    )
    model = LogisticRegression(
        regParam=3 / len(labeled), standardization=False, tol=1e-4
    ).fit(train_df)
    expected = (
        model.transform(hashed)
        .select(*df.columns, vector_to_array("probability")[1])
        .collect()
    )
    assert_rows_equal(
        learning.with_probability(df, ["owner", "kind"], F.col("slow"), "chance", 3),
        expected,
    )


def test_fitted_coordinates_are_accurate_on_held_out_rows(spark, tables):
    rows = (
        queries.fit_plane_to_degrees(spark, tables)
        .where("held_out AND latitude IS NOT NULL")
        .collect()
    )
    assert np.median([by_hand.distance_m(row[3:5], row[6:8]) for row in rows]) <= 100


def test_coordinate_fit_is_robust_to_outliers(spark):
    def make_victim(key: int) -> dict:
        x, y = key % 17 * 1000, key % 23 * 1000
        latitude = 40.99 if key % 7 == 1 else 40.5 + y * 1e-5
        plane_coords = {
            "x_coord_cd": "9" * 12 if key == 2 else f"{x:,}",
            "y_coord_cd": str(y),
        }
        return {
            "incident_key": key,
            "latitude": f"{latitude:.6f}",
            "longitude": f"{x * 1e-5 - 74:.6f}",
            **plane_coords,
        }

    pdf = (
        gap_filling.predict_coordinates(
            table(spark, "shootings", map(make_victim, range(300)))
        )
        .where("x < 1e6")
        .toPandas()
    )
    assert np.allclose(pdf.fitted_latitude, 40.5 + pdf.y * 1e-5, rtol=0, atol=1e-6)
    assert np.allclose(pdf.fitted_longitude, pdf.x * 1e-5 - 74, rtol=0, atol=1e-6)


def test_building_clusters_explain_most_of_the_variance(spark, tables):
    pdf = queries.cluster_buildings(spark, tables).toPandas()
    shares = pdf.filter(like="share_")
    within_cluster_sse = (
        ((shares - shares.groupby(pdf.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(pdf.cluster_id) == set(range(5))
    assert within_cluster_sse <= 0.45 * ((shares - shares.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_all_clusters_are_used_if_there_are_enough_points(spark, distinct):
    points = create_small_dataframe(
        spark,
        [(0.0,)] * 500 + [(10.0**-power,) for power in range(distinct - 1)],
        "x double",
    )
    clusters = learning.with_cluster(points, ["x"], 5, "cluster").distinct().collect()
    assert len(clusters) == distinct
    assert {row.cluster for row in clusters} == set(range(min(distinct, 5)))


def test_models_handle_single_class_training_data(spark):
    df = create_small_dataframe(spark, [("door",), (None,)], "text string")
    assert_rows_equal(
        learning.with_text_class(df, "text", F.lit("c"), "b", "class").drop("text"),
        [("c",)] * 2,
    )
    assert_rows_equal(
        learning.with_probability(df, ["text"], F.lit(True), "chance", 1).drop("text"),
        [(0.75,)] * 2,
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, tables):
    violations, areas = read_tables(spark, tables, "violations", "postcode_areas")

    def run_forecast(df, year):
        return (
            outlook.forecast_postcodes(df, areas, year)
            .orderBy("postcode", "month_start")
            .toPandas()
        )

    this_year = run_forecast(violations, 2024)
    last_year = run_forecast(violations, 2023)
    error, naive_error = (
        ((pred - this_year.actual) ** 2).sum()
        for pred in (this_year.forecast, last_year.actual)
    )
    assert error <= 0.9 * naive_error
    filtered = violations.where(~F.col("inspection_date").rlike("^0[2-9]/../202[45]"))
    assert np.allclose(run_forecast(filtered, 2024).forecast, this_year.forecast)


def test_forecast_uses_full_history_and_tolerates_outlier_years(spark):
    areas = table(spark, "postcode_areas", [{"postcode": "01"}, {"postcode": "02"}])
    baseline = [
        ("01", f"{month}/15/{year}")
        for year in range(2012, 2024)
        for month in range(1, 13)
    ] * 2

    def forecast_annual_totals(inspections) -> list[float]:
        rows = (
            {"violation_id": n, "postcode": postcode, "inspection_date": day}
            for n, (postcode, day) in enumerate(inspections)
        )
        forecast = outlook.forecast_postcodes(table(spark, "violations", rows), areas)
        return [
            total
            for _, total in sorted(
                forecast.groupBy("postcode").sum("forecast").collect()
            )
        ]

    assert forecast_annual_totals([*baseline, ("01", "1/1/1600")]) == pytest.approx(
        [24, 0], abs=0.01
    )
    assert forecast_annual_totals([*baseline, ("02", "6/1/2012")])[1] > 0
    assert forecast_annual_totals([("01", "1/1/1600")]) == pytest.approx([1, 0])


def test_anomaly_in_any_text_column_increases_row_score(spark):
    def build_table_with_anomalies(name: str, key: str, columns: tuple[str, ...]):
        baseline = {
            column: "01/15/2020" if "_date" in column else "12" for column in columns
        }
        anomalies = (
            {column: "01/15/1900" if "_date" in column else "99999999"}
            for column in columns
        )
        return table(
            spark,
            name,
            (
                {key: n} | baseline | change
                for n, change in enumerate([*anomalies, *[{}] * 20])
            ),
        )

    ranked = oddities.rank_anomalies(
        build_table_with_anomalies(
            "violations", "violation_id", VIOLATION_TEXT_COLUMNS
        ),
        build_table_with_anomalies("shootings", "incident_key", SHOOTING_TEXT_COLUMNS),
    )
    expected = [
        (name, record_id, column, column is not None)
        for name, columns in (
            ("violations", VIOLATION_TEXT_COLUMNS),
            ("shootings", SHOOTING_TEXT_COLUMNS),
        )
        for record_id, column in enumerate([*columns, *[None] * 20])
    ]
    assert_rows_equal(
        ranked.select(
            "table_name", "record_id", "odd_column", F.col("surprise_bits") > 0
        ),
        expected,
    )


def test_contextual_anomaly_ranks_first(spark):
    baseline = [
        {"violation_id": n, "boro_id": str(n % 2), "borough": ("north", "south")[n % 2]}
        for n in range(200)
    ]
    violations = table(
        spark,
        "violations",
        [*baseline, *[{"violation_id": 999, "boro_id": "1", "borough": "North"}] * 2],
    )
    victims = table(
        spark,
        "shootings",
        [{"incident_key": n, "vic_sex": "M" if n else "?"} for n in range(50)],
    )
    ranked = oddities.rank_anomalies(violations, victims)
    assert_rows_equal(
        ranked.where("unusual_rank = 1").select(
            "table_name", "record_id", "odd_column", "odd_value", "given_value"
        ),
        [
            ("violations", 999, "borough", "north", "1"),
            ("shootings", 0, "vic_sex", "?", None),
        ],
    )
    ranks = [("violations", rank + 1) for rank in range(201)] + [
        ("shootings", rank + 1) for rank in range(50)
    ]
    assert_rows_equal(ranked.select("table_name", "unusual_rank"), ranks)


def test_surprisal_score_is_information_in_excess_of_entropy(spark, odd_tables):
    context_columns = {"postcode": "borough", "violation_class": None}
    violations = read_table(spark, odd_tables, "violations").select(
        "borough", *context_columns
    )
    rows = with_surprisal(violations, context_columns).collect()

    def compute_excess_bits(row, column: str, context: str | None) -> float:
        values = [
            other[column]
            for other in rows
            if not context or other[context] == row[context]
        ]
        information = {
            value: -np.log2(values.count(value) / len(values)) for value in set(values)
        }
        return max(
            0,
            information[row[column]]
            - np.mean([information[value] for value in values]),
        )

    for row in rows:
        expected = {
            column: compute_excess_bits(row, column, context)
            for column, context in context_columns.items()
        }
        assert row.surprise_bits == pytest.approx(sum(expected.values()), abs=0.001)
        assert expected.get(row.odd_column, 0) == pytest.approx(
            max(expected.values()), abs=0.001
        )
        assert (row.odd_column is None) == (row.surprise_bits == 0)


def test_surprisal_join_count_is_independent_of_column_count(spark, odd_tables):
    violations = read_table(spark, odd_tables, "violations")
    scored = (
        with_surprisal(violations, dict.fromkeys(VIOLATION_TEXT_COLUMNS[:count]))
        for count in (2, 38)
    )
    few_column_joins, all_column_joins = (
        df._jdf.queryExecution().optimizedPlan().toString().count("Join")
        for df in scored
    )
    assert few_column_joins == all_column_joins


def test_every_edge_case_violation_is_ranked_once(spark, odd_tables):
    ranked = queries.unusual_records(spark, odd_tables).where(
        "table_name = 'violations' AND surprise_bits >= 0"
    )
    distinct_ids_sql = "SELECT DISTINCT violation_id AS record_id FROM violations"
    assert_matches_sql(ranked.select("record_id"), distinct_ids_sql, odd_tables)


def test_suggestions_recover_held_out_severities(spark, tables):
    violations, updates, codes = read_tables(
        spark, tables, "violations", "violation_updates", "status_codes"
    )
    held_out = {
        "violation dismissed": 1,
        "info nov sent out": 6,
        "defect letter issued": 6,
    }
    context_counts = statuses.count_status_contexts(violations, updates)
    suggestions = statuses.suggest_severities(
        context_counts, codes.where(~F.col("status").isin(*held_out))
    )
    suggestions = {row.status: row for row in suggestions.collect()}
    assert all(
        abs(suggestions[status].suggested_severity - severity) <= 1
        for status, severity in held_out.items()
    )
    spelling_variant = suggestions["violation reopened"]
    assert (spelling_variant.suggested_severity, spelling_variant.basis) == (
        10,
        "wording",
    )
    assert "violation closed" not in suggestions


def test_severity_suggestions_have_low_leave_one_out_error(spark, tables):
    violations, updates, codes = read_tables(
        spark, tables, "violations", "violation_updates", "status_codes"
    )
    context_counts = statuses.count_status_contexts(violations, updates)

    def compute_errors(status: str, severity: int) -> list[int]:
        suggestions = statuses.suggest_severities(
            context_counts, codes.where(F.col("status") != status)
        ).collect()
        return [
            abs(row.suggested_severity - severity)
            for row in suggestions
            if row.status == status
        ]

    errors = sum(
        run_concurrently(
            spark, *(partial(compute_errors, *code) for code in codes.collect())
        ),
        [],
    )
    assert len(errors) >= 20 and np.mean(errors) <= 1.5


def test_negated_status_is_not_treated_as_a_spelling_variant(spark, tables):
    violations, updates, codes = read_tables(
        spark, tables, "violations", "violation_updates", "status_codes"
    )
    flags = {
        "violation not closed": "Open",
        "complied with": "Close",
        "valid certification": "Close",
    }
    flags |= {"violaton closed": "Close", "certification postponement denied": "Open"}
    new_rows = (
        {
            "violation_id": -n,
            "current_status": status,
            "violation_status": flag,
            "changed_at": datetime(2025, 4, 1),
        }
        for n, (status, flag) in enumerate(flags.items(), 1)
    )
    context_counts = statuses.count_status_contexts(
        violations, updates.union(table(spark, "violation_updates", new_rows))
    )
    severities = {
        row.status: row.suggested_severity
        for row in statuses.suggest_severities(context_counts, codes).collect()
    }
    assert severities["violation not closed"] >= 5
    assert severities["complied with"] <= 1 and severities["valid certification"] <= 1
    assert (
        severities["violaton closed"],
        severities["certification postponement denied"],
    ) == (0, 4)


def test_every_unknown_edge_case_status_gets_a_suggestion(spark, odd_tables):
    suggestions = queries.suggest_status_severity(spark, odd_tables).collect()
    assert {"new", "#", "😀,"} <= {row.status for row in suggestions}
    assert all(0 <= row.suggested_severity <= 10 for row in suggestions)
