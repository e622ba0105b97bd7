"""Models for slow-closure prediction, building clustering and postcode-level forecasting."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.functions.text import label
from civicprep.operators.learning import with_cluster, with_probability
from civicprep.plans.codes import CLASS_CODES, CLOSED, OPEN
from civicprep.plans.records import class_code, deduplicate_violations, open_code
from civicprep.sources.folders import materialize

SLOW_CLOSURE_THRESHOLD_DAYS = 90

# Inspections from the holdout year on are excluded from training; from the censored year on, the outcome is unknown.
FIRST_HOLDOUT_YEAR = 2023
FIRST_CENSORED_YEAR = 2025

NUM_BUILDING_CLUSTERS = 5
MIN_VIOLATIONS_FOR_CLUSTERING = 5

FORECAST_YEAR = 2024

# Yearly exponential decay for a postcode's share of the citywide total. A full year already
# averages out most noise, so tracking drift in the shares matters more than smoothing.
_YEARLY_DECAY = 0.5
# Slower decay for the citywide trend and seasonality, which need more history to estimate.
_CITY_DECAY = 0.75
# Added to the variance of the year lags to shrink the slope when there are too few years of history.
_TREND_REGULARIZATION = 0.1


def predict_slow_closures(
    violations: DataFrame,
    first_holdout_year: int = FIRST_HOLDOUT_YEAR,
    first_censored_year: int = FIRST_CENSORED_YEAR,
) -> DataFrame:
    """Predict each dated violation's probability of staying open over 90 days, using inspection-time features."""
    inspection_date = to_date("inspection_date")
    features = {
        name: label(name)
        for name in ("violation_class", "order_number", "rent_impairing", "borough")
    }
    features |= {
        "owner": F.col("registration_id").cast("string"),
        "month": F.month(inspection_date).cast("string"),
    }
    df = deduplicate_violations(
        violations,
        year=F.year(inspection_date),
        days=F.datediff(to_date("current_status_date"), inspection_date),
        state=open_code(),
        **features,
    )
    year = F.col("year")
    days = F.col("days")
    state = F.col("state")
    is_slow = F.when(state == OPEN, True).when(
        (state == CLOSED) & (days >= 0), days > SLOW_CLOSURE_THRESHOLD_DAYS
    )
    df = df.where(year.isNotNull()).select(
        "violation_id",
        F.when(year < first_censored_year, is_slow).alias("slow"),
        (year >= first_holdout_year).alias("held_out"),
        *features,
    )
    train_label = F.when(~F.col("held_out"), F.col("slow"))
    return with_probability(
        materialize(df), list(features), train_label, "slow_probability", caution=3
    ).drop(*features)


def building_types(violations: DataFrame) -> DataFrame:
    """Cluster buildings with enough violations by their class distribution and share of open violations."""
    building_violations = violations.where(F.isnotnull("building_id"))
    deduplicated = deduplicate_violations(
        building_violations, "building_id", code=class_code(), state=open_code()
    )
    indicators = {
        f"share_{name}": F.col("code") == code
        for name, code in CLASS_CODES.codes.items()
    }
    indicators["share_open"] = F.col("state") == OPEN
    shares = (
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in indicators.items()
    )
    buildings = deduplicated.groupBy("building_id").agg(
        F.count("*").alias("violations"), *shares
    )
    buildings = buildings.where(
        F.col("violations") >= MIN_VIOLATIONS_FOR_CLUSTERING
    ).drop("violations")
    return with_cluster(
        materialize(buildings), list(indicators), NUM_BUILDING_CLUSTERS, "cluster_id"
    )


def forecast_postcodes(
    violations: DataFrame, areas: DataFrame, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast each postcode's monthly violations in ``year`` from prior years, alongside the actual counts.

    A single postcode's monthly counts are too noisy to estimate trend or seasonality. Both are fitted
    citywide, and the forecast is allocated to postcodes by their recent share. All prior years are used
    with exponentially decaying weights, so an outlier date centuries in the past has negligible effect.
    """
    inspection_date = to_date("inspection_date")
    df = deduplicate_violations(
        violations,
        postcode=label("postcode"),
        month_start=F.trunc(inspection_date, "month"),
    )
    year_lag = year - F.year("month_start")
    counts = materialize(
        df.where(year_lag >= 0).groupBy("postcode", "month_start").count()
    )
    history = counts.where(year_lag > 0)

    city_counts = defaultdict(lambda: np.zeros(12))
    for lag, month, count in (
        history.groupBy(year_lag, F.month("month_start")).sum("count").collect()
    ):
        city_counts[lag][month - 1] = count
    weighted_total = sum(
        monthly_counts.sum() * _YEARLY_DECAY**lag
        for lag, monthly_counts in city_counts.items()
    )
    monthly_rates = (
        _forecast_next_year(city_counts) / weighted_total
        if weighted_total
        else np.zeros(12)
    )

    weighted = history.groupBy("postcode").agg(
        F.sum(F.col("count") * F.pow(F.lit(_YEARLY_DECAY), year_lag)).alias("faded")
    )
    months = areas.select(
        "postcode", F.posexplode(F.lit(monthly_rates.tolist())).alias("month", "rate")
    )
    months = months.withColumn(
        "month_start", F.make_date(F.lit(year), F.col("month") + 1, F.lit(1))
    )
    joined = (
        months.join(weighted, "postcode", "left")
        .join(counts, ["postcode", "month_start"], "left")
        .fillna(0)
    )
    forecast = F.col("faded") * F.col("rate")
    return joined.select(
        "postcode",
        "month_start",
        F.col("count").alias("actual"),
        forecast.alias("forecast"),
    )


def _forecast_next_year(counts_by_lag: Mapping[int, np.ndarray]) -> np.ndarray:
    """Forecast twelve months as linear trend times seasonality, from monthly counts keyed by lag in years."""
    lags = np.array(sorted(counts_by_lag))
    monthly_counts = np.array([counts_by_lag[lag] for lag in lags])
    weights = _CITY_DECAY ** (lags - lags[0])
    yearly_totals = monthly_counts.sum(axis=1)
    (variance, covariance), _ = np.cov(lags, yearly_totals, aweights=weights, bias=True)
    slope = covariance / (variance + _TREND_REGULARIZATION)
    level = np.average(yearly_totals - slope * lags, weights=weights)
    # Additive smoothing keeps noise from dominating the seasonality when the history is sparse.
    seasonality = weights @ monthly_counts + 10
    return max(level, 0) * seasonality / seasonality.sum()
