"""Model queries over a folder of tables. Each query retrains its model and scores every row."""

from pyspark.sql import DataFrame, SparkSession

from civicprep.plans.models import gap_filling, oddities, outlook, statuses
from civicprep.sources.tables import read_table, read_tables


def predict_violation_class(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each violation's class from its description, to impute missing or invalid classes."""
    return gap_filling.predict_classes(read_table(spark, tables, "violations"))


def predict_murder_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each shooting was fatal, so unknown flags can contribute to area totals."""
    return gap_filling.predict_deaths(read_table(spark, tables, "shootings"))


def fit_plane_to_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Predict latitude and longitude, to geolocate shootings that only have plane coordinates."""
    return gap_filling.predict_coordinates(read_table(spark, tables, "shootings"))


def predict_slow_closure(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability, at inspection time, that a violation will stay open for more than 90 days."""
    return outlook.predict_slow_closures(read_table(spark, tables, "violations"))


def cluster_buildings(spark: SparkSession, tables: str) -> DataFrame:
    """Group buildings into five clusters by their class distribution and share of open violations."""
    return outlook.building_types(read_table(spark, tables, "violations"))


def forecast_monthly_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast one year of monthly violations for every postcode, alongside the actual counts."""
    return outlook.forecast_postcodes(
        *read_tables(spark, tables, "violations", "postcode_areas")
    )


def unusual_records(spark: SparkSession, tables: str) -> DataFrame:
    """Rank violations and shootings by how anomalous their combination of values is."""
    return oddities.rank_anomalies(
        *read_tables(spark, tables, "violations", "shootings")
    )


def suggest_status_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest severities for statuses missing from the code table."""
    context_counts = statuses.count_status_contexts(
        *read_tables(spark, tables, "violations", "violation_updates")
    )
    return statuses.suggest_severities(
        context_counts, read_table(spark, tables, "status_codes")
    )
