"""Metrics per postcode area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.operators.polygons import with_enclosing_area
from civicprep.plans.analysis.alignment import HOUSING, SHOOTING
from civicprep.plans.codes import DIED
from civicprep.plans.records import get_victims_with_coordinates
from civicprep.sources.folders import materialize

# Maximum penalty per metric, out of 100 points: half for housing, half for safety.
SCORE_WEIGHTS = {
    "housing_rows": 20,
    "severity_total": 30,
    "shooting_rows": 30,
    "murder_rows": 20,
}


def incident_postcodes(shootings: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the victim count and enclosing postcode area for each incident and location."""
    locations = get_victims_with_coordinates(shootings, "incident_key").groupBy(
        "incident_key", "place"
    )
    locations = locations.agg(F.count("*").alias("victims"))
    return with_enclosing_area(locations, areas, "postcode").select(
        "incident_key", "place.*", "victims", "postcode"
    )


def score_areas(events: DataFrame, areas: DataFrame) -> DataFrame:
    """Score every area from 0 (worst) to 100 (best) based on the cleaned events it contains.

    A metric ``x`` incurs a penalty of ``weight * x / (x + mean)``, where the mean is over all areas.
    An area with no events therefore scores 100 and an average one 50, regardless of data volume,
    and a single outlier does not compress the scores of the other areas.
    """
    locations = events.where(F.isnotnull("place")).groupBy("place")
    locations = locations.agg(
        F.count_if(F.col("dataset") == HOUSING).alias("housing_rows"),
        F.sum(F.greatest("severity", F.lit(0))).alias("severity_total"),
        F.count_if(F.col("dataset") == SHOOTING).alias("shooting_rows"),
        F.count_if(F.col("murder_code") == DIED).alias("murder_rows"),
    )
    geocoded_df = with_enclosing_area(locations, areas, "postcode")
    totals = geocoded_df.groupBy("postcode").agg(
        *(F.sum(name).alias(name) for name in SCORE_WEIGHTS)
    )
    metrics = materialize(
        areas.select("postcode").join(totals, "postcode", "left").fillna(0)
    )

    means = metrics.agg(*(F.avg(name).alias(name) for name in SCORE_WEIGHTS)).first()
    penalties = (
        weight * F.col(name) / (F.col(name) + means[name])
        for name, weight in SCORE_WEIGHTS.items()
        if means[name]
    )
    return metrics.withColumn("score", 100 - sum(penalties, F.lit(0.0)))
