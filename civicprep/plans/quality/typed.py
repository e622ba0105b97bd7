"""Build analysis tables with typed dates, numbers and codes, preserving record ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.functions.geo import parse_location
from civicprep.functions.text import label
from civicprep.operators.encoding import Codes
from civicprep.operators.keyed import weighted_mode
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.plans.codes import DIED, FLAG_CODES, UNKNOWN_OUTCOME
from civicprep.plans.records import (
    class_code,
    deduplicate_violations,
    murder_code,
    open_code,
    with_severity,
)
from civicprep.sources.folders import replacing


def typed_columns() -> dict[str, Column]:
    """Return the typed columns for rows that have ``severity``. Unparseable values become null or the default code."""
    return {
        "borough": label("borough"),
        "street_name": label("street_name"),
        "postcode": label("postcode"),
        "inspection_date": to_date("inspection_date"),
        "status_date": to_date("current_status_date"),
        "class_code": class_code(),
        "severity": F.col("severity"),
        "open_code": open_code(),
        "rent_code": FLAG_CODES.code("rent_impairing"),
        "place": parse_location(),
    }


def cast_violations(violations: DataFrame, severities: Codes) -> DataFrame:
    """Return one typed row per violation."""
    typed = deduplicate_violations(
        with_severity(violations, severities), "building_id", **typed_columns()
    )
    return typed.select("*", "place.*").drop("place")


def publish_by_year(df: DataFrame, path: str, marker: str) -> DataFrame:
    """Write or replace the table with ``marker`` at ``path`` as Parquet partitioned by inspection year; return it."""
    with_year = df.withColumn("inspection_year", F.year("inspection_date"))
    with replacing(with_year.sparkSession, path, marker) as staging_path:
        # Range partitioning spreads large years over many tasks and avoids a tiny file per task for sparse years.
        with_year.repartitionByRange("inspection_year", "violation_id").write.parquet(
            staging_path, partitionBy="inspection_year"
        )
    return with_year.sparkSession.read.schema(with_year.schema).parquet(path)


def publish_typed(violations: DataFrame, severities: Codes, path: str) -> DataFrame:
    """Write or replace the typed table at ``path``, and return it."""
    return publish_by_year(
        cast_violations(violations, severities), path, "_TYPED_VIOLATIONS"
    )


def aggregate_incidents(shootings: DataFrame) -> DataFrame:
    """Return one row per incident with victim and death counts, earliest date, and most frequent borough and location.

    Victims are counted per borough and per location in one aggregation, so that a very large incident is
    partially aggregated map-side and no join is needed.
    """
    victims = select_with_pushdown_barrier(
        shootings,
        "incident_key",
        borough=label("boro"),
        place=parse_location(),
        day=to_date("occur_date"),
        code=murder_code(),
    )
    subtotals = victims.groupingSets(
        [["incident_key", "borough"], ["incident_key", "place"]],
        "incident_key",
        "borough",
        "place",
    ).agg(
        (F.grouping("place") == 1).alias("per_borough"),
        F.count("*").alias("victims"),
        F.count_if(F.col("code") == DIED).alias("deaths"),
        F.count_if(F.col("code") == UNKNOWN_OUTCOME).alias("unknown_outcomes"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    count_cols = ("victims", "deaths", "unknown_outcomes")
    has_multiple_dates = ~F.min("first_day").eqNullSafe(F.max("last_day"))
    incidents = subtotals.groupBy("incident_key").agg(
        *(
            F.sum(F.when(F.col("per_borough"), F.col(name))).alias(name)
            for name in count_cols
        ),
        F.min("first_day").alias("occur_date"),
        weighted_mode("borough", "victims").alias("borough"),
        weighted_mode("place", "victims").alias("place"),
        (has_multiple_dates | (F.count("borough") > 1) | (F.count("place") > 1)).alias(
            "conflicting"
        ),
    )
    return incidents.select(
        "incident_key", *count_cols, "occur_date", "borough", "place.*", "conflicting"
    )
