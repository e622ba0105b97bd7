"""Correct each violation's postcode and borough using its coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions.geo import parse_location
from civicprep.functions.text import label
from civicprep.operators.joins import join_lookup
from civicprep.operators.polygons import with_enclosing_area
from civicprep.plans.records import deduplicate_violations


def reconcile_postcodes(violations: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each violation's reported postcode and borough alongside those of its enclosing area.

    The ``verdict`` on the postcode is ``confirmed``, ``filled`` or ``corrected``. A violation with
    no enclosing area is ``unchecked`` and keeps its reported values.
    """
    reported = deduplicate_violations(
        violations,
        stated_postcode=label("postcode"),
        stated_borough=label("borough"),
        place=parse_location(),
    )
    boroughs = areas.select("postcode", label("borough").alias("borough"))
    geocoded = join_lookup(
        with_enclosing_area(reported, areas, "postcode"), boroughs, ["postcode"]
    )
    verdict = (
        F.when(F.isnull("postcode"), "unchecked")
        .when(F.isnull("stated_postcode"), "filled")
        .when(F.col("stated_postcode") == F.col("postcode"), "confirmed")
        .otherwise("corrected")
    )
    return geocoded.select(
        "violation_id",
        "stated_postcode",
        "stated_borough",
        F.coalesce("postcode", "stated_postcode").alias("postcode"),
        F.coalesce("borough", "stated_borough").alias("borough"),
        verdict.alias("verdict"),
    )
