"""Validate each violation's dates, coordinates, postcode and status for consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.functions.geo import parse_location
from civicprep.functions.text import is_missing, label
from civicprep.operators.encoding import Codes
from civicprep.operators.joins import join_lookup
from civicprep.operators.projection import (
    distinct_text_rows,
    select_with_pushdown_barrier,
)
from civicprep.plans.codes import CLOSED, OPEN
from civicprep.plans.records import open_code, with_severity
from civicprep.sources.folders import publishing

VALID, QUARANTINED = "valid", "quarantined"

# Severities up to and including this value (closed and dismissed) are terminal.
_MAX_TERMINAL_SEVERITY = 1

_AREA_RULES = ("unknown_postcode", "wrong_borough")


def _build_failure_conditions() -> dict[str, Column]:
    """Return each rule's failure condition. A null result from comparing a missing value is not a failure."""
    inspection_date = to_date("inspection_date")
    severity = F.col("severity")
    lacks_coordinates = is_missing("latitude") | is_missing("longitude")
    is_swapped = parse_location("longitude", "latitude").isNotNull()
    terminal_but_open = (open_code() == OPEN) & severity.between(
        0, _MAX_TERMINAL_SEVERITY
    )
    active_but_closed = (open_code() == CLOSED) & (severity > _MAX_TERMINAL_SEVERITY)
    return {
        "no_inspection_date": inspection_date.isNull(),
        "date_order": F.least(to_date("approved_date"), to_date("current_status_date"))
        < inspection_date,
        "missing_coordinates": lacks_coordinates,
        "swapped_coordinates": is_swapped,
        "bad_coordinates": parse_location().isNull() & ~lacks_coordinates & ~is_swapped,
        "unknown_postcode": F.isnull("area_postcode"),
        "wrong_borough": label("borough") != F.col("area_borough"),
        "status_conflict": terminal_but_open | active_but_closed,
    }


def with_failed_rules(
    violations: DataFrame, areas: DataFrame, severities: Codes
) -> DataFrame:
    """Return one row per violation, with the names of its failed rules in ``broken_rules``."""
    areas = areas.select("postcode", "postcode", label("borough")).toDF(
        "area", "area_postcode", "area_borough"
    )
    rules = _build_failure_conditions()
    # Rules that parse strings are cheaper to evaluate during the scan than after the shuffle.
    scan_rules = {
        name: condition for name, condition in rules.items() if name not in _AREA_RULES
    }
    df = distinct_text_rows(
        select_with_pushdown_barrier(
            with_severity(violations, severities), *violations.columns, **scan_rules
        )
    )
    df = join_lookup(df.withColumn("area", label("postcode")), areas, ["area"])
    failures = F.array(
        *(
            F.when(F.col(name) if name in scan_rules else rules[name], name)
            for name in rules
        )
    )
    return df.select(
        *violations.columns, F.array_compact(failures).alias("broken_rules")
    )


def publish_validated(
    violations: DataFrame, areas: DataFrame, severities: Codes, path: str
) -> DataFrame:
    """Write the tables ``<path>/verdict=valid`` and ``<path>/verdict=quarantined`` in one pass; return both."""
    spark = violations.sparkSession
    verdict = F.when(F.size("broken_rules") == 0, VALID).otherwise(QUARANTINED)
    validated = with_failed_rules(violations, areas, severities).withColumn(
        "verdict", verdict
    )
    with publishing(spark, path) as staging_path:
        validated.write.parquet(staging_path, partitionBy="verdict")
    return spark.read.schema(validated.schema).parquet(path)
