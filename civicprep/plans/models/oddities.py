"""Detect anomalous rows for manual review.

Every text column is scored. IDs, dates, coordinates and free text have high cardinality, so most of
their values are rare. They are mapped to coarser features first, where rarity does indicate an anomaly.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.dates import to_date
from civicprep.functions.text import label, shape, to_number, remove_substring
from civicprep.operators.ordered_groups import with_sort_rank
from civicprep.operators.projection import (
    transform_text_columns,
    select_with_pushdown_barrier,
)
from civicprep.operators.surprise import with_surprisal
from civicprep.session import run_concurrently
from civicprep.sources.folders import materialize
from civicprep.sources.tables import SHOOTING_TEXT_COLUMNS, VIOLATION_TEXT_COLUMNS

_BINS_PER_DEGREE = 8
_FEET_PER_BIN = 40_000


def _bin_by_magnitude(value: Column) -> Column:
    """Round the value towards zero to a power of four, preserving its sign."""
    return F.coalesce(
        F.signum(value) * F.pow(F.lit(4), F.floor(F.log2(F.abs(value)) / 2)), value
    ).cast("bigint")


def _extract_pattern(value: Column) -> Column:
    return F.regexp_replace(shape(value), "A+", "A")


def _extract_year(value: Column) -> Column:
    return F.coalesce(F.year(to_date(value)).cast("string"), _extract_pattern(value))


def _bin_days_after_event(value: Column) -> Column:
    days = _bin_by_magnitude(F.datediff(to_date(value), "_event_day")).cast("string")
    return F.coalesce(
        F.concat(days, F.lit(" days or more from the event")), _extract_pattern(value)
    )


def _bin_degrees(value: Column) -> Column:
    binned = F.rint(to_number(value) * _BINS_PER_DEGREE) / _BINS_PER_DEGREE
    return F.coalesce(binned.cast("string"), _extract_pattern(value))


def _bin_feet(value: Column) -> Column:
    binned = (
        F.rint(to_number(remove_substring(value, ",")) / _FEET_PER_BIN) * _FEET_PER_BIN
    )
    return F.coalesce(binned.cast("string"), _extract_pattern(value))


def _extract_hour(value: Column) -> Column:
    return F.concat(
        F.substring(value, 1, 2), _extract_pattern(F.substr(value, F.lit(3)))
    )


def _truncate_point_to_tenths(value: Column) -> Column:
    return F.regexp_replace(value, r"(\.[0-9])[0-9]+", "$1")


def _bin_free_text(value: Column) -> Column:
    length = F.length(value)
    space_count = F.length(value) - F.length(remove_substring(value, " "))
    suffix = F.when(
        space_count * 20 >= length, " characters or more of words"
    ).otherwise(" characters or more, few spaces")
    return F.concat(_bin_by_magnitude(length).cast("string"), suffix)


@dataclass(frozen=True)
class AnomalyConfig:
    """Anomaly scoring configuration for a table's text ``columns``.

    ``traits`` maps each feature transform to the columns it applies to; other columns are scored on their label.
    ``decided_by`` maps a column to the column expected to largely determine it (a soft functional dependency).
    """

    key: str
    event_day: str
    columns: tuple[str, ...]
    traits: Mapping[Callable[[Column], Column], list[str]]
    decided_by: Mapping[str, str]


VIOLATION_ANOMALY_CONFIG = AnomalyConfig(
    key="violation_id",
    event_day="inspection_date",
    columns=VIOLATION_TEXT_COLUMNS,
    traits={
        _extract_pattern: """
            house_number low_house_number high_house_number apartment block lot notice_id census_tract
            structure_number tax_lot
        """.split(),
        _extract_year: ["inspection_date"],
        _bin_days_after_event: [
            name
            for name in VIOLATION_TEXT_COLUMNS
            if "_date" in name and name != "inspection_date"
        ],
        _bin_degrees: ["latitude", "longitude"],
        _bin_free_text: ["description"],
    },
    decided_by={
        "borough": "boro_id",
        "current_status": "current_status_id",
        "violation_status": "current_status",
        "certified_date": "violation_status",
        "new_correct_by_date": "new_certify_by_date",
        **dict.fromkeys(("low_house_number", "high_house_number"), "house_number"),
        **dict.fromkeys(("street_name", "postcode"), "street_code"),
        **dict.fromkeys(("violation_class", "rent_impairing"), "order_number"),
        **dict.fromkeys(
            ("original_certify_by_date", "original_correct_by_date"), "violation_class"
        ),
        **dict.fromkeys(
            (
                "latitude",
                "longitude",
                "community_board",
                "council_district",
                "neighborhood",
            ),
            "borough",
        ),
    },
)
VICTIM_ANOMALY_CONFIG = AnomalyConfig(
    key="incident_key",
    event_day="occur_date",
    columns=SHOOTING_TEXT_COLUMNS,
    traits={
        _extract_year: ["occur_date"],
        _extract_hour: ["occur_time"],
        _bin_degrees: ["latitude", "longitude"],
        _bin_feet: ["x_coord_cd", "y_coord_cd"],
        _truncate_point_to_tenths: ["lon_lat"],
    },
    decided_by={
        "place_class": "place_side",
        "perp_age_group": "perp_sex",
        **dict.fromkeys(
            ("boro", "latitude", "longitude", "x_coord_cd", "y_coord_cd", "lon_lat"),
            "precinct",
        ),
    },
)


def _score_anomalies(df: DataFrame, config: AnomalyConfig) -> DataFrame:
    rows = select_with_pushdown_barrier(
        df,
        *config.columns,
        record_id=F.col(config.key),
        _event_day=to_date(config.event_day),
    )
    rows = transform_text_columns(rows, config.columns, label)
    for transform, columns in config.traits.items():
        rows = transform_text_columns(rows, columns, transform)
    records = rows.groupBy("record_id", *config.columns).agg(
        F.count("*").alias("row_count")
    )
    conditioning_columns = {
        name: config.decided_by.get(name) for name in config.columns
    }
    return with_surprisal(records, conditioning_columns).drop(*config.columns)


def rank_anomalies(violations: DataFrame, shootings: DataFrame) -> DataFrame:
    """Rank each table's records by descending surprisal and report each record's most anomalous value or feature.

    Rows with the same ID and identical scored features are collapsed into one record with a ``row_count``.
    """
    housing_scores, victim_scores = run_concurrently(
        violations.sparkSession,
        lambda: _score_anomalies(violations, VIOLATION_ANOMALY_CONFIG).withColumn(
            "table_name", F.lit("violations")
        ),
        lambda: _score_anomalies(shootings, VICTIM_ANOMALY_CONFIG).withColumn(
            "table_name", F.lit("shootings")
        ),
    )
    records = materialize(housing_scores.union(victim_scores)).withColumn(
        "ordinariness", -F.col("surprise_bits")
    )
    detail_columns = ["row_count", "odd_column", "odd_value", "given_value"]
    ranked = with_sort_rank(
        records,
        ["ordinariness", "record_id", *detail_columns],
        "unusual_rank",
        keys=["table_name"],
    )
    return ranked.select(
        "table_name", "unusual_rank", "record_id", "surprise_bits", *detail_columns
    )
