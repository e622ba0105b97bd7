"""Impute missing violation classes, victim outcomes and coordinates.

One fifth of the IDs are held out of training but still scored, so that each model can be evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.geo import EAST, NORTH, SOUTH, WEST, parse_location
from civicprep.functions.text import label, to_number, remove_substring
from civicprep.operators.learning import with_probability, with_text_class
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.operators.regression import robust_linear_fit
from civicprep.plans.codes import DIED, UNKNOWN_OUTCOME
from civicprep.plans.records import deduplicate_violations, murder_code
from civicprep.sources.folders import materialize

CLASSES = ("a", "b", "c", "i")
HOLDOUT_MODULUS = 5

# Features for the death probability model, in addition to the hour. Race is deliberately excluded.
DEATH_FEATURE_COLUMNS = (
    "boro",
    "place_side",
    "place_class",
    "place_desc",
    "vic_age_group",
    "vic_sex",
)


def _is_holdout(id_column: str) -> Column:
    return F.col(id_column) % HOLDOUT_MODULUS == 0


def predict_classes(violations: DataFrame) -> DataFrame:
    """Classify each violation from its description alone, returning ``predicted_class`` and ``known_class``."""
    class_label = label("violation_class")
    known_class = F.when(class_label.isin(*CLASSES), class_label)
    rows = deduplicate_violations(
        violations,
        known_class=known_class,
        held_out=_is_holdout("violation_id"),
        text=label("description"),
    )
    target = F.when(~F.col("held_out"), F.col("known_class"))
    return with_text_class(
        materialize(rows), "text", target, fallback="b", name="predicted_class"
    ).drop("text")


def predict_deaths(shootings: DataFrame) -> DataFrame:
    """Predict each victim's ``death_probability``. The holdout split is by incident, not by victim."""
    hour = F.regexp_substr("occur_time", F.lit(r"\A\s*[0-9]{1,2}(?=:)")).cast("int")
    # Overlapping bins smooth the estimates across adjacent hours.
    hour_bins = {
        f"band_{shift}": F.floor(F.pmod(hour + shift, 24) / 6).cast("string")
        for shift in (0, 2, 4)
    }
    features = {name: label(name) for name in DEATH_FEATURE_COLUMNS} | hour_bins
    rows = select_with_pushdown_barrier(
        shootings,
        "incident_key",
        murder_code=murder_code(),
        held_out=_is_holdout("incident_key"),
        **features,
    )
    target = F.when(
        ~F.col("held_out") & (F.col("murder_code") != UNKNOWN_OUTCOME),
        F.col("murder_code") == DIED,
    )
    return with_probability(
        rows, list(features), target, "death_probability", caution=5
    ).drop(*features)


def predict_coordinates(shootings: DataFrame) -> DataFrame:
    """Predict latitude and longitude for each victim with projected x/y coordinates.

    At city scale, a map projection is linear to within metres. Training points are deduplicated so
    that one frequent location cannot dominate the fit. If there is no training data, predictions
    fall back to the centre of the city's bounding box.
    """
    rows = select_with_pushdown_barrier(
        shootings,
        "incident_key",
        x=to_number(remove_substring("x_coord_cd", ",")),
        y=to_number(remove_substring("y_coord_cd", ",")),
        place=parse_location(),
        held_out=_is_holdout("incident_key"),
    )
    rows = rows.dropna(subset=["x", "y"]).select(
        "incident_key", "x", "y", "place.*", "held_out"
    )
    training_points = materialize(
        rows.where(~F.col("held_out"))
        .select("x", "y", "latitude", "longitude")
        .dropna()
        .distinct()
    )
    predictions = robust_linear_fit(
        training_points, ["x", "y"], ["latitude", "longitude"]
    )
    latitude, longitude = predictions or (
        F.lit((SOUTH + NORTH) / 2),
        F.lit((WEST + EAST) / 2),
    )
    return rows.withColumns(
        {"fitted_latitude": latitude, "fitted_longitude": longitude}
    )
