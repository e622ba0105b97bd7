"""Toxicity severity scoring using cumulative-link ordinal regression on sparse text features.

A document's score is a weighted sum of its word and prefix features. Features are normalized by document length,
so an incidental occurrence in a long text has little effect. All grades share the weights and differ only in their
threshold: P(grade > k) = sigmoid(score - threshold k). The model is trained on at most ``max_labelled`` documents
and ``max_features`` features. The sample is deduplicated, because a large group of duplicates would otherwise make
all of its words look predictive. Scoring is a single pass over all documents, without a shuffle.

Labels with a null id or grade, or with no matching document, are ignored. If an id has several grades, the highest
is used. Null text is treated as empty. If the labels contain a single grade, every document gets that grade; if
they contain none, every document gets grade 0. Rows are scored independently, so ids may be null or duplicated.
Other columns are dropped, and empty input produces empty output.
"""

import re
from collections import Counter
from collections.abc import Collection, Container, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.llm.batches import select_id_and_text, to_list_array, split_batches
from civicprep.llm.shingles import shingle_sets
from civicprep.sources.folders import materialize, scratch_scope

MAX_LABELLED = 20_000
MAX_FEATURES = 2000
# Minimum log-likelihood gain on the sample's grades, in nats, for a feature to be a candidate.
MIN_LIKELIHOOD_RATIO = 6.0
L1_PENALTY, L2_PENALTY = 0.05, 0.02
FITTING_STEPS = 600
# A feature's value saturates at 1 once it occurs in this fraction of a document's words.
SATURATION_DENSITY = 0.02

_WORD_PATTERN = re.compile(r"\w+")
_PREFIX_LENGTHS = (4, 5, 6, 7)
_SHINGLE_WORDS, _SKETCH_SIZE = 5, 16
_FEATURE_MAP_TYPE = pa.map_(pa.string(), pa.float32())


def extract_features(
    texts: Iterable[str], only: Collection[str] | None = None
) -> Iterator[dict[str, float]]:
    """Extract lowercase word and prefix features from each text. Prefixes group the inflected forms of a word."""
    if only is None:
        return (_compute_densities(text, None) for text in texts)
    stems = {name[: _PREFIX_LENGTHS[0]] for name in only}
    return (
        {
            name: value
            for name, value in _compute_densities(text, stems).items()
            if name in only
        }
        for text in texts
    )


def _compute_densities(text: str, stems: Container[str] | None) -> dict[str, float]:
    words = _WORD_PATTERN.findall(text.lower())
    matched = (
        words
        if stems is None
        else [word for word in words if word[: _PREFIX_LENGTHS[0]] in stems]
    )
    counts = Counter(
        matched
        + [
            word[:length] + "-"
            for length in _PREFIX_LENGTHS
            for word in matched
            if len(word) >= length
        ]
    )
    saturation_count = SATURATION_DENSITY * len(words)
    return {name: min(count / saturation_count, 1.0) for name, count in counts.items()}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal model: feature weights, ascending grades, and the ascending thresholds between them."""

    weights: Mapping[str, float]
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def chances_above(self, texts: list[str]) -> np.ndarray:
        """Return P(grade > k) for each text and each grade k except the highest."""
        feature_items = (
            features.items() for features in extract_features(texts, only=self.weights)
        )
        scores = np.array(
            [
                sum(self.weights[name] * value for name, value in items)
                for items in feature_items
            ],
            float,
        )
        return _sigmoid(scores[:, None] - np.array(self.thresholds))


def fit_ordinal(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    num_features: int,
    levels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds to a sparse matrix with ``values`` at (``rows``, ``columns``).

    ``levels`` holds the class indices, which must be contiguous from 0. The penalized likelihood is maximized
    with proximal AdaGrad. Thresholds stay ordered because they are parameterized as the lowest threshold and
    the logarithms of the gaps.
    """
    cumulative_freq = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    prior_logits = np.log(cumulative_freq / (1 - cumulative_freq))
    parameters = np.concatenate(
        [np.zeros(num_features), prior_logits[:1], np.log(np.diff(prior_logits))]
    )
    weights, min_threshold, log_gaps = np.split(
        parameters, [num_features, num_features + 1]
    )
    squared_gradients = np.full(len(parameters), 1e-2)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum(np.concatenate([min_threshold, np.exp(log_gaps)]))

    for _ in range(FITTING_STEPS):
        bounds = np.concatenate([[-np.inf], compute_thresholds(), [np.inf]])
        scores = np.bincount(rows, weights[columns] * values, len(levels))
        upper = _sigmoid(bounds[levels + 1] - scores)
        lower = _sigmoid(bounds[levels] - scores)
        likelihood = np.maximum(upper - lower, 1e-12)
        bound_grad = np.bincount(levels, lower * (1 - lower) / likelihood, len(bounds))
        bound_grad -= np.bincount(
            levels + 1, upper * (1 - upper) / likelihood, len(bounds)
        )
        gap_grad = np.cumsum(bound_grad[-2:0:-1])[::-1] * np.concatenate(
            [[1.0], np.exp(log_gaps)]
        )
        weight_grad = (
            np.bincount(columns, (1 - upper - lower)[rows] * values, num_features)
            + L2_PENALTY * weights
        )
        gradient = np.concatenate([weight_grad, gap_grad])
        squared_gradients += gradient**2
        learning_rates = 1 / np.sqrt(squared_gradients)
        parameters -= learning_rates * gradient
        weights[:] = np.sign(weights) * np.maximum(
            np.abs(weights) - L1_PENALTY * learning_rates[:num_features], 0
        )
    return weights, compute_thresholds()


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, grade_col: str, max_labelled: int
) -> DataFrame:
    """Sample at most ``max_labelled`` ids by hash and return their ``grade`` and ``text``."""
    texts = select_id_and_text(docs)
    grades = labels.select(
        F.col("doc_id").cast("bigint"), F.col(grade_col).cast("int").alias("grade")
    ).dropna()
    grades = grades.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched = grades.join(texts.select("doc_id").distinct(), "doc_id")
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    return (
        texts.join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates from the bounded sample: documents that mostly overlap earlier ones of the same grade."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            min_hashes = [
                shingles[:_SKETCH_SIZE]
                for shingles in shingle_sets(batch["text"], _SHINGLE_WORDS)
            ]
            yield batch.drop_columns("text").append_column(
                "sketch", to_list_array(min_hashes, np.int64)
            )

    sketches = sample.mapInArrow(
        compute_sketches, "doc_id bigint, grade int, sketch array<bigint>"
    )
    seen, retained_ids = set(), []
    for doc_id, grade, sketch in sorted(sketches.collect()):
        shingle_keys = {(grade, shingle) for shingle in sketch}
        if 2 * len(shingle_keys & seen) <= len(shingle_keys):
            retained_ids.append((doc_id,))
        seen |= shingle_keys
    return sample.join(
        F.broadcast(
            create_small_dataframe(sample.sparkSession, retained_ids, "doc_id bigint")
        ),
        "doc_id",
    )


def _explode_features(
    sample: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Return one row per document and feature."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = pa.array(
                extract_features(batch["text"].to_pylist(), only),
                _FEATURE_MAP_TYPE,
                size=batch.num_rows,
            )
            row_indices = np.repeat(np.arange(len(features)), np.diff(features.offsets))
            rows = batch.drop_columns("text").take(row_indices)
            yield rows.append_column("feature", features.keys).append_column(
                "value", features.items
            )

    return sample.mapInArrow(
        explode_batches, "doc_id bigint, grade int, feature string, value float"
    )


def _select_features(
    occurrences: DataFrame, priors: Mapping[int, float], max_features: int
) -> list[str]:
    """Select the features whose grade distribution differs most from ``priors``, by log-likelihood ratio."""
    counts = {grade: F.count_if(F.col("grade") == grade) for grade in priors}
    terms = (
        F.nvl(count * F.log(count / F.count("*") / priors[grade]), F.lit(0.0))
        for grade, count in counts.items()
    )
    candidates = (
        occurrences.groupBy("feature")
        .agg(sum(terms).alias("evidence"))
        .where(F.col("evidence") >= MIN_LIKELIHOOD_RATIO)
    )
    return [
        row.feature
        for row in candidates.orderBy(F.desc("evidence"), "feature").take(max_features)
    ]


def train(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    max_labelled: int = MAX_LABELLED,
    max_features: int = MAX_FEATURES,
) -> SeverityModel:
    """Fit a model to the integer column ``grade_col`` of ``labels``, joined to ``docs`` on ``doc_id``."""
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = _deduplicate_sample(
            materialize(_sample_labelled_docs(docs, labels, grade_col, max_labelled))
        )
        doc_ids, targets = (
            column.to_numpy()
            for column in sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
        )
        grades, levels, counts = np.unique(
            targets, return_inverse=True, return_counts=True
        )
        if len(grades) < 2:
            return SeverityModel({}, tuple(grades.tolist()) or (0,), ())
        priors = dict(zip(grades.tolist(), (counts / len(doc_ids)).tolist()))
        feature_names = _select_features(
            _explode_features(sample), priors, max_features
        )
        entries = _explode_features(sample, only=set(feature_names)).toArrow()
    entries = entries.sort_by([("doc_id", "ascending"), ("feature", "ascending")])
    feature_ids = pc.index_in(entries["feature"], pa.array(feature_names, pa.string()))
    entry_doc_ids, columns, values = (
        column.to_numpy()
        for column in (entries["doc_id"], feature_ids, entries["value"])
    )
    weights, thresholds = fit_ordinal(
        np.searchsorted(doc_ids, entry_doc_ids),
        columns,
        values,
        len(feature_names),
        levels,
    )
    nonzero_weights = {
        name: weight for name, weight in zip(feature_names, weights.tolist()) if weight
    }
    return SeverityModel(
        nonzero_weights, tuple(grades.tolist()), tuple(thresholds.tolist())
    )


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return each row's ``doc_id``, expected ``severity``, median ``grade`` and ``toxic`` flag (grade above 0)."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades = np.array(model.grades, np.int32)
        for batch in split_batches(batches):
            tail_probs = model.chances_above(batch["text"].to_pylist())
            severity = grades[0] + (tail_probs * np.diff(grades)).sum(axis=1)
            median = grades[(tail_probs > 0.5).sum(axis=1)]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "severity": severity, "grade": median}
            )

    predictions = select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id bigint, severity double, grade int"
    )
    return predictions.withColumn("toxic", F.col("grade") > 0)
