"""Realignment of CSV fields shifted by unquoted commas.

Lines with the expected field count provide each column's distribution of value types. A line with
extra fields is then decoded by maximum likelihood: each token either starts the next column or
continues the current one, and text columns are far more likely to continue than numeric columns.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.fields import split_on_commas
from civicprep.functions.text import is_missing
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.operators.ragged import Layout

# Type 0 is a missing value, and types 1 to _MAX_INTEGER_DIGITS are integers with that many digits.
_MAX_INTEGER_DIGITS = 10
_NUMERIC_PATTERNS = (
    r"\A\s*[0-9]+[/-][0-9]+[/-][0-9]",  # a date
    r"\A\s*[0-9]+\.[0-9]+\s*\z",  # a positive decimal
    r"\A\s*-[0-9.]+\s*\z",  # a negative number
    r"\A\s*\p{L}\s*\z",  # one letter
)
_WORD_PATTERNS = (
    r"\A\s*\p{L}++\s*\z",  # one word
    r"\A\s*\S++\s*\z",  # a code
    r"\A[^0-9]*+\z",  # text without digits
)
_FIRST_WORD_TYPE = 1 + _MAX_INTEGER_DIGITS + len(_NUMERIC_PATTERNS)
_OTHER_TYPE = _FIRST_WORD_TYPE + len(_WORD_PATTERNS)
_NUM_VALUE_TYPES = _OTHER_TYPE + 1

# Probability of each type after an embedded comma: usually text, rarely numeric, almost never missing.
_FRAGMENT_TYPE_PROBABILITIES = (
    [0.002]
    + [0.01] * (_FIRST_WORD_TYPE - 1)
    + [0.2] * (_NUM_VALUE_TYPES - _FIRST_WORD_TYPE)
)

# Probability of each type before the first embedded comma of a text field.
_FRAGMENT_PROBABILITY = 0.02

# Additive smoothing, so that a type never seen in a column has a small nonzero probability.
_PSEUDO_COUNT = 0.01


def _classify_value(value: Column) -> Column:
    num_digits = F.least(F.length(value), F.lit(_MAX_INTEGER_DIGITS))
    value_type = F.when(is_missing(value), 0).when(
        value.rlike(r"\A[0-9]++\z"), num_digits
    )
    for type_id, pattern in enumerate(
        _NUMERIC_PATTERNS + _WORD_PATTERNS, start=_MAX_INTEGER_DIGITS + 1
    ):
        value_type = value_type.when(value.rlike(pattern), type_id)
    return value_type.otherwise(_OTHER_TYPE)


def _estimate_type_probabilities(aligned_df: DataFrame, width: int) -> np.ndarray:
    """Estimate each column's value type distribution. The layout bounds the size of the collected result."""
    tokens = aligned_df.select(F.posexplode("pieces").alias("position", "value"))
    counts = np.full((width, _NUM_VALUE_TYPES), _PSEUDO_COUNT)
    for position, value_type, count in (
        tokens.groupBy("position", _classify_value(F.col("value"))).count().collect()
    ):
        counts[position, value_type] += count
    return counts / counts.sum(axis=1, keepdims=True)


def _infer_field_boundaries(
    token_types: Sequence[int], type_probs: np.ndarray
) -> list[int]:
    """Return each column's starting token index, found by Viterbi decoding, followed by the token count."""
    width = len(type_probs)
    # Any tokens may follow the last column, and a text column may begin with a fragment of any type.
    text_probs = np.append(type_probs[:-1, _FIRST_WORD_TYPE:].sum(axis=1), 1.0)
    start_log_probs = np.log(
        type_probs + _FRAGMENT_PROBABILITY * text_probs[:, np.newaxis]
    )
    continue_log_probs = np.log(np.outer(text_probs, _FRAGMENT_TYPE_PROBABILITIES))
    scores = np.full(width, -np.inf)
    scores[0] = 0.0
    starts_column = np.zeros((len(token_types), width), dtype=bool)
    for token_index in range(1, len(token_types)):
        start_scores = (
            np.concatenate(([-np.inf], scores[:-1]))
            + start_log_probs[:, token_types[token_index]]
        )
        continue_scores = scores + continue_log_probs[:, token_types[token_index]]
        starts_column[token_index] = start_scores > continue_scores
        scores = np.maximum(start_scores, continue_scores)
    bounds = [len(token_types)]
    for token_index in range(len(token_types) - 1, 0, -1):
        if starts_column[token_index, width - len(bounds)]:
            bounds.append(token_index)
    return [0, *reversed(bounds)]


def realign(lines: DataFrame, layout: Layout) -> DataFrame:
    """Realign the fields of each non-header ``line`` to the layout and report an ``outcome``.

    The outcome is ``aligned``, ``short``, ``trailing_fields`` (extra fields only at the end) or
    ``realigned``. Only realigned lines change: the commas inside their ``merged_columns`` are removed,
    as in quote repair. Only lines with extra fields go through the pandas UDF.
    """
    split_df = select_with_pushdown_barrier(
        lines, "line_pos", "line", pieces=split_on_commas("line")
    )
    split_df = split_df.where(F.get("pieces", 0) != layout.columns[0]).withColumn(
        "width", F.size("pieces")
    )
    type_probs = _estimate_type_probabilities(
        split_df.where(F.col("width") == layout.width), layout.width
    )

    @F.pandas_udf("array<int>")
    def infer_bounds(token_types: pd.Series) -> pd.Series:
        sequences = [tuple(sequence) for sequence in token_types]
        bounds_by_sequence = {
            sequence: _infer_field_boundaries(sequence, type_probs)
            for sequence in set(sequences)
        }
        return pd.Series([bounds_by_sequence[sequence] for sequence in sequences])

    def count_tokens(position: Column) -> Column:
        return F.get("bounds", position + 1) - F.get("bounds", position)

    def rebuild_field(_name: Column, position: Column) -> Column:
        tokens = F.slice(
            "pieces", F.get("bounds", position) + 1, count_tokens(position)
        )
        return F.when(position < layout.width - 1, F.array_join(tokens, "")).otherwise(
            F.array_join(tokens, ",")
        )

    wide_df = split_df.where(F.col("width") > layout.width).withColumn(
        "bounds", infer_bounds(F.transform("pieces", _classify_value))
    )
    merged_columns = F.filter(
        F.lit(list(layout.columns[:-1])),
        lambda _name, position: count_tokens(position) > 1,
    )
    rebuilt_df = wide_df.select(
        "line_pos",
        "width",
        F.when(F.size(merged_columns) > 0, "realigned")
        .otherwise("trailing_fields")
        .alias("outcome"),
        F.array_join(merged_columns, ",").alias("merged_columns"),
        F.array_join(
            F.transform(F.lit(list(layout.columns)), rebuild_field), ","
        ).alias("line"),
    )
    outcome = F.when(F.col("width") < layout.width, "short").otherwise("aligned")
    unchanged_df = split_df.where(F.col("width") <= layout.width).select(
        "line_pos", "width", outcome, F.lit(""), "line"
    )
    return rebuilt_df.union(unchanged_df)
