"""Skew-resistant joins for data where one key has a large share of the rows."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe, get_source_size_bytes
from civicprep.functions.text import named

MAX_BROADCAST_BYTES = 10 << 20

# A key with more rows than this is hot, and is salted into buckets of about this size.
ROWS_PER_SALT = 50_000
_MAX_SALTS = 1 << 14
_SAMPLE_FRACTION = 0.01

# Only this many of the hottest keys are salted. Any other key has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys``, with null keys matching each other.

    The keys are packed into a struct. This also stops the join from reusing the partitioning of an
    aggregation on the same keys, which would keep adaptive execution from splitting a skewed partition.
    """
    join_key = F.struct(*keys)
    return left.join(
        right.withColumn("_key", join_key).drop(*keys), join_key == F.col("_key"), how
    ).drop("_key")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table that has few rows per key. Null keys match.

    The lookup table is broadcast if its source files fit within ``MAX_BROADCAST_BYTES``; materialize
    it first if it is far smaller or larger than those files. Above that size, hot keys are detected
    by sampling, their rows are salted, and their lookup rows are replicated for each salt. The sample
    affects only the partitioning, never the result. Sampling is eager; pass ``sized_by`` to sample
    a cheaper source of the same keys.
    """
    if get_source_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    hot_keys = (
        None
        if df.isStreaming
        else _find_hot_keys(df if sized_by is None else sized_by, keys)
    )
    if hot_keys is None:
        return null_safe_join(df, lookup_df, keys, how)

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return side_df.join(
            F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        ).drop("_key_hash")

    annotated_df = with_salt_count(df)
    hashable_cols = (
        named(name)
        for name, data_type in annotated_df.dtypes
        if not re.search(r"\b(map<|variant\b)", data_type)
    )
    # Hashing the partition id spreads even exact duplicates, and is stable across task retries.
    salted_df = annotated_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*hashable_cols, F.spark_partition_id()), "_salts")
    ).drop("_salts")
    all_salts = F.explode_outer(F.sequence(F.lit(0), F.col("_salts") - 1))
    replicated_df = (
        with_salt_count(lookup_df).withColumn("_salt", all_salts).drop("_salts")
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def deduplicate_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicate rows of hot keys, which a shuffle by ``keys`` would send to a single task.

    Other rows are neither shuffled nor dropped. Hot keys are detected eagerly from a sample.
    """
    hot_keys = _find_hot_keys(df, keys)
    if hot_keys is None:
        return df
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    hot_df, remaining_df = (
        df.join(F.broadcast(hot_keys), is_hot, how)
        for how in ("left_semi", "left_anti")
    )
    return remaining_df.unionByName(hot_df.distinct())


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if no key is hot."""
    sampled_per_salt = ROWS_PER_SALT * _SAMPLE_FRACTION
    counts_df = (
        df.select(*keys)
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(*keys))
        .count()
    )
    hot_key_counts = (
        counts_df.where(F.col("count") > sampled_per_salt)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    salt_counts = [
        (key_hash, min(math.ceil(count / sampled_per_salt), _MAX_SALTS))
        for key_hash, count in hot_key_counts
    ]
    return (
        create_small_dataframe(
            df.sparkSession, salt_counts, "_key_hash bigint, _salts bigint"
        )
        if salt_counts
        else None
    )
