"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicprep.operators.joins import null_safe_join, join_lookup
from civicprep.sources.folders import materialize

_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    sampling_interval: int,
    seed: int = 0,
) -> DataFrame:
    """Sample one in ``sampling_interval`` records from each stratum, rounding the sample size up.

    Rows with the same integer ``key`` are duplicates of one record. Adds ``stratum_size`` and ``weight``,
    the number of records that each sampled record represents.

    The records with the smallest key hashes are sampled. To find the cutoff hash without sorting a whole
    stratum, records are counted in 65,536 hash buckets, and only the bucket containing the cutoff is
    ranked. Full rows are then filtered at the scan, so only sampled rows are ever shuffled.
    """
    key_hash = F.xxhash64(F.lit(seed), key)
    hashes = df.select(*strata, key_hash.alias("_lot")).distinct()
    hashes = hashes.withColumn("_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS))
    bucket_keys = [*strata, "_bucket"]

    stratum_window = Window.partitionBy(*strata)
    sample_size = F.ceil(F.col("stratum_size") / sampling_interval)
    preceding_count = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    buckets = (
        hashes.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
    )
    buckets = buckets.withColumn("_wanted", sample_size - preceding_count)
    cutoff_buckets = buckets.where(F.col("_wanted").between(1, F.col("count")))

    rank = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("_lot"))
    ranked_df = null_safe_join(hashes, cutoff_buckets, bucket_keys, "inner").withColumn(
        "_rank", rank
    )
    cutoffs = materialize(
        ranked_df.where(F.col("_rank") == F.col("_wanted")).select(
            *strata, "stratum_size", "_lot"
        )
    )
    sampled_df = (
        join_lookup(df, cutoffs, strata).where(key_hash <= F.col("_lot")).distinct()
    )
    return sampled_df.select(
        *df.columns,
        "stratum_size",
        (F.col("stratum_size") / sample_size).alias("weight")
    )
