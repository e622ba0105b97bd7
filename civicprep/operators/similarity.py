"""Edit-distance similarity joins that avoid comparing all pairs.

Each string gets signatures such that any two strings within the threshold share at least one; only
those candidate pairs are compared. Short strings use deletion signatures, which rarely produce false
positives. Long strings would need too many of those, so they are split into ``max_edits + 1``
segments: at least one segment must then be unchanged and close to its original position
(Li et al., "Pass-Join", VLDB 2011). If many strings share a segment, all edits between two of them
lie in the remainder, so the process is repeated on that remainder until no signature is skewed.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.operators.joins import join_lookup
from civicprep.sources.folders import materialize

MAX_SHORT_TEXT_LENGTH = 32
MAX_TEXTS_PER_SEGMENT = 50


def edit_distance_join(
    left: DataFrame,
    left_text: str,
    right: DataFrame,
    right_text: str,
    block: Sequence[str],
    max_edits: int,
) -> DataFrame:
    """Join rows that match on the blocking keys ``block`` and whose strings are at most ``max_edits`` apart.

    Adds the Levenshtein distance in code points as ``edits``. Both inputs must be deduplicated
    and must share no column names other than those in ``block``.
    """
    left = left.withColumn("_probe", F.xxhash64(*block, left_text))
    right = right.withColumn("_target", F.xxhash64(*block, right_text))
    block_hash = F.xxhash64(*block)
    probes = left.select("_probe", block_hash, left_text)
    targets = right.select("_target", block_hash, right_text)
    pairs = find_candidate_pairs(probes, targets, max_edits).toDF("_probe", "_target")
    candidates = left.join(pairs, "_probe").join(right, [*block, "_target"])
    scored_pairs = candidates.drop("_probe", "_target").withColumn(
        "edits", F.levenshtein(left_text, right_text, max_edits)
    )
    return scored_pairs.where(F.col("edits") >= 0)


def find_candidate_pairs(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return distinct (``probe``, ``target``) id pairs that share a signature. Inputs are (id, block hash, text)."""
    probes, targets = (df.toDF("id", "signature", "rest") for df in (probes, targets))
    length = F.length("rest")
    offsets = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    probe_signatures, target_signatures = [], []
    while True:
        probe_signatures.append(
            _with_deletion_signatures(
                probes.where(length <= MAX_SHORT_TEXT_LENGTH + max_edits), max_edits
            )
        )
        target_signatures.append(
            _with_deletion_signatures(
                targets.where(length <= MAX_SHORT_TEXT_LENGTH), max_edits
            )
        )

        target_length = length + F.col("growth")
        probes = probes.withColumn("growth", F.explode(offsets)).where(
            target_length > MAX_SHORT_TEXT_LENGTH
        )
        probes = _with_segment_signatures(
            probes.withColumn("shift", F.explode(offsets)),
            target_length,
            F.col("shift"),
            max_edits,
        )
        targets = _with_segment_signatures(
            targets.where(length > MAX_SHORT_TEXT_LENGTH), length, F.lit(0), max_edits
        )
        signature_counts = targets.groupBy("signature").count()
        skewed_signatures = materialize(
            signature_counts.where(F.col("count") > MAX_TEXTS_PER_SEGMENT).drop("count")
        )
        probe_signatures.append(
            join_lookup(probes, skewed_signatures, ["signature"], "left_anti")
        )
        target_signatures.append(
            join_lookup(targets, skewed_signatures, ["signature"], "left_anti")
        )
        if skewed_signatures.isEmpty():
            break
        probes = materialize(
            join_lookup(
                probes, skewed_signatures, ["signature"], "left_semi"
            ).distinct()
        )
        targets = materialize(
            join_lookup(targets, skewed_signatures, ["signature"], "left_semi")
        )

    def union_signatures(dfs: Sequence[DataFrame], id_alias: str) -> DataFrame:
        return reduce(
            DataFrame.union,
            (df.select(F.col("id").alias(id_alias), "signature") for df in dfs),
        )

    # Force a sort-merge join: the optimizer underestimates the signature fan-out and must not choose a broadcast.
    matches = union_signatures(probe_signatures, "probe").join(
        union_signatures(target_signatures, "target").hint("merge"), "signature"
    )
    return matches.select("probe", "target").distinct()


def _delete_range(start: Column, end: Column) -> Column:
    return F.concat(F.substr("rest", F.lit(1), start), F.substr("rest", end + 1))


def _with_deletion_signatures(df: DataFrame, max_deletions: int) -> DataFrame:
    """Emit a signature for each way to delete up to ``max_deletions`` characters; deleting past the end is a no-op."""
    position = F.col("cut")
    df = df.withColumn("cut", F.lit(0))
    for _ in range(max_deletions):
        df = df.withColumn("cut", F.explode(F.sequence(position, F.length("rest"))))
        df = df.withColumn("rest", _delete_range(position, position + 1))
    return df.withColumn("signature", F.xxhash64("signature", "rest"))


def _with_segment_signatures(
    df: DataFrame, length: Column, shift: Column, max_edits: int
) -> DataFrame:
    """Emit each segment's signature and remainder, using the bounds for a string of ``length`` offset by ``shift``."""
    segment = F.col("segment")
    start, end = (
        F.floor(length * boundary / (max_edits + 1)).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    df = df.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    ).where(start >= 0)
    signature = F.xxhash64(
        "signature", length, segment, F.substr("rest", start + 1, end - start)
    )
    return df.select(
        "id", signature.alias("signature"), _delete_range(start, end).alias("rest")
    )
