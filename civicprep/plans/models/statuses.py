"""Severity suggestions for statuses missing from the code table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.text import label
from civicprep.operators.joins import join_lookup
from civicprep.operators.ordered_groups import OrderedGroups
from civicprep.plans.records import UPDATE_ORDER, union_snapshot_and_updates, open_code
from civicprep.sources.folders import materialize

MAX_EDITS_PER_WORD = 2

# Reject a severity more than this many standard deviations (floored at 1) from the history-based mean.
CONTRADICTION_THRESHOLD = 2.5


def suggest_severities(contexts: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Suggest a severity, with supporting evidence, for each unmapped status from :func:`count_status_contexts`.

    The history-based estimate is the mean severity of mapped statuses in the same contexts: same previous
    status, same next status, and same open flag. The text-based estimate is the severity of the most
    similar mapped status. A word-by-word fuzzy match of that status inherits its severity (``basis`` is
    ``wording``); otherwise the two estimates are blended (``both``). A single word such as "not" can invert
    the meaning, so the text-based estimate is ignored when the history contradicts it (``history``).
    Without any evidence the suggestion is null (``none``).
    """
    contexts = join_lookup(contexts, status_codes, ["status"])
    mapped = contexts.where(F.isnotnull("severity"))
    unmapped = contexts.where(F.isnull("severity"))

    count = F.col("count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(count * value) / F.sum(F.when(value.isNotNull(), count))

    severity = F.col("severity")
    context_stats = mapped.groupBy("cue", "cue_value").agg(
        weighted_mean(severity).alias("mean"),
        weighted_mean(severity**2).alias("square"),
    )
    variance = F.greatest(
        weighted_mean(F.col("square")) - weighted_mean(F.col("mean")) ** 2, F.lit(1.0)
    )
    statuses = join_lookup(unmapped, context_stats, ["cue", "cue_value"]).groupBy(
        "status"
    )
    statuses = statuses.agg(
        F.sum(F.when(F.col("cue") == "open_code", count)).alias("occurrences"),
        weighted_mean(F.col("mean")).alias("history_severity"),
        F.sqrt(variance).alias("history_spread"),
    )
    evidence = join_lookup(
        statuses, _find_most_similar_status(statuses, status_codes), ["status"]
    ).fillna({"similarity": 0.0})

    similarity, text_estimate, history_estimate = map(
        F.col, ("similarity", "wording_severity", "history_severity")
    )
    is_contradicted = (
        F.abs(text_estimate - history_estimate)
        > CONTRADICTION_THRESHOLD * F.col("history_spread")
    ).eqNullSafe(True)
    is_fuzzy_match = _words_fuzzy_match("status", "closest_status") & ~is_contradicted
    text_weight = F.when(is_contradicted, 0.0).otherwise(F.sqrt(similarity))
    blended = F.coalesce(
        text_weight * text_estimate + (1 - text_weight) * history_estimate,
        history_estimate,
    )
    basis = (
        F.when(is_fuzzy_match, "wording")
        .when(text_weight > 0, "both")
        .when(history_estimate.isNotNull(), "history")
    )
    return evidence.withColumns(
        {
            "suggested_severity": F.when(is_fuzzy_match, text_estimate).otherwise(
                F.rint(blended).cast("int")
            ),
            "basis": basis.otherwise("none"),
        }
    )


def _words_fuzzy_match(left_column: str, right_column: str) -> Column:
    """Compare word pairs by edit distance. First characters must match, to distinguish "valid" from "invalid"."""

    def is_similar(word: Column, other: Column) -> Column:
        max_edits = F.least(F.floor(F.length(other) / 3), F.lit(MAX_EDITS_PER_WORD))
        return (
            word.startswith(other.substr(1, 1))
            & (F.levenshtein(word, other) <= max_edits)
        ).eqNullSafe(True)

    words = (
        F.regexp_extract_all(column, F.lit(r"\p{L}+|\p{N}+"), 0)
        for column in (left_column, right_column)
    )
    return F.array_min(F.zip_with(*words, is_similar))


def count_status_contexts(violations: DataFrame, updates: DataFrame) -> DataFrame:
    """Count occurrences of each status by previous status, by next status, and by open flag."""
    versions = union_snapshot_and_updates(violations, updates).select(
        "violation_id",
        *UPDATE_ORDER,
        label("current_status").alias("status"),
        open_code().alias("open_code")
    )
    versions = versions.where(F.isnotnull("status")).distinct()
    ordered_versions = OrderedGroups.of(
        versions, ["violation_id"], UPDATE_ORDER, sized_by=updates
    )
    transitions = (
        ordered_versions.with_previous("before", "status")
        .with_next("after", "status")
        .rows
    )
    contexts = transitions.select(
        "status", "before.status", "after.status", F.col("open_code").cast("string")
    )
    contexts = contexts.toDF("status", "before", "after", "open_code").unpivot(
        "status", None, "cue", "cue_value"
    )
    return materialize(contexts.dropna().groupBy("status", "cue", "cue_value").count())


def _extract_trigrams(column: str) -> Column:
    padded = F.regexp_replace(
        F.concat(F.lit(" "), column, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(...))")))


def _find_most_similar_status(
    statuses: DataFrame, status_codes: DataFrame
) -> DataFrame:
    """Find the closest mapped status for each status, by Jaccard similarity of character trigrams."""

    def explode_trigrams(df: DataFrame, column: str, size_column: str) -> DataFrame:
        return df.withColumn(size_column, F.size(_extract_trigrams(column))).withColumn(
            "triple", F.explode(_extract_trigrams(column))
        )

    mapped = status_codes.select("status", "severity").toDF(
        "closest_status", "wording_severity"
    )
    mapped_trigrams = materialize(
        explode_trigrams(mapped, "closest_status", "known_size")
    )
    overlap = join_lookup(
        explode_trigrams(statuses.select("status"), "status", "size"),
        mapped_trigrams,
        ["triple"],
        "inner",
    )
    overlap = overlap.groupBy(
        "status", "size", "closest_status", "wording_severity", "known_size"
    ).count()
    similarity = F.col("count") / (F.col("size") + F.col("known_size") - F.col("count"))
    best_match = F.max(
        F.struct(similarity.alias("similarity"), "closest_status", "wording_severity")
    )
    return (
        overlap.groupBy("status")
        .agg(best_match.alias("best"))
        .select("status", "best.*")
    )
