"""Approximate aggregations using mergeable sketches: a single scan, shuffling only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.functions.text import label, named
from civicprep.operators.column_stats import column_name_at
from civicprep.operators.projection import select_with_pushdown_barrier

# 2**14 registers give a standard error of 0.8%, so an error of 5% is six standard errors away.
_REGISTER_BITS = 14

# A frequent-items sketch that tracks m items has a count error of at most 3.5 / m of the total row count.
_ERROR_FACTOR = 3.5

# Per-task sketches are first merged in this many groups, so that no single task merges all of them.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.spark_partition_id() % _MERGE_GROUPS


def estimate_distinct_labels(
    df: DataFrame, columns: Sequence[str], period: Column
) -> DataFrame:
    """Estimate each column's distinct label count per ``period``, and merge the HLL sketches for the period ``all``."""
    labels = select_with_pushdown_barrier(
        df, period=period, labels=F.transform(F.array(*map(named, columns)), label)
    )
    sketches = F.array(
        *(
            F.hll_sketch_agg(F.get("labels", index), _REGISTER_BITS)
            for index in range(len(columns))
        )
    )
    period_sketches = (
        labels.withColumn("group", _merge_group())
        .groupBy("period", "group")
        .agg(sketches.alias("sketches"))
    )
    column_sketches = period_sketches.select(
        "period", F.posexplode("sketches").alias("column_id", "sketch")
    )
    rollup_sketches = column_sketches.withColumn(
        "period", F.explode(F.array("period", F.lit("all")))
    )
    placeholder_rows = [("all", column_id, None) for column_id in range(len(columns))]
    placeholder_df = create_small_dataframe(
        df.sparkSession, placeholder_rows, "period string, column_id int, sketch binary"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        "distinct_estimate"
    )
    return (
        rollup_sketches.union(placeholder_df)
        .groupBy(column_name_at(columns).alias("column_name"), "period")
        .agg(estimate)
    )


def find_frequent_rows(df: DataFrame, min_share: float, tolerance: float) -> DataFrame:
    """Return the distinct rows that each make up at least ``min_share`` of ``df``, with a ``row_estimate``.

    No row with a frequency below ``min_share - tolerance`` is reported, and the estimation error is at most
    half of ``tolerance`` times the row count. These bounds are guaranteed regardless of row order.
    """
    max_error = tolerance / 2
    max_items_tracked = math.ceil(_ERROR_FACTOR / max_error)
    max_results = math.ceil(1 / (min_share - tolerance))

    items = df.select(
        F.to_json(F.struct("*")).alias("item"), _merge_group().alias("group")
    )
    group_sketches = items.groupBy("group").agg(
        F.call_function(
            "approx_top_k_accumulate", "item", F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so empty input yields no rows; a global aggregate would have no sketches to merge.
    merged_sketch = group_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(max_results))
    estimates = merged_sketch.select("rows", F.inline(top_k))
    frequent_items = estimates.where(
        F.col("count") >= (min_share - max_error) * F.col("rows")
    )
    return frequent_items.select(
        F.from_json("item", df.schema).alias("row"), "count"
    ).select("row.*", F.col("count").alias("row_estimate"))
