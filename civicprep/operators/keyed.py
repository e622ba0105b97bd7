"""Skew-resistant per-key aggregations for data where one key has a large share of the rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicprep.functions.text import ColumnOrName


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count. Ties go to the smallest value."""
    return F.min_by(
        value_col,
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count_col), value_col)),
    )


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each key's most frequent non-null value, the smallest on a tie. Keys with only nulls are omitted."""
    counts_df = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return counts_df.groupBy(*keys).agg(
        weighted_mode(value_col, "count").alias(value_col)
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return each key's last row by ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    last_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    )
    return last_df.select(*keys, "_last.*").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    Spark turns the rank filter into a limit that every task applies before the shuffle, so a
    group's window receives at most ``limit`` rows from each task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_col) <= limit)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch of a task, without a shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation, and would send every duplicate of a row
    to the same task. Batch queries do not need this.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct_table = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct_table.to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def with_run_start(
    df: DataFrame, keys: Sequence[str], date_col: str, max_gap_days: int
) -> DataFrame:
    """Sessionize each key's dates into runs with gaps of at most ``max_gap_days``, and add ``run_start``.

    ``df`` has one row per key and day, so the date range bounds the window size even for hot keys.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    continues_run = F.datediff(date_col, F.lag(date_col).over(window)) <= max_gap_days
    run_starts_df = df.withColumn(
        "run_start", F.when(continues_run, None).otherwise(F.col(date_col))
    )
    return run_starts_df.withColumn("run_start", F.max("run_start").over(window))
