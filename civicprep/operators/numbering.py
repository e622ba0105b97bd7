"""Gapless row numbers and running totals over a whole table, without a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How many bits of a 64-bit position each level of blocks spans. Positions are unique, so no window
# partition exceeds 2**22 rows, regardless of table size or gaps between positions.
_LEVEL_BITS = (20, 22, 22)
_SIGN_BIT = -(1 << 63)


def with_running_total(
    df: DataFrame, name: str, amount: Column, position_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running total of ``amount`` within each group, ordered by ``position_col``.

    ``position_col`` must hold unique integers, and neither it nor the ``by`` columns may be null. Rows
    are summed within blocks of adjacent positions; each block is then offset by the total of the
    preceding blocks, which is computed recursively. The rows are shuffled once, and the result depends
    only on their values, so it is deterministic across task retries.
    """
    unsigned_position = F.col(position_col).cast("bigint").bitwiseXOR(_SIGN_BIT)
    prepared_df = df.withColumns({"_position": unsigned_position, "_amount": amount})
    return _with_prefix_sum(prepared_df, list(by), _LEVEL_BITS).select(
        *df.columns, F.col("_total").alias(name)
    )


def _with_prefix_sum(
    df: DataFrame, by: list[str], level_bits: Sequence[int]
) -> DataFrame:
    block_keys = [*by, "_block"]
    df = df.withColumn("_block", F.shiftrightunsigned("_position", level_bits[0]))
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed_df = df.withColumn("_total", F.sum("_amount").over(running_window))
    if len(level_bits) == 1:
        return summed_df
    block_totals_df = df.groupBy(*by, F.col("_block").alias("_position")).agg(
        F.sum("_amount").alias("_amount")
    )
    offsets_df = _with_prefix_sum(block_totals_df, by, level_bits[1:]).select(
        *by,
        F.col("_position").alias("_block"),
        (F.col("_total") - F.col("_amount")).alias("_offset")
    )
    return summed_df.join(offsets_df, block_keys, "left").withColumn(
        "_total", F.col("_total") + F.col("_offset")
    )


def with_row_index(
    df: DataFrame, position_col: str, name: str = "row_index"
) -> DataFrame:
    """Number the rows from 1, without gaps, ordered by the unique integers in ``position_col``."""
    return with_running_total(df, name, F.lit(1), position_col)


def number_lines(lines: DataFrame, after: int = 0) -> DataFrame:
    """Number lines by ``line_pos``, starting at ``after + 1``, and prefix each line with its number."""
    return prepend_row_index(
        with_row_index(lines.select("line_pos", "line"), "line_pos"), after
    )


def prepend_row_index(numbered_df: DataFrame, after: int = 0) -> DataFrame:
    """Offset each ``row_index`` by ``after`` and prepend it to its ``line``."""
    row_index = F.col("row_index") + after
    return numbered_df.select(
        row_index.alias("row_index"), F.concat_ws(",", row_index, "line").alias("line")
    )


def parse_row_index(lines: DataFrame) -> DataFrame:
    """Parse numbered lines that were stored as text back into ``row_index`` and ``line``."""
    return lines.select(
        F.substring_index("line", ",", 1).cast("bigint").alias("row_index"), "line"
    )
