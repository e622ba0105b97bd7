"""Reassembly of multiline records that were split by line breaks inside quoted fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.functions.fields import has_unbalanced_quotes
from civicprep.operators.numbering import with_running_total
from civicprep.operators.ordered_groups import OrderedGroups
from civicprep.sources.folders import materialize


def merge_multiline_records(lines: DataFrame, is_record_start: Column) -> DataFrame:
    """Append each line to the previous record, separated by a space, while that record has an unclosed quote.

    A line matching ``is_record_start`` always begins a new record, which keeps a stray quote
    from consuming the rest of its file. Returns ``line_pos`` (of the first line), ``file_name``,
    ``line_count``, ``record`` and ``balanced``.

    No task scans a whole file sequentially. The start lines split a file into segments, and within a
    segment each pair of lines with an odd quote count delimits one record. Segments and pairs are both
    identified by running totals. The text of a start line with balanced quotes is never shuffled.
    """
    flagged_df = lines.withColumns(
        {"starts": is_record_start, "odd": has_unbalanced_quotes("line")}
    )
    is_complete = F.col("starts") & ~F.col("odd")
    unbalanced_flag = F.col("odd").cast("int")

    segmented_df = materialize(
        flagged_df.withColumn("line", F.when(~is_complete, F.col("line")))
    )
    segmented_df = with_running_total(
        segmented_df,
        "stretch",
        F.col("starts").cast("int"),
        "line_pos",
        by=["file_name"],
    )
    candidates_df = materialize(segmented_df.where(~is_complete))
    candidates_df = (
        OrderedGroups.of(candidates_df, ["file_name", "stretch"], ["line_pos"])
        .with_running_total("odds", unbalanced_flag)
        .rows
    )

    prior_unbalanced_count = F.col("odds") - unbalanced_flag
    in_quoted_span = F.col("odd") | (prior_unbalanced_count.bitwiseAND(1) == 1)
    record_key = F.when(
        in_quoted_span, F.shiftright(prior_unbalanced_count, 1)
    ), F.when(~in_quoted_span, F.col("line_pos"))
    merged_df = candidates_df.groupBy("file_name", "stretch", *record_key).agg(
        F.min("line_pos").alias("line_pos"),
        F.count("*").alias("line_count"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("line_pos", "line")))["line"], " "
        ).alias("record"),
        (F.sum(unbalanced_flag) != 1).alias("balanced"),
    )
    complete_df = flagged_df.where(is_complete).select(
        "line_pos", "file_name", F.lit(1), "line", F.lit(True)
    )
    return merged_df.select(
        "line_pos", "file_name", "line_count", "record", "balanced"
    ).union(complete_df)
