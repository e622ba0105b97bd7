"""Anomaly scoring of rows by the surprisal of their value combinations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.functions.text import collection_literal
from civicprep.operators.joins import join_lookup
from civicprep.sources.folders import materialize


def with_surprisal(
    df: DataFrame, conditioned_on: Mapping[str, str | None]
) -> DataFrame:
    """Add ``surprise_bits`` to each row, along with ``odd_column``, the column that contributes most.

    ``conditioned_on`` maps each string column to score to the column expected to largely determine it,
    or None. A value's surprisal is -log2 of its frequency among rows with the same conditioning value.
    Only surprisal above the mean for those rows counts, so a column with many equally rare values is
    not flagged, while a common postcode in the wrong borough is. Null is treated as a regular value.
    ``odd_value`` and ``given_value`` are the most anomalous value and its conditioning value. Both, and
    ``odd_column``, are null in rows that score zero. The number of joins is independent of the column count.
    """
    values = F.array(*conditioned_on)
    context_values = F.array(
        *(
            F.col(name) if name else F.lit(None).cast("string")
            for name in conditioned_on.values()
        )
    )
    indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))

    # Counting hashes of the context and of the (context, value) pair is far cheaper than counting strings.
    cells = indexed_df.select(
        "_row",
        context_values.alias("causes"),
        F.posexplode(values).alias("place", "value"),
    )
    context_hash = F.xxhash64("place", F.get("causes", "place"))
    hashed_cells = cells.select(
        "_row",
        "place",
        context_hash.alias("context"),
        F.xxhash64(context_hash, "value").alias("case"),
    )

    counts = materialize(hashed_cells.groupBy("context", "case").count())
    baselines = counts.groupBy("context").agg(
        (F.sum(F.col("count") * F.log2("count")) / F.sum("count")).alias("typical")
    )
    # Round to whole millibits to keep the scores, and any ranking by them, free of floating-point noise.
    millibits = F.rint((F.col("typical") - F.log2("count")) * 1000).alias("millibits")
    scores = (
        join_lookup(counts, baselines, ["context"])
        .select("case", millibits)
        .where(F.col("millibits") > 0)
    )

    scores_by_row = join_lookup(
        hashed_cells.drop("context"), scores, ["case"], "inner"
    ).groupBy("_row")
    top_column_index = F.max_by(
        "place", F.col("millibits") * len(conditioned_on) - F.col("place")
    )
    totals = scores_by_row.agg(
        F.sum("millibits").alias("_millibits"), top_column_index.alias("_worst")
    )
    return indexed_df.join(totals, "_row", "left").select(
        *df.columns,
        (F.coalesce("_millibits", F.lit(0.0)) / 1000).alias("surprise_bits"),
        F.get(
            collection_literal(list(conditioned_on), "array<string>"), "_worst"
        ).alias("odd_column"),
        F.get(values, "_worst").alias("odd_value"),
        F.get(context_values, "_worst").alias("given_value"),
    )
