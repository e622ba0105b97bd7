"""Exact top-k search by inner product, with a ball tree per shard.

Vectors are hashed into shards and queries into blocks, both of bounded size; a task searches one shard for one
block. The shards are taken in waves that grow eightfold. After each wave every query's current k-th score is
handed to all shards of the next, which prune by it and return only what reaches it.

A row takes no part if its id or vector is null, a component is null or not finite, or the quantized vector is
so long (2**31 or more) that a score might overflow. Shorter vectors are padded with zeros. Every row is a
candidate and, if selected, a query of its own, also when ids repeat. Other columns are left out, and an empty
table gives an empty result.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicprep.llm.ball_tree import NO_SCORE, search_top_k
from civicprep.sources.folders import materialize

QUANTIZATION_SCALE = 256
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8192
ROUND_GROWTH_FACTOR = 8

_HIT_COLUMNS = ("query_row", "query_id", "vec_id", "score")


def _quantize_vectors(
    vectors: DataFrame, is_query: Column, steps_per_unit: int
) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda value: value.cast("double") * steps_per_unit
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"),
        scaled.alias("vector"),
        is_query.alias("is_query"),
    )
    # Null, infinite and NaN components all make this comparison fail.
    usable = (
        F.aggregate("vector", F.lit(0.0), lambda total, value: total + value * value)
        < 2.0**62
    )
    rows = rows.where(usable & F.col("vec_id").isNotNull())
    whole = F.transform("vector", lambda value: F.floor(value))
    return materialize(
        rows.withColumns({"vector": whole, "row": F.monotonically_increasing_id()})
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _run_search_round(
    sharded: DataFrame, queries: DataFrame, wave: range, blocks: int, width: int, k: int
) -> DataFrame:
    def hits(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.schema(
                [(name, pa.int64()) for name in _HIT_COLUMNS]
            ).empty_table()
        shard = shard.sort_by("vec_id")
        own_places = pc.index_in(block["row"], shard["row"]).fill_null(-1).to_numpy()
        floors = block["floor"].fill_null(NO_SCORE).to_numpy()
        found = search_top_k(
            _to_matrix(shard["vector"], width),
            _to_matrix(block["vector"], width),
            k,
            floors,
            own_places,
        )
        query, rank = np.nonzero(found.scores != NO_SCORE)
        asked = block.select(["row", "vec_id"]).take(query).columns
        answers = [
            shard["vec_id"].take(found.places[query, rank]),
            found.scores[query, rank],
        ]
        return pa.table(asked + answers, names=_HIT_COLUMNS)

    def each_of(numbers: range) -> Column:
        return F.explode(
            F.sequence(
                F.lit(numbers[0]).cast("bigint"), F.lit(numbers[-1]).cast("bigint")
            )
        )

    shards = sharded.where(F.col("shard").between(wave[0], wave[-1])).withColumn(
        "block", each_of(range(blocks))
    )
    asking = queries.withColumns(
        {"block": F.pmod(F.xxhash64("row"), F.lit(blocks)), "shard": each_of(wave)}
    )
    tiles = shards.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block"))
    return tiles.applyInArrow(
        hits, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
    )


def top_inner_products(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    steps_per_unit: int = QUANTIZATION_SCALE,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """For each row that ``is_query``, the ``k`` other rows with the highest inner product, or all if fewer.

    Each component x of ``embedding`` counts as floor(``steps_per_unit`` * x), so scores are exact integers.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    """
    rows = _quantize_vectors(vectors, is_query, steps_per_unit)
    n_rows, n_queries, width = rows.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
    ).first()
    shards = math.ceil(n_rows / shard_rows) or 1
    blocks = math.ceil(n_queries / block_queries) or 1
    sharded = rows.select(
        "row",
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"),
    )
    queries = materialize(rows.where("is_query").select("row", "vec_id", "vector"))
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )

    def best_of(hits: DataFrame) -> DataFrame:
        return hits.withColumn("rank", rank).where(F.col("rank") <= k)

    wave = range(1)
    unbounded = queries.withColumn("floor", F.lit(None).cast("bigint"))
    best = best_of(_run_search_round(sharded, unbounded, wave, blocks, width, k))
    while wave := range(wave.stop, min(wave.stop * ROUND_GROWTH_FACTOR, shards)):
        best = materialize(best)
        floors = best.where(F.col("rank") == k).select(
            F.col("query_row").alias("row"), F.col("score").alias("floor")
        )
        hits = _run_search_round(
            sharded, queries.join(floors, "row", "left"), wave, blocks, width, k
        )
        best = best_of(best.drop("rank").unionByName(hits))
    return best.select("query_id", "rank", "vec_id", "score")
