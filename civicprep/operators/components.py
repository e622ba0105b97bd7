"""Connected components of a graph of any size and diameter.

Alternating large-star and small-star rounds (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) connect every node to the minimum node of its component. The edge count never grows,
and in practice the number of rounds is logarithmic in the path length. Between rounds, each task also
contracts the edges in its own partition, which eliminates most rounds.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicprep.operators.joins import join_lookup
from civicprep.sources.folders import release_materialized, materialize

# A task contracts about this many edges at a time, which bounds its memory usage.
LINKS_PER_CHUNK = 2_000_000


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, name: str
) -> DataFrame:
    """Add the column ``name`` with the minimum node id in each row's connected component.

    ``edges`` must consist of two non-null integer columns.
    """
    src, dst = (F.col(column).cast("bigint") for column in edges.columns)
    parent_edges = edges.select(
        F.greatest(src, dst).alias("child"), F.least(src, dst).alias("parent")
    )
    parent_edges = _contract_edges(
        parent_edges.where(F.col("child") != F.col("parent"))
    )
    while not _has_converged(parent_edges):
        large_star_edges = materialize(_large_star(parent_edges))
        release_materialized(parent_edges)
        parent_edges = _contract_edges(_small_star(large_star_edges))
        release_materialized(large_star_edges)
    roots = parent_edges.distinct().toDF(node_col, name)
    return nodes.join(roots, node_col, "left").withColumn(
        name, F.coalesce(name, node_col)
    )


def _min_parents(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent")).toDF(node_col, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent."""
    joined = join_lookup(edges, _min_parents(edges, "parent"), ["parent"])
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that parent."""
    joined = join_lookup(edges, _min_parents(edges, "child"), ["child"])
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(new_child.alias("child"), F.col("lowest").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has a single parent and no parent is itself a child."""
    candidate_roots = edges.select(
        F.explode(F.array("child", "parent")).alias("node"), "parent"
    )
    per_node = candidate_roots.groupBy("node").agg(
        (F.min("parent") != F.max("parent")).alias("torn")
    )
    return per_node.where("torn").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.distinct().mapInArrow(_contract_chunks, "child bigint, parent bigint")
    )


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
        num_edges += batch.num_rows
        if num_edges >= LINKS_PER_CHUNK:
            yield _to_star_edges(np.hstack(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _to_star_edges(np.hstack(chunk))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Rewrite edges so that each node points directly to the minimum node of its component."""
    node_ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(node_ids))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = node_ids != node_ids[root]
    return pa.record_batch(
        {"child": node_ids[is_child], "parent": node_ids[root][is_child]}
    )
