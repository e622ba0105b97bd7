"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping by connected components.

Identical shingle sets are deduplicated first. PartEnum signatures (``partenum``) generate candidates among the rest,
and each edge is verified against the full sets. Grouping avoids enumerating all pairs within a group:

1. Each candidate is compared with one hub, the document with the highest ``commonness`` that shares a signature
   with it. This connects most of a group of any size in linear time.
2. Documents that share a signature but are not yet connected are assigned to blocks of bounded size. Each task
   verifies the candidate pairs in two blocks and returns only the edges that merge components.

A pair is skipped only if it cannot be similar or is already connected, so the components are exact.

Null text has no words, and a document without words matches nothing. A row with a null id matches nothing and has
a null component. Rows with the same id are versions of one document: each keeps its own size and is compared
separately, and all belong to the same component. Empty input produces an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from civicprep.llm.batches import select_id_and_text, to_list_array, split_batches
from civicprep.llm.partenum import JaccardThreshold, find_shared_signatures
from civicprep.llm.rows import row_digest
from civicprep.llm.shingles import shingle_sets
from civicprep.operators.components import with_component
from civicprep.operators.joins import join_lookup
from civicprep.sources.folders import materialize, materialize_with_cleanup

HOT_SAMPLE_FRACTION = 0.01
BLOCK_SHINGLES = 150_000
# Per-document overhead added to the shingle count, which limits the number of tiny documents in a block.
_DOCUMENT_WEIGHT = 64

_EDGE_SCHEMA = "doc_id bigint, other_id bigint"


def _compute_fingerprints(texts: DataFrame, width: int) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            sets = shingle_sets(chunk["text"], width)
            columns = {
                "n_shingles": list(map(len, sets)),
                "fingerprint": list(map(xxh3_128_digest, sets)),
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    return texts.mapInArrow(
        fingerprint_batches, "doc_id bigint, n_shingles bigint, fingerprint binary"
    )


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingles = to_list_array(shingle_sets(chunk["text"], width), np.int64)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})

    return texts.mapInArrow(
        shingle_batches, "doc_id bigint, shingles array<bigint>"
    ).where(F.size("shingles") > 0)


@dataclass(frozen=True)
class _Copies:
    """Exact duplicates: ``links`` to the smallest id with the same shingle set, and the ids to deduplicate."""

    links: DataFrame
    _special: DataFrame
    _repeated: DataFrame | None

    @classmethod
    def among(cls, fingerprints: DataFrame) -> "_Copies":
        valid = fingerprints.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        groups = valid.groupBy("fingerprint").agg(
            F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")
        )
        canonical_ids = materialize(
            groups.where(F.col("other_id") != F.col("last")).drop("last")
        )
        id_mapping = join_lookup(valid, canonical_ids, ["fingerprint"])
        id_mapping = materialize(
            id_mapping.select(
                "doc_id", F.coalesce("other_id", "doc_id").alias("other_id")
            )
        )
        is_copy = F.col("doc_id") != F.col("other_id")
        id_stats = id_mapping.groupBy("doc_id").agg(
            F.bool_and(is_copy).alias("is_copy"), F.count("*").alias("rows")
        )
        ids_to_dedupe = materialize(
            id_stats.where(F.col("is_copy") | (F.col("rows") > 1))
        )
        repeated_ids = ids_to_dedupe.where(~F.col("is_copy")).select("doc_id")
        return cls(
            id_mapping.where(is_copy),
            ids_to_dedupe.select("doc_id"),
            None if repeated_ids.isEmpty() else repeated_ids,
        )

    def removed_from(self, texts: DataFrame) -> DataFrame:
        texts = texts.where(F.col("doc_id").isNotNull())
        unique_texts = join_lookup(texts, self._special, ["doc_id"], "left_anti")
        if self._repeated is None:
            return unique_texts
        return unique_texts.unionByName(
            join_lookup(texts, self._repeated, ["doc_id"], "left_semi").distinct()
        )

    def once_each(self, texts: DataFrame) -> DataFrame:
        return texts if self._repeated is None else texts.distinct()


def _find_hubs(postings: DataFrame) -> DataFrame:
    """Map each candidate to the highest-``commonness`` document it shares a signature with, possibly itself."""
    hub_priority = F.struct("commonness", F.col("doc_id").alias("id"))
    buckets = postings.groupBy("signature").agg(
        F.max(hub_priority).alias("hub"), F.count("*").alias("size")
    )
    hubs = materialize(buckets.where(F.col("size") > 1).drop("size"))
    return (
        join_lookup(postings, hubs, ["signature"], "inner")
        .groupBy("doc_id")
        .agg(F.max("hub")["id"].alias("other_id"))
    )


def _build_hub_edges(
    hubs: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    hub_pairs = hubs.where(F.col("doc_id") != F.col("other_id"))
    pairs = join_lookup(
        sets.join(hub_pairs, "doc_id"),
        sets.toDF("other_id", "others"),
        ["other_id"],
        "inner",
        sized_by=hub_pairs,
    )
    sizes = (
        F.size(array).cast("bigint")
        for array in (F.array_intersect("shingles", "others"), "shingles", "others")
    )
    return pairs.where(similarity.holds(*sizes)).select("doc_id", "other_id")


def _assign_blocks(
    hubs: DataFrame, edges: DataFrame, fingerprints: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each candidate its current ``component`` and a ``block``, grouping by the component of its hub."""
    labeled = materialize(with_component(hubs, "doc_id", edges, "component"))
    hub_components = labeled.select(
        F.col("doc_id").alias("other_id"), F.col("component").alias("home")
    )
    versions = fingerprints.distinct().groupBy("doc_id")
    weights = versions.agg(
        F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    group_key = F.xxhash64("home", F.col("home") == F.col("component"))
    members = materialize(
        join_lookup(labeled, hub_components, ["other_id"])
        .join(weights, "doc_id")
        .withColumn("family", group_key)
    )
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks")
    )
    block = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "blocks"))
    return join_lookup(members, block_counts, ["family"]).select(
        "doc_id", "component", block.alias("block")
    )


def _build_block_pairs(postings: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each block pair, list the documents that share ``signatures`` with a document in another component."""
    block_postings = materialize(
        join_lookup(postings.drop("commonness"), blocks, ["doc_id"], "inner")
    )
    component_counts = (
        block_postings.groupBy("signature", "component").count().groupBy("signature")
    )
    largest = F.max(F.struct("count", "component"))["component"]
    cross_component = materialize(
        component_counts.agg(
            largest.alias("largest"), F.count("*").alias("parts")
        ).where(F.col("parts") > 1)
    )
    # Skip pairs within a signature's largest component; documents outside it must be paired with every block.
    unresolved = join_lookup(
        block_postings, cross_component, ["signature"], "inner"
    ).withColumn("stray", F.col("component") != F.col("largest"))
    unresolved = materialize(unresolved.drop("largest", "parts"))
    match_flag = F.explode(
        F.when(F.col("stray"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    target_blocks = materialize(
        unresolved.select(
            "signature", F.col("block").alias("host"), match_flag.alias("stray")
        ).distinct()
    )
    assignments = join_lookup(
        unresolved, target_blocks, ["signature", "stray"], "inner"
    )
    pair_key = [
        F.least("block", "host").alias("low"),
        F.greatest("block", "host").alias("high"),
    ]
    return assignments.groupBy(*pair_key, "block", "doc_id", "component").agg(
        F.collect_set("signature").alias("signatures")
    )


class _OverlapCounter:
    """Computes intersection sizes between one row and many others in a column of non-empty integer lists."""

    def __init__(self, column: pa.ChunkedArray):
        unique_values, codes = np.unique(
            pc.list_flatten(column).to_numpy(), return_inverse=True
        )
        self.sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
        self._rows = np.split(codes, np.cumsum(self.sizes)[:-1])
        self._marks = np.zeros(len(unique_values), bool)

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        if not len(other_rows):
            return other_rows
        self._marks[self._rows[row]] = True
        is_shared = self._marks[
            np.concatenate([self._rows[other] for other in other_rows.tolist()])
        ]
        self._marks[self._rows[row]] = False
        return np.add.reduceat(
            is_shared,
            np.cumsum(self.sizes[other_rows]) - self.sizes[other_rows],
            dtype=np.int64,
        )


def _find_block_pair_edges(
    block_pair: pa.Table, similarity: JaccardThreshold, every_link: bool
) -> pa.Table:
    ids, blocks, labels = (
        block_pair[name].to_numpy().copy() for name in ("doc_id", "block", "component")
    )
    signatures = _OverlapCounter(block_pair["signatures"])
    sets = _OverlapCounter(block_pair["shingles"])
    unvisited = blocks == block_pair["high"][0].as_py()
    edges = []
    for row in np.flatnonzero(blocks == block_pair["low"][0].as_py()):
        unvisited[row] = False
        candidates = np.flatnonzero(unvisited & (labels != labels[row]))
        candidates = candidates[signatures.shared(row, candidates) > 0]
        candidates = candidates[
            similarity.holds(
                sets.shared(row, candidates), sets.sizes[row], sets.sizes[candidates]
            )
        ]
        matched_labels, first_idx = np.unique(labels[candidates], return_index=True)
        edges += [(ids[row], other_id) for other_id in ids[candidates[first_idx]]]
        if not every_link:
            labels[np.isin(labels, matched_labels)] = labels[row]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["doc_id", "other_id"]
    )


def _build_similarity_edges(
    texts: DataFrame,
    fingerprints: DataFrame,
    similarity: JaccardThreshold,
    block_shingles: int,
    every_link: bool,
) -> DataFrame:
    """Return exact-duplicate edges, plus all near-duplicate edges or just enough to form the same components."""
    duplicates = _Copies.among(fingerprints)
    total_shingles = fingerprints.agg(F.sum("n_shingles")).first()[0] or 0
    deduplicated, sample = map(
        duplicates.removed_from, (texts, texts.sample(HOT_SAMPLE_FRACTION, seed=0))
    )
    postings = materialize(
        find_shared_signatures(deduplicated, sample, similarity, total_shingles)
    )
    hubs = materialize(_find_hubs(postings))
    candidates = duplicates.once_each(
        join_lookup(texts, hubs.select("doc_id"), ["doc_id"], "left_semi")
    )
    sets = materialize(_build_shingle_sets(candidates, similarity.width))
    hub_edges = materialize(_build_hub_edges(hubs, sets, similarity))
    blocks = materialize(_assign_blocks(hubs, hub_edges, fingerprints, block_shingles))
    block_pairs = materialize(
        _build_block_pairs(
            postings,
            blocks.withColumn("component", F.col("doc_id")) if every_link else blocks,
        )
    )
    grouped_sets = join_lookup(block_pairs, sets, ["doc_id"], "inner").groupBy(
        "low", "high"
    )
    block_edges = grouped_sets.applyInArrow(
        lambda block_pair: _find_block_pair_edges(block_pair, similarity, every_link),
        _EDGE_SCHEMA,
    )
    return duplicates.links.unionByName(
        block_edges if every_link else block_edges.unionByName(hub_edges)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return similar pairs as ``doc_id`` and a smaller ``other_id``. Output is quadratic in near-duplicate group size.

    Documents with identical shingle sets are paired with their smallest id, which represents them in all other pairs.
    """

    def build_pairs() -> DataFrame:
        texts = select_id_and_text(docs)
        edges = _build_similarity_edges(
            texts,
            materialize(_compute_fingerprints(texts, similarity.width)),
            similarity,
            block_shingles,
            True,
        )
        return (
            edges.select(F.greatest(*edges.columns), F.least(*edges.columns))
            .toDF(*edges.columns)
            .distinct()
        )

    return materialize_with_cleanup(docs.sparkSession, build_pairs)


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component."""

    def build_groups() -> DataFrame:
        texts = select_id_and_text(docs)
        fingerprints = materialize(_compute_fingerprints(texts, similarity.width))
        edges = _build_similarity_edges(
            texts, fingerprints, similarity, block_shingles, every_link=False
        )
        return with_component(
            fingerprints.drop("fingerprint"), "doc_id", edges, "component_id"
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group, with all columns. Rows with a null id are kept."""
    groups = (
        group_near_duplicates(docs, similarity)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    ids_to_dedupe = materialize(
        groups.where(~is_canonical | (F.col("count") > 1)).select(
            "doc_id", is_canonical.alias("leads")
        )
    )
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.struct("*").alias("row"),
        row_digest(docs).alias("digest"),
    )
    deduplicated = join_lookup(
        rows.drop("digest"), ids_to_dedupe.select("doc_id"), ["doc_id"], "left_anti"
    )
    repeated_ids = ids_to_dedupe.where("leads").select("doc_id")
    if not repeated_ids.isEmpty():
        versions = join_lookup(rows, repeated_ids, ["doc_id"], "left_semi").groupBy(
            "doc_id"
        )
        deduplicated = deduplicated.unionByName(
            versions.agg(F.min_by("row", "digest").alias("row"))
        )
    return deduplicated.select("row.*")
