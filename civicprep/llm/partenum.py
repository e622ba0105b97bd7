"""PartEnum signatures: short keys such that any two sets with high Jaccard similarity share at least one.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Each set is assigned to a
size band, and also to the next band if a match could be there. Within a band, similar sets differ in at most k
shingles. The shingle domain is hashed into more than k / 2 partitions of three cells each, and every pair of
cells in a partition yields a signature. It takes two differing shingles to change all of a partition's
signatures, so k differences leave at least one signature unchanged.

More partitions are used than this bound requires. The slack lets each set prune its most frequent signatures,
which come from boilerplate and would pair it with thousands of unrelated sets. All sets prune in the same order,
so two similar sets both keep their rarest shared signature. A signature that occurs only once yields no candidate
pairs and is dropped, so a set with no match usually has no signatures left.

There is about one signature per word in the corpus, too many to store one per row. They are shuffled as compressed
payloads, first to the task that counts them and then, if they repeat, to the task that prunes their document's
signatures. Signatures that occur in exactly the same documents are merged during counting.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from civicprep.llm.batches import split_batches
from civicprep.llm.shingles import mix64, shingle_sets

SURPLUS = 1.3
EXTRA_PARTITIONS = 4
SIGNATURES_PER_TASK = 1_000_000
# Signatures at least this frequent in the sample are partitioned by document instead of being counted in one task.
HOT_SIGNATURE_THRESHOLD = 8
MAX_HOT_SIGNATURES = 200_000

_CELLS = 3
_SUBSETS = list(combinations(range(_CELLS), 2))
# Sentinel counts: the base count of a hot signature, and the marker for a record holding a set's pruning allowance.
_HOT, _ALLOWANCE = 1 << 30, (1 << 32) - 1
# ``group`` identifies a partition within one of a document's bands; its low bits hold these flags.
_IN_NEXT_BAND, _LACKS_ONE, _FLAG_BITS = 1, 2, 2
_POSTING_DTYPE = np.dtype(
    [("signature", "<u8"), ("doc_id", "<i8"), ("group", "<u4"), ("count", "<u4")]
)
_PACKED_POSTINGS_SCHEMA = "task int, parcel binary"


@dataclass(frozen=True)
class JaccardThreshold:
    """Sets of ``width``-word shingles are similar if 100 * intersection >= ``percent`` * union."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        # Below 60 percent, sets may differ in nearly as many elements as they have, and signatures prune nothing.
        if self.width < 1 or not 60 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the threshold must be from 60 to 100 percent"
            )

    def holds(self, overlap, size, other_size):
        """Check whether sets with these sizes and ``overlap`` meet the threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def max_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def _build_band_postings(
    ids: np.ndarray,
    sets: Sequence[np.ndarray],
    upper_bounds: np.ndarray,
    similarity: JaccardThreshold,
) -> np.ndarray:
    """Build postings for non-empty sets in the size bands with the given inclusive ``upper_bounds``."""
    sizes = np.array([len(shingles) for shingles in sets])
    n_partitions = (
        similarity.max_differences(upper_bounds, upper_bounds) * SURPLUS / 2
    ).astype(np.int64) + EXTRA_PARTITIONS
    offsets = np.cumsum(n_partitions) - n_partitions
    shingles = np.concatenate(sets)
    cell_idx = (shingles >> 33).astype(np.int64) * np.repeat(
        n_partitions * _CELLS, sizes
    ) >> 31
    cell_hashes = np.zeros((n_partitions.sum(), _CELLS), np.uint64)
    np.add.at(
        cell_hashes.reshape(-1), np.repeat(offsets * _CELLS, sizes) + cell_idx, shingles
    )
    subset_hashes = np.stack(
        [cell_hashes[:, first] + cell_hashes[:, second] for first, second in _SUBSETS],
        axis=1,
    )

    # Empty signatures are pruned first. A set without enough allowance for that keeps all its signatures.
    is_nonempty = subset_hashes != 0
    n_nonempty = is_nonempty.sum(axis=1)
    max_differences = similarity.max_differences(
        sizes, np.minimum(upper_bounds, sizes * 100 // similarity.percent)
    )
    allowance = np.maximum(
        np.add.reduceat(np.maximum(n_nonempty - 1, 0), offsets) - max_differences, 0
    )
    set_idx = np.repeat(np.arange(len(sets)), n_partitions)
    emit_mask = is_nonempty | (allowance == 0)[set_idx, None]

    partition_idx = np.arange(len(set_idx)) - offsets[set_idx]
    salts = mix64(upper_bounds)[set_idx, None] + (
        partition_idx[:, None] * _CELLS + np.arange(_CELLS)
    ).astype(np.uint64)
    n_per_partition = emit_mask.sum(axis=1)
    n_per_set = np.add.reduceat(n_per_partition, offsets)
    postings = np.zeros(n_per_set.sum(), _POSTING_DTYPE)
    postings["signature"] = mix64((subset_hashes + salts)[emit_mask])
    postings["doc_id"] = np.repeat(ids, n_per_set)
    postings["group"] = np.repeat(
        partition_idx << _FLAG_BITS | (n_nonempty < _CELLS) * _LACKS_ONE,
        n_per_partition,
    )
    sentinels = np.full(len(ids), _ALLOWANCE)
    return np.append(
        postings,
        np.rec.fromarrays(
            [allowance, ids, n_partitions << _FLAG_BITS, sentinels], _POSTING_DTYPE
        ),
    )


def build_postings(
    ids: np.ndarray, sets: Sequence[np.ndarray], similarity: JaccardThreshold
) -> np.ndarray:
    """Build one posting per signature, plus one pruning allowance record per set and band.

    The allowance is the number of differences needed to change all signatures, minus the maximum for a similar set.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    upper_bounds = (1 << np.frexp(sizes)[1].astype(np.int64)) - 1
    bands = [
        (sizes > 0, upper_bounds, 0),
        (
            sizes * 100 // similarity.percent > upper_bounds,
            2 * upper_bounds + 1,
            _IN_NEXT_BAND,
        ),
    ]
    band_postings = [np.zeros(0, _POSTING_DTYPE)]
    for in_band, band_bounds, flag in bands:
        if len(members := np.flatnonzero(in_band)):
            band_postings.append(
                _build_band_postings(
                    ids[members],
                    [sets[i] for i in members],
                    band_bounds[members],
                    similarity,
                )
            )
            band_postings[-1]["group"] |= flag
    return np.concatenate(band_postings)


def repeated(postings: np.ndarray) -> np.ndarray:
    """Fill in missing signature counts, drop singletons, and rekey newly counted signatures by a hash of their doc ids."""
    _, inverse, counts = np.unique(
        postings["signature"], return_inverse=True, return_counts=True
    )
    keep_mask = (postings["count"] > 0) | (counts[inverse] > 1)
    postings = postings[keep_mask]
    inverse = inverse[keep_mask]
    doc_set_hashes = np.zeros(len(counts), np.uint64)
    np.add.at(doc_set_hashes, inverse, mix64(postings["doc_id"]))
    uncounted = postings["count"] == 0
    postings["signature"][uncounted], postings["count"][uncounted] = (
        doc_set_hashes[inverse[uncounted]],
        counts[inverse[uncounted]],
    )
    return postings


def _find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """For each row of the sorted key arrays, return the start index of its run of equal keys."""
    is_run_start = np.any([key != np.roll(key, 1) for key in keys], axis=0)
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def prune_postings(postings: np.ndarray) -> np.ndarray:
    """Prune each set's most frequent repeated signatures while the cumulative cost stays below its allowance.

    Changing one or two of a partition's signatures takes one difference, and changing all three takes two.
    Pruning a signature therefore costs one difference, unless its partition has exactly two left.
    """
    band = postings["group"] & _IN_NEXT_BAND
    postings = postings[
        np.lexsort(
            (postings["signature"], ~postings["count"], band, postings["doc_id"])
        )
    ]
    group = postings["group"]
    is_signature = postings["count"] != _ALLOWANCE
    set_start = _find_run_starts(postings["doc_id"], group & _IN_NEXT_BAND)
    allowance = postings["signature"][set_start].astype(np.int64)
    group_order = np.lexsort((group, set_start))
    rank_in_group = np.empty(len(postings), np.int64)
    rank_in_group[group_order] = np.arange(len(postings)) - _find_run_starts(
        set_start[group_order], group[group_order]
    )
    cost = is_signature & (rank_in_group + (group & _LACKS_ONE > 0) != 1)
    cumulative_cost = np.cumsum(cost)
    return postings[
        is_signature
        & (cumulative_cost - (cumulative_cost - cost)[set_start] >= allowance)
    ]


def _pack_postings(postings: np.ndarray, task_ids: np.ndarray) -> pa.RecordBatch:
    """Pack postings into one row per task. Ids are delta-encoded and records byte-transposed to compress better."""
    order = np.argsort(task_ids, kind="stable")
    unique_task_ids, starts = np.unique(task_ids[order], return_index=True)
    rows = (
        postings.view(np.uint8).reshape(-1, _POSTING_DTYPE.itemsize).take(order, axis=0)
    )
    ids = rows.view(_POSTING_DTYPE).reshape(-1)["doc_id"]
    prev_ids = np.roll(ids, 1)
    prev_ids[starts] = 0
    ids -= prev_ids
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(task_rows.T.tobytes()) for task_rows in np.split(rows, starts)[1:]
    ]
    return pa.record_batch(
        {
            "task": unique_task_ids.astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_postings(packed: pa.Table) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress

    def decode_payload(payload: pa.BinaryScalar) -> np.ndarray:
        byte_planes = np.frombuffer(decompress(payload.as_buffer()), np.uint8).reshape(
            _POSTING_DTYPE.itemsize, -1
        )
        postings = byte_planes.T.copy().view(_POSTING_DTYPE).reshape(-1)
        postings["doc_id"] = np.cumsum(postings["doc_id"])
        return postings

    return np.concatenate([decode_payload(payload) for payload in packed["parcel"]])


def _iter_chunk_postings(
    batches: Iterator[pa.RecordBatch], similarity: JaccardThreshold
) -> Iterator[np.ndarray]:
    for chunk in split_batches(batches):
        yield build_postings(
            chunk["doc_id"].to_numpy(),
            shingle_sets(chunk["text"], similarity.width),
            similarity,
        )


def _find_hot_signatures(
    sample: DataFrame, similarity: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sample's most frequent signatures, sorted by value, and their counts. They never affect which sets match."""

    def extract_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in _iter_chunk_postings(batches, similarity):
            yield pa.record_batch(
                {
                    "signature": postings["signature"][postings["count"] == 0].astype(
                        np.int64
                    )
                }
            )

    sampled = sample.mapInArrow(extract_signatures, "signature bigint")
    frequent = (
        sampled.groupBy("signature")
        .count()
        .where(F.col("count") >= HOT_SIGNATURE_THRESHOLD)
    )
    most_frequent = (
        frequent.orderBy(F.desc("count"), "signature")
        .limit(MAX_HOT_SIGNATURES)
        .toArrow()
    )
    signatures, idx = np.unique(
        most_frequent["signature"].to_numpy().astype(np.uint64), return_index=True
    )
    return signatures, np.minimum(most_frequent["count"].to_numpy()[idx], _HOT)


def find_shared_signatures(
    texts: DataFrame,
    sample: DataFrame,
    similarity: JaccardThreshold,
    total_shingles: int,
) -> DataFrame:
    """Return (``signature``, ``doc_id``) postings such that any two similar ``texts`` share a signature.

    ``commonness`` increases with the number and frequency of a document's repeated signatures, so among near
    duplicates it is highest for the least edited one. The ``sample`` of texts is used to detect hot signatures.
    """
    n_tasks = math.ceil(total_shingles / SIGNATURES_PER_TASK) or 1
    task_dtype = np.min_scalar_type(n_tasks)
    hot_broadcast = texts.sparkSession.sparkContext.broadcast(
        _find_hot_signatures(sample, similarity)
    )

    def assign_tasks_by_doc(postings: np.ndarray) -> np.ndarray:
        return (mix64(postings["doc_id"]) % n_tasks).astype(task_dtype)

    def route_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_signatures, hot_counts = hot_broadcast.value
        for postings in _iter_chunk_postings(batches, similarity):
            signature = postings["signature"]
            count = postings["count"]
            if len(hot_signatures):
                idx = np.searchsorted(hot_signatures[:-1], signature)
                is_hot = (hot_signatures[idx] == signature) & (count == 0)
                count[is_hot] = _HOT + hot_counts[idx[is_hot]]
            task_ids = ((signature >> 32) % n_tasks).astype(task_dtype)
            task_ids[count > 0] = assign_tasks_by_doc(postings[count > 0])
            # The counting task's id substitutes for the upper 32 bits. A collision only adds a candidate.
            signature[count == 0] &= 0xFFFFFFFF
            yield _pack_postings(postings, task_ids)

    def count_signatures(packed: pa.Table) -> pa.Table:
        postings = repeated(_unpack_postings(packed))
        return pa.Table.from_batches(
            [_pack_postings(postings, assign_tasks_by_doc(postings))]
        )

    def select_signatures(packed: pa.Table) -> pa.Table:
        postings = _unpack_postings(packed)
        ids, doc_idx = np.unique(postings["doc_id"], return_inverse=True)
        weight = np.log2(postings["count"]) * (postings["group"] & _IN_NEXT_BAND == 0)
        selected = prune_postings(postings)
        selected = selected[
            _find_run_starts(selected["doc_id"], selected["signature"])
            == np.arange(len(selected))
        ]
        commonness = np.bincount(doc_idx, weight.astype(np.int64))[
            np.searchsorted(ids, selected["doc_id"])
        ]
        columns = {
            "signature": selected["signature"],
            "doc_id": selected["doc_id"],
            "commonness": commonness,
        }
        return pa.table(
            {name: values.astype(np.int64) for name, values in columns.items()}
        )

    def group_by_task(packed: DataFrame) -> GroupedData:
        """Group rows by task. Tasks are equally sized, so round-robin assignment balances better than hashing."""
        n_partitions = min(
            n_tasks, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return packed.repartitionById(n_partitions, "task").groupBy("task")

    counted_postings = group_by_task(
        texts.mapInArrow(route_postings, _PACKED_POSTINGS_SCHEMA)
    ).applyInArrow(count_signatures, _PACKED_POSTINGS_SCHEMA)
    return group_by_task(counted_postings).applyInArrow(
        select_signatures, "signature bigint, doc_id bigint, commonness bigint"
    )
