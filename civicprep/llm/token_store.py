"""A compressed token id store with random access to individual documents.

Each document is a separate zstandard frame. Small frames compress poorly on their own, so all frames share a
dictionary trained on a bounded sample of serialized id arrays. The directory layout is::

    manifest.json   the dictionary's SHA-256, the token id width in bytes and the EOS token id
    dictionary      the zstandard dictionary
    shards/*.zst    concatenated frames, sorted by doc_id within and across shards
    index/          Parquet: doc_id, start, n_tokens, shard, offset, length

``start`` is the document's global token offset. Shard names include the task attempt id, and only shards
referenced by the committed index are read, so a lost executor cannot corrupt a store. Shards are opened
through ``pyarrow.fs``, which supports shared mounts, HDFS, S3 and GCS.

Null text is treated as empty and encodes to just the EOS token. All rows are stored, including duplicates.
Rows with the same doc_id are ordered by a hash of their text, and null ids sort last. Other columns are
dropped. Empty input produces an empty store.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress, groupby
from operator import not_

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from civicprep.llm.batches import (
    CHUNK_BYTES,
    select_id_and_text,
    to_list_array,
    split_batches,
)
from civicprep.llm.vocabularies import build_tokenizer, read_word_tokenizer
from civicprep.llm.words import WordCache, Words, pack_ids_by_word
from civicprep.operators.joins import join_lookup
from civicprep.operators.numbering import with_running_total
from civicprep.sources import folders

DICTIONARY_BYTES = 112 << 10
# Limits on the dictionary training sample: the number of documents and the serialized bytes per document.
TRAINING_DOCUMENTS = 2000
TRAINING_BYTES_PER_DOCUMENT = 8 << 10
COMPRESSION_LEVEL = 3
WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 256

INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, length bigint"


class _Serializer:
    """Serializes texts as token ids followed by EOS, using little-endian uint16 if all ids fit, otherwise uint32."""

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = build_tokenizer(definition)
        self.id_bytes = (
            2 if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._end = end_id.to_bytes(self.id_bytes, "little")

    def __call__(self, texts: pa.Array) -> list[bytes]:
        return [
            ids.tobytes() + self._end
            for ids in Words.of(texts).joined(self._word_ids, "u1")
        ]

    @cached_property
    def _word_ids(self) -> WordCache:
        return WordCache(self._encode_words, WORD_CACHE_SIZE)

    @cached_property
    def _token_lengths(self) -> np.ndarray | None:
        """The byte length of each token, indexed by id, or None if the tokenizer may alter the text."""
        if self._tokenizer.normalizer or not isinstance(
            self._tokenizer.pre_tokenizer, ByteLevel
        ):
            return None
        lengths = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
            if token.lstrip:
                return None
        return np.array(
            [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
        )

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words, concatenating space-prefixed ones where possible because that is nearly twice as fast."""
        has_lengths = self._token_lengths is not None
        can_concat = [
            has_lengths and word[0] == " " and not word[-1].isspace() for word in words
        ]
        concat_ids = self._in_calls(
            list(compress(words, can_concat)), self._as_one_text
        )
        separate_ids = self._in_calls(
            list(compress(words, map(not_, can_concat))), self._as_separate_words
        )
        return (next(concat_ids if flag else separate_ids) for flag in can_concat)

    def _in_calls(
        self, words: list[str], encode: Callable[[list[str]], tuple]
    ) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids, word_indices = encode(batch)
            yield from pack_ids_by_word(
                ids.astype(f"<u{self.id_bytes}"), word_indices, len(batch)
            )

    def _as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                ["".join(words)], add_special_tokens=False
            )[0].ids
        )
        word_ends = np.cumsum(list(map(len, map(str.encode, words))))
        return ids, np.searchsorted(word_ends, np.cumsum(self._token_lengths[ids]))

    def _as_separate_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids), np.array(encoding.word_ids)


def _resolve_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    scheme, path = qualified_path.split(":", 1)
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")


def _train_dictionary(texts: DataFrame, serializer_bc: Broadcast) -> bytes:
    def serialize_samples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            arrays = [
                ids[:TRAINING_BYTES_PER_DOCUMENT]
                for ids in serializer_bc.value(batch["text"])
            ]
            yield pa.record_batch({"ids": pa.array(arrays, pa.binary())})

    sampled_df = texts.sample(
        min(1.0, TRAINING_DOCUMENTS / max(texts.count(), 1)), seed=0
    )
    shuffled_df = sampled_df.mapInArrow(serialize_samples, "ids binary").orderBy(
        F.xxhash64("ids")
    )
    samples = [bytes(row.ids) for row in shuffled_df.take(TRAINING_DOCUMENTS)]
    content = b"".join(samples)
    # Use the sample as a raw content dictionary if it is not much larger than the target dictionary size.
    if len(content) <= 2 * DICTIONARY_BYTES:
        return content[:DICTIONARY_BYTES]
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, level=COMPRESSION_LEVEL
    ).as_bytes()


def _write_shards(
    texts: DataFrame, serializer_bc: Broadcast, dictionary: bytes, folder: str
) -> DataFrame:
    """Write one shard per doc_id range and return index rows with ``start`` relative to their partition, ``part``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = split_batches(batches)
        if (first_batch := next(batch_iter, None)) is None:
            return
        task = TaskContext.get()
        serialize = serializer_bc.value
        shard_name = f"{task.partitionId():07d}-{task.taskAttemptId()}.zst"
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dict_data=zstd_dict, write_checksum=True
        )
        file_system, shard_path = _resolve_file_system(f"{folder}/{shard_name}")
        token_offset = 0
        with file_system.open_output_stream(
            shard_path, compression=None, buffer_size=CHUNK_BYTES
        ) as shard:
            for batch in chain([first_batch], batch_iter):
                entries = []
                for ids in serialize(batch["text"]):
                    entry = {
                        "start": token_offset,
                        "n_tokens": len(ids) // serialize.id_bytes,
                        "shard": shard_name,
                    }
                    entry |= {
                        "offset": shard.tell(),
                        "length": shard.write(compressor.compress(ids)),
                    }
                    entries.append(entry | {"part": task.partitionId()})
                    token_offset += entry["n_tokens"]
                yield pa.RecordBatch.from_pylist(entries).add_column(
                    0, "doc_id", batch["doc_id"]
                )

    # The last sort key only spreads duplicate rows across partitions; their relative order does not matter.
    keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    sorted_df = (
        texts.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    return folders.materialize(
        sorted_df.drop("origin").mapInArrow(
            write_partition, f"{INDEX_SCHEMA}, part bigint"
        )
    )


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store whose dictionary has been validated against the manifest."""

    spark: SparkSession
    path: str
    dictionary: bytes
    id_bytes: int
    end_id: int

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, tokenizer_path: str, end_id: int
    ) -> "TokenStore":
        """Encode the documents with the ``tokenizers`` library and publish them as a new store at ``path``."""
        spark = docs.sparkSession
        texts = select_id_and_text(docs)
        serializer = _Serializer(read_word_tokenizer(spark, tokenizer_path), end_id)
        serializer_bc = spark.sparkContext.broadcast(serializer)
        with folders.scratch_scope(spark), folders.publishing(
            spark, path
        ) as staging_dir:
            dictionary = _train_dictionary(texts, serializer_bc)
            digest = hashlib.sha256(dictionary).hexdigest()
            manifest = {
                "dictionary_sha256": digest,
                "id_bytes": serializer.id_bytes,
                "end_id": end_id,
            }
            folders.write_bytes(spark, f"{staging_dir}/dictionary", dictionary)
            folders.write_text_file(
                spark, f"{staging_dir}/manifest.json", json.dumps(manifest)
            )
            folders.make_folder(spark, f"{staging_dir}/shards")

            entries = _write_shards(
                texts, serializer_bc, dictionary, f"{staging_dir}/shards"
            )
            partition_sizes = entries.groupBy("part").agg(
                F.sum("n_tokens").alias("tokens")
            )
            totals = with_running_total(
                partition_sizes, "total", F.col("tokens"), "part"
            )
            offsets = folders.materialize(
                totals.select(
                    "part", (F.col("total") - F.col("tokens")).alias("earlier")
                )
            )
            index = join_lookup(entries, offsets, ["part"]).withColumn(
                "start", F.col("start") + F.col("earlier")
            )
            index.drop("part", "earlier").write.parquet(f"{staging_dir}/index")
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at ``path``, raising ValueError if the dictionary checksum does not match the manifest."""
        manifest = json.loads(folders.read_text_file(spark, f"{path}/manifest.json"))
        dictionary = folders.read_bytes(spark, f"{path}/dictionary")
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary of {path} is not the one that its frames were compressed with"
            )
        return cls(
            spark,
            folders.qualify_path(spark, path),
            dictionary,
            manifest["id_bytes"],
            manifest["end_id"],
        )

    @property
    def index(self) -> DataFrame:
        """The index that maps each document to its shard and byte range."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for all documents, or for the given subset of ``index`` rows."""
        return self.map_ids(
            lambda arrays: {"ids": to_list_array(arrays, np.int64)},
            "ids array<bigint>",
            entries,
        )

    def map_ids(
        self,
        func: Callable[[list], dict],
        columns: str,
        entries: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to batches of token id arrays and return ``doc_id``, ``start`` and its output ``columns``."""
        folder = f"{self.path}/shards"
        dictionary = self.dictionary
        id_dtype = f"<u{self.id_bytes}"

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decompress = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            ).decompress
            file_system, shard_dir = _resolve_file_system(folder)
            for batch in split_batches(batches, "n_tokens"):
                arrays = []
                for shard_name, shard_entries in groupby(
                    batch.to_pylist(), key=lambda entry: entry["shard"]
                ):
                    with file_system.open_input_file(
                        f"{shard_dir}/{shard_name}"
                    ) as shard:
                        frames = (
                            shard.read_at(entry["length"], entry["offset"])
                            for entry in shard_entries
                        )
                        arrays += [
                            np.frombuffer(decompress(frame), id_dtype)
                            for frame in frames
                        ]
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "start": batch["start"], **func(arrays)}
                )

        # The index is much smaller than the shards, so its input splits would not provide enough parallelism.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        index_df = (self.index if entries is None else entries).repartitionByRange(
            n_partitions, "shard", "offset"
        )
        sorted_df = index_df.sortWithinPartitions("shard", "offset")
        return sorted_df.mapInArrow(
            map_partition, f"doc_id bigint, start bigint, {columns}"
        )
