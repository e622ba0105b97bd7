"""Byte-pair encoding (BPE) and decoding, with encoding split at forced token boundaries.

Two adjacent bytes that never appear next to each other in a vocabulary token cannot be merged, so there is
always a token boundary between them. The fragments between these boundaries are merged independently, thousands
at a time, and their token IDs are concatenated. Words are defined by the tokenizer file's normalizer and
pre-tokenizer; the token IDs and decoded text match those of the ``tokenizers`` library.

Each operator runs in a single pass with no shuffle. Null text is treated as empty and produces no tokens. Rows are
processed independently, so ``doc_id`` may be null or duplicated. Other columns are dropped, and empty input
produces an empty result.
"""

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from civicprep.llm.batches import select_id_and_text, to_list_array, split_batches
from civicprep.llm.merging import MergeTable
from civicprep.llm.vocabularies import build_tokenizer, read_word_tokenizer
from civicprep.llm.words import WordCache, Words, pack_ids_by_word

WORD_CACHE_SIZE = 350_000

# Exclusive upper bound on the code points in the byte-level alphabet.
_BYTE_CHARACTERS = 0x144


class BytePairCodec:
    """Encoder and decoder for a byte-level tokenizer file. Each character in a token represents one byte."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            model.get("unk_token"),
            model.get("byte_fallback"),
            model["type"] != "BPE",
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "normalized")
        ]
        if any(unsupported):
            raise ValueError(
                "Only plain byte-level BPE with literal added tokens is supported"
            )
        self._added = {token["content"]: token["id"] for token in added_tokens}
        self._added_token = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._added, reverse=True))) or '(?!)'})"
        )
        self._steps = build_tokenizer(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )

        vocab = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        suffixes = ("", model["end_of_word_suffix"] or "")
        self._byte_ids = np.zeros((len(suffixes), _BYTE_CHARACTERS), np.int64)
        for character in ByteLevel.alphabet():
            self._byte_ids[:, ord(character)] = [
                vocab[character + suffix] for suffix in suffixes
            ]
        # Every adjacent byte pair in a token spans the boundary of one of the merges that produced it.
        self._joinable = np.zeros((_BYTE_CHARACTERS, _BYTE_CHARACTERS), bool)
        self._joinable[
            [ord(left[-1]) for left, _ in pairs], [ord(right[0]) for _, right in pairs]
        ] = True
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )

    def forced_cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of forced boundaries: adjacent pairs of code points that occur in no token."""
        return ~self._joinable[code_points[:-1], code_points[1:]]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        return to_list_array(Words.of(texts).joined(self._word_ids, "i4"), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs to text. Tokens are joined with spaces if the tokenizer has no decoder."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten()))
        if self._steps.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            (self._steps.decoder.decode(row.as_py()) for row in tokens), pa.string()
        )

    @cached_property
    def _word_ids(self) -> WordCache:
        return WordCache(self._encode_words, WORD_CACHE_SIZE)

    def _pre_tokens(self, words: list[str]) -> Iterator[tuple[str, int, int]]:
        """Yield ``(pre_token, word_index, -1)``, or ``(placeholder_byte, word_index, id)`` for an added token."""
        normalize = (
            self._steps.normalizer.normalize_str if self._steps.normalizer else str
        )
        pre_tokenize = self._steps.pre_tokenizer.pre_tokenize_str
        for word_index, word in enumerate(words):
            for part in self._added_token.split(word):
                if part in self._added:
                    yield "!", word_index, self._added[part]
                else:
                    for pre_token, _ in pre_tokenize(normalize(part)):
                        yield pre_token, word_index, -1

    def _encode_words(self, words: list[str]) -> list[bytes]:
        if not (entries := list(self._pre_tokens(words))):
            return [b""] * len(words)
        pre_tokens, word_indices, added_ids = zip(*entries)
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        last_positions = np.cumsum(list(map(len, pre_tokens))) - 1
        added_ids = np.array(added_ids)
        symbols = self._byte_ids[0, code_points]
        symbols[last_positions] = np.where(
            added_ids < 0, self._byte_ids[1, code_points[last_positions]], added_ids
        )
        is_fragment_end = np.append(self.forced_cuts(code_points), True)
        is_fragment_end[last_positions] = True
        token_ids, positions = self._merges.apply(symbols, is_fragment_end)
        return pack_ids_by_word(
            token_ids.astype(np.int32),
            np.array(word_indices)[np.searchsorted(last_positions, positions)],
            len(words),
        )


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Broadcast the codec, whose size scales with the vocabulary. Workers reuse it and its cache across tasks."""
    spark = df.sparkSession
    return spark.sparkContext.broadcast(
        BytePairCodec(read_word_tokenizer(spark, tokenizer_path))
    )


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids``. ``with_decoded`` adds the ``decoded`` text in the same pass."""
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            result = pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": codec.value.encode(chunk["text"])}
            )
            yield (
                result.append_column("decoded", codec.value.decode(result["ids"]))
                if with_decoded
                else result
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``decoded``.

    Token IDs must belong to this tokenizer's vocabulary. Null token IDs are skipped.
    """
    codec = _broadcast_codec(encoded_df, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "decoded": codec.value.decode(chunk["ids"])}
            )

    ids = F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    return encoded_df.select(F.col("doc_id").cast("bigint"), ids).mapInArrow(
        decode_batches, "doc_id bigint, decoded string"
    )
