"""Count tokens for a unigram vocabulary using a Viterbi search, without materializing the tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at each character. For each prefix, the search
stores only the best score and its token count. It follows unigram tokenizer rules: ties are broken by the
longest final piece, and an out-of-vocabulary character scores ten below the lowest-scoring piece. With byte
fallback, such a character counts as one token per UTF-8 byte; otherwise, consecutive unknown characters merge
into one token. Scores are summed in double precision to match the ``tokenizers`` library.

Counting takes a single pass with no shuffle. Null or empty text has zero tokens. Rows are processed
independently, so ids may be null or duplicated. Other columns are dropped. Empty input produces an empty result.
"""

import math
from collections.abc import Iterator, Mapping
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from civicprep.llm.batches import select_id_and_text, split_batches
from civicprep.llm.words import WordCache, Words
from civicprep.sources.folders import read_bytes

WORD_CACHE_SIZE = 500_000

_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts tokens in the highest-scoring segmentation of normalized text, where U+2581 represents a space."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._scores = dict(scores)
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # The search can restart at a character boundary if the byte pair spanning it occurs in no piece.
        self._separable = np.tile(np.arange(256) >> 6 != 0b10, (256, 1))
        for piece in scores:
            utf8 = list(piece.encode())
            self._separable[utf8[:-1], utf8[1:]] = False
        if not byte_fallback:
            self._separable[
                [byte >= 0x80 or chr(byte) not in scores for byte in range(256)]
            ] = False

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "UnigramCounter":
        """Build a counter from a SentencePiece model's non-special pieces and their scores."""
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))

    def counts(self, normalized: list[str]) -> np.ndarray:
        """Return the token count of each text."""
        parts = Words.of(
            pa.array(normalized, pa.large_string()),
            lambda utf8: self._separable[utf8[:-1], utf8[1:]],
        )
        return parts.summed(self._part_counts)

    @cached_property
    def _part_counts(self) -> WordCache:
        return WordCache(partial(map, self._viterbi), WORD_CACHE_SIZE)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    def _viterbi(self, text: str) -> int:
        # Matches are ordered by end position, longest first, so the strict comparison keeps the longest on ties.
        matches = self._automaton.iter(text)
        match = next(matches, None)
        scores, counts, unknown_end = [0.0], [0], None
        for i, char in enumerate(text):
            best_score, count = -math.inf, 0
            while match and match[0] == i:
                length, score = match[1]
                if (path_score := scores[-length] + score) > best_score:
                    best_score = path_score
                    count = counts[-length] + 1
                match = next(matches, None)
            if (
                char not in self._scores
                and (path_score := scores[-1] + self._unknown_score) > best_score
            ):
                n_added = (
                    len(char.encode()) if self._byte_fallback else int(unknown_end != i)
                )
                best_score = path_score
                count = counts[-1] + n_added
                unknown_end = i + 1
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per row, using a SentencePiece model's normalizer, pieces and scores."""
    spark = docs.sparkSession
    model = SentencePieceProcessor(model_proto=read_bytes(spark, model_path))
    model_bc = spark.sparkContext.broadcast((model, UnigramCounter.of(model)))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalizer, counter = model_bc.value
        for batch in split_batches(batches):
            counts = counter.counts(
                list(map(normalizer.normalize, batch["text"].to_pylist()))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": counts})

    return select_id_and_text(docs).mapInArrow(
        count_partition_tokens, "doc_id bigint, n_tokens bigint"
    )
