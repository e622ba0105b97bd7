"""Test BPE encoding and decoding against the ``tokenizers`` library. The malformed text is synthetic."""

import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civicprep.llm import bpe
from civicprep.llm.vocabularies import resolve_tokenizer_path
from civicprep.llm.words import WordCache
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TEXT_FRAGMENTS = (
    st.sampled_from(
        [*" \n\t.,'é\u00a0\u2003", "s", "the", "aaa", "ing", "Zq", "<|endoftext|>"]
    )
    | st.text()
)


def read_tokenizer_json(name: str) -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


@cache
def both(name: str) -> tuple[bpe.BytePairCodec, Tokenizer]:
    return bpe.BytePairCodec(read_tokenizer_json(name)), Tokenizer.from_str(
        read_tokenizer_json(name)
    )


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    codec, reference = both(name)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(row, skip_special_tokens=False) for row in ids.to_pylist()
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=4)
)
def test_codec_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_codec_matches_reference_on_edge_cases_and_long_words(name):
    assert_matches_reference_tokenizer(
        name,
        [
            *EDGE_CASE_TEXTS[1:],
            "thereand" * 5000,
            *("a" * length for length in range(1, 40)),
        ],
    )


def test_forces_splits_exactly_at_character_pairs_absent_from_vocabulary():
    codec, reference = both("word_bpe_49k.json")
    tokens = [
        token.removesuffix("</w>")
        for token in reference.get_vocab(with_added_tokens=False)
    ]
    vocab_bigrams = {pair for token in tokens for pair in zip(token, token[1:])}
    text = "".join(first + second for first in "aqxzj!?#Ã©" for second in "aqxzj!?#Ã©")
    split_mask = codec.forced_cuts(np.array(list(map(ord, text)))).tolist()
    assert any(split_mask) and split_mask == [
        pair not in vocab_bigrams for pair in zip(text, text[1:])
    ]


def test_encode_ignores_tokenizer_truncation_and_padding(odd_docs, odd_rows, tmp_path):
    reference = both(TOKENIZER_FILES[0])[1]
    truncating_tokenizer = Tokenizer.from_str(read_tokenizer_json(TOKENIZER_FILES[0]))
    truncating_tokenizer.enable_truncation(4)
    truncating_tokenizer.enable_padding(length=9)
    truncating_tokenizer.save(str(tmp_path / "short.json"))
    encoded_rows = [
        (row[0], reference.encode(row[1] or "", add_special_tokens=False).ids)
        for row in odd_rows
    ]
    expected = [
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded_rows
    ]
    assert_rows_equal(
        bpe.encode(
            odd_docs,
            resolve_tokenizer_path("short.json", str(tmp_path)),
            with_decoded=True,
        ),
        expected,
    )


def test_byte_level_round_trip_is_lossless(odd_docs, odd_rows):
    path = resolve_tokenizer_path(TOKENIZER_FILES[1])
    encoded_df = bpe.encode(odd_docs, path).union(
        odd_docs.sparkSession.sql("SELECT 1, NULL")
    )
    assert_rows_equal(
        bpe.decode(encoded_df, path),
        [(row[0], row[1] or "") for row in odd_rows] + [(1, "")],
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert (
        bpe.encode(
            malformed_df, resolve_tokenizer_path(TOKENIZER_FILES[1]), with_decoded=True
        )
        .first()
        .decoded
        == "a\ufffdb"
    )


def test_rejects_tokenizer_that_cannot_encode_words_independently(odd_docs, tmp_path):
    config = json.loads(read_tokenizer_json(TOKENIZER_FILES[1]))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        bpe.encode(odd_docs, f"{tmp_path}/other.json")


def test_word_cache_does_not_exceed_capacity():
    word_cache = WordCache(lambda words: map(len, words), capacity=8)
    for start in range(0, 100, 5):
        words = ["x" * length for length in range(start, start + 20)]
        assert word_cache(words) == list(map(len, words)) and len(word_cache) <= 8
