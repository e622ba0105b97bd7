"""Test unigram token counts against the ``tokenizers`` and ``sentencepiece`` libraries."""

import os
import random
import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from civicprep.llm.token_counts import UnigramCounter, count_tokens
from civicprep.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_random_words

MODEL_FILE = "piece_bpe_32k.model"
BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
# Appending this protobuf field to a serialized model sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_proto=(Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE).read_bytes()
        + UNIGRAM_MODEL_TYPE_PROTO
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_reference_for_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(0)

    def generate_random_text(max_length: int) -> str:
        return "".join(rng.choices("aaabbcé😀", k=rng.randint(1, max_length)))

    for _ in range(200):
        scores = {
            piece: -float(rng.choice((1, len(piece))))
            for piece in (generate_random_text(4) for _ in range(25))
        }
        reference = Unigram(
            [("<unk>", 0.0), *scores.items(), *BYTE_PIECES], 0, byte_fallback
        )
        texts = [generate_random_text(30) for _ in range(20)]
        counts = UnigramCounter(scores, byte_fallback).counts(texts).tolist()
        assert counts == [len(reference.tokenize(text)) for text in texts]


def test_breaks_score_ties_by_longest_final_piece():
    scores = {"a": -1.0, "b": -1.0, "cde": -2.0, "abcd": -3.0, "e": -1.0}
    assert UnigramCounter(scores, byte_fallback=False).counts(["abcde"]).tolist() == [3]


def test_counts_match_sentencepiece(model):
    # SentencePiece sums scores in float32, where the -1e9 score of a lone space would round away all other scores.
    patched_proto = model.serialized_model_proto().replace(
        struct.pack("<f", -1e9), struct.pack("<f", -4e4)
    )
    model = SentencePieceProcessor(model_proto=patched_proto)
    rng = random.Random(1)
    texts = [
        " ".join(generate_random_words(rng, 12)).capitalize() + ".\nThe end"
        for _ in range(200)
    ]
    counts = UnigramCounter.of(model).counts(list(map(model.normalize, texts))).tolist()
    assert counts == [len(model.encode(text)) for text in texts]


def test_counts_tokens_for_all_edge_case_rows(model, odd_docs, odd_rows):
    pieces = [
        (model.id_to_piece(piece_id), model.get_score(piece_id))
        for piece_id in range(model.get_piece_size())
    ]
    reference = Unigram(pieces, model.unk_id(), True)
    expected = [
        (row[0], len(reference.tokenize(model.normalize(row[1] or ""))))
        for row in odd_rows
    ]
    assert_rows_equal(
        count_tokens(odd_docs, resolve_tokenizer_path(MODEL_FILE)), expected
    )
