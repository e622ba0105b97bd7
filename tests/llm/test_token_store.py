"""Tests for token stores, read both through Spark and directly from the shard files."""

import hashlib
import json
import os
import shutil
from pathlib import Path

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from civicprep.llm import token_store
from civicprep.llm.token_store import TokenStore
from civicprep.llm.vocabularies import resolve_tokenizer_path
from civicprep.session import temporary_settings
from tests.comparing import assert_rows_equal

NAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("stores") / "ids 100%"
    multi_shard_settings = temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    with multi_shard_settings, pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_store, "DICTIONARY_BYTES", 2048)
        TokenStore.write(odd_docs, str(path), resolve_tokenizer_path(NAME), end_id=2)
    return path


def test_reads_all_rows_with_contiguous_offsets_in_id_order(
    spark, folder, odd_rows, ids_of
):
    (folder / "shards" / "0000000-99999.zst").write_bytes(
        b"left behind by a lost executor"
    )
    stored_df = TokenStore.open(spark, str(folder)).read()
    assert_rows_equal(
        stored_df.drop("start"), [(row[0], ids_of(row[1])) for row in odd_rows]
    )
    rows = sorted(stored_df.collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == np.cumsum(
        [0, *(len(row.ids) for row in rows[:-1])]
    ).tolist()
    assert [row.doc_id for row in rows] == sorted(
        row[0] for row in odd_rows if row[0] is not None
    ) + [None] * 2


def test_document_decompresses_from_its_frame_and_dictionary(
    spark, folder, odd_rows, ids_of
):
    store = TokenStore.open(spark, str(folder))
    text = next(row[1] for row in odd_rows if row[0] == 180)
    selected_df = store.index.where("doc_id = 180")
    (entry,), dictionary = selected_df.collect(), (folder / "dictionary").read_bytes()
    manifest = json.loads((folder / "manifest.json").read_text())
    assert manifest["dictionary_sha256"] == hashlib.sha256(dictionary).hexdigest()
    frame = (folder / "shards" / entry.shard).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]
    content = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert (
        np.frombuffer(content, "<u2").tolist()
        == store.read(selected_df).first().ids
        == ids_of(text)
    )
    assert zstandard.get_frame_parameters(frame).dict_id and len(frame) < len(
        zstandard.compress(content)
    )


def test_open_rejects_mismatched_dictionary(spark, folder, tmp_path):
    shutil.copy(folder / "manifest.json", tmp_path)
    (tmp_path / "dictionary").write_bytes(b"not the one")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore.open(spark, str(tmp_path))


def test_write_does_not_overwrite_existing_store(odd_docs, folder):
    with pytest.raises(FileExistsError):
        TokenStore.write(odd_docs, str(folder), resolve_tokenizer_path(NAME), end_id=2)


def test_handles_uint32_ids_and_insufficient_dictionary_sample(
    odd_docs, tmp_path, ids_of
):
    store = TokenStore.write(
        odd_docs.where("doc_id = -9"),
        f"{tmp_path}/ids",
        resolve_tokenizer_path(NAME),
        end_id=2**32 - 1,
    )
    assert_rows_equal(store.read(), [(-9, 0, [*ids_of("one")[:-1], 2**32 - 1])])
