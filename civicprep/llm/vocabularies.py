"""Locate and load tokenizer files. They are read once through Spark and need not exist on the executors."""

import os

import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from civicprep.llm.words import Words
from civicprep.sources.folders import read_bytes

_PROBE_TEXT = (
    "It's one of the  Two\twords,\n\n 34 \u00a0 of\ncaf\u00e9.com, e.g. so. ! \r\n"
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    return f"{directory or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def build_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _split_words(text: str) -> list[str]:
    return Words.of(pa.array([text])).words.to_pylist()


def read_word_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON definition. Raise ValueError if its tokens are found to cross word boundaries."""
    definition = read_bytes(spark, path).decode()
    tokenizer = build_tokenizer(definition)
    text_ids, *ids_per_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (_PROBE_TEXT, *_split_words(_PROBE_TEXT))
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if text_ids != sum(ids_per_word, []) or any(
        token.rstrip or len(_split_words(token.content)) > 1 for token in added_tokens
    ):
        raise ValueError(
            f"The tokenizer at {path} does not encode words independently of each other"
        )
    return definition
