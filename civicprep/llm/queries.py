"""Corpus operators applied to full tables with production settings.

Queries report large outputs as digests so that results can be compared across runs.
"""

import zlib
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.llm import bpe, chat, quality, secret_scan, toxicity
from civicprep.llm.jaccard_join import group_near_duplicates
from civicprep.llm.mixing import Mix
from civicprep.llm.token_counts import count_tokens
from civicprep.llm.token_store import TokenStore
from civicprep.llm.top_k import top_inner_products
from civicprep.llm.vocabularies import resolve_tokenizer_path
from civicprep.sources.folders import create_scratch_prefix
from civicprep.sources.tables import read_table, read_tables

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
QUERY_STRIDE = 50
NEIGHBOURS = 5


def _sha256(text: Column | str, name: str) -> Column:
    return F.sha2(text, 256).alias(name)


def _as_bigint(value: Column, name: str) -> Column:
    return value.cast("bigint").alias(name)


def jaccard_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group."""
    return group_near_duplicates(read_table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words selected from each document, with source weights cycling through 5, 2 and 1."""
    return Mix.of(
        read_table(spark, tables, "documents").select("doc_id", "text", "source")
    ).report()


def toxicity_severity(spark: SparkSession, tables: str) -> DataFrame:
    """Train on the labelled documents and return each document's expected severity and toxicity flag."""
    documents, labels = read_tables(spark, tables, "documents", "labels")
    return toxicity.score(documents, toxicity.train(documents, labels, "toxic"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails either base rule, and the filter cascade's result."""
    metrics = {name: F.col(name) for name in quality.METRICS}
    base_failed = quality.TOO_SHORT.applied_to(
        metrics
    ) | quality.REPEATED_PASSAGES.applied_to(metrics)
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = quality.evaluate_quality(read_table(spark, tables, "documents"))
    return quality_df.select(
        "doc_id",
        *metric_columns,
        base_failed.alias("base_failed"),
        "kept",
        "rejected_by",
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's counts per known format, a digest of those spans, and all spans as kind:start:end.

    Spans for known formats cover the full match, so an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    known_kinds = [known_format.kind for known_format in secret_scan.KNOWN_FORMATS]
    return secret_scan.scan_secrets(
        read_table(spark, tables, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            _as_bigint(F.size(filter_by_kind(kind)), f"n_{kind}")
            for kind in known_kinds
        ),
        _sha256(format_spans(filter_by_kind(*known_kinds)), "base_sha256"),
        format_spans("spans").alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    documents = read_table(spark, tables, "documents")
    return bpe.encode(
        documents, resolve_tokenizer_path(WORD_TOKENIZER, tokenizers), with_decoded=True
    ).select(
        "doc_id",
        _as_bigint(F.size("ids"), "n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " "), "ids_sha256"),
        _sha256("decoded", "decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top five neighbours by inner product for every fiftieth embedding, excluding self-matches."""
    return top_inner_products(
        read_table(spark, tables, "embeddings"),
        F.col("vec_id") % QUERY_STRIDE == 0,
        NEIGHBOURS,
    )


def unigram_token_counts(
    spark: SparkSession, tables: str, tokenizers: str | None = None
) -> DataFrame:
    """Count each document's tokens, using the SentencePiece vocabulary and scores as a unigram model."""
    return count_tokens(
        read_table(spark, tables, "documents"),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizers),
    )


def formatted_chats(spark: SparkSession, tables: str) -> DataFrame:
    """Format each conversation as training text, with a loss mask over the assistant's responses."""
    return chat.format_conversations(read_table(spark, tables, "conversations"))


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and digests of the turns and the text under the loss mask."""
    turns = chat.parse_turns(F.col("formatted")).alias("turns")
    loss_text = chat.extract_loss_text(
        F.col("formatted"), F.col("loss_byte_spans")
    ).alias("masked")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return formatted_df.select("conv_id", "formatted", turns, loss_text).select(
        "conv_id",
        _as_bigint(F.size("turns"), "n_turns"),
        _sha256(F.array_join(lines, ""), "turns_sha256"),
        _as_bigint(F.length("masked"), "loss_chars"),
        _sha256("masked", "loss_sha256"),
        _as_bigint(F.length("formatted"), "formatted_chars"),
    )


def stored_token_ids(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write a token store to ``output`` and read back each document's token offset, token count and checksum."""

    def compute_checksums(arrays: Sequence[np.ndarray]) -> dict[str, list[int]]:
        return {
            "n_tokens": list(map(len, arrays)),
            "ids_crc32": [zlib.crc32(ids.astype("<u4")) for ids in arrays],
        }

    documents = read_table(spark, tables, "documents")
    path = output or create_scratch_prefix(spark, "tokens")
    store = TokenStore.write(
        documents,
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizers),
        EOS_TOKEN_ID,
    )
    return store.map_ids(compute_checksums, "n_tokens bigint, ids_crc32 bigint")
