"""Pipeline that converts raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage consumes the previous stage's full output. Results are written as Parquet under ``spark.checkpoint.dir``
and read back, so losing an executor never causes an earlier stage to be recomputed. The ``civicprep.llm`` operators
document how they handle nulls, duplicate rows and empty tables. Extra columns pass through all stages but the last.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.llm import bpe, jaccard_join, quality, secret_scan
from civicprep.llm.mixing import Mix
from civicprep.llm.queries import WORD_TOKENIZER
from civicprep.llm.vocabularies import resolve_tokenizer_path
from civicprep.sources.folders import release_materialized, materialize_with_cleanup
from civicprep.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in all documents and recompute ``n_chars`` if the column exists."""
    redacted = secret_scan.redact(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in weighted mix order, with one row for each time a document is sampled."""
    return Mix.of(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with BPE and return ``doc_id``, ``ids`` and ``n_tokens``."""
    return bpe.encode(docs, resolve_tokenizer_path(WORD_TOKENIZER)).withColumn(
        "n_tokens", F.size("ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        if stage_index:
            release_materialized(previous_docs)
    return docs
