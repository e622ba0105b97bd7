"""Helpers for reading an inbox folder as a stream and starting streaming queries."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from civicprep.operators.keyed import deduplicate_within_batches
from civicprep.session import temporary_settings
from civicprep.sources.folders import scratch_scope
from civicprep.sources.tables import SCHEMAS

# A backlog is processed and committed in batches of about this size. A larger file gets its own batch.
MAX_BATCH_BYTES = 64 << 30

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _build_rate_limited_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader
        if max_batch_bytes is None
        else reader.option("maxBytesPerTrigger", max_batch_bytes)
    )


def read_inbox(
    spark: SparkSession, inbox: str, table_name: str, max_batch_bytes: int | None
) -> DataFrame:
    """Stream Parquet files from ``inbox`` and its subfolders using the given table's schema."""
    return _build_rate_limited_reader(spark, max_batch_bytes).load(
        inbox, "parquet", SCHEMAS[table_name]
    )


def read_line_inbox(
    spark: SparkSession, inbox: str, as_text: bool, max_batch_bytes: int | None
) -> DataFrame:
    """Stream one ``line`` per row from incoming text or Parquet files."""
    return _build_rate_limited_reader(spark, max_batch_bytes).load(
        inbox, "text" if as_text else "parquet", "line string"
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late a duplicate arrives."""
    return deduplicate_within_batches(stream).dropDuplicates(list(keys))


def foreach_batch_with_cleanup(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each batch and its id, then frees its scratch storage."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_with_cleanup)


def start(writer: DataStreamWriter, output: str, follow: bool) -> StreamingQuery:
    """Start a streaming query. Unless ``follow`` is set, it stops after processing all available data."""
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    return (writer if follow else writer.trigger(availableNow=True)).start()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for streams started in this block, unless the session is configured otherwise.

    Unbounded state that tracks every row would eventually exceed executor memory.
    """
    missing_settings = {
        key: value
        for key, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return temporary_settings(spark, missing_settings)


def limit_shuffle_partitions(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager:
    """Limit the shuffle partitions of streams started in this block.

    AQE never coalesces state partitions, and each costs one commit per batch even when empty.
    """
    key = "spark.sql.shuffle.partitions"
    return temporary_settings(
        spark, {key: str(min(int(spark.conf.get(key)), max_partitions))}
    )
