"""Streaming jobs that clean, index and profile raw lines using the same rules as the batch jobs."""

import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicprep.operators.encoding import Codes
from civicprep.operators.line_profile import date_report, null_report
from civicprep.operators.numbering import (
    number_lines,
    prepend_row_index,
    parse_row_index,
)
from civicprep.operators.ragged import with_placeholder_index
from civicprep.plans.codes import SEVERITY_CODES
from civicprep.plans.exports import (
    CLEANED_HOUSING_SCHEMA,
    SHOOTING_PROFILER,
    build_housing_cleaning_rules,
)
from civicprep.plans.prepare.cleaned import clean_raw_housing_lines
from civicprep.plans.prepare.staging import shooting_data_lines
from civicprep.sources.folders import literal_path, materialize
from civicprep.sources.lines import DELIVERY_SCHEMA, read_numbered_text
from civicprep.sources.stored import BatchTable, VersionedTable
from civicprep.streaming.inbox import (
    MAX_BATCH_BYTES,
    foreach_batch_with_cleanup,
    deduplicate_stream,
    limit_shuffle_partitions,
    read_inbox,
    read_line_inbox,
    start,
    use_rocksdb_state_store,
)

# The profiler's state has one row per field position, regardless of the number of lines.
_PROFILE_PARTITIONS = 2


def start_clean_housing(
    spark: SparkSession,
    inbox: str,
    output: str,
    follow: bool = False,
    as_text: bool = False,
    severities: Codes = SEVERITY_CODES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Repair and clean incoming raw housing lines, and append the deduplicated rows to ``<output>/cleaned``."""
    cleaned_df = clean_raw_housing_lines(
        read_line_inbox(spark, inbox, as_text, max_batch_bytes),
        build_housing_cleaning_rules(severities),
    )
    writer = (
        deduplicate_stream(cleaned_df, cleaned_df.columns)
        .writeStream.format("parquet")
        .option("path", f"{output}/cleaned")
    )
    with use_rocksdb_state_store(spark):
        return start(writer, output, follow)


def read_cleaned_housing(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`start_clean_housing`."""
    return spark.read.schema(CLEANED_HOUSING_SCHEMA).parquet(f"{output}/cleaned")


def _chunk_files_by_size(files: Sequence[Row], max_bytes: int) -> Iterator[list[Row]]:
    """Group sorted files into chunks of about ``max_bytes``, keeping files with overlapping position ranges together."""
    chunk, chunk_bytes, max_position = [], 0, None
    for file in files:
        if chunk and chunk_bytes + file.size > max_bytes and file.first > max_position:
            yield chunk
            chunk, chunk_bytes = [], 0
        max_position = max(max_position, file.last) if chunk else file.last
        chunk.append(file)
        chunk_bytes += file.size
    if chunk:
        yield chunk


def start_index_shooting(
    spark: SparkSession,
    inbox: str,
    output: str,
    follow: bool = False,
    as_text: bool = False,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Add a row index to incoming shooting lines and append them as text to ``<output>/indexed``.

    Lines in a batch are ordered by ``line_pos``, or for text files by path and position in the file, so
    deliveries should arrive complete and in order. Spark's rate limiting would order files by modification time,
    so a backlog is chunked here instead. Each chunk is published with progress metadata for resuming after a restart.
    """
    table = _indexed_table(spark, output)
    sort_key = F.col("uri" if as_text else "line_pos")

    def read_with_index(paths: list[str], offset: int) -> DataFrame:
        if as_text:
            return prepend_row_index(
                read_numbered_text(spark, paths, shooting_data_lines), offset
            )
        return number_lines(
            shooting_data_lines(spark.read.schema(DELIVERY_SCHEMA).parquet(*paths)),
            offset,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_stats = (
            F.count("*").alias("lines"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        files = sorted(
            batch_df.groupBy("uri", "size").agg(*file_stats).collect(),
            key=lambda file: (file.first, file.uri),
        )
        published_batches = table.numbers()
        progress = (
            json.loads(table.note(published_batches[-1]))
            if published_batches
            else {"batch": None, "last_number": 0}
        )
        files_processed = progress["files"] if progress["batch"] == batch_id else 0
        last_number = progress["last_number"]
        for chunk in _chunk_files_by_size(files[files_processed:], max_batch_bytes):
            lines = read_with_index(
                [literal_path(file.uri) for file in chunk], last_number
            ).select("line")
            files_processed = files_processed + len(chunk)
            last_number = last_number + sum(file.lines for file in chunk)
            table.publish(
                lines,
                note=json.dumps(
                    {
                        "batch": batch_id,
                        "files": files_processed,
                        "last_number": last_number,
                    }
                ),
            )

    raw_lines = (
        read_line_inbox(spark, inbox, as_text, None)
        if as_text
        else read_inbox(spark, inbox, "shooting_raw", None)
    )
    lines_with_metadata = raw_lines.withColumns(
        {"uri": F.col("_metadata.file_path"), "size": F.col("_metadata.file_size")}
    )
    return start(
        foreach_batch_with_cleanup(
            shooting_data_lines(lines_with_metadata), process_batch
        ),
        output,
        follow,
    )


def read_indexed_shooting(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines staged by :func:`start_index_shooting`. The profiler and cleaner can read the same folder."""
    return parse_row_index(_indexed_table(spark, output).read())


def _indexed_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/indexed", "line string", "text")


def start_profile_shooting(
    spark: SparkSession,
    inbox: str,
    output: str,
    follow: bool = False,
    as_text: bool = False,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Maintain the cumulative null counts and date range of the raw shooting lines in ``<output>/reports``."""
    table = _report_table(spark, output)

    def publish_reports(summary: DataFrame, batch_id: int) -> None:
        summary = materialize(summary)
        null_counts = null_report(summary).select(
            F.lit("nulls"), "column_name", F.col("null_count").cast("string")
        )
        date_range = date_report(summary).select(F.lit("dates"), "bound", "date")
        table.publish(
            null_counts.union(date_range).toDF("report", "item", "value"), batch_id
        )

    lines = shooting_data_lines(read_line_inbox(spark, inbox, as_text, max_batch_bytes))
    # Prepend the placeholder index before splitting: if an odd number of quotes follows, its comma counts as quoted too.
    split_lines = SHOOTING_PROFILER.cut(with_placeholder_index(lines))
    writer = foreach_batch_with_cleanup(
        SHOOTING_PROFILER.summarize(split_lines), publish_reports
    ).outputMode("complete")
    with limit_shuffle_partitions(spark, _PROFILE_PARTITIONS):
        return start(writer, output, follow)


def read_shooting_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read the reports maintained by :func:`start_profile_shooting`."""
    return _report_table(spark, output).read()


def _report_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{output}/reports", "report string, item string, value string"
    )
