"""Text sources and sinks.

An input is a text file, a directory of text files, or a Parquet table of lines (a path that ends in
``.parquet``). Each output is a new directory; writing to an existing path raises an error.
"""

import logging
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicprep.functions.fields import join_fields, split_on_commas
from civicprep.functions.text import NULL_TEXT, named
from civicprep.operators.numbering import with_row_index
from civicprep.operators.projection import select_with_pushdown_barrier
from civicprep.session import MIN_PARTITIONS_SETTING
from civicprep.sources import folders, single_file

DELIVERY_SCHEMA = "line_pos bigint, file_name string, line string"

# A few values per file or split are broadcast to tasks. At this limit (over 1 PB of text) they take under 1 GB.
MAX_LISTED_SPLITS = 10_000_000

_log = logging.getLogger(__name__)

# The low bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_BITS = 33

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an input as one ``line`` per row, in no particular order."""
    if _is_parquet_path(path):
        return spark.read.schema("line string").parquet(path)
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read an input as ``line_pos``, ``file_name`` and ``line``.

    ``line_pos`` is unique and monotonically increasing across files in path order, but not consecutive.
    """
    return (
        spark.read.schema(DELIVERY_SCHEMA).parquet(path)
        if _is_parquet_path(path)
        else _read_text_delivery(spark, path)
    )


def _read_text_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, reserving a position range per file chunk so tasks can assign ``line_pos`` independently."""
    chunk_bytes = _get_min_split_bytes(spark)
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.floor(F.col("_metadata.file_block_start") / chunk_bytes).alias("stretch"),
        _row_index_in_partition().alias("row_in_task"),
        F.col("value").alias("line"),
    )
    files_df = list_files(spark, path).select(
        "file_name", "length", F.xxhash64("file_name").alias("key")
    )
    listing = _build_listing_table(files_df, "file_name")
    chunk_counts = listing["length"].to_numpy() // chunk_bytes + 1
    if chunk_counts.sum() >= 1 << (63 - _ROW_BITS):
        raise ValueError(
            "Too many stretches to give each line a position; raise spark.sql.files.openCostInBytes"
        )
    offsets_df = spark.createDataFrame(
        pa.table(
            {
                "key": listing["key"],
                "first_stretch": chunk_counts.cumsum() - chunk_counts,
            }
        )
    )
    position = F.shiftleft(
        F.col("first_stretch") + F.col("stretch"), _ROW_BITS
    ) + F.col("row_in_task")
    joined_df = lines_df.join(
        F.broadcast(offsets_df), F.xxhash64("file_name") == F.col("key"), "left"
    )
    return joined_df.select(position.alias("line_pos"), "file_name", "line")


def read_numbered(
    spark: SparkSession, path: str, prepare: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Read lines, apply ``prepare``, and add a consecutive 1-based ``row_index`` in source order.

    ``prepare`` may filter and rewrite lines, but must pass other columns through. Parquet input is
    shuffled once by ``line_pos`` because its storage order is arbitrary; text input is not shuffled.
    """
    if not _is_parquet_path(path):
        return read_numbered_text(spark, path, prepare)
    lines_df = prepare(read_delivery(spark, path)).select("line_pos", "line")
    return with_row_index(lines_df, "line_pos").select("row_index", "line")


def read_numbered_text(
    spark: SparkSession,
    path: str | list[str],
    prepare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read and number the lines of text files in path order, as described in :func:`read_numbered`.

    The first scan counts the lines retained in each split. The second adds a per-split offset to each
    line's index within its partition. The job fails if the two scans split the files differently.
    """
    split_columns = [
        F.col(f"_metadata.file_{name}").alias(name)
        for name in ("path", "block_start", "block_length")
    ]
    prepared_df = prepare(
        spark.read.text(path, recursiveFileLookup=True).select(
            *split_columns, F.col("value").alias("line")
        )
    )
    split_key = F.xxhash64("path", "block_start", "block_length")
    lines_df = prepared_df.withColumns(
        {"key": split_key, "row": _row_index_in_partition()}
    )
    bounds = F.min("row").alias("first"), F.max("row").alias("last")
    splits = _build_listing_table(
        lines_df.groupBy("path", "block_start", "key").agg(*bounds),
        "path",
        "block_start",
    )
    first = splits["first"].to_numpy()
    last = splits["last"].to_numpy()
    offsets = (last - first + 1).cumsum() - last
    offsets_df = spark.createDataFrame(
        pa.table(
            {"key": splits["key"], "first": first, "last": last, "offset": offsets}
        )
    )
    row_index = F.when(
        F.col("row").between(F.col("first"), F.col("last")),
        F.col("row") + F.col("offset"),
    )
    mismatch_error = F.raise_error(
        f"The files changed, or were split anew because {MIN_PARTITIONS_SETTING} is not set"
    )
    return lines_df.join(F.broadcast(offsets_df), "key", "left").select(
        row_index.otherwise(mismatch_error).alias("row_index"), "line"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name``, ``length`` and ``modified`` time of each input file without opening it."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select("_metadata.file_path", "length", "modificationTime").toDF(
        "file_name", "length", "modified"
    )


def _build_listing_table(entries_df: DataFrame, *order: str) -> pa.Table:
    """Collect one row per file or split, each with a unique hashed ``key``, into a sorted Arrow table.

    This is no more than Spark itself holds on the driver to plan a scan.
    """
    listing = entries_df.toArrow().sort_by([(name, "ascending") for name in order])
    if listing.num_rows > MAX_LISTED_SPLITS:
        raise ValueError(
            f"An input may have {MAX_LISTED_SPLITS:,} files or splits; combine the small ones"
        )
    if len(listing["key"].unique()) < listing.num_rows:
        raise ValueError(
            "Two files of the input have the same 64-bit hash of their path; rename one"
        )
    return listing


def _get_min_split_bytes(spark: SparkSession) -> int:
    if (
        spark.conf.get(MIN_PARTITIONS_SETTING, None) is None
        and spark.sparkContext.master.split("[")[0] != "local"
    ):
        _log.warning(
            "Set %s, or line positions may differ between scans as executors come and go",
            MIN_PARTITIONS_SETTING,
        )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = (
        spark.conf.get(f"spark.sql.files.{name}")
        for name in ("maxPartitionBytes", "openCostInBytes")
    )
    return max(1, min(parse_bytes(limit) for limit in limits))


def write_lines(df: DataFrame, path: str) -> None:
    """Write a single-column DataFrame as text lines without a header."""
    (line,) = map(named, df.columns)
    # Readers strip a byte order mark (BOM) at the start of a file, so a first line that begins with one needs two.
    needs_extra_bom = (_row_index_in_partition() == 0) & line.startswith(
        _BYTE_ORDER_MARK
    )
    escaped_df = select_with_pushdown_barrier(df, line).select(
        F.when(needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), line)).otherwise(line)
    )
    with folders.publishing(df.sparkSession, path) as staging_dir:
        escaped_df.write.text(staging_dir)


def write_report(df: DataFrame, path: str) -> None:
    """Write two columns as tab-separated item and value lines. Null values become empty strings."""
    item, value = map(named, df.columns)
    write_lines(
        df.select(
            F.concat_ws("\t", item, F.coalesce(value.cast("string"), F.lit(""))).alias(
                "line"
            )
        ),
        path,
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report written by :func:`write_report` as ``item`` and ``value`` string columns."""
    return read_lines(spark, path).select(
        F.substring_index("line", "\t", 1).alias("item"),
        F.nullif(F.substring_index("line", "\t", -1), F.lit("")).alias("value"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write unquoted, untrimmed CSV in parallel, with ``(null)`` for null and a header in each file.

    Values must not contain commas or line breaks; cleaned tables satisfy this. An empty DataFrame
    produces a single header-only file.
    """
    with folders.publishing(df.sparkSession, path) as staging_dir:
        # The writer quotes values containing its quote or comment character, so both are set to a line break.
        df.write.options(quote="\r", comment="\r").csv(
            staging_dir,
            header=True,
            nullValue=NULL_TEXT,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            lineSep="\n",
        )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_csv`, distinguishing empty strings from nulls."""
    parsed_schema = StructType.fromDDL(schema)
    lines_df = read_lines(spark, path).where(
        F.col("line") != ",".join(parsed_schema.names)
    )
    fields_df = lines_df.select(split_on_commas("line").alias("fields"))
    return fields_df.select(
        *(
            F.nullif(F.get("fields", position), F.lit(NULL_TEXT))
            .cast(field.dataType)
            .alias(field.name)
            for position, field in enumerate(parsed_schema)
        )
    )


def write_sorted_csv(
    df: DataFrame, sort_column: str, path: str, file_name: str
) -> None:
    """Write a single CSV file with one header, sorted by ``sort_column`` and excluding that column.

    Tasks sort and write range partitions in parallel; the part files are then concatenated.
    """
    spark = df.sparkSession
    single_file.require_concat_support(spark, path)
    columns = [name for name in df.columns if name != sort_column]
    lines_df = df.select(sort_column, join_fields(map(named, columns)).alias("line"))
    with folders.publishing(spark, path) as staging_dir, folders.draft_beside(
        spark, path
    ) as parts_dir:
        lines_df.orderBy(sort_column).select("line").write.text(
            parts_dir, compression="none"
        )
        folders.write_text_file(spark, f"{parts_dir}/header", ",".join(columns) + "\n")
        parts = sorted(
            folders.list_names(spark, parts_dir, "part-"),
            key=lambda name: int(name.split("-")[1]),
        )
        single_file.concatenate(
            spark,
            [f"{parts_dir}/{name}" for name in ("header", *parts)],
            f"{staging_dir}/{file_name}",
        )
