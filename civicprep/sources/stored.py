"""Tables updated across runs, stored as numbered directories of plain files.

Each write publishes one new directory and modifies no others, so readers never see a partial write, and
retrying an already published number is a no-op. Each table supports one writer at a time.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicprep.frames import get_source_size_bytes
from civicprep.operators.joins import join_lookup, deduplicate_hot_keys
from civicprep.operators.keyed import top_per_group
from civicprep.sources import folders

BATCH_COLUMN = "batch"

MAX_RANGES = 64
_MAX_CLUSTERS = 4096

_MIN_BUCKET_BYTES = 512 << 10


@dataclass(frozen=True)
class _NumberedFolders:
    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"

    _PREFIX: ClassVar[str]
    _WRITE_OPTIONS: ClassVar[Mapping[str, str]] = {}

    def numbers(self) -> list[int]:
        """Return the published version or batch numbers in ascending order."""
        names = folders.list_names(self.spark, self.path, self._PREFIX)
        return sorted(int(name.removeprefix(self._PREFIX)) for name in names)

    def holds(self, number: int) -> bool:
        """Return whether the given version or batch has been published."""
        return folders.exists(self.spark, self._folder(number))

    def read_one(self, number: int) -> DataFrame:
        """Read a single version or batch."""
        return self.spark.read.load(self._folder(number), self.file_format, self.schema)

    def note(self, number: int) -> str:
        """Read the note stored with the given version or batch."""
        return folders.read_text_file(self.spark, f"{self._folder(number)}/_note")

    def publish(
        self, df: DataFrame, number: int | None = None, note: str | None = None
    ) -> None:
        """Publish ``df`` under ``number`` (default: the next number). Skip the write if it is already published."""
        if number is None:
            number = max(self.numbers(), default=-1) + 1
        elif self.holds(number):
            return
        with folders.publishing(self.spark, self._folder(number)) as staging_dir:
            df.write.save(staging_dir, self.file_format, **self._WRITE_OPTIONS)
            if note:
                folders.write_text_file(self.spark, f"{staging_dir}/_note", note)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _folder(self, number: int) -> str:
        return f"{self.path}/{self._PREFIX}{number:08d}"


class VersionedTable(_NumberedFolders):
    """A table stored as full snapshots. The highest version is current; older versions may be purged."""

    _PREFIX = "version-"

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none exists."""
        versions = self.numbers()
        return self.read_one(versions[-1]) if versions else self.no_rows()


class BatchTable(_NumberedFolders):
    """An append-only table of batches. Any Spark job can read it as a table partitioned by ``batch``."""

    _PREFIX = f"{BATCH_COLUMN}="

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` partition column."""
        if not folders.exists(self.spark, self.path):
            return self.no_rows().withColumn(BATCH_COLUMN, F.lit(None).cast("bigint"))
        return self.spark.read.load(
            self.path, self.file_format, f"{self.schema}, {BATCH_COLUMN} bigint"
        )


@dataclass(frozen=True)
class SortedBatchTable(BatchTable):
    """A batch table optimized for lookups on the first ``order`` column, which must be an integer.

    Each batch is sorted and stored in small pages. The Parquet reader skips row groups and pages that
    contain none of the requested keys, so small lookups stay cheap as the history grows.
    """

    order: Sequence[str] = field(kw_only=True)

    _WRITE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

    def publish(
        self, df: DataFrame, number: int | None = None, note: str | None = None
    ) -> None:
        """Publish ``df`` sorted by the ``order`` columns."""
        super().publish(df.orderBy(*self.order), number, note)

    def read_matching(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read rows that match ``keys_df`` on all its columns, optionally only from batches earlier than ``before``."""
        key_column = self.order[0]
        candidates_df = self.read().where(_build_range_filter(keys_df, key_column))
        if before is not None:
            candidates_df = candidates_df.where(F.col(BATCH_COLUMN) < before)
            # Keys outside the stored range cannot match, so drop them before the shuffle or broadcast.
            min_key, max_key = candidates_df.agg(
                F.min(key_column), F.max(key_column)
            ).first()
            keys_df = keys_df.where(
                F.col(key_column).between(min_key, max_key) | F.isnull(key_column)
            )
        return join_lookup(
            candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
        )


def _build_range_filter(keys_df: DataFrame, key_column: str) -> Column:
    """Build a predicate of at most ``MAX_RANGES`` ranges that covers every value of the integer ``key_column``."""
    fine_to_coarse = [
        F.shiftright(F.col(key_column).cast("bigint"), bits) for bits in range(0, 64, 8)
    ]
    # Estimate cardinalities first: grouping at too fine a granularity would shuffle all the keys.
    cluster_counts = keys_df.agg(
        *(
            F.approx_count_distinct(cluster_id, rsd=0.15)
            for cluster_id in fine_to_coarse
        )
    ).first()
    for cluster_id in (
        cluster_id
        for cluster_id, count in zip(fine_to_coarse, cluster_counts)
        if count < _MAX_CLUSTERS
    ):
        bounds_df = keys_df.groupBy(cluster_id).agg(
            F.min(key_column), F.max(key_column)
        )
        if len(clusters := bounds_df.orderBy(1).take(_MAX_CLUSTERS)) < _MAX_CLUSTERS:
            break
    ranges = [(low, high) for _, low, high in clusters if low is not None]
    indexes_by_gap = sorted(
        range(1, len(ranges)),
        key=lambda i: ranges[i][0] - ranges[i - 1][1],
        reverse=True,
    )
    boundaries = sorted({0, *indexes_by_gap[: MAX_RANGES - 1], len(ranges)})
    predicates = (
        F.col(key_column).between(ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise(boundaries)
    )
    return reduce(
        or_,
        predicates,
        F.isnull(key_column) if len(ranges) < len(clusters) else F.lit(False),
    )


@dataclass(frozen=True)
class BucketedBatchTable(BatchTable):
    """A batch table of upserts by ``key``, whose base (batch 0) is bucketed by that key.

    Reads shuffle the changed keys to match the buckets, so the base is only shuffled once, at write time.
    """

    key: str = field(kw_only=True)

    def start(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and publish it as the base batch, unless one already exists."""
        if self.holds(0):
            return
        num_buckets = _choose_bucket_count(df)
        partitioned_df = deduplicate_hot_keys(df, [self.key]).repartition(
            num_buckets, self.key
        )
        # After a shuffle, distinct() would build two hash tables of the rows in each task; this needs one sort.
        deduplicated_df = top_per_group(
            partitioned_df, df.columns, [self.key], 1, "_copy"
        ).drop("_copy")
        writer = deduplicated_df.write.bucketBy(num_buckets, self.key).sortBy(self.key)
        with folders.publishing(
            self.spark, self._folder(0)
        ) as staging_dir, _temporary_table_name(self.spark) as table_name:
            writer.saveAsTable(table_name, self.file_format, path=staging_dir)
            folders.write_text_file(
                self.spark, f"{staging_dir}/_buckets", str(num_buckets)
            )

    def read_newest(self) -> DataFrame:
        """Return each key's rows from the latest batch that contains it."""
        batches_df = self.read()
        base_df = self._read_base()
        if get_source_size_bytes(batches_df) > 2 * get_source_size_bytes(base_df):
            # Skip the bucketed join: updates larger than the base would overload its buckets.
            return get_latest_by_key(batches_df, [self.key])
        updates_df = batches_df.where(F.col(BATCH_COLUMN) > 0)
        # Force a sort-merge join: the changed keys grow with the table, and Spark may underestimate and broadcast them.
        unchanged_df = base_df.where(F.isnotnull(self.key)).join(
            updates_df.select(self.key).hint("merge"), self.key, "left_anti"
        )
        # A bucketed join cannot match null keys, so handle them separately.
        null_key_df = batches_df.where((F.col(BATCH_COLUMN) == 0) & F.isnull(self.key))
        return get_latest_by_key(
            updates_df.unionByName(null_key_df), [self.key]
        ).unionByName(unchanged_df)

    def _read_base(self) -> DataFrame:
        """Read the base batch, registering its bucket spec with Spark if it has one."""
        folder = folders.qualify_path(self.spark, self._folder(0))
        if not folders.exists(self.spark, f"{folder}/_buckets"):
            return self.read_one(0)
        num_buckets = int(folders.read_text_file(self.spark, f"{folder}/_buckets"))
        layout = f"USING {self.file_format} CLUSTERED BY ({self.key}) INTO {num_buckets} BUCKETS"
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) {layout} LOCATION :folder",
                {"folder": folder},
            )
            return self.spark.table(table_name)


def _choose_bucket_count(df: DataFrame) -> int:
    """Choose two buckets per shuffle partition, because writing a bucket takes two sorts; fewer for a small table."""
    conf = df.sparkSession.conf
    return min(
        2 * int(conf.get("spark.sql.shuffle.partitions")),
        int(conf.get("spark.sql.sources.bucketing.maxBuckets")),
        1 + get_source_size_bytes(df) // _MIN_BUCKET_BYTES,
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and DataFrames remain usable.

    Spark only supports bucketed reads and writes through its catalog.
    """
    table_name = f"civicprep_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_latest_by_key(batches_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Apply batches as upserts, keeping each key's rows from the latest batch that contains it.

    Batch 0 supersedes nothing, so a large base table is only filtered by the keys changed in later batches.
    """
    key = F.struct(*key_columns)
    changed_keys_df = (
        batches_df.where(F.col(BATCH_COLUMN) > 0)
        .groupBy(*key_columns)
        .agg(F.max(BATCH_COLUMN).alias("_newest"))
    )
    is_superseded = (key == F.col("_key")) & (F.col(BATCH_COLUMN) < F.col("_newest"))
    return batches_df.join(
        changed_keys_df.select(key.alias("_key"), "_newest"), is_superseded, "left_anti"
    ).drop(BATCH_COLUMN)
