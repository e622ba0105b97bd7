"""Concatenate part files without routing all their data through a single process."""

import os
import shutil
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from civicprep.sources import folders


def _supports_native_concat(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = folders.locate(spark, path)
    return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def require_concat_support(spark: SparkSession, path: str) -> None:
    """Raise ``NotImplementedError`` unless files can be concatenated at ``path``."""
    is_mounted = folders.locate(spark, path)[0].getUri().getScheme() == "file"
    if not (is_mounted or _supports_native_concat(spark, path)):
        raise NotImplementedError(
            f"The file system of {path} cannot concatenate files; write part files instead"
        )


def concatenate(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate staged files from one directory, in the given order, into the new file ``target``.

    File systems with native concat, such as HDFS, relink the blocks, which consumes the parts and moves
    no data. On a mounted file system, tasks copy the parts to their offsets in parallel.
    """
    file_system, _ = folders.locate(spark, target)
    statuses = (
        file_system.getFileStatus(folders.locate(spark, part)[1]) for part in parts
    )
    non_empty_statuses = [status for status in statuses if status.getLen() > 0]
    joined = f"{parts[0]}-joined"
    (_relink if _supports_native_concat(spark, target) else _copy_parts_in_parallel)(
        spark, non_empty_statuses, joined
    )
    folders.move(spark, joined, target)


def _relink(spark: SparkSession, statuses: Sequence, joined: str) -> None:
    # File systems differ in whether concat preserves the target's contents, so start with an empty file.
    folders.write_text_file(spark, joined, "")
    file_system, hadoop_path = folders.locate(spark, joined)
    parts = spark.sparkContext._gateway.new_array(
        spark._jvm.org.apache.hadoop.fs.Path, len(statuses)
    )
    for index, status in enumerate(statuses):
        parts[index] = status.getPath()
    file_system.concat(hadoop_path, parts)


def _copy_parts_in_parallel(
    spark: SparkSession, statuses: Sequence, joined: str
) -> None:
    """Copy each part to its offset in ``joined``. Tasks are idempotent, so retries after executor loss are safe."""
    parts = [status.getPath().toUri().getPath() for status in statuses]
    offsets = list(accumulate((status.getLen() for status in statuses), initial=0))
    output_path = folders.locate(spark, joined)[1].toUri().getPath()
    with open(output_path, "xb") as output_file:
        output_file.truncate(offsets[-1])

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                with open(parts[index], "rb") as source, open(
                    output_path, "r+b"
                ) as sink:
                    sink.seek(offsets[index])
                    shutil.copyfileobj(source, sink)
                    if sink.tell() != offsets[index + 1]:
                        raise OSError(
                            f"{parts[index]} does not have the length that it was listed with"
                        )
                    sink.flush()
                    os.fsync(sink.fileno())
            yield batch

    part_indexes_df = spark.range(0, len(parts), numPartitions=len(parts))
    part_indexes_df.mapInArrow(copy_parts, part_indexes_df.schema).write.save(
        format="noop", mode="append"
    )
