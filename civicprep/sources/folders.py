"""Manage output and scratch directories on any file system Spark is configured for.

Outputs are published atomically: each is written to a hidden staging directory and renamed when
complete. Existing data is never overwritten.
"""

import atexit
import logging
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from civicprep.session import run_concurrently

_log = logging.getLogger(__name__)

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(uri: str) -> str:
    """Decode a file URI from Spark's metadata and escape glob characters, so readers match exactly that file."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def require_paths_absent(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if any of the paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"Output already exists: {path}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains a ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def should_write_output(spark: SparkSession, path: str, resume: bool) -> bool:
    """Return whether an output needs writing. Raise if it exists, unless it is complete and ``resume`` is set."""
    if resume and is_write_complete(spark, path):
        _log.info("Keeping finished output %s", path)
        return False
    require_paths_absent(spark, path)
    return True


def list_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not exist."""
    require_paths_absent(spark, target)
    file_system, hadoop_path = locate(spark, source)
    if not file_system.rename(hadoop_path, locate(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file. ``path`` must not exist."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file entirely into memory."""
    file_system, hadoop_path = locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file. ``path`` must not exist."""
    write_bytes(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`."""
    return read_bytes(spark, path).decode()


@contextmanager
def draft_beside(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``path``, and delete anything left there on exit."""
    file_system, hadoop_path = locate(spark, path)
    staging_dir = f"{file_system.makeQualified(hadoop_path).getParent().toString()}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        file_system.delete(locate(spark, staging_dir)[1], True)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory that is renamed to ``path`` if the block succeeds."""
    require_paths_absent(spark, path)
    with draft_beside(spark, path) as staging_dir:
        yield staging_dir
        if not is_write_complete(spark, staging_dir):
            write_text_file(spark, f"{staging_dir}/_SUCCESS", "")
        move(spark, staging_dir, path)
    _log.info("Published %s", path)


@contextmanager
def replacing(spark: SparkSession, path: str, mark: str) -> Iterator[str]:
    """Yield a staging directory that replaces the output at ``path`` if the block succeeds.

    Any previous output is kept as ``_replaced-*`` next to ``path``. Raises ``FileExistsError`` if
    ``path`` is non-empty and lacks the marker file ``mark``.
    """
    if list_names(spark, path, "") and not exists(spark, f"{path}/{mark}"):
        raise FileExistsError(f"{path} holds something that this job did not write")
    with draft_beside(spark, path) as staging_dir:
        yield staging_dir
        write_text_file(spark, f"{staging_dir}/{mark}", "")
        if exists(spark, path):
            move(
                spark,
                path,
                f"{staging_dir.rpartition('/')[0]}/_replaced-{uuid.uuid4().hex}",
            )
        move(spark, staging_dir, path)
    _log.info("Published %s", path)


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="civicprep-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a new folder under ``spark.checkpoint.dir`` that lasts until its scope or the application ends."""
    folder = f"{_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    if (created_folders := _scoped_scratch_folders.get()) is not None:
        created_folders.append(folder)
    return folder


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = locate(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in this block on exit, so they do not accumulate in long runs."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            _remove_scratch(spark, folder)


def create_scratch_prefix(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new scratch directory, for use as an output path or prefix."""
    return f"{create_scratch_folder(spark, name)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate
    size statistics, so it only broadcasts the result if it is actually small.
    """
    return _materialize_to_folder(df, create_scratch_folder(df.sparkSession, "rows"))


def _materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
    _scratch_folder_by_df[materialized_df] = folder
    return materialized_df


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope(spark):
        return _materialize_to_folder(build(), folder)


def release_materialized(materialized_df: DataFrame) -> None:
    """Delete the scratch storage of a DataFrame returned by :func:`materialize`. Raise ``KeyError`` for any other."""
    _remove_scratch(
        materialized_df.sparkSession, _scratch_folder_by_df.pop(materialized_df)
    )


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
