"""Tests for text sources and sinks, output directories and stored tables. The malformed text is synthetic."""

import gzip
import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.operators import joins
from civicprep.operators.numbering import with_row_index
from civicprep.session import MIN_PARTITIONS_SETTING, temporary_settings
from civicprep.sources import folders, lines, single_file
from civicprep.sources.stored import BatchTable, VersionedTable, get_latest_by_key
from tests.building import BYTE_ORDER_MARK
from tests.comparing import assert_rows_equal, get_executed_plan, read_folder_text


@pytest.mark.parametrize("split_bytes", ["700", "5000", "128m"])
def test_line_order_is_preserved_for_any_split_size(spark, tmp_path, split_bytes):
    input_lines = [f"line {i} é" * (i % 4) for i in range(1500)]
    (tmp_path / "c").mkdir()
    (tmp_path / "a 1%.csv").write_text("\n".join(input_lines[:10]))
    (tmp_path / "a2.csv").write_text("")
    (tmp_path / "b.csv").write_bytes(
        "".join(f"{line}\r\n" for line in input_lines[10:1000]).encode()
    )
    (tmp_path / "c" / "d.csv.gz").write_bytes(
        gzip.compress("\n".join(input_lines[1000:]).encode())
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        numbered = with_row_index(lines.read_delivery(spark, str(tmp_path)), "line_pos")
        assert_rows_equal(
            numbered.select("row_index", "line"), enumerate(input_lines, 1)
        )
        non_empty = lines.read_numbered(
            spark, str(tmp_path), lambda df: df.where(F.col("line") != "")
        )
        assert_rows_equal(non_empty, enumerate(filter(None, input_lines), 1))


@pytest.fixture
def counted_files(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    for file_index in range(30):
        (tmp_path / "in" / f"{file_index:02}.txt").write_text(
            "".join(f"{10 * file_index + i}\n" for i in range(1, 11))
        )
    return f"{tmp_path}/in"


def test_line_positions_and_numbers_are_assigned_without_a_shuffle(
    spark, counted_files, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for df in (
        lines.read_delivery(session, counted_files),
        lines.read_numbered(session, counted_files, lambda x: x),
    ):
        assert not re.search(r"\bExchange ", get_executed_plan(df))
    assert session.conf.get(MIN_PARTITIONS_SETTING, None) is None
    monkeypatch.setattr(lines, "MAX_LISTED_SPLITS", 29)
    with pytest.raises(ValueError, match="29 files"):
        lines.read_delivery(session, counted_files)


def test_read_numbered_is_stable_across_task_retries(spark, counted_files):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    numbered = lines.read_numbered(spark, counted_files, lambda df: df)
    assert_rows_equal(
        numbered.mapInArrow(fail_first_attempt, numbered.schema),
        [(i, str(i)) for i in range(1, 301)],
    )


def test_read_numbered_fails_if_file_splits_change_between_scans(spark, counted_files):
    numbered = lines.read_numbered(spark, counted_files, lambda df: df)
    with temporary_settings(spark, {MIN_PARTITIONS_SETTING: "1"}), pytest.raises(
        Exception, match="split anew"
    ):
        numbered.collect()


def test_lines_round_trip_unchanged(spark, tmp_path):
    rows = [
        (BYTE_ORDER_MARK + "x",),
        ("",),
        (" a\t",),
        ('"b",\\',),
        ("\x00",),
        (BYTE_ORDER_MARK,),
    ] * 3
    lines.write_lines(
        create_small_dataframe(spark, rows, "text string"), f"{tmp_path}/out"
    )
    assert_rows_equal(lines.read_lines(spark, f"{tmp_path}/out"), rows)


def test_reports_are_tab_separated_item_value_pairs(spark, tmp_path):
    lines.write_report(
        create_small_dataframe(spark, [("a", 1), ("b", None)], "item string, n int"),
        f"{tmp_path}/out",
    )
    assert read_folder_text(tmp_path / "out") == "a\t1\nb\t\n"


def test_csv_is_neither_quoted_nor_trimmed(spark, tmp_path):
    schema = "a string, b string, n int"
    rows = [("#1", ' say "x" ', 1), ("", None, None), ("\x00", "\\", -1)]
    lines.write_csv(
        create_small_dataframe(spark, rows, schema).coalesce(1), f"{tmp_path}/out"
    )
    assert (
        read_folder_text(tmp_path / "out")
        == 'a,b,n\n#1, say "x" ,1\n,(null),(null)\n\x00,\\,-1\n'
    )
    assert_rows_equal(lines.read_csv(spark, f"{tmp_path}/out", schema), rows)


def test_empty_csv_includes_header(spark, tmp_path):
    lines.write_csv(spark.range(5).where("id < 0").distinct(), f"{tmp_path}/out")
    assert read_folder_text(tmp_path / "out") == "id\n"


def test_sorted_csv_concatenates_range_partitions_into_one_file(spark, tmp_path):
    df = spark.range(2000).select("id", F.col("id").cast("string").alias("text"))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines.write_sorted_csv(df, "text", f"{tmp_path}/out", "all.csv")
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    assert [path.name for path in (tmp_path / "out").glob("[!_.]*")] == ["all.csv"]
    assert read_folder_text(tmp_path / "out").splitlines() == [
        "id",
        *sorted(map(str, range(2000))),
    ]


def test_concatenate_uses_native_concat_when_supported(spark, tmp_path, monkeypatch):
    original_locate = folders.locate

    def locate_without_checksums(session, path):
        file_system, location = original_locate(session, path)
        return file_system.getRawFileSystem(), location

    monkeypatch.setattr(folders, "locate", locate_without_checksums)
    monkeypatch.setattr(single_file, "_relink", Mock(wraps=single_file._relink))
    parts = {"header": "id\n", "b": "1\n", "empty": "", "a": "2\n"}
    for name, text in parts.items():
        (tmp_path / name).write_text(text)
    single_file.concatenate(
        spark, [f"{tmp_path}/{name}" for name in parts], f"{tmp_path}/all"
    )
    assert (tmp_path / "all").read_text() == "id\n1\n2\n"
    single_file._relink.assert_called_once()


def test_copy_fails_if_part_file_length_changes(spark, tmp_path):
    (tmp_path / "part").write_text("whole")
    file_system, location = folders.locate(spark, f"{tmp_path}/part")
    file_status = file_system.getFileStatus(location)
    (tmp_path / "part").write_text("cut")
    with pytest.raises(Exception, match="length"):
        single_file._copy_parts_in_parallel(spark, [file_status], f"{tmp_path}/all")


def test_single_file_output_requires_concat_support(spark):
    with pytest.raises(NotImplementedError):
        single_file.require_concat_support(spark, "http://files.invalid/out")


def test_write_rejects_existing_output_without_modifying_it(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        lines.write_lines(spark.range(1).selectExpr("'x'"), str(tmp_path))
    assert read_folder_text(tmp_path) == "mine"


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(9).select(
        F.when(F.col("id") < 8, "x").otherwise(F.raise_error("lost")).alias("line")
    )
    with pytest.raises(Exception, match="lost"):
        lines.write_lines(failing_df, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark, tmp_path):
    (tmp_path / "other.txt").write_text("not ours")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "_shared_folder", lambda _spark: str(tmp_path))
        with folders.scratch_scope(spark):
            df = folders.materialize(spark.range(3))
            assert all(
                Path(name.removeprefix("file://")).is_relative_to(tmp_path)
                for name in df.inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["other.txt"]


def test_release_materialized_deletes_only_tracked_scratch_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "_shared_folder", lambda _spark: str(tmp_path))
    result = folders.materialize_with_cleanup(
        spark, lambda: folders.materialize(spark.range(3)).where("id > 0")
    )
    assert len(list(tmp_path.iterdir())) == 1 and result.count() == 2
    with pytest.raises(KeyError):
        folders.release_materialized(spark.read.parquet(*result.inputFiles()))
    folders.release_materialized(result)
    assert not list(tmp_path.iterdir())


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "rows"
        )


def test_local_session_creates_checkpoint_dir_only_if_not_configured():
    context = Mock(master="local[2]", **{"getCheckpointDir.side_effect": [None, "own"]})
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "shared"}
    )
    assert folders._shared_folder(configured_session) == "shared"
    context.setCheckpointDir.assert_not_called()
    assert (
        folders._shared_folder(SimpleNamespace(sparkContext=context, conf={})) == "own"
    )
    context.setCheckpointDir.assert_called_once()


def test_versioned_table_reads_only_latest_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert_rows_equal(table.read(), [])
    table.publish(spark.range(5))
    table.publish(spark.range(2))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_batches_are_written_idempotently_and_read_as_upserts(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "key string, n int")
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("b", 2), ("b", 3), (None, 2)],
        [],
        [(None, 4)],
    ]
    for batch_id, rows in enumerate(batches):
        table.publish(create_small_dataframe(spark, rows, table.schema), batch_id)
    table.publish(create_small_dataframe(spark, [("a", 9)], table.schema), 1)
    create_small_dataframe(spark, [("a", 9)], table.schema).write.parquet(
        f"{tmp_path}/_draft-of-a-stopped-run"
    )
    assert_rows_equal(
        get_latest_by_key(table.read(), ["key"]),
        [("a", 1), ("b", 2), ("b", 3), (None, 4)],
    )
