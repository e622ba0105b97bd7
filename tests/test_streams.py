"""Tests for streaming crash recovery, out-of-order data and text file input."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import DEFAULT, Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicprep.cli import main
from civicprep.operators.numbering import number_lines, parse_row_index
from civicprep.plans.exports import SHOOTING_HEADER, SHOOTING_PROFILER
from civicprep.sources.lines import read_lines
from civicprep.sources.tables import read_table
from civicprep.statements import render_statement
from civicprep.streaming import changes, preparation, shooting_runs
from tests.building import (
    make_arrow_table,
    make_delivery_rows,
    make_housing_line,
    table,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

# Maps each stream name to its (source table, start function, output reader).
STREAMS = {
    "stream_clean_housing": (
        "housing_raw",
        preparation.start_clean_housing,
        preparation.read_cleaned_housing,
    ),
    "stream_index_shooting": (
        "shooting_raw",
        preparation.start_index_shooting,
        lambda spark, output_dir: parse_row_index(
            read_lines(spark, f"{output_dir}/indexed")
        ),
    ),
    "stream_profile_shooting": (
        "shooting_raw",
        preparation.start_profile_shooting,
        preparation.read_shooting_reports,
    ),
    "stream_open_violations": (
        "violation_updates",
        changes.start_open_counts,
        changes.read_open_counts,
    ),
    "stream_daily_changes": (
        "violation_updates",
        changes.start_daily_changes,
        changes.read_daily_changes,
    ),
    "stream_reopen_alerts": (
        "violation_updates",
        changes.start_reopen_alerts,
        changes.read_reopen_alerts,
    ),
    "stream_shooting_runs": (
        "shootings",
        shooting_runs.start_shooting_runs,
        shooting_runs.read_shooting_runs,
    ),
}


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for file_name in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "checkpoint" / "commits" / file_name).unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_restart_does_not_lose_or_duplicate_rows(spark, odd_tables, tmp_path, name):
    source_table, start_stream, read_output = STREAMS[name]
    needs_snapshot = start_stream in (
        changes.start_open_counts,
        changes.start_reopen_alerts,
    )
    start_stream = partial(
        start_stream,
        read_table(spark, odd_tables, "violations") if needs_snapshot else spark,
    )
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"

    ordered_split = (F.col("line_pos") > -(2**44)).cast("int")
    arbitrary_split = F.monotonically_increasing_id() % 2
    source_df = read_table(spark, odd_tables, source_table)
    source_df = source_df.withColumn(
        "delivery",
        ordered_split if name == "stream_index_shooting" else arbitrary_split,
    )
    for batch_id in range(2):
        batch_df = source_df.where(F.col("delivery") == batch_id).drop("delivery")
        assert not batch_df.isEmpty()
        batch_df.write.parquet(f"{input_dir}/{batch_id}")
        start_stream(str(input_dir), str(output_dir)).awaitTermination()
        delete_checkpoint_commit(output_dir, batch_id)
    start_stream(str(input_dir), str(output_dir)).awaitTermination()
    assert (output_dir / "checkpoint" / "commits" / "1").exists()
    assert_matches_sql(
        read_output(spark, str(output_dir)), render_statement(name), odd_tables
    )


@pytest.mark.parametrize("name", STREAMS)
def test_backlog_is_committed_in_multiple_batches(spark, odd_tables, tmp_path, name):
    source_table, start_stream, read_output = STREAMS[name]
    source_df = read_table(spark, odd_tables, source_table)
    source_df.repartitionByRange(3, source_df.columns[0]).write.parquet(
        f"{tmp_path}/inbox"
    )
    command = [
        name.replace("_", "-"),
        f"{tmp_path}/inbox",
        f"{tmp_path}/out",
        "--max-batch-bytes",
        "1",
    ]
    if start_stream in (changes.start_open_counts, changes.start_reopen_alerts):
        command += ["--violations", f"{odd_tables}/violations.parquet"]
    main(command, spark)
    commit_glob = (
        "indexed/batch=*"
        if name == "stream_index_shooting"
        else "checkpoint/commits/[0-9]"
    )
    assert len(list((tmp_path / "out").glob(commit_glob))) == 3
    assert_matches_sql(
        read_output(spark, f"{tmp_path}/out"), render_statement(name), odd_tables
    )


def test_indexing_resumes_mid_backlog_and_batches_overlapping_files_together(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "inbox").mkdir()
    for name, positions in {"a": [7], "b": [2, 4], "c": [1, 3], "d": [5, 6]}.items():
        rows = (
            {"line_pos": position, "line": f"at {position}"} for position in positions
        )
        pq.write_table(
            make_arrow_table("shooting_raw", rows),
            tmp_path / "inbox" / f"{name}.parquet",
        )
    start_stream = partial(
        preparation.start_index_shooting, spark, f"{tmp_path}/inbox", f"{tmp_path}/out"
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        fail_on_second_call = Mock(
            wraps=preparation.number_lines, side_effect=[DEFAULT, OSError("stopped")]
        )
        patch.setattr(preparation, "number_lines", fail_on_second_call)
        start_stream(max_batch_bytes=1).awaitTermination()
    assert read_lines(spark, f"{tmp_path}/out/indexed").count() == 4
    start_stream().awaitTermination()
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/out/indexed"),
        [(f"{i},at {i}",) for i in range(1, 8)],
    )


def test_late_report_rewrites_only_the_runs_it_merges(spark, tmp_path):
    def ingest_batch(batch_name: str, days: list[int]) -> None:
        """Ingest one incident per day offset, with day 16 reusing the incident key of day 0."""
        coords = {"latitude": "40.7", "longitude": "-73.9"}
        dates = {day: f"{date(2020, 1, 1) + timedelta(day):%m/%d/%Y}" for day in days}
        victims = (
            {
                "incident_key": 0 if day == 16 else day,
                "occur_date": dates[day],
                **coords,
            }
            for day in days
        )
        table(spark, "shootings", victims).write.parquet(
            f"{tmp_path}/inbox/{batch_name}"
        )
        shooting_runs.start_shooting_runs(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out"
        ).awaitTermination()

    ingest_batch(
        "history", [start + day for start in range(0, 1500, 15) for day in (0, 1)]
    )
    ingest_batch("late", [8])
    rewritten_df = spark.read.parquet(f"{tmp_path}/out/runs").where("batch = 1")
    assert_rows_equal(
        rewritten_df.select("first_date", "last_date", "victims"),
        [(date(2020, 1, 1), date(2020, 1, 17), 5)],
    )
    assert_rows_equal(
        shooting_runs.read_shooting_runs(spark, f"{tmp_path}/out").select("incidents"),
        [(4,)] + [(2,)] * 98,
    )


def test_incident_is_counted_once_per_run_across_batches(spark, tmp_path):
    # Each pair is (incident key, day in January). The second batch has no valid reports.
    batches = [
        [(1, 1), (1, 1), (2, 2), (2, 3), (None, 3), (5, 25), (None, 26)],
        [(9, None)],
        [(1, 1), (2, 4), (None, 3), (None, 5), (5, 25), (5, 6)],
        [(1, 27), (1, 27)],
    ]
    coords = {"latitude": "40.7", "longitude": "-73.9"}
    for batch_id, reports in enumerate(batches):
        victims = (
            {"incident_key": key, "occur_date": day and f"1/{day}/2020", **coords}
            for key, day in reports
        )
        table(spark, "shootings", victims).write.parquet(f"{tmp_path}/inbox/{batch_id}")
        shooting_runs.start_shooting_runs(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out"
        ).awaitTermination()
    runs_df = shooting_runs.read_shooting_runs(spark, f"{tmp_path}/out")
    counts_df = runs_df.select(
        F.day("first_date"), F.day("last_date"), "incidents", "victims"
    )
    assert_rows_equal(counts_df, [(1, 6, 3, 10), (25, 27, 2, 5)])


def test_row_index_continues_across_text_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    batches = [
        {"b [1] %.csv": "3,c", "a.csv": f"{SHOOTING_HEADER}\n1,a\n\n"},
        {"c.csv": ""},
        {"d.csv": "4,d"},
    ]
    for files in batches:
        for file_name, text in files.items():
            (tmp_path / "inbox" / file_name).write_text(text)
        main(
            ["stream-index-shooting", f"{tmp_path}/inbox", f"{tmp_path}/out", "--text"],
            spark,
        )
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/out/indexed"),
        [("1,1,a",), ("2,",), ("3,3,c",), ("4,4,d",)],
    )


def test_cleaned_text_lines_are_deduplicated_across_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for file_name, borough in (("a.csv", "NORTH"), ("b.csv", "North")):
        (tmp_path / "inbox" / file_name).write_text(
            f"{make_housing_line(borough=borough)}\n" * 3
        )
        main(
            ["stream-clean-housing", f"{tmp_path}/inbox", f"{tmp_path}/out", "--text"],
            spark,
        )
    assert_rows_equal(
        preparation.read_cleaned_housing(spark, f"{tmp_path}/out").select("Borough"),
        [("north",)],
    )


def test_stream_command_starts_from_snapshot(spark, odd_tables, tmp_path):
    read_table(spark, odd_tables, "violation_updates").write.parquet(
        f"{tmp_path}/inbox"
    )
    snapshot_path = f"{odd_tables}/violations.parquet"
    main(
        [
            "stream-open-violations",
            f"{tmp_path}/inbox",
            f"{tmp_path}/out",
            "--violations",
            snapshot_path,
        ],
        spark,
    )
    counts_df = changes.read_open_counts(spark, f"{tmp_path}/out")
    assert_matches_sql(
        counts_df, render_statement("stream_open_violations"), odd_tables
    )


def test_line_with_unbalanced_quote_has_same_profile_as_indexed_line(spark, tmp_path):
    # Synthetic data. Commas before the unbalanced quote are not treated as delimiters,
    # so the second date ends up in the date column.
    lines_df = table(
        spark,
        "shooting_raw",
        make_delivery_rows(['7,01/01/2001,a"b,,03/03/2003', "8,02/02/2002"]),
    )
    lines_df.write.parquet(f"{tmp_path}/inbox")
    preparation.start_profile_shooting(
        spark, f"{tmp_path}/inbox", f"{tmp_path}/out"
    ).awaitTermination()
    null_counts = SHOOTING_PROFILER.null_counts(number_lines(lines_df)).collect()
    expected_nulls = [("nulls", name, str(count)) for name, count in null_counts]
    expected_dates = [
        ("dates", "FirstDate", "02/02/2002"),
        ("dates", "LastDate", "03/03/2003"),
    ]
    assert_rows_equal(
        preparation.read_shooting_reports(spark, f"{tmp_path}/out"),
        expected_nulls + expected_dates,
    )
