"""Test numbering, lag/lead and multiline merging across blocks and slices against plain Python, using synthetic data."""

import random
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.operators import ordered_groups
from civicprep.operators.multiline import merge_multiline_records
from civicprep.operators.numbering import number_lines, with_row_index
from civicprep.operators.ordered_groups import OrderedGroups, with_sort_rank
from civicprep.session import temporary_settings
from civicprep.sources.lines import read_lines, write_lines
from tests.comparing import assert_rows_equal


@pytest.fixture(params=[10, 10_000], ids=["sliced", "whole"])
def group_limit(request, spark, monkeypatch):
    monkeypatch.setattr(ordered_groups, "MAX_GROUP_ROWS", request.param)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_index_is_contiguous_for_sparse_positions(spark):
    rng = random.Random(1)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (5, 21, 30, 43, 63)
        for _ in range(200)
    }
    positions |= {-(2**63), 2**63 - 1, -1, 0, 2**20 - 1, 2**20}
    df = create_small_dataframe(
        spark, [(position,) for position in positions], "position bigint"
    ).repartition(5)
    assert_rows_equal(
        with_row_index(df, "position").select("row_index", "position"),
        enumerate(sorted(positions), 1),
    )


def test_line_numbers_are_stable_across_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("executor lost")

    lines = spark.range(0, 2**26, 2**16, numPartitions=4).selectExpr(
        "id AS line_pos", "string(id) AS line"
    )
    numbered = number_lines(lines.mapInArrow(fail_first_attempt, lines.schema)).select(
        "line"
    )
    write_lines(
        numbered.mapInArrow(fail_first_attempt, numbered.schema), f"{tmp_path}/out"
    )
    assert_rows_equal(
        read_lines(spark, f"{tmp_path}/out"),
        [(f"{i + 1},{i * 2**16}",) for i in range(2**10)],
    )


@pytest.mark.usefixtures("group_limit")
def test_lag_lead_and_row_number_handle_any_group_size(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(("hot", "hot", None, f"cold {step % 60}")), step)
        for step in range(600)
    ]
    groups = OrderedGroups.of(
        create_small_dataframe(spark, rows, "key string, step int"), ["key"], ["step"]
    )
    filtered = groups.with_previous("before", "step").where(
        ~F.col("step").between(100, 400)
    )
    result = filtered.with_number("nth").with_next("after", "step").rows

    expected = []
    for key, group_rows in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        steps = [step for _, step in group_rows]
        remaining = [
            (step, lag)
            for step, lag in zip(steps, [None, *steps])
            if not 100 <= step <= 400
        ]
        leads = [step for step, _ in remaining[1:]] + [None]
        expected += [
            (key, *pair, row_number, lead)
            for row_number, (pair, lead) in enumerate(zip(remaining, leads), 1)
        ]
    assert_rows_equal(
        result.select("key", "step", "before.step", "nth", "after.step"), expected
    )


@pytest.mark.usefixtures("group_limit")
def test_multiline_merge_matches_sequential_read_of_each_file(spark):
    rng = random.Random(3)
    texts = {
        "mixed": ('1,"a', "2,b", 'c"', "", 'd""', '"e"f"'),
        "no ids": ('"a",b', 'c"', "d", ""),
    }
    rows = [
        (step * 300_000, name, rng.choice(texts[name]))
        for step in range(500)
        for name in [rng.choice([*texts])]
    ]

    expected = []
    for name in texts:
        records = []
        for position, _, line in (row for row in rows if row[1] == name):
            if (
                records
                and "".join(records[-1][1]).count('"') % 2
                and not line[:1].isdigit()
            ):
                records[-1][1].append(line)
            else:
                records.append((position, [line]))
        for position, parts in records:
            expected.append(
                (
                    position,
                    name,
                    len(parts),
                    " ".join(parts),
                    "".join(parts).count('"') % 2 == 0,
                )
            )
    lines = create_small_dataframe(
        spark, rows, "line_pos bigint, file_name string, line string"
    ).repartition(3)
    assert_rows_equal(
        merge_multiline_records(lines, F.col("line").rlike("^[0-9]")), expected
    )


def test_sort_rank_follows_byte_order(spark):
    prefixes = ("", "Z", "a", "é", "\N{HALFWIDTH WHITE CIRCLE}", "😀")
    texts = [f"{prefix}{i}" for prefix in prefixes for i in range(40)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked = with_sort_rank(
            create_small_dataframe(spark, [(text,) for text in texts], "text string"),
            ["text"],
            "rank",
        )
        assert_rows_equal(
            ranked.select("rank", "text"), enumerate(sorted(texts, key=str.encode), 1)
        )
