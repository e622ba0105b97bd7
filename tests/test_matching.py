"""Tests for connected components, fuzzy matching and field realignment. Typos and shifted fields are synthetic."""

import random
import re
from collections import Counter
from statistics import fmean

import pyarrow as pa
import pytest

from civicprep.frames import create_small_dataframe
from civicprep.operators import components, similarity
from civicprep.operators.components import with_component
from civicprep.operators.realignment import realign
from civicprep.operators.similarity import MAX_SHORT_TEXT_LENGTH, edit_distance_join
from civicprep.plans.exports import NUMBERED_HOUSING
from civicprep.plans.intake.queries import realign_unquoted_extract
from civicprep.plans.quality.streets import build_street_name_mapping
from civicprep.session import temporary_settings
from civicprep.sources.tables import read_table
from tests import by_hand
from tests.comparing import assert_rows_equal


def test_connected_components_handle_long_chains_stars_and_self_loops(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1600), 600)
    groups = [list(range(-300, 0)), shuffled, list(range(2**62, 2**62 + 200)), [7], [8]]
    edges = [pair for chain in groups[:2] for pair in zip(chain, chain[1:])]
    edges += [(groups[2][-1], node) for node in groups[2]] + [(7, 7), *edges[:50]]
    nodes = create_small_dataframe(
        spark, [(node,) for group in groups for node in group], "node bigint"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_component(
            nodes,
            "node",
            create_small_dataframe(spark, edges, "a bigint, b bigint"),
            "first",
        )
    assert_rows_equal(
        result, [(node, min(group)) for group in groups for node in group]
    )


def test_edges_are_contracted_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", 2)
    chain = (
        pa.record_batch({"child": [node + 1], "parent": [node]}) for node in range(5)
    )
    assert [batch.to_pydict() for batch in components._contract_chunks(chain)] == [
        {"child": [1, 2], "parent": [0, 0]},
        {"child": [3, 4], "parent": [2, 2]},
        {"child": [5], "parent": [4]},
    ]


def test_long_common_prefix_yields_few_candidate_pairs(spark):
    rng = random.Random(4)
    prefix = "the very long boulevard of the heroes of "
    names = [
        (i, 0, prefix + "".join(rng.choices("abcdefghij", k=49))) for i in range(3000)
    ]
    df = create_small_dataframe(spark, names, "id bigint, scope bigint, text string")
    assert (
        len(names)
        <= similarity.find_candidate_pairs(df, df, 2).count()
        <= 2 * len(names)
    )


@pytest.mark.parametrize("crowd", [similarity.MAX_TEXTS_PER_SEGMENT, 2])
def test_edit_distance_join_finds_all_matches_for_short_and_long_strings(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(similarity, "MAX_TEXTS_PER_SEGMENT", crowd)
    rng = random.Random(2)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.choice((0, len(text), rng.randrange(len(text) + 1)))
            text = (
                text[:pos]
                + rng.choice(("", "x", "😀"))
                + text[pos + rng.randrange(2) :]
            )
        return text

    lengths = (
        1,
        3,
        12,
        MAX_SHORT_TEXT_LENGTH - 1,
        MAX_SHORT_TEXT_LENGTH + 1,
        MAX_SHORT_TEXT_LENGTH + 3,
        150,
    )
    originals = ["".join(rng.choices("abé ", k=length)) for length in lengths]
    texts = sorted({add_typos(text) for text in originals for _ in range(14)})
    df = create_small_dataframe(
        spark, [("same", text) for text in texts], "block string, text string"
    )
    result = edit_distance_join(
        df, "text", df.withColumnRenamed("text", "other"), "other", ["block"], 2
    )
    pairs = (
        (a, b, by_hand.edit_distance(a, b))
        for a in texts
        for b in texts
        if abs(len(a) - len(b)) <= 2
    )
    assert_rows_equal(
        result.select("text", "other", "edits"),
        [pair for pair in pairs if pair[2] <= 2],
    )


@pytest.mark.parametrize("odd", [False, True])
def test_street_name_mapping_matches_reference(spark, data_dir, odd_tables, odd):
    violations = read_table(
        spark, odd_tables if odd else str(data_dir / "sf0.01"), "violations"
    )
    expected = by_hand.standard_names(
        violations.select("violation_id", "borough", "street_name").collect()
    )
    assert_rows_equal(build_street_name_mapping(violations), expected)


def test_street_name_mapping_preserves_digits_and_is_not_transitive(spark):
    counts = {
        "abcdef st": 25,
        "abcdxx street": 5,
        "abxxxx street": 1,
        "1 way": 50,
        "2 way": 1,
        "st": 1,
    }
    names = enumerate(Counter(counts).elements())
    rows = [(violation_id, "north", name) for violation_id, name in names]
    result = build_street_name_mapping(
        create_small_dataframe(
            spark, rows, "violation_id bigint, borough string, street_name string"
        )
    )
    assert dict(result.select("street_name", "standard_name").collect()) == {
        "abcdef st": "abcdef street",
        "abcdxx street": "abcdef street",
        "abxxxx street": "abcdxx street",
        "1 way": "1 way",
        "2 way": "2 way",
        "st": "st",
    }


def test_realign_removes_injected_commas(spark, data_dir):
    rng = random.Random(3)
    staged = read_table(spark, str(data_dir / "sf0.01"), "housing_indexed").collect()
    valid_lines = [
        row.line
        for row in staged
        if row.line.count(",") == 41 and not row.line.startswith("INDEX")
    ]
    text_positions = [
        NUMBERED_HOUSING.position(name)
        for name in ("StreetName", "Description", "CurrentStatus")
    ]

    def inject_commas(line: str) -> str:
        fields = line.split(",")
        for position in rng.sample(text_positions, rng.choice((1, 2))):
            fields[position] = fields[position].replace(" ", ", ", rng.choice((1, 2)))
        return ",".join(fields)

    originals = valid_lines[:200]
    edge_cases = [
        "",
        "1,2",
        valid_lines[0] + ",checked",
        "," * 500,
        ",".join(NUMBERED_HOUSING.columns),
    ]
    lines = list(
        enumerate([*map(inject_commas, originals), *edge_cases, *valid_lines[200:]])
    )
    result = realign(
        create_small_dataframe(spark, lines, "line_pos bigint, line string"),
        NUMBERED_HOUSING,
    ).collect()
    result = {row.line_pos: row for row in result}

    assert len(result) == len(lines) - 1
    assert sum(
        result[position].line == line for position, line in enumerate(originals)
    ) >= 0.97 * len(originals)
    assert [result[position].outcome for position in (200, 201, 202)] == [
        "short",
        "short",
        "trailing_fields",
    ]
    assert all(
        row.line == lines[position][1]
        for position, row in result.items()
        if row.outcome != "realigned"
    )


def test_realigned_and_aligned_lines_have_similar_validity_rates(spark, data_dir):
    # Misalignment shows up first in columns adjacent to those that tend to contain commas.
    patterns = {
        "Borough": r"\D*",
        "LowHouseNumber": r"\d*",
        "HighHouseNumber": r"\d*",
        "StreetName": r"(\D.*)?",
        "StreetCode": r"\d{5}",
        "Postcode": r"\d{5}",
        "Story": r"\d{0,2}",
        "Class": "[abci]",
        "NoticeID": r"(\d{8})?",
        "CurrentStatusID": r"\d{1,2}",
        "RentImpairing": "[yn]",
        "Latitude": r"(40\.\d+)?",
        "TaxLot": r"(\d{10})?",
    }
    result = realign_unquoted_extract(spark, str(data_dir / "sf0.1")).collect()

    def compute_validity_rates(outcome: str) -> dict[str, float]:
        columns = dict(
            zip(
                NUMBERED_HOUSING.columns,
                zip(*(r.line.split(",") for r in result if r.outcome == outcome)),
            )
        )
        return {
            name: fmean(
                bool(re.fullmatch(patterns[name], value)) for value in columns[name]
            )
            for name in patterns
        }

    assert compute_validity_rates("realigned") == pytest.approx(
        compute_validity_rates("aligned"), abs=0.02
    )


def test_realign_removes_only_commas_from_edge_case_lines(spark, odd_tables):
    staged = read_table(spark, odd_tables, "housing_indexed")
    originals = {
        position: line
        for position, line in staged.collect()
        if line.split(",")[0] != "INDEX"
    }
    result = realign(staged, NUMBERED_HOUSING).collect()
    assert sorted(row.line_pos for row in result) == sorted(originals)
    for row in result:
        assert row.line.replace(",", "") == originals[row.line_pos].replace(",", "")
        assert (
            min(row.width, NUMBERED_HOUSING.width)
            <= len(row.line.split(","))
            <= row.width
        )
