"""Test secret scanning against brute-force regex and entropy checks. All keys and passwords are fake test values."""

import random
import re

import pytest
from pyspark.sql import functions as F

from civicprep.llm import secret_scan
from civicprep.sources.folders import materialize
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df

RANDOM_KEY = "u7Qk2ZpX9vLw4RbN8sYc1TfH6dJm"
HEX_KEY = "9f3c7a1e5b08d246c1f7e39a0b5d"
ACCESS_KEY = "AKIA" + "Q7Z2" * 4
NON_SECRET_TEXTS = (
    "3f2b8c1e-9d47-4a60-b5e3-7c1d0f9a8e26",
    "QuickBrownFoxJumpsOverLazyDogs",
    "org/licenses/LICENSE-2/jumpy-wizard/v2/x",
    "31415926535897932384626433",
    "u7Qk2ZpX9vLw4RbN8sYcEXAMPLE",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ012",
    "donaudampfschifffahrtsgesellschaft",
)


def expected_spans(text: str | None) -> list[tuple]:
    spans = brute_force.find_known_secrets(text)
    for char_class in secret_scan.CHARACTER_CLASSES:
        for match in re.finditer(f"[{re.escape(char_class.alphabet)}]+", text or ""):
            if (
                len(match[0]) >= char_class.window
                and brute_force.max_window_entropy(match[0], char_class.window)
                >= char_class.min_bits
            ):
                spans.append((char_class.kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "to\u212aen",
        "=",
        " = ",
        '": "',
        "'",
        " ",
        " ",
        "\n",
    ]
    fragments += ["😀é", "abc"]
    fragments += [
        RANDOM_KEY,
        HEX_KEY,
        HEX_KEY[:23],
        HEX_KEY.upper(),
        ACCESS_KEY,
        ACCESS_KEY[:19],
        "secret:",
        "hunter2",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(250)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "token=token = abcdefgh",
        "😀 passwd=hunter2 " * 5000,
    ]


def test_detected_spans_match_brute_force(spark, texts):
    rows = (
        secret_scan.scan_secrets(
            materialize(create_documents_df(spark, texts)), allow_list=()
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.spans)) for row in rows] == list(
        map(expected_spans, texts)
    )


def test_redacts_exactly_the_detected_spans(spark, texts):
    rows = (
        secret_scan.redact(
            materialize(create_documents_df(spark, texts)), allow_list=()
        )
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(rows, texts, strict=True):
        redacted_positions = {
            i for _, start, end in expected_spans(text) for i in range(start, end)
        }
        masked_text = "".join(
            "█" if i in redacted_positions else char
            for i, char in enumerate(text or "")
        )
        assert row.text == (text and re.sub("█+", "[SECRET]", masked_text))


def test_incremental_peak_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    char_class = secret_scan.CHARACTER_CLASSES[1]
    samples = [
        "a" * 30
        + "".join(rng.choices(char_class.alphabet[:size], k=size * 3))
        + "b" * 9
        for size in range(1, 66)
    ]
    entropy_df = create_documents_df(spark, samples).select(
        "doc_id", secret_scan.peak_entropy(F.col("text"), char_class)
    )
    assert_rows_equal(
        entropy_df,
        [
            (doc_id, brute_force.max_window_entropy(sample, char_class.window))
            for doc_id, sample in enumerate(samples)
        ],
    )


def test_allow_list_suppresses_false_positives_but_not_known_formats(spark):
    texts = [
        " ".join(NON_SECRET_TEXTS[:3] + NON_SECRET_TEXTS[4:]),
        f"key {RANDOM_KEY}",
        f"token={NON_SECRET_TEXTS[0]}",
        NON_SECRET_TEXTS[3],
    ]
    rows = (
        secret_scan.scan_secrets(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    actual_spans = [list(map(tuple, row.spans)) for row in rows]
    assert actual_spans == [
        [],
        [("entropy_base64", 4, 32)],
        [("assign", 6, 42)],
        [("hex", 0, 26)],
    ]


def test_rows_without_secrets_are_unchanged(odd_docs, odd_rows):
    redacted_df = secret_scan.redact(
        odd_docs.where("text IS NULL OR text NOT LIKE 'aaa%'")
    )
    assert redacted_df.columns == odd_docs.columns
    assert_rows_equal(
        redacted_df.select(redacted_df.columns[:3]),
        [row for row in odd_rows if "aaa" not in (row[1] or "")],
    )
