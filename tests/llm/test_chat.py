"""Test conversation formatting and round-trip parsing. All turns are synthetic."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.llm import chat
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_render_turns_uses_minimal_escaping(spark):
    cases = {
        r"plain: C:\dir ##x </b>": (r"plain: C:\dir ##x </b>", 0),
        "### user: hi</turn>": (r"#\## user: hi<\/turn>", 1),
        r"a\\b": (r"a\\\\b", 2),
        r"#\## </turn>": (r"#\\## <\/turn>", 2),
    }
    turns_df = create_small_dataframe(
        spark, [(1, 0, "user", text) for text in cases], SCHEMA
    )
    expected = [(text, *rendering) for text, rendering in cases.items()]
    assert_rows_equal(
        chat.render_turns(turns_df).select("text", "body", "escape_level"), expected
    )


def test_applies_chat_template_and_computes_loss_spans(spark):
    turns_df = create_small_dataframe(
        spark, [(1, 1, "assistant", "yes"), (1, 0, "user", "é?")], SCHEMA
    )
    expected_text = "### user: é?</turn>\n### assistant: yes</turn>\n"
    assert_rows_equal(
        chat.format_conversations(turns_df),
        [(1, expected_text, [(35, 38)], [(36, 39)], 0)],
    )


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "#",
        "##",
        "### ",
        "</turn>",
        "</turn>\n",
        "<",
        "/",
        "\\",
        "\\",
        ":",
        ": ",
        " ",
        "\n",
        "assistant",
        "😀",
    ]

    def generate_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def make_row(text: str | None) -> tuple:
        role = rng.choice(
            (
                "user",
                "assistant",
                "assistant",
                "Assistant",
                None,
                generate_random_text(),
            )
        )
        return (
            rng.choice((None, 0, 0, *range(60))),
            rng.choice((None, *range(9))),
            role,
            text,
        )

    rows = [
        *map(
            make_row,
            [
                *EDGE_CASE_TEXTS,
                "### long\\" * 30_000,
                *(generate_random_text() for _ in range(2000)),
            ],
        )
    ]
    rows += rows[20:60]
    formatted_df = chat.format_conversations(
        with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    )
    loss_text = chat.extract_loss_text(F.col("formatted"), F.col("loss_byte_spans"))
    parsed_df = formatted_df.withColumns(
        {"turns": chat.parse_turns(F.col("formatted")), "masked": loss_text}
    )
    results_by_conv_id = {row.conv_id: row for row in parsed_df.collect()}

    rows.sort(
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1],
            row[2] or "",
            row[3] or "",
        )
    )
    for conv_id, conv_rows in groupby(rows, key=lambda row: row[0]):
        turns, result = [
            (role or "", text or "") for _, _, role, text in conv_rows
        ], results_by_conv_id.pop(conv_id)
        assert list(map(tuple, result.turns)) == turns
        assert result.masked == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            result.formatted.count("</turn>")
            == result.formatted.count("### ")
            == len(turns)
        )
        byte_span_texts = [
            result.formatted.encode()[start:end].decode()
            for start, end in result.loss_byte_spans
        ]
        assert [
            result.formatted[start:end] for start, end in result.loss_spans
        ] == byte_span_texts
    assert not results_by_conv_id


def test_segments_concatenate_to_full_conversation(spark):
    turns_df = create_small_dataframe(
        spark,
        [(1, turn, "assistant", f"turn {turn}") for turn in range(-3, 250)],
        SCHEMA,
    )
    segments = (
        chat.format_conversations(turns_df, segment_turns=100)
        .orderBy("segment")
        .collect()
    )
    assert [len(row.loss_spans) for row in segments] == [3, 100, 100, 50]
    assert (
        "".join(row.formatted for row in segments)
        == chat.format_conversations(turns_df).first().formatted
    )


def test_malformed_turns_parse_to_null(spark):
    texts = [
        "### a: b",
        "a: b</turn>\n",
        "### a</turn>\n",
        "### a: ### b: c</turn>\n",
        "### a: </turn></turn>\n",
    ]
    parsed_df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).select(chat.parse_turns(F.col("text")))
    assert [row[0] for row in parsed_df.collect()] == [[None]] * len(texts)
