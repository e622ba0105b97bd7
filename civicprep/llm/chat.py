"""Render conversations as training text that is guaranteed to parse back into the same turns.

The grammar is::

    conversation = { "### " role ": " text "</turn>" newline }

Rendered roles and texts must not contain the opening or closing marker, and roles must not contain the separator.
Each turn is rendered unescaped, parsed and compared with its source. If the round trip fails, the next escape
level is tried: the first inserts a backslash into each marker, and the second also doubles existing backslashes.
Ordinary text is therefore unchanged, and an escaped marker no longer contains the marker as a substring, so a
tokenizer cannot mistake it for one.
All logic uses column expressions, so no Python runs on the executors.

Null roles and texts are treated as empty. Turns are ordered by ``turn`` with nulls last, then by role and text;
duplicate rows are kept as duplicate turns. Rows with a null ``conv_id`` form one conversation. Empty input produces
an empty result.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.llm.expressions import let, null_to_empty, prefix_scan

OPENING, SEPARATOR, CLOSING = "### ", ": ", "</turn>"
TRAINED_ROLES = ("assistant",)

_TURN_END = CLOSING + "\n"
_TEXT_MARKERS = (OPENING, CLOSING)
_ROLE_MARKERS = (OPENING, CLOSING, SEPARATOR)


def _no_escape(content: Column, _markers: Sequence[str]) -> Column:
    return content


def _escape_markers(content: Column, markers: Sequence[str]) -> Column:
    first_char_pattern = "|".join(
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    return F.regexp_replace(content, first_char_pattern, r"$0\\")


def _escape_markers_and_backslashes(content: Column, markers: Sequence[str]) -> Column:
    return _escape_markers(F.replace(content, F.lit("\\"), F.lit("\\\\")), markers)


_ESCAPE_LEVELS = (_no_escape, _escape_markers, _escape_markers_and_backslashes)


def unescape(content: Column) -> Column:
    """Reverse any escape level by removing each backslash that escapes a backslash or a marker's second character."""
    escapable_chars = re.escape("\\" + "".join(marker[1] for marker in _ROLE_MARKERS))
    return F.regexp_replace(content, rf"\\([{escapable_chars}])", "$1")


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of ``role`` and ``text`` structs. Malformed turns become null elements."""

    def parse_body(body: Column) -> Column:
        is_well_formed = (
            body.contains(SEPARATOR) & ~body.contains(OPENING) & ~body.contains(CLOSING)
        )
        fields = F.split(body, re.escape(SEPARATOR), 2)
        return F.when(
            is_well_formed,
            let(
                fields, lambda parts: _make_turn(unescape(parts[0]), unescape(parts[1]))
            ),
        )

    def parse_chunks(chunks: Column) -> Column:
        last_index = F.size(chunks) - 1

        def parse_chunk(chunk: Column, index: Column) -> Column:
            body = F.substr(chunk, F.lit(len(OPENING) + 1))
            return F.when(
                (index < last_index) & chunk.startswith(OPENING), let(body, parse_body)
            )

        return F.transform(
            F.filter(chunks, lambda chunk, index: (index < last_index) | (chunk != "")),
            parse_chunk,
        )

    return let(F.split(formatted, re.escape(_TURN_END)), parse_chunks)


def render_turns(turns_df: DataFrame) -> DataFrame:
    """Return each source turn with its ``head`` and ``body``, rendered at the lowest ``escape_level`` that round-trips."""
    role, text = F.col("role"), F.col("text")
    candidates = []
    for level, escape in enumerate(_ESCAPE_LEVELS):
        head = F.concat(F.lit(OPENING), escape(role, _ROLE_MARKERS), F.lit(SEPARATOR))
        body = escape(text, _TEXT_MARKERS)
        round_trips = parse_turns(F.concat(head, body, F.lit(_TURN_END))) == F.array(
            _make_turn(role, text)
        )
        rendered_turn = F.struct(
            head.alias("head"), body.alias("body"), F.lit(level).alias("escape_level")
        )
        candidates.append(F.when(round_trips, rendered_turn))
    source_df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    round_trip_error = F.raise_error(
        F.lit("A fully escaped turn did not parse back to its source")
    )
    return source_df.select(
        "*", F.inline(F.array(F.coalesce(*candidates, round_trip_error)))
    )


def _compute_loss_spans(
    turns: Column, trained_roles: Sequence[str], length_fn: Callable[[Column], Column]
) -> Column:
    turn_ends = prefix_scan(
        F.transform(
            turns,
            lambda turn: length_fn(turn["head"])
            + length_fn(turn["body"])
            + len(_TURN_END),
        )
    )

    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(_TURN_END)
        bounds = F.struct(
            (end - length_fn(turn["body"])).alias("start"), end.alias("end")
        )
        return F.when(turn["role"].isin(*trained_roles), bounds)

    return F.array_compact(F.zip_with(turns, turn_ends, build_span))


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    segment_turns: int | None = None,
) -> DataFrame:
    """Return one row per conversation with ``conv_id``, the ``formatted`` text, its loss mask and ``n_escaped_turns``.

    The mask covers the text of turns in ``trained_roles``. ``loss_spans`` uses code point offsets and
    ``loss_byte_spans`` uses UTF-8 byte offsets; both are zero-based and end-exclusive. Turns are escaped and
    validated before the only shuffle.

    Each conversation becomes a single string and must fit in one task's memory. Set ``segment_turns`` to spread very
    long conversations across tasks: the result then has one row per ``segment`` of that many turn numbers, and
    concatenating the segments in order gives the full text.
    """
    # The body equals the text unless it was escaped, so include it in the shuffle only for escaped turns.
    escaped_body = F.when(F.col("escape_level") > 0, F.col("body")).alias("escaped")
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        "role",
        "text",
        "head",
        escaped_body,
    )
    sorted_turns_agg = F.transform(
        F.sort_array(F.collect_list(turn_struct)),
        lambda turn: turn.withField("body", F.coalesce(turn["escaped"], turn["text"])),
    )
    sorted_turns = F.col("turns")
    rendered_turns = F.transform(
        sorted_turns,
        lambda turn: F.concat(turn["head"], turn["body"], F.lit(_TURN_END)),
    )
    segment_cols = (
        [F.floor(F.col("turn") / segment_turns).alias("segment")]
        if segment_turns
        else []
    )
    conversations_df = (
        render_turns(turns_df)
        .groupBy("conv_id", *segment_cols)
        .agg(sorted_turns_agg.alias("turns"))
    )
    return conversations_df.select(
        *conversations_df.drop("turns").columns,
        F.array_join(rendered_turns, "").alias("formatted"),
        _compute_loss_spans(sorted_turns, trained_roles, F.length).alias("loss_spans"),
        _compute_loss_spans(sorted_turns, trained_roles, F.octet_length).alias(
            "loss_byte_spans"
        ),
        F.size(F.array_compact(sorted_turns["escaped"])).alias("n_escaped_turns"),
    )


def extract_loss_text(formatted: Column, byte_spans: Column) -> Column:
    """Extract and unescape the text covered by ``loss_byte_spans``, concatenated with no separator."""

    def concat_spans(utf8_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return unescape(
                F.substr(
                    utf8_bytes, span["start"] + 1, span["end"] - span["start"]
                ).cast("string")
            )

        return F.array_join(F.transform(byte_spans, extract_span), "")

    return let(formatted.cast("binary"), concat_spans)
