"""Detect and redact secrets, using regexes for known formats and entropy for unknown ones.

For each character class, every sufficiently long run of its characters is a candidate. A sliding window tracks
character counts, updating the Shannon entropy incrementally from the outgoing and incoming characters.
A run is a secret if any window reaches the entropy threshold and the run does not match the allow-list.
The scan uses only column expressions, so it needs no Python on the executors and no shuffle.

A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets. Null text has no
spans. Rows are scanned independently, so ids may be null or duplicated. Empty input produces an empty result.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicprep.llm.expressions import index_range, let, null_to_empty, prefix_scan

PLACEHOLDER = "[SECRET]"

# Sum entropy terms as fixed-point integers so that rounding error does not accumulate as the window slides.
_ENTROPY_SCALE = 1 << 32


@dataclass(frozen=True)
class SecretFormat:
    """A regex whose capture ``group`` ends the match and is a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding ``window`` size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


KNOWN_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{16,}", min_length=20),
    SecretFormat("hex", "[0-9a-f]{24,}", min_length=24),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)
# Common false positives: numbers, UUIDs, word-based identifiers and paths, placeholders and character sequences.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",
    r"^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z0-9])(?:[A-Z]++|[a-z]?[0-9]*+)(?![A-Za-z0-9])[+/_-]?|[+/_-])++$",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
)


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy in bits per character. ``candidate`` must be at least one window long."""
    window = char_class.window
    # For counts c, entropy is log2(window) - sum(c * log2(c)) / window, so only the sum needs to be tracked.
    terms = [
        round(count * math.log2(max(count, 1)) * _ENTROPY_SCALE)
        for count in range(window + 1)
    ]
    term_lookup = F.array(*(F.lit(value).cast("bigint") for value in terms))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state["counts"][symbol]
        counts = F.transform(
            state["counts"], lambda n, i: F.when(i == symbol, n + delta).otherwise(n)
        )
        return make_state(
            counts,
            state["total"] - term_lookup[count] + term_lookup[count + delta],
            state["lowest"],
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            after_eviction = F.when(
                i >= window, update_count(acc, symbols[i - window], -1)
            ).otherwise(acc)
            return let(
                let(after_eviction, lambda state: update_count(state, symbols[i], 1)),
                lambda new: new.withField(
                    "lowest",
                    F.least(new["lowest"], F.when(i >= window - 1, new["total"])),
                ),
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        )
        return F.aggregate(index_range(F.size(symbols)), initial_state, slide_window)[
            "lowest"
        ]

    symbol_ids = F.transform(
        F.split(candidate, ""),
        lambda char: F.position(char, F.lit(char_class.alphabet)) - 1,
    )
    return math.log2(window) - let(symbol_ids, find_min_total) / (
        window * _ENTROPY_SCALE
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return spans for the matches that end in a secret. ``secret_length`` returns null for other matches."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )

        def make_span(match: Column, end: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                (end - secret_length(match)).alias("start"),
                end.alias("end"),
            )

        spans = F.filter(
            F.zip_with(matches, ends, make_span), lambda span: span["start"].isNotNull()
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_known_format_spans(
    text: Column, secret_format: SecretFormat, whole_matches: bool
) -> Column:
    def secret_length(match: Column) -> Column:
        length = F.length(
            F.regexp_extract(match, secret_format.pattern, secret_format.group)
        )
        return F.when(
            length >= secret_format.min_length,
            F.length(match) if whole_matches else length,
        )

    return _find_match_spans(
        text, secret_format.kind, secret_format.pattern, secret_length
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def secret_length(run: Column) -> Column:
        is_allowed = (
            run.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else F.lit(False)
        )
        return F.when(
            ~is_allowed & (peak_entropy(run, char_class) >= char_class.min_bits),
            F.length(run),
        )

    return _find_match_spans(
        text,
        char_class.kind,
        f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}",
        secret_length,
    )


def find_secret_spans(
    text: Column,
    formats: Sequence[SecretFormat] = KNOWN_FORMATS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> Column:
    """Return all secret spans, sorted by start and then by kind in the order given. Different kinds may overlap.

    The allow-list applies only to entropy candidates and never suppresses a known format.
    A span for a known format covers only the secret unless ``whole_matches`` is set, in which case it covers
    the full regex match, such as an assignment including its keyword.
    """
    text = null_to_empty(text)
    by_kind = [
        _find_known_format_spans(text, secret_format, whole_matches)
        for secret_format in formats
    ]
    by_kind += [
        _find_high_entropy_spans(text, char_class, allow_list)
        for char_class in char_classes
    ]
    keyed_spans = F.transform(
        F.concat(*by_kind),
        lambda span, i: F.struct(
            span["start"].alias("start"), i.alias("at"), span.alias("span")
        ),
    )
    return F.sort_array(keyed_spans)["span"]


def redact_spans(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of adjacent or overlapping ``spans`` with one placeholder. Spans must be sorted by start."""

    def build_text(span_array: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(
                    index_range(end - start), lambda offset: chars[start + offset]
                ),
                "",
            )

        def build_segment(span: Column, i: Column) -> Column:
            starts_group = (i == 0) | (span["start"] > max_ends[i])
            return F.when(
                starts_group,
                F.concat(slice_text(max_ends[i], span["start"]), F.lit(placeholder)),
            )

        return F.concat_ws(
            "",
            F.transform(span_array, build_segment),
            slice_text(F.element_at(max_ends, -1), F.size(chars)),
        )

    def apply_redactions(span_array: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(span_array["end"], 0), F.greatest)
        result = let(
            F.split(text, ""),
            lambda chars: let(
                max_ends, lambda ends: build_text(span_array, chars, ends)
            ),
        )
        return F.when(F.size(span_array) > 0, result).otherwise(text)

    return let(spans, apply_redactions)


def scan_secrets(
    docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST, whole_matches: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` detected by :func:`find_secret_spans`."""
    spans = find_secret_spans(
        F.col("text"), allow_list=allow_list, whole_matches=whole_matches
    )
    return docs.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Redact every secret in ``text``, preserving all rows and columns. Null text stays null."""
    text = F.col("text")
    return docs.withColumn(
        "text",
        redact_spans(text, find_secret_spans(text, allow_list=allow_list), placeholder),
    )
