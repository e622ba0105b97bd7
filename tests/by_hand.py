"""Naive reference implementations of the value and line processing rules, used as test oracles."""

import math
import re
from collections import Counter
from datetime import date, timedelta


def trim(text: str) -> str:
    return text.strip("".join(map(chr, range(33))))


def label(text: str | None) -> str | None:
    return None if text in (None, "(null)") else trim(text).lower() or None


def to_number(text: str | None) -> float | None:
    return (
        float(trim(text))
        if text and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", trim(text))
        else None
    )


def to_date(text: str | None) -> date | None:
    match = re.match(r"[ \t]*([0-9]{1,4})/([0-9]{1,4})/([0-9]+)", text or "")
    if not match or len(match[3]) != 4:
        return None
    month, day, year = map(int, match.groups())
    year, month = divmod(year * 12 + month - 1, 12)
    # The calendar repeats every 400 years, so offset the year to keep the arithmetic within Python's date range.
    year_offset = year - year % 400 - 2000
    shifted_date = date(year - year_offset, month + 1, 1) + timedelta(day - 1)
    return (
        shifted_date.replace(year=shifted_date.year + year_offset)
        if 1600 <= shifted_date.year + year_offset <= 9999
        else None
    )


def split_quoted_csv(line: str) -> list[str]:
    delimiter_positions = [
        i for i, char in enumerate(line) if char == "," and line.count('"', i) % 2 == 0
    ]
    return [
        line[start + 1 : end]
        for start, end in zip(
            [-1, *delimiter_positions], [*delimiter_positions, len(line)]
        )
    ]


def count_quote_segments(line: str) -> int:
    segments = line.split('"')
    while line and segments and not segments[-1]:
        segments.pop()
    return len(segments)


def is_well_formed(line: str) -> bool:
    return all(
        '"' not in field or re.fullmatch(r'"([^"]|"")*"', field)
        for field in split_quoted_csv(line)
    )


def distance_m(first: tuple[float, float], second: tuple[float, float]) -> float:
    def to_unit_vector(point):
        latitude, longitude = map(math.radians, point)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(first), to_unit_vector(second)) / 2)
    )


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        previous_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    previous_row[j] + (first_char != second_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def standard_names(rows) -> list[tuple]:
    """Return (borough, street, count, standard name) tuples from (violation ID, borough, street) rows."""

    def normalize_street(street: str) -> str:
        *words, suffix = re.sub(" +", " ", street).split(" ")
        return " ".join(
            [
                *words,
                (
                    {"st": "street", "ave": "avenue", "rd": "road"}.get(suffix, suffix)
                    if words
                    else suffix
                ),
            ]
        )

    labels = ((label(borough), label(street)) for _, borough, street in set(rows))
    street_counts = Counter(pair for pair in labels if all(pair))
    normalized_counts = Counter(
        (borough, normalize_street(street))
        for borough, street in street_counts.elements()
    )

    def resolve_standard_name(borough: str, normalized_name: str) -> str:
        candidates = [
            (edit_distance(normalized_name, other_name), -count, other_name)
            for (other_borough, other_name), count in normalized_counts.items()
            if other_borough == borough
            and count >= 5 * normalized_counts[borough, normalized_name]
            if re.findall("[0-9]", other_name) == re.findall("[0-9]", normalized_name)
        ]
        return (
            min(candidates)[2]
            if candidates and min(candidates)[0] <= 2
            else normalized_name
        )

    return [
        (borough, name, count, resolve_standard_name(borough, normalize_street(name)))
        for (borough, name), count in street_counts.items()
    ]
