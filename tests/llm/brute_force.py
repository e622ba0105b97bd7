"""Brute-force reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def meets_jaccard_threshold(left: set, right: set, percent: int = 75) -> bool:
    intersection_size = len(left & right)
    return intersection_size > 0 and 100 * intersection_size >= percent * (
        len(left) + len(right) - intersection_size
    )


def jaccard_groups(rows: Sequence[tuple]) -> list[tuple]:
    shingle_sets = [(row[0], shingles(row[1])) for row in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and component_ids[left_id] != component_ids[right_id]
            and meets_jaccard_threshold(left, right)
        ):
            min_root, max_root = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return [
        (doc_id, len(shingle_set), component_ids[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def compute_quality_metrics(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
        "n_lines": len(lines),
        "n_stutters": sum(
            token == next_token for token, next_token in zip(tokens, tokens[1:])
        ),
    }


def broken_rules(text: str | None) -> set[str]:
    metrics = compute_quality_metrics(text)
    rule_failures = {
        "too_short": metrics["n_words"] < 10,
        "repeated_passages": 5 * metrics["n_repeat_words"] > metrics["n_words"],
        "repeated_lines": 5 * metrics["n_dup_lines"] > 2 * metrics["n_lines"],
        "repeated_words": 5 * metrics["n_stutters"] > 2 * metrics["n_words"],
        "many_symbols": 10 * metrics["n_symbols"] > metrics["n_words"],
        "odd_word_length": not 2 * metrics["n_words"]
        <= metrics["word_chars"]
        <= 20 * metrics["n_words"],
    }
    return {name for name, failed in rule_failures.items() if failed}


def max_window_entropy(text: str, window_size: int) -> float:
    window_counts = (
        Counter(text[i : i + window_size]).values()
        for i in range(len(text) - window_size + 1)
    )
    return max(
        -sum(
            count / window_size * math.log2(count / window_size)
            for count in char_counts
        )
        for char_counts in window_counts
    )


def find_known_secrets(text: str | None, whole_matches: bool = False) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    secret_formats = (
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    return [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in secret_formats
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def compute_source_targets(sizes: dict, max_epochs: int = 3) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source, allocation in allocations.items()
                if allocation > max_epochs * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = float(max_epochs * sizes[source])
            del weights[source]
