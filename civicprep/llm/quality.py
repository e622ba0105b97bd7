"""Document quality rules, evaluated as a cascade that short-circuits on the first rejection.

Each rule's cost and selectivity are estimated on a sample, and the rules are ordered by rejections per unit
cost. The order affects the amount of work and which rule is reported, but never whether a document is kept.
All rules are column expressions, so no Python runs on the executors and documents are not shuffled.

Null text has no words and is rejected as too short. Rows are evaluated independently, so ids may be null or
duplicated. Empty input produces an empty result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civicprep.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    null_to_empty,
    words,
)

WINDOW_WORDS = 5
SAMPLE_ROWS = 2000

_SYMBOL_PATTERN = r"[#*$%&|<>]"


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda array: F.size(array) - F.size(F.array_distinct(array)))


def _count_consecutive_repeats(word_list: Column) -> Column:
    return F.size(F.filter(word_list, lambda word, i: word == F.get(word_list, i - 1)))


def _count_words_in_repeated_ngrams(word_list: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
        )
        return F.when(_count_duplicates(ngrams) == 0, 0).otherwise(
            let(let(F.sort_array(indexed), find_duplicate_starts), count_covered_words)
        )

    def build_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ", *(word_list[start + offset] for offset in range(WINDOW_WORDS))
        )

    return let(
        F.transform(index_range(F.size(word_list) - (WINDOW_WORDS - 1)), build_ngram),
        count_repeated_words,
    )


@dataclass(frozen=True)
class QualityMetric:
    """A count computed from a text and its words, with a cost model where scanning one character costs one unit."""

    count: Callable[[Column, Column], Column]
    per_character: int = 0
    per_word: int = 0
    per_line: int = 0

    def work(self, sizes: Row) -> int:
        """Estimate this metric's cost from the total ``rows``, ``characters``, ``words`` and ``lines``."""
        text_cost = (
            sizes.characters * self.per_character
            + sizes.words * self.per_word
            + sizes.lines * self.per_line
        )
        return sizes.rows + text_cost


METRICS = {
    "n_words": QualityMetric(lambda _, word_list: F.size(word_list)),
    "word_chars": QualityMetric(
        lambda _, word_list: F.length(F.array_join(word_list, "")), per_word=10
    ),
    "n_symbols": QualityMetric(
        lambda text, _: F.regexp_count(text, F.lit(_SYMBOL_PATTERN)), per_character=1
    ),
    "n_dup_lines": QualityMetric(
        lambda text, _: _count_duplicates(_non_blank_lines(text)),
        per_character=1,
        per_line=150,
    ),
    "n_repeat_words": QualityMetric(
        lambda _, word_list: _count_words_in_repeated_ngrams(word_list), per_word=140
    ),
    "n_lines": QualityMetric(
        lambda text, _: F.size(_non_blank_lines(text)), per_character=1, per_line=100
    ),
    "n_stutters": QualityMetric(
        lambda _, word_list: _count_consecutive_repeats(word_list), per_word=15
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """A document rejection rule. The ``rejects`` predicate receives the metrics named in ``measures``, in order."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    def applied_to(self, metrics: Mapping[str, Column]) -> Column:
        """Return whether the rule rejects a document with these metric values."""
        return self.rejects(*(metrics[name] for name in self.measures))


TOO_SHORT = QualityRule("too_short", ("n_words",), lambda n_words: n_words < 10)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages",
    ("n_repeat_words", "n_words"),
    lambda repeats, n: 100 * repeats > 20 * n,
)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda repeats, n: 100 * repeats > 40 * n,
    ),
    QualityRule(
        "repeated_words",
        ("n_stutters", "n_words"),
        lambda repeats, n: 100 * repeats > 40 * n,
    ),
    QualityRule(
        "many_symbols",
        ("n_symbols", "n_words"),
        lambda symbols, n: 100 * symbols > 10 * n,
    ),
    QualityRule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda chars, n: ~F.try_divide(chars, n).between(2, 20),
    ),
)


def _with_metrics(body: Callable[[Mapping[str, Column]], Column]) -> Column:
    """Apply ``body`` to the metrics of the ``text`` column. Words are split once and metrics are evaluated lazily."""
    text = null_to_empty("text")

    def apply_body(word_list: Column) -> Column:
        return body(
            {
                name: metric.count(text, word_list).cast("bigint")
                for name, metric in METRICS.items()
            }
        )

    return let(words(text), apply_body)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """Order the rules by rejections per unit cost, both estimated on about ``sample_rows`` documents.

    Each rule is scored only on documents that pass the preceding rules, so redundant rules are ordered
    later. Ties go to the cheaper rule.
    """
    text = null_to_empty("text")
    rule_results = _with_metrics(
        lambda metrics: F.array(*(rule.applied_to(metrics) for rule in rules))
    ).alias("verdicts")
    sizes = F.lit(1), F.length(text), F.size(words(text)), F.size(F.split(text, "\n"))
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    groups = (
        sample.groupBy(rule_results)
        .agg(*map(F.sum, sizes))
        .toDF("verdicts", "rows", "characters", "words", "lines")
    )
    passing_groups = groups.collect()

    def score_rule(rule_idx: int) -> tuple[float, int]:
        cost = sum(
            METRICS[name].work(group)
            for name in rules[rule_idx].measures
            for group in passing_groups
        )
        return (
            sum(group.rows for group in passing_groups if group.verdicts[rule_idx])
            / max(cost, 1),
            -cost,
        )

    ordered, remaining = [], list(range(len(rules)))
    while remaining:
        best_idx = max(remaining, key=score_rule)
        remaining.remove(best_idx)
        ordered.append(rules[best_idx])
        passing_groups = [
            group for group in passing_groups if not group.verdicts[best_idx]
        ]
    return ordered


def _first_failed_rule(
    ordered_rules: Sequence[QualityRule], metrics: Mapping[str, Column]
) -> Column:
    return F.coalesce(
        *(F.when(rule.applied_to(metrics), rule.name) for rule in ordered_rules)
    )


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, with all columns. Evaluation stops at a row's first failed rule."""
    ordered_rules = order_rules(docs, rules, sample_rows)
    return docs.where(
        _with_metrics(
            lambda metrics: _first_failed_rule(ordered_rules, metrics)
        ).isNull()
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, all ``METRICS``, ``kept``, and the first failed rule as ``rejected_by``."""
    ordered_rules = order_rules(docs, rules, sample_rows)
    metrics_struct = _with_metrics(
        lambda metrics: F.struct(
            *(value.alias(name) for name, value in metrics.items())
        )
    )
    doc_metrics = docs.select("doc_id", F.inline(F.array(metrics_struct)))
    failed_rule = _first_failed_rule(
        ordered_rules, {name: F.col(name) for name in METRICS}
    )
    return doc_metrics.withColumns(
        {"kept": failed_rule.isNull(), "rejected_by": failed_rule}
    )
