"""Test the Jaccard join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from civicprep.llm import jaccard_join, partenum
from civicprep.llm.partenum import JaccardThreshold
from civicprep.llm.shingles import mix64, shingle_set
from civicprep.operators import joins
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_words,
)


def candidate_pairs(sets: list[set[int]], threshold: JaccardThreshold) -> set[tuple]:
    hashed_sets = [
        np.sort(mix64(np.array(list(elements), np.int64))) for elements in sets
    ]
    postings = partenum.build_postings(np.arange(len(sets)), hashed_sets, threshold)
    buckets = defaultdict(set)
    for posting in partenum.prune_postings(partenum.repeated(postings)):
        buckets[posting["signature"]].add(int(posting["doc_id"]))
    return {
        pair for bucket in buckets.values() for pair in combinations(sorted(bucket), 2)
    }


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS[1:], ids=range(1, len(EDGE_CASE_TEXTS))
)
def test_shingle_set_deduplicates_shingles(text):
    assert len(shingle_set(text.encode(), 5)) == len(brute_force.shingles(text))


@pytest.mark.parametrize("percent", [60, 75, 90, 100])
@pytest.mark.parametrize(
    "surplus", [(partenum.SURPLUS, partenum.EXTRA_PARTITIONS), (1.0, 1)]
)
def test_pairs_at_threshold_share_a_signature(monkeypatch, percent, surplus):
    monkeypatch.setattr(partenum, "SURPLUS", surplus[0])
    monkeypatch.setattr(partenum, "EXTRA_PARTITIONS", surplus[1])
    rng, sets = random.Random(percent), []
    for num_shared in [*range(1, 70)] * 12 + [*range(70, 1100, 3)]:
        num_differing = num_shared * (100 - percent) // percent
        elements = rng.sample(range(1 << 60), num_shared + num_differing)
        num_left_only = rng.choice((0, rng.randint(0, num_differing)))
        sets += [
            set(elements[: num_left_only + num_shared]),
            set(elements[num_left_only:]),
        ]
    assert {(i, i + 1) for i in range(0, len(sets), 2)} <= candidate_pairs(
        sets, JaccardThreshold(percent=percent)
    )


def test_no_false_negatives_when_all_signatures_are_frequent():
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(universe_size), rng.randint(1, universe_size)))
        for universe_size in (6, 20, 45) * 150
    ]
    similar_pairs = {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if brute_force.meets_jaccard_threshold(left, right)
    }
    assert similar_pairs and similar_pairs <= candidate_pairs(sets, JaccardThreshold())


def test_shared_boilerplate_produces_few_candidates():
    rng = random.Random(2)
    sets = [
        {*range(60), *rng.sample(range(1 << 60), rng.randrange(120, 250))}
        for _ in range(1000)
    ]
    assert len(candidate_pairs(sets, JaccardThreshold())) < 100


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows for near-duplicate detection tests.

    Includes many edited copies of one text (some below the similarity threshold), a chain of overlapping
    texts, many exact duplicates, and pairs on either side of the threshold.
    """
    rng = random.Random(3)
    base_words = generate_random_words(rng, 90)
    chain_words = generate_random_words(rng, 400)
    boundary_words = generate_random_words(rng, 104)
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(1, 6)) for _ in range(250)
    ]
    texts += [chain_words[start : start + 70] for start in range(0, 330, 8)]
    texts += [generate_random_words(rng, 30)] * 60 + [
        boundary_words,
        boundary_words[:79],
        boundary_words[26:],
    ]
    doc_ids = rng.sample(range(1000, 9000), len(texts))
    return [(doc_id, " ".join(words), None) for doc_id, words in zip(doc_ids, texts)]


def test_groups_match_brute_force_with_large_data_plan(spark, odd_rows, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(partenum, "SIGNATURES_PER_TASK", 300)
    monkeypatch.setattr(jaccard_join, "HOT_SAMPLE_FRACTION", 0.5)
    rows = odd_rows + make_near_duplicate_rows()
    groups_df = jaccard_join.group_near_duplicates(
        documents(spark, rows).coalesce(2), block_shingles=3000
    )
    assert_rows_equal(groups_df, brute_force.jaccard_groups(rows))


def test_join_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicate_rows()
    min_id_by_shingles = {}
    for doc_id, text, _ in sorted(rows):
        min_id_by_shingles.setdefault(frozenset(brute_force.shingles(text)), doc_id)
    duplicate_pairs = {
        (doc_id, min_id_by_shingles[frozenset(brute_force.shingles(text))])
        for doc_id, text, _ in rows
    }
    similar_pairs = {
        (min_id_by_shingles[b], min_id_by_shingles[a])
        for a, b in combinations(min_id_by_shingles, 2)
        if brute_force.meets_jaccard_threshold(a, b)
    }
    pairs_df = jaccard_join.find_similar_pairs(
        documents(spark, rows).coalesce(2), block_shingles=5000
    )
    assert_rows_equal(
        pairs_df,
        similar_pairs | {pair for pair in duplicate_pairs if pair[0] != pair[1]},
    )


def test_rejects_threshold_too_low_for_signatures():
    with pytest.raises(ValueError):
        JaccardThreshold(percent=59)
