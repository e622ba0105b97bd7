"""Tests for ordinal severity scoring on held-out documents. The insults and their grades are synthetic."""

import random
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicprep.frames import create_small_dataframe
from civicprep.llm import toxicity
from civicprep.sources.tables import read_tables
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    create_documents_df,
    generate_random_words,
)

INSULTS_BY_SEVERITY = {
    0: [],
    1: ["dimwit"],
    2: ["rotter"],
    5: ["dimwit", "rotter", "vermin"],
}
LABEL_SCHEMA = "doc_id bigint, severity int"


def test_fit_ordinal_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((8000, 4)) < 0.4
    latent = features @ [2.0, 1.0, 0.0, -1.5] + rng.logistic(size=len(features))
    levels = np.searchsorted([-1, 0.5, 2.5], latent)
    weights, thresholds = toxicity.fit_ordinal(
        *np.nonzero(features), np.ones(features.sum()), 4, levels
    )
    assert weights == pytest.approx([2, 1, 0, -1.5], abs=0.15)
    assert thresholds == pytest.approx([-1, 0.5, 2.5], abs=0.15)


def test_distinguishes_four_grades_on_unseen_texts_and_word_forms(spark, odd_rows):
    rng = random.Random(0)
    grades = {doc_id: rng.choice((0, 0, 1, 2, 5)) for doc_id in range(1000, 1600)}
    unseen_form_ids = range(1002, 1600, 6)

    def make_text(doc_id: int) -> str:
        insults = [
            word.title() + "ish!" if doc_id in unseen_form_ids else word
            for word in INSULTS_BY_SEVERITY[grades[doc_id]]
        ]
        return " ".join(generate_random_words(rng, 30) + insults)

    docs_df = documents(
        spark, [(doc_id, make_text(doc_id), None) for doc_id in grades] + odd_rows
    ).coalesce(2)
    labels = [label for label in grades.items() if label[0] % 3]
    labels += [
        (None, 2),
        (1001, None),
        (10**9, 9),
        (-30, 0),
        labels[0],
        (labels[1][0], 0),
    ]
    model = toxicity.train(
        docs_df,
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
        "severity",
        max_labelled=300,
    )
    assert model.grades == (0, 1, 2, 5) and list(model.thresholds) == sorted(
        model.thresholds
    )
    scored_rows = toxicity.score(docs_df, model).collect()
    assert len(scored_rows) == len(grades) + len(odd_rows)
    for row in scored_rows:
        grade = grades.get(row.doc_id, 0)
        assert row.toxic == (grade > 0)
        if row.doc_id not in unseen_form_ids:
            assert row.grade == grade and row.severity == pytest.approx(grade, abs=0.3)
    # Unseen word forms share only prefixes with the known words, so they score lower but still rank correctly.
    ranked_grades = [
        grades[row.doc_id]
        for row in sorted(scored_rows, key=itemgetter("severity"))
        if row.doc_id in unseen_form_ids
    ]
    assert ranked_grades == sorted(ranked_grades)


def test_near_duplicates_count_as_one_training_example(spark):
    rng = random.Random(1)
    base_words = [f"harmless{i}" for i in range(100)]
    texts = [apply_random_edits(rng, base_words, 1) for _ in range(100)] + [
        generate_random_words(rng, 50) for _ in range(50)
    ]
    labels_df = create_small_dataframe(
        spark, [(doc_id, int(doc_id < 100)) for doc_id in range(150)], LABEL_SCHEMA
    )
    assert not toxicity.train(
        create_documents_df(spark, map(" ".join, texts)).coalesce(2),
        labels_df,
        "severity",
    ).weights


def test_held_out_recall_and_false_positive_rate(spark, data_dir):
    docs_df, labels_df = read_tables(
        spark, str(data_dir / "sf0.1"), "documents", "labels"
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = toxicity.train(docs_df, labels_df.where(~is_held_out), "toxic")
    predictions = (
        toxicity.score(docs_df.where(is_held_out), model)
        .drop("toxic")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert predictions.grade[predictions.toxic == 1].mean() >= 0.95
    assert predictions.grade[predictions.toxic == 0].mean() <= 0.005


def test_single_training_grade_is_predicted_for_all_documents(
    spark, odd_docs, odd_rows
):
    model = toxicity.train(
        odd_docs, create_small_dataframe(spark, [(-30, 2)], LABEL_SCHEMA), "severity"
    )
    assert_rows_equal(
        toxicity.score(odd_docs, model), [(row[0], 2.0, 2, True) for row in odd_rows]
    )


def test_predicts_mean_grade_when_too_few_labels_to_select_features(spark, odd_docs):
    labels_df = create_small_dataframe(
        spark, [(-9, 0), (-2, 0), (26, 0), (12, 1)], LABEL_SCHEMA
    )
    model = toxicity.train(odd_docs, labels_df, "severity")
    assert not model.weights and model.chances_above(["anything"]) == pytest.approx(
        0.25, abs=0.01
    )
