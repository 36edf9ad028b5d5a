import random

import numpy as np
import pytest

from readloom.llm.ordinal import SparseRows, fit_cumulative_link
from readloom.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_prose,
    words,
)

RATINGS_SCHEMA = "doc_id long, grade int"
NOISE_RATIO_BY_GRADE = {1: 0.6, 2: 0.3, 3: 0.1, 5: 0.0}


def make_graded_text(rng, grade):
    """Generate deliberately noisy text, with a larger share of corrupted words at lower grades."""
    return " ".join(
        f"{word.upper()}$$" if rng.random() < NOISE_RATIO_BY_GRADE[grade] else word
        for word in words(rng, 200)
    )


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(20_000, 3))
    weights = [1.5, -2.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    ranks = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseRows(
        np.arange(0, values.size + 1, 3),
        np.tile(np.arange(3), len(values)),
        values.ravel(),
    )
    fitted_params = fit_cumulative_link(features, 3, ranks, penalty=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        thresholds + weights, abs=0.07
    )


def test_predicts_held_out_grades_with_monotonic_tail_probabilities(spark):
    rng = random.Random(2)
    grades = rng.choices(list(NOISE_RATIO_BY_GRADE), k=900)
    docs_df = documents(spark, [make_graded_text(rng, grade) for grade in grades])
    ratings_df = spark.createDataFrame(
        [*enumerate(grades[:700]), (0, None), (None, 1), (5000, 9)], RATINGS_SCHEMA
    )
    model = fit_quality_model(docs_df, ratings_df, max_examples=500)
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )

    lenient_scores, strict_scores = (
        index_by_doc_id(
            score_quality(docs_df.filter("doc_id >= 700"), model, min_grade)
        )
        for min_grade in (2, 3)
    )
    assert (
        np.mean(
            [
                abs(row.expected_grade - grades[doc_id])
                for doc_id, row in strict_scores.items()
            ]
        )
        < 0.2
    )
    assert (
        np.mean(
            [row.kept == (grades[doc_id] >= 3) for doc_id, row in strict_scores.items()]
        )
        > 0.95
    )
    assert all(
        lenient_scores[doc_id].tail_probability >= row.tail_probability
        for doc_id, row in strict_scores.items()
    )


@pytest.mark.parametrize(
    "ratings, low, high",
    [([], 0, 0), ([(3, 4)], 4, 4), ([(0, 0), (3, 1), (3, 2)], 0, 2)],
)
def test_scores_edge_case_rows_with_any_number_of_grades(spark, ratings, low, high):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (None, "b"),
        (99, random_prose(random.Random(3), 300_000)),
    ]
    model = fit_quality_model(
        documents(spark, rows), spark.createDataFrame(ratings, RATINGS_SCHEMA)
    )
    scored_rows = score_quality(documents(spark, rows), model, min_grade=1).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        low <= row.expected_grade <= high and 0 <= row.tail_probability <= 1
        for row in scored_rows
    )
    assert score_quality(documents(spark, []), model, min_grade=1).count() == 0
