import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from readloom.llm.ordinal import SparseRows
from readloom.llm.toxicity import (
    STEM_LETTERS,
    BlockMaxIndex,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_prose,
    words,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Made-up words used as placeholders for insults.
INSULTS = ["zonk", "Quaxxer", "quaxxish", "yobbix", "ÜXWÜX", "vazzwock"]


def make_text_with_insults(rng, num_insults):
    tokens = words(rng, rng.randint(30, 200)) + rng.choices(INSULTS, k=num_insults)
    return ", ".join(rng.sample(tokens, len(tokens)))


@pytest.mark.parametrize("block", [1, 7, 128])
def test_block_max_index_matches_brute_force_search(block):
    rng = np.random.default_rng(block)
    dense = rng.integers(1, 3, (1500, 40)) * (rng.random((1500, 40)) < 0.06)
    dense = dense[dense.any(axis=1)]
    dense = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    rows, columns = np.nonzero(dense)
    vectors = SparseRows(
        np.searchsorted(rows, np.arange(len(dense) + 1)), columns, dense[rows, columns]
    )
    index = BlockMaxIndex(vectors, 40, block)
    for query in dense[::10]:
        cosines = (dense @ query).round(12)
        expected = [
            row for row in np.argsort(-cosines, kind="stable")[:10] if cosines[row] > 0
        ]
        assert (
            index.nearest(np.flatnonzero(query), query[query > 0], 10)[0].tolist()
            == expected
        )


def test_classifies_held_out_texts_using_exact_nearest_neighbours(spark):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.2) for _ in range(700)]
    texts = [make_text_with_insults(rng, label * rng.randint(1, 5)) for label in labels]
    docs = documents(spark, texts)
    model = fit_toxicity_model(
        docs, spark.createDataFrame(list(enumerate(labels[:500])), LABELS_SCHEMA), k=5
    )
    scored = index_by_doc_id(score_toxicity(docs.filter("doc_id >= 500"), model))
    assert (
        np.mean(
            [(row.score >= 0.5) == labels[doc_id] for doc_id, row in scored.items()]
        )
        > 0.97
    )
    assert np.mean([row.score for row in scored.values()]) == pytest.approx(
        np.mean(labels[500:]), abs=0.03
    )

    def count_terms(text):
        tokens = re.findall(r"\w+", text.lower())
        tokens += [
            word[:STEM_LETTERS] + "*" for word in tokens if len(word) > STEM_LETTERS
        ]
        return Counter(
            [*(term if term in vocabulary else None for term in tokens), None]
        )

    def compute_tfidf(text):
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vocabulary = set(model.terms.to_pylist())
    doc_freqs = Counter(term for text in texts for term in count_terms(text))
    idf = {
        term: 1 + math.log((1 + len(texts)) / (1 + count))
        for term, count in doc_freqs.items()
    }
    train_vectors = [compute_tfidf(text) for text in texts[:500]]
    for doc_id, row in scored.items():
        query = compute_tfidf(texts[doc_id])
        cosines = [
            sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vector in train_vectors
        ]
        assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
            sorted(cosines, reverse=True)[:5]
        )
        assert row.neighbours == [
            (i, labels[i], pytest.approx(cosines[i])) for i, _, _ in row.neighbours
        ]
        assert set(row.terms) == set(query) - {None}


@pytest.mark.parametrize(
    "labels", [[], [(3, 1)], [(0, 0), (3, 1), (3, 0), (4, None), (None, 1), (5, 0)]]
)
def test_scores_edge_case_rows_with_degenerate_labels(spark, labels):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (None, "b"),
        (99, random_prose(random.Random(3), 300_000)),
    ]
    model = fit_toxicity_model(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores = [
        row.score for row in score_toxicity(documents(spark, rows), model).collect()
    ]
    assert len(scores) == len(rows) and all(0 < score < 1 for score in scores)


def test_empty_corpus_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, fit_toxicity_model(docs, spark.createDataFrame([], LABELS_SCHEMA))
        ).count()
        == 0
    )
