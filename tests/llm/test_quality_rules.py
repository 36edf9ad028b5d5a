import random

import numpy as np
import pytest

from readloom.llm import quality_rules
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_prose,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_table_text(rng):
    return " | ".join(words(rng, 80))


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    passage = " ".join(f"w{i}" for i in range(25))
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 49),
        random_prose(rng, 50),
        random_prose(rng, 300_000),
        f"{passage} {passage} {random_prose(rng, 50)}",
    ]
    texts += [
        "".join(rng.choices(["a", "b", "é#", " ", "\n"], k=300)) for _ in range(30)
    ]
    rows_by_id = index_by_doc_id(
        quality_rules.measure(documents(spark, texts)).select("doc_id", *METRIC_COLUMNS)
    )
    assert [tuple(rows_by_id[doc_id][1:]) for doc_id in range(len(texts))] == list(
        map(brute_force.quality_measures, texts)
    )


def test_thresholds_adapt_to_source_and_language(spark):
    rng = random.Random(2)
    baseline_rows = [(random_prose(rng, 80), "en", "web") for _ in range(300)] + [
        (make_table_text(rng), None, None) for _ in range(40)
    ]
    cases = [
        (make_table_text(rng), "en", "web", ["symbols"]),
        (random_prose(rng, 80).upper(), "en", "web", ["capitals"]),
        (" ".join(word * 5 for word in words(rng, 80)), "en", "web", ["word_length"]),
        (random_prose(rng, 80) + "\nok" * 20, "en", "web", ["duplicate_lines"]),
        (make_table_text(rng), None, "small source of the language of tables", []),
        (make_table_text(rng), "en", None, ["symbols"]),
        (make_table_text(rng), "small language", "web", ["symbols"]),
    ]
    docs_df = documents(
        spark, [(doc_id, *row[:3]) for doc_id, row in enumerate(cases + baseline_rows)]
    )
    rows_by_id = index_by_doc_id(
        quality_rules.apply_quality_rules(docs_df, min_documents=30)
    )
    assert [rows_by_id[doc_id].outliers for doc_id in range(len(cases))] == [
        case[3] for case in cases
    ]
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {
        doc_id for doc_id, case in enumerate(cases) if case[3]
    }


def test_merged_sketch_thresholds_approximate_exact_quartile_thresholds(spark):
    rng = random.Random(3)
    texts = [
        " ".join(word * repeats for word in words(rng, 60))
        for repeats in rng.choices(range(1, 9), k=200)
    ]
    sketches = [
        quality_rules.build_sketch(quality_rules.measure(documents(spark, batch)))
        for batch in (texts[:70], texts[70:])
    ]
    (row,) = quality_rules.thresholds(sketches[0].union(sketches[1]), width=1).collect()
    mean_word_lengths = [len(text.replace(" ", "")) / 60 for text in texts]
    q1, q3 = np.quantile(mean_word_lengths, [0.25, 0.75], method="inverted_cdf")
    assert row.limits.word_length.high == pytest.approx(
        2 * q3 - q1, rel=2 * quality_rules.RELATIVE_ERROR
    )


def test_preserves_rows_with_duplicate_ids_or_nulls(spark):
    text = random_prose(random.Random(4), 80)
    result_df = quality_rules.apply_quality_rules(
        documents(spark, [(1, text), (1, text), (None, text), (2, None)])
    )
    assert sorted(map(str, result_df.select("doc_id", "kept").collect())) == [
        "Row(doc_id=1, kept=True)",
        "Row(doc_id=1, kept=True)",
        "Row(doc_id=2, kept=False)",
        "Row(doc_id=None, kept=True)",
    ]
    assert quality_rules.apply_quality_rules(documents(spark, [])).count() == 0
