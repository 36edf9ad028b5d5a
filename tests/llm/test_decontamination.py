import random

import pytest

from readloom.llm.decontamination import AUTOMATON_BYTES, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    random_prose,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("automaton_bytes", [AUTOMATON_BYTES, 200_000])
def test_hits_match_brute_force_regardless_of_benchmark_sharding(
    spark, automaton_bytes
):
    rng = random.Random(1)
    first, second, null_id_words = (words(rng, 30) for _ in range(3))
    items = [
        (9, " ".join(first)),
        (10, " ".join(first[5:20] + second[:9])),
        (11, ", ".join(second)),
    ]
    items += [(11, ", ".join(second)), (None, " ".join(null_id_words))]
    items += [(12, "Two three"), (13, None), (14, "?!"), (15, "ab ab")]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(first[:9]),
        " ".join(first[9:18]),
        "x" + " ".join(first[:10]),
        " ".join(null_id_words),
    ]
    texts += [
        f"😀 {random_prose(rng, 20)} {'--'.join(first[3:25]).title()}. {' '.join(second)}",
        " ".join(first[:20] + second),
    ]
    texts.append(f"{random_prose(rng, 300_000)} {' '.join(second[:10])}")
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    rows_by_id = index_by_doc_id(
        find_contamination(
            documents(spark, texts), benchmark_df, automaton_bytes=automaton_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        row, (n_words, hit_positions, item_ids) = rows_by_id[
            doc_id
        ], brute_force.contamination(text, items, 10)
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
        assert {
            position for span in row.word_spans for position in range(*span)
        } == hit_positions
        word_offsets = [
            match.span()
            for match in brute_force.PLAIN_WORD.finditer(brute_force.lower(text))
        ]
        assert row.spans == [
            (word_offsets[start][0], word_offsets[end - 1][1])
            for start, end in row.word_spans
        ]


def test_question_and_answer_fields_are_matched_separately(spark):
    # Synthetic benchmark item.
    benchmark_df = spark.createDataFrame(
        [("q1", "What is blue?", "The sky")], ["item_id", "question", "answer"]
    )
    docs_df = documents(spark, ["Né: WHAT, is blue", "blue the", "see the sky"])
    rows_by_id = index_by_doc_id(
        find_contamination(
            docs_df, benchmark_df, window=2, fields=["question", "answer"]
        )
    )
    assert [rows_by_id[doc_id].spans for doc_id in range(3)] == [
        [(4, 17)],
        [],
        [(4, 11)],
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    empty_benchmark_df = spark.createDataFrame([], ITEMS_SCHEMA)
    rows_by_id = index_by_doc_id(
        find_contamination(
            documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]), empty_benchmark_df
        )
    )
    assert {
        doc_id: (row.n_words, row.contaminated) for doc_id, row in rows_by_id.items()
    } == {1: (2, False)}
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
