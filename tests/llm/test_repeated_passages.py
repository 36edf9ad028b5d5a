import random

import pytest

from readloom.llm.repeated_passages import PAGE_BYTES, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    apply_random_edits,
    random_prose,
)


def assert_matches_brute_force(spark, texts, length, **options):
    rows_by_id = index_by_doc_id(
        remove_repeated_passages(documents(spark, texts), length, **options)
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, (expected_spans, expected_bytes) in enumerate(
        brute_force.repeated_passages(texts, length)
    ):
        row = rows_by_id[doc_id]
        assert ([tuple(span) for span in row.spans], bytes(row.kept)) == (
            expected_spans,
            expected_bytes,
        ), doc_id
        assert (row.n_bytes, row.n_removed) == (
            len((texts[doc_id] or "").encode()),
            row.n_bytes - len(expected_bytes),
        )
        assert row.text.replace("�", "") == expected_bytes.decode(
            errors="replace"
        ).replace("�", "")


def test_matches_brute_force_on_duplicates_shared_passages_runs_and_edge_cases(spark):
    rng = random.Random(1)
    original = random_prose(rng, 400)
    long_text = random_prose(rng, 250_000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        apply_random_edits(rng, original, 6),
        "z" * 200,
        "y" * 201,
        "x" * 5000,
    ]
    texts += [long_text, long_text[700_000:700_400]]
    for length in (198, 199, 200, 201, 260):
        passage = "".join(rng.choices("abcdefgh", k=length))
        texts += [
            f"{random_prose(rng, 30)}1{passage}2{random_prose(rng, 30)}",
            f"{passage}3",
            f"4{passage}",
        ]
    # A passage split across two consecutive documents must not count as an occurrence.
    passage = "".join(rng.choices("ijklmnop", k=300))
    texts += [
        passage,
        passage[:150],
        passage[150:],
        "é" + "ü" * 30 + passage[::-1],
        "ĩ" + "ü" * 30 + passage[::-1],
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("length, entries_per_bucket", [(9, 4096), (16, 50), (23, 2)])
def test_matches_brute_force_on_two_letter_alphabet(spark, length, entries_per_bucket):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", [3, 1], k=rng.randrange(90))) for _ in range(60)]
    assert_matches_brute_force(
        spark, texts, length, entries_per_bucket=entries_per_bucket
    )


def test_removes_passages_and_runs_across_page_boundaries(spark):
    text = "".join(random.Random(4).choices("abcdefgh", k=4 * PAGE_BYTES + 199))
    starts = [PAGE_BYTES - 1, 2 * PAGE_BYTES, 3 * PAGE_BYTES - 199, 4 * PAGE_BYTES - 1]
    assert_matches_brute_force(
        spark,
        [text, *(text[start : start + 200] for start in starts), "z" * 3 * PAGE_BYTES],
        200,
    )


def test_handles_skew_from_frequent_passages(spark):
    rng = random.Random(2)
    passages = [random_prose(rng, 30), random_prose(rng, 60)]
    texts = [
        f"{random_prose(rng, 9)} {passages[doc_id % 2]} {random_prose(rng, 9)}"
        for doc_id in range(200)
    ]
    assert_matches_brute_force(spark, texts, 200, entries_per_bucket=16)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = random_prose(random.Random(3), 100)
    rows_by_id = index_by_doc_id(
        remove_repeated_passages(documents(spark, [(1, text), (1, text), (None, text)]))
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {1: text}
    assert remove_repeated_passages(documents(spark, [])).count() == 0
