import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readloom.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces
from readloom.llm.queries import PIECE_VOCABULARY
from readloom.llm.workers import WordCache, tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, random_prose

FRAGMENTS = [
    " ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "ing",
    "aaaa",
    "=" * 20,
    ");",
    "12",
    "é",
    "語",
    "😀",
    "<s>",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=4)), max_size=40
).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(
        Path(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY).read_bytes()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_bpe_merges_match_sentencepiece(encoder, texts):
    cache = WordCache(encoder.encode_words, capacity=200)
    for batch in (texts, texts[::-1]):
        assert cache.encode(encoder.split(batch)).to_pylist() == encoder.library.encode(
            batch
        )


def test_encodes_and_decodes_edge_case_and_long_texts(spark, encoder):
    rng = random.Random(1)
    model_file = tokenizer_file(PIECE_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        random_prose(rng, 200_000),
        "".join(random_prose(rng, 20_000).split()),
        " " * 5000,
    ]
    encoded_df = encode_pieces(
        documents(spark, texts), model_file, check=False, decode=True
    )
    encoded_by_id = index_by_doc_id(encoded_df)
    decoded_by_id = index_by_doc_id(decode_pieces(encoded_df, model_file))
    for doc_id, text in enumerate(texts):
        assert encoded_by_id[doc_id].ids == encoder.library.encode(text or "")
        assert (
            encoded_by_id[doc_id].decoded
            == decoded_by_id[doc_id].text
            == (text or "").replace("▁", " ")
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    model_file = tokenizer_file(PIECE_VOCABULARY)
    assert (
        encode_pieces(
            documents(spark, [(1, "a"), (1, "a"), (None, None)]), model_file
        ).count()
        == 3
    )
    assert encode_pieces(documents(spark, []), model_file).count() == 0
    null_tokens_df = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert [
        row.text for row in decode_pieces(null_tokens_df, model_file).collect()
    ] == ["", ""]
