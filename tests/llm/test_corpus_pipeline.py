"""Test the pipeline on a corpus with an injected case for each stage. The credential in it is fake."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from readloom.llm.queries import PIECE_VOCABULARY
from readloom.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    apply_random_edits,
    random_prose,
    words,
)

RNG = random.Random(1)
ITEM, SECRET = random_prose(RNG, 20), "madeUp0123"
CLEAN_DOCS = {doc_id: random_prose(RNG, 200) for doc_id in range(30)} | {
    30: random_prose(RNG, 30_000)
}
INJECTED_DOCS = {
    100: " | ".join(words(RNG, 100)),
    101: CLEAN_DOCS[1],
    102: apply_random_edits(RNG, CLEAN_DOCS[2], 2),
    103: f"{random_prose(RNG, 100)} {ITEM}",
    104: f"password = '{SECRET}' {random_prose(RNG, 100)}",
}
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS, start=200),
    (3, CLEAN_DOCS[3], None, None),
    (None, random_prose(RNG, 100)),
]


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    documents(
        spark, [*CLEAN_DOCS.items(), *INJECTED_DOCS.items(), *EDGE_CASE_DOCS]
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, dataset):
    docs_df, expected_ids = spark.read.parquet(f"{dataset}/documents.parquet"), {
        *CLEAN_DOCS,
        *INJECTED_DOCS,
    }
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{100}, {101, 102}, {103}, set()]
    ):
        result_df = materialize(stage(spark, docs_df, dataset), "stage")
        assert result_df.dtypes == docs_df.dtypes
        docs_df, expected_ids = result_df, expected_ids - removed_ids
        assert set(index_by_doc_id(docs_df)) == expected_ids
    assert all(
        row.n_chars == len(row.text) and row.spans == "extra"
        for row in docs_df.collect()
    )


def test_pipeline_outputs_token_ids_of_cleaned_texts(spark, dataset):
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{PIECE_VOCABULARY}"
    )
    decoded = {
        doc_id: tokenizer.decode(row.ids)
        for doc_id, row in index_by_doc_id(corpus_pipeline.run(spark, dataset)).items()
    }
    assert decoded == CLEAN_DOCS | {
        104: INJECTED_DOCS[104].replace(SECRET, "[REDACTED]")
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, dataset, stage):
    assert (
        stage(spark, materialize(documents(spark, []), "empty"), dataset).count() == 0
    )
