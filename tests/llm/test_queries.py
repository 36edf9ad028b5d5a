"""Validate the queries on the shared datasets against SQL, brute-force references and the tokenizer libraries."""

import os
import struct
import zlib
from itertools import accumulate

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from readloom.llm import queries, sql
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.plans import recorded_plans


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return load_texts(folder)


def load_texts(folder):
    rows = pq.read_table(folder / "documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def run_without_python_udfs(spark, query, folder):
    with recorded_plans(spark) as plans:
        rows = query(spark, folder).collect()
    assert plans and not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
    return rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, sql.REPEATED_PASSAGES),
        (queries.jaccard_join, sql.JACCARD_CLASSES),
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.register(table_name, pq.read_table(folder / f"{table_name}.parquet"))
    assert_same_rows(query(spark, folder), connection.execute(statement).fetchall())


def test_token_files_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.WORD_VOCABULARY}"
    )
    sequences = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts.values()
    ]
    checksums = [
        zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        for token_ids in sequences
    ]
    expected = zip(
        texts,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
    )
    assert_same_rows(queries.token_files(spark, folder), expected)


def test_piece_round_trip_matches_sentencepiece(spark, folder, texts):
    tokenizer = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_VOCABULARY}"
    )
    encoded = {doc_id: tokenizer.encode(text) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_same_rows(queries.piece_round_trip(spark, folder), expected)


def test_quality_rules_use_built_in_functions_only(spark, folder, texts):
    rows = run_without_python_udfs(spark, queries.quality_rules, folder)
    expected = [
        (doc_id, *brute_force.quality_measures(text)) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
    }
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and row.n_words >= 50
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)


def test_credential_scan_uses_built_in_functions_only(spark, data_dir):
    def summarize_secrets(text):
        matches = brute_force.find_high_confidence_secrets(text, whole=True)
        counts = (
            sum(match[0] == kind for match in matches)
            for kind in ("assign", "access", "hex")
        )
        return *counts, sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        )

    rows = run_without_python_udfs(spark, queries.credential_scan, data_dir / "sf0.01")
    texts = load_texts(data_dir / "sf0.01")
    assert_same_rows(
        [row[:5] for row in rows],
        [(doc_id, *summarize_secrets(text)) for doc_id, text in texts.items()],
    )
    assert any(row.spans for row in rows)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test data.
    text = f"😀 Token = '{'0a' * 12}' user=kim token=short"
    pq.write_table(
        pa.table({"doc_id": [1], "text": [text]}), tmp_path / "documents.parquet"
    )
    high_confidence_spans = "assign:2:35,hex:11:35"
    assert_same_rows(
        queries.credential_scan(spark, tmp_path),
        [
            (
                1,
                1,
                0,
                1,
                sha256(high_confidence_spans),
                f"{high_confidence_spans},account:42:45",
            )
        ],
    )


def test_detects_toxicity_in_held_out_documents(spark, data_dir):
    scores_df = queries.toxicity_scores(spark, data_dir / "sf0.1").where("held_out")
    rows = scores_df.join(
        queries.table(spark, data_dir / "sf0.1", "labels"), "doc_id"
    ).collect()
    assert (
        brute_force.compute_roc_auc(
            [row.score for row in rows], [row.toxic for row in rows]
        )
        >= 0.95
    )
    assert sum(row.predicted == row.toxic for row in rows) >= 0.97 * len(rows)
