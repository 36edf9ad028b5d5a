"""Queries that run the operators with production settings on the text tables of a dataset folder.

Each query returns one row per document. Texts, ids and spans are returned as digests so that runs are cheap to
compare; call the operators directly for the full outputs.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.llm.arrays import list_offsets
from readloom.llm.credentials import RULES, find_credentials
from readloom.llm.decontamination import find_contamination
from readloom.llm.jaccard_join import jaccard_classes
from readloom.llm.piece_encoding import encode_pieces
from readloom.llm.quality_rules import apply_quality_rules
from readloom.llm.repeated_passages import remove_repeated_passages
from readloom.llm.token_files import read_token_files, write_token_files
from readloom.llm.toxicity import fit_toxicity_model, score_toxicity
from readloom.llm.workers import tokenizer_file
from readloom.storage import create_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset table: documents, labels, benchmark or conversations."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all 200-byte passages that occur more than once and summarize the result for each document."""
    return remove_repeated_passages(
        table(spark, folder, "documents"), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset, token count and checksum."""

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.flatten().to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(list_offsets(ids))
            ],
            pa.int64(),
        )

    path = f"{create_scratch_folder(spark, 'tokens')}/corpus"
    write_token_files(
        table(spark, folder, "documents"), path, tokenizer_file(WORD_VOCABULARY), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the limits for its language and source."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    flagged = apply_quality_rules(table(spark, folder, "documents"))
    return flagged.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return jaccard_classes(table(spark, folder, "documents"), n=4, threshold=0.85)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and identify the matching items."""
    contamination = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, including the terms and nearest example that explain the score."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity_model(
        docs, table(spark, folder, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        F.array_join("terms", " ").alias("terms"),
        F.expr("to_json(get(neighbours, 0)) AS nearest"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with a SentencePiece vocabulary and decode it again."""
    return encode_pieces(
        table(spark, folder, "documents"), tokenizer_file(PIECE_VOCABULARY), decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def credential_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's strong credential findings by kind, and list all its findings as kind:start:end.

    A strong finding spans its entire match, so the span of an assignment starts at the keyword.
    """

    def format_spans_sql(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, one -> concat_ws(':', one.kind, one.start, one.end)), ',')"

    docs = table(spark, folder, "documents")
    start = F.expr("if(is_strong, match_start, start)").alias("start")
    sorted_findings = F.sort_array(
        F.collect_list(F.struct(start, "rule", "end", "kind", "is_strong"))
    )
    findings_by_doc = (
        find_credentials(docs).groupBy("doc_id").agg(sorted_findings.alias("found"))
    )
    strong_kinds = [rule.kind for rule in RULES if rule.is_strong]
    return (
        docs.select("doc_id")
        .join(findings_by_doc, "doc_id", "left")
        .withColumn("found", F.coalesce("found", F.array()))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(found, one -> one.kind = '{kind}'))) AS n_{kind}"
                for kind in strong_kinds
            ),
            f"sha2({format_spans_sql('filter(found, one -> one.is_strong)')}, 256) AS base_sha256",
            f"{format_spans_sql('found')} AS spans",
        )
    )
