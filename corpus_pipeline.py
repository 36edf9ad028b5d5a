"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, credential redaction and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the dataset directory. All but the last preserve the
columns of ``docs``, whatever their names. Every stage first deduplicates on doc_id (see ``deduplicate_by_id``),
treats null text as empty, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.llm.credentials import find_credentials, redact
from readloom.llm.decontamination import find_contamination
from readloom.llm.documents import deduplicate_by_id, exclude_documents
from readloom.llm.jaccard_join import jaccard_classes
from readloom.llm.piece_encoding import encode_pieces
from readloom.llm.quality_rules import apply_quality_rules
from readloom.llm.queries import PIECE_VOCABULARY, table
from readloom.llm.workers import tokenizer_file
from readloom.storage import materialize_and_clean_up


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, apply_quality_rules(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        jaccard_classes(docs, n=5, threshold=0.8, count_links=False).filter(
            "doc_id != component_id"
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs,
        find_contamination(docs, table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their linked parts with placeholders and update n_chars, keeping every document."""
    docs = deduplicate_by_id(docs)
    return redact(docs, find_credentials(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and return (doc_id, ids, n_tokens)."""
    encoded = encode_pieces(deduplicate_by_id(docs), tokenizer_file(PIECE_VOCABULARY))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Each result is kept as Parquet until the next stage completes."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return table(spark, sf_dir, "documents")
        name, stage = STAGES[num_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
