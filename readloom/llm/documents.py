"""Document DataFrame transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.operators.skew import ROWS_PER_SLICE, estimate_size_bytes, salted_lookup
from readloom.storage import materialize, materialize_with_metric

MAX_BROADCAST_KEYS = 1_000_000
SMALL_TABLE_BYTES = 32 << 20
_MIN_BYTES_PER_TASK = 2 << 20


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition input read from a few small files to increase parallelism. Larger tables are returned unchanged.

    Spark cannot split a row group or a gzip file, and processing text costs far more than shuffling it.
    """
    size_bytes = estimate_size_bytes(docs)
    n_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    if size_bytes <= SMALL_TABLE_BYTES and 0 < len(docs.inputFiles()) < n_partitions:
        return docs.repartition(n_partitions, "doc_id")
    return docs


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only (doc_id, text), so that other input columns cannot cause name collisions.

    Null texts become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    text_expr = "make_valid_utf8(coalesce(string(text), '')) AS text"
    return repartition_small_input(docs).selectExpr(
        "bigint(doc_id) AS doc_id", text_expr
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null doc_id and deduplicate by doc_id, keeping the row whose text sorts last.

    Only the ids are shuffled unless duplicates are found.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if (
        docs_with_id.groupBy("doc_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .isEmpty()
    ):
        return docs_with_id
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct("text", F.to_json(row_struct)))
    return docs_with_id.groupBy("doc_id").agg(max_row.alias("best")).select("best.*")


def materialize_join_keys(keys: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow table of join keys, adding a broadcast hint to avoid a shuffle if the row count is small."""
    materialized, count = materialize_with_metric(keys, label, F.count("*"))
    return F.broadcast(materialized) if count <= MAX_BROADCAST_KEYS else materialized


def salted_join(
    df: DataFrame, totals: DataFrame, key: str, row_id: str = "doc_id"
) -> DataFrame:
    """Join ``df`` to ``totals`` on ``key``, salting skewed keys. ``totals.weight`` is the key's row count in ``df``."""
    lookup = materialize(totals, "totals")
    return salted_lookup(
        df,
        lookup,
        lookup.filter(F.col("weight") > ROWS_PER_SLICE).select(key, "weight"),
        row_id,
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is not in ``excluded``, with their columns unchanged."""
    ids = materialize_join_keys(excluded.select("doc_id"), "unwanted")
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most ``max_examples`` labelled documents, sampled by a hash of doc_id.

    Null labels are ignored. If a document has several labels, the maximum is used.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.max(label).cast("int").alias("label")).dropna()
    )
    doc_labels, count = materialize_with_metric(
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi"), "labels", F.count("*")
    )
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(count, 1)))
    sampled = (
        doc_labels.filter(hash_bucket < 2 * max_examples)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
    )
    return select_texts(deduplicate_by_id(docs)).join(
        materialize_join_keys(sampled, "drawn"), "doc_id"
    )
