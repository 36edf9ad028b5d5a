"""A persistent table of reads whose duplicate flags are updated incrementally as new batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.operators import duplicates
from readloom.operators.skew import split_by_ids
from readloom.sinks.keyed_table import KeyedTable
from readloom.storage import materialize, materialize_with_metric


def open_read_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the read store at ``path``, which holds all read columns, the candidates' duplicate keys and ``is_duplicate``."""
    return KeyedTable(spark, path, ["aln_id"])


def merge_read_batch(store: KeyedTable, batch: DataFrame) -> None:
    """Insert new reads and update existing reads whose duplicate flag changes, in a single commit.

    Existing reads are re-evaluated from their key columns alone, and only where the batch affects their name or end.
    Full records are shuffled only if their flag may change or the batch contains already stored reads. The merge is
    atomic and idempotent.
    """
    existing = store.read()
    if existing is None:
        store.commit(
            _to_store_rows(
                batch, materialize(duplicates.find_duplicates(batch), "marks")
            )
        )
        return

    replayed_ids = batch.select("aln_id").join(existing, "aln_id", "left_semi")
    replayed_ids, replayed_count = materialize_with_metric(
        replayed_ids, "repeats", F.count("*")
    )
    new_reads = (
        batch.join(replayed_ids, "aln_id", "left_anti") if replayed_count else batch
    )
    new_keys = duplicates.materialize_duplicate_keys(new_reads)
    flag_changes = (
        duplicates.recompute_duplicate_flags(
            _select_duplicate_keys(existing).unionByName(new_keys), new_keys
        )
        .join(
            existing.selectExpr("aln_id", "is_duplicate AS was_duplicate"),
            "aln_id",
            "left",
        )
        .filter("is_duplicate != coalesce(was_duplicate, false)")
    )
    flag_changes = materialize(flag_changes, "marks")
    existing_flag_changes = flag_changes.filter("was_duplicate IS NOT NULL").drop(
        "was_duplicate"
    )
    candidates, _ = split_by_ids(
        existing.drop("is_duplicate"), existing_flag_changes, "aln_id"
    )
    updated_reads = duplicates.sync_duplicate_flag(
        candidates.join(existing_flag_changes, "aln_id")
    )
    store.commit(
        _to_store_rows(
            new_reads, flag_changes.filter("was_duplicate IS NULL")
        ).unionByName(updated_reads)
    )


def _to_store_rows(reads: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Add duplicate keys and flags to the reads."""
    candidates, unmatched = map(
        duplicates.with_optional_keys, split_by_ids(reads, duplicate_ids, "aln_id")
    )
    non_duplicates = duplicates.sync_duplicate_flag(
        unmatched.withColumn("is_duplicate", F.lit(False))
    )
    return duplicates.with_duplicate_flags(candidates, duplicate_ids).unionByName(
        non_duplicates
    )


def _select_duplicate_keys(reads: DataFrame) -> DataFrame:
    return reads.filter("score IS NOT NULL").select(*duplicates.KEY_COLUMNS)
