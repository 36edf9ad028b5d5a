"""Queries for duplicate reads and per-library metrics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.operators import duplicates, libraries
from readloom.operators.optical import find_optical_clusters
from readloom.plans.read_store import merge_read_batch, open_read_store
from readloom.sinks.tables import write_table
from readloom.sources.dataset import Dataset
from readloom.storage import create_scratch_folder

TOP_UP_START = datetime(2024, 3, 5, tzinfo=UTC)


def _load_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.with_duplicate_keys(Dataset(spark, data_dir).reads)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each primary alignment's unclipped end and quality score, as used for duplicate marking."""
    return _load_duplicate_keys(spark, data_dir).select(
        "aln_id", *duplicates.END, "score"
    )


def read_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read templates: pairs with their ends in canonical order, and single reads."""
    return duplicates.build_read_templates(
        duplicates.materialize_duplicate_keys(Dataset(spark, data_dir).reads)
    )


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all but the best copy of each molecule as duplicates and return every record's flags."""
    return duplicates.mark_duplicates(Dataset(spark, data_dir).reads).select(
        "aln_id", "flags", "is_duplicate"
    )


def remove_duplicates(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    """Write the deduplicated reads and return them from the written table."""
    deduplicated = duplicates.remove_duplicates(Dataset(spark, data_dir).reads)
    deduplicated = (
        deduplicated.repartition(num_partitions) if num_partitions else deduplicated
    )
    written = write_table(
        deduplicated, f"{create_scratch_folder(spark, 'deduplicated')}/reads"
    )
    return written.select(
        "aln_id", "read_name", "library", "flags", "contig", "start_pos"
    )


def duplicate_top_up_merge(
    spark: SparkSession, data_dir: str, top_up_start: datetime = TOP_UP_START
) -> DataFrame:
    """Store reads aligned before ``top_up_start``, merge in the rest, and return the duplicate flags before and after."""
    batch_id = F.when(F.col("aligned_at") < top_up_start, 1).otherwise(2)
    reads = Dataset(spark, data_dir).reads.withColumn("delivery", batch_id)
    store = open_read_store(spark, create_scratch_folder(spark, "read-store"))
    merge_read_batch(store, reads.filter("delivery = 1"))
    previous_flags = store.read().selectExpr("aln_id", "is_duplicate AS was_duplicate")
    merge_read_batch(store, reads.filter("delivery = 2"))
    return (
        store.read()
        .join(previous_flags, "aln_id", "left")
        .select("aln_id", "delivery", "was_duplicate", "is_duplicate")
    )


def duplicate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duplication metrics per library."""
    return libraries.duplicate_metrics(
        duplicates.materialize_duplicate_keys(Dataset(spark, data_dir).reads)
    )


def optical_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of duplicate pairs that are close together on the flow cell."""
    return find_optical_clusters(
        duplicates.build_paired_templates(_load_duplicate_keys(spark, data_dir))
    )


def library_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct molecules per library and the yield at twice the sequencing depth."""
    return libraries.estimate_library_sizes(_load_duplicate_keys(spark, data_dir))


def approx_distinct_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each library's duplication cheaply, without pairing reads."""
    return libraries.approx_distinct_ends(_load_duplicate_keys(spark, data_dir))


def insert_size_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute insert size metrics per library."""
    return libraries.compute_insert_size_metrics(_load_duplicate_keys(spark, data_dir))
