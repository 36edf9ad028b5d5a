"""Queries that run the streaming jobs until all available files in a dataset are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.sources.dataset import Dataset
from readloom.storage import create_scratch_folder
from readloom.streaming import monitoring
from readloom.streaming.calling import call_snps_incrementally
from readloom.streaming.ingest import ingest_sam
from readloom.streaming.mates import pair_mates


def stream_sam_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest SAM lines exactly once and count the records and malformed lines per file."""
    return ingest_sam(
        Dataset(spark, data_dir).stream("sam_lines"),
        create_scratch_folder(spark, "stream"),
    ).catch_up()


def stream_lane_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly yield and quality per read group."""
    reads = Dataset(spark, data_dir).stream("aligned_reads")
    return monitoring.lane_yield(
        reads, create_scratch_folder(spark, "stream")
    ).catch_up()


def stream_recal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running error counts per read group and reported quality."""
    dataset = Dataset(spark, data_dir)
    reads = dataset.stream("aligned_reads")
    known_snps = dataset.table("known_snps")
    return monitoring.calibration_counts(
        reads, dataset.fragments, known_snps, create_scratch_folder(spark, "stream")
    ).catch_up()


def stream_duplicate_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find end positions shared by multiple reads, with the best read for each."""
    reads = Dataset(spark, data_dir).stream("aligned_reads")
    return monitoring.shared_ends(
        reads, create_scratch_folder(spark, "stream")
    ).catch_up()


def stream_mate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched read pairs and orphan reads whose mate never arrived."""
    return pair_mates(
        Dataset(spark, data_dir).stream("aligned_reads"),
        create_scratch_folder(spark, "stream"),
    ).catch_up()


def stream_snp_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call SNPs incrementally, inserting, updating and deleting calls as reads arrive."""
    dataset = Dataset(spark, data_dir)
    return call_snps_incrementally(
        dataset.stream("aligned_reads"),
        dataset.fragments,
        create_scratch_folder(spark, "stream"),
    ).catch_up()
