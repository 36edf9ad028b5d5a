"""Queries for depth of coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import coverage
from readloom.operators.filtering import materialize_read_spans
from readloom.sources.dataset import Dataset


def coverage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run-length encoded depth across the whole reference."""
    dataset = Dataset(spark, data_dir)
    return coverage.coverage_runs(dataset.trusted, dataset.fragments)


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage per contig to show whether the depth is sufficient for variant calling."""
    dataset = Dataset(spark, data_dir)
    return coverage.coverage_summary(dataset.trusted, dataset.fragments)


def callable_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify regions as callable or uncallable by depth, to distinguish absent variants from undetectable ones."""
    dataset = Dataset(spark, data_dir)
    return coverage.callable_regions(dataset.trusted, dataset.fragments)


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate depth quantiles per contig, for choosing minimum and maximum depth thresholds."""
    dataset = Dataset(spark, data_dir)
    return coverage.depth_quantiles(dataset.trusted, dataset.fragments)


def gc_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage as a function of reference GC content."""
    dataset = Dataset(spark, data_dir)
    return coverage.gc_bias(dataset.passing, dataset.fragments)


def downsample_deep_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically downsample windows of extreme depth and return the remaining passing reads."""
    downsampled = coverage.downsample(
        materialize_read_spans(Dataset(spark, data_dir).passing)
    )
    return downsampled.select("aln_id", "contig", "window_start", "window_reads")
