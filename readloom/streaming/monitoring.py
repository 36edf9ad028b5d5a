"""Streaming QC metrics for detecting a failing lane or a low-quality library during a sequencing run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import flags
from readloom.functions.qualities import count_bases_with_min_quality
from readloom.functions.validity import is_passing
from readloom.operators import duplicates, recalibration
from readloom.operators.genome import build_reference_tiles
from readloom.sinks.keyed_table import KeyedTable
from readloom.storage import materialize
from readloom.streaming.job import (
    StreamJob,
    create_foreach_batch_writer,
    create_upsert_job,
)

HIGH_QUALITY = 30


def lane_yield(reads: DataFrame, output_dir: str) -> StreamJob:
    """Count primary reads, passing reads, total bases and Q30 bases per read group and UTC hour of ``aligned_at``."""
    hourly_yield = (
        reads.filter(flags.has_none(flags.NOT_PRIMARY))
        .groupBy(
            F.window("aligned_at", "1 hour").start.alias("hour_start"), "read_group"
        )
        .agg(
            F.count("*").alias("read_count"),
            F.count_if(is_passing()).alias("passing_reads"),
            F.expr("sum(coalesce(length(qual), 0)) AS base_count"),
            F.sum(count_bases_with_min_quality(HIGH_QUALITY)).alias("q30_bases"),
        )
    )
    return create_upsert_job(
        hourly_yield, output_dir, "lane_yield", ["hour_start", "read_group"]
    )


def calibration_counts(
    reads: DataFrame,
    fragments: DataFrame,
    known_sites: DataFrame | None,
    output_dir: str,
) -> StreamJob:
    """Maintain running counts of observed bases and mismatches per read group and reported quality.

    Each batch is added to the stored counts because, inside a streaming aggregation, Spark would not split the skewed
    tiles in the join with the reference genome.
    """
    table = KeyedTable(
        reads.sparkSession,
        f"{output_dir}/calibration_counts",
        ["read_group", "quality"],
    )
    masked_tiles = materialize(
        build_reference_tiles(fragments, known_sites), "masked-genome"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts = recalibration.count_partial_observations(batch_df, masked_tiles)
        if (stored_counts := table.read()) is not None:
            counts = counts.unionByName(stored_counts, allowMissingColumns=True)
        table.commit(recalibration.sum_observations(counts, table.key), batch_id)

    return StreamJob(
        [
            create_foreach_batch_writer(
                reads, output_dir, "calibration_counts", process_batch
            )
        ],
        table.read,
    )


def shared_ends(reads: DataFrame, output_dir: str) -> StreamJob:
    """Track unclipped ends shared by multiple reads in a library, with the highest-scoring read so far for each."""
    duplicate_groups = (
        duplicates.with_duplicate_keys(reads)
        .groupBy(*duplicates.END)
        .agg(
            F.count("*").alias("read_count"),
            F.expr("min(struct(-score AS rank, aln_id)) AS best"),
        )
        .filter("read_count > 1")
        .selectExpr(
            *duplicates.END,
            "read_count",
            "best.aln_id AS best_aln_id",
            "-best.rank AS best_score",
        )
    )
    return create_upsert_job(
        duplicate_groups, output_dir, "shared_ends", duplicates.END
    )
