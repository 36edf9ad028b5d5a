"""Queries for observed and known indels and for each stage of indel realignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.operators import indels, mates, realignment
from readloom.operators.filtering import with_validity_flag
from readloom.operators.realignment import TARGET_KEY, RealignOptions
from readloom.sources.dataset import Dataset
from readloom.storage import materialize

_ALIGNMENT_COLUMNS = ["aln_id", "start_pos", "end_pos", "cigar", "is_realigned"]


def _get_target_alleles(
    dataset: Dataset, known_indels: DataFrame | None = None
) -> DataFrame:
    return realignment.find_target_alleles(
        indels.extract_read_indels(dataset.trusted), dataset.fragments, known_indels
    )


def _get_target_windows(
    dataset: Dataset, known_indels: DataFrame | None = None
) -> DataFrame:
    return realignment.build_target_windows(
        _get_target_alleles(dataset, known_indels), dataset.fragments
    )


def _get_read_scores(dataset: Dataset) -> DataFrame:
    windows = materialize(_get_target_windows(dataset), "targets")
    return realignment.score_reads(
        realignment.select_scorable_reads(dataset.trusted, windows)
    )


def indel_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insertion and deletion in the passing reads, left-aligned."""
    dataset = Dataset(spark, data_dir)
    evidence = indels.collect_indel_evidence(dataset.trusted, dataset.fragments)
    return evidence.select(
        "aln_id", "op_no", "contig", "raw_pos", "pos", "ref_allele", "alt_allele"
    )


def known_indel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the known indel files into one normalized, deduplicated catalog."""
    dataset = Dataset(spark, data_dir)
    return indels.known_indel_catalog(dataset.table("known_indels"), dataset.fragments)


def indel_left_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the left-aligned CIGAR of each read that has a single indel."""
    dataset = Dataset(spark, data_dir)
    return indels.left_align(dataset.reads, dataset.fragments)


def realign_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the target intervals for realignment."""
    return realignment.targets(_get_target_alleles(Dataset(spark, data_dir)))


def realign_read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each read to the single target it is scored against."""
    assigned_reads = realignment.assign_to_targets(
        Dataset(spark, data_dir).trusted, realign_targets(spark, data_dir)
    )
    return assigned_reads.select(
        "aln_id", *TARGET_KEY, "target_end", "overlapped_targets"
    )


def realign_consensuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build consensus sequences from each target's best-supported observed indels."""
    return realignment.build_consensuses(_get_target_windows(Dataset(spark, data_dir)))


def realign_known_consensuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build consensus sequences from each target's known indels."""
    dataset = Dataset(spark, data_dir)
    return realignment.build_consensuses(
        _get_target_windows(dataset, dataset.table("known_indels"))
    )


def realign_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each read against the reference and each consensus of its target."""
    scores = _get_read_scores(Dataset(spark, data_dir))
    return scores.select(
        "aln_id",
        "consensus_no",
        *TARGET_KEY,
        "ref_score",
        "consensus_score",
        "consensus_offset",
    )


def realign_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each target's best indel and flag whether it meets the realignment threshold."""
    return realignment.select_best_consensuses(
        _get_read_scores(Dataset(spark, data_dir))
    )


def realign_reads(
    spark: SparkSession, data_dir: str, options: RealignOptions = RealignOptions()
) -> DataFrame:
    """Return all alignments after realignment around the indels observed in the reads."""
    dataset = Dataset(spark, data_dir)
    return realignment.realign(
        dataset.reads, dataset.fragments, options=options
    ).select(*_ALIGNMENT_COLUMNS)


def realign_reads_known(
    spark: SparkSession, data_dir: str, options: RealignOptions = RealignOptions()
) -> DataFrame:
    """Return all alignments after realignment around known indels."""
    dataset = Dataset(spark, data_dir)
    return realignment.realign(
        dataset.reads, dataset.fragments, dataset.table("known_indels"), options
    ).select(*_ALIGNMENT_COLUMNS)


def mate_field_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each record's mate fields after realignment around known indels."""
    dataset = Dataset(spark, data_dir)
    realigned_reads = realignment.realign(
        dataset.reads, dataset.fragments, dataset.table("known_indels")
    )
    alignments = materialize(
        with_validity_flag(realigned_reads).drop("cigar", "seq", "qual", "tags"),
        "realigned",
    )
    return mates.repair_mate_fields(alignments).select(
        "aln_id", "flags", "mate_contig", "mate_start", "is_repaired"
    )
