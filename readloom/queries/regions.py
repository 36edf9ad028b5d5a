"""Queries for pileups, active regions and haplotypes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.kernels.likelihoods import Model, gapped, ungapped
from readloom.operators import assembly, haplotypes, pileup, regions
from readloom.operators.regions import REGION_KEY
from readloom.sources.dataset import Dataset
from readloom.storage import materialize


def _materialize_active_regions(dataset: Dataset) -> DataFrame:
    return materialize(
        regions.active_regions(dataset.trusted, dataset.fragments), "regions"
    )


def _get_segments_and_candidates(dataset: Dataset) -> tuple[DataFrame, DataFrame]:
    regions_df = _materialize_active_regions(dataset)
    segments = materialize(
        haplotypes.extract_spanning_segments(dataset.trusted, regions_df),
        "region-reads",
    )
    return segments, haplotypes.find_candidate_haplotypes(
        segments, regions_df, dataset.fragments
    )


def _get_read_likelihoods(dataset: Dataset, model: Model) -> DataFrame:
    return haplotypes.compute_read_likelihoods(
        *_get_segments_and_candidates(dataset), model
    )


def base_pileup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pileup with one row per passing read and reference position."""
    dataset = Dataset(spark, data_dir)
    return pileup.base_pileup(dataset.trusted, dataset.fragments)


def site_allele_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-quality bases by position and allele."""
    dataset = Dataset(spark, data_dir)
    return pileup.site_allele_counts(dataset.trusted, dataset.fragments)


def activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the non-reference evidence around each position."""
    dataset = Dataset(spark, data_dir)
    return regions.compute_activity_profile(dataset.trusted, dataset.fragments)


def active_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short regions with evidence of variation."""
    dataset = Dataset(spark, data_dir)
    return regions.active_regions(dataset.trusted, dataset.fragments)


def region_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active region's reads, clipped to the region boundaries."""
    dataset = Dataset(spark, data_dir)
    segments = regions.region_reads(
        dataset.trusted, _materialize_active_regions(dataset)
    )
    return segments.select(
        *REGION_KEY, "aln_id", "is_spanning", "region_seq", "region_qual"
    )


def haplotype_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference and best-supported alternate haplotypes for each active region."""
    _, candidates = _get_segments_and_candidates(Dataset(spark, data_dir))
    return candidates


def haplotype_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ungapped likelihood of each spanning read under each candidate haplotype."""
    return haplotypes.explode_likelihoods(
        _get_read_likelihoods(Dataset(spark, data_dir), ungapped)
    )


def haplotype_gapped_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the likelihood of each spanning read under each candidate haplotype, summed over all alignments."""
    return haplotypes.explode_likelihoods(
        _get_read_likelihoods(Dataset(spark, data_dir), gapped)
    )


def haplotype_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most likely haplotype pair for each active region."""
    return haplotypes.select_best_haplotype_pairs(
        _get_read_likelihoods(Dataset(spark, data_dir), ungapped)
    )


def assembled_haplotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locally assembled haplotypes and their variants for each locus, with the reference first."""
    dataset = Dataset(spark, data_dir)
    return (
        assembly.assembled_loci(dataset.trusted, dataset.fragments)
        .selectExpr("*", "posexplode(haplotypes) AS (hap_no, hap_seq)")
        .selectExpr(
            *REGION_KEY,
            "locus_start",
            "locus_end",
            "hap_no",
            "hap_seq",
            "changes[hap_no] AS variants",
        )
    )
