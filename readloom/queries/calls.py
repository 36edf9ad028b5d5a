"""Queries for variant calling, genotyping, call quality and archived calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.functions.alleles import VARIANT_KEY
from readloom.operators import call_quality, calling, known_sites, learning
from readloom.operators.assembly import assembled_calls
from readloom.operators.phasing import phase_sites
from readloom.plans import call_store
from readloom.sources.dataset import Dataset
from readloom.storage import materialize, create_scratch_folder, run_concurrently

HELD_OUT_CALLS = "pos % 4 = 0"
ARCHIVE_BATCHES = 3


def _materialize_calls(dataset: Dataset) -> DataFrame:
    return materialize(
        calling.variant_calls(dataset.trusted, dataset.fragments), "calls"
    )


def snp_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call and genotype SNPs."""
    dataset = Dataset(spark, data_dir)
    return calling.snp_calls(dataset.trusted, dataset.fragments)


def indel_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call and genotype insertions and deletions."""
    dataset = Dataset(spark, data_dir)
    return calling.indel_calls(dataset.trusted, dataset.fragments)


def calls_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate all calls with their catalog identifier and population frequency, where available."""
    dataset = Dataset(spark, data_dir)
    calls = calling.variant_calls(dataset.trusted, dataset.fragments).select(
        *VARIANT_KEY, "gt"
    )
    return known_sites.annotate(calls, dataset.table("known_snps"))


def call_set_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize variant types per contig, separately for known and novel calls."""
    return call_quality.call_set_metrics(calls_known_ids(spark, data_dir))


def caller_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concordance between the pileup and assembly callers to show what the slower caller adds."""
    dataset = Dataset(spark, data_dir)
    pileup_calls, assembly_calls = run_concurrently(
        spark,
        lambda: calling.variant_calls(dataset.trusted, dataset.fragments),
        lambda: assembled_calls(dataset.trusted, dataset.fragments),
    )
    concordance = call_quality.compare_call_sets(pileup_calls, assembly_calls)
    return concordance.withColumnsRenamed(
        {"only_first": "only_pileup", "only_second": "only_assembly"}
    )


def known_sites_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each catalog's variants by type and agreement with the reference to detect genome build mismatches."""
    dataset = Dataset(spark, data_dir)
    return known_sites.audit(
        dataset.table("known_snps").unionByName(dataset.table("known_indels")),
        dataset.fragments,
    )


def known_site_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genotype every known SNP site."""
    dataset = Dataset(spark, data_dir)
    return calling.genotype_known_sites(
        dataset.trusted, dataset.fragments, dataset.table("known_snps")
    )


def reference_confidence_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group covered non-variant positions into blocks of equal reference confidence."""
    dataset = Dataset(spark, data_dir)
    return calling.reference_confidence_blocks(dataset.trusted, dataset.fragments)


def het_site_phasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase heterozygous SNPs into haplotype blocks."""
    return phase_sites(Dataset(spark, data_dir).trusted, snp_calls(spark, data_dir))


def snp_hard_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate SNP calls with artefact metrics and the hard filters they fail."""
    dataset = Dataset(spark, data_dir)
    filtered = call_quality.with_hard_filters(
        call_quality.annotated_snp_calls(dataset.trusted, dataset.fragments)
    )
    return filtered.select(
        "contig",
        "pos",
        "alt_allele",
        "qual_by_depth",
        "rms_mapq",
        "strand_odds",
        "filters",
    )


def snp_cluster_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate SNP calls with nearby calls. SNPs in a cluster or near an indel may be artefacts."""
    return call_quality.snp_neighbourhoods(_materialize_calls(Dataset(spark, data_dir)))


def sample_swap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the similarity of the donor's calls to each archived sample to detect sample swaps or duplicates."""
    dataset = Dataset(spark, data_dir)
    archived_calls = call_store.filter_current_calls(
        call_store.get_latest_call_records(dataset.table("archived_calls"))
    )
    return call_quality.similarity_to_samples(
        _materialize_calls(dataset), archived_calls
    )


def call_assay_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concordance between SNP calls and laboratory assays at several quality thresholds."""
    return call_quality.assay_concordance(
        snp_calls(spark, data_dir), Dataset(spark, data_dir).table("site_assays")
    )


def lane_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate contamination per read group from the fraction of reference bases at homozygous alternate sites."""
    markers = materialize(snp_calls(spark, data_dir), "calls")
    return call_quality.lane_contamination(Dataset(spark, data_dir).trusted, markers)


def learned_call_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each SNP call is a true positive, training on assay labels outside the holdout set."""
    dataset = Dataset(spark, data_dir)
    labelled = (
        call_quality.annotated_snp_calls(dataset.trusted, dataset.fragments)
        .join(
            call_quality.assay_labels(dataset.table("site_assays")), VARIANT_KEY, "left"
        )
        .withColumn("is_held_out", F.expr(HELD_OUT_CALLS))
    )
    scored = learning.score_by_logistic_regression(
        materialize(labelled, "calls"), is_training=~F.col("is_held_out")
    )
    return scored.select("contig", "pos", "alt_allele", "label", "is_held_out", "score")


def learned_call_tranches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score SNP calls by similarity to the calls at known SNPs and assign them to sensitivity tranches."""
    dataset = Dataset(spark, data_dir)
    annotated = call_quality.annotated_snp_calls(dataset.trusted, dataset.fragments)
    calls = materialize(
        known_sites.annotate(annotated, dataset.table("known_snps")), "calls"
    )
    is_known = F.col("is_known")
    scored = learning.score_by_mahalanobis_distance(calls, is_known).select(
        "contig", "pos", "alt_allele", "is_known", "score"
    )
    return learning.with_tranches(scored, is_known)


def call_store_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = ARCHIVE_BATCHES
) -> DataFrame:
    """Upsert all archived calls into a call store in out-of-order batches and return the current calls."""
    archived_calls = Dataset(spark, data_dir).table("archived_calls")
    store = call_store.open_call_store(
        spark, create_scratch_folder(spark, "call-store")
    )
    for batch_id in range(num_batches):
        call_store.upsert_calls(
            store,
            archived_calls.filter(
                f"pmod(xxhash64(call_id), {num_batches}) = {batch_id}"
            ),
        )
    return call_store.filter_current_calls(store.read())


def cohort_allele_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's carriers and allele frequency from the current calls of all archived samples."""
    archived_calls = Dataset(spark, data_dir).table("archived_calls")
    return call_store.compute_cohort_allele_counts(
        call_store.filter_current_calls(
            call_store.get_latest_call_records(archived_calls)
        ),
        archived_calls,
    )
