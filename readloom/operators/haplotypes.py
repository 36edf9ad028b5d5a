"""Find the most likely haplotype pair for each active region.

Each region has a small, bounded number of haplotypes. They are joined onto every read, so any task can score any
read, and only the summed likelihoods are aggregated per region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions.genotypes import log_mean
from readloom.kernels.likelihoods import Model, score_haplotypes, ungapped
from readloom.operators.genome import with_reference_sequence
from readloom.operators.regions import REGION_KEY, region_reads
from readloom.operators.skew import salted_lookup, repartition_for_compute
from readloom.storage import materialize

MIN_SUPPORT = 2
MAX_ALTERNATIVE_HAPLOTYPES = 7
SCORE_TOLERANCE = 1e-6


def extract_spanning_segments(reads: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the bases and qualities within each region for every read that fully spans it."""
    return (
        region_reads(reads, regions)
        .filter("is_spanning")
        .select(*REGION_KEY, "aln_id", "region_seq", "region_qual")
    )


def find_candidate_haplotypes(
    segments: DataFrame,
    regions: DataFrame,
    fragments: DataFrame,
    max_alternatives: int = MAX_ALTERNATIVE_HAPLOTYPES,
) -> DataFrame:
    """Return each region's reference as ``hap_no`` 0, followed by the best-supported sequences in ``segments``."""
    observed = segments.selectExpr(
        *REGION_KEY, "region_seq AS hap_seq", "false AS is_reference"
    )
    reference = with_reference_sequence(
        regions, fragments, "region_start", "region_end", "hap_seq"
    )
    support_window = Window.partitionBy(*REGION_KEY).orderBy(
        F.desc("is_reference"), F.desc("support"), "hap_seq"
    )
    return (
        observed.unionByName(
            reference.selectExpr(*REGION_KEY, "hap_seq", "true AS is_reference")
        )
        .groupBy(*REGION_KEY, "hap_seq")
        .agg(
            F.expr("count_if(NOT is_reference) AS support"),
            F.expr("any(is_reference) AS is_reference"),
        )
        .filter(
            rf"is_reference OR (support >= {MIN_SUPPORT} AND hap_seq RLIKE r'\A[ACGT]++\z')"
        )
        .withColumn("place", F.row_number().over(support_window))
        .filter(f"place <= {max_alternatives + 1}")
        .selectExpr(*REGION_KEY, "place - 1 AS hap_no", "hap_seq", "support")
    )


def haplotype_likelihoods_column(model: Model) -> Column:
    """Return the log10 likelihood of ``region_seq``, given ``region_qual``, under each of ``haplotypes``."""
    score_udf = F.arrow_udf(
        lambda bases, quals, haplotypes: score_haplotypes(
            model, bases, quals, haplotypes
        ),
        "array<double>",
    )
    return score_udf("region_seq", "region_qual", "haplotypes")


def compute_read_likelihoods(
    segments: DataFrame, haplotypes: DataFrame, model: Model = ungapped
) -> DataFrame:
    """Compute ``likelihoods`` per region and spanning read: an array of log10 likelihoods indexed by ``hap_no``."""
    region_haplotypes = haplotypes.groupBy(*REGION_KEY).agg(
        F.expr(
            "sort_array(collect_list(struct(hap_no, hap_seq))).hap_seq AS haplotypes"
        )
    )
    region_haplotypes = materialize(region_haplotypes, "haplotypes")
    joined = salted_lookup(
        segments.filter("region_seq != ''"),
        region_haplotypes,
        segments.select(*REGION_KEY),
        "aln_id",
    )
    # Repartition first: reads are skewed across regions, and scoring costs far more than shuffling these short segments.
    return repartition_for_compute(joined, "aln_id").select(
        *REGION_KEY, "aln_id", haplotype_likelihoods_column(model).alias("likelihoods")
    )


def explode_likelihoods(likelihoods: DataFrame) -> DataFrame:
    """Explode the output of ``compute_read_likelihoods`` into one row per read and ``hap_no``."""
    # Use the outer variant: Spark inserts an empty-array filter before a plain explode, which would score every read twice.
    return likelihoods.selectExpr(
        *REGION_KEY,
        "aln_id",
        "posexplode_outer(likelihoods) AS (hap_no, log_likelihood)",
    )


def select_best_haplotype_pairs(likelihoods: DataFrame) -> DataFrame:
    """Select each region's maximum-likelihood diploid genotype, breaking near ties by the lowest haplotype numbers."""
    return (
        likelihoods.selectExpr(
            "*", "posexplode_outer(likelihoods) AS (hap_1, under_first)"
        )
        .selectExpr("*", "explode(sequence(hap_1, size(likelihoods) - 1)) AS hap_2")
        .groupBy(*REGION_KEY, "hap_1", "hap_2")
        .agg(
            F.expr(
                f"sum({log_mean('under_first', 'likelihoods[hap_2]')}) AS log_likelihood"
            ),
            F.expr("count(*) AS read_count"),
        )
        .groupBy(*REGION_KEY)
        .agg(
            F.expr(
                "collect_list(struct(hap_1, hap_2, log_likelihood, read_count)) AS pairs"
            ),
            F.expr(f"max(log_likelihood) - {SCORE_TOLERANCE} AS tie_limit"),
        )
        .selectExpr(
            *REGION_KEY,
            "array_min(filter(pairs, pair -> pair.log_likelihood >= tie_limit)) AS best",
        )
        .select(*REGION_KEY, "best.*")
    )
