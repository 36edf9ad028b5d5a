"""Call and genotype variants. All functions take ``trusted_reads`` and skip the malformed ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import alleles, genotypes
from readloom.functions.alleles import VARIANT_KEY
from readloom.functions.genotypes import CALL_COLUMNS, DEFAULT_MIN_CALL_QUAL
from readloom.kernels.bases import LETTERS
from readloom.operators import pileup
from readloom.operators.filtering import filter_valid_reads
from readloom.operators.genome import (
    REFERENCE_TILE_SIZE,
    build_reference_tiles,
    tile_slice_sql,
)
from readloom.operators.indels import DEFAULT_MAX_INDEL_SIZE, collect_indel_evidence
from readloom.operators.intervals import (
    merge_across_tiles,
    merge_within_tiles,
    overlap_join_reads,
)
from readloom.operators.pileup import get_base_columns, base_measure_sql, total
from readloom.operators.skew import ROWS_PER_SLICE, lookup
from readloom.storage import materialize, run_concurrently

DEFAULT_INDEL_ERROR_RATE = 0.001
LIKELIHOOD_MEASURES = ["hom", "het"]

# The confidences at which a site moves from the low band to the medium one, and on to the high one.
MEDIUM_CONFIDENCE = 20
HIGH_CONFIDENCE = 50

_SPANS_INDEL = "start_pos <= pos AND end_pos > pos + length(ref_allele)"


def with_snp_genotypes(sites: DataFrame) -> DataFrame:
    """Add the call columns to site sums. ``alt_allele`` is the most frequent other letter, seen or not."""
    rivals = [
        f"if(ref_base = '{letter}', -1, {count})"
        for letter, count in zip(LETTERS, get_base_columns("count"))
    ]
    alt_allele = " ".join(
        f"WHEN {rival} THEN '{letter}'" for letter, rival in zip(LETTERS, rivals)
    )
    return (
        sites.selectExpr(
            "*",
            "ref_base AS ref_allele",
            f"{total('count')} AS read_depth",
            f"greatest({', '.join(rivals)}) AS alt_depth",
        )
        # A generator is evaluated once per row; a plain column would be copied into every filter that uses it.
        .selectExpr(
            "*", f"explode(array(CASE alt_depth {alt_allele} END)) AS alt_allele"
        )
        .selectExpr(
            "*",
            f"{base_measure_sql('hom', 'ref_base')} AS hom_ref",
            f"{base_measure_sql('het', 'ref_base')} + {base_measure_sql('het', 'alt_allele')} AS het",
            f"{base_measure_sql('hom', 'alt_allele')} AS hom_alt",
        )
        .withColumns(genotypes.variant_genotype())
    )


def is_snp_call(min_call_qual: float = DEFAULT_MIN_CALL_QUAL) -> str:
    """SQL that tells whether a row of ``with_snp_genotypes`` is a call."""
    return f"(alt_depth > 0 AND call_qual >= {float(min_call_qual)}D)"


def snp_call_sites(
    reads: DataFrame,
    fragments: DataFrame,
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
    min_call_qual: float = DEFAULT_MIN_CALL_QUAL,
    reads_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """SNP calls together with their site sums, for the likelihoods and any further ``measures``.

    Hopeless sites are dropped where they are counted, so only likely calls and crowded tiles are shuffled again.
    """
    measures = [*LIKELIHOOD_MEASURES, *measures]
    partial = pileup.compute_partial_site_sums(
        reads, fragments, measures, by, min_call_qual, reads_per_slice
    )
    return with_snp_genotypes(pileup.aggregate_site_sums(partial, by)).filter(
        is_snp_call(min_call_qual)
    )


def snp_calls(
    reads: DataFrame, fragments: DataFrame, min_call_qual: float = DEFAULT_MIN_CALL_QUAL
) -> DataFrame:
    """One row per position where a genotype with another base beats the reference by ``min_call_qual``."""
    return snp_call_sites(reads, fragments, min_call_qual=min_call_qual).select(
        *CALL_COLUMNS
    )


def indel_calls(
    reads: DataFrame,
    fragments: DataFrame,
    min_call_qual: float = DEFAULT_MIN_CALL_QUAL,
    max_indel_size: int = DEFAULT_MAX_INDEL_SIZE,
    error_rate: float = DEFAULT_INDEL_ERROR_RATE,
) -> DataFrame:
    """One row per position whose best-supported indel is called; other reads across it count for the reference."""
    sites = materialize(
        _best_indels(collect_indel_evidence(reads, fragments, max_indel_size)),
        "indel-sites",
    )
    spans = filter_valid_reads(reads).select("aln_id", "contig", "start_pos", "end_pos")
    spanning = overlap_join_reads(
        spans, sites, ("pos", "pos + 1"), unchecked=reads
    ).filter(_SPANS_INDEL)
    right, wrong, either = (
        f"{math.log10(chance)!r}D" for chance in (1 - error_rate, error_rate, 0.5)
    )
    return (
        spanning.selectExpr(*VARIANT_KEY, "alt_depth", "1L AS reads")
        .unionByName(
            sites.selectExpr(*VARIANT_KEY, "alt_depth", "not_spanning AS reads")
        )
        .groupBy(*VARIANT_KEY, "alt_depth")
        .agg(F.expr("sum(reads) AS read_depth"))
        .selectExpr(
            "*",
            f"alt_depth * {wrong} + (read_depth - alt_depth) * {right} AS hom_ref",
            f"read_depth * {either} AS het",
            f"alt_depth * {right} + (read_depth - alt_depth) * {wrong} AS hom_alt",
        )
        .withColumns(genotypes.variant_genotype())
        .filter(f"call_qual >= {float(min_call_qual)}D")
        .select(*CALL_COLUMNS)
    )


def _best_indels(evidence: DataFrame) -> DataFrame:
    """Per position, the indel that most reads show: their number, and how many of them are ``not_spanning``."""
    return (
        evidence.selectExpr(*VARIANT_KEY, "aln_id", f"{_SPANS_INDEL} AS spans")
        .distinct()
        .groupBy(*VARIANT_KEY)
        .agg(
            F.expr("count(*) AS alt_depth"),
            F.expr("count_if(NOT spans) AS not_spanning"),
        )
        .groupBy("contig", "pos")
        .agg(
            F.expr(
                "min(struct(-alt_depth AS rank, ref_allele, alt_allele, alt_depth, not_spanning)) AS best"
            )
        )
        .selectExpr("contig", "pos", "best.* EXCEPT (rank)")
    )


def variant_calls(
    reads: DataFrame,
    fragments: DataFrame,
    min_call_qual: float = DEFAULT_MIN_CALL_QUAL,
    max_indel_size: int = DEFAULT_MAX_INDEL_SIZE,
) -> DataFrame:
    """SNP and indel calls together. The many short steps of the indels run alongside the one long pileup."""
    snps, indels = run_concurrently(
        reads.sparkSession,
        lambda: materialize(snp_calls(reads, fragments, min_call_qual), "snp-calls"),
        lambda: indel_calls(reads, fragments, min_call_qual, max_indel_size),
    )
    return snps.unionByName(indels)


def snps_on_reference(known: DataFrame, fragments: DataFrame) -> DataFrame:
    """The distinct SNPs of a catalog whose ref_allele is the reference base."""
    snps = (
        known.select(*VARIANT_KEY)
        .withColumns(alleles.uppercase_alleles())
        .filter(alleles.variant_class() == "snp")
    )
    snps = (
        snps.filter("pos >= 0")
        .distinct()
        .withColumn("tile", F.expr(f"pos div {REFERENCE_TILE_SIZE}"))
    )
    return (
        lookup(snps, build_reference_tiles(fragments), ["contig", "tile"])
        .filter(f"ref_allele = {tile_slice_sql('pos', 'pos + 1')}")
        .select(*VARIANT_KEY)
    )


def allele_evidence(
    reads: DataFrame, snps: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Per SNP that the reads cover, the depth of both alleles and the three genotype likelihoods."""
    bases = pileup.extract_passing_bases(reads, snps.select(*VARIANT_KEY), by).filter(
        "read_base IN (ref_allele, alt_allele)"
    )
    weighted = bases.withColumns(
        {"hom": genotypes.hom_weight("quality"), "het": genotypes.het_weight("quality")}
    )
    return weighted.groupBy(*VARIANT_KEY, *by).agg(
        F.expr("count_if(read_base = ref_allele) AS ref_depth"),
        F.expr("count_if(read_base = alt_allele) AS alt_depth"),
        F.expr("sum(if(read_base = ref_allele, hom, 0)) AS hom_ref"),
        F.expr("sum(het) AS het"),
        F.expr("sum(if(read_base = alt_allele, hom, 0)) AS hom_alt"),
    )


def genotype_from_evidence(wanted: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add ref_depth, alt_depth, gt and gt_qual to every ``wanted`` key; without evidence the genotype is ./."""
    return (
        wanted.join(evidence, wanted.columns, "left")
        .fillna(0, ["ref_depth", "alt_depth"])
        .withColumns(genotypes.most_likely_genotype("ref_depth + alt_depth > 0"))
        .select(*wanted.columns, "ref_depth", "alt_depth", "gt", "gt_qual")
    )


def genotype_known_sites(
    reads: DataFrame, fragments: DataFrame, known: DataFrame
) -> DataFrame:
    """The genotype at every SNP of a catalog, also where the reads match the reference or are absent."""
    snps = materialize(snps_on_reference(known, fragments), "known-snps")
    return genotype_from_evidence(snps, allele_evidence(reads, snps))


def reference_confidence_blocks(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Runs of covered positions without a call, by how sure it is that they match the reference."""
    partial = pileup.compute_partial_site_sums(reads, fragments, LIKELIHOOD_MEASURES)
    indels = indel_calls(reads, fragments).selectExpr(
        "contig", "pos", "true AS has_indel"
    )
    sums = [
        column
        for measure in ["count", *LIKELIHOOD_MEASURES]
        for column in get_base_columns(measure)
    ]
    sites = pileup.aggregate_sites_by_tile(
        partial.unionByName(indels, allowMissingColumns=True),
        *(F.expr(f"sum({column}) AS {column}") for column in sums),
        # Aggregating the letter as a number keeps this a hash aggregation.
        F.expr("char(max(ascii(ref_base))) AS ref_base"),
        F.expr("count(has_indel) AS indel_calls"),
    )
    uncalled = (
        with_snp_genotypes(sites.filter("indel_calls = 0"))
        .filter(f"NOT {is_snp_call()}")
        .selectExpr(
            "contig",
            "tile",
            "pos AS run_start",
            "pos + 1 AS run_end",
            "read_depth",
            f"10 * (hom_ref - {total('het')}) AS confidence",
            f"""CASE WHEN confidence < {MEDIUM_CONFIDENCE} THEN 'low'
                     WHEN confidence < {HIGH_CONFIDENCE} THEN 'medium' ELSE 'high' END AS band""",
        )
    )
    by = ["contig", "band"]
    runs = merge_within_tiles(uncalled, by, F.expr("min(read_depth) AS min_depth"))
    blocks = merge_across_tiles(
        runs, by, F.expr("min(min_depth) AS min_depth"), width=pileup.WINDOW_TILE_SIZE
    )
    return blocks.selectExpr(
        "contig",
        "run_start AS block_start",
        "run_end AS block_end",
        "band",
        "min_depth",
    )
