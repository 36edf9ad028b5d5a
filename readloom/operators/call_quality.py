"""Call set quality control: artefact annotations, variant metrics, assay concordance and contamination."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import alleles
from readloom.functions.alleles import VARIANT_KEY
from readloom.functions.genotypes import CALL_COLUMNS
from readloom.operators.calling import snp_call_sites
from readloom.operators.intervals import overlap_join
from readloom.operators.pileup import extract_passing_bases, base_measure_sql, total
from readloom.operators.skew import lookup

# Maps each filter name to the condition that fails a call, in reporting order.
HARD_FILTERS = {
    "low_qd": "qual_by_depth < 2",
    "low_mq": "rms_mapq < 40",
    "strand_bias": "strand_odds > 3",
}
QUALITY_THRESHOLDS = (30, 50, 100, 200, 400)

NEIGHBOURHOOD_RADIUS = 10
MIN_CLUSTER_SIZE = 3

MIN_MARKER_DEPTH = 10
MIN_MARKER_BASE_QUALITY = 20


def annotated_snp_calls(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Call SNPs and annotate them with per-site artefact metrics, using a single pileup for both."""

    def alt_mean_sql(measure: str) -> str:
        return f"{base_measure_sql(measure, 'alt_allele')} / alt_depth"

    return (
        snp_call_sites(
            reads, fragments, ["reverse", "mapq_squared", "quality", "irregular"]
        )
        # Add a pseudocount of 1 to each strand of each allele so the ratios are always defined.
        .selectExpr(
            "*",
            f"1 + {base_measure_sql('reverse', 'ref_allele')} AS ref_reverse",
            f"1 + {base_measure_sql('reverse', 'alt_allele')} AS alt_reverse",
            f"(2 + {base_measure_sql('count', 'ref_allele')} - ref_reverse) / ref_reverse AS ref_ratio",
            "2 + alt_depth - alt_reverse AS alt_forward",
            "alt_forward / alt_reverse AS alt_ratio",
        ).selectExpr(
            *CALL_COLUMNS,
            "call_qual / read_depth AS qual_by_depth",
            f"sqrt({total('mapq_squared')} / read_depth) AS rms_mapq",
            """ln(ref_ratio / alt_ratio + alt_ratio / ref_ratio) - abs(ln(ref_ratio)) + abs(ln(alt_ratio))
               AS strand_odds""",
            "alt_depth / read_depth AS alt_share",
            "abs(alt_forward - alt_reverse) / sqrt(alt_depth) AS alt_strand_skew",
            f"sqrt({alt_mean_sql('mapq_squared')}) AS alt_mapq",
            f"{alt_mean_sql('quality')} AS alt_quality",
            f"{alt_mean_sql('irregular')} AS alt_irregular_share",
            f"{total('irregular')} / read_depth AS irregular_share",
        )
    )


def with_hard_filters(annotated_calls: DataFrame) -> DataFrame:
    """Add a ``filters`` column with the names of the failed ``HARD_FILTERS``, or PASS if none fail."""
    failed_filters = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in HARD_FILTERS.items()
    )
    return annotated_calls.withColumn(
        "filters",
        F.expr(f"coalesce(nullif(concat_ws(';', {failed_filters}), ''), 'PASS')"),
    )


def snp_neighbourhoods(
    calls: DataFrame, radius: int = NEIGHBOURHOOD_RADIUS
) -> DataFrame:
    """Count the other calls within ``radius`` bases of each SNP call and flag suspect SNPs.

    Misaligned reads produce SNPs in clusters and next to indels.
    """
    snps = calls.filter(alleles.indel_length() == 0).select(*VARIANT_KEY)
    padded_calls = calls.select(
        "contig",
        (alleles.indel_length() > 0).alias("is_indel"),
        F.expr(f"greatest(pos - {radius}, 0) AS near_start"),
        F.expr(f"pos + length(ref_allele) + {radius} AS near_end"),
    )
    return (
        overlap_join(snps, ("pos", "pos + 1"), padded_calls, ("near_start", "near_end"))
        .groupBy(*VARIANT_KEY)
        .agg(
            F.expr("count_if(NOT is_indel) - 1 AS near_snps"),
            F.expr("count_if(is_indel) AS near_indels"),
        )
        .withColumn(
            "is_suspect",
            F.expr(f"near_snps + 1 >= {MIN_CLUSTER_SIZE} OR near_indels > 0"),
        )
    )


def call_set_metrics(annotated_calls: DataFrame) -> DataFrame:
    """Compute variant type counts, genotype counts and the Ti/Tv ratio per contig, for known and novel calls."""
    return annotated_calls.groupBy("contig", "is_known").agg(
        F.expr("count_if(length(ref_allele) = 1 AND length(alt_allele) = 1) AS snps"),
        F.expr("count_if(length(alt_allele) > length(ref_allele)) AS insertions"),
        F.expr("count_if(length(alt_allele) < length(ref_allele)) AS deletions"),
        F.count_if(alleles.is_transition()).alias("transitions"),
        F.expr("try_divide(transitions, snps - transitions) AS ti_tv"),
        F.expr("count_if(gt = '0/1') AS het_calls"),
        F.expr("count_if(gt = '1/1') AS hom_calls"),
    )


def compare_call_sets(first_calls: DataFrame, second_calls: DataFrame) -> DataFrame:
    """Count calls unique to each set, shared calls and shared calls with matching zygosity, per variant class."""

    def select_zygosity(calls: DataFrame, alias: str) -> DataFrame:
        return calls.selectExpr(*VARIANT_KEY, f"gt = '1/1' AS {alias}")

    return (
        select_zygosity(first_calls, "first_hom")
        .join(select_zygosity(second_calls, "second_hom"), VARIANT_KEY, "full")
        .groupBy(alleles.variant_class().alias("variant_class"))
        .agg(
            F.expr("count_if(second_hom IS NULL) AS only_first"),
            F.expr("count_if(first_hom IS NULL) AS only_second"),
            F.expr("count(first_hom, second_hom) AS shared"),
            F.expr("count_if(first_hom = second_hom) AS same_genotype"),
        )
    )


def similarity_to_samples(calls: DataFrame, cohort_calls: DataFrame) -> DataFrame:
    """Count each cohort sample's calls and those shared with the donor, with Jaccard similarity as ``likeness``."""
    donor_calls = calls.selectExpr(*VARIANT_KEY, "gt AS donor_gt")
    union_size = (
        F.col("sample_calls")
        + calls.select(F.count("*")).scalar()
        - F.col("shared_calls")
    )
    return (
        lookup(cohort_calls, donor_calls, VARIANT_KEY, "left")
        .groupBy("sample_name")
        .agg(
            F.expr("count(*) AS sample_calls"),
            F.expr("count(donor_gt) AS shared_calls"),
            F.expr("count_if(gt = donor_gt) AS same_genotype"),
        )
        .withColumn("likeness", F.col("shared_calls") / union_size)
    )


def assay_labels(assays: DataFrame) -> DataFrame:
    """Return the result of each variant's latest assay as ``label``, ignoring failed assays."""
    return (
        assays.filter("confirmed IS NOT NULL")
        .withColumns(alleles.uppercase_alleles())
        .groupBy(*VARIANT_KEY)
        .agg(F.expr("max_by(confirmed, struct(assayed_at, assay_id)) AS label"))
    )


def assay_concordance(
    calls: DataFrame, assays: DataFrame, thresholds: Sequence[int] = QUALITY_THRESHOLDS
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of calls against assay labels at each quality threshold."""

    def confusion_matrix_sql(threshold: int) -> str:
        is_called = f"coalesce(call_qual >= {threshold}, false)"
        return f"""named_struct('min_qual', {threshold},
            'true_pos', count_if(label AND {is_called}), 'false_pos', count_if(NOT label AND {is_called}),
            'false_neg', count_if(label AND NOT {is_called}), 'true_neg', count_if(NOT label AND NOT {is_called}))"""

    return (
        assay_labels(assays)
        .join(calls, VARIANT_KEY, "left")
        .agg(
            F.expr(
                f"array({', '.join(map(confusion_matrix_sql, thresholds))}) AS by_limit"
            )
        )
        .selectExpr("inline(by_limit)")
        .selectExpr(
            "*",
            "try_divide(true_pos, true_pos + false_pos) AS call_precision",
            "try_divide(true_pos, true_pos + false_neg) AS call_recall",
        )
    )


def lane_contamination(reads: DataFrame, snp_calls: DataFrame) -> DataFrame:
    """Compute each read group's reference base fraction at sites where nearly all reads support the alt allele."""
    markers = snp_calls.filter(
        f"read_depth >= {MIN_MARKER_DEPTH} AND 5 * alt_depth >= 4 * read_depth"
    )
    return (
        extract_passing_bases(reads, markers.select(*VARIANT_KEY), ["read_group"])
        .filter(f"quality >= {MIN_MARKER_BASE_QUALITY}")
        .groupBy("read_group")
        .agg(
            F.count_distinct("contig", "pos").alias("site_count"),
            F.expr("count_if(read_base = ref_allele) AS ref_bases"),
            F.expr("count_if(read_base = alt_allele) AS alt_bases"),
            F.expr(
                "count_if(read_base NOT IN (ref_allele, alt_allele)) AS other_bases"
            ),
        )
        .withColumn(
            "ref_share", F.expr("ref_bases / (ref_bases + alt_bases + other_bases)")
        )
    )
