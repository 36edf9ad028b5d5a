"""Metrics per DNA library: duplication rate, library complexity and insert size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import flags
from readloom.functions.validity import has_good_mapq
from readloom.operators import duplicates
from readloom.operators.mates import find_mate_pairs
from readloom.operators.ordering import with_histogram_median

# 2^14 HyperLogLog registers give a standard error below 1 percent.
_SKETCH_SIZE_LOG2 = 14
_BISECTION_STEPS = 100


def duplicate_metrics(read_keys: DataFrame) -> DataFrame:
    """Count pairs, single reads and their duplicates per library from the duplicate sets, without marking any reads."""
    return (
        duplicates.build_duplicate_sets(read_keys)
        .groupBy("library")
        .agg(
            F.expr("sum(if(is_pair, templates, 0)) AS pairs"),
            F.expr("sum(if(is_pair, 0, templates - claims)) AS singles"),
            F.expr("sum(if(is_pair, templates - 1, 0)) AS duplicate_pairs"),
            F.expr(
                "sum(if(is_pair, 0, templates - greatest(claims, 1))) AS duplicate_singles"
            ),
            F.expr("max(if(is_pair, templates, 0)) AS largest_set"),
        )
        .withColumn(
            "duplicate_rate",
            F.expr("(2 * duplicate_pairs + duplicate_singles) / (2 * pairs + singles)"),
        )
    )


def estimate_library_sizes(read_keys: DataFrame) -> DataFrame:
    """Estimate each library's number of distinct molecules from its duplication, and its yield at twice the depth.

    Sampling N pairs from X molecules yields X * (1 - exp(-N / X)) distinct ones on average. This increases with X,
    which lies between the observed distinct count and N squared, so X is found by bisection on a log scale.
    """

    def expected_distinct_sql(library_size: str, pair_count: str) -> str:
        return f"-{library_size} * expm1(-{pair_count} / {library_size})"

    midpoint = "sqrt(bounds[0] * bounds[1])"
    bisection_sql = f"""aggregate(
        sequence(1, {_BISECTION_STEPS}), array(double(distinct_pairs), pow(pairs, 2)),
        (bounds, step) -> if({expected_distinct_sql(midpoint, 'pairs')} < distinct_pairs,
                             array({midpoint}, bounds[1]), array(bounds[0], {midpoint})),
        bounds -> {midpoint})"""
    return (
        duplicates.build_paired_templates(read_keys)
        .groupBy(*duplicates.PAIR_ENDS)
        .agg(F.count("*").alias("pairs"))
        .groupBy("library")
        .agg(F.sum("pairs").alias("pairs"), F.count("*").alias("distinct_pairs"))
        .withColumn(
            "library_size", F.expr(f"if(distinct_pairs < pairs, {bisection_sql}, NULL)")
        )
        .withColumn(
            "distinct_if_doubled",
            F.expr(expected_distinct_sql("library_size", "2 * pairs")),
        )
    )


def approx_distinct_ends(read_keys: DataFrame) -> DataFrame:
    """Estimate duplication cheaply from a HyperLogLog sketch of the distinct read ends. Only sketches are shuffled."""
    sketch = F.hll_sketch_agg(
        F.xxhash64("contig", "five_prime", "is_reverse"), _SKETCH_SIZE_LOG2
    )
    return (
        read_keys.groupBy("library")
        .agg(
            F.count("*").alias("read_count"),
            F.hll_sketch_estimate(sketch).alias("distinct_ends"),
        )
        .withColumn(
            "distinct_ends", F.expr("greatest(1, least(distinct_ends, read_count))")
        )
        .withColumn("repeat_share", F.expr("1 - distinct_ends / read_count"))
    )


def compute_insert_size_metrics(read_keys: DataFrame) -> DataFrame:
    """Compute insert size statistics per library from a histogram of inward-facing pairs whose reads pass filtering."""
    read_keys = read_keys.withColumn(
        "passes", has_good_mapq() & flags.has_none(flags.UNUSABLE)
    )
    histogram = (
        find_mate_pairs(
            read_keys, "struct(is_reverse, contig, start_pos, end_pos, passes)"
        )
        .filter(
            "a.passes AND b.passes AND a.contig = b.contig AND NOT a.is_reverse AND b.is_reverse"
        )
        .selectExpr("library", "b.end_pos - a.start_pos AS size")
        .filter("size > 0")
        .groupBy("library", "size")
        .agg(F.count("*").alias("pairs"))
    )
    histogram = with_histogram_median(
        histogram, ["library"], "size", "pairs", "median_size"
    )
    histogram = histogram.withColumn("deviation", F.expr("abs(size - median_size)"))
    histogram = with_histogram_median(
        histogram, ["library"], "deviation", "pairs", "median_deviation"
    )
    return histogram.groupBy("library").agg(
        F.sum("pairs").alias("pairs"),
        F.min("size").alias("min_size"),
        F.min("median_size").alias("median_size"),
        F.max("size").alias("max_size"),
        F.expr("sum(double(size) * pairs) / sum(pairs) AS mean_size"),
        F.min("median_deviation").alias("median_deviation"),
    )
