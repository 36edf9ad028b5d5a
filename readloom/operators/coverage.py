"""Measure the depth and uniformity of reference coverage from passing reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions.arrays import cumulative_sum
from readloom.operators.alignments import aligned_blocks
from readloom.operators.genome import split_text_into_tiles
from readloom.operators.intervals import (
    MERGE_TILE_SIZE,
    split_at_tile_boundaries,
    merge_across_tiles,
    merge_within_tiles,
)
from readloom.operators.ordering import with_histogram_median
from readloom.operators.pileup import (
    SITE_KEY,
    aggregate_site_sums,
    compute_partial_site_sums,
    total,
)

DEPTH_LEVELS = (1, 10, 30)
DEPTH_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
WINDOW_LENGTH = 100
MAX_READS_PER_WINDOW = 40
MIN_CALLABLE_DEPTH = 8
MAX_CALLABLE_DEPTH = 100

# The rank error of an approximate quantile is at most the site count divided by this value.
_QUANTILE_ACCURACY = 2000


def _depth_runs_per_tile(reads: DataFrame, target_intervals: DataFrame) -> DataFrame:
    """Compute runs of constant depth per tile within the disjoint ``target_intervals`` (block_start, block_end).

    Each interval contributes +1 at its start and -1 at its end. These deltas are pre-aggregated before the
    shuffle, and intervals are split at tile boundaries, so each tile's running sum is independent of the others.
    """
    block_columns = ["contig", "tile", "block_start", "block_end"]
    read_blocks = aligned_blocks(reads, MERGE_TILE_SIZE).selectExpr(
        *block_columns, "1 AS reads", "0 AS inside"
    )
    target_blocks = split_at_tile_boundaries(
        target_intervals, "block_start", "block_end", MERGE_TILE_SIZE
    )
    tile_window = Window.partitionBy("contig", "tile").orderBy("pos")
    cumulative_window = tile_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        read_blocks.unionByName(
            target_blocks.selectExpr(*block_columns, "0 AS reads", "1 AS inside")
        )
        .selectExpr("*", "stack(2, block_start, 1, block_end, -1) AS (pos, sign)")
        .groupBy("contig", "tile", "pos")
        .agg(
            F.expr("sum(sign * reads) AS reads"), F.expr("sum(sign * inside) AS inside")
        )
        .filter("reads != 0 OR inside != 0")
        .select(
            "contig",
            "tile",
            F.col("pos").alias("run_start"),
            F.lead("pos").over(tile_window).alias("run_end"),
            F.sum("reads").over(cumulative_window).alias("read_depth"),
            F.sum("inside").over(cumulative_window).alias("inside"),
        )
        .filter("inside > 0")
        .drop("inside")
    )


def coverage_runs(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Split each contig into maximal runs of constant ``read_depth``, including zero-depth runs."""
    contigs = fragments.filter("frag_start = 0").selectExpr(
        "contig", "0L AS block_start", "contig_length AS block_end"
    )
    runs = merge_across_tiles(
        _depth_runs_per_tile(reads, contigs), ["contig", "read_depth"]
    )
    return runs.select("contig", "run_start", "run_end", "read_depth")


def _reference_intervals(fragments: DataFrame) -> DataFrame:
    """Split the reference into intervals of A/C/G/T bases (``is_known``) and intervals of ambiguous bases."""
    intervals_sql = f"""zip_with(
        texts,
        {cumulative_sum("transform(texts, text -> bigint(length(text)))")},
        (text, reached) -> named_struct(
            'block_start', frag_start + reached - length(text),
            'block_end', frag_start + reached,
            'is_known', text RLIKE '^[ACGTacgt]'))"""
    runs = fragments.selectExpr(
        "contig",
        "frag_start",
        "regexp_extract_all(seq, '(?i)[ACGT]++|[^ACGT]++', 0) AS texts",
    )
    return runs.selectExpr("contig", f"inline({intervals_sql})")


def coverage_summary(
    reads: DataFrame, fragments: DataFrame, thresholds: Sequence[int] = DEPTH_LEVELS
) -> DataFrame:
    """Compute exact depth statistics over each contig's A/C/G/T positions using a histogram."""
    histogram = (
        _depth_runs_per_tile(reads, _reference_intervals(fragments).filter("is_known"))
        .groupBy("contig", "read_depth")
        .agg(F.expr("sum(run_end - run_start) AS sites"))
    )
    histogram = with_histogram_median(
        histogram, ["contig"], "read_depth", "sites", "median_depth"
    )
    return histogram.groupBy("contig").agg(
        F.expr("sum(sites) AS site_count"),
        F.expr("sum(sites * read_depth) / sum(sites) AS mean_depth"),
        F.expr("min(median_depth) AS median_depth"),
        F.expr("max(read_depth) AS max_depth"),
        *(
            F.expr(
                f"sum(if(read_depth >= {threshold}, sites, 0)) AS sites_{threshold}x"
            )
            for threshold in thresholds
        ),
    )


def callable_regions(
    reads: DataFrame,
    fragments: DataFrame,
    min_depth: int = MIN_CALLABLE_DEPTH,
    max_depth: int = MAX_CALLABLE_DEPTH,
) -> DataFrame:
    """Split each contig into maximal regions by ``status``: unknown_base, uncovered, shallow, callable or too_deep.

    The absence of a call implies that the donor matches the reference only within callable regions.
    """
    intervals = _reference_intervals(fragments)
    status_sql = f"""CASE WHEN read_depth = 0 THEN 'uncovered' WHEN read_depth < {min_depth} THEN 'shallow'
                        WHEN read_depth <= {max_depth} THEN 'callable' ELSE 'too_deep' END"""
    known_runs = _depth_runs_per_tile(reads, intervals.filter("is_known")).withColumn(
        "status", F.expr(status_sql)
    )
    unknown_runs = split_at_tile_boundaries(
        intervals.filter("NOT is_known"), "block_start", "block_end", MERGE_TILE_SIZE
    ).selectExpr(
        "contig",
        "tile",
        "block_start AS run_start",
        "block_end AS run_end",
        "'unknown_base' AS status",
    )
    group_keys = ["contig", "status"]
    regions = merge_across_tiles(
        merge_within_tiles(
            known_runs.drop("read_depth").unionByName(unknown_runs), group_keys
        ),
        group_keys,
    )
    return regions.selectExpr(
        "contig", "run_start AS region_start", "run_end AS region_end", "status"
    )


def depth_quantiles(
    reads: DataFrame,
    fragments: DataFrame,
    percentiles: Sequence[int] = DEPTH_PERCENTILES,
) -> DataFrame:
    """Compute approximate quantiles of passing-base depth per contig, excluding positions with no passing bases."""
    depths = aggregate_site_sums(
        compute_partial_site_sums(reads, fragments).selectExpr(
            *SITE_KEY, f"{total('count')} AS read_depth"
        )
    )
    approx_quantiles = F.percentile_approx(
        "read_depth", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        depths.groupBy("contig")
        .agg(F.count("*").alias("site_count"), approx_quantiles.alias("estimates"))
        .selectExpr("*", "posexplode(estimates) AS (place, read_depth)")
        .select(
            "contig",
            F.lit(list(percentiles))[F.col("place")].alias("pct"),
            "site_count",
            "read_depth",
        )
    )


def gc_bias(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Compute read starts per reference window by GC content, relative to the mean across windows."""
    base_counts = split_text_into_tiles(
        fragments.select("contig", "frag_start", "seq"),
        "frag_start",
        "seq",
        WINDOW_LENGTH,
    ).selectExpr(
        "contig",
        "tile",
        "length(regexp_replace(seq, '[^ACGTacgt]++', '')) AS known",
        "length(regexp_replace(seq, '[^GCgc]++', '')) AS gc",
    )
    read_starts = reads.selectExpr(
        "contig", f"start_pos div {WINDOW_LENGTH} AS tile", "true AS is_read"
    )
    return (
        base_counts.unionByName(read_starts, allowMissingColumns=True)
        .groupBy("contig", "tile")
        .agg(
            F.expr("sum(known) AS known"),
            F.expr("int(sum(gc)) AS gc_percent"),
            F.expr("count(is_read) AS read_starts"),
        )
        .filter(f"known = {WINDOW_LENGTH}")
        .groupBy("gc_percent")
        .agg(
            F.count("*").alias("window_count"),
            F.sum("read_starts").alias("read_starts"),
        )
        # There is at most one row per GC percentage, so it is safe to collect them alongside the global average.
        .agg(
            F.expr("collect_list(struct(*)) AS levels"),
            F.expr("sum(read_starts) / sum(window_count) AS average"),
        )
        .selectExpr("inline(levels)", "average")
        .withColumn(
            "relative_coverage",
            F.expr("try_divide(read_starts / window_count, average)"),
        )
        .drop("average")
    )


def downsample(
    reads: DataFrame,
    max_reads: int = MAX_READS_PER_WINDOW,
    window_size: int = WINDOW_LENGTH,
) -> DataFrame:
    """Sample up to ``max_reads`` reads per start-position window by ID hash. ``window_reads`` is the original count.

    Spark applies the limit in each task before the shuffle, so no task has to collect a whole high-depth window.
    """
    binned_reads = reads.withColumn(
        "window_start", F.expr(f"start_pos - start_pos % {window_size}")
    )
    rank_window = Window.partitionBy("contig", "window_start").orderBy(
        F.expr("md5(string(aln_id))")
    )
    sampled_reads = (
        binned_reads.withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {max_reads}")
        .drop("place")
    )
    read_counts = binned_reads.groupBy("contig", "window_start").agg(
        F.count("*").alias("window_reads")
    )
    return sampled_reads.join(read_counts, ["contig", "window_start"])
