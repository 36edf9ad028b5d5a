"""Detect active regions: short genomic intervals where the trusted reads differ from the reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions import cigar
from readloom.functions.text import piece
from readloom.kernels.pileup import ActivityRule
from readloom.operators.calling import LIKELIHOOD_MEASURES
from readloom.operators.filtering import filter_valid_reads
from readloom.operators.genome import get_contig_lengths
from readloom.operators.indels import collect_indel_evidence
from readloom.operators.intervals import (
    MERGE_TILE_SIZE,
    Span,
    split_at_tile_boundaries,
    link_across_tiles,
    merge_within_tiles,
    overlap_join_reads,
)
from readloom.operators.pileup import (
    WINDOW_TILE_SIZE,
    aggregate_sites_by_tile,
    base_measure_sql,
    compute_partial_site_sums,
    total,
)
from readloom.operators.skew import lookup
from readloom.storage import materialize

SMOOTHING_RADIUS = 5
# A site is active if its smoothing window has more than one mismatch or indel per this many bases.
BASES_PER_EVIDENCE = 40
REGION_PADDING = 10
MAX_REGION_LENGTH = 60

REGION_KEY = ["contig", "region_start"]


def compute_activity_profile(
    reads: DataFrame,
    fragments: DataFrame,
    indels: DataFrame | None = None,
    radius: int = SMOOTHING_RADIUS,
) -> DataFrame:
    """Compute ``evidence`` (mismatches plus indels) and its windowed rate at each position with high-quality bases.

    Sites near a tile boundary are replicated to the adjacent tile, so the window can be partitioned by tile.
    Pass ``indels`` to reuse the result of ``collect_indel_evidence`` for these reads.
    """
    indels = collect_indel_evidence(reads, fragments) if indels is None else indels
    return _build_profile(
        compute_partial_site_sums(reads, fragments).withColumn(
            "may_be_active", F.lit(True)
        ),
        _count_indels_per_site(indels),
        radius,
    )


def find_active_and_callable_sites(
    reads: DataFrame, fragments: DataFrame, indels: DataFrame, min_call_qual: float
) -> tuple[DataFrame, DataFrame]:
    """Return the active rows of ``compute_activity_profile`` and the partial sums at candidate SNP sites.

    Both come from a single pileup, which prunes inactive intervals as it counts them. ``indels`` is the result of
    ``collect_indel_evidence`` for these reads.
    """
    indel_counts = materialize(_count_indels_per_site(indels), "gaps")
    rule = ActivityRule(SMOOTHING_RADIUS, BASES_PER_EVIDENCE)
    site_sums = compute_partial_site_sums(
        reads,
        fragments,
        LIKELIHOOD_MEASURES,
        min_call_qual=min_call_qual,
        activity=rule,
        marked_sites=indel_counts,
    )
    site_sums = materialize(site_sums, "site-sums")
    callable_sums = site_sums.filter("may_be_called").drop(
        "may_be_called", "may_be_active"
    )
    return (
        _build_profile(site_sums, indel_counts, rule.radius).filter("is_active"),
        callable_sums,
    )


def _count_indels_per_site(indels: DataFrame) -> DataFrame:
    return indels.groupBy("contig", "pos").agg(F.count("*").alias("evidence"))


def _build_profile(
    site_sums: DataFrame, indel_counts: DataFrame, radius: int
) -> DataFrame:
    """Build the activity profile for ``may_be_active`` sites. The partial ``site_sums`` must also cover their neighbours."""
    base_counts = site_sums.selectExpr(
        "contig",
        "pos",
        "may_be_active",
        f"{total('count')} AS read_depth",
        f"read_depth - {base_measure_sql('count', 'ref_base')} AS evidence",
    )
    counts = base_counts.unionByName(indel_counts, allowMissingColumns=True)
    agg_exprs = map(
        F.expr,
        [
            "sum(read_depth) AS read_depth",
            "sum(evidence) AS evidence",
            "any(may_be_active) AS wanted",
        ],
    )
    window = (
        Window.partitionBy("contig", "tile")
        .orderBy("pos")
        .rangeBetween(-radius, radius)
    )
    return (
        aggregate_sites_by_tile(counts, *agg_exprs, margin=radius)
        .filter("read_depth > 0")
        .withColumns(
            {
                "near_depth": F.sum("read_depth").over(window),
                "near_evidence": F.sum("evidence").over(window),
            }
        )
        .filter(f"wanted AND tile = pos div {WINDOW_TILE_SIZE}")
        .selectExpr(
            "contig",
            "pos",
            "read_depth",
            "evidence",
            "near_evidence / near_depth AS activity",
            f"{BASES_PER_EVIDENCE} * near_evidence > near_depth AS is_active",
        )
    )


def build_padded_regions(
    sites: DataFrame,
    fragments: DataFrame,
    padding: int = REGION_PADDING,
    max_length: int = MAX_REGION_LENGTH,
) -> DataFrame:
    """Pad distinct (contig, pos) sites, merge overlapping or adjacent intervals, and split them left to right by ``max_length``."""
    padded = sites.selectExpr(
        "contig",
        "pos",
        f"greatest(pos - {padding}, 0) AS run_start",
        f"pos + {padding + 1} AS run_end",
    )
    tile_sites = F.expr(
        f"collect_list(pos) FILTER (WHERE pos div {MERGE_TILE_SIZE} = tile) AS sites"
    )
    runs = merge_within_tiles(
        split_at_tile_boundaries(padded, "run_start", "run_end", MERGE_TILE_SIZE),
        ["contig"],
        tile_sites,
    )

    # Explode each run's region starts along with its sites, so regions with no sites still appear in the output.
    region_starts = f"sequence(run_start - (run_start - chain_start) % {max_length}, run_end - 1, {max_length})"
    return (
        lookup(
            link_across_tiles(runs, ["contig"]),
            get_contig_lengths(fragments),
            ["contig"],
        )
        .selectExpr("*", f"posexplode(concat(sites, {region_starts})) AS (place, pos)")
        .selectExpr(
            "contig",
            f"pos - (pos - chain_start) % {max_length} AS region_start",
            f"least(region_start + {max_length}, chain_end, contig_length) AS region_end",
            "place < size(sites) AS is_site",
        )
        .filter("region_start < region_end")
        .groupBy(*REGION_KEY, "region_end")
        .agg(F.expr("count_if(is_site) AS active_sites"))
    )


def active_regions(
    reads: DataFrame,
    fragments: DataFrame,
    padding: int = REGION_PADDING,
    max_length: int = MAX_REGION_LENGTH,
) -> DataFrame:
    """Return disjoint regions (contig, region_start, region_end, active_sites) covering every active site."""
    return build_padded_regions(
        compute_activity_profile(reads, fragments).filter("is_active"),
        fragments,
        padding,
        max_length,
    )


def region_reads(
    reads: DataFrame, regions: DataFrame, span: Span = ("region_start", "region_end")
) -> DataFrame:
    """Return one row per region and read overlapping its ``span``, with the region columns and the read clipped to it."""
    start, end = span
    valid_reads = filter_valid_reads(reads).select(
        "aln_id", "contig", "start_pos", "end_pos", "cigar", "seq", "qual"
    )
    return (
        overlap_join_reads(valid_reads, regions, span, unchecked=reads)
        # Use a generator to traverse each CIGAR once; plain columns would be re-evaluated by every filter that uses them.
        .selectExpr(
            "*", f"inline_outer(array({cigar.read_offsets_at(start, end)}))"
        ).selectExpr(
            *regions.columns,
            "aln_id",
            "start_pos",
            "end_pos",
            f"start_pos <= {start} AND end_pos >= {end} AS is_spanning",
            f"upper({piece('seq', 'first', 'last - first')}) AS region_seq",
            f"{piece('qual', 'first', 'last - first')} AS region_qual",
        )
    )
