"""Interval joins and merges that never put a whole contig into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.operators.skew import is_broadcastable, lookup, salted_lookup

JOIN_TILE_SIZE = 512
MERGE_TILE_SIZE = 16_384

# Load is estimated before the reads are validated, so each read's span is capped at this length.
_MAX_PLAUSIBLE_SPAN = 100_000

# The genome bitmap has one bit per bin of positions. It is hashed into a fixed number of words to bound its size.
_POSITIONS_PER_BIT = 32
_POSITIONS_PER_WORD = 64 * _POSITIONS_PER_BIT
_BITMAP_WORDS = 1 << 21

# SQL expressions for the start and the exclusive end of an interval.
Span = tuple[str, str]


def with_tiles(intervals: DataFrame, start: str, end: str, width: int) -> DataFrame:
    """Explode each nonempty interval into one row per ``tile`` of ``width`` positions that it overlaps."""
    return intervals.selectExpr(
        "*",
        f"explode(sequence(({start}) div {width}, ({end} - 1) div {width})) AS tile",
    )


def split_at_tile_boundaries(
    intervals: DataFrame, start: str, end: str, width: int
) -> DataFrame:
    """Apply ``with_tiles`` and clip each resulting interval to its tile."""
    return with_tiles(intervals, start, end, width).withColumns(
        {
            start: F.expr(f"greatest({start}, tile * {width})"),
            end: F.expr(f"least({end}, (tile + 1) * {width})"),
        }
    )


def estimate_tile_load(
    reads: DataFrame, width: int, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per read and tile, to estimate per-tile load without scanning bases or qualities."""
    positioned_reads = reads.filter("start_pos >= 0 AND end_pos > start_pos")
    capped_end = f"start_pos + least(end_pos - start_pos, {_MAX_PLAUSIBLE_SPAN})"
    return with_tiles(positioned_reads, "start_pos", capped_end, width).select(
        *group_keys, "contig", "tile"
    )


def overlap_join(
    left: DataFrame,
    left_span: Span,
    right: DataFrame,
    right_span: Span,
    width: int = JOIN_TILE_SIZE,
) -> DataFrame:
    """Join overlapping intervals on the same contig, using an equi-join on tiles."""
    candidate_pairs = lookup(
        with_tiles(left, *left_span, width),
        with_tiles(right, *right_span, width),
        ["contig", "tile"],
    )
    return _filter_overlapping_pairs(candidate_pairs, left_span, right_span, width)


def overlap_join_reads(
    reads: DataFrame, intervals: DataFrame, span: Span, unchecked: DataFrame
) -> DataFrame:
    """Join reads to overlapping intervals like ``overlap_join``, handling arbitrary skew across tiles.

    Skewed tiles are detected from ``unchecked``, the reads' unvalidated source records, which are far cheaper to scan.
    If there are too many intervals to broadcast, a bitmap filter drops most non-overlapping reads before the shuffle.
    """
    read_span = ("start_pos", "end_pos")
    tiled_reads = with_tiles(reads, *read_span, JOIN_TILE_SIZE)
    tiled_intervals = with_tiles(intervals, *span, JOIN_TILE_SIZE)
    if not is_broadcastable(tiled_intervals):
        bitmap = (
            _with_bitmask(tiled_intervals, span)
            .groupBy("word")
            .agg(F.expr("bit_or(bits) AS taken"))
        )
        candidate_reads = (
            _with_bitmask(tiled_reads, read_span)
            .join(F.broadcast(bitmap), "word")
            .filter("(bits & taken) != 0")
        )
        tiled_reads = candidate_reads.select(*tiled_reads.columns)
    candidate_pairs = salted_lookup(
        tiled_reads,
        tiled_intervals,
        estimate_tile_load(unchecked, JOIN_TILE_SIZE),
        row_id="aln_id",
    )
    return _filter_overlapping_pairs(candidate_pairs, read_span, span, JOIN_TILE_SIZE)


def _with_bitmask(tiled: DataFrame, span: Span) -> DataFrame:
    """Add ``word``, the bitmap word index for a row's tile, and ``bits``, the mask of bits its interval covers."""
    (start, end), word_no = span, f"(tile div {_POSITIONS_PER_WORD // JOIN_TILE_SIZE})"
    first_bit = f"int(greatest({start} - {word_no} * {_POSITIONS_PER_WORD}, 0) div {_POSITIONS_PER_BIT})"
    last_bit = f"int(least({end} - 1 - {word_no} * {_POSITIONS_PER_WORD}, {_POSITIONS_PER_WORD - 1}) div {_POSITIONS_PER_BIT})"
    return tiled.selectExpr(
        "*",
        f"pmod(xxhash64(contig) div 2 + {word_no}, {_BITMAP_WORDS}) AS word",
        f"shiftleft(-1L, {first_bit}) & shiftrightunsigned(-1L, 63 - {last_bit}) AS bits",
    )


def _filter_overlapping_pairs(
    candidate_pairs: DataFrame, left_span: Span, right_span: Span, width: int
) -> DataFrame:
    """Filter to overlapping pairs, deduplicating by keeping each only in the tile where its overlap starts."""
    (left_start, left_end), (right_start, right_end) = left_span, right_span
    overlaps = f"{left_start} < {right_end} AND {right_start} < {left_end}"
    return candidate_pairs.filter(
        f"{overlaps} AND tile = greatest({left_start}, {right_start}) div {width}"
    ).drop("tile")


def with_chain_start(
    intervals: DataFrame,
    group_keys: Sequence[str],
    start: str,
    end: str,
    join_touching: bool,
) -> DataFrame:
    """Add ``chain_start``, the start of the chain of overlapping intervals that a row belongs to.

    Each group is sorted in a single task, so ``group_keys`` must bound the group size.
    """
    window = Window.partitionBy(*group_keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_chain_start = F.expr(
        f"if({start} {'<=' if join_touching else '<'} _reach, NULL, {start})"
    )
    return (
        intervals.withColumn("_reach", prev_max_end)
        .withColumn("chain_start", F.max(new_chain_start).over(window))
        .drop("_reach")
    )


def merge_within_tiles(
    intervals: DataFrame, group_keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Merge overlapping or adjacent intervals (``run_start``, ``run_end``) within each ``tile``."""
    return (
        with_chain_start(
            intervals, [*group_keys, "tile"], "run_start", "run_end", join_touching=True
        )
        .groupBy(*group_keys, "tile", F.expr("chain_start AS run_start"))
        .agg(F.expr("max(run_end) AS run_end"), *aggregations)
    )


def link_across_tiles(
    runs: DataFrame, group_keys: Sequence[str], width: int = MERGE_TILE_SIZE
) -> DataFrame:
    """Add ``chain_start`` and ``chain_end`` to runs that were merged within their ``tile``.

    Only runs touching a tile boundary (at most two per tile) are compared across tiles; their ``tile`` is set to -1.
    """
    runs = runs.withColumn(
        "tile",
        F.expr(f"if(run_start % {width} = 0 OR run_end % {width} = 0, -1, tile)"),
    )
    chained = with_chain_start(
        runs, [*group_keys, "tile"], "run_start", "run_end", join_touching=True
    )
    return chained.withColumn(
        "chain_end",
        F.max("run_end").over(Window.partitionBy(*group_keys, "tile", "chain_start")),
    )


def merge_across_tiles(
    runs: DataFrame,
    group_keys: Sequence[str],
    *aggregations: Column,
    width: int = MERGE_TILE_SIZE,
) -> DataFrame:
    """Merge the output of ``merge_within_tiles`` across tile boundaries, returning one row per maximal run."""
    return (
        link_across_tiles(runs, group_keys, width)
        .groupBy(*group_keys, "tile", F.col("chain_start").alias("run_start"))
        .agg(F.max("run_end").alias("run_end"), *aggregations)
        .drop("tile")
    )
