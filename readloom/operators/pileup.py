"""Per-position pileups. Input reads should come from ``filter_passing_reads``; malformed reads are skipped."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions import cigar, flags
from readloom.functions.text import piece
from readloom.kernels.bases import LETTERS, MIN_BASE_QUALITY, QUALITY_OFFSET
from readloom.kernels.pileup import ActivityRule, compute_pileup
from readloom.operators.alignments import aligned_blocks, blocks_on_reference
from readloom.operators.filtering import filter_valid_reads
from readloom.operators.genome import split_text_into_tiles, build_reference_tiles
from readloom.operators.intervals import JOIN_TILE_SIZE, estimate_tile_load, with_tiles
from readloom.operators.skew import (
    ROWS_PER_SLICE,
    lookup,
    salted_lookup,
    repartition_for_compute,
    with_slice_counts,
)

PILEUP_TILE_SIZE = 10_000
WINDOW_TILE_SIZE = 1024

SITE_KEY = ["contig", "pos", "ref_base"]

# Read-level measures applied to each base; count, quality, hom and het are computed from the base itself.
READ_MEASURES = {
    "reverse": f"int((flags & {flags.REVERSE}) != 0)",
    "mapq_squared": "mapq * mapq",
    "irregular": f"int(NOT {cigar.IS_SINGLE_MATCH})",
}


def get_base_columns(measure: str) -> list[str]:
    """Return a measure's column names for A, C, G and T."""
    return [f"{measure}_{base}" for base in LETTERS.lower()]


def total(measure: str) -> str:
    """Return SQL that sums a measure across A, C, G and T."""
    return f"({' + '.join(get_base_columns(measure))})"


def base_measure_sql(measure: str, base_col: str) -> str:
    """Return SQL that selects a measure's sum for the base in ``base_col``."""
    cases = " ".join(
        f"WHEN '{base}' THEN {column}"
        for base, column in zip(LETTERS, get_base_columns(measure))
    )
    return f"(CASE {base_col} {cases} END)"


def compute_partial_site_sums(
    reads: DataFrame,
    fragments: DataFrame,
    measures: Sequence[str] = (),
    group_cols: Sequence[str] = (),
    min_call_qual: float | None = None,
    reads_per_slice: int = ROWS_PER_SLICE,
    activity: ActivityRule | None = None,
    marked_sites: DataFrame | None = None,
) -> DataFrame:
    """Count passing bases and sum each measure per position and allele, as input to ``aggregate_site_sums``.

    A passing base is an A, C, G or T of sufficient quality aligned to a reference A, C, G or T. Reads are shuffled
    once by tile as aligned blocks and are never exploded to one row per base. Skewed tiles are salted into slices,
    each of which emits partial sums. If ``min_call_qual`` is set, unsalted tiles skip positions where no SNP can
    reach that quality. ``group_cols`` lists string columns of ``reads``; each group gets a separate pileup.

    If ``activity`` is set, sites that may be active due to mismatches or ``marked_sites`` (contig, pos) are also kept,
    along with their neighbours. ``may_be_called`` and ``may_be_active`` then indicate why each site was kept.
    """
    key_cols = [*group_cols, "contig"]
    read_measure_exprs = [
        f"{READ_MEASURES[measure]} AS {measure}"
        for measure in measures
        if measure in READ_MEASURES
    ]
    read_blocks = aligned_blocks(
        reads, PILEUP_TILE_SIZE, [*group_cols, *read_measure_exprs]
    )
    blocks = read_blocks.unionByName(
        _build_reference_blocks(fragments, reads, group_cols), allowMissingColumns=True
    )
    if marked_sites is not None:
        site_markers = marked_sites.selectExpr(
            "contig", "pos AS frag_start", "'' AS seq"
        )
        blocks = blocks.unionByName(
            _build_reference_blocks(site_markers, reads, group_cols),
            allowMissingColumns=True,
        )
    blocks = with_slice_counts(
        blocks, estimate_tile_load(reads, PILEUP_TILE_SIZE, group_cols), reads_per_slice
    )
    # Replicate the reference to every slice of a tile, and hash each read to a single slice.
    slice_ids_sql = (
        "if(quals IS NULL, sequence(0, slices - 1), array(pmod(hash(aln_id), slices)))"
    )
    blocks = blocks.selectExpr("*", f"explode({slice_ids_sql}) AS slice")

    def aggregate_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        *key_values, tile, slice_count, _ = key
        min_qual = min_call_qual if slice_count.as_py() == 1 else None
        sums = compute_pileup(
            batches,
            tile.as_py() * PILEUP_TILE_SIZE,
            PILEUP_TILE_SIZE,
            ["count", *measures],
            min_qual,
            activity,
        )
        key_arrays = {
            column: pa.repeat(value, len(sums["pos"]))
            for column, value in zip(key_cols, key_values)
        }
        yield pa.record_batch(key_arrays | sums)

    schema_fields = [
        *(f"{column} string" for column in key_cols),
        "pos long, ref_base string",
        *(["may_be_called boolean, may_be_active boolean"] if activity else []),
        *(f"{column} long" for column in get_base_columns("count")),
        *(
            f"{column} double"
            for measure in measures
            for column in get_base_columns(measure)
        ),
    ]
    grouped = blocks.drop("aln_id", "block_end").groupBy(
        *key_cols, "tile", "slices", "slice"
    )
    return grouped.applyInArrow(aggregate_slice, ", ".join(schema_fields))


def _build_reference_blocks(
    fragments: DataFrame, reads: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Build reference blocks without qualities; with ``group_cols``, one copy per group with reads on the tile."""
    ref_blocks = fragments.selectExpr(
        "contig", "frag_start AS block_start", "seq AS bases"
    )
    ref_blocks = split_text_into_tiles(
        ref_blocks, "block_start", "bases", PILEUP_TILE_SIZE
    )
    if not group_cols:
        return ref_blocks
    covered_tiles = with_tiles(
        filter_valid_reads(reads), "start_pos", "end_pos", PILEUP_TILE_SIZE
    ).select(*group_cols, "contig", "tile")
    return lookup(covered_tiles.distinct(), ref_blocks, ["contig", "tile"])


def aggregate_site_sums(
    partial_sums: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate partial sums from tile slices or streaming micro-batches into one row per group and site."""
    sum_cols = [
        column
        for column in partial_sums.columns
        if column not in {*group_cols, *SITE_KEY}
    ]
    return partial_sums.groupBy(*group_cols, *SITE_KEY).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in sum_cols)
    )


def aggregate_sites_by_tile(
    partial_sums: DataFrame, *aggs: Column, margin: int = 0
) -> DataFrame:
    """Compute ``aggs`` per (contig, tile, pos), partitioned so that a later per-tile window needs no extra shuffle.

    Each tile also includes sites within ``margin`` of its boundaries. The input is pre-aggregated to one row per
    site and slice, so the row count does not scale with read depth.
    """
    tiled = with_tiles(
        partial_sums,
        f"greatest(pos - {margin}, 0)",
        f"pos + {margin + 1}",
        WINDOW_TILE_SIZE,
    )
    return (
        repartition_for_compute(tiled, "contig", "tile")
        .groupBy("contig", "tile", "pos")
        .agg(*aggs)
    )


def site_allele_counts(
    reads: DataFrame, fragments: DataFrame, reads_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the depth, allele counts, reverse-strand count and quality sum of the passing bases at each site."""
    partial_sums = compute_partial_site_sums(
        reads, fragments, ["reverse", "quality"], reads_per_slice=reads_per_slice
    )
    return aggregate_site_sums(
        partial_sums.selectExpr(
            *SITE_KEY,
            f"{total('count')} AS read_depth",
            *get_base_columns("count"),
            f"bigint({total('reverse')}) AS reverse_count",
            f"bigint({total('quality')}) AS quality_sum",
        )
    )


def extract_passing_bases(
    reads: DataFrame, sites: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the site columns, aln_id, ``extra_cols``, read_base and quality for each passing base at ``sites``."""
    blocks = aligned_blocks(reads, JOIN_TILE_SIZE, extra_cols)
    tiled_sites = sites.withColumn("tile", F.expr(f"pos div {JOIN_TILE_SIZE}"))
    return (
        salted_lookup(
            blocks, tiled_sites, estimate_tile_load(reads, JOIN_TILE_SIZE), "aln_id"
        )
        .filter("block_start <= pos AND pos < block_end")
        .selectExpr(
            *sites.columns,
            "aln_id",
            *extra_cols,
            "upper(substring(bases, int(pos - block_start) + 1, 1)) AS read_base",
            f"ascii(substring(quals, int(pos - block_start) + 1, 1)) - {QUALITY_OFFSET} AS quality",
        )
        .filter(f"quality >= {MIN_BASE_QUALITY} AND contains('{LETTERS}', read_base)")
    )


def base_pileup(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return one row per read and aligned or deleted reference position, for inspection.

    The reference is joined before blocks are exploded, so the per-base rows are never shuffled.
    """
    inserted_sql = piece("seq", "read_end", "next_step.op_length")
    insertion_sql = f"if(next_step.op = 'I' AND block_end = ref_end, upper({inserted_sql}), NULL) AS insertion"
    blocks = blocks_on_reference(
        reads,
        build_reference_tiles(fragments),
        ["flags", insertion_sql],
        cigar.ALIGNED_OPS + "D",
        "left",
    )
    zipped_bases = F.arrays_zip(
        F.expr(
            "split(if(bases = '', repeat('*', int(block_end - block_start)), upper(bases)), '')"
        ).alias("read_base"),
        F.expr("split(quals, '')").alias("symbol"),
        F.expr("split(coalesce(ref_bases, ''), '')").alias("ref_base"),
    )
    return blocks.select(
        "*", F.posexplode_outer(zipped_bases).alias("place", "letters")
    ).selectExpr(
        "aln_id",
        "contig",
        "block_start + place AS pos",
        "nullif(letters.ref_base, '') AS ref_base",
        "letters.read_base",
        f"ascii(nullif(letters.symbol, '')) - {QUALITY_OFFSET} AS quality",
        f"(flags & {flags.REVERSE}) != 0 AS is_reverse",
        "if(pos = block_end - 1, insertion, NULL) AS inserted_bases",
    )
