"""Split alignments into CIGAR operations and into aligned blocks that each fall within one genome tile.

Malformed records are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import cigar
from readloom.functions.text import concat_ordered, piece
from readloom.kernels.bases import mask_matches
from readloom.operators.filtering import filter_valid_reads
from readloom.operators.genome import (
    REFERENCE_TILE_SIZE,
    build_reference_tiles,
    tile_slice_sql,
)
from readloom.operators.intervals import estimate_tile_load, with_tiles
from readloom.operators.skew import salted_lookup


def cigar_operations(reads: DataFrame) -> DataFrame:
    """Explode reads into one row per CIGAR operation.

    Adds op_no, op, op_length, read_offset, read_end, ref_start, ref_end and ``next_step``.
    """
    op_pairs = "zip_with(steps, slice(steps, 2, size(steps)), (one, next) -> struct(one AS step, next AS next_step))"
    return (
        filter_valid_reads(reads)
        .selectExpr("*", f"{cigar.OPERATIONS} AS steps")
        .selectExpr(
            "* EXCEPT (steps)", f"posexplode_outer({op_pairs}) AS (op_no, pair)"
        )
        .selectExpr("* EXCEPT (pair)", "pair.step.*", "pair.next_step")
    )


def aligned_blocks(
    reads: DataFrame,
    tile_size: int,
    extra_exprs: Sequence[str] = (),
    ops: str = cigar.ALIGNED_OPS,
) -> DataFrame:
    """Split reads into ungapped blocks that each fall within one ``tile`` of ``tile_size`` positions.

    A block has aln_id, contig, tile, block_start, block_end, bases and quals; the last two are empty for a deletion.
    ``extra_exprs`` lists additional SQL expressions over the read, the operation, ``block_offset`` and ``block_size``.
    """
    operations = cigar_operations(reads).filter(f"contains('{ops}', op)")
    return (
        with_tiles(operations, "ref_start", "ref_end", tile_size)
        .selectExpr(
            "*",
            f"greatest(ref_start, tile * {tile_size}) AS block_start",
            f"least(ref_end, (tile + 1) * {tile_size}) AS block_end",
            "if(op = 'D', read_offset, int(read_offset + block_start - ref_start)) AS block_offset",
            "if(op = 'D', 0, int(block_end - block_start)) AS block_size",
        )
        .selectExpr(
            "aln_id",
            "contig",
            "tile",
            "block_start",
            "block_end",
            f"{piece('seq', 'block_offset', 'block_size')} AS bases",
            f"{piece('qual', 'block_offset', 'block_size')} AS quals",
            *extra_exprs,
        )
    )


def blocks_on_reference(
    reads: DataFrame,
    tiles: DataFrame,
    extra_exprs: Sequence[str] = (),
    ops: str = cigar.ALIGNED_OPS,
    how: str = "inner",
) -> DataFrame:
    """Join ``aligned_blocks`` to ``build_reference_tiles`` output to add ``ref_bases``, truncated at the contig end."""
    blocks = aligned_blocks(reads, REFERENCE_TILE_SIZE, extra_exprs, ops)
    blocks = salted_lookup(
        blocks, tiles, estimate_tile_load(reads, REFERENCE_TILE_SIZE), "aln_id", how
    )
    return blocks.withColumn(
        "ref_bases", F.expr(tile_slice_sql("block_start", "block_end"))
    ).drop("tile_seq")


def blocks_on_embedded_reference(
    reads: DataFrame, extra_exprs: Sequence[str] = ()
) -> DataFrame:
    """Like ``blocks_on_reference``, but avoids the join for reads that have their reference bases in ``ref_text``."""
    ref_bases_expr = f"{piece('ref_text', 'block_start - start_pos', 'block_end - block_start')} AS ref_bases"
    return aligned_blocks(reads, REFERENCE_TILE_SIZE, [*extra_exprs, ref_bases_expr])


def mismatch_tags(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Compute the SAM NM and MD tags (``edit_distance`` and ``md``) for reads that lie entirely within the reference.

    Each block is encoded as a trace: ``=`` for a match, the reference base for a mismatch, and the lower-case
    reference base for a deletion. The MD string is built by run-length encoding the matches in a read's
    concatenated traces.
    """
    reads = reads.withColumn(
        "inserted", F.expr(f"if(contains(cigar, 'I'), {cigar.total_length('I')}, 0)")
    )
    blocks = blocks_on_reference(
        reads,
        build_reference_tiles(fragments),
        ["end_pos", "inserted", "op"],
        cigar.ALIGNED_OPS + "D",
    ).filter("octet_length(ref_bases) = block_end - block_start")
    masked_ref = F.arrow_udf(mask_matches, "string")(
        "bases", F.expr("if(op = 'D', '', ref_bases)")
    )
    edit_pattern = "[a-z]++|[A-Z]"
    return (
        blocks.withColumn(
            "trace",
            F.when(F.expr("op = 'D'"), F.lower("ref_bases")).otherwise(masked_ref),
        )
        .groupBy("aln_id", "end_pos", "inserted")
        .agg(
            F.expr(concat_ordered("block_start", "trace")).alias("trace"),
            F.max("block_end").alias("traced_to"),
        )
        .filter("traced_to = end_pos")
        .selectExpr(
            "aln_id",
            "int(inserted + length(replace(trace, '='))) AS edit_distance",
            f"""array_join(zip_with(
                    split(trace, '{edit_pattern}'), regexp_extract_all(trace, '{edit_pattern}', 0),
                    (matches, event) -> concat_ws('', length(matches), if(event >= 'a', '^', ''), upper(event))),
                '') AS md""",
        )
    )
