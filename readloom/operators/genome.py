"""Access to the reference genome, stored as a table of fragments (contig, frag_start, seq, contig_length).

The genome is always joined, never collected to the driver. It is re-split into tiles sized for each step, so
results do not depend on the length of the stored fragments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.text import concat_ordered, piece
from readloom.operators.intervals import with_tiles
from readloom.operators.skew import lookup

REFERENCE_TILE_SIZE = 1000


def split_text_into_tiles(
    df: DataFrame, start_col: str, text_col: str, width: int
) -> DataFrame:
    """Split nonempty strings starting at contig position ``start_col`` into one row per ``tile`` of ``width`` positions.

    Each string is split in a single pass, so even a whole chromosome in one row takes linear time.
    """
    head_length = f"int({width} - {start_col} % {width})"
    chunks = f"""if(length({text_col}) <= {head_length}, array({text_col}), concat(
        array(left({text_col}, {head_length})), regexp_extract_all(substring({text_col}, {head_length} + 1), '(?s).{{1,{width}}}+', 0)))"""
    other_cols = [
        column for column in df.columns if column not in (start_col, text_col)
    ]
    tile = f"({start_col} div {width} + piece_no)"
    return df.selectExpr(
        *other_cols, start_col, f"posexplode({chunks}) AS (piece_no, {text_col})"
    ).selectExpr(
        *other_cols,
        f"{tile} AS tile",
        f"greatest({start_col}, {tile} * {width}) AS {start_col}",
        text_col,
    )


def get_contig_lengths(fragments: DataFrame) -> DataFrame:
    """Return one row per contig with its ``contig_length``."""
    return fragments.filter("frag_start = 0").select("contig", "contig_length")


def _split_fragments_into_tiles(fragments: DataFrame) -> DataFrame:
    uppercased = fragments.selectExpr(
        "contig", "frag_start AS piece_start", "upper(seq) AS piece_seq"
    )
    return split_text_into_tiles(
        uppercased, "piece_start", "piece_seq", REFERENCE_TILE_SIZE
    )


def build_reference_tiles(
    fragments: DataFrame, masked_sites: DataFrame | None = None
) -> DataFrame:
    """Return the uppercase genome as (contig, tile, tile_seq), with any ``masked_sites`` (contig, pos) set to N.

    Masking the genome once avoids looking up every read base in a catalog that is too large to broadcast.
    """
    tile_seq = F.expr(f"{concat_ordered('piece_start', 'piece_seq')} AS tile_seq")
    if masked_sites is None:
        return (
            _split_fragments_into_tiles(fragments)
            .groupBy("contig", "tile")
            .agg(tile_seq)
        )

    mask_positions = masked_sites.filter("pos >= 0").selectExpr(
        "contig",
        f"pos div {REFERENCE_TILE_SIZE} AS tile",
        f"int(pos % {REFERENCE_TILE_SIZE}) + 1 AS hole",
    )
    return (
        _split_fragments_into_tiles(fragments)
        .unionByName(mask_positions, allowMissingColumns=True)
        .groupBy("contig", "tile")
        .agg(tile_seq, F.collect_set("hole").alias("holes"))
        .selectExpr(
            "contig",
            "tile",
            """string(aggregate(filter(holes, hole -> hole <= octet_length(tile_seq)), binary(tile_seq),
                                (text, hole) -> overlay(text, binary('N'), hole))) AS tile_seq""",
        )
    )


def _slice_sql(seq: str, seq_start: str, start: str, end: str) -> str:
    offset = f"greatest({start} - {seq_start}, 0)"
    return piece(
        seq, offset, f"least({end} - {seq_start}, {REFERENCE_TILE_SIZE}) - {offset}"
    )


def tile_slice_sql(start: str, end: str) -> str:
    """Return SQL for the substring of ``tile_seq`` between two contig positions."""
    return _slice_sql("tile_seq", f"tile * {REFERENCE_TILE_SIZE}", start, end)


def with_reference_sequence(
    df: DataFrame,
    fragments: DataFrame,
    start: str,
    end: str,
    output_col: str,
    how: str = "inner",
) -> DataFrame:
    """Add the uppercase reference sequence from ``start`` to ``end`` as ``output_col``. Input rows must be distinct.

    The sequence is truncated at the contig end. Rows outside the reference may be dropped unless ``how`` is "left".
    """
    joined = lookup(
        with_tiles(df, start, end, REFERENCE_TILE_SIZE),
        _split_fragments_into_tiles(fragments),
        ["contig", "tile"],
        how,
    )
    sequence_sql = concat_ordered(
        "piece_start", _slice_sql("piece_seq", "piece_start", start, end)
    )
    return joined.groupBy(*df.columns).agg(F.expr(f"{sequence_sql} AS {output_col}"))
