"""Write alignment records as coordinate-sorted SAM text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions.validity import UNKNOWN_MAPQ
from readloom.operators.genome import get_contig_lengths
from readloom.operators.ordering import with_row_numbers
from readloom.sinks.text import create_header_lines, sort_lines, write_parts
from readloom.storage import pin_physical_plan

VERSION_LINE = "@HD\tVN:1.6\tSO:coordinate"


def format_sam_line() -> Column:
    """Format a record as a SAM line, with the read group as the last tag."""

    def format_field(column: str) -> str:
        return f"if({column} != '', {column}, '*')"

    return F.expr(
        rf"""concat_ws('\t',
            {format_field('read_name')}, flags, {format_field('contig')}, coalesce(start_pos + 1, 0), coalesce(mapq, {UNKNOWN_MAPQ}),
            {format_field('cigar')}, if(mate_contig != '' AND mate_contig = contig, '=', {format_field('mate_contig')}),
            coalesce(mate_start + 1, 0), 0, {format_field('seq')}, {format_field('qual')}, tags, 'RG:Z:' || read_group)"""
    )


def build_sorted_records(reads: DataFrame) -> DataFrame:
    """Return (aln_id, record_no, line_text), numbered from 1 by contig and position, with unplaced records last."""
    lines = reads.select(
        "contig", "start_pos", "aln_id", format_sam_line().alias("line_text")
    )
    sort_keys = [F.asc_nulls_last("contig"), F.asc_nulls_last("start_pos"), "aln_id"]
    return with_row_numbers(lines, sort_keys, "place")[0].selectExpr(
        "aln_id", "place + 1 AS record_no", "line_text"
    )


def write_sam(
    records: DataFrame, fragments: DataFrame, read_groups: DataFrame, folder: str
) -> None:
    """Replace the contents of ``folder`` with part files that form a SAM file when concatenated in name order.

    ``records`` come from ``build_sorted_records`` and are written after the header, reusing their range partitioning.
    """
    contig_lines = get_contig_lengths(fragments).selectExpr(
        "1 AS section",
        "contig AS name",
        r"concat('@SQ\tSN:', contig, '\tLN:', contig_length) AS line_text",
    )
    read_group_lines = read_groups.selectExpr(
        "2 AS section",
        "read_group AS name",
        r"""concat_ws('\t', '@RG', 'ID:' || read_group, 'SM:' || sample_name, 'LB:' || library, 'PU:' || platform_unit)
            AS line_text""",
    )
    version_line = create_header_lines(records.sparkSession, [VERSION_LINE], section=0)
    header = sort_lines(
        version_line.unionByName(
            contig_lines.union(read_group_lines), allowMissingColumns=True
        ),
        ["section", "name"],
    )
    write_parts(
        pin_physical_plan(header)
        .select("line_text")
        .union(records.select("line_text")),
        folder,
    )
