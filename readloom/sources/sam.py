"""Parse SAM text into typed alignment records. The parsers take (file_name, line_no, line_text) rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.functions import cigar, flags
from readloom.operators.skew import MAX_BROADCAST_ROWS, lookup
from readloom.sources.lines import (
    Paths,
    bad_lines,
    split_and_validate_fields,
    read_lines,
    strip_carriage_return,
)
from readloom.storage import materialize_with_metric

RECORD_COLUMNS = [
    "read_name",
    "flags",
    "contig",
    "start_pos",
    "end_pos",
    "mapq",
    "cigar",
    "mate_contig",
    "mate_start",
    "seq",
    "qual",
    "tags",
    "read_group",
]

# The mandatory fields of a SAM record, in order.
QNAME, FLAG, RNAME, POS, MAPQ, CIGAR, RNEXT, PNEXT, TLEN, SEQ, QUAL = (
    f"get(fields, {i})" for i in range(11)
)

_NUMBER_PATTERN = r"r'\A[0-9]{1,9}\z'"
_REJECT_REASON_SQL = rf"""CASE
    WHEN size(fields) < 11 THEN 'too few fields'
    WHEN array_contains(slice(fields, 1, 11), '') THEN 'empty field'
    WHEN NOT ({' AND '.join(f'{field} RLIKE {_NUMBER_PATTERN}' for field in (FLAG, POS, MAPQ, PNEXT))}) THEN 'bad number'
    WHEN try_cast({MAPQ} AS INT) > 255 THEN 'bad MAPQ'
    WHEN NOT {CIGAR} RLIKE r'\A(?:\*|(?:[0-9]{{1,9}}[MIDNSHP=X])++)\z' THEN 'bad CIGAR'
    WHEN {QUAL} != '*' AND length({QUAL}) != length({SEQ}) THEN 'QUAL not as long as SEQ' END"""


class Alignments(NamedTuple):
    """The parsed contents of alignment files: records, declared read groups, rejected records and header lines."""

    records: DataFrame
    read_groups: DataFrame
    rejects: DataFrame
    header_lines: DataFrame


def read_sam(spark: SparkSession, paths: Paths, name_pattern: str = "*") -> Alignments:
    """Load SAM files. Each record's ``library`` comes from the header of its source file."""
    lines = read_lines(spark, paths, name_pattern)
    return alignments(
        parse_records(lines),
        find_rejected_lines(lines),
        lines.filter("startswith(line_text, '@')"),
    )


def alignments(
    records: DataFrame, rejects: DataFrame, header_lines: DataFrame
) -> Alignments:
    """Build ``Alignments``, enriching the records with the library from the headers.

    A small read group table is broadcast to avoid join skew, since one file may contain most of the reads.
    """
    read_groups, read_group_count = materialize_with_metric(
        parse_read_groups(header_lines), "read-groups", F.count("*")
    )
    read_group_lookup = (
        F.broadcast(read_groups)
        if read_group_count <= MAX_BROADCAST_ROWS
        else read_groups
    )
    return Alignments(
        with_library(records, read_group_lookup), read_groups, rejects, header_lines
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each valid record line into a row with 0-based positions. ``lines`` may be a streaming DataFrame."""

    def to_zero_based_sql(field: str) -> str:
        return f"nullif(try_cast({field} AS BIGINT), 0) - 1"

    record_sql = f"""struct(
        nullif({QNAME}, '*') AS read_name, try_cast({FLAG} AS INT) AS flags, nullif({RNAME}, '*') AS contig,
        {to_zero_based_sql(POS)} AS start_pos, try_cast({MAPQ} AS INT) AS mapq, nullif({CIGAR}, '*') AS cigar,
        nullif(if({RNEXT} = '=', {RNAME}, {RNEXT}), '*') AS mate_contig, {to_zero_based_sql(PNEXT)} AS mate_start,
        upper(nullif({SEQ}, '*')) AS seq, nullif({QUAL}, '*') AS qual, slice(fields, 12, size(fields)) AS tags)"""
    parsed = split_and_validate_fields(lines, "@", _REJECT_REASON_SQL).selectExpr(
        "file_name", "line_no", f"inline(if(reason IS NULL, array({record_sql}), NULL))"
    )
    return with_derived_columns(parsed).select("file_name", "line_no", *RECORD_COLUMNS)


def find_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed record lines with their rejection reason. ``lines`` may be a streaming DataFrame."""
    return bad_lines(split_and_validate_fields(lines, "@", _REJECT_REASON_SQL))


def _first_value_sql(fields: str, prefix: str) -> str:
    return f"substring(get(filter({fields}, field -> startswith(field, '{prefix}')), 0), {len(prefix) + 1})"


def with_derived_columns(records: DataFrame) -> DataFrame:
    """Add ``end_pos`` from the CIGAR and ``read_group`` from the tags."""
    end_pos = F.when(
        flags.has_none(flags.UNMAPPED), F.expr(f"start_pos + {cigar.REFERENCE_LENGTH}")
    )
    return records.withColumns(
        {"end_pos": end_pos, "read_group": F.expr(_first_value_sql("tags", "RG:Z:"))}
    )


def _parse_header_entries(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(
            r"startswith(line_text, '@SQ\t') OR startswith(line_text, '@RG\t')"
        )
        .withColumn("line_text", strip_carriage_return())
        .selectExpr(
            "*",
            r"split(line_text, '\t') AS fields",
            "substring(line_text, 2, 2) AS entry_type",
            f"if(entry_type = 'SQ', {_first_value_sql('fields', 'SN:')}, {_first_value_sql('fields', 'ID:')}) AS entry_name",
        )
        .filter("entry_name IS NOT NULL")
    )


def parse_read_groups(lines: DataFrame) -> DataFrame:
    """Return (file_name, read_group, sample_name, library) from the first @RG line for each file and ID."""
    return (
        _parse_header_entries(lines)
        .filter("entry_type = 'RG'")
        .groupBy("file_name", F.col("entry_name").alias("read_group"))
        .agg(F.min_by("fields", "line_no").alias("fields"))
        .selectExpr(
            "file_name",
            "read_group",
            f"{_first_value_sql('fields', 'SM:')} AS sample_name",
            f"{_first_value_sql('fields', 'LB:')} AS library",
        )
    )


def with_library(records: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Add the ``library`` declared for each record's read group in its source file."""
    join_key = ["file_name", "read_group"]
    return lookup(records, read_groups.select(*join_key, "library"), join_key, "left")


def merge_headers(lines: DataFrame) -> DataFrame:
    """Merge headers into one row per contig or read group, keeping the first line and flagging conflicts."""
    return (
        _parse_header_entries(lines)
        .withColumn(
            "definition",
            F.expr(r"array_join(sort_array(array_distinct(fields)), '\t')"),
        )
        .groupBy("entry_type", "entry_name")
        .agg(
            F.expr("count(DISTINCT file_name) AS file_count"),
            F.expr("count(DISTINCT definition) AS definitions"),
            F.expr("count(DISTINCT definition) > 1 AS is_conflict"),
            F.expr("min_by(line_text, struct(file_name, line_no)) AS line_text"),
        )
    )
