"""Build the sequence dictionary, read group dictionary and flag summary for a dataset of reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import flags
from readloom.operators.genome import get_contig_lengths
from readloom.operators.ordering import with_row_numbers
from readloom.operators.skew import size_aware_join


def sequence_dictionary(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the reads' contigs, indexed in name order, with reference length and total and overhanging read counts."""
    contigs = (
        size_aware_join(
            reads, get_contig_lengths(fragments), ["contig"], "aln_id", "left"
        )
        .groupBy("contig", "contig_length")
        .agg(
            F.count("*").alias("read_count"),
            F.expr("sum(int(end_pos > contig_length)) AS overhanging_reads"),
        )
    )
    indexed_contigs, _ = with_row_numbers(contigs, ["contig"], "place")
    return indexed_contigs.selectExpr(
        "contig",
        "int(place) AS contig_index",
        "contig_length",
        "read_count",
        "overhanging_reads",
    )


def read_group_dictionary(reads: DataFrame, read_groups: DataFrame) -> DataFrame:
    """Count reads and bases per read group and library, and join the declared sample and lane metadata."""
    observed_groups = reads.groupBy("read_group", "library").agg(
        F.count("*").alias("read_count"),
        F.sum(F.octet_length("seq")).alias("base_count"),
    )
    declared_groups = read_groups.selectExpr(
        "read_group", "true AS is_declared", "sample_name", "platform_unit"
    )
    return (
        observed_groups.join(declared_groups, "read_group", "left")
        .fillna({"is_declared": False})
        .select(
            "read_group",
            "library",
            "is_declared",
            "sample_name",
            "platform_unit",
            "read_count",
            "base_count",
        )
    )


def flag_summary(reads: DataFrame) -> DataFrame:
    """Count records per read group by flag category. Columns from ``mapped`` onward count only primary records."""
    is_primary = flags.has_none(flags.NOT_PRIMARY)
    is_mapped_in_pair = flags.has_any(flags.PAIRED) & flags.has_none(
        flags.NOT_PRIMARY | flags.UNMAPPED
    )
    conditions = {
        "records": F.lit(True),
        "secondary": flags.has_any(flags.SECONDARY),
        "supplementary": flags.has_any(flags.SUPPLEMENTARY),
        "primary_reads": is_primary,
        "mapped": flags.has_none(flags.NOT_PRIMARY | flags.UNMAPPED),
        "qc_failed": is_primary & flags.has_any(flags.QC_FAILED),
        "paired": is_primary & flags.has_any(flags.PAIRED),
        "proper": is_mapped_in_pair & flags.has_any(flags.PROPER_PAIR),
        "mate_unmapped": is_mapped_in_pair & flags.has_any(flags.MATE_UNMAPPED),
        "mate_elsewhere": is_mapped_in_pair
        & flags.has_none(flags.MATE_UNMAPPED)
        & F.expr("contig != mate_contig"),
    }
    return reads.groupBy("read_group").agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
