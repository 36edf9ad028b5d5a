"""Convert reads, reference fragments and known variants to the ``sources.nested`` schemas, without filtering rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import flags
from readloom.operators.genome import get_contig_lengths
from readloom.operators.skew import size_aware_join
from readloom.sources.nested import FLAG_FIELDS


def _contig_struct_sql(name_expr: str, length_expr: str) -> str:
    return f"if({name_expr} IS NULL, NULL, named_struct('contigName', {name_expr}, 'contigLength', bigint({length_expr})))"


def to_nested_reads(
    reads: DataFrame, fragments: DataFrame, read_groups: DataFrame
) -> DataFrame:
    """Convert reads to the nested schema, keeping ``aln_id`` and denormalizing contig and read group metadata."""
    contig_lengths = get_contig_lengths(fragments)
    read_group_metadata = read_groups.select(
        "read_group", "sample_name", "platform_unit"
    )
    for lookup_df in (
        contig_lengths,
        contig_lengths.toDF("mate_contig", "mate_contig_length"),
        read_group_metadata,
    ):
        reads = size_aware_join(
            reads, lookup_df, lookup_df.columns[:1], "aln_id", "left"
        )
    flag_columns = {
        **{name: flags.has_any(bit) for name, bit in FLAG_FIELDS.items()},
        "readMapped": flags.has_none(flags.UNMAPPED),
        "mateMapped": flags.has_any(flags.PAIRED) & flags.has_none(flags.MATE_UNMAPPED),
        "primaryAlignment": flags.has_none(flags.SECONDARY),
        "secondaryAlignment": flags.has_any(flags.SECONDARY),
    }
    return reads.withColumns(flag_columns).selectExpr(
        "aln_id",
        f"{_contig_struct_sql('contig', 'contig_length')} AS contig",
        "start_pos AS `start`",
        "end_pos AS `end`",
        "mapq",
        f"{_contig_struct_sql('mate_contig', 'mate_contig_length')} AS mateContig",
        "mate_start AS mateAlignmentStart",
        "read_name AS readName",
        "seq AS sequence",
        "qual",
        "cigar",
        r"if(exists(tags, tag -> tag IS NOT NULL), array_join(tags, '\t'), NULL) AS attributes",
        "read_group AS recordGroupName",
        "library AS recordGroupLibrary",
        "sample_name AS recordGroupSample",
        "platform_unit AS recordGroupPlatformUnit",
        *flag_columns,
    )


def to_nested_fragments(fragments: DataFrame) -> DataFrame:
    """Convert reference genome fragments to the nested schema."""
    fragment_counts = fragments.groupBy("contig").agg(F.count("*").alias("pieces"))
    return size_aware_join(
        fragments, fragment_counts, ["contig"], "fragment_no"
    ).selectExpr(
        f"{_contig_struct_sql('contig', 'contig_length')} AS contig",
        "seq AS fragmentSequence",
        "int(fragment_no) AS fragmentNumber",
        "frag_start AS fragmentStartPosition",
        "int(pieces) AS numberOfFragmentsInContig",
    )


def to_nested_variants(known_variants: DataFrame) -> DataFrame:
    """Convert known variants to the nested schema, dropping their identifiers and frequencies."""
    return known_variants.selectExpr(
        f"{_contig_struct_sql('contig', 'NULL')} AS contig",
        "pos AS `start`",
        "try_add(pos, length(ref_allele)) AS `end`",
        "ref_allele AS referenceAllele",
        "alt_allele AS alternateAllele",
    )
