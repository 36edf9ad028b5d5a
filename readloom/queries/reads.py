"""Queries that validate, filter and summarize alignments and assign them to reference fragments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.functions.alleles import VARIANT_KEY
from readloom.functions.validity import DEFAULT_MIN_MAPQ
from readloom.kernels.fragment import MISMATCH_COUNTS, MISMATCH_SCHEMA, count_mismatches
from readloom.operators import alignments, dictionaries, filtering, fragments
from readloom.operators.fragments import FRAGMENT_KEY
from readloom.sinks.tables import write_table
from readloom.sources.dataset import Dataset
from readloom.storage import create_scratch_folder


def alignment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed mapped records and return the validation error for each."""
    malformed_reads = filtering.find_malformed_reads(Dataset(spark, data_dir).reads)
    return write_table(
        malformed_reads, f"{create_scratch_folder(spark, 'quarantine')}/reads"
    ).select("aln_id", "problem")


def read_filter(
    spark: SparkSession,
    data_dir: str,
    min_mapq: int = DEFAULT_MIN_MAPQ,
    condition: Column | str | None = None,
) -> DataFrame:
    """Return the reads that pass the variant calling filters."""
    passing_reads = filtering.passing_reads(
        Dataset(spark, data_dir).reads, min_mapq, condition
    )
    return passing_reads.select(
        "aln_id", "read_group", "contig", "start_pos", "end_pos", "mapq", "cigar"
    )


def read_filter_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads by read group and filter outcome."""
    return filtering.count_filter_outcomes(Dataset(spark, data_dir).reads)


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize SAM flags per read group as an initial quality check."""
    return dictionaries.flag_summary(Dataset(spark, data_dir).reads)


def sequence_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the contigs of the passing reads with the reference."""
    dataset = Dataset(spark, data_dir)
    return dictionaries.sequence_dictionary(dataset.passing, dataset.fragments)


def read_group_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the read groups of the passing reads with their declared sample and lane."""
    dataset = Dataset(spark, data_dir)
    return dictionaries.read_group_dictionary(
        dataset.passing, dataset.table("read_groups")
    )


def cigar_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CIGAR operations of each valid alignment with their read offsets and reference coordinates."""
    return alignments.cigar_operations(Dataset(spark, data_dir).reads).selectExpr(
        "aln_id",
        "op_no",
        "op",
        "try_cast(op_length AS INT) AS op_length",
        "read_offset",
        "ref_start",
        "ref_end",
    )


def mismatch_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each alignment's edit distance (NM) and mismatch string (MD) against the reference."""
    dataset = Dataset(spark, data_dir)
    return alignments.mismatch_tags(dataset.reads, dataset.fragments)


def fragment_reads_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passing read to the fragment containing its last base, with padding copies near boundaries."""
    dataset = Dataset(spark, data_dir)
    assigned_reads = fragments.deliver_by_last_base(
        filtering.materialize_read_spans(dataset.passing), dataset.fragments
    )
    return assigned_reads.select(*FRAGMENT_KEY, "aln_id", "is_padding")


def fragment_reads_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each passing read to every fragment whose padded interval it overlaps."""
    dataset = Dataset(spark, data_dir)
    assigned_reads = fragments.deliver_by_overlap(dataset.passing, dataset.fragments)
    return assigned_reads.select(
        *FRAGMENT_KEY, "aln_id", "overlap_length", "is_padding"
    )


def fragment_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches per fragment and sample by applying a plain Python function to each fragment."""
    dataset = Dataset(spark, data_dir)

    def sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*FRAGMENT_KEY, "sample_name").agg(
            *(F.sum(name).alias(name) for name in MISMATCH_COUNTS)
        )

    return fragments.apply_to_fragments(
        count_mismatches,
        MISMATCH_SCHEMA,
        reads=dataset.passing.select(
            "aln_id",
            "read_group",
            "contig",
            "start_pos",
            "end_pos",
            "cigar",
            "seq",
            "qual",
        ),
        fragments=dataset.fragments,
        known=dataset.table("known_snps").select(*VARIANT_KEY),
        read_groups=dataset.table("read_groups"),
        combine=sum_partial_counts,
    )


def balanced_genome_shards(
    spark: SparkSession, data_dir: str, shards: int = fragments.DEFAULT_SHARDS
) -> DataFrame:
    """Split the genome into contiguous shards with equal numbers of passing reads."""
    return fragments.build_balanced_shards(
        filtering.materialize_read_spans(Dataset(spark, data_dir).passing), shards
    )
