"""Filter out malformed alignments and select reads suitable for variant calling.

Validating a record scans every base, so it is deferred as long as possible: base-level operators take the output
of ``filter_passing_reads`` and drop malformed reads themselves, after applying their own cheaper filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions import flags
from readloom.functions.validity import (
    DEFAULT_MIN_MAPQ,
    alignment_error,
    has_good_mapq,
    is_sound,
    is_usable,
)
from readloom.storage import materialize

IS_VALID_COLUMN = "is_sound"


def with_validity_flag(reads: DataFrame) -> DataFrame:
    """Add the ``is_sound`` column if missing. When it is persisted, downstream steps use it instead of revalidating."""
    return (
        reads
        if IS_VALID_COLUMN in reads.columns
        else reads.withColumn(IS_VALID_COLUMN, is_sound())
    )


def filter_valid_reads(reads: DataFrame) -> DataFrame:
    """Return the mapped, well-formed records."""
    return reads.filter(
        IS_VALID_COLUMN if IS_VALID_COLUMN in reads.columns else is_sound()
    )


def find_malformed_reads(reads: DataFrame) -> DataFrame:
    """Return malformed mapped records with all their columns and the validation error in ``problem``."""
    return reads.filter(flags.has_none(flags.UNMAPPED) & ~is_sound()).withColumn(
        "problem", alignment_error()
    )


def filter_passing_reads(
    reads: DataFrame,
    min_mapq: int = DEFAULT_MIN_MAPQ,
    condition: Column | str | None = None,
) -> DataFrame:
    """Return records that pass the flag and mapping quality filters for calling, and the optional ``condition``."""
    usable_reads = reads.filter(is_usable(min_mapq))
    return usable_reads if condition is None else usable_reads.filter(condition)


def passing_reads(
    reads: DataFrame,
    min_mapq: int = DEFAULT_MIN_MAPQ,
    condition: Column | str | None = None,
) -> DataFrame:
    """Return reads suitable for calling by applying ``filter_passing_reads`` and dropping malformed records."""
    return filter_valid_reads(filter_passing_reads(reads, min_mapq, condition))


def materialize_read_spans(reads: DataFrame) -> DataFrame:
    """Materialize only the ID and interval of each read, for steps that scan them more than once."""
    return materialize(
        reads.select("aln_id", "contig", "start_pos", "end_pos"), "spans"
    )


def count_filter_outcomes(
    reads: DataFrame, min_mapq: int = DEFAULT_MIN_MAPQ
) -> DataFrame:
    """Count the records in each read group that pass, and those rejected for each reason."""
    outcome = (
        F.when(flags.has_any(flags.UNMAPPED), "unmapped")
        .when(flags.has_any(flags.SECONDARY), "secondary")
        .when(flags.has_any(flags.SUPPLEMENTARY), "supplementary")
        .when(flags.has_any(flags.QC_FAILED), "qc_fail")
        .when(flags.has_any(flags.DUPLICATE), "duplicate")
        .when(~is_sound(), "malformed")
        .when(~has_good_mapq(min_mapq), "low_mapq")
        .otherwise("pass")
    )
    counts = reads.groupBy("read_group", outcome.alias("outcome")).agg(
        F.count("*").alias("read_count")
    )
    return counts.withColumn(
        "share",
        F.col("read_count")
        / F.sum("read_count").over(Window.partitionBy("read_group")),
    )
