"""Left-normalize insertions and deletions so that equivalent indels share the same join key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import alleles, cigar
from readloom.functions.alleles import VARIANT_KEY
from readloom.functions.text import piece
from readloom.operators.alignments import cigar_operations
from readloom.operators.genome import with_reference_sequence
from readloom.operators.skew import lookup
from readloom.storage import materialize, materialize_with_metric

DEFAULT_MAX_INDEL_SIZE = 500

_RAW_INDEL_KEY = ["contig", "raw_pos", "deleted", "inserted"]
_INITIAL_LOOKBACK = 200
_LOOKBACK_GROWTH = 16


def left_normalize_indels(
    indels: DataFrame, fragments: DataFrame, lookback: int = _INITIAL_LOOKBACK
) -> DataFrame:
    """Add pos, ref_allele and alt_allele of the leftmost equivalent indel. The result is cheap to reuse.

    Input rows must have contig, ``raw_pos`` (the anchor position just before the indel), ``deleted`` (the number of
    deleted bases) and ``inserted`` (the inserted bases, in uppercase). Also adds ``raw_ref``, the reference sequence
    at the anchor and the deleted positions. Indels outside the reference are dropped.

    The reference is looked up once per distinct raw indel.
    """
    indels = materialize(indels, "indels")
    return lookup(
        indels,
        _normalize_distinct_indels(
            indels.select(*_RAW_INDEL_KEY).distinct(), fragments, lookback
        ),
        _RAW_INDEL_KEY,
    )


def _normalize_distinct_indels(
    distinct_indels: DataFrame, fragments: DataFrame, lookback: int
) -> DataFrame:
    """Shift indels left, retrying with a larger ``lookback`` for the rare ones whose repeat extends beyond it."""
    shifted = _shift_left(distinct_indels, fragments, lookback)
    shifted, pending_count = materialize_with_metric(
        shifted, "forms", F.count_if("still_moving")
    )
    normalized = shifted.filter("NOT still_moving").drop("still_moving")
    if not pending_count:
        return normalized
    pending = shifted.filter("still_moving").select(*_RAW_INDEL_KEY)
    return normalized.unionByName(
        _normalize_distinct_indels(pending, fragments, lookback * _LOOKBACK_GROWTH)
    )


def _with_max_left_shift(indels: DataFrame) -> DataFrame:
    """Add ``room``: how far the indel bases ``unit`` can shift left into ``before`` without changing the sequence.

    Both strings are matched in reverse. A regex backreference skips the full copies of the unit, so a long repeat
    takes a single pass and only the final partial copy is compared base by base.
    """
    full_repeats = (
        r"regexp_extract(reverse(concat(before, '|', unit)), r'^([^|]++)\|(\1*+)', 2)"
    )
    base_matches = "skipped + i <= length(before) AND substring(before, -skipped - i, 1) = substring(unit, -i, 1)"
    partial_repeat_length = f"int(array_position(transform(sequence(1, length(unit)), i -> {base_matches}), false)) - 1"
    return indels.selectExpr(
        "*",
        f"length({full_repeats}) AS skipped",
        f"skipped + {partial_repeat_length} AS room",
    )


def _shift_left(indels: DataFrame, fragments: DataFrame, lookback: int) -> DataFrame:
    flank_length = f"int(least(raw_pos, {lookback}))"
    indels_with_context = (
        with_reference_sequence(
            indels,
            fragments,
            f"raw_pos - {flank_length}",
            "raw_pos + 1 + deleted",
            "context",
        )
        .filter(f"length(context) = {flank_length} + 1 + deleted")
        .selectExpr(
            "*",
            f"left(context, {flank_length} + 1) AS before",
            "if(deleted > 0, right(context, deleted), inserted) AS unit",
        )
    )
    return (
        _with_max_left_shift(indels_with_context)
        .selectExpr(
            "*",
            f"least(room, {flank_length}) AS shift",
            f"substring(concat(before, unit), {flank_length} - shift + 1, length(unit) + 1) AS long_allele",
        )
        .selectExpr(
            *indels.columns,
            "right(context, deleted + 1) AS raw_ref",
            "raw_pos - shift AS pos",
            "if(deleted > 0, long_allele, left(long_allele, 1)) AS ref_allele",
            "if(deleted > 0, left(long_allele, 1), long_allele) AS alt_allele",
            "room > shift AND shift < raw_pos AS still_moving",
        )
    )


def extract_read_indels(
    reads: DataFrame, max_indel_size: int = DEFAULT_MAX_INDEL_SIZE
) -> DataFrame:
    """Extract the I and D CIGAR operations of the reads as input for ``left_normalize_indels``."""
    return (
        cigar_operations(reads.filter("contains(cigar, 'I') OR contains(cigar, 'D')"))
        .filter(f"op IN ('I', 'D') AND op_length <= {max_indel_size}")
        .selectExpr(
            "aln_id",
            "op_no",
            "start_pos",
            "end_pos",
            "contig",
            "ref_start - 1 AS raw_pos",
            "int(ref_end - ref_start) AS deleted",
            "upper(substring(seq, read_offset + 1, read_end - read_offset)) AS inserted",
        )
    )


def extract_known_indels(
    known_variants: DataFrame, max_indel_size: int = DEFAULT_MAX_INDEL_SIZE
) -> DataFrame:
    """Extract simple insertions and deletions from known variants as input for ``left_normalize_indels``.

    Callers should check ``stated_ref`` against ``raw_ref`` after normalization. Other columns are passed through.
    """
    return (
        known_variants.withColumns(alleles.uppercase_alleles())
        .filter(alleles.variant_class().isin("insertion", "deletion"))
        .filter((alleles.indel_length() <= max_indel_size) & F.expr("pos >= 0"))
        .selectExpr(
            *(column for column in known_variants.columns if column not in VARIANT_KEY),
            "contig",
            "pos AS raw_pos",
            "length(ref_allele) - 1 AS deleted",
            "substring(alt_allele, 2) AS inserted",
            "ref_allele AS stated_ref",
        )
        .distinct()
    )


def collect_indel_evidence(
    reads: DataFrame, fragments: DataFrame, max_indel_size: int = DEFAULT_MAX_INDEL_SIZE
) -> DataFrame:
    """Return one left-normalized row per insertion or deletion observed in a read."""
    evidence = left_normalize_indels(
        extract_read_indels(reads, max_indel_size), fragments
    )
    return evidence.select(
        "aln_id", "op_no", "start_pos", "end_pos", "raw_pos", *VARIANT_KEY
    )


def known_indel_catalog(
    known_variants: DataFrame,
    fragments: DataFrame,
    max_indel_size: int = DEFAULT_MAX_INDEL_SIZE,
) -> DataFrame:
    """Return one row per known indel that matches the reference, with its smallest variant ID and its source files."""
    known_indels = extract_known_indels(
        known_variants.select(*VARIANT_KEY, "variant_id", "source_file"), max_indel_size
    )
    return (
        left_normalize_indels(known_indels, fragments)
        .filter("raw_ref = stated_ref")
        .groupBy(*VARIANT_KEY)
        .agg(
            F.min("variant_id").alias("variant_id"),
            F.sort_array(F.collect_set("source_file")).alias("source_files"),
        )
    )


def left_align(reads: DataFrame, fragments: DataFrame) -> DataFrame:
    """Left-align single-indel reads within the reference, returning the new ``cigar`` and the shift ``moved_by``."""
    operations = cigar_operations(
        reads.filter(f"{cigar.count_operations('ID')} = 1 AND NOT contains(cigar, 'N')")
    )
    indels = operations.filter("op IN ('I', 'D')").selectExpr(
        "aln_id",
        "contig",
        "start_pos",
        "end_pos",
        "cigar",
        "op",
        "op_length",
        "ref_start - start_pos AS aligned_before",
        "end_pos - ref_end AS aligned_after",
        "if(op = 'I', upper(right(left(seq, read_end), int(aligned_before + op_length))), NULL) AS read_text",
    )
    indels_with_context = (
        with_reference_sequence(indels, fragments, "start_pos", "end_pos", "ref_text")
        .filter("length(ref_text) = end_pos - start_pos")
        .selectExpr(
            "*",
            "left(coalesce(read_text, ref_text), int(aligned_before)) AS before",
            f"{piece('coalesce(read_text, ref_text)', 'aligned_before', 'op_length')} AS unit",
        )
    )
    shifted_cigar = cigar.with_single_indel(
        "aligned_before - moved_by", "concat(op_length, op)", "aligned_after + moved_by"
    )
    return (
        _with_max_left_shift(indels_with_context)
        .withColumn("moved_by", F.expr("least(room, int(aligned_before) - 1)"))
        .selectExpr(
            "aln_id", f"if(moved_by = 0, cigar, {shifted_cigar}) AS cigar", "moved_by"
        )
    )
