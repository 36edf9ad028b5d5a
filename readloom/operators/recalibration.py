"""Base quality score recalibration (BQSR): count mismatches per reported quality, then derive and apply corrections.

Bases are counted map-side and corrected within their read, so no per-base rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readloom.functions import cigar, flags
from readloom.functions.qualities import empirical_quality
from readloom.functions.text import piece
from readloom.kernels.covariates import (
    MAX_NEW_QUALITY,
    MIN_NEW_QUALITY,
    apply_recalibration,
    count_observations,
    shift_tables,
)
from readloom.operators.alignments import (
    blocks_on_embedded_reference,
    blocks_on_reference,
    cigar_operations,
)
from readloom.operators.filtering import filter_valid_reads, with_validity_flag
from readloom.operators.genome import build_reference_tiles
from readloom.operators.intervals import overlap_join_reads
from readloom.operators.skew import MAX_BROADCAST_ROWS, lookup
from readloom.storage import materialize, materialize_with_metric

MIN_OBSERVATIONS = 100
MAX_BROADCAST_BYTES = 128 << 20
BASES_PER_SLICE = 20_000_000
READS_PER_SLICE = 200_000

COVARIATES = ["read_group", "quality", "read_cycle", "context"]
# Correction levels, coarsest first, mapped to the covariates they group by.
SHIFT_LEVELS = {
    "group": ["read_group"],
    "quality": ["read_group", "quality"],
    "cycle": ["read_group", "quality", "read_cycle"],
    "context": ["read_group", "quality", "context"],
}

_IS_REVERSE = f"(flags & {flags.REVERSE}) != 0"
_RESULT_SCHEMA = "qual string, changed_bases int"


def _cycle_sql(offset: str) -> str:
    """Return SQL for a base's machine cycle, counted in sequencing direction and negative for the second read."""
    sign_sql = f"if((flags & {flags.SECOND_READ}) = 0, 1, -1)"
    return f"{sign_sql} * if({_IS_REVERSE}, octet_length(seq) - {offset}, {offset} + 1)"


def _block_covariates_sql(key_cols: Sequence[str]) -> list[str]:
    """Return SQL for the columns needed to count a block's observations, besides bases, qualities and reference."""
    previous_base_sql = piece(
        "'N' || seq || 'N'", f"block_offset + if({_IS_REVERSE}, block_size + 1, 0)", 1
    )
    return [
        *key_cols,
        f"{_IS_REVERSE} AS is_reverse",
        f"{_cycle_sql('block_offset')} AS first_cycle",
        f"{previous_base_sql} AS lead",
    ]


def count_partial_observations(
    reads: DataFrame, masked_tiles: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return per-task counts for ``sum_observations``. Reads with a masked ``ref_text`` skip the reference join."""
    key_cols = ["read_group", *group_cols]
    covariate_exprs = _block_covariates_sql(key_cols)
    usable_reads = reads.filter(flags.has_none(flags.UNUSABLE))
    if "ref_text" in reads.columns:
        joined = blocks_on_reference(
            usable_reads.filter("ref_text IS NULL"), masked_tiles, covariate_exprs
        )
        blocks = blocks_on_embedded_reference(
            usable_reads.filter("ref_text IS NOT NULL"), covariate_exprs
        ).unionByName(joined)
    else:
        blocks = blocks_on_reference(usable_reads, masked_tiles, covariate_exprs)
    return _count_blocks(blocks, key_cols)


def _count_blocks(blocks: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    blocks = blocks.selectExpr(
        *key_cols,
        "is_reverse",
        "first_cycle",
        "lead",
        "bases",
        "quals",
        "ref_bases || repeat('N', octet_length(bases) - octet_length(ref_bases)) AS ref_bases",
    )
    counts_schema = StructType.fromDDL(
        "quality int, read_cycle int, context string, observations long, mismatches long"
    )
    schema = StructType([*blocks.select(*key_cols).schema, *counts_schema])
    return blocks.mapInArrow(
        lambda batches: count_observations(batches, key_cols), schema
    )


def sum_observations(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum ``observations`` and ``mismatches`` by ``group_cols`` and add ``empirical_quality``."""
    return (
        counts.groupBy(*group_cols)
        .agg(
            F.expr("sum(observations) AS observations"),
            F.expr("sum(mismatches) AS mismatches"),
        )
        .withColumn("empirical_quality", empirical_quality())
    )


def observations(
    reads: DataFrame,
    fragments: DataFrame,
    known_sites: DataFrame | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count aligned bases and mismatches per combination of covariates, excluding ``known_sites`` (contig, pos).

    Uses valid primary reads, except duplicates and QC failures. ``group_cols`` lists extra read columns to group by.
    """
    counts = count_partial_observations(
        reads, build_reference_tiles(fragments, known_sites), group_cols
    )
    return sum_observations(counts, [*COVARIATES, *group_cols])


def update_observations(
    observation_counts: DataFrame, reads: DataFrame, changed_sites: DataFrame
) -> DataFrame:
    """Incrementally update ``observations`` for the same reads, counting only the bases at changed known sites.

    ``changed_sites`` has one row per site: contig, pos, ``ref_allele`` and ``sign``, which is -1 for a newly masked
    site and 1 for a newly unmasked one.
    """
    usable_reads = filter_valid_reads(reads.filter(flags.has_none(flags.UNUSABLE)))
    key_cols = ["read_group", "sign"]
    bases = (
        cigar_operations(
            overlap_join_reads(
                usable_reads, changed_sites, ("pos", "pos + 1"), unchecked=reads
            )
        )
        .filter(
            f"contains('{cigar.ALIGNED_OPS}', op) AND ref_start <= pos AND pos < ref_end"
        )
        .selectExpr(
            "*", "int(read_offset + pos - ref_start) AS block_offset", "1 AS block_size"
        )
        .selectExpr(
            *_block_covariates_sql(key_cols),
            f"{piece('seq', 'block_offset', 1)} AS bases",
            f"{piece('qual', 'block_offset', 1)} AS quals",
            "ref_allele AS ref_bases",
        )
    )
    deltas = _count_blocks(bases, key_cols).selectExpr(
        *COVARIATES,
        "sign * observations AS observations",
        "sign * mismatches AS mismatches",
    )
    counts = observation_counts.select(*deltas.columns).union(deltas)
    return sum_observations(counts, COVARIATES).filter("observations > 0")


def shifts(observation_counts: DataFrame) -> DataFrame:
    """Compute hierarchical corrections: per read group, then per reported quality, then per cycle and per context.

    Each level corrects the residual left by its parent levels. The window functions run on aggregated rows, whose
    count depends on read length rather than data volume.
    """
    sums = observation_counts.groupingSets(
        list(SHIFT_LEVELS.values()), *COVARIATES
    ).agg(
        F.expr("sum(observations) AS observations"),
        F.expr("sum(mismatches) AS mismatches"),
        F.expr(
            "-10 * log10(sum(observations * pow(10, -quality / 10)) / sum(observations)) AS mean_quality"
        ),
    )
    level_sql = """CASE WHEN quality IS NULL THEN 'group' WHEN read_cycle IS NOT NULL THEN 'cycle'
                    WHEN context IS NOT NULL THEN 'context' ELSE 'quality' END"""

    def shift_sql(expected_quality: str) -> str:
        return f"if(observations < {MIN_OBSERVATIONS}, 0D, empirical_quality - ({expected_quality}))"

    def get_parent_shift(parent_level: str, expected_quality: str) -> Column:
        parent_shift = F.expr(
            f"max(if(shift_level = '{parent_level}', {shift_sql(expected_quality)}, NULL))"
        )
        return parent_shift.over(Window.partitionBy(*SHIFT_LEVELS[parent_level]))

    return (
        sums.withColumns(
            {"shift_level": F.expr(level_sql), "empirical_quality": empirical_quality()}
        )
        .withColumn("group_shift", get_parent_shift("group", "mean_quality"))
        .withColumn(
            "quality_shift", get_parent_shift("quality", "quality + group_shift")
        )
        .selectExpr(
            "shift_level",
            *COVARIATES,
            "observations",
            "mismatches",
            "empirical_quality",
            f"""CASE shift_level WHEN 'group' THEN group_shift WHEN 'quality' THEN quality_shift
                ELSE {shift_sql('quality + group_shift + quality_shift')} END AS shift""",
        )
    )


def apply_corrections(
    reads: DataFrame,
    corrections: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return all records, applying the ``shifts`` output to ``qual`` for valid reads and adding ``changed_bases``.

    The correction lookup tables are broadcast if small enough; otherwise they are cogrouped with the reads.
    """
    per_group = (
        corrections.filter("shift != 0")
        .groupBy("read_group")
        .agg(
            F.expr(
                "collect_list(struct(quality, read_cycle, context, shift)) AS shifts"
            )
        )
        .select(
            "read_group",
            F.arrow_udf(shift_tables, "binary")("shifts").alias("shift_table"),
        )
    )
    per_group, size_bytes = materialize_with_metric(
        per_group, "shifts", F.sum(F.length("shift_table"))
    )

    prepared_reads = with_validity_flag(reads).selectExpr(
        *reads.columns,
        f"""struct(read_group, {_IS_REVERSE} AS is_reverse, {_cycle_sql('0')} AS first_cycle, 'N' AS lead,
                   if(is_sound, seq, NULL) AS bases, qual AS quals) AS calibration""",
    )
    correct_fn = (
        _correct_by_broadcast
        if size_bytes <= max_broadcast_bytes
        else _correct_by_shuffle
    )
    return (
        correct_fn(prepared_reads, per_group)
        .withColumn("qual", F.coalesce("calibration.qual", "qual"))
        .withColumn("changed_bases", F.expr("coalesce(calibration.changed_bases, 0)"))
        .drop("calibration")
    )


def _correct_by_broadcast(reads: DataFrame, per_group: DataFrame) -> DataFrame:
    tables = reads.sparkSession.sparkContext.broadcast(dict(per_group.collect()))
    recalibrate_udf = F.arrow_udf(
        lambda calibration: apply_recalibration(calibration, tables.value),
        _RESULT_SCHEMA,
    )
    return reads.withColumn("calibration", recalibrate_udf("calibration"))


def _correct_by_shuffle(reads: DataFrame, per_group: DataFrame) -> DataFrame:
    """Salt each read group into slices of bounded size and cogroup each with a copy of the group's corrections."""
    slice_count_sql = f"int(ceil(greatest(sum(octet_length(seq)) / {BASES_PER_SLICE}, count(*) / {READS_PER_SLICE})))"
    slice_counts = reads.groupBy("read_group").agg(
        F.expr(f"{slice_count_sql} AS slices")
    )
    slice_counts, group_count = materialize_with_metric(
        slice_counts, "group-sizes", F.count("*")
    )
    slice_counts = (
        F.broadcast(slice_counts) if group_count <= MAX_BROADCAST_ROWS else slice_counts
    )
    salted_reads = lookup(
        reads, slice_counts, ["read_group"], null_safe=True
    ).selectExpr("*", "pmod(hash(aln_id), slices) AS slice")
    replicated_tables = lookup(
        per_group, slice_counts, ["read_group"], null_safe=True
    ).selectExpr(
        "read_group", "explode(sequence(0, slices - 1)) AS slice", "shift_table"
    )
    read_schema = reads.drop("calibration").schema

    def recalibrate_slice(slice_reads: pa.Table, corrections: pa.Table) -> pa.Table:
        tables = {
            row["read_group"]: row["shift_table"] for row in corrections.to_pylist()
        }
        corrected = apply_recalibration(
            slice_reads["calibration"].combine_chunks(), tables
        )
        return slice_reads.select(read_schema.names).append_column(
            "calibration", corrected
        )

    cogrouped = salted_reads.groupBy("read_group", "slice").cogroup(
        replicated_tables.groupBy("read_group", "slice")
    )
    return cogrouped.applyInArrow(
        recalibrate_slice,
        StructType([*read_schema]).add(
            "calibration", StructType.fromDDL(_RESULT_SCHEMA)
        ),
    )


def recalibrate(
    reads: DataFrame, fragments: DataFrame, known_sites: DataFrame | None = None
) -> DataFrame:
    """Estimate base quality corrections from the reads and apply them."""
    return apply_corrections(reads, shifts(observations(reads, fragments, known_sites)))


def build_calibration_report(counts: DataFrame) -> DataFrame:
    """Compare reported and empirical quality before and after recalibration.

    A base's new quality depends only on its covariates, so the counts are re-aggregated without rescanning the reads.
    """
    corrections = materialize(shifts(counts).filter("shift != 0"), "shifts")
    for level, join_keys in SHIFT_LEVELS.items():
        level_shifts = corrections.filter(f"shift_level = '{level}'").selectExpr(
            *join_keys, f"shift AS {level}_shift"
        )
        counts = lookup(counts, level_shifts, join_keys, "left", null_safe=True)
    total_shift_sql = " + ".join(
        f"coalesce({level}_shift, 0)" for level in SHIFT_LEVELS
    )
    new_quality_sql = f"int(least(greatest(floor(quality + {total_shift_sql} + 0.5D), {MIN_NEW_QUALITY}), {MAX_NEW_QUALITY}))"
    counts_by_stage = counts.selectExpr(
        "read_group",
        "observations",
        "mismatches",
        f"stack(2, 'before', quality, 'after', {new_quality_sql})",
    ).toDF("read_group", "observations", "mismatches", "stage", "quality")
    return sum_observations(counts_by_stage, ["read_group", "stage", "quality"])
