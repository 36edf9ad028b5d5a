"""Realign reads around insertions and deletions.

Aligners process each read independently, so an indel near the end of a read is reported as mismatches. This module
merges indels into *targets*, builds a *consensus* sequence per candidate indel, and scores each target's reads against
all of its consensuses. If one scores sufficiently better than the reference, the reads are realigned to it.

Reads are scored independently and their gains summed, so a high-coverage target is never gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions import cigar
from readloom.functions.alleles import VARIANT_KEY, apply_variant
from readloom.functions.text import piece
from readloom.functions.validity import DEFAULT_MIN_MAPQ
from readloom.kernels.placement import best_placements
from readloom.operators import indels
from readloom.operators.filtering import filter_valid_reads, filter_passing_reads
from readloom.operators.genome import with_reference_sequence
from readloom.operators.intervals import (
    MERGE_TILE_SIZE,
    overlap_join_reads,
    with_chain_start,
    with_tiles,
)
from readloom.operators.skew import lookup, repartition_for_compute
from readloom.storage import materialize

WINDOW_PADDING = 300
TARGET_KEY = ["contig", "target_start"]


@dataclass(frozen=True)
class RealignOptions:
    """Limits and thresholds for indel realignment."""

    max_indel_size: int = indels.DEFAULT_MAX_INDEL_SIZE
    max_consensus_number: int = 30
    log_odds_threshold: float = 5.0
    max_target_size: int = 3000


def find_target_alleles(
    read_indels: DataFrame,
    fragments: DataFrame,
    known_variants: DataFrame | None = None,
    options: RealignOptions = RealignOptions(),
) -> DataFrame:
    """Return one row per target and distinct indel, from ``extract_read_indels`` output and any ``known_variants``.

    If known variants are given, only they are candidates, but read indels still affect the target boundaries.
    Targets are at most ``max_target_size`` long, so each tile can build its own by looking that far past its end.
    """
    if known_variants is None:
        normalized = indels.left_normalize_indels(read_indels, fragments).withColumn(
            "is_candidate", F.lit(True)
        )
    else:
        known_indels = indels.extract_known_indels(
            known_variants.select(*VARIANT_KEY), options.max_indel_size
        )
        normalized = indels.left_normalize_indels(
            read_indels.unionByName(known_indels, allowMissingColumns=True), fragments
        )
        normalized = normalized.selectExpr(
            "*", "raw_ref <=> stated_ref AS is_candidate"
        )
        normalized = normalized.filter("is_candidate OR aln_id IS NOT NULL")
    distinct_indels = normalized.groupBy(*VARIANT_KEY).agg(
        F.count("aln_id").alias("evidence_count"),
        F.count_distinct("aln_id").alias("support"),
        F.bool_or("is_candidate").alias("is_candidate"),
    )

    end_sql = "pos + length(ref_allele)"
    tiled = with_tiles(
        distinct_indels,
        f"greatest(pos - {options.max_target_size}, 0)",
        end_sql,
        MERGE_TILE_SIZE,
    )
    return (
        with_chain_start(
            tiled.withColumn("end", F.expr(end_sql)),
            ["contig", "tile"],
            "pos",
            "end",
            join_touching=False,
        )
        .withColumnRenamed("chain_start", "target_start")
        .withColumn(
            "target_end", F.max("end").over(Window.partitionBy(*TARGET_KEY, "tile"))
        )
        .filter(
            f"target_start div {MERGE_TILE_SIZE} = tile AND target_end - target_start <= {options.max_target_size}"
        )
        .drop("end")
    )


def targets(alleles: DataFrame) -> DataFrame:
    """Aggregate ``find_target_alleles`` output into evidence and allele counts per target."""
    return (
        alleles.groupBy(*TARGET_KEY, "target_end", "tile")
        .agg(
            F.sum("evidence_count").alias("evidence_count"),
            F.count("*").alias("allele_count"),
        )
        .drop("tile")
    )


def build_target_windows(
    alleles: DataFrame, fragments: DataFrame, options: RealignOptions = RealignOptions()
) -> DataFrame:
    """For each target with candidates, return the top ``candidates`` ranked by support and the padded reference."""
    rank_window = Window.partitionBy(*TARGET_KEY, "tile").orderBy(
        F.desc("support"), "pos", "ref_allele", "alt_allele"
    )
    candidate_sql = "struct(consensus_no, pos, ref_allele, alt_allele, support)"
    ranked = (
        alleles.filter("is_candidate")
        .withColumn("consensus_no", F.row_number().over(rank_window))
        .filter(f"consensus_no <= {options.max_consensus_number}")
        .groupBy(*TARGET_KEY, "target_end", "tile")
        .agg(F.expr(f"sort_array(collect_list({candidate_sql})) AS candidates"))
        .drop("tile")
        .withColumn(
            "window_start", F.expr(f"greatest(target_start - {WINDOW_PADDING}, 0)")
        )
    )
    return with_reference_sequence(
        ranked,
        fragments,
        "window_start",
        f"target_end + {WINDOW_PADDING}",
        "window_seq",
    )


def build_consensuses(windows: DataFrame) -> DataFrame:
    """Explode ``build_target_windows`` output into one row per candidate, with its consensus sequence."""
    return windows.selectExpr("*", "explode(candidates) AS c").selectExpr(
        *TARGET_KEY,
        "target_end",
        "c.*",
        f"{apply_variant('c', 'window_seq', 'window_start')} AS consensus_seq",
    )


def assign_to_targets(reads: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Join each valid read to its leftmost overlapping target and add the ``overlapped_targets`` count."""
    read_window = Window.partitionBy("aln_id")
    overlaps = overlap_join_reads(
        filter_valid_reads(reads),
        targets_df,
        ("target_start", "target_end"),
        unchecked=reads,
    )
    return (
        repartition_for_compute(overlaps, "aln_id")
        .select(
            "*",
            F.count("*").over(read_window).alias("overlapped_targets"),
            F.min("target_start").over(read_window).alias("leftmost"),
        )
        .filter("target_start = leftmost")
        .drop("leftmost")
    )


def select_scorable_reads(reads: DataFrame, windows: DataFrame) -> DataFrame:
    """Return reads that have at most one gap and fit within their target's window, joined to that window.

    ``bases`` and ``quals`` exclude soft-clipped bases.
    """
    eligible_reads = reads.filter(
        f"{cigar.IS_SINGLE_MATCH} OR {cigar.count_operations('IDN')} <= 1"
    )
    return (
        assign_to_targets(eligible_reads, windows)
        .selectExpr(
            *windows.columns,
            "aln_id",
            "start_pos",
            "end_pos",
            "cigar",
            f"{cigar.leading_clip_length('S')} AS clipped",
            f"int(octet_length(seq) - clipped - {cigar.trailing_clip_length('S')}) AS read_length",
            f"upper({piece('seq', 'clipped', 'read_length')}) AS bases",
            f"{piece('qual', 'clipped', 'read_length')} AS quals",
        )
        .filter("start_pos >= window_start")
        .filter(
            "greatest(end_pos - window_start, read_length) <= octet_length(window_seq)"
        )
    )


def score_reads(scorable_reads: DataFrame) -> DataFrame:
    """Return the minimum alignment costs against the reference and the consensus for each read and candidate.

    ``present_cost`` is the cost of the read's current alignment.
    """

    def best_placement_sql(consensus_index: str, length_delta_sql: str) -> str:
        core_sql = f"on_cores[{consensus_index}]"
        return f"""least(
            on_left,
            named_struct('cost', {core_sql}.cost, 'offset', core_start + {core_sql}.offset),
            named_struct('cost', on_right.cost, 'offset', right_start + {length_delta_sql} + on_right.offset))"""

    length_delta_sql = "length(c.alt_allele) - length(c.ref_allele)"
    return (
        _with_placements(scorable_reads)
        .selectExpr("*", "explode(candidates) AS c")
        .filter(f"read_length <= octet_length(window_seq) + {length_delta_sql}")
        .withColumn(
            "on_consensus",
            F.expr(best_placement_sql("c.consensus_no", length_delta_sql)),
        )
        .selectExpr(
            "aln_id",
            *TARGET_KEY,
            "window_start",
            "cigar",
            "read_length",
            "c.*",
            "present_cost",
            f"{best_placement_sql('0', '0')}.cost AS ref_score",
            "on_consensus.cost AS consensus_score",
            "on_consensus.offset AS consensus_offset",
        )
    )


def _with_placements(scorable_reads: DataFrame) -> DataFrame:
    """Add each read's ``present_cost`` and its best placements ``on_left``, ``on_right`` and ``on_cores``.

    The target's left and right flanks are identical in every consensus, so they are searched once. Only the core
    region, where a placement overlaps the target, is searched separately for the reference and each candidate.
    """
    # The sequence the read is currently aligned to; inserted bases are compared with themselves.
    aligned_seq_sql = f"""concat({piece('window_seq', 'start_pos - window_start', 'before_gap')},
                         {piece('bases', 'before_gap', 'in_gap')},
                         {piece('window_seq', 'end_pos - window_start - after_gap', 'after_gap')})"""
    sequences_sql = f"""concat(
        array({aligned_seq_sql}, left(window_seq, left_end), substring(window_seq, right_start + 1), core),
        transform(candidates, c -> {apply_variant('c', 'core', 'window_start + core_start')}))"""
    placement_udf = F.arrow_udf(
        best_placements, "array<struct<cost: long, offset: int>>"
    )
    return (
        scorable_reads.selectExpr(
            "*",
            f"{cigar.aligned_length_before_gap()} AS before_gap",
            "greatest(read_length - (end_pos - start_pos), 0) AS in_gap",
            "read_length - before_gap - in_gap AS after_gap",
            "int(target_start - window_start) + 1 AS left_end",
            "int(target_end - window_start) AS right_start",
            "greatest(left_end - read_length, 0) AS core_start",
            f"{piece('window_seq', 'core_start', 'right_start + read_length - core_start')} AS core",
        )
        .withColumn(
            "placements", placement_udf("bases", "quals", F.expr(sequences_sql))
        )
        .selectExpr(
            "*",
            "placements[0].cost AS present_cost",
            "placements[1] AS on_left",
            "placements[2] AS on_right",
            "slice(placements, 4, size(placements)) AS on_cores",
        )
    )


def select_best_consensuses(
    scores: DataFrame, options: RealignOptions = RealignOptions()
) -> DataFrame:
    """Select each target's candidate with the highest gain over the reference and flag if it exceeds the threshold."""
    gains = scores.groupBy(
        *TARGET_KEY, "consensus_no", "pos", "ref_allele", "alt_allele"
    ).agg(
        F.expr("sum(greatest(ref_score - consensus_score, 0)) AS gain"),
        F.expr("count_if(consensus_score < ref_score) AS improved_reads"),
    )
    candidate_sql = "struct(consensus_no, pos, ref_allele, alt_allele, improved_reads, gain / 10 AS log_odds)"
    return (
        gains.groupBy(*TARGET_KEY)
        .agg(F.expr(f"min_by({candidate_sql}, struct(-gain, consensus_no)) AS best"))
        .select(*TARGET_KEY, "best.*")
        .withColumn("is_accepted", F.col("log_odds") > options.log_odds_threshold)
    )


def compute_new_alignments(
    scores: DataFrame, options: RealignOptions = RealignOptions()
) -> DataFrame:
    """Return (aln_id, new_start, new_end, new_cigar) for reads that span an accepted indel and align better with it."""
    # Rows with no score improvement cannot affect consensus selection or cause a realignment.
    improved = materialize(
        scores.filter("consensus_score < ref_score"), "improved-reads"
    )
    accepted = (
        select_best_consensuses(improved, options)
        .filter("is_accepted")
        .select(*TARGET_KEY, "consensus_no")
    )
    new_cigar_sql = cigar.with_single_indel(
        "before", "if(deleted > 0, deleted || 'D', inserted || 'I')", "after"
    )
    return (
        lookup(improved, accepted, [*TARGET_KEY, "consensus_no"])
        .selectExpr(
            "*",
            "length(ref_allele) - 1 AS deleted",
            "length(alt_allele) - 1 AS inserted",
            "window_start + consensus_offset AS new_start",
            "pos + 1 - new_start AS before",
            "read_length - before - inserted AS after",
        )
        .filter("before > 0 AND after > 0 AND consensus_score < present_cost")
        .selectExpr(
            "aln_id",
            "new_start",
            "pos + 1 + deleted + after AS new_end",
            f"{new_cigar_sql} AS new_cigar",
        )
    )


def find_realignments(
    reads: DataFrame,
    fragments: DataFrame,
    known_variants: DataFrame | None = None,
    options: RealignOptions = RealignOptions(),
    excluded_ids: DataFrame | None = None,
) -> DataFrame:
    """Build targets, score passing reads and return the ``compute_new_alignments`` result.

    Reads whose ``aln_id`` is in ``excluded_ids`` are neither used as evidence nor realigned. The exclusion is applied
    only to the few rows that contain an indel or overlap a target, so the caller avoids a join against all reads.
    """

    def drop_excluded(df: DataFrame) -> DataFrame:
        if excluded_ids is None:
            return df
        # Avoid an anti join: Spark would push it below the join with the targets and shuffle all reads.
        flagged = df.join(
            excluded_ids.selectExpr("aln_id", "true AS is_ignored"), "aln_id", "left"
        )
        return flagged.filter("is_ignored IS NULL").select(*df.columns)

    alleles = find_target_alleles(
        drop_excluded(indels.extract_read_indels(reads, options.max_indel_size)),
        fragments,
        known_variants,
        options,
    )
    windows = materialize(build_target_windows(alleles, fragments, options), "targets")
    # Skip reads that match the reference exactly, since their score cannot improve.
    mismatched_reads = select_scorable_reads(reads, windows).filter(
        "NOT contains(window_seq, bases)"
    )
    return compute_new_alignments(score_reads(drop_excluded(mismatched_reads)), options)


def apply_realignments(reads: DataFrame) -> DataFrame:
    """Apply and drop the ``compute_new_alignments`` columns (null for unchanged reads), and add ``is_realigned``.

    Realigned reads keep their original start and CIGAR in the OP and OC tags.
    """
    updates = {
        "is_realigned": "new_cigar IS NOT NULL",
        "start_pos": "coalesce(new_start, start_pos)",
        "end_pos": "coalesce(new_end, end_pos)",
        "cigar": "coalesce(new_cigar, cigar)",
    }
    if "tags" in reads.columns:
        updates["tags"] = """if(new_cigar IS NULL, tags, concat(
            filter(coalesce(tags, array()), tag -> (tag RLIKE '^O[PC]:') IS NOT TRUE),
            array('OP:i:' || (start_pos + 1), 'OC:Z:' || cigar)))"""
    updated_reads = reads.withColumns(
        {name: F.expr(sql) for name, sql in updates.items()}
    )
    return updated_reads.drop("new_start", "new_end", "new_cigar")


def realign(
    reads: DataFrame,
    fragments: DataFrame,
    known_variants: DataFrame | None = None,
    options: RealignOptions = RealignOptions(),
    min_mapq: int = DEFAULT_MIN_MAPQ,
) -> DataFrame:
    """Return all records, with passing reads realigned around observed indels or, if given, ``known_variants``."""
    realignments = find_realignments(
        filter_passing_reads(reads, min_mapq), fragments, known_variants, options
    )
    return apply_realignments(reads.join(realignments, "aln_id", "left"))
