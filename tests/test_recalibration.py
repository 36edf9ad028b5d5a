"""Tests for recalibration covariates and quality corrections with hand-computed expected results."""

import pytest

from readloom.operators import recalibration
from tests.builders import (
    random_dna,
    make_df,
    make_genome_df,
    known,
    make_known_variants_df,
    read,
    make_reads_df,
)
from tests.compare import assert_same_rows, collect_rows


def test_cycle_and_context_follow_sequencing_direction(spark):
    reads = [
        read(0, "1S4M", "GACTT", qual="II&II"),
        read(0, "3M1S", "ACGN", flags=16 + 128, read_group=None, mapq=0),
    ]
    observations = recalibration.observations(
        make_reads_df(spark, reads),
        make_genome_df(spark, "acgt"),
        make_known_variants_df(spark, [known(3, "T", "A")]),
    )
    forward = [("g", 40, 2, "GA", 1, 0), ("g", 40, 4, "CT", 1, 1)]
    reverse = [
        (None, 40, -4, "GT", 1, 0),
        (None, 40, -3, "CG", 1, 0),
        (None, 40, -2, "NN", 1, 0),
    ]
    assert_same_rows(observations.drop("empirical_quality"), forward + reverse)


def test_incremental_update_matches_full_recount_with_new_mask(spark):
    genome = random_dna(1100)
    old_mask = {995, 999, 1000, 1004}
    new_mask = {996, 1001, 1002, 1004, 1006}
    read_length_by_cigar = {"12M": 12, "2S3M1I3M2D4M1S": 14, "4M3N5M": 9}
    reads = [
        read(
            995,
            cigar,
            random_dna(length, flags),
            flags=flags,
            read_group=None if flags else "g",
        )
        for cigar, length in read_length_by_cigar.items()
        for flags in (0, 16, 128, 144, 1024)
    ]
    reads, fragments = make_reads_df(
        spark, [*reads, read(995, qual="I")]
    ), make_genome_df(spark, genome)

    def count_observations(mask):
        return recalibration.observations(
            reads,
            fragments,
            make_known_variants_df(spark, [known(pos, "A", "C") for pos in mask]),
        )

    changes = [
        ("1", pos, genome[pos], 1 if pos in old_mask else -1)
        for pos in old_mask ^ new_mask
    ]
    changes = make_df(
        spark, "contig string, pos long, ref_allele string, sign long", changes
    )
    assert_same_rows(
        recalibration.update_observations(count_observations(old_mask), reads, changes),
        collect_rows(count_observations(new_mask)),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes",
    [recalibration.MAX_BROADCAST_BYTES, 0],
    ids=["broadcast", "shuffled"],
)
def test_corrections_sum_shifts_round_half_up_and_clamp(spark, max_broadcast_bytes):
    shifts = [
        ("g", None, None, None, -10.0),
        ("g", 40, None, None, 0.5),
        ("g", 40, 2, None, 30.0),
        ("g", 40, None, "CG", -4.1),
        (None, None, None, None, 1.0),
    ]
    reads = [
        read(0, "5M", "ACGTA", qual="III'&"),
        read(0, "2M", read_group=None),
        read(0, "2M", read_group="unseen"),
        read(0, "2M", seq=None),
        read(0, "2M", qual=None),
    ]
    corrections = make_df(
        spark,
        "read_group string, quality int, read_cycle int, context string, shift double",
        shifts,
    )
    corrected = recalibration.apply_corrections(
        make_reads_df(spark, reads), corrections, max_broadcast_bytes
    )
    expected = [
        (1, "".join(chr(33 + q) for q in (31, 50, 26, 1, 5)), 4),
        (2, "JJ", 2),
        (3, "II", 0),
        (4, "II", 0),
    ]
    assert_same_rows(
        corrected.select("aln_id", "qual", "changed_bases"), [*expected, (5, None, 0)]
    )
