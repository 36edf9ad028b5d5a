"""Tests for validating and filtering alignments and assigning them to reference fragments."""

import time

import pandas as pd
import pytest

from readloom.operators import alignments, filtering, fragments, mates
from readloom.sources import schemas
from tests.builders import (
    random_dna,
    make_fragment_rows,
    make_df,
    make_genome_df,
    known,
    make_known_variants_df,
    read,
    make_reads_df,
)
from tests.compare import assert_same_rows


def test_reports_first_validation_error_per_record(spark):
    cases = [
        (read(0, "2H3S4M1I2=1D1X5N2M1S1H"), None),
        (read(0, "1M1I" * 4000 + "1M"), None),
        (read(-1, flags=4), None),
        (read(-1, cigar=None), "position"),
        (read(0, "5M2S3M"), "cigar"),
        (read(0, "4M1I1D5M"), "cigar"),
        (read(0, "0M", seq="", qual=""), "cigar"),
        (read(0, end_pos=11, seq="?"), "end"),
        (read(0, seq="ACGTACGTAÄ"), "seq"),
        (read(0, qual="IIIIIIIII\n"), "qual"),
    ]
    malformed_df = filtering.find_malformed_reads(
        make_reads_df(spark, [row for row, _ in cases])
    )
    expected = [
        (aln_id, error) for aln_id, (_, error) in enumerate(cases, start=1) if error
    ]
    assert_same_rows(malformed_df.select("aln_id", "problem"), expected)


def test_cigar_expansion_scales_roughly_linearly(spark):
    def time_expansion(num_repeats):
        reads = make_reads_df(
            spark, [read(7, "3M1D2M1I" * num_repeats + "1M")] * 10
        ).repartition(1)
        start = time.monotonic()
        cigar_ops = (
            alignments.cigar_operations(reads)
            .select("op_no", "op", "read_offset", "ref_start")
            .distinct()
        )
        pattern = [(0, "M", 0, 7), (1, "D", 3, 10), (2, "M", 3, 11), (3, "I", 5, 13)]
        expected = [
            (op_no + 4 * n, op, offset + 6 * n, pos + 6 * n)
            for n in range(num_repeats + 1)
            for op_no, op, offset, pos in pattern
        ]
        assert_same_rows(cigar_ops, expected[:-3])
        return time.monotonic() - start

    assert time_expansion(1000) * 8 > time_expansion(4000)


def test_mate_fields_are_repaired_only_from_valid_mates(spark):
    def make_pair(name, mate):
        common_fields = {"read_name": name, "mate_contig": "1", "mate_start": 50}
        return [
            read(50, flags=65, **common_fields),
            mate | common_fields | {"flags": mate["flags"] | 129},
        ]

    unmapped = read(0, flags=4, contig=None, start_pos=None)
    rows = [
        *make_pair("moved", read(70, flags=16)),
        *make_pair("malformed", read(-1)),
        *make_pair("unmapped", unmapped),
    ]
    repaired = mates.repair_mate_fields(make_reads_df(spark, rows)).where(
        "aln_id % 2 = 1"
    )
    expected = [(97, "1", 70, True), (65, "1", 50, False), (73, None, None, True)]
    assert_same_rows(
        repaired.select("flags", "mate_contig", "mate_start", "is_repaired"), expected
    )


def test_filter_applies_min_mapq_and_custom_condition(spark):
    reads = make_reads_df(
        spark,
        [
            read(0, mapq=5),
            read(0, mapq=4),
            read(0, mapq=255),
            read(0, library="other"),
            read(0),
        ],
    )
    passing = filtering.passing_reads(reads, min_mapq=5, condition="library = 'lib'")
    assert_same_rows(passing.select("aln_id"), [(1,), (5,)])


def test_mismatch_tags_count_across_insertions_and_tile_boundaries(spark):
    genome = make_genome_df(spark, "T" * 996 + "ACGTACGTNA")
    reads = make_reads_df(
        spark, [read(996, "1S2M1I1M2D5M", "GATGGAGTNA"), read(1000, "7M")]
    )
    assert_same_rows(alignments.mismatch_tags(reads, genome), [(1, 6, "1C1^TA0C2N1")])


def test_reads_near_fragment_boundaries_are_replicated_as_padding(spark):
    starts = [0, 1000, 1300, 1301, 2995, 3000]
    assigned_df = fragments.deliver_by_last_base(
        make_reads_df(spark, map(read, starts)),
        make_genome_df(spark, random_dna(4000), 1000),
        length=1000,
    )
    non_padding_rows = [
        (1, 0, False),
        (2, 1, False),
        (3, 1, False),
        (4, 1, False),
        (5, 3, False),
        (6, 3, False),
    ]
    # Fragment 2 is dropped because it only receives padding reads.
    assert_same_rows(
        assigned_df.select("aln_id", "fragment_no", "is_padding"),
        [*non_padding_rows, (2, 0, True), (3, 0, True)],
    )


@pytest.fixture
def fragment_inputs(spark):
    return {
        "reads": make_reads_df(spark, [read(5)] * 30 + [read(10_001)]),
        "fragments": make_genome_df(spark, random_dna(10_100)),
        "known": make_known_variants_df(
            spark, [known(7, "A", "C"), known(9, "A", "C")]
        ),
        "read_groups": make_df(spark, schemas.READ_GROUPS, [("g", "donor")]),
    }


def test_apply_with_combiner_splits_skewed_fragments(fragment_inputs):
    def count_reads_per_known_site(fragment):
        sample = fragment.read_groups["sample_name"].item()
        is_padding = fragment.all_reads()["is_padding"]
        sites = fragment.known_variants[["pos"]]
        return sites.assign(
            sample=sample, own=sum(~is_padding), padding=sum(is_padding)
        )

    def combine_counts(partial_counts):
        return partial_counts.groupBy("pos", "sample").agg(
            {"own": "sum", "padding": "sum", "*": "count"}
        )

    schema = "pos long, sample string, own long, padding long"
    result = fragments.apply_to_fragments(
        count_reads_per_known_site,
        schema,
        **fragment_inputs,
        combine=combine_counts,
        reads_per_call=11,
    )
    result = result.select("pos", "sample", "sum(own)", "sum(padding)", "count(1)")
    assert_same_rows(result, [(7, "donor", 30, 1, 3), (9, "donor", 30, 1, 3)])


@pytest.mark.parametrize(
    "broadcast_rows", [100, 1], ids=["header broadcast", "header read from its files"]
)
def test_apply_without_combiner_passes_all_reads_and_full_header_in_one_call(
    spark, monkeypatch, broadcast_rows
):
    def summarize_fragment(fragment):
        starts = pd.concat(batch["start_pos"] for batch in fragment.read_batches)
        header = ",".join(
            [*fragment.read_groups["read_group"], *fragment.contigs["contig"]]
        )
        row = (
            len(starts),
            starts.median(),
            len(fragment.known_variants),
            fragment.contig_length,
            header,
        )
        return pd.DataFrame(
            [row], columns=["reads", "median", "known", "length", "header"]
        )

    monkeypatch.setattr(fragments, "MAX_BROADCAST_ROWS", broadcast_rows)
    position_exprs = ["'1' AS contig", "id div 20 AS start_pos", "6000L AS end_pos"]
    reads = spark.range(100_000).selectExpr("id AS aln_id", *position_exprs)
    result = fragments.apply_to_fragments(
        summarize_fragment,
        "reads long, median double, known long, length long, header string",
        reads,
        make_df(
            spark,
            schemas.FRAGMENTS,
            make_fragment_rows({"1": random_dna(10_100), "2": "A"}),
        ),
        make_known_variants_df(
            spark, [known(7, "A", "C")] * 25_000 + [known(10_007, "A", "C")]
        ),
        make_df(spark, schemas.READ_GROUPS, [("c",), ("a",), ("b",)]),
    )
    assert_same_rows(result, [(100_000, 2499.5, 25_000, 10_100, "a,b,c,1,2")])
