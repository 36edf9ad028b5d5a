"""Assembly caller tests with hand-computed expected results, one contig per case."""

import tracemalloc

import pyarrow as pa
import pytest
from readloom.operators import assembly
from readloom.operators.assembly import assembled_calls
from readloom.sources import schemas
from tests.builders import (
    random_dna,
    make_fragment_rows,
    make_df,
    other_base,
    read,
    make_reads_df,
)
from tests.compare import assert_same_rows
from tests.plans import find_plan_nodes, recorded_plans

LEFT = random_dna(60, 1)[:-1] + "T"
RIGHT = "T" + random_dna(60, 2)
GENOME = {
    "third allele is noise": LEFT + "A" + RIGHT,
    "two alleles": LEFT + "A" + RIGHT,
    "snp in repeat": LEFT + "CAG" * 30 + RIGHT,
    "indel in long repeat": LEFT + "CAG" * 70 + RIGHT,
    "shallow beside deep": LEFT + "A" + RIGHT,
}


def make_allele_reads(contig, pos, allele_counts):
    ref_seq = GENOME[contig]
    alleles = [base for base, count in allele_counts.items() for _ in range(count)]
    return [
        read(
            0,
            f"{len(ref_seq)}M",
            ref_seq[:pos] + base + ref_seq[pos + 1 :],
            contig=contig,
        )
        for base in alleles
    ]


@pytest.fixture(scope="module")
def calls(spark):
    reads = [
        *make_allele_reads("third allele is noise", 60, {"A": 10, "G": 10, "T": 3}),
        *make_allele_reads("two alleles", 60, {"A": 1, "G": 10, "C": 9}),
        *make_allele_reads("snp in repeat", 106, {"T": 30}),
        *make_allele_reads("indel in long repeat", 60, {"C": 10}),
        *[
            read(
                0, "60M3D268M", LEFT + "CAG" * 69 + RIGHT, contig="indel in long repeat"
            )
        ]
        * 8,
        *make_allele_reads("shallow beside deep", 60, {"A": 4, "G": 4}),
        *[read(0, "58M", LEFT[:58], contig="shallow beside deep")] * 1000,
    ]
    return assembled_calls(
        make_reads_df(spark, reads),
        make_df(spark, schemas.FRAGMENTS, make_fragment_rows(GENOME)),
    ).collect()


@pytest.mark.parametrize(
    ("contig", "expected"),
    [
        ("third allele is noise", [(60, "A", "G", 23, 10, "0/1")]),
        ("two alleles", [(60, "A", "C", 20, 9, "1/2"), (60, "A", "G", 20, 10, "1/2")]),
        ("snp in repeat", [(106, "A", "T", 30, 30, "1/1")]),
        ("indel in long repeat", [(59, "TCAG", "T", 18, 8, "0/1")]),
        ("shallow beside deep", [(60, "A", "G", 8, 4, "0/1")]),
    ],
)
def test_calls_most_likely_genotype(calls, contig, expected):
    assert sorted(call[1:7] for call in calls if call.contig == contig) == expected


@pytest.mark.parametrize("pieces_per_slice", [1, 100])
def test_counts_kmers_across_slices_and_drops_singletons(
    spark, monkeypatch, pieces_per_slice
):
    monkeypatch.setattr(assembly, "PIECES_PER_SLICE", pieces_per_slice)
    schema = """contig string, region_start long, kmer_sizes array<int>, reference string, text string,
                piece_start long, piece_end long, text_start long, reference_start long"""
    sequences = ["TTTA", "TTTC", "TTTG", "GACGG", "CACGC"]
    segments = make_df(
        spark,
        schema,
        [("1", 0, [2], "ACGTCA", seq, 0, len(seq), 0, 0) for seq in sequences],
    )
    assert_same_rows(assembly._count_novel_kmers(segments), [("1", 0, "TTT", 3, 1)])


def make_region_sequence_rows(region_start, sequences, k=15):
    common_fields = {
        "contig": "1",
        "region_start": region_start,
        "slices": 1,
        "k": k,
        "count": 1,
        "reference": LEFT,
    }
    coordinates = {
        "piece_start": 0,
        "piece_end": len(LEFT),
        "text_start": 0,
        "reference_start": 0,
    }
    return [common_fields | coordinates | {"text": seq} for seq in sequences]


def substitute_base_at(pos):
    return LEFT[:pos] + other_base(LEFT[pos]) + LEFT[pos + 1 :]


def test_allele_likelihoods_trim_reads_once_and_partition_by_locus(spark):
    schema = """contig string, region_start long, region_end long, locus_start long, locus_end long, haplotypes
                array<string>, changes array<array<struct<pos: long, ref_allele: string, alt_allele: string>>>"""
    donor = substitute_base_at(30)
    locus = (
        "1",
        20,
        41,
        15,
        46,
        [LEFT[15:46], donor[15:46]],
        [[], [(30, LEFT[30], donor[30])]],
    )
    flanking_reads = [read(0, "30M", donor[:30]), read(31, "29M", donor[31:])]
    reads = make_reads_df(
        spark,
        [
            read(0, "31M", donor[:31]),
            read(30, "2S30M", "TT" + donor[30:]),
            *flanking_reads,
        ]
        * 5,
    )
    with recorded_plans(spark) as plans:
        likelihoods = assembly._allele_likelihoods(
            reads, make_df(spark, schema, [locus])
        ).collect()
    assert [row.by_allele[1] > row.by_allele[0] for row in likelihoods] == [True] * 10
    assert len(find_plan_nodes(plans, r"\w+", r"lambda walk")) == 1
    assert find_plan_nodes(
        plans, "Exchange", r"hashpartitioning\(contig#\d+, locus_start#\d+L, slice#"
    )
