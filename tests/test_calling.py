"""Genotype calling tests with hand-computed expected results."""

from math import log10

from readloom.functions.genotypes import CALL_COLUMNS
from readloom.operators import calling, pileup
from readloom.operators.regions import build_padded_regions
from readloom.sources.dataset import Dataset
from tests.builders import random_dna, make_df, make_genome_df, read, make_reads_df
from tests.compare import assert_same_rows


def test_snp_genotypes_and_qualities(spark):
    reads = make_reads_df(
        spark,
        [
            read(0, "4M", "CGAC"),
            read(0, "4M", "cAAC"),
            read(0, "4M", "TNTC", qual="&I+I"),
        ],
    )
    p_match, p_mismatch = 1 - 1e-4, 1e-4 / 3
    hom_qual = 20 * log10(p_match / p_mismatch)
    het_qual = 10 * log10(((p_match + p_mismatch) / 2) ** 2 / (p_match * p_mismatch))
    calls = calling.snp_calls(reads, make_genome_df(spark, "aAAN"))
    assert_same_rows(
        calls,
        [
            ("1", 0, "A", "C", 2, 2, "1/1", hom_qual),
            ("1", 1, "A", "G", 2, 1, "0/1", het_qual),
        ],
    )


def test_only_reads_spanning_indel_count_as_reference_support(spark):
    reads = [read(0, "3M2D3M")] * 3 + [read(2, "4M"), read(2, "3M"), read(3, "5M")]
    calls = calling.indel_calls(
        make_reads_df(spark, reads), make_genome_df(spark, "ACGTACGT")
    )
    assert_same_rows(
        calls,
        [("1", 2, "GTA", "G", 4, 3, "0/1", 10 * log10(0.5**4 / (0.001**3 * 0.999)))],
    )


def test_regions_are_split_left_to_right_across_tile_boundaries(spark):
    sites = make_df(
        spark,
        "contig string, pos long",
        [("1", pos) for pos in (3, 16_340, 16_361, 16_382, 16_404, 16_495)],
    )
    regions = build_padded_regions(
        sites, make_genome_df(spark, random_dna(16_500))
    ).drop("contig")
    expected = [
        (0, 14, 1),
        (16_330, 16_390, 3),
        (16_390, 16_393, 0),
        (16_394, 16_415, 1),
        (16_485, 16_500, 1),
    ]
    assert_same_rows(regions, expected)


def test_splitting_skewed_tiles_preserves_results(spark, simulated, model):
    dataset = Dataset(spark, simulated)
    counts = pileup.site_allele_counts(
        dataset.trusted, dataset.fragments, reads_per_slice=150
    )
    calls = calling.snp_call_sites(
        dataset.trusted, dataset.fragments, reads_per_slice=150
    )
    assert_same_rows(counts, model.site_allele_counts())
    assert_same_rows(calls.select(*CALL_COLUMNS), model.snp_calls())
