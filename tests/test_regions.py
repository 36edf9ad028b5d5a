"""Tests for finding active sites without computing a genome-wide activity profile."""

from readloom.operators import regions
from readloom.operators.indels import collect_indel_evidence
from readloom.operators.pileup import PILEUP_TILE_SIZE
from tests.builders import random_dna, make_genome_df, other_base, read, make_reads_df
from tests.compare import assert_same_rows, collect_rows
from tests.plans import find_plan_nodes, recorded_plans


def test_single_pileup_pass_matches_full_profile_and_finds_snps(spark):
    genome = random_dna(PILEUP_TILE_SIZE + 100)

    def make_read(start, *mismatch_positions):
        bases = (
            other_base(genome[pos]) if pos in mismatch_positions else genome[pos]
            for pos in range(start, start + 60)
        )
        return read(start, "60M", "".join(bases))

    reads = [
        *[make_read(100, 130), make_read(100)] * 4,
        make_read(100, 140, 141),
        *[read(300, "30M1D29M", genome[300:330] + genome[331:360]), make_read(300)] * 3,
        *[make_read(PILEUP_TILE_SIZE - 30)] * 6,
        make_read(PILEUP_TILE_SIZE - 30, PILEUP_TILE_SIZE - 2, PILEUP_TILE_SIZE + 2),
    ]
    reads = make_reads_df(spark, reads)
    fragments = make_genome_df(spark, genome)
    indels = collect_indel_evidence(reads, fragments)
    with recorded_plans(spark) as plans:
        active_df, callable_df = regions.find_active_and_callable_sites(
            reads, fragments, indels, 30
        )
        active_sites = active_df.collect()
        callable_sites = callable_df.select("pos").collect()
    assert len(find_plan_nodes(plans, "FlatMapGroupsInArrow")) == 1
    assert_same_rows(
        active_sites,
        collect_rows(
            regions.compute_activity_profile(reads, fragments, indels).filter(
                "is_active"
            )
        ),
    )
    assert {130, 329, PILEUP_TILE_SIZE - 1, PILEUP_TILE_SIZE} <= {
        row.pos for row in active_sites
    }
    assert callable_sites == [(130,)]
