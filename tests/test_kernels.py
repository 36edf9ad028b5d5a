"""Tests comparing the vectorized kernels with per-base reference implementations."""

import tracemalloc
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from readloom.kernels.bases import sum_qualities
from readloom.kernels.likelihoods import gapped, score_haplotypes
from readloom.kernels.placement import NO_PLACEMENT, best_placements
from tests.builders import random_dna, other_base
from tests.model.realignment import find_best_alignment
from tests.model.regions import gapped_likelihood

quick_settings = settings(
    max_examples=40, deadline=None, derandomize=True, database=None
)

sequences = st.text("ACGN", min_size=1, max_size=14)
reads = st.lists(
    st.tuples(st.sampled_from("ACGN"), st.sampled_from("!'5I~")), min_size=1, max_size=9
).map(lambda pairs: ["".join(column) for column in zip(*pairs)])
batches = st.lists(
    st.tuples(reads, st.lists(sequences, max_size=3)), min_size=1, max_size=5
)


def columns(batch):
    bases, quals = zip(*(read for read, _ in batch))
    return (
        pa.array(bases),
        pa.array(quals),
        pa.array([haplotypes for _, haplotypes in batch], pa.list_(pa.string())),
    )


def test_sum_qualities_skips_low_qualities_in_sliced_array():
    assert sum_qualities(pa.array(["~~", "/0I", "", "!"]).slice(1), 15).to_pylist() == [
        15 + 40,
        0,
        0,
    ]


@quick_settings
@given(batches)
def test_best_placements_selects_leftmost_minimum_cost_offset(batch):
    for ((bases, quals), haplotypes), actual in zip(
        batch, best_placements(*columns(batch)).to_pylist(), strict=True
    ):
        qualities = [ord(char) - 33 for char in quals]
        expected = [
            (
                find_best_alignment(bases, qualities, hap)
                if len(hap) >= len(bases)
                else (NO_PLACEMENT, 0)
            )
            for hap in haplotypes
        ]
        assert [
            (placement["cost"], placement["offset"]) for placement in actual
        ] == expected


def test_long_read_placement_cost_does_not_overflow():
    (actual,) = best_placements(
        *columns([(("A" * 900, "~" * 900), ["C" * 901])])
    ).to_pylist()
    assert actual == [{"cost": 900 * 93, "offset": 0}]


@quick_settings
@given(batches)
def test_gapped_likelihoods_sum_all_alignments(batch):
    for (read, haplotypes), actual in zip(
        batch, score_haplotypes(gapped, *columns(batch)).to_pylist(), strict=True
    ):
        assert actual == pytest.approx(
            [gapped_likelihood(*read, haplotype) for haplotype in haplotypes]
        )


def test_gapped_likelihood_does_not_underflow_on_long_insertion():
    read = (random_dna(420), "I" * 420)
    haplotype = random_dna(20)
    ((actual,),) = score_haplotypes(gapped, *columns([(read, [haplotype])])).to_pylist()
    assert actual == pytest.approx(gapped_likelihood(*read, haplotype))
    assert actual < -308


def test_free_ends_allow_alignment_at_any_haplotype_offset():
    haplotype = random_dna(400)
    read = (haplotype[200:230], "I" * 30)
    alt_haplotype = haplotype[:215] + other_base(haplotype[215]) + haplotype[216:]
    ((match_score, mismatch_score),) = score_haplotypes(
        partial(gapped, free_ends=True), *columns([(read, [haplotype, alt_haplotype])])
    )
    assert match_score.as_py() == pytest.approx(0, abs=0.01)
    assert mismatch_score.as_py() == pytest.approx(-4.48, abs=0.01)


def test_scoring_long_haplotype_avoids_quadratic_memory():
    haplotype = random_dna(1000)
    batch = columns([((haplotype[700:730], "I" * 30), [haplotype])])
    tracemalloc.start()
    ((actual,),) = score_haplotypes(partial(gapped, free_ends=True), *batch).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual == pytest.approx(0, abs=0.01)
    assert peak_bytes < len(haplotype) ** 2
