"""Check every query on the simulated dataset against the brute-force reference model or, if unmodeled, invariants."""

import math
from collections import Counter

import pytest

from tests import simulation
from tests.compare import assert_same_rows, collect_rows
from tests.model import ReferenceModel
from tests.model.core import grouped, leftmost
from tests.running import QUERIES, submit_selected_queries

MODELED_QUERIES = [name for name in QUERIES if hasattr(ReferenceModel, name)]


def of(*queries):
    return pytest.mark.parametrize("query", queries)


@pytest.fixture(scope="module")
def results(request, spark, simulated):
    return submit_selected_queries(request, spark, simulated)


@pytest.fixture
def rows(results, query):
    return collect_rows(results[query].result())


@pytest.fixture(scope="module")
def planted():
    """Map each left-aligned truth variant to its genotype."""
    site_counts = Counter(variant[:2] for variant in simulation.TRUTH_VARIANTS)
    genotypes = {}
    for contig, pos, ref, alt, haplotypes in simulation.TRUTH_VARIANTS:
        gt = (
            "1/2"
            if site_counts[contig, pos] > 1
            else "0/1" if len(haplotypes) == 1 else "1/1"
        )
        if len(ref) != len(alt):
            pos, ref, alt = leftmost(
                simulation.GENOME[contig].upper(), pos, len(ref) - 1, alt[1:]
            )
        genotypes[contig, pos, ref, alt] = gt
    return genotypes


@of("caller_concordance")
def test_callers_differ_only_on_variants_unsupported_by_pileup(rows, model):
    by_class = {variant_class: counts for variant_class, *counts in rows}
    pileup_count = sum(
        only_pileup + shared for only_pileup, _, shared, _ in by_class.values()
    )
    assert pileup_count == len(model.snps + model.indels)
    assert by_class["mnp"] == [0, 1, 0, 0]
    assert by_class["snp"][3] >= 10


@of("assembled_haplotypes")
def test_assembled_haplotypes_match_reference_with_variants_applied(
    rows, model, planted
):
    candidate_variants = set()
    for contig, _, start, end, hap_no, hap_seq, variants in rows:
        seq = model.genome[contig][:end]
        for pos, ref, alt in (variant.values() for variant in reversed(variants)):
            assert seq.startswith(ref, pos)
            seq = seq[:pos] + alt + seq[pos + len(ref) :]
            candidate_variants.add((contig, pos, ref, alt))
        assert hap_seq == seq[start:]
        assert bool(variants) == (hap_no > 0)
    assert candidate_variants >= set(planted)


@of(*MODELED_QUERIES)
def test_query_matches_reference_model(rows, model, query):
    assert rows
    assert_same_rows(rows, getattr(model, query)())


@of("learned_call_filter")
def test_every_call_has_label_and_probability(rows, model):
    expected = [
        (*call[:2], call[3], model.labels.get(call[:4]), call[1] % 4 == 0)
        for call in model.snps
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row[5] <= 1 for row in rows)


@of("learned_call_tranches")
def test_tranches_match_known_call_score_percentiles(rows, model):
    snps = [
        (*call[:2], call[3], call[5])
        for call in model.calls_known_ids()
        if len(call[2] + call[3]) == 2
    ]
    assert_same_rows([row[:4] for row in rows], snps)
    known_scores = [score for *_, is_known, score, _ in rows if is_known]
    for *_, score, tranche in rows:
        fraction_above = sum(known_score > score for known_score in known_scores) / len(
            known_scores
        )
        assert math.isfinite(score)
        assert tranche == (
            90 if fraction_above < 0.9 else 99 if fraction_above < 0.99 else 100
        )


@of("balanced_genome_shards")
def test_shards_partition_sorted_reads_evenly(rows, model):
    sorted_keys = sorted(
        (read.contig, read.start_pos, read.aln_id) for read in model.passing
    )
    offset = 0
    for index, (shard_no, *first_key, count) in enumerate(sorted(rows)):
        assert (shard_no, tuple(first_key)) == (index, sorted_keys[offset])
        assert 0 < count <= math.ceil(len(sorted_keys) / 1200)
        offset += count
    assert offset == len(sorted_keys)
    assert len(rows) <= 1200


@of("approx_distinct_ends")
def test_approx_distinct_ends_are_within_tolerance(rows, model):
    by_library = grouped(model.duplicate_keys(), lambda key: key[1])
    assert {row[0]: row[1] for row in rows} == {
        library: len(keys) for library, keys in by_library.items()
    }
    for library, count, estimate, duplicate_rate in rows:
        assert estimate == pytest.approx(
            len({key[2:5] for key in by_library[library]}), rel=0.03, abs=1
        )
        assert duplicate_rate == pytest.approx(1 - estimate / count)


@of("approx_depth_quantiles")
def test_approx_depth_quantiles_are_within_rank_tolerance(rows, model):
    by_contig = grouped(model.site_allele_counts(), lambda site: site[0])
    assert {row[:2] for row in rows} == {
        (contig, pct) for contig in by_contig for pct in (1, 5, 25, 50, 75, 95, 99)
    }
    for contig, pct, count, depth in rows:
        depths = sorted(site[3] for site in by_contig[contig])
        ranks = [rank for rank, value in enumerate(depths, start=1) if value == depth]
        assert count == len(depths)
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 1 + count / 200
