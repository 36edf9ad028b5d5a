"""Tests for the join, scan and merge utilities shared across operators."""

import random
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from readloom.operators import intervals, ordering
from readloom.operators.components import connected_components
from readloom.operators.genome import build_reference_tiles, with_reference_sequence
from readloom.operators.skew import lookup
from readloom.storage import materialize, scratch_scope, run_concurrently
from tests.builders import random_dna, make_df, make_genome_df
from tests.compare import assert_same_rows


def random_intervals(seed, count, max_length):
    rng = random.Random(seed)
    starts = [rng.randrange(300) for _ in range(count)]
    return [
        (rng.choice("ab"), start, start + rng.randint(1, max_length))
        for start in starts
    ]


def test_overlap_join_emits_each_pair_once(spark):
    left = random_intervals(1, 60, 50)
    right = random_intervals(2, 40, 30)
    joined = intervals.overlap_join(
        make_df(spark, "contig string, a long, b long", left),
        ("a", "b"),
        make_df(spark, "contig string, c long, d long", right),
        ("c", "d"),
        width=16,
    )
    expected = [
        (*x, *y[1:])
        for x in left
        for y in right
        if x[0] == y[0] and x[1] < y[2] and y[1] < x[2]
    ]
    assert_same_rows(joined, expected)


def test_merges_intervals_across_multiple_tiles(spark):
    rows = [
        ("a", 3, 8),
        ("a", 8, 9),
        ("a", 10, 16),
        ("a", 15, 50),
        ("a", 20, 21),
        ("a", 56, 64),
        ("b", 0, 8),
    ]
    intervals_df = make_df(spark, "c string, run_start long, run_end long", rows)
    segments = intervals.split_at_tile_boundaries(
        intervals_df, "run_start", "run_end", 8
    )
    merged = intervals.merge_across_tiles(
        intervals.merge_within_tiles(segments, ["c"]), ["c"], width=8
    )
    assert_same_rows(merged, [("a", 3, 9), ("a", 10, 50), ("a", 56, 64), ("b", 0, 8)])


def test_running_aggregates_carry_across_buckets(spark):
    positions = [0, 1, 3, 4, 9, 30, 31]
    df = make_df(
        spark, "part string, n long", [(part, n) for part in "ab" for n in positions]
    )
    aggregates = {"total": (F.sum, F.col("n")), "previous": (F.max, F.col("n"))}
    expected = list(zip(positions, [None, *accumulate(positions)], [None, *positions]))
    result = ordering.with_preceding_aggregates(
        df, ["part"], "n", aggregates, stretch=4
    )
    assert_same_rows(result, [(part, *row) for part in "ab" for row in expected])


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered, count = ordering.with_row_numbers(
        spark.range(500), [F.desc("id")], "place"
    )
    assert count == 500
    assert_same_rows(numbered, [(n, 499 - n) for n in range(500)])


def test_connected_components_resolve_long_chains(spark):
    chain = random.Random(3).sample(range(30), 30)
    edges = [*zip(chain, chain[1:]), *((200, n) for n in range(100, 110)), (300, 300)]
    components = connected_components(make_df(spark, "node long, other long", edges))
    assert_same_rows(
        components,
        [(n, 0) for n in range(1, 30)] + [(n, 100) for n in [*range(101, 110), 200]],
    )


@pytest.mark.parametrize(("null_safe", "of_null"), [(False, None), (True, 2)])
def test_null_join_keys_match_only_when_null_safe(spark, null_safe, of_null):
    df = make_df(spark, "k string", [("a",), (None,)])
    lookup_df = make_df(spark, "k string, v int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup(df, lookup_df, ["k"], "left", null_safe), [("a", 1), (None, of_null)]
    )


@pytest.mark.parametrize("fragment_length", [7, 1300, 10_000])
def test_reference_sequence_is_independent_of_fragment_length(spark, fragment_length):
    seq = random_dna(2500)
    spans = [("1", 0, 1), ("1", 995, 2005), ("1", 1000, 2000), ("1", 2490, 2600)]
    df = make_df(spark, "contig string, a long, b long", [*spans, ("2", 0, 5)])
    result = with_reference_sequence(
        df, make_genome_df(spark, seq.lower(), fragment_length), "a", "b", "text"
    )
    assert_same_rows(result, [(contig, a, b, seq[a:b]) for contig, a, b in spans])


def test_masking_ignores_out_of_bounds_sites(spark):
    sites = make_df(
        spark, "contig string, pos long", [("1", pos) for pos in (-1, 0, 3, 3, 6)]
    )
    assert_same_rows(
        build_reference_tiles(make_genome_df(spark, "acgtac", 4), sites),
        [("1", 0, "NCGNAC")],
    )


def test_scratch_scope_deletes_temp_files_and_preserves_retained_results(spark):
    with scratch_scope(spark) as retain:
        (temp_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "passing")
        )
        retained_df = retain(temp_df, "kept")
    assert retained_df.count() == 3
    assert not any(Path(urlparse(uri).path).exists() for uri in temp_df.inputFiles())
