"""Tests for covariate counting within a single task, using synthetic reads."""

import tracemalloc
from collections import Counter

import pyarrow as pa

from readloom.kernels import covariates
from tests.builders import random_dna


def blocks(seed, num_rows):
    metadata = {
        "read_group": f"g{seed % 3}",
        "is_reverse": False,
        "first_cycle": 1,
        "lead": "N",
    }
    sequence_fields = {
        "bases": random_dna(100, seed),
        "quals": "I5" * 50,
        "ref_bases": random_dna(100),
    }
    return pa.RecordBatch.from_pylist([metadata | sequence_fields] * num_rows)


def totals(batches):
    counts = Counter()
    for batch in covariates.count_observations(batches, ["read_group"]):
        for *key, observations, mismatches in zip(*batch.to_pydict().values()):
            counts.update({(*key, "bases"): observations, (*key, "errors"): mismatches})
    return counts


def test_counting_large_input_uses_bounded_memory():
    batches = [blocks(1, 1000)] * 100
    single_read_counts = totals([blocks(1, 1)])
    tracemalloc.start()
    actual = totals(batches)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual == {key: 100_000 * count for key, count in single_read_counts.items()}
    assert peak_bytes < 32 << 20


def test_counts_are_independent_of_merge_and_flush_thresholds(monkeypatch):
    batches = [blocks(seed % 7, 2) for seed in range(30)]
    expected = totals(batches)
    for name, value in {
        "_BASES_PER_TALLY": 300,
        "_MAX_COMBINATIONS": 500,
        "_ROWS_PER_BATCH": 64,
    }.items():
        monkeypatch.setattr(covariates, name, value)
        assert totals(batches) == expected


def test_long_read_shift_tables_have_bounded_memory_overhead():
    cycle_shifts = [
        (quality, cycle, None, cycle / 1024)
        for quality in range(10, 50)
        for cycle in range(-2000, 2001)
    ]
    shift_rows = [
        (None, None, None, 1.0),
        (30, None, None, -2.0),
        (30, None, "AC", 0.5),
        *cycle_shifts,
    ]
    shift_type = pa.struct(
        {
            "quality": pa.int32(),
            "read_cycle": pa.int32(),
            "context": pa.string(),
            "shift": pa.float64(),
        }
    )
    shifts = pa.array([[(None, None, None, 3.0)], shift_rows], pa.list_(shift_type))
    tracemalloc.start()
    tables = covariates.shift_tables(shifts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    global_shift_table, long_read_table = map(
        covariates.RecalibrationTable.from_bytes, tables.to_pylist()
    )
    assert global_shift_table.by_context[30].tolist() == [33] * len(covariates.CONTEXTS)
    assert long_read_table.by_context[30:32, :2].tolist() == [[29, 29.5], [32, 32]]
    assert long_read_table.by_cycle[30].tolist() == [
        0,
        *(cycle / 1024 for cycle in range(-2000, 2001)),
        0,
    ]
    assert peak_bytes < 5 * tables.nbytes
