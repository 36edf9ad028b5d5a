"""The input type for user-defined per-fragment functions, and a built-in one that counts mismatches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from readloom.functions.cigar import ALIGNED_OPS, READ_OPS, REFERENCE_OPS
from readloom.kernels.bases import (
    MIN_BASE_QUALITY,
    NOT_A_BASE,
    QUALITY_OFFSET,
    encode_bases,
    concat_ranges,
    start_offsets,
    flatten,
    unflatten,
)

MISMATCH_COUNTS = ["own_reads", "padding_reads", "mismatches", "known_mismatches"]
MISMATCH_SCHEMA = (
    "contig string, fragment_no long, sample_name string, own_reads long, padding_reads long, mismatches long, "
    "known_mismatches long"
)


class Fragment(NamedTuple):
    """A reference fragment with its reads, all known variants within it, and the full header.

    ``read_batches`` is a single-pass iterator over the fragment's own reads and its padding reads, distinguished by
    the ``is_padding`` column. ``contigs`` is the sequence dictionary: every contig with its ``contig_length``.
    """

    contig: str
    fragment_no: int
    start: int
    seq: str
    contig_length: int
    read_batches: Iterator[pd.DataFrame]
    known_variants: pd.DataFrame
    read_groups: pd.DataFrame
    contigs: pd.DataFrame

    def all_reads(self) -> pd.DataFrame:
        """Collect all reads into one DataFrame, which must fit in memory."""
        return pd.concat(self.read_batches, ignore_index=True)


def count_mismatches(fragment: Fragment) -> pd.DataFrame:
    """Count each sample's reads, quality-filtered mismatches within the fragment, and those at known sites."""
    sample_by_read_group = fragment.read_groups.set_index("read_group")["sample_name"]
    totals = None
    for reads in fragment.read_batches:
        read_idx, pos = _find_mismatches(reads, fragment)
        is_known = np.isin(pos, fragment.known_variants["pos"].to_numpy(int))
        per_read_counts = pd.DataFrame(
            {
                "sample_name": reads["read_group"]
                .map(sample_by_read_group)
                .astype("string"),
                "own_reads": 1 - reads["is_padding"].astype(int),
                "padding_reads": reads["is_padding"].astype(int),
                "mismatches": np.bincount(read_idx, minlength=len(reads)),
                "known_mismatches": np.bincount(
                    read_idx[is_known], minlength=len(reads)
                ),
            }
        )
        totals = (
            pd.concat([totals, per_read_counts])
            .groupby("sample_name", dropna=False, as_index=False)
            .sum()
        )
    return totals.assign(contig=fragment.contig, fragment_no=fragment.fragment_no)


def _find_mismatches(
    reads: pd.DataFrame, fragment: Fragment
) -> tuple[np.ndarray, np.ndarray]:
    """Return the read index and contig position of each quality-filtered mismatch against the fragment."""
    read_idx, offsets, positions, sizes = _aligned_blocks(reads)
    starts, ends = (
        np.clip(bound - fragment.start, 0, len(fragment.seq))
        for bound in (positions, positions + sizes)
    )
    base_indices = concat_ranges(
        offsets + starts + fragment.start - positions, ends - starts
    )
    positions = concat_ranges(starts, ends - starts)
    bases, quals = (
        flatten(pa.array(reads[name], pa.string()))[0].take(base_indices)
        for name in ("seq", "qual")
    )
    read_codes = encode_bases(bases)
    ref_codes = encode_bases(np.frombuffer(fragment.seq.encode(), np.uint8)).take(
        positions
    )
    is_usable = (
        (quals >= MIN_BASE_QUALITY + QUALITY_OFFSET)
        & (read_codes != NOT_A_BASE)
        & (ref_codes != NOT_A_BASE)
    )
    is_mismatch = is_usable & (read_codes != ref_codes)
    return (
        np.repeat(read_idx, ends - starts)[is_mismatch],
        positions[is_mismatch] + fragment.start,
    )


def _aligned_blocks(reads: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """Return the read index, flat base offset, contig position and size of each aligned block in well-formed reads."""
    cigar_bytes, lengths = flatten(pa.array(reads["cigar"], pa.string()))
    is_op = cigar_bytes > ord("9")
    op_indices = np.flatnonzero(is_op)
    sizes = (
        unflatten(cigar_bytes[~is_op], np.diff(op_indices, prepend=-1) - 1)
        .cast(pa.int64())
        .to_numpy()
    )
    read_idx = np.searchsorted(np.cumsum(lengths), op_indices, "right")
    consumes_read, consumes_ref, is_aligned = (
        np.isin(cigar_bytes[op_indices], list(ops.encode()))
        for ops in (READ_OPS, REFERENCE_OPS, ALIGNED_OPS)
    )
    ref_offsets = start_offsets(sizes * consumes_ref)
    positions = (
        reads["start_pos"].to_numpy(int)[read_idx]
        + ref_offsets
        - ref_offsets[np.searchsorted(read_idx, read_idx)]
    )
    return (
        read_idx[is_aligned],
        start_offsets(sizes * consumes_read)[is_aligned],
        positions[is_aligned],
        sizes[is_aligned],
    )
