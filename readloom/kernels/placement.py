"""Find the minimum-cost ungapped placement of reads on candidate sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from readloom.kernels.bases import (
    QUALITY_LEVELS,
    QUALITY_OFFSET,
    as_lists,
    flatten,
    to_padded_matrix,
    bucket_by_length,
)

# Sentinel cost for a sequence shorter than the read; any valid placement costs less.
NO_PLACEMENT = np.iinfo(np.int64).max

_CELLS_PER_GROUP = 1 << 17


def best_placements(bases: pa.Array, quals: pa.Array, sequences: pa.Array) -> pa.Array:
    """Return the minimum ``cost`` and its leftmost ``offset`` for each read and each of its candidate sequences.

    The cost of a placement is the sum of the qualities of its mismatched bases.
    """
    read_indices = sequences.value_parent_indices().to_numpy()
    targets = sequences.flatten()
    read_lengths = flatten(bases)[1][read_indices]
    target_lengths = flatten(targets)[1]
    cost = np.full(len(read_indices), NO_PLACEMENT)
    offset = np.zeros(len(read_indices), np.int32)
    valid_rows = np.flatnonzero(read_lengths <= target_lengths)
    for bucket in bucket_by_length(
        read_lengths[valid_rows],
        (target_lengths - read_lengths)[valid_rows],
        _CELLS_PER_GROUP,
    ):
        rows = valid_rows[bucket]
        costs = _placement_costs(
            bases.take(read_indices[rows]),
            quals.take(read_indices[rows]),
            targets.take(rows),
        )
        cost[rows], offset[rows] = costs.min(axis=0), costs.argmin(axis=0)
    placements = pa.StructArray.from_arrays([cost, offset], ["cost", "offset"])
    return as_lists(placements, np.bincount(read_indices, minlength=len(bases)))


def _placement_costs(bases: pa.Array, quals: pa.Array, targets: pa.Array) -> np.ndarray:
    """Return the (offset, read) cost matrix. Out-of-range offsets cost more than any valid offset."""
    read_lengths = flatten(bases)[1]
    max_offsets = flatten(targets)[1] - read_lengths
    length = read_lengths.max()
    n_offsets = max_offsets.max() + 1
    read = to_padded_matrix(bases, length).T.copy()
    target = to_padded_matrix(targets, length + n_offsets).T.copy()
    weight = to_padded_matrix(quals, length, QUALITY_OFFSET).T.copy() - np.uint8(
        QUALITY_OFFSET
    )

    costs = np.zeros(
        (n_offsets, len(bases)), np.min_scalar_type(int(length) * QUALITY_LEVELS)
    )
    for i in range(length):
        costs += (target[i : i + n_offsets] != read[i]).view(np.uint8) * weight[i]
    costs[np.arange(n_offsets)[:, None] > max_offsets] = np.iinfo(costs.dtype).max
    return costs
