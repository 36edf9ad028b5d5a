"""Vectorized log10 likelihoods of reads given candidate haplotypes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from readloom.kernels.bases import (
    ERROR_RATE,
    QUALITY_OFFSET,
    as_lists,
    flatten,
    to_padded_matrix,
    bucket_by_length,
)

LENGTH_DIFFERENCE_PROBABILITY = 0.001

# Transition probabilities of the pair hidden Markov model.
GAP_OPEN = 0.0001
GAP_EXTEND = 0.1

# An all-gap alignment has a probability of about 0.1 per base, so linear space cannot underflow up to this length.
_MAX_PLAIN_LETTERS = 280
_CELLS_PER_GROUP = 1 << 15


class ReadHaplotypePairs(NamedTuple):
    """Reads, their error rates and their haplotypes (``text``) as padded matrices with one row per pair."""

    read: np.ndarray
    error: np.ndarray
    text: np.ndarray
    read_lengths: np.ndarray
    text_lengths: np.ndarray


Model = Callable[[ReadHaplotypePairs], np.ndarray]


def score_haplotypes(
    model: Model, bases: pa.Array, quals: pa.Array, haplotypes: pa.ListArray
) -> pa.ListArray:
    """Return a list of log10 likelihoods for each read, one per candidate haplotype."""
    read_indices = haplotypes.value_parent_indices().to_numpy()
    flat_haplotypes = haplotypes.flatten()
    read_lengths = flatten(bases)[1][read_indices]
    hap_lengths = flatten(flat_haplotypes)[1]
    scores = np.zeros(len(read_indices))
    for rows in bucket_by_length(read_lengths, hap_lengths, _CELLS_PER_GROUP):
        width = read_lengths[rows].max()
        read = to_padded_matrix(bases.take(read_indices[rows]), width)
        error = ERROR_RATE.take(
            to_padded_matrix(quals.take(read_indices[rows]), width, QUALITY_OFFSET)
            - QUALITY_OFFSET
        )
        haplotype = to_padded_matrix(
            flat_haplotypes.take(rows), hap_lengths[rows].max()
        )
        scores[rows] = model(
            ReadHaplotypePairs(
                read, error, haplotype, read_lengths[rows], hap_lengths[rows]
            )
        )
    return as_lists(scores, np.bincount(read_indices, minlength=len(bases)))


def ungapped(pairs: ReadHaplotypePairs) -> np.ndarray:
    """Score left-aligned pairs base by base, with a fixed penalty per base of length difference."""
    width = min(pairs.read.shape[1], pairs.text.shape[1])
    error = pairs.error[:, :width]
    base_probs = np.where(
        pairs.read[:, :width] == pairs.text[:, :width], 1 - error, error / 3
    )
    overlap_mask = (
        np.arange(width) < np.minimum(pairs.read_lengths, pairs.text_lengths)[:, None]
    )
    penalty = np.abs(pairs.read_lengths - pairs.text_lengths) * np.log10(
        LENGTH_DIFFERENCE_PROBABILITY
    )
    return np.log10(base_probs).sum(axis=1, where=overlap_mask) + penalty


def gapped(pairs: ReadHaplotypePairs, free_ends: bool = False) -> np.ndarray:
    """Compute the log10 likelihood over all global alignments with the pair-HMM forward algorithm.

    With ``free_ends`` the read may start and end anywhere on the haplotype (semi-global alignment). The matrix is
    filled one antidiagonal at a time: its cells are independent of each other, so each takes constant work. State
    arrays have one column per pair and are indexed by read bases consumed, except for insertions, which are indexed
    by haplotype bases remaining. Gap states are stored without the gap-open probability.
    """
    read, error, haplotype = (
        matrix.T.copy() for matrix in (pairs.read, pairs.error, pairs.text[:, ::-1])
    )
    read_len = len(read)
    hap_len = len(haplotype)
    n_pairs = len(pairs.read_lengths)
    use_linear = read_len + (0 if free_ends else hap_len) <= _MAX_PLAIN_LETTERS
    from_prob, add, multiply = (
        (np.asarray, np.add, np.multiply)
        if use_linear
        else (np.log, np.logaddexp, np.add)
    )
    zero_prob = float(add.identity)
    match_to_match = 1 - 2 * GAP_OPEN
    gap_extend = from_prob(GAP_EXTEND)
    gap_close = from_prob(GAP_OPEN * (1 - GAP_EXTEND) / match_to_match)
    mismatch_score = from_prob(match_to_match * error / 3)
    match_bonus = from_prob(match_to_match * (1 - error)) - mismatch_score

    match, deletion, gap, *buffers = np.full((5, read_len + 1, n_pairs), zero_prob)
    insertion = np.full((hap_len + 1, n_pairs), zero_prob)
    last_match, last_gap = np.full((2, read_len + hap_len + 1, n_pairs), zero_prob)
    read_ends = pairs.read_lengths * np.intp(n_pairs) + np.arange(n_pairs)
    match[0] = buffers[0][0] = from_prob(1.0)
    for diag in range(1, read_len + hap_len + 1):
        low = max(diag - hap_len, 0)
        high = min(diag, read_len) + 1
        shift = hap_len - diag
        to_match = buffers[diag % 2]
        first, stop = max(low, 1), min(diag, high)
        deletion_cells = deletion[low:high]
        insertion_cells = insertion[first + shift : high + shift]
        add(
            multiply(deletion_cells, gap_extend, deletion_cells),
            match[low:high],
            deletion_cells,
        )
        add(
            multiply(insertion_cells, gap_extend, insertion_cells),
            match[first - 1 : high - 1],
            insertion_cells,
        )

        match_cells = match[first:stop]
        match_cells[:] = (
            read[first - 1 : stop - 1] == haplotype[first + shift : stop + shift]
        ).view(np.uint8)
        match_cells *= match_bonus[first - 1 : stop - 1]
        match_cells += mismatch_score[first - 1 : stop - 1]
        multiply(match_cells, to_match[first - 1 : stop - 1], match_cells)
        if not free_ends:
            match[0] = zero_prob

        gap_cells = add(
            deletion_cells, insertion[low + shift : high + shift], gap[low:high]
        )
        to_match_cells = to_match[low:high]
        add(
            multiply(gap_cells, gap_close, to_match_cells),
            match[low:high],
            to_match_cells,
        )
        last_match[diag], last_gap[diag] = match.take(read_ends), gap.take(read_ends)

    hap_positions = np.arange(read_len + hap_len + 1)[:, None] - pairs.read_lengths
    is_valid_end = (hap_positions >= (0 if free_ends else pairs.text_lengths)) & (
        hap_positions <= pairs.text_lengths
    )
    total = add.reduce(
        add(last_match, multiply(last_gap, from_prob(GAP_OPEN))), where=is_valid_end
    )
    return np.log10(total) if use_linear else total / np.log(10)
