"""Aggregate the bases of aligned blocks into a per-position pileup for one tile."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from readloom.kernels.bases import (
    HET_WEIGHT,
    HOM_WEIGHT,
    LETTERS,
    MIN_BASE_QUALITY,
    NOT_A_BASE,
    QUALITY_OFFSET,
    encode_bases,
    concat_ranges,
    flatten,
    iter_chunks,
)

_WEIGHT_BY_QUALITY = {
    "quality": np.arange(len(HOM_WEIGHT), dtype=float),
    "hom": HOM_WEIGHT,
    "het": HET_WEIGHT,
}


class ActivityRule(NamedTuple):
    """A site is active if the evidence per base within ``radius`` exceeds ``1 / bases_per_evidence``."""

    radius: int
    bases_per_evidence: int


def compute_pileup(
    batches: Iterable[pa.RecordBatch],
    tile_start: int,
    width: int,
    measures: Sequence[str],
    min_call_qual: float | None = None,
    activity: ActivityRule | None = None,
) -> dict[str, np.ndarray | pa.Array]:
    """Sum each measure by position and base. Memory use depends only on the tile width.

    Input rows are blocks (``block_start``, ``bases``, ``quals``); those with null qualities hold the reference.
    A measure is count, quality, hom, het, or the name of a numeric input column. ``min_call_qual`` limits the output
    to positions where a variant could reach that quality. ``activity`` also keeps potentially active positions and
    their neighbours; an empty reference block flags a site with evidence other than mismatches.
    """
    reference, has_extra_evidence, sums = _accumulate_measures(
        batches, tile_start, width, measures
    )
    output_mask = may_be_called = may_be_active = np.ones(width, bool)
    if min_call_qual is not None:
        output_mask = may_be_called = (
            _best_call_qual(sums["hom"], sums["het"], reference) >= min_call_qual
        )
        if activity:
            may_be_active = _may_be_active(
                sums["count"], reference, has_extra_evidence, activity
            )
            output_mask = may_be_called | (
                _sliding_window_sum(may_be_active, activity.radius) > 0
            )
    sites = np.flatnonzero(
        output_mask & sums["count"].any(axis=0) & (reference != NOT_A_BASE)
    )

    columns = {
        "pos": sites + tile_start,
        "ref_base": pa.array(list(LETTERS)).take(reference[sites]),
    }
    if activity:
        columns |= {
            "may_be_called": may_be_called[sites],
            "may_be_active": may_be_active[sites],
        }
    for measure, sums_by_base in sums.items():
        for base, values in zip(LETTERS.lower(), sums_by_base):
            columns[f"{measure}_{base}"] = values[sites].astype(
                np.int64 if measure == "count" else float
            )
    return columns


def _accumulate_measures(
    batches: Iterable[pa.RecordBatch],
    tile_start: int,
    width: int,
    measures: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the encoded reference, the extra-evidence mask, and a (base, position) matrix of sums per measure."""
    reference = np.full(width, NOT_A_BASE, np.uint8)
    has_extra_evidence = np.zeros(width, bool)
    # The extra last row collects invalid and low-quality bases and is dropped from the result.
    totals = {measure: np.zeros((NOT_A_BASE + 1, width)) for measure in measures}
    for blocks in iter_chunks(batches, "bases"):
        if blocks["quals"].null_count:
            reference_blocks = blocks.filter(blocks["quals"].is_null())
            positions, codes, lengths = _flatten_blocks(reference_blocks, tile_start)
            reference[positions] = codes
            has_extra_evidence[
                reference_blocks["block_start"].to_numpy()[lengths == 0] - tile_start
            ] = True
            blocks = blocks.filter(blocks["quals"].is_valid())
        positions, codes, lengths = _flatten_blocks(blocks, tile_start)
        quality = flatten(blocks["quals"])[0] - np.uint8(QUALITY_OFFSET)
        rows = np.maximum(codes, (quality < MIN_BASE_QUALITY) * np.uint8(NOT_A_BASE))
        cells = (rows * np.int32(width) + positions).astype(np.intp)
        quality = quality.astype(np.intp)
        for measure, total in totals.items():
            total += np.bincount(
                cells, _weights(measure, blocks, lengths, quality), total.size
            ).reshape(total.shape)
    return (
        reference,
        has_extra_evidence,
        {measure: total[:NOT_A_BASE] for measure, total in totals.items()},
    )


def _sliding_window_sum(values: np.ndarray, radius: int) -> np.ndarray:
    return np.convolve(values, np.ones(2 * radius + 1), "same")


def _may_be_active(
    counts: np.ndarray,
    reference: np.ndarray,
    has_extra_evidence: np.ndarray,
    rule: ActivityRule,
) -> np.ndarray:
    """Flag positions that are active by mismatch rate, or could be due to nearby extra evidence or an adjacent tile."""
    depth = counts.sum(axis=0) * (reference != NOT_A_BASE)
    mismatches = depth - (counts * (np.arange(len(LETTERS))[:, None] == reference)).sum(
        axis=0
    )
    is_uncertain = np.concatenate([[True], has_extra_evidence[1:-1], [True]])
    excess = _sliding_window_sum(
        rule.bases_per_evidence * mismatches - depth, rule.radius
    )
    return (excess > 0) | (_sliding_window_sum(is_uncertain, rule.radius) > 0)


def _best_call_qual(
    hom: np.ndarray, het: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the quality of the best non-reference genotype at each position, relative to the reference."""
    is_reference = np.arange(len(LETTERS))[:, None] == reference
    alt_scores = np.maximum(hom, het + (het * is_reference).sum(axis=0))
    return 10 * (
        np.where(is_reference, -np.inf, alt_scores).max(axis=0)
        - (hom * is_reference).sum(axis=0)
    )


def _flatten_blocks(
    blocks: pa.RecordBatch, tile_start: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    bases, lengths = flatten(blocks["bases"])
    starts = (blocks["block_start"].to_numpy() - tile_start).astype(np.int32)
    return concat_ranges(starts, lengths), encode_bases(bases), lengths


def _weights(
    measure: str, blocks: pa.RecordBatch, lengths: np.ndarray, quality: np.ndarray
) -> np.ndarray | None:
    if measure == "count":
        return None
    if measure in _WEIGHT_BY_QUALITY:
        return _WEIGHT_BY_QUALITY[measure].take(quality)
    return np.repeat(blocks[measure].to_numpy().astype(float), lengths)
