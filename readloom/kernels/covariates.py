"""Base quality score recalibration: count machine cycle and sequence context covariates and apply corrections."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readloom.kernels.bases import (
    LETTERS,
    MIN_BASE_QUALITY,
    NOT_A_BASE,
    QUALITY_LEVELS,
    QUALITY_OFFSET,
    encode_bases,
    concat_ranges,
    start_offsets,
    flatten,
    iter_chunks,
    translate_bytes,
    unflatten,
)

CONTEXTS = [first + second for first in LETTERS for second in LETTERS] + ["NN"]
MIN_NEW_QUALITY = 1
MAX_NEW_QUALITY = 50

_CODES = NOT_A_BASE + 1
# Context index by strand, previous base and current base. Complementing both bases reverses the numbering.
_CONTEXT_NO = np.full((2, _CODES, _CODES), CONTEXTS.index("NN"), np.uint8)
_CONTEXT_NO[0, :4, :4] = np.arange(16).reshape(4, 4)
_CONTEXT_NO[1, :4, :4] = np.arange(16)[::-1].reshape(4, 4)

# Each aggregation key is bit-packed into one integer: group, cycle, quality, context and a mismatch flag.
_GROUP_BIT = 42
_CYCLE_BIT = 13
_QUALITY_BIT = 6
_CONTEXT_BIT = 1
_CYCLE_BIAS = 1 << (_GROUP_BIT - _CYCLE_BIT - 1)
# These three limits bound worker memory regardless of the number of bases in a task.
_BASES_PER_TALLY = 1 << 19
_MAX_COMBINATIONS = 1 << 19
_ROWS_PER_BATCH = 1 << 15

_RECALIBRATED_TYPE = pa.struct({"qual": pa.string(), "changed_bases": pa.int32()})


class RecalibrationTable(NamedTuple):
    """Quality corrections for one read group. Both arrays have one row per reported quality.

    ``by_context`` holds the quality after all shifts except the cycle shift. The columns of ``by_cycle`` run from the
    lowest cycle to the highest, padded with a column of zeros at each end for out-of-range cycles.
    """

    by_context: np.ndarray
    by_cycle: np.ndarray

    @classmethod
    def build(cls, shifts: pa.StructArray) -> RecalibrationTable:
        """Build a table from (quality, read_cycle, context, shift) rows, where null is a wildcard.

        The number of per-cycle shifts grows with the read count, so the data is kept in columnar form.
        """
        qualities, cycles, contexts = map(
            shifts.field, ["quality", "read_cycle", "context"]
        )
        covariates = qualities, cycles, pc.index_in(contexts, pa.array(CONTEXTS))
        quality, cycle, context = (col.fill_null(0).to_numpy() for col in covariates)
        has_quality, has_cycle, has_context = (
            col.is_valid().to_numpy(zero_copy_only=False) for col in covariates
        )
        is_context_row = has_context & ~has_cycle
        is_baseline = ~has_context & ~has_cycle
        shift = shifts.field("shift").to_numpy()
        cycle_offset = int(np.abs(cycle).max()) + 1

        by_quality = np.arange(QUALITY_LEVELS) + shift[is_baseline & ~has_quality].sum()
        np.add.at(
            by_quality,
            quality[is_baseline & has_quality],
            shift[is_baseline & has_quality],
        )
        by_context = by_quality[:, None] + np.zeros(len(CONTEXTS))
        np.add.at(
            by_context,
            (quality[is_context_row], context[is_context_row]),
            shift[is_context_row],
        )
        by_cycle = np.zeros((QUALITY_LEVELS, 2 * cycle_offset + 1))
        np.add.at(
            by_cycle,
            (quality[has_cycle], cycle[has_cycle] + cycle_offset),
            shift[has_cycle],
        )
        return cls(by_context, by_cycle)

    @classmethod
    def from_bytes(cls, data: bytes) -> RecalibrationTable:
        """Deserialize the output of ``to_bytes`` without copying."""
        parts = np.split(np.frombuffer(data), [QUALITY_LEVELS * len(CONTEXTS)])
        return cls(*(part.reshape(QUALITY_LEVELS, -1) for part in parts))

    def to_bytes(self) -> bytes:
        """Serialize the table for storage in a binary column."""
        return b"".join([self.by_context.data, self.by_cycle.data])

    def corrected(
        self, quality: np.ndarray, cycle: np.ndarray, context: np.ndarray
    ) -> np.ndarray:
        """Return the recalibrated base qualities, rounded half up."""
        num_cycles = self.by_cycle.shape[1]
        row = quality.astype(np.int32)
        shifted = self.by_context.take(row * len(CONTEXTS) + context)
        shifted += self.by_cycle.take(
            row * num_cycles + np.clip(cycle + num_cycles // 2, 0, num_cycles - 1)
        )
        shifted += 0.5
        new_quality = np.clip(
            shifted.astype(np.int32), MIN_NEW_QUALITY, MAX_NEW_QUALITY
        ).astype(np.uint8)
        return np.where(quality >= MIN_BASE_QUALITY, new_quality, quality)


def _compute_covariates(blocks: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the code, quality, cycle and context index of every base, and the block lengths.

    ``first_cycle`` is the cycle of a block's leftmost base; ``lead`` is the base sequenced just before the block.
    """
    bases, lengths = flatten(blocks["bases"])
    codes = encode_bases(bases)
    is_reverse = blocks["is_reverse"].to_numpy(zero_copy_only=False)
    first_cycle = blocks["first_cycle"].to_numpy()
    step = np.where((first_cycle < 0) != is_reverse, np.int32(-1), np.int32(1))
    cycle = concat_ranges(first_cycle * step, lengths) * np.repeat(step, lengths)

    reverse_mask = np.repeat(is_reverse, lengths)
    prev_codes = np.where(reverse_mask, np.roll(codes, -1), np.roll(codes, 1))
    prev_codes[start_offsets(lengths) + is_reverse * (lengths - 1)] = encode_bases(
        flatten(blocks["lead"])[0]
    )
    context = translate_bytes(
        (reverse_mask.view(np.uint8) * _CODES + prev_codes) * _CODES + codes,
        _CONTEXT_NO,
    )
    return (
        codes,
        flatten(blocks["quals"])[0] - np.uint8(QUALITY_OFFSET),
        cycle,
        context,
        lengths,
    )


def count_observations(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield partial observation and mismatch counts grouped by the ``by`` columns, quality, read_cycle and context."""
    groups, keys, pending_bases, key_counts = {}, [], 0, np.empty((2, 0), np.int64)
    for blocks in iter_chunks(batches, "bases"):
        codes, quality, cycle, context, lengths = _compute_covariates(blocks)
        ref_codes = encode_bases(flatten(blocks["ref_bases"])[0])
        labels = zip(*(blocks[column].to_numpy(zero_copy_only=False) for column in by))
        group_ids = np.array(
            [groups.setdefault(label, len(groups)) for label in labels]
        )

        key = np.repeat((group_ids << (_GROUP_BIT - _CYCLE_BIT)) + _CYCLE_BIAS, lengths)
        key += cycle
        key <<= _CYCLE_BIT
        key += (
            (quality.astype(np.uint16) << _QUALITY_BIT)
            + (context << _CONTEXT_BIT)
            + (codes != ref_codes)
        )
        keys.append(
            key[
                (quality >= MIN_BASE_QUALITY)
                & (codes != NOT_A_BASE)
                & (ref_codes != NOT_A_BASE)
            ]
        )
        pending_bases += len(key)
        if pending_bases >= _BASES_PER_TALLY:
            keys, pending_bases, key_counts = [], 0, _update_counts(key_counts, keys)
            if max(key_counts.shape[1], len(groups)) >= _MAX_COMBINATIONS:
                yield from _counts_to_batches(
                    key_counts, groups, blocks.select(by).schema
                )
                groups, key_counts = {}, np.empty((2, 0), np.int64)
    if groups:
        yield from _counts_to_batches(
            _update_counts(key_counts, keys) if keys else key_counts,
            groups,
            blocks.select(by).schema,
        )


def _update_counts(key_counts: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Merge ``keys`` into ``key_counts``, which holds ascending keys in row 0 and their counts in row 1."""
    key, count = np.unique(np.concatenate(keys), return_counts=True)
    indices = np.searchsorted(key_counts[0], key)
    is_new = np.append(key_counts[0], -1)[indices] != key
    key_counts[1, indices[~is_new]] += count[~is_new]
    return np.stack(
        [
            np.insert(row, indices[is_new], values[is_new])
            for row, values in zip(key_counts, (key, count))
        ]
    )


def _counts_to_batches(
    key_counts: np.ndarray, groups: dict[tuple, int], group_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def extract_bits(key: np.ndarray, low: int, high: int) -> np.ndarray:
        return ((key >> low) & ((1 << (high - low)) - 1)).astype(np.int32)

    labels = pa.record_batch(
        [list(values) for values in zip(*groups)], schema=group_schema
    )
    for start in range(0, key_counts.shape[1], _ROWS_PER_BATCH):
        key, count = key_counts[:, start : start + _ROWS_PER_BATCH]
        yield pa.record_batch(
            {
                **dict(
                    zip(labels.schema.names, labels.take(key >> _GROUP_BIT).columns)
                ),
                "quality": extract_bits(key, _QUALITY_BIT, _CYCLE_BIT),
                "read_cycle": extract_bits(key, _CYCLE_BIT, _GROUP_BIT)
                - np.int32(_CYCLE_BIAS),
                "context": pa.array(CONTEXTS).take(
                    extract_bits(key, _CONTEXT_BIT, _QUALITY_BIT)
                ),
                "observations": count,
                "mismatches": count * (key & 1),
            }
        )


def shift_tables(shift_lists: pa.Array) -> pa.Array:
    """Build a serialized ``RecalibrationTable`` from each read group's list of shifts."""
    return pa.array(
        [RecalibrationTable.build(shifts.values).to_bytes() for shifts in shift_lists],
        pa.binary(),
    )


def apply_recalibration(
    reads: pa.StructArray, tables: dict[str | None, bytes]
) -> pa.StructArray:
    """Recalibrate whole reads and return ``qual`` and ``changed_bases``, or null for reads with no bases or table."""
    reads = pa.RecordBatch.from_struct_array(reads)
    groups = reads["read_group"].dictionary_encode(null_encoding="encode")
    group_ids = np.where(reads["bases"].is_valid(), groups.indices, -1)

    # Reads are recalibrated per read group; ``result_indices`` maps each input row to its result.
    result_indices = np.full(len(reads), -1)
    results = []
    for group_id, name in enumerate(groups.dictionary.to_pylist()):
        if name in tables:
            rows, table = np.flatnonzero(
                group_ids == group_id
            ), RecalibrationTable.from_bytes(tables[name])
            result_indices[rows] = result_indices.max() + 1 + np.arange(len(rows))
            results += [
                _recalibrate_reads(chunk, table)
                for chunk in iter_chunks([reads.take(rows)], "bases")
            ]
    return (
        pa.chunked_array(results, _RECALIBRATED_TYPE)
        .combine_chunks()
        .take(pa.array(result_indices, mask=result_indices < 0))
    )


def _recalibrate_reads(
    reads: pa.RecordBatch, table: RecalibrationTable
) -> pa.StructArray:
    _, quality, cycle, context, lengths = _compute_covariates(reads)
    new_quality = table.corrected(quality, cycle, context)
    num_changed = np.add.reduceat(
        new_quality != quality, start_offsets(lengths), dtype=np.int32
    )
    return pa.StructArray.from_arrays(
        [unflatten(new_quality + np.uint8(QUALITY_OFFSET), lengths), num_changed],
        fields=_RECALIBRATED_TYPE,
    )
