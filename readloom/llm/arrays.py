"""Ragged arrays as flat numpy values plus offsets, and their Arrow counterparts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals, and also adjacent ones if ``touching`` is set."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] >= ends[:-1] + touching
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists in ``lists.flatten()``. Nulls are treated as empty."""
    return offsets_of(pc.list_value_length(lists).fill_null(0).to_numpy())


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` bytes of text, excluding its first row."""
    for batch in batches:
        ends = offsets_of(pc.binary_length(batch["text"]).fill_null(0).to_numpy())[1:]
        for start, end in pairwise(run_offsets(ends // max_bytes)):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, so Arrow would otherwise retain the largest batch's memory indefinitely.
            pa.default_memory_pool().release_unused()
