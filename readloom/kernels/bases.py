"""Helpers for processing Arrow string columns as flat byte arrays, and lookup tables for bases and qualities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

LETTERS = "ACGT"
NOT_A_BASE = len(LETTERS)
QUALITY_OFFSET = 33
QUALITY_LEVELS = 94
MIN_BASE_QUALITY = 6

# Sized so that temporary arrays fit in the CPU cache.
_BASES_PER_CHUNK = 1 << 17

_BASE_CODE = np.full(256, NOT_A_BASE, np.uint8)
_BASE_CODE[list(LETTERS.encode())] = _BASE_CODE[list(LETTERS.lower().encode())] = range(
    len(LETTERS)
)

ERROR_RATE = 10.0 ** (-np.maximum(np.arange(QUALITY_LEVELS), MIN_BASE_QUALITY) / 10)


def _to_fixed_point(weights: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-40, which sum exactly at typical depths, so totals do not depend on read order."""
    return np.rint(weights * 2.0**40) / 2.0**40


HOM_WEIGHT = _to_fixed_point(np.log10((1 - ERROR_RATE) / (ERROR_RATE / 3)))
HET_WEIGHT = _to_fixed_point(
    np.log10(((1 - ERROR_RATE) / 2 + ERROR_RATE / 6) / (ERROR_RATE / 3))
)


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the length of each string."""
    if len(strings) == 0:
        return np.empty(0, np.uint8), np.empty(0, np.int32)
    _, offsets, data = strings.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def unflatten(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a string array from concatenated bytes and lengths. Inverse of ``flatten``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def as_lists(items: pa.Array | np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Split the items into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), items)


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map bytes through a lookup table. Equivalent to ``table[data]``, but several times faster."""
    return np.frombuffer(data.tobytes().translate(table.tobytes().ljust(256)), np.uint8)


def encode_bases(bases: np.ndarray) -> np.ndarray:
    """Encode each base as its case-insensitive index in ``LETTERS``, or as ``NOT_A_BASE``."""
    return translate_bytes(bases, _BASE_CODE)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each string in the flattened bytes."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``, using the dtype of ``starts``."""
    values = np.repeat((starts - start_offsets(lengths)).astype(starts.dtype), lengths)
    values += np.arange(len(values), dtype=starts.dtype)
    return values


def to_padded_matrix(strings: pa.Array, width: int, fill_value: int = 0) -> np.ndarray:
    """Convert strings to a right-padded byte matrix with one row per string."""
    data, lengths = flatten(strings)
    matrix = np.full((len(lengths), width), fill_value, np.uint8)
    matrix[np.arange(width) < lengths[:, None]] = data
    return matrix


def iter_chunks(
    batches: Iterable[pa.RecordBatch], text_column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by base count, so that memory use does not depend on read length."""
    for batch in batches:
        chunk_ids = start_offsets(flatten(batch[text_column])[1]) // _BASES_PER_CHUNK
        _, starts, sizes = np.unique(chunk_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, sizes)


def sum_qualities(quals: pa.Array, min_quality: int) -> pa.Array:
    """Sum the scores that are at least ``min_quality`` in each quality string."""
    data, lengths = flatten(quals)
    scores = (data - np.uint8(QUALITY_OFFSET)) * (data >= min_quality + QUALITY_OFFSET)
    sums = np.add.reduceat(
        np.append(scores, np.uint8(0)), start_offsets(lengths), dtype=np.int64
    )
    return pa.array(sums * (lengths > 0))


def mask_matches(bases: pa.Array, reference: pa.Array) -> pa.Array:
    """Replace reference bases with ``=`` where the read has the same A, C, G or T. String lengths must match."""
    read_bytes, lengths = flatten(bases)
    ref_bytes, _ = flatten(reference)
    codes = encode_bases(read_bytes)
    matches = (codes == encode_bases(ref_bytes)) & (codes != NOT_A_BASE)
    return unflatten(np.where(matches, np.uint8(ord("=")), ref_bytes), lengths)


def bucket_by_length(
    lengths_a: np.ndarray, lengths_b: np.ndarray, cell_budget: int
) -> Iterator[np.ndarray]:
    """Yield buckets of row indices that are similar in both lengths, to reduce padding overhead.

    A bucket's row count times its longest string length is limited to roughly ``cell_budget``.
    """
    if len(lengths_a) == 0:
        return
    size_class = (np.log2(lengths_a + 1) * 4).astype(int) * 1000 + (
        np.log2(lengths_b + 1) * 2
    ).astype(int)
    order = np.lexsort((lengths_b, size_class))
    for rows in np.split(order, np.flatnonzero(np.diff(size_class[order])) + 1):
        num_cells = len(rows) * int(max(lengths_a[rows].max(), lengths_b[rows].max()))
        yield from np.array_split(rows, min(len(rows), num_cells // cell_budget + 1))
