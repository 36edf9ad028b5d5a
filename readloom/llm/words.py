"""Vectorized word tokenization for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readloom.llm.arrays import (
    as_binaries,
    as_bytes,
    mix64,
    sliding_uint64,
    offsets_of,
    segment_ids,
    concat_ranges,
)

SPACE = ord(" ")


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lower-cases A to Z and maps bytes matching the pattern to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words:
    """A batch of texts split into words using a translation table. A null text has no words.

    ``original`` and ``normalized`` hold the UTF-8 bytes of all texts, each followed by a space. ``starts`` and
    ``ends`` are the byte offsets of the words in these buffers, and ``text_offsets`` those of the texts. ``offsets``
    gives each text's range of word indices.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes):
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        self.original, self.text_offsets = as_bytes(space_terminated)
        self.normalized = np.frombuffer(
            self.original.tobytes().translate(translation_table), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.normalized != SPACE, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the normalized words as a string array."""
        word_bytes = self.normalized[self.normalized != SPACE]
        return as_binaries(word_bytes, offsets_of(self.ends - self.starts)).view(
            pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each normalized word, computed over all of its bytes."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        word_idx = segment_ids(chunk_counts)
        chunk_starts = self.starts[word_idx] + 8 * concat_ranges(0, chunk_counts)
        remaining = self.ends[word_idx] - chunk_starts
        chunks = sliding_uint64(self.normalized)[chunk_starts] << (
            8 * np.maximum(8 - remaining, 0)
        ).astype(np.uint64)
        return np.add.reduceat(
            mix64(chunks + mix64(remaining)), offsets_of(chunk_counts)[:-1]
        )
