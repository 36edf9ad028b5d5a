"""Encode and decode texts with a SentencePiece byte-pair encoding (BPE) vocabulary.

A text starts as a sequence of characters. Every adjacent pair that forms a piece is a merge candidate, prioritized by
the piece's score and then by position. The best pair is merged and the new adjacent pairs are queued, until no
candidates remain. No piece spans a word boundary, so each distinct word is merged once per worker. The sentencepiece
library provides the vocabulary, normalization and decoding, and is used to validate the ids of every batch.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from readloom.llm.arrays import (
    as_binaries,
    as_bytes,
    as_lists,
    list_offsets,
    offsets_of,
    concat_ranges,
    split_batches,
)
from readloom.llm.documents import select_texts
from readloom.llm.workers import WorkerSingleton, WordCache, read_vocabulary

WORD_START = "▁"
# Words up to this length are merged in vectorized batches; longer words each use a heap.
_SHORT_WORD = 32
# Re-encoding a word is cheap, so only frequent words are worth caching.
_CACHE_BYTES = 2 << 20
_UNKNOWN, _MERGED_AWAY = -1, -2


class PieceEncoder:
    """BPE encoder for one vocabulary, which must have byte fallback and no piece that spans words."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self._size = processor.get_piece_size()
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(i): i
            for i in range(self._size)
            if not any(fn(i) for fn in reserved_checks)
        }
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not processor.is_byte(int(self._byte_ids[0])) or any(
            WORD_START in p.lstrip(WORD_START) for p in pieces
        ):
            raise ValueError(
                "the vocabulary needs byte fallback, and no piece may span two words"
            )

        self._merges = {
            self._pair(pieces[piece[:split_at]], pieces[piece[split_at:]]): (
                -processor.get_score(piece_id),
                piece_id,
            )
            for piece, piece_id in pieces.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in pieces and piece[split_at:] in pieces
        }
        pairs = sorted(self._merges)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._costs, self._results = map(
            np.array, zip(*map(self._merges.get, pairs), (np.inf, _UNKNOWN))
        )
        self._character_ids = np.full(sys.maxunicode + 1, _UNKNOWN)
        for piece, piece_id in pieces.items():
            if len(piece) == 1:
                self._character_ids[ord(piece)] = piece_id
        bigrams = {pair for piece in pieces for pair in pairwise(piece)}
        self._joinable = self._pair(
            *self._character_ids[[list(map(ord, pair)) for pair in bigrams]].T
        )
        mergeable_chars = {character for pair in bigrams for character in pair}
        self._stands_alone = bytes(
            byte < 128 and chr(byte) not in mergeable_chars for byte in range(256)
        )

    def _pair(
        self, left: np.ndarray | int, right: np.ndarray | int
    ) -> np.ndarray | int:
        """Pack two symbol ids, which may be negative sentinels, into one integer key."""
        return (left + 2) * (self._size + 2) + right + 2

    def _agenda_entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in the merge table, or -1 (the sentinel row) if it forms no piece."""
        pairs = self._pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, indices, -1)

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> None:
        """Merge equal-length words in place. Each has a row of candidates, and each step applies every row's best."""
        positions = starts[:, None] + np.arange(length)
        candidates = self._agenda_entries(
            symbols[positions[:, :-1]], symbols[positions[:, 1:]]
        )
        while candidates.size:
            best = self._costs[candidates].argmin(axis=1)
            can_merge = candidates[np.arange(len(best)), best] >= 0
            positions = positions[can_merge]
            candidates = candidates[can_merge]
            best = best[can_merge]
            rows = np.arange(len(best))
            width = candidates.shape[1]
            symbols[positions[rows, best]] = self._results[candidates[rows, best]]
            symbols[positions[rows, best + 1]] = _MERGED_AWAY
            positions = positions[np.arange(width + 1) != best[:, None] + 1].reshape(
                len(best), width
            )
            candidates = candidates[np.arange(width) != best[:, None]].reshape(
                len(best), width - 1
            )
            for pair_index in (best - 1, best):
                in_bounds = (pair_index >= 0) & (pair_index < width - 1)
                i, j = rows[in_bounds], pair_index[in_bounds]
                candidates[i, j] = self._agenda_entries(
                    symbols[positions[i, j]], symbols[positions[i, j + 1]]
                )

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge one word using a heap of candidates. Stale entries are skipped when popped."""
        symbols, heap = [*word, _UNKNOWN], []
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and (pair := self._pair(symbols[left], symbols[next_pos[left]]))
                in self._merges
            ):
                heapq.heappush(heap, (self._merges[pair][0], left, pair))

        for position in range(len(word)):
            push_candidate(position)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if self._pair(symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = self._merges[pair][1], _MERGED_AWAY
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[:-1]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode normalized words as token ids, first splitting them at character bigrams that occur in no piece."""
        data = as_bytes(words)[0]
        offsets = offsets_of(pc.utf8_length(words).to_numpy())
        symbols = self._character_ids[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = pc.invert(
            pc.is_in(self._pair(symbols[:-1], symbols[1:]), pa.array(self._joinable))
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for length in range(2, _SHORT_WORD + 1):
            self._merge_short(symbols, starts[lengths == length], length)
        for segment in np.flatnonzero(lengths > _SHORT_WORD):
            span = slice(boundaries[segment], boundaries[segment + 1])
            symbols[span] = self._merge_long(symbols[span].tolist())

        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        is_unknown = symbols == _UNKNOWN
        counts = np.where(
            is_unknown, np.diff(char_starts, append=len(data)), symbols != _MERGED_AWAY
        )
        ids = np.repeat(symbols, counts).astype(np.int32)
        ids[ids == _UNKNOWN] = self._byte_ids[
            data[concat_ranges(char_starts[is_unknown], counts[is_unknown])]
        ]
        return as_lists(ids, offsets_of(counts)[offsets])

    def split(self, raw_texts: list[str]) -> pa.ListArray:
        """Normalize texts and pre-tokenize them at boundaries that no piece can span."""
        data, offsets = as_bytes(
            pa.array([self.library.normalize(text) for text in raw_texts], pa.string())
        )
        first, second, third = WORD_START.encode()
        markers = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        isolated = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._stands_alone), bool)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            np.concatenate(
                [
                    markers[np.diff(markers, prepend=-4) > 3],
                    isolated,
                    isolated + 1,
                    offsets,
                ]
            )
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return as_lists(
            as_binaries(data, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )


def _build_encoder_and_cache(model: bytes) -> tuple[PieceEncoder, WordCache]:
    encoder = PieceEncoder(model)
    return encoder, WordCache(encoder.encode_words, _CACHE_BYTES)


def _to_numpy_rows(ids: pa.ListArray) -> list[np.ndarray]:
    values = ids.flatten().to_numpy()
    return [values[start:end] for start, end in pairwise(list_offsets(ids))]


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> pa.Array:
    return pa.array([processor.decode(row) for row in _to_numpy_rows(ids)], pa.string())


def encode_pieces(
    docs: DataFrame, model_path: str, check: bool = True, decode: bool = False
) -> DataFrame:
    """Return (doc_id, ids) for every row, without BOS or EOS ids. ``decode`` adds the round-trip text as ``decoded``.

    With ``check``, each batch is validated against the sentencepiece library, and a mismatch fails the job. No shuffle
    is needed. A null or empty text has no token ids. Duplicate rows and null doc_ids pass through, other columns are
    ignored, and empty input gives empty output.
    """
    worker_state = WorkerSingleton(
        docs.sparkSession,
        _build_encoder_and_cache,
        read_vocabulary(docs.sparkSession, model_path),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoder, cache = worker_state.get()
            raw_texts = batch["text"].to_pylist()
            ids = cache.encode(encoder.split(raw_texts))
            if check:
                reference_ids = encoder.library.encode(
                    raw_texts, num_threads=1, return_type="numpy"
                )
                for doc_id, actual, expected in zip(
                    batch["doc_id"], _to_numpy_rows(ids), reference_ids
                ):
                    if not np.array_equal(actual, expected):
                        raise ValueError(
                            f"the sentencepiece library encodes document {doc_id} differently"
                        )
            decoded = {"decoded": _decode_ids(encoder.library, ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    return select_texts(docs).mapInArrow(
        encode_batches,
        "doc_id bigint, ids array<int>" + (", decoded string" if decode else ""),
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each (doc_id, ids) row to (doc_id, text). Null token ids are skipped; a row with none gives empty text."""
    model = read_vocabulary(encoded.sparkSession, model_path)
    processor = WorkerSingleton(
        encoded.sparkSession,
        lambda proto: SentencePieceProcessor(model_proto=proto),
        model,
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _decode_ids(processor.get(), batch["ids"]),
                }
            )

    rows = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "CAST(array_compact(ids) AS array<int>) AS ids"
    )
    return rows.mapInArrow(decode_batches, "doc_id bigint, text string")
