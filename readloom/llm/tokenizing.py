"""Encode texts with the ``tokenizers`` library, caching per-word encodings when the tokenizer allows it."""

from __future__ import annotations

import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from readloom.llm.arrays import as_binaries, as_bytes, as_lists, list_offsets
from readloom.llm.workers import WordCache

_STRINGS_PER_CALL = 10_000
_PROBE_TEXT = " It's  12\tWörds, 3 4 . 's\n(é \u0301x) \r\n\x0b\x0c語 a \n b . e.g. no!? a#$ b%& c*: d; "


def _make_splitter(
    left_class: bytes, right_class: bytes
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that splits texts between adjacent bytes matching the given regex character classes."""
    tables = [
        bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))
        for pattern in (left_class, right_class)
    ]

    def split(strings: pa.Array) -> pa.ListArray:
        data, text_offsets = as_bytes(strings)
        is_left, is_right = (
            np.frombuffer(data.tobytes().translate(table), bool) for table in tables
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_left[:-1] & is_right[1:]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return as_lists(
            as_binaries(data, boundaries).view(pa.string()),
            np.searchsorted(boundaries, text_offsets),
        )

    return split


class TextEncoder:
    """Encode full texts as token ids, without padding or added special tokens, using only the task's single core.

    Texts are split on whitespace and before punctuation if the tokenizer itself splits words and the split leaves the
    token ids of a probe text unchanged. With ``plain``, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: bytes, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = plain

        probe = pa.array(
            [
                _PROBE_TEXT
                + " ".join(map(str, tokenizer.get_added_tokens_decoder().values()))
            ]
        )
        splits_words = (
            tokenizer.pre_tokenizer
            and len(tokenizer.pre_tokenizer.pre_tokenize_str("of the.")) > 2
        )

        def preserves_ids(splitter: Callable[[pa.Array], pa.ListArray]) -> bool:
            expected, actual = (
                self._encode_each(strings).flatten()
                for strings in (probe, splitter(probe).flatten())
            )
            return bool(splits_words) and expected == actual

        space_splitter = (
            pc.ascii_split_whitespace
            if preserves_ids(pc.ascii_split_whitespace)
            else _make_splitter(b"[!-~]", b" ")
        )
        self._cuts = list(
            filter(
                preserves_ids,
                [_make_splitter(b"[A-Za-z]", b"[,.;:!?#$%&*]"), space_splitter],
            )
        )
        self._cache = (
            WordCache(self._encode_each) if space_splitter in self._cuts else None
        )

    def _encode_each(self, strings: pa.Array) -> pa.ListArray:
        encoded_batches = []
        for start in range(0, len(strings) + 1, _STRINGS_PER_CALL):
            batch = (
                strings[start : start + _STRINGS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
            )
        return pa.concat_arrays(encoded_batches)

    def encode(self, strings: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. The input must not contain nulls."""
        if self._cache is None:
            return self._encode_each(strings)
        offsets = np.arange(len(strings) + 1)
        for splitter in self._cuts:
            parts = splitter(strings)
            strings = parts.flatten()
            offsets = list_offsets(parts)[offsets]
        return self._cache.encode(as_lists(strings, offsets))
