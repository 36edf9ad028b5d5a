"""State that each Python worker initializes once and reuses across tasks: models, tokenizers and cached token ids."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from readloom.llm.arrays import as_lists, list_offsets
from readloom.storage import hadoop_path

T = TypeVar("T")

CACHE_BYTES = 16 << 20
# Each lookup rehashes the whole cache, so use large batches to amortize the cost.
CACHE_BATCH_BYTES = 4 << 20


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to the local path in TOKENIZER_DIR."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return f"{directory or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a vocabulary file from any Hadoop-compatible file system."""
    fs, file_path = hadoop_path(spark, path)
    stream = fs.open(file_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class WorkerSingleton(Generic[T]):
    """Calls ``factory(*arguments)`` at most once per worker. The arguments are broadcast and must be plain data."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ):
        self._build = factory
        self._state = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        """Return this worker's instance, creating it on first use."""
        state = self._state.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache:
    """Caches token ids per word, passing only cache misses to ``encode_words``.

    When the cached words exceed ``capacity`` bytes, the least frequently used are evicted down to half the capacity.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.empty(0, np.int64)

    def encode(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Return the token ids for each list of words."""
        if self._words.nbytes > self._capacity:
            by_freq = np.argsort(-self._uses, kind="stable")
            retained = by_freq[
                np.cumsum(pc.binary_length(self._words).to_numpy()[by_freq] + 4)
                <= self._capacity // 2
            ]
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten().cast(pa.string())]
        ).dictionary_encode()
        self._words, word_idx = (
            dict_encoded.dictionary,
            dict_encoded.indices[num_cached:],
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[num_cached:])]
        )
        self._uses = np.pad(
            self._uses, (0, len(self._words) - num_cached)
        ) + np.bincount(word_idx, minlength=len(self._words))
        token_ids = self._ids.take(word_idx)
        return as_lists(
            token_ids.flatten(), list_offsets(token_ids)[list_offsets(word_lists)]
        )
