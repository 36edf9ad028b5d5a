"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton over the benchmark's word n-grams.

Items and documents are normalized the same way: A to Z are lowercased, and every run of non-alphanumeric ASCII
characters becomes one space. Each text is scanned once, map-side, and matches are mapped back to the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.llm import spans
from readloom.llm.arrays import merge_intervals, offsets_of, run_offsets, split_batches
from readloom.llm.documents import deduplicate_by_id, select_texts
from readloom.llm.words import PUNCTUATION_TABLE, SPACE, Words
from readloom.llm.workers import WorkerSingleton

AUTOMATON_BYTES = 400 << 20
_BYTES_PER_STATE = 56
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_HITS = f"doc_id bigint, n_words bigint, item_ids array<string>, word_spans {spans.SPANS}, spans {spans.SPANS}"


class _AutomatonScanner:
    """An Aho-Corasick scanner over UTF-8 bytes. N-grams are padded with spaces so that only whole words match."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            words = text.encode().translate(PUNCTUATION_TABLE).split()
            for start in range(max(len(words) - window + 1, bool(words))):
                item_ids_by_ngram[
                    b" %b " % b" ".join(words[start : start + window])
                ].add(item_id)
        self._holders = [tuple(ids - {None}) for ids in item_ids_by_ngram.values()]
        self._sizes = np.array(
            [ngram.count(b" ") - 1 for ngram in item_ids_by_ngram], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(item_ids_by_ngram):
            self._automaton.add_word(ngram.decode("latin-1"), ngram_id)
        self._automaton.make_automaton()

    def _matches(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return (row index, start word, exclusive end word, n-gram id) arrays for all matches, in row order."""
        keep_mask = words.normalized != SPACE
        keep_mask[words.ends] = True
        stream = " " + words.normalized[keep_mask].tobytes().decode("latin-1")
        matches = self._automaton.iter(stream) if self._holders else ()
        end_offsets, ngram_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(offsets_of(words.ends - words.starts + 1), end_offsets)
        starts = ends - self._sizes[ngram_ids]
        rows = np.searchsorted(words.offsets, ends) - 1
        is_within_doc = starts >= words.offsets[rows]
        return (
            rows[is_within_doc],
            starts[is_within_doc],
            ends[is_within_doc],
            ngram_ids[is_within_doc],
        )

    def scan(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"], PUNCTUATION_TABLE)
        rows, starts, ends, ngram_ids = self._matches(words)
        item_ids, word_spans, text_spans = ([[]] * len(batch) for _ in range(3))
        for low, high in pairwise(run_offsets(rows)):
            row = rows[low]
            start, end = merge_intervals(
                starts[low:high], ends[low:high], touching=False
            )
            text_start, text_end = words.text_offsets[row : row + 2]
            code_points = offsets_of(words.original[text_start:text_end] & 0xC0 != 0x80)
            item_ids[row] = sorted(
                {
                    item
                    for ngram_id in set(ngram_ids[low:high])
                    for item in self._holders[ngram_id]
                }
            )
            word_spans[row] = list(
                zip(start - words.offsets[row], end - words.offsets[row])
            )
            text_spans[row] = list(
                zip(
                    *code_points[
                        np.stack([words.starts[start], words.ends[end - 1]])
                        - text_start
                    ]
                )
            )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "item_ids": pa.array(item_ids, pa.list_(pa.string())),
                "word_spans": pa.array(word_spans, _SPANS),
                "spans": pa.array(text_spans, _SPANS),
            }
        )


def _find_hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    scanner = WorkerSingleton(
        docs.sparkSession,
        _AutomatonScanner,
        [tuple(item) for item in items.collect()],
        window,
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(scanner.get().scan, split_batches(batches))

    return docs.mapInArrow(scan, _HITS)


def _merge_hits(shard_hits: list[DataFrame]) -> DataFrame:
    aggregations = (
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("item_ids", "word_spans", "spans")
    )
    return (
        reduce(DataFrame.union, shard_hits)
        .groupBy("doc_id", "n_words")
        .agg(*aggregations)
        .withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))
        .withColumns(
            {name: spans.merged(F.col(name)) for name in ("word_spans", "spans")}
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Return (doc_id, n_words, item_ids, word_spans, spans, n_hit, contaminated) for every document.

    ``benchmark`` has an item_id and the text columns ``fields``, such as a question and its answer. Every n-gram of
    ``window`` words in a field is searched for; shorter fields are matched whole. ``word_spans`` and ``spans`` give the
    matches, with overlaps merged, as word and code point offsets in the original text. ``n_hit`` counts the matched
    words, and ``item_ids`` lists all items that contain a matched n-gram, sorted as strings.

    The automaton size is estimated first. If it would exceed ``automaton_bytes`` per worker, the benchmark is split
    into shards and the corpus is scanned once per shard, with the same result.

    Null and empty texts have no words. Items with a null id are matched but omitted from ``item_ids``, and duplicate
    items count once. An empty benchmark flags no documents, and an empty corpus returns no rows. Other columns are
    ignored; null and duplicate document ids are handled by ``deduplicate_by_id``.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    items = items.filter("text IS NOT NULL")
    text_bytes = items.agg(F.sum(F.octet_length("text") + 2)).first()[0] or 1
    n_shards = math.ceil(text_bytes * window * _BYTES_PER_STATE / automaton_bytes)
    texts = select_texts(deduplicate_by_id(docs))
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards))
    shard_hits = [
        _find_hits(texts, items.filter(shard_id == i), window) for i in range(n_shards)
    ]
    return (shard_hits[0] if n_shards == 1 else _merge_hits(shard_hits)).selectExpr(
        "*",
        "aggregate(word_spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "size(word_spans) > 0 AS contaminated",
    )
