"""Remove long repeated passages using a suffix array built from a prefix-free parse.

Prefix-free parsing (Boucher et al., "Prefix-free parsing for building big BWTs") ends a phrase at every *trigger*, a
window selected only by its rolling hashes. No phrase suffix that contains the closing trigger is a prefix of
another. Corpus suffixes can therefore be sorted by two ranks: the rank of the phrase suffix in the suffix array of
the *dictionary*, then the rank of the remainder in the suffix array of the *parse*. A position starts a repeat if
and only if its longest common prefix (LCP) with an adjacent suffix in that order is long enough.

Three properties allow the job to be distributed:

- A trigger is a window whose minimum rolling hash is its first or last (Edgar's closed syncmer). Every passage of
  the target length then contains a complete trigger, so identical passages have the same first trigger, and suffixes
  can be sorted in independent buckets of triggers.
- A suffix whose first trigger is unique cannot start a repeat, so it is filtered out before any text is shuffled.
- The parse is sorted only up to the target length. A phrase plus the bytes that follow it up to that length is an
  *entry*. Entries are deduplicated before sorting, so each is sorted once regardless of how often it occurs.

Long texts are split into overlapping *pages*, so list and task sizes do not grow with document length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.llm.arrays import (
    as_binaries,
    as_bytes,
    as_lists,
    list_offsets,
    merge_intervals,
    mix64,
    sliding_uint64,
    offsets_of,
    segment_ids,
    concat_ranges,
    run_offsets,
    split_batches,
)
from readloom.llm.documents import (
    salted_join,
    deduplicate_by_id,
    materialize_join_keys,
    select_texts,
)
from readloom.llm.spans import SPANS, bind_once, merged
from readloom.operators.skew import (
    ROWS_PER_SLICE,
    salted_lookup,
    repartition_for_compute,
)
from readloom.storage import materialize_with_metric, materialize_and_clean_up

ENTRIES_PER_BUCKET = 4096
PAGE_BYTES = 1 << 17
_PAGE_KEY = ["doc_id", "page"]
_OCCURRENCE = "doc_id, page, start"
_REPEATS_SCHEMA = "entry binary, first bigint, last bigint, weight bigint"
_GRAM_BYTES = 8
_CHUNK_SIZE = 1 << 16
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _split_into_pages(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into binary pages (doc_id, page, text) so each ``length``-byte passage fits in exactly one page."""

    def split_text(content: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(content) - length + 1, F.lit(PAGE_BYTES))
        return F.transform(
            starts, lambda start: content.substr(start, F.lit(PAGE_BYTES + length - 1))
        )

    eligible = docs.filter(F.octet_length("text") >= length)
    return eligible.select(
        "doc_id",
        F.posexplode(bind_once(F.col("text").cast("binary"), split_text)).alias(
            "page", "text"
        ),
    )


def _trigger_width(length: int) -> int:
    """Return the maximum width that guarantees a complete trigger in every passage of ``length`` bytes."""
    return (length + _GRAM_BYTES + 1) // 2


def _find_trigger_positions(grams: np.ndarray, width: int) -> np.ndarray:
    grams_per_window = width - _GRAM_BYTES + 1
    positions = [np.empty(0, np.int64)]
    for start in range(0, len(grams) - width + 1, _CHUNK_SIZE):
        hashes = (
            grams[start : start + _CHUNK_SIZE + grams_per_window - 1] * _HASH_FACTOR
            >> 32
        ).astype(np.uint32)
        rolling_min, window_size = hashes, 1
        while step := min(window_size, grams_per_window - window_size):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            window_size = window_size + step
        is_trigger = (rolling_min == hashes[: len(rolling_min)]) | (
            rolling_min == hashes[grams_per_window - 1 :]
        )
        positions.append(start + np.flatnonzero(is_trigger))
    return np.concatenate(positions)


def _parse_phrases(pages: DataFrame, width: int) -> DataFrame:
    """Return (doc_id, page, start, lead, trigger) per phrase: ``lead`` bytes, then a window hashed as ``trigger``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, text_offsets = as_bytes(batch["text"])
            grams = sliding_uint64(data)
            positions = _find_trigger_positions(grams, width)
            row_ids = np.searchsorted(text_offsets, positions, "right") - 1
            in_bounds = positions + width <= text_offsets[row_ids + 1]
            positions, row_ids = positions[in_bounds], row_ids[in_bounds]
            starts = np.maximum(np.append(0, positions + 1)[:-1], text_offsets[row_ids])
            fingerprints = np.zeros(len(positions), np.uint64)
            for offset in (
                *range(0, width - _GRAM_BYTES, _GRAM_BYTES),
                width - _GRAM_BYTES,
            ):
                fingerprints = mix64(fingerprints + grams[positions + offset])
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_ids) for name in _PAGE_KEY},
                    "start": (starts - text_offsets[row_ids]).astype(np.int32),
                    "lead": (positions - starts).astype(np.int32),
                    "trigger": fingerprints.view(np.int64),
                }
            )

    return pages.mapInArrow(
        parse_batches, "doc_id bigint, page int, start int, lead int, trigger bigint"
    )


def _find_occurrences(pages: DataFrame, length: int) -> DataFrame:
    """Return (doc_id, page, start, lead, entry, bytes) for each phrase whose trigger is not unique.

    ``entry`` is a digest of ``bytes``. Fingerprint collisions only let a few extra phrases pass the filter.
    """
    phrases = _parse_phrases(pages, _trigger_width(length))
    repeated_triggers = (
        phrases.groupBy("trigger")
        .agg(F.count("*").alias("weight"))
        .filter("weight > 1")
    )

    def group_phrases() -> DataFrame:
        sorted_phrases = F.sort_array(F.collect_list(F.struct("start", "lead"))).alias(
            "phrases"
        )
        return (
            salted_join(phrases, repeated_triggers, "trigger", _OCCURRENCE)
            .groupBy(*_PAGE_KEY)
            .agg(sorted_phrases)
        )

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, text_offsets = as_bytes(batch["text"])
            row_ids = segment_ids(np.diff(list_offsets(batch["phrases"])))
            starts, leads = (
                field.to_numpy() for field in batch["phrases"].flatten().flatten()
            )
            entry_starts = text_offsets[row_ids] + starts
            entry_ends = np.minimum(
                entry_starts + leads + length, text_offsets[row_ids + 1]
            )
            buffer, valid_indices = data.tobytes(), np.flatnonzero(
                entry_ends - entry_starts >= length
            )
            for chunk in np.array_split(
                valid_indices, len(valid_indices) // ENTRIES_PER_BUCKET + 1
            ):
                entries = [
                    buffer[start:end]
                    for start, end in zip(
                        entry_starts[chunk].tolist(), entry_ends[chunk].tolist()
                    )
                ]
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(row_ids[chunk]) for name in _PAGE_KEY
                        },
                        "start": starts[chunk],
                        "lead": leads[chunk],
                        "entry": pa.array(
                            [
                                hashlib.blake2b(entry, digest_size=16).digest()
                                for entry in entries
                            ],
                            "binary",
                        ),
                        "bytes": pa.array(entries, "binary"),
                    }
                )

    schema = "doc_id bigint, page int, start int, lead int, entry binary, bytes binary"
    return pages.join(
        materialize_and_clean_up(pages.sparkSession, group_phrases, "phrases"),
        _PAGE_KEY,
    ).mapInArrow(extract_entries, schema)


def _dictionary_ranks(phrases: pa.Array, width: int) -> np.ndarray:
    """Return each suffix's dense rank in the dictionary's suffix array, indexed by [offset, phrase]."""
    sizes = pc.binary_length(phrases).to_numpy()
    contains_trigger = np.arange(sizes.max() - width + 1)[:, None] <= sizes - width
    suffixes = [
        pc.binary_slice(phrases.filter(mask), i, sizes.max())
        for i, mask in enumerate(contains_trigger)
    ]
    ranks = np.zeros(contains_trigger.shape, np.int64)
    ranks[contains_trigger] = pc.rank(pa.concat_arrays(suffixes), tiebreaker="dense")
    return ranks


def _parse_ranks(suffixes: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks in the parse's suffix array and the LCP length of each sorted suffix with the next."""
    order = pc.sort_indices(suffixes).to_numpy()
    data, offsets = as_bytes(suffixes.take(order))
    in_bounds = np.arange(length + 1) < np.diff(offsets)[:, None]
    padded = np.zeros(in_bounds.shape, np.uint8)
    padded[in_bounds] = data
    return np.argsort(order), np.argmin(
        (padded[1:] == padded[:-1]) & in_bounds[1:] & in_bounds[:-1], axis=1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end]`` for each range. Ranges must be non-empty."""
    minima = np.zeros(len(starts), values.dtype)
    size = 1
    while len(values):
        mask = (ends - starts) // size == 1
        minima[mask] = np.minimum(values[starts[mask]], values[ends[mask] - size])
        values = np.minimum(values[:-size], values[size:])
        size = 2 * size
    return minima


def _find_repeats_in_bucket(entries: pa.Table, length: int) -> pa.Table:
    """Sort a bucket's suffixes in corpus suffix array order and return the offset ranges where repeats start."""
    width = _trigger_width(length)
    leads = entries["lead"].to_numpy()
    data, offsets = as_bytes(entries["bytes"])

    def slice_bytes(starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        return as_binaries(data[concat_ranges(starts, sizes)], offsets_of(sizes))

    phrases = slice_bytes(offsets[:-1], leads + width).dictionary_encode()
    entry_ranks, parse_lcp = _parse_ranks(
        slice_bytes(offsets[:-1] + leads, np.diff(offsets) - leads), length
    )
    suffix_counts = np.minimum(leads, np.diff(offsets) - length) + 1
    entry_ids = segment_ids(suffix_counts)
    suffix_offsets = concat_ranges(0, suffix_counts)
    dictionary_ranks = _dictionary_ranks(phrases.dictionary, width)[
        suffix_offsets, phrases.indices.to_numpy()[entry_ids]
    ]
    parse_ranks = entry_ranks[entry_ids]

    order = np.argsort(dictionary_ranks * len(leads) + parse_ranks)
    same_phrase_suffix = dictionary_ranks[order[:-1]] == dictionary_ranks[order[1:]]
    left = order[:-1][same_phrase_suffix]
    right = order[1:][same_phrase_suffix]
    lcp = (
        leads[entry_ids[left]]
        - suffix_offsets[left]
        + _range_minima(parse_lcp, parse_ranks[left], parse_ranks[right])
    )
    copies = entries["copies"].to_numpy()[entry_ids]
    is_repeat = copies > 1
    is_repeat[left[lcp >= length]] = is_repeat[right[lcp >= length]] = True

    runs = run_offsets(2 * entry_ids + is_repeat)
    firsts, lasts = (
        bounds[is_repeat[runs[:-1]]] for bounds in (runs[:-1], runs[1:] - 1)
    )
    digests = entries["entry"].take(entry_ids[firsts]).cast(pa.binary())
    return pa.table(
        {
            "entry": digests,
            "first": suffix_offsets[firsts],
            "last": suffix_offsets[lasts],
            "weight": copies[firsts],
        }
    )


def _find_repeats_for_skewed_triggers(entries: DataFrame, length: int) -> DataFrame:
    """Find repeats for triggers with too many entries for one task by distributing their suffixes as separate rows."""
    suffixes = entries.selectExpr(
        "*", f"explode(sequence(0L, least(lead, length(bytes) - {length}))) AS first"
    )
    passage_hash = (
        f"unhex(sha2(substr(bytes, int(first) + 1, {length}), 256)) AS passage"
    )
    suffixes = suffixes.selectExpr("entry", "first", "copies", passage_hash)
    repeated = (
        suffixes.groupBy("passage")
        .agg(F.sum("copies").alias("weight"))
        .filter("weight > 1")
    )
    return salted_join(suffixes, repeated, "passage", "entry").select(
        "entry", "first", "first", "copies"
    )


def _find_repeats(
    occurrences: DataFrame, length: int, entries_per_bucket: int
) -> DataFrame:
    """Return (entry, first, last, weight): the offset ranges where repeats start, with the entry's occurrence count."""
    distinct = occurrences.groupBy("entry", "bytes", "lead").agg(
        F.count("*").alias("copies")
    )
    distinct = distinct.selectExpr(
        "*", f"xxhash64(substr(bytes, lead + 1, {_trigger_width(length)})) AS trigger"
    )
    entries, n_entries = materialize_with_metric(distinct, "entries", F.count("*"))
    skewed_triggers = (
        entries.groupBy("trigger").count().filter(F.col("count") > entries_per_bucket)
    )
    skewed_triggers = materialize_join_keys(
        skewed_triggers.select("trigger"), "crowded"
    )

    bucketed = entries.join(skewed_triggers, "trigger", "left_anti").selectExpr(
        "* EXCEPT (trigger)",
        f"pmod(trigger, {n_entries // entries_per_bucket + 1}) AS bucket",
    )
    return (
        repartition_for_compute(bucketed, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_repeats_in_bucket(bucket, length), _REPEATS_SCHEMA
        )
        .union(
            _find_repeats_for_skewed_triggers(
                entries.join(skewed_triggers, "trigger", "left_semi"), length
            )
        )
    )


def _find_covered_spans(
    pages: DataFrame, length: int, entries_per_bucket: int
) -> DataFrame:
    """Return (doc_id, covered) for documents with repeats: the repeated byte spans, merged within each page."""
    spark = pages.sparkSession
    occurrences = materialize_and_clean_up(
        spark, lambda: _find_occurrences(pages, length), "occurrences"
    )
    repeats = materialize_and_clean_up(
        spark, lambda: _find_repeats(occurrences, length, entries_per_bucket), "repeats"
    )
    hot_keys = repeats.filter(F.col("weight") > ROWS_PER_SLICE).select(
        "entry", "weight"
    )
    spans = F.expr(
        f"collect_list(struct(origin + first AS start, origin + last + {length} AS end))"
    )
    return (
        salted_lookup(occurrences, repeats, hot_keys, _OCCURRENCE)
        .withColumn("origin", F.expr(f"page * {PAGE_BYTES}L + start"))
        .groupBy(*_PAGE_KEY)
        .agg(merged(spans).alias("spans"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("spans")).alias("covered"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, text_offsets = as_bytes(batch["text"])
        # Pad by one position between texts so that spans from adjacent documents are not merged.
        padded_offsets = text_offsets + np.arange(len(text_offsets))
        shifts = np.repeat(padded_offsets[:-1], np.diff(list_offsets(batch["covered"])))
        starts, ends = merge_intervals(
            *(
                field.to_numpy() + shifts
                for field in batch["covered"].flatten().flatten()
            )
        )
        span_offsets = np.searchsorted(starts, padded_offsets)
        row_ids = segment_ids(np.diff(span_offsets))
        boundaries = np.concatenate(
            [
                [0],
                np.column_stack([starts - row_ids, ends - row_ids]).ravel(),
                [len(data)],
            ]
        )
        remaining_bytes = np.concatenate(
            [data[start:end] for start, end in pairwise(boundaries)][::2]
        )
        cumulative_removed = offsets_of(ends - starts)[span_offsets]
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[row_ids], ends - padded_offsets[row_ids]],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(text_offsets),
                "n_removed": np.diff(cumulative_removed),
                "spans": as_lists(spans, span_offsets),
                "kept": as_binaries(remaining_bytes, text_offsets - cumulative_removed),
            }
        )


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, entries_per_bucket: int = ENTRIES_PER_BUCKET
) -> DataFrame:
    """Remove repeated passages and return (doc_id, n_bytes, n_removed, spans, kept, text) for every document.

    Texts are processed as UTF-8 bytes. A byte is removed if it is part of a ``length``-byte substring that also starts
    at any other position in any document, even an overlapping one. All occurrences are removed, so no tie-breaking is
    needed. ``spans`` holds the maximal removed ranges, ``kept`` the remaining bytes, and ``text`` those bytes decoded,
    with U+FFFD replacing any truncated character. ``entries_per_bucket`` limits how much a task sorts at once and does
    not affect the result.

    Null text is treated as empty, and empty input produces empty output. Other columns are ignored; null and duplicate
    ids are handled by ``deduplicate_by_id``.
    """
    if length <= _GRAM_BYTES:
        raise ValueError(f"length must be more than {_GRAM_BYTES}")
    texts = select_texts(deduplicate_by_id(docs))
    pages = _split_into_pages(texts, length)
    covered = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _find_covered_spans(pages, length, entries_per_bucket),
        "covered",
    )
    schema = (
        f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS}, kept binary"
    )
    cleaned = texts.join(covered, "doc_id", "left").mapInArrow(_remove_spans, schema)
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))
