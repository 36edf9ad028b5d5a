"""Column expressions for text spans: arrays of zero-based (start, end) offsets with an exclusive end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: bigint, end: bigint>>"
_PAGE_SIZE = 1024


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop over an array."""
    return F.transform(F.array(value), func)[0]


def merged(spans: Column) -> Column:
    """Sort the spans and merge those that overlap."""

    def merge_overlapping(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start >= F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) >= end, F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS)

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return bind_once(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_overlapping
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span of ``text`` with ``replacement``. Spans must be sorted, disjoint ranges of code points.

    Locating a code point requires a scan from the start of the string, so retained segments are sliced from short pages.
    """

    def extract_retained_segments(pages: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            start, length = start.cast("int"), (end - start).cast("int")
            covering_pages = F.slice(
                pages,
                (start / _PAGE_SIZE).cast("int") + 1,
                (length / _PAGE_SIZE).cast("int") + 2,
            )
            return F.array_join(covering_pages, "").substr(
                start % _PAGE_SIZE + 1, length
            )

        ends = F.array_append(spans["start"], F.length(text).cast("bigint"))
        return F.zip_with(
            F.array_prepend(spans["end"], F.lit(0).cast("bigint")), ends, slice_text
        )

    return F.array_join(
        bind_once(
            F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0),
            extract_retained_segments,
        ),
        replacement,
    )
