"""Reference queries for read templates, duplicate marking and library metrics."""

import math
import re
from datetime import UTC, datetime
from functools import cached_property

from tests.model.core import (
    InMemoryDataset,
    replace_fields,
    clip_length,
    get_cigar_clips,
    grouped,
    is_passing,
    lower_median,
)


def end_of(read):
    leading, trailing = (clip_length(clip, "SH") for clip in get_cigar_clips(read))
    is_reverse = bool(read.flags & 16)
    return (
        read.contig,
        read.end_pos - 1 + trailing if is_reverse else read.start_pos - leading,
        is_reverse,
    )


def score(*reads):
    return sum(
        ord(char) - 33 for read in reads for char in read.qual if ord(char) - 33 >= 15
    )


def first_id(template):
    return min(read.aln_id for read in template)


def place(template):
    return template[0].library, *sorted(map(end_of, template))


class DuplicateQueries(InMemoryDataset):
    @cached_property
    def candidates(self):
        return [read for read in self.sound if not read.flags & 2304]

    @cached_property
    def templates(self):
        templates = []
        for (*_, name), reads in grouped(
            self.candidates, lambda r: (r.library, r.read_group, r.read_name)
        ).items():
            is_pair = name is not None and sorted(r.flags & 128 for r in reads) == [
                0,
                128,
            ]
            templates += [reads] if is_pair else [[read] for read in reads]
        return templates

    @cached_property
    def pairs(self):
        return [template for template in self.templates if len(template) == 2]

    @cached_property
    def duplicates(self):
        pair_ends = {
            (read.library, end_of(read)) for pair in self.pairs for read in pair
        }
        dup_templates = []
        for key, group in grouped(self.templates, place).items():
            dup_templates += sorted(group, key=lambda t: (-score(*t), first_id(t)))[
                0 if key in pair_ends else 1 :
            ]
        return {read.aln_id for template in dup_templates for read in template}

    @cached_property
    def marked(self):
        return [
            replace_fields(
                r, flags=r.flags & ~1024 | 1024 * (r.aln_id in self.duplicates)
            )
            for r in self.reads
        ]

    def duplicate_keys(self):
        return [(r.aln_id, r.library, *end_of(r), score(r)) for r in self.candidates]

    def read_templates(self):
        for template in self.templates:
            library, end_a, end_b, *_ = *place(template), (None, None, None)
            yield first_id(template), library, len(
                template
            ) == 2, *end_a, *end_b, score(*template)

    def mark_duplicates(self):
        return [(r.aln_id, r.flags, r.aln_id in self.duplicates) for r in self.marked]

    def remove_duplicates(self):
        deduplicated = [r for r in self.marked if r.aln_id not in self.duplicates]
        return [
            (r.aln_id, r.read_name, r.library, r.flags, r.contig, r.start_pos)
            for r in deduplicated
        ]

    def duplicate_top_up_merge(self):
        first_batch = [
            r for r in self.reads if r.aligned_at < datetime(2024, 3, 5, tzinfo=UTC)
        ]
        prev_marks = {
            aln_id: is_dup
            for aln_id, _, is_dup in self.replacing(
                aligned_reads=first_batch
            ).mark_duplicates()
        }
        return [
            (i, 1 if i in prev_marks else 2, prev_marks.get(i), is_dup)
            for i, _, is_dup in self.mark_duplicates()
        ]

    def duplicate_metrics(self):
        for library, templates in grouped(
            self.templates, lambda t: t[0].library
        ).items():
            pairs, singles = (
                [t for t in templates if len(t) == size] for size in (2, 1)
            )
            dup_pairs, dup_singles = (
                sum(first_id(t) in self.duplicates for t in group)
                for group in (pairs, singles)
            )
            max_group_size = max(map(len, grouped(pairs, place).values()), default=0)
            dup_rate = (2 * dup_pairs + dup_singles) / (2 * len(pairs) + len(singles))
            yield library, len(pairs), len(
                singles
            ), dup_pairs, dup_singles, max_group_size, dup_rate

    def optical_duplicate_clusters(self):
        parseable = [
            t
            for t in self.pairs
            if re.fullmatch(r"([^:]*:){3}[0-9]{1,9}:[0-9]{1,9}", t[0].read_name)
        ]
        for group in grouped(
            parseable,
            lambda t: (place(t), t[0].read_group, *t[0].read_name.split(":")[:3]),
        ).values():
            coords = {
                first_id(t): [int(value) for value in t[0].read_name.split(":")[3:]]
                for t in group
            }
            while coords:
                cluster = [coords.popitem()]
                for _, (x, y) in cluster:
                    neighbours = [
                        i
                        for i, (u, v) in coords.items()
                        if abs(x - u) <= 100 and abs(y - v) <= 100
                    ]
                    cluster += [(i, coords.pop(i)) for i in neighbours]
                yield from (
                    (i, min(cluster)[0], len(cluster))
                    for i, _ in cluster
                    if len(cluster) > 1
                )

    def library_size_estimate(self):
        for library, pairs in grouped(self.pairs, lambda t: t[0].library).items():
            n = len(pairs)
            distinct = len(grouped(pairs, place))
            low = 1e-9
            high = 1e18
            for _ in range(200):
                size = (low + high) / 2
                low, high = (
                    (size, high)
                    if -size * math.expm1(-n / size) < distinct
                    else (low, size)
                )
            yield library, n, distinct, *(
                (size, -size * math.expm1(-2 * n / size))
                if distinct < n
                else (None, None)
            )

    def insert_size_metrics(self):
        size_rows = []
        for forward, reverse in (
            sorted(pair, key=lambda r: r.flags & 16) for pair in self.pairs
        ):
            opposite_strands = (
                forward.contig == reverse.contig
                and (forward.flags ^ reverse.flags) & 16
            )
            if (
                opposite_strands
                and is_passing(forward)
                and is_passing(reverse)
                and reverse.end_pos > forward.start_pos
            ):
                size_rows.append((forward.library, reverse.end_pos - forward.start_pos))
        for library, rows in grouped(size_rows, lambda row: row[0]).items():
            sizes = [size for _, size in rows]
            median = lower_median(sizes)
            median_abs_deviation = lower_median([abs(size - median) for size in sizes])
            yield library, len(sizes), min(sizes), median, max(sizes), sum(sizes) / len(
                sizes
            ), median_abs_deviation

    def stream_duplicate_ends(self):
        for key, reads in grouped(
            self.candidates, lambda r: (r.library, *end_of(r))
        ).items():
            best_read = min(reads, key=lambda r: (-score(r), r.aln_id))
            if len(reads) > 1:
                yield *key, len(reads), best_read.aln_id, score(best_read)
