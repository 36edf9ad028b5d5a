"""In-memory reference model for read validation, filtering, fragment assignment and coverage."""

import hashlib
from collections import Counter
from functools import cached_property
from itertools import groupby

from tests.model.core import (
    ACGT,
    InMemoryDataset,
    get_aligned_pairs,
    grouped,
    is_passing,
    is_sound,
    lower_median,
    problem,
    walk_cigar,
)


class ReadQueries(InMemoryDataset):
    def alignment_validation(self):
        return [
            (r.aln_id, problem(r)) for r in self.reads if not r.flags & 4 and problem(r)
        ]

    def read_filter(self):
        return [
            (r.aln_id, r.read_group, r.contig, r.start_pos, r.end_pos, r.mapq, r.cigar)
            for r in self.passing
        ]

    def read_filter_reasons(self):
        def get_filter_reason(read):
            flag_reasons = {
                4: "unmapped",
                256: "secondary",
                2048: "supplementary",
                512: "qc_fail",
                1024: "duplicate",
            }
            default_reason = (
                "pass"
                if is_passing(read)
                else "low_mapq" if is_sound(read) else "malformed"
            )
            return next(
                (reason for bit, reason in flag_reasons.items() if read.flags & bit),
                default_reason,
            )

        group_sizes = Counter(r.read_group for r in self.reads)
        counts = Counter((r.read_group, get_filter_reason(r)) for r in self.reads)
        return [
            (group, reason, count, count / group_sizes[group])
            for (group, reason), count in counts.items()
        ]

    def flag_summary(self):
        for group, reads in grouped(self.reads, lambda r: r.read_group).items():
            primary = [r for r in reads if not r.flags & 2304]
            cross_contig = [
                r
                for r in primary
                if None not in (r.contig, r.mate_contig) and r.contig != r.mate_contig
            ]
            flag_filters = [(4, 0), (512, 512), (1, 1), (7, 3), (13, 9)]
            yield (
                group,
                len(reads),
                *(sum(bool(r.flags & bit) for r in reads) for bit in (256, 2048)),
                len(primary),
                *(
                    sum(r.flags & mask == value for r in primary)
                    for mask, value in flag_filters
                ),
                sum(r.flags & 13 == 1 for r in cross_contig),
            )

    def sequence_dictionary(self):
        for index, (contig, reads) in enumerate(
            sorted(grouped(self.passing, lambda r: r.contig).items())
        ):
            length = len(self.genome.get(contig, "")) or None
            yield contig, index, length, len(reads), length and sum(
                r.end_pos > length for r in reads
            )

    def read_group_dictionary(self):
        declared = {
            g.read_group: (True, g.sample_name, g.platform_unit)
            for g in self.tables["read_groups"]
        }
        for key, reads in grouped(
            self.passing, lambda r: (r.read_group, r.library)
        ).items():
            yield *key, *declared.get(key[0], (False, None, None)), len(reads), sum(
                len(r.seq) for r in reads
            )

    def cigar_operations(self):
        for read in self.sound:
            for op_no, (op, length, offset, pos) in enumerate(walk_cigar(read)):
                yield read.aln_id, op_no, op, length, offset, pos, pos + length * (
                    op in "M=XDN"
                )

    def mismatch_tags(self):
        for read in self.sound:
            ref_seq = self.genome.get(read.contig, "")
            if read.end_pos > len(ref_seq):
                continue
            md, match_length, edit_distance = "", 0, 0
            for op, length, offset, pos in walk_cigar(read):
                edit_distance += length * (op in "ID")
                if op == "D":
                    md = f"{md}{match_length}^{ref_seq[pos : pos + length]}"
                    match_length = 0
                for i in range(length * (op in "M=X")):
                    if read.seq[offset + i].upper() == ref_seq[pos + i] in ACGT:
                        match_length += 1
                    else:
                        md = f"{md}{match_length}{ref_seq[pos + i]}"
                        match_length = 0
                        edit_distance = edit_distance + 1
            yield read.aln_id, edit_distance, f"{md}{match_length}"

    def fragment_reads_padded(self):
        rows = [
            (r.contig, (r.end_pos - 1) // 10000, r.aln_id, False) for r in self.passing
        ]
        matched_keys = {row[:2] for row in rows} & {
            (f.contig, f.fragment_no) for f in self.tables["ref_fragments"]
        }
        for r in self.passing:
            if r.start_pos > 300 and (
                (r.start_pos - 1) % 10000 < 300 or (r.end_pos - 1) % 10000 < 300
            ):
                rows.append((r.contig, (r.start_pos - 301) // 10000, r.aln_id, True))
        return [row for row in rows if row[:2] in matched_keys]

    def fragment_reads_overlap(self):
        for f in self.tables["ref_fragments"]:
            start = f.frag_start
            end = f.frag_start + len(f.seq)
            for r in self.passing:
                if (
                    r.contig == f.contig
                    and r.start_pos < end + 300
                    and start - 300 < r.end_pos
                ):
                    overlap = len(range(max(start, r.start_pos), min(end, r.end_pos)))
                    yield f.contig, f.fragment_no, r.aln_id, overlap, overlap == 0

    def fragment_user_function(self):
        reads_by_id = {r.aln_id: r for r in self.passing}
        samples = {g.read_group: g.sample_name for g in self.tables["read_groups"]}
        known_sites = {(snp.contig, snp.pos) for snp in self.tables["known_snps"]}
        assignments = grouped(
            self.fragment_reads_padded(),
            lambda row: (*row[:2], samples.get(reads_by_id[row[2]].read_group)),
        )
        for (contig, fragment_no, sample), rows in assignments.items():
            bases = [
                base for row in rows for base in self.good_bases(reads_by_id[row[2]])
            ]
            mismatches = [
                pos
                for pos, base, *_ in bases
                if pos // 10000 == fragment_no and base != self.genome[contig][pos]
            ]
            padding_count = sum(row[3] for row in rows)
            known_count = sum((contig, pos) in known_sites for pos in mismatches)
            yield contig, fragment_no, sample, len(
                rows
            ) - padding_count, padding_count, len(mismatches), known_count

    @cached_property
    def depths(self):
        counts = Counter(
            (r.contig, pos) for r in self.passing for _, pos in get_aligned_pairs(r)
        )
        return {
            contig: [counts[contig, pos] for pos in range(len(seq))]
            for contig, seq in self.genome.items()
        }

    def coverage_runs(self):
        for contig, depths in self.depths.items():
            for depth, run in groupby(range(len(depths)), depths.__getitem__):
                run = list(run)
                yield contig, run[0], run[-1] + 1, depth

    def coverage_summary(self):
        for contig, seq in self.genome.items():
            if depths := [
                depth for depth, base in zip(self.depths[contig], seq) if base in ACGT
            ]:
                covered_counts = [
                    sum(depth >= threshold for depth in depths)
                    for threshold in (1, 10, 30)
                ]
                yield contig, len(depths), sum(depths) / len(depths), lower_median(
                    depths
                ), max(depths), *covered_counts

    def callable_regions(self):
        def classify_site(base, depth):
            depth_status = (
                "uncovered" if depth == 0 else "shallow" if depth < 8 else "callable"
            )
            return (
                "unknown_base"
                if base not in ACGT
                else "too_deep" if depth > 100 else depth_status
            )

        for contig, seq in self.genome.items():
            start = 0
            for status, run in groupby(map(classify_site, seq, self.depths[contig])):
                end = start + len(list(run))
                yield contig, start, end, status
                start = end

    def gc_bias(self):
        start_counts = Counter((r.contig, r.start_pos // 100) for r in self.passing)
        window_seqs = {
            (c, n): seq[n * 100 : n * 100 + 100]
            for c, seq in self.genome.items()
            for n in range(len(seq) // 100)
        }
        windows = [
            (seq.count("G") + seq.count("C"), start_counts[key])
            for key, seq in window_seqs.items()
            if set(seq) <= ACGT
        ]
        total_starts = sum(count for _, count in windows)
        for gc, gc_windows in grouped(windows, lambda window: window[0]).items():
            count = sum(count for _, count in gc_windows)
            yield gc, len(gc_windows), count, (
                count / len(gc_windows) / (total_starts / len(windows))
                if total_starts
                else None
            )

    def downsample_deep_windows(self):
        for key, reads in grouped(
            self.passing, lambda r: (r.contig, r.start_pos // 100 * 100)
        ).items():
            for read in sorted(
                reads, key=lambda r: hashlib.md5(str(r.aln_id).encode()).hexdigest()
            )[:40]:
                yield read.aln_id, *key, len(reads)

    def stream_lane_yield(self):
        primary = [r for r in self.reads if not r.flags & 2304]
        hourly_groups = grouped(
            primary,
            lambda r: (
                r.aligned_at.replace(minute=0, second=0, microsecond=0),
                r.read_group,
            ),
        )
        for key, reads in hourly_groups.items():
            quals = "".join(r.qual or "" for r in reads)
            yield *key, len(reads), sum(map(is_passing, reads)), len(quals), sum(
                ord(symbol) >= 63 for symbol in quals
            )

    def stream_mate_pairs(self):
        paired = [
            r
            for r in self.reads
            if r.flags & 1 and not r.flags & 2304 and r.read_name is not None
        ]
        for (name, _), reads in grouped(
            paired, lambda r: (r.read_name, r.read_group)
        ).items():
            matched_ids = set()
            for a, b in (
                (a, b)
                for a in reads
                if not a.flags & 128
                for b in reads
                if b.flags & 128
            ):
                if abs((a.aligned_at - b.aligned_at).total_seconds()) <= 600:
                    matched_ids |= {a.aln_id, b.aln_id}
                    both_mapped = not (a.flags | b.flags) & 4 and None not in (
                        a.contig,
                        a.start_pos,
                        b.start_pos,
                    )
                    distance = (
                        abs(a.start_pos - b.start_pos)
                        if both_mapped and a.contig == b.contig
                        else None
                    )
                    yield a.aln_id, b.aln_id, name, distance
            for r in reads:
                if r.aln_id not in matched_ids:
                    yield (
                        (None, r.aln_id, name, None)
                        if r.flags & 128
                        else (r.aln_id, None, name, None)
                    )
