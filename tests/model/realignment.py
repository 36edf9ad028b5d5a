"""In-memory reference model for indel normalization, target intervals and realignment."""

from functools import cached_property
from types import SimpleNamespace

import numpy as np

from tests.model.core import (
    ACGT,
    InMemoryDataset,
    get_aligned_pairs,
    replace_fields,
    clip_length,
    get_cigar_clips,
    grouped,
    is_sound,
    leftmost,
    walk_cigar,
)


def find_best_alignment(bases, qualities, target_seq):
    """Return (cost, offset) of the lowest-cost ungapped alignment, breaking ties by leftmost offset."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.array(list(target_seq.encode())), len(bases)
    )
    costs = (windows != np.array(list(bases.encode()))) @ np.array(qualities)
    return int(costs.min()), int(costs.argmin())


def find_overlapping_targets(read, targets):
    return [
        t
        for t in targets
        if t.contig == read.contig and read.start_pos < t.end and t.start < read.end_pos
    ]


class RealignmentQueries(InMemoryDataset):
    def indel_evidence(self):
        return self.evidence

    def known_indel_catalog(self):
        normalized = []
        for row in self.tables["known_indels"]:
            ref = row.ref_allele.upper()
            alt = (row.alt_allele or "").upper()
            ref_seq = self.genome.get(row.contig, "")
            is_simple = (
                ref
                and alt
                and set(ref + alt) <= ACGT
                and (ref == alt[0] or alt == ref[0])
            )
            if (
                is_simple
                and 1 <= abs(len(ref) - len(alt)) <= 500
                and row.pos >= 0
                and ref_seq.startswith(ref, row.pos)
            ):
                normalized.append(
                    (
                        (
                            row.contig,
                            *leftmost(ref_seq, row.pos, len(ref) - 1, alt[1:]),
                        ),
                        row,
                    )
                )
        for key, rows in grouped(normalized, lambda item: item[0]).items():
            ids = [row.variant_id for _, row in rows if row.variant_id is not None]
            yield *key, min(ids, default=None), sorted(
                {row.source_file for _, row in rows}
            )

    def indel_left_align(self):
        for read in self.sound:
            gaps = [element for element in walk_cigar(read) if element[0] in "IDN"]
            ref_seq = self.genome.get(read.contig, "")
            if len(gaps) != 1 or gaps[0][0] == "N" or read.end_pos > len(ref_seq):
                continue
            ((op, length, offset, pos),) = gaps
            seq, gap_start = (ref_seq, pos) if op == "D" else (read.seq.upper(), offset)
            prefix_length, shift = pos - read.start_pos, 0
            while (
                prefix_length > 1 and seq[gap_start - 1] == seq[gap_start + length - 1]
            ):
                prefix_length = prefix_length - 1
                gap_start = gap_start - 1
                shift = shift + 1
            aligned_cigar = f"{prefix_length}M{length}{op}{len(get_aligned_pairs(read)) - prefix_length}M"
            yield read.aln_id, (
                aligned_cigar.join(get_cigar_clips(read)) if shift else read.cigar
            ), shift

    def targets(self, use_known):
        evidence_by_allele = grouped(self.evidence, lambda row: (row[2], *row[4:]))
        candidate_alleles = (
            {row[:4] for row in self.known_indel_catalog()}
            if use_known
            else set(evidence_by_allele)
        )
        targets = []
        for allele in sorted(candidate_alleles | set(evidence_by_allele)):
            contig, pos, ref, _ = allele
            if not targets or targets[-1].contig != contig or targets[-1].end <= pos:
                targets.append(
                    SimpleNamespace(contig=contig, start=pos, end=pos, alleles=[])
                )
            targets[-1].end = max(targets[-1].end, pos + len(ref))
            targets[-1].alleles.append(allele)
        for t in targets:
            t.evidence_count = sum(
                len(evidence_by_allele[allele]) for allele in t.alleles
            )
            t.origin = max(t.start - 300, 0)
            t.window = self.genome[t.contig][t.origin : t.end + 300]
            ranked = sorted(
                (-len({row[0] for row in evidence_by_allele[a]}), *a[1:])
                for a in t.alleles
                if a in candidate_alleles
            )[:30]
            t.candidates = [
                (
                    rank,
                    pos,
                    ref,
                    alt,
                    -neg_support,
                    t.window[: pos - t.origin]
                    + alt
                    + t.window[pos - t.origin + len(ref) :],
                )
                for rank, (neg_support, pos, ref, alt) in enumerate(ranked, start=1)
            ]
        return [t for t in targets if t.end - t.start <= 3000 and t.candidates]

    def scores(self, use_known):
        targets, rows = self.targets(use_known), []
        for read in self.passing:
            for t in find_overlapping_targets(read, targets)[:1]:
                left_clip, right_clip = (
                    clip_length(clip, "S") for clip in get_cigar_clips(read)
                )
                unclipped = slice(left_clip, len(read.seq) - right_clip)
                bases, qualities = read.seq[unclipped].upper(), [
                    ord(symbol) - 33 for symbol in read.qual[unclipped]
                ]
                in_window = (
                    t.origin <= read.start_pos
                    and read.end_pos <= t.origin + len(t.window)
                )
                if (
                    in_window
                    and sum(element[0] in "IDN" for element in walk_cigar(read)) <= 1
                    and len(bases) <= len(t.window)
                ):
                    ref_cost, _ = find_best_alignment(bases, qualities, t.window)
                    for c in (c for c in t.candidates if len(bases) <= len(c[5])):
                        cost, offset = find_best_alignment(bases, qualities, c[5])
                        row = SimpleNamespace(
                            read=read, target=t, candidate=c, size=len(bases)
                        )
                        rows.append(
                            replace_fields(
                                row, plain=ref_cost, cost=cost, offset=offset
                            )
                        )
        return rows

    @cached_property
    def own_scores(self):
        return self.scores(use_known=False)

    @staticmethod
    def decide(scores):
        """Yield (gain, score rows) for each target's candidate with the largest cost reduction."""
        for rows in grouped(
            scores, lambda s: (s.target.contig, s.target.start)
        ).values():
            candidate_groups = [
                group
                for _, group in sorted(grouped(rows, lambda s: s.candidate).items())
            ]
            yield max(
                (
                    (sum(max(s.plain - s.cost, 0) for s in group), group)
                    for group in candidate_groups
                ),
                key=lambda item: item[0],
            )

    def realigned(self, use_known):
        updates = {}
        for gain, rows in self.decide(
            self.scores(use_known) if use_known else self.own_scores
        ):
            for s in rows if gain > 50 else []:
                read, (_, pos, ref, alt, *_), ref_seq = (
                    s.read,
                    s.candidate,
                    self.genome[s.read.contig],
                )
                current_cost = sum(
                    ord(read.qual[i]) - 33
                    for i, p in get_aligned_pairs(read)
                    if read.seq[i].upper() != ref_seq[p]
                )
                window = range(s.target.origin, s.target.origin + len(s.target.window))
                ref_positions = [
                    *range(window.start, pos + 1),
                    *[None] * (len(alt) - 1),
                    *range(pos + len(ref), window.stop),
                ]
                ref_positions = ref_positions[s.offset : s.offset + s.size]
                if (
                    s.cost < min(s.plain, current_cost)
                    and pos in ref_positions
                    and pos + len(ref) in ref_positions
                ):
                    indel = f"{len(ref) - 1}D" if len(ref) > 1 else f"{len(alt) - 1}I"
                    cigar = f"{pos + 1 - ref_positions[0]}M{indel}{ref_positions[-1] + 1 - pos - len(ref)}M".join(
                        get_cigar_clips(read)
                    )
                    updates[read.aln_id] = {
                        "start_pos": ref_positions[0],
                        "end_pos": ref_positions[-1] + 1,
                        "cigar": cigar,
                    }
        return [
            replace_fields(
                r, is_realigned=r.aln_id in updates, **updates.get(r.aln_id, {})
            )
            for r in self.reads
        ]

    def realign_targets(self):
        return [
            (t.contig, t.start, t.end, t.evidence_count, len(t.alleles))
            for t in self.targets(False)
        ]

    def realign_read_targets(self):
        targets = self.targets(False)
        for read in self.passing:
            if overlapping := find_overlapping_targets(read, targets):
                yield read.aln_id, read.contig, overlapping[0].start, overlapping[
                    0
                ].end, len(overlapping)

    def realign_consensuses(self):
        return [
            (t.contig, t.start, t.end, *c)
            for t in self.targets(False)
            for c in t.candidates
        ]

    def realign_known_consensuses(self):
        return [
            (t.contig, t.start, t.end, *c)
            for t in self.targets(True)
            for c in t.candidates
        ]

    def realign_scores(self):
        for s in self.own_scores:
            yield s.read.aln_id, s.candidate[
                0
            ], s.target.contig, s.target.start, s.plain, s.cost, s.offset

    def realign_decisions(self):
        for gain, rows in self.decide(self.own_scores):
            improved_count = sum(s.cost < s.plain for s in rows)
            yield rows[0].target.contig, rows[0].target.start, *rows[0].candidate[
                :4
            ], improved_count, gain / 10, gain > 50

    def realign_reads(self):
        return [
            (r.aln_id, r.start_pos, r.end_pos, r.cigar, r.is_realigned)
            for r in self.realigned(False)
        ]

    def realign_reads_known(self):
        return [
            (r.aln_id, r.start_pos, r.end_pos, r.cigar, r.is_realigned)
            for r in self.realigned(True)
        ]

    def mate_field_repair(self):
        reads, repaired = self.realigned(True), {}
        paired = [
            r
            for r in reads
            if r.flags & 1 and not r.flags & 2304 and r.read_name is not None
        ]
        for pair in grouped(
            paired, lambda r: (r.library, r.read_group, r.read_name)
        ).values():
            if sorted(r.flags & 128 for r in pair) == [0, 128]:
                for read, mate in (pair, pair[::-1]):
                    is_mate_valid = (
                        is_sound(mate) or mate.flags & 4 and (mate.start_pos or 0) >= 0
                    )
                    mate_locus = (
                        (mate.contig, mate.start_pos)
                        if is_mate_valid
                        else (read.mate_contig, read.mate_start)
                    )
                    repaired[read.aln_id] = (
                        read.flags & ~(8 + 32) | (mate.flags & (4 + 16)) * 2,
                        *mate_locus,
                    )
        for r in reads:
            original = r.flags, r.mate_contig, r.mate_start
            yield r.aln_id, *repaired.get(r.aln_id, original), repaired.get(
                r.aln_id, original
            ) != original
