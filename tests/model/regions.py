"""In-memory reference model for pileups, active regions and haplotypes."""

import math
from collections import Counter
from decimal import Decimal
from functools import cached_property
from itertools import combinations_with_replacement, groupby

from tests.model.core import ACGT, InMemoryDataset, grouped, walk_cigar


def base_factor(base, symbol, letter):
    error_prob = 10 ** (-max(ord(symbol) - 33, 6) / 10)
    return 1 - error_prob if base == letter else error_prob / 3


def gapped_likelihood(seq, qual, haplotype):
    """Compute the log10 likelihood with the pair-HMM forward algorithm; long inputs use Decimal to avoid underflow."""
    numeric_type = float if len(seq) + len(haplotype) < 200 else Decimal
    match_to_match, gap_open, gap_extend, gap_close, zero = map(
        numeric_type, (0.9998, 0.0001, 0.1, 0.9, 0)
    )
    row = [(numeric_type(1), zero, zero)]
    for _ in haplotype:
        row.append((zero, zero, row[-1][0] * gap_open + row[-1][2] * gap_extend))
    for base, symbol in zip(seq, qual):
        prev_row = row
        row = [(zero, row[0][0] * gap_open + row[0][1] * gap_extend, zero)]
        match_prob = numeric_type(base_factor(base, symbol, base))
        mismatch_prob = numeric_type(base_factor(base, symbol, None))
        for hap_base, (m, i, d), (up_m, up_i, _) in zip(
            haplotype, prev_row, prev_row[1:]
        ):
            match = (match_prob if base == hap_base else mismatch_prob) * (
                m * match_to_match + (i + d) * gap_close
            )
            row.append(
                (
                    match,
                    up_m * gap_open + up_i * gap_extend,
                    row[-1][0] * gap_open + row[-1][2] * gap_extend,
                )
            )
    return float(Decimal(sum(row[-1])).log10())


class RegionQueries(InMemoryDataset):
    def base_pileup(self):
        for read in self.passing:
            seq = read.seq.upper()
            insertions = {
                pos - 1: seq[offset : offset + n]
                for op, n, offset, pos in walk_cigar(read)
                if op == "I"
            }
            for op, length, offset, start in walk_cigar(read):
                for i in range(length * (op in "M=XD")):
                    base_call = (
                        ("*", None)
                        if op == "D"
                        else (seq[offset + i], ord(read.qual[offset + i]) - 33)
                    )
                    site = (read.contig, start + i)
                    is_reverse = bool(read.flags & 16)
                    yield read.aln_id, *site, self.ref_base(
                        *site
                    ), *base_call, is_reverse, insertions.get(start + i)

    def site_allele_counts(self):
        for site, bases in self.pile.items():
            base_counts = Counter(base for base, _, _ in bases)
            reverse_count = sum(bool(read.flags & 16) for *_, read in bases)
            quality_sum = sum(q for _, q, _ in bases)
            yield *site, self.ref_base(*site), len(bases), *(
                base_counts[base] for base in "ACGT"
            ), reverse_count, quality_sum

    @cached_property
    def profile(self):
        evidence = Counter((row[2], row[4]) for row in self.evidence)
        for (contig, pos), bases in self.pile.items():
            evidence[contig, pos] += sum(
                base != self.genome[contig][pos] for base, _, _ in bases
            )
        rows = []
        for (contig, pos), bases in self.pile.items():
            window = [
                (contig, p) for p in range(pos - 5, pos + 6) if (contig, p) in self.pile
            ]
            window_evidence = sum(evidence[site] for site in window)
            window_depth = sum(len(self.pile[site]) for site in window)
            rows.append(
                (
                    contig,
                    pos,
                    len(bases),
                    evidence[contig, pos],
                    window_evidence / window_depth,
                    40 * window_evidence > window_depth,
                )
            )
        return rows

    def activity_profile(self):
        return self.profile

    def active_regions(self):
        active_sites = {row[:2] for row in self.profile if row[5]}
        padded_sites = sorted(
            {
                (c, p)
                for c, pos in active_sites
                for p in range(pos - 10, pos + 11)
                if self.ref_base(c, p)
            }
        )
        for _, run in groupby(
            enumerate(padded_sites), lambda item: (item[1][0], item[1][1] - item[0])
        ):
            run = [site for _, site in run]
            for chunk in (run[i : i + 60] for i in range(0, len(run), 60)):
                yield *chunk[0], chunk[-1][1] + 1, len(active_sites.intersection(chunk))

    @cached_property
    def pieces(self):
        """Map each region's (contig, start, end) to its read segments as (aln_id, is_spanning, seq, qual) tuples."""
        reads_by_contig = grouped(self.passing, lambda r: r.contig)
        segments_by_region = {}
        for contig, start, end, _ in self.active_regions():
            segments_by_region[contig, start, end] = []
            for read in (
                r
                for r in reads_by_contig[contig]
                if r.start_pos < end and start < r.end_pos
            ):
                read_offsets = [
                    offset + i
                    for op, length, offset, pos in walk_cigar(read)
                    for i in range(length * (op in "M=XI"))
                    if start <= (pos - 1 if op == "I" else pos + i) < end
                ]
                seq_and_qual = [
                    "".join(field[i] for i in read_offsets)
                    for field in (read.seq.upper(), read.qual)
                ]
                segments_by_region[contig, start, end].append(
                    (
                        read.aln_id,
                        read.start_pos <= start and read.end_pos >= end,
                        *seq_and_qual,
                    )
                )
        return segments_by_region

    def region_reads(self):
        return [
            (*region[:2], *segment)
            for region, segments in self.pieces.items()
            for segment in segments
        ]

    def haplotype_candidates(self):
        for (contig, start, end), segments in self.pieces.items():
            support, ref_seq = (
                Counter(seq for _, is_spanning, seq, _ in segments if is_spanning),
                self.genome[contig][start:end],
            )
            alt_seqs = [
                seq
                for seq in support
                if support[seq] >= 2 and seq not in (ref_seq, "") and set(seq) <= ACGT
            ]
            for hap_no, seq in enumerate(
                [ref_seq, *sorted(alt_seqs, key=lambda seq: (-support[seq], seq))[:7]]
            ):
                yield contig, start, hap_no, seq, support[seq]

    def comparisons(self):
        """Yield ((contig, region_start, aln_id, hap_no), seq, qual, haplotype) for each spanning read and haplotype."""
        haplotypes = grouped(self.haplotype_candidates(), lambda row: row[:2])
        for region, segments in self.pieces.items():
            for aln_id, is_spanning, seq, qual in segments:
                for _, _, hap_no, haplotype, _ in (
                    haplotypes[region[:2]] if is_spanning and seq else []
                ):
                    yield (*region[:2], aln_id, hap_no), seq, qual, haplotype

    def haplotype_likelihoods(self):
        for key, seq, qual, haplotype in self.comparisons():
            yield *key, sum(
                map(math.log10, map(base_factor, seq, qual, haplotype))
            ) - 3 * abs(len(seq) - len(haplotype))

    def haplotype_gapped_likelihoods(self):
        return [(*key, gapped_likelihood(*args)) for key, *args in self.comparisons()]

    def haplotype_genotypes(self):
        def log10_mean_exp(a, b):
            return max(a, b) + math.log10(0.5 + 0.5 * 10 ** (min(a, b) - max(a, b)))

        for region, rows in grouped(
            self.haplotype_likelihoods(), lambda row: row[:2]
        ).items():
            read_likelihoods = [
                [row[4] for row in read_rows]
                for read_rows in grouped(rows, lambda row: row[2]).values()
            ]
            genotypes = combinations_with_replacement(
                range(len(read_likelihoods[0])), 2
            )
            scores = {
                (i, j): sum(log10_mean_exp(row[i], row[j]) for row in read_likelihoods)
                for i, j in genotypes
            }
            best_genotype = min(
                genotype
                for genotype, score in scores.items()
                if score >= max(scores.values()) - 1e-6
            )
            yield *region, *best_genotype, scores[best_genotype], len(read_likelihoods)
