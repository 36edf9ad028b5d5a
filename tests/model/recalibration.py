"""In-memory reference model for base quality score recalibration (BQSR)."""

import math
from collections import defaultdict
from functools import cached_property

from tests.model.core import ACGT, InMemoryDataset, replace_fields

COMPLEMENT = str.maketrans("ACGT", "TGCA")


def empirical_quality(observations, mismatches):
    return -10 * math.log10((mismatches + 1) / (observations + 2))


def extract_covariates(read):
    """Return (read_group, quality, cycle, context) for each base, in ``read.seq`` order."""
    seq = read.seq.upper()
    sequenced = seq[::-1].translate(COMPLEMENT) if read.flags & 16 else seq
    sign = -1 if read.flags & 128 else 1
    contexts = [
        a + b if a in ACGT and b in ACGT else "NN"
        for a, b in zip("N" + sequenced, sequenced)
    ]
    cycle_contexts = [
        (sign * cycle, context) for cycle, context in enumerate(contexts, start=1)
    ]
    cycle_contexts = cycle_contexts[::-1] if read.flags & 16 else cycle_contexts
    return [
        (read.read_group, ord(symbol) - 33, *cycle_context)
        for symbol, cycle_context in zip(read.qual, cycle_contexts)
    ]


def aggregate_counts(counts):
    """Sum (key, observations, mismatches) tuples by key and append the empirical quality to each row."""
    totals = defaultdict(lambda: [0, 0])
    for key, observations, mismatches in counts:
        totals[key][0] += observations
        totals[key][1] += mismatches
    return [
        (*key, *key_totals, empirical_quality(*key_totals))
        for key, key_totals in totals.items()
    ]


def build_aggregation_keys(read_group, quality, cycle, context):
    return [
        ("group", read_group, None, None, None),
        ("quality", read_group, quality, None, None),
        ("cycle", read_group, quality, cycle, None),
        ("context", read_group, quality, None, context),
    ]


class RecalibrationQueries(InMemoryDataset):
    @cached_property
    def observed(self):
        known_sites = {(row.contig, row.pos) for row in self.tables["known_snps"]}

        def iter_observations():
            for read in (
                r for r in self.sound if not r.flags & (256 | 512 | 1024 | 2048)
            ):
                covariates = extract_covariates(read)
                for pos, base, _, offset in self.good_bases(read):
                    if (read.contig, pos) not in known_sites:
                        yield covariates[offset], 1, base != self.genome[read.contig][
                            pos
                        ]

        return aggregate_counts(iter_observations())

    @cached_property
    def shifts(self):
        """Map each aggregation key to (observations, mismatches, empirical quality, shift)."""
        stats_by_key = {}
        totals = aggregate_counts(
            (build_aggregation_keys(*row[:4])[level], *row[4:6])
            for level in range(4)
            for row in self.observed
        )
        for *key, observations, mismatches, quality in totals:
            if key[0] == "group":
                expected_errors = sum(
                    row[4] * 10 ** (-row[1] / 10)
                    for row in self.observed
                    if row[0] == key[1]
                )
                expected_quality = -10 * math.log10(expected_errors / observations)
            else:
                parent_keys = build_aggregation_keys(*key[1:])[
                    : 1 if key[0] == "quality" else 2
                ]
                expected_quality = key[2] + sum(
                    stats_by_key[parent_key][3] for parent_key in parent_keys
                )
            stats_by_key[tuple(key)] = (
                observations,
                mismatches,
                quality,
                quality - expected_quality if observations >= 100 else 0.0,
            )
        return stats_by_key

    def new_quality(self, covariates):
        shifted = covariates[1] + sum(
            self.shifts[key][3]
            for key in build_aggregation_keys(*covariates)
            if key in self.shifts
        )
        return (
            min(max(math.floor(shifted + 0.5), 1), 50)
            if covariates[1] >= 6
            else covariates[1]
        )

    @cached_property
    def recalibrated(self):
        covariates_by_id = {
            read.aln_id: extract_covariates(read) for read in self.sound
        }
        symbols = {
            key: chr(self.new_quality(key) + 33)
            for key in {
                key for covariates in covariates_by_id.values() for key in covariates
            }
        }
        quals_by_id = {
            aln_id: "".join(map(symbols.get, covariates))
            for aln_id, covariates in covariates_by_id.items()
        }
        return [
            replace_fields(read, qual=quals_by_id.get(read.aln_id, read.qual))
            for read in self.reads
        ]

    def recal_observations(self):
        return self.observed

    def recal_shifts(self):
        return [(*key, *values) for key, values in self.shifts.items()]

    def recal_apply(self):
        for original, updated in zip(self.reads, self.recalibrated):
            yield updated.aln_id, updated.qual, sum(
                a != b for a, b in zip(original.qual or "", updated.qual or "")
            )

    def recal_before_after(self):
        before_counts = [
            ((row[0], "before", row[1]), *row[4:6]) for row in self.observed
        ]
        return aggregate_counts(
            before_counts
            + [
                ((row[0], "after", self.new_quality(row[:4])), *row[4:6])
                for row in self.observed
            ]
        )

    def stream_recal_counts(self):
        return aggregate_counts((row[:2], *row[4:6]) for row in self.observed)
