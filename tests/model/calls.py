"""Reference queries for variant calling, genotyping, annotation, filtering and call set metrics."""

import math
from collections import Counter
from functools import cached_property
from itertools import groupby

from tests.model.core import ACGT, InMemoryDataset, grouped


def genotype_log_likelihood(bases, allele_1, allele_2):
    """Return the log10 likelihood of (base, quality, read) observations given a diploid genotype."""

    def base_prob(base, quality, allele):
        return (
            1 - 10 ** (-quality / 10) if base == allele else 10 ** (-quality / 10) / 3
        )

    return sum(
        math.log10((base_prob(base, q, allele_1) + base_prob(base, q, allele_2)) / 2)
        for base, q, _ in bases
    )


def biallelic_log_likelihoods(bases, ref, alt):
    return [
        genotype_log_likelihood(bases, ref, ref),
        genotype_log_likelihood(bases, ref, alt),
        genotype_log_likelihood(bases, alt, alt),
    ]


def call_genotype(hom_ref, het, hom_alt):
    return "0/1" if het >= hom_alt else "1/1", 10 * (max(het, hom_alt) - hom_ref)


def variant_of(row):
    return (
        row.contig,
        row.pos,
        row.ref_allele.upper(),
        row.alt_allele and row.alt_allele.upper(),
    )


def variant_class(ref, alt):
    if not ref or not alt or ref == alt or set(ref + alt) - ACGT:
        return "invalid"
    if len(ref) == len(alt):
        return "snp" if len(ref) == 1 else "mnp"
    return "insertion" if ref == alt[0] else "deletion" if alt == ref[0] else "complex"


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


class CallQueries(InMemoryDataset):
    @cached_property
    def snps(self):
        rows = []
        for site, bases in self.pile.items():
            ref = self.ref_base(*site)
            if alt_counts := Counter(base for base, _, _ in bases if base != ref):
                alt = max(sorted(alt_counts), key=alt_counts.get)
                rows.append(
                    (
                        *site,
                        ref,
                        alt,
                        len(bases),
                        alt_counts[alt],
                        *call_genotype(*biallelic_log_likelihoods(bases, ref, alt)),
                    )
                )
        return [row for row in rows if row[7] >= 30]

    @cached_property
    def indels(self):
        rows = []
        by_contig = grouped(self.passing, lambda r: r.contig)
        for (contig, pos), evidence in grouped(
            self.evidence, lambda row: (row[2], row[4])
        ).items():
            support = {
                alleles: {row[0] for row in group}
                for alleles, group in grouped(evidence, lambda row: row[5:]).items()
            }
            ref, alt = max(sorted(support), key=lambda alleles: len(support[alleles]))
            spanning_ids = {
                r.aln_id
                for r in by_contig[contig]
                if r.start_pos <= pos and r.end_pos > pos + len(ref)
            }
            n_alt = len(support[ref, alt])
            n_ref = len(spanning_ids - support[ref, alt])
            log_match = math.log10(0.999)
            scores = (
                n_ref * log_match - 3 * n_alt,
                (n_ref + n_alt) * math.log10(0.5),
                n_alt * log_match - 3 * n_ref,
            )
            rows.append(
                (contig, pos, ref, alt, n_ref + n_alt, n_alt, *call_genotype(*scores))
            )
        return [row for row in rows if row[7] >= 30]

    def snp_calls(self):
        return self.snps

    stream_snp_calls = snp_calls

    def indel_calls(self):
        return self.indels

    def calls_known_ids(self):
        known_by_variant = grouped(self.tables["known_snps"], variant_of)
        for call in self.snps + self.indels:
            rows = known_by_variant[call[:4]]
            ids = [row.variant_id for row in rows if row.variant_id is not None]
            frequencies = [
                row.allele_freq for row in rows if row.allele_freq is not None
            ]
            yield *call[:4], call[6], bool(rows), min(ids, default=None), max(
                frequencies, default=None
            )

    def call_set_metrics(self):
        for key, calls in grouped(
            self.calls_known_ids(), lambda call: (call[0], call[5])
        ).items():
            length_diffs = [len(call[3]) - len(call[2]) for call in calls]
            type_counts = (
                length_diffs.count(0),
                sum(d > 0 for d in length_diffs),
                sum(d < 0 for d in length_diffs),
            )
            transitions = sum(
                set(call[2:4]) in ({"A", "G"}, {"C", "T"}) for call in calls
            )
            het = sum(call[4] == "0/1" for call in calls)
            yield *key, *type_counts, transitions, ratio(
                transitions, type_counts[0] - transitions
            ), het, len(calls) - het

    def known_sites_audit(self):
        def classify_site(row):
            contig, pos, ref, alt = variant_of(row)
            status = "off_reference"
            if self.ref_base(contig, pos):
                status = (
                    "match" if self.genome[contig].startswith(ref, pos) else "mismatch"
                )
            return row.source_file, variant_class(ref, alt), status

        for key, rows in grouped(
            self.tables["known_snps"] + self.tables["known_indels"], classify_site
        ).items():
            max_len_diff = (
                0
                if key[1] == "invalid"
                else max(abs(len(r.ref_allele) - len(r.alt_allele)) for r in rows)
            )
            yield *key, len(rows), len({(r.contig, r.pos) for r in rows}), max_len_diff

    def genotype(self, contig, pos, ref, alt):
        bases = [
            item for item in self.pile.get((contig, pos), []) if item[0] in (ref, alt)
        ]
        if not bases:
            return 0, 0, "./.", None
        scores = biallelic_log_likelihoods(bases, ref, alt)
        ref_depth = sum(base == ref for base, _, _ in bases)
        gt = ["0/0", "0/1", "1/1"][scores.index(max(scores))]
        return (
            ref_depth,
            len(bases) - ref_depth,
            gt,
            min(99.0, 10 * (max(scores) - sorted(scores)[1])),
        )

    def known_site_genotypes(self):
        for variant in set(map(variant_of, self.tables["known_snps"])):
            if (
                variant_class(*variant[2:]) == "snp"
                and self.ref_base(*variant[:2]) == variant[2]
            ):
                yield *variant, *self.genotype(*variant)

    def reference_confidence_blocks(self):
        def get_gq_band(site):
            bases = [
                (base == self.ref_base(*site), quality, None)
                for base, quality, _ in self.pile[site]
            ]
            confidence = 10 * (
                genotype_log_likelihood(bases, True, True)
                - genotype_log_likelihood(bases, True, False)
            )
            return "low" if confidence < 20 else "medium" if confidence < 50 else "high"

        sites = sorted(set(self.pile) - {call[:2] for call in self.snps + self.indels})
        for (contig, _, band), block in groupby(
            enumerate(sites), lambda s: (s[1][0], s[1][1] - s[0], get_gq_band(s[1]))
        ):
            block = [site for _, site in block]
            yield contig, block[0][1], block[-1][1] + 1, band, min(
                len(self.pile[site]) for site in block
            )

    def het_site_phasing(self):
        blocks, prev_is_ref = [], {}
        for contig, pos, ref, alt, *_ in sorted(
            call for call in self.snps if call[6] == "0/1"
        ):
            curr_is_ref = {
                read.aln_id: base == ref
                for base, _, read in self.pile[contig, pos]
                if base in (ref, alt)
            }
            phase_score = sum(
                1 if prev_is_ref[i] == is_ref else -1
                for i, is_ref in curr_is_ref.items()
                if i in prev_is_ref
            )
            if abs(phase_score) < 2:
                blocks.append([(contig, pos, "0|1")])
            else:
                blocks[-1].append(
                    (contig, pos, blocks[-1][-1][2][:: 1 if phase_score > 0 else -1])
                )
            prev_is_ref = curr_is_ref
        return [
            (contig, pos, block[0][1], len(block), gt)
            for block in blocks
            for contig, pos, gt in block
        ]

    def snp_hard_filter(self):
        for contig, pos, ref, alt, depth, _, _, quality in self.snps:
            strand_counts = Counter(
                (base, read.flags & 16) for base, _, read in self.pile[contig, pos]
            )
            a, b, c, d = (
                1 + strand_counts[allele, strand]
                for allele in (ref, alt)
                for strand in (0, 16)
            )
            odds_ratio = a * d / (b * c)
            sor = (
                math.log(odds_ratio + 1 / odds_ratio)
                + math.log(min(a, b) / max(a, b))
                - math.log(min(c, d) / max(c, d))
            )
            rms_mapq = math.sqrt(
                sum(read.mapq**2 for *_, read in self.pile[contig, pos]) / depth
            )
            filters = {
                "low_qd": quality / depth < 2,
                "low_mq": rms_mapq < 40,
                "strand_bias": sor > 3,
            }
            yield contig, pos, alt, quality / depth, rms_mapq, sor, ";".join(
                filter(filters.get, filters)
            ) or "PASS"

    def snp_cluster_filter(self):
        def count_nearby(contig, pos, calls):
            return sum(
                call[0] == contig and call[1] - 10 <= pos < call[1] + len(call[2]) + 10
                for call in calls
            )

        for call in self.snps:
            n_snps = count_nearby(*call[:2], self.snps) - 1
            n_indels = count_nearby(*call[:2], self.indels)
            yield *call[:4], n_snps, n_indels, n_snps >= 2 or n_indels > 0

    def sample_swap_check(self):
        donor_gts = {call[:4]: call[6] for call in self.snps + self.indels}
        for sample, calls in grouped(
            self.call_store_upsert(), lambda call: call[0]
        ).items():
            sample_gts = {call[1:5]: call[6] for call in calls}
            shared = sample_gts.keys() & donor_gts.keys()
            yield sample, len(sample_gts), len(shared), len(
                sample_gts.items() & donor_gts.items()
            ), len(shared) / len(sample_gts | donor_gts)

    @cached_property
    def labels(self):
        sorted_assays = sorted(
            self.tables["site_assays"], key=lambda row: (row.assayed_at, row.assay_id)
        )
        return {
            variant_of(row): row.confirmed
            for row in sorted_assays
            if row.confirmed is not None
        }

    def call_assay_concordance(self):
        for min_quality in (30, 50, 100, 200, 400):
            called = {call[:4] for call in self.snps if call[7] >= min_quality}
            counts = Counter(
                (label, site in called) for site, label in self.labels.items()
            )
            tp = counts[True, True]
            fp = counts[False, True]
            fn = counts[True, False]
            tn = counts[False, False]
            yield min_quality, tp, fp, fn, tn, ratio(tp, tp + fp), ratio(tp, tp + fn)

    def lane_contamination(self):
        bases = [
            (
                read.read_group,
                (contig, pos),
                0 if base == ref else 1 if base == alt else 2,
            )
            for contig, pos, ref, alt, depth, alt_depth, _, _ in self.snps
            for base, quality, read in self.pile[contig, pos]
            if depth >= 10 and 5 * alt_depth >= 4 * depth and quality >= 20
        ]
        for read_group, rows in grouped(bases, lambda row: row[0]).items():
            counts = Counter(row[2] for row in rows)
            yield read_group, len({row[1] for row in rows}), counts[0], counts[
                1
            ], counts[2], counts[0] / len(rows)

    def call_store_upsert(self):
        sorted_calls = sorted(
            self.tables["archived_calls"], key=lambda row: (row.called_at, row.call_id)
        )
        normalized_gts = {
            "0/1": "0/1",
            "1/0": "0/1",
            "0|1": "0/1",
            "1|0": "0/1",
            "1/1": "1/1",
            "1|1": "1/1",
        }
        for key, c in {
            (row.sample_name, *variant_of(row)): row for row in sorted_calls
        }.items():
            if c.gt in normalized_gts:
                yield *key, c.call_id, normalized_gts[
                    c.gt
                ], c.read_depth, c.alt_depth, c.call_qual, c.called_at

    def cohort_allele_counts(self):
        n_samples = len({row.sample_name for row in self.tables["archived_calls"]})
        for variant, calls in grouped(
            self.call_store_upsert(), lambda call: call[1:5]
        ).items():
            het, hom = (sum(call[6] == gt for call in calls) for gt in ("0/1", "1/1"))
            yield *variant, het, hom, sorted(call[0] for call in calls), (
                het + 2 * hom
            ) / (2 * n_samples)

    def merged_vcf_export(self):
        def to_vcf_int(value):
            return (
                math.floor(value) if value is not None and math.isfinite(value) else "."
            )

        for sample, calls in grouped(
            self.call_store_upsert(), lambda call: call[0]
        ).items():
            lines = [
                "##fileformat=VCFv4.1",
                f"#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t{sample}",
            ]
            for _, contig, pos, ref, alt, _, gt, depth, _, quality, _ in sorted(calls):
                variant = f"{contig}\t{pos + 1}\t.\t{ref}\t{alt}"
                lines.append(
                    f"{variant}\t{to_vcf_int(quality)}\t.\t.\tGT:DP\t{gt}:{to_vcf_int(depth)}"
                )
            yield from (
                (sample, line_no, line) for line_no, line in enumerate(lines, start=1)
            )
