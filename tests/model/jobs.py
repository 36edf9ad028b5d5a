"""Reference queries for end-to-end jobs, built by chaining pipeline stages."""

from collections import Counter
from functools import cached_property
from types import SimpleNamespace

from tests.model.core import InMemoryDataset, grouped, leftmost
from tests.nested import flat_read

ALIGNMENT_COLUMNS = """file_name record_no read_name flags contig start_pos end_pos mapq cigar mate_contig mate_start seq qual
            tags read_group library sample_name"""
VARIANT_COLUMNS = (
    "source_file line_no alt_no contig pos variant_id ref_allele alt_allele"
)
FRAGMENT_COLUMNS = "contig fragment_no frag_start seq"


def to_named_rows(rows, columns):
    return [SimpleNamespace(**dict(zip(columns.split(), row))) for row in rows]


class JobQueries(InMemoryDataset):
    def stages(self, use_known):
        marked = self.replacing(aligned_reads=self.marked)
        realigned = self.replacing(aligned_reads=marked.realigned(use_known))
        return realigned, self.replacing(aligned_reads=realigned.recalibrated)

    @cached_property
    def known_stages(self):
        return self.stages(use_known=True)

    def from_files(self, records):
        variants = to_named_rows(self.vcf_ingest(), VARIANT_COLUMNS)
        return self.replacing(
            aligned_reads=to_named_rows(
                ((n, *row) for n, row in enumerate(sorted(records))),
                f"aln_id {ALIGNMENT_COLUMNS}",
            ),
            ref_fragments=to_named_rows(self.fasta_fragments(), FRAGMENT_COLUMNS),
            known_snps=[row for row in variants if row.source_file.startswith("snps")],
            known_indels=[
                row for row in variants if row.source_file.startswith("indels")
            ],
        )

    def wgs_call_variants(self):
        _, preprocessed = self.known_stages
        return preprocessed.snps + preprocessed.indels

    def wgs_call_without_knowns(self):
        _, preprocessed = self.replacing(known_snps=[]).stages(use_known=False)
        return preprocessed.snps + preprocessed.indels

    def wgs_call_prepared_reads(self):
        return [(*call, call[1] // 10000) for call in self.snps + self.indels]

    def wgs_call_from_sam(self):
        return self.from_files(self.sam_records).wgs_call_variants()

    def wgs_call_from_bam(self):
        return self.from_files(self.bam_records).wgs_call_variants()

    def wgs_call_from_nested_tables(self):
        """Call variants from the nested reads; the simulated nested fragments and variants match the flat tables."""
        return self.replacing(
            aligned_reads=list(map(flat_read, self.tables["nested_reads"]))
        ).wgs_call_variants()

    def merged_bam_export(self):
        def sort_key(read):
            return (
                read.contig is None,
                read.contig,
                read.start_pos is None,
                read.start_pos,
                read.aln_id,
            )

        for record_no, read in enumerate(
            sorted(self.from_files(self.bam_records).marked, key=sort_key), start=1
        ):
            yield record_no, *(
                getattr(read, column) for column in ALIGNMENT_COLUMNS.split()[2:-1]
            )

    def nested_tables_export(self):
        lengths = {contig: len(seq) for contig, seq in self.genome.items()}
        samples = {
            row.read_group: row.sample_name for row in self.tables["read_groups"]
        }
        for r in self.reads:
            tags = [tag for tag in r.tags or [] if tag is not None]
            locus_fields = (
                r.contig,
                lengths.get(r.contig),
                lengths.get(r.mate_contig),
                r.start_pos,
                r.end_pos,
            )
            flag_fields = not r.flags & 4, r.flags & 9 == 1, not r.flags & 256
            yield r.aln_id, *locus_fields, *flag_fields, (
                "\t".join(tags) if tags else None
            ), samples.get(r.read_group)

    def simple_variants(self, sites):
        """Return allele counts per SNP and left-aligned indel in (contig, pos, ref_allele, allele_1, allele_2) rows."""

        def decompose(contig, pos, ref, alt):
            def find_mismatches(gap_start):
                ref_offsets = [
                    i
                    for i in range(len(ref))
                    if not gap_start <= i < gap_start + len(ref) - len(alt)
                ]
                alt_offsets = [
                    i
                    for i in range(len(alt))
                    if not gap_start <= i < gap_start + len(alt) - len(ref)
                ]
                return [
                    (contig, pos + i, ref[i], alt[j])
                    for i, j in zip(ref_offsets, alt_offsets)
                    if ref[i] != alt[j]
                ]

            gap_start = min(
                range(min(len(ref), len(alt)) + 1),
                key=lambda offset: len(find_mismatches(offset)),
            )
            yield from find_mismatches(gap_start)
            if length_diff := len(alt) - len(ref):
                inserted_seq = alt[gap_start : gap_start + max(length_diff, 0)]
                yield contig, *leftmost(
                    self.genome[contig],
                    pos + gap_start - 1,
                    max(-length_diff, 0),
                    inserted_seq,
                )

        allele_counts = Counter()
        for contig, pos, *alleles in sites:
            ref, *gt_alleles = alleles = [(allele or "").upper() for allele in alleles]
            if all(a and set(a) <= set("ACGT") for a in alleles) and self.genome.get(
                contig, ""
            ).startswith(ref, pos):
                allele_counts |= Counter(
                    variant
                    for alt in gt_alleles
                    for variant in decompose(contig, pos, ref, alt)
                )
        return allele_counts

    def wgs_call_multi_sample(self):
        pooled = self.from_files(self.sam_records + self.bam_records)
        by_sample = grouped(
            (r for r in pooled.passing if r.sample_name is not None),
            lambda r: r.sample_name,
        )
        samples = {
            name: pooled.replacing(aligned_reads=reads)
            for name, reads in by_sample.items()
        }
        variants = {call[:4] for sample in samples.values() for call in sample.snps}
        return [
            (*v, name, *sample.genotype(*v))
            for v in variants
            for name, sample in samples.items()
        ]

    def analysis_ready_reads(self):
        for r in self.known_stages[1].passing:
            yield r.aln_id, r.read_group, r.flags, r.contig, r.start_pos, r.end_pos, r.cigar, r.seq, r.qual

    def stage_counts(self):
        realigned, preprocessed = self.known_stages
        n_reads = len(self.reads)
        n_passing = len(preprocessed.passing)
        return [
            (1, "load", n_reads, n_reads, 0),
            (2, "mark_duplicates", n_reads, n_reads, len(self.duplicates)),
            (
                3,
                "realign",
                n_reads,
                n_reads,
                sum(r.is_realigned for r in realigned.reads),
            ),
            (
                4,
                "recalibrate",
                n_reads,
                n_reads,
                sum(a.qual != b.qual for a, b in zip(self.reads, preprocessed.reads)),
            ),
            (5, "filter", n_reads, n_passing, n_reads - n_passing),
            (6, "call", n_passing, len(self.wgs_call_variants()), 0),
        ]

    def recal_bootstrap(self):
        calls = self.snps
        for iteration in range(1, 6):
            sites = {call[:2] for call in calls}
            masked = self.replacing(known_snps=to_named_rows(sites, "contig pos"))
            calls = self.replacing(aligned_reads=masked.recalibrated).snps
            if {call[:2] for call in calls} == sites:
                break
        return [(*call, iteration) for call in calls]
