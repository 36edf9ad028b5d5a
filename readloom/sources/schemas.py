"""Table schemas used by the library. Positions are 0-based and interval ends are exclusive."""

READS = (
    "aln_id long, read_name string, read_group string, library string, flags int, contig string, start_pos long, "
    "end_pos long, mapq int, cigar string, seq string, qual string, mate_contig string, mate_start long, "
    "tags array<string>, aligned_at timestamp"
)
# Read columns required for recalibration and variant calling.
CALLING_COLUMNS = [
    "aln_id",
    "read_group",
    "flags",
    "contig",
    "start_pos",
    "end_pos",
    "mapq",
    "cigar",
    "seq",
    "qual",
]

FRAGMENTS = (
    "contig string, fragment_no long, frag_start long, seq string, contig_length long"
)
READ_GROUPS = "read_group string, sample_name string, library string, platform_unit string, run_at timestamp"
KNOWN_VARIANTS = (
    "contig string, pos long, variant_id string, ref_allele string, alt_allele string, allele_freq double, "
    "source_file string"
)
ASSAYS = (
    "assay_id long, contig string, pos long, ref_allele string, alt_allele string, confirmed boolean, "
    "assayed_at timestamp"
)
DELIVERED_CALLS = (
    "call_id long, sample_name string, contig string, pos long, ref_allele string, alt_allele string, gt string, "
    "read_depth long, alt_depth long, call_qual double, called_at timestamp"
)
LINES = "file_name string, line_no long, line_text string"
BLOBS = "file_name string, file_bytes binary"
TRUE_VARIANTS = (
    "contig string, pos long, ref_allele string, allele_1 string, allele_2 string"
)
INTERVALS = "contig string, start_pos long, end_pos long"

# Record schemas for the nested layout.
_CONTIG = "struct<contigName: string, contigLength: long>"
NESTED_READ = f"""
    contig {_CONTIG}, `start` long, `end` long, mapq int, mateContig {_CONTIG}, mateAlignmentStart long,
    readName string, sequence string, qual string, cigar string, attributes string, recordGroupName string,
    recordGroupLibrary string, recordGroupSample string, recordGroupPlatformUnit string,
    readPaired boolean, properPair boolean, readNegativeStrand boolean, mateNegativeStrand boolean,
    firstOfPair boolean, secondOfPair boolean, failedVendorQualityChecks boolean, duplicateRead boolean,
    supplementaryAlignment boolean, readMapped boolean, mateMapped boolean, primaryAlignment boolean,
    secondaryAlignment boolean"""
NESTED_FRAGMENT = (
    f"contig {_CONTIG}, fragmentSequence string, fragmentNumber int, fragmentStartPosition long, "
    "numberOfFragmentsInContig int"
)
NESTED_VARIANT = f"contig {_CONTIG}, `start` long, `end` long, referenceAllele string, alternateAllele string"

# Schemas of the tables in a dataset directory, each stored as <name>.parquet.
TABLES = {
    "aligned_reads": READS,
    "ref_fragments": FRAGMENTS,
    "read_groups": READ_GROUPS,
    "known_snps": KNOWN_VARIANTS,
    "known_indels": KNOWN_VARIANTS,
    "site_assays": ASSAYS,
    "archived_calls": DELIVERED_CALLS,
    "sam_lines": LINES,
    "fasta_lines": LINES,
    "vcf_lines": LINES,
    "bam_files": BLOBS,
    "donor_variants": TRUE_VARIANTS,
    "trusted_regions": INTERVALS,
    "nested_reads": f"record_id long, record struct<{NESTED_READ}>",
    "nested_fragments": f"record_id long, record struct<{NESTED_FRAGMENT}>",
    "nested_variants": f"source_file string, record struct<{NESTED_VARIANT}>",
}
