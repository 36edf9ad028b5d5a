"""Simulate a small sequencing run with ground-truth variants and the edge-case records found in real input data.

The donor, the other samples and all row and file corruption are synthetic. Reads cover only the genomic
regions around fragment and tile boundaries.
"""

import random
from datetime import timedelta
from itertools import groupby

from tests import nested
from tests.builders import (
    NOON,
    random_dna,
    make_fragment_rows,
    known,
    assign_alignment_ids,
    other_base,
    read,
)
from tests.formats import encode_uncompressed_bam, compress_bgzf, sam_line

READ_LENGTH = 80
MOLECULES_PER_BASE = 0.2


def _replace_subsequences(seq, replacements):
    for start, replacement in replacements.items():
        seq = seq[:start] + replacement + seq[start + len(replacement) :]
    return seq


GENOME = {
    "1": _replace_subsequences(
        random_dna(20_300, seed=1),
        {
            0: "AAAAAAC",
            9_700: "CAG" * 110,
            10_100: random_dna(150, seed=2).lower(),
            10_400: "NNNNNNRY",
            10_599: "G" + "TCTT" * 8 + "A",
            19_995: "N" * 10,
        },
    ),
    "chrM": random_dna(300, seed=3),
    "alt/é 1": random_dna(260, seed=4),
    "unread": random_dna(120, seed=5),
    "gap": "N",
}
COVERED_REGIONS = [
    ("1", 0, 560),
    ("1", 9_900, 11_000),
    ("1", 16_150, 16_650),
    ("1", 19_800, 20_300),
]
COVERED_REGIONS += [("alt/é 1", 0, 260), *[("chrM", 0, 300)] * 3]


def _make_variant(contig, pos, length, mutate, haplotypes):
    ref = GENOME[contig][pos : pos + length].upper()
    return contig, pos, ref, mutate(ref), haplotypes


def _make_snp(contig, pos, haplotypes, step=1):
    return _make_variant(contig, pos, 1, lambda ref: other_base(ref, step), haplotypes)


# (contig, pos, ref_allele, alt_allele, haplotypes carrying the variant)
TRUTH_VARIANTS = [
    _make_snp("1", 150, {0}),
    _make_snp("1", 175, {0}),
    _make_snp("1", 183, {1}),
    _make_snp("1", 260, {0, 1}),
    _make_variant("1", 350, 4, lambda ref: ref[0], {1}),
    _make_variant(
        "1", 10_200, 1, lambda ref: ref + "GGTTAACC" + other_base(ref), {0, 1}
    ),
    _make_variant("1", 10_300, 2, lambda ref: "".join(map(other_base, ref)), {0}),
    _make_variant("1", 10_599, 5, lambda ref: ref[0], {0}),
    _make_variant("1", 10_599, 1, lambda ref: ref + "TCTTTCTT", {1}),
    _make_snp("1", 10_760, {0}),
    _make_snp("1", 10_760, {1}, step=2),
    _make_snp("1", 16_370, {0}),
    _make_variant("1", 16_381, 7, lambda ref: ref[0], {0, 1}),
    _make_snp("1", 16_410, {1}),
    _make_snp("1", 19_985, {1}),
    _make_snp("1", 20_015, {1}),
    _make_snp("chrM", 100, {0, 1}),
    _make_variant("chrM", 200, 2, lambda ref: ref[0], {0}),
    _make_snp("alt/é 1", 130, {0, 1}),
]


def _build_haplotype_alignment(contig, hap_no):
    """Return a haplotype's ground-truth alignment as one (operation, reference position, base) tuple per column."""
    columns = [[("M", pos, base)] for pos, base in enumerate(GENOME[contig].upper())]
    for pos, ref, alt in (
        variant[1:4]
        for variant in TRUTH_VARIANTS
        if variant[0] == contig and hap_no in variant[4]
    ):
        for i in range(len(ref)):
            columns[pos + i] = [
                ("M", pos + i, alt[i]) if i < len(alt) else ("D", pos + i, "")
            ]
        columns[pos] += [("I", pos, base) for base in alt[len(ref) :]]
    return [column for site_columns in columns for column in site_columns]


def _simulate_read(rng, columns, **fields):
    """Simulate a read with overestimated base qualities, from an aligner that misses indels near the read's end."""
    while columns[0][0] != "M":
        columns = columns[1:]
    true_bases = "".join(base for _, _, base in columns)
    qual = "".join(rng.choices("I5+#", [80, 15, 3, 2], k=len(true_bases)))
    error_mask = [
        rng.random() < 0.002 + 10 ** (-(ord(symbol) - 33) / 10) for symbol in qual
    ]
    seq = "".join(
        other_base(base, rng.randint(1, 3)) if is_error else base
        for base, is_error in zip(true_bases, error_mask)
    )

    ops = [op for op, _, _ in columns]
    ops = ops if set(ops[-12:]) == {"M"} else ["M"] * len(seq)
    clip_length = 3 if rng.random() < 0.1 and set(ops[:4]) == {"M"} else 0
    cigar = "".join(
        f"{len(list(run))}{op}"
        for op, run in groupby(["S"] * clip_length + ops[clip_length:])
    )
    return read(columns[clip_length][1], cigar, seq, qual=qual, **fields)


def _simulate_read_pairs(rng, contig, columns):
    """Simulate a read pair for one molecule, occasionally adding duplicates, some of them optical."""
    read_group, library = rng.choice(
        [("g1", "lib_a"), ("g1", "lib_a"), ("g2", "lib_b"), (None, None)]
    )
    x = rng.randrange(10**5)
    y = rng.randrange(10**5)
    reads = []
    for _ in range(rng.choices([1, 2, 4], [88, 9, 3])[0]):
        x += rng.choice([70, 100, 101, 5000])
        name = f"FC:1:7:{x}:{y}"
        common_fields = {
            "read_name": name,
            "read_group": read_group,
            "library": library,
            "contig": contig,
            "mate_contig": contig,
        }
        forward_flags, reverse_flags = rng.choice([(99, 147), (163, 83)])
        left = _simulate_read(
            rng,
            columns[:READ_LENGTH],
            flags=forward_flags,
            tags=["AS:i:80"],
            **common_fields,
        )
        right = _simulate_read(
            rng,
            columns[-READ_LENGTH:],
            flags=reverse_flags,
            mapq=rng.choice([60, 60, 25]),
            **common_fields,
        )
        reads += [
            left | {"mate_start": right["start_pos"]},
            right | {"mate_start": left["start_pos"]},
        ]
    return reads


def _simulate_clean_reads(rng):
    reads = []
    for contig, start, end in COVERED_REGIONS:
        haplotypes = [
            [
                column
                for column in _build_haplotype_alignment(contig, hap_no)
                if start <= column[1] < end
            ]
            for hap_no in (0, 1)
        ]
        for _ in range(int((end - start) * MOLECULES_PER_BASE)):
            columns = rng.choice(haplotypes)
            insert_size = rng.randint(120, 200)
            offset = rng.randrange(len(columns) - insert_size + 1)
            reads += _simulate_read_pairs(
                rng, contig, columns[offset : offset + insert_size]
            )
    return reads


_READ_FIELD_OVERRIDES = [
    {},
    *(
        {name: None}
        for name in (
            "read_name",
            "library",
            "contig",
            "start_pos",
            "end_pos",
            "mapq",
            "cigar",
            "seq",
        )
    ),
    *(
        {name: ""}
        for name in ("read_name", "read_group", "cigar", "seq", "qual", "mate_contig")
    ),
    *({"flags": flags} for flags in (0, 16, 73, 355, 611, 1123, 2147)),
    *({"mapq": mapq} for mapq in (0, 19, 20, 254, 255)),
    *(
        {"cigar": cigar}
        for cigar in (
            "*",
            "80m",
            "0S80M",
            "1I79M",
            "40M1P40M",
            "80M\n",
            "99999999999999999999M",
        )
    ),
    *({"contig": contig} for contig in ("CHRM", "elsewhere", "gap")),
    {"qual": None},
    {"qual": " " * READ_LENGTH},
    {"qual": "é" * READ_LENGTH},
    {"seq": "." * READ_LENGTH},
    {"start_pos": -5},
    {"end_pos": 2**62},
    {"tags": None, "mate_contig": "chrM"},
    {"tags": [None, "XS:i:3"], "read_group": "undeclared"},
    {"flags": 77, "contig": None, "start_pos": None, "end_pos": None, "cigar": None},
]


def _make_edge_case_reads():
    """Build valid reads with unusual alignments."""
    ref_seq = GENOME["1"]
    spliced = ref_seq[9_000:9_040] + ref_seq[16_380:16_420]
    return [
        read(0, "3M1D20M", ref_seq[:3] + ref_seq[4:24]),
        read(2, "2M2I20M", ref_seq[2:4] + "AA" + ref_seq[4:24], flags=16),
        read(1, "4H6S20M", "G" * 6 + ref_seq[1:21]),
        read(140, "10=1X9=", ref_seq[140:160].lower(), qual="!" * 10 + "~" * 10),
        read(340, "5M1I5M2D5M1I5M3S2H", random_dna(25), flags=16),
        read(9_000, "40M7340N40M", spliced),
        read(10_000, "24M3D30M", ref_seq[10_000:10_024] + ref_seq[10_027:10_057]),
        read(
            10_000,
            "21M6I30M",
            ref_seq[10_000:10_021] + "CAGCAG" + ref_seq[10_021:10_051],
        ),
        read(10_380, "22M2D10M", ref_seq[10_380:10_412]),
        read(10_050, "20M501D20M", ref_seq[10_050:10_070] + ref_seq[10_571:10_591]),
        read(9_950, "10200M", ref_seq[9_950:20_150], flags=16),
        read(20_280, "15M10D15M"),
        read(20_290, "40M", ref_seq[20_290:] + "T" * 30),
        read(30_050, "30M"),
        read(0, "1M", contig="gap"),
    ]


def _simulate_arrivals(rng, reads):
    """Return timestamped reads in arrival order; the timestamps span midnight and a few reads arrive hours late."""
    step = timedelta(hours=4) / len(reads)
    delays = rng.choices(
        [timedelta(0), timedelta(minutes=10) - step, timedelta(hours=3)],
        [90, 5, 5],
        k=len(reads),
    )
    start = NOON + timedelta(hours=10)
    timestamped = [
        row | {"aligned_at": start + n * step + delay}
        for n, (row, delay) in enumerate(zip(reads, delays))
    ]
    return assign_alignment_ids(timestamped)


def _make_known_snps():
    ref_seq = GENOME["1"]
    truth_snps = [
        variant for variant in TRUTH_VARIANTS if len(variant[2] + variant[3]) == 2
    ][::2]
    return [
        *(
            known(pos, ref, alt, contig=contig, variant_id=f"rs{pos}")
            for contig, pos, ref, alt, _ in truth_snps
        ),
        known(
            150,
            ref_seq[150].lower(),
            other_base(ref_seq[150]).lower(),
            variant_id="rs1",
            allele_freq=0.25,
        ),
        *[known(200, ref_seq[200], other_base(ref_seq[200]), allele_freq=0.5)] * 2,
        known(5_000, ref_seq[5_000], other_base(ref_seq[5_000])),
        known(210, other_base(ref_seq[210]), ref_seq[210]),
        known(220, ref_seq[220], None),
        known(230, ref_seq[230], "<DEL>"),
        known(9_999, ref_seq[9_999:10_002], "TTT"),
        known(-1, "A", "C"),
        known(20_300, "A", "C"),
        known(5, "A", "C", contig="elsewhere"),
    ]


def _make_known_indels():
    ref_seq = GENOME["1"]
    truth_indels = [
        variant for variant in TRUTH_VARIANTS if len(variant[2]) != len(variant[3])
    ][1:]
    return [
        *(
            known(pos, ref, alt, contig=contig, variant_id=f"rs{pos}")
            for contig, pos, ref, alt, _ in truth_indels
        ),
        known(
            10_611,
            ref_seq[10_611:10_616].lower(),
            ref_seq[10_611],
            source_file="b",
            variant_id="rs0",
        ),
        *[known(10_020, ref_seq[10_020:10_024], ref_seq[10_020], source_file="b")] * 2,
        known(420, ref_seq[420:423], ref_seq[420]),
        known(430, other_base(ref_seq[430]) + "T", other_base(ref_seq[430])),
        known(440, ref_seq[440:443], "TTTTT"),
        known(1_000, ref_seq[1_000:1_502], ref_seq[1_000]),
        known(20_299, ref_seq[20_299] + "A", ref_seq[20_299]),
        known(450, ref_seq[450], None),
    ]


def _make_assays():
    sites = [
        (*variant[:4], True)
        for variant in TRUTH_VARIANTS
        if len(variant[2] + variant[3]) == 2
    ]
    sites += [
        (*sites[0][:4], None),
        (*sites[1][:4], False),
        ("1", 5_000, "a", "c", True),
        ("1", 201, "A", "C", False),
    ]
    return [(assay_id, *site, NOON) for assay_id, site in enumerate(sites)]


def _make_archived_calls(rng):
    calls = [
        (
            call_id,
            rng.choice(["s1", "S2", "s/3 é"]),
            *rng.choice(
                [variant[:4] for variant in TRUTH_VARIANTS]
                + [("1", 7, "a", "c"), ("1", 7, "A", "C")]
            ),
            rng.choice(["0/1", "1/0", "0|1", "1|0", "1/1", "1|1", "0/0", "./.", None]),
            rng.choice([None, 0, 31]),
            rng.choice([None, 12]),
            rng.choice([None, float("nan"), float("inf"), -0.5, 59.99, 3e9]),
            NOON + timedelta(days=rng.randrange(3)),
        )
        for call_id in range(200)
    ]
    return calls + calls[:20]


def _to_line_rows(files):
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_sam_header(sample):
    read_groups = [
        f"@RG\tID:g1\tSM:{sample}\tLB:lib_a",
        f"@RG\tSM:{sample}\tID:g2",
        "@RG\tID:g1\tSM:late\tLB:late",
    ]
    return [
        "@HD\tVN:1.6",
        "@SQ\tSN:1\tLN:20300",
        "@SQ\tLN:5",
        "@CO\t2 µg",
        *read_groups,
    ]


def _make_sam_lines(reads):
    records = [sam_line(row) for row in reads if "\n" not in (row["cigar"] or "")]
    malformed = [
        "",
        "\r",
        records[0][:30],
        records[1].replace("\t", " "),
        "\t".join(["x"] * 11),
    ]
    return _to_line_rows(
        {
            "b.sam": _make_sam_header("first")
            + records[::2]
            + malformed
            + ["@SQ\tLN:20300\tSN:1"],
            "a run.sam": [
                f"{line}\r" for line in _make_sam_header("first") + records[1::2]
            ],
            "header.sam": ["@SQ\tSN:1\tLN:99"],
        }
    )


def _make_bam_files(reads):
    contigs = list(GENOME)
    header = _make_sam_header("second")
    reads = [
        *reads,
        read(5, qual=None),
        read(0, flags=4, contig=None, start_pos=None, cigar=None, seq=None, qual=None),
    ]
    valid_bam = compress_bgzf(encode_uncompressed_bam(header, contigs, reads[::2]))
    return [
        ("one.bam", valid_bam),
        (
            "two.bam",
            compress_bgzf(encode_uncompressed_bam(header, contigs[::-1], reads[1::2])),
        ),
        ("header.bam", compress_bgzf(encode_uncompressed_bam(header, contigs, []))),
        ("empty.bam", b""),
        ("cut.bam", valid_bam[:-28]),
        (
            "flipped.bam",
            valid_bam[:5000] + bytes([valid_bam[5000] ^ 1]) + valid_bam[5001:],
        ),
        (
            "unfinished.bam",
            compress_bgzf(encode_uncompressed_bam(header, contigs, reads[:9])[:-7]),
        ),
    ]


def _make_fasta_lines():
    seq_lines = [
        GENOME["1"][start : start + 70] for start in range(0, len(GENOME["1"]), 70)
    ]
    return _to_line_rows(
        {
            "a.fa": [
                "ACGT",
                "> nameless",
                "AC",
                ">chrM",
                ">1 Ødvik",
                *seq_lines[:9],
                "; note",
                "",
                *seq_lines[9:],
            ],
            "b.fa": [
                ">chrM\tcircular\r",
                GENOME["chrM"] + " \r",
                ">1",
                "TTTT",
                ">gaps",
                "NN",
                "n A\tN",
                "N",
            ],
        }
    )


def _make_vcf_lines():
    def format_records(variants):
        sites = [
            f"{row['contig']}\t{row['pos'] + 1}\t{row.get('variant_id', '.')}"
            for row in variants
        ]
        alleles = [
            f"{row['ref_allele']}\t{row['alt_allele'] or '.'}" for row in variants
        ]
        return [
            f"{site}\t{pair}\t50\tPASS\tAF=0.1" for site, pair in zip(sites, alleles)
        ]

    edge_cases = [
        "1\t9\t.\ta\tc,<DEL>,gT\t1e2\t.\tXAF=9;AF=.5,0.2,1E-3;AF=1\textra\r",
        "1\t9\tx\tA\tC,G\tNaN\tq10\tAF=x",
        "1\t9\tx\tA\tC\t.\t.\tAF;AF=0.3",
        "1\t9\tx\tAX\tC\t.\t.\t.",
        "1\t1234567890\tx\tA\tC\t.\t.\t.",
        "\t9\tx\tA\tC\t.\t.\t.",
        "1\t9",
        "",
    ]
    indels = format_records(_make_known_indels())
    return _to_line_rows(
        {
            "snps.vcf": [
                "##fileformat=VCFv4.1",
                *format_records(_make_known_snps()),
                *edge_cases,
            ],
            "indels_a.vcf": indels[::2],
            "indels,b.vcf": indels[1::2],
            "other.vcf": format_records([known(260, "A", "C")]),
        }
    )


def _make_donor_variants():
    """Build the truth variants with a redundant trailing base, plus variants without read support and invalid rows."""
    rows = []
    for contig, pos, ref, alt, haplotypes in TRUTH_VARIANTS:
        trailing_base = GENOME[contig][pos + len(ref)]
        rows.append(
            (
                contig,
                pos,
                ref + trailing_base,
                *(
                    (alt if hap_no in haplotypes else ref).lower() + trailing_base
                    for hap_no in (0, 1)
                ),
            )
        )
    rng, ref_seq = random.Random(3), GENOME["1"]
    for pos in [*range(400, 700, 5), *range(10_595, 10_640, 3)]:
        ref = ref_seq[pos : pos + rng.randint(1, 6)]
        alleles = (
            "".join(rng.choice([base, base, base, "", "A", base * 2]) for base in ref)
            for _ in range(2)
        )
        rows.append(("1", pos, ref, *alleles))
    invalid_rows = [
        ("1", 5, ref_seq[5], "*", "A"),
        ("1", 6, other_base(ref_seq[6]), "A", "C"),
        ("nowhere", 1, "A", "C", None),
    ]
    return [*rows, rows[0], *invalid_rows]


def tables():
    """Return the simulated dataset's rows, keyed by table name."""
    rng = random.Random(7)
    clean_reads = _simulate_clean_reads(rng) + _make_edge_case_reads()
    reads = clean_reads + [
        rng.choice(clean_reads[:400]) | overrides for overrides in _READ_FIELD_OVERRIDES
    ]
    aligned_reads = _simulate_arrivals(rng, reads)
    catalogs = {
        "snps": _make_known_snps(),
        "indels_a": _make_known_indels(),
        "other": [known(175, "A", "C")],
    }
    return {
        "aligned_reads": aligned_reads,
        "ref_fragments": make_fragment_rows(GENOME)[::-1],
        "read_groups": [
            ("g1", "donor", "lib_a", "FC.1"),
            ("g2", None, "lib_b", None),
            ("idle", "other", None, None),
        ],
        "known_snps": _make_known_snps(),
        "known_indels": _make_known_indels(),
        "site_assays": _make_assays(),
        "archived_calls": _make_archived_calls(rng),
        "sam_lines": _make_sam_lines(reads),
        "bam_files": _make_bam_files(clean_reads[200:]),
        "fasta_lines": _make_fasta_lines(),
        "vcf_lines": _make_vcf_lines(),
        "donor_variants": _make_donor_variants(),
        "trusted_regions": [
            ("1", 0, 600),
            ("1", 100, 200),
            ("1", 10_000, 16_410),
            ("chrM", 100, 300),
            ("1", 9, 9),
        ],
        "nested_reads": [nested.to_read_record(row) for row in aligned_reads],
        "nested_fragments": list(
            enumerate(map(nested.fragment_record, make_fragment_rows(GENOME)))
        ),
        "nested_variants": [
            (name, nested.to_variant_record(row))
            for name, rows in catalogs.items()
            for row in rows
        ],
    }
