"""Shared read, CIGAR, pileup and indel helpers for the reference model."""

import re
from collections import defaultdict
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

ACGT = set("ACGT")


def replace_fields(row, **values):
    return SimpleNamespace(**{**vars(row), **values})


def grouped(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def lower_median(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def walk_cigar(read):
    """Yield (op, length, read offset, reference position) for each CIGAR operation."""
    offset, pos = 0, read.start_pos
    for digits, op in re.findall(r"([0-9]+)(.)", read.cigar):
        yield op, int(digits), offset, pos
        offset += int(digits) if op in "M=XIS" else 0
        pos += int(digits) if op in "M=XDN" else 0


def total(read, ops):
    return sum(length for op, length, _, _ in walk_cigar(read) if op in ops)


def get_cigar_clips(read):
    """Return the CIGAR substrings for the leading and trailing clips."""
    return re.fullmatch(r"((?:\d+[SH])*).*[M=X]((?:\d+[SH])*)", read.cigar).groups()


def clip_length(cigar, ops):
    return sum(int(digits) for digits in re.findall(rf"(\d+)[{ops}]", cigar))


def get_aligned_pairs(read):
    """Return (read offset, reference position) for each aligned base."""
    return [
        (offset + i, pos + i)
        for op, length, offset, pos in walk_cigar(read)
        if op in "M=X"
        for i in range(length)
    ]


def problem(read):
    if read.contig is None or read.start_pos is None or read.start_pos < 0:
        return "position"
    if read.cigar is None or not re.fullmatch(r"([0-9]+[MIDNSH=X])+", read.cigar):
        return "cigar"
    ops = "".join(op for op, *_ in walk_cigar(read))
    inner_ops = (
        ops.removeprefix("H").removeprefix("S").removesuffix("H").removesuffix("S")
    )
    op_types = inner_ops.translate(str.maketrans("M=XIDN", "mmmggg"))
    if (
        set(op_types) - set("mg")
        or "gg" in f"g{op_types}g"
        or any(length == 0 for _, length, _, _ in walk_cigar(read))
    ):
        return "cigar"
    if read.end_pos != read.start_pos + total(read, "M=XDN"):
        return "end"
    if (
        read.seq is None
        or not (read.seq.isascii() and read.seq.isalpha())
        or len(read.seq) != total(read, "M=XIS")
    ):
        return "seq"
    if (
        read.qual is None
        or len(read.qual) != len(read.seq)
        or not "!" <= min(read.qual) <= max(read.qual) <= "~"
    ):
        return "qual"
    return None


def is_sound(read):
    return not read.flags & 4 and problem(read) is None


def is_passing(read):
    return (
        not read.flags & (256 | 512 | 1024 | 2048)
        and read.mapq in range(20, 255)
        and is_sound(read)
    )


def leftmost(ref_seq, pos, deleted_len, inserted_seq):
    """Left-align an indel and return (pos, ref_allele, alt_allele)."""
    haplotype = ref_seq[: pos + 1] + inserted_seq + ref_seq[pos + 1 + deleted_len :]
    inserted_len = len(inserted_seq)
    while (
        pos > 0
        and ref_seq[:pos]
        + haplotype[pos : pos + inserted_len]
        + ref_seq[pos + deleted_len :]
        == haplotype
    ):
        pos -= 1
    return (
        pos,
        ref_seq[pos : pos + 1 + deleted_len],
        haplotype[pos : pos + 1 + inserted_len],
    )


class InMemoryDataset:
    """In-memory tables with cached intermediate results shared across queries."""

    def __init__(self, tables):
        self.tables = tables

    @classmethod
    def load(cls, data_dir, table_names):
        rows = {
            name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
            for name in table_names
        }
        return cls(
            {
                name: [SimpleNamespace(**row) for row in rows[name]]
                for name in table_names
            }
        )

    def replacing(self, **tables):
        return type(self)({**self.tables, **tables})

    @property
    def reads(self):
        return self.tables["aligned_reads"]

    @cached_property
    def sound(self):
        return [read for read in self.reads if is_sound(read)]

    @cached_property
    def passing(self):
        return [read for read in self.reads if is_passing(read)]

    @cached_property
    def genome(self):
        """Map each contig to its uppercase sequence. Contigs missing from the reference have no entry."""
        sorted_fragments = sorted(
            self.tables["ref_fragments"], key=lambda row: row.frag_start
        )
        by_contig = grouped(sorted_fragments, lambda row: row.contig)
        return {
            contig: "".join(row.seq for row in rows).upper()
            for contig, rows in by_contig.items()
        }

    def ref_base(self, contig, pos):
        return self.genome.get(contig, "")[pos : pos + 1] or None if pos >= 0 else None

    def good_bases(self, read):
        """Return (pos, base, quality, read offset) where the read and reference bases are ACGT and quality >= 6."""
        ref_seq = self.genome.get(read.contig, "")
        seq = read.seq.upper()
        return [
            (pos, seq[i], ord(read.qual[i]) - 33, i)
            for i, pos in get_aligned_pairs(read)
            if seq[i] in ACGT
            and ref_seq[pos : pos + 1] in ACGT
            and ord(read.qual[i]) - 33 >= 6
        ]

    @cached_property
    def pile(self):
        """Map each (contig, pos) to its pileup: a list of (base, quality, read) for the bases that pass filtering."""
        pileup = defaultdict(list)
        for read in self.passing:
            for pos, base, quality, _ in self.good_bases(read):
                pileup[read.contig, pos].append((base, quality, read))
        return dict(pileup)

    @cached_property
    def evidence(self):
        """Return indel evidence as (aln_id, op_no, contig, raw_pos, pos, ref_allele, alt_allele) rows."""
        rows = []
        for read in self.passing:
            ref_seq = self.genome.get(read.contig, "")
            for op_no, (op, length, offset, pos) in enumerate(walk_cigar(read)):
                deleted_len, inserted_seq = (
                    (length, "")
                    if op == "D"
                    else (0, read.seq[offset : offset + length].upper())
                )
                if op in "ID" and length <= 500 and pos + deleted_len <= len(ref_seq):
                    left_aligned = leftmost(ref_seq, pos - 1, deleted_len, inserted_seq)
                    rows.append(
                        (read.aln_id, op_no, read.contig, pos - 1, *left_aligned)
                    )
        return rows
