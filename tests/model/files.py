"""Reference queries for SAM, BAM, FASTA and VCF files, parsing each file sequentially."""

import gzip
import hashlib
import io
import re
import struct
import zlib
from functools import cached_property

from tests.model.core import ACGT, InMemoryDataset, grouped

BAM_STRUCT_FORMATS = {
    "c": "b",
    "C": "B",
    "s": "h",
    "S": "H",
    "i": "i",
    "I": "I",
    "f": "f",
}
WHITESPACE_PATTERN = "[ \t\n\v\f\r]"


def get_field_value(fields, prefix):
    return next(
        (field[len(prefix) :] for field in fields if field.startswith(prefix)), None
    )


def parse_read_groups(header_lines):
    """Map each read group ID to the fields of its first @RG line."""
    entries = [line.split("\t") for line in header_lines if line.startswith("@RG\t")]
    return {
        get_field_value(fields, "ID:"): fields
        for fields in reversed(entries)
        if get_field_value(fields, "ID:") is not None
    }


def record(
    read_groups,
    name,
    flags,
    contig,
    start,
    mapq,
    cigar,
    mate_contig,
    mate_start,
    seq,
    qual,
    tags,
):
    """Return the ingested column values that follow the record number, with the sample name appended."""
    end = None
    if start is not None and cigar is not None and not flags & 4:
        end = start + sum(map(int, re.findall("([0-9]+)[M=XDN]", cigar)))
    read_group = get_field_value(tags, "RG:Z:")
    header_values = [
        get_field_value(read_groups.get(read_group, []), prefix)
        for prefix in ("LB:", "SM:")
    ]
    return (
        name,
        flags,
        contig,
        start,
        end,
        mapq,
        cigar,
        mate_contig,
        mate_start,
        seq,
        qual,
        tags,
        read_group,
        *header_values,
    )


def is_sam_record(fields):
    return bool(
        len(fields) >= 11
        and all(fields[:11])
        and all(re.fullmatch("[0-9]{1,9}", fields[i]) for i in (1, 3, 4, 7))
        and int(fields[4]) <= 255
        and re.fullmatch(r"\*|([0-9]{1,9}[MIDNSHP=X])+", fields[5])
        and (fields[10] == "*" or len(fields[10]) == len(fields[9]))
    )


def take(stream, fmt):
    return struct.unpack(f"<{fmt}", stream.read(struct.calcsize(f"<{fmt}")))


def read_bam_tag(stream):
    name, tag_type = (raw.decode() for raw in take(stream, "2sc"))
    if tag_type in "AZH":
        value = (
            stream.read(1)
            if tag_type == "A"
            else b"".join(iter(lambda: take(stream, "c")[0], b"\0"))
        )
        return f"{name}:{tag_type}:{value.decode()}"
    subtype, count = (
        (stream.read(1).decode(), *take(stream, "I"))
        if tag_type == "B"
        else (tag_type, 1)
    )
    values = [
        f"{n:g}" if subtype == "f" else str(n)
        for n in take(stream, f"{count}{BAM_STRUCT_FORMATS[subtype]}")
    ]
    return (
        ",".join([f"{name}:B:{subtype}", *values])
        if tag_type == "B"
        else f"{name}:{'if'[tag_type == 'f']}:{values[0]}"
    )


def bam_records(content):
    if (
        content[-28:].hex()
        != "1f8b08040000000000ff0600424302001b0003000000000000000000"
    ):
        raise ValueError("not closed")
    stream = io.BytesIO(gzip.decompress(content))
    if stream.read(4) != b"BAM\1":
        raise ValueError("not BAM")
    read_groups = parse_read_groups(
        stream.read(*take(stream, "i")).decode().splitlines()
    )
    contigs = {
        n: take(stream, f"{take(stream, 'i')[0] - 1}sxi")[0].decode()
        for n in range(*take(stream, "i"))
    }
    contigs[-1] = None
    while stream.tell() < len(stream.getbuffer()):
        body = io.BytesIO(*take(stream, f"{take(stream, 'i')[0]}s"))
        (
            ref_id,
            pos,
            name_len,
            mapq,
            _,
            op_count,
            flags,
            seq_len,
            mate_ref_id,
            mate_pos,
            _,
        ) = take(body, "iiBBHHHiiii")
        name, *ops, packed_seq, qual = take(
            body, f"{name_len - 1}sx{op_count}I{(seq_len + 1) // 2}s{seq_len}s"
        )
        cigar = "".join(f"{op // 16}{'MIDNSHP=X'[op % 16]}" for op in ops) or None
        seq = (
            "".join(
                "=ACMGRSVTWYHKDBN"[nibble]
                for byte in packed_seq
                for nibble in divmod(byte, 16)
            )[:seq_len]
            or None
        )
        qual = (
            "".join(chr(value + 33) for value in qual) if qual.strip(b"\xff") else None
        )
        tags = []
        while body.tell() < len(body.getbuffer()):
            tags.append(read_bam_tag(body))
        pos, mate_pos = (
            None if raw_pos == -1 else raw_pos for raw_pos in (pos, mate_pos)
        )
        name = None if name == b"*" else name.decode()
        yield record(
            read_groups,
            name,
            flags,
            contigs[ref_id],
            pos,
            mapq,
            cigar,
            contigs[mate_ref_id],
            mate_pos,
            seq,
            qual,
            tags,
        )


def parse_float(text):
    return (
        float(text)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        else None
    )


class FileQueries(InMemoryDataset):
    def files(self, table):
        """Map each file name to its (line_no, text) rows, sorted by file and line, with a trailing CR removed."""
        rows = sorted(
            (r.file_name, r.line_no, r.line_text.removesuffix("\r"))
            for r in self.tables[table]
        )
        return {
            name: [row[1:] for row in file_rows]
            for name, file_rows in grouped(rows, lambda row: row[0]).items()
        }

    def data_lines(self, table, header_prefix):
        for name, lines in self.files(table).items():
            yield from (
                (name, line_no, text.split("\t"))
                for line_no, text in lines
                if text[:1] not in ("", header_prefix)
            )

    @cached_property
    def sam_records(self):
        read_groups = {
            name: parse_read_groups(text for _, text in lines)
            for name, lines in self.files("sam_lines").items()
        }
        rows = []
        for file, line_no, fields in self.data_lines("sam_lines", "@"):
            if is_sam_record(fields):
                (
                    name,
                    flags,
                    contig,
                    pos,
                    mapq,
                    cigar,
                    mate_contig,
                    mate_pos,
                    _,
                    seq,
                    qual,
                ) = (None if field == "*" else field for field in fields[:11])
                pos, mate_pos = (
                    int(text) - 1 if int(text) else None for text in (pos, mate_pos)
                )
                mate_contig = contig if mate_contig == "=" else mate_contig
                seq = seq and seq.upper()
                values = (
                    name,
                    int(flags),
                    contig,
                    pos,
                    int(mapq),
                    cigar,
                    mate_contig,
                    mate_pos,
                    seq,
                    qual,
                    fields[11:],
                )
                rows.append((file, line_no, *record(read_groups[file], *values)))
        return rows

    @cached_property
    def bam_records(self):
        rows = []
        for file in self.tables["bam_files"]:
            try:
                rows += [
                    (file.file_name, n, *values)
                    for n, values in enumerate(bam_records(file.file_bytes), start=1)
                ]
            except (
                ValueError,
                LookupError,
                OSError,
                EOFError,
                struct.error,
                zlib.error,
            ):
                continue
        return rows

    def sam_ingest(self):
        return [row[:-1] for row in self.sam_records]

    def bam_ingest(self):
        return [row[:-1] for row in self.bam_records]

    def stream_sam_ingest(self):
        for name, lines in grouped(
            self.data_lines("sam_lines", "@"), lambda line: line[0]
        ).items():
            rows = [row for row in self.sam_records if row[0] == name]
            n_bases = sum(len(row[11] or "") for row in rows)
            yield name, len(rows), sum(not row[3] & 4 for row in rows), n_bases, len(
                lines
            ) - len(rows)

    def sam_header_merge(self):
        entries = []
        for file, lines in self.files("sam_lines").items():
            for record_type, *fields in (text.split("\t") for _, text in lines):
                name = get_field_value(fields, "SN:" if record_type == "@SQ" else "ID:")
                if record_type in ("@SQ", "@RG") and name is not None:
                    entries.append(
                        (
                            record_type[1:],
                            name,
                            file,
                            frozenset(fields),
                            "\t".join([record_type, *fields]),
                        )
                    )
        for key, rows in grouped(entries, lambda entry: entry[:2]).items():
            n_definitions = len({row[3] for row in rows})
            yield *key, len(
                {row[2] for row in rows}
            ), n_definitions, n_definitions > 1, rows[0][4]

    @cached_property
    def fasta(self):
        contigs = {}
        for lines in self.files("fasta_lines").values():
            text = "".join(f"\n{line}" for _, line in lines if not line.startswith(";"))
            for header, _, body in (
                entry.partition("\n") for entry in text.split("\n>")[1:]
            ):
                name = re.split(WHITESPACE_PATTERN, header)[0]
                seq = re.sub(WHITESPACE_PATTERN, "", body).upper()
                if name and seq:
                    contigs.setdefault(name, seq)
        return contigs

    def fasta_fragments(self):
        for name, seq in self.fasta.items():
            for fragment_no, start in enumerate(range(0, len(seq), 10000)):
                yield name, fragment_no, start, seq[start : start + 10000], len(seq)

    def fasta_dictionary(self):
        for index, (name, seq) in enumerate(self.fasta.items()):
            stats = (
                seq.count("G") + seq.count("C"),
                sum(base not in ACGT for base in seq),
                len(re.findall("N+", seq)),
            )
            yield name, index, len(seq), *stats, hashlib.md5(seq.encode()).hexdigest()

    def vcf_ingest(self):
        is_valid_allele = re.compile("[ACGTNacgtn]+").fullmatch
        for file, line_no, fields in self.data_lines("vcf_lines", "#"):
            if (
                len(fields) >= 8
                and fields[0]
                and re.fullmatch("[0-9]{1,9}", fields[1])
                and int(fields[1])
                and is_valid_allele(fields[3])
            ):
                info = [item.partition("=") for item in fields[7].split(";")]
                frequencies = dict(
                    enumerate(
                        next((text for key, _, text in info if key == "AF"), "").split(
                            ","
                        )
                    )
                )
                variant_id, filters = (
                    None if text == "." else text for text in (fields[2], fields[6])
                )
                for i, alt in enumerate(fields[4].split(",")):
                    if is_valid_allele(alt):
                        variant = (
                            fields[0],
                            int(fields[1]) - 1,
                            variant_id,
                            fields[3].upper(),
                            alt.upper(),
                        )
                        yield file, line_no, i + 1, *variant, parse_float(
                            fields[5]
                        ), filters, parse_float(frequencies.get(i, ""))

    def sam_sorted_export(self):
        def sort_key(r):
            return (
                r.contig is None,
                r.contig or "",
                r.start_pos is None,
                r.start_pos or 0,
                r.aln_id,
            )

        for line_no, r in enumerate(sorted(self.reads, key=sort_key), start=1):
            pos, mate_pos = (
                0 if start is None else start + 1
                for start in (r.start_pos, r.mate_start)
            )
            mate_contig = (
                "=" if r.contig and r.mate_contig == r.contig else r.mate_contig
            )
            mapq = 255 if r.mapq is None else r.mapq
            fields = [
                r.read_name,
                r.flags,
                r.contig,
                pos,
                mapq,
                r.cigar,
                mate_contig,
                mate_pos,
                0,
                r.seq,
                r.qual,
            ]
            tags = [
                *(r.tags or []),
                None if r.read_group is None else f"RG:Z:{r.read_group}",
            ]
            formatted_fields = [
                "*" if field in (None, "") else str(field) for field in fields
            ]
            yield r.aln_id, line_no, "\t".join(
                formatted_fields + [tag for tag in tags if tag is not None]
            )
