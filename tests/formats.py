"""Serialize reads as SAM lines and BAM bytes, following the public format specification."""

import re
import struct
import zlib

_STRUCT_FORMATS = {"c": "b", "C": "B", "s": "h", "S": "H", "i": "i", "I": "I", "f": "f"}


def _get_tags(read):
    read_group_tags = (
        [] if read["read_group"] is None else [f"RG:Z:{read['read_group']}"]
    )
    return [*filter(None, read.get("tags") or []), *read_group_tags]


def _get_position(read, column):
    return -1 if read.get(column) is None else read[column]


def sam_line(read):
    mate_contig = (
        "="
        if read["contig"] and read.get("mate_contig") == read["contig"]
        else read.get("mate_contig")
    )
    fields = [
        read.get("read_name"),
        read["flags"],
        read["contig"],
        _get_position(read, "start_pos") + 1,
        read["mapq"],
    ]
    fields += [
        read["cigar"],
        mate_contig,
        _get_position(read, "mate_start") + 1,
        0,
        read["seq"],
        read["qual"],
    ]
    return "\t".join(
        ["*" if field is None else str(field) for field in fields] + _get_tags(read)
    )


def _encode_bam_tag(tag):
    """Encode a SAM text tag as BAM bytes. Integer tags may also use BAM's sized integer types."""
    name, tag_type, value = tag.split(":", 2)
    if tag_type in "AZH":
        return f"{name}{tag_type}{value}".encode() + (b"" if tag_type == "A" else b"\0")
    element_type, *values = value.split(",") if tag_type == "B" else (tag_type, value)
    payload = struct.pack(
        f"<{len(values)}{_STRUCT_FORMATS[element_type]}",
        *map(float if element_type == "f" else int, values),
    )
    array_header = (
        element_type.encode() + struct.pack("<I", len(values))
        if tag_type == "B"
        else b""
    )
    return f"{name}{tag_type}".encode() + array_header + payload


def encode_bam_record(read, contigs):
    def get_contig_index(column):
        return -1 if read.get(column) is None else contigs.index(read[column])

    name = (read.get("read_name") or "*").encode() + b"\0"
    seq = (read["seq"] or "").upper()
    cigar_ops = [
        int(length) << 4 | "MIDNSHP=X".index(op)
        for length, op in re.findall(r"(\d+)(\D)", read["cigar"] or "")
    ]
    base_codes = ["=ACMGRSVTWYHKDBN".index(base) for base in seq] + [0]
    parts = [
        struct.pack(
            "<iiBB",
            get_contig_index("contig"),
            _get_position(read, "start_pos"),
            len(name),
            read["mapq"],
        ),
        struct.pack("<HHHi", 0, len(cigar_ops), read["flags"], len(seq)),
        struct.pack(
            "<iii",
            get_contig_index("mate_contig"),
            _get_position(read, "mate_start"),
            read.get("template_length", 0),
        ),
        name,
        struct.pack(f"<{len(cigar_ops)}I", *cigar_ops),
        bytes(high << 4 | low for high, low in zip(base_codes[::2], base_codes[1::2])),
        (
            bytes(ord(char) - 33 for char in read["qual"])
            if read["qual"]
            else b"\xff" * len(seq)
        ),
        *map(_encode_bam_tag, _get_tags(read)),
    ]
    return _with_length_prefix(b"".join(parts))


def _with_length_prefix(data):
    return struct.pack("<i", len(data)) + data


def _block(data):
    compressed = zlib.compress(data, wbits=-15)
    header = bytes.fromhex("1f8b08040000000000ff060042430200") + struct.pack(
        "<H", len(compressed) + 25
    )
    return header + compressed + struct.pack("<II", zlib.crc32(data), len(data))


def encode_uncompressed_bam(header_lines, contigs, reads):
    """Return the bytes of a BAM file before BGZF compression."""
    contig_entries = [
        _with_length_prefix(name.encode() + b"\0") + struct.pack("<i", 1)
        for name in contigs
    ]
    header = [
        b"BAM\1",
        _with_length_prefix("\n".join(header_lines).encode()),
        struct.pack("<i", len(contigs)),
        *contig_entries,
    ]
    return b"".join(header + [encode_bam_record(read, contigs) for read in reads])


def compress_bgzf(content, block_size=4000):
    blocks = [
        content[start : start + block_size]
        for start in range(0, len(content), block_size)
    ]
    return b"".join(map(_block, [*blocks, b""]))
