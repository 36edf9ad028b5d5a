"""Convert between flat rows and records in the nested schema."""

from types import SimpleNamespace

FLAG_BITS_WHEN_TRUE = {
    "readPaired": 1,
    "properPair": 2,
    "readNegativeStrand": 16,
    "mateNegativeStrand": 32,
    "firstOfPair": 64,
    "secondOfPair": 128,
    "failedVendorQualityChecks": 512,
    "duplicateRead": 1024,
    "supplementaryAlignment": 2048,
}
DIRECT_FIELD_MAPPING = {
    "start": "start_pos",
    "end": "end_pos",
    "mapq": "mapq",
    "mateAlignmentStart": "mate_start",
    "readName": "read_name",
    "sequence": "seq",
    "qual": "qual",
    "cigar": "cigar",
    "recordGroupName": "read_group",
    "recordGroupLibrary": "library",
}


def _to_contig_record(name, length=None):
    return name and {"contigName": name, "contigLength": length}


def to_read_record(read):
    """Convert a flat read to (aln_id, nested record), omitting false flags so they load as null."""
    flags = read["flags"]
    flag_fields = {name: flags & bit for name, bit in FLAG_BITS_WHEN_TRUE.items()}
    flag_fields |= {
        "readMapped": ~flags & 4,
        "mateMapped": flags & 9 == 1,
        "primaryAlignment": ~flags & 256,
    }
    record = {
        field: read.get(column) for field, column in DIRECT_FIELD_MAPPING.items()
    } | {"contig": _to_contig_record(read["contig"], 7)}
    return read["aln_id"], record | {
        name: True for name, value in flag_fields.items() if value
    }


def flat_read(row):
    record = row.record
    flags = sum(bit for name, bit in FLAG_BITS_WHEN_TRUE.items() if record[name])
    flags += 4 * (not record["readMapped"]) + 256 * (not record["primaryAlignment"])
    flags += 8 * bool(record["readPaired"] and not record["mateMapped"])
    direct_fields = {
        column: record[field] for field, column in DIRECT_FIELD_MAPPING.items()
    }
    contig = (record["contig"] or {}).get("contigName")
    return SimpleNamespace(
        aln_id=row.record_id, flags=flags, contig=contig, tags=None, **direct_fields
    )


def fragment_record(row):
    field_mapping = {
        "fragmentSequence": "seq",
        "fragmentNumber": "fragment_no",
        "fragmentStartPosition": "frag_start",
    }
    return {"contig": _to_contig_record(row["contig"], row["contig_length"])} | {
        field: row[column] for field, column in field_mapping.items()
    }


def to_variant_record(row):
    field_mapping = {
        "start": "pos",
        "referenceAllele": "ref_allele",
        "alternateAllele": "alt_allele",
    }
    return {"contig": _to_contig_record(row["contig"])} | {
        field: row[column] for field, column in field_mapping.items()
    }
