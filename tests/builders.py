"""Builders for small test inputs. All reads, sequences and samples are synthetic."""

import random
import re
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readloom.sources import schemas

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


def random_dna(length, seed=0):
    """Generate a random sequence with no identical adjacent bases, so single-base indels cannot be shifted."""
    rng, bases = random.Random(seed), ["N"]
    for _ in range(length):
        bases.append(rng.choice("ACGT".replace(bases[-1], "")))
    return "".join(bases[1:])


def other_base(base, step=1):
    return "ACGT"[("ACGT".find(base.upper()) + step) % 4]


def cigar_length(cigar, ops):
    return sum(map(int, re.findall(rf"(\d+)[{ops}]", cigar)))


def read(start, shape="10M", bases=None, /, **fields):
    """Build a passing forward-strand read on contig "1" with base quality 40. ``fields`` override the defaults."""
    bases = bases or "A" * cigar_length(shape, "M=XIS")
    return {
        "read_group": "g",
        "library": "lib",
        "flags": 0,
        "contig": "1",
        "start_pos": start,
        "end_pos": start + cigar_length(shape, "M=XDN"),
        "mapq": 60,
        "cigar": shape,
        "seq": bases,
        "qual": "I" * len(bases),
        "aligned_at": NOON,
        **fields,
    }


def assign_alignment_ids(reads):
    return [{"aln_id": aln_id, **row} for aln_id, row in enumerate(reads, start=1)]


def known(pos, ref_allele, alt_allele, **fields):
    return {
        "contig": "1",
        "pos": pos,
        "ref_allele": ref_allele,
        "alt_allele": alt_allele,
        "source_file": "a",
        **fields,
    }


def make_fragment_rows(genome, fragment_length=10_000):
    return [
        {
            "contig": contig,
            "fragment_no": start // fragment_length,
            "frag_start": start,
            "seq": seq[start : start + fragment_length],
            "contig_length": len(seq),
        }
        for contig, seq in genome.items()
        for start in range(0, len(seq), fragment_length)
    ]


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_reads_df(spark, reads):
    """Build a reads DataFrame with sequential alignment IDs starting at 1."""
    return make_df(spark, schemas.READS, assign_alignment_ids(reads))


def make_genome_df(spark, seq, fragment_length=10_000):
    """Build a reference fragments DataFrame with a single contig named "1"."""
    return make_df(
        spark, schemas.FRAGMENTS, make_fragment_rows({"1": seq}, fragment_length)
    )


def make_known_variants_df(spark, variants):
    return make_df(spark, schemas.KNOWN_VARIANTS, variants)


def write_dataset(output_dir, tables):
    """Write every dataset table and return the directory path. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
