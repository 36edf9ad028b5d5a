"""Load job inputs by path. Formats may be mixed, and an unreadable file fails the job instead of being ignored.

The format is inferred from each file name, case-insensitively. Index and checksum files are skipped, and any other
file that is not text or BAM must be Parquet.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from fnmatch import fnmatchcase
from functools import partial, reduce
from posixpath import basename
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from readloom.operators.filtering import with_validity_flag
from readloom.operators.fragments import DEFAULT_FRAGMENT_LENGTH
from readloom.operators.genome import get_contig_lengths
from readloom.operators.skew import salted_lookup
from readloom.sources import nested
from readloom.sources.bam import read_bam
from readloom.sources.fasta import read_fasta
from readloom.sources.lines import (
    TEXT_PART_GLOB,
    Paths,
    list_files,
    number_files,
    split_paths,
)
from readloom.sources.sam import read_sam
from readloom.sources.vcf import read_vcf
from readloom.storage import (
    escape_glob,
    materialize_and_clean_up,
    scratch_scope,
    run_concurrently,
)

SAM_FILE_PATTERNS = ("*.sam", "*.sam.gz", TEXT_PART_GLOB)
BAM_FILE_PATTERNS = ("*.bam",)
FASTA_FILE_PATTERNS = (
    "*.fa",
    "*.fasta",
    "*.fna",
    "*.fa.gz",
    "*.fasta.gz",
    "*.fna.gz",
    TEXT_PART_GLOB,
)
VCF_FILE_PATTERNS = ("*.vcf", "*.vcf.gz", TEXT_PART_GLOB)
INDEX_FILE_PATTERNS = (
    "*.bai",
    "*.csi",
    "*.sbi",
    "*.tbi",
    "*.idx",
    "*.fai",
    "*.gzi",
    "*.dict",
    "*.md5",
)

# aln_id = file number * RECORDS_PER_FILE + record number within the file.
RECORDS_PER_FILE = 1 << 38


class LoadedInput(NamedTuple):
    """The rows of an input, plus its rejected records and declared read groups if the format provides them."""

    rows: DataFrame
    rejects: DataFrame | None = None
    read_groups: DataFrame | None = None


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _matches_any_pattern(path: str, patterns: Sequence[str]) -> bool:
    return any(fnmatchcase(basename(path).lower(), pattern) for pattern in patterns)


class _InputListing:
    """The files of an input. Data files that match none of the ``known`` patterns are read as Parquet ``tables``."""

    def __init__(self, spark: SparkSession, paths: Paths, known: Sequence[str]):
        def filter_parquet_files(files: list[str]) -> list[str]:
            return [
                name
                for name in files
                if not _matches_any_pattern(name, [*known, *INDEX_FILE_PATTERNS])
            ]

        self.files = list_files(spark, paths).inputFiles()
        self.tables = []
        for path in split_paths(paths) if filter_parquet_files(self.files) else []:
            path_files = (
                self.files
                if filter_parquet_files(self.files) == self.files
                else list_files(spark, path).inputFiles()
            )
            if parquet_files := filter_parquet_files(path_files):
                locations = (
                    [path]
                    if parquet_files == path_files
                    else [escape_glob(unquote(name)) for name in parquet_files]
                )
                self.tables.append(_scan(spark, locations))

    def pattern(self, patterns: Sequence[str]) -> str | None:
        """Return a case-insensitive glob for ``patterns``, or None if the input contains only other formats."""
        if not any(
            _matches_any_pattern(name, patterns) for name in self.files
        ) and not all(_matches_any_pattern(n, INDEX_FILE_PATTERNS) for n in self.files):
            return None
        return re.sub(
            "[a-z]",
            lambda letter: f"[{letter[0]}{letter[0].upper()}]",
            f"{{{','.join(patterns)}}}",
        )


def _scan(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Read a Parquet table, keeping a ``contig`` partition column as a string even if its values look numeric."""
    df = spark.read.parquet(*locations)
    if nested.is_nested(df) or df.schema["contig"].dataType == StringType():
        return df
    return spark.read.schema(
        df.withColumn("contig", F.col("contig").cast("string")).schema
    ).parquet(*locations)


def _flatten_tables(
    tables: list[DataFrame], flatten: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    return [flatten(table) if nested.is_nested(table) else table for table in tables]


def require_bam_files(spark: SparkSession, paths: Paths) -> tuple[list[str], str]:
    """Validate that the input has only BAM and index files. Return all files and a glob that selects the BAMs."""
    listing = _InputListing(spark, paths, ["*"])
    if unexpected_file := next(
        (
            name
            for name in listing.files
            if not _matches_any_pattern(name, BAM_FILE_PATTERNS + INDEX_FILE_PATTERNS)
        ),
        None,
    ):
        raise ValueError(f"{unexpected_file} is not a BAM file")
    return listing.files, listing.pattern(BAM_FILE_PATTERNS)


def with_alignment_ids(records: DataFrame, files: list[str]) -> DataFrame:
    """Replace the per-file ``record_no`` with a unique ``aln_id``, ordered by file and then by record."""
    file_numbers = number_files(records.sparkSession, files)
    return salted_lookup(
        records, file_numbers, records.select("file_name"), "record_no"
    ).selectExpr(
        f"file_no * {RECORDS_PER_FILE} + record_no AS aln_id",
        "* EXCEPT (file_no, record_no)",
    )


def load_reads(spark: SparkSession, paths: Paths) -> LoadedInput:
    """Load alignments from SAM files, BAM files and flat or nested Parquet tables.

    If every input is a table with an ``aln_id``, the IDs are preserved and must be unique across tables. Otherwise all
    records get new IDs in file order. Files are parsed and validated once, and only the result stays in scratch space.
    """
    listing = _InputListing(spark, paths, SAM_FILE_PATTERNS + BAM_FILE_PATTERNS)
    metadata_columns = {
        "file_name": F.col("_metadata.file_path"),
        "record_no": F.col("_metadata.row_index") + 1,
    }
    tables = _flatten_tables(
        [table.withColumns(metadata_columns) for table in listing.tables], nested.reads
    )
    read_group_dfs = [
        nested.read_groups(table) for table in tables if "sample_name" in table.columns
    ]
    patterns = {
        read_sam: listing.pattern(SAM_FILE_PATTERNS),
        read_bam: listing.pattern(BAM_FILE_PATTERNS),
    }
    readers = [
        partial(reader, spark, paths, pattern)
        for reader, pattern in patterns.items()
        if pattern
    ]

    def union_with_new_ids(dfs: list[DataFrame]) -> DataFrame:
        return with_alignment_ids(
            union_all(dfs).drop("aln_id", "sample_name"), listing.files
        )

    if not readers:
        has_ids = all("aln_id" in table.columns for table in tables)
        reads = (
            union_all(tables).drop(*metadata_columns, "sample_name")
            if has_ids
            else union_with_new_ids(tables)
        )
        return LoadedInput(
            reads, read_groups=union_all(read_group_dfs) if read_group_dfs else None
        )
    with scratch_scope(spark) as materialize_result:
        parsed = run_concurrently(spark, *readers)
        reads = union_with_new_ids(
            [
                *(
                    source.records.withColumnRenamed("line_no", "record_no")
                    for source in parsed
                ),
                *tables,
            ]
        )
        results = {
            "reads": with_validity_flag(reads),
            "rejects": union_all([source.rejects for source in parsed]),
            "read-groups": union_all(
                [*(source.read_groups for source in parsed), *read_group_dfs]
            ),
        }
        return LoadedInput(
            *run_concurrently(
                spark,
                *(
                    partial(materialize_result, result, label)
                    for label, result in results.items()
                ),
            )
        )


def load_genome(
    spark: SparkSession, paths: Paths, fragment_length: int = DEFAULT_FRAGMENT_LENGTH
) -> DataFrame:
    """Load reference fragments from FASTA files and Parquet tables. Parquet fragments may have any length."""
    listing = _InputListing(spark, paths, FASTA_FILE_PATTERNS)
    fragment_dfs = _flatten_tables(listing.tables, nested.fragments)
    if pattern := listing.pattern(FASTA_FILE_PATTERNS):
        fragment_dfs.append(
            materialize_and_clean_up(
                spark,
                lambda: read_fasta(spark, paths, fragment_length, pattern),
                "genome",
            )
        )
    genome = union_all(fragment_dfs)
    if len(fragment_dfs) > 1 and (
        duplicate := get_contig_lengths(genome)
        .groupBy("contig")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"the reference has the contig {duplicate.contig} more than once"
        )
    return genome


def load_variants(spark: SparkSession, paths: Paths) -> LoadedInput:
    """Load known variants from VCF files and Parquet tables."""
    listing = _InputListing(spark, paths, VCF_FILE_PATTERNS)
    tables = _flatten_tables(listing.tables, nested.variants)
    if pattern := listing.pattern(VCF_FILE_PATTERNS):
        variants, rejects = read_vcf(spark, paths, pattern)
        return LoadedInput(union_all([variants, *tables]), rejects)
    return LoadedInput(union_all(tables))
