"""Queries that ingest raw files and export files for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.operators.fragments import DEFAULT_FRAGMENT_LENGTH
from readloom.plans.call_store import filter_current_calls, get_latest_call_records
from readloom.plans.exports import export_nested, merge_bam_files
from readloom.plans.outputs import quarantine
from readloom.sinks.sam import build_sorted_records, write_sam
from readloom.sinks.tables import ParquetOptions, write_table
from readloom.sinks.vcf import write_sample_files
from readloom.sources import fasta, sam
from readloom.sources.archive import (
    RestoredFiles,
    restore_binary_files,
    restore_text_files,
)
from readloom.sources.bam import read_bam
from readloom.sources.dataset import Dataset
from readloom.sources.vcf import read_vcf
from readloom.storage import create_scratch_folder


def _write_with_quarantine(
    files: RestoredFiles, records: DataFrame, rejects: DataFrame, *partition_by: str
) -> DataFrame:
    path = f"{create_scratch_folder(records.sparkSession, 'ingest')}/table"
    written = write_table(files.with_archived_names(records), path, partition_by)
    quarantine([files.with_archived_names(rejects)], path)
    return written


def sam_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived SAM files into an alignments table partitioned by contig, quarantining malformed lines."""
    files = restore_text_files(Dataset(spark, data_dir).table("sam_lines"))
    loaded = sam.read_sam(spark, files.folder)
    return _write_with_quarantine(files, loaded.records, loaded.rejects, "contig")


def bam_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived BAM files into an alignments table partitioned by contig, quarantining corrupt files."""
    files = restore_binary_files(Dataset(spark, data_dir).table("bam_files"), "bam")
    loaded = read_bam(spark, files.folder)
    return _write_with_quarantine(files, loaded.records, loaded.rejects, "contig")


def vcf_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived VCF files into one table of known variants, quarantining malformed lines."""
    files = restore_text_files(Dataset(spark, data_dir).table("vcf_lines"))
    return _write_with_quarantine(files, *read_vcf(spark, files.path_list()))


def sam_header_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the contigs and read groups declared in the SAM headers and report conflicts between files."""
    return sam.merge_headers(Dataset(spark, data_dir).table("sam_lines"))


def fasta_fragments(
    spark: SparkSession, data_dir: str, fragment_length: int = DEFAULT_FRAGMENT_LENGTH
) -> DataFrame:
    """Ingest the archived FASTA files into a table of numbered fragments."""
    fasta_dir = restore_text_files(Dataset(spark, data_dir).table("fasta_lines")).folder
    return write_table(
        fasta.read_fasta(spark, fasta_dir, fragment_length),
        f"{create_scratch_folder(spark, 'ingest')}/table",
    )


def fasta_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contig's length, base composition and checksum, for checking that reads and reference use the same build."""
    return fasta.describe_contigs(
        fasta.parse_fasta(Dataset(spark, data_dir).table("fasta_lines"))
    )


def sam_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all records as coordinate-sorted SAM text, and return the record lines."""
    dataset = Dataset(spark, data_dir)
    records = build_sorted_records(dataset.reads)
    write_sam(
        records,
        dataset.fragments,
        dataset.table("read_groups"),
        f"{create_scratch_folder(spark, 'export')}/sam",
    )
    return records


def merged_vcf_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sample's current calls as one sorted VCF file, and return the lines."""
    calls = filter_current_calls(
        get_latest_call_records(Dataset(spark, data_dir).table("archived_calls"))
    )
    return write_sample_files(calls, f"{create_scratch_folder(spark, 'export')}/vcf")


def merged_bam_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived BAM files into one sorted, indexed file with duplicates marked, and read its records back."""
    files = restore_binary_files(Dataset(spark, data_dir).table("bam_files"), "bam")
    merged_path = merge_bam_files(
        spark, files.folder, f"{create_scratch_folder(spark, 'export')}/bam"
    )
    return read_bam(spark, merged_path).records.drop("file_name")


def nested_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export reads, reference and known sites as nested Avro-style Parquet, and return selected fields of the written reads."""
    tables = export_nested(
        spark,
        data_dir,
        f"{create_scratch_folder(spark, 'export')}/nested",
        ParquetOptions("zstd"),
    )
    return tables["reads"].selectExpr(
        "aln_id",
        "contig.contigName AS contig_name",
        "contig.contigLength AS contig_length",
        "mateContig.contigLength AS mate_contig_length",
        "`start` AS start_pos",
        "`end` AS end_pos",
        "readMapped AS read_mapped",
        "mateMapped AS mate_mapped",
        "primaryAlignment AS primary_alignment",
        "attributes",
        "recordGroupSample AS sample_name",
    )
