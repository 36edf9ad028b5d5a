"""Jobs that export stored data for other tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from readloom.operators.duplicates import mark_duplicates
from readloom.plans.outputs import quarantine, validate_output_paths
from readloom.plans.stages import logged
from readloom.sinks import nested
from readloom.sinks.bam import write_bam
from readloom.sinks.tables import ParquetOptions, write_table
from readloom.sources.bam import read_bam
from readloom.sources.dataset import Dataset
from readloom.sources.inputs import require_bam_files, with_alignment_ids
from readloom.sources.lines import Paths
from readloom.sources.schemas import TABLES
from readloom.storage import scratch_scope, back_up_existing_path, run_concurrently


def export_nested(
    spark: SparkSession,
    data_dir: str,
    output_path: str,
    parquet: ParquetOptions = ParquetOptions(),
) -> dict[str, DataFrame]:
    """Write a dataset's reads, reference and known sites as nested Avro-style Parquet records.

    Returns the written tables keyed by directory name: reads, fragments, known_snps and known_indels.
    """
    dataset = Dataset(spark, data_dir)
    validate_output_paths(spark, [output_path], map(dataset.path, TABLES))
    with logged("export"), scratch_scope(spark):
        tables = {
            "reads": nested.to_nested_reads(
                dataset.reads, dataset.fragments, dataset.table("read_groups")
            ),
            "fragments": nested.to_nested_fragments(dataset.fragments),
            **{
                name: nested.to_nested_variants(dataset.table(name))
                for name in ("known_snps", "known_indels")
            },
        }
        back_up_existing_path(spark, output_path)
        write_tasks = (
            partial(write_table, df, f"{output_path}/{name}", parquet=parquet)
            for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def merge_bam_files(
    spark: SparkSession,
    paths: Paths,
    output_path: str,
    quarantine_path: str | None = None,
) -> str:
    """Merge BAM files into one sorted, indexed BAM file with duplicates marked across inputs, and return its path.

    Records are passed through as raw bytes, preserving every field except the contig indices and the duplicate flag.
    """
    validate_output_paths(spark, [output_path, quarantine_path], [paths])
    with scratch_scope(spark):
        with logged("load"):
            files, pattern = require_bam_files(spark, paths)
            loaded = read_bam(spark, paths, pattern, keep_bytes=True)
        with logged("mark_duplicates"):
            marked_reads = mark_duplicates(with_alignment_ids(loaded.records, files))
        with logged("write"):
            merged_path = write_bam(marked_reads, loaded.header_lines, output_path)
            quarantine([loaded.rejects], output_path, quarantine_path)
    return merged_path
