"""Find genomic regions with evidence of variation, without calling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from readloom.operators.filtering import filter_passing_reads
from readloom.operators.regions import active_regions
from readloom.plans.options import REGION_OPTIONS, JobOptions
from readloom.plans.outputs import quarantine, validate_output_paths
from readloom.sinks.tables import write_table
from readloom.sources.inputs import load_genome, load_reads
from readloom.sources.lines import Paths
from readloom.storage import scratch_scope


def find_regions(
    spark: SparkSession,
    reads_path: Paths,
    reference_path: Paths,
    output_path: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Find active regions and write them as a Parquet table. The reads are assumed to be preprocessed."""
    options.refuse_all_but(REGION_OPTIONS)
    validate_output_paths(
        spark, [output_path, options.quarantine_path], [reads_path, reference_path]
    )
    with scratch_scope(spark):
        loaded = load_reads(spark, reads_path)
        genome = load_genome(spark, reference_path, options.fragment_length)
        reads = filter_passing_reads(loaded.rows, options.min_mapq, options.read_filter)
        regions = write_table(
            active_regions(reads, genome), output_path, parquet=options.parquet
        )
        quarantine([loaded.rejects], output_path, options.quarantine_path)
    return regions
