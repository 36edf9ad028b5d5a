"""Ingest a stream of SAM lines from the aligner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import flags
from readloom.sources import sam
from readloom.streaming.job import StreamJob, create_append_writer


def ingest_sam(lines: DataFrame, output_dir: str) -> StreamJob:
    """Append valid records to ``alignments`` and malformed lines to ``quarantine``. The result counts both per file."""
    spark = lines.sparkSession
    tables = {
        "alignments": sam.parse_records(lines),
        "quarantine": sam.find_rejected_lines(lines),
    }

    def count_by_file() -> DataFrame:
        records, rejects = (
            spark.read.schema(df.schema).parquet(f"{output_dir}/{name}")
            for name, df in tables.items()
        )
        return (
            records.unionByName(rejects, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("flags").alias("records"),
                F.count_if(flags.has_none(flags.UNMAPPED)).alias("mapped_records"),
                F.expr("coalesce(sum(length(seq)), 0) AS base_count"),
                F.count("reason").alias("bad_lines"),
            )
        )

    return StreamJob(
        [create_append_writer(df, output_dir, name) for name, df in tables.items()],
        count_by_file,
    )
