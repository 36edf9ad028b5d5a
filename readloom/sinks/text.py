"""Write sorted text files. Sorting and formatting are distributed across executors, even for single-file output."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from posixpath import basename, dirname

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.kernels.files import concatenate
from readloom.storage import (
    as_uri,
    glob,
    hadoop_path,
    rename,
    force_evaluation,
    back_up_existing_path,
)


def create_header_lines(
    spark: SparkSession, lines: Sequence[str], section: int
) -> DataFrame:
    """Create a DataFrame of (section, line_no, line_text) from header lines."""
    numbered_lines = F.posexplode(F.array(*map(F.lit, lines))).alias(
        "line_no", "line_text"
    )
    return spark.range(1, numPartitions=1).select(
        F.lit(section).alias("section"), numbered_lines
    )


def sort_lines(lines: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Range-partition lines by ``sort_keys`` and sort within each partition."""
    return lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def write_parts(
    sorted_lines: DataFrame, folder: str, by: str | None = None, **options: str
) -> None:
    """Replace the contents of ``folder`` with ``line_text`` part files whose name order preserves the input order.

    If ``by`` is set, the output is partitioned by that column, which must be the leading sort key.
    """
    partition_columns = [by] if by else []
    back_up_existing_path(sorted_lines.sparkSession, folder)
    writer = (
        sorted_lines.select(*partition_columns, "line_text")
        .write.mode("append")
        .partitionBy(*partition_columns)
    )
    writer.options(**options).text(folder, compression="none")


def write_merged(
    sorted_lines: DataFrame, folder: str, file_name: str, by: str | None = None
) -> None:
    """Call ``write_parts``, then merge each folder's parts into one file that is visible only once complete.

    HDFS concatenates the parts without copying data. On other filesystems ``concat`` is unsupported or has different
    semantics, so one task per output file copies the parts.
    """
    spark = sorted_lines.sparkSession
    write_parts(
        sorted_lines,
        folder,
        by,
        **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"},
    )
    supports_concat = as_uri(spark, folder).startswith("hdfs:")
    parts_by_target = {}
    for output_dir, part_paths in groupby(
        glob(spark, folder, "*/part-*" if by else "part-*"), dirname
    ):
        parts = sorted(part_paths, key=lambda part: int(basename(part).split("-")[1]))
        if supports_concat or len(parts) == 1:
            _concat_in_place(spark, parts, f"{output_dir}/{file_name}")
        else:
            parts_by_target[f"{output_dir}/{file_name}"] = parts
    if parts_by_target:
        _concat_and_delete_parts(spark, parts_by_target)


def _concat_in_place(spark: SparkSession, parts: list[str], target: str) -> None:
    first_part, *remaining_parts = parts
    if remaining_parts:
        source_paths = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(remaining_parts)
        )
        for i, part in enumerate(remaining_parts):
            source_paths[i] = hadoop_path(spark, part)[1]
        fs, first_path = hadoop_path(spark, first_part)
        fs.concat(first_path, source_paths)
    rename(spark, first_part, target)


def concat_files(spark: SparkSession, parts_by_target: dict[str, list[str]]) -> None:
    """Concatenate part files into their target files, with one task per target."""

    def run_concat_jobs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for job in batch.to_pylist():
                concatenate(job["parts"], job["target"])
            yield batch

    jobs = [
        {
            "target": as_uri(spark, target),
            "parts": [as_uri(spark, part) for part in parts],
        }
        for target, parts in parts_by_target.items()
    ]
    jobs_df = spark.createDataFrame(pa.Table.from_pylist(jobs))
    force_evaluation(jobs_df.mapInArrow(run_concat_jobs, jobs_df.schema))


def _concat_and_delete_parts(
    spark: SparkSession, parts_by_target: dict[str, list[str]]
) -> None:
    """Concatenate the part files written by this run into their targets, then delete the parts."""
    concat_files(spark, parts_by_target)
    for parts in parts_by_target.values():
        for fs, part_path in (hadoop_path(spark, part) for part in parts):
            fs.delete(part_path, False)
