"""Read text files as (file_name, line_no, line_text) rows, in parallel even within a single large file.

A directory of Spark text part files is treated as one file named after the directory.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readloom.storage import materialize_with_metric

MAX_BROADCAST_SPLITS = 1_000_000
TEXT_PART_GLOB = "part-*.txt"
_PART_NAME_REGEX = "/part-([0-9]+)-[^/]*[.]txt$"

Paths = str | Sequence[str]


def split_paths(paths: Paths) -> list[str]:
    """Return ``paths`` as a list, splitting a string on commas that are outside glob braces."""
    return (
        [path for path in re.split(r",(?![^{]*})", paths) if path]
        if isinstance(paths, str)
        else list(paths)
    )


def list_files(spark: SparkSession, paths: Paths, name_pattern: str = "*") -> DataFrame:
    """List (path, length, modificationTime) for the files at or under ``paths``, excluding hidden files."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(split_paths(paths)).drop("content")


def number_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return (file_name, file_no) in name order for a scan's ``inputFiles``, with URIs normalized to match its rows."""
    names = pa.array(
        sorted(
            {
                re.sub(_PART_NAME_REGEX, "", name.replace(":///", ":/", 1))
                for name in files
            }
        ),
        pa.string(),
    )
    return spark.createDataFrame(
        pa.table(
            {"file_name": names, "file_no": pa.array(range(len(names)), pa.int64())}
        )
    )


def read_lines(spark: SparkSession, paths: Paths, name_pattern: str = "*") -> DataFrame:
    """Read each line with its file URI and its 1-based line number within that file.

    Lines are numbered within each input split, then offset by a running total of the file's split line counts.
    """
    text = spark.read.text(
        split_paths(paths),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
    )
    split_key = ["path", "split_start"]
    lines, split_count = materialize_with_metric(
        text.selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        ),
        "lines",
        F.approx_count_distinct(F.xxhash64(*split_key), 0.2),
    )
    part_no = F.expr(f"try_cast(regexp_extract(path, '{_PART_NAME_REGEX}', 1) AS INT)")
    cumulative_window = Window.partitionBy("file_name").orderBy(part_no, *split_key)
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("file_name", F.regexp_replace("path", _PART_NAME_REGEX, ""))
        .select(
            *split_key,
            "file_name",
            (F.sum("lines").over(cumulative_window) - F.col("last_serial")).alias(
                "offset"
            ),
        )
    )
    offsets = F.broadcast(offsets) if split_count <= MAX_BROADCAST_SPLITS else offsets
    # Every line has a matching offset, but a left join lets Spark eliminate the join when only the text is selected.
    return lines.join(offsets, split_key, "left").selectExpr(
        "file_name", "serial + offset AS line_no", "line_text"
    )


def strip_carriage_return() -> Column:
    """Return ``line_text`` without the trailing carriage return of a CRLF line ending."""
    return F.expr(
        r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    )


def split_and_validate_fields(
    lines: DataFrame, header_prefix: str, reject_reason_sql: str
) -> DataFrame:
    """Split lines into tab-separated ``fields`` and validate them, skipping empty and header lines.

    ``reason`` holds the result of ``reject_reason_sql``, which is null for valid lines.
    """
    return (
        lines.withColumn("line_text", strip_carriage_return())
        .filter(f"line_text != '' AND NOT startswith(line_text, '{header_prefix}')")
        # A generator splits each line once; a plain column would be re-evaluated by every filter that uses it.
        .selectExpr("*", r"explode(array(split(line_text, '\t'))) AS fields")
        .withColumn("reason", F.expr(reject_reason_sql))
    )


def bad_lines(validated_lines: DataFrame) -> DataFrame:
    """Return (file_name, line_no, reason, line_text) for the lines rejected by ``split_and_validate_fields``."""
    return validated_lines.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )
