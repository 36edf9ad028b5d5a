"""Restore raw files archived as table rows so that the file readers can load them.

Original file names can be arbitrary strings of any length, so each restored file is named by its rank in name order.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.kernels.files import new_file
from readloom.operators.ordering import with_row_numbers
from readloom.operators.skew import MAX_BROADCAST_ROWS, lookup
from readloom.sinks.text import sort_lines, write_parts
from readloom.storage import as_uri, glob, force_evaluation, create_scratch_folder


class RestoredFiles(NamedTuple):
    """A scratch folder of restored files. ``names`` maps each ``file_name`` to its on-disk name, ``archived``."""

    folder: str
    names: DataFrame

    def path_list(self) -> str:
        """Return the comma-separated file paths, or the folder path if there are no files."""
        return (
            ",".join(glob(self.names.sparkSession, self.folder, "archived=*"))
            or self.folder
        )

    def with_archived_names(self, df: DataFrame) -> DataFrame:
        """Replace each restored file's URI in ``file_name`` with its original name from the archive."""
        keyed_df = df.withColumn(
            "archived", F.regexp_extract("file_name", ".*/archived=(x[0-9]+)", 1)
        )
        return lookup(keyed_df.drop("file_name"), self.names, ["archived"]).select(
            *df.columns
        )


def _build_file_name_mapping(archive: DataFrame) -> DataFrame:
    ranked_names, file_count = with_row_numbers(
        archive.select("file_name").distinct(), ["file_name"], "rank"
    )
    name_mapping = ranked_names.selectExpr(
        "file_name", "format_string('x%012d', rank) AS archived"
    )
    return (
        F.broadcast(name_mapping) if file_count <= MAX_BROADCAST_ROWS else name_mapping
    )


def restore_text_files(lines: DataFrame) -> RestoredFiles:
    """Write rows of (file_name, line_no, line_text) as files.

    Each file becomes a folder of part files, so large files are written in parallel.
    """
    restored = RestoredFiles(
        f"{create_scratch_folder(lines.sparkSession, 'text')}/files",
        _build_file_name_mapping(lines),
    )
    keyed_lines = lookup(lines, restored.names, ["file_name"])
    write_parts(
        sort_lines(keyed_lines, ["archived", "line_no"]), restored.folder, by="archived"
    )
    return restored


def restore_binary_files(files: DataFrame, extension: str) -> RestoredFiles:
    """Write rows of (file_name, file_bytes) as files. Each Python worker holds one file in memory at a time."""
    restored = RestoredFiles(
        create_scratch_folder(files.sparkSession, extension),
        _build_file_name_mapping(files),
    )
    folder_uri = as_uri(files.sparkSession, restored.folder)

    def write_file(file_rows: pa.Table) -> pa.Table:
        with new_file(
            f"{folder_uri}/archived={file_rows['archived'][-1]}.{extension}"
        ) as stream:
            stream.write(file_rows["file_bytes"][-1].as_buffer())
        return file_rows.select(["archived"])

    keyed_files = lookup(files, restored.names, ["file_name"])
    force_evaluation(
        keyed_files.groupBy("archived").applyInArrow(write_file, "archived string")
    )
    return restored
