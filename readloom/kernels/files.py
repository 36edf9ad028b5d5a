"""Read and write files from inside a task."""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from posixpath import dirname

import pandas as pd
import pyarrow as pa
from pyarrow import fs, parquet
from pyspark import Broadcast

_COPY_BUFFER_BYTES = 8 << 20


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """Open a Spark-style URI as a seekable input file."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a hidden temp file that is renamed on success, so a failed task leaves no partial target."""
    file_system, path = _resolve_uri(uri)
    temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}"
    file_system.create_dir(dirname(path))
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def concatenate(part_uris: Iterable[str], target_uri: str) -> None:
    """Concatenate the part files into one new file, using constant memory."""
    with new_file(target_uri) as output:
        for part_uri in part_uris:
            with open_file(part_uri) as source:
                shutil.copyfileobj(source, output, _COPY_BUFFER_BYTES)


@dataclass
class SharedTable:
    """A table that every task needs in full, loaded from the broadcast ``copy`` if set, otherwise from its files."""

    files: list[str]
    schema: pa.Schema
    key: str
    copy: Broadcast | None

    @cached_property
    def rows(self) -> pd.DataFrame:
        """All rows, sorted by ``key``."""
        parts = (
            parquet.read_table(open_file(uri)).cast(self.schema) for uri in self.files
        )
        return (
            (self.copy.value if self.copy else pa.concat_tables(parts))
            .sort_by(self.key)
            .to_pandas()
        )
