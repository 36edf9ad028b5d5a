"""Write result tables, backing up and replacing any existing output."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from readloom.storage import back_up_existing_path

PARQUET_CODECS = ("snappy", "zstd", "gzip", "lz4_raw", "uncompressed")


@dataclass(frozen=True)
class ParquetOptions:
    """Parquet compression codec and row group size in bytes."""

    codec: str = "snappy"
    block_size: int = 128 << 20

    def __post_init__(self) -> None:
        if self.codec not in PARQUET_CODECS or self.block_size < 1:
            raise ValueError(
                f"the codec must be one of {PARQUET_CODECS}, and the block size positive"
            )


def repartition_by_range(
    rows: DataFrame, sort_keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition rows by ``sort_keys``. Spark evaluates the input an extra time to sample the boundaries."""
    return (
        rows.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else rows.repartitionByRange(*sort_keys)
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    parquet: ParquetOptions = ParquetOptions(),
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    With ``sort_by``, the rows must already be partitioned with ``repartition_by_range`` on the ``partition_by`` and
    ``sort_by`` columns. This lets multiple tasks write a large table partition.
    """
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    elif partition_by:
        rows = rows.hint("rebalance", *partition_by)
    back_up_existing_path(rows.sparkSession, path)
    writer = rows.write.mode("append").option("parquet.block.size", parquet.block_size)
    writer.partitionBy(*partition_by).parquet(path, compression=parquet.codec)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files that each start with a header line."""
    back_up_existing_path(rows.sparkSession, path)
    rows.write.mode("append").csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
