"""Read a dataset: a folder with one Parquet table per entry in ``schemas.TABLES``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from readloom.operators.filtering import passing_reads, filter_passing_reads
from readloom.sources.schemas import TABLES

DEFAULT_BYTES_PER_BATCH = 64 << 30


@dataclass(frozen=True)
class Dataset:
    """Reads the tables in a folder with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a folder."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def stream(
        self, name: str, bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH
    ) -> DataFrame:
        """Read a table as a file stream, including files added later."""
        # The file stream source rejects a single file path but accepts a glob pattern that matches it.
        pattern = self.path(name).removesuffix(".parquet") + "{.parquet}"
        return (
            self.spark.readStream.schema(TABLES[name])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(pattern)
        )

    @property
    def reads(self) -> DataFrame:
        """All alignment records."""
        return self.table("aligned_reads")

    @property
    def trusted(self) -> DataFrame:
        """Reads that pass the flag and mapping quality filters, for operators that skip malformed reads themselves."""
        return filter_passing_reads(self.reads)

    @property
    def passing(self) -> DataFrame:
        """Reads that pass all variant calling filters."""
        return passing_reads(self.reads)

    @property
    def fragments(self) -> DataFrame:
        """Reference genome fragments."""
        return self.table("ref_fragments")
