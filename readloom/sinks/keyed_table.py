"""A Parquet table that supports upserts and deletes by key, with exactly-once batch commits."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.operators.skew import lookup
from readloom.storage import glob, hadoop_path, back_up_existing_path

IS_DELETED_COLUMN = "is_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table. Each batch is a folder of changed rows, committed by Spark's ``_SUCCESS`` marker.

    Write cost scales with the changes, partial writes are invisible, and replayed batches are skipped. Reads start
    from the latest snapshot. Every ``snapshot_every`` batches, a new snapshot is written if the accumulated changes
    are at least as large as the previous one, so snapshot cost is bounded by the cost of the changes.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    snapshot_every: int = 16

    def batches(self, kind: str = "batch") -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob(self.spark, self.path, f"{kind}=*/_SUCCESS")
        return sorted(
            int(re.search(r"=(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def commit(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Commit one row per changed key, by default as the next batch. Setting ``is_deleted`` deletes the key."""
        committed_ids = self.batches()
        batch_id = max(committed_ids, default=-1) + 1 if batch_id is None else batch_id
        if batch_id in committed_ids:
            return
        self._write(changes, f"batch={batch_id}")
        if (
            len(committed_ids) + 1
        ) % self.snapshot_every == 0 and self._has_outgrown_snapshot(
            [*committed_ids, batch_id]
        ):
            self._write(self.read(), f"snapshot={batch_id}")

    def _has_outgrown_snapshot(self, batch_ids: list[int]) -> bool:
        def get_size_bytes(subfolder: str) -> int:
            fs, location = hadoop_path(self.spark, f"{self.path}/{subfolder}")
            return fs.getContentSummary(location).getLength()

        if not (snapshot_ids := self.batches("snapshot")):
            return True
        changed_bytes = sum(
            get_size_bytes(f"batch={batch_id}")
            for batch_id in batch_ids
            if batch_id > snapshot_ids[-1]
        )
        return changed_bytes >= get_size_bytes(f"snapshot={snapshot_ids[-1]}")

    def changes(self, *batch_ids: int) -> DataFrame:
        """Return the rows upserted by the given batches."""
        return _drop_deleted_rows(
            self.spark.read.parquet(
                *(f"{self.path}/batch={batch_id}" for batch_id in batch_ids)
            )
        )

    def read(self) -> DataFrame | None:
        """Return the current rows, or None if no batch has been committed."""
        batch_ids = self.batches()
        snapshot_ids = self.batches("snapshot")
        if not batch_ids:
            return None
        base_id = snapshot_ids[-1] if snapshot_ids else batch_ids[0]
        df = self.spark.read.parquet(
            f"{self.path}/{'snapshot' if snapshot_ids else 'batch'}={base_id}"
        )
        if change_paths := [
            f"{self.path}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id > base_id
        ]:
            changed_rows = (
                self.spark.read.schema(df.schema)
                .option("basePath", self.path)
                .parquet(*change_paths)
            )
            unchanged_rows = lookup(
                df,
                changed_rows.select(*self.key),
                self.key,
                "left_anti",
                null_safe=True,
            )
            if len(change_paths) > 1:
                latest_row = F.max_by(
                    F.struct(*df.columns), F.col("batch").cast("long")
                )
                changed_rows = (
                    changed_rows.groupBy(*self.key)
                    .agg(latest_row.alias("row"))
                    .select("row.*")
                )
            df = unchanged_rows.unionByName(changed_rows.drop("batch"))
        return _drop_deleted_rows(df)

    def _write(self, df: DataFrame, subfolder: str) -> None:
        df = (
            df
            if IS_DELETED_COLUMN in df.columns
            else df.withColumn(IS_DELETED_COLUMN, F.lit(False))
        )
        back_up_existing_path(self.spark, f"{self.path}/{subfolder}")
        writer = df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.path}/{subfolder}")


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(f"NOT {IS_DELETED_COLUMN}").drop(IS_DELETED_COLUMN)
