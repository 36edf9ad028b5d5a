"""A partitioned Parquet table for streaming state, so each batch reads and writes only the partitions it affects."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readloom.storage import glob, read_text_if_exists, write_text_atomic


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``part``, a low-cardinality integer SQL expression.

    Batch IDs must be consecutive from 0. Each batch adds one segment to every partition it has rows for. If ``key`` is
    set, rows are upserted by key. A partition with more than ``max_pieces`` segments is compacted into one. A batch is
    committed once its manifest is written. The manifest lists all segments, so reads need no partition discovery.
    """

    spark: SparkSession
    path: str
    part: str
    key: Sequence[str] = ()
    max_pieces: int = 8

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch, skipping it if it was committed before a restart, and return its stored rows."""
        if (manifest := self._note(batch_id)) is None:
            df, segments = df.withColumn("batch", F.lit(batch_id)), (
                self._note(batch_id - 1) or {}
            ).get("pieces", {})
            new_segments = self._write(df, batch_id)
            segments |= {
                partition: [*segments.get(partition, []), segment]
                for partition, segment in new_segments.items()
            }
            manifest = {
                "schema": df.schema.jsonValue(),
                "added": list(new_segments.values()),
                "pieces": segments,
            }
            if to_compact := [
                partition
                for partition in new_segments
                if len(segments[partition]) > self.max_pieces
            ]:
                segments |= {
                    partition: [segment]
                    for partition, segment in self._write(
                        self._current(manifest, to_compact), batch_id
                    ).items()
                }
            write_text_atomic(
                self.spark, self._note_path(batch_id), json.dumps(manifest)
            )
        return self._scan(manifest, manifest["added"]).drop("batch")

    def read(self, parts: Iterable[int], batch_id: int) -> DataFrame | None:
        """Read the given partitions as of ``batch_id``, or return None if that batch is not committed."""
        manifest = self._note(batch_id)
        return manifest and self._current(manifest, map(str, parts)).drop("batch")

    def _current(self, manifest: dict, parts: Iterable[str]) -> DataFrame:
        df = self._scan(
            manifest,
            [
                segment
                for partition in parts
                for segment in manifest["pieces"].get(partition, [])
            ],
        )
        if not self.key:
            return df
        return (
            df.groupBy(*self.key)
            .agg(F.max_by(F.struct(*df.columns), "batch").alias("row"))
            .select("row.*")
        )

    def _scan(self, manifest: dict, segments: list[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*(f"{self.path}/{segment}" for segment in segments))

    def _write(self, df: DataFrame, batch_id: int) -> dict[str, str]:
        """Write to a unique folder to isolate failed attempts, and return each partition's segment path."""
        subfolder = f"pieces/{batch_id}-{uuid.uuid4().hex}"
        partitioned_df = df.withColumn("part", F.expr(self.part)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(f"{self.path}/{subfolder}")
        partitions = (
            folder.rpartition("=")[2]
            for folder in glob(self.spark, f"{self.path}/{subfolder}", "part=*")
        )
        return {partition: f"{subfolder}/part={partition}" for partition in partitions}

    def _note_path(self, batch_id: int) -> str:
        return f"{self.path}/notes/{batch_id}.json"

    def _note(self, batch_id: int) -> dict | None:
        manifest_json = read_text_if_exists(self.spark, self._note_path(batch_id))
        return json.loads(manifest_json) if manifest_json else None
