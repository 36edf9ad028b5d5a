"""Shared utilities for building and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from readloom.sinks.keyed_table import KeyedTable
from readloom.storage import force_evaluation


@dataclass(frozen=True)
class StreamJob:
    """Configured stream writers and a ``result`` callable that reads their output so far."""

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame | None]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the streaming queries with an optional trigger, such as ``processingTime="1 minute"``."""
        return [
            (writer.trigger(**trigger) if trigger else writer).start()
            for writer in self.writers
        ]

    def catch_up(self) -> DataFrame | None:
        """Process all available data, stop the queries and return the result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def _checkpointed_writer(df: DataFrame, output_dir: str, name: str) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", f"{output_dir}/checkpoints/{name}"
    )


def create_append_writer(df: DataFrame, output_dir: str, name: str) -> DataStreamWriter:
    """Create a writer that appends to the Parquet table ``name``. Its metadata log ensures exactly-once output."""
    return (
        _checkpointed_writer(df, output_dir, name)
        .format("parquet")
        .option("path", f"{output_dir}/{name}")
    )


def create_foreach_batch_writer(
    df: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Create a writer that passes each batch's new or updated rows to ``process_batch``, which must be idempotent."""
    return (
        _checkpointed_writer(df, output_dir, name)
        .outputMode("update")
        .foreachBatch(process_batch)
    )


def create_upsert_job(
    df: DataFrame, output_dir: str, name: str, key_columns: Sequence[str]
) -> StreamJob:
    """Create a job that upserts the results of a streaming aggregation into the table ``name``."""
    table = KeyedTable(df.sparkSession, f"{output_dir}/{name}", key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.batches():
            # This batch was committed before a restart, but Spark only commits its state store if it is evaluated.
            force_evaluation(batch_df)
        else:
            table.commit(batch_df, batch_id)

    return StreamJob(
        [create_foreach_batch_writer(df, output_dir, name, upsert_batch)], table.read
    )
