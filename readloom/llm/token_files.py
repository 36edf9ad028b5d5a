"""Read and write a tokenized corpus as ORC files sorted by document id.

``ids/`` has one file per document range, called a *shard*. ORC stores token ids with integer run-length encoding, in
stripes that are read in parallel. Min/max statistics, a row index and a Bloom filter on doc_id let lookups skip
files, stripes and row groups. Each row stores its offset within the shard, and ``shards/``, written last, stores the
number of tokens before each shard, so no step needs to scan all rows in global order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readloom.llm.arrays import as_lists, list_offsets, split_batches
from readloom.llm.documents import deduplicate_by_id, select_texts
from readloom.llm.tokenizing import TextEncoder
from readloom.llm.workers import CACHE_BATCH_BYTES, WorkerSingleton, read_vocabulary
from readloom.storage import back_up_existing_path

ROW_SCHEMA = "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
SHARD_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, first_token bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Encode every text with a ``tokenizers`` file, append ``end_id`` to each and write the token ids to ``path``.

    Null or empty text encodes to just ``end_id``, and empty input produces files with no rows. Other columns are
    ignored; null and duplicate ids are handled by ``deduplicate_by_id``. Existing data at ``path`` is backed up, not
    deleted.
    """
    spark = docs.sparkSession
    encoder = WorkerSingleton(
        spark, TextEncoder, read_vocabulary(spark, tokenizer_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches, CACHE_BATCH_BYTES):
            ids = encoder.get().encode(batch["text"])
            token_offsets = list_offsets(ids)
            output_offsets = token_offsets + np.arange(len(token_offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "offset": tokens_written + output_offsets[:-1],
                    "n_tokens": np.diff(output_offsets),
                    "ids": as_lists(
                        np.insert(ids.flatten().to_numpy(), token_offsets[1:], end_id),
                        output_offsets,
                    ),
                }
            )
            tokens_written += output_offsets[-1]

    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_docs = (
        select_texts(deduplicate_by_id(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    back_up_existing_path(spark, path)
    sorted_docs.mapInArrow(encode_batches, ROW_SCHEMA).write.options(**options).orc(
        f"{path}/ids"
    )

    shards = _read_rows(spark, path).groupBy("shard")
    shard_stats = shards.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shard_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_stats.withColumn("first_token", shard_offset).write.orc(f"{path}/shards")


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROW_SCHEMA).orc(f"{path}/ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus as (doc_id, start, n_tokens, ids), where ``start`` is the document's global token offset.

    Filters on doc_id are pushed down to the ORC indexes. Only the shard metadata is broadcast: one row per writer task.
    """
    shards = (
        spark.read.schema(SHARD_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "first_token")
    )
    rows = _read_rows(spark, path).join(F.broadcast(shards), "shard")
    return rows.selectExpr("doc_id", "first_token + offset AS start", "n_tokens", "ids")
