"""Assign filtered reads to reference fragments and apply a user-defined function to each fragment."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from readloom.kernels.files import SharedTable
from readloom.kernels.fragment import Fragment
from readloom.operators.genome import get_contig_lengths
from readloom.operators.intervals import estimate_tile_load, with_tiles
from readloom.operators.ordering import with_row_numbers
from readloom.operators.skew import MAX_BROADCAST_ROWS, salted_lookup, with_slice_counts
from readloom.storage import materialize, materialize_with_metric, run_concurrently

DEFAULT_FRAGMENT_LENGTH = 10_000
DEFAULT_PADDING = 300
DEFAULT_SHARDS = 1200
READS_PER_CALL = 20_000

FRAGMENT_KEY = ["contig", "fragment_no"]


def _assign_by_last_base(reads: DataFrame, length: int, padding: int) -> DataFrame:
    """Assign each read to the fragment containing its last base and, near a boundary, also to the previous fragment."""
    near_boundary = f"start_pos > {padding} AND least((start_pos - 1) % {length}, (end_pos - 1) % {length}) < {padding}"
    owning_fragment = f"(end_pos - 1) div {length}"
    padding_fragment = f"(start_pos - {padding + 1}) div {length}"
    return reads.selectExpr(
        "*",
        f"stack(2, {owning_fragment}, false, if({near_boundary}, {padding_fragment}, NULL), true) AS (fragment_no, is_padding)",
    ).where("fragment_no IS NOT NULL")


def _get_owning_fragments(assignments: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return the fragments that have at least one non-padding read assigned."""
    return fragments.join(
        assignments.where("NOT is_padding").select(*FRAGMENT_KEY).distinct(),
        FRAGMENT_KEY,
        "left_semi",
    )


def _estimate_fragment_load(reads: DataFrame, length: int) -> DataFrame:
    return estimate_tile_load(reads, length).withColumnRenamed("tile", "fragment_no")


def deliver_by_last_base(
    reads: DataFrame,
    fragments: DataFrame,
    length: int = DEFAULT_FRAGMENT_LENGTH,
    padding: int = DEFAULT_PADDING,
) -> DataFrame:
    """Assign reads to fragments by their last base, adding ``fragment_no`` and ``is_padding``.

    Each read appears at most twice, which suits short reads. Fragments with only padding reads are dropped.
    ``length`` must match the fragment length used to build ``fragments``.
    """
    assignments = _assign_by_last_base(reads, length, padding)
    owning_fragments = materialize(
        _get_owning_fragments(assignments, fragments).select(*FRAGMENT_KEY), "receivers"
    )
    return salted_lookup(
        assignments,
        owning_fragments,
        assignments.select(*FRAGMENT_KEY),
        "aln_id",
        "left_semi",
    )


def deliver_by_overlap(
    reads: DataFrame,
    fragments: DataFrame,
    length: int = DEFAULT_FRAGMENT_LENGTH,
    padding: int = DEFAULT_PADDING,
) -> DataFrame:
    """Assign reads of any length to every fragment that they overlap or lie within ``padding`` bases of."""
    tiled_reads = with_tiles(
        reads, f"greatest(start_pos - {padding}, 0)", f"end_pos + {padding}", length
    )
    spans = fragments.selectExpr(
        *FRAGMENT_KEY,
        "frag_start",
        f"least(frag_start + {length}, contig_length) AS frag_end",
    )
    return (
        salted_lookup(
            tiled_reads.withColumnRenamed("tile", "fragment_no"),
            spans,
            _estimate_fragment_load(reads, length),
            "aln_id",
        )
        .where(f"start_pos < frag_end + {padding}")
        .selectExpr(
            *reads.columns,
            "fragment_no",
            "greatest(0, least(end_pos, frag_end) - greatest(start_pos, frag_start)) AS overlap_length",
            "overlap_length = 0 AS is_padding",
        )
    )


def apply_to_fragments(
    func: Callable[[Fragment], pd.DataFrame],
    schema: StructType | str,
    reads: DataFrame,
    fragments: DataFrame,
    known: DataFrame,
    read_groups: DataFrame,
    combine: Callable[[DataFrame], DataFrame] | None = None,
    length: int = DEFAULT_FRAGMENT_LENGTH,
    padding: int = DEFAULT_PADDING,
    reads_per_call: int = READS_PER_CALL,
) -> DataFrame:
    """Apply ``func`` to each fragment of ``deliver_by_last_base``. It may return any number of rows matching ``schema``.

    Without ``combine``, ``func`` is called exactly once per fragment and all of the fragment's reads are streamed
    through that call, regardless of their number. With ``combine``, ``func`` is treated as a partial aggregation:
    a fragment's reads are hash-partitioned into calls of about ``reads_per_call`` reads, each call receives all
    other inputs in full, and ``combine`` merges the partial results.
    """
    assignments = _assign_by_last_base(reads, length, padding)
    reference_rows = _get_owning_fragments(assignments, fragments).selectExpr(
        *FRAGMENT_KEY, "struct(frag_start, seq, contig_length) AS piece"
    )
    variant_rows = known.where("pos >= 0").selectExpr(
        "contig", f"pos div {length} AS fragment_no", "struct(*) AS variant"
    )
    inputs = assignments.select(
        *FRAGMENT_KEY, F.struct(*reads.columns, "is_padding").alias("read")
    )
    inputs = inputs.unionByName(reference_rows, allowMissingColumns=True).unionByName(
        variant_rows, allowMissingColumns=True
    )
    if combine is None:
        inputs = inputs.withColumn("share", F.lit(0))
    else:
        salts_sql = "if(read IS NULL, sequence(0, slices - 1), array(pmod(hash(read.aln_id), slices)))"
        inputs = with_slice_counts(
            inputs, assignments.select(*FRAGMENT_KEY), reads_per_call
        )
        inputs = inputs.selectExpr(
            "* EXCEPT (slices)", f"explode({salts_sql}) AS share"
        )
    read_group_table, contig_table = run_concurrently(
        reads.sparkSession,
        lambda: _to_shared_table(read_groups, "read_group"),
        lambda: _to_shared_table(get_contig_lengths(fragments), "contig"),
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def unnest_non_null(batch: pa.RecordBatch, column: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(batch[column].drop_null())

    def process_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffered = [next(batches)]
        while not buffered[-1]["read"][-1].is_valid and (batch := next(batches, None)):
            buffered.append(batch)
        if not (buffered[0]["piece"][0].is_valid and buffered[-1]["read"][-1].is_valid):
            return
        result = func(
            Fragment(
                key[0].as_py(),
                key[1].as_py(),
                *buffered[0]["piece"][0].as_py().values(),
                read_batches=(
                    unnest_non_null(batch, "read").to_pandas()
                    for batch in chain(buffered[-1:], batches)
                ),
                known_variants=pa.Table.from_batches(
                    [unnest_non_null(batch, "variant") for batch in buffered]
                ).to_pandas(),
                read_groups=read_group_table.rows,
                contigs=contig_table.rows,
            )
        )
        if len(result):
            yield pa.RecordBatch.from_pandas(result, arrow_schema, preserve_index=False)

    # Sort the reference row first and the reads last, so that only the reads need to be streamed.
    group_keys = [*FRAGMENT_KEY, "share"]
    sorted_inputs = inputs.repartition(*group_keys).sortWithinPartitions(
        *group_keys, F.isnull("piece"), F.isnotnull("read")
    )
    results = sorted_inputs.groupBy(*group_keys).applyInArrow(process_group, schema)
    return results if combine is None else combine(results)


def _to_shared_table(df: DataFrame, key: str) -> SharedTable:
    materialized, row_count = materialize_with_metric(df, "header", F.count("*"))
    can_broadcast = row_count <= MAX_BROADCAST_ROWS
    broadcast_table = (
        df.sparkSession.sparkContext.broadcast(materialized.toArrow())
        if can_broadcast
        else None
    )
    return SharedTable(
        materialized.inputFiles(),
        to_arrow_schema(materialized.schema),
        key,
        broadcast_table,
    )


def build_balanced_shards(
    reads: DataFrame, max_shards: int = DEFAULT_SHARDS
) -> DataFrame:
    """Split the reads, in genome order, into at most ``max_shards`` ranges whose sizes differ by at most one."""
    sort_keys = ["contig", "start_pos", "aln_id"]
    numbered, read_count = with_row_numbers(
        reads.select(*sort_keys), sort_keys, "place"
    )
    shard_no = F.expr(
        f"int(place * {min(max_shards, read_count)} div {max(read_count, 1)})"
    )
    return (
        numbered.groupBy(shard_no.alias("shard_no"))
        .agg(
            F.min(F.struct(*sort_keys)).alias("first"), F.count("*").alias("read_count")
        )
        .selectExpr(
            "shard_no",
            "first.contig AS first_contig",
            "first.start_pos AS first_start",
            "first.aln_id AS first_aln_id",
            "read_count",
        )
    )
