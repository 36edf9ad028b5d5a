"""Match paired-end reads with their mates as they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import flags
from readloom.operators.skew import lookup
from readloom.sinks.keyed_table import IS_DELETED_COLUMN, KeyedTable
from readloom.sinks.partitioned_table import PartitionedTable
from readloom.storage import materialize, scratch_scope
from readloom.streaming.job import StreamJob, create_foreach_batch_writer

DEFAULT_TOLERANCE = timedelta(minutes=10)

_MICROSECONDS_PER_HOUR = timedelta(hours=1) // timedelta(microseconds=1)


def pair_mates(
    reads: DataFrame, output_dir: str, tolerance: timedelta = DEFAULT_TOLERANCE
) -> StreamJob:
    """Maintain the ``pairs`` table by joining first and second reads on name, group and time within ``tolerance``.

    A read is listed as unmatched until its mate arrives, however late. Earlier reads are stored in a table rather than
    in executor state, and each batch scans only the hourly event-time partitions that could contain a match.
    """
    tolerance_us = tolerance // timedelta(microseconds=1)
    read_history = PartitionedTable(
        reads.sparkSession,
        f"{output_dir}/arrived",
        f"moment div {_MICROSECONDS_PER_HOUR}",
    )
    pairs = KeyedTable(
        reads.sparkSession, f"{output_dir}/pairs", ["first_id", "second_id"]
    )
    has_mate = (
        flags.has_any(flags.PAIRED)
        & flags.has_none(flags.NOT_PRIMARY)
        & F.col("read_name").isNotNull()
    )
    mates = reads.filter(has_mate).select(
        "aln_id",
        "read_name",
        "read_group",
        "contig",
        F.when(flags.has_none(flags.UNMAPPED), F.col("start_pos")).alias("start_pos"),
        flags.has_any(flags.SECOND_READ).alias("is_second"),
        F.unix_micros("aligned_at").alias("moment"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_reads = read_history.commit(batch_df, batch_id)
        hours = new_reads.selectExpr(
            f"explode(sequence((moment - {tolerance_us}) div {_MICROSECONDS_PER_HOUR}, (moment + {tolerance_us}) div {_MICROSECONDS_PER_HOUR}))"
        )
        candidates = read_history.read(
            (row[0] for row in hours.distinct().collect()), batch_id
        )
        with scratch_scope(new_reads.sparkSession):
            pairs.commit(
                _compute_pair_changes(
                    new_reads,
                    materialize(
                        _matches(new_reads, candidates, tolerance_us), "matches"
                    ),
                ),
                batch_id,
            )

    return StreamJob(
        [create_foreach_batch_writer(mates, output_dir, "pairs", process_batch)],
        pairs.read,
    )


def _matches(
    new_reads: DataFrame, candidates: DataFrame, tolerance_us: int
) -> DataFrame:
    """Return the pairs that include a new read. Joining on event-time buckets limits skew from frequent read names."""
    bucket_width = 4 * tolerance_us + 1
    buckets_sql = f"explode(sequence((moment - {tolerance_us}) div {bucket_width}, (moment + {tolerance_us}) div {bucket_width})) AS slot"
    bucketed_reads = new_reads.selectExpr("*", "NOT is_second AS side", buckets_sql)
    bucketed_candidates = candidates.selectExpr(
        "read_name",
        "read_group",
        "is_second AS side",
        f"moment div {bucket_width} AS slot",
        "struct(aln_id, contig, start_pos, moment) AS mate",
    )
    return (
        lookup(
            bucketed_reads,
            bucketed_candidates,
            ["read_name", "read_group", "side", "slot"],
            null_safe=True,
        )
        .filter(f"abs(moment - mate.moment) <= {tolerance_us}")
        .selectExpr(
            "if(is_second, mate.aln_id, aln_id) AS first_id",
            "if(is_second, aln_id, mate.aln_id) AS second_id",
            "read_name",
            "if(contig = mate.contig, abs(start_pos - mate.start_pos), NULL) AS start_distance",
        )
        .distinct()
    )


def _compute_pair_changes(new_reads: DataFrame, matches: DataFrame) -> DataFrame:
    """Return inserts for matched pairs and unmatched new reads, and deletes for singleton rows that now have a mate."""
    new_singletons = new_reads.selectExpr(
        "if(is_second, NULL, aln_id) AS first_id",
        "if(is_second, aln_id, NULL) AS second_id",
        "read_name",
    )
    matched_reads = matches.selectExpr(
        "stack(2, first_id, NULL, NULL, second_id) AS (first_id, second_id)",
        "read_name",
    )
    singleton_changes = (
        new_singletons.withColumn("matched", F.lit(False))
        .unionByName(matched_reads.withColumn("matched", F.lit(True)))
        .groupBy("first_id", "second_id", "read_name")
        .agg(
            F.bool_or("matched").alias(IS_DELETED_COLUMN),
            F.expr("any(matched) AND any(NOT matched) AS never_alone"),
        )
        .filter("NOT never_alone")
        .drop("never_alone")
    )
    return matches.withColumn(IS_DELETED_COLUMN, F.lit(False)).unionByName(
        singleton_changes, allowMissingColumns=True
    )
