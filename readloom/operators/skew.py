"""Join and partitioning helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.storage import materialize_with_metric

ROWS_PER_SLICE = 10_000
MAX_BROADCAST_ROWS = 100_000
MAX_SKEWED_KEYS = 100_000
# Slices are hash-partitioned, so a few per task are enough to balance the load. More would only add partial results.
MAX_SLICES_PER_TASK = 4
# A prime, so that ids with a regular stride still spread over all words of a bitmap.
_ID_BITMAP_WORDS = 1_048_573


def _task_count(spark: SparkSession) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without scanning it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, which must not be skewed, before a compute-intensive step.

    Adaptive query execution (AQE) coalesces partitions by size alone, which would leave such a step with too few tasks.
    """
    return df.repartition(_task_count(df.sparkSession), *keys)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup_df`` with a plan that is eligible for AQE skew join optimization.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream step relies on
    the join's partitioning. Neither holds next to an aggregation by the same keys. Adding a hash of the keys as an
    extra join key restores both conditions, and the hash sorts faster than strings. Spark's own size check still
    decides whether to broadcast ``lookup_df`` instead.
    """
    keys_sql = ", ".join(on)
    key_aliases = {key: f"_table_{key}" for key in on}
    left = df.selectExpr("*", f"xxhash64({keys_sql}) AS _route")
    right = lookup_df.selectExpr(
        f"* EXCEPT ({keys_sql})",
        f"xxhash64({keys_sql}) AS _table_route",
        *(f"{key} AS {alias}" for key, alias in key_aliases.items()),
    )
    eq_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        [
            "_route = _table_route",
            *(f"{key} {eq_op} {alias}" for key, alias in key_aliases.items()),
        ]
    )
    return left.join(right, F.expr(condition), how).drop(
        "_route", "_table_route", *key_aliases.values()
    )


def split_by_ids(
    df: DataFrame, ids_df: DataFrame, row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose integer ``row_id`` may be in ``ids_df`` and definite non-matches.

    The ids are hashed into a bounded-size bitmap, which is broadcast. False positives are possible, so the first
    result still needs a join with ``ids_df``; the second does not.
    """
    word_index = f"pmod(shiftright({row_id}, 6), {_ID_BITMAP_WORDS})"
    bit_mask = f"shiftleft(1L, int({row_id} & 63))"
    bitmap = F.broadcast(
        ids_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    is_set = F.expr(f"_word = {word_index} AND (_bits & {bit_mask}) != 0")
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def _get_key_columns(workload_df: DataFrame) -> list[str]:
    return [column for column in workload_df.columns if column != "weight"]


def with_slice_counts(
    df: DataFrame, workload_df: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add ``slices``, the number of salt buckets each row's key needs to keep buckets near ``rows_per_slice`` rows.

    ``workload_df`` contains the grouping keys, with one row per unit of work or per ``weight`` units. Only the most
    skewed keys are split, which bounds the broadcast size. A key excluded by that limit gets a single slice and accounts
    for at most 1 / ``MAX_SKEWED_KEYS`` of the workload.
    """
    keys = _get_key_columns(workload_df)
    weight_sql = "sum(weight)" if "weight" in workload_df.columns else "count(*)"
    max_slices = MAX_SLICES_PER_TASK * _task_count(df.sparkSession)
    skewed_keys = (
        workload_df.groupBy(*keys)
        .agg(
            F.expr(
                f"int(least(ceil({weight_sql} / {rows_per_slice}), {max_slices})) AS slices"
            )
        )
        .filter("slices > 1")
        .orderBy(F.desc("slices"), *keys)
        .limit(MAX_SKEWED_KEYS)
    )
    return df.join(F.broadcast(skewed_keys), keys, "left").fillna({"slices": 1})


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    workload_df: DataFrame,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Equi-join on the keys of ``workload_df``, salting skewed keys to balance expensive downstream work.

    A small ``lookup_df`` is broadcast. Otherwise rows with a skewed key are salted by ``row_id``, and the matching
    lookup rows are replicated for each salt value. AQE is not enough here: it detects skew by compressed size,
    and duplicate reads compress to almost nothing.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), _get_key_columns(workload_df), how)
    salted = with_slice_counts(df, workload_df).selectExpr(
        "* EXCEPT (slices)", f"pmod(hash({row_id}), slices) AS slice"
    )
    replicated = with_slice_counts(lookup_df, workload_df).selectExpr(
        "* EXCEPT (slices)", "explode(sequence(0, slices - 1)) AS slice"
    )
    return lookup(
        salted, replicated, [*_get_key_columns(workload_df), "slice"], how
    ).drop("slice")


def size_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table on low-cardinality keys, such as files or contigs, where every key is hot.

    ``lookup_df`` is materialized and counted, then broadcast if it has few rows or joined with ``salted_lookup`` otherwise.
    """
    materialized, row_count = materialize_with_metric(lookup_df, "lookup", F.count("*"))
    if row_count <= MAX_BROADCAST_ROWS:
        joined = df.join(F.broadcast(materialized), list(on), how)
    else:
        joined = salted_lookup(df, materialized, df.select(*on), row_id, how)
    return joined.select(
        *df.columns, *(column for column in lookup_df.columns if column not in on)
    )
