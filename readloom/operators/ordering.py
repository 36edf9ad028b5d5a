"""Distributed row numbering and running aggregates for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.operators.skew import lookup
from readloom.storage import pin_physical_plan

# monotonically_increasing_id() is the partition ID times this value, plus the row's index within the partition.
_IDS_PER_PARTITION = 1 << 33


def with_row_numbers(
    df: DataFrame, order_cols: Sequence[str | Column], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based global row numbers and return the DataFrame with its row count.

    Rows are range-partitioned and sorted once, and writing the result preserves that order. Only one count per
    partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    indexed_df = pin_physical_plan(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id_sql = f"int({output_col} div {_IDS_PER_PARTITION})"
    row_counts = dict(indexed_df.groupBy(F.expr(partition_id_sql)).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    return (
        indexed_df.withColumn(
            output_col, F.expr(f"{offset_sql} + {output_col} % {_IDS_PER_PARTITION}")
        ),
        offsets[-1],
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    aggs: dict[str, tuple[Callable[[Column], Column], Column]],
    stretch: int = 65_536,
) -> DataFrame:
    """For each ``name: (F.sum or F.max, value)``, add the aggregate over the preceding rows in the group.

    ``order_col`` must be an integer column that is unique within a group. Rows are bucketed into ranges of width
    ``stretch`` on that column, so the group-wide window processes only one row per bucket. The first row in each
    group gets null.
    """
    merge_fns = {F.max: F.greatest, F.sum: lambda a, b: F.coalesce(a + b, a, b)}
    df = df.withColumn("_stretch", F.expr(f"{order_col} div {stretch}"))
    row_window = (
        Window.partitionBy(*group_cols, "_stretch")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucket_prefixes = (
        df.groupBy(*group_cols, "_stretch")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .select(
            *group_cols,
            "_stretch",
            *(
                agg_fn(name).over(bucket_window).alias(f"_{name}")
                for name, (agg_fn, _) in aggs.items()
            ),
        )
    )
    local_prefixes = df.withColumns(
        {name: agg_fn(value).over(row_window) for name, (agg_fn, value) in aggs.items()}
    )
    return (
        lookup(local_prefixes, bucket_prefixes, [*group_cols, "_stretch"])
        .withColumns(
            {
                name: merge_fns[agg_fn](F.col(name), F.col(f"_{name}"))
                for name, (agg_fn, _) in aggs.items()
            }
        )
        .drop("_stretch", *(f"_{name}" for name in aggs))
    )


def with_histogram_median(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add each group's weighted lower median of ``value_col`` to a histogram with one row per group and value."""
    window = Window.partitionBy(*group_cols)
    reaches_median = 2 * F.sum(weight_col).over(window.orderBy(value_col)) >= F.sum(
        weight_col
    ).over(window)
    return histogram.withColumn(
        output_col, F.when(reaches_median, F.col(value_col))
    ).withColumn(output_col, F.min(output_col).over(window))
