"""Maintain the current calls of many samples across runs that update or retract earlier calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.functions import alleles
from readloom.functions.alleles import VARIANT_KEY
from readloom.sinks.keyed_table import KeyedTable

CALL_KEY = ["sample_name", *VARIANT_KEY]
CALL_VALUES = ["call_id", "gt", "read_depth", "alt_depth", "call_qual", "called_at"]

_RECENCY = "struct(called_at, call_id)"
_GENOTYPE = "CASE WHEN gt IN ('0/1', '1/0', '0|1', '1|0') THEN '0/1' WHEN gt IN ('1/1', '1|1') THEN '1/1' END"


def open_call_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the call store at ``path``. Retractions are kept as tombstones (null ``gt``) so older calls cannot reappear."""
    return KeyedTable(spark, path, CALL_KEY)


def get_latest_call_records(call_records: DataFrame) -> DataFrame:
    """Return the latest record per sample and variant, with ``gt`` normalized to 0/1, 1/1, or null for a retraction."""
    return (
        call_records.withColumns(
            {**alleles.uppercase_alleles(), "gt": F.expr(_GENOTYPE)}
        )
        .groupBy(*CALL_KEY)
        .agg(F.max_by(F.struct(*CALL_VALUES), F.expr(_RECENCY)).alias("latest"))
        .select(*CALL_KEY, "latest.*")
    )


def filter_current_calls(latest_records: DataFrame) -> DataFrame:
    """Filter out tombstones, leaving the current calls."""
    return latest_records.filter("gt IS NOT NULL")


def upsert_calls(store: KeyedTable, batch: DataFrame) -> None:
    """Upsert records that are newer than the stored ones. Batches may be late, replayed or out of order."""
    updates = get_latest_call_records(batch)
    existing = store.read()
    if existing is not None:
        existing_versions = existing.selectExpr(*CALL_KEY, f"{_RECENCY} AS stored")
        updates = (
            updates.join(existing_versions, CALL_KEY, "left")
            .filter(f"stored IS NULL OR stored < {_RECENCY}")
            .drop("stored")
        )
    store.commit(updates)


def compute_cohort_allele_counts(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Aggregate current calls into each variant's ``carriers`` and allele frequency over the distinct names in ``samples``."""
    sample_count = samples.select(F.count_distinct("sample_name")).scalar()
    return (
        calls.groupBy(*VARIANT_KEY)
        .agg(
            F.expr("count_if(gt = '0/1') AS het_samples"),
            F.expr("count_if(gt = '1/1') AS hom_samples"),
            F.expr("sort_array(collect_list(sample_name)) AS carriers"),
        )
        .withColumn(
            "allele_freq", F.expr("het_samples + 2 * hom_samples") / (2 * sample_count)
        )
    )
