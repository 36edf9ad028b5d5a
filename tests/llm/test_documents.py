import pytest
from pyspark.sql import functions as F

from readloom.llm import documents as steps
from readloom.operators.skew import ROWS_PER_SLICE
from tests.llm.corpus import documents


def test_replaces_invalid_utf8_bytes(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert steps.select_texts(invalid_utf8_df).toArrow()["text"].to_pylist() == [
        "a\ufffdb"
    ]


def test_repartitions_only_small_inputs_with_few_files(spark, tmp_path, monkeypatch):
    spark.range(150_000, numPartitions=1).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    ).write.parquet(path := str(tmp_path / "one_row_group"))
    docs_df = spark.read.parquet(path)
    partition_counts_df = (
        steps.select_texts(docs_df).groupBy(F.spark_partition_id()).count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 150_000 and max_partition_rows < 0.6 * total_rows

    monkeypatch.setattr(steps, "SMALL_TABLE_BYTES", 1 << 20)
    assert steps.repartition_small_input(docs_df) is docs_df


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "b", "de", None), (1, None), (None, "c"), (2, None), (2, None)],
    )
    expected_df = documents(spark, [(1, "b", "de", None), (2, None)])
    assert (
        steps.deduplicate_by_id(docs_df).orderBy("doc_id").collect()
        == expected_df.collect()
    )


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_ids_only_within_key_limit(
    spark, configure, monkeypatch, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(steps, "MAX_BROADCAST_KEYS", limit)
    remaining_df = steps.exclude_documents(
        documents(spark, "abc"), spark.range(2).toDF("doc_id")
    )
    assert [row.text for row in remaining_df.collect()] == ["c"]
    assert join in remaining_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(24 * ROWS_PER_SLICE).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS key"
    )
    joined_df = steps.salted_join(
        skewed_df, skewed_df.groupBy("key").agg(F.count("*").alias("weight")), "key"
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("weight") > 1).alias("heavy")
    )
    hot_key_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("heavy"), F.max("heavy")
    ).first()
    assert hot_key_rows == 8 * ROWS_PER_SLICE and max_partition_rows < hot_key_rows / 2


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    labels_df = spark.range(-50, 400).selectExpr(
        "id AS doc_id", "nullif(id % 3, 2) AS grade"
    )
    samples = [
        steps.labelled_sample(
            documents(spark, "a" * 500, num_partitions), labels_df, "grade", 40
        )
        for num_partitions in (1, 5)
    ]
    first, second = (sorted(sample_df.collect()) for sample_df in samples)
    assert (
        first == second and len(first) == 40 and {row.label for row in first} == {0, 1}
    )
