"""Scalability tests for physical query plans and data skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from readloom.operators import (
    alignments,
    components,
    fragments,
    haplotypes,
    pileup,
    realignment,
)
from readloom.operators.genome import build_reference_tiles
from readloom.operators.skew import ROWS_PER_SLICE, lookup
from readloom.queries import files
from readloom.queries import reads as read_queries
from readloom.sources.dataset import Dataset
from readloom.storage import force_evaluation
from tests.builders import random_dna, make_df, make_genome_df
from tests.compare import assert_same_rows
from tests.plans import find_plan_nodes, recorded_plans

COPIES = 6 * ROWS_PER_SLICE


def get_executed_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed reads and their reference genome. A third of the reads are duplicates spanning a tile boundary."""
    reads = spark.range(3 * COPIES).selectExpr(
        "id AS aln_id",
        "0 AS flags",
        "'1' AS contig",
        "if(id % 3 = 0, 9998, id) AS start_pos",
        "start_pos + 4 AS end_pos",
        "'4M' AS cigar",
        "'ACGT' AS seq",
        "'IIII' AS qual",
    )
    return reads, make_genome_df(spark, random_dna(3 * COPIES + 4))


@pytest.fixture
def large_tables(configure):
    """Configure Spark to plan queries as if the tables were too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Provide an empty scratch root directory that no other application writes to."""
    monkeypatch.setattr("readloom.storage._scratch_root", lambda spark: str(tmp_path))
    return tmp_path


def test_flag_summary_prunes_seq_and_qual_columns(spark, simulated):
    schema = re.search(
        "ReadSchema: (.*)",
        get_executed_plan(read_queries.flag_summary(spark, simulated)),
    )[1]
    assert (
        schema == "struct<read_group:string,flags:int,contig:string,mate_contig:string>"
    )


def test_mapq_filter_is_pushed_down(spark, simulated):
    assert "GreaterThanOrEqual(mapq,20)" in get_executed_plan(
        read_queries.read_filter(spark, simulated)
    )


def test_pileup_splits_hotspot_across_slices(crowded):
    max_depth = (
        pileup.compute_partial_site_sums(*crowded)
        .selectExpr(f"max({pileup.total('count')})")
        .first()[0]
    )
    assert max_depth <= 1.1 * ROWS_PER_SLICE


def test_reference_join_splits_skewed_tile_and_preserves_all_bases(
    crowded, large_tables
):
    reads, genome = crowded
    blocks = alignments.blocks_on_reference(
        reads, build_reference_tiles(genome)
    ).withColumn("task", F.spark_partition_id())
    partition_stats = blocks.groupBy("task").agg(
        F.count("*").alias("blocks"), F.sum(F.length("ref_bases")).alias("bases")
    )
    max_blocks, total_bases = partition_stats.agg(
        F.max("blocks"), F.sum("bases")
    ).first()
    assert max_blocks < COPIES * 2 / 3
    assert total_bases == 4 * 3 * COPIES


def test_aqe_splits_skewed_lookup_between_aggregations_on_join_key(
    crowded, large_tables, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    reads, _ = crowded
    joined = lookup(reads, reads.groupBy("start_pos").count(), ["start_pos"])
    summary = (
        joined.groupBy("start_pos")
        .agg(F.max(F.col("aln_id") + F.col("count")).alias("most"))
        .filter("most < 0")
    )
    summary.collect()
    assert "skew=true" in get_executed_plan(summary)


def test_high_degree_node_edges_are_spread_across_partitions(spark, large_tables):
    edges = spark.range(COPIES).selectExpr(f"{COPIES}L AS node", "id AS other")
    partition_counts = (
        components._with_min_neighbour(edges).groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < COPIES * 2 / 3
    assert_same_rows(
        components.connected_components(edges).groupBy("component").count(),
        [(0, COPIES)],
    )


def test_haplotype_scoring_udf_runs_once_per_read(spark):
    region_schema = "contig string, region_start long"
    region_reads = make_df(
        spark,
        f"{region_schema}, aln_id long, region_seq string, region_qual string",
        [("1", 0, 1, "A", "I")],
    )
    candidates = make_df(
        spark, f"{region_schema}, hap_no int, hap_seq string", [("1", 0, 0, "A")]
    )
    likelihoods = haplotypes.compute_read_likelihoods(region_reads, candidates)
    for result in (
        haplotypes.explode_likelihoods(likelihoods),
        haplotypes.select_best_haplotype_pairs(likelihoods),
    ):
        assert get_executed_plan(result).count("ArrowEvalPython") == 1


def test_consensus_placement_udf_runs_once_per_read(spark, simulated):
    schema = """contig string, target_start long, target_end long, window_start long, window_seq string, candidates
                array<struct<consensus_no: int, pos: long, ref_allele: string, alt_allele: string, support: long>>"""
    windows = make_df(spark, schema, [("1", 1, 2, 0, "ACGT", [(1, 1, "C", "CT", 1)])])
    scores = realignment.score_reads(
        realignment.select_scorable_reads(Dataset(spark, simulated).trusted, windows)
    )
    assert (
        get_executed_plan(scores.filter("consensus_score < ref_score")).count(
            "best_placements("
        )
        == 1
    )


@pytest.mark.parametrize("export", [files.sam_sorted_export, files.merged_vcf_export])
def test_export_reuses_range_partitions_from_line_numbering(spark, simulated, export):
    with recorded_plans(spark) as plans:
        force_evaluation(export(spark, simulated))
    assert find_plan_nodes(plans, "Scan ExistingRDD", "line_text")
    assert not find_plan_nodes(plans, "Exchange", "line_text")


def test_sequence_dictionary_does_not_shuffle_reads_by_contig(
    spark, simulated, large_tables
):
    with recorded_plans(spark) as plans:
        read_queries.sequence_dictionary(spark, simulated).collect()
    assert not find_plan_nodes(plans, "Exchange", "end_pos")


@pytest.mark.parametrize(
    "deliver", [fragments.deliver_by_last_base, fragments.deliver_by_overlap]
)
def test_skewed_fragment_is_spread_across_partitions(crowded, large_tables, deliver):
    partition_counts = (
        deliver(*crowded).groupBy("fragment_no", F.spark_partition_id()).count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < COPIES / 2
