"""Tests that streaming results match batch results regardless of micro-batch boundaries, row order and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from readloom.sinks.keyed_table import KeyedTable
from readloom.sinks.partitioned_table import PartitionedTable
from readloom.sources.dataset import Dataset
from readloom.streaming import monitoring
from readloom.streaming.calling import call_snps_incrementally
from readloom.streaming.ingest import ingest_sam
from readloom.streaming.mates import pair_mates
from tests.compare import assert_same_rows

# Each job factory takes the streaming DataFrame, the static tables and the job directory.
JOBS = {
    "stream_sam_ingest": lambda lines, _, folder: ingest_sam(lines, folder),
    "stream_lane_yield": lambda reads, _, folder: monitoring.lane_yield(reads, folder),
    "stream_duplicate_ends": lambda reads, _, folder: monitoring.shared_ends(
        reads, folder
    ),
    "stream_mate_pairs": lambda reads, _, folder: pair_mates(reads, folder),
    "stream_snp_calls": lambda reads, data, folder: call_snps_incrementally(
        reads, data.fragments, folder
    ),
    "stream_recal_counts": lambda reads, data, folder: monitoring.calibration_counts(
        reads, data.fragments, data.table("known_snps"), folder
    ),
}
NUM_MICRO_BATCHES = 3


def deliver_and_restart(data, name, folder):
    """Feed randomly ordered rows to the job in micro-batches, restarting it for each batch and after a crash."""
    table_name = "sam_lines" if name == "stream_sam_ingest" else "aligned_reads"
    rows = pq.read_table(data.path(table_name))
    indices = random.Random(1).sample(range(len(rows)), len(rows))
    (folder / f"{table_name}.parquet").mkdir()

    def run_job():
        return JOBS[name](
            Dataset(data.spark, folder).stream(table_name), data, f"{folder}/job"
        ).catch_up()

    for batch_id in range(NUM_MICRO_BATCHES):
        pq.write_table(
            rows.take(indices[batch_id::NUM_MICRO_BATCHES]),
            folder / f"{table_name}.parquet" / f"{batch_id}.parquet",
        )
        try:
            result = run_job()
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
            result = run_job()
    return result.toArrow()


@pytest.fixture(scope="module")
def results(spark, simulated, tmp_path_factory):
    """Run all jobs. Those with keyed tables crash once, after committing batch 1 but before Spark checkpoints it."""
    original_commit = KeyedTable.commit
    crashed_jobs = set()

    def commit_and_crash(table, changes, batch_id):
        original_commit(table, changes, batch_id)
        job_dir = table.path.rpartition("/")[0]
        if batch_id == 1 and job_dir not in crashed_jobs:
            crashed_jobs.add(job_dir)
            raise InterruptedError("stopped on purpose")

    data = Dataset(spark, simulated)
    folders = {name: tmp_path_factory.mktemp(name) for name in JOBS}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(len(JOBS)) as pool:
        patch.setattr(KeyedTable, "commit", commit_and_crash)
        return {
            name: pool.submit(deliver_and_restart, data, name, folders[name])
            for name in JOBS
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_is_independent_of_batch_boundaries_row_order_and_restarts(
    results, model, name
):
    assert_same_rows(results[name].result(), getattr(model, name)())


def test_read_prunes_partitions_and_scans_few_files_after_many_commits(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "key div 10", ["key"], max_pieces=8)
    for batch_id in range(40):
        keys = spark.range(1, numPartitions=1).selectExpr(
            f"explode(array({batch_id % 2}, {10 + 10 * batch_id})) AS key"
        )
        table.commit(keys.selectExpr("key", f"{batch_id} AS value"), batch_id)
    assert_same_rows(table.commit(keys.limit(0), 39), [(1, 39), (400, 39)])

    hot_df = table.read([0], 39)
    cold_df = table.read([7, 99], 39)
    assert_same_rows(hot_df, [(0, 38), (1, 39)])
    assert_same_rows(cold_df, [(70, 6)])
    assert len(hot_df.inputFiles()) <= 8 and len(cold_df.inputFiles()) == 1
    assert all("part=0" in path for path in hot_df.inputFiles())
