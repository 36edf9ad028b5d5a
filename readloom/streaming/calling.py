"""Update SNP calls incrementally as reads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions.genotypes import CALL_COLUMNS, DEFAULT_MIN_CALL_QUAL
from readloom.operators import calling, pileup
from readloom.operators.filtering import passing_reads, filter_passing_reads
from readloom.operators.intervals import JOIN_TILE_SIZE, with_tiles
from readloom.sinks.keyed_table import IS_DELETED_COLUMN, KeyedTable
from readloom.sinks.partitioned_table import PartitionedTable
from readloom.streaming.job import StreamJob, create_foreach_batch_writer

# Ranges of TILES_PER_RANGE consecutive tiles are hashed into a fixed number of partitions.
NUM_PARTITIONS = 4096
TILES_PER_RANGE = 2048

_POSITION_KEY = ["contig", "pos"]


def _partition_sql(tile_sql: str) -> str:
    return f"pmod(xxhash64(contig, {tile_sql} div {TILES_PER_RANGE}), {NUM_PARTITIONS})"


def call_snps_incrementally(
    reads: DataFrame,
    fragments: DataFrame,
    output_dir: str,
    min_call_qual: float = DEFAULT_MIN_CALL_QUAL,
) -> StreamJob:
    """Maintain the ``calls`` table so that after each batch it holds the SNP calls for all reads received so far.

    Site sums are additive, so reads are not stored. Each batch is merged into the ``sites`` table, and only the affected
    sites are re-genotyped, which may insert, update or delete their calls. A batch scans only the partitions it overlaps.
    """
    sites = PartitionedTable(
        reads.sparkSession,
        f"{output_dir}/sites",
        _partition_sql(f"pos div {JOIN_TILE_SIZE}"),
        _POSITION_KEY,
    )
    calls = KeyedTable(reads.sparkSession, f"{output_dir}/calls", _POSITION_KEY)

    def genotype_sites(site_sums: DataFrame) -> DataFrame:
        is_call = calling.is_snp_call(min_call_qual)
        return calling.with_snp_genotypes(site_sums).selectExpr(
            *CALL_COLUMNS, f"NOT {is_call} AS {IS_DELETED_COLUMN}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_tiles = (
            with_tiles(passing_reads(batch_df), "start_pos", "end_pos", JOIN_TILE_SIZE)
            .select("contig", "tile")
            .distinct()
        )
        batch_sums = pileup.compute_partial_site_sums(
            filter_passing_reads(batch_df), fragments, calling.LIKELIHOOD_MEASURES
        )
        previous_sums = batch_sums.limit(0)
        if batch_id > 0:
            partition_ids = [
                row[0]
                for row in affected_tiles.selectExpr(_partition_sql("tile"))
                .distinct()
                .collect()
            ]
            tiled_sites = sites.read(partition_ids, batch_id - 1).withColumn(
                "tile", F.expr(f"pos div {JOIN_TILE_SIZE}")
            )
            previous_sums = tiled_sites.join(
                affected_tiles, ["contig", "tile"], "left_semi"
            ).drop("tile")
        combined_sums = batch_sums.withColumn("touched", F.lit(1)).unionByName(
            previous_sums.withColumn("touched", F.lit(0))
        )
        updated_calls = genotype_sites(
            sites.commit(
                pileup.aggregate_site_sums(combined_sums)
                .filter("touched > 0")
                .drop("touched"),
                batch_id,
            )
        )
        deleted_calls = updated_calls.filter(IS_DELETED_COLUMN).join(
            genotype_sites(previous_sums).filter(f"NOT {IS_DELETED_COLUMN}"),
            _POSITION_KEY,
            "left_semi",
        )
        calls.commit(
            updated_calls.filter(f"NOT {IS_DELETED_COLUMN}").unionByName(deleted_calls),
            batch_id,
        )

    return StreamJob(
        [create_foreach_batch_writer(reads, output_dir, "calls", process_batch)],
        calls.read,
    )
