"""Write a single coordinate-sorted BAM file and its BAI index.

Each task compresses one range partition into a part file and records the offsets of the index bins and windows in it.
BGZF blocks can be concatenated, so the index only needs those offsets shifted by each part's start in the merged file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.kernels.bam_writing import (
    INDEX_MAGIC,
    contig_index,
    encode_records,
    encode_header,
)
from readloom.kernels.bgzf import CLOSING_BLOCK, MAX_BLOCK_SIZE
from readloom.kernels.files import new_file
from readloom.operators.ordering import with_row_numbers
from readloom.operators.skew import size_aware_join
from readloom.sinks.sam import VERSION_LINE
from readloom.sinks.text import concat_files
from readloom.sources.sam import merge_headers
from readloom.storage import (
    as_uri,
    glob,
    hadoop_path,
    materialize,
    force_evaluation,
    create_scratch_folder,
    back_up_existing_path,
)

MERGED_FILE = "merged.bam"


def write_bam(records: DataFrame, header_lines: DataFrame, folder: str) -> str:
    """Replace the contents of ``folder`` with merged.bam and merged.bam.bai, and return the BAM path.

    ``records`` must include ``record_bytes``. The output is sorted by contig, position and ``aln_id``, nulls last.
    Contigs and read groups in ``header_lines`` are deduplicated and sorted by name, keeping the first file's definition.
    """
    spark = records.sparkSession
    header_entries = materialize(merge_headers(header_lines), "header")
    contig_names = header_entries.filter("entry_type = 'SQ'").selectExpr(
        "entry_name AS contig"
    )
    contigs, contig_count = with_row_numbers(contig_names, ["contig"], "contig_no")
    parts_dir = create_scratch_folder(spark, "bam-parts")
    parts_uri = as_uri(spark, parts_dir)

    index_entries = materialize(
        _write_records(records, contigs, parts_uri), "bam-slots"
    )
    _write_header_and_footer(header_entries, contig_count, parts_uri)
    part_paths = [
        f"{parts_dir}/header",
        *glob(spark, parts_dir, "records-*"),
        f"{parts_dir}/closing",
    ]
    end_offsets = accumulate(
        fs.getFileStatus(path).getLen()
        for fs, path in (hadoop_path(spark, part) for part in part_paths)
    )
    base_offset = F.expr(
        f"array({', '.join(f'{end * MAX_BLOCK_SIZE}L' for end in end_offsets)})[part]"
    )
    index_entries = index_entries.groupBy("contig_no", "is_bin", "slot").agg(
        F.min(base_offset + F.col("begin")).alias("begin"),
        F.max(base_offset + F.col("stop")).alias("stop"),
    )
    _write_index(index_entries, contigs, parts_uri)

    back_up_existing_path(spark, folder)
    bam_path = f"{folder}/{MERGED_FILE}"
    concat_files(
        spark,
        {
            bam_path: part_paths,
            f"{bam_path}.bai": [
                f"{parts_dir}/index",
                *glob(spark, parts_dir, "contigs-*"),
            ],
        },
    )
    return bam_path


def _write_records(records: DataFrame, contigs: DataFrame, parts_uri: str) -> DataFrame:
    """Write one file per range partition and return index entries with offsets relative to their ``part``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        with new_file(f"{parts_uri}/records-{partition_id:09d}") as stream:
            for batch in batches:
                blocks, index_entries = encode_records(batch, stream.tell())
                stream.write(blocks)
                yield from index_entries.append_column(
                    "part",
                    pa.repeat(pa.scalar(partition_id, pa.int32()), len(index_entries)),
                ).to_batches()

    for contig_lookup in (contigs, contigs.toDF("mate_contig", "mate_no")):
        records = size_aware_join(
            records, contig_lookup, contig_lookup.columns[:1], "aln_id", "left"
        )
    sort_keys = [F.asc_nulls_last("contig_no"), F.asc_nulls_last("start_pos"), "aln_id"]
    return (
        records.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .selectExpr(
            "record_bytes",
            "flags",
            "coalesce(contig_no, -1) AS contig_no",
            "coalesce(mate_no, -1) AS mate_no",
            "coalesce(start_pos, -1) AS first",
            "greatest(end_pos, first + 1) AS end",
        )
        .mapInArrow(
            write_partition,
            "contig_no long, is_bin boolean, slot long, begin long, stop long, part int",
        )
    )


def _write_header_and_footer(
    header_entries: DataFrame, contig_count: int, parts_uri: str
) -> None:
    """Write the BAM header, EOF block and BAI header. One task loads the full header, as any BAM reader does."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(chain.from_iterable(batch.to_pylist() for batch in batches))
        contig_lengths = [
            (row["entry_name"], row["length"] or 0)
            for row in rows
            if row["entry_type"] == "SQ"
        ]
        bam_header = encode_header([row["line_text"] for row in rows], contig_lengths)
        index_header = INDEX_MAGIC + struct.pack("<i", contig_count)
        for name, content in {
            "header": bam_header,
            "closing": CLOSING_BLOCK,
            "index": index_header,
        }.items():
            with new_file(f"{parts_uri}/{name}") as stream:
                stream.write(content)
        return iter(())

    version_line = header_entries.sparkSession.range(1).select(
        F.lit(VERSION_LINE).alias("line_text")
    )
    lines = header_entries.withColumn(
        "length",
        F.expr(r"try_cast(regexp_extract(line_text, '\tLN:([0-9]+)', 1) AS INT)"),
    )
    lines = lines.unionByName(version_line, allowMissingColumns=True).repartition(1)
    sorted_lines = lines.sortWithinPartitions(
        F.desc_nulls_first("entry_type"), "entry_name"
    )
    force_evaluation(sorted_lines.mapInArrow(write_partition, "n int"))


def _write_index(index_entries: DataFrame, contigs: DataFrame, parts_uri: str) -> None:
    """Write the per-contig indexes in contig order. BAI limits each contig to about 70,000 bins and windows."""

    def encode_contig_index(contig: pa.Table, contig_entries: pa.Table) -> pa.Table:
        return contig.append_column("content", pa.array([contig_index(contig_entries)]))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with new_file(
            f"{parts_uri}/contigs-{TaskContext.get().partitionId():09d}"
        ) as stream:
            for batch in batches:
                stream.write(b"".join(batch["content"].to_pylist()))
        return iter(())

    cogrouped = (
        contigs.select("contig_no")
        .groupBy("contig_no")
        .cogroup(index_entries.groupBy("contig_no"))
    )
    encoded_indexes = cogrouped.applyInArrow(
        encode_contig_index, "contig_no long, content binary"
    )
    sorted_indexes = encoded_indexes.repartitionByRange(
        "contig_no"
    ).sortWithinPartitions("contig_no")
    force_evaluation(sorted_indexes.mapInArrow(write_partition, "n int"))
