"""Tests for file readers. The corrupt inputs are synthetic."""

import gzip
import io
from pathlib import Path

import pytest
from readloom.sources import schemas
from readloom.sources.archive import restore_binary_files, restore_text_files
from readloom.sources.inputs import load_genome, load_reads, load_variants
from readloom.sources.lines import read_lines, split_paths
from tests.builders import make_df, known, make_known_variants_df, read, make_reads_df
from tests.compare import assert_same_rows, collect_rows
from tests.formats import encode_uncompressed_bam, compress_bgzf, sam_line
from tests.plans import find_plan_nodes, recorded_plans


def test_split_paths_splits_on_commas_outside_globs():
    assert split_paths("a.vcf,dir/{b,c}.vcf,") == ["a.vcf", "dir/{b,c}.vcf"]


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    lines = ["x" * (i % 50) + "\r" * (i % 2) for i in range(300)]
    (tmp_path / "plain.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    numbered_lines = read_lines(spark, str(tmp_path)).select("line_no", "line_text")
    assert_same_rows(
        numbered_lines, [*enumerate(lines, start=1), (1, "first"), (2, "second")]
    )


def test_loaders_flatten_nested_schemas(spark, tmp_path):
    contig_type = "struct<contigName: string, contigLength: long>"
    contig = {"contigName": "1", "contigLength": 4}
    set_flags = "readPaired readMapped mateMapped readNegativeStrand secondOfPair primaryAlignment".split()
    unset_flags = "properPair mateNegativeStrand firstOfPair failedVendorQualityChecks duplicateRead supplementaryAlignment"
    string_cols = "readName recordGroupName recordGroupLibrary recordGroupSample cigar sequence qual attributes".split()
    read_schema = ", ".join(
        [
            f"contig {contig_type}, mateContig {contig_type}, `start` long, `end` long, mateAlignmentStart long, mapq int"
        ]
        + [f"{name} string" for name in string_cols]
        + [f"{name} boolean" for name in set_flags + unset_flags.split()]
    )
    values = (
        contig,
        contig,
        1,
        3,
        0,
        60,
        "r",
        "g",
        "lib",
        "donor",
        "2M",
        "CG",
        "*",
        "AS:i:2\tXS:i:0",
        *[True] * len(set_flags),
    )

    def write_parquet(name, schema, row):
        make_df(spark, schema, [row]).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    reads = load_reads(spark, write_parquet("reads", read_schema, values))
    assert collect_rows(
        reads.rows.select(
            "aln_id", "flags", "contig", "start_pos", "seq", "qual", "tags"
        )
    ) == [(1, 1 + 16 + 128, "1", 1, "CG", None, ["AS:i:2", "XS:i:0"])]
    assert collect_rows(reads.read_groups.select("sample_name")) == [("donor",)]

    schema = f"contig {contig_type}, fragmentNumber int, fragmentStartPosition long, fragmentSequence string"
    assert collect_rows(
        load_genome(spark, write_parquet("genome", schema, (contig, 0, 0, "ACGT")), 10)
    ) == [("1", 0, 0, "ACGT", 4)]

    schema = f"contig {contig_type}, `start` long, referenceAllele string, alternateAllele string"
    variants = load_variants(
        spark, write_parquet("variants", schema, (contig, 2, "G", "T"))
    ).rows
    assert collect_rows(variants) == [("1", 2, None, "G", "T", None)]


def test_loads_all_rows_from_mixed_format_paths(spark, tmp_path):
    mixed_dir = tmp_path / "mixed"
    make_reads_df(spark, [read(4), read(5)]).coalesce(1).write.parquet(str(mixed_dir))
    make_reads_df(spark, [read(6)]).write.partitionBy("contig").parquet(
        str(tmp_path / "table")
    )
    (tmp_path / "a.sam").write_text(sam_line(read(1)))
    (mixed_dir / "b.SAM").write_text(sam_line(read(2)))
    (mixed_dir / "c.bam").write_bytes(
        compress_bgzf(encode_uncompressed_bam([], ["1"], [read(3)]))
    )
    (mixed_dir / "c.bam.bai").write_bytes(b"an index")
    rows = load_reads(
        spark, f"{tmp_path}/a.sam,{mixed_dir},{tmp_path}/table"
    ).rows.collect()
    assert sorted(row.start_pos for row in rows) == [1, 2, 3, 4, 5, 6]
    assert len({row.aln_id for row in rows}) == 6

    (tmp_path / "k.vcf").write_text("1\t2\t.\tA\tC\t.\t.\t.")
    make_known_variants_df(spark, [known(7, "A", "C")]).write.parquet(
        str(tmp_path / "known")
    )
    assert_same_rows(
        load_variants(spark, f"{tmp_path}/k.vcf,{tmp_path}/known").rows.select("pos"),
        [(1,), (7,)],
    )


def test_load_reads_raises_on_unsupported_file(spark, tmp_path):
    (tmp_path / "a.sam").write_text(sam_line(read(1)))
    (tmp_path / "b.cram").write_bytes(b"a format that is not supported")
    with pytest.raises(Exception, match="b.cram"):
        load_reads(spark, str(tmp_path))


def test_long_and_empty_archived_file_names_round_trip(spark):
    lines = [("é/" * 150, 1, "first"), ("", 1, "second")]
    files = restore_text_files(make_df(spark, schemas.LINES, lines))
    assert_same_rows(files.with_archived_names(read_lines(spark, files.folder)), lines)


def test_restore_binary_files_passes_one_file_per_udf_call(spark):
    # The file contents are synthetic.
    archive = [(f"{i}.bam", bytes([i]) * 1000 * i) for i in range(20)]
    with recorded_plans(spark) as plans:
        files = restore_binary_files(
            make_df(spark, "file_name string, file_bytes binary", archive), "bam"
        )
    assert find_plan_nodes(
        plans, "FlatMapGroupsInArrow", r"Arguments: \[archived#\d+\]"
    )
    assert not find_plan_nodes(plans, "MapInArrow", "file_bytes")
    restored_paths = sorted(Path(files.folder.removeprefix("file:")).glob("*.bam"))
    assert [path.read_bytes() for path in restored_paths] == [
        content for _, content in sorted(archive)
    ]
