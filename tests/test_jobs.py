"""End-to-end job tests, from input paths to written output."""

import logging

import pytest

from readloom import cli
from readloom.operators import duplicates
from tests.builders import random_dna, other_base, read
from tests.compare import assert_same_rows, collect_rows
from tests.formats import encode_uncompressed_bam, compress_bgzf, sam_line

REFERENCE = random_dna(200)
OLD = REFERENCE[100]
NEW = other_base(REFERENCE[100])
DONOR = REFERENCE[:100] + NEW + REFERENCE[101:]
STAGES_DISABLED = {
    "mark_duplicates": False,
    "realign_indels": False,
    "recalibrate": False,
}


@pytest.fixture
def files(tmp_path):
    """Write two synthetic samples: a SAM with a SNP, a duplicate and a malformed line, and a BAM with none of these."""
    carrier_reads = [
        read(start, "20M", DONOR[start : start + 20]) for start in (85, 85, 90, 95)
    ]
    ref_reads = [read(90, "20M", REFERENCE[90:110])]
    (tmp_path / "a.sam").write_text(
        "\n".join(["@RG\tID:g\tSM:carrier", *map(sam_line, carrier_reads), "cut\tline"])
    )
    (tmp_path / "b.bam").write_bytes(
        compress_bgzf(
            encode_uncompressed_bam(["@RG\tID:g\tSM:plain"], ["1"], ref_reads)
        )
    )
    (tmp_path / "genome.fa").write_text(f">1\n{REFERENCE[:70]}\n{REFERENCE[70:]}\n")
    (tmp_path / "known.vcf").write_text(f"1\t101\trs7\t{OLD}\t{NEW}\t.\t.\t.\n")
    return tmp_path


def vcf_lines(output_dir):
    assert [path.name for path in output_dir.glob("[!._]*")] == ["merged.vcf"]
    return [
        line.split("\t")
        for line in (output_dir / "merged.vcf").read_text().splitlines()
    ]


def test_call_command_writes_single_vcf_from_sam(spark, files, caplog):
    output_dir = files / "out"
    counts_dir = files / "counts"
    (output_dir / "_temporary").mkdir(parents=True)
    (output_dir / "part-00000").write_text("left by a stopped run")
    options = [
        "--no-realign-indels",
        "--fragment-length",
        64,
        "--dbsnp",
        files / "known.vcf",
    ]
    arguments = [
        "call",
        files / "a.sam",
        files / "genome.fa",
        output_dir,
        *options,
        "--observations-path",
        counts_dir,
    ]
    cli.main([str(argument) for argument in arguments])

    *header, columns, record = vcf_lines(output_dir)
    assert (
        header[0] == ["##fileformat=VCFv4.1"]
        and ["##contig=<ID=1,length=200>"] in header
    )
    assert columns[-1] == "carrier"
    assert record == [
        "1",
        "101",
        "rs7",
        OLD,
        NEW,
        "134.31",
        ".",
        ".",
        "GT:DP:AO",
        "1/1:3:3",
    ]
    rejects = spark.read.parquet(str(output_dir / "_quarantine" / "rejects"))
    assert collect_rows(rejects.select("line_no", "reason")) == [(6, "too few fields")]
    assert (
        spark.read.csv(str(counts_dir), header=True)
        .selectExpr("sum(int(observations))")
        .first()[0]
        == 60
    )
    assert {
        "mark_duplicates: started",
        "recalibrate: started",
        "write: started",
    } <= set(caplog.messages)
    assert "realign: started" not in caplog.messages


def test_cohort_command_writes_genotype_column_per_sample(spark, files):
    cli.main(
        ["cohort", f"{files}/a.sam,{files}/b.bam", f"{files}/genome.fa", f"{files}/out"]
    )
    *_, columns, record = vcf_lines(files / "out")
    assert columns[-2:] == ["carrier", "plain"]
    assert record[-3:] == ["GT:AD:GQ", "1/1:0,4:12", "0/0:1,0:3"]


def test_cohort_command_supports_parquet_output(spark, files):
    cli.main(
        [
            "cohort",
            f"{files}/*.?am",
            f"{files}/genome.fa",
            f"{files}/out",
            "--output-format",
            "parquet",
        ]
    )
    output_df = spark.read.parquet(f"{files}/out").select("sample_name", "gt")
    assert_same_rows(output_df, [("carrier", "1/1"), ("plain", "0/0")])


@pytest.mark.parametrize(
    "arguments",
    [
        "prepare in ref out --caller assembly",
        "prepare in ref out --dbsnp a.vcf",
        "cohort in ref out --no-recalibrate",
        "cohort in ref out --known-snps a.vcf",
        "regions in ref out --mark-duplicates",
        "regions in ref out --output-format vcf",
        "merge in out --min-mapq 1",
        "export in out --work-path work",
    ],
)
def test_commands_reject_unsupported_options(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert "unrecognized arguments" in capsys.readouterr().err


def test_regions_command_writes_active_regions(spark, files):
    cli.main(["regions", f"{files}/a.sam", f"{files}/genome.fa", f"{files}/out"])
    assert collect_rows(spark.read.parquet(f"{files}/out")) == [("1", 85, 116, 11)]


def test_query_command_writes_results(spark, simulated, model, tmp_path):
    cli.main(["query", "flag_summary", simulated, str(tmp_path)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), model.flag_summary())
