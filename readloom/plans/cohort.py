"""Call SNPs across a cohort and genotype every sample at every called site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readloom.functions.alleles import VARIANT_KEY
from readloom.operators import calling
from readloom.operators.filtering import (
    IS_VALID_COLUMN,
    passing_reads,
    with_validity_flag,
)
from readloom.operators.skew import size_aware_join, repartition_for_compute
from readloom.plans.options import COHORT_OPTIONS, JobOptions
from readloom.plans.outputs import quarantine, validate_output_paths
from readloom.plans.stages import logged
from readloom.sinks import vcf
from readloom.sinks.tables import write_table
from readloom.sources.inputs import LoadedInput, load_genome, load_reads
from readloom.sources.lines import Paths
from readloom.storage import (
    materialize,
    materialize_with_metric,
    scratch_scope,
    run_concurrently,
)

VARIANTS_PER_BLOCK = 1000


def call_joint_genotypes(
    reads: DataFrame, samples: DataFrame, fragments: DataFrame, min_call_qual: float
) -> DataFrame:
    """Genotype each row of ``samples`` at every SNP called in any ``sample_name`` of the passing reads.

    Variants are hashed into blocks and samples are replicated per block, so neither side of the cross join has to be small.
    """
    called_sites = calling.snp_call_sites(
        reads, fragments, by=["sample_name"], min_call_qual=min_call_qual
    )
    variants, variant_count = materialize_with_metric(
        called_sites.select(*VARIANT_KEY).distinct(), "variants", F.count("*")
    )
    num_blocks = variant_count // VARIANTS_PER_BLOCK + 1
    partitioned_variants = repartition_for_compute(
        variants.withColumn(
            "block", F.pmod(F.xxhash64(*VARIANT_KEY), F.lit(num_blocks))
        ),
        "block",
    )
    variant_sample_pairs = partitioned_variants.join(
        samples.selectExpr("*", f"explode(sequence(0L, {num_blocks - 1})) AS block"),
        "block",
    ).drop("block")
    return calling.genotype_from_evidence(
        variant_sample_pairs, calling.allele_evidence(reads, variants, ["sample_name"])
    )


def _get_sample_reads(
    spark: SparkSession, loaded: LoadedInput, options: JobOptions
) -> DataFrame:
    if options.read_groups:
        read_groups = spark.read.parquet(options.read_groups)
        join_keys = ["read_group"]
    elif loaded.read_groups is not None:
        read_groups = loaded.read_groups
        join_keys = [
            name for name in ("file_name", "read_group") if name in loaded.rows.columns
        ]
    else:
        raise ValueError(
            "a table of reads needs the option read_groups to tell the samples apart"
        )
    samples = (
        read_groups.groupBy(*join_keys)
        .agg(F.min("sample_name").alias("sample_name"))
        .dropna()
    )
    passing = passing_reads(
        with_validity_flag(loaded.rows), options.min_mapq, options.read_filter
    )
    return size_aware_join(passing, samples, join_keys, "aln_id").select(
        "aln_id",
        "sample_name",
        "contig",
        "start_pos",
        "end_pos",
        "cigar",
        "seq",
        "qual",
        IS_VALID_COLUMN,
    )


def call_cohort(
    spark: SparkSession,
    reads_path: Paths,
    reference_path: Paths,
    output_path: str,
    options: JobOptions = JobOptions(),
) -> DataFrame:
    """Jointly genotype all samples. The reads are assumed to be preprocessed.

    The output is VCF with a column per sample, or a table with a row per variant and sample. Reads are mapped to samples
    by read group, using ``options.read_groups`` if set and the header of each read's source file otherwise.
    """
    options.refuse_all_but(COHORT_OPTIONS)
    validate_output_paths(
        spark,
        [output_path, options.quarantine_path],
        [reads_path, reference_path, options.read_groups],
    )
    with scratch_scope(spark) as persist_result:
        with logged("load"):
            loaded, genome = run_concurrently(
                spark,
                lambda: load_reads(spark, reads_path),
                lambda: load_genome(spark, reference_path, options.fragment_length),
            )
            reads = materialize(_get_sample_reads(spark, loaded, options), "reads")
            samples = reads.select("sample_name").distinct()
        with logged("call"):
            genotypes = persist_result(
                call_joint_genotypes(reads, samples, genome, options.min_call_qual),
                "genotypes",
            )
        with logged("write"):
            if options.output_format == "parquet":
                genotypes = write_table(
                    genotypes, output_path, ["contig"], parquet=options.parquet
                )
            else:
                single_file = options.output_format == "vcf"
                vcf.write_vcf(
                    vcf.cohort_records(genotypes),
                    genome,
                    samples,
                    output_path,
                    single_file,
                )
            quarantine([loaded.rejects], output_path, options.quarantine_path)
    return genotypes
