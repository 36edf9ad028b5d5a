"""Call variants, including complex and multi-allelic ones, by local assembly.

Spark counts the k-mers of each active region and prunes those too rare to be called, so the task that traverses the
graph receives only a small one. Haplotypes with overlapping variants are grouped into one *locus*. Loci are joined to
the reads, each read is scored independently, and genotype likelihoods are sums over reads, so no single task has to
collect all the reads of a high-coverage region.
"""

from __future__ import annotations

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions import alleles, genotypes
from readloom.functions.alleles import VARIANT_KEY
from readloom.functions.genotypes import CALL_COLUMNS, DEFAULT_MIN_CALL_QUAL
from readloom.functions.text import piece
from readloom.kernels.assembly import END, START, assemble, variants
from readloom.kernels.bases import LETTERS
from readloom.kernels.likelihoods import gapped
from readloom.kernels.words import count_new_words
from readloom.operators.calling import is_snp_call, with_snp_genotypes
from readloom.operators.genome import with_reference_sequence
from readloom.operators.haplotypes import MIN_SUPPORT, haplotype_likelihoods_column
from readloom.operators.indels import DEFAULT_MAX_INDEL_SIZE, collect_indel_evidence
from readloom.operators.intervals import (
    JOIN_TILE_SIZE,
    overlap_join,
    estimate_tile_load,
    with_chain_start,
)
from readloom.operators.pileup import aggregate_site_sums, get_base_columns
from readloom.operators.regions import (
    REGION_KEY,
    find_active_and_callable_sites,
    region_reads,
    build_padded_regions,
)
from readloom.operators.skew import repartition_for_compute, with_slice_counts
from readloom.storage import materialize

# Short k-mers tolerate errors and low depth. Larger sizes are added until every reference k-mer is unique.
MIN_KMER_SIZE = 15
# K-mer counting is split across several tasks for regions with more read segments than this.
PIECES_PER_SLICE = 2000

WINDOW_FLANK = 25
LOCUS_FLANK = 15
# An indel and a variant within this distance of it may be alternative explanations of the same reads.
LOCUS_GAP = 10

# A read is informative if the log10 likelihood ratio of its best allele to the second best exceeds this.
INFORMATIVE_LOG_RATIO = 0.2
# Any read may be mismapped, so cap the log10 likelihood ratio that one read can contribute against a haplotype.
MAX_LOG_RATIO = 4.5
# Every read halves the likelihood of a heterozygous genotype and none contributes more than MAX_LOG_RATIO, so an allele
# below this fraction of the local depth cannot be called. K-mers use half this threshold, as read ends truncate them.
MIN_CALLABLE_FRACTION = math.log10(2) / MAX_LOG_RATIO

_WINDOW = ("window_start", "window_end")
_LOCUS = ("locus_start", "locus_end")
# Windows overlap, so a variant ``c`` is assigned only to the region in which it starts.
_IS_IN_REGION = "region_start <= c.pos AND c.pos < region_end"


def assembled_calls(
    reads: DataFrame,
    fragments: DataFrame,
    min_call_qual: float = DEFAULT_MIN_CALL_QUAL,
    max_indel_size: int = DEFAULT_MAX_INDEL_SIZE,
) -> DataFrame:
    """Return one row per called allele, with its ``variant_class``. Two alleles at one site both have genotype 1/2."""
    loci = materialize(
        assembled_loci(reads, fragments, min_call_qual, max_indel_size), "loci"
    )
    return genotype_loci(reads, loci, min_call_qual)


def assembled_loci(
    reads: DataFrame,
    fragments: DataFrame,
    min_call_qual: float = DEFAULT_MIN_CALL_QUAL,
    max_indel_size: int = DEFAULT_MAX_INDEL_SIZE,
) -> DataFrame:
    """Return one row per locus of an active region, with its ``haplotypes`` (reference first) and their ``changes``.

    K-mers cannot locate a variant in a repeat longer than the reads, so variants from the alignments are candidates
    too. If two identical sequencing errors cannot explain a candidate's read support, its site is treated as active
    even when the surrounding sites are not.
    """
    evidence = collect_indel_evidence(reads, fragments, max_indel_size)
    initial_sites, partial_sums = find_active_and_callable_sites(
        reads, fragments, evidence, min_call_qual
    )
    candidates = materialize(
        _aligned_substitutions(partial_sums, min_call_qual).unionByName(
            _aligned_indels(evidence)
        ),
        "shown",
    )
    well_supported = candidates.filter(f"support > {MIN_SUPPORT}")
    active_sites = (
        initial_sites.select("contig", "pos")
        .union(well_supported.select("contig", "pos"))
        .distinct()
    )
    regions = materialize(build_padded_regions(active_sites, fragments), "regions")
    aligned_variants = overlap_join(
        candidates, ("pos", "pos + 1"), regions, ("region_start", "region_end")
    ).selectExpr(
        *REGION_KEY,
        "region_end",
        "struct(pos, ref_allele, alt_allele) AS aligned",
        "pos",
        "support",
        "seen_to",
    )
    aligned_variants = materialize(aligned_variants, "aligned-changes")
    windows = materialize(
        _build_windows(regions, aligned_variants, fragments), "windows"
    )
    segments = materialize(_extract_read_segments(reads, windows), "window-reads")
    graphs = _build_graphs(
        _count_novel_kmers(segments).unionByName(
            aligned_variants, allowMissingColumns=True
        ),
        segments,
    )
    haplotypes = repartition_for_compute(
        graphs.join(windows, REGION_KEY), *REGION_KEY
    ).withColumn("changes", F.explode_outer(_haplotype_variants()))
    return _group_into_loci(haplotypes.filter("size(changes) > 0"))


def _aligned_substitutions(partial_sums: DataFrame, min_call_qual: float) -> DataFrame:
    """Return the non-reference bases with at least MIN_SUPPORT reads at sites where the pileup calls a SNP."""
    base_counts = ", ".join(
        f"'{base}', {count_col}"
        for base, count_col in zip(LETTERS, get_base_columns("count"))
    )
    return (
        with_snp_genotypes(aggregate_site_sums(partial_sums))
        .filter(is_snp_call(min_call_qual))
        .selectExpr(
            *VARIANT_KEY, f"stack({len(LETTERS)}, {base_counts}) AS (letter, support)"
        )
        .filter(f"letter != ref_allele AND support >= {MIN_SUPPORT}")
        .selectExpr(
            "contig",
            "pos",
            "ref_allele",
            "letter AS alt_allele",
            "support",
            "pos + 1 AS seen_to",
        )
    )


def _aligned_indels(evidence: DataFrame) -> DataFrame:
    """Return the indels with at least MIN_SUPPORT reads, along with the maximum end position of those reads."""
    indels = evidence.groupBy(*VARIANT_KEY).agg(
        F.count("*").alias("support"), F.max("end_pos").alias("seen_to")
    )
    return indels.filter(f"support >= {MIN_SUPPORT}")


def _affected_end(variants_col: str) -> str:
    """Return SQL for where the variants end in ``window_seq``. An indel extends to the end of its tandem repeat."""
    unit = "substring(if(length(c.ref_allele) > length(c.alt_allele), c.ref_allele, c.alt_allele), 2)"
    repeat_seq = f"regexp_extract(substring(window_seq, int(c.pos - window_start) + 2), '^(?:' || {unit} || ')*+', 0)"
    is_indel = "length(c.ref_allele) != length(c.alt_allele)"
    return f"array_max(transform({variants_col}, c -> c.pos + 1 + length({unit}) + if({is_indel}, length({repeat_seq}), 0)))"


def _build_windows(
    regions: DataFrame, aligned_variants: DataFrame, fragments: DataFrame
) -> DataFrame:
    """Build the reference window around each region and choose its ``kmer_sizes``.

    Indels are left-aligned in their repeat, but only bases past its right end show whether a read supports them. A
    window therefore extends to the end of the repeat, limited by how far the supporting reads reach.
    """
    max_end = f"greatest(region_end, max(seen_to) + {LOCUS_FLANK})"
    padded_windows = (
        regions.unionByName(aligned_variants, allowMissingColumns=True)
        .groupBy(*REGION_KEY, "region_end")
        .agg(
            F.expr(f"greatest(region_start - {WINDOW_FLANK}, 0) AS window_start"),
            F.expr(f"{max_end} + {WINDOW_FLANK} AS window_end"),
            F.expr("sort_array(collect_list(aligned)) AS shown"),
        )
    )
    required_length = f"greatest(region_end, {_affected_end('shown')}) + {WINDOW_FLANK} - window_start"
    k = "element_at(sizes, -1)"
    kmers = f"transform(sequence(0, length(window_seq) - {k}), place -> {piece('window_seq', 'place', k)})"
    has_repeats = f"{k} < length(window_seq) AND size(array_distinct({kmers})) <= length(window_seq) - {k}"
    kmer_sizes = f"""aggregate(sequence(1, int(log2(length(window_seq) + 1))), array({MIN_KMER_SIZE}),
                          (sizes, step) -> if(size(sizes) = step AND {has_repeats}, sizes || array(2 * {k} + 1), sizes))"""
    return (
        repartition_for_compute(
            with_reference_sequence(padded_windows, fragments, *_WINDOW, "window_seq"),
            *REGION_KEY,
        )
        .withColumn("window_seq", F.expr(f"left(window_seq, int({required_length}))"))
        .withColumns(
            {
                "window_end": F.expr("window_start + length(window_seq)"),
                "kmer_sizes": F.expr(kmer_sizes),
            }
        )
        .drop("shown")
    )


def _extract_read_segments(reads: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each read's segment (``text``) in a window, its coordinates and the window's ``reference``.

    Both sequences are padded with sentinels where they reach a window boundary.
    """
    pad_length = "array_max(kmer_sizes)"
    prefix, suffix = (
        f"repeat('{sentinel}', {pad_length})" for sentinel in (START, END)
    )
    return region_reads(reads, windows, _WINDOW).selectExpr(
        *REGION_KEY,
        "kmer_sizes",
        f"concat({prefix}, window_seq, {suffix}) AS reference",
        f"concat(if(start_pos <= window_start, {prefix}, ''), region_seq, if(end_pos >= window_end, {suffix}, '')) AS text",
        "greatest(start_pos, window_start) AS piece_start",
        "least(end_pos, window_end) AS piece_end",
        f"piece_start - if(start_pos <= window_start, {pad_length}, 0) AS text_start",
        f"window_start - {pad_length} AS reference_start",
    )


def _count_novel_kmers(pieces: DataFrame) -> DataFrame:
    """Return each region's (k + 1)-mers that are absent from the reference, with their ``support`` and approximate pos.

    Most are one-off sequencing errors. Each task processes its regions sequentially, so it does not need to retain or
    shuffle these unless their region is split into slices.
    """
    sequences = (
        pieces.filter("NOT contains(reference, text)").groupBy(*pieces.columns).count()
    )
    sequences = with_slice_counts(
        sequences, pieces.select(*REGION_KEY), PIECES_PER_SLICE
    )
    schema = "contig string, region_start long, word string, support long, pos long"
    return (
        repartition_for_compute(
            sequences.selectExpr("*", "pmod(xxhash64(text), slices) AS slice"),
            *REGION_KEY,
            "slice",
        )
        .sortWithinPartitions("region_start", "contig")
        .selectExpr("* EXCEPT (kmer_sizes, slice)", "explode(kmer_sizes) AS k")
        .filter("octet_length(text) > k")
        .mapInArrow(partial(count_new_words, min_support=MIN_SUPPORT), schema)
        .groupBy(*REGION_KEY, "word")
        .agg(F.sum("support").alias("support"), F.min("pos").alias("pos"))
        .filter(f"support >= {MIN_SUPPORT}")
    )


def _build_graphs(candidates: DataFrame, pieces: DataFrame) -> DataFrame:
    """Collect each region's k-mers (``words``) and ``aligned`` variants that are callable at the local read depth."""
    depth_deltas = (
        pieces.selectExpr(
            *REGION_KEY, "stack(2, piece_start, 1, piece_end, -1) AS (pos, step)"
        )
        .groupBy(*REGION_KEY, "pos")
        .agg(F.sum("step").alias("step"))
    )
    return (
        candidates.unionByName(depth_deltas, allowMissingColumns=True)
        .withColumn(
            "depth", F.sum("step").over(Window.partitionBy(*REGION_KEY).orderBy("pos"))
        )
        .filter(
            f"nvl2(word, 2, 1) * support >= {MIN_CALLABLE_FRACTION}D * coalesce(depth, 0)"
        )
        .groupBy(*REGION_KEY)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(word, support)) FILTER (WHERE word IS NOT NULL)) AS words"
            ),
            F.expr("collect_list(aligned) AS aligned"),
        )
    )


def _haplotype_variants() -> Column:
    """Return a column listing the variants of each haplotype in a region's graph."""
    variant_type = pa.struct(
        {"pos": pa.int64(), "ref_allele": pa.string(), "alt_allele": pa.string()}
    )

    def assemble_region(
        window_start: int,
        reference: str,
        kmer_counts: list,
        aligned_haplotypes: list[str],
    ) -> list:
        return [
            variants(reference, seq, window_start)
            for seq in [*assemble(reference, dict(kmer_counts)), *aligned_haplotypes]
        ]

    def assemble_batch(*columns: pa.Array) -> pa.Array:
        regions = zip(*(column.to_pylist() for column in columns))
        return pa.array(
            [assemble_region(*region) for region in regions],
            pa.list_(pa.list_(variant_type)),
        )

    aligned_haplotypes = F.expr(
        f"transform(aligned, change -> {alleles.apply_variant('change', 'window_seq', 'window_start')})"
    )
    assemble_udf = F.arrow_udf(
        assemble_batch,
        "array<array<struct<pos: long, ref_allele: string, alt_allele: string>>>",
    )
    return assemble_udf("window_start", "window_seq", "words", aligned_haplotypes)


def _group_into_loci(haplotypes: DataFrame) -> DataFrame:
    """Group haplotypes that may explain the same bases into loci, and build each one's sequence over its locus only."""
    spans = haplotypes.selectExpr(
        "*",
        "changes[0].pos AS first_changed",
        f"{_affected_end('changes')} AS changed_to",
        f"if(exists(changes, c -> length(c.ref_allele) != length(c.alt_allele)), {LOCUS_GAP}, 0) AS margin",
        "first_changed - margin AS rivals_from",
        "changed_to + margin AS rivals_to",
    )
    haplotype_seq = f"aggregate(reverse(own), locus_seq, (text, c) -> {alleles.apply_variant('c', 'text', 'locus_start')})"
    return (
        with_chain_start(
            spans, REGION_KEY, "rivals_from", "rivals_to", join_touching=False
        )
        .groupBy(*REGION_KEY, "region_end", *_WINDOW, "window_seq", "chain_start")
        .agg(
            F.expr(
                f"greatest(min(first_changed) - {LOCUS_FLANK}, window_start) AS locus_start"
            ),
            F.expr(f"least(max(changed_to) + {LOCUS_FLANK}, window_end) AS locus_end"),
            F.expr(
                "concat(array(array()), sort_array(collect_set(changes))) AS changes"
            ),
        )
        .withColumn(
            "locus_seq",
            F.expr(
                piece(
                    "window_seq",
                    "locus_start - window_start",
                    "locus_end - locus_start",
                )
            ),
        )
        .selectExpr(
            *REGION_KEY,
            "region_end",
            *_LOCUS,
            "changes",
            f"transform(changes, own -> {haplotype_seq}) AS haplotypes",
        )
        .filter(f"exists(flatten(changes), c -> {_IS_IN_REGION})")
    )


def genotype_loci(
    reads: DataFrame, loci: DataFrame, min_call_qual: float = DEFAULT_MIN_CALL_QUAL
) -> DataFrame:
    """Genotype the variants from ``assembled_loci`` by selecting the maximum-likelihood allele pair at each site.

    The reference is allele 0. ``call_qual`` is the Phred-scaled likelihood ratio of that pair to the homozygous
    reference genotype. Ties go to the pair with the lower allele indices.
    """
    supported_allele = f"if(ranked[0] - ranked[1] > {INFORMATIVE_LOG_RATIO}, array_position(by_allele, ranked[0]) - 1, NULL)"
    genotype_likelihood = genotypes.log_mean("by_allele[first]", "by_allele[second]")
    genotype_scores = (
        _allele_likelihoods(reads, loci)
        .selectExpr(
            "*",
            "sort_array(by_allele, false) AS ranked",
            f"{supported_allele} AS shown",
        )
        .selectExpr("*", "explode_outer(sequence(0, size(variants))) AS second")
        .selectExpr("*", "explode_outer(sequence(0, second)) AS first")
        .groupBy("contig", "pos", "variants", "first", "second")
        .agg(
            F.expr(f"10 * sum({genotype_likelihood} - by_allele[0]) AS call_qual"),
            F.expr("count(shown) AS read_depth"),
            F.expr("count_if(shown = first) AS first_depth"),
            F.expr("count_if(shown = second) AS second_depth"),
        )
    )
    best_genotype = "min_by(struct(first, second, call_qual, read_depth, first_depth, second_depth), rank)"
    called_alleles = "stack(2, second, second_depth, if(first = second, 0, first), first_depth) AS (allele, alt_depth)"
    return (
        genotype_scores.withColumn(
            "rank", F.expr("struct(-round(call_qual, 6), first, second)")
        )
        .groupBy("contig", "pos", "variants")
        .agg(F.expr(f"{best_genotype} AS best"))
        .select("contig", "variants", "best.*")
        .selectExpr(
            "*",
            "CASE first WHEN 0 THEN '0/1' WHEN second THEN '1/1' ELSE '1/2' END AS gt",
            called_alleles,
        )
        .filter(f"allele > 0 AND call_qual >= {float(min_call_qual)}D")
        .withColumn("variant", F.expr("get(variants, allele - 1)"))
        .select("*", "variant.*")
        .select(*CALL_COLUMNS, alleles.variant_class().alias("variant_class"))
    )


def _allele_likelihoods(reads: DataFrame, loci: DataFrame) -> DataFrame:
    """Return one row per site and overlapping read, with the site's ``variants`` and per-allele likelihoods.

    ``by_allele`` holds the likelihood of the best haplotype carrying each allele.
    """
    is_acgt = r"concat(c.ref_allele, c.alt_allele) RLIKE r'\A[ACGT]++\z'"
    site_variants = "filter(owned, c -> c.pos = site)"
    haplotype_alleles = f"transform(changes, own -> array_position(transform({site_variants}, c -> array_contains(own, c)), true))"
    loci = loci.selectExpr(
        "*",
        f"sort_array(filter(array_distinct(flatten(changes)), c -> {_IS_IN_REGION} AND {is_acgt})) AS owned",
    ).selectExpr(
        "contig",
        *_LOCUS,
        "haplotypes",
        f"""transform(array_distinct(owned.pos), site -> named_struct(
            'pos', site,
            'site_end', site + array_max(transform({site_variants}, c -> length(c.ref_allele))),
            'variants', {site_variants},
            'carried', {haplotype_alleles})) AS sites""",
    )
    best_likelihood = "array_max(filter(likelihoods, (likelihood, haplotype) -> carried[haplotype] = allele))"
    likelihood_floor = f"array_max(likelihoods) - {MAX_LOG_RATIO}D"
    by_allele = f"transform(sequence(0, size(variants)), allele -> greatest({best_likelihood}, {likelihood_floor}))"
    # Most of a locus is flanking sequence, and reads that overlap only the flanks do not need to be scored.
    should_score = "region_qual != '' AND start_pos < array_max(sites.site_end) AND array_min(sites.pos) < end_pos"
    segments = region_reads(reads, loci, _LOCUS).filter(should_score)
    segments = segments.selectExpr(
        "*", f"greatest(start_pos, locus_start) div {JOIN_TILE_SIZE} AS tile"
    )
    segments = with_slice_counts(segments, estimate_tile_load(reads, JOIN_TILE_SIZE))
    return (
        repartition_for_compute(
            segments.selectExpr("*", "pmod(hash(aln_id), slices) AS slice"),
            "contig",
            "locus_start",
            "slice",
        )
        .withColumn(
            "likelihoods", haplotype_likelihoods_column(partial(gapped, free_ends=True))
        )
        .selectExpr(
            "contig", "start_pos", "end_pos", "likelihoods", "inline_outer(sites)"
        )
        .filter("start_pos < site_end AND pos < end_pos")
        .selectExpr("contig", "pos", "variants", f"{by_allele} AS by_allele")
    )
