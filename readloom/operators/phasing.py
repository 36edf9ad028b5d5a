"""Read-backed phasing: link adjacent heterozygous SNPs into haplotypes using reads that cover both sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readloom.functions.alleles import VARIANT_KEY
from readloom.operators.ordering import with_preceding_aggregates
from readloom.operators.pileup import extract_passing_bases
from readloom.operators.skew import lookup
from readloom.storage import materialize

MIN_PHASE_MARGIN = 2


def phase_sites(
    reads: DataFrame, snp_calls: DataFrame, min_margin: int = MIN_PHASE_MARGIN
) -> DataFrame:
    """Return each heterozygous call's phase block and its ``phased_gt`` relative to the block's first site.

    A site is linked to the previous one if the counts of reads supporting cis and trans differ by at least
    ``min_margin``. Its phase is the parity of the number of trans links since the start of the block.
    """
    het_sites = materialize(
        snp_calls.filter("gt = '0/1'").select(*VARIANT_KEY), "het-sites"
    )
    links = materialize(
        _compute_phase_margins(reads, het_sites), "site-links"
    ).selectExpr(
        "contig",
        "pos",
        f"if(abs(lead) < {min_margin}, pos, NULL) AS opens",
        f"int(lead <= -{min_margin}) AS crosses",
    )
    running_aggs = {
        "opened": (F.max, F.col("opens")),
        "crossed": (F.sum, F.col("crosses")),
    }
    sites_with_blocks = with_preceding_aggregates(
        links, ["contig"], "pos", running_aggs
    ).selectExpr(
        "contig",
        "pos",
        "coalesce(opens, opened) AS block_start",
        "coalesce(crossed, 0) + crosses AS crossings",
    )
    block_stats = sites_with_blocks.groupBy("contig", "block_start").agg(
        F.count("*").alias("block_sites"), F.min("crossings").alias("crossings_before")
    )
    phased_gt_sql = "if((crossings - crossings_before) % 2 = 0, '0|1', '1|0')"
    return lookup(sites_with_blocks, block_stats, ["contig", "block_start"]).selectExpr(
        "contig", "pos", "block_start", "block_sites", f"{phased_gt_sql} AS phased_gt"
    )


def _compute_phase_margins(reads: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute ``lead`` per site: the number of reads supporting cis with the previous site, minus those for trans."""
    read_window = Window.partitionBy("aln_id").orderBy("pos")
    margins = (
        extract_passing_bases(reads, sites)
        .filter("read_base IN (ref_allele, alt_allele)")
        .selectExpr(
            "aln_id", "contig", "pos", "if(read_base = ref_allele, 1, -1) AS side"
        )
        .withColumns(
            {
                "previous": F.lag("pos").over(read_window),
                "previous_side": F.lag("side").over(read_window),
            }
        )
        .groupBy("contig", "pos", "previous")
        .agg(F.expr("sum(side * previous_side) AS lead"))
    )
    adjacent_sites = with_preceding_aggregates(
        sites.select("contig", "pos"),
        ["contig"],
        "pos",
        {"previous": (F.max, F.col("pos"))},
    )
    return adjacent_sites.join(margins, ["contig", "pos", "previous"], "left").fillna(
        {"lead": 0}
    )
