"""Diploid genotype likelihoods.

A base with error rate e has probability 1 - e given a matching allele and e / 3 given any other. Relative to e / 3,
it adds a *hom* weight to a genotype with two copies of that allele, a *het* weight to one with a single copy, and
nothing otherwise. Weights are additive, so partial sums from any partitioning of the reads can be merged later.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from readloom.kernels.bases import HET_WEIGHT, HOM_WEIGHT

DEFAULT_MIN_CALL_QUAL = 30.0
MAX_GENOTYPE_QUAL = 99.0

CALL_COLUMNS = [
    "contig",
    "pos",
    "ref_allele",
    "alt_allele",
    "read_depth",
    "alt_depth",
    "gt",
    "call_qual",
]


def _lookup_by_quality(weights, quality: str) -> Column:
    return F.expr(
        f"array({', '.join(f'{float(weight)!r}D' for weight in weights)})[{quality}]"
    )


def hom_weight(quality: str) -> Column:
    """Return a base's contribution to the log10 likelihood of a genotype homozygous for that base."""
    return _lookup_by_quality(HOM_WEIGHT, quality)


def het_weight(quality: str) -> Column:
    """Return a base's contribution to the log10 likelihood of a genotype heterozygous for that base."""
    return _lookup_by_quality(HET_WEIGHT, quality)


def log_mean(log_a: str, log_b: str) -> str:
    """Return SQL for the log10 of the mean of two likelihoods given in log10 space, without underflow."""
    return f"greatest({log_a}, {log_b}) + log10(0.5D + 0.5D * pow(10, -abs({log_a} - {log_b})))"


def variant_genotype() -> dict[str, Column]:
    """Compute a variant's ``gt`` and ``call_qual`` from the log10 likelihoods ``hom_ref``, ``het`` and ``hom_alt``."""
    return {
        "gt": F.expr("if(het >= hom_alt, '0/1', '1/1')"),
        "call_qual": F.expr("10 * (greatest(het, hom_alt) - hom_ref)"),
    }


def most_likely_genotype(has_evidence: str) -> dict[str, Column]:
    """Compute the most likely ``gt``, possibly 0/0, and ``gt_qual``, its Phred-scaled margin over the second best."""
    margin = "10 * (greatest(hom_ref, het, hom_alt) - sort_array(array(hom_ref, het, hom_alt))[1])"
    return {
        "gt": F.expr(
            f"""CASE WHEN NOT ({has_evidence}) THEN './.' WHEN hom_ref >= greatest(het, hom_alt) THEN '0/0'
                     WHEN het >= hom_alt THEN '0/1' ELSE '1/1' END"""
        ),
        "gt_qual": F.expr(
            f"if({has_evidence}, least({margin}, {MAX_GENOTYPE_QUAL}D), NULL)"
        ),
    }
