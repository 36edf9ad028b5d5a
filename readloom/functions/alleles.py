"""Expressions over the ``ref_allele`` and ``alt_allele`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VARIANT_KEY = ["contig", "pos", "ref_allele", "alt_allele"]


def uppercase_alleles() -> dict[str, Column]:
    """Return a ``withColumns`` mapping that uppercases both alleles."""
    return {"ref_allele": F.upper("ref_allele"), "alt_allele": F.upper("alt_allele")}


def variant_class() -> Column:
    """Classify a variant as invalid, snp, mnp, insertion, deletion or complex. Expects uppercase alleles."""
    return F.expr(r"""CASE
            WHEN (ref_allele RLIKE r'\A[ACGT]++\z' AND alt_allele RLIKE r'\A[ACGT]++\z'
                  AND ref_allele != alt_allele) IS NOT TRUE THEN 'invalid'
            WHEN length(ref_allele) = length(alt_allele) THEN if(length(ref_allele) = 1, 'snp', 'mnp')
            WHEN ref_allele = left(alt_allele, 1) THEN 'insertion'
            WHEN alt_allele = left(ref_allele, 1) THEN 'deletion'
            ELSE 'complex' END""")


def indel_length() -> Column:
    """Return the number of bases that a variant inserts or deletes."""
    return F.expr("abs(length(ref_allele) - length(alt_allele))")


def is_transition() -> Column:
    """True for a SNP between the two purines or between the two pyrimidines."""
    return F.expr("concat(ref_allele, '>', alt_allele) IN ('A>G', 'G>A', 'C>T', 'T>C')")


def apply_variant(variant: str, ref_seq: str, ref_start: str) -> str:
    """Return SQL that applies the ``variant`` struct to a reference sequence starting at ``ref_start``."""
    return f"overlay({ref_seq}, {variant}.alt_allele, int({variant}.pos - ({ref_start})) + 1, length({variant}.ref_allele))"
