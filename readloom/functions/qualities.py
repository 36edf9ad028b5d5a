"""Expressions over base qualities, which are stored as Phred+33 strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from readloom.kernels.bases import QUALITY_OFFSET, sum_qualities


def quality_sum(min_quality: int) -> Column:
    """Sum the base qualities of a well-formed read that are at least ``min_quality``."""
    return F.arrow_udf(lambda quals: sum_qualities(quals, min_quality), "long")("qual")


def count_bases_with_min_quality(min_quality: int) -> Column:
    """Count the scores in ``qual`` that are at least ``min_quality``. Returns 0 if ``qual`` is null."""
    low_quality_pattern = f"[\\x00-\\x{min_quality + QUALITY_OFFSET - 1:02x}]++"
    return F.expr(
        f"coalesce(length(regexp_replace(qual, r'{low_quality_pattern}', '')), 0)"
    )


def empirical_quality() -> Column:
    """Return the Phred-scaled rate of ``mismatches`` among ``observations``, with add-one smoothing."""
    return F.expr("-10 * log10((mismatches + 1) / (observations + 2))")
