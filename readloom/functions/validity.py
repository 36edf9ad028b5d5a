"""Alignment validation and read filters for variant calling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from readloom.functions import cigar, flags

DEFAULT_MIN_MAPQ = 20
UNKNOWN_MAPQ = 255

# Validation rules for the fields of a mapped record, in evaluation order.
_CHECKS = {
    "position": "contig IS NOT NULL AND start_pos >= 0",
    "cigar": cigar.IS_REGULAR,
    "end": f"try_subtract(end_pos, start_pos) = {cigar.REFERENCE_LENGTH}",
    "seq": rf"octet_length(seq) = {cigar.READ_LENGTH} AND seq RLIKE r'\A\p{{Alpha}}*\z'",
    "qual": r"octet_length(qual) = octet_length(seq) AND qual RLIKE r'\A\p{Graph}*\z'",
}


def alignment_error() -> Column:
    """Return the first check that a mapped record fails (position, cigar, end, seq or qual), or null if all pass."""
    when_clauses = " ".join(
        f"WHEN ({check}) IS NOT TRUE THEN '{name}'" for name, check in _CHECKS.items()
    )
    return F.expr(f"CASE {when_clauses} END")


def is_sound() -> Column:
    """True for a mapped record whose CIGAR is consistent with its position, bases and qualities. Never null."""
    return F.expr(
        f"(flags & {flags.UNMAPPED}) = 0 AND ({' AND '.join(_CHECKS.values())}) IS TRUE"
    )


def has_good_mapq(min_mapq: int = DEFAULT_MIN_MAPQ) -> Column:
    """True if the mapping quality is known and at least ``min_mapq``. Never null."""
    return F.expr(
        f"mapq IS NOT NULL AND mapq >= {int(min_mapq)} AND mapq < {UNKNOWN_MAPQ}"
    )


def is_usable(min_mapq: int = DEFAULT_MIN_MAPQ) -> Column:
    """True for a primary, confidently mapped record that is not a duplicate or QC failure. It may be malformed."""
    return has_good_mapq(min_mapq) & flags.has_none(flags.UNUSABLE | flags.UNMAPPED)


def is_passing(min_mapq: int = DEFAULT_MIN_MAPQ) -> Column:
    """True for a read that is eligible for variant calling: usable and well-formed."""
    return is_usable(min_mapq) & is_sound()
