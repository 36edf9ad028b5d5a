"""Bit masks and expressions for an alignment's ``flags`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# FLAG bits of the SAM format.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_READ = 64
SECOND_READ = 128
SECONDARY = 256
QC_FAILED = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048

NOT_PRIMARY = SECONDARY | SUPPLEMENTARY
UNUSABLE = NOT_PRIMARY | QC_FAILED | DUPLICATE


def has_any(mask: int) -> Column:
    """True if any bit in ``mask`` is set."""
    return F.expr(f"(flags & {mask}) != 0")


def has_none(mask: int) -> Column:
    """True if no bit in ``mask`` is set."""
    return F.expr(f"(flags & {mask}) = 0")


def with_bit(bit: int, condition: str) -> Column:
    """Return ``flags`` with ``bit`` set if ``condition`` is true and cleared otherwise."""
    return F.expr(f"if({condition}, flags | {bit}, flags & ~{bit})")
