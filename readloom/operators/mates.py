"""Match paired reads with their mates and keep their mate fields consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readloom.functions import flags
from readloom.operators.filtering import IS_VALID_COLUMN, with_validity_flag

READ_NAME_KEY = ["read_name", "read_group", "library"]


def find_mate_pairs(reads: DataFrame, mate_sql: str) -> DataFrame:
    """Return one row per read name that has exactly two reads, exactly one of them flagged as second in pair.

    ``a`` and ``b`` are the minimum and maximum of the SQL expression ``mate_sql`` over the two reads. Reads are never
    collected into an array, so any number of reads may safely share a name.
    """
    return (
        reads.filter("read_name IS NOT NULL")
        .groupBy(*READ_NAME_KEY)
        .agg(
            F.expr(
                f"count(*) = 2 AND count_if((flags & {flags.SECOND_READ}) != 0) = 1 AS is_pair"
            ),
            F.expr(f"min({mate_sql}) AS a"),
            F.expr(f"max({mate_sql}) AS b"),
        )
        .filter("is_pair")
    )


def repair_mate_fields(reads: DataFrame) -> DataFrame:
    """Update each primary paired read with its mate's actual position, strand and mapping status.

    Realignment moves reads individually, which leaves these fields stale for downstream tools. If the mate is
    malformed, the read keeps its existing mate position. All records are returned, with ``is_repaired`` added.
    """
    primary_reads = reads.filter(
        flags.has_any(flags.PAIRED) & flags.has_none(flags.NOT_PRIMARY)
    )
    is_valid_unmapped = flags.has_any(flags.UNMAPPED) & F.expr(
        "coalesce(start_pos, 0) >= 0"
    )
    primary_reads = with_validity_flag(primary_reads).withColumn(
        "is_credible", F.col(IS_VALID_COLUMN) | is_valid_unmapped
    )
    mate_position_sql = """if(mate.is_credible, mate.contig, own.mate_contig) AS mate_contig,
                    if(mate.is_credible, mate.start_pos, own.mate_start) AS mate_start"""
    flags_sql = f"""own.flags & ~{flags.MATE_UNMAPPED | flags.MATE_REVERSE}
        | if((mate.flags & {flags.UNMAPPED}) != 0, {flags.MATE_UNMAPPED}, 0)
        | if((mate.flags & {flags.REVERSE}) != 0, {flags.MATE_REVERSE}, 0)"""
    repairs = (
        find_mate_pairs(
            primary_reads,
            "struct(aln_id, flags, contig, start_pos, mate_contig, mate_start, is_credible)",
        )
        .selectExpr("stack(2, a, b, b, a) AS (own, mate)")
        .selectExpr(
            "own.aln_id",
            "struct(own.flags, own.mate_contig, own.mate_start) AS stated",
            f"struct({flags_sql} AS flags, {mate_position_sql}) AS repair",
        )
        .filter("stated != repair")
    )
    repaired_cols = {
        name: F.expr(f"nvl2(repair, repair.{name}, {name})")
        for name in ("flags", "mate_contig", "mate_start")
    }
    return (
        reads.join(repairs, "aln_id", "left")
        .withColumns({**repaired_cols, "is_repaired": F.expr("repair IS NOT NULL")})
        .drop("stated", "repair")
    )
