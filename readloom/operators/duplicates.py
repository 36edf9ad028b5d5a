"""Identify duplicate reads that originate from the same molecule.

Mate pairing and best-template selection use aggregation instead of per-group sorting, so they tolerate any amount
of skew in a read name or duplicate set. Results are joined back to the reads on the unique ``aln_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.functions import cigar, flags
from readloom.functions.qualities import quality_sum
from readloom.functions.validity import is_sound
from readloom.operators.filtering import filter_valid_reads
from readloom.operators.mates import READ_NAME_KEY, find_mate_pairs
from readloom.storage import materialize

MIN_SCORED_QUALITY = 15

END = ["library", "contig", "five_prime", "is_reverse"]
PAIR_ENDS = [
    "library",
    "contig_a",
    "pos_a",
    "reverse_a",
    "contig_b",
    "pos_b",
    "reverse_b",
]
KEY_COLUMNS = ["aln_id", "flags", "read_group", "read_name", *END, "score"]


def _duplicate_key_expressions() -> dict[str, Column]:
    five_prime_sql = f"""if((flags & {flags.REVERSE}) != 0,
        end_pos - 1 + {cigar.trailing_clip_length()}, start_pos - {cigar.leading_clip_length()})"""
    return {
        "five_prime": F.expr(five_prime_sql),
        "is_reverse": flags.has_any(flags.REVERSE),
        "score": quality_sum(MIN_SCORED_QUALITY),
    }


def with_duplicate_keys(reads: DataFrame) -> DataFrame:
    """Return valid primary records with ``is_reverse``, unclipped ``five_prime`` position and quality ``score``."""
    return filter_valid_reads(
        reads.filter(flags.has_none(flags.NOT_PRIMARY))
    ).withColumns(_duplicate_key_expressions())


def with_optional_keys(reads: DataFrame) -> DataFrame:
    """Add the ``with_duplicate_keys`` columns to all records, using null for records that cannot be duplicates."""
    flagged_reads = reads.withColumn(
        "is_candidate", flags.has_none(flags.NOT_PRIMARY) & is_sound()
    )
    key_exprs = {
        name: F.when(flagged_reads["is_candidate"], expr)
        for name, expr in _duplicate_key_expressions().items()
    }
    return flagged_reads.withColumns(key_exprs).drop("is_candidate")


def materialize_duplicate_keys(reads: DataFrame) -> DataFrame:
    """Materialize just the key columns so that bases and qualities are scanned only once."""
    return materialize(
        with_duplicate_keys(reads).select(*KEY_COLUMNS), "duplicate-keys"
    )


def build_paired_templates(keys: DataFrame) -> DataFrame:
    """Return one row per pair with its read name, ordered ends, ``template_id``, ``mate_id`` and total score."""
    return find_mate_pairs(
        keys, "struct(contig, five_prime, is_reverse, aln_id, score)"
    ).selectExpr(
        *READ_NAME_KEY,
        "least(a.aln_id, b.aln_id) AS template_id",
        "greatest(a.aln_id, b.aln_id) AS mate_id",
        "a.contig AS contig_a",
        "a.five_prime AS pos_a",
        "a.is_reverse AS reverse_a",
        "b.contig AS contig_b",
        "b.five_prime AS pos_b",
        "b.is_reverse AS reverse_b",
        "a.score + b.score AS score",
    )


def _as_single_templates(keys: DataFrame) -> DataFrame:
    return keys.selectExpr(
        "aln_id AS template_id",
        "library",
        "contig AS contig_a",
        "five_prime AS pos_a",
        "is_reverse AS reverse_a",
        "score",
    )


def build_read_templates(keys: DataFrame) -> DataFrame:
    """Return one row per template: either a read pair or an unpaired read with a null second end."""
    pairs = materialize(
        build_paired_templates(keys).select(
            "template_id", "mate_id", *PAIR_ENDS, "score"
        ),
        "pairs",
    )
    paired_ids = pairs.selectExpr("explode(array(template_id, mate_id)) AS aln_id")
    unpaired = _as_single_templates(keys.join(paired_ids, "aln_id", "left_anti"))
    return pairs.unionByName(unpaired, allowMissingColumns=True).selectExpr(
        "template_id",
        "library",
        "mate_id IS NOT NULL AS is_pair",
        *PAIR_ENDS[1:],
        "score",
    )


def build_duplicate_sets(keys: DataFrame) -> DataFrame:
    """Return one row per duplicate set, keyed by library and both ends for pairs, or one end for single reads.

    Each set has a ``templates`` count and the IDs of the ``best`` template. Each pair also emits a placeholder row
    with null IDs and score at both of its ends, counted in ``claims``. Placeholders sort first, so no single read
    is selected at those ends. Every read can therefore be added as a single-end template without an anti join to
    exclude paired reads, which are outranked by their own placeholders.
    """
    first_end = "contig_a, pos_a, reverse_a"
    second_end = "contig_b, pos_b, reverse_b"
    pair_columns = f"{first_end}, {second_end}, score, template_id, mate_id"
    null_padding = ", ".join(["NULL"] * 6)
    pairs_and_placeholders = build_paired_templates(keys).selectExpr(
        "library",
        f"stack(3, {pair_columns}, {first_end}, {null_padding}, {second_end}, {null_padding}) AS ({pair_columns})",
    )
    candidates = pairs_and_placeholders.unionByName(
        _as_single_templates(keys), allowMissingColumns=True
    )
    # Spark sorts by the grouping keys, which is fastest with a high-cardinality numeric column first.
    return candidates.groupBy(
        "pos_a", "pos_b", "contig_a", "contig_b", "reverse_a", "reverse_b", "library"
    ).agg(
        F.expr("contig_b IS NOT NULL AS is_pair"),
        F.expr("count(template_id) AS templates"),
        F.expr("count_if(template_id IS NULL) AS claims"),
        F.expr("min(struct(-score AS rank, template_id, mate_id)) AS best"),
    )


def select_duplicate_ids(keys: DataFrame) -> DataFrame:
    """Return the ``aln_id`` of every duplicate in ``keys``.

    The best pair in each set is retained. An unpaired read is retained only if it is the best read at its end and
    no pair shares that end.
    """
    retained_ids = build_duplicate_sets(keys).selectExpr(
        "explode(array(best.template_id, best.mate_id)) AS aln_id"
    )
    return keys.select("aln_id").join(retained_ids.dropna(), "aln_id", "left_anti")


def find_duplicates(reads: DataFrame) -> DataFrame:
    """Return the ``aln_id`` of every duplicate in ``reads``."""
    return select_duplicate_ids(materialize_duplicate_keys(reads))


def sync_duplicate_flag(reads: DataFrame) -> DataFrame:
    """Fill nulls in ``is_duplicate`` with false and update the duplicate flag bit to match."""
    marked_reads = reads.fillna({"is_duplicate": False})
    return marked_reads.withColumn(
        "flags", flags.with_bit(flags.DUPLICATE, "is_duplicate")
    )


def with_duplicate_flags(reads: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Set ``is_duplicate`` and the duplicate flag on the reads in ``duplicate_ids``, and clear them on all others."""
    duplicate_flags = duplicate_ids.selectExpr("aln_id", "true AS is_duplicate")
    return sync_duplicate_flag(
        reads.drop("is_duplicate").join(duplicate_flags, "aln_id", "left")
    )


def mark_duplicates(reads: DataFrame) -> DataFrame:
    """Return all reads with ``is_duplicate`` and a matching duplicate flag, overwriting any existing values."""
    return with_duplicate_flags(reads, find_duplicates(reads))


def remove_duplicates(reads: DataFrame) -> DataFrame:
    """Drop duplicate reads and clear the duplicate flag on the remaining records."""
    return mark_duplicates(reads).filter("NOT is_duplicate").select(*reads.columns)


def recompute_duplicate_flags(keys: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Return (aln_id, is_duplicate) for the rows that may be affected by ``new_keys``, a new subset of ``keys``.

    A new read can create or invalidate the pair with its read name. This affects the ends of all reads with that
    name, and the reads at those ends can be re-evaluated using only those reads and their mates.

    Names and ends are joined on hashes, which are much narrower. A collision only re-evaluates extra reads.
    """

    def semi_join(left: DataFrame, join_key: str, right: DataFrame) -> DataFrame:
        return left.join(right.select(join_key), join_key, "left_semi")

    name_hash = F.expr(
        f"nvl2(read_name, xxhash64({', '.join(READ_NAME_KEY)}), xxhash64(aln_id))"
    )
    keys, new_keys = (df.withColumn("name_hash", name_hash) for df in (keys, new_keys))
    hashed_keys = keys.select("aln_id", "name_hash", F.xxhash64(*END).alias("end_hash"))
    affected_reads = semi_join(
        hashed_keys, "end_hash", semi_join(hashed_keys, "name_hash", new_keys)
    )
    affected_reads = materialize(affected_reads.drop("end_hash"), "unsettled-reads")
    duplicate_ids = select_duplicate_ids(
        materialize(
            semi_join(keys, "name_hash", affected_reads).drop("name_hash"),
            "duplicate-keys",
        )
    )
    duplicate_flags = duplicate_ids.selectExpr("aln_id", "true AS is_duplicate")
    return (
        affected_reads.select("aln_id")
        .join(duplicate_flags, "aln_id", "left")
        .fillna({"is_duplicate": False})
    )
