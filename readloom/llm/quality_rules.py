"""Quality rules with thresholds learned from the corpus per language and source, using only built-in functions.

Document metrics are computed row by row and aggregated into logarithmic histograms (Masson et al., "DDSketch").
These estimate each quantile within 1% and merge by adding counts, so the thresholds are deterministic across
partitionings and retries. Thresholds are interquartile range (IQR) fences rather than fixed percentiles, so a group
of good documents has none filtered out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from readloom.llm.documents import repartition_small_input
from readloom.llm.spans import bind_once
from readloom.operators.skew import lookup, salted_lookup
from readloom.storage import materialize

RELATIVE_ERROR = 0.01
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_MIN_VALUE = 1e-4
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as a ratio of metrics. ``least_spread`` is the minimum IQR for low-variance groups."""

    name: str
    ratio: str
    least_spread: float
    may_be_low: bool = True


SIGNALS = (
    Signal("word_length", "word_chars / n_words", 0.6, may_be_low=False),
    Signal("symbols", "n_symbols / n_words", 0.03),
    Signal("capitals", "n_capitals / word_chars", 0.06),
    Signal("duplicate_lines", "n_dup_lines / n_lines", 0.1),
    Signal("repeated_words", "n_repeat_words / n_words", 0.1),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    trigrams = F.transform(
        F.slice(words, 1, n_trigrams),
        lambda word, i: F.struct(
            F.concat_ws(" ", word, words[i + 1], words[i + 2]).alias("text"),
            i.alias("at"),
        ),
    )

    def find_duplicate_positions(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_text = F.get(sorted_trigrams, i - 1)["text"]
            next_text = F.get(sorted_trigrams, i + 1)["text"]
            return (trigram["text"] == prev_text) | (trigram["text"] == next_text)

        return F.filter(sorted_trigrams, is_duplicate)["at"]

    covered = F.transform(
        bind_once(F.sort_array(trigrams), find_duplicate_positions),
        lambda i: F.array(i, i + 1, i + 2),
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def measure(
    docs: DataFrame, min_words: int = 50, max_repeated_percent: int = 50
) -> DataFrame:
    """Compute text metrics for each row of ``docs`` (doc_id, text, lang, source), treating null text as empty.

    ``base_failed`` flags texts that are too short or too repetitive for their ratios to be meaningful.
    """
    text = F.coalesce("text", F.lit(""))

    def compute_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        metric_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metric_exprs.items())
        )

    words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    metrics = F.inline(
        F.transform(
            F.array(F.struct(words.alias("words"), lines.alias("lines"))),
            compute_metrics,
        )
    )
    fail_expr = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeated_percent} * n_words"
    group_cols = (F.col(name).cast("string") for name in ("lang", "source"))
    return (
        repartition_small_input(docs)
        .select("doc_id", *group_cols, metrics)
        .withColumn("base_failed", F.expr(fail_expr))
    )


def build_sketch(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch (lang, source, signal, bucket, documents). Union sketches to merge several batches."""
    stack_args = ", ".join(f"'{signal.name}', {signal.ratio}" for signal in SIGNALS)
    bucket = F.expr(f"ceil(log({_GROWTH}d, greatest(value, {_MIN_VALUE}d))) AS bucket")
    return (
        metrics.filter("NOT base_failed")
        .selectExpr(
            "lang", "source", f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)"
        )
        .groupBy("lang", "source", "signal", bucket)
        .agg(F.count("*").alias("documents"))
    )


def _compute_outlier_limits(sketches: DataFrame, width: float) -> DataFrame:
    """Return (level, lang, source, documents, limits) for each group (level 0), each language (1) and the corpus (3)."""
    keys = ["level", "lang", "source"]
    grouping_sets = [
        [*group_cols, "signal", "bucket"]
        for group_cols in (["lang", "source"], ["lang"], [])
    ]
    merged = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr("2 * grouping(lang) + grouping(source) AS level"),
        F.sum("documents").alias("weight"),
    )
    sketch_window = Window.partitionBy(*keys, "signal")
    cdf = F.sum("weight").over(sketch_window.orderBy("bucket")) / F.sum("weight").over(
        sketch_window
    )
    bucket_value = f"2 * pow({_GROWTH}d, bucket) / {_GROWTH + 1}d"
    quartiles = (
        merged.withColumn("share", cdf)
        .groupBy(*keys, "signal")
        .agg(
            F.sum("weight").alias("documents"),
            F.expr(f"min({bucket_value}) FILTER (WHERE share >= 0.25) AS lower"),
            F.expr(f"min({bucket_value}) FILTER (WHERE share >= 0.75) AS upper"),
        )
    )

    def build_limits(signal: Signal) -> Column:
        margin = width * F.greatest(F.expr("upper - lower"), F.lit(signal.least_spread))
        bounds = {
            "low": F.lit(0.0) if signal.may_be_low else F.col("lower") - margin,
            "high": F.col("upper") + margin,
        }
        is_signal = F.col("signal") == signal.name
        return F.struct(
            *(
                F.max(F.when(is_signal, bound)).alias(name)
                for name, bound in bounds.items()
            )
        ).alias(signal.name)

    all_limits = F.struct(*map(build_limits, SIGNALS)).alias("limits")
    return quartiles.groupBy(*keys).agg(
        F.max("documents").alias("documents"), all_limits
    )


def thresholds(
    sketches: DataFrame, width: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Return (lang, source, limits), with each signal's limits set ``width`` IQRs beyond its quartiles.

    A group with fewer than ``min_documents`` falls back to the merged sketch of its language, or to that of the corpus
    if the language is also too small. A null language or source is treated as a regular grouping value.
    """
    limits = materialize(_compute_outlier_limits(sketches, width), "fences")
    reliable_limits = F.when(F.col("documents") >= min_documents, F.col("limits"))
    group_limits = limits.filter("level = 0").select(
        "lang", "source", reliable_limits.alias("of_group")
    )
    language_limits = limits.filter("level = 1").select(
        "lang", reliable_limits.alias("of_language")
    )
    corpus_limits = limits.filter("level = 3").select("limits").scalar()
    joined = lookup(group_limits, language_limits, ["lang"], null_safe=True)
    return joined.select(
        "lang",
        "source",
        F.coalesce("of_group", "of_language", corpus_limits).alias("limits"),
    )


def flag_outliers(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``outliers`` (signals outside their group's limits) and ``kept``. Groups without limits have no outliers."""
    join_key = F.expr("to_json(array(lang, source)) AS lang_and_source")
    keyed_metrics = metrics.select("*", join_key)
    keyed_limits = materialize(limits.select(join_key, "limits"), "limits")
    outlier_exprs = ", ".join(
        f"if({signal.ratio} NOT BETWEEN limits.{signal.name}.low AND limits.{signal.name}.high, '{signal.name}', NULL)"
        for signal in SIGNALS
    )
    return (
        salted_lookup(
            keyed_metrics,
            keyed_limits,
            keyed_metrics.select("lang_and_source"),
            "doc_id",
            "left",
        )
        .select(
            *metrics.columns,
            F.expr(
                f"if(base_failed, array(), array_compact(array({outlier_exprs}))) AS outliers"
            ),
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(outliers) = 0"))
    )


def apply_quality_rules(
    docs: DataFrame, width: float = 3.0, min_documents: int = 100
) -> DataFrame:
    """Compute metrics, learn the limits from all rows and flag outliers. Texts are read once and never joined.

    Each input row produces one output row, including duplicates and rows with null ids. Empty and null texts fail the
    base rules. Limits are inclusive. Other columns are ignored, and empty input produces empty output.
    """
    metrics = materialize(measure(docs), "measures")
    return flag_outliers(
        metrics, thresholds(build_sketch(metrics), width, min_documents)
    )
