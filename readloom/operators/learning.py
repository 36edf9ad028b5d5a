"""Statistical models for predicting base error probabilities and scoring variant calls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readloom.operators.ordering import with_row_numbers
from readloom.operators.recalibration import COVARIATES
from readloom.operators.skew import lookup
from readloom.storage import materialize

TRANCHES = (90, 99)

# Log odds are clipped to this magnitude so that no probability is exactly 0 or 1.
_MAX_LOG_ODDS = 25
# Cycles are capped because the error rate only grows with the cycle over the length of a short read.
_MAX_CYCLE = 250
_CYCLES_PER_BIN = 10
# Pseudocount added to a category's observed and expected mismatches, shrinking rare categories' effects toward zero.
_PRIOR_MISMATCHES = 5

# Features of the base error model, as SQL expressions over the observation count columns.
BASE_FEATURES = {
    "lane": "coalesce(read_group_effect, 0)",
    "neighbour": "coalesce(context_effect, 0)",
    "stated": "quality / 10",
    "stated_curve": "pow((quality - 25) / 10, 2)",
    "progress": f"least(abs(read_cycle), {_MAX_CYCLE}) / 100",
    "progress_curve": f"pow(least(abs(read_cycle), {_MAX_CYCLE}) / 100 - 0.5D, 2)",
    "second_read": "double(read_cycle < 0)",
}

# Site-level features for scoring calls, as SQL expressions over the annotated SNP call columns.
SITE_FEATURES = {
    "allele_shortfall": "greatest(0.5 - alt_share, 0)",
    "allele_imbalance": "greatest(0.5 - alt_share, 0) * sqrt(least(read_depth, 100))",
    "weakness": "ln(1 + 20 / qual_by_depth)",
    "strand_odds": "strand_odds",
    "strand_skew": "least(alt_strand_skew, 6)",
    "site_mapq": "rms_mapq",
    "allele_mapq": "alt_mapq",
    "allele_quality": "alt_quality",
    "irregular_excess": "greatest(alt_irregular_share - irregular_share, 0)",
    "irregular_share": "irregular_share",
}


def _with_features(df: DataFrame, features: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in features.items()})


def _weighted_sum(weights: np.ndarray, exprs: Iterable[str]) -> str:
    return " + ".join(
        f"{weight!r}D * ({expr})" for weight, expr in zip(weights.tolist(), exprs)
    )


def _fit_probability(
    training_df: DataFrame, features: dict[str, str], **model_params
) -> Column | None:
    """Fit a logistic regression on ``label`` and return its probability expression, or None unless both labels occur."""
    if not training_df.selectExpr("min(label) < max(label)").first()[0]:
        return None
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(**model_params).fit(
        assembler.transform(_with_features(training_df, features))
    )
    log_odds = f"{model.intercept!r}D + {_weighted_sum(model.coefficients.toArray(), features.values())}"
    return F.expr(
        f"1 / (1 + exp(-greatest(-{_MAX_LOG_ODDS}, least({log_odds}, {_MAX_LOG_ODDS}))))"
    )


def predict_base_errors(training_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Add ``error_prob`` to ``inference_df`` using a logistic model fitted to the observation counts ``training_df``.

    Cycles are binned and the counts serve as sample weights, so the cost of fitting does not depend on the number
    of bases. Falls back to the reported quality unless the training data has both matches and mismatches.
    """
    reported_error_prob = "pow(10, -quality / 10)"
    bin_midpoint = f"(least(abs(read_cycle), {_MAX_CYCLE}) div {_CYCLES_PER_BIN} + 0.5D) * {_CYCLES_PER_BIN}"
    binned_counts = (
        training_df.withColumn(
            "read_cycle", F.expr(f"sign(read_cycle) * {bin_midpoint}")
        )
        .groupBy(*COVARIATES)
        .agg(
            F.expr("sum(observations) AS observations"),
            F.expr("sum(mismatches) AS mismatches"),
        )
    )
    binned_counts = materialize(binned_counts, "training")

    def with_category_effects(counts: DataFrame) -> DataFrame:
        """Target-encode each category as the log ratio of observed mismatches to those expected from its qualities."""
        mismatch_ratio = f"(sum(mismatches) + {_PRIOR_MISMATCHES}) / (sum(observations * {reported_error_prob}) + {_PRIOR_MISMATCHES})"
        for category in ("read_group", "context"):
            effects = binned_counts.groupBy(category).agg(
                F.expr(f"ln({mismatch_ratio}) AS {category}_effect")
            )
            counts = lookup(counts, effects, [category], "left", null_safe=True)
        return counts

    outcomes = binned_counts.selectExpr(
        "*",
        "stack(2, 1D, mismatches, 0D, observations - mismatches) AS (label, weight)",
    )
    error_prob = _fit_probability(
        with_category_effects(outcomes.filter("weight > 0")),
        BASE_FEATURES,
        weightCol="weight",
        regParam=1e-5,
        maxIter=25,
    )
    error_prob = F.expr(reported_error_prob) if error_prob is None else error_prob
    return with_category_effects(inference_df).select(
        *inference_df.columns, error_prob.alias("error_prob")
    )


def score_by_logistic_regression(
    annotated_calls: DataFrame, is_training: Column
) -> DataFrame:
    """Add ``score``, the probability that a call is a true variant, learned from the training rows' ``label``."""
    training_df = (
        annotated_calls.filter(is_training)
        .dropna(subset="label")
        .withColumn("label", F.col("label").cast("double"))
    )
    score = _fit_probability(training_df, SITE_FEATURES, regParam=0.01, maxIter=25)
    return annotated_calls.withColumn("score", F.lit(0.5) if score is None else score)


def score_by_mahalanobis_distance(
    annotated_calls: DataFrame, is_positive_example: Column, shrinkage: float = 0.1
) -> DataFrame:
    """Add ``score``, the negative Mahalanobis distance of each call from the positive examples.

    Each feature's variance is inflated by the fraction ``shrinkage`` to stabilize correlations in small samples.
    """
    features_df = _with_features(annotated_calls, SITE_FEATURES)
    moments = _mean_and_covariance(
        features_df.filter(is_positive_example), list(SITE_FEATURES)
    )
    if moments is None:
        return annotated_calls.withColumn("score", F.lit(0.0))

    means, covariance = moments
    covariance += np.diag(shrinkage * np.diag(covariance) + 1e-6)
    deviations = [f"{name} - {mean!r}D" for name, mean in zip(SITE_FEATURES, means)]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    squared_terms = [
        f"pow({_weighted_sum(row[: i + 1], deviations)}, 2)"
        for i, row in enumerate(whitening)
    ]
    return features_df.selectExpr(
        *annotated_calls.columns, f"-sqrt({' + '.join(squared_terms)}) AS score"
    )


def _mean_and_covariance(
    df: DataFrame, columns: list[str]
) -> tuple[list[float], np.ndarray] | None:
    """Compute the column means and covariance matrix in a single aggregation. Return None if ``df`` is empty."""
    count, means, mean_products = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({column})' for column in columns)})",
        f"array({', '.join(f'avg({a} * {b})' for a, b in combinations_with_replacement(columns, 2))})",
    ).first()
    if not count:
        return None
    products = np.zeros((len(columns), len(columns)))
    products[np.triu_indices(len(columns))] = mean_products
    return means, products + np.triu(products, 1).T - np.outer(means, means)


def with_tranches(
    scored_calls: DataFrame,
    is_positive_example: Column,
    sensitivities: Sequence[int] = TRANCHES,
) -> DataFrame:
    """Add ``tranche``: the first of the ascending ``sensitivities`` whose score threshold a call meets, or 100 if none.

    The threshold for a sensitivity of N is the lowest score among the top N percent of the positive examples.
    """
    examples = scored_calls.filter(is_positive_example).select("score", "contig", "pos")
    ranked, example_count = with_row_numbers(
        examples, [F.desc("score"), "contig", "pos"], "place"
    )
    cutoff_ranks = {
        percent: (example_count * percent - 1) // 100 for percent in sensitivities
    }
    thresholds = dict(
        ranked.filter(F.col("place").isin(*cutoff_ranks.values()))
        .select("place", "score")
        .collect()
    )
    tranche = F.lit(100)
    for percent, rank in reversed(cutoff_ranks.items()):
        tranche = F.when(
            F.col("score") >= thresholds.get(rank, float("-inf")), percent
        ).otherwise(tranche)
    return scored_calls.withColumn("tranche", tranche)
