"""Accuracy tests for the learned models and assembly caller on held-out data from the largest shared dataset."""

import numpy as np
import pandas as pd
import pytest

from readloom.operators import learning
from tests.running import submit_selected_queries

SITE_COLUMNS = ["contig", "pos", "alt_allele"]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return submit_selected_queries(request, spark, data_dir / "sf0.1")


@pytest.fixture
def rows(results, query):
    return results[query].result().to_pandas()


@pytest.fixture(scope="module")
def assays(data_dir):
    """Return the latest lab assay result for each site."""
    assays_df = pd.read_parquet(data_dir / "sf0.1" / "site_assays.parquet").dropna(
        subset="confirmed"
    )
    assays_df = assays_df.assign(
        alt_allele=assays_df["alt_allele"].str.upper(),
        confirmed=assays_df["confirmed"].astype(bool),
    )
    return assays_df.sort_values(["assayed_at", "assay_id"]).drop_duplicates(
        SITE_COLUMNS, keep="last"
    )


def compute_roc_auc(scores, labels):
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    assert min(positives.size, negatives.size) >= 30
    return np.mean((positives > negatives) + (positives == negatives) / 2)


@pytest.mark.parametrize("query", ["learned_call_filter"])
def test_learned_filter_meets_auc_threshold_on_held_out_calls(rows):
    held_out = rows[rows["is_held_out"]].dropna(subset="label")
    assert compute_roc_auc(held_out["score"], held_out["label"].astype(bool)) >= 0.92


@pytest.mark.parametrize("query", ["learned_call_tranches"])
def test_tranche_scores_meet_auc_threshold_on_novel_calls(rows, assays):
    novel_calls = rows[~rows["is_known"]].merge(assays, on=SITE_COLUMNS)
    assert compute_roc_auc(novel_calls["score"], novel_calls["confirmed"]) >= 0.85


def test_scores_default_to_half_with_single_class_training_data(spark):
    calls = spark.range(4).selectExpr("id > 0 AS label", "id > 0 AS is_training")
    assert {
        row.score
        for row in learning.score_by_logistic_regression(
            calls, calls["is_training"]
        ).collect()
    } == {0.5}
