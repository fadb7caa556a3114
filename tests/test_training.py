"""Tests for the training queries, covering holdout performance and persisted outputs."""

from __future__ import annotations

import pickle
from dataclasses import replace

import numpy as np
import pytest
from riskframe.operators import ranking
from riskframe.queries import features, inputs, training
from riskframe.sources import tables
from tests import brute_force


@pytest.fixture(scope="module")
def applicants(spark, medium_dir) -> list:
    return (
        features.flat_feature_table(spark, medium_dir).orderBy("sk_id_curr").collect()
    )


@pytest.fixture(scope="module")
def holdout(applicants) -> list:
    return applicants[len(applicants) * 4 // 5 :]


def min_acceptable_auc(rows: list) -> float:
    """Return the AUC of the mean external score, minus a tolerance because the data has few loan defaults."""
    return brute_force.auc([(-row.ext_source_mean, row.target) for row in rows]) - 0.12


def assert_auc_above_minimum(predictions: list, score_col: str, rows: list) -> None:
    assert [prediction.sk_id_curr for prediction in predictions] == [
        row.sk_id_curr for row in rows
    ]
    assert brute_force.auc(
        [
            (prediction[score_col], row.target)
            for prediction, row in zip(predictions, rows)
        ]
    ) > min_acceptable_auc(rows)


def test_boosted_trees_meet_external_score_baseline_with_400_defaults(spark, large_dir):
    predictions_df = training.train_boosted_trees(spark, large_dir).withColumnRenamed(
        "raw_probability", "score"
    )
    baseline_df = inputs.holdout_rows(spark, large_dir).selectExpr(
        "target", "-ext_source_mean AS score"
    )
    model_metrics, baseline_metrics = (
        ranking.compute_model_metrics(scores_df).first()
        for scores_df in (predictions_df, baseline_df)
    )
    assert model_metrics.n_defaults >= 400 and model_metrics.auc >= baseline_metrics.auc
