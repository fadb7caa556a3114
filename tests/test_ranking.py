from __future__ import annotations

import random

import numpy as np
import pytest

from riskframe.frames import create_local_df
from riskframe.operators import ranking
from tests import brute_force

TEN_ROWS = list(
    zip(
        [0.9, 0.8, 0.8, 0.6, 0.4, 0.4, 0.3, 0.2, 0.1, 0.1],
        [1, 0, 1, 1, 0, 0, 1, 0, 0, 0],
    )
)

# Score distributions derived from a uniform `u`, each covering a different edge case for approximate sketches.
EDGE_CASE_SCORE_EXPRS = {
    "smooth": "u",
    "one_third_tied": "IF(u BETWEEN 0.5 AND 0.84, 0.6D, u)",
    "three_values": "double(floor(u * 3))",
    "crowded_with_outliers": "IF(u > 0.999, 1e300, 1 + u * 1e-9)",
}


def make_scores_df(spark, score_label_pairs):
    rows = [
        (applicant_id, *pair)
        for applicant_id, pair in enumerate(score_label_pairs, start=1)
    ]
    return create_local_df(
        spark, rows, "sk_id_curr bigint, score double, target bigint"
    )


def make_edge_case_scores_df(spark):
    uniform_df = spark.range(60_000).selectExpr("rand(1) AS u", "rand(2) AS luck")
    stack_args = ", ".join(
        f"'{name}', {score_expr}" for name, score_expr in EDGE_CASE_SCORE_EXPRS.items()
    )
    return uniform_df.selectExpr(
        "bigint(luck < u * u / 2) AS target", f"stack(4, {stack_args}) AS (kind, score)"
    )


def test_metrics_on_ten_rows_with_ties(spark):
    scores_df = make_scores_df(spark, TEN_ROWS)
    metrics = ranking.compute_ranking_metrics(ranking.thresholds(scores_df)).first()
    assert (metrics.auc, metrics.gini, metrics.ap) == pytest.approx(
        (0.8125, 0.625, 0.747024), abs=1e-6
    )
    assert (metrics.best.threshold, metrics.best.f1) == pytest.approx((0.6, 0.75))
    assert ranking.compute_capture_rate(ranking.review_order(scores_df)).first() == (
        10,
        3,
        2,
        50.0,
        0.8,
    )


@pytest.mark.parametrize("n_scores", [1, 7, 1000])
def test_metrics_match_brute_force_reference(spark, many_partitions, n_scores):
    rng = random.Random(n_scores)
    score_label_pairs = [
        (rng.randrange(n_scores) - 3.0, int(rng.random() < 0.2)) for _ in range(400)
    ]
    metrics = ranking.compute_model_metrics(
        make_scores_df(spark, score_label_pairs)
    ).first()
    assert metrics.auc == pytest.approx(brute_force.auc(score_label_pairs))
    assert metrics.ap == pytest.approx(brute_force.average_precision(score_label_pairs))
    assert metrics.best_threshold == brute_force.best_threshold(score_label_pairs)


@pytest.mark.parametrize("label", [0, 1])
def test_metrics_are_null_for_single_class(spark, label):
    metrics = ranking.compute_model_metrics(
        make_scores_df(spark, [(0.1, label), (0.7, label)])
    ).first()
    assert (
        metrics.n_rows,
        metrics.auc,
        metrics.gini,
        metrics.ap,
        metrics.best_threshold,
    ) == (2, *[None] * 4)


def test_roc_curve_drops_only_points_between_equal_steps(spark, many_partitions):
    score_label_pairs = [
        (10.0 - rank, label) for rank, label in enumerate([1, 1, 1, 0, 0, 0, 1])
    ]
    curve = sorted(
        ranking.roc_curve(
            ranking.thresholds(make_scores_df(spark, score_label_pairs))
        ).collect()
    )
    assert [(point.tp, point.fp) for point in curve] == [
        (0, 0),
        (1, 0),
        (3, 0),
        (3, 3),
        (4, 3),
    ]


def test_review_order_breaks_ties_by_descending_id(spark, many_partitions):
    score_label_pairs = [(0.5, int(i >= 90)) for i in range(100)]
    assert ranking.compute_capture_rate(
        ranking.review_order(make_scores_df(spark, score_label_pairs))
    ).first() == (100, 21, 10, 100.0, 0.5)


def test_approx_metrics_are_within_error_bounds(spark):
    scores_df = make_edge_case_scores_df(spark)
    group_cols = ["kind"]
    exact_by_kind = {
        row.kind: row
        for row in ranking.compute_ranking_metrics(
            ranking.thresholds(scores_df, group_cols), group_cols
        ).collect()
    }
    estimates = ranking.approx_ranking_metrics(scores_df, group_cols).collect()
    assert len(estimates) == len(EDGE_CASE_SCORE_EXPRS)
    for estimate in estimates:
        exact = exact_by_kind[estimate.kind]
        assert (estimate.n_positive, estimate.n_negative) == (
            exact.n_positive,
            exact.n_negative,
        )
        assert estimate.auc == pytest.approx(exact.auc, abs=0.001)
        assert estimate.ap == pytest.approx(exact.ap, abs=0.004)


def test_approx_review_cutoffs_are_within_tolerance_with_exact_counts(spark):
    scores_df = make_edge_case_scores_df(spark)
    scores_pdf = scores_df.toPandas()
    cutoffs = ranking.approx_review_cutoffs(scores_df, ["kind"]).collect()
    assert len(cutoffs) == 3 * len(EDGE_CASE_SCORE_EXPRS)
    for row in cutoffs:
        group = scores_pdf[scores_pdf.kind == row.kind]
        expected_count = len(group) * row.review_pct / 100
        tolerance = len(group) / 1000 + 1
        flagged = group[group.score >= row.cutoff_score]
        assert (row.n_rows, row.n_flagged, row.n_caught) == (
            len(group),
            len(flagged),
            flagged.target.sum(),
        )
        assert (
            np.sum(group.score > row.cutoff_score) <= expected_count + tolerance
            and len(flagged) >= expected_count - tolerance
        )
        assert flagged.score.min() == row.cutoff_score
