"""Ranking and calibration queries that evaluate the three external scores as predictors of default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import aggregate, with_sql_columns, fill_missing_groups
from riskframe.operators import calibration, ranking, splits
from riskframe.queries import inputs
from riskframe.schema import EXTERNAL_SCORE_COLS, KEY_COL

_BY = ("scorer",)


def _compute_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.thresholds(inputs.external_scores(spark, data_dir), _BY)


def _fill_missing_scorers(metrics_df: DataFrame) -> DataFrame:
    return fill_missing_groups(
        metrics_df, "scorer", EXTERNAL_SCORE_COLS, ["n_positive", "n_negative"]
    )


def roc_auc_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and Gini coefficient for each scorer."""
    metrics_df = ranking.compute_ranking_metrics(
        _compute_thresholds(spark, data_dir), _BY
    )
    return _fill_missing_scorers(
        metrics_df.select("scorer", "n_positive", "n_negative", "auc", "gini")
    )


def _add_missing_scorer_origins(
    curve_df: DataFrame, scores_df: DataFrame, **origin_exprs: str
) -> DataFrame:
    """Add the curve's starting point (n_flagged = 0) for each scorer that has no scores."""
    counts_df = aggregate(scores_df, _BY, n_flagged="count(*)")
    missing_scorers_df = fill_missing_groups(
        counts_df, "scorer", EXTERNAL_SCORE_COLS, ["n_flagged"]
    ).filter("n_flagged = 0")
    return curve_df.unionByName(
        with_sql_columns(missing_scorers_df, **origin_exprs), allowMissingColumns=True
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scorer's ROC curve, dropping redundant points."""
    scores_df = inputs.external_scores(spark, data_dir)
    return _add_missing_scorer_origins(
        ranking.roc_curve(ranking.thresholds(scores_df, _BY), _BY),
        scores_df,
        tp="0L",
        fp="0L",
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at every threshold."""
    scores_df = inputs.external_scores(spark, data_dir)
    curve_df = ranking.pr_curve(ranking.thresholds(scores_df, _BY), _BY)
    return _add_missing_scorer_origins(curve_df, scores_df, precision="1D", recall="0D")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and the default rate, which is the baseline for a random ranking."""
    metrics_df = ranking.compute_ranking_metrics(
        _compute_thresholds(spark, data_dir), _BY
    )
    return _fill_missing_scorers(
        metrics_df.select("scorer", "n_positive", "n_negative", "ap")
    ).selectExpr(
        "scorer",
        "n_positive + n_negative AS n_rows",
        "try_divide(n_positive, n_rows) AS base_rate",
        "ap",
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximizes F1 for each scorer."""
    return (
        ranking.compute_ranking_metrics(_compute_thresholds(spark, data_dir), _BY)
        .filter("n_positive > 0")
        .select("scorer", "best.*")
    )


def cap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative accuracy profile (CAP): the share of defaulters captured in descending risk order."""
    return ranking.cap_curve(
        ranking.review_order(inputs.external_scores(spark, data_dir), _BY), _BY
    )


def cap_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the perfect-model and random-model baselines for each CAP curve."""
    return ranking.cap_baselines(inputs.external_scores(spark, data_dir), _BY)


def capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of defaulters captured by reviewing the riskiest 20% of applicants."""
    return ranking.compute_capture_rate(
        ranking.review_order(inputs.external_scores(spark, data_dir), _BY), _BY
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC, Gini and average precision within a stated error bound, without sorting."""
    return _fill_missing_scorers(
        ranking.approx_ranking_metrics(inputs.external_scores(spark, data_dir), _BY)
    )


def approx_review_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cutoffs that send about 5%, 10% and 20% of applicants to review, and the defaulters captured."""
    return ranking.approx_review_cutoffs(inputs.external_scores(spark, data_dir), _BY)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression from score to observed default rate and return its blocks."""
    return calibration.isotonic_blocks(inputs.external_scores(spark, data_dir), _BY)


def calibrate_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert holdout scores to default probabilities using a calibration fitted on the training set."""
    applications_df = inputs.applications(spark, data_dir)
    split = splits.ordered_split(applications_df)
    blocks_df = calibration.isotonic_blocks(
        ranking.unpivot_external_scores(split.train(applications_df)), _BY
    )
    holdout_scores_df = ranking.unpivot_external_scores(
        split.holdout(applications_df)
    ).select("scorer", KEY_COL, "score")
    return calibration.calibrate(holdout_scores_df, blocks_df, _BY)
