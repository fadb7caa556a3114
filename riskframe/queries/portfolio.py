"""Queries that apply stored models to stored applications: scoring, explanations and backtests."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import with_sql_columns, create_local_df
from riskframe.functions.decisions import DEFAULT_POLICY
from riskframe.functions.sql_text import string
from riskframe.model.bundle import Bundle
from riskframe.operators import backtests, explaining, replays, scoring
from riskframe.plans import model_store, training
from riskframe.plans.feature_table import load_feature_table
from riskframe.plans.workspace import Workspace
from riskframe.queries import inputs
from riskframe.schema import KEY_COL
from riskframe.session import run_concurrently, materialize, make_scratch_path
from riskframe.sources import bundles, runs


def _load_vectors_and_live_bundle(
    spark: SparkSession, data_dir: str, load_rows=load_feature_table
) -> tuple[DataFrame, Bundle]:
    features_df, live_bundle = inputs.load_concurrently(
        spark, data_dir, load_rows, inputs.live_bundle
    )
    return (
        scoring.with_feature_vector(features_df, live_bundle.feature_names),
        live_bundle,
    )


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's log-odds, raw probability and calibrated probability for each application."""
    return scoring.predict(*_load_vectors_and_live_bundle(spark, data_dir)).select(
        KEY_COL, "margin", "raw_probability", "probability"
    )


def portfolio_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's decision, risk tier and credit limit factor for each application."""
    decisions_df = scoring.decide(*_load_vectors_and_live_bundle(spark, data_dir))
    return decisions_df.select(
        KEY_COL, "probability", "decision", "risk_tier", "credit_limit_factor"
    )


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Shapley value, in log-odds, for each application and feature."""
    vectors_df, live_bundle = _load_vectors_and_live_bundle(spark, data_dir)
    return explaining.unpivot_attributions(
        explaining.with_attributions(vectors_df, live_bundle),
        live_bundle.feature_names,
        [KEY_COL],
    )


def top_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five risk factors for each application's score."""
    explained_df = explaining.with_reasons(
        *_load_vectors_and_live_bundle(spark, data_dir)
    )
    reasons_df = explained_df.selectExpr(
        KEY_COL, "posexplode_outer(top_risk_factors) AS (place, reason)"
    )
    return reasons_df.selectExpr(KEY_COL, "place + 1L AS rank_no", "reason.*")


def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live model's top 15 features by attribution magnitude over the full holdout set."""
    vectors_df, live_bundle = _load_vectors_and_live_bundle(
        spark, data_dir, inputs.holdout_rows
    )
    summary_df = explaining.summarize_attributions(
        explaining.with_attributions(vectors_df, live_bundle), live_bundle.feature_names
    )
    return summary_df.drop("n_rows")


def attribution_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the live model's attributions for low, high and missing feature values across all applications."""
    vectors_df, live_bundle = _load_vectors_and_live_bundle(spark, data_dir)
    return explaining.summarize_attributions_by_value(
        explaining.with_attributions(vectors_df, live_bundle), live_bundle.feature_names
    )


def sampled_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 15 features by attribution magnitude from a sample of 500 holdout applications."""
    return training.summarize_sample_attributions(
        *inputs.load_concurrently(
            spark, data_dir, inputs.holdout_sample, inputs.live_bundle
        )
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored model's top ten features by share of tree splits."""
    return explaining.compute_split_importance(
        *bundles.read_model_tables(spark, data_dir)
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ROC AUC, Gini, average precision, best threshold and capture rate for each stored model."""
    return backtests.evaluate_bundles(
        *inputs.load_concurrently(
            spark, data_dir, inputs.holdout_rows, bundles.read_bundles
        )
    )


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a run table with one evaluation per stored model, recording the live run twice to simulate a retry."""
    holdout_df, stored_bundles = inputs.load_concurrently(
        spark, data_dir, inputs.holdout_rows, bundles.read_bundles
    )
    evaluations = backtests.compute_bundle_metrics(
        backtests.score_with_bundles(holdout_df, stored_bundles), stored_bundles
    ).collect()
    path = make_scratch_path(spark, "runs")
    for run in [
        *evaluations,
        *(run for run in evaluations if run.model_name == inputs.LIVE_MODEL_NAME),
    ]:
        runs.record_evaluation(spark, path, run)
    return runs.read_runs(spark, path)


def model_bundle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload each model bundle, then return its holdout probabilities and decisions."""

    def save_and_reload(bundle: Bundle) -> Bundle:
        bundle_dir = make_scratch_path(spark, "bundle")
        bundles.save_bundle(spark, bundle, bundle_dir)
        return bundles.load_bundle(spark, bundle_dir)

    holdout_df, *reloaded_bundles = run_concurrently(
        spark,
        lambda: materialize(inputs.holdout_rows(spark, data_dir)),
        *(
            partial(save_and_reload, bundle)
            for bundle in bundles.read_bundles(spark, data_dir)
        ),
    )
    decision_dfs = (
        with_sql_columns(
            scoring.score_feature_table(holdout_df, bundle),
            model_name=string(bundle.name),
        )
        for bundle in reloaded_bundles
    )
    return reduce(DataFrame.union, decision_dfs).select(
        "model_name", KEY_COL, "probability", "decision"
    )


def _evaluate_active_run(holdout_df: DataFrame, workspace: Workspace) -> tuple:
    """Return the active run's metadata, read only from the model store, and its model's holdout metrics."""
    spark = holdout_df.sparkSession
    bundle = bundles.load_bundle(spark, workspace.bundle)
    runs_df = runs.read_runs(spark, workspace.runs)
    recorded_auc_expr = f"max(metric_value) FILTER (WHERE run_id = {string(bundle.name)} AND metric = 'holdout_auc')"
    scored_df = materialize(backtests.score_with_bundles(holdout_df, [bundle]))
    (n_runs, recorded_auc), metrics, n_declined = run_concurrently(
        spark,
        runs_df.selectExpr("count(DISTINCT run_id)", recorded_auc_expr).first,
        lambda: backtests.compute_bundle_metrics(scored_df, [bundle]).first(),
        scored_df.filter(
            f"{DEFAULT_POLICY.decision('score', bundle.threshold)} = 'DECLINE'"
        ).count,
    )
    model_metadata = (
        len(bundle.explainer.roots),
        len(bundle.feature_names),
        bundle.threshold,
    )
    return (
        bundle.name,
        n_runs,
        *model_metadata,
        recorded_auc,
        metrics.holdout_auc,
        metrics.ap,
        n_declined,
    )


def model_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the retired model, then the live one, then roll back, reporting the active run after each stage."""
    workspace = Workspace.scratch(spark, "model-store")
    holdout_df = materialize(inputs.holdout_rows(spark, data_dir))
    stages = []
    for bundle in bundles.read_bundles(
        spark, data_dir, [inputs.RETIRED_MODEL_NAME, inputs.LIVE_MODEL_NAME]
    ):
        model_store.register_model(bundle, holdout_df, workspace)
        stages.append(_evaluate_active_run(holdout_df, workspace))
    model_store.roll_back(spark, workspace, inputs.RETIRED_MODEL_NAME)
    stages.append(_evaluate_active_run(holdout_df, workspace))
    return create_local_df(
        spark,
        ((stage_no, *stage) for stage_no, stage in enumerate(stages, start=1)),
        "stage_no bigint, run_id string, n_runs bigint, n_trees bigint, n_features bigint, threshold double, "
        "recorded_auc double, holdout_auc double, ap double, n_declined bigint",
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's ranking and calibration metrics per applicant segment of the holdout set."""
    return backtests.compute_segment_metrics(
        scoring.decide(
            *_load_vectors_and_live_bundle(spark, data_dir, inputs.holdout_rows)
        )
    )


def boosting_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's holdout metrics by number of trees."""
    return backtests.boosting_stage_metrics(
        *inputs.load_concurrently(
            spark, data_dir, inputs.holdout_rows, inputs.live_bundle
        )
    )


def calibration_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed holdout default rates, before and after calibration."""
    return backtests.compute_calibration_curve(
        scoring.predict(
            *_load_vectors_and_live_bundle(spark, data_dir, inputs.holdout_rows)
        )
    )


def decision_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the decision rules on the holdout set."""
    return backtests.summarize_decision_outcomes(
        scoring.decide(
            *_load_vectors_and_live_bundle(spark, data_dir, inputs.holdout_rows)
        )
    )


def serving_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit training-serving skew by scoring each application both from the feature table and as a request."""
    return replays.audit_serving_skew(
        *inputs.load_concurrently(
            spark, data_dir, load_feature_table, inputs.live_bundle
        )
    )
