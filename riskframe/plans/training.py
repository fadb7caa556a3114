"""Training jobs that fit a model on a feature table and save its bundle, drift baseline and metrics."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import create_single_row_df
from riskframe.model.bundle import Bundle, Calibration, EnsembleMember
from riskframe.model.forest import Forest
from riskframe.model.growth import BoostingParams
from riskframe.operators import explaining, ranking, scoring, splits
from riskframe.operators.boosting import DEFAULT_PARAMS, fit_forest, fit_forests
from riskframe.operators.calibration import fit_calibration
from riskframe.operators.features import build_feature_matrix, feature_names
from riskframe.operators.folds import Folds, with_folds
from riskframe.plans.feature_table import rebuild_feature_table
from riskframe.plans.monitoring import write_baseline
from riskframe.plans.workspace import Workspace
from riskframe.session import run_concurrently, materialize
from riskframe.sources import bundles, runs, tables

logger = logging.getLogger(__name__)

# Cumulative row fractions, in ascending id order, at which the tree-fitting and calibration splits end.
DISJOINT_SPLIT_FRACTIONS = (0.64, 0.8)

_SUMMARY_SCHEMA = (
    "n_train bigint, n_holdout bigint, n_features bigint, scale_pos_weight double, cv_auc double, cv_ap double, "
    "holdout_auc double, gini double, ap double, threshold double"
)


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run: the saved bundle, its calibrated holdout scores and a one-row summary."""

    bundle: Bundle
    holdout_scores: DataFrame
    summary: DataFrame


def train(
    spark: SparkSession,
    location: str,
    workspace: Workspace,
    params: BoostingParams = DEFAULT_PARAMS,
) -> TrainingRun:
    """Rebuild the feature table from the source tables at `location`, then run `train_cross_fitted` on it."""
    return train_cross_fitted(
        rebuild_feature_table(spark, location, workspace.features), workspace, params
    )


def train_cross_fitted(
    table: DataFrame,
    workspace: Workspace,
    params: BoostingParams = DEFAULT_PARAMS,
    exclude: Iterable[str] = (),
    split_fn: Callable[[DataFrame], splits.Split] = splits.ordered_split,
) -> TrainingRun:
    """Cross-validate and fit on a stored feature table, then calibrate by cross-fitting on its holdout set.

    The forest fitted on the training set provides the explanations. Probabilities come from five additional models
    fitted and calibrated within the holdout set, so the holdout metrics are optimistically biased. Rely on `cv_auc`
    instead, or use `train_on_disjoint_splits`.
    """
    spark = table.sparkSession
    features = feature_names(table, exclude)
    split = split_fn(table)
    cv_folds, calibration_folds, class_balance, sampled_ids = run_concurrently(
        spark,
        partial(Folds.shuffled, table, split.is_train),
        partial(Folds.consecutive, table, split.is_holdout),
        splits.class_balance(split.train(table)).first,
        partial(splits.sample_ids, split.holdout(table)),
    )

    table_with_folds = with_folds(table, cv_folds, calibration_folds)
    subsets = [split.is_train, *cv_folds.subsets, *calibration_folds.subsets]
    final_forest, *fold_forests = fit_forests(
        table_with_folds, features, subsets, params, class_balance.scale_pos_weight
    )
    cv_forests = fold_forests[: cv_folds.n_folds]
    calibration_forests = fold_forests[cv_folds.n_folds :]

    uncalibrated = build_uncalibrated_bundle(final_forest, features)
    sample = splits.take_sample(table, sampled_ids)
    members, cv_metrics, _ = run_concurrently(
        spark,
        lambda: calibration_folds.members(table, features, calibration_forests),
        lambda: cv_folds.metrics(table, features, cv_forests).first(),
        lambda: tables.write_version(
            summarize_sample_attributions(sample, uncalibrated),
            workspace.report("attributions"),
        ),
    )
    calibrated = replace(uncalibrated, members=members or uncalibrated.members)
    scores = materialize(_predict_calibrated_scores(split.holdout(table), calibrated))
    holdout_metrics = ranking.compute_model_metrics(scores).first()
    bundle = _publish(
        calibrated, holdout_metrics.best_threshold, split.train(table), workspace
    )

    metrics = {
        "cv_auc": cv_metrics.mean_auc,
        "holdout_auc": holdout_metrics.auc,
        "gini": holdout_metrics.gini,
        "ap": holdout_metrics.ap,
    }
    runs.record_run(spark, workspace.runs, bundle.name, metrics)
    summary = create_single_row_df(
        spark,
        _SUMMARY_SCHEMA,
        n_train=class_balance.n_negative + class_balance.n_positive,
        n_holdout=holdout_metrics.n_rows,
        n_features=len(features),
        scale_pos_weight=class_balance.scale_pos_weight,
        cv_ap=cv_metrics.mean_ap,
        threshold=holdout_metrics.best_threshold,
        **metrics,
    )
    return TrainingRun(bundle, scores, summary)


def study(
    table: DataFrame,
    workspace: Workspace,
    params: BoostingParams = DEFAULT_PARAMS,
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Train on a random split and write the report tables for the ROC, CAP and feature importance charts."""
    spark = table.sparkSession
    run = train_cross_fitted(table, workspace, params, exclude, splits.random_split)
    scores = run.holdout_scores
    thresholds, ranked = run_concurrently(
        spark,
        partial(ranking.thresholds, scores),
        partial(ranking.review_order, scores),
    )
    reports = {
        "importances": explaining.compute_split_importance(
            *bundles.bundle_to_model_tables(spark, run.bundle)
        ),
        "roc_curve": ranking.roc_curve(thresholds),
        "cap_curve": ranking.cap_curve(ranked),
        "cap_baselines": ranking.cap_baselines(scores),
    }
    capture_rate, importances, *_ = run_concurrently(
        spark,
        ranking.compute_capture_rate(ranked).first,
        *(
            partial(tables.store, df, workspace.report(name))
            for name, df in reports.items()
        ),
    )
    summary = run.summary.drop("n_features", "scale_pos_weight")
    return create_single_row_df(
        spark,
        f"{summary.schema.toDDL()}, capture_pct double, top_features array<string>",
        **summary.first().asDict(),
        capture_pct=capture_rate.capture_pct if capture_rate else None,
        top_features=[
            row.feature
            for row in sorted(importances.select("rank_no", "feature").collect())
        ],
    )


def train_on_disjoint_splits(
    table: DataFrame,
    workspace: Workspace,
    params: BoostingParams = DEFAULT_PARAMS,
    exclude: Iterable[str] = (),
) -> tuple[Bundle, splits.Split]:
    """Fit the forest on the oldest rows of a stored feature table, and the calibration and threshold on the next split.

    Saves the bundle and its drift baseline. No data from the returned split's holdout set leaks into either.
    """
    features = feature_names(table, exclude)
    fit_split, split = splits.make_ordered_splits(table, DISJOINT_SPLIT_FRACTIONS)
    uncalibrated = build_uncalibrated_bundle(
        fit_forest(table, features, fit_split.is_train, params), features
    )

    calibration_df = split.train(fit_split.holdout(table))
    calibration = fit_calibration(
        _predict_calibrated_scores(calibration_df, uncalibrated)
    )
    calibrated = replace(
        uncalibrated, members=(EnsembleMember(uncalibrated.explainer, calibration),)
    )
    metrics = ranking.compute_ranking_metrics(
        ranking.thresholds(_predict_calibrated_scores(calibration_df, calibrated))
    )
    threshold = metrics.select("best.threshold").first().threshold
    return _publish(calibrated, threshold, split.train(table), workspace), split


def build_uncalibrated_bundle(forest: Forest, features: Iterable[str]) -> Bundle:
    """Wrap a forest in a uniquely named bundle with identity calibration, for saving, scoring and explaining."""
    return Bundle(
        f"run-{uuid.uuid4().hex[:12]}",
        tuple(features),
        (EnsembleMember(forest, Calibration.identity()),),
        forest,
    )


def summarize_sample_attributions(sample: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the top features by mean absolute attribution over the sampled rows."""
    attributions = explaining.with_attributions(
        scoring.with_feature_vector(sample, bundle.feature_names), bundle
    )
    summary = explaining.summarize_attributions(attributions, bundle.feature_names)
    return summary.selectExpr(
        "rank_no", "feature", "mean_abs_attribution", "n_rows AS n_sampled"
    )


def _predict_calibrated_scores(df: DataFrame, bundle: Bundle) -> DataFrame:
    return (
        build_feature_matrix(df, bundle.feature_names)
        .withColumn("score", scoring.probability(bundle))
        .drop("features")
    )


def _publish(
    bundle: Bundle, threshold: float | None, train_df: DataFrame, workspace: Workspace
) -> Bundle:
    """Replace the workspace's baseline and bundle. Runs after fitting, so a failed fit leaves the old ones active."""
    if threshold is not None:
        bundle = replace(bundle, threshold=threshold)
    write_baseline(train_df, bundle.feature_names, workspace.baseline)
    spark = train_df.sparkSession
    baseline_version = tables.get_latest_folder(spark, workspace.baseline).rsplit(
        "/", 1
    )[1]
    bundles.save_bundle(spark, bundle, workspace.bundle, baseline_version)
    logger.info("Saved bundle %s with threshold %.4f", bundle.name, bundle.threshold)
    return bundle
