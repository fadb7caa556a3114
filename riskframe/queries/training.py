"""Queries that train, validate, calibrate and explain new models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import DEFAULT_POLICY
from riskframe.functions.sql_text import double
from riskframe.model.bundle import Bundle
from riskframe.model.forest import Forest
from riskframe.model.growth import BoostingParams
from riskframe.operators import explaining, features, scoring, splits
from riskframe.operators.boosting import DEFAULT_PARAMS, fit_forest, fit_forests
from riskframe.operators.folds import Folds
from riskframe.plans import lifecycle, training
from riskframe.plans.feature_table import rebuild_feature_table
from riskframe.plans.workspace import Workspace
from riskframe.queries import inputs
from riskframe.queries.features import feature_table_upsert
from riskframe.schema import KEY_COL, LABEL_COL
from riskframe.session import materialize, make_scratch_path
from riskframe.sources import bundles, tables


def _fit_on_training_rows(
    spark: SparkSession, data_dir: str, params: BoostingParams
) -> tuple[Bundle, DataFrame]:
    """Fit a model on the training set and return its uncalibrated bundle and the holdout feature matrix."""
    features_df, split = inputs.split_feature_table(spark, data_dir)
    features_df, feature_names = materialize(features_df), features.feature_names(
        features_df
    )
    bundle = training.build_uncalibrated_bundle(
        fit_forest(features_df, feature_names, split.is_train, params), feature_names
    )
    return bundle, features.build_feature_matrix(
        split.holdout(features_df), feature_names
    )


def _fit_per_fold(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams,
    make_folds: Callable[[DataFrame, splits.Split], Folds],
) -> tuple[DataFrame, list[str], Folds, list[Forest]]:
    """Fit one model per held-out fold, each using the class weight of the full training set."""
    features_df, split = inputs.split_feature_table(spark, data_dir)
    features_df, feature_names = materialize(features_df), features.feature_names(
        features_df
    )
    folds = make_folds(features_df, split)
    pos_weight = splits.class_balance(split.train(features_df)).first().scale_pos_weight
    return (
        features_df,
        feature_names,
        folds,
        fit_forests(
            folds.label(features_df), feature_names, folds.subsets, params, pos_weight
        ),
    )


def train_default_model(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Run the full training pipeline and report its sizes, evaluation metrics and threshold."""
    return training.train(
        spark, data_dir, Workspace.scratch(spark, "training"), params
    ).summary


def train_random_split_study(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Run the analyst's study on a random split and report metrics, capture rate and the ten most used features."""
    workspace = Workspace.scratch(spark, "study")
    return training.study(
        rebuild_feature_table(spark, data_dir, workspace.features), workspace, params
    )


def train_boosted_trees(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit class-weighted boosted trees on the training set and return uncalibrated holdout probabilities."""
    bundle, holdout_df = _fit_on_training_rows(spark, data_dir, params)
    return scoring.predict(holdout_df, bundle).select(
        KEY_COL, LABEL_COL, "raw_probability"
    )


def explain_fitted_model(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Fit and save a model, then return additive feature attributions for every holdout application."""
    bundle, holdout_df = _fit_on_training_rows(spark, data_dir, params)
    bundles.save_bundle(spark, bundle, make_scratch_path(spark, "bundle"))
    attributions_df = explaining.with_attributions(
        scoring.predict(holdout_df, bundle), bundle
    )
    base_value = double(bundle.explainer.expected_margin)
    return attributions_df.selectExpr(
        KEY_COL, "margin", f"{base_value} AS base_value", "attributions"
    )


def cross_validate_model(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return per-fold and mean ROC AUC and average precision over five stratified folds of the training set."""
    features_df, feature_names, folds, forests = _fit_per_fold(
        spark, data_dir, params, lambda df, split: Folds.shuffled(df, split.is_train)
    )
    return folds.metrics(features_df, feature_names, forests)


def cross_fitted_calibration(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return each holdout application's probabilities from five calibrated ensemble members, and their mean."""
    features_df, feature_names, folds, forests = _fit_per_fold(
        spark,
        data_dir,
        params,
        lambda df, split: Folds.consecutive(df, split.is_holdout),
    )
    probabilities_col = scoring.member_probabilities(
        folds.members(features_df, feature_names, forests), len(feature_names)
    )
    scored_df = scoring.with_feature_vector(
        folds.label(features_df), feature_names
    ).withColumn("member_probabilities", probabilities_col)
    mean_sql = "aggregate(member_probabilities, 0D, (total, p) -> total + p) / size(member_probabilities)"
    return scored_df.selectExpr(
        KEY_COL, LABEL_COL, "fold", "member_probabilities", f"{mean_sql} AS probability"
    )


def train_disjoint_calibration(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return holdout probabilities and decisions. Training, calibration and holdout are disjoint to avoid leakage."""
    workspace = Workspace.scratch(spark, "training")
    features_df = rebuild_feature_table(spark, data_dir, workspace.features)
    bundle, split = training.train_on_disjoint_splits(features_df, workspace, params)
    return scoring.predict(
        features.build_feature_matrix(split.holdout(features_df), bundle.feature_names),
        bundle,
    ).selectExpr(
        KEY_COL,
        LABEL_COL,
        "raw_probability",
        "probability",
        f"{double(bundle.threshold)} AS threshold",
        f"{DEFAULT_POLICY.decision('probability', bundle.threshold)} AS decision",
    )


def retrain_on_drift(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_PARAMS
) -> DataFrame:
    """Retrain on the latest applications if the drift check recommends it, and compare with the live model."""
    log_df, baseline_path, merged_df, live_bundle = inputs.load_concurrently(
        spark,
        data_dir,
        inputs.stored_log,
        inputs.baseline_path,
        feature_table_upsert,
        inputs.live_bundle,
    )
    workspace = Workspace.scratch(spark, "challenger")
    latest_df = tables.write_snapshot(merged_df, workspace.features)
    return lifecycle.retrain_on_drift(
        log_df, baseline_path, latest_df, live_bundle, workspace, params
    )
