"""Queries for train/holdout splits, cross-validation folds and the training baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import features, profiles, splits
from riskframe.operators.folds import Folds
from riskframe.queries import inputs
from riskframe.schema import KEY_COL, LABEL_COL


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.applications(spark, data_dir).select(KEY_COL, LABEL_COL)


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number applications by id (a proxy for time) and assign the first 80% to training, the rest to holdout."""
    return splits.assign_ordered_split(_load_labels(spark, data_dir))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split with exactly 80% training and 20% holdout rows."""
    labels_df = _load_labels(spark, data_dir)
    return splits.random_split(labels_df).label(labels_df)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to five shuffled folds, stratified by label."""
    labels_df = _load_labels(spark, data_dir)
    return Folds.shuffled(labels_df, splits.ordered_split(labels_df).is_train).label(
        labels_df
    )


def explanation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature vectors for a reproducible sample of 500 holdout applications."""
    sample_df = inputs.holdout_sample(spark, data_dir)
    vector_sql = features.feature_vector_sql(
        features.feature_names(sample_df, exclude=["sample_no"])
    )
    return sample_df.selectExpr("sample_no", KEY_COL, f"{vector_sql} AS features")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class counts, default rate and positive class weight of the training set."""
    labels_df = _load_labels(spark, data_dir)
    return splits.class_balance(splits.ordered_split(labels_df).train(labels_df))


def baseline_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training features as the drift baseline and read them back."""
    return inputs.stored_baseline(spark, data_dir)


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing count, range, standard deviation and class means of each training feature."""
    train_df = inputs.training_rows(spark, data_dir)
    return profiles.profile_features(train_df, features.feature_names(train_df))


def approx_baseline_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the baseline as 99 approximate percentiles per feature, small enough to ship with a model."""
    baseline_df = inputs.baseline(spark, data_dir)
    return profiles.approx_percentiles(baseline_df, baseline_df.columns)
