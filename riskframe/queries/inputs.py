"""Input loaders shared by the queries."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from riskframe.model.bundle import Bundle
from riskframe.operators import features, ranking, requests, splits
from riskframe.plans.feature_table import load_feature_table
from riskframe.plans.monitoring import write_baseline
from riskframe.session import run_concurrently, materialize, make_scratch_path
from riskframe.sources import bundles, tables

LIVE_MODEL_NAME = "live"
RETIRED_MODEL_NAME = "retired"


def load_concurrently(
    spark: SparkSession, data_dir: str, *loaders: Callable[[SparkSession, str], Any]
) -> list[Any]:
    """Run the loaders concurrently and return their results in order."""
    return run_concurrently(
        spark, *(partial(loader, spark, data_dir) for loader in loaders)
    )


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "application_train")


def external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.unpivot_external_scores(applications(spark, data_dir))


def split_feature_table(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, splits.Split]:
    """Return the feature table and its ordered train/holdout split, which depends only on the application IDs."""
    features_df, split = run_concurrently(
        spark,
        lambda: load_feature_table(spark, data_dir),
        lambda: splits.ordered_split(applications(spark, data_dir)),
    )
    return features_df, split


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df, split = split_feature_table(spark, data_dir)
    return split.train(features_df)


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df, split = split_feature_table(spark, data_dir)
    return split.holdout(features_df)


def holdout_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df, split = split_feature_table(spark, data_dir)
    return splits.take_sample(
        features_df, splits.sample_ids(split.holdout(applications(spark, data_dir)))
    )


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = training_rows(spark, data_dir)
    return train_df.select(*features.feature_names(train_df))


def stored_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline to a scratch path as the training job would, and return the stored data."""
    baseline_df = baseline(spark, data_dir)
    return write_baseline(
        baseline_df, baseline_df.columns, make_scratch_path(spark, "baseline")
    )


def baseline_path(spark: SparkSession, data_dir: str) -> str:
    """Write the baseline like `stored_baseline`, but return its path for jobs that take a location."""
    baseline_df = baseline(spark, data_dir)
    path = make_scratch_path(spark, "baseline")
    write_baseline(baseline_df, baseline_df.columns, path)
    return path


def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "score_requests")


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(
        requests.deduplicate_requests(raw_requests(spark, data_dir))
    )


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.accepted(validated_requests(spark, data_dir))


def stored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the accepted requests so that a job reading them several times parses them only once."""
    return materialize(accepted_requests(spark, data_dir))


def live_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    return bundles.read_bundle(spark, data_dir, LIVE_MODEL_NAME)


def live_settings(spark: SparkSession, data_dir: str) -> Row:
    return bundles.read_bundle_settings(spark, data_dir, LIVE_MODEL_NAME)
