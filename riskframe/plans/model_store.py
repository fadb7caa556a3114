"""Model registry: a workspace retains every run's model, and the latest is active unless it is rolled back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from riskframe.model.bundle import Bundle
from riskframe.operators import backtests
from riskframe.plans.workspace import Workspace
from riskframe.sources import bundles, runs, tables

logger = logging.getLogger(__name__)


def register_model(bundle: Bundle, holdout: DataFrame, workspace: Workspace) -> None:
    """Register and activate an externally trained model, recording its holdout metrics under the bundle's name."""
    spark = holdout.sparkSession
    [evaluation] = backtests.compute_bundle_metrics(
        backtests.score_with_bundles(holdout, [bundle]), [bundle]
    ).collect()
    runs.record_evaluation(spark, workspace.runs, evaluation)
    bundles.save_bundle(spark, bundle, workspace.bundle)


def roll_back(spark: SparkSession, workspace: Workspace, run_id: str) -> None:
    """Reactivate a stored run and restore its drift baseline. An unknown run id leaves the workspace unchanged."""
    manifest = bundles.read_manifest(spark, workspace.bundle, run_id)
    if version := manifest["baseline_version"]:
        tables.write_version(
            spark.read.parquet(f"{workspace.baseline}/{version}"), workspace.baseline
        )
    bundles.activate_bundle(spark, workspace.bundle, manifest)
    logger.info("Run %s is active again", run_id)
