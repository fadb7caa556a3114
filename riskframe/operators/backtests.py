"""Backtests of model bundles and the lending policy on applications with known outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.frames import aggregate, with_sql_columns, fill_missing_groups
from riskframe.functions.sql_text import string, string_literal_list
from riskframe.model.bundle import Bundle
from riskframe.operators import ranking, scoring
from riskframe.operators.features import feature_vector_sql
from riskframe.schema import KEY_COL, LABEL_COL
from riskframe.session import run_concurrently, materialize

SEGMENT_FEATURES = (
    "is_cash_loan",
    "education_encoded",
    "region_rating_client",
    "is_unemployed",
    "ext_source_nulls",
)


def score_with_bundles(table: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Return one row per application and bundle (`model_name`) with its calibrated `score`, in a single table scan."""
    scores = F.array(
        *(
            scoring.probability(bundle, feature_vector_sql(bundle.feature_names))
            for bundle in bundles
        )
    )
    return table.select(
        KEY_COL, LABEL_COL, F.posexplode(scores).alias("place", "score")
    ).selectExpr(
        f"array({string_literal_list(bundle.name for bundle in bundles)})[place] AS model_name",
        KEY_COL,
        LABEL_COL,
        "score",
    )


def compute_bundle_metrics(
    scored_df: DataFrame, bundles: Sequence[Bundle]
) -> DataFrame:
    """Compute ROC AUC, Gini, average precision and the best-F1 threshold per bundle from `score_with_bundles` output."""
    metrics_df = (
        ranking.compute_model_metrics(scored_df, ["model_name"])
        .withColumnRenamed("auc", "holdout_auc")
        .drop("mean_score")
    )
    return fill_missing_groups(
        metrics_df,
        "model_name",
        [bundle.name for bundle in bundles],
        ["n_rows", "n_defaults"],
    )


def evaluate_bundles(table: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Return each bundle's `compute_bundle_metrics` output and capture rate on a feature table's labelled rows."""
    group_cols = ["model_name"]
    scored_df = materialize(score_with_bundles(table, bundles))
    metrics_df, ranked_df = run_concurrently(
        table.sparkSession,
        lambda: compute_bundle_metrics(scored_df, bundles),
        lambda: ranking.review_order(scored_df, group_cols),
    )
    joined_df = metrics_df.join(
        ranking.compute_capture_rate(ranked_df, group_cols).select(
            *group_cols, "capture_pct"
        ),
        group_cols,
        "left",
    )
    return with_sql_columns(
        joined_df, capture_pct="IF(holdout_auc IS NULL, NULL, capture_pct)"
    )


def compute_segment_metrics(
    decisions_df: DataFrame, features: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """Compute ranking and calibration metrics of `probability` for each value of the low-cardinality `features`."""
    group_cols = ["feature", "segment"]
    stack_args = ", ".join(
        f"{string(name)}, coalesce(string({name}), 'missing')" for name in features
    )
    scored_df = decisions_df.selectExpr(
        LABEL_COL,
        "probability AS score",
        f"stack({len(features)}, {stack_args}) AS (feature, segment)",
    )
    return ranking.compute_model_metrics(scored_df, group_cols).selectExpr(
        *group_cols,
        "n_rows",
        "n_defaults / n_rows AS default_rate",
        "mean_score AS mean_probability",
        "auc",
        "ap",
    )


def boosting_stage_metrics(
    table: DataFrame, bundle: Bundle, step: int = 25
) -> DataFrame:
    """Compute ROC AUC and average precision of the uncalibrated forest after every `step` trees and the last tree."""
    forest = bundle.explainer
    n_trees = len(bundle.explainer.roots)
    stages = [*range(step, n_trees, step), n_trees]
    margins = scoring.staged_margins(
        forest,
        len(bundle.feature_names),
        stages,
        feature_vector_sql(bundle.feature_names),
    )
    scored_df = table.select(
        LABEL_COL, F.posexplode_outer(margins).alias("place", "score")
    )
    staged_df = with_sql_columns(
        scored_df, n_trees=f"least((place + 1L) * {step}, {n_trees})"
    )
    return fill_missing_groups(
        ranking.compute_model_metrics(staged_df, ["n_trees"]), "n_trees", stages
    ).select("n_trees", "auc", "ap")


def compute_calibration_curve(predictions_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed default rates per probability bin, before and after calibration."""
    unpivoted_df = predictions_df.selectExpr(
        LABEL_COL,
        "stack(2, 'raw', raw_probability, 'calibrated', probability) AS (kind, p)",
    )
    return aggregate(
        with_sql_columns(
            unpivoted_df, bin_no=f"least(floor({n_bins} * p), {n_bins - 1})"
        ),
        ["kind", "bin_no"],
        n_rows="count(*)",
        n_defaults=f"count_if({LABEL_COL} = 1)",
        mean_probability="avg(p)",
        default_rate=f"avg({LABEL_COL})",
        brier=f"avg(power(p - {LABEL_COL}, 2))",
    )


def summarize_decision_outcomes(decisions_df: DataFrame) -> DataFrame:
    """Aggregate application volume, observed defaults and credit exposure by decision and risk tier."""
    return aggregate(
        with_sql_columns(decisions_df, credit="coalesce(amt_credit, 0D)"),
        ["decision", "risk_tier"],
        n_rows="count(*)",
        n_defaults=f"count_if({LABEL_COL} = 1)",
        default_rate=f"avg({LABEL_COL})",
        mean_probability="avg(probability)",
        credit_asked="sum(credit)",
        credit_defaulted=f"sum(IF({LABEL_COL} = 1, credit, 0D))",
        credit_limit="sum(credit * credit_limit_factor)",
    )
