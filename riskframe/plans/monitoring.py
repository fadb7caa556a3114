"""Drift monitoring jobs that compare logged requests with the model's training features."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from riskframe.frames import aggregate, with_sql_columns, create_single_row_df
from riskframe.functions.decisions import round_for_reporting
from riskframe.functions.sql_text import double, string
from riskframe.operators import drift, requests
from riskframe.operators.drift import DEFAULT_DRIFT_CONFIG, DriftConfig
from riskframe.operators.drift_periods import compute_period_statistics
from riskframe.operators.request_features import (
    DEFAULT_ALIGNMENT,
    FeatureAlignment,
    extract_raw_features,
)
from riskframe.session import materialize
from riskframe.sources import tables

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    "n_features_total bigint, n_features_drifted bigint, drift_share double, "
    "dataset_drift boolean, should_retrain boolean"
)


def write_baseline(
    train_df: DataFrame, feature_names: Sequence[str], path: str
) -> DataFrame:
    """Replace the drift baseline with the training features, preserving nulls and excluding the key and label."""
    return tables.store(train_df.select(*feature_names), path)


def baseline_values(baseline: DataFrame) -> DataFrame:
    return drift.unpivot_features(baseline, baseline.columns)


def extract_logged_values(
    request_log: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract the raw values of `features` from accepted requests, in long format."""
    return drift.unpivot_features(
        extract_raw_features(request_log, features, keep_cols), features, keep_cols
    )


def count_request_values(request_log: DataFrame, baseline: DataFrame) -> DataFrame:
    return drift.value_counts(
        baseline_values(baseline), extract_logged_values(request_log, baseline.columns)
    )


def compute_request_drift(
    request_log: DataFrame,
    baseline: DataFrame,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
    alignment: FeatureAlignment = DEFAULT_ALIGNMENT,
) -> DataFrame:
    """Run the applicable drift test on each request field and on any other feature supplied as a request extra."""
    features = baseline.columns
    raw_features = extract_raw_features(request_log, features, alignment=alignment)
    counts = drift.value_counts(
        baseline_values(baseline), drift.unpivot_features(raw_features, features)
    )
    request_fields = alignment.fields_among(features)
    return drift.drift_report(
        drift.compute_feature_drift(counts, features, request_fields, rules)
    )


def many_valued_tests(
    request_log: DataFrame,
    baseline: DataFrame,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Run the Wasserstein and Kolmogorov-Smirnov tests on every feature present in both samples."""
    statistics = drift.compute_drift_statistics(
        count_request_values(request_log, baseline)
    )
    return drift.run_high_cardinality_tests(
        statistics.filter(drift.PRESENT_IN_BOTH_SAMPLES), rules
    )


def few_valued_tests(
    request_log: DataFrame,
    baseline: DataFrame,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Run the Jensen-Shannon, chi-square and z-tests on every low-cardinality feature present in both samples.

    An initial scan of the stored baseline prunes high-cardinality features, so their values are never shuffled.
    """
    candidates = drift.find_low_cardinality_candidates(baseline_values(baseline), rules)
    statistics = drift.compute_low_cardinality_statistics(
        count_request_values(request_log, baseline.select(candidates)), rules
    )
    return drift.run_low_cardinality_tests(
        statistics.filter(drift.PRESENT_IN_BOTH_SAMPLES), rules
    )


def compute_request_histograms(
    request_log: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compute baseline and request histograms for every shared feature."""
    current = drift.unpivot_features(
        materialize(extract_raw_features(request_log, baseline.columns)),
        baseline.columns,
    )
    return drift.compute_drift_histograms(
        drift.union_baseline_and_current(baseline_values(baseline), current),
        requests.FIELD_NAMES,
    )


def write_drift_report(
    request_log: DataFrame,
    baseline: DataFrame,
    path: str,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Write the result of `compute_request_drift`, replacing the previous report."""
    return tables.store(compute_request_drift(request_log, baseline, rules), path)


def check_drift(
    request_log: DataFrame,
    baseline_path: str,
    report_path: str,
    retrain_share: float = DEFAULT_DRIFT_CONFIG.retrain_share,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Test the full log against the stored baseline, replace the per-feature report and return a one-row summary.

    If the log has fewer than `rules.min_logged` rows, no tests run and the status is `insufficient_data`.
    """
    spark = request_log.sparkSession
    schema = f"status string, n_logged bigint, {SUMMARY_SCHEMA}"
    n_logged = request_log.count()
    if n_logged < rules.min_logged:
        return create_single_row_df(
            spark, schema, status="insufficient_data", n_logged=n_logged
        )

    rules = replace(rules, retrain_share=retrain_share)
    report = write_drift_report(
        request_log, tables.read_latest(spark, baseline_path), report_path, rules
    )
    [summary] = drift.summarize_drift(report, rules=rules).collect()
    if summary.should_retrain:
        counts = summary.n_features_drifted, summary.n_features_total
        logger.warning("Retraining is advised: %d of %d features drifted", *counts)
    return create_single_row_df(
        spark, schema, status="ok", n_logged=n_logged, **summary.asDict()
    )


def compute_weekly_drift(
    request_log: DataFrame,
    baseline: DataFrame,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Test each week's requests against the full baseline to show when and in which features drift began.

    A week with too few requests produces a single row with `feature` set to 'all'.
    """
    join_keys = ["week_start", "feature"]
    log_with_week = with_sql_columns(
        request_log, week_start="trunc(to_date(requested_at), 'week')"
    )
    raw_features = materialize(
        extract_raw_features(log_with_week, baseline.columns, ["week_start"])
    )
    shared_exprs = ", ".join(
        (
            string(name)
            if name in requests.FIELD_NAMES
            else f"IF(count({name}) > 0, {string(name)}, NULL)"
        )
        for name in baseline.columns
    )
    weeks = aggregate(
        raw_features,
        ["week_start"],
        n_logged="count(*)",
        shared=f"array_compact(array({shared_exprs}))",
    )
    has_min_rows = f"n_logged >= {rules.min_logged}"
    week_features = with_sql_columns(
        weeks, feature=f"explode(IF({has_min_rows}, shared, array('all')))"
    ).drop("shared")

    current = drift.unpivot_features(raw_features, baseline.columns, ["week_start"])
    results = drift.evaluate_drift(
        compute_period_statistics(baseline_values(baseline), current, "week_start"),
        rules,
    )
    return week_features.join(results, join_keys, "left").selectExpr(
        *join_keys,
        "n_logged",
        f"IF({has_min_rows}, coalesce(test_name, 'none'), 'insufficient_data') AS test_name",
        "score",
        f"IF({has_min_rows}, coalesce(drifted, false), NULL) AS drifted",
    )


def scoring_status(request_log: DataFrame, threshold: float) -> DataFrame:
    """Return the number of predictions served and the active threshold."""
    return aggregate(
        request_log,
        [],
        status="'ok'",
        predictions_served="count(*)",
        threshold=round_for_reporting(double(threshold)),
    )
