"""Queries that detect data drift between scoring requests and the model's training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import drift, drift_cells, features
from riskframe.operators.drift import DEFAULT_DRIFT_CONFIG
from riskframe.operators.request_features import FeatureAlignment
from riskframe.operators.requests import FIELD_NAMES
from riskframe.plans import monitoring
from riskframe.queries import inputs
from riskframe.session import make_scratch_path


def _load_log_and_baseline(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return inputs.load_concurrently(
        spark, data_dir, inputs.accepted_requests, inputs.baseline
    )


def _load_log_and_stored_baseline(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return inputs.load_concurrently(
        spark, data_dir, inputs.accepted_requests, inputs.stored_baseline
    )


def drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitoring job and report whether retraining is recommended."""
    request_log, baseline_path = inputs.load_concurrently(
        spark, data_dir, inputs.stored_log, inputs.baseline_path
    )
    return monitoring.check_drift(
        request_log, baseline_path, make_scratch_path(spark, "drift-report")
    )


def drift_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline and request counts for each shared feature and value."""
    counts = monitoring.count_request_values(*_load_log_and_baseline(spark, data_dir))
    return drift.rank_value_counts(counts, FIELD_NAMES)


def drift_test_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the drift test for each shared feature based on baseline size and cardinality."""
    request_log, baseline = _load_log_and_baseline(spark, data_dir)
    return drift.select_drift_tests(
        monitoring.count_request_values(request_log, baseline),
        baseline.columns,
        FIELD_NAMES,
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Wasserstein distance, normalized by the baseline standard deviation."""
    return monitoring.many_valued_tests(
        *_load_log_and_baseline(spark, data_dir)
    ).selectExpr(
        "feature",
        "distance",
        "ref_std",
        "wasserstein_score AS score",
        "wasserstein_drifted AS drifted",
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for low-cardinality features."""
    return monitoring.few_valued_tests(
        *_load_log_and_stored_baseline(spark, data_dir)
    ).selectExpr(
        "feature",
        "n_distinct",
        "jensen_shannon_score AS score",
        "jensen_shannon_drifted AS drifted",
    )


def _build_test_result_exprs(test_name: str) -> list[str]:
    return [
        f"{test_name}_statistic AS statistic",
        f"{test_name}_score AS p_value",
        f"{test_name}_drifted AS drifted",
    ]


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on high-cardinality features."""
    results = monitoring.many_valued_tests(*_load_log_and_baseline(spark, data_dir))
    is_high_cardinality = f"n_distinct > {DEFAULT_DRIFT_CONFIG.max_few_values}"
    return results.filter(is_high_cardinality).selectExpr(
        "feature", "n_ref", "n_cur", *_build_test_result_exprs("ks")
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chi-square test against the baseline proportions for features with three to five distinct values."""
    results = monitoring.few_valued_tests(
        *_load_log_and_stored_baseline(spark, data_dir)
    )
    return results.filter("n_distinct > 2").selectExpr(
        "feature", "n_distinct", *_build_test_result_exprs("chi_square")
    )


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pooled two-proportion z-test on binary features."""
    results = monitoring.few_valued_tests(
        *_load_log_and_stored_baseline(spark, data_dir)
    )
    return results.filter("n_distinct <= 2").selectExpr(
        "feature", "ref_share", "cur_share", *_build_test_result_exprs("z_test")
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each shared feature's test, score and drift flag, with the size and mean of both samples."""
    return monitoring.write_drift_report(
        *_load_log_and_baseline(spark, data_dir),
        make_scratch_path(spark, "drift-report"),
    )


def drift_case_sensitive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drift report with case-sensitive name matching, which leaves seven request fields unmonitored."""
    return monitoring.compute_request_drift(
        *_load_log_and_baseline(spark, data_dir),
        alignment=FeatureAlignment(case_sensitive=True),
    )


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline and request histograms over ten common bins to show where each shared feature shifted."""
    return monitoring.compute_request_histograms(
        *_load_log_and_stored_baseline(spark, data_dir)
    )


def drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each week's requests against the baseline to find when and in which features drift began."""
    return monitoring.compute_weekly_drift(*_load_log_and_baseline(spark, data_dir))


def train_holdout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift for all features between the training set and the later holdout set."""
    table, split = inputs.split_feature_table(spark, data_dir)
    feature_names = features.feature_names(table)
    results = drift.compute_feature_drift(
        drift.count_values_by_split(table, feature_names, split.is_train),
        feature_names,
        feature_names,
    )
    return results.select("feature", "n_ref", "n_cur", "test_name", "score", "drifted")


def approx_drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each feature's Wasserstein score with an error bound, for frequent checks of very large logs."""
    request_log, baseline = _load_log_and_stored_baseline(spark, data_dir)
    logged_values = monitoring.extract_logged_values(request_log, baseline.columns)
    return drift_cells.approx_wasserstein(
        monitoring.baseline_values(baseline), logged_values
    )
