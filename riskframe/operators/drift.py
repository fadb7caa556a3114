"""Exact drift tests that compare each feature's current distribution with the training baseline.

Both samples are first aggregated to counts per distinct value, so map-side partial aggregation absorbs the skew from
frequently repeated values. Every test statistic is then computed from those counts and their cumulative sums.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.frames import aggregate, with_sql_columns, fill_missing_groups
from riskframe.functions import distributions
from riskframe.functions.numbers import is_finite
from riskframe.functions.sql_text import (
    double,
    quote_identifier,
    string,
    string_literal_list,
)
from riskframe.operators.ordering import running_totals

P_VALUE_DECIMALS = 6
DRIFT_TESTS = ("wasserstein", "jensen_shannon", "ks", "chi_square", "z_test")
PRESENT_IN_BOTH_SAMPLES = "n_ref > 0 AND n_cur > 0"

_SAMPLE_SIZE_AGGREGATES = {
    "n_ref": "sum(n_ref)",
    "n_cur": "sum(n_cur)",
    "n_distinct": "count(*)",
}
_EFFECTIVE_SAMPLE_SIZE_SQL = "try_divide(double(n_ref) * n_cur, n_ref + n_cur)"


@dataclass(frozen=True)
class DriftConfig:
    """Thresholds for selecting drift tests and evaluating their results.

    Small baselines use p-values. Large ones use distance metrics, since any shift would be statistically significant.
    """

    max_small_baseline: int = 1000
    max_few_values: int = 5
    distance_threshold: float = 0.1
    significance: float = 0.05
    min_std: float = 0.001
    dataset_drift_share: float = 0.5
    retrain_share: float = 0.25
    min_logged: int = 100

    def __post_init__(self) -> None:
        if self.max_few_values > distributions.MAX_DEGREES_OF_FREEDOM + 1:
            raise ValueError(
                f"The chi-square test takes at most {distributions.MAX_DEGREES_OF_FREEDOM + 1} values"
            )


DEFAULT_DRIFT_CONFIG = DriftConfig()


def unpivot_features(
    table: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of `features` into (feature, feature_value) rows. Adding 0 normalizes -0 to 0."""
    values_sql = ", ".join(
        f"double({quote_identifier(name)}) + 0D" for name in features
    )
    exploded_df = table.selectExpr(
        *keep_cols,
        f"posexplode(CAST(array({values_sql}) AS array<double>)) AS (_place, feature_value)",
    )
    feature_sql = f"string(array({string_literal_list(features)})[_place]) AS feature"
    return exploded_df.filter(is_finite("feature_value")).selectExpr(
        *keep_cols, feature_sql, "feature_value"
    )


def tag_baseline(values_df: DataFrame) -> DataFrame:
    """Tag each row from `unpivot_features` as one baseline observation (`n_ref` = 1, `n_cur` = 0)."""
    return values_df.selectExpr("*", "1L AS n_ref", "0L AS n_cur")


def tag_current(values_df: DataFrame) -> DataFrame:
    return values_df.selectExpr("*", "0L AS n_ref", "1L AS n_cur")


def union_baseline_and_current(
    baseline_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    return tag_baseline(baseline_df).unionByName(tag_current(current_df))


def _sum_value_counts(tagged_df: DataFrame) -> DataFrame:
    return aggregate(
        tagged_df, ["feature", "feature_value"], n_ref="sum(n_ref)", n_cur="sum(n_cur)"
    )


def value_counts(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Count the unpivoted baseline and current rows per feature and value, as `n_ref` and `n_cur`."""
    return _sum_value_counts(union_baseline_and_current(baseline_df, current_df))


def count_values_by_split(
    table: DataFrame, features: Sequence[str], baseline_condition: str
) -> DataFrame:
    """Compute `value_counts` in a single scan of a table that a SQL condition splits into baseline and current rows."""
    values_df = unpivot_features(
        with_sql_columns(table, _is_baseline=baseline_condition),
        features,
        ["_is_baseline"],
    )
    return _sum_value_counts(
        with_sql_columns(
            values_df, n_ref="bigint(_is_baseline)", n_cur="bigint(NOT _is_baseline)"
        )
    )


def is_shared_feature_sql(
    required_features: Collection[str], current_count_col: str = "n_cur"
) -> str:
    """Return a SQL predicate for the features to compare: those with current values or required in every request."""
    return f"({current_count_col} > 0 OR feature IN ({string_literal_list(required_features) or 'NULL'}))"


def rank_value_counts(
    counts_df: DataFrame, required_features: Collection[str]
) -> DataFrame:
    """Return the `value_counts` of the shared features, with a 1-based rank `value_no` in ascending value order."""
    ranked_df = running_totals(
        with_sql_columns(counts_df, one="1L"),
        ["feature"],
        ["feature_value"],
        ["one", "n_cur"],
    )
    shared_df = ranked_df.filter(
        is_shared_feature_sql(required_features, "n_cur_total")
    )
    return shared_df.selectExpr(
        "feature", "one_so_far AS value_no", "feature_value", "n_ref", "n_cur"
    )


def with_proportions(counts_df: DataFrame) -> DataFrame:
    """Add each row's proportion of the baseline (`p`) and of the current sample (`q`), given both sample totals."""
    return with_sql_columns(
        counts_df,
        p="try_divide(n_ref, n_ref_total)",
        q="try_divide(n_cur, n_cur_total)",
    )


def with_cdf_differences(cumulative_df: DataFrame) -> DataFrame:
    """Add the proportions and `gap`, the baseline CDF minus the current CDF at each row, from cumulative counts."""
    cdf_diff_sql = (
        "try_divide(n_ref_so_far, n_ref_total) - try_divide(n_cur_so_far, n_cur_total)"
    )
    return with_sql_columns(with_proportions(cumulative_df), gap=cdf_diff_sql)


def build_proportion_aggregates(value_col: str) -> dict[str, str]:
    """Return the aggregate expressions over `with_proportions` output that the low-cardinality tests need."""
    divergence_sql = (
        "IF(p > 0, p * ln(2 * p / (p + q)), 0) + IF(q > 0, q * ln(2 * q / (p + q)), 0)"
    )
    return {
        **_SAMPLE_SIZE_AGGREGATES,
        "jensen_shannon_score": f"sqrt(greatest(sum({divergence_sql}) / 2, 0))",
        "chi_square_statistic": "IF(min(n_ref) = 0, NULL, sum(n_cur_total * try_divide(power(q - p, 2), p)))",
        "ref_share": f"max_by(p, {value_col})",
        "cur_share": f"max_by(q, {value_col})",
    }


def compute_drift_statistics(
    counts_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `value_counts` into the statistics for every drift test, per feature."""
    keys = [*group_cols, "feature"]
    order_cols = ["feature_value"]
    weighted_df = with_sql_columns(counts_df, ref_sum="n_ref * feature_value")
    cumulative_df = running_totals(
        weighted_df,
        keys,
        order_cols,
        ["n_ref", "n_cur", "ref_sum"],
        look_ahead=order_cols,
    )
    deviation_sql = "feature_value - try_divide(ref_sum_total, n_ref_total)"
    return aggregate(
        with_cdf_differences(cumulative_df),
        keys,
        **build_proportion_aggregates("feature_value"),
        ref_mean="try_divide(sum(ref_sum), sum(n_ref))",
        cur_mean="try_divide(sum(n_cur * feature_value), sum(n_cur))",
        ref_std=f"sqrt(sum(p * power({deviation_sql}, 2)) FILTER (WHERE p > 0))",
        ks_statistic="max(abs(gap))",
        distance="coalesce(sum(abs(gap) * (feature_value_next - feature_value)), 0)",
    )


def find_low_cardinality_candidates(
    values_df: DataFrame, rules: DriftConfig = DEFAULT_DRIFT_CONFIG
) -> list[str]:
    """Return the features that may be low-cardinality, based on the unpivoted values of one sample.

    The approximate distinct count may underestimate, but it never doubles a small count, so no low-cardinality
    feature is missed.
    """
    cardinality_df = aggregate(
        values_df, ["feature"], n_distinct="approx_count_distinct(feature_value, 0.1)"
    )
    return sorted(
        row.feature
        for row in cardinality_df.filter(
            f"n_distinct <= {2 * rules.max_few_values}"
        ).collect()
    )


def compute_low_cardinality_statistics(
    counts_df: DataFrame, rules: DriftConfig = DEFAULT_DRIFT_CONFIG
) -> DataFrame:
    """Compute proportion statistics for the low-cardinality features in `value_counts`, avoiding a full sort."""
    # One extra value is enough to detect high cardinality. Spark applies this limit in each task before the shuffle.
    ranked_df = with_sql_columns(
        counts_df,
        value_no="row_number() OVER (PARTITION BY feature ORDER BY feature_value)",
    )
    totals_df = with_sql_columns(
        ranked_df.filter(f"value_no <= {rules.max_few_values + 1}"),
        n_ref_total="sum(n_ref) OVER (PARTITION BY feature)",
        n_cur_total="sum(n_cur) OVER (PARTITION BY feature)",
    )
    stats_df = aggregate(
        with_proportions(totals_df),
        ["feature"],
        **build_proportion_aggregates("feature_value"),
    )
    return stats_df.filter(f"n_distinct <= {rules.max_few_values}")


def run_low_cardinality_tests(
    stats_df: DataFrame, rules: DriftConfig = DEFAULT_DRIFT_CONFIG
) -> DataFrame:
    """Add `<test>_score` and `<test>_drifted` for the proportion-based tests: Jensen-Shannon, chi-square and z-test."""
    pooled_sql = "try_divide(ref_share * n_ref + cur_share * n_cur, n_ref + n_cur)"
    z_score_sql = f"try_divide(ref_share - cur_share, sqrt(try_divide({pooled_sql} * (1 - {pooled_sql}), {_EFFECTIVE_SAMPLE_SIZE_SQL})))"
    chi_square_p_sql = distributions.chi_square_sf(
        "chi_square_statistic", "n_distinct - 1"
    )
    p_values_df = with_sql_columns(
        with_sql_columns(
            stats_df, z_test_statistic=f"IF(n_distinct = 1, 0D, {z_score_sql})"
        ),
        chi_square_p=f"IF(chi_square_statistic IS NULL, 0D, {chi_square_p_sql})",
        z_test_p=distributions.normal_two_sided_p_value("z_test_statistic"),
    )
    return with_sql_columns(
        p_values_df,
        jensen_shannon_drifted=f"jensen_shannon_score >= {double(rules.distance_threshold)}",
        chi_square_score=f"bround(chi_square_p, {P_VALUE_DECIMALS})",
        chi_square_drifted=f"chi_square_p < {double(rules.significance)}",
        z_test_score=f"bround(z_test_p, {P_VALUE_DECIMALS})",
        z_test_drifted=f"z_test_p < {double(rules.significance)}",
    )


def run_high_cardinality_tests(
    stats_df: DataFrame, rules: DriftConfig = DEFAULT_DRIFT_CONFIG
) -> DataFrame:
    """Add `<test>_score` and `<test>_drifted` for the CDF-based tests: Wasserstein and Kolmogorov-Smirnov."""
    scores_df = with_sql_columns(
        stats_df,
        wasserstein_score=f"distance / greatest(ref_std, {double(rules.min_std)})",
        ks_p=distributions.kolmogorov_sf(
            f"ks_statistic * sqrt({_EFFECTIVE_SAMPLE_SIZE_SQL})"
        ),
    )
    return with_sql_columns(
        scores_df,
        wasserstein_drifted=f"wasserstein_score >= {double(rules.distance_threshold)}",
        ks_score=f"bround(ks_p, {P_VALUE_DECIMALS})",
        ks_drifted=f"ks_p <= {double(rules.significance)}",
    )


def with_test_name(
    sample_sizes_df: DataFrame, rules: DriftConfig = DEFAULT_DRIFT_CONFIG
) -> DataFrame:
    """Add `test_name`, selected by the baseline size and the number of distinct values."""
    is_high_cardinality_sql = f"n_distinct > {rules.max_few_values}"
    test_name_sql = f"""CASE
        WHEN n_ref = 0 OR n_cur = 0 THEN 'none'
        WHEN n_ref > {rules.max_small_baseline} THEN IF({is_high_cardinality_sql}, 'wasserstein', 'jensen_shannon')
        WHEN {is_high_cardinality_sql} THEN 'ks'
        ELSE IF(n_distinct > 2, 'chi_square', 'z_test')
    END"""
    return with_sql_columns(sample_sizes_df, test_name=test_name_sql)


def evaluate_drift(
    stats_df: DataFrame, rules: DriftConfig = DEFAULT_DRIFT_CONFIG
) -> DataFrame:
    """Add the selected `test_name` with its `score` and `drifted` flag."""

    def selected_test_sql(suffix: str) -> str:
        return f"CASE test_name {' '.join(f'WHEN {string(test)} THEN {test}_{suffix}' for test in DRIFT_TESTS)} END"

    results_df = run_low_cardinality_tests(
        run_high_cardinality_tests(with_test_name(stats_df, rules), rules), rules
    )
    return with_sql_columns(
        results_df,
        score=selected_test_sql("score"),
        drifted=f"coalesce({selected_test_sql('drifted')}, false)",
    )


def _align_to_shared_features(
    stats_df: DataFrame, features: Sequence[str], required_features: Collection[str]
) -> DataFrame:
    """Filter to the shared features, adding a row for any that has no values in either sample."""
    return fill_missing_groups(
        stats_df, "feature", features, list(_SAMPLE_SIZE_AGGREGATES)
    ).filter(is_shared_feature_sql(required_features))


def select_drift_tests(
    counts_df: DataFrame,
    features: Sequence[str],
    required_features: Collection[str],
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Return the sample sizes, distinct count and selected test for each shared feature in `value_counts`."""
    return with_test_name(
        _align_to_shared_features(
            aggregate(counts_df, ["feature"], **_SAMPLE_SIZE_AGGREGATES),
            features,
            required_features,
        ),
        rules,
    )


def compute_feature_drift(
    counts_df: DataFrame,
    features: Sequence[str],
    required_features: Collection[str],
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Evaluate drift for each shared feature in `value_counts`."""
    return evaluate_drift(
        _align_to_shared_features(
            compute_drift_statistics(counts_df), features, required_features
        ),
        rules,
    )


def drift_report(results_df: DataFrame) -> DataFrame:
    return results_df.select(
        "feature",
        "test_name",
        "n_ref",
        "n_cur",
        "ref_mean",
        "cur_mean",
        "score",
        "drifted",
    )


def summarize_drift(
    report_df: DataFrame,
    group_cols: Sequence[str] = (),
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Compute the share of drifted features and whether it reaches the dataset drift and retraining thresholds."""
    drift_share_sql = "try_divide(count_if(drifted), count(*))"
    return aggregate(
        report_df,
        group_cols,
        n_features_total="count(*)",
        n_features_drifted="count_if(drifted)",
        drift_share=f"bround({drift_share_sql}, 3)",
        dataset_drift=f"{drift_share_sql} >= {double(rules.dataset_drift_share)}",
        should_retrain=f"{drift_share_sql} >= {double(rules.retrain_share)}",
    )


def compute_drift_histograms(
    counts_df: DataFrame, required_features: Collection[str], n_bins: int = 10
) -> DataFrame:
    """Compute baseline and current histograms per shared feature on common equal-width bins, including empty bins.

    Accepts the output of `union_baseline_and_current` or `value_counts`. The input is scanned twice and only the
    aggregated bins are shuffled.
    """
    ranges_df = aggregate(
        counts_df,
        ["feature"],
        low="min(feature_value)",
        high="max(feature_value)",
        total="sum(n_cur)",
    )
    # Safe to broadcast: one row per feature.
    joined_df = counts_df.join(
        F.broadcast(
            ranges_df.filter(is_shared_feature_sql(required_features, "total"))
        ),
        "feature",
    )
    bin_no_sql = f"IF(high = low, 0, least(floor({n_bins} * (feature_value - low) / (high - low)), {n_bins - 1}))"
    keys = ["feature", "low", "high"]
    bin_counts_df = aggregate(
        with_sql_columns(joined_df, bin_no=bin_no_sql),
        [*keys, "bin_no"],
        n_ref="sum(n_ref)",
        n_cur="sum(n_cur)",
    )
    per_feature_df = aggregate(
        bin_counts_df,
        keys,
        bins="map_from_entries(collect_list((bin_no, (n_ref, n_cur))))",
    )
    return with_sql_columns(
        per_feature_df,
        bin_no=f"explode(sequence(0L, IF(high = low, 0L, {n_bins - 1}L)))",
    ).selectExpr(
        "feature",
        "bin_no",
        f"low + bin_no * (high - low) / {n_bins} AS bin_low",
        *(
            f"coalesce(bins[bin_no].{count_col}, 0) AS {count_col}"
            for count_col in ("n_ref", "n_cur")
        ),
    )
