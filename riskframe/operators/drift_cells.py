"""Approximate drift statistics with error bounds, from mergeable summaries whose size does not grow with the data.

Values are assigned to bins (the `cell` column) of equal width on the asinh(z) scale, where z is the z-score relative
to the baseline, so bins are narrow near the mean and widen in the tails. Each bin stores the count and sum per sample
and its minimum and maximum value. These determine the signed area between the two CDFs within the bin, which matches
the true area unless the CDFs cross there. With bin width w, the Wasserstein score s is therefore underestimated by at
most w * (sqrt(2) + s / 2), regardless of ties and outliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.frames import aggregate, with_sql_columns, partition_by_clause
from riskframe.functions.sql_text import double
from riskframe.operators import drift
from riskframe.operators.drift import DEFAULT_DRIFT_CONFIG, DriftConfig

APPROX_BIN_WIDTH = 0.005

BIN_KEYS = ("feature", "ref_std", "cell")
BIN_AGGREGATIONS = {
    "n_ref": "sum",
    "n_cur": "sum",
    "ref_sum": "sum",
    "cur_sum": "sum",
    "low": "min",
    "high": "max",
}


def compute_baseline_scales(baseline_df: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation from the unpivoted baseline values."""
    return aggregate(
        baseline_df,
        ["feature"],
        ref_mean="avg(feature_value)",
        ref_std="stddev_pop(feature_value)",
    )


def assign_bins(
    values_df: DataFrame,
    scales_df: DataFrame,
    width: float,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Add each value's bin index as `cell`, using `compute_baseline_scales`. Zero, a common default, has its own bin."""
    z_score_sql = f"(feature_value - coalesce(ref_mean, 0)) / greatest(ref_std, {double(rules.min_std)})"
    bin_sql = f"floor(sign(z) * asinh(least(abs(z), 1e150)) / {double(width)}) + bigint(sign(feature_value))"
    # Safe to broadcast: one row per feature.
    scaled_df = with_sql_columns(
        values_df.join(F.broadcast(scales_df), "feature", "left"), z=z_score_sql
    )
    return with_sql_columns(scaled_df, cell=bin_sql).drop("ref_mean", "z")


def aggregate_bins(binned_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate the output of `assign_bins`, weighted by `n_ref` and `n_cur`, to one row per bin."""
    return aggregate(
        binned_df,
        [*group_cols, *BIN_KEYS],
        n_ref="sum(n_ref)",
        n_cur="sum(n_cur)",
        ref_sum="sum(n_ref * feature_value)",
        cur_sum="sum(n_cur * feature_value)",
        low="min(feature_value)",
        high="max(feature_value)",
    )


def merge_bins(bins_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return aggregate(
        bins_df,
        [*group_cols, *BIN_KEYS],
        **{name: f"{agg_func}({name})" for name, agg_func in BIN_AGGREGATIONS.items()},
    )


def with_cdf_difference_bounds(
    bins_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply `drift.with_cdf_differences` to bins and bound the CDF difference within each bin by [-fall, rise].

    Each window partition holds the bins of one feature: typically a few thousand, and under 700 / width at worst.
    """
    window_spec = f"{partition_by_clause([*group_cols, 'feature'])} ORDER BY cell"
    frame_prefix = f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    cumulative_df = with_sql_columns(
        bins_df,
        low_next=f"lead(low, 1, high) OVER ({window_spec})",
        **{
            f"{count_col}_so_far": f"sum({count_col}) OVER ({frame_prefix} CURRENT ROW)"
            for count_col in ("n_ref", "n_cur")
        },
        **{
            f"{count_col}_total": f"sum({count_col}) OVER ({frame_prefix} UNBOUNDED FOLLOWING)"
            for count_col in ("n_ref", "n_cur")
        },
    )
    return with_sql_columns(
        drift.with_cdf_differences(cumulative_df),
        rise="greatest(gap + q, 0)",
        fall="greatest(p - gap, 0)",
    )


def compute_binned_statistics(
    bins_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute lower bounds on `drift.compute_drift_statistics`, plus upper bounds `max_distance` and `max_ks_statistic`.

    `is_exact` is true when every bin holds a single distinct value, so binning lost no information.
    """
    within_bin_area_sql = """IF(high = low, 0, gap * (high - low)
        - try_divide(ref_sum - n_ref * low, n_ref_total) + try_divide(cur_sum - n_cur * low, n_cur_total))"""
    stats_df = aggregate(
        with_cdf_difference_bounds(bins_df, group_cols),
        [*group_cols, "feature"],
        **drift.build_proportion_aggregates("cell"),
        n_mixed="count_if(high > low)",
        ref_std="max(ref_std)",
        distance=f"sum(abs({within_bin_area_sql}) + abs(gap) * (low_next - high))",
        crossings="sum(IF(rise * fall > 0, 2 * (high - low) * rise * fall / (rise + fall), 0))",
        ks_statistic="max(abs(gap))",
        max_ks_statistic="max(IF(high = low, abs(gap), greatest(rise, fall)))",
    )
    return with_sql_columns(
        stats_df,
        max_distance="distance + crossings",
        n_distinct="n_distinct + n_mixed",
        is_exact="n_mixed = 0",
    )


def approx_wasserstein(
    baseline_df: DataFrame,
    current_df: DataFrame,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Estimate each feature's Wasserstein score s to within 0.0071 + 0.0025 s, without sorting any values.

    Both inputs come from `drift.unpivot_features`. The baseline is scanned twice and the current sample once.
    """
    values_df = drift.union_baseline_and_current(baseline_df, current_df)
    bins_df = aggregate_bins(
        assign_bins(
            values_df, compute_baseline_scales(baseline_df), APPROX_BIN_WIDTH, rules
        )
    )
    return drift.run_high_cardinality_tests(
        compute_binned_statistics(bins_df).filter(drift.PRESENT_IN_BOTH_SAMPLES), rules
    ).selectExpr(
        "feature",
        "n_ref",
        "n_cur",
        "wasserstein_score AS score",
        "wasserstein_drifted AS drifted",
    )
