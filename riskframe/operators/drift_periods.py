"""Exact drift statistics for many periods against one baseline, which is aggregated once and not replicated per period.

Every statistic is a sum over a period's own values, given two functions of the baseline: its CDF F, and S, the
integral of its quantile function. A value x that spans the ranks u to v of its period contributes the area between x
and the baseline's quantiles over that range, x (2c - u - v) + S(u) + S(v) - 2 S(c), where c is F(x) clamped to [u, v].
The S terms cancel between adjacent values, except where the two CDFs cross, so S is evaluated at only a few ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.frames import aggregate, with_sql_columns
from riskframe.operators.ordering import running_totals
from riskframe.session import run_concurrently, materialize

_VALUE = ["feature", "feature_value"]


def _summarize_baseline(counts_df: DataFrame) -> DataFrame:
    means_df = aggregate(
        counts_df,
        ["feature"],
        n_ref_total="sum(n_ref)",
        mean="sum(n_ref * feature_value) / sum(n_ref)",
    )
    return aggregate(
        counts_df.join(F.broadcast(means_df), "feature"),
        ["feature", "n_ref_total"],
        ref_std="sqrt(sum(n_ref / n_ref_total * power(feature_value - mean, 2)))",
        ref_distinct="count(*)",
        ref_top="max(feature_value)",
        ref_top_share="max_by(n_ref / n_ref_total, feature_value)",
    )


def _compute_period_integrals(
    baseline_cdf_df: DataFrame, query_ranks_df: DataFrame, period: str
) -> DataFrame:
    """Sum `weight` * S(`rank`) per period and feature. S is piecewise linear, with a breakpoint per baseline CDF step."""
    stack_sql = "stack(2, (n_ref_so_far - n_ref) / n_ref_total, feature_value, n_ref_so_far / n_ref_total, -feature_value)"
    breakpoints_df = with_sql_columns(
        baseline_cdf_df.selectExpr("feature", f"{stack_sql} AS (rank, slope)"),
        offset="slope * rank",
    )
    combined_df = breakpoints_df.unionByName(
        with_sql_columns(query_ranks_df, slope="0D", offset="0D"),
        allowMissingColumns=True,
    )
    cumulative_df = running_totals(
        combined_df, ["feature"], ["rank", "slope", period], ["slope", "offset"]
    )
    integral_sql = "sum(weight * (slope_so_far * rank - offset_so_far))"
    return aggregate(
        cumulative_df.filter("weight IS NOT NULL"),
        [period, "feature"],
        integral=integral_sql,
    )


def compute_period_statistics(
    baseline: DataFrame, current: DataFrame, period: str
) -> DataFrame:
    """Compute the statistics for `drift.evaluate_drift` per `period` and feature with values in both samples.

    Both inputs come from `drift.unpivot_features`, and `period` names a column of `current`.
    """
    spark = baseline.sparkSession
    keys = [period, "feature"]
    baseline_counts_df = materialize(aggregate(baseline, _VALUE, n_ref="count(*)"))
    current_counts_df = aggregate(
        current, [period, *_VALUE], n_cur="count(*)", n_ref="0L"
    )
    joined_df = current_counts_df.join(
        baseline_counts_df.withColumnRenamed("n_ref", "n_equal"), _VALUE, "left"
    )
    combined_df = with_sql_columns(
        baseline_counts_df.unionByName(joined_df, allowMissingColumns=True),
        ref_sum="n_ref * feature_value",
    )
    cumulative_df, baseline_summary_df = run_concurrently(
        spark,
        lambda: materialize(
            running_totals(
                combined_df,
                ["feature"],
                ["feature_value", period],
                ["n_ref", "ref_sum"],
            )
        ),
        lambda: materialize(
            _summarize_baseline(baseline_counts_df).drop("n_ref_total")
        ),
    )

    current_values_df = cumulative_df.filter("n_cur > 0 AND n_ref_total > 0")
    ranked_df = with_sql_columns(
        running_totals(
            current_values_df,
            keys,
            ["feature_value"],
            ["n_cur"],
            look_ahead=["n_ref_so_far"],
        ),
        p="coalesce(n_equal, 0) / n_ref_total",
        q="n_cur / n_cur_total",
        f="n_ref_so_far / n_ref_total",
        u="(n_cur_so_far - n_cur) / n_cur_total",
        v="n_cur_so_far / n_cur_total",
        f_next="n_ref_so_far_next / n_ref_total",
    )
    # S(v) appears once for this value and once as S(u) of the next value; S(0) is 0.
    weight_sql = "IF(f >= v, -1, 1) + CASE WHEN f_next <= v THEN -1 WHEN f_next > v THEN 1 ELSE 0 END AS weight"
    query_ranks_df = ranked_df.selectExpr(*keys, "v AS rank", weight_sql).filter(
        "weight != 0"
    )
    integrals_df = _compute_period_integrals(
        cumulative_df.filter("n_ref > 0"), query_ranks_df, period
    )

    baseline_only_share_sql = "(1 - sum(coalesce(n_equal, 0)) / max(n_ref_total))"
    divergence_sql = "IF(p > 0, p * ln(2 * p / (p + q)), 0) + q * ln(2 * q / (p + q))"
    crossing_term_sql = "IF(u < f AND f < v, 2 * ref_sum_so_far / n_ref_total, 0)"
    stats_df = aggregate(
        ranked_df,
        keys,
        n_ref="max(n_ref_total)",
        n_cur="sum(n_cur)",
        n_new="count_if(p = 0)",
        top="max(struct(feature_value, p, q))",
        jensen_shannon_score=f"sqrt(greatest((sum({divergence_sql}) + {baseline_only_share_sql} * ln(2)) / 2, 0))",
        chi_square_statistic=f"IF(min(p) = 0, NULL, sum(n_cur) * (sum(try_divide(power(q - p, 2), p)) + {baseline_only_share_sql}))",
        ks_statistic="max(greatest(abs(f - v), abs(f - p - u)))",
        area=f"sum(feature_value * (2 * least(greatest(f, u), v) - u - v) - {crossing_term_sql})",
    )
    # The baseline summary is safe to broadcast: one row per feature.
    return with_sql_columns(
        stats_df.join(integrals_df, keys).join(
            F.broadcast(baseline_summary_df), "feature"
        ),
        distance="greatest(area + integral, 0)",
        n_distinct="ref_distinct + n_new",
        ref_share="IF(top.feature_value < ref_top, ref_top_share, top.p)",
        cur_share="IF(top.feature_value < ref_top, 0, top.q)",
    )
