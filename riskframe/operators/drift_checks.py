"""Exact drift results at successive points ("checks") in a growing log, each covering all rows logged so far.

Recomputing the tests for every prefix of the log would take quadratic time, so bin summaries are accumulated across
checks instead. Their lower and upper bounds nearly always give the same result, at a cost independent of the log's
length. When they disagree, only the ambiguous bins are expanded into their individual values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.frames import (
    aggregate,
    broadcast_if_small,
    with_sql_columns,
    create_local_df,
)
from riskframe.functions.sql_text import double
from riskframe.operators import drift, drift_cells
from riskframe.operators.drift import DEFAULT_DRIFT_CONFIG, DriftConfig
from riskframe.session import materialize

CELL_WIDTH = 0.02

_ROUNDING_MARGIN = 1e-6
_PAIR = ["check_no", "feature"]
_CELL = ["feature", "cell"]
_VERDICT = ["test_name", "n_ref", "n_cur", "drifted"]
_COUNTS = {"n_ref": "sum(n_ref)", "n_cur": "sum(n_cur)"}


def cells_at_checks(increments_df: DataFrame, last_check: int) -> DataFrame:
    """Return the cumulative bins at every check up to `last_check`, given the bin increments per `check_no`."""
    window_spec = "PARTITION BY feature, cell ORDER BY check_no"
    cumulative_df = increments_df.filter(f"check_no <= {last_check}").selectExpr(
        *drift_cells.BIN_KEYS,
        *(
            f"{agg_func}({name}) OVER ({window_spec}) AS {name}"
            for name, agg_func in drift_cells.BIN_AGGREGATIONS.items()
        ),
        "check_no AS since",
        f"lead(check_no, 1, {last_check + 1}) OVER ({window_spec}) - 1 AS until",
    )
    # Rows with the same bin and check are window peers, so all have the full totals. Keep only the last one.
    deduplicated_df = cumulative_df.filter("since <= until")
    return with_sql_columns(
        deduplicated_df, check_no="explode(sequence(since, until))"
    ).drop("since", "until")


def evaluate_drift_checks(
    bins_df: DataFrame,
    read_values: Callable[[DataFrame], DataFrame],
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
) -> DataFrame:
    """Return the exact drift flag, test name and sample sizes per check and feature in `cells_at_checks` output.

    `read_values` is called only if the bounds are inconclusive for some result. Given a local DataFrame of features and
    bins, it must return the baseline and current value counts for at least those bins, each with the first `check_no`
    that includes it. The result is materialized, so it can be read repeatedly without recomputation.
    """
    bounds_df = materialize(_evaluate_drift_from_bounds(bins_df, rules))
    conclusive_df = bounds_df.filter("NOT in_doubt").select(*_PAIR, *_VERDICT)
    inconclusive_df = bounds_df.filter("in_doubt")
    inconclusive_features = [
        row.feature for row in inconclusive_df.select("feature").distinct().collect()
    ]
    if not inconclusive_features:
        return conclusive_df

    candidate_bins_df = bins_df.filter(
        F.col("feature").isin(inconclusive_features)
    ).join(inconclusive_df.select(*_PAIR, "by_area"), _PAIR)
    cdf_bounds_df = drift_cells.with_cdf_difference_bounds(
        candidate_bins_df, ["check_no"]
    )
    flagged_df = materialize(
        with_sql_columns(
            cdf_bounds_df, is_open="high > low AND (rise * fall > 0 OR NOT by_area)"
        )
    )
    expanded_df = _expand_bins_to_values(flagged_df.filter("is_open"), read_values)
    values_df = expanded_df.unionByName(
        _collapse_bins_to_means(flagged_df.filter("NOT is_open"))
    )
    stats_df = drift.compute_drift_statistics(
        aggregate(values_df, [*_PAIR, "feature_value"], **_COUNTS), ["check_no"]
    )
    # Collapsing bins to their means preserves the area, but not the standard deviation or the distinct count.
    corrected_stats_df = with_sql_columns(
        stats_df.drop("ref_std").join(
            inconclusive_df.select(*_PAIR, "ref_std", "min_distinct"), _PAIR
        ),
        n_distinct="greatest(n_distinct, min_distinct)",
    )
    return conclusive_df.unionByName(
        materialize(
            drift.evaluate_drift(corrected_stats_df, rules).select(
                conclusive_df.columns
            )
        )
    )


def _evaluate_drift_from_bounds(bins_df: DataFrame, rules: DriftConfig) -> DataFrame:
    """Evaluate drift on the lower bounds, setting `in_doubt` unless the test choice is certain and upper bounds agree."""
    stats_df = drift_cells.compute_binned_statistics(bins_df, ["check_no"])
    lower_bound_df = drift.evaluate_drift(
        with_sql_columns(
            stats_df, distance=f"distance * {double(1 - _ROUNDING_MARGIN)}"
        ),
        rules,
    )
    upper_bound_df = with_sql_columns(
        lower_bound_df,
        distance=f"max_distance * {double(1 + _ROUNDING_MARGIN)}",
        ks_statistic="max_ks_statistic",
    )
    return drift.run_high_cardinality_tests(upper_bound_df, rules).selectExpr(
        *_PAIR,
        *_VERDICT,
        "ref_std",
        "n_distinct AS min_distinct",
        "test_name = 'wasserstein' AS by_area",
        """CASE test_name
            WHEN 'none' THEN false
            WHEN 'wasserstein' THEN drifted != wasserstein_drifted
            WHEN 'ks' THEN drifted != ks_drifted
            ELSE NOT is_exact
        END AS in_doubt""",
    )


def _collapse_bins_to_means(bins_df: DataFrame) -> DataFrame:
    """Replace each sample's values in a bin with their mean. This preserves the area unless the CDFs cross there."""
    ref_mean_sql, cur_mean_sql = (
        f"least(greatest(try_divide({sample}_sum, n_{sample}), low), high)"
        for sample in ("ref", "cur")
    )
    stack_sql = f"stack(2, {ref_mean_sql}, n_ref, 0L, {cur_mean_sql}, 0L, n_cur)"
    return bins_df.selectExpr(*_PAIR, f"{stack_sql} AS (feature_value, n_ref, n_cur)")


def _expand_bins_to_values(
    bins_df: DataFrame, read_values: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the values in each bin as of its check.

    Values are aggregated first, which also distributes them across partitions, and then replicated per check.
    """
    # Safe to collect: at most one row per bin, regardless of the number of checks and values.
    first_checks_df = aggregate(bins_df, _CELL, first_check="min(check_no)")
    requested_bins_df = create_local_df(
        bins_df.sparkSession, first_checks_df.collect(), first_checks_df.schema.toDDL()
    )
    values_df = read_values(requested_bins_df.select(*_CELL))
    matched_df = with_sql_columns(
        values_df.join(F.broadcast(requested_bins_df), _CELL),
        since="greatest(check_no, first_check)",
    )
    counts_df = aggregate(matched_df, [*_CELL, "feature_value", "since"], **_COUNTS)
    checks_df = broadcast_if_small(
        bins_df.select(*_CELL, "check_no"), "octet_length(feature) + 64"
    )
    return (
        counts_df.join(checks_df, _CELL)
        .filter("since <= check_no")
        .select(*_PAIR, "feature_value", *_COUNTS)
    )
