"""DuckDB reference SQL for the drift queries."""

from riskframe.queries.features_sql import FEATURE_VECTOR, FEATURES
from riskframe.queries.portfolio_sql import REQUEST_FIELDS
from riskframe.queries.requests_sql import (
    SOURCE_HEADER_NAMES,
    raw_feature_sql,
    requests_with_extras_sql,
)
from riskframe.queries.splits_sql import HOLDOUT_ROWS, TRAINING_ROWS


def _log_cte(requests_query: str) -> str:
    return f"WITH log AS MATERIALIZED (SELECT *, 0 AS period FROM ({requests_query}))"


def _logged_values_sql(lookup_names: list[str]) -> str:
    """Build SQL that unpivots `log` to (period, feature, x). A null x only marks a request field as shared."""
    value_exprs = ", ".join(f"{raw_feature_sql(name)}::DOUBLE" for name in lookup_names)
    return f"""
    SELECT * FROM (SELECT period, unnest({FEATURES}) AS feature, unnest([{value_exprs}]) AS x FROM log)
    WHERE x IS NOT NULL OR feature IN {tuple(name for name in REQUEST_FIELDS if name in lookup_names)}
    """


_LOG_CTE = _log_cte(requests_with_extras_sql())
LOGGED_VALUES = _logged_values_sql(FEATURES)


def _unpivot_features_sql(source_query: str) -> str:
    return f"SELECT unnest({FEATURES}) AS feature, unnest({FEATURE_VECTOR}) AS x FROM ({source_query})"


def _value_counts_sql(current_query: str) -> str:
    return f"""
    WITH cur AS MATERIALIZED ({current_query})
    SELECT period, feature, if(isfinite(x), x + 0, NULL) AS v,
        count(*) FILTER (is_ref AND isfinite(x)) AS a, count(*) FILTER (NOT is_ref AND isfinite(x)) AS b
    FROM (
        SELECT period, feature, x, false AS is_ref FROM cur
        UNION ALL SELECT period, feature, x, true
        FROM ({_unpivot_features_sql(TRAINING_ROWS)}) JOIN (SELECT DISTINCT period, feature FROM cur) USING (feature)
    ) GROUP BY ALL
    """


def _normal_p_value_sql(z: str) -> str:
    """Build SQL for the two-sided normal p-value, integrating the tail with Simpson's rule."""
    weight = "if(i IN (0, 2000), 1, 2 + 2 * (i % 2))"
    return f"list_sum([{weight} * exp(-pow(abs({z}) + i / 200, 2) / 2) FOR i IN range(2001)]) / 600 * sqrt(2 / pi())"


def feature_tests_sql(current_query: str) -> str:
    """Build SQL that runs all drift tests on each (period, feature) of `current_query` against the training set."""
    return f"""
    WITH shares AS (
        SELECT *, sum(a) OVER f AS n, sum(b) OVER f AS m, a / nullif(n, 0) AS p, b / nullif(m, 0) AS q,
            abs(sum(a) OVER w / nullif(n, 0) - sum(b) OVER w / nullif(m, 0)) AS gap,
            lead(v) OVER w - v AS step, sum(a * v) OVER f / nullif(n, 0) AS centre
        FROM ({_value_counts_sql(current_query)})
        WINDOW f AS (PARTITION BY period, feature), w AS (PARTITION BY period, feature ORDER BY v)
    ), sums AS (
        SELECT period, feature, sum(a)::BIGINT AS n_ref, sum(b)::BIGINT AS n_cur, count(v) AS n_distinct,
            max(centre) AS ref_mean, sum(q * v) AS cur_mean, sqrt(sum(p * (v - centre) ^ 2)) AS ref_std,
            coalesce(sum(gap * step), 0) AS distance, max(gap) AS ks,
            sqrt(greatest(0, sum(coalesce(p * ln(nullif(p, 0) / ((p + q) / 2)), 0)
                + coalesce(q * ln(nullif(q, 0) / ((p + q) / 2)), 0)) / 2)) AS js,
            if(bool_or(a = 0 AND b > 0), NULL, sum((b - p * m) ^ 2 / nullif(p * m, 0))) AS chi,
            arg_max(p, v) AS ref_share, arg_max(q, v) AS cur_share, arg_max((a + b) / (n + m), v) AS pooled
        FROM shares GROUP BY period, feature
    ), statistics AS (
        SELECT *, distance / greatest(ref_std, 0.001) AS wasserstein, ks * ks * n_ref * n_cur / (n_ref + n_cur) AS l2,
            if(n_distinct = 1, 0, (ref_share - cur_share) / sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur))) AS z,
            CASE WHEN least(n_ref, n_cur) = 0 THEN 'none'
                WHEN n_ref > 1000 AND n_distinct > 5 THEN 'wasserstein' WHEN n_ref > 1000 THEN 'jensen_shannon'
                WHEN n_distinct > 5 THEN 'ks' WHEN n_distinct >= 3 THEN 'chi_square' ELSE 'z_test' END AS test_name
        FROM sums
    ), tails AS (
        SELECT *, {_normal_p_value_sql("z")} AS z_p,
            if(l2 < 1e-4, 1, 2 * list_sum([pow(-1, j - 1) * exp(-2 * j * j * l2) FOR j IN range(1, 1000)])) AS ks_p,
            coalesce(CASE n_distinct WHEN 3 THEN exp(-chi / 2) WHEN 5 THEN exp(-chi / 2) * (1 + chi / 2)
                ELSE {_normal_p_value_sql("sqrt(chi)")} + sqrt(2 * chi / pi()) * exp(-chi / 2) END, 0) AS chi_p
        FROM statistics
    )
    SELECT *,
        CASE test_name WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN js WHEN 'ks' THEN round(ks_p, 6)
            WHEN 'chi_square' THEN round(chi_p, 6) WHEN 'z_test' THEN round(z_p, 6) END AS score,
        CASE test_name WHEN 'none' THEN false WHEN 'ks' THEN ks_p <= 0.05 WHEN 'chi_square' THEN chi_p < 0.05
            WHEN 'z_test' THEN z_p < 0.05 ELSE score >= 0.1 END AS drifted
    FROM tails
    """


# Drift summary for each period in the `log` relation.
PERIOD_DRIFT_SUMMARY = f"""
SELECT period, count(*) AS n_features_total, count(*) FILTER (drifted) AS n_features_drifted,
    round_even(1000 * n_features_drifted / n_features_total, 0) / 1000 AS drift_share,
    2 * n_features_drifted >= n_features_total AS dataset_drift,
    4 * n_features_drifted >= n_features_total AS should_retrain
FROM ({feature_tests_sql(LOGGED_VALUES)}) GROUP BY period
"""

_TEST_RESULTS = f"({_LOG_CTE} FROM ({feature_tests_sql(LOGGED_VALUES)}))"
_TESTABLE_RESULTS = f"{_TEST_RESULTS} WHERE test_name != 'none'"

DRIFT_VALUE_COUNTS = f"""
{_LOG_CTE} SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY v) AS value_no,
    v AS feature_value, a AS n_ref, b AS n_cur
FROM ({_value_counts_sql(LOGGED_VALUES)}) WHERE v IS NOT NULL
"""

DRIFT_TEST_SELECTION = (
    f"SELECT feature, n_ref, n_cur, n_distinct, test_name FROM {_TEST_RESULTS}"
)

DRIFT_WASSERSTEIN = f"""
SELECT feature, distance, ref_std, wasserstein AS score, wasserstein >= 0.1 AS drifted FROM {_TESTABLE_RESULTS}
"""

DRIFT_JENSEN_SHANNON = f"""
SELECT feature, n_distinct, js AS score, js >= 0.1 AS drifted FROM {_TESTABLE_RESULTS} AND n_distinct <= 5
"""

DRIFT_KS = f"""
SELECT feature, n_ref, n_cur, ks AS statistic, round(ks_p, 6) AS p_value, ks_p <= 0.05 AS drifted
FROM {_TESTABLE_RESULTS} AND n_distinct > 5
"""

DRIFT_CHI_SQUARE = f"""
SELECT feature, n_distinct, chi AS statistic, round(chi_p, 6) AS p_value, chi_p < 0.05 AS drifted
FROM {_TESTABLE_RESULTS} AND n_distinct BETWEEN 3 AND 5
"""

DRIFT_Z_TEST = f"""
SELECT feature, ref_share, cur_share, z AS statistic, round(z_p, 6) AS p_value, z_p < 0.05 AS drifted
FROM {_TESTABLE_RESULTS} AND n_distinct <= 2
"""

DRIFT_REPORT = f"SELECT feature, test_name, n_ref, n_cur, ref_mean, cur_mean, score, drifted FROM {_TEST_RESULTS}"

DRIFT_CASE_SENSITIVE_NAMES = f"""
{_log_cte(requests_with_extras_sql("key"))} SELECT feature, test_name, n_ref, n_cur, ref_mean, cur_mean, score, drifted
FROM ({feature_tests_sql(_logged_values_sql(SOURCE_HEADER_NAMES))})
"""

DRIFT_CHECK = f"""
{_LOG_CTE} SELECT if(n_logged < 100, 'insufficient_data', 'ok') AS status, * EXCLUDE (period)
FROM (SELECT count(*) AS n_logged FROM log) LEFT JOIN ({PERIOD_DRIFT_SUMMARY}) ON n_logged >= 100
"""

DRIFT_HISTOGRAMS = f"""
WITH placed AS (
    SELECT *, if(hi = lo, 0, least(floor(10 * (feature_value - lo) / (hi - lo)), 9))::BIGINT AS bin_no FROM (
        SELECT *, min(feature_value) OVER f AS lo, max(feature_value) OVER f AS hi
        FROM ({DRIFT_VALUE_COUNTS}) WINDOW f AS (PARTITION BY feature))
)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low,
    coalesce(sum(n_ref), 0)::BIGINT AS n_ref, coalesce(sum(n_cur), 0)::BIGINT AS n_cur
FROM (SELECT *, unnest(range(if(hi = lo, 1, 10))) AS bin_no FROM (SELECT DISTINCT feature, lo, hi FROM placed))
LEFT JOIN placed USING (feature, lo, hi, bin_no) GROUP BY feature, bin_no, lo, hi
"""

DRIFT_BY_WEEK = f"""
WITH log AS MATERIALIZED (SELECT *, date_trunc('week', requested_at)::DATE AS period FROM ({requests_with_extras_sql()}))
SELECT weeks.period AS week_start, coalesce(feature, 'all') AS feature, n_logged,
    coalesce(test_name, 'insufficient_data') AS test_name, score, drifted
FROM (SELECT period, count(*) AS n_logged FROM log GROUP BY period) AS weeks
LEFT JOIN ({feature_tests_sql(LOGGED_VALUES)}) AS tests ON tests.period = weeks.period AND n_logged >= 100
"""

TRAIN_HOLDOUT_DRIFT = f"""
SELECT feature, n_ref, n_cur, test_name, score, drifted
FROM ({feature_tests_sql(f"SELECT 0 AS period, * FROM ({_unpivot_features_sql(HOLDOUT_ROWS)})")})
"""
