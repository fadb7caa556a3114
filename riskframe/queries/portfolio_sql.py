"""DuckDB SQL for the queries that apply stored models to stored applications."""

from riskframe.queries.features_sql import FEATURE_VECTOR, FEATURES, FLAT_FEATURE_TABLE
from riskframe.queries.ranking_sql import capture_rate_sql, metrics
from riskframe.queries.splits_sql import HOLDOUT_ROWS

REQUEST_FIELDS = (
    "amt_credit amt_annuity amt_income_total amt_goods_price age_years years_employed ext_source_1 ext_source_2 "
    "ext_source_3 is_male is_cash_loan education_encoded bureau_loan_count bureau_active_loans bureau_total_debt "
    "bureau_overdue_count prev_app_count prev_approval_rate install_late_count install_avg_delay_days"
).split()

SERVING_DERIVED_FEATURES = {
    "credit_income_ratio": "amt_credit / greatest(amt_income_total, 1)",
    "annuity_income_ratio": "amt_annuity / greatest(amt_income_total, 1)",
    "credit_goods_ratio": "amt_credit / greatest(amt_goods_price, 1)",
    "ext_source_mean": "coalesce(list_sum([ext_source_1, ext_source_2, ext_source_3]), 0) / 3",
    "ext_source_nulls": "3 - list_count([ext_source_1, ext_source_2, ext_source_3])",
    "is_unemployed": "(coalesce(years_employed, 0) <= 0)::BIGINT",
}


def _tree_leaves_sql(vectors_sql: str, model_pattern: str) -> str:
    """Return SQL for the leaf that each (id, x) row of `vectors_sql` reaches in every tree.

    Column x holds the 36 features in feature table order.
    """
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({vectors_sql}), nodes AS MATERIALIZED (
        SELECT *, list_position({FEATURES}, split_feature) AS place FROM model_nodes WHERE model_name LIKE '{model_pattern}'
    ), cells AS MATERIALIZED (SELECT id, generate_subscripts(x, 1) AS place, unnest(x) AS value FROM inputs),
    walk AS (
        SELECT id, model_name, tree_no, node_no FROM inputs JOIN nodes ON node_no = 0
        UNION ALL
        SELECT id, model_name, tree_no, if(coalesce(value <= split_value, missing_left), left_no, right_no)
        FROM walk JOIN nodes USING (model_name, tree_no, node_no) JOIN cells USING (id, place)
    )
    SELECT id, model_name, tree_no, leaf_value
    FROM walk JOIN nodes USING (model_name, tree_no, node_no) WHERE left_no = -1
    """


def predictions_sql(vectors_sql: str, model_pattern: str = "live") -> str:
    """Return SQL for the margin, probabilities and policy outcome of each (id, x) row of `vectors_sql`.

    Rows are scored by every model whose name matches the LIKE pattern `model_pattern`.
    """
    return f"""
    SELECT id, model_name, margin, raw_probability, probability,
        CASE WHEN probability < 0.7::DOUBLE * threshold THEN 'APPROVE'
            WHEN probability <= 1.5::DOUBLE * threshold THEN 'MANUAL_REVIEW' ELSE 'DECLINE' END AS decision,
        1 + len([bound FOR bound IN [0.2, 0.4, 0.6]::DOUBLE[] IF probability >= bound]) AS tier_no,
        ['low', 'medium', 'high', 'very_high'][tier_no] AS risk_tier,
        ([1, 0.75, 0.4, 0]::DOUBLE[])[tier_no] AS credit_limit_factor
    FROM (
        SELECT *, len([s FOR s IN knot_scores IF s <= raw_probability]) AS k,
            CASE WHEN k = 0 THEN knot_probabilities[1] WHEN k = len(knot_scores) THEN knot_probabilities[k]
            ELSE knot_probabilities[k] + (knot_probabilities[k + 1] - knot_probabilities[k])
                / (knot_scores[k + 1] - knot_scores[k]) * (raw_probability - knot_scores[k]) END AS probability
        FROM (
            SELECT *, base_margin + total AS margin, 1 / (1 + exp(-margin)) AS raw_probability
            FROM (SELECT id, model_name, sum(leaf_value) AS total FROM ({_tree_leaves_sql(vectors_sql, model_pattern)}) GROUP BY ALL)
            JOIN model_bundles USING (model_name)))
    """


def _scored_rows_sql(source_sql: str, model_pattern: str = "live") -> str:
    vectors_sql = f"SELECT sk_id_curr AS id, {FEATURE_VECTOR} AS x FROM scored_rows"
    return f"""
    WITH scored_rows AS MATERIALIZED ({source_sql})
    SELECT *, probability AS score FROM scored_rows JOIN ({predictions_sql(vectors_sql, model_pattern)}) ON id = sk_id_curr
    """


PREDICT_PROBABILITY = f"SELECT sk_id_curr, margin, raw_probability, probability FROM ({_scored_rows_sql(FLAT_FEATURE_TABLE)})"

PORTFOLIO_DECISIONS = f"""
SELECT sk_id_curr, probability, decision, risk_tier, credit_limit_factor FROM ({_scored_rows_sql(FLAT_FEATURE_TABLE)})
"""

MODEL_BUNDLE_ROUND_TRIP = f"SELECT model_name, sk_id_curr, probability, decision FROM ({_scored_rows_sql(HOLDOUT_ROWS, '%')})"

EVALUATE_STORED_MODELS = f"""
WITH scored AS MATERIALIZED ({_scored_rows_sql(HOLDOUT_ROWS, "%")})
SELECT model_name, n_rows, n_defaults, auc AS holdout_auc, 2 * auc - 1 AS gini, ap + 0 * auc AS ap,
    best_threshold + 0 * auc AS best_threshold, capture_pct + 0 * auc AS capture_pct
FROM ({metrics("FROM scored", "model_name")})
JOIN ({capture_rate_sql("FROM scored", "model_name")}) USING (model_name, n_rows)
"""

RUN_METRICS_LOG = f"""
SELECT 'default_risk' AS experiment, model_name AS run_id,
    unnest(['holdout_auc', 'gini', 'ap']) AS metric, unnest([holdout_auc, gini, ap]) AS metric_value
FROM ({EVALUATE_STORED_MODELS})
"""

MODEL_ROLLBACK = f"""
WITH scored AS MATERIALIZED ({_scored_rows_sql(HOLDOUT_ROWS, "%")})
SELECT stage_no, model_name AS run_id, n_runs, n_trees, len(feature_names) AS n_features, threshold,
    auc AS recorded_auc, auc AS holdout_auc, ap + 0 * auc AS ap, n_declined
FROM (VALUES (1, 'retired', 1), (2, 'live', 2), (3, 'retired', 2)) stages(stage_no, model_name, n_runs)
JOIN model_bundles USING (model_name)
JOIN (SELECT model_name, count(DISTINCT tree_no) AS n_trees FROM model_nodes GROUP BY ALL) USING (model_name)
JOIN (SELECT model_name, auc, ap FROM ({metrics("FROM scored", "model_name")})) USING (model_name)
JOIN (SELECT model_name, count(*) FILTER (decision = 'DECLINE') AS n_declined FROM scored GROUP BY 1) USING (model_name)
"""

_SEGMENT_COLUMNS = [
    "is_cash_loan",
    "education_encoded",
    "region_rating_client",
    "is_unemployed",
    "ext_source_nulls",
]
_SEGMENTED_SCORES = f"""
SELECT target, score, unnest({_SEGMENT_COLUMNS}) AS feature,
    unnest([coalesce(value::VARCHAR, 'missing') FOR value IN [{", ".join(_SEGMENT_COLUMNS)}]]) AS segment
FROM ({_scored_rows_sql(HOLDOUT_ROWS)})
"""
SEGMENT_METRICS = f"""
SELECT feature, segment, n_rows, default_rate, mean_score AS mean_probability, auc, ap + 0 * auc AS ap
FROM ({metrics(_SEGMENTED_SCORES, "feature, segment")})
"""

_STAGED_PREDICTIONS = f"""
WITH holdout AS MATERIALIZED ({HOLDOUT_ROWS})
SELECT target, tree_no + 1 AS n_trees, base_margin + sum(leaf_value) OVER (PARTITION BY id ORDER BY tree_no) AS score
FROM ({_tree_leaves_sql(f"SELECT sk_id_curr AS id, {FEATURE_VECTOR} AS x FROM holdout", "live")})
JOIN holdout ON id = sk_id_curr JOIN model_bundles USING (model_name)
QUALIFY n_trees % 25 = 0 OR tree_no = max(tree_no) OVER ()
"""
BOOSTING_STAGE_METRICS = f"SELECT n_trees, auc, ap + 0 * auc AS ap FROM ({metrics(_STAGED_PREDICTIONS, 'n_trees')})"

CALIBRATION_RELIABILITY = f"""
SELECT kind, least(floor(10 * p), 9)::BIGINT AS bin_no, count(*) AS n_rows, sum(target)::BIGINT AS n_defaults,
    avg(p) AS mean_probability, avg(target) AS default_rate, avg((p - target) ^ 2) AS brier
FROM (
    SELECT target, unnest(['raw', 'calibrated']) AS kind, unnest([raw_probability, probability]) AS p
    FROM ({_scored_rows_sql(HOLDOUT_ROWS)})
) GROUP BY ALL
"""

DECISION_OUTCOME_SUMMARY = f"""
SELECT decision, risk_tier, count(*) AS n_rows, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate,
    avg(probability) AS mean_probability, coalesce(sum(amt_credit), 0) AS credit_asked,
    coalesce(sum(amt_credit * target), 0) AS credit_defaulted,
    coalesce(sum(amt_credit * credit_limit_factor), 0) AS credit_limit
FROM ({_scored_rows_sql(HOLDOUT_ROWS)}) GROUP BY ALL
"""

_SERVING_FEATURE_EXPRS = ", ".join(
    f"coalesce({SERVING_DERIVED_FEATURES.get(name, name if name in REQUEST_FIELDS else 'NULL')}, 0)::DOUBLE"
    for name in FEATURES
)
SERVING_SKEW_AUDIT = f"""
WITH stored AS MATERIALIZED ({_scored_rows_sql(FLAT_FEATURE_TABLE)}), served AS MATERIALIZED (
    SELECT id, [{_SERVING_FEATURE_EXPRS}] AS x, {FEATURE_VECTOR} AS y FROM stored
    WHERE amt_credit > 0 AND amt_annuity > 0 AND amt_income_total > 0 AND age_years > 18 AND age_years < 100
        AND list_bool_and([isfinite(v) FOR v IN [{", ".join(REQUEST_FIELDS)}]])
)
SELECT sk_id_curr, stored.probability AS table_probability, stored.decision AS table_decision,
    x IS NOT NULL AS accepted,
    request.probability AS request_probability, request.decision AS request_decision,
    len([i FOR i IN range(1, len(x) + 1) IF y[i] IS NULL OR abs(x[i] - y[i]) > 1e-9 * greatest(1, abs(y[i]))])
        AS n_features_changed
FROM stored LEFT JOIN served USING (id) LEFT JOIN ({predictions_sql("FROM served")}) request USING (id)
"""

FEATURE_IMPORTANCE = """
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY n_splits DESC, place) AS rank_no,
    feature, n_splits,
    round_even(10000 * n_splits / nullif(sum(n_splits) OVER (PARTITION BY model_name), 0), 0) / 100 AS importance_pct
FROM (
    SELECT *, (SELECT count(*) FROM model_nodes n WHERE n.model_name = b.model_name AND split_feature = feature)
        AS n_splits
    FROM (SELECT model_name, unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) AS place
        FROM model_bundles) b
) QUALIFY rank_no <= 10
"""
