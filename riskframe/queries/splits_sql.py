"""DuckDB SQL for the split and baseline queries."""

from riskframe.queries.features_sql import FEATURE_VECTOR, FEATURES, FLAT_FEATURE_TABLE

ORDERED_SPLIT = """
SELECT *, if(5 * row_no <= 4 * count(*) OVER (), 'train', 'holdout') AS split_name
FROM (SELECT sk_id_curr, target, row_number() OVER (ORDER BY sk_id_curr) AS row_no FROM application_train)
"""

TRAINING_ROWS, HOLDOUT_ROWS = (
    f"""SELECT * FROM ({FLAT_FEATURE_TABLE})
    WHERE sk_id_curr IN (SELECT sk_id_curr FROM ({ORDERED_SPLIT}) WHERE split_name = '{split_name}')"""
    for split_name in ("train", "holdout")
)

CLASS_BALANCE = f"""
SELECT count(*) FILTER (target = 0) AS n_negative, count(*) FILTER (target = 1) AS n_positive,
    avg(target) AS default_rate, n_negative / nullif(n_positive, 0) AS scale_pos_weight
FROM ({ORDERED_SPLIT}) WHERE split_name = 'train'
"""

BASELINE_SNAPSHOT = f"SELECT * EXCLUDE (sk_id_curr, target) FROM ({TRAINING_ROWS})"

BASELINE_PROFILE = f"""
SELECT feature, list_position({FEATURES}, feature)::BIGINT AS feature_no,
    count(*) - count(x) AS n_missing, count(x) AS n_values, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean_value, stddev_pop(x) AS std_value,
    avg(x) FILTER (target = 1) AS mean_defaulted, avg(x) FILTER (target = 0) AS mean_repaid
FROM (
    SELECT target, feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT target, unnest({FEATURES}) AS feature, unnest({FEATURE_VECTOR}) AS raw FROM ({TRAINING_ROWS}))
) GROUP BY feature
"""
