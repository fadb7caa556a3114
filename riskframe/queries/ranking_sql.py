"""DuckDB SQL for the ranking and calibration queries."""

from riskframe.queries.splits_sql import ORDERED_SPLIT

_SCORERS = ["ext_source_1", "ext_source_2", "ext_source_3"]
_ALL_SCORERS = f"(SELECT unnest({_SCORERS}) AS scorer)"

EXTERNAL_SCORES = " UNION ALL ".join(
    f"SELECT '{name}' AS scorer, sk_id_curr, target, 1 - {name} AS score FROM application_train WHERE isfinite({name})"
    for name in _SCORERS
)


def _cumulative_counts_sql(scores_sql: str, group_cols: str) -> str:
    """Return SQL that adds, to each row, the counts of rows and defaults in its group scoring at least as high."""
    return f"""
    SELECT *, tp / n_flagged AS "precision", tp / nullif(n_positive, 0) AS recall,
        2 * "precision" * recall / ("precision" + recall + 1e-8) AS f1
    FROM (
        SELECT *, count(*) OVER riskier AS n_flagged, (sum(target) OVER riskier)::BIGINT AS tp,
            count(*) OVER (PARTITION BY {group_cols}, score) AS n_tied,
            count(*) OVER (PARTITION BY {group_cols}) AS n_rows, (sum(target) OVER (PARTITION BY {group_cols}))::BIGINT AS n_positive
        FROM ({scores_sql}) WINDOW riskier AS (PARTITION BY {group_cols} ORDER BY score DESC))
    """


def metrics(scores_sql: str, group_cols: str) -> str:
    """Return SQL for each group's ROC AUC (from defaulter mid-ranks), average precision and best F1 threshold."""
    return f"""
    SELECT {group_cols}, count(*) AS n_rows, sum(target)::BIGINT AS n_defaults, avg(target) AS default_rate,
        avg(score) AS mean_score,
        (avg(n_rows - n_flagged + n_tied / 2) FILTER (target = 1) - sum(target) / 2)
            / nullif(sum(1 - target), 0) AS auc,
        avg("precision") FILTER (target = 1) AS ap,
        first(score ORDER BY f1 DESC, score) AS best_threshold
    FROM ({_cumulative_counts_sql(scores_sql, group_cols)}) GROUP BY {group_cols}
    """


def _review_ranking_sql(scores_sql: str, group_cols: str) -> str:
    return f"""
    SELECT *, row_number() OVER riskier AS rank_no, (sum(target) OVER riskier)::BIGINT AS n_caught,
        count(*) OVER (PARTITION BY {group_cols}) AS n_rows, nullif(sum(target) OVER (PARTITION BY {group_cols}), 0) AS n_positive
    FROM ({scores_sql}) WINDOW riskier AS (PARTITION BY {group_cols} ORDER BY score DESC, sk_id_curr DESC)
    """


def capture_rate_sql(scores_sql: str, group_cols: str) -> str:
    return f"""
    SELECT {group_cols}, n_rows, rank_no AS n_reviewed, n_caught, 100 * n_caught / n_positive AS capture_pct,
        score AS cutoff_score
    FROM ({_review_ranking_sql(scores_sql, group_cols)}) WHERE rank_no = n_rows // 5 + 1
    """


_METRICS = (
    f"{_ALL_SCORERS} LEFT JOIN ({metrics(EXTERNAL_SCORES, 'scorer')}) USING (scorer)"
)
_THRESHOLDS = f"""
SELECT DISTINCT scorer, score AS threshold, n_flagged, tp, n_flagged - tp AS fp, "precision", recall, f1,
    n_rows - n_positive AS n_negative
FROM ({_cumulative_counts_sql(EXTERNAL_SCORES, "scorer")})
"""

ROC_AUC_GINI = f"""
SELECT scorer, coalesce(n_defaults, 0) AS n_positive, coalesce(n_rows - n_defaults, 0) AS n_negative,
    auc, 2 * auc - 1 AS gini
FROM {_METRICS}
"""

AVERAGE_PRECISION = f"SELECT scorer, coalesce(n_rows, 0) AS n_rows, default_rate AS base_rate, ap FROM {_METRICS}"

ROC_CURVE = f"""
WITH points AS (SELECT *, fp / nullif(n_negative, 0) AS fpr FROM ({_THRESHOLDS}))
SELECT scorer, n_flagged, threshold, tp, fp, recall AS tpr, fpr FROM points
WINDOW w AS (PARTITION BY scorer ORDER BY n_flagged)
QUALIFY coalesce(lag(tp) OVER w + lead(tp) OVER w != 2 * tp OR lag(fp) OVER w + lead(fp) OVER w != 2 * fp, true)
UNION ALL SELECT scorer, 0, NULL, 0, 0, 0 * max(recall), 0 * max(fpr)
FROM {_ALL_SCORERS} LEFT JOIN points USING (scorer)
GROUP BY scorer
"""

PR_CURVE = f"""
SELECT scorer, n_flagged, threshold, "precision", recall FROM ({_THRESHOLDS})
UNION ALL SELECT scorer, 0, NULL, 1, 0 FROM {_ALL_SCORERS}
"""

BEST_F1_THRESHOLD = f"""
SELECT scorer, threshold, n_flagged, "precision", recall, f1 FROM ({_THRESHOLDS}) WHERE f1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scorer ORDER BY f1 DESC, threshold) = 1
"""

CAP_CURVE = f"""
SELECT scorer, rank_no, sk_id_curr, rank_no / n_rows AS frac_reviewed, n_caught / n_positive AS frac_caught
FROM ({_review_ranking_sql(EXTERNAL_SCORES, "scorer")})
"""

CAP_BASELINES = f"""
SELECT scorer, unnest(['perfect', 'perfect', 'perfect', 'random', 'random']) AS curve,
    unnest([1, 2, 3, 1, 2])::BIGINT AS point_no,
    unnest([0, rate, 1, 0, 1]) AS frac_reviewed, unnest([0, 1, 1, 0, 1])::DOUBLE AS frac_caught
FROM (SELECT scorer, avg(target) AS rate FROM ({EXTERNAL_SCORES}) GROUP BY scorer)
"""

CAPTURE_RATE = capture_rate_sql(EXTERNAL_SCORES, "scorer")


def _isotonic_blocks_sql(scores_sql: str) -> str:
    """Return SQL that fits an isotonic regression by traversing the lower convex hull of the cumulative counts.

    Each block is the longest run of remaining scores that has the lowest default rate.
    """
    return f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT DISTINCT scorer, score, count(*) OVER w AS n, (sum(target) OVER w)::BIGINT AS d
        FROM ({scores_sql}) WINDOW w AS (PARTITION BY scorer ORDER BY score)
    ), hull(scorer, block_no, min_score, max_score, n, d) AS (
        SELECT DISTINCT scorer, 0::BIGINT, NULL::DOUBLE, NULL::DOUBLE, 0::BIGINT, 0::BIGINT FROM points
        UNION ALL
        SELECT p.scorer, block_no + 1, min(score) OVER (PARTITION BY p.scorer), score, p.n, p.d
        FROM hull JOIN points p ON p.scorer = hull.scorer AND p.n > hull.n
        QUALIFY row_number() OVER (PARTITION BY p.scorer ORDER BY (p.d - hull.d) / (p.n - hull.n), p.n DESC) = 1
    )
    SELECT *, n_defaults / n_rows AS probability FROM (
        SELECT scorer, block_no, min_score, max_score, n - lag(n) OVER w AS n_rows, d - lag(d) OVER w AS n_defaults
        FROM hull WINDOW w AS (PARTITION BY scorer ORDER BY block_no)
    ) WHERE block_no > 0
    """


ISOTONIC_CALIBRATION = _isotonic_blocks_sql(EXTERNAL_SCORES)

CALIBRATE_HOLDOUT_SCORES = f"""
WITH split AS (SELECT * FROM ({EXTERNAL_SCORES}) JOIN ({ORDERED_SPLIT}) USING (sk_id_curr, target)),
knots AS MATERIALIZED (
    SELECT DISTINCT scorer, unnest([min_score, max_score]) AS x, probability AS y
    FROM ({_isotonic_blocks_sql("SELECT * FROM split WHERE split_name = 'train'")})
)
SELECT s.scorer, sk_id_curr, score, coalesce(a.y + (b.y - a.y) * (score - a.x) / (b.x - a.x), a.y, b.y) AS probability
FROM split s
ASOF LEFT JOIN knots a ON s.scorer = a.scorer AND score >= a.x
ASOF LEFT JOIN knots b ON s.scorer = b.scorer AND score < b.x
WHERE split_name = 'holdout'
"""
