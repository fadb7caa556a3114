"""DuckDB SQL for the request queries."""

from riskframe.queries.features_sql import DECIMAL_PATTERN, FEATURES
from riskframe.queries.portfolio_sql import (
    SERVING_DERIVED_FEATURES,
    REQUEST_FIELDS,
    predictions_sql,
)

_REQUIRED_FIELDS = ["amt_credit", "amt_annuity", "amt_income_total", "age_years"]
_INTEGER_FIELDS = [
    name
    for name in REQUEST_FIELDS
    if name.startswith("is_") or name.endswith(("_encoded", "_count", "_loans"))
]

_REQUESTS = r"""
SELECT *, coalesce(json_valid(request_body) AND regexp_matches(request_body, '^\s*\{'), false) AS is_object
FROM (SELECT DISTINCT * FROM score_requests)
"""

JSON_MEMBERS = f"""
SELECT request_id, key, kind, if(isfinite(spelt), spelt, NULL) AS number FROM (
    SELECT request_id, member.key, member.type AS kind, member.value ->> '$' AS text, CASE
        WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
        WHEN regexp_full_match(text, ' *{DECIMAL_PATTERN} *') THEN try_cast(trim(text) AS DOUBLE) END AS spelt
    FROM ({_REQUESTS}), json_each(if(is_object, request_body, '{{}}')) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY request_id, member.key))
"""

PARSE_REQUESTS = f"""
SELECT request_id, is_object, {", ".join(f"max(number) FILTER (key = '{name}') AS {name}" for name in REQUEST_FIELDS)},
    if(is_object, coalesce(list(key ORDER BY key) FILTER (key NOT IN {tuple(REQUEST_FIELDS)}), []), NULL) AS extra_keys
FROM ({_REQUESTS}) LEFT JOIN ({JSON_MEMBERS}) USING (request_id) GROUP BY request_id, is_object
"""

VALIDATE_REQUESTS = f"""
SELECT request_id, errors = [] AS accepted, errors FROM (
    SELECT request_id, if(is_object,
        list_sort(coalesce(faults, [])
            || [name || ':missing' FOR name IN {_REQUIRED_FIELDS} IF NOT list_contains(keys, name)]),
        ['body:malformed']) AS errors
    FROM (
        SELECT request_id, is_object, list(key) AS keys, list(key || ':' || fault) FILTER (fault IS NOT NULL) AS faults
        FROM ({_REQUESTS}) LEFT JOIN (
            SELECT *, CASE
                WHEN key NOT IN {tuple(REQUEST_FIELDS)} OR (kind = 'NULL' AND key LIKE 'ext%') THEN NULL
                WHEN number IS NULL THEN 'type'
                WHEN key IN {tuple(_INTEGER_FIELDS)} AND try_cast(number AS BIGINT)::DOUBLE IS DISTINCT FROM number THEN 'type'
                WHEN key = 'age_years' AND (number <= 18 OR number >= 100) THEN 'range'
                WHEN key IN {tuple(_REQUIRED_FIELDS)} AND number <= 0 THEN 'range' END AS fault
            FROM ({JSON_MEMBERS})
        ) USING (request_id) GROUP BY request_id, is_object))
"""


def _field_with_default_sql(name: str) -> str:
    value = name if name.startswith("ext_source") else f"coalesce({name}, 0)"
    return f"{value}::{'BIGINT' if name in _INTEGER_FIELDS else 'DOUBLE'} AS {name}"


ACCEPTED_REQUESTS = f"""
SELECT request_id, {", ".join(map(_field_with_default_sql, REQUEST_FIELDS))}
FROM ({PARSE_REQUESTS}) JOIN ({VALIDATE_REQUESTS}) USING (request_id) WHERE accepted
"""

REQUEST_FEATURES = f"""
SELECT request_id, {", ".join(f"{sql} AS {name}" for name, sql in SERVING_DERIVED_FEATURES.items())}
FROM ({ACCEPTED_REQUESTS})
"""


def requests_with_extras_sql(name: str = "lower(key)") -> str:
    """Return SQL for accepted requests with their timestamp and a numeric `extras` map keyed by expression `name`."""
    return f"""
    SELECT * FROM ({ACCEPTED_REQUESTS})
    JOIN (SELECT DISTINCT request_id, requested_at FROM score_requests) USING (request_id)
    LEFT JOIN (
        SELECT request_id, map(list(name), list(number)) AS extras FROM (
            SELECT request_id, {name} AS name, arg_max(number, key) AS number FROM ({JSON_MEMBERS})
            WHERE number IS NOT NULL AND key NOT IN {tuple(REQUEST_FIELDS)} GROUP BY 1, 2
        ) GROUP BY request_id
    ) USING (request_id)
    """


def raw_feature_sql(name: str) -> str:
    return name if name in REQUEST_FIELDS else f"extras['{name}']"


def _feature_vectors_sql(
    feature_names: list[str], requests_sql: str, gap: str = "0"
) -> str:
    values = (
        f"coalesce({SERVING_DERIVED_FEATURES.get(name, raw_feature_sql(name))}, {gap})::DOUBLE"
        for name in feature_names
    )
    return f"SELECT request_id AS id, [{', '.join(values)}] AS x FROM ({requests_sql})"


_FEATURE_VECTORS = _feature_vectors_sql(FEATURES, requests_with_extras_sql())


def scored_requests_sql(model_pattern: str = "live") -> str:
    """Return SQL that joins accepted requests to the predictions of each model matching `model_pattern`."""
    return f"""
    WITH logged AS MATERIALIZED ({requests_with_extras_sql()})
    SELECT * FROM logged JOIN ({predictions_sql(_feature_vectors_sql(FEATURES, "FROM logged"), model_pattern)}) ON id = request_id
    """


ALIGN_REQUEST_FEATURES = f"""
SELECT id AS request_id, [x[list_position({FEATURES}, name)] FOR name IN feature_names] AS features
FROM ({_FEATURE_VECTORS}) JOIN model_bundles ON model_name = 'live'
"""

SCORING_STATUS = f"""
SELECT 'ok' AS status, (SELECT count(*) FROM ({VALIDATE_REQUESTS}) WHERE accepted) AS predictions_served,
    round(threshold, 4) AS threshold
FROM model_bundles WHERE model_name = 'live'
"""

SOURCE_HEADER_NAMES = [
    (
        name.upper()
        if name.startswith(("amt_", "region_", "flag_")) or name[:-1] == "ext_source_"
        else name
    )
    for name in FEATURES
]


def _compare_to_default_sql(vectors_sql: str) -> str:
    return f"""
    SELECT id AS request_id, other.probability, other.decision, other.decision != usual.decision AS decision_changed
    FROM ({predictions_sql(vectors_sql)}) AS other JOIN ({predictions_sql(_FEATURE_VECTORS)}) AS usual USING (id)
    """


SCORE_CASE_SENSITIVE_NAMES = _compare_to_default_sql(
    _feature_vectors_sql(SOURCE_HEADER_NAMES, requests_with_extras_sql("key"))
)

SCORE_WITH_GAPS_KEPT = _compare_to_default_sql(
    _feature_vectors_sql(FEATURES, requests_with_extras_sql(), gap="NULL")
)

BUNDLE_SWAP_MATRIX = f"""
WITH scored AS MATERIALIZED ({scored_requests_sql("%")})
SELECT retired.decision AS retired_decision, live.decision AS live_decision, count(*) AS n_requests,
    sum(live.amt_credit) AS credit_asked,
    avg(retired.probability) AS mean_retired_probability, avg(live.probability) AS mean_live_probability
FROM scored retired JOIN scored live USING (request_id)
WHERE retired.model_name = 'retired' AND live.model_name = 'live' GROUP BY ALL
"""
