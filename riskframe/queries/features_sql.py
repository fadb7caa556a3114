"""DuckDB SQL for the feature queries."""

from riskframe.plans.ingest import SOURCE_FILES
from riskframe.schema import APPLICATION_COLUMNS

FEATURES = (
    "amt_credit amt_annuity amt_income_total amt_goods_price credit_income_ratio annuity_income_ratio "
    "credit_goods_ratio age_years years_employed is_unemployed region_population_relative region_rating_client "
    "ext_source_1 ext_source_2 ext_source_3 ext_source_mean ext_source_nulls is_cash_loan is_male education_encoded "
    "flag_document_3 flag_document_6 flag_mobil flag_work_phone bureau_loan_count bureau_active_loans "
    "bureau_total_credit bureau_total_debt bureau_overdue_count prev_app_count prev_approved prev_refused "
    "prev_approval_rate install_count install_late_count install_avg_delay_days"
).split()

FEATURE_VECTOR = f"[{', '.join(f'{name}::DOUBLE' for name in FEATURES)}]"

_DOUBLE_COLUMNS = (
    "amt_credit amt_annuity amt_income_total amt_goods_price region_population_relative "
    "ext_source_1 ext_source_2 ext_source_3"
).split()
_NAN_TO_NULL = "* REPLACE ({})".format(
    ", ".join(f"if(isnan({name}), NULL, {name}) AS {name}" for name in _DOUBLE_COLUMNS)
)

AFFORDABILITY_RATIOS = f"""
SELECT sk_id_curr,
    amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio,
    amt_credit / nullif(amt_goods_price, 0) AS credit_goods_ratio,
    amt_annuity / nullif(amt_goods_price, 0) AS annuity_goods_ratio
FROM (SELECT {_NAN_TO_NULL} FROM application_train)
"""


def _application_features_sql(applications_table: str) -> str:
    return f"""
    SELECT sk_id_curr, target, amt_credit, amt_annuity, amt_income_total, amt_goods_price,
        amt_credit / income AS credit_income_ratio,
        amt_annuity / income AS annuity_income_ratio,
        amt_credit / price AS credit_goods_ratio,
        -days_birth / 365 AS age_years,
        -days_employed / 365 AS years_employed,
        coalesce(days_employed > 0, false)::BIGINT AS is_unemployed,
        region_population_relative, region_rating_client, ext_source_1, ext_source_2, ext_source_3,
        coalesce(list_sum(scores), 0) / 3 AS ext_source_mean,
        3 - list_count(scores) AS ext_source_nulls,
        (name_contract_type IS NOT DISTINCT FROM 'Cash loans')::BIGINT AS is_cash_loan,
        (code_gender IS NOT DISTINCT FROM 'M')::BIGINT AS is_male,
        coalesce(list_position(['Secondary / secondary special', 'Incomplete higher', 'Higher education'],
            name_education_type), 0)::BIGINT AS education_encoded,
        flag_document_3, flag_document_6, flag_mobil, flag_work_phone
    FROM (
        SELECT *, nullif(amt_income_total, 0) AS income, nullif(amt_goods_price, 0) AS price,
            [ext_source_1, ext_source_2, ext_source_3] AS scores
        FROM (SELECT {_NAN_TO_NULL} FROM {applications_table}))
    """


APPLICATION_FEATURES = _application_features_sql("application_train")

BUREAU_SUMMARY = """
SELECT sk_id_curr,
    count(*) AS bureau_loan_count,
    count(*) FILTER (credit_active = 'Active') AS bureau_active_loans,
    sum(amt_credit_sum) FILTER (NOT isnan(amt_credit_sum)) AS bureau_total_credit,
    sum(amt_credit_sum_debt) FILTER (NOT isnan(amt_credit_sum_debt)) AS bureau_total_debt,
    count(*) FILTER (amt_credit_sum_overdue > 0 AND NOT isnan(amt_credit_sum_overdue)) AS bureau_overdue_count
FROM bureau GROUP BY ALL
"""

PREVIOUS_APPLICATION_SUMMARY = """
SELECT sk_id_curr,
    count(*) AS prev_app_count,
    count(*) FILTER (name_contract_status = 'Approved') AS prev_approved,
    count(*) FILTER (name_contract_status = 'Refused') AS prev_refused,
    prev_approved / prev_app_count AS prev_approval_rate
FROM previous_application GROUP BY sk_id_curr
"""

INSTALLMENT_SUMMARY = """
SELECT sk_id_curr,
    count(*) AS install_count,
    count(*) FILTER (days_early < 0) AS install_late_count,
    avg(days_early) FILTER (NOT isnan(days_early)) AS install_avg_delay_days
FROM (SELECT *, days_instalment - days_entry_payment AS days_early FROM installments_payments)
GROUP BY ALL
"""


def flat_feature_table_sql(applications_table: str) -> str:
    """Return SQL that builds the feature table from `applications_table`."""
    history_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}"
        for name in FEATURES[FEATURES.index("bureau_loan_count") :]
    )
    return f"""
    SELECT applicant.*, {history_exprs}
    FROM ({_application_features_sql(applications_table)}) applicant
    LEFT JOIN ({BUREAU_SUMMARY}) USING (sk_id_curr)
    LEFT JOIN ({PREVIOUS_APPLICATION_SUMMARY}) USING (sk_id_curr)
    LEFT JOIN ({INSTALLMENT_SUMMARY}) USING (sk_id_curr)
    """


FLAT_FEATURE_TABLE = flat_feature_table_sql("application_train")

FEATURE_MATRIX = f"SELECT sk_id_curr, target, {FEATURE_VECTOR} AS features FROM ({FLAT_FEATURE_TABLE})"

HISTORY_JOIN_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT sk_id_curr) AS n_ids,
        count(*) FILTER (unmatched) AS n_unmatched_rows,
        count(DISTINCT sk_id_curr) FILTER (unmatched) AS n_unmatched_ids,
        (SELECT count(*) FROM application_train ANTI JOIN {table} USING (sk_id_curr)) AS n_applicants_without,
        (SELECT sk_id_curr FROM {table} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_id,
        (SELECT count(*) FROM {table} GROUP BY sk_id_curr ORDER BY 1 DESC LIMIT 1) AS top_id_rows
    FROM (SELECT sk_id_curr, sk_id_curr NOT IN (SELECT sk_id_curr FROM application_train) AS unmatched FROM {table})
    """
    for table in (
        "bureau",
        "previous_application",
        "installments_payments",
        "pos_cash_balance",
        "credit_card_balance",
    )
)

MISSING_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan')"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_CELLS = f"""
WITH split AS (
    SELECT file_name, line_no,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)]
            AS fields
    FROM application_csv_lines
    WHERE line_text != '' AND regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
), header AS (
    SELECT file_name, len(fields) AS width, lower(unnest(fields)) AS column_name,
        generate_subscripts(fields, 1) AS column_no
    FROM split WHERE line_no = 1
)
SELECT header.file_name, line_no, column_no, column_name,
    if(fields[column_no] IN {MISSING_TOKENS}, NULL, fields[column_no]) AS text
FROM header LEFT JOIN split ON split.file_name = header.file_name AND line_no > 1 AND len(fields) <= width
"""


def inferred_type_sql(column: str) -> str:
    """Return an aggregate expression that infers the narrowest type for the non-null strings in `column`."""
    return rf"""CASE
        WHEN bool_and(regexp_full_match({column}, '[+-]?\d+') AND try_cast({column} AS BIGINT) IS NOT NULL)
            FILTER ({column} IS NOT NULL) THEN 'bigint'
        WHEN NOT bool_and(regexp_full_match({column}, '{DECIMAL_PATTERN}')) THEN 'string'
        ELSE 'double' END"""


CSV_INFER_SCHEMA = f"""
SELECT file_name, column_no, column_name, {inferred_type_sql("text")} AS column_type,
    count(line_no) AS n_rows, count(line_no) - count(text) AS n_missing
FROM ({_CSV_CELLS}) GROUP BY file_name, column_no, column_name
"""

CSV_SCAN_APPLICATIONS = f"""
WITH known AS (
    SELECT *, try_cast(text AS DOUBLE) AS number
    FROM ({_CSV_CELLS})
    JOIN (VALUES {", ".join(map(repr, APPLICATION_COLUMNS.items()))}) AS wanted(column_name, kind) USING (column_name)
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_name, column_name)
)
SELECT * FROM (
    SELECT file_name, line_no,
        {", ".join(f"try_cast(max(text) FILTER (column_name = '{name}') AS {dtype}) AS {name}"
            for name, dtype in APPLICATION_COLUMNS.items())}
    FROM known GROUP BY file_name, line_no
    HAVING bool_and(text IS NULL OR kind = 'string' OR coalesce(
        regexp_full_match(text, '{DECIMAL_PATTERN}') AND isfinite(number)
        AND (kind = 'double' OR number = floor(number)), false))
) WHERE sk_id_curr IS NOT NULL AND target IN (0, 1)
"""

FEATURE_TABLE_UPSERT = f"""
WITH winners AS (
    SELECT * EXCLUDE (file_name, line_no) FROM ({CSV_SCAN_APPLICATIONS})
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY file_name DESC, line_no DESC) = 1
), merged AS (
    SELECT * FROM winners UNION ALL BY NAME SELECT * FROM application_train ANTI JOIN winners USING (sk_id_curr)
)
SELECT *, CASE
    WHEN sk_id_curr NOT IN (SELECT sk_id_curr FROM application_train) THEN 'inserted'
    WHEN sk_id_curr IN (SELECT sk_id_curr FROM winners) THEN 'updated'
    ELSE 'kept' END AS merge_action
FROM ({flat_feature_table_sql("merged")})
"""


def table_columns_sql(table: str) -> str:
    return f"""
    SELECT name AS column_name, cid + 1::BIGINT AS column_no, replace(lower(type), 'varchar', 'string') AS stored_type
    FROM pragma_table_info('{table}')
    """


TABLE_CATALOG = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, column_no, stored_type AS column_type,
        (SELECT count(*) FROM {table}) AS n_rows,
        (SELECT count(*) FROM {table}) - count(text) FILTER (stored_type = 'string' OR text NOT LIKE '%nan')
            AS n_missing,
        if(stored_type = 'string', coalesce(sum(length(text)), 0), NULL)::BIGINT AS n_chars
    FROM ({table_columns_sql(table)}) LEFT JOIN (
        UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE text
    ) USING (column_name) GROUP BY column_name, column_no, stored_type
    """ for table in SOURCE_FILES)
