"""Build the risk feature table, with one row per applicant.

Each history table is aggregated to one row per applicant before any join, which prevents join fan-out. Map-side
partial aggregation also handles skew: an account with a third of all payments shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskframe.frames import aggregate
from riskframe.functions.numbers import nan_to_null
from riskframe.functions.sql_text import quote_identifier, string
from riskframe.schema import (
    APPLICATION_COLUMNS,
    EXTERNAL_SCORE_COLS,
    KEY_COL,
    LABEL_COL,
)

DAYS_PER_YEAR = 365

# Ordinal encoding of education types; any other type is 0.
EDUCATION_LEVELS = {
    "Higher education": 3,
    "Incomplete higher": 2,
    "Secondary / secondary special": 1,
}

# Affordability ratios as (numerator, denominator).
MODEL_RATIOS = {
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ("amt_annuity", "amt_income_total"),
    "credit_goods_ratio": ("amt_credit", "amt_goods_price"),
}
EXPLORATORY_RATIOS = {"annuity_goods_ratio": ("amt_annuity", "amt_goods_price")}

# Missing external scores are imputed as 0, biasing the mean towards high risk; the null count lets the model adjust.
EXTERNAL_SCORE_FEATURES = {
    "ext_source_mean": f"({' + '.join(f'coalesce({name}, 0D)' for name in EXTERNAL_SCORE_COLS)}) / {len(EXTERNAL_SCORE_COLS)}",
    "ext_source_nulls": " + ".join(
        f"bigint({name} IS NULL)" for name in EXTERNAL_SCORE_COLS
    ),
}


def _cast_columns(df: DataFrame, **column_types: str) -> DataFrame:
    """Select and cast the key and the given columns where present, matching names case-insensitively. NaN becomes null."""
    existing_cols = {name.lower() for name in df.columns}
    cast_exprs = {
        name: (
            nan_to_null(name)
            if data_type == "double"
            else f"try_cast({name} AS {data_type})"
        )
        for name, data_type in {KEY_COL: "bigint", **column_types}.items()
        if name in existing_cols
    }
    return df.selectExpr(*(f"{sql} AS {name}" for name, sql in cast_exprs.items()))


def _build_ratio_exprs(ratios: dict[str, tuple[str, str]]) -> list[str]:
    return [
        f"nanvl(try_divide({numerator}, {denominator}), NULL) AS {name}"
        for name, (numerator, denominator) in ratios.items()
    ]


def _days_to_years_sql(days_col: str) -> str:
    """Return SQL that converts a day offset (negative in the past) to years elapsed.

    Subtracting from 0 avoids the negative zero that negation would produce.
    """
    return f"(0D - {days_col}) / {DAYS_PER_YEAR}"


def compute_affordability_ratios(applications_df: DataFrame) -> DataFrame:
    """Compute credit and annuity ratios to income and goods price; null for a missing amount or a zero denominator."""
    return _cast_columns(applications_df, **APPLICATION_COLUMNS).selectExpr(
        KEY_COL, *_build_ratio_exprs(MODEL_RATIOS | EXPLORATORY_RATIOS)
    )


def build_application_features(applications_df: DataFrame) -> DataFrame:
    """Return the key, the label and the 24 features derived from the application alone."""
    education_entries_sql = ", ".join(
        f"{string(name)}, {level}L" for name, level in EDUCATION_LEVELS.items()
    )
    return _cast_columns(applications_df, **APPLICATION_COLUMNS).selectExpr(
        KEY_COL,
        LABEL_COL,
        "amt_credit",
        "amt_annuity",
        "amt_income_total",
        "amt_goods_price",
        *_build_ratio_exprs(MODEL_RATIOS),
        f"{_days_to_years_sql('days_birth')} AS age_years",
        f"{_days_to_years_sql('days_employed')} AS years_employed",
        "bigint((days_employed > 0) IS TRUE) AS is_unemployed",
        "region_population_relative",
        "region_rating_client",
        *EXTERNAL_SCORE_COLS,
        *(f"{sql} AS {name}" for name, sql in EXTERNAL_SCORE_FEATURES.items()),
        "bigint(name_contract_type <=> 'Cash loans') AS is_cash_loan",
        "bigint(code_gender <=> 'M') AS is_male",
        f"coalesce(try_element_at(map({education_entries_sql}), name_education_type), 0) AS education_encoded",
        "flag_document_3",
        "flag_document_6",
        "flag_mobil",
        "flag_work_phone",
    )


def aggregate_bureau(bureau_df: DataFrame) -> DataFrame:
    """Aggregate credit bureau records (loans from other lenders) per applicant."""
    loans_df = _cast_columns(
        bureau_df,
        credit_active="string",
        amt_credit_sum="double",
        amt_credit_sum_debt="double",
        amt_credit_sum_overdue="double",
    )
    return aggregate(
        loans_df,
        [KEY_COL],
        bureau_loan_count="count(*)",
        bureau_active_loans="count_if(credit_active = 'Active')",
        bureau_total_credit="sum(amt_credit_sum)",
        bureau_total_debt="sum(amt_credit_sum_debt)",
        bureau_overdue_count="count_if(amt_credit_sum_overdue > 0)",
    )


def aggregate_previous_applications(previous_applications_df: DataFrame) -> DataFrame:
    """Aggregate previous applications per applicant. Cancelled and unknown outcomes lower the approval rate."""
    return aggregate(
        _cast_columns(previous_applications_df, name_contract_status="string"),
        [KEY_COL],
        prev_app_count="count(*)",
        prev_approved="count_if(name_contract_status = 'Approved')",
        prev_refused="count_if(name_contract_status = 'Refused')",
    ).selectExpr("*", "prev_approved / prev_app_count AS prev_approval_rate")


def aggregate_installments(payments_df: DataFrame) -> DataFrame:
    """Aggregate installment payments per applicant, from a batch or streaming DataFrame.

    The delay is the due date minus the payment date, so late payments have a negative delay.
    """
    return aggregate(
        _cast_columns(
            payments_df, days_instalment="double", days_entry_payment="double"
        ),
        [KEY_COL],
        install_count="count(*)",
        install_late_count="count_if(days_entry_payment > days_instalment)",
        install_avg_delay_days="avg(days_instalment - days_entry_payment)",
    )


def join_history(
    applicants_df: DataFrame, history_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Left-join per-applicant history aggregates and fill their nulls with 0. Nulls in other columns are preserved."""
    history_cols = []
    for history_df in history_dfs:
        applicants_df = applicants_df.join(history_df, KEY_COL, "left")
        history_cols += [name for name in history_df.columns if name != KEY_COL]
    return applicants_df.fillna(0, history_cols)


def build_feature_table(
    applications_df: DataFrame,
    bureau_df: DataFrame,
    previous_applications_df: DataFrame,
    payments_df: DataFrame,
) -> DataFrame:
    """Return the key, the label and all 36 features, in the order that models expect."""
    history_dfs = (
        aggregate_bureau(bureau_df),
        aggregate_previous_applications(previous_applications_df),
        aggregate_installments(payments_df),
    )
    return join_history(build_application_features(applications_df), history_dfs)


def feature_names(table: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric columns in schema order, omitting the key, the label and `exclude` (e.g. protected attributes)."""
    excluded_cols = {KEY_COL, LABEL_COL, *(name.lower() for name in exclude)}
    numeric_cols = (
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_cols if name.lower() not in excluded_cols]


def feature_vector_sql(feature_cols: Sequence[str]) -> str:
    """Return SQL that assembles the given columns into an array of doubles, with null for missing values."""
    return f"array({', '.join(nan_to_null(quote_identifier(name)) for name in feature_cols)})"


def build_feature_matrix(table: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return table.selectExpr(
        KEY_COL, LABEL_COL, f"{feature_vector_sql(feature_cols)} AS features"
    )
