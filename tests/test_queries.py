"""Test each catalog query against its DuckDB reference SQL and on empty tables."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from riskframe.queries.catalog import all_queries
from tests.comparing import assert_matches_sql

QUERIES = all_queries()


def _find_reference_sql(query_name: str) -> str | None:
    sql_module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(sql_module), query_name.upper(), None)
        if find_spec(sql_module)
        else None
    )


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}

# Expected row counts for queries that report on every scorer, feature, fold or model even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_ranking_metrics": 3,
    "average_precision": 3,
    "baseline_profile": 36,
    "boosting_stage_metrics": 1,
    "class_balance": 1,
    "cross_validate_model": 5,
    "drift_case_sensitive_names": 13,
    "drift_check": 1,
    "drift_report": 20,
    "drift_test_selection": 20,
    "evaluate_stored_models": 2,
    "feature_importance": 20,
    "history_join_coverage": 5,
    "model_rollback": 3,
    "pr_curve": 3,
    "retrain_on_drift": 1,
    "roc_auc_gini": 3,
    "roc_curve": 3,
    "run_metrics_log": 6,
    "scoring_status": 1,
    "table_catalog": 46,
    "train_default_model": 1,
    "train_holdout_drift": 36,
    "train_random_split_study": 1,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, medium_dir), REFERENCE_SQL[name], medium_dir
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_cases(
    spark, odd_dir, many_partitions, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
