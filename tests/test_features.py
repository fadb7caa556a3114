from __future__ import annotations

import math

import numpy as np

from riskframe.frames import create_local_df
from riskframe.operators import features
from riskframe.plans import feature_table
from riskframe.queries import splits
from riskframe.schema import APPLICATION_COLUMNS
from riskframe.sources import tables
from tests.comparing import assert_same_rows
from tests.odd_tables import FIRST_ID, N_APPLICATIONS


def collect_features(spark, *applications: dict) -> list:
    rows = [
        {"sk_id_curr": i, "target": 0, **overrides}
        for i, overrides in enumerate(applications)
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in APPLICATION_COLUMNS.items())
    df = create_local_df(
        spark, [map(row.get, APPLICATION_COLUMNS) for row in rows], schema
    )
    return sorted(features.build_application_features(df).collect())


def test_ratios_are_null_for_zero_or_missing_denominator(spark):
    incomes = [50.0, -50.0, 0.0, None, math.nan]
    rows = collect_features(
        spark,
        *({"amt_credit": 100.0, "amt_income_total": income} for income in incomes),
    )
    assert [row.credit_income_ratio for row in rows] == [2.0, -2.0, None, None, None]


def test_missing_external_scores_count_as_zero_in_mean(spark):
    [row] = collect_features(spark, {"ext_source_1": math.nan, "ext_source_2": 0.75})
    assert (row.ext_source_1, row.ext_source_mean, row.ext_source_nulls) == (
        None,
        0.25,
        2,
    )


def test_only_positive_days_employed_sets_unemployed_flag(spark):
    rows = collect_features(
        spark, *({"days_employed": days} for days in (-730, 0, 365, None))
    )
    assert [(row.years_employed, row.is_unemployed) for row in rows] == [
        (2.0, 0),
        (0.0, 0),
        (-1.0, 1),
        (None, 0),
    ]
    assert math.copysign(1, rows[1].years_employed) == 1


def test_categorical_encoding_requires_exact_match(spark):
    rows = collect_features(
        spark,
        {
            "name_education_type": "Higher education",
            "code_gender": "M",
            "name_contract_type": "Cash loans",
        },
        {
            "name_education_type": "Higher education ",
            "code_gender": "m",
            "name_contract_type": "CASH LOANS",
        },
        {},
    )
    assert [(row.education_encoded, row.is_male, row.is_cash_loan) for row in rows] == [
        (3, 1, 1),
        (0, 0, 0),
        (0, 0, 0),
    ]


def test_unpaid_installments_are_counted_but_excluded_from_late_count_and_mean(spark):
    rows = [
        (1, -30.0, -20.0),
        (1, -60.0, -64.0),
        (1, -90.0, None),
        (2, -90.0, math.nan),
    ]
    payments_df = create_local_df(
        spark, rows, "SK_ID_CURR int, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double"
    )
    assert_same_rows(
        features.aggregate_installments(payments_df), [(1, 3, 1, -3.0), (2, 1, 0, None)]
    )


def test_join_history_fills_nulls_with_zero_only_in_history_columns(spark):
    applicants_df = create_local_df(
        spark, [(1, None), (2, 5.0)], "sk_id_curr bigint, own double"
    )
    history_df = create_local_df(
        spark, [(2, None), (3, 9.0)], "sk_id_curr bigint, debt double"
    )
    assert_same_rows(
        features.join_history(applicants_df, [history_df]),
        [(1, None, 0.0), (2, 5.0, 0.0)],
    )


def test_feature_names_selects_numeric_columns_and_applies_exclusions(spark):
    df = create_local_df(
        spark,
        [],
        "SK_ID_CURR bigint, b int, note string, TARGET bigint, is_male bigint, a float",
    )
    assert features.feature_names(df) == ["b", "is_male", "a"]
    assert features.feature_names(df, exclude=["IS_MALE"]) == ["b", "a"]


def test_load_feature_table_logs_row_and_column_counts(spark, odd_dir, caplog):
    with caplog.at_level("INFO", "riskframe"):
        feature_table.load_feature_table(spark, odd_dir)
    assert f"{N_APPLICATIONS} rows and 38 columns" in caplog.text


def test_merge_delivery_is_idempotent_even_with_shuffle_join(
    spark, odd_dir, tmp_path, monkeypatch
):
    (tmp_path / "delivery").mkdir()
    (tmp_path / "delivery/1.csv").write_text(
        f"sk_id_curr,target,amt_credit\n{FIRST_ID},1,10\n3,0,20\n"
    )
    (tmp_path / "delivery/2.csv").write_text(f"TARGET,SK_ID_CURR\n0,{FIRST_ID}\n7,3\n")
    paths = [str(tmp_path / name) for name in ("delivery", "features", "bad")]
    original = (
        feature_table.rebuild_feature_table(spark, odd_dir, paths[1])
        .filter(f"sk_id_curr = {FIRST_ID}")
        .first()
    )

    merged = feature_table.merge_delivery(spark, odd_dir, *paths).collect()
    upserted = [
        (
            row.sk_id_curr,
            row.target,
            row.amt_credit,
            row.install_count,
            row.merge_action,
        )
        for row in merged
        if row.merge_action != "kept"
    ]
    assert sorted(upserted) == [
        (3, 0, 20.0, 0, "inserted"),
        (FIRST_ID, 0, None, original.install_count, "updated"),
    ]
    assert len(merged) == N_APPLICATIONS + 1
    assert sorted(
        row.sk_id_curr for row in tables.read_latest(spark, paths[1]).collect()
    ) == [3, FIRST_ID]
    assert tables.read_latest(spark, paths[2]).collect() == [
        ("2.csv", 3, "bad_target", "7,3")
    ]

    monkeypatch.setattr("riskframe.frames.BROADCAST_LIMIT_BYTES", 0)
    assert_same_rows(feature_table.merge_delivery(spark, odd_dir, *paths), merged)


def test_approx_quantiles_are_within_rank_error(spark, medium_dir):
    baseline = splits.baseline_snapshot(spark, medium_dir).toArrow()
    rows = splits.approx_baseline_quantiles(spark, medium_dir).collect()
    assert len(rows) == 99 * baseline.num_columns
    for row in rows:
        values = baseline[row.feature].drop_null().to_numpy()
        rank = len(values) * row.pct / 100
        tolerance = len(values) / 1000 + 1
        assert row.n_values == len(values) and row.quantile_value in values
        assert np.sum(values < row.quantile_value) <= rank + tolerance
        assert np.sum(values <= row.quantile_value) >= rank - tolerance
