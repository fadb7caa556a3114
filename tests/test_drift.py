from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from riskframe.frames import with_sql_columns, create_local_df
from riskframe.functions import distributions
from riskframe.operators import drift, drift_cells, drift_checks, drift_periods
from riskframe.operators.drift import DriftConfig
from riskframe.plans import monitoring
from riskframe.queries import inputs
from riskframe.sources import tables
from tests import brute_force
from tests.comparing import assert_same_rows

# Maps each feature to (baseline values, current values).
KNOWN_CASES = {
    "shifted": ([1, 2, 3, 4, 5, 6], [2, 3, 4, 5, 6, 7]),
    "flipped": ([0, 0, 0, 1], [0, 1, 1, 1]),
    "three_values": ([0] * 50 + [1] * 30 + [2] * 20, [0] * 40 + [1] * 30 + [2] * 30),
    "unseen_value": ([0, 1], [0, 1, 2]),
    "two_values": ([1] * 50 + [0] * 50, [1] * 30 + [0] * 70),
    "constant": ([4, 4], [4]),
    "one_sided": ([1, 2], []),
}


def make_values_df(spark, cases: dict, sample_index: int):
    rows = [
        {"feature": name, "feature_value": float(value)}
        for name, case in cases.items()
        for value in case[sample_index]
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_drift_statistics_match_known_values(spark, many_partitions):
    counts_df = drift.value_counts(
        make_values_df(spark, KNOWN_CASES, 0), make_values_df(spark, KNOWN_CASES, 1)
    )
    actual = {
        row.feature: row
        for row in drift.evaluate_drift(
            drift.compute_drift_statistics(counts_df)
        ).collect()
    }
    expected = {
        "shifted": {
            "test_name": "ks",
            "wasserstein_score": 0.585540,
            "ks_statistic": 1 / 6,
            "drifted": False,
        },
        "flipped": {"jensen_shannon_score": 0.361679},
        "three_values": {
            "test_name": "chi_square",
            "chi_square_statistic": 7,
            "score": 0.030197,
            "drifted": True,
        },
        "unseen_value": {"chi_square_statistic": None, "score": 0, "drifted": True},
        "two_values": {
            "test_name": "z_test",
            "z_test_statistic": 2.886751,
            "score": 0.003892,
            "drifted": True,
        },
        "constant": {
            "z_test_statistic": 0,
            "score": 1,
            "wasserstein_score": 0,
            "jensen_shannon_score": 0,
        },
        "one_sided": {"test_name": "none", "score": None, "drifted": False},
    }
    for name, expected_stats in expected.items():
        assert {
            column: actual[name][column] for column in expected_stats
        } == pytest.approx(expected_stats, abs=1e-6)


def test_drift_test_is_selected_by_baseline_size_and_cardinality(spark):
    expected = {
        (1001, 1, 6): "wasserstein",
        (1001, 1, 5): "jensen_shannon",
        (1000, 1, 6): "ks",
        (1000, 1, 3): "chi_square",
        (1000, 1, 2): "z_test",
        (0, 9, 9): "none",
    }
    result_df = drift.with_test_name(
        create_local_df(
            spark, expected, "n_ref bigint, n_cur bigint, n_distinct bigint"
        )
    )
    assert {row[:3]: row.test_name for row in result_df.collect()} == expected


def test_tail_probabilities_match_closed_forms(spark):
    p_values_df = create_local_df(
        spark, zip([0.0, 0.1, 0.5, 1.36, 3.0, 9.0, 60.0, 149.0, 1e6]), "x double"
    ).selectExpr(
        "x",
        distributions.normal_two_sided_p_value("-x"),
        distributions.chi_square_sf("x", "4"),
        distributions.kolmogorov_sf("x"),
    )
    for x, *actual in p_values_df.collect():
        terms = (
            math.sqrt(2 * math.pi) / x * math.exp(-((k * math.pi / x) ** 2) / 8)
            for k in range(1, 99, 2)
        )
        kolmogorov = 1 - sum(terms) if 0 < x < 10 else float(x == 0)
        expected = [
            math.erfc(x / math.sqrt(2)),
            math.exp(-x / 2) * (1 + x / 2),
            kolmogorov,
        ]
        assert actual == pytest.approx(expected, abs=1e-12)


def test_value_counts_exclude_non_finite_values_and_normalize_negative_zero(spark):
    rows = [(-0.0, 1), (0.0, None), (math.inf, 2), (math.nan, 2), (None, None)]
    values_df = drift.unpivot_features(
        create_local_df(spark, rows, "a double, b bigint"), ["a", "b"]
    )
    assert sorted(drift.value_counts(values_df, values_df).collect()) == [
        ("a", 0, 2, 2),
        ("b", 1, 1, 1),
        ("b", 2, 2, 2),
    ]


def test_approx_wasserstein_is_within_error_bound(spark):
    rng = np.random.default_rng(5)
    cases = {
        "same": (rng.normal(size=5000), rng.normal(size=3000)),
        "wider": (rng.normal(size=5000), rng.normal(0, 1.2, 3000)),
        "outliers": (
            [*rng.lognormal(size=5000), 1e9],
            [*rng.lognormal(size=3000), 1e12, -1e7],
        ),
        "ties": (
            rng.choice([0, 0, 0, 0.001, 50], 5000),
            rng.choice([0, 0.002, 50], 3000),
        ),
        "constant_baseline": ([3.0] * 100, rng.normal(3, 0.01, 100)),
    }
    estimates = drift_cells.approx_wasserstein(
        make_values_df(spark, cases, 0), make_values_df(spark, cases, 1)
    ).collect()
    assert len(estimates) == len(cases)
    for row in estimates:
        exact = brute_force.wasserstein_score(*cases[row.feature])
        assert (row.n_ref, row.n_cur) == tuple(map(len, cases[row.feature]))
        assert row.score == pytest.approx(exact, abs=0.0071 + 0.0025 * exact)


@pytest.mark.parametrize(
    "rules",
    [DriftConfig(max_small_baseline=10), DriftConfig()],
    ids=["distances", "p_values"],
)
def test_drift_checks_are_exact_with_coarse_bins(spark, rules):
    rng, n_checks = np.random.default_rng(6), 30
    samplers = {
        "spreading": lambda size, t: rng.normal(0, 1 + t / 3, size),
        "moving": lambda size, t: rng.exponential(1 + t / 3, size).round(1),
        "close_values": lambda size, t: rng.choice(
            [1, 1.01, 1.02, 9], size, p=[0.4 - t / 4, 0.2 + t / 4, 0.2, 0.2]
        ),
    }
    rows = [
        {
            "check_no": check,
            "feature": name,
            "feature_value": value,
            "n_ref": int(not check),
            "n_cur": min(check, 1),
        }
        for name, sampler in samplers.items()
        for check in range(n_checks + 1)
        for value in sampler(100 if check else 900, check / n_checks)
    ]
    values_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    binned_df = drift_cells.assign_bins(
        values_df,
        drift_cells.compute_baseline_scales(values_df.filter("n_ref = 1")),
        width=0.25,
    )
    increments_df = drift_cells.aggregate_bins(
        with_sql_columns(binned_df, check_no="greatest(check_no, 1)"), ["check_no"]
    )
    rescanned_features = []

    def read_values(bins_df):
        rescanned_features.extend(row.feature for row in bins_df.collect())
        return binned_df

    actual_df = drift_checks.evaluate_drift_checks(
        drift_checks.cells_at_checks(increments_df, n_checks), read_values, rules
    )
    cumulative_df = with_sql_columns(
        values_df, check_no=f"explode(sequence(greatest(check_no, 1), {n_checks}))"
    )
    counts_df = (
        cumulative_df.groupBy("check_no", "feature", "feature_value")
        .sum("n_ref", "n_cur")
        .toDF(*values_df.columns)
    )
    expected = (
        drift.evaluate_drift(
            drift.compute_drift_statistics(counts_df, ["check_no"]), rules
        )
        .select(actual_df.columns)
        .collect()
    )
    assert sorted(actual_df.collect()) == sorted(expected)
    assert {"spreading", "close_values"} <= set(rescanned_features) and {
        row.drifted for row in expected
    } == {True, False}


def test_check_drift_skips_insufficient_data_and_warns_on_drift(
    spark, odd_dir, tmp_path, caplog
):
    log_df = inputs.stored_log(spark, odd_dir).orderBy("request_id")
    baseline_path = inputs.baseline_path(spark, odd_dir)
    report_path = str(tmp_path / "report")
    assert monitoring.check_drift(
        log_df.limit(99), baseline_path, report_path
    ).first() == ("insufficient_data", 99, *[None] * 5)
    assert not tables.list_versions(spark, report_path) and not caplog.text

    result = monitoring.check_drift(
        log_df.limit(100), baseline_path, report_path
    ).first()
    assert (result.status, result.n_logged, result.should_retrain) == ("ok", 100, True)
    assert "Retraining is advised" in caplog.text
    assert (
        not monitoring.check_drift(
            log_df, baseline_path, report_path, retrain_share=1.0
        )
        .first()
        .should_retrain
    )
    assert tables.read_latest(spark, report_path).count() == result.n_features_total


def test_config_rejects_cardinality_above_chi_square_limit():
    with pytest.raises(ValueError, match="at most 21 values"):
        DriftConfig(max_few_values=22)


def test_period_statistics_match_separate_computation_per_period(
    spark, many_partitions
):
    rng = np.random.default_rng(11)
    cases = {name: samples for name, samples in KNOWN_CASES.items() if all(samples)}
    cases |= {
        "tied": (rng.poisson(5, 300), rng.poisson(5, 70)),
        "wide": (rng.normal(0, 1, 300), rng.normal(0, 3, 90)),
    }
    cases |= {"lower": ([0, 1, 1], [0])}
    baseline_df = make_values_df(spark, cases, 0)
    current_df = make_values_df(spark, cases, 1)
    periods_df = with_sql_columns(current_df, period="1").unionByName(
        with_sql_columns(baseline_df, period="2")
    )
    actual_df = drift_periods.compute_period_statistics(
        baseline_df, periods_df, "period"
    )

    columns = "feature n_ref n_cur n_distinct ref_std distance ks_statistic chi_square_statistic".split()
    columns += "jensen_shannon_score", "ref_share", "cur_share"
    for period, values_df in ((1, current_df), (2, baseline_df)):
        expected_df = drift.compute_drift_statistics(
            drift.value_counts(baseline_df, values_df)
        )
        assert_same_rows(
            actual_df.filter(f"period = {period}").select(columns),
            expected_df.select(columns),
        )
