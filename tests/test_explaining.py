from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from riskframe.model.shapley import ShapleyTables
from riskframe.queries import features, portfolio
from riskframe.sources import bundles
from tests.brute_force import Model
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def model(odd_dir) -> Model:
    return Model.read(odd_dir)


@pytest.fixture(scope="module")
def applicants(spark, odd_dir) -> list[dict]:
    return [
        row.asDict()
        for row in features.flat_feature_table(spark, odd_dir)
        .orderBy("sk_id_curr")
        .collect()
    ]


@pytest.fixture(scope="module")
def holdout_summary(model, applicants) -> list[tuple]:
    attributions = [
        model.attributions(row) for row in applicants[len(applicants) * 4 // 5 :]
    ]
    by_feature = {
        name: np.array([row[name] for row in attributions]) for name in attributions[0]
    }
    top_features = sorted(by_feature.items(), key=lambda item: -np.abs(item[1]).mean())[
        :15
    ]
    return [
        (rank, name, np.abs(v).mean(), v.min(), v.max())
        for rank, (name, v) in enumerate(top_features, start=1)
    ]


def test_attributions_are_exact_shapley_values(
    spark, odd_dir, many_partitions, model, applicants
):
    expected = [
        (
            row["sk_id_curr"],
            name,
            row[name] if row[name] is None else float(row[name]),
            attribution,
        )
        for row in applicants
        for name, attribution in model.attributions(row).items()
    ]
    assert_same_rows(portfolio.tree_attributions(spark, odd_dir), expected)


def test_large_ensemble_attributions_are_exact_and_additive(spark, small_dir):
    model = Model.read(small_dir)
    bundle = bundles.read_bundle(spark, small_dir, "live")
    rows = (
        features.flat_feature_table(spark, small_dir)
        .select(*bundle.feature_names)
        .collect()
    )
    columns = np.array(rows, float).T.copy()
    attributions = ShapleyTables(bundle.explainer)(columns)
    forest = bundle.explainer
    assert attributions.sum(axis=0) + forest.expected_margin == pytest.approx(
        forest.margin(columns), abs=1e-10
    )
    assert attributions[:, 0] == pytest.approx(
        list(model.attributions(rows[0].asDict()).values()), abs=1e-10
    )


def test_top_risk_factors_are_five_largest_attributions(
    spark, odd_dir, model, applicants
):
    actual = sorted(portfolio.top_risk_factors(spark, odd_dir).collect())
    expected = [
        (row["sk_id_curr"], rank, name, pytest.approx(impact, abs=5.01e-5), direction)
        for row in applicants
        for rank, (name, impact, direction) in enumerate(model.reasons(row), start=1)
    ]
    assert actual == expected
    assert all(row.impact == round(row.impact, 4) for row in actual)


def test_attribution_summary_covers_full_holdout(spark, odd_dir, holdout_summary):
    assert_same_rows(portfolio.attribution_summary(spark, odd_dir), holdout_summary)


def test_sampled_summary_is_exact_for_small_holdout(
    spark, odd_dir, applicants, holdout_summary
):
    expected = [(*row[:3], len(applicants) // 5) for row in holdout_summary]
    assert_same_rows(portfolio.sampled_attribution_summary(spark, odd_dir), expected)


def test_attributions_are_grouped_by_feature_value_decile(
    spark, odd_dir, many_partitions, model, applicants
):
    buckets = defaultdict(list)
    for row in applicants:
        for name, attribution in model.attributions(row).items():
            non_null = [other[name] for other in applicants if other[name] is not None]
            decile = (
                0
                if row[name] is None
                else 10 * sum(value < row[name] for value in non_null) // len(non_null)
                + 1
            )
            buckets[name, decile].append((row[name], attribution))
    expected = []
    for (name, decile), pairs in buckets.items():
        values, attributions = np.array(pairs, float).T
        bounds = (values.min(), values.max()) if decile else (None, None)
        expected.append(
            (
                name,
                decile,
                len(pairs),
                *bounds,
                attributions.mean(),
                attributions.min(),
                attributions.max(),
            )
        )
    assert_same_rows(portfolio.attribution_by_value(spark, odd_dir), expected)


def test_shapley_tables_raise_when_size_limit_is_exceeded(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("riskframe.model.shapley.MAX_TABLE_BYTES", 100)
    with pytest.raises(ValueError, match="fewer or shallower trees"):
        ShapleyTables(bundles.read_bundle(spark, odd_dir, "live").explainer)
