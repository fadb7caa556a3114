from __future__ import annotations

import json
from collections import Counter, defaultdict
from statistics import mean

import pytest

from riskframe.frames import create_local_df
from riskframe.functions.decisions import DEFAULT_POLICY
from riskframe.queries import requests
from tests.brute_force import Model
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def results(spark, odd_dir) -> list:
    return sorted(requests.score_applications(spark, odd_dir).collect())


def evaluate_policy(spark, probabilities, *exprs: str) -> list[tuple]:
    return (
        create_local_df(spark, zip(probabilities), "p double")
        .selectExpr(*exprs)
        .collect()
    )


def test_risk_tier_lower_bounds_are_inclusive(spark):
    exprs = DEFAULT_POLICY.risk_tier("p"), DEFAULT_POLICY.credit_limit_factor("p")
    expected = [
        ("low", 1.0),
        ("medium", 0.75),
        ("high", 0.4),
        ("very_high", 0.0),
        (None, None),
    ]
    assert evaluate_policy(spark, [0.1999, 0.2, 0.4, 0.6, None], *exprs) == expected


def test_manual_review_includes_both_bounds(spark):
    decisions = evaluate_policy(
        spark, [0.34, 0.35, 0.75, 0.76, None], DEFAULT_POLICY.decision("p", 0.5)
    )
    assert [row[0] for row in decisions] == [
        "APPROVE",
        "MANUAL_REVIEW",
        "MANUAL_REVIEW",
        "DECLINE",
        None,
    ]


def test_results_match_reference_model_for_each_feature_vector(spark, odd_dir, results):
    model = Model.read(odd_dir)
    vectors = sorted(requests.align_request_features(spark, odd_dir).collect())
    assert [result.request_id for result in results] == [
        vector.request_id for vector in vectors
    ]
    assert len({result.decision for result in results}) > 1
    for result, vector in zip(results, vectors):
        features = dict(zip(model.bundle["feature_names"], vector.features))
        probability, threshold = model.probability(features), model.bundle["threshold"]
        decision_index = (probability >= 0.7 * threshold) + (
            probability > 1.5 * threshold
        )
        tier_index = sum(probability >= bound for bound in (0.2, 0.4, 0.6))
        assert result.default_probability == round(probability, 4)
        assert (
            result.decision == ["APPROVE", "MANUAL_REVIEW", "DECLINE"][decision_index]
        )
        assert result.risk_tier == ["low", "medium", "high", "very_high"][tier_index]
        assert result.credit_limit_factor == [1, 0.75, 0.4, 0][tier_index]
        expected_reasons = [
            (name, pytest.approx(impact, abs=5.01e-5), direction)
            for name, impact, direction in model.reasons(features)
        ]
        assert result.top_risk_factors == expected_reasons


def test_response_json_round_trips_to_results(spark, odd_dir, results):
    response_rows = sorted(requests.response_json(spark, odd_dir).collect())
    assert [json.loads(row.response) for row in response_rows] == [
        result.asDict(recursive=True) for result in results
    ]
    assert [row.factor_names for row in response_rows] == [
        [r.feature for r in result.top_risk_factors] for result in results
    ]


def test_adverse_reasons_are_counted_per_decision(spark, odd_dir, results):
    occurrences_by_key = defaultdict(list)
    decision_counts = Counter(result.decision for result in results)
    for result in (result for result in results if result.decision != "APPROVE"):
        adverse_reasons = [
            reason
            for reason in result.top_risk_factors
            if reason.direction == "increases_risk"
        ]
        for rank, reason in enumerate(adverse_reasons):
            occurrences_by_key[result.decision, reason.feature].append(
                (rank == 0, reason.impact)
            )
    expected = []
    for (decision, feature), occurrences in occurrences_by_key.items():
        is_top_reason, impacts = zip(*occurrences)
        expected.append(
            (
                decision,
                feature,
                len(occurrences),
                sum(is_top_reason),
                len(occurrences) / decision_counts[decision],
                mean(impacts),
            )
        )
    assert_same_rows(requests.decline_reason_counts(spark, odd_dir), expected)
