"""What-if replays that score the same applicants in two ways to find which decisions would change."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.frames import aggregate, with_sql_columns
from riskframe.functions.decisions import DEFAULT_POLICY, Policy
from riskframe.functions.sql_text import double
from riskframe.model.bundle import Bundle
from riskframe.operators import requests, scoring
from riskframe.operators.features import feature_vector_sql
from riskframe.operators.request_features import FeatureAlignment, align_features
from riskframe.schema import KEY_COL

# Relative tolerance within which a feature value is considered unchanged.
SKEW_TOLERANCE = 1e-9


def audit_serving_skew(
    table: DataFrame, bundle: Bundle, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Measure training-serving skew by scoring each application from the feature table and again as a request."""
    validated_df = requests.validate_columns(
        with_sql_columns(table, stored=feature_vector_sql(bundle.feature_names)),
        [KEY_COL, "stored"],
    )
    probabilities = {
        "table_probability": scoring.probability(bundle, "stored"),
        "request_probability": scoring.probability(
            bundle, "IF(accepted, served, NULL)"
        ),
    }
    scored_df = align_features(
        validated_df, bundle.feature_names, output="served"
    ).withColumns(probabilities)
    is_changed = f"(x, y) -> x IS NULL OR abs(y - x) > {double(SKEW_TOLERANCE)} * greatest(abs(x), 1D)"
    n_changed = f"size(array_remove(zip_with(stored, served, {is_changed}), false))"
    return scored_df.selectExpr(
        KEY_COL,
        "table_probability",
        f"{policy.decision('table_probability', bundle.threshold)} AS table_decision",
        "accepted",
        "request_probability",
        f"{policy.decision('request_probability', bundle.threshold)} AS request_decision",
        f"IF(accepted, bigint({n_changed}), NULL) AS n_features_changed",
    )


def compare_alignment_decisions(
    accepted_df: DataFrame,
    bundle: Bundle,
    alignment: FeatureAlignment,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each request's decision under `alignment` and whether it differs from that under the default alignment."""
    default_aligned_df = align_features(
        accepted_df, bundle.feature_names, output="usual_features"
    )
    vectors_df = align_features(default_aligned_df, bundle.feature_names, alignment)
    decisions_df = scoring.decide(
        vectors_df.withColumn("usual", scoring.probability(bundle, "usual_features")),
        bundle,
        policy,
    )
    changed_expr = (
        f"decision != {policy.decision('usual', bundle.threshold)} AS decision_changed"
    )
    return decisions_df.selectExpr(
        "request_id", "probability", "decision", changed_expr
    )


def compute_swap_matrix(
    accepted_df: DataFrame,
    retired: Bundle,
    live: Bundle,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Aggregate request counts and requested credit by each pair of `retired` and `live` model decisions."""
    bundles = {"retired": retired, "live": live}
    for role, bundle in bundles.items():
        accepted_df = align_features(
            accepted_df, bundle.feature_names, output=f"{role}_features"
        )
    probabilities = {
        role: scoring.probability(bundle, f"{role}_features")
        for role, bundle in bundles.items()
    }
    decisions = {
        f"{role}_decision": policy.decision(role, bundle.threshold)
        for role, bundle in bundles.items()
    }
    return aggregate(
        with_sql_columns(accepted_df.withColumns(probabilities), **decisions),
        list(decisions),
        n_requests="count(*)",
        credit_asked="sum(amt_credit)",
        **{f"mean_{role}_probability": f"avg({role})" for role in bundles},
    )
