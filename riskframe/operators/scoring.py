"""Score feature vectors with a model bundle to produce margins, probabilities and decisions.

All functions add columns row by row, without a shuffle, so they support both batch and streaming. Trees are evaluated
on Arrow batches because, as SQL, their thousands of branches would exceed Spark's code generation limits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from riskframe.frames import with_pushdown_barrier, with_sql_columns
from riskframe.functions.decisions import DEFAULT_POLICY, Policy
from riskframe.functions.vectors import (
    apply_vector_to_scalar_udf,
    apply_vector_to_array_udf,
)
from riskframe.model.bundle import Bundle, EnsembleMember
from riskframe.model.forest import Forest, sigmoid
from riskframe.operators.features import feature_vector_sql


def staged_margins(
    forest: Forest, width: int, stages: Sequence[int], vector_expr: str = "features"
) -> Column:
    """Return an array of the margins at each tree count in `stages`, computed in one pass over the forest."""
    return apply_vector_to_array_udf(
        lambda batch: forest.staged_margins(batch, stages), vector_expr, width
    )


def predict_out_of_fold(
    forests: Sequence[Forest], width: int, vector_expr: str = "features"
) -> Column:
    """Return the raw probability from `forests[fold]`. The row's `fold` is appended to the vector passed to the UDF."""

    def predict_batch(batch: np.ndarray) -> np.ndarray:
        margins = np.zeros(batch.shape[1])
        for fold in np.unique(batch[-1]):
            row_indices = np.flatnonzero(batch[-1] == fold)
            margins[row_indices] = forests[int(fold)].margin(
                batch.take(row_indices, axis=1)
            )
        return sigmoid(margins)

    return apply_vector_to_scalar_udf(
        predict_batch, f"array_append({vector_expr}, double(fold))", width + 1
    )


def _predict_calibrated(
    members: Sequence[EnsembleMember], batch: np.ndarray
) -> np.ndarray:
    return np.array(
        [member.calibration(sigmoid(member.forest.margin(batch))) for member in members]
    )


def member_probabilities(
    members: Sequence[EnsembleMember], width: int, vector_expr: str = "features"
) -> Column:
    """Return an array of each ensemble member's calibrated probability."""
    return apply_vector_to_array_udf(
        lambda batch: _predict_calibrated(members, batch), vector_expr, width
    )


def probability(bundle: Bundle, vector_expr: str = "features") -> Column:
    """Return the calibrated probability of default, averaged over the ensemble members."""
    members = bundle.members
    width = len(bundle.feature_names)
    return apply_vector_to_scalar_udf(
        lambda batch: sum(_predict_calibrated(members, batch)) / len(members),
        vector_expr,
        width,
    )


def with_feature_vector(table: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Add the `features` vector, matching the model's features to the table's columns by name."""
    return with_sql_columns(table, features=feature_vector_sql(feature_names))


def predict(vectors_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add the explainer forest's `margin` and `raw_probability`, and the ensemble's calibrated `probability`."""

    def predict_batch(batch: np.ndarray) -> np.ndarray:
        forests = {bundle.explainer, *(member.forest for member in bundle.members)}
        margins = {forest: forest.margin(batch) for forest in forests}
        calibrated = [
            member.calibration(sigmoid(margins[member.forest]))
            for member in bundle.members
        ]
        margin = margins[bundle.explainer]
        return np.array([margin, sigmoid(margin), sum(calibrated) / len(calibrated)])

    predictions_df = vectors_df.withColumn(
        "_all",
        apply_vector_to_array_udf(predict_batch, "features", len(bundle.feature_names)),
    )
    return with_sql_columns(
        predictions_df,
        margin="_all[0]",
        raw_probability="_all[1]",
        probability="_all[2]",
    ).drop("_all")


def decide(
    vectors_df: DataFrame, bundle: Bundle, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the unrounded `probability` and the `decision`, `risk_tier` and `credit_limit_factor` derived from it."""
    return with_sql_columns(
        with_pushdown_barrier(
            vectors_df.withColumn("probability", probability(bundle)), "probability"
        ),
        decision=policy.decision("probability", bundle.threshold),
        risk_tier=policy.risk_tier("probability"),
        credit_limit_factor=policy.credit_limit_factor("probability"),
    )


def score_feature_table(
    table: DataFrame, bundle: Bundle, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Assemble feature vectors from a feature table and score them with `decide`."""
    return decide(with_feature_vector(table, bundle.feature_names), bundle, policy)
