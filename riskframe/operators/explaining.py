"""Model explainability: exact Shapley values per row, top risk factors, and aggregate feature importance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskframe.frames import aggregate, with_sql_columns
from riskframe.functions.decisions import REPORTED_DECIMALS
from riskframe.functions.sql_text import string_literal_list
from riskframe.functions.vectors import apply_vector_to_array_udf, apply_vector_udf
from riskframe.model.batches import to_lists
from riskframe.model.bundle import Bundle
from riskframe.model.shapley import ShapleyTables
from riskframe.operators.ordering import running_totals
from riskframe.schema import REASONS_TYPE

N_REASONS = 5
N_SUMMARY_FEATURES = 15


def with_attributions(vectors_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add `attributions`: Shapley values in log-odds, in feature order, summing to the margin minus its expected value."""
    shapley_tables = ShapleyTables(bundle.explainer)
    return vectors_df.withColumn(
        "attributions",
        apply_vector_to_array_udf(
            shapley_tables, "features", len(bundle.feature_names)
        ),
    )


def with_reasons(
    vectors_df: DataFrame, bundle: Bundle, n_reasons: int = N_REASONS
) -> DataFrame:
    """Add `top_risk_factors`: the top attributions by descending absolute value. Ties keep feature order."""
    shapley_tables = ShapleyTables(bundle.explainer)
    feature_names = bundle.feature_names

    def compute_top_reasons(feature_columns: np.ndarray) -> pa.Array:
        attributions = np.ascontiguousarray(shapley_tables(feature_columns).T)
        top_indices = np.argsort(-np.abs(attributions), axis=1, kind="stable")[
            :, :n_reasons
        ]
        impacts = np.take_along_axis(attributions, top_indices, axis=1).ravel()
        reason_fields = {
            "feature": pa.array(feature_names).take(top_indices.ravel()),
            "impact": pa.array(impacts.round(REPORTED_DECIMALS) + 0.0),
            "direction": pc.if_else(impacts > 0, "increases_risk", "decreases_risk"),
        }
        return to_lists(
            pa.StructArray.from_arrays(
                list(reason_fields.values()), list(reason_fields)
            ),
            top_indices.shape[1],
        )

    return vectors_df.withColumn(
        "top_risk_factors",
        apply_vector_udf(
            compute_top_reasons, "features", len(feature_names), REASONS_TYPE
        ),
    )


def _explode_attributions(
    attributions_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode attributions to one row per input row and feature index (`place`).

    Using `posexplode_outer` stops Spark from inferring a filter that would evaluate the UDF a second time.
    """
    exploded_df = attributions_df.selectExpr(
        *keep_cols, "features", "posexplode_outer(attributions) AS (place, attribution)"
    )
    return exploded_df.filter("place >= 0").selectExpr(
        *keep_cols, "place", "features[place] AS feature_value", "attribution"
    )


def _feature_name_sql(index_col: str, feature_names: Sequence[str]) -> str:
    return f"array({string_literal_list(feature_names)})[{index_col}] AS feature"


def unpivot_attributions(
    attributions_df: DataFrame, feature_names: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Unpivot `with_attributions` output into rows of `keep_cols`, feature, feature value and attribution."""
    feature_sql = _feature_name_sql("place", feature_names)
    return _explode_attributions(attributions_df, keep_cols).selectExpr(
        *keep_cols, feature_sql, "feature_value", "attribution"
    )


def summarize_attributions(
    attributions_df: DataFrame,
    feature_names: Sequence[str],
    n_features: int = N_SUMMARY_FEATURES,
) -> DataFrame:
    """Rank the features by their mean absolute attribution; ties keep feature order."""
    per_feature_df = aggregate(
        _explode_attributions(attributions_df),
        ["place"],
        mean_abs_attribution="avg(abs(attribution))",
        min_attribution="min(attribution)",
        max_attribution="max(attribution)",
        n_rows="count(*)",
    )
    ranked_df = per_feature_df.selectExpr(
        "sort_array(collect_list(struct(-mean_abs_attribution AS weakness, *))) AS entries"
    )
    return ranked_df.selectExpr(
        f"posexplode(slice(entries, 1, {n_features})) AS (index, entry)"
    ).selectExpr(
        "index + 1L AS rank_no",
        _feature_name_sql("entry.place", feature_names),
        *(f"entry.{name}" for name in per_feature_df.columns[1:]),
    )


def summarize_attributions_by_value(
    attributions_df: DataFrame, feature_names: Sequence[str], n_bands: int = 10
) -> DataFrame:
    """Summarize each feature's attributions by quantile band of its values, numbered in ascending value order.

    Tied values all go in the band of their lowest rank, so band numbers may be skipped. Missing values form band 0.
    """
    per_value_df = aggregate(
        with_sql_columns(
            _explode_attributions(attributions_df), is_missing="feature_value IS NULL"
        ),
        ["place", "is_missing", "feature_value"],
        n="count(*)",
        total="sum(attribution)",
        lowest="min(attribution)",
        highest="max(attribution)",
    )
    cumulative_df = running_totals(
        per_value_df, ["place", "is_missing"], ["feature_value"], ["n"]
    )
    bands_df = aggregate(
        with_sql_columns(
            cumulative_df,
            band_no=f"IF(is_missing, 0, (n_so_far - n) * {n_bands} DIV n_total + 1)",
        ),
        ["place", "band_no"],
        n_rows="sum(n)",
        min_value="min(feature_value)",
        max_value="max(feature_value)",
        mean_attribution="sum(total) / sum(n)",
        min_attribution="min(lowest)",
        max_attribution="max(highest)",
    )
    return bands_df.selectExpr(
        _feature_name_sql("place", feature_names), *bands_df.columns[1:]
    )


def count_adverse_reasons(decisions_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Count how often each feature is an adverse reason, per decision. Approved rows are filtered out before the UDF."""
    reasons_df = with_reasons(
        decisions_df.filter("decision != 'APPROVE'"), bundle
    ).selectExpr(
        "decision",
        "posexplode_outer(filter(top_risk_factors, r -> r.direction = 'increases_risk')) AS (place, reason)",
    )
    # Every request has one first row, even with no adverse reason, so `n_first` sums to the request count per decision.
    counts_df = aggregate(
        with_sql_columns(reasons_df, feature="reason.feature"),
        ["decision", "feature"],
        n_requests="count(*)",
        n_first="count_if(coalesce(place, 0) = 0)",
        mean_impact="avg(reason.impact)",
    )
    shares_df = with_sql_columns(
        counts_df,
        request_share="n_requests / sum(n_first) OVER (PARTITION BY decision)",
    )
    return shares_df.filter("feature IS NOT NULL").select(
        "decision", "feature", "n_requests", "n_first", "request_share", "mean_impact"
    )


def compute_split_importance(
    models_df: DataFrame, nodes_df: DataFrame, n_features: int = 10
) -> DataFrame:
    """Return each model's top features by share of tree splits; ties keep the model's feature order."""
    keys = ["model_name", "feature"]
    split_counts_df = aggregate(
        with_sql_columns(nodes_df.filter("left_no != -1"), feature="split_feature"),
        keys,
        n_splits="count(*)",
    )
    model_features_df = models_df.selectExpr(
        "model_name", "posexplode(feature_names) AS (place, feature)"
    )
    ranked_df = (
        model_features_df.join(split_counts_df, keys, "left")
        .fillna(0, ["n_splits"])
        .selectExpr(
            "model_name",
            "bigint(row_number() OVER (PARTITION BY model_name ORDER BY n_splits DESC, place)) AS rank_no",
            "feature",
            "n_splits",
            "bround(try_divide(100D * n_splits, sum(n_splits) OVER (PARTITION BY model_name)), 2) AS importance_pct",
        )
    )
    return ranked_df.filter(f"rank_no <= {n_features}")
