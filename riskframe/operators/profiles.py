"""Data profiling: feature statistics, percentiles and join coverage between history tables and applications."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskframe.frames import aggregate, with_sql_columns, fill_missing_groups
from riskframe.functions.numbers import finite_or_null
from riskframe.functions.sql_text import double, string, string_literal_list
from riskframe.operators.drift import unpivot_features
from riskframe.operators.features import feature_vector_sql
from riskframe.operators.ranking import SKETCH_ACCURACY
from riskframe.schema import KEY_COL, LABEL_COL


def profile_features(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's missing count, range, standard deviation, and mean overall and per class."""
    values_df = table.selectExpr(
        LABEL_COL, f"posexplode({feature_vector_sql(features)}) AS (place, raw)"
    )
    profile_df = aggregate(
        with_sql_columns(values_df, value=finite_or_null("raw")),
        ["place"],
        n_missing="count_if(value IS NULL)",
        n_values="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        std_value="stddev_pop(value)",
        mean_defaulted=f"avg(IF({LABEL_COL} = 1, value, NULL))",
        mean_repaid=f"avg(IF({LABEL_COL} = 0, value, NULL))",
    )
    return fill_missing_groups(
        profile_df, "place", range(len(features)), ["n_missing", "n_values"]
    ).selectExpr(
        f"array({string_literal_list(features)})[place] AS feature",
        "place + 1L AS feature_no",
        *profile_df.columns[1:],
    )


def approx_percentiles(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each feature with a mergeable sketch. The relative rank error is at most 0.01%."""
    quantile_levels = ", ".join(double(percent / 100) for percent in range(1, 100))
    sketches_df = aggregate(
        unpivot_features(table, features),
        ["feature"],
        n_values="count(*)",
        percentiles=f"percentile_approx(feature_value, array({quantile_levels}), {SKETCH_ACCURACY})",
    )
    return sketches_df.selectExpr(
        "*", "posexplode(percentiles) AS (place, quantile_value)"
    ).selectExpr("feature", "place + 1L AS pct", "n_values", "quantile_value")


def compute_join_coverage(
    applications: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """For each history table, report unmatched rows and ids, applicants without history, and the most frequent id.

    All tables are unioned and counted per id in one shuffle, so no join is needed.
    """
    tables = {
        "applications": applications,
        **{f"rows_{i}": table for i, table in enumerate(histories.values())},
    }
    tagged_dfs = (
        table.selectExpr(f"bigint({KEY_COL}) AS id", f"{tag} AS tag")
        for tag, table in enumerate(tables.values())
    )
    id_counts_df = aggregate(
        reduce(DataFrame.union, tagged_dfs),
        ["id"],
        **{name: f"count_if(tag = {tag})" for tag, name in enumerate(tables)},
    )

    def coverage_sql(table_name: str, count_col: str) -> str:
        top_id_expr = (
            f"min(IF({count_col} > 0, struct(-{count_col} AS lightness, id), NULL))"
        )
        return f"""struct(
            {string(table_name)} AS table_name,
            coalesce(sum({count_col}), 0) AS n_rows,
            count_if({count_col} > 0) AS n_ids,
            coalesce(sum(IF(applications = 0, {count_col}, 0)), 0) AS n_unmatched_rows,
            count_if({count_col} > 0 AND applications = 0) AS n_unmatched_ids,
            count_if({count_col} = 0 AND applications > 0) AS n_applicants_without,
            {top_id_expr}.id AS top_id,
            -{top_id_expr}.lightness AS top_id_rows)"""

    coverage_structs = ", ".join(
        coverage_sql(name, f"rows_{i}") for i, name in enumerate(histories)
    )
    return aggregate(
        id_counts_df, [], coverage=f"array({coverage_structs})"
    ).selectExpr("inline(coverage)")
