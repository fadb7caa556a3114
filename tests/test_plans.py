"""Tests for the physical plan properties that determine scalability and fault tolerance."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from riskframe.frames import broadcast_if_small
from riskframe.operators import drift, drift_checks, drift_periods, ranking
from riskframe.operators.ordering import running_totals
from riskframe.queries import catalog, features, inputs
from riskframe.streaming import runtime
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def nothing_looks_small(settings, many_partitions):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def test_history_tables_are_partially_aggregated_before_single_shuffle(spark, odd_dir):
    plan = get_query_plan(features.flat_feature_table(spark, odd_dir))
    assert plan.count("Exchange") == 4
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_count", plan
            )
        )
        == 3
    )
    assert "organization_type" not in plan and "amt_payment" not in plan


def test_holdout_filter_is_pushed_down_to_every_scan(spark, odd_dir):
    plan = get_query_plan(inputs.holdout_rows(spark, odd_dir))
    assert len(re.findall(r"PushedFilters: .*GreaterThan\(sk_id_curr", plan)) == 4


def test_ranking_spreads_skewed_scores_across_partitions(spark):
    df = spark.range(40_000).selectExpr(
        "id AS sk_id_curr", "IF(id % 2 = 0, 0.5D, rand(1)) AS score", "0 AS target"
    )
    ranked_pdf = (
        ranking.review_order(df)
        .selectExpr("spark_partition_id() AS task", "rank_no")
        .toPandas()
    )
    partition_sizes = ranked_pdf.task.value_counts()
    assert len(partition_sizes) == 8 and partition_sizes.max() < 10_000


def test_high_cardinality_features_are_limited_before_shuffle_by_feature(spark):
    counts_df = spark.range(9).selectExpr(
        "string(id % 2) AS feature", "id AS feature_value", "id AS n_ref", "id AS n_cur"
    )
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_query_plan(drift.compute_low_cardinality_statistics(counts_df)),
    )


def test_baseline_is_not_replicated_per_period(spark, monkeypatch):
    def running_totals_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        input_row_counts.append(df.count())
        return running_totals(df, *args, **kwargs)

    input_row_counts = []
    monkeypatch.setattr(drift_periods, "running_totals", running_totals_spy)
    baseline_df = spark.range(2000).selectExpr(
        "'a' AS feature", "double(id) AS feature_value"
    )
    current_df = spark.range(500).selectExpr(
        "id % 100 AS week", "'a' AS feature", "id * 3.5D AS feature_value"
    )
    assert (
        drift_periods.compute_period_statistics(baseline_df, current_df, "week").count()
        == 100
    )
    assert sum(input_row_counts) <= 3 * (2000 + 500)


def test_streaming_requests_are_locally_deduplicated_before_shuffle(spark, tmp_path):
    plan = get_query_plan(
        runtime.deduplicate_requests(runtime.read_requests(spark, str(tmp_path)))
    )
    assert (
        plan.index("StreamingDeduplicate")
        < plan.index("Exchange")
        < plan.index("MapInArrow")
    )


@pytest.mark.parametrize(
    ("row_bytes", "is_broadcast"), [("8", True), ("1000000000", False)]
)
def test_join_side_is_broadcast_only_below_size_limit(spark, row_bytes, is_broadcast):
    joined_df = spark.range(9).join(broadcast_if_small(spark.range(9), row_bytes), "id")
    assert ("Broadcast" in get_query_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("name", ["ordered_split", "cap_curve", "isotonic_calibration"])
def test_result_is_unchanged_after_shuffle_output_loss(spark, odd_dir, name):
    result_df = catalog.all_queries()[name](spark, odd_dir)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)


def test_bins_accumulate_in_one_shuffle_with_multiple_increments_per_check(spark):
    bin_exprs = (
        "'a' AS feature",
        "double(NULL) AS ref_std",
        "7L AS cell",
        "0L AS n_ref",
        "1L AS n_cur",
        "0D AS ref_sum",
    )
    value_exprs = (f"double(id) AS {name}" for name in ("cur_sum", "low", "high"))
    increments_df = spark.range(6).selectExpr(
        *bin_exprs, *value_exprs, "bigint(array(1, 1, 3, 3, 3, 5)[id]) AS check_no"
    )
    bins_df = drift_checks.cells_at_checks(increments_df, 4)
    assert get_query_plan(bins_df).count("Exchange") == 1
    expected = [
        (1, 2, 1.0, 0.0, 1.0),
        (2, 2, 1.0, 0.0, 1.0),
        (3, 5, 10.0, 0.0, 4.0),
        (4, 5, 10.0, 0.0, 4.0),
    ]
    assert_same_rows(
        bins_df.select("check_no", "n_cur", "cur_sum", "low", "high"), expected
    )
