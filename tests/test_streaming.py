"""Tests that streaming output matches batch output, regardless of micro-batch boundaries, restarts and replays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskframe.frames import aggregate, with_sql_columns
from riskframe.operators import drift, drift_checks
from riskframe.operators.drift import DriftConfig
from riskframe.plans import monitoring
from riskframe.queries import features, inputs
from riskframe.sources import cell_values, tables
from riskframe.streaming import drift_alerts, runtime, totals
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def live(spark, odd_dir):
    return inputs.live_bundle(spark, odd_dir)


@pytest.fixture(scope="module")
def request_batches(spark, odd_dir) -> list[DataFrame]:
    """Return a small batch, an empty batch, and two batches that each redeliver all earlier requests."""
    raw_df = inputs.raw_requests(spark, odd_dir)
    return [
        raw_df.filter(f"request_id < {2**60 + count}") for count in (40, 0, 300, 600)
    ]


def run_with_crash_recovery(
    base_dir: Path,
    batches: Sequence[DataFrame],
    start_query: Callable[[DataFrame], StreamingQuery],
    read_stream=runtime.read_requests,
) -> None:
    """Stream all but the last batch, delete the latest commit to simulate a crash, then restart with the last batch."""
    spark = batches[0].sparkSession
    input_dir = str(base_dir / "inbox")
    for batch_df in batches[:-1]:
        batch_df.coalesce(1).write.mode("append").parquet(input_dir)
    start_query(read_stream(spark, input_dir, 1)).awaitTermination()

    last_batch_id = len(batches) - 2
    (base_dir / f"checkpoint/commits/{last_batch_id}").unlink()
    (base_dir / f"checkpoint/commits/.{last_batch_id}.crc").unlink(missing_ok=True)
    batches[-1].coalesce(1).write.mode("append").parquet(input_dir)
    start_query(read_stream(spark, input_dir, 1)).awaitTermination()


def test_streaming_installment_features_match_batch_feature_table(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "SNAPSHOT_INTERVAL", 2)
    applications_df, payments_df = tables.read_tables(
        spark, odd_dir, ["application_train", "installments_payments"]
    )

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        return totals.start_installment_features(
            stream_df, applications_df, str(tmp_path)
        )

    def spy_upsert(changes_df: DataFrame, *args) -> None:
        scanned_files.extend(
            path for path in changes_df.inputFiles() if "/inbox/" not in path
        )
        original_upsert(changes_df, *args)

    scanned_files, original_upsert = [], tables.upsert
    monkeypatch.setattr(tables, "upsert", spy_upsert)
    batches = [
        payments_df.filter(f"num_instalment_number % 3 = {remainder}")
        for remainder in range(3)
    ]
    run_with_crash_recovery(tmp_path, batches, start_query, runtime.read_payments)
    streamed_df = totals.read_installment_features(spark, str(tmp_path))
    assert_same_rows(
        streamed_df,
        features.flat_feature_table(spark, odd_dir).select(streamed_df.columns),
    )
    assert not scanned_files


def test_alerts_match_batch_drift_checks_on_cumulative_requests(
    spark, odd_dir, tmp_path, request_batches, caplog
):
    config = DriftConfig(max_small_baseline=100)
    baseline_path = inputs.baseline_path(spark, odd_dir)
    check_interval = 170

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        return drift_alerts.start_drift_alerts(
            stream_df,
            baseline_path,
            str(tmp_path),
            check_interval,
            config,
            cell_width=0.5,
        )

    assert drift_alerts.read_alerts(spark, str(tmp_path)).isEmpty()
    run_with_crash_recovery(tmp_path, request_batches, start_query)

    log_df = inputs.stored_log(spark, odd_dir)
    baseline_df = tables.read_latest(spark, baseline_path)
    request_ids = sorted(row.request_id for row in log_df.collect())
    expected = []
    for n_logged in range(check_interval, len(request_ids) + 1, check_interval):
        report_df = monitoring.compute_request_drift(
            log_df.filter(f"request_id <= {request_ids[n_logged - 1]}"),
            baseline_df,
            config,
        )
        expected.append(
            (
                n_logged,
                request_ids[n_logged - 1],
                *drift.summarize_drift(report_df, rules=config).first(),
            )
        )
    assert len(expected) == 3 and "Retraining is advised" in caplog.text
    assert_same_rows(drift_alerts.read_alerts(spark, str(tmp_path)), expected)
    streamed_log_df = drift_alerts.read_request_log(spark, str(tmp_path)).select(
        "log_no", "request_id"
    )
    assert_same_rows(streamed_log_df, enumerate(request_ids, start=1))


def test_drift_score_near_threshold_is_resolved_without_request_log(
    spark, tmp_path, monkeypatch
):
    """Each batch is the baseline shifted by about 0.1 standard deviations. No request log is written."""
    baseline_path = str(tmp_path / "baseline")
    shift_factors = (1 + 1e-7, 1 - 4e-7, 1 + 6e-7, 1 - 9e-7)
    read_dfs = []
    baseline_df = spark.range(1200).selectExpr("id", "double(id) AS amt_credit")
    tables.write_version(baseline_df.drop("id"), baseline_path)
    threshold = baseline_df.selectExpr("0.1D * stddev_pop(amt_credit)").first()[0]
    original_read = cell_values.read
    monkeypatch.setattr(
        cell_values,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )

    monitor = drift_alerts.DriftMonitor.open(
        spark, str(tmp_path), baseline_path, 1200, DriftConfig(), 0.02
    )
    for batch_id, shift_factor in enumerate(shift_factors):
        columns = (
            f"id + {1200 * batch_id + 1} AS log_no",
            "id AS request_id",
            f"id + {threshold * shift_factor}D AS amt_credit",
        )
        extras = (
            "CAST(map() AS map<string, string>) AS extras",
            "CAST(array() AS array<string>) AS extra_keys",
        )
        monitor.add_batch(
            baseline_df.selectExpr(*columns, *extras), 1200 * batch_id, 1200, batch_id
        )
    alerts = sorted(drift_alerts.read_alerts(spark, str(tmp_path)).collect())
    assert [alert.n_features_drifted for alert in alerts] == [1, 0, 1, 0]
    assert (
        len(read_dfs) == len(shift_factors)
        and sum(df.count() for df in read_dfs) < 1200
    )


def test_baseline_is_aggregated_once_and_only_shared_features_are_checked(
    spark, tmp_path, count_rows
):
    baseline_path = str(tmp_path / "baseline")
    output_dir = str(tmp_path)
    columns = (
        "IF(id < 30, double(id % 3), NULL) AS amt_credit",
        "double(id) AS never_sent",
        "double(NULL) AS blank",
    )
    tables.write_version(spark.range(40).selectExpr(*columns), baseline_path)
    baseline_counter = count_rows(monitoring, "baseline_values")
    cell_counter = count_rows(drift_checks, "cells_at_checks")

    for _ in range(2):
        monitor = drift_alerts.DriftMonitor.open(
            spark, output_dir, baseline_path, 120, DriftConfig(), 0.02
        )
    assert baseline_counter.value == 2 * (
        30 + 40
    ), "one pass for the scales, one for the counts, and none at a restart"

    extras = (
        "CAST(map() AS map<string, string>) AS extras",
        "CAST(array() AS array<string>) AS extra_keys",
    )
    log_df = spark.range(240).selectExpr(
        "id + 1 AS log_no", "id AS request_id", "id % 3 AS amt_credit", *extras
    )
    monitor.add_batch(log_df, 0, 240, 0)
    assert cell_counter.value == 2 * 3 and monitor.n_logged_before(spark, 1) == 240
    assert drift_alerts.read_drift_report(spark, output_dir).collect() == [
        (2, "amt_credit", "chi_square", 30, 240, False)
    ]


def test_cell_values_read_uses_compacted_versions_and_predicate_pushdown(
    spark, tmp_path, capsys
):
    for version in range(7):
        values_df = spark.range(4).selectExpr(
            "'a' AS feature", "id AS cell", "double(id) AS feature_value", "0L AS n_ref"
        )
        cell_values.add(
            with_sql_columns(values_df, n_cur=f"{10**version}L"), str(tmp_path), version
        )
    result_df = cell_values.read(values_df.filter("cell = 2"), str(tmp_path), 5)
    assert sorted(row.n_cur for row in result_df.collect()) == [1, 11_110, 100_000]
    result_df.explain("formatted")
    assert "EqualTo(cell,2)" in capsys.readouterr().out
