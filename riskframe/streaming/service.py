"""End-to-end streaming service: score each request, log it and monitor the log for drift in a single query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.frames import with_sql_columns
from riskframe.model.bundle import Bundle
from riskframe.operators.drift import DEFAULT_DRIFT_CONFIG, DriftConfig
from riskframe.operators.drift_checks import CELL_WIDTH
from riskframe.operators.ordering import assign_row_numbers
from riskframe.operators.requests import validate
from riskframe.plans.scoring import DEFAULT_OPTIONS, ScoringOptions, answer
from riskframe.sources import answers, tables
from riskframe.streaming import drift_alerts, runtime
from riskframe.streaming.scoring import responses_path


def start_service(
    requests: DataFrame,
    bundle: Bundle,
    baseline_path: str,
    folder: str,
    options: ScoringOptions = DEFAULT_OPTIONS,
    every: int = drift_alerts.DEFAULT_CHECK_INTERVAL,
    rules: DriftConfig = DEFAULT_DRIFT_CONFIG,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate and score each distinct request once, and write a drift result once per `every` accepted requests.

    Responses are written before the drift checks run, so the checks never block them. Replays are idempotent: a
    replayed batch assigns the same log numbers, keeps its committed output and writes only what is missing.
    """
    monitor = drift_alerts.DriftMonitor.open(
        requests.sparkSession, folder, baseline_path, every, rules, CELL_WIDTH
    )

    def score_and_check(batch: DataFrame, batch_id: int) -> None:
        n_before = monitor.n_logged_before(batch.sparkSession, batch_id)
        # Sort rejected requests last, so that nulling their `log_no` leaves no gaps in the sequence.
        ordered, _ = assign_row_numbers(
            batch, ["rejected", "request_id"], "log_no", start=n_before + 1
        )
        numbered = with_sql_columns(ordered, log_no="IF(accepted, log_no, NULL)")
        # Score after the shuffle, so the wide response rows with their reason codes are written without being shuffled.
        responses = answer(numbered, bundle, options, numbered=True)
        tables.write_version(
            responses, responses_path(folder), batch_id, partition="outcome"
        )
        monitor.add_batch(
            numbered.filter("accepted"),
            n_before,
            batch.filter("accepted").count(),
            batch_id,
        )

    validated = validate(
        runtime.deduplicate_requests(requests).select(
            "request_id", "requested_at", "request_body"
        )
    )
    parsed = with_sql_columns(
        validated,
        rejected="NOT accepted",
        request_body="IF(accepted, NULL, request_body)",
    )
    writer = runtime.for_each_batch(parsed, score_and_check)
    return runtime.start(
        requests.sparkSession, writer, f"{folder}/checkpoint", interval
    )


def read_monitored_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read each accepted request's `log_no` and response, with the result of the drift check it triggered, if any."""
    request_id_col, *response_cols = answers.RESPONSE_COLUMNS
    drift_cols = "n_features_total", "n_features_drifted", "should_retrain"
    checks = drift_alerts.read_alerts(spark, folder).withColumnRenamed(
        "n_logged", "log_no"
    )
    scored = answers.read_scored(spark, responses_path(folder))
    return scored.join(checks, "log_no", "left").select(
        request_id_col, "log_no", *response_cols, *drift_cols
    )
