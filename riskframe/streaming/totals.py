"""Streaming aggregate tables: decisions per day, validation errors per day and repayments per applicant.

Each batch writes a table version keyed by its batch id, so a replayed batch is never double-counted. There are no
watermarks: late rows update their original group, however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.frames import aggregate, with_sql_columns
from riskframe.functions.decisions import DEFAULT_POLICY, Policy
from riskframe.model.bundle import Bundle
from riskframe.operators import features, requests, scoring
from riskframe.operators.request_features import align_features
from riskframe.schema import KEY_COL
from riskframe.session import run_concurrently
from riskframe.sources import tables
from riskframe.streaming import runtime

_DECISION_KEYS = ("request_date", "decision")
_OUTCOME_KEYS = ("request_date", "outcome")
_REQUEST_DATE = "to_date(requested_at)"


def start_daily_decisions(
    stream: DataFrame,
    bundle: Bundle,
    folder: str,
    policy: Policy = DEFAULT_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Aggregate request count, requested credit and mean risk by day and decision, upserting each batch's changes."""
    accepted = requests.accepted(
        requests.validate(runtime.deduplicate_requests(stream))
    )
    decisions = scoring.decide(
        align_features(accepted, bundle.feature_names), bundle, policy
    )
    totals = aggregate(
        with_sql_columns(decisions, request_date=_REQUEST_DATE),
        _DECISION_KEYS,
        n_requests="count(*)",
        credit_asked="sum(amt_credit)",
        mean_probability="avg(probability)",
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        tables.upsert(changes, f"{folder}/totals", _DECISION_KEYS, batch_id)

    writer = runtime.for_each_batch(totals, upsert_batch).outputMode("update")
    return runtime.start(stream.sparkSession, writer, f"{folder}/checkpoint", interval)


def read_daily_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_upserted(spark, f"{folder}/totals", _DECISION_KEYS)


def start_rejection_counts(
    stream: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Count accepted requests and each validation error per day, and append rejected requests to a quarantine table."""

    def update_counts(validated: DataFrame, batch_id: int) -> None:
        outcomes = validated.selectExpr(
            f"{_REQUEST_DATE} AS request_date",
            "explode(IF(accepted, array('accepted'), errors)) AS outcome",
            "1L AS n_requests",
            "request_id AS first_request_id",
        )
        if previous_folder := tables.find_version_folder(
            validated.sparkSession, f"{folder}/counts", batch_id - 1
        ):
            outcomes = outcomes.unionByName(
                validated.sparkSession.read.schema(outcomes.schema).parquet(
                    previous_folder
                )
            )
        counts = aggregate(
            outcomes,
            _OUTCOME_KEYS,
            n_requests="sum(n_requests)",
            first_request_id="min(first_request_id)",
        )
        tables.write_version(counts, f"{folder}/counts", batch_id)

    def write_batch(validated: DataFrame, batch_id: int) -> None:
        run_concurrently(
            validated.sparkSession,
            lambda: tables.write_version(
                requests.rejected(validated), f"{folder}/quarantine", batch_id
            ),
            lambda: update_counts(validated, batch_id),
        )

    validation_results = requests.select_validation_results(
        requests.validate(runtime.deduplicate_requests(stream))
    )
    writer = runtime.for_each_batch(validation_results, write_batch)
    return runtime.start(stream.sparkSession, writer, f"{folder}/checkpoint", interval)


def read_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_latest(spark, f"{folder}/counts")


def read_rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_appended(spark, f"{folder}/quarantine")


def start_installment_features(
    payments: DataFrame,
    applications: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update each applicant's repayment features, initialized to zero.

    Running sums are pre-aggregated map-side and kept in the state store, and each batch upserts only the changed ids.
    Unknown applicant ids are filtered out on read, which avoids scanning all applicants in every batch.
    """
    path = f"{folder}/features"
    initial_features = applications.selectExpr(
        f"bigint({KEY_COL}) AS {KEY_COL}",
        "0L AS install_count",
        "0L AS install_late_count",
        "0D AS install_avg_delay_days",
    )
    tables.write_version(initial_features, path, 0)

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        tables.upsert(changes.fillna(0), path, [KEY_COL], batch_id + 1)

    writer = runtime.for_each_batch(
        features.aggregate_installments(payments), upsert_batch
    ).outputMode("update")
    return runtime.start(
        payments.sparkSession, writer, f"{folder}/checkpoint", interval
    )


def read_installment_features(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/features"
    applicants = spark.read.schema(f"{KEY_COL} bigint").parquet(
        tables.find_version_folder(spark, path, 0)
    )
    return tables.read_upserted(spark, path, [KEY_COL]).join(
        applicants, KEY_COL, "left_semi"
    )
