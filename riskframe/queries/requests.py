"""Queries over scoring requests: parsing, validation, decisions and what-if replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import explaining, replays, requests
from riskframe.operators.request_features import (
    FeatureAlignment,
    align_features,
    compute_derived_features,
)
from riskframe.operators.scoring import decide
from riskframe.plans import monitoring, scoring
from riskframe.queries import inputs
from riskframe.session import materialize, make_scratch_path
from riskframe.sources import answers, bundles, deliveries, tables


def _load_requests_and_live_bundle(spark: SparkSession, data_dir: str) -> list:
    return inputs.load_concurrently(
        spark, data_dir, inputs.accepted_requests, inputs.live_bundle
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's 20 numeric fields as submitted, along with any unknown keys."""
    parsed_df = requests.parse(
        requests.deduplicate_requests(inputs.raw_requests(spark, data_dir))
    )
    return parsed_df.select(
        "request_id", "is_object", *requests.FIELD_NAMES, "extra_keys"
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's acceptance status and all validation errors, and quarantine rejected requests."""
    validated_df = inputs.validated_requests(spark, data_dir)
    results_df = materialize(requests.select_validation_results(validated_df))
    tables.write_version(
        requests.rejected(results_df), make_scratch_path(spark, "quarantine")
    )
    return results_df.select("request_id", "accepted", "errors")


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requests as typed rows, with default values for omitted fields."""
    return inputs.accepted_requests(spark, data_dir).select(
        "request_id", *requests.FIELD_NAMES
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six derived scoring features for each accepted request."""
    return compute_derived_features(inputs.accepted_requests(spark, data_dir))


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each accepted request to the feature vector that the live model expects."""
    accepted_df, live_settings = inputs.load_concurrently(
        spark, data_dir, inputs.accepted_requests, inputs.live_settings
    )
    return align_features(accepted_df, live_settings.feature_names).select(
        "request_id", "features"
    )


def score_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job end to end.

    Return the probability, decision, risk tier, credit limit factor and top five risk factors per accepted request.
    """
    raw_df, live_bundle = inputs.load_concurrently(
        spark, data_dir, inputs.raw_requests, inputs.live_bundle
    )
    return scoring.score_requests(
        raw_df, live_bundle, make_scratch_path(spark, "answers")
    ).select(*answers.RESPONSE_COLUMNS)


def response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scoring results as JSON Lines for client systems and read them back."""
    path = make_scratch_path(spark, "responses")
    answers.write_responses(score_applications(spark, data_dir), path)
    return answers.read_responses(spark, path).selectExpr(
        "request_id",
        "response",
        "decision",
        "default_probability",
        "top_risk_factors.feature AS factor_names",
    )


def scoring_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of predictions served and the active threshold."""
    accepted_df, live_settings = inputs.load_concurrently(
        spark, data_dir, inputs.accepted_requests, inputs.live_settings
    )
    return monitoring.scoring_status(accepted_df, live_settings.threshold)


def score_delivered_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each applicant in the CSV delivery using their stored history.

    Return the probability, decision and top five risk factors per applicant.
    """
    lines_df = deliveries.read_delivery(
        spark, tables.table_path(data_dir, "application_csv_lines")
    )
    live_bundle = inputs.live_bundle(spark, data_dir)
    output_dir = make_scratch_path(spark, "delivery")
    return scoring.score_delivery(lines_df, data_dir, live_bundle, output_dir)


def score_case_sensitive_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore with case-sensitive feature name matching, which drops seven inputs, and flag changed decisions."""
    return replays.compare_alignment_decisions(
        *_load_requests_and_live_bundle(spark, data_dir),
        FeatureAlignment(case_sensitive=True),
    )


def score_with_gaps_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore with absent features left as missing values, as in training, and flag changed decisions."""
    return replays.compare_alignment_decisions(
        *_load_requests_and_live_bundle(spark, data_dir),
        FeatureAlignment(keep_missing=True),
    )


def decline_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adverse reasons for declined and manually reviewed requests."""
    accepted_df, live_bundle = _load_requests_and_live_bundle(spark, data_dir)
    return explaining.count_adverse_reasons(
        decide(align_features(accepted_df, live_bundle.feature_names), live_bundle),
        live_bundle,
    )


def bundle_swap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all accepted requests under the retired and live models and return the decision swap matrix."""
    retired_bundle, live_bundle = bundles.read_bundles(
        spark, data_dir, [inputs.RETIRED_MODEL_NAME, inputs.LIVE_MODEL_NAME]
    )
    return replays.compute_swap_matrix(
        inputs.accepted_requests(spark, data_dir), retired_bundle, live_bundle
    )
