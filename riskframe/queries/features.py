"""Queries for per-applicant features and the ingestion of delivered applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import create_local_df
from riskframe.operators import features, profiles
from riskframe.plans import feature_table, ingest
from riskframe.plans.workspace import Workspace
from riskframe.queries import inputs
from riskframe.session import make_scratch_path
from riskframe.sources import deliveries, tables

_HISTORIES = (
    "bureau",
    "previous_application",
    "installments_payments",
    "pos_cash_balance",
    "credit_card_balance",
)


def _get_delivery_path(data_dir: str) -> str:
    return tables.table_path(data_dir, "application_csv_lines")


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of the seven lending tables with its type, row count and missing values."""
    return ingest.describe_columns(spark, data_dir)


def flat_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row of 36 risk features per applicant from the application table and three history tables."""
    return feature_table.load_feature_table(spark, data_dir)


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affordability, age, employment, external score and categorical features for each application."""
    return features.build_application_features(inputs.applications(spark, data_dir))


def affordability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's three affordability ratios and the exploratory payment-to-goods-price ratio."""
    return features.compute_affordability_ratios(inputs.applications(spark, data_dir))


def bureau_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, amount, debt and arrears of each applicant's credits with other lenders."""
    return features.aggregate_bureau(tables.read_table(spark, data_dir, "bureau"))


def previous_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and outcomes of each applicant's previous applications."""
    return features.aggregate_previous_applications(
        tables.read_table(spark, data_dir, "previous_application")
    )


def installment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the timeliness of each applicant's installment payments."""
    return features.aggregate_installments(
        tables.read_table(spark, data_dir, "installments_payments")
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors and labels for training, and save the feature order needed to interpret the vectors."""
    table = feature_table.load_feature_table(spark, data_dir)
    feature_names = features.feature_names(table)
    feature_order = create_local_df(
        spark, [[feature_names]], "feature_names array<string>"
    )
    tables.write_version(feature_order, make_scratch_path(spark, "feature-names"))
    return features.build_feature_matrix(table, feature_names)


def history_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history table's join coverage against the applications, and its most frequent join key."""
    applications, *histories = tables.read_tables(
        spark, data_dir, ["application_train", *_HISTORIES]
    )
    return profiles.compute_join_coverage(
        applications, dict(zip(_HISTORIES, histories))
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file and report missing values per column."""
    return deliveries.infer_column_types(
        deliveries.read_delivery(spark, _get_delivery_path(data_dir))
    )


def csv_scan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered applications with the expected schema and quarantine invalid lines."""
    lines = deliveries.read_delivery(spark, _get_delivery_path(data_dir))
    return deliveries.scan_applications(lines, make_scratch_path(spark, "bad-lines"))


def feature_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, upsert the delivery of new and corrected applications, and return the result."""
    workspace = Workspace.scratch(spark, "upsert")
    delivery_path = _get_delivery_path(data_dir)
    feature_table.rebuild_feature_table(spark, data_dir, workspace.features)
    return feature_table.merge_delivery(
        spark, data_dir, delivery_path, workspace.features, workspace.bad_lines
    )
