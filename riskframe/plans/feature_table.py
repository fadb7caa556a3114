"""Feature table jobs: full rebuilds from the source tables and incremental upserts of delivered applications."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.frames import is_broadcastable
from riskframe.operators import features
from riskframe.schema import KEY_COL
from riskframe.session import materialize
from riskframe.sources import deliveries, tables

logger = logging.getLogger(__name__)

HISTORY_TABLES = ("bureau", "previous_application", "installments_payments")
FEATURE_SOURCES = ("application_train", *HISTORY_TABLES)

_BYTES_PER_ID = "32"


def _get_merged_applications_path(table_path: str) -> str:
    """Return the path of the applications that were merged into the feature table."""
    return f"{table_path}/delivered_applications"


def load_feature_table(
    spark: SparkSession, location: str, delivered: DataFrame | None = None
) -> DataFrame:
    """Compute 36 risk features per applicant from the application table and three history tables at `location`.

    `delivered` applications are added to the input, replacing stored applications with the same id.
    """
    applications, *histories = tables.read_tables(spark, location, FEATURE_SOURCES)
    if delivered is not None:
        applications = applications.join(delivered, KEY_COL, "left_anti").unionByName(
            delivered, allowMissingColumns=True
        )
    table = features.build_feature_table(applications, *histories)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "The feature table has %d rows and %d columns",
            applications.count(),
            len(table.columns),
        )
    return table


def rebuild_feature_table(
    spark: SparkSession, location: str, table_path: str
) -> DataFrame:
    """Fully rebuild the feature table at `table_path`, including all previously merged applications."""
    merged_path = _get_merged_applications_path(table_path)
    delivered = (
        tables.read_upserted(spark, merged_path, [KEY_COL])
        if tables.list_versions(spark, merged_path)
        else None
    )
    return tables.write_snapshot(
        load_feature_table(spark, location, delivered), table_path
    )


def read_feature_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the latest snapshot at `table_path` with all subsequent upserts applied."""
    return tables.read_upserted(spark, table_path, [KEY_COL])


def merge_delivery(
    spark: SparkSession,
    location: str,
    delivery_path: str,
    table_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Upsert delivered applications into the feature table at `table_path` and return the updated table.

    The last valid record for each id replaces the entire application and is persisted for later rebuilds. Features are
    computed and written only for the delivered ids, until the table is due for a snapshot. `merge_action` is relative
    to the application table at `location`, so the merge is idempotent.
    """
    columns = read_feature_table(spark, table_path).columns
    applications, *histories = tables.read_tables(spark, location, FEATURE_SOURCES)
    lines = deliveries.read_delivery(spark, delivery_path)
    updates = materialize(
        deliveries.get_latest_per_applicant(
            deliveries.scan_applications(lines, quarantine_path)
        )
    )
    tables.upsert(updates, _get_merged_applications_path(table_path), [KEY_COL])
    ids = updates.select(KEY_COL)
    # Pre-filter the raw histories only if the ids can be broadcast: a shuffle join would send a hot key to one task.
    if can_broadcast := is_broadcastable(ids, _BYTES_PER_ID):
        applications, *histories = (
            df.join(F.broadcast(ids), KEY_COL, "semi")
            for df in (applications, *histories)
        )
    tables.upsert(
        features.build_feature_table(updates, *histories).select(columns),
        table_path,
        [KEY_COL],
    )

    existing = applications.selectExpr(
        f"bigint({KEY_COL}) AS {KEY_COL}", "'updated' AS merge_action"
    )
    actions = ids.join(existing, KEY_COL, "left").fillna("inserted", ["merge_action"])
    merged = read_feature_table(spark, table_path).join(
        F.broadcast(actions) if can_broadcast else actions, KEY_COL, "left"
    )
    return merged.fillna("kept", ["merge_action"])
