"""Shared streaming utilities: sources, request deduplication and checkpointed query startup."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskframe.schema import PAYMENT_SCHEMA, REQUEST_SCHEMA

# State has one entry per request or applicant, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def read_requests(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream requests from Parquet files in `folder`. The jobs also accept any other stream with the same schema."""
    return _read_parquet_stream(spark, folder, REQUEST_SCHEMA, files_per_batch)


def read_payments(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    return _read_parquet_stream(spark, folder, PAYMENT_SCHEMA, files_per_batch)


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(batch["request_id"].to_numpy(), return_index=True)[1]
        )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by request id, keeping only the id as state. No watermark, as duplicates can be arbitrarily late.

    Streaming deduplication has no map-side step, so one is added: a request that is redelivered millions of times
    would otherwise overload a single task.
    """
    return requests.mapInArrow(
        _deduplicate_within_batches, requests.schema
    ).dropDuplicates(["request_id"])


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Materialize each batch before calling `handler`, so its state is committed even if a replay writes nothing."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            batch.persist().write.format("noop").mode("append").save()
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return df.writeStream.foreachBatch(process_batch)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query, triggered every `interval` (e.g. "30 seconds") or, without one, with `availableNow`.

    `STATE_STORE_CONFIG` provides defaults for keys the session has not set, and applies to this query only.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_CONFIG[key])
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
