"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods above this size, so fall back from whole-stage codegen for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming queries reuse the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Saves about 40 ms per Python task. Left to the administrator on clusters because it requires a short temp path.
LOCAL_DEFAULTS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("riskframe").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors and set it as the checkpoint directory.

    If none is configured, local sessions fall back to a temporary directory and other sessions raise an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="riskframe-")
    if urlparse(root).path not in (sc.getCheckpointDir() or ()):
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/riskframe-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it is computed once and survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
