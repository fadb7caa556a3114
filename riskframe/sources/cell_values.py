"""Incremental counts per feature value, stored so that individual grid cells can be read without a full scan.

Versions form a Fenwick tree (binary indexed tree). Version 0 is never merged, and version n merges the latest k
batches, where k is the value of the lowest set bit of n. Each count is therefore rewritten O(log n) times, and any
prefix of the batches spans O(log n) versions. Versions are sorted by feature and cell to enable Parquet data skipping.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import aggregate
from riskframe.functions.sql_text import string
from riskframe.sources import tables

_KEYS = ["feature", "cell", "feature_value"]
_SCHEMA = (
    "feature string, cell bigint, feature_value double, n_ref bigint, n_cur bigint"
)


def get_covering_versions(last: int, after: int = 0) -> list[int]:
    """Return the versions that cover the batches from `after` (exclusive) to `last` (inclusive)."""
    return (
        [last, *get_covering_versions(last & (last - 1), after)] if last > after else []
    )


def _read_versions(spark: SparkSession, path: str, numbers: list[int]) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(
        *(tables.find_version_folder(spark, path, number) for number in numbers)
    )


def write(counts: DataFrame, path: str, number: int) -> None:
    """Write aggregated counts (one row per value) as version `number`, unless that version already exists."""
    tables.write_version(
        counts.select(*_KEYS, "n_ref", "n_cur").orderBy(_KEYS), path, number
    )


def add(values: DataFrame, path: str, number: int) -> None:
    """Idempotently add the value counts of batch `number`. All earlier batches must already be written."""
    counts_df = values.select(*_KEYS, "n_ref", "n_cur")
    if versions_to_merge := get_covering_versions(
        number - 1, after=number & (number - 1)
    ):
        counts_df = counts_df.unionByName(
            _read_versions(values.sparkSession, path, versions_to_merge)
        )
    write(
        aggregate(counts_df, _KEYS, n_ref="sum(n_ref)", n_cur="sum(n_cur)"),
        path,
        number,
    )


def read(cells: DataFrame, path: str, last: int) -> DataFrame:
    """Read the counts of batches 0 to `last` for the grid cells in `cells`, which has one row per (feature, cell)."""
    cells_by_feature = defaultdict(list)
    for feature, cell in cells.select("feature", "cell").collect():
        cells_by_feature[feature].append(str(cell))
    predicate = " OR ".join(
        f"feature = {string(name)} AND cell IN ({', '.join(cell_ids)})"
        for name, cell_ids in cells_by_feature.items()
    )
    return _read_versions(
        cells.sparkSession, path, [0, *get_covering_versions(last)]
    ).filter(predicate or "false")
