"""Versioned Parquet tables with atomic writes.

Every write goes to a new version folder inside the table, `v<number>-<attempt>`, and is committed only once Spark has
written its `_SUCCESS` marker. Nothing is ever deleted, so readers keep working while a table is overwritten. The
reader decides how to interpret the versions: `read_latest` for an overwritten table, `read_appended` for an
append-only log and `read_upserted` for upserts by key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import aggregate
from riskframe.functions.sql_text import quote_identifier
from riskframe.session import run_concurrently
from riskframe.sources import files

SNAPSHOT_INTERVAL = 32

_VERSION_DIGITS = 10


def table_path(location: str, name: str) -> str:
    return f"{location}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_latest(spark, table_path(location, name))


def read_tables(
    spark: SparkSession, location: str, names: Sequence[str]
) -> list[DataFrame]:
    """Read several tables concurrently, since listing files and reading footers is I/O-bound."""
    return run_concurrently(
        spark, *(partial(read_table, spark, location, name) for name in names)
    )


def _version_glob_pattern(number: int | None) -> str:
    return f"v{'[0-9]' * _VERSION_DIGITS if number is None else str(number).zfill(_VERSION_DIGITS)}-*"


def list_versions(
    spark: SparkSession, path: str, number: int | None = None
) -> dict[int, str]:
    """Map committed version numbers to their folders, in ascending order. Pass `number` to check only that version."""
    names = (
        marker.split("/")[-2]
        for marker in files.glob_paths(
            spark, path, f"{_version_glob_pattern(number)}/_SUCCESS"
        )
    )
    return {int(name[1 : 1 + _VERSION_DIGITS]): f"{path}/{name}" for name in names}


def find_version_folder(spark: SparkSession, path: str, number: int) -> str | None:
    return list_versions(spark, path, number).get(number)


def _next_version_number(spark: SparkSession, path: str) -> int:
    return max(list_versions(spark, path), default=-1) + 1


def write_version(
    rows: DataFrame,
    path: str,
    number: int | None = None,
    file_format: str = "parquet",
    partition: str | None = None,
) -> str:
    """Write `rows` as the next version, or as version `number` unless already committed, and return its folder."""
    if number is None:
        number = _next_version_number(rows.sparkSession, path)
    elif committed_folder := find_version_folder(rows.sparkSession, path, number):
        return committed_folder
    folder = (
        f"{path}/{_version_glob_pattern(number).replace('*', uuid.uuid4().hex[:8])}"
    )
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.save(folder, file_format, partitionBy=partition)
    return folder


def store(rows: DataFrame, path: str, number: int | None = None) -> DataFrame:
    """Write `rows` with `write_version` and read that version back."""
    return rows.sparkSession.read.schema(rows.schema).parquet(
        write_version(rows, path, number)
    )


def get_latest_folder(spark: SparkSession, path: str) -> str:
    """Return the latest committed version's folder, or `path` if it holds unversioned files from another writer."""
    if versions := list_versions(spark, path):
        return versions[max(versions)]
    if not files.exists(spark, path) or files.glob_paths(
        spark, path, _version_glob_pattern(None)
    ):
        raise FileNotFoundError(f"No finished table at {path}")
    return path


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(get_latest_folder(spark, path))


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """Read the union of all committed versions."""
    folders = list_versions(spark, path).values()
    if not folders:
        raise FileNotFoundError(f"No finished table at {path}")
    return spark.read.parquet(*folders)


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite an upserted table. The version number is rounded up to a multiple of `SNAPSHOT_INTERVAL`."""
    number = _next_version_number(rows.sparkSession, path)
    return store(rows, path, number + -number % SNAPSHOT_INTERVAL)


def upsert(
    changes: DataFrame, path: str, keys: Sequence[str], number: int | None = None
) -> None:
    """Write changed rows as a version. Every `SNAPSHOT_INTERVAL`-th version is a full snapshot of the table."""
    if number is None:
        number = _next_version_number(changes.sparkSession, path)
    if number > 0 and number % SNAPSHOT_INTERVAL == 0:
        unchanged = read_upserted(changes.sparkSession, path, keys).join(
            changes, list(keys), "left_anti"
        )
        changes = changes.unionByName(unchanged)
    write_version(changes, path, number)


def read_upserted(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key. The last snapshot is not shuffled as long as later changes are small."""
    versions = list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"No finished table at {path}")
    base_version = max(
        (number for number in versions if number % SNAPSHOT_INTERVAL == 0),
        default=min(versions),
    )
    snapshot = spark.read.parquet(versions[base_version])
    if base_version == max(versions):
        return snapshot

    changes = spark.read.schema(snapshot.schema).parquet(
        *(versions[number] for number in versions if number > base_version)
    )
    version_expr = f"bigint(substr(split_part(_metadata.file_path, '/', -2), 2, {_VERSION_DIGITS})) AS _version"
    value_cols = ", ".join(
        quote_identifier(name) for name in snapshot.columns if name not in keys
    )
    latest = aggregate(
        changes.selectExpr("*", version_expr),
        keys,
        newest=f"max_by(struct({value_cols}), _version)",
    )
    return snapshot.join(changes, list(keys), "left_anti").unionByName(
        latest.select(*keys, "newest.*")
    )
