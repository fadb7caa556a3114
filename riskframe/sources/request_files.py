"""Read scoring requests from Parquet tables and JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import create_single_row_df
from riskframe.sources import tables, text_lines

MAX_LINES_PER_FILE = 10**12

_REGISTRY_SCHEMA = "file_no bigint, path string, digest bigint"


def _get_or_assign_file_number(lines: DataFrame, path: str, registry_path: str) -> int:
    """Look up the file's number by a hash of its name and content, or register it under the next available number."""
    spark = lines.sparkSession
    digest = lines.selectExpr(
        "coalesce(bit_xor(xxhash64(file_name, line_no, line_text)), 0)"
    ).first()[0]
    versions = tables.list_versions(spark, registry_path)
    if (
        existing_entry := spark.read.schema(_REGISTRY_SCHEMA)
        .parquet(*versions.values())
        .filter(f"digest = {digest}")
        .first()
    ):
        return existing_entry.file_no
    file_no = max(versions, default=0) + 1
    entry_df = create_single_row_df(
        spark, _REGISTRY_SCHEMA, file_no=file_no, path=path, digest=digest
    )
    tables.write_version(entry_df, registry_path, file_no)
    return file_no


def read_requests(spark: SparkSession, path: str, registry_path: str) -> DataFrame:
    """Read requests from a Parquet table, or from a `.jsonl` file with one request body per line.

    JSON Lines requests get the current timestamp and the id `file_no * MAX_LINES_PER_FILE + line_no`, where `file_no`
    comes from the table at `registry_path`. Ids are therefore unique across files and stable when a file is reread.
    """
    if not path.endswith(".jsonl"):
        return tables.read_latest(spark, path)
    lines = text_lines.read_lines(spark, path).filter("line_text != ''")
    request_id_sql = f"{_get_or_assign_file_number(lines, path, registry_path) * MAX_LINES_PER_FILE}L + line_no AS request_id"
    return lines.selectExpr(
        request_id_sql, "localtimestamp() AS requested_at", "line_text AS request_body"
    )
