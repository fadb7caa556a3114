"""Read and validate CSV deliveries in which each file has its own header.

Spark's CSV reader applies one header to all files, so a delivery is processed as raw lines: (file_name, line_no,
line_text). Line 1 is the header, and multiline records are not supported. A single job can read any number of files
with different schemas, and large files are split across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskframe.frames import aggregate, broadcast_if_small, with_sql_columns
from riskframe.functions import csv_text
from riskframe.functions.numbers import is_finite, parse_decimal, parse_whole
from riskframe.functions.sql_text import string_literal_list
from riskframe.schema import APPLICATION_COLUMNS, KEY_COL, LABEL_COL
from riskframe.session import materialize
from riskframe.sources import tables, text_lines

_PARSERS = {"bigint": parse_whole, "double": parse_decimal, "string": str}


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a directory of CSV files or from a `.parquet` table of already ingested lines."""
    if path.rstrip("/").endswith(".parquet"):
        return tables.read_latest(spark, path).select(
            "file_name", "line_no", "line_text"
        )
    return text_lines.read_lines(spark, path)


def _parse_headers(lines: DataFrame) -> DataFrame:
    names_sql = csv_text.split_fields("lower(line_text)")
    return lines.filter("line_no = 1 AND line_text != ''").selectExpr(
        "file_name", f"{names_sql} AS names"
    )


def _with_fields(lines: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split each line into fields and join it to its file's header."""
    headers_df = broadcast_if_small(
        headers_df,
        "octet_length(concat_ws(',', file_name, names)) + 32 * size(names) + 256",
    )
    # The generator blocks predicate pushdown, so each line is split only once.
    fields_df = with_sql_columns(
        lines.filter("line_text != ''"),
        fields=f"explode(array({csv_text.split_fields('line_text')}))",
    )
    return fields_df.join(headers_df, "file_name", "left")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return the narrowest type, row count and missing count per file and column, using lines that fit the header."""
    parsed_df = _with_fields(lines, _parse_headers(lines)).filter(
        "size(fields) BETWEEN 1 AND size(names)"
    )
    # Include the header line with null values so that a file with no data rows still reports its columns.
    exploded_df = parsed_df.selectExpr(
        "file_name", "line_no", "fields", "posexplode(names) AS (place, column_name)"
    )
    raw_values_df = with_sql_columns(
        exploded_df, text="IF(line_no > 1, get(fields, place), NULL)"
    )
    return aggregate(
        with_sql_columns(
            raw_values_df, column_no="place + 1L", value=csv_text.present("text")
        ),
        ["file_name", "column_no", "column_name"],
        column_type=f"coalesce({csv_text.narrowest_type('value')}, '{csv_text.TYPE_WITHOUT_VALUES}')",
        n_rows="count_if(line_no > 1)",
        n_missing="count_if(line_no > 1 AND value IS NULL)",
    )


def _with_typed_columns(lines: DataFrame, kind: str) -> DataFrame:
    """Add the parsed application columns of type `kind`, keeping each one's raw text in `_sent_<column>`."""
    column_names = [
        name for name, data_type in APPLICATION_COLUMNS.items() if data_type == kind
    ]
    fields_sql = f"transform(_{kind}_places, place -> get(fields, place))"
    return lines.selectExpr(
        "*",
        f"transform({fields_sql}, field -> {csv_text.present('field')}) AS _{kind}_texts",
        f"transform(_{kind}_texts, text -> {_PARSERS[kind]('text')}) AS _{kind}_values",
        *(
            f"_{kind}_texts[{index}] AS _sent_{name}"
            for index, name in enumerate(column_names)
        ),
        *(
            f"_{kind}_values[{index}] AS {name}"
            for index, name in enumerate(column_names)
        ),
    )


def _places(kind: str, labelled: bool) -> str:
    """Return SQL for the header index of each application column of type `kind`, or -1 if missing or ignored."""
    names_sql = string_literal_list(
        name for name, data_type in APPLICATION_COLUMNS.items() if data_type == kind
    )
    index_sql = f"IF({labelled} OR name != '{LABEL_COL}', int(array_position(names, name)), 0) - 1"
    return f"transform(array({names_sql}), name -> {index_sql})"


def validate_applications(lines: DataFrame, labelled: bool = True) -> DataFrame:
    """Parse each data line into the application schema using its file's header, and set `reason` on invalid lines.

    If `labelled` is false, the label column is ignored like any unknown column.
    """
    headers_df = with_sql_columns(
        _parse_headers(lines),
        **{f"_{kind}_places": _places(kind, labelled) for kind in _PARSERS},
    )
    typed_df = reduce(
        _with_typed_columns,
        _PARSERS,
        _with_fields(lines.filter("line_no > 1"), headers_df),
    )
    invalid_value_cases = " ".join(
        f"WHEN _sent_{name} IS NOT NULL AND ({is_finite(f'double({name})')}) IS NOT TRUE THEN 'unfit_value:{name}'"
        for name, kind in APPLICATION_COLUMNS.items()
        if kind != "string"
    )
    reason_sql = f"""CASE
        WHEN names IS NULL THEN 'unreadable_header'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN size(fields) > size(names) THEN 'too_many_fields'
        {invalid_value_cases}
        WHEN {KEY_COL} IS NULL THEN 'missing_id'
        WHEN {labelled} AND ({LABEL_COL} IN (0, 1)) IS NOT TRUE THEN 'bad_target'
    END"""
    return typed_df.selectExpr(
        "file_name",
        "line_no",
        "line_text",
        f"{reason_sql} AS reason",
        *APPLICATION_COLUMNS,
    )


def scan_applications(
    lines: DataFrame, quarantine_path: str, labelled: bool = True
) -> DataFrame:
    """Return valid lines as typed applications. Invalid lines and their reasons replace the `quarantine_path` table."""
    validated_df = materialize(
        with_sql_columns(
            validate_applications(lines, labelled),
            line_text="IF(reason IS NULL, NULL, line_text)",
        )
    )
    invalid_df = validated_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )
    tables.write_version(invalid_df, quarantine_path)
    return validated_df.filter("reason IS NULL").drop("reason", "line_text")


def get_latest_per_applicant(applications_df: DataFrame) -> DataFrame:
    """Deduplicate applications by id, keeping the last record by file name and line number."""
    value_cols = ", ".join(name for name in APPLICATION_COLUMNS if name != KEY_COL)
    order_cols = "file_name, line_no"
    latest_df = aggregate(
        applications_df,
        [KEY_COL],
        winner=f"max_by(struct({value_cols}, {order_cols}), ({order_cols}))",
    )
    return latest_df.select(KEY_COL, "winner.*")
