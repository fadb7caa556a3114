"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.session import materialize

BROADCAST_LIMIT_BYTES = 64 << 20


def aggregate(
    input_df: DataFrame, group_cols: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Group by `group_cols` and compute one column per named SQL aggregate."""
    return input_df.groupBy(*group_cols).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def with_sql_columns(input_df: DataFrame, **column_exprs: str) -> DataFrame:
    """Add or replace one column per named SQL expression."""
    return input_df.withColumns(
        {name: F.expr(sql) for name, sql in column_exprs.items()}
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so downstream filters do not re-evaluate the expensive expressions behind `columns`.

    Spark pushes filters through projections but not through generators, so the columns are routed through `inline`.
    """
    column_list = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({column_list})", f"inline(array(struct({column_list})))"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_single_row_df(
    spark: SparkSession, schema: str, **values: object
) -> DataFrame:
    """Create a single-row DataFrame. Columns missing from `values` are null."""
    names = StructType.fromDDL(schema).names
    if unknown_cols := values.keys() - names:
        raise ValueError(f"No column named {', '.join(sorted(unknown_cols))}")
    return create_local_df(spark, [[values.get(name) for name in names]], schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a model component to the driver, raising if it exceeds `max_rows` and is too large to broadcast."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table


def is_broadcastable(df: DataFrame, row_size_expr: str) -> bool:
    """Return whether `df` fits the broadcast limit, given a SQL expression for each row's size in bytes."""
    return (
        df.selectExpr(f"coalesce(sum({row_size_expr}), 0)").collect()[0][0]
        <= BROADCAST_LIMIT_BYTES
    )


def broadcast_if_small(df: DataFrame, row_size_expr: str) -> DataFrame:
    """Add a broadcast hint if the measured size allows; otherwise fall back to a skew-aware shuffle join."""
    return F.broadcast(df) if is_broadcastable(df, row_size_expr) else df


def materialize_lookup(df: DataFrame, row_size_expr: str) -> DataFrame:
    """Materialize a lookup table and broadcast it if small, measuring it before the large join side is shuffled."""
    return broadcast_if_small(materialize(df), row_size_expr)


def partition_by_clause(columns: Sequence[str]) -> str:
    """Return a window's PARTITION BY clause, or an empty string if there are no columns."""
    return f"PARTITION BY {', '.join(columns)}" if columns else ""


def fill_missing_groups(
    df: DataFrame, group_col: str, groups: Iterable, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each of `groups` missing from `group_col`, with 0 in `count_cols` and null elsewhere."""
    data_type = df.schema[group_col].dataType.simpleString()
    groups_df = create_local_df(
        df.sparkSession, ([group] for group in groups), f"{group_col} {data_type}"
    )
    return groups_df.join(df, group_col, "left").fillna(0, list(count_cols))
