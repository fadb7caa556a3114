"""Helpers for adding result columns to a document DataFrame with arbitrary other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.frames import broadcast_if_small
from riskframe.llm.text import SLICE_BYTES, text_slices
from riskframe.session import make_scratch_path

KEY_COLUMNS = ("doc_id", "variant")

Kernel = Callable[[pa.Array], Sequence]


def text_or_empty() -> Column:
    """Return `text`, with null as an empty string and invalid UTF-8 bytes as the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def key_columns() -> list[Column]:
    """Return the document key: the id, and a text hash that distinguishes texts with a duplicate or null id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns. The `explode` prevents downstream filters from re-evaluating it."""
    struct_col = unique_column_name(docs, "_result")
    return _flatten_struct(
        docs.select("*", F.explode(F.array(struct_expr)).alias(struct_col)), struct_col
    )


def _join_on_key(docs: DataFrame, keyed_df: DataFrame, how: str) -> DataFrame:
    """Null-safe join on the document key. The key is precomputed, so text is shuffled only if used downstream."""
    left_keys, right_keys = (
        [unique_column_name(docs, f"_{side}_{name}") for name in KEY_COLUMNS]
        for side in ("own", "other")
    )
    left = docs.withColumns(dict(zip(left_keys, key_columns())))
    right = keyed_df.withColumnsRenamed(dict(zip(KEY_COLUMNS, right_keys)))
    return left.join(
        right,
        [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left_keys, right_keys)],
        how,
    ).drop(*left_keys, *right_keys)


def join_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join `attributes`, which must be unique on `KEY_COLUMNS`. Unmatched documents get nulls."""
    struct_col = unique_column_name(docs, "_facts")
    values = F.struct(*(name for name in attributes.columns if name not in KEY_COLUMNS))
    return _flatten_struct(
        _join_on_key(
            docs, attributes.select(*KEY_COLUMNS, values.alias(struct_col)), "left"
        ),
        struct_col,
    )


def without(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `excluded_df` on `KEY_COLUMNS`. Text is shuffled only if the keys are too large to broadcast."""
    return _join_on_key(
        docs,
        broadcast_if_small(stored(excluded_df.select(*KEY_COLUMNS), "unwanted"), "64"),
        "left_anti",
    )


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), schema=schema)


def apply_text_kernel(
    kernel_factory: Callable[[], Kernel], ddl: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Compute a struct from each text. Each task creates one kernel, which maps texts to one array per field."""
    schema = arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or kernel_factory()
            result_batches = [
                to_batch(kernel(texts[row_slice]), schema)
                for row_slice in text_slices(texts, slice_bytes)
            ]
            yield pa.Table.from_batches(
                result_batches, schema
            ).to_struct_array().combine_chunks()

    return F.arrow_udf(apply_kernel, StructType.fromDDL(ddl))(text_or_empty())


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly `slice_bytes` of text."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in text_slices(batch["text"], slice_bytes)
        )


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory, so it survives executor loss and has size stats."""
    path = make_scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` references it for each array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
