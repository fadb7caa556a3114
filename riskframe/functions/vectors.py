"""Arrow UDFs that process feature vectors in batches. A null vector produces a null result."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.model.batches import to_columns, to_vectors, restore_nulls


def apply_vector_udf(
    func: Callable[[np.ndarray], pa.Array],
    vector_expr: str,
    width: int,
    return_type: str,
) -> Column:
    """Apply `func` to a SQL vector expression. `func` takes one row per feature and returns one result per vector."""

    def apply_batch(vectors: pa.Array) -> pa.Array:
        return restore_nulls(vectors, func(to_columns(vectors, width)))

    return F.arrow_udf(apply_batch, return_type)(F.expr(vector_expr))


def apply_vector_to_scalar_udf(
    func: Callable[[np.ndarray], np.ndarray], vector_expr: str, width: int
) -> Column:
    return apply_vector_udf(
        lambda columns: pa.array(func(columns)), vector_expr, width, "double"
    )


def apply_vector_to_array_udf(
    func: Callable[[np.ndarray], np.ndarray], vector_expr: str, width: int
) -> Column:
    """Compute an array column from `func`, which returns a matrix with one column per input vector."""
    return apply_vector_udf(
        lambda columns: to_vectors(func(columns)), vector_expr, width, "array<double>"
    )
