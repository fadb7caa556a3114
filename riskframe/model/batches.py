"""Conversions between Arrow batches of vectors and the feature-major matrices used by the models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_columns(vectors: pa.Array, width: int) -> np.ndarray:
    """Return a matrix with one row per feature and one column per non-null vector. Null elements become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(
        values.reshape(len(vectors) - vectors.null_count, width).T
    )


def to_lists(values: pa.Array, width: int) -> pa.Array:
    """Split `values` into consecutive lists of `width` items."""
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, width, dtype=np.int32), values
    )


def to_vectors(columns: np.ndarray) -> pa.Array:
    return to_lists(pa.array(columns.T.ravel()), len(columns))


def restore_nulls(vectors: pa.Array, results: pa.Array) -> pa.Array:
    """Realign results computed from `to_columns` with the input batch, inserting a null for each null vector."""
    if not vectors.null_count:
        return results
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
