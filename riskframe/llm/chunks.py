"""Shared helpers for the two chunk-based deduplication methods: chunking, duplicate detection and span removal."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.llm import documents, text
from riskframe.llm.documents import KEY_COLUMNS

OCCURRENCE_SCHEMA = "doc_id long, variant int, start int, stop int, content binary"

_SPAN_REMOVAL_SCHEMA = "text string, removed_spans array<struct<start: int, stop: int>>, removed_bytes long"

Span = tuple[int, int]


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of `width` values, computed in about log2(width) passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _thin_periodic_minima(minima: np.ndarray, radius: int) -> np.ndarray:
    """Downsample each run of minima within `radius` of each other to a uniform spacing greater than `radius`."""
    is_run_start = np.diff(minima, prepend=-radius - 1) > radius
    run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
    period = np.append(np.diff(minima), 1)[run_starts]
    return minima[
        (minima - minima[run_starts]) % (period * (radius // period + 1)) == 0
    ]


def find_boundaries(
    rolling_hashes: text.RaggedArray, window: int, radius: int, max_size: int
) -> np.ndarray:
    """Return all chunk start and list end offsets, given the rolling hash that ends at each element.

    This is content-defined chunking: a chunk ends at an element whose hash is the minimum within `radius`. A boundary
    depends only on nearby content, not on the previous boundary, so an insertion does not shift distant boundaries.
    Chunks have more than `radius` elements unless their list is shorter, and `2 * radius + 1` on average.

    Periodic content produces tied minima and is split at whole periods, so its chunks do not depend on its offset.
    A range with no local minimum is split every `max_size // 2` elements until at most `max_size` remain.
    """
    hashes = rolling_hashes.values.copy()
    offsets = rolling_hashes.offsets
    # Mask the first hashes of each list, because their windows overlap the previous list.
    hashes[
        text.concat_ranges(offsets[:-1], np.minimum(rolling_hashes.lengths, window - 1))
    ] = np.iinfo(hashes.dtype).max
    window_min = _sliding_window_min(np.pad(hashes, radius), radius)
    minima = np.flatnonzero(
        hashes <= np.minimum(window_min[: len(hashes)], window_min[radius + 1 :])
    )
    rows = np.searchsorted(offsets, minima, "right") - 1
    interior_minima = minima[
        (minima - offsets[rows] >= radius) & (offsets[rows + 1] - minima > radius + 1)
    ]

    boundaries = np.sort(
        np.concatenate(
            [
                _thin_periodic_minima(interior_minima, radius) + 1,
                offsets[text.run_start_mask(offsets)],
            ]
        )
    )
    step = max_size // 2
    n_forced = np.maximum(-((max_size - np.diff(boundaries)) // step), 0)
    return np.sort(
        np.concatenate(
            [
                boundaries,
                np.repeat(boundaries[:-1], n_forced)
                + step * text.concat_ranges(1, n_forced),
            ]
        )
    )


def in_corpus_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate a batch by document key and sort it in ascending key order."""
    keys = batch.select(list(KEY_COLUMNS)).to_pandas(integer_object_nulls=True)
    return batch.filter(pa.array(~keys.duplicated().to_numpy())).sort_by(
        [(name, "ascending") for name in KEY_COLUMNS]
    )


def nullify_batch_duplicates(contents: pa.Array) -> pa.Array:
    """Replace repeated values with null to mark them as known duplicates. `contents` must be in corpus order."""
    codes = contents.dictionary_encode().indices.to_numpy()
    return pc.if_else(text.run_start_mask(np.maximum.accumulate(codes)), contents, None)


def find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each content value, ordered by document key and position.

    `occurrences` must match `OCCURRENCE_SCHEMA` and have been processed by `nullify_batch_duplicates`. This limits
    skew: even a frequent value adds only one row per batch to its window partition, and the known duplicates are
    salted by position.
    """
    is_duplicate = F.col("content").isNull()
    salted_df = occurrences.withColumn(
        "salt", F.when(is_duplicate, F.hash(*KEY_COLUMNS, "start"))
    )
    content_window = Window.partitionBy("content", "salt").orderBy(
        F.asc_nulls_last("doc_id"), "variant", "start"
    )
    ranked_df = salted_df.withColumn("rank", F.rank().over(content_window))
    return ranked_df.where(is_duplicate | (F.col("rank") > 1)).select(
        *KEY_COLUMNS, "start", "stop"
    )


def collect_spans_by_document(chunks: DataFrame, output_col: str) -> DataFrame:
    return chunks.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.array("start", "stop"))).alias(output_col)
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, stop in spans:
        merged.append(
            (merged.pop()[0] if merged and merged[-1][1] == start else start, stop)
        )
    return merged


def remove_spans(
    docs: DataFrame,
    chunks: DataFrame,
    select_spans: Callable[[bytes, list[Span]], list[Span]],
) -> DataFrame:
    """Merge adjacent `chunks` and remove the spans that `select_spans` returns for them from each `text`.

    Adds `removed_spans` and `removed_bytes`, both measured in UTF-8 bytes.
    """
    result_type = pa.struct(documents.arrow_schema(_SPAN_REMOVAL_SCHEMA))

    def remove_from_text(data: bytes | None, spans: list[Span] | None) -> tuple:
        if not spans:
            return data, [], 0
        removed_spans = select_spans(data, _merge_spans(spans))
        offsets = [0, *(offset for span in removed_spans for offset in span), len(data)]
        remaining = b"".join(
            data[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])
        )
        return remaining, removed_spans, len(data) - len(remaining)

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), spans)
        return pa.array(
            [
                remove_from_text(data.as_py(), doc_spans.as_py())
                for data, doc_spans in rows
            ],
            result_type,
        )

    spans_col = documents.unique_column_name(docs, "_spans")
    result = F.arrow_udf(remove_from_batch, StructType.fromDDL(_SPAN_REMOVAL_SCHEMA))(
        F.make_valid_utf8("text"), spans_col
    )
    return documents.with_struct_fields(
        documents.join_attributes(docs, collect_spans_by_document(chunks, spans_col)),
        result,
    ).drop(spans_col)
