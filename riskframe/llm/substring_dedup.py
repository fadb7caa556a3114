"""Substring deduplication using content-defined chunking with a gear rolling hash.

Chunk boundaries depend on the content, so a passage produces the same chunks regardless of its position. One shuffle
compares chunks by their 128-bit digests; a second joins each text with the spans to remove from it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from riskframe.llm import chunks, documents, text

GEAR_WINDOW = 16
GEAR_TABLE = text.mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

_BATCH_BYTES = 8 << 20
_MAX_WORD_BYTES = 32
_THROUGH_FIRST_SPACE = re.compile(rb"\S{0,%d}\s" % _MAX_WORD_BYTES)


@dataclass(frozen=True)
class GearChunking:
    """Chunks average `2 * radius + 1` bytes. Runs of duplicate chunks of at least `min_run_bytes` are removed.

    Roughly the first and last 45 bytes of a passage share their chunks with the surrounding text. The defaults
    therefore detect 50-word passages but keep a single sentence that appears in many documents.
    """

    radius: int = 18
    max_chunk_bytes: int = 256
    min_run_bytes: int = 100

    def __post_init__(self) -> None:
        if not 4 <= self.radius < self.max_chunk_bytes // 2:
            raise ValueError(
                "radius must be at least 4, and less than half of max_chunk_bytes"
            )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling hash `h = (h << 1) + GEAR[byte]` at each byte. Each pass doubles the window size."""
    hashes, window_size = GEAR_TABLE.take(data), 1
    while window_size < GEAR_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_boundaries(texts: text.RaggedArray, chunking: GearChunking) -> np.ndarray:
    """Return the chunk boundaries of UTF-8 texts, each moved back to the start of a character."""
    rolling_hashes = text.RaggedArray(gear_hashes(texts.values), texts.offsets)
    boundaries = chunks.find_boundaries(
        rolling_hashes, GEAR_WINDOW, chunking.radius, chunking.max_chunk_bytes
    )
    while (is_continuation_byte := texts.values[boundaries[:-1]] & 0xC0 == 0x80).any():
        boundaries[:-1] -= is_continuation_byte
    return boundaries


def _digest_chunks(
    batch: pa.RecordBatch, chunking: GearChunking, schema: pa.Schema
) -> pa.RecordBatch:
    texts = text.utf8_bytes(batch["text"])
    boundaries = chunk_boundaries(texts, chunking)
    data = texts.values.tobytes()
    digests = [
        xxhash.xxh3_128_digest(data[start:stop])
        for start, stop in pairwise(boundaries.tolist())
    ]
    rows = np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1
    text_starts = texts.offsets[rows]
    keys = (batch[name].take(rows) for name in documents.KEY_COLUMNS)
    return documents.to_batch(
        [*keys, boundaries[:-1] - text_starts, boundaries[1:] - text_starts, digests],
        schema,
    )


def _emit_chunk_occurrences(
    batches: Iterator[pa.RecordBatch], chunking: GearChunking, schema: pa.Schema
):
    for batch in documents.slice_batches(batches, _BATCH_BYTES):
        parts = documents.slice_batches([chunks.in_corpus_order(batch)])
        *location_cols, digests = pa.concat_batches(
            [_digest_chunks(part, chunking, schema) for part in parts]
        ).columns
        yield documents.to_batch(
            [*location_cols, chunks.nullify_batch_duplicates(digests)], schema
        )


def _trim_to_word_boundaries(data: bytes, start: int, stop: int) -> chunks.Span:
    """Shrink a span so that it does not split a word. Spans in scripts without spaces are left unchanged."""
    if start > 0 and (head := _THROUGH_FIRST_SPACE.match(data, start - 1, stop)):
        start = head.end()
    last_bytes = data[max(start, stop - _MAX_WORD_BYTES) : stop]
    if stop < len(data) and (tail := _THROUGH_FIRST_SPACE.match(last_bytes[::-1])):
        stop -= tail.end() - 1
    return start, stop


def _filter_long_runs(
    data: bytes, runs: list[chunks.Span], min_bytes: int
) -> list[chunks.Span]:
    spans = (
        _trim_to_word_boundaries(data, start, stop)
        for start, stop in runs
        if stop - start >= min_bytes
    )
    return [(start, stop) for start, stop in spans if start < stop]


def remove_repeated_passages(
    docs: DataFrame, chunking: GearChunking = GearChunking()
) -> DataFrame:
    """Remove passages from `text` that already occur in a document with a smaller id or earlier in the same text.

    Adds `removed_spans`, as UTF-8 offsets into the original text, and `removed_bytes`. No rows are dropped: a fully
    duplicated text becomes empty, and a null text stays null. Repeated rows count as one document and are not
    deduplicated against each other.
    """
    emit_chunks = partial(
        _emit_chunk_occurrences,
        chunking=chunking,
        schema=documents.arrow_schema(chunks.OCCURRENCE_SCHEMA),
    )
    duplicates_df = chunks.find_duplicate_occurrences(
        documents.select_keyed_texts(docs).mapInArrow(
            emit_chunks, chunks.OCCURRENCE_SCHEMA
        )
    )
    return chunks.remove_spans(
        docs,
        duplicates_df,
        partial(_filter_long_runs, min_bytes=chunking.min_run_bytes),
    )
