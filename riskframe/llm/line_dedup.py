"""Deduplicate repeated blocks of lines, such as footers, menus and quoted replies.

A rolling hash over line hashes fingerprints the chunk that starts at each line. Chunks overlap, so a duplicate block
is removed at its exact boundaries regardless of the surrounding text. The first pass shuffles only chunk hashes.
Chunks with duplicate hashes are then compared byte by byte, so hash collisions never cause text to be removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm import chunks, documents, text

_HASHED_CHUNK_SCHEMA = "doc_id long, variant int, start int, stop int, hash long"
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class LineChunking:
    """Chunking settings. The rolling hash covers `window` lines, which is also the minimum size of a removed block.

    Blank lines are not counted and belong to the preceding line. Lowering `hash_bits` only causes more comparisons.
    """

    window: int = 2
    hash_bits: int = 64

    def __post_init__(self) -> None:
        if not (self.window >= 1 and 1 <= self.hash_bits <= 64):
            raise ValueError(f"Not a valid chunking: {self}")


def line_chunks(
    texts: text.RaggedArray, chunking: LineChunking
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and hash of every `window` consecutive lines of a text, excluding the final line break."""
    lines, ends = text.runs(texts.values != ord("\n"), texts.offsets)
    is_nonblank = np.logical_or.reduceat(texts.values > ord(" "), lines.values)
    starts = lines.values[is_nonblank]
    ends = ends[is_nonblank]
    rows = lines.rows[is_nonblank]

    hashes = text.hash_windows(
        text.hash_spans(texts.values, starts, ends), chunking.window
    )
    first_lines = np.flatnonzero(rows[: len(hashes)] == rows[chunking.window - 1 :])
    return (
        starts[first_lines],
        ends[first_lines + chunking.window - 1],
        hashes[first_lines] >> (64 - chunking.hash_bits),
    )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], chunking: LineChunking, schema: pa.Schema
):
    for batch in documents.slice_batches(batches):
        texts = text.utf8_bytes(batch["text"])
        starts, stops, hashes = line_chunks(texts, chunking)
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        doc_offsets = texts.offsets[rows]
        keys = (batch[name].take(rows) for name in documents.KEY_COLUMNS)
        yield documents.to_batch(
            [*keys, starts - doc_offsets, stops - doc_offsets, hashes.view(np.int64)],
            schema,
        )


def _read_chunks(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    for batch in map(
        chunks.in_corpus_order, documents.slice_batches(batches, _BATCH_BYTES)
    ):
        texts, rows = (
            text.utf8_bytes(batch["text"]),
            batch["spans"].value_parent_indices().to_numpy(),
        )
        starts, stops = batch["spans"].flatten().flatten().to_numpy().reshape(-1, 2).T
        contents = pa.array(
            [
                texts[row][start:stop].tobytes()
                for row, start, stop in zip(rows, starts, stops)
            ]
        )
        keys = (batch[name].take(rows) for name in documents.KEY_COLUMNS)
        yield documents.to_batch(
            [*keys, starts, stops, chunks.nullify_batch_duplicates(contents)], schema
        )


def _extend_spans_to_line_breaks(
    data: bytes, spans: list[chunks.Span]
) -> list[chunks.Span]:
    """Merge spans that overlap or are separated only by blank lines.

    Each merged span is extended by one line break so that removing it leaves no empty line.
    """
    merged = []
    for start, stop in spans:
        merged.append(
            (
                (
                    merged.pop()[0]
                    if merged and not data[merged[-1][1] : start].strip()
                    else start
                ),
                stop,
            )
        )
    return [
        (start, stop + 1) if stop < len(data) else (max(start - 1, 0), stop)
        for start, stop in merged
    ]


def remove_repeated_lines(
    docs: DataFrame, chunking: LineChunking = LineChunking()
) -> DataFrame:
    """Remove from `text` each block of lines that also occurs under a smaller id or starts earlier in the same text.

    Adds `removed_spans`, as UTF-8 offsets into the original text, and `removed_bytes`. No rows are dropped: a duplicate
    text of `window` or more lines becomes blank, a shorter text is never changed, and a null text stays null.
    The first occurrence of a line is always kept. Duplicate rows are treated as one document and are not deduplicated
    against each other.
    """
    texts_df = documents.select_keyed_texts(docs)
    hash_chunks = partial(
        _hash_chunks,
        chunking=chunking,
        schema=documents.arrow_schema(_HASHED_CHUNK_SCHEMA),
    )
    hashed_df = documents.stored(
        texts_df.mapInArrow(hash_chunks, _HASHED_CHUNK_SCHEMA), "line-chunks"
    )
    # Materialize separately: Spark splits a skewed join only if neither side comes directly from an aggregation.
    repeated_df = documents.stored(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash"),
        "repeated-chunks",
    )
    candidate_spans_df = chunks.collect_spans_by_document(
        hashed_df.join(repeated_df, "hash", "left_semi"), "spans"
    )

    joined_df = documents.join_attributes(
        docs.select("doc_id", "text"), candidate_spans_df
    ).filter("spans IS NOT NULL")
    candidates_df = joined_df.select(
        *documents.key_columns(), documents.text_or_empty().alias("text"), "spans"
    )
    read_chunks = partial(
        _read_chunks, schema=documents.arrow_schema(chunks.OCCURRENCE_SCHEMA)
    )
    duplicates_df = chunks.find_duplicate_occurrences(
        candidates_df.mapInArrow(read_chunks, chunks.OCCURRENCE_SCHEMA)
    )
    return chunks.remove_spans(docs, duplicates_df, _extend_spans_to_line_breaks)
