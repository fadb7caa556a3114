"""Build compact word shingle sets for a set similarity join.

Documents with identical sets are deduplicated by the set's 64-bit digest. A shingle that occurs only once cannot
contribute to an overlap, so it only counts towards its set's size. Shingles that occur in exactly the same sets are
merged into one weighted *token*. Token IDs increase with frequency, which defines a global token order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import blocks, documents, text

MAX_HOT_SHINGLES = 1 << 18

_SUMMARY_SCHEMA = "is_document boolean, doc_id long, variant int, hash long, n int"
_TOKEN_SCHEMA = "set_id long, size int, token long, weight int"
_BATCH_BYTES = 8 << 20
_MIN_SETS_PER_BATCH = 4
# 48 bits are enough to distinguish shingles in a shard of about a million. The shard ID accounts for the other bits.
_WITHIN_SHARD_MASK = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array, width: int) -> text.RaggedArray:
    """Return the distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = text.word_hashes(texts)
    pad_lengths = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    counts = np.maximum(words.lengths + pad_lengths - width + 1, 0)
    starts = text.lengths_to_offsets(words.lengths + pad_lengths)[:-1]
    shingles = text.RaggedArray(
        text.hash_windows(padded, width)[text.concat_ranges(starts, counts)],
        text.lengths_to_offsets(counts),
    )
    for row in range(len(shingles)):
        shingles[row].sort()
    is_first = text.run_start_mask(shingles.values)
    is_first[shingles.offsets[:-1][counts > 0]] = True
    return text.RaggedArray(
        shingles.values[is_first], text.lengths_to_offsets(is_first)[shingles.offsets]
    )


def _compute_set_ids(sets: text.RaggedArray) -> np.ndarray:
    return text.mix64(np.diff(np.pad(np.cumsum(sets.values), (1, 0))[sets.offsets]))


def _first_occurrence_mask(set_ids: np.ndarray) -> np.ndarray:
    return ~pd.Index(set_ids).duplicated()


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema
):
    """Yield a row per document with its set ID and size, and a count row per shingle that is frequent in its batch."""
    for batch in documents.slice_batches(batches, _BATCH_BYTES):
        sets = shingle_sets(batch["text"], width)
        set_ids = _compute_set_ids(sets)
        keys = (batch[name] for name in documents.KEY_COLUMNS)
        yield documents.to_batch(
            [np.ones(len(sets), bool), *keys, set_ids.view(np.int64), sets.lengths],
            schema,
        )

        hashes = np.sort(
            sets.values[np.repeat(_first_occurrence_mask(set_ids), sets.lengths)]
        ).view(np.int64)
        run_offsets = text.run_offsets(hashes)
        frequent_runs = np.flatnonzero(np.diff(run_offsets) >= _MIN_SETS_PER_BATCH)
        zeros = np.zeros(len(frequent_runs), np.int32)
        yield documents.to_batch(
            [
                zeros > 0,
                zeros,
                zeros,
                hashes[run_offsets[frequent_runs]],
                np.diff(run_offsets)[frequent_runs],
            ],
            schema,
        )


def _partition_postings(
    batches: Iterator[pa.RecordBatch], width: int, n_shards: int, hot: Broadcast
):
    """Hash-partition (shingle, batch ID, row, 0) postings, salting hot shingles.

    Referencing a set by batch and row takes one or two bytes, where its set ID would take eight. The mapping back to
    set IDs is emitted as (set ID, batch ID, row, size) metadata records, identified by their non-zero size.
    """
    for batch in documents.slice_batches(batches, _BATCH_BYTES):
        sets = shingle_sets(batch["text"], width)
        set_ids = _compute_set_ids(sets)
        batch_id = np.uint64(xxhash.xxh3_64_intdigest(set_ids.tobytes()))
        emit_mask = _first_occurrence_mask(set_ids) & (sets.lengths > 0)
        rows = np.flatnonzero(emit_mask).astype(np.uint32)
        sizes = sets.lengths[emit_mask].astype(np.uint32)
        batch_ids = np.full(len(rows), batch_id)
        yield blocks.partition_by_hash(
            batch_ids, n_shards, [set_ids[emit_mask], batch_ids, rows, sizes]
        )

        shingles = sets.values[np.repeat(emit_mask, sets.lengths)]
        posting_rows = np.repeat(rows, sizes)
        truncated_hashes = shingles & _WITHIN_SHARD_MASK
        salt = (batch_id + posting_rows) * (
            text.lookup_indices(hot.value[0], truncated_hashes) >= 0
        )
        columns = (
            truncated_hashes,
            np.full(len(truncated_hashes), batch_id),
            posting_rows,
            np.zeros(len(truncated_hashes), np.uint8),
        )
        yield blocks.partition_by_hash(shingles + salt, n_shards, columns)


def _make_tokens(shard: int, records: blocks.Columns, n_shards: int, hot: Broadcast):
    """Merge shared shingles into weighted tokens, partitioned by batch ID. Forward set metadata with a weight of 0."""
    is_metadata = records[-1] > 0
    zero_weights = np.zeros(is_metadata.sum(), np.uint8)
    metadata = [*(column[is_metadata] for column in records), zero_weights]
    yield blocks.partition_records(
        np.full(len(zero_weights), shard), n_shards, metadata
    )

    hot_shingles, hot_counts = hot.value
    shingles, batch_ids, rows = records[0].astype(np.uint64, copy=False), *records[1:3]
    hot_indices = text.lookup_indices(hot_shingles, shingles)
    shingle_codes, _ = pd.factorize(shingles)
    shared_indices = np.flatnonzero(
        ((np.bincount(shingle_codes)[shingle_codes] > 1) | (hot_indices >= 0))
        & ~is_metadata
    )
    shared_indices = shared_indices[
        blocks.factorize_rows(
            [shingles[shared_indices], batch_ids[shared_indices], rows[shared_indices]]
        )[0]
    ]
    shingles, batch_ids, rows, hot_indices, shingle_codes = (
        column[shared_indices]
        for column in (shingles, batch_ids, rows, hot_indices, shingle_codes)
    )

    posting_counts = np.bincount(shingle_codes)
    posting_digests = np.zeros(len(posting_counts), np.uint64)
    np.add.at(posting_digests, shingle_codes, text.hash_rows([batch_ids, rows]))
    frequency = np.where(
        hot_indices >= 0,
        np.append(hot_counts, 0)[hot_indices],
        posting_counts[shingle_codes],
    )
    token_hashes = text.mix64(
        np.where(hot_indices >= 0, shingles, posting_digests[shingle_codes])
    )
    tokens = (3 * np.log2(frequency)).astype(np.uint64) << 56 | token_hashes >> 8

    keys, (weights,) = blocks.sum_by_key(
        [column[frequency > 1] for column in (tokens, batch_ids, rows)], [None]
    )
    yield blocks.partition_by_hash(
        keys[1].astype(np.uint64), n_shards, [*keys, np.zeros_like(weights), weights]
    )


def _group_tokens_by_set(
    _: int, records: blocks.Columns, min_percent: int, schema: pa.Schema
):
    values, batch_ids, rows, sizes, weights = records
    values = values.astype(np.uint64)
    join_keys = text.hash_rows([batch_ids, rows])
    is_metadata = sizes > 0
    set_ids = values[is_metadata].view(np.int64)
    sizes = sizes[is_metadata].astype(np.int64)
    set_indices = text.lookup_indices(join_keys[is_metadata], join_keys[~is_metadata])
    tokens = values[~is_metadata]
    weights = weights[~is_metadata]

    meets_threshold = (
        100 * np.bincount(set_indices, weights, len(sizes)) >= min_percent * sizes
    )[set_indices]
    (set_indices, tokens), (weights,) = blocks.sum_by_key(
        [set_indices[meets_threshold].astype(np.uint64), tokens[meets_threshold]],
        [weights[meets_threshold]],
    )
    yield documents.to_batch(
        [set_ids[set_indices], sizes[set_indices], tokens, weights], schema
    )


def find_shared_tokens(
    docs: DataFrame, width: int, min_percent: int, shard_size: int, hot_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each document's `set_id` and `size`, and the `token`s and `weight`s (shingle counts) of
    each set that shares at least `min_percent` of its shingles with the rest of the corpus.

    The first shuffle groups postings by shingle into shards of about `shard_size`; the second regroups the shared
    tokens by source batch. A shingle seen in at least `hot_count` sets is known to be shared, so it is salted across
    all shards to avoid skew. The choice of hot shingles affects token order and load balance, but not the overlaps.
    """
    texts_df = documents.select_keyed_texts(docs)
    summarize = partial(
        _summarize_batches, width=width, schema=documents.arrow_schema(_SUMMARY_SCHEMA)
    )
    summary_df = documents.stored(
        texts_df.mapInArrow(summarize, _SUMMARY_SCHEMA), "shingle-sets"
    )
    doc_sets_df = summary_df.where("is_document").selectExpr(
        *documents.KEY_COLUMNS, "hash AS set_id", "n AS size"
    )

    counts_df = (
        summary_df.where("NOT is_document").groupBy("hash").agg(F.sum("n").alias("n"))
    )
    hot_table = (
        counts_df.where(F.col("n") >= hot_count)
        .orderBy(F.desc("n"), "hash")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    hot_shingles = hot_table["hash"].to_numpy().view(np.uint64) & _WITHIN_SHARD_MASK
    hot = docs.sparkSession.sparkContext.broadcast(
        (hot_shingles, hot_table["n"].to_numpy())
    )

    n_shards = (doc_sets_df.agg(F.sum("size")).first()[0] or 0) // shard_size + 1
    partition_postings = partial(
        _partition_postings, width=width, n_shards=n_shards, hot=hot
    )
    posting_blocks_df = texts_df.select("text").mapInArrow(
        partition_postings, blocks.BLOCK_SCHEMA
    )
    make_tokens = partial(_make_tokens, n_shards=n_shards, hot=hot)
    token_blocks_df = blocks.reduce_shards(
        posting_blocks_df, n_shards, 4, make_tokens, blocks.BLOCK_SCHEMA
    )
    group_by_set = partial(
        _group_tokens_by_set,
        min_percent=min_percent,
        schema=documents.arrow_schema(_TOKEN_SCHEMA),
    )
    tokens_df = blocks.reduce_shards(
        token_blocks_df, n_shards, 5, group_by_set, _TOKEN_SCHEMA
    )
    return doc_sets_df.distinct(), tokens_df.distinct()
