"""Shuffle word-level records in compressed blocks to avoid per-row overhead.

Shuffling a Spark row costs about 30 bytes and a microsecond, several times the cost of the n-gram it would carry. Each
task therefore packs all its records for a shard into a single row of compressed columns, and Spark groups these rows
by shard.

The shard count grows with the corpus, which would eventually shrink blocks to one record each. A batch is therefore
split into at most `MAX_FAN_OUT` blocks. Beyond that, adjacent shards share a block, which later shuffles repartition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import text

BLOCK_SCHEMA = "shard int, block binary"
MAX_FAN_OUT = 4096

Columns = list[np.ndarray]


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((text.mix64(hashes) >> 32) * n_shards >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def factorize_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one representative index per distinct row, and each row's group id. Rows are compared by 64-bit hash."""
    group_ids, unique_hashes = pd.factorize(text.hash_rows(columns))
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[group_ids] = np.arange(len(group_ids))
    return unique_indices, group_ids


def sum_by_key(
    keys: Sequence[np.ndarray], values: Iterable[np.ndarray | None]
) -> tuple[Columns, Columns]:
    """Return the distinct keys and the per-key sums of `values`. A `None` column produces row counts."""
    unique_indices, group_ids = factorize_rows(keys)
    sums = (np.bincount(group_ids, column) for column in values)
    return [key[unique_indices] for key in keys], [
        totals.astype(np.min_scalar_type(int(totals.max(initial=0)))) for totals in sums
    ]


def _encode_block(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress each column as a bitmap of run starts followed by the run values.

    Values are split into byte planes because high bytes vary less than low bytes.
    """
    stream, chunks = compressor.compressobj(), []
    byte_widths = [(int(column.max()).bit_length() + 7) // 8 for column in columns]
    chunks.append(
        stream.compress(
            len(columns[0]).to_bytes(4) + bytes([len(byte_widths), *byte_widths])
        )
    )
    for column, width in zip(columns, byte_widths):
        if width:
            is_run_start = text.run_start_mask(column)
            byte_planes = (
                column[is_run_start]
                .view(np.uint8)
                .reshape(-1, column.itemsize)
                .T[:width]
            )
            for part in (np.packbits(is_run_start), *byte_planes):
                chunks += stream.compress(part.tobytes()), stream.flush(
                    zstandard.COMPRESSOBJ_FLUSH_BLOCK
                )
    return b"".join([*chunks, stream.flush()])


def _decode_block(
    block: bytes, decompressor: zstandard.ZstdDecompressor
) -> Iterator[np.ndarray]:
    stream = decompressor.stream_reader(block)
    n_rows = int.from_bytes(stream.read(4))
    for width in stream.read(stream.read(1)[0]):
        if not width:
            yield np.zeros(n_rows, np.uint8)
            continue
        is_run_start = np.unpackbits(
            np.frombuffer(stream.read((n_rows + 7) // 8), np.uint8), count=n_rows
        )
        values = np.zeros(
            np.count_nonzero(is_run_start), np.min_scalar_type(256**width - 1)
        )
        for byte_plane in values.view(np.uint8).reshape(len(values), -1).T[:width]:
            byte_plane[:] = np.frombuffer(stream.read(len(values)), np.uint8)
        yield (
            values
            if len(values) == n_rows
            else values[np.cumsum(is_run_start, dtype=np.int64) - 1]
        )


def _spans(n_shards: int) -> list[int]:
    """Return the number of adjacent shards that share a block in each shuffle round. The last value is always 1."""
    n_shuffles = 1
    while MAX_FAN_OUT**n_shuffles < n_shards:
        n_shuffles += 1
    fan_out = math.ceil(n_shards ** (1 / n_shuffles))
    return [fan_out**level for level in reversed(range(n_shuffles))]


def _partition_by_shard_range(
    shards: np.ndarray, n_shards: int, columns: Sequence[np.ndarray], span: int
) -> pa.RecordBatch:
    """Encode records into one block per range of `span` shards.

    A shared block stores each record's shard id and is routed to a shard in its range by an order-independent hash.
    """
    shards = shards.astype(np.min_scalar_type(n_shards), copy=False)
    order = np.argsort(shards // span, kind="stable")
    shards, columns = shards[order], [column[order] for column in columns]
    offsets = text.run_offsets(shards // span)
    compressor = zstandard.ZstdCompressor(level=1)
    target_shards = shards[offsets[:-1]].astype(np.uint64) // span * span
    if span > 1:
        columns.append(shards)
        target_shards += np.add.reduceat(
            text.hash_rows(columns), offsets[:-1]
        ) % np.minimum(n_shards - target_shards, span)
    blocks = [
        _encode_block([column[start:stop] for column in columns], compressor)
        for start, stop in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "shard": pa.array(target_shards, pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def partition_records(
    shards: np.ndarray, n_shards: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Encode records as `BLOCK_SCHEMA` rows for `reduce_shards`. Columns must be unsigned and compress best sorted."""
    return _partition_by_shard_range(shards, n_shards, columns, _spans(n_shards)[0])


def partition_by_hash(
    hashes: np.ndarray, n_shards: int, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    return partition_records(assign_shards(hashes, n_shards), n_shards, columns)


def decode_blocks(blocks: Iterable[bytes], n_columns: int) -> Columns:
    decompressor = zstandard.ZstdDecompressor()
    parts = [
        [np.zeros(0, np.uint8)] * n_columns,
        *(list(_decode_block(block, decompressor)) for block in blocks),
    ]
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (block.as_py() for batch in batches for block in batch["block"].drop_null())


def _split_shared_blocks(
    blocks_df: DataFrame, n_shards: int, n_columns: int, span: int
) -> DataFrame:
    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *columns, shards = decode_blocks(_iter_blocks(batches), n_columns + 1)
        yield _partition_by_shard_range(shards, n_shards, columns, span)

    return blocks_df.groupBy("shard").applyInArrow(split_blocks, BLOCK_SCHEMA)


def reduce_shards(
    blocks_df: DataFrame,
    n_shards: int,
    n_columns: int,
    reducer: Callable[[int, Columns], Iterable[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Shuffle `BLOCK_SCHEMA` rows and call `reducer` with each shard's id and records, including empty shards."""

    def reduce_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from reducer(
            key[0].as_py(), decode_blocks(_iter_blocks(batches), n_columns)
        )

    for span in _spans(n_shards)[1:]:
        blocks_df = _split_shared_blocks(blocks_df, n_shards, n_columns, span)
    all_shards_df = blocks_df.sparkSession.range(0, n_shards, 1, 1).select(
        F.col("id").cast("int").alias("shard")
    )
    return (
        blocks_df.unionByName(all_shards_df, allowMissingColumns=True)
        .groupBy("shard")
        .applyInArrow(reduce_shard, output_schema)
    )
