"""A read-only lookup table from 64-bit hashes to tuples of counts, stored as sorted arrays that workers memory-map.

Each shard is one uncompressed Arrow file. Hashes are sorted by their top 16 bits, which are implicit in a directory of
bucket offsets, and then by the stored remainder. There are few distinct count tuples, so each entry stores only the
rank of its tuple (Pauls and Klein, ACL 2011). An entry takes five or six bytes, and workers on a host share one copy.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext, SparkFiles

from riskframe.llm import blocks, text

_DIRECTORY_BITS = 16


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:06d}.arrow"


def _is_mounted(folder: str) -> bool:
    return urlparse(folder).scheme in ("", "file")


@dataclass(frozen=True)
class HashTable:
    """Location and layout of a sharded table. With 4-byte remainders, the false positive rate is about 1 in 250M."""

    folder: str
    n_shards: int
    n_values: int
    remainder_bytes: int = 4

    def write_shard(
        self, shard: int, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write distinct hashes and their values to a shard. The write is atomic and idempotent across task retries."""
        slots = _directory_slots(hashes)
        remainders = hashes.astype(f"u{self.remainder_bytes}")
        order = np.argsort(remainders)
        order = order[np.argsort(slots[order], kind="stable")]
        unique_indices, ranks = blocks.factorize_rows(values)
        arrays = {
            "directory": text.lengths_to_offsets(
                np.bincount(slots, minlength=1 << _DIRECTORY_BITS)
            ).astype(np.int32),
            "remainders": remainders[order],
            "ranks": ranks.astype(np.min_scalar_type(len(unique_indices)))[order],
            "values": np.concatenate([column[unique_indices] for column in values]),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )

        local_target = fs.LocalFileSystem(), urlparse(self.folder).path
        filesystem, folder = (
            local_target
            if _is_mounted(self.folder)
            else fs.FileSystem.from_uri(self.folder)
        )
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{folder}/{_shard_file_name(shard)}")

    def publish(self, spark_context: SparkContext) -> None:
        """Distribute the finished table to workers via `addFile`, unless it is mounted and can be mapped in place."""
        if not _is_mounted(self.folder):
            spark_context.addFile(self.folder, recursive=True)

    def map_shard(self, shard: int) -> MappedShard:
        folder = urlparse(self.folder).path
        local_folder = (
            folder
            if _is_mounted(self.folder)
            else SparkFiles.get(os.path.basename(folder))
        )
        with pa.memory_map(
            os.path.join(local_folder, _shard_file_name(shard))
        ) as source:
            *arrays, values = (
                column.values.to_numpy()
                for column in pa.ipc.open_file(source).get_batch(0).columns
            )
        return MappedShard(*arrays, values.reshape(self.n_values, -1))


def _directory_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _DIRECTORY_BITS)).astype(np.uint16)


@dataclass
class MappedShard:
    directory: np.ndarray
    remainders: np.ndarray
    ranks: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the `hashes` present in this shard, using a vectorized binary search."""
        slots = _directory_slots(hashes).astype(np.int64)
        targets = hashes.astype(self.remainders.dtype)
        low = self.directory.take(slots).astype(np.int64)
        high = self.directory.take(slots + 1) - np.int64(1)
        for power in reversed(range(int((high - low).max() + 1).bit_length())):
            probe = np.minimum(low + ((1 << power) - 1), high)
            low += (self.remainders.take(probe) < targets) << power
        in_bounds = np.flatnonzero(low <= high)
        found = in_bounds[self.remainders.take(low[in_bounds]) == targets[in_bounds]]
        return found, self.ranks.take(low[found])


class MappedTable:
    """Per-task reader for a `HashTable`. `decode` converts rows of stored counts to `n_results` rows once per shard."""

    def __init__(
        self,
        table: HashTable,
        n_results: int,
        decode: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ):
        self._table = table
        self._n_results = n_results
        self._decode = decode
        self._shards = {}

    def _shard(self, shard_id: int) -> MappedShard:
        if shard_id not in self._shards:
            shard = self._shards[shard_id] = self._table.map_shard(shard_id)
            shard.values = self._decode(shard.values)
        return self._shards[shard_id]

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of results per hash, filled with zeros for missing hashes."""
        shard_ids = blocks.assign_shards(hashes, self._table.n_shards)
        order = np.argsort(shard_ids, kind="stable")
        results = np.zeros((self._n_results, len(hashes)))
        for start, stop in pairwise(text.run_offsets(shard_ids[order])):
            query_indices = order[start:stop]
            shard = self._shard(int(shard_ids[order[start]]))
            found, ranks = shard.find(hashes[query_indices])
            for result, values in zip(results, shard.values):
                result[query_indices[found]] = values.take(ranks)
        return results
