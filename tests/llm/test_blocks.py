from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm import blocks, text


@pytest.mark.parametrize("n_shards", [1, 4096, 4097, 10**6, 10**8])
def test_partition_by_hash_bounds_fan_out_and_ignores_input_order(n_shards):
    hashes = text.mix64(np.arange(20_000, dtype=np.uint64))
    shards, reversed_input_shards = (
        blocks.partition_by_hash(keys, n_shards, [keys])["shard"].to_pylist()
        for keys in (hashes, hashes[::-1])
    )
    assert (
        shards == reversed_input_shards
        and len(shards) <= blocks.MAX_FAN_OUT
        and max(shards) < n_shards
    )


def test_multi_shard_blocks_are_not_skewed_when_batches_share_first_record():
    batches = (
        blocks.partition_records(
            np.zeros(2, int), 10**6, [np.array([7, batch_no], np.uint64)]
        )
        for batch_no in range(2000)
    )
    assert np.bincount([batch["shard"][0].as_py() for batch in batches]).max() < 15


def test_multi_shard_blocks_route_each_record_to_its_shard_exactly_once(spark):
    n_records = 30_000
    n_shards = blocks.MAX_FAN_OUT + 5

    def partition_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy().view(np.uint64)
            yield blocks.partition_by_hash(ids, n_shards, [ids])

    def tag_with_shard(shard, records):
        yield pa.record_batch(
            {
                "id": records[0].astype(np.int64),
                "shard": np.full(len(records[0]), shard),
            }
        )

    blocks_df = spark.range(0, n_records, 1, 5).mapInArrow(
        partition_batches, blocks.BLOCK_SCHEMA
    )
    result = (
        blocks.reduce_shards(
            blocks_df, n_shards, 1, tag_with_shard, "id long, shard long"
        )
        .toArrow()
        .sort_by("id")
    )
    assert result["id"].to_pylist() == list(range(n_records))
    assert (
        result["shard"].to_pylist()
        == blocks.assign_shards(
            np.arange(n_records, dtype=np.uint64), n_shards
        ).tolist()
    )
