from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm import blocks, text
from riskframe.llm.hash_arrays import HashTable, MappedTable
from tests.llm.corpus import lower_words

TEXTS = st.lists(
    st.text("aAbÉé😀1 \t\n\x0b\x00\x1f\xa0.", max_size=40), min_size=1, max_size=6
)
ALPHABET = text.TermHasher()
no_deadline = settings(deadline=None, database=None, derandomize=True)


def assert_hashes_one_to_one(
    hashes: text.RaggedArray, expected: list[list[str]]
) -> None:
    assert hashes.lengths.tolist() == list(map(len, expected))
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


@no_deadline
@given(TEXTS)
def test_word_hashes_are_one_to_one(texts):
    assert_hashes_one_to_one(
        text.word_hashes(pa.array(["skipped", *texts])[1:]),
        list(map(lower_words, texts)),
    )


@no_deadline
@given(TEXTS)
def test_term_hashes_ignore_case_and_punctuation(texts):
    assert_hashes_one_to_one(
        ALPHABET.term_hashes(pa.array(texts)),
        [re.findall(r"\w+", doc.lower()) for doc in texts],
    )


def test_bounded_slices_respect_limit_and_cover_all_items():
    slices = text.bounded_slices(np.array([2, 3, 9, 1, 4, 1]), 5)
    assert list(slices) == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


@no_deadline
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.integers(0, 2**64 - 1),
            st.sampled_from([0, 1, 70_000]),
        ),
        max_size=50,
    )
)
def test_blocks_round_trip_preserves_record_order_within_shards(records):
    shards, *columns = np.array(records, np.uint64).reshape(-1, 3).T
    block_rows = blocks.partition_records(shards, 3, columns).to_pylist()
    actual = [
        (row["shard"], *record)
        for row in block_rows
        for record in zip(*blocks.decode_blocks([row["block"]], 2))
    ]
    assert actual == sorted(records, key=lambda record: record[0])


def test_mapped_table_lookup_returns_only_stored_values(tmp_path):
    hashes = text.mix64(np.arange(600_000, dtype=np.uint64))
    counts = (np.arange(len(hashes)) % 1000 * (np.arange(len(hashes)) % 3 > 0)).astype(
        np.uint16
    )
    table = HashTable(f"file://{tmp_path}/model", n_shards=3, n_values=1)
    counts[blocks.assign_shards(hashes, 3) == 2] = 0
    for shard in (0, 1, 2, 1):
        shard_mask = (blocks.assign_shards(hashes, 3) == shard) & (counts > 0)
        table.write_shard(shard, hashes[shard_mask], [counts[shard_mask]])
    assert np.array_equal(MappedTable(table, 1).lookup(hashes)[0], counts)
    assert (
        not table.map_shard(0).remainders.flags.owndata
        and len(list((tmp_path / "model").iterdir())) == 3
    )
