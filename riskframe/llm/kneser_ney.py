"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), unpruned.

Spark counts the vocabulary and then one order per shuffle, from the highest order down. Each shard of an order
writes its n-grams and emits two aggregates for the next lower order: the continuation count of each suffix (the
number of distinct words preceding it) and the successor statistics of each context. Records are pre-aggregated before
every shuffle and partitioned by the hash of the whole n-gram, so frequent words do not cause skew. Scoring
memory-maps the stored shards and needs no shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.frames import create_single_row_df
from riskframe.llm import blocks, documents, text
from riskframe.llm.hash_arrays import HashTable, MappedTable
from riskframe.session import make_scratch_path
from riskframe.sources.tables import read_latest, write_version

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Id 0 is reserved for out-of-vocabulary words.
_BEGIN, _FIRST_WORD = 1, 2
_END_HASH = 1
# Values per n-gram: its count, the total count of its successors, and the number of successors with count 1, 2 and 3+.
_N_VALUES = 5
_BATCH_BYTES = 8 << 20
_SCORING_BYTES = 4 << 20
_TEXT_BYTES_PER_VOCABULARY_RECORD = 48
_COUNT_STATS_SCHEMA = "n int, count_class int, n_grams long, total long"
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramOrder:
    """The n-grams of one order. `n_with_count[c]` is the number with count c; the last entry covers 5 or more."""

    table: HashTable
    n_with_count: tuple[int, ...]
    total: int

    @property
    def discounts(self) -> tuple[float, ...]:
        """Discounts for counts of 1, 2 and 3+, or the fallback if there are too few n-grams for a valid estimate."""
        n = self.n_with_count
        if not all(n[1:5]):
            return FALLBACK_DISCOUNTS
        estimates = tuple(
            c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c] for c in (1, 2, 3)
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNeyModel:
    """Table locations and summary statistics of a fitted model. `orders[0]` holds the unigrams."""

    vocabulary: HashTable
    orders: tuple[NgramOrder, ...]
    n_tokens: int
    n_words: int


def _hash_tokens(texts: pa.Array) -> text.RaggedArray:
    words = text.word_hashes(texts)
    return text.RaggedArray(
        np.insert(words.values, words.offsets[1:], _END_HASH),
        words.offsets + np.arange(len(words) + 1),
    )


def _pad_token_ids(
    ids: np.ndarray, tokens: text.RaggedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids with `order - 1` BOS tokens before each text, and the start of each token's longest n-gram."""
    downcast_ids = ids.astype(np.min_scalar_type(int(ids.max())))
    padded = np.insert(downcast_ids, np.repeat(tokens.offsets[:-1], order - 1), _BEGIN)
    return padded, np.arange(len(ids)) + (order - 1) * tokens.rows


def _count_words(batches: Iterator[pa.RecordBatch], vocabulary: HashTable):
    for batch in documents.slice_batches(batches, 2 * _BATCH_BYTES):
        hashes = np.sort(_hash_tokens(batch["text"]).values)
        boundaries = text.run_offsets(hashes)
        words = hashes[boundaries[:-1]]
        counts = np.diff(boundaries).astype(np.uint32)
        yield blocks.partition_by_hash(words, vocabulary.n_shards, [words, counts])


def _write_vocabulary_shard(shard: int, records: blocks.Columns, vocabulary: HashTable):
    """Write one vocabulary shard, assigning small ids to frequent words so that n-grams compress well."""
    (words,), (counts,) = blocks.sum_by_key([records[0].astype(np.uint64)], records[1:])
    sort_idx = np.lexsort([words, counts])[::-1]
    ids = _FIRST_WORD + shard + vocabulary.n_shards * np.arange(len(words))
    vocabulary.write_shard(
        shard,
        words[sort_idx],
        [counts[sort_idx], ids.astype(np.min_scalar_type(ids.max(initial=0)))],
    )
    yield pa.record_batch({"n_tokens": [int(counts.sum())], "n_words": [len(words)]})


def _partition_ngrams(
    grams: blocks.Columns, values: blocks.Columns, table: HashTable
) -> pa.RecordBatch:
    sort_idx = np.argsort(grams[0])
    grams, values = [column[sort_idx] for column in grams], [
        column[sort_idx] for column in values
    ]
    return blocks.partition_by_hash(
        text.hash_rows(grams), table.n_shards, [*grams, *values]
    )


def _count_highest_order_ngrams(
    batches: Iterator[pa.RecordBatch],
    vocabulary: HashTable,
    table: HashTable,
    order: int,
):
    word_table = MappedTable(vocabulary, 2)
    for batch in documents.slice_batches(batches, _BATCH_BYTES):
        tokens = _hash_tokens(batch["text"])
        codes, unique_hashes = pd.factorize(tokens.values)
        padded, starts = _pad_token_ids(
            word_table.lookup(unique_hashes)[1][codes], tokens, order
        )
        yield _partition_ngrams(
            *blocks.sum_by_key(
                [padded[shift:][starts] for shift in range(order)], [None]
            ),
            table,
        )


def _write_ngram_shard(
    shard: int, records: blocks.Columns, table: HashTable, lower: HashTable | None
):
    grams, values = blocks.sum_by_key(
        records[: -table.n_values], records[-table.n_values :]
    )
    table.write_shard(shard, text.hash_rows(grams), values)
    if lower is None:
        return
    is_observed = values[0] > 0
    grams, counts = [column[is_observed] for column in grams], values[0][is_observed]
    suffixes, (n_preceding,) = blocks.sum_by_key(grams[1:], [None])
    yield _partition_ngrams(
        suffixes, [n_preceding, *[np.zeros_like(n_preceding)] * (_N_VALUES - 1)], lower
    )
    contexts, successor_stats = blocks.sum_by_key(
        grams[:-1], [counts, counts == 1, counts == 2, counts > 2]
    )
    yield _partition_ngrams(
        contexts, [np.zeros_like(successor_stats[0]), *successor_stats], lower
    )


def _compute_count_stats(
    batches: Iterator[pa.RecordBatch], tables: list[HashTable], schema: pa.Schema
):
    for shard_id in (
        shard_id for batch in batches for shard_id in batch["id"].to_pylist()
    ):
        for n, table in enumerate(tables):
            if shard_id < table.n_shards:
                shard = table.map_shard(shard_id)
                counts = shard.values[0].astype(np.int64)
                n_grams = np.bincount(shard.ranks)
                (classes,), sums = blocks.sum_by_key(
                    [np.minimum(counts, 5).astype(np.uint8)],
                    [n_grams, n_grams * counts],
                )
                yield documents.to_batch(
                    [np.full(len(classes), n), classes, *sums], schema
                )


def _summarize_orders(
    spark: SparkSession, tables: list[HashTable]
) -> tuple[NgramOrder, ...]:
    compute_stats = partial(
        _compute_count_stats,
        tables=tables,
        schema=documents.arrow_schema(_COUNT_STATS_SCHEMA),
    )
    stats_df = spark.range(max(table.n_shards for table in tables)).mapInArrow(
        compute_stats, _COUNT_STATS_SCHEMA
    )
    sums = np.zeros((len(tables), 2, 6), np.int64)
    for n, count_class, *class_sums in (
        stats_df.groupBy("n", "count_class").sum("n_grams", "total").collect()
    ):
        sums[n, :, count_class] = class_sums
    return tuple(
        NgramOrder(table, tuple(n_grams), sum(totals))
        for table, (n_grams, totals) in zip(tables, sums.tolist())
    )


def _build_vocabulary(texts_df: DataFrame, vocabulary: HashTable) -> tuple[int, int]:
    """Write each word's count and id, and return the token count and vocabulary size."""
    blocks_df = texts_df.mapInArrow(
        partial(_count_words, vocabulary=vocabulary), blocks.BLOCK_SCHEMA
    )
    write_shard = partial(_write_vocabulary_shard, vocabulary=vocabulary)
    totals_df = blocks.reduce_shards(
        blocks_df, vocabulary.n_shards, 2, write_shard, "n_tokens long, n_words long"
    )
    n_tokens, n_words = totals_df.groupBy().sum().first()
    vocabulary.publish(texts_df.sparkSession.sparkContext)
    return n_tokens, n_words


def _count_ngrams(
    texts_df: DataFrame, vocabulary: HashTable, tables: list[HashTable]
) -> None:
    count_partition = partial(
        _count_highest_order_ngrams,
        vocabulary=vocabulary,
        table=tables[-1],
        order=len(tables),
    )
    blocks_df = texts_df.mapInArrow(count_partition, blocks.BLOCK_SCHEMA)
    for n, table in reversed(list(enumerate(tables, 1))):
        write_shard = partial(
            _write_ngram_shard, table=table, lower=tables[n - 2] if n > 1 else None
        )
        blocks_df = blocks.reduce_shards(
            blocks_df,
            table.n_shards,
            n + table.n_values,
            write_shard,
            blocks.BLOCK_SCHEMA,
        )
    blocks_df.write.save(format="noop", mode="append")
    for table in tables:
        table.publish(texts_df.sparkSession.sparkContext)


def fit(
    docs: DataFrame,
    order: int = 3,
    shard_size: int = 1_000_000,
    folder: str | None = None,
) -> KneserNeyModel:
    """Fit a model on all texts and write it to `folder`, by default a new one in the session's shared folder.

    Each text is tokenized into `order - 1` BOS tokens, its words (A-Z lowercased, split on ASCII whitespace) and an
    EOS token. Null texts are treated as empty, and duplicate rows are counted each time. Each task holds about
    `shard_size` n-grams in memory at once.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(documents.text_or_empty().alias("text"))
    folder = (folder or make_scratch_path(spark, "language-model")).rstrip("/")
    prefix = f"{folder}/{uuid.uuid4().hex}"

    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_word_shards = n_bytes // (shard_size * _TEXT_BYTES_PER_VOCABULARY_RECORD) + 1
    vocabulary = HashTable(
        f"{prefix}-words", n_word_shards, n_values=2, remainder_bytes=8
    )
    n_tokens, n_words = _build_vocabulary(texts_df, vocabulary)

    tables = []
    for n in range(1, order + 1):
        n_shards = n_tokens // shard_size + 1 if n > 1 else n_word_shards
        tables.append(
            HashTable(f"{prefix}-{n}-grams", n_shards, _N_VALUES if n < order else 1)
        )
    _count_ngrams(texts_df, vocabulary, tables)

    model = KneserNeyModel(
        vocabulary, _summarize_orders(spark, tables), n_tokens, n_words
    )
    write_version(
        create_single_row_df(spark, "model string", model=json.dumps(asdict(model))),
        f"{folder}/manifest",
    )
    return model


def load(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load the latest model that `fit` finished writing to `folder`."""
    manifest = json.loads(
        read_latest(spark, f"{folder.rstrip('/')}/manifest").first().model
    )
    orders = [
        NgramOrder(
            HashTable(**entry["table"]), tuple(entry["n_with_count"]), entry["total"]
        )
        for entry in manifest["orders"]
    ]
    model = KneserNeyModel(
        HashTable(**manifest["vocabulary"]),
        tuple(orders),
        manifest["n_tokens"],
        manifest["n_words"],
    )
    for table in (model.vocabulary, *(order.table for order in orders)):
        table.publish(spark.sparkContext)
    return model


def _compute_discounted_weights(
    values: np.ndarray, own: tuple[float, ...], above: tuple[float, ...] | None
) -> np.ndarray:
    """Return the discounted counts and, below the highest order, each context's total count and backoff mass.

    `own` holds the discounts of this order, and `above` those of the next higher order.
    """
    counts = values[0].astype(np.int64)
    discounted = counts - np.array([0, *own])[np.minimum(counts, 3)]
    return np.array(
        [discounted]
        if above is None
        else [discounted, values[1], np.array(above) @ values[2:]]
    )


class _Scorer:
    def __init__(self, model: KneserNeyModel) -> None:
        self._model = model
        self._words = MappedTable(model.vocabulary, 2)
        discounts = [order.discounts for order in model.orders]
        self._tables = [
            MappedTable(
                order.table,
                3 if higher else 1,
                partial(_compute_discounted_weights, own=current, above=higher),
            )
            for order, current, higher in zip(
                model.orders, discounts, [*discounts[1:], None]
            )
        ]

    def _probabilities(self, padded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Interpolate from the lowest order up, starting with a uniform distribution that includes the unknown word.

        An unseen context leaves the lower-order probability unchanged.
        """
        unigrams = self._model.orders[0]
        order = len(self._tables)
        n_with_count = unigrams.n_with_count
        total = unigrams.total
        backoff_mass = np.dot(
            unigrams.discounts, [*n_with_count[1:3], sum(n_with_count[3:])]
        )
        probabilities = np.full(len(starts), 1 / (self._model.n_words + 1))
        for n, table in enumerate(self._tables, 1):
            codes, unique_hashes = pd.factorize(text.hash_windows(padded, n))
            discounted, *context_stats = table.lookup(unique_hashes)
            ngram_counts = discounted[codes[order - n :][starts]]
            np.divide(
                ngram_counts + backoff_mass * probabilities,
                total,
                out=probabilities,
                where=total > 0,
            )
            if context_stats:
                context_codes = codes[order - n - 1 :][starts]
                total, backoff_mass = (
                    column[context_codes] for column in context_stats
                )
        return probabilities

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        tokens = _hash_tokens(texts)
        codes, unique_hashes = pd.factorize(tokens.values)
        counts, ids = self._words.lookup(unique_hashes)
        add_one = np.log10(
            (counts + 1) / (self._model.n_tokens + self._model.n_words + 1)
        )
        interpolated = np.log10(
            self._probabilities(*_pad_token_ids(ids[codes], tokens, len(self._tables)))
        )
        per_token = (counts > 0).astype(np.int64)[codes], add_one[codes], interpolated
        n_known, base_score, score = (
            np.add.reduceat(values, tokens.offsets[:-1]) for values in per_token
        )
        return (
            tokens.lengths,
            n_known,
            base_score,
            score,
            10 ** (-score / tokens.lengths),
        )


def score(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add `score`, the log10 probability of the whole text including EOS, and the per-token `perplexity`.

    `n_tokens` counts the words plus EOS, and `n_known` counts the in-vocabulary tokens. `base_score` is a baseline:
    the log10 probability under a unigram model with add-one smoothing. A null or empty text consists of EOS only.
    Rows are scored independently.
    """
    return documents.with_struct_fields(
        docs,
        documents.apply_text_kernel(
            partial(_Scorer, model), _SCORE_SCHEMA, _SCORING_BYTES
        ),
    )
