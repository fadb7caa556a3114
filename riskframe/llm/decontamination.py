"""Detect benchmark contamination in training documents using BM25 retrieval and question/answer overlap checks.

Benchmark items are indexed and the corpus is streamed against the broadcast index, so no text is shuffled. Every
passage of every document is a query, and every candidate above the score threshold is verified. An index too large to
broadcast is sharded by term count. All shards use the same global statistics, and each needs one pass over the corpus.

Long verbatim n-grams and very short items are matched by hash in the same pass, independently of BM25 retrieval.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import bm25, documents, text
from riskframe.llm.documents import KEY_COLUMNS, stored

_ITEM_SCHEMA = (
    "item long, item_id long, n_bytes int, question array<long>, answer array<long>"
)
_MATCH_SCHEMA = (
    "doc_id long, variant int, item_id long, contaminated boolean, "
    "item_overlap double, question_overlap double, answer_overlap double, bm25_score double"
)
_BEFORE_LAST_SENTENCE = r"(?s)^.*(?:[.?!:]\s|\n)(?=\s*+\S)"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for retrieving and verifying benchmark items.

    Items are indexed in segments of at most `stride` terms. Passages are twice as long and start every `stride`
    terms, so each segment of a quoted item is fully contained in some passage. A passage retrieves a segment if it
    scores at least `min_score` times the segment's BM25 score against itself.

    Overlap is the fraction of terms covered by n-grams of `gram_terms` terms that also occur in or near the passage.
    An item has leaked if its question and answer both reach `min_overlap`, or their combined overlap reaches
    `min_item_overlap`. If the benchmark has no explicit answers, any part of an item could be the answer, so a
    verbatim match of `min_run_terms` consecutive terms also counts as a leak.

    Items with fewer than `min_item_terms` terms must match exactly. If they are also shorter than `min_inline_bytes`
    (e.g. "Yes"), they must match whole lines, since they can occur in ordinary text by chance.
    """

    stride: int = 64
    min_score: float = 0.5
    k1: float = 1.2
    b: float = 0.75
    gram_terms: int = 4
    min_overlap: float = 0.5
    min_item_overlap: float = 0.7
    min_item_terms: int = 5
    block_size: int = 8
    max_index_terms: int = 2_000_000
    min_run_terms: int = 13
    min_inline_bytes: int = 16

    def __post_init__(self) -> None:
        if (
            not 0 < self.min_score <= 1
            or min(self.min_item_terms, self.min_run_terms) < 1
        ):
            raise ValueError(
                "min_score must lie in (0, 1], and min_item_terms and min_run_terms must be positive"
            )


def _has_answers(benchmark: DataFrame) -> bool:
    return {"question", "answer"} <= set(benchmark.columns)


def extract_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Return `item_id`, `question` and `answer`. If only `text` is available, its last sentence is the answer."""
    if _has_answers(benchmark):
        return benchmark.select("item_id", "question", "answer")
    question = F.regexp_extract("text", _BEFORE_LAST_SENTENCE, 0)
    answer = F.substr("text", F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _hash_items(batches: Iterator[pa.RecordBatch], schema: pa.Schema):
    hasher = text.TermHasher()
    for batch in batches:
        hashed_columns = (
            hasher.term_hashes(batch[name].fill_null("")).to_arrow()
            for name in ("question", "answer")
        )
        yield documents.to_batch(
            [batch["item"], batch["item_id"], batch["n_bytes"], *hashed_columns], schema
        )


def _prepare_items(benchmark: DataFrame, search: DecontaminationConfig) -> DataFrame:
    text_cols = (
        F.make_valid_utf8(F.col(name).cast("string")).alias(name)
        for name in ("question", "answer")
    )
    distinct_df = (
        extract_questions_and_answers(benchmark)
        .select(F.col("item_id").cast("long"), *text_cols)
        .distinct()
    )
    hash_items = partial(_hash_items, schema=documents.arrow_schema(_ITEM_SCHEMA))
    n_bytes = F.octet_length(F.concat_ws("", "question", "answer"))
    keyed_df = distinct_df.withColumns(
        {"item": F.xxhash64("item_id", "question", "answer"), "n_bytes": n_bytes}
    )
    hashed_df = keyed_df.mapInArrow(hash_items, _ITEM_SCHEMA)
    items = hashed_df.withColumn("n_terms", F.size("question") + F.size("answer"))
    return stored(items.filter("n_terms > 0"), "benchmark-items")


def _build_exact_match_index(
    items: pa.Table, search: DecontaminationConfig, include_long_items: bool
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Index the n-grams for which an exact match alone is a leak, as `{width: (sorted hashes, item rows)}`."""
    ngrams_by_width = defaultdict(list)
    for row, parts in enumerate(zip(items["question"], items["answer"])):
        terms = np.concatenate([part.values.to_numpy() for part in parts]).view(
            np.uint64
        )
        if len(terms) < search.min_item_terms:
            ngrams_by_width[len(terms)].append(
                (text.hash_windows(terms, len(terms)), row)
            )
        elif include_long_items and len(terms) >= search.min_run_terms:
            ngrams_by_width[search.min_run_terms].append(
                (np.unique(text.hash_windows(terms, search.min_run_terms)), row)
            )

    exact_index = {}
    for width, entries in ngrams_by_width.items():
        hashes_by_item, rows = zip(*entries)
        hashes = np.concatenate(hashes_by_item)
        order = np.argsort(hashes)
        exact_index[width] = (
            hashes[order],
            np.repeat(rows, list(map(len, hashes_by_item)))[order],
        )
    return exact_index


def _build_index_shards(
    benchmark: DataFrame, search: DecontaminationConfig
) -> Iterator[tuple]:
    """Yield (BM25 index fields, item row of each index entry, items, exact-match index) for each shard."""
    items = _prepare_items(benchmark, search)
    last_start = F.greatest(F.col("n_terms") - search.stride, F.lit(0))
    starts = F.array_union(
        F.sequence(F.lit(0), last_start, F.lit(search.stride)), F.array(last_start)
    )
    terms = F.slice(F.concat("question", "answer"), F.col("start") + 1, search.stride)
    indexable_items = items.filter(F.col("n_terms") >= search.min_item_terms)
    entries = indexable_items.withColumn("start", F.explode(starts)).select(
        "item", "start", terms.alias("terms")
    )
    postings = stored(
        bm25.build_weighted_postings(entries, ["item", "start"], search.k1, search.b),
        "postings",
    )

    n_shards = (
        items.agg(F.sum("n_terms")).first()[0] or 0
    ) // search.max_index_terms + 1
    for shard in range(n_shards):
        shard_items, shard_postings = (
            df.filter(F.pmod("item", F.lit(n_shards)) == shard).toArrow()
            for df in (items, postings)
        )
        entry_keys = np.column_stack(
            [shard_postings[name].to_numpy() for name in ("length", "item", "start")]
        )
        unique_keys, entry_ids = np.unique(entry_keys, axis=0, return_inverse=True)
        index = bm25.BlockMaxIndex.build(
            shard_postings["term"].to_numpy(),
            entry_ids,
            shard_postings["weight"].to_numpy(),
            search.block_size,
        )
        item_rows = text.lookup_indices(
            shard_items["item"].to_numpy(), unique_keys[:, 1]
        )
        yield vars(index), item_rows, shard_items, _build_exact_match_index(
            shard_items, search, not _has_answers(benchmark)
        )


def _build_passage_queries(
    terms: text.RaggedArray, vocabulary: np.ndarray, stride: int
) -> tuple[text.RaggedArray, np.ndarray, np.ndarray]:
    """Return one query per passage, along with each passage's document row and starting term offset."""
    n_passages = np.maximum((terms.lengths - 1) // stride, 1)
    passage_offsets = text.lengths_to_offsets(n_passages)
    term_ids = text.lookup_indices(vocabulary, terms.values.view(np.int64))
    positions = np.flatnonzero(term_ids >= 0)
    rows = terms.rows[positions]
    stride_indices = (positions - terms.offsets[rows]) // stride
    passage_ids = passage_offsets[rows] + np.array(
        [
            np.maximum(stride_indices - 1, 0),
            np.minimum(stride_indices, n_passages[rows] - 1),
        ]
    )
    keys = np.sort((passage_ids << 32 | term_ids[positions]).ravel())
    keys = keys[text.run_start_mask(keys)]
    queries = text.RaggedArray(
        keys & 0xFFFFFFFF,
        np.searchsorted(keys, np.arange(passage_offsets[-1] + 1) << 32),
    )
    return (
        queries,
        np.repeat(np.arange(len(terms)), n_passages),
        stride * text.concat_ranges(0, n_passages),
    )


def _count_covered_terms(terms: list[int], context_terms: list[int], width: int) -> int:
    width = min(width, len(terms))
    context_ngrams = set(zip(*(context_terms[shift:] for shift in range(width))))
    starts = (
        start
        for start, ngram in enumerate(zip(*(terms[shift:] for shift in range(width))))
        if ngram in context_ngrams
    )
    return len({start + shift for start in starts for shift in range(width)})


def _verify_candidate(
    item_parts: list[list[int]],
    doc_terms: np.ndarray,
    start: int,
    search: DecontaminationConfig,
) -> tuple:
    """Return the contamination flag and the item, question and answer overlaps. An empty part has overlap 1.0."""
    item_length = sum(map(len, item_parts))
    context_terms = (
        doc_terms[max(start - item_length, 0) : start + 2 * search.stride + item_length]
        .view(np.int64)
        .tolist()
    )
    covered_counts = [
        _count_covered_terms(part, context_terms, search.gram_terms)
        for part in item_parts
    ]
    overlaps = [
        n / len(part) if part else 1.0 for n, part in zip(covered_counts, item_parts)
    ]
    item_overlap = sum(covered_counts) / item_length
    return (
        min(overlaps) >= search.min_overlap or item_overlap >= search.min_item_overlap,
        item_overlap,
        *overlaps,
    )


def _find_exact_matches(
    texts: pa.Array,
    terms: text.RaggedArray,
    exact_index: dict,
    requires_full_line: np.ndarray,
    alphabet: text.TermHasher,
) -> Iterator[tuple[int, int, int]]:
    """Yield (document row, starting term offset, item row) for each match of an n-gram in `exact_index`."""

    @cache
    def get_line_boundaries(row: int) -> set[int]:
        return set(
            alphabet.term_hashes(
                pa.array(texts[row].as_py().split("\n"))
            ).offsets.tolist()
        )

    for width, (hashes, item_rows) in exact_index.items():
        window_hashes = text.hash_windows(terms.values, width)
        lower_bounds = np.searchsorted(hashes, window_hashes)
        positions = np.flatnonzero(
            hashes.take(lower_bounds, mode="clip") == window_hashes
        )
        rows = np.searchsorted(terms.offsets, positions, "right") - 1
        upper_bounds = np.searchsorted(hashes, window_hashes[positions], "right")
        hits = np.column_stack(
            [
                rows,
                positions - terms.offsets[rows],
                lower_bounds[positions],
                upper_bounds,
            ]
        )
        for row, start, lower, upper in hits[
            positions + width <= terms.offsets[rows + 1]
        ].tolist():
            for item_row in item_rows[lower:upper].tolist():
                if not requires_full_line[item_row] or {
                    start,
                    start + width,
                } <= get_line_boundaries(row):
                    yield row, start, item_row


def _search_shard(
    batches: Iterator[pa.RecordBatch],
    shard: Broadcast,
    search: DecontaminationConfig,
    schema: pa.Schema,
):
    index_fields, item_rows, items, exact_index = shard.value
    index = bm25.BlockMaxIndex(**index_fields)
    hasher = text.TermHasher()
    requires_full_line = items["n_bytes"].to_numpy() < search.min_inline_bytes
    for batch in documents.slice_batches(batches):
        terms = hasher.term_hashes(batch["text"])
        queries, rows, starts = _build_passage_queries(
            terms, index.terms, search.stride
        )
        hits = index.search(queries, search.min_score)
        candidates = [
            (rows[query_id], starts[query_id], item_rows[entry_id], score, False)
            for query_id, entry_id, score in hits
        ]
        exact_matches = _find_exact_matches(
            batch["text"], terms, exact_index, requires_full_line, hasher
        )
        candidates += {
            (row, start - start % search.stride, item_row, 0.0, True)
            for row, start, item_row in exact_matches
        }

        keys = batch.select(list(KEY_COLUMNS)).to_pylist()
        matches = []
        for row, start, item_row, score, is_exact_match in candidates:
            item_id, *parts = (
                items[name][item_row] for name in ("item_id", "question", "answer")
            )
            is_contaminated, *overlaps = _verify_candidate(
                [part.values.to_numpy().tolist() for part in parts],
                terms[row],
                start,
                search,
            )
            matches.append(
                (
                    *keys[row].values(),
                    item_id.as_py(),
                    is_contaminated or is_exact_match,
                    *overlaps,
                    round(score, 9),
                )
            )
        if matches:
            yield documents.to_batch(map(list, zip(*matches)), schema)


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per passage and retrieved item segment, with its overlaps and a `contaminated` flag.

    Exact matches are reported as separate rows with a `bm25_score` of 0.
    """
    texts = documents.select_keyed_texts(docs)
    shard_matches = []
    for shard in map(
        docs.sparkSession.sparkContext.broadcast, _build_index_shards(benchmark, search)
    ):
        search_partition = partial(
            _search_shard,
            shard=shard,
            search=search,
            schema=documents.arrow_schema(_MATCH_SCHEMA),
        )
        shard_matches.append(
            stored(texts.mapInArrow(search_partition, _MATCH_SCHEMA), "matches")
        )
        shard.unpersist()
    return reduce(DataFrame.unionByName, shard_matches)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add `contaminated`, the sorted leaked `item_ids`, and the best match's overlaps and score (0 if clean).

    Terms are lowercased alphanumeric sequences, so matching ignores punctuation and whitespace. Null and empty texts
    are clean, as are all texts if the benchmark is empty. Duplicate items count once, and an item with a null id
    still counts as contamination. Ties in overlap are broken by the highest score.
    """
    metric_cols = ("item_overlap", "question_overlap", "answer_overlap", "bm25_score")
    matches_by_doc = (
        find_matches(docs, benchmark, search)
        .filter("contaminated")
        .groupBy(*KEY_COLUMNS, "contaminated")
    )
    summary_df = matches_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max(F.struct(*metric_cols)).alias("best"),
    )
    joined_df = documents.join_attributes(
        docs, summary_df.select(*KEY_COLUMNS, "contaminated", "item_ids", "best.*")
    )
    defaults = {
        "contaminated": F.lit(False),
        "item_ids": F.array(),
        **dict.fromkeys(metric_cols, F.lit(0.0)),
    }
    return joined_df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents contaminated by any benchmark item, leaving the other rows unchanged."""
    return documents.without(
        docs, find_matches(docs, benchmark, search).filter("contaminated")
    )
