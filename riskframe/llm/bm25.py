"""BM25 postings built in Spark, with threshold search using block-max WAND (Ding and Suel, SIGIR 2011).

Blocks are ranges of entry ids, aligned across all terms (Dimopoulos, Nepomnyachiy and Suel, WSDM 2013). With a fixed
threshold they can be searched independently, so cursor updates are vectorized across many queries and blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm import text

_SCORE_TOLERANCE = 1e-7
_MAX_CURSORS_PER_BATCH = 1 << 18


def build_weighted_postings(
    entries_df: DataFrame, key_cols: Sequence[str], k1: float, b: float
) -> DataFrame:
    """Return one row per entry and distinct `term` in its `terms`, with the entry's `length`.

    `weight` is the term's BM25 contribution normalized by the entry's score against itself, so a query's score lies
    between 0 and 1 regardless of entry length.
    """
    n_entries, mean_length = entries_df.agg(
        F.count("*"), F.avg(F.size("terms"))
    ).first()
    terms_df = entries_df.select(
        *key_cols, F.size("terms").alias("length"), F.explode("terms").alias("term")
    )
    term_counts_df = terms_df.groupBy(*key_cols, "length", "term").agg(
        F.count("*").alias("tf")
    )
    postings_df = term_counts_df.join(
        term_counts_df.groupBy("term").agg(F.count("tf").alias("df")), "term"
    )
    term_freq, doc_freq = F.col("tf"), F.col("df")
    saturation = (
        term_freq
        * (k1 + 1)
        / (term_freq + k1 * (1 - b + b * F.col("length") / (mean_length or 1)))
    )
    scored_df = postings_df.withColumn(
        "score", F.log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
    )
    weight = F.col("score") / F.sum("score").over(Window.partitionBy(*key_cols))
    return scored_df.select(*key_cols, "length", "term", weight.alias("weight"))


def _segmented_cumsum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return cumulative sums that reset at each offset."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[1:] - np.repeat(sums[offsets[:-1]], np.diff(offsets))


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index sorted by term and entry. Term ids are positions in `terms`, ordered by descending frequency."""

    n_entries: int
    terms: np.ndarray
    term_maxima: np.ndarray
    term_blocks: np.ndarray
    block_keys: np.ndarray
    block_maxima: np.ndarray
    block_postings: np.ndarray
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int,
    ) -> BlockMaxIndex:
        """Build the index from postings.

        Upper bounds are tightest when entry ids are ordered by length, since similar lengths have similar weights.
        """
        n_entries = int(entries.max(initial=0)) + 1
        unique_terms, inverse, counts = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts, kind="stable")
        keys = np.argsort(frequency_order)[inverse] * n_entries + entries
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]

        block_keys = keys - entries[order] % block_size
        block_postings = text.run_offsets(block_keys)
        block_keys = block_keys[block_postings[:-1]]
        block_maxima = np.maximum.reduceat(weights, block_postings[:-1])
        term_blocks = text.run_offsets(block_keys // n_entries)
        term_fields = (
            unique_terms[frequency_order],
            np.maximum.reduceat(block_maxima, term_blocks[:-1]),
            term_blocks,
        )
        return cls(
            n_entries,
            *term_fields,
            block_keys,
            block_maxima,
            block_postings,
            keys,
            weights,
        )

    def search(
        self, queries: text.RaggedArray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for every match scoring at least `threshold`.

        Each query is a list of distinct term ids in ascending order. Its most frequent terms, whose upper bounds sum
        to less than half the threshold, are non-essential: their long posting lists are never scanned, only probed
        in the candidate blocks found through the other terms.
        """
        is_nonessential = (
            _segmented_cumsum(self.term_maxima[queries.values], queries.offsets)
            < threshold / 2
        )
        n_scanned = np.diff(self.term_blocks)[queries.values] * ~is_nonessential
        query_ids = queries.rows
        for batch in text.bounded_slices(
            np.diff(text.lengths_to_offsets(n_scanned)[queries.offsets]),
            _MAX_CURSORS_PER_BATCH,
        ):
            term_slice = slice(
                queries.offsets[batch.start], queries.offsets[batch.stop]
            )
            search_keys, blocks = self._live_blocks(
                query_ids[term_slice],
                queries.values[term_slice],
                n_scanned[term_slice],
                threshold - _SCORE_TOLERANCE,
            )
            yield from self._wand(search_keys, blocks, threshold - _SCORE_TOLERANCE)

    def _live_blocks(
        self,
        query_ids: np.ndarray,
        terms: np.ndarray,
        n_scanned: np.ndarray,
        threshold: float,
    ):
        """Return one cursor per term for each (query, entry range) pair whose upper bound reaches the threshold."""
        scanned_blocks = text.concat_ranges(self.term_blocks[terms], n_scanned)
        search_keys = (
            np.repeat((query_ids - terms) * self.n_entries, n_scanned)
            + self.block_keys[scanned_blocks]
        )
        unique_keys, inverse = np.unique(search_keys, return_inverse=True)

        n_queries = query_ids.max(initial=0) + 1
        is_nonessential = n_scanned == 0
        nonessential_terms = text.RaggedArray(
            terms[is_nonessential],
            text.lengths_to_offsets(
                np.bincount(query_ids[is_nonessential], minlength=n_queries)
            ),
        )
        nonessential_bounds = np.bincount(
            query_ids[is_nonessential],
            self.term_maxima[nonessential_terms.values],
            n_queries,
        )
        is_live = (
            np.bincount(inverse, self.block_maxima[scanned_blocks])
            + nonessential_bounds[unique_keys // self.n_entries]
            >= threshold
        )

        live_query_ids = unique_keys[is_live] // self.n_entries
        n_nonessential = nonessential_terms.lengths[live_query_ids]
        probe_search_keys = np.repeat(unique_keys[is_live], n_nonessential)
        probed_terms = nonessential_terms.values[
            text.concat_ranges(
                nonessential_terms.offsets[live_query_ids], n_nonessential
            )
        ]
        probe_block_keys = (
            probed_terms * self.n_entries + probe_search_keys % self.n_entries
        )
        probed_blocks = np.searchsorted(self.block_keys, probe_block_keys)
        is_found = self.block_keys.take(probed_blocks, mode="clip") == probe_block_keys
        live_mask = is_live[inverse]
        return np.concatenate(
            [search_keys[live_mask], probe_search_keys[is_found]]
        ), np.concatenate([scanned_blocks[live_mask], probed_blocks[is_found]])

    def _wand(
        self, search_keys: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND for each search key, which identifies a (query, entry range) pair.

        The pivot is the first entry at which the cursors' cumulative block maxima reach the threshold. If all those
        cursors are at the pivot, it is scored and they advance. Otherwise they skip ahead to it.
        """
        positions = self.block_postings[blocks]
        while len(search_keys):
            cursor_keys = search_keys - self.block_keys[blocks] + self.keys[positions]
            order = np.argsort(cursor_keys)
            search_keys = search_keys[order]
            blocks = blocks[order]
            positions = positions[order]
            cursor_keys = cursor_keys[order]
            offsets = text.run_offsets(search_keys)
            starts = offsets[:-1]
            n_cursors = np.diff(offsets)
            sentinel = cursor_keys[-1] + 1

            reaches_threshold = (
                _segmented_cumsum(self.block_maxima[blocks], offsets) >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(reaches_threshold, cursor_keys, sentinel), starts
            )
            is_aligned = cursor_keys[starts] == pivots
            scored_cursors = np.flatnonzero(
                cursor_keys == np.repeat(np.where(is_aligned, pivots, -1), n_cursors)
            )
            scores = np.add.reduceat(
                self.weights[positions[scored_cursors]],
                text.run_offsets(cursor_keys[scored_cursors])[:-1],
            )
            is_hit = scores >= threshold
            for pivot, score in zip(
                pivots[is_aligned][is_hit].tolist(), scores[is_hit].tolist()
            ):
                yield *divmod(pivot, self.n_entries), score

            is_active = np.repeat(pivots < sentinel, n_cursors)
            skip_distance = np.repeat(pivots + is_aligned, n_cursors) - cursor_keys
            needs_advance = is_active & (skip_distance > 0)
            positions[needs_advance] = np.searchsorted(
                self.keys,
                self.keys[positions[needs_advance]] + skip_distance[needs_advance],
            )
            is_active &= positions < self.block_postings[blocks + 1]
            search_keys = search_keys[is_active]
            blocks = blocks[is_active]
            positions = positions[is_active]
