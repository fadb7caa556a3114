"""Tokenization, feature extraction and skip-edge construction for the PII model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.llm import skip_chain, text
from riskframe.llm.pii_patterns import Span

N_SKIP_KINDS = 2

# Token shape IDs. The six IDs after `_ALPHANUMERIC` are for numbers with 1, 2, 3, 4, 5 and 6+ digits.
_BEYOND, _LOWER, _CAPITALISED, _UPPER, _INITIAL, _ALPHANUMERIC = range(6)
_N_SHAPES = _ALPHANUMERIC + 7
_N_WORDS, _N_GAPS = 1024, 64
_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_TEMPLATE_SIZES = (
    *[_N_WORDS * _N_SHAPES] * len(_CONTEXT_OFFSETS),
    *[_N_GAPS * _N_SHAPES**2] * 2,
    _N_SHAPES**3,
    _N_SHAPES,
)
N_FEATURES = sum(_TEMPLATE_SIZES)


@dataclass(frozen=True)
class Tokens:
    """Alphanumeric tokens of a batch of texts, positioned by code point offset into the concatenated texts.

    A gap is the separator before a token. Tokens flagged `in_pattern` were already matched by a regex, so they are
    replaced with a single neutral placeholder word that gives the model no signal.
    """

    points: text.RaggedArray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    stems: np.ndarray
    gaps: np.ndarray
    shapes: np.ndarray
    in_pattern: np.ndarray

    def within(self, row: int, start: int, end: int) -> slice:
        """Return the slice of tokens that overlap a span in the given row."""
        row_offset = self.points.offsets[row]
        return slice(
            np.searchsorted(self.ends, row_offset + start, "right"),
            np.searchsorted(self.starts, row_offset + end),
        )

    @property
    def distinctive(self) -> np.ndarray:
        """Indices of tokens eligible for skip edges: those shaped like a name or an account."""
        return np.flatnonzero(
            np.isin(self.shapes, (_CAPITALISED, _UPPER, _ALPHANUMERIC))
        )


def _classify_token_shapes(
    classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    class_flags = np.bitwise_or.reduceat(classes, starts)
    lengths = ends - starts
    starts_upper, ends_upper = (
        classes[pos] & text.UPPER > 0 for pos in (starts, ends - 1)
    )
    conditions = (
        class_flags == text.DIGIT,
        class_flags & text.DIGIT > 0,
        ~starts_upper,
        lengths == 1,
        ends_upper,
    )
    shapes = (
        _ALPHANUMERIC + np.minimum(lengths, 6),
        _ALPHANUMERIC,
        _LOWER,
        _INITIAL,
        _UPPER,
    )
    return np.select(conditions, shapes, _CAPITALISED)


def tokenize(
    texts: pa.Array, regex_spans: Sequence[Sequence[Span]], alphabet: text.TermHasher
) -> Tokens:
    """Tokenize texts and compute each token's word, stem and gap hashes and its shape.

    Stemming strips up to four trailing digits and a trailing "s" from `distinctive` tokens, so Keller, Kellers and
    keller84 share a stem.
    """
    points = text.code_points(texts)
    classes = alphabet.classes.take(points.values)
    starts_by_row, ends = text.runs(classes > 0, points.offsets)
    starts = starts_by_row.values
    rows = starts_by_row.rows
    gap_starts = np.maximum(np.pad(ends, (1, 0))[:-1], points.offsets[rows])
    words, gaps = (
        alphabet.hash_spans(points.values, *span)
        for span in ((starts, ends), (gap_starts, starts))
    )
    shapes = _classify_token_shapes(classes, starts, ends)
    in_pattern = np.zeros(len(starts), bool)
    tokens = Tokens(
        points, rows, starts, ends, words, words.copy(), gaps, shapes, in_pattern
    )
    for row, spans in enumerate(regex_spans):
        for _, start, end in spans:
            in_pattern[tokens.within(row, start, end)] = True
    shapes[in_pattern], words[in_pattern] = _LOWER, 0

    candidates = tokens.distinctive
    stem_ends = ends[candidates]
    for _ in range(4):
        stem_ends -= (classes[stem_ends - 1] == text.DIGIT) & (
            stem_ends - starts[candidates] > 3
        )
    stem_ends -= np.isin(points.values[stem_ends - 1], (ord("s"), ord("S"))) & (
        stem_ends - starts[candidates] > 3
    )
    tokens.stems[candidates] = alphabet.hash_spans(
        points.values, starts[candidates], stem_ends
    )
    return tokens


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary of words and gaps that have their own weights.

    All others share one out-of-vocabulary entry, so an unseen word is never mistaken for a cue.
    """

    words: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, batches: Sequence[Tokens], min_count: int = 15) -> Lexicon:
        def select_most_frequent(
            hashes: list[np.ndarray], vocab_size: int
        ) -> np.ndarray:
            distinct, counts = np.unique(
                np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True
            )
            top_indices = np.argsort(-counts, kind="stable")[: vocab_size - 1]
            return distinct[top_indices[counts[top_indices] >= min_count]]

        words = [batch.words for batch in batches]
        gaps = [batch.gaps for batch in batches]
        return cls(
            select_most_frequent(words, _N_WORDS), select_most_frequent(gaps, _N_GAPS)
        )


def _group_tokens_by_key(
    token_indices: np.ndarray, keys: np.ndarray
) -> tuple[skip_chain.Edges, np.ndarray]:
    """Return edges from each key's first token to its later tokens, and the index of each key's first token."""
    order = np.argsort(keys, kind="stable")
    token_indices = token_indices[order]
    is_first = text.run_start_mask(keys[order])
    first_indices = token_indices[is_first]
    return (
        first_indices[np.cumsum(is_first) - 1][~is_first],
        token_indices[~is_first],
    ), np.sort(first_indices)


def _build_skip_edges(tokens: Tokens) -> list[skip_chain.Edges]:
    """Link repeats of a word, then first mentions that share a stem. The edge count is linear in the text length."""
    candidates = tokens.distinctive
    rows = tokens.rows.astype(np.uint64)
    word_edges, first_mentions = _group_tokens_by_key(
        candidates, text.hash_rows([rows[candidates], tokens.words[candidates]])
    )
    stem_edges, _ = _group_tokens_by_key(
        first_mentions,
        text.hash_rows([rows[first_mentions], tokens.stems[first_mentions]]),
    )
    return [word_edges, stem_edges]


def build_graph(tokens: Tokens, lexicon: Lexicon) -> skip_chain.Graph:
    """Build the CRF graph for a batch of tokens.

    Feature templates cross a token's shape with its context: a nearby word, an adjacent gap and the shape on its other
    side, or both neighbouring shapes.
    """
    padded_rows = np.pad(tokens.rows, 2, constant_values=-1)
    in_same_text = {
        shift: np.roll(padded_rows, -shift)[2:-2] == tokens.rows
        for shift in _CONTEXT_OFFSETS
    }

    def shift_values(values: np.ndarray, shift: int) -> np.ndarray:
        return np.roll(values, -shift) * in_same_text[shift]

    word_ids = text.lookup_indices(lexicon.words, tokens.words) + 1
    gap_ids = text.lookup_indices(lexicon.gaps, tokens.gaps) + 1
    prev_shapes = shift_values(tokens.shapes, -1)
    next_shapes = shift_values(tokens.shapes, 1)
    context = [
        gap_ids * _N_SHAPES + prev_shapes,
        shift_values(gap_ids, 1) * _N_SHAPES + next_shapes,
        prev_shapes * _N_SHAPES + next_shapes,
        0 * prev_shapes,
    ]
    features = (
        np.array(
            [*(shift_values(word_ids, shift) for shift in _CONTEXT_OFFSETS), *context]
        )
        * _N_SHAPES
        + tokens.shapes
    )
    features += text.lengths_to_offsets(_TEMPLATE_SIZES)[:-1, None]
    return skip_chain.Graph(
        features, np.flatnonzero(np.diff(tokens.rows)), _build_skip_edges(tokens)
    )
