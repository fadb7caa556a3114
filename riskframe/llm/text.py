"""Vectorized word splitting and hashing for batches of texts, using flat arrays to avoid per-word loops."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTER, UPPER, DIGIT = 1, 2, 4

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored contiguously: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to Arrow lists, reinterpreting the 64-bit values as signed because Spark has no unsigned types."""
        return pa.ListArray.from_arrays(self.offsets, self.values.view(np.int64))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def lookup_indices(value_set: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Slice a batch so that memory usage depends on `max_bytes` and the longest text, not on the row count."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each row of equal-length uint64 columns."""
    hashes = mix64(columns[0] + _GOLDEN_RATIO)
    for column in columns[1:]:
        hashes = mix64(hashes + column)
    return hashes


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive values."""
    n_windows = max(len(values) - width + 1, 0)
    return hash_rows([values[shift : shift + n_windows] for shift in range(width)])


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each `values[start:end]`, reading it in 8-byte blocks."""
    data = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    starts, lengths = starts * values.itemsize, (ends - starts) * values.itemsize

    def hash_block(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(1, n_extra_blocks)
    np.add.at(
        hashes,
        span_ids,
        hash_block(starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets),
    )
    return hashes


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of `texts`, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> RaggedArray:
    joined = str(utf8_bytes(texts).values.data, "utf-8")
    return RaggedArray(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def character_classes() -> np.ndarray:
    """Build a lookup table from each code point to its `LETTER`, `UPPER` and `DIGIT` flags."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_letter, is_upper, is_digit = (
        test(characters)
        for test in (np.strings.isalpha, np.strings.isupper, np.strings.isdecimal)
    )
    return (
        is_letter * LETTER | (is_letter & is_upper) * UPPER | is_digit * DIGIT
    ).astype(np.uint8)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
    """Return the starts (grouped by text) and ends of the maximal runs of true values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return RaggedArray(starts, np.searchsorted(starts, offsets)), ends


def _word_hashes(texts: pa.Array) -> RaggedArray:
    utf8 = utf8_bytes(texts)
    data = utf8.values
    starts, ends = runs(
        (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t")), utf8.offsets
    )
    lowercased = data | (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    return RaggedArray(hash_spans(lowercased, starts.values, ends), starts.offsets)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Hash the words of each text, splitting on ASCII whitespace and lowercasing only A-Z."""
    parts = [_word_hashes(texts[rows]) for rows in text_slices(texts, SLICE_BYTES)]
    lengths = np.concatenate([part.lengths for part in parts])
    return RaggedArray(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


class TermHasher:
    """Extracts terms (runs of letters and digits in any script) and hashes them case-insensitively."""

    def __init__(self) -> None:
        self.classes = character_classes()
        lower = np.arange(len(self.classes), dtype=np.uint32)
        upper_codes = np.flatnonzero(self.classes & UPPER)
        lower[upper_codes] = [ord(chr(code).lower()[0]) for code in upper_codes]
        self._folded = (lower ^ (lower >> 16)).astype(np.uint16)

    def hash_spans(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return hash_spans(self._folded.take(codes), starts, ends)

    def term_hashes(self, texts: pa.Array) -> RaggedArray:
        codes = code_points(texts)
        starts, ends = runs(self.classes.take(codes.values) > 0, codes.offsets)
        return RaggedArray(
            self.hash_spans(codes.values, starts.values, ends), starts.offsets
        )
