"""Tokenization and token counting with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.llm import documents, text

DEFAULT_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex for the published rank files, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 16 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a `.tiktoken` file on the driver. Defaults to `DEFAULT_RANKS_FILE` in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Give the path of a rank file, or name its folder in TOKENIZER_DIR"
        )
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _count(texts: pa.Array, encoding: tiktoken.Encoding) -> list[np.ndarray]:
    """Count the tokens in each text, including one end-of-text token.

    No token spans a visible character followed by a space, so texts are split at those boundaries and each distinct
    segment is encoded only once.
    """
    utf8 = text.utf8_bytes(texts)
    is_boundary = np.zeros(len(utf8.values) + 1, bool)
    is_boundary[1:-1] = (utf8.values[1:] == ord(" ")) & (
        utf8.values[:-1] - ord("!") <= ord("~") - ord("!")
    )
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8.values)
    )
    encoded = segments.dictionary_encode()
    counts = np.array(
        [
            len(encoding.encode_ordinary(segment))
            for segment in encoded.dictionary.to_numpy(False)
        ],
        np.int32,
    )
    return [
        np.diff(
            text.lengths_to_offsets(counts[encoded.indices.to_numpy()])[
                np.searchsorted(boundaries, utf8.offsets)
            ]
        )
        + 1
    ]


def with_token_counts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, the token count of the full text plus one end-of-text token. A null text has a count of 1."""
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def make_kernel() -> documents.Kernel:
        return partial(_count, encoding=build_encoding(broadcast_ranks.value))

    return documents.with_struct_fields(
        docs, documents.apply_text_kernel(make_kernel, "n_tokens long", _BATCH_BYTES)
    )


def token_ids(spark: SparkSession, ranks_path: str | None = None) -> Column:
    """Return the token ids that `with_token_counts` counts. The end-of-text id is the first after the vocabulary."""
    broadcast_ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def make_kernel() -> documents.Kernel:
        encoding = build_encoding(broadcast_ranks.value)
        eot_id = len(broadcast_ranks.value)
        return lambda texts: [
            [[*encoding.encode_ordinary(doc), eot_id] for doc in texts.to_pylist()]
        ]

    return documents.apply_text_kernel(make_kernel, "ids array<int>")["ids"]
