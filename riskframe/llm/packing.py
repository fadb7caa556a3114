"""Pack documents into training sequences of several allowed lengths, using variable-capacity best-fit bin packing.

A document is split only if it exceeds the largest capacity. Pieces are hash-partitioned into groups of bounded size,
regardless of source, and each group is packed independently. Only ids and lengths are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import documents

_PIECE_COLUMNS = (*documents.KEY_COLUMNS, "piece_no", "token_start", "n_tokens")
_PLACEMENT_SCHEMA = (
    "doc_id long, variant int, piece_no long, token_start long, n_tokens long, "
    "sequence_id long, sequence_offset long, sequence_tokens long, capacity long"
)


@dataclass(frozen=True)
class SequenceLengths:
    """The allowed sequence lengths and their cost model, in units of dense-layer compute per token.

    Each sequence has a fixed `overhead`, and attention doubles the per-token cost at `attention_parity` tokens.
    """

    capacities: tuple[int, ...] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 128.0
    attention_parity: float = 32768.0

    def __post_init__(self) -> None:
        if min(self.capacities, default=0) < 1:
            raise ValueError(
                "At least one capacity is needed, and all must be positive"
            )

    def cost(self, capacity: int) -> float:
        return self.overhead + capacity * (1 + capacity / self.attention_parity)

    def cheapest(self, min_capacity: int, n_available: int) -> int:
        """Return the capacity >= `min_capacity` with the lowest cost per token, given `n_available` tokens to pack."""
        candidates = (
            capacity for capacity in self.capacities if capacity >= min_capacity
        )
        return min(
            candidates,
            key=lambda capacity: (
                self.cost(capacity) / min(capacity, n_available),
                capacity,
            ),
        )


def best_fit_decreasing(
    sizes: list[int], lengths: SequenceLengths
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Return the bin and offset of each piece, and the load and capacity of each bin.

    `sizes` must be sorted in descending order. Each piece goes into the open bin with the tightest fit, regardless of
    capacity. If it fits in none, a bin is opened with the capacity that has the lowest cost per token. Finally, each
    bin is shrunk to the cheapest capacity that holds its contents.
    """
    bins = []
    offsets = []
    loads = []
    n_remaining = sum(sizes)
    free_spaces = []
    bins_by_free_space = defaultdict(list)
    for size in sizes:
        if (idx := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[idx]
        else:
            free_space = lengths.cheapest(size, n_remaining)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        n_remaining -= size
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bins, offsets, loads, [lengths.cheapest(load, load) for load in loads]


def _split_into_pieces(docs: DataFrame, max_length: int) -> DataFrame:
    key_cols = (
        documents.key_columns()
        if "text" in docs.columns
        else [F.col("doc_id").cast("long"), F.lit(0)]
    )
    sizes_df = docs.select(*key_cols, F.col("n_tokens").cast("long")).toDF(
        *documents.KEY_COLUMNS, "total"
    )
    piece_no = F.explode(
        F.sequence(F.lit(0).cast("long"), F.expr(f"(total - 1) DIV {max_length}"))
    )
    start = F.col("piece_no") * max_length
    pieces_df = sizes_df.filter("total > 0").distinct().withColumn("piece_no", piece_no)
    return pieces_df.withColumns(
        {
            "token_start": start,
            "n_tokens": F.least(F.col("total") - start, F.lit(max_length)),
        }
    )


def pack(
    docs: DataFrame,
    lengths: SequenceLengths = SequenceLengths(),
    group_size: int = 10_000,
) -> DataFrame:
    """Assign all `n_tokens` of every `doc_id` to sequences, returning one row per piece.

    A piece covers `n_tokens` tokens of its document, starting at `token_start`. It is placed at `sequence_offset` in
    `sequence_id`, which holds `sequence_tokens` tokens in total and has length `capacity`. Sequence ids are unique but
    not consecutive.

    The result does not depend on the input partitioning: size ties are broken by id, nulls last. Documents with a null
    count or no tokens produce no pieces, duplicate rows are packed once, and other columns are dropped.
    """
    pieces_df = documents.stored(
        _split_into_pieces(docs, max(lengths.capacities)), "pieces"
    )
    n_groups = pieces_df.count() // group_size + 1
    schema = documents.arrow_schema(_PLACEMENT_SCHEMA)

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending")
            for name in (*documents.KEY_COLUMNS, "total", "piece_no")
        ]
        group = group.sort_by([("n_tokens", "descending"), *tiebreakers])
        bins, offsets, loads, capacities = map(
            np.array, best_fit_decreasing(group["n_tokens"].to_pylist(), lengths)
        )
        placement_cols = (
            bins * n_groups + group["group"][0].as_py(),
            offsets,
            loads[bins],
            capacities[bins],
        )
        return pa.table(
            [*(group[name] for name in _PIECE_COLUMNS), *placement_cols], schema=schema
        )

    bucketed_df = pieces_df.withColumn(
        "group", F.pmod(F.xxhash64(*documents.KEY_COLUMNS, "piece_no"), F.lit(n_groups))
    )
    return bucketed_df.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def assemble_sequences(
    docs: DataFrame, placements_df: DataFrame, token_ids: Column
) -> DataFrame:
    """Build the sequences that `pack` planned for `docs`, with their unpadded `token_ids` and `piece_offsets`.

    `token_ids` is evaluated once per document, after the text is joined with its placements.
    """
    piece = F.struct(
        "sequence_id", "capacity", "sequence_offset", "token_start", "n_tokens"
    )
    doc_pieces_df = placements_df.groupBy(*documents.KEY_COLUMNS).agg(
        F.collect_list(piece).alias("pieces")
    )
    joined_df = documents.join_attributes(docs.select("doc_id", "text"), doc_pieces_df)
    pieces_df = documents.with_struct_fields(
        joined_df, F.struct(token_ids.alias("ids"))
    ).selectExpr(
        "inline(transform(pieces, piece -> (piece, slice(ids, piece.token_start + 1, piece.n_tokens) AS ids)))"
    )
    sorted_pieces = F.sort_array(
        F.collect_set(F.struct("piece.sequence_offset", "ids"))
    ).alias("pieces")
    sequences_df = pieces_df.groupBy("piece.sequence_id", "piece.capacity").agg(
        sorted_pieces
    )
    columns = (
        "flatten(pieces.ids) AS token_ids",
        "pieces.sequence_offset AS piece_offsets",
    )
    return sequences_df.selectExpr("sequence_id", "capacity", *columns)
