"""Deterministic, exactly sized splits, folds and samples that depend on the ids, not on partitioning or row order.

A split is a predicate on the id, not a ranked copy of the table. Applying it requires no shuffle, and an id range is
pushed down into the scans of the application table and of every history table joined to it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from riskframe.frames import aggregate
from riskframe.operators.ordering import find_keys_at_ranks, assign_row_numbers
from riskframe.schema import KEY_COL, LABEL_COL

TRAIN_FRACTION = 0.8
N_FOLDS = 5
SEED = 42
SAMPLE_SIZE = 500


@dataclass(frozen=True)
class Split:
    """A train/holdout split defined by a SQL predicate on the id."""

    is_train: str

    @property
    def is_holdout(self) -> str:
        return f"NOT ({self.is_train})"

    def train(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.is_train)

    def holdout(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.is_holdout)

    def label(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*", f"IF({self.is_train}, 'train', 'holdout') AS split_name"
        )


def fraction_to_row_count(n_rows: int, fraction: float) -> int:
    """Return floor(fraction * n_rows) using exact arithmetic."""
    return math.floor(Fraction(str(fraction)) * n_rows)


def hashed_id_sql(seed: int) -> str:
    """Return SQL for a pseudorandom sort key. The hash is a bijection on a single 64-bit id, so it never collides."""
    return f"xxhash64({seed}L, bigint({KEY_COL}))"


def _split_by_order(
    rows: DataFrame, order: str, fractions: Sequence[float]
) -> list[Split]:
    cutoffs = find_keys_at_ranks(
        rows,
        order,
        lambda size: [fraction_to_row_count(size, fraction) for fraction in fractions],
    )
    return [
        Split("false" if cutoff is None else f"{order} <= {cutoff}")
        for cutoff in cutoffs.get(0, [None] * len(fractions))
    ]


def make_ordered_splits(rows: DataFrame, fractions: Sequence[float]) -> list[Split]:
    """Return one split per training fraction, each training on the lowest ids. Ids increase over time."""
    return _split_by_order(rows, f"bigint({KEY_COL})", fractions)


def ordered_split(rows: DataFrame, train_share: float = TRAIN_FRACTION) -> Split:
    return make_ordered_splits(rows, [train_share])[0]


def random_split(
    rows: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> Split:
    """Return an unstratified random split of exact size."""
    return _split_by_order(rows, hashed_id_sql(seed), [train_share])[0]


def assign_ordered_split(
    rows: DataFrame, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Add each row's `row_no` in id order and its `split_name` under the ordered split."""
    numbered_df, n_rows = assign_row_numbers(rows, [KEY_COL], "row_no")
    return Split(f"row_no <= {fraction_to_row_count(n_rows, train_share)}").label(
        numbered_df
    )


def _stratified_folds_sql(rows: DataFrame, order: str, n_folds: int) -> str:
    """Return SQL for stratified folds that are contiguous in `order`. Class fold sizes differ by at most one, larger first."""

    def get_fold_end_ranks(size: int) -> list[int]:
        return [
            fold * (size // n_folds) + min(fold, size % n_folds)
            for fold in range(1, n_folds)
        ]

    if n_folds < 2:
        raise ValueError("At least two folds are needed")
    cases = [
        f"WHEN {label} THEN "
        + " + ".join(f"bigint({order} > {boundary})" for boundary in boundaries)
        for label, boundaries in sorted(
            find_keys_at_ranks(rows, order, get_fold_end_ranks, group=LABEL_COL).items()
        )
    ]
    return f"CASE {LABEL_COL} {' '.join(cases)} END" if cases else "bigint(NULL)"


def shuffled_folds(rows: DataFrame, n_folds: int = N_FOLDS, seed: int = SEED) -> str:
    """Return SQL for a random fold number, stratified by label."""
    return _stratified_folds_sql(rows, hashed_id_sql(seed), n_folds)


def consecutive_folds_sql(rows: DataFrame, n_folds: int = N_FOLDS) -> str:
    """Return SQL for a fold number that splits each class of `rows` into id ranges with balanced row counts."""
    return _stratified_folds_sql(rows, f"bigint({KEY_COL})", n_folds)


def sample_ids(rows: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED) -> list[int]:
    """Sample `size` ids without replacement, or all if there are fewer. Each task keeps only its `size` lowest hashes."""
    sample_df = (
        rows.selectExpr(f"bigint({KEY_COL}) AS id", f"{hashed_id_sql(seed)} AS draw")
        .orderBy("draw")
        .limit(size)
    )
    return [row.id for row in sample_df.collect()]


def take_sample(rows: DataFrame, ids: Sequence[int]) -> DataFrame:
    """Filter to `ids` from `sample_ids` and add `sample_no` in sample order. The filter is pushed down to every scan."""
    id_literals = ", ".join(f"{sampled_id}L" for sampled_id in ids) or "bigint(NULL)"
    return rows.filter(f"{KEY_COL} IN ({id_literals})").selectExpr(
        "*", f"array_position(array({id_literals}), {KEY_COL}) AS sample_no"
    )


def class_balance(rows: DataFrame) -> DataFrame:
    """Compute class counts, the default rate and `scale_pos_weight`, the positive weight that balances the classes."""
    counts_df = aggregate(
        rows,
        [],
        n_negative=f"count_if({LABEL_COL} = 0)",
        n_positive=f"count_if({LABEL_COL} = 1)",
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(n_positive, n_negative + n_positive) AS default_rate",
        "try_divide(n_negative, n_positive) AS scale_pos_weight",
    )
