"""Exact path-dependent Shapley values (TreeSHAP) for a forest, using precomputed lookup tables.

The value function follows Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree Ensembles"
(2018): a split on a feature outside the coalition takes the cover-weighted average of its children. A leaf's
contribution to a row's attributions depends only on the row's outcomes at the splits above that leaf. Adjacent leaves
share most of those splits, so they share a table over all outcome combinations, and a batch needs only lookups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskframe.model.forest import LEAF, Forest, goes_left

SPLITS_PER_TABLE = 8
MAX_TABLE_BYTES = 512 << 20


class _Leaf(NamedTuple):
    value: float
    went_left: dict[int, bool]
    cover_shares: dict[int, float]


class ShapleyTables:
    """Lookup tables built once per model. Call with feature columns to get one row of attributions per feature."""

    def __init__(self, forest: Forest):
        self._tests = forest.nodes[["feature", "split_value", "missing_left"]].tolist()
        groups = list(_group_leaves(_iter_leaves(forest)))
        n_bytes = sum(8 * len(splits) << len(splits) for splits, _ in groups)
        if n_bytes > MAX_TABLE_BYTES:
            raise ValueError(
                f"Explaining these trees takes {n_bytes:,} bytes of tables; use fewer or shallower trees"
            )
        contributions = iter(
            _compute_leaf_shapley_values(
                [leaf for _, leaves in groups for leaf in leaves]
            )
        )
        self._tables = [
            self._tabulate(splits, zip(leaves, contributions))
            for splits, leaves in groups
        ]

    def _tabulate(
        self, splits: list[int], leaves: Iterator[tuple[_Leaf, np.ndarray]]
    ) -> tuple:
        """Sum the leaf contributions for each outcome, a bitmask with bit i set if a row goes left at `splits[i]`."""
        features = sorted({self._tests[split][0] for split in splits})
        outcomes = np.arange(1 << len(splits))
        table = np.zeros((len(features), len(outcomes)))
        for leaf, contribution in leaves:
            path, masks = 0, dict.fromkeys(leaf.cover_shares, 0)
            for split, went_left in leaf.went_left.items():
                path |= went_left << splits.index(split)
                masks[self._tests[split][0]] |= 1 << splits.index(split)
            on_path = (outcomes ^ path) & np.array(list(masks.values()))[:, None] == 0
            pattern = (1 << np.arange(len(masks))) @ on_path
            table[[features.index(feature) for feature in masks]] += contribution.take(
                pattern, axis=1
            )
        return splits, features, table

    def __call__(self, columns: np.ndarray) -> np.ndarray:
        attributions = np.zeros(columns.shape)
        buffer = np.empty(columns.shape[1])
        for splits, features, table in self._tables:
            outcome = np.zeros(columns.shape[1], np.min_scalar_type(table.shape[1] - 1))
            for split in reversed(splits):
                feature, split_value, missing_left = self._tests[split]
                outcome += outcome
                outcome += goes_left(columns[feature], split_value, missing_left).view(
                    np.uint8
                )
            outcome = outcome.astype(np.intp)
            for feature, contributions in zip(features, table):
                attributions[feature] += contributions.take(
                    outcome, out=buffer, mode="wrap"
                )
        return attributions


def _iter_leaves(forest: Forest) -> Iterator[_Leaf]:
    """Yield each non-root leaf from left to right, with its decision path and per-feature cover fractions."""
    nodes = forest.nodes.tolist()
    covers = forest.nodes["cover"].tolist()
    stack = [(root, {}, {}) for root in reversed(forest.roots.tolist())]
    while stack:
        index, went_left, shares = stack.pop()
        _, left, right, feature, _, _, value, cover = nodes[index]
        if left != LEAF:
            for child in (right, left):
                share = shares.get(feature, 1.0) * covers[child] / cover
                stack.append(
                    (
                        child,
                        {**went_left, index: child == left},
                        {**shares, feature: share},
                    )
                )
        elif went_left:
            yield _Leaf(value, went_left, shares)


def _group_leaves(leaves: Iterator[_Leaf]) -> Iterator[tuple[list[int], list[_Leaf]]]:
    """Group consecutive leaves whose paths together cover at most `SPLITS_PER_TABLE` splits, or one longer path."""
    splits: set[int] = set()
    group: list[_Leaf] = []
    for leaf in leaves:
        if group and len(splits | leaf.went_left.keys()) > max(
            SPLITS_PER_TABLE, len(splits)
        ):
            yield sorted(splits), group
            splits, group = set(), []
        splits.update(leaf.went_left)
        group.append(leaf)
    if group:
        yield sorted(splits), group


def _compute_leaf_shapley_values(leaves: list[_Leaf]) -> list[np.ndarray]:
    """Compute the Shapley values of each leaf's d features for all 2**d subsets on which a row can match its path.

    With cover fraction z and match indicator o (0 or 1), feature i gets value * (o_i - z_i) times the integral over t
    in [0, 1] of the product of z_j + t * (o_j - z_j) for j != i. Gauss-Legendre quadrature integrates that polynomial
    exactly.
    """
    indices_by_n_features = defaultdict(list)
    for i, leaf in enumerate(leaves):
        indices_by_n_features[len(leaf.cover_shares)].append(i)
    contributions = {}
    for n_features, indices in indices_by_n_features.items():
        shares = np.array([list(leaves[i].cover_shares.values()) for i in indices])[
            :, :, None
        ]
        values = np.array([leaves[i].value for i in indices])[:, None, None]
        deltas = (
            np.arange(1 << n_features) >> np.arange(n_features)[:, None] & 1
        ) - shares
        integral = np.zeros(deltas.shape)
        for point, weight in zip(
            *np.polynomial.legendre.leggauss((n_features + 1) // 2)
        ):
            factors = shares + (point + 1) / 2 * deltas
            integral += weight / 2 * factors.prod(axis=1, keepdims=True) / factors
        contributions.update(zip(indices, values * deltas * integral))
    return [contributions[i] for i in range(len(leaves))]
