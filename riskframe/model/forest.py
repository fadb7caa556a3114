"""An additive ensemble of binary trees whose leaf values are log-odds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

LEAF = -1

# `left` and `right` are indices into the forest's node array; `feature` is an index into the model's feature list.
NODE_DTYPE = np.dtype(
    [
        ("tree_no", np.int32),
        ("left", np.int32),
        ("right", np.int32),
        ("feature", np.int32),
        ("split_value", np.float64),
        ("missing_left", np.bool_),
        ("leaf_value", np.float64),
        ("cover", np.int64),
    ]
)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margin))


def goes_left(values: np.ndarray, split_value: float, missing_left: bool) -> np.ndarray:
    """Return a mask of the values routed to the left child: those at or below `split_value`.

    Both comparisons are false for NaN, so missing values follow `missing_left` without a separate check.
    """
    return ~(values > split_value) if missing_left else values <= split_value


@dataclass(frozen=True, eq=False)
class Forest:
    """A tree ensemble whose trees are stored consecutively in `nodes`, each starting with its root.

    Methods take a batch as `columns`, a matrix with one row per feature and NaN for missing values.
    """

    base_margin: float
    nodes: np.ndarray

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.nodes["tree_no"], prepend=-1))

    @property
    def expected_margin(self) -> float:
        """The mean margin over the training rows, used as the baseline for attributions."""
        roots, cover = self.roots, self.nodes["cover"]
        root_cover = np.repeat(cover[roots], np.diff(roots, append=len(cover)))
        contributions = self.nodes["leaf_value"] * cover / root_cover
        return self.base_margin + float(contributions[self.nodes["left"] == LEAF].sum())

    def tree_values(self, columns: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's leaf value, one array per tree.

        Subtrees are selected with vectorized integer arithmetic to avoid per-row branches and gathers.
        """
        nodes = self.nodes.tolist()
        roots = self.roots.tolist()
        leaf_values = np.ascontiguousarray(self.nodes["leaf_value"])

        def find_leaves(index: int, root: int, dtype: type) -> np.ndarray:
            _, left, right, feature, split_value, missing_left, _, _ = nodes[index]
            if left == LEAF:
                return dtype(index - root)
            left_leaves = find_leaves(left, root, dtype)
            right_leaves = find_leaves(right, root, dtype)
            is_left = goes_left(columns[feature], split_value, missing_left).view(
                np.int8
            )
            return right_leaves + is_left * (left_leaves - right_leaves)

        for root, end in zip(roots, [*roots[1:], len(nodes)]):
            dtype = np.int8 if end - root <= np.iinfo(np.int8).max else np.int32
            yield leaf_values[root:end].take(find_leaves(root, root, dtype))

    def staged_margins(self, columns: np.ndarray, stages: Sequence[int]) -> np.ndarray:
        """Return the margins after each number of trees in `stages`, one row per stage."""
        margin = np.full(columns.shape[1], self.base_margin)
        staged = np.tile(margin, (len(stages), 1))
        stage_indices = {n_trees: i for i, n_trees in enumerate(stages)}
        for n_trees, values in enumerate(self.tree_values(columns), start=1):
            margin += values
            if n_trees in stage_indices:
                staged[stage_indices[n_trees]] = margin
        return staged

    def margin(self, columns: np.ndarray) -> np.ndarray:
        return self.staged_margins(columns, [len(self.roots)])[0]
