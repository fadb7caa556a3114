"""Brute-force reference implementations in plain Python, used as test oracles."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

ScoredLabels = Sequence[tuple[float, int]]


def auc(scored: ScoredLabels) -> float:
    positives, negatives = (
        np.array([score for score, label in scored if label == target])
        for target in (1, 0)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives)) + 1) / 2


def average_precision(scored: ScoredLabels) -> float:
    scores, labels = np.array(scored, float).T
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def best_threshold(scored: ScoredLabels) -> float:
    scores, labels = np.array(scored, float).T

    def f1(threshold: float) -> float:
        flagged = labels[scores >= threshold]
        precision = flagged.sum() / len(flagged)
        recall = flagged.sum() / labels.sum()
        return 2 * precision * recall / (precision + recall + 1e-8)

    return float(max(np.unique(scores), key=f1))


def isotonic_fit(scored: ScoredLabels) -> dict[float, Fraction]:
    """Fit isotonic regression with the max-min formula over the default rates of intervals containing each score."""
    scores = sorted({score for score, _ in scored})

    @cache
    def default_rate(low: float, high: float) -> Fraction:
        labels = [label for score, label in scored if low <= score <= high]
        return Fraction(sum(labels), len(labels))

    return {
        score: max(
            min(default_rate(low, high) for high in scores[index:])
            for low in scores[: index + 1]
        )
        for index, score in enumerate(scores)
    }


def wasserstein_score(baseline: Sequence[float], current: Sequence[float]) -> float:
    points = np.unique([*baseline, *current])
    ref_cdf, cur_cdf = (
        np.searchsorted(np.sort(sample), points[:-1], "right") / len(sample)
        for sample in (baseline, current)
    )
    return float(
        np.abs(ref_cdf - cur_cdf) @ np.diff(points) / max(np.std(baseline), 0.001)
    )


@dataclass
class Model:
    """A reference model built from one `model_bundles` row and its `model_nodes` rows."""

    bundle: dict
    nodes: list[dict]

    @classmethod
    def read(cls, data_dir: str, name: str = "live") -> Model:
        bundles, nodes = (
            pq.read_table(
                f"{data_dir}/{table}.parquet", filters=[("model_name", "=", name)]
            ).to_pylist()
            for table in ("model_bundles", "model_nodes")
        )
        return cls(bundles[0], nodes)

    @property
    def trees(self) -> Iterable[dict[int, dict]]:
        trees = defaultdict(dict)
        for node in self.nodes:
            trees[node["tree_no"]][node["node_no"]] = node
        return trees.values()

    def margin(self, row: Mapping[str, float | None]) -> float:
        return self.bundle["base_margin"] + sum(
            _expected_tree_value(tree, row, frozenset(row)) for tree in self.trees
        )

    def probability(self, row: Mapping[str, float | None]) -> float:
        raw_score = 1 / (1 + math.exp(-self.margin(row)))
        return float(
            np.interp(
                raw_score, self.bundle["knot_scores"], self.bundle["knot_probabilities"]
            )
        )

    def attributions(self, row: Mapping[str, float | None]) -> dict[str, float]:
        """Compute Shapley values over all feature subsets. They are additive, so large trees are split by leaf."""
        values = dict.fromkeys(self.bundle["feature_names"], 0.0)
        for tree in self.trees:
            for component in [tree] if len(tree) <= 15 else _single_leaf_trees(tree):
                for feature, value in _shapley_values(component, row).items():
                    values[feature] += value
        return values

    def reasons(self, row: Mapping[str, float | None]) -> list[tuple[str, float, str]]:
        top_features = sorted(
            self.attributions(row).items(), key=lambda pair: -round(abs(pair[1]), 12)
        )[:5]
        return [
            (name, value, "increases_risk" if value > 0 else "decreases_risk")
            for name, value in top_features
        ]


def _expected_tree_value(
    tree: dict[int, dict],
    row: Mapping,
    known_features: frozenset[str],
    node_no: int = 0,
) -> float:
    node = tree[node_no]
    if node["left_no"] == -1:
        return node["leaf_value"]
    if node["split_feature"] in known_features:
        value = row[node["split_feature"]]
        is_left = (
            node["missing_left"] if value is None else value <= node["split_value"]
        )
        return _expected_tree_value(
            tree, row, known_features, node["left_no" if is_left else "right_no"]
        )
    children = node["left_no"], node["right_no"]
    return (
        sum(
            tree[child]["cover"]
            * _expected_tree_value(tree, row, known_features, child)
            for child in children
        )
        / node["cover"]
    )


def _single_leaf_trees(
    tree: dict[int, dict], node_no: int = 0
) -> Iterable[dict[int, dict]]:
    """Yield one tree per leaf, with every branch off that leaf's path pruned to a leaf of value 0."""
    node = tree[node_no]
    if node["left_no"] == -1:
        yield {node_no: node}
        return
    for child, sibling in (
        (node["left_no"], node["right_no"]),
        (node["right_no"], node["left_no"]),
    ):
        for subtree in _single_leaf_trees(tree, child):
            yield {
                node_no: node,
                sibling: tree[sibling] | {"left_no": -1, "leaf_value": 0.0},
                **subtree,
            }


def _shapley_values(tree: dict[int, dict], row: Mapping) -> dict[str, float]:
    features = frozenset(
        node["split_feature"] for node in tree.values() if node["left_no"] != -1
    )
    subsets = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    ]
    expectations = {
        subset: _expected_tree_value(tree, row, subset) for subset in subsets
    }
    return {
        feature: sum(
            (expectations[subset | {feature}] - expectations[subset])
            / len(features)
            / math.comb(len(features) - 1, len(subset))
            for subset in subsets
            if feature not in subset
        )
        for feature in features
    }
