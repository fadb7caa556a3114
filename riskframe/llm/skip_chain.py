"""A skip-chain conditional random field (Sutton and McCallum, 2004) over the tokens of a batch of texts.

Adjacent tokens form the linear chain, and distant tokens that should have the same label share a node. Within a node,
each token gets a skip edge to the most informative other token, the one least likely to have label 0. Evidence thus
reaches any number of mentions in one hop, and uninformative mentions cannot outweigh it. Potentials are shared by all
edges of the same type. The graph has cycles, so both inference and training use loopy belief propagation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from riskframe.llm import text

TOLERANCE = 1e-3
# Messages may oscillate indefinitely on a cycle. This cap does not limit how far a label propagates between mentions.
MAX_ITERATIONS = 200
_ITERATIONS_PER_CHECK = 4

Edges = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Graph:
    """A token graph whose `features` hold feature ids, with one row per template and one column per token.

    The chain is split after each token in `breaks`. Each skip type in `skips` pairs the first token of a group with
    every other member, and the next type groups those first tokens in turn. Tokens connected this way share a node.
    """

    features: np.ndarray
    breaks: np.ndarray
    skips: Sequence[Edges]

    @property
    def groups(self) -> np.ndarray:
        """The index of the first token in each token's group, with shape (skip types, tokens)."""
        groups = [np.arange(self.features.shape[1])]
        for heads, members in self.skips:
            parents = groups[0].copy()
            parents[members] = heads
            groups.append(parents[groups[-1]])
        return np.array(groups[1:] or groups)

    @property
    def texts(self) -> np.ndarray:
        """The segment id of each token. Segments are contiguous, and no chain or skip edge crosses between them."""
        min_group_start = np.minimum.accumulate(self.groups[-1][::-1])[::-1]
        return np.searchsorted(
            self.breaks[min_group_start[self.breaks + 1] > self.breaks],
            np.arange(len(min_group_start)),
        )


@dataclass(frozen=True)
class Weights:
    """Log-potentials: `unary` is (features, labels); `pairwise` is (edge types, labels, labels), chain edges first."""

    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_features: int,
        n_labels: int,
        n_skip_types: int,
        mismatch_weight: float = -4.0,
    ) -> Weights:
        """Return initial weights that are zero except for a penalty on label mismatches across skip edges."""
        pairwise = np.zeros((1 + n_skip_types, n_labels, n_labels), np.float32)
        pairwise[1:] = mismatch_weight * (1 - np.eye(n_labels))
        return cls(np.zeros((n_features, n_labels), np.float32), pairwise)


def _normalize_columns(columns: np.ndarray) -> np.ndarray:
    columns /= columns.sum(axis=0)
    return columns


class _SharedNodes:
    """The tokens that share a node with other tokens, sorted by node and then by position.

    A token that directly follows another token of the same node receives messages from the node but sends none,
    because such a short cycle would amplify its own evidence.
    """

    def __init__(self, groups: np.ndarray) -> None:
        shared_tokens = np.flatnonzero(np.bincount(groups[-1])[groups[-1]] > 1)
        self.tokens = shared_tokens[
            np.argsort(groups[-1, shared_tokens], kind="stable")
        ]
        self._groups = groups[:, self.tokens]
        is_first = text.run_start_mask(self._groups[-1])
        self._starts = np.flatnonzero(is_first)
        self._nodes = np.cumsum(is_first) - 1
        self._silent = ~is_first & (np.diff(self.tokens, prepend=0) == 1)

    def _least(self, values: np.ndarray) -> np.ndarray:
        min_indices = np.flatnonzero(
            values == np.minimum.reduceat(values, self._starts)[self._nodes]
        )
        return min_indices[text.run_start_mask(self._nodes[min_indices])]

    def edges(self, beliefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return receivers and their most informative senders, as indices into `tokens`, and the edge types."""
        odds = np.where(
            self._silent,
            np.inf,
            beliefs[0] / np.maximum(beliefs[1:].sum(axis=0), 1e-30),
        )
        best = self._least(odds)
        senders = best[self._nodes]
        odds[best] = np.inf
        senders[best] = self._least(odds)
        receivers = np.flatnonzero(senders != np.arange(len(senders)))
        senders = senders[receivers]
        return (
            receivers,
            senders,
            1 + (self._groups[:, receivers] != self._groups[:, senders]).sum(axis=0),
        )


def _update_messages(
    own: np.ndarray,
    messages: np.ndarray,
    breaks: np.ndarray,
    nodes: _SharedNodes,
    potentials: np.ndarray,
) -> None:
    """Update each token's left, right and shared-node messages in place. `own` holds the unary potentials."""
    from_left, from_right, from_node = messages
    to_node = _normalize_columns(
        own[:, nodes.tokens] * from_left[:, nodes.tokens] * from_right[:, nodes.tokens]
    )
    receivers, senders, edge_types = nodes.edges(to_node)
    tables = np.stack([potentials, potentials.mT])[
        (senders < receivers).astype(int), edge_types
    ]
    from_node[:, nodes.tokens[receivers]] = _normalize_columns(
        np.einsum("tij,jt->it", tables, to_node[:, senders])
    )

    evidence = own * from_node
    from_left[:, 1:] = _normalize_columns(
        potentials[0].T @ (evidence * from_left)[:, :-1]
    )
    from_right[:, :-1] = _normalize_columns(
        potentials[0] @ (evidence * from_right)[:, 1:]
    )
    from_left[:, breaks + 1] = from_right[:, breaks] = 1


def _run_belief_propagation(
    graph: Graph, weights: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's unary potentials and its incoming left, right and shared-node messages.

    Each text stops updating once its messages converge, so its result does not depend on the rest of the batch.
    """
    scores = np.ascontiguousarray(
        sum(weights.unary.take(feature_ids, axis=0) for feature_ids in graph.features).T
    )
    own = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    potentials = np.exp(weights.pairwise)
    messages = np.ones((3, *own.shape), own.dtype)
    active = np.arange(own.shape[1])
    groups = graph.groups
    text_ids = graph.texts
    is_break = np.isin(active, graph.breaks)
    for _ in range(MAX_ITERATIONS // _ITERATIONS_PER_CHECK):
        if not len(active):
            break
        evidence = own.take(active, axis=1)
        current = messages.take(active, axis=2)
        structure = (
            np.flatnonzero(is_break[active[:-1]]),
            _SharedNodes(groups[:, active]),
            potentials,
        )
        for _ in range(_ITERATIONS_PER_CHECK - 1):
            _update_messages(evidence, current, *structure)
        previous = current.copy()
        _update_messages(evidence, current, *structure)
        messages[:, :, active] = current
        unconverged = (np.abs(current - previous) > TOLERANCE * previous).any(
            axis=(0, 1)
        )
        active = active[np.isin(text_ids[active], text_ids[active[unconverged]])]
    return own, messages


def compute_marginals(graph: Graph, weights: Weights) -> np.ndarray:
    """Return the marginals, with shape (labels, tokens).

    They converge to the exact marginals if the graph is acyclic and no node has more than two tokens.
    """
    own, messages = _run_belief_propagation(graph, weights)
    return _normalize_columns(own * messages.prod(axis=0))


def _iter_edge_beliefs(
    graph: Graph, own: np.ndarray, messages: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per edge type, the left and right tokens and their beliefs excluding the messages along that edge."""
    from_left, from_right, from_node = messages
    left = np.delete(np.arange(own.shape[1] - 1), graph.breaks)
    yield left, left + 1, (own * from_node * from_left)[:, left], (
        own * from_node * from_right
    )[:, left + 1]

    nodes = _SharedNodes(graph.groups)
    to_node = _normalize_columns(own * from_left * from_right)
    receivers, senders, edge_types = nodes.edges(to_node[:, nodes.tokens])
    pairs = nodes.tokens[np.sort([receivers, senders], axis=0)]
    for edge_type in range(1, 1 + len(graph.skips)):
        left, right = np.unique(pairs[:, edge_types == edge_type], axis=1)
        yield left, right, to_node[:, left], to_node[:, right]


def _compute_gradient(
    graph: Graph, labels: np.ndarray, weights: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient: observed minus expected counts for each unary and pairwise potential."""
    own, messages = _run_belief_propagation(graph, weights)
    beliefs = _normalize_columns(own * messages.prod(axis=0))
    one_hot = np.eye(len(beliefs), dtype=np.float32)[:, labels]
    feature_ids = graph.features.ravel()
    n_features = len(weights.unary)
    unary = [
        np.bincount(feature_ids, np.tile(errors, len(graph.features)), n_features)
        for errors in one_hot - beliefs
    ]

    pairwise = []
    edges = _iter_edge_beliefs(graph, own, messages)
    for potentials, (left, right, left_beliefs, right_beliefs) in zip(
        np.exp(weights.pairwise), edges
    ):
        normalizers = (
            left_beliefs * (potentials @ right_beliefs.astype(np.float64))
        ).sum(axis=0)
        expected = potentials * ((left_beliefs / normalizers) @ right_beliefs.T)
        pairwise.append(one_hot[:, left] @ one_hot[:, right].T - expected)
    return np.transpose(unary), np.array(pairwise)


def train(
    batches: Sequence[tuple[Graph, np.ndarray]],
    initial: Weights,
    n_epochs: int = 8,
    lr: float = 0.5,
    l2: float = 0.004,
) -> Weights:
    """Maximize the conditional likelihood of labelled graphs with AdaGrad, taking one step per graph in each epoch."""
    weights = Weights(initial.unary.copy(), initial.pairwise.copy())
    params = weights.unary, weights.pairwise
    accumulators = [np.full_like(param, 0.1) for param in params]
    for graph, labels in [*batches] * n_epochs:
        for param, accumulator, gradient in zip(
            params, accumulators, _compute_gradient(graph, labels, weights)
        ):
            gradient -= l2 * param
            accumulator += gradient**2
            param += lr * gradient / np.sqrt(accumulator)
    return weights
