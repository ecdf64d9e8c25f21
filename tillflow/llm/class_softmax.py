"""Log probabilities and gradients of a hashed maximum-entropy model over batches of token ids.

The softmax is hierarchical (Goodman, "Classes for fast maximum entropy training", 2001): the model
predicts a class, then a subclass, and so on down to the token. Each decision has ``FAN_OUT``
outcomes, and each feature adds one hashed row of weights to their logits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from operator import iadd
from typing import NamedTuple

import numpy as np

from tillflow.llm.ragged import Ragged, concat_ranges
from tillflow.llm.words import mixed

FAN_OUT = 16

# Context token lags for each feature: the bigram, the trigram and two skip bigrams.
FEATURE_LAGS = ((1,), (1, 2), (2,), (3,))

# Weights are quantized to 16-bit multiples of this unit to reduce data transfer between tasks.
WEIGHT_UNIT = 2**-10
MAX_WEIGHT = np.iinfo(np.int16).max // len(FEATURE_LAGS)

_TOKEN_BATCH_SIZE = 1 << 15


class ClassTree(NamedTuple):
    """Per-token ``paths``, encoded as ``class * FAN_OUT + outcome``, and per-class log ``priors``."""

    paths: Ragged
    priors: np.ndarray

    @classmethod
    def of_masses(cls, masses: np.ndarray) -> ClassTree:
        """Build a Huffman tree, which minimizes the expected number of decisions.

        The prior probabilities along a token's path multiply to its normalized mass.
        """
        heap = list(zip(masses.tolist(), range(len(masses))))
        heapq.heapify(heap)
        n_classes = -(-(len(masses) - 1) // (FAN_OUT - 1))
        parent_slots = np.full(len(masses) + n_classes, -1)
        priors = np.full((n_classes, FAN_OUT), -np.inf, np.float32)
        for class_id in range(n_classes):
            n_children = (len(heap) - 2) % (FAN_OUT - 1) + 2
            child_masses, children = zip(
                *(heapq.heappop(heap) for _ in range(n_children))
            )
            parent_slots[list(children)] = class_id * FAN_OUT + np.arange(n_children)
            priors[class_id, :n_children] = np.log(
                np.divide(child_masses, sum(child_masses))
            )
            heapq.heappush(heap, (sum(child_masses), len(masses) + class_id))
        steps = [parent_slots[: len(masses)]]
        while (steps[-1] >= 0).any():
            steps.append(
                np.where(
                    steps[-1] < 0, -1, parent_slots[len(masses) + steps[-1] // FAN_OUT]
                )
            )
        paths = np.column_stack(steps)
        return cls(
            Ragged.of_lengths(paths[paths >= 0], (paths >= 0).sum(axis=1)), priors
        )


class _Decisions(NamedTuple):
    per_token: Ragged
    rows: np.ndarray
    chances: np.ndarray
    taken: np.ndarray


def compute_feature_rows(
    tree: ClassTree, table_size: int, tokens: Ragged, contexts: Ragged
) -> np.ndarray:
    """Return row indices, by feature and decision, into stacked tables of ``table_size`` rows each.

    ``contexts`` holds the id used for each token when it is context for later tokens. A feature's
    row is the sum of the context hash and the class hash, modulo the table size.
    """
    paths = tree.paths.take(tokens.values)
    class_hashes = _hash_features(table_size, np.arange(len(tree.priors))).take(
        paths.values // FAN_OUT
    )
    token_indices = paths.owners()
    rows = np.empty((len(FEATURE_LAGS), len(token_indices)), np.int64)
    for feature, lags in enumerate(FEATURE_LAGS):
        row = (
            _hash_features(
                table_size, *(_lag_tokens(contexts, lag) for lag in lags)
            ).take(token_indices)
            + class_hashes
        )
        rows[feature] = np.minimum(row, row - table_size) + feature * table_size
    return rows


def compute_log_probabilities(
    tree: ClassTree,
    weights: np.ndarray,
    tokens: Ragged,
    feature_rows: np.ndarray | None = None,
) -> np.ndarray:
    """Return the log10 probability of each token given the preceding tokens in its sequence.

    ``feature_rows`` locates the rows from ``compute_feature_rows`` in ``weights``. If omitted,
    ``weights`` must hold one full table per feature, and the token ids are used as context ids.
    """
    return np.concatenate(
        [
            paths.sums(np.log10(probs.ravel()[target_indices]))
            for paths, _, probs, target_indices in _iter_decisions(
                tree, weights, tokens, feature_rows
            )
        ]
    )


class Gradient:
    """Accumulates the log-likelihood gradient (``sums``) and row counts (``visits``) at fixed weights."""

    def __init__(self, weights: np.ndarray):
        self._weights = weights
        self.sums = np.zeros(weights.shape, np.float32)
        self.visits = np.zeros(weights.shape[:-1], np.int64)

    def add(
        self, tree: ClassTree, tokens: Ragged, feature_rows: np.ndarray | None = None
    ) -> None:
        # Scatter-add cost is per element, so pack two outcomes into each complex number.
        sums = self.sums.view(np.complex64).ravel()
        pair_offsets = np.arange(FAN_OUT // 2)
        for _, batch_rows, probs, target_indices in _iter_decisions(
            tree, self._weights, tokens, feature_rows
        ):
            probs.ravel()[target_indices] -= 1
            grads = np.negative(probs, out=probs).view(np.complex64).ravel()
            for indices in batch_rows:
                np.add.at(self.visits.ravel(), indices, 1)
                np.add.at(
                    sums,
                    np.add.outer(indices * len(pair_offsets), pair_offsets).ravel(),
                    grads,
                )

    def totals(self) -> np.ndarray:
        """Return sums by feature, outcome and weight row, with visit counts as an extra outcome."""
        return np.concatenate([self.sums, self.visits[..., None]], axis=-1).swapaxes(
            -1, -2
        )


def _iter_decisions(
    tree: ClassTree,
    weights: np.ndarray,
    tokens: Ragged,
    feature_rows: np.ndarray | None,
) -> Iterator[_Decisions]:
    if feature_rows is None:
        feature_rows = compute_feature_rows(tree, weights.shape[1], tokens, tokens)
    table = weights.reshape(-1, FAN_OUT)
    for start in range(0, len(tokens.values), _TOKEN_BATCH_SIZE):
        paths = tree.paths.take(tokens.values[start : start + _TOKEN_BATCH_SIZE])
        classes = paths.values // FAN_OUT
        batch_rows, feature_rows = np.hsplit(feature_rows, [len(classes)])
        weight_sums = reduce(
            iadd, (table.take(indices, axis=0) for indices in batch_rows)
        )
        logits = np.multiply(weight_sums, WEIGHT_UNIT, dtype=np.float32)
        logits += tree.priors.take(classes, axis=0)
        probs = np.exp(logits, out=logits)
        probs /= np.einsum("ij->i", probs)[:, None]
        target_indices = paths.values + (np.arange(len(classes)) - classes) * FAN_OUT
        yield _Decisions(paths, batch_rows, probs, target_indices)


def _lag_tokens(tokens: Ragged, lag: int) -> np.ndarray:
    """Return the token ``lag`` positions before each token in its sequence, or -1 if there is none."""
    lagged = np.roll(tokens.values, lag)
    lagged[concat_ranges(tokens.offsets[:-1], np.minimum(tokens.lengths, lag))] = -1
    return lagged


def _hash_features(table_size: int, *parts: np.ndarray) -> np.ndarray:
    hashes = reduce(mixed, (part.view(np.uint64) for part in parts), np.uint64(2))
    return mixed(hashes, np.uint64(0)) % np.uint64(table_size)
