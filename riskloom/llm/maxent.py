"""Maximum-entropy next-symbol model with feature hashing and a hierarchical softmax.

A symbol's probability is the product of the decision probabilities along its path through a tree of
frequency classes. For each decision, each context feature is hashed with the class to one row of
``width`` weights for that class's children (Mikolov et al., "Strategies for training large scale
neural network language models", 2011).
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import GOLDEN_GAMMA, spread
from riskloom.llm.class_tree import ClassTree

_BATCH_TOKENS = 2_048
# Decisions per chunk, sized so that their rows stay in the CPU cache.
_CACHED_ROWS = 512
_ALIGNMENT = 128
# Clipping limits that keep odds within float32 range. The second is split across all features.
_LOGIT_LIMIT = 40
_SCORED_WEIGHT_LIMIT = 64


class Design(NamedTuple):
    """Model hyperparameters. Each feature lists the distances of the preceding symbols it uses.

    All words share the hashed rows, so a larger vocabulary benefits from more ``row_bits``.
    Each row's learning rate decays with use as ``1 / (stiffness + stiffening * use_count)``.
    """

    width: int = 32
    row_bits: int = 17
    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    stiffness: float = 8.0
    stiffening: float = 0.05

    @property
    def rows(self) -> int:
        return 2 * len(self.features) << self.row_bits

    def new_table(self) -> np.ndarray:
        """Allocate an uninitialized weight table."""
        return _allocate_aligned_rows(self.rows, self.width)


class MaxEnt(NamedTuple):
    """Maximum-entropy model whose ``weights`` adjust the per-class priors in ``tree``."""

    design: Design
    tree: ClassTree
    weights: np.ndarray
    uses: np.ndarray

    @classmethod
    def from_counts(
        cls, design: Design, counts: np.ndarray, run_sizes: np.ndarray | None = None
    ) -> "MaxEnt":
        """Create a unigram model that predicts symbols in proportion to ``counts``.

        If ``run_sizes`` is given, each count applies to that many consecutive symbols.
        """
        run_sizes = np.ones(len(counts), np.int64) if run_sizes is None else run_sizes
        tree = ClassTree.from_runs(counts, run_sizes, design.width)
        weights = design.new_table()
        weights.fill(0)
        return cls(design, tree, weights, np.zeros(design.rows))

    def log_probabilities(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's natural log probability, given those before it in its sequence."""
        return self.scorer()(symbols, offsets)

    def scorer(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a reusable :meth:`log_probabilities` function for the current weights.

        The weights are exponentiated once, so that a symbol's odds are a product of table rows.
        """
        limit = _SCORED_WEIGHT_LIMIT / len(self.design.features)
        factors = self.weights.clip(-limit, limit, out=self.design.new_table())
        return self._replace(weights=np.exp(factors, out=factors))._logs_from_factors

    def learn(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Run one epoch of gradient ascent on the log likelihood, in shuffled mini-batches."""
        order = np.random.default_rng(0).permutation(len(symbols))
        with np.errstate(divide="ignore"):
            bias = np.log(self.tree.shares)
        for _, _, prior_rows, weight_rows, targets in self._batches(
            symbols, offsets, order
        ):
            self._step(bias, prior_rows, weight_rows, targets)

    def _step(
        self,
        bias: np.ndarray,
        prior_rows: np.ndarray,
        weight_rows: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        """Apply one mini-batch gradient step, computing all gradients from the pre-update weights.

        Most rows are used by a single decision and are written back while still in the CPU cache.
        Only rows shared by several decisions are deferred to a slower scatter-add at the end.
        """
        learning_rates, is_unique = self._count_uses(weight_rows)
        (num_features, num_decisions), width = weight_rows.shape, self.design.width
        immediate_rates = learning_rates * is_unique
        row_view = _view_rows_as_items(self.weights)
        gradients = _allocate_aligned_rows(num_decisions, width)
        ones = np.ones(width, np.float32)
        min_logit, max_logit = np.float32([-_LOGIT_LIMIT, _LOGIT_LIMIT])
        flat_targets = targets + width * np.arange(num_decisions)
        flat_gradients = gradients.ravel()
        for chunk, (weights, updates) in _chunks_with_buffers(
            num_decisions, _CACHED_ROWS, (2, num_features), width
        ):
            row_idx = weight_rows[:, chunk].copy()
            logits = _gather_rows(bias, prior_rows[chunk], gradients[chunk])
            for feature_weights in _gather_rows(self.weights, row_idx, weights):
                logits += feature_weights
            gradient = np.exp(logits.clip(min_logit, max_logit, out=logits), out=logits)
            gradient *= (-1 / gradient.dot(ones))[:, None]
            flat_gradients[flat_targets[chunk]] += 1
            weights += np.einsum(
                "cw,fc->fcw", gradient, immediate_rates[:, chunk], out=updates
            )
            row_view.put(row_idx, _view_rows_as_items(weights))
        for row_idx, feature_rates, shared_idx in zip(
            weight_rows, learning_rates, map(np.flatnonzero, ~is_unique)
        ):
            updates = np.einsum(
                "cw,c->cw",
                gradients.take(shared_idx, axis=0),
                feature_rates[shared_idx],
            )
            _scatter_add_rows(self.weights, row_idx[shared_idx], updates)

    def _count_uses(self, weight_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Increment use counts; return learning rates and a mask of rows used once in the batch."""
        learning_rates = np.empty(weight_rows.shape, np.float32)
        is_unique = np.empty(weight_rows.shape, bool)
        for feature, row_idx in enumerate(weight_rows):
            previous_counts = self.uses.take(row_idx)
            np.add.at(self.uses, row_idx, 1.0)
            use_counts = self.uses.take(row_idx)
            learning_rates[feature] = 1 / (
                self.design.stiffness + self.design.stiffening * use_counts
            )
            is_unique[feature] = use_counts - previous_counts == 1
        return learning_rates, is_unique

    def _logs_from_factors(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        width = self.design.width
        log_probs = np.empty(len(symbols))
        ones = np.ones(width, np.float32)
        row_starts = width * np.arange(_CACHED_ROWS)
        for batch, token_idx, prior_rows, weight_rows, targets in self._batches(
            symbols, offsets
        ):
            target_odds, normalizers = np.empty((2, len(prior_rows)))
            for chunk, (odds, factors) in _chunks_with_buffers(
                len(prior_rows), _CACHED_ROWS, (2,), width
            ):
                _gather_rows(self.tree.shares, prior_rows[chunk], odds)
                for row_idx in weight_rows[:, chunk]:
                    odds *= _gather_rows(self.weights, row_idx, factors)
                target_odds[chunk] = odds.take(row_starts[: len(odds)] + targets[chunk])
                normalizers[chunk] = odds.dot(ones)
            log_probs[batch] = np.bincount(token_idx, np.log(target_odds / normalizers))
        return log_probs

    def _batches(
        self, symbols: np.ndarray, offsets: np.ndarray, order: np.ndarray | None = None
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of tokens, with each token expanded to one decision per ancestor class.

        Each item holds the batch slice and, for every decision, the token's index in the batch, its
        row of priors in ``tree.shares``, one weight row per feature, and the target child.
        """
        design = self.design
        contexts = self._contexts(symbols, offsets)
        if order is not None:
            symbols = symbols[order]
            contexts = contexts.take(order, axis=1)
        hash_bits = design.row_bits + 1
        feature_offsets = (
            np.arange(len(contexts), dtype=np.uint64)[:, None] << hash_bits
        )
        for start in range(0, len(symbols), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            token_idx, prior_rows, slots = self.tree.paths(symbols[batch])
            classes = slots // design.width
            hashes = contexts[:, batch].take(token_idx, axis=1)
            hashes += classes.view(np.uint64)
            hashes *= GOLDEN_GAMMA
            hashes >>= 64 - hash_bits
            hashes += feature_offsets
            yield batch, token_idx, prior_rows, hashes.view(
                np.int64
            ), slots - classes * design.width

    def _contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each feature at each position, padding sequence starts with a reserved symbol."""
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        symbol_ids = symbols.astype(np.uint64) + 1
        contexts = np.zeros((len(self.design.features), len(symbols)), np.uint64)
        for context, distances in zip(contexts, self.design.features):
            for distance in distances:
                lagged_ids = np.roll(symbol_ids, distance)
                lagged_ids[spread(starts, np.minimum(lengths, distance))] = 0
                context += lagged_ids
                context *= GOLDEN_GAMMA
                context ^= context >> 32
        return contexts


def _allocate_aligned_rows(num_rows: int, width: int) -> np.ndarray:
    """Allocate float32 rows, aligned so that each spans as few cache lines as possible."""
    num_bytes = 4 * num_rows * width
    buffer = np.empty(num_bytes + _ALIGNMENT, np.uint8)
    start = -buffer.ctypes.data % _ALIGNMENT
    return buffer[start : start + num_bytes].view(np.float32).reshape(num_rows, width)


def _chunks_with_buffers(
    num_decisions: int, chunk_size: int, shape: tuple[int, ...], width: int
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Yield chunk slices with reused scratch buffers that hold ``shape`` rows per decision."""
    rows_per_decision = math.prod(shape)
    buffer = _allocate_aligned_rows(rows_per_decision * chunk_size, width)
    scratch = list(buffer.reshape(*shape, chunk_size, width))
    for start in range(0, num_decisions, chunk_size):
        if (remaining := num_decisions - start) < chunk_size:
            scratch = list(
                buffer[: rows_per_decision * remaining].reshape(
                    *shape, remaining, width
                )
            )
        yield slice(start, start + chunk_size), scratch


def _gather_rows(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write ``table[rows]`` to ``out``. Clip mode avoids the buffering of NumPy's default mode."""
    return table.take(rows, 0, out, "clip")


def _view_rows_as_items(rows: np.ndarray) -> np.ndarray:
    """View each row as a single void item, so that NumPy copies it as one block."""
    return rows.view(f"V{rows.shape[-1] * rows.itemsize}")


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``table[rows]``, accumulating duplicates. Uses flat indices for speed."""
    view_dtype = np.float32 if table.shape[1] % 2 else np.complex64
    table = table.view(view_dtype)
    values = values.view(view_dtype)
    flat_idx = rows[:, None] * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.ravel(), flat_idx.ravel(), values.ravel())
