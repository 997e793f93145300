"""A tree of hierarchical frequency classes with one leaf per vocabulary symbol.

Each class has ``width`` slots, which hold symbols or child classes. Rarer symbols are deeper, and
the tree has as many levels as the vocabulary needs. Symbols with equal counts are run-length
encoded, as are the classes they fill, so the size scales with the number of distinct counts. A
corpus of ``n`` tokens has fewer than ``sqrt(2 * n)`` distinct counts.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets

# Precompute run indices for this many of the most frequent symbols and classes to avoid a search.
_LOOKUP_TABLE_SIZE = 1 << 16


class ClassTree(NamedTuple):
    """A class tree in which slot ``s`` is child ``s % width`` of class ``s // width``.

    The slot of a symbol or class is its ID plus the shift of its run. The root has slot -1.
    ``shares`` holds each child's fraction of the class count, with one row per run of classes.
    The lookup table ``symbol_runs`` is indexed by symbol ID, ``class_runs`` backward from the root.
    """

    first_symbols: np.ndarray
    symbol_shifts: np.ndarray
    first_classes: np.ndarray
    class_shifts: np.ndarray
    shares: np.ndarray
    symbol_runs: np.ndarray
    class_runs: np.ndarray

    @classmethod
    def from_runs(
        cls, counts: np.ndarray, run_lengths: np.ndarray, width: int
    ) -> "ClassTree":
        """Build a tree from consecutive runs of symbols, each with its run's positive count."""
        depths = _depths(counts, run_lengths, width)
        first_symbols = lengths_to_offsets(run_lengths)[:-1]
        symbol_shifts = np.zeros(len(run_lengths), np.int64)
        first_classes, class_slots, shares = [], [], []
        base_slot = 0
        class_counts = counts[:0]
        class_run_lengths = run_lengths[:0]
        for depth in range(depths.max(), 0, -1):
            leaves = np.flatnonzero(depths == depth)
            starts = base_slot + lengths_to_offsets(
                np.append(run_lengths[leaves], class_run_lengths)
            )
            level_counts = np.concatenate([counts[leaves], class_counts, [0]])
            symbol_shifts[leaves] = starts[: len(leaves)] - first_symbols[leaves]
            class_slots.append(starts[len(leaves) : -1])

            boundaries = np.union1d(starts // width, -(-starts // width))
            slots = boundaries[:-1, None] * width + np.arange(width)
            child_counts = level_counts[starts.searchsorted(slots, "right") - 1]
            base_slot = boundaries[-1] * width
            class_counts = child_counts.sum(axis=1)
            class_run_lengths = np.diff(boundaries)
            first_classes.append(boundaries[:-1])
            shares.append((child_counts / class_counts[:, None]).astype(np.float32))
        first_classes = np.concatenate(first_classes)
        class_shifts = np.concatenate([*class_slots, [-1]]) - first_classes
        return cls(
            first_symbols,
            symbol_shifts,
            first_classes,
            class_shifts,
            np.vstack(shares),
            _binary_search_runs(first_symbols, np.arange(_LOOKUP_TABLE_SIZE)),
            _binary_search_runs(
                first_classes, first_classes[-1] - np.arange(_LOOKUP_TABLE_SIZE)
            ),
        )

    def runs_of(self, symbols: np.ndarray) -> np.ndarray:
        return _runs(self.first_symbols, symbols, self.symbol_runs, symbols)

    def paths(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the ``symbols`` index, ``shares`` row and slot of each edge on a symbol's path."""
        runs = self.runs_of(symbols)
        symbol_indices = np.arange(len(symbols))
        slots = symbols + self.symbol_shifts[runs]
        path_edges = []
        while len(slots):
            classes = slots // self.shares.shape[1]
            root_offsets = self.first_classes[-1] - classes
            runs = _runs(self.first_classes, classes, self.class_runs, root_offsets)
            path_edges.append((symbol_indices, runs, slots))
            parent_slots = classes + self.class_shifts[runs]
            non_root = np.flatnonzero(parent_slots >= 0)
            symbol_indices = symbol_indices[non_root]
            slots = parent_slots[non_root]
        return tuple(map(np.concatenate, zip(*path_edges)))


def _runs(
    run_starts: np.ndarray,
    ids: np.ndarray,
    lookup_table: np.ndarray,
    lookup_indices: np.ndarray,
) -> np.ndarray:
    """Look up each ID's run, falling back to binary search for indices beyond the lookup table."""
    runs = lookup_table.take(lookup_indices, mode="clip")
    misses = np.flatnonzero(lookup_indices >= len(lookup_table))
    runs[misses] = _binary_search_runs(run_starts, ids[misses])
    return runs


def _binary_search_runs(run_starts: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return run_starts.searchsorted(ids, "right") - 1


def _depths(counts: np.ndarray, run_lengths: np.ndarray, width: int) -> np.ndarray:
    """Compute Shannon code lengths, rounding down as many as the tree's capacity allows."""
    ideal_depths = np.log(counts @ run_lengths / counts) / np.log(width)
    slack = 1.0
    while True:
        depths = np.maximum(np.ceil(ideal_depths - slack), 1).astype(np.int64)
        num_classes = 0
        for depth in range(depths.max(), 0, -1):
            num_classes = -(
                -(run_lengths[depths == depth].sum() + num_classes) // width
            )
        if num_classes == 1:
            return depths
        slack -= 1 / 64
