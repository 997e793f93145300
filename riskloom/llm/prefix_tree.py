"""Jaccard similarity join of two blocks of sets, probing a prefix tree of one with the other.

Sets are sequences of weighted tokens in a global order. Sets with a common prefix share a path, so
the overlap of that prefix with a probe set is computed only once. A probe is pruned from a subtree
as soon as the remaining tokens on either side cannot reach the threshold for any set in it.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets, segment_ids


class Node(NamedTuple):
    """A path-compressed prefix tree node, with pruning bounds for the sets in its subtree."""

    tokens: list[int]
    ending: list[int]
    children: list["Node"]
    last_set: int
    smallest_size: int
    most_remaining: int


class WeightedSets:
    """Sets stored as ascending lists of token ids. Sizes also include tokens unique to a set."""

    def __init__(
        self, sets: Sequence[list[int]], sizes: np.ndarray, weights: np.ndarray
    ):
        self.sets = sets
        self.sizes = sizes
        self.weights = weights
        lengths = np.array([len(tokens) for tokens in sets])
        tokens = np.concatenate(sets)
        self._ends = lengths_to_offsets(lengths)[1:]
        self._keys = segment_ids(lengths) * len(weights) + tokens
        self._summed = lengths_to_offsets(weights[tokens])
        self._holds = np.zeros((len(weights), len(sets)), bool)
        self._holds[tokens, segment_ids(lengths)] = True

    def remaining(self, set_ids: np.ndarray, token: int) -> np.ndarray:
        """Return the total weight of the tokens after ``token`` for each set in ``set_ids``."""
        suffix_starts = self._keys.searchsorted(
            set_ids * len(self.weights) + token, "right"
        )
        return self._summed[self._ends[set_ids]] - self._summed[suffix_starts]

    def tree(self, set_ids: Sequence[int]) -> list[Node]:
        """Build a prefix tree over the given sets and return its root nodes."""
        roots: list[Node] = []
        stack = [(roots, sorted(set_ids, key=self.sets.__getitem__), 0)]
        while stack:
            siblings, sorted_ids, depth = stack.pop()
            for _, group in groupby(
                sorted_ids, lambda set_id: self.sets[set_id][depth]
            ):
                members = list(group)
                prefix = commonprefix(
                    [self.sets[members[0]][depth:], self.sets[members[-1]][depth:]]
                )
                end_depth = depth + len(prefix)
                terminals = [
                    set_id for set_id in members if len(self.sets[set_id]) == end_depth
                ]
                max_remaining = self.remaining(np.array(members), prefix[-1]).max()
                node = Node(
                    prefix,
                    terminals,
                    [],
                    max(members),
                    self.sizes[members].min(),
                    max_remaining,
                )
                siblings.append(node)
                stack.append((node.children, members[len(terminals) :], end_depth))
        return roots

    def join(
        self,
        tree: list[Node],
        probes: np.ndarray,
        min_percent: int,
        owned_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield set ids from the tree with their similar lower-numbered probes and overlaps.

        A pair is emitted only if ``owned_mask`` is true for its first common token. This gives each
        pair a single owner and avoids duplicates when the two sets share several tokens.
        """
        stack = [(node, probes, np.zeros(len(probes), np.int64)) for node in tree]
        while stack:
            node, active, prev_overlap = stack.pop()
            hits = self._holds[node.tokens][:, active]
            overlap = prev_overlap + self.weights[node.tokens] @ hits
            is_eligible = (
                (prev_overlap > 0)
                | (overlap == 0)
                | owned_mask[node.tokens][hits.argmax(axis=0)]
            )
            max_gain = np.minimum(
                self.remaining(active, node.tokens[-1]), node.most_remaining
            )
            can_match = _is_similar(
                overlap + max_gain, self.sizes[active], node.smallest_size, min_percent
            )
            is_candidate = is_eligible & can_match & (active < node.last_set)
            active, overlap = active[is_candidate], overlap[is_candidate]
            if not len(active):
                continue
            for set_id in node.ending:
                is_match = _is_similar(
                    overlap, self.sizes[active], self.sizes[set_id], min_percent
                )
                is_match &= active < set_id
                yield set_id, active[is_match], overlap[is_match]
            stack += [(child, active, overlap) for child in node.children]


def _is_similar(
    overlap: np.ndarray, size: np.ndarray, other_size: int, min_percent: int
) -> np.ndarray:
    return 100 * overlap >= min_percent * (size + other_size - overlap)
