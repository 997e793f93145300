"""Approximate substring matching using a q-gram filter followed by banded alignment.

By the q-gram lemma, two strings within ``k`` edits, one of them ``w`` characters long, share at
least ``w + 1 - q * (k + 1)`` q-grams, all on ``k + 1`` adjacent diagonals. The filter counts shared
q-grams in bands of diagonals that overlap by that much, so it has no false negatives (Rasmussen,
Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length",
2006).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import (
    chunk_slices,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    spread,
)

_SPACE = ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 19
_ALIGNMENTS_AT_ONCE = 1 << 13


class MatchBudget(NamedTuple):
    """Match thresholds: ``window`` characters of a pattern must occur with at most ``edits`` edits.

    Shorter patterns must match in full, with a proportionally smaller edit limit. Patterns under
    ``min_chars`` characters are skipped because they would match ordinary text by chance.
    """

    window: int = 80
    edits: int = 7
    q: int = 9
    min_chars: int = 20


class NormalizedTexts(NamedTuple):
    """Lowercased texts with each run of non-alphanumeric characters collapsed to one space."""

    codes: np.ndarray
    offsets: np.ndarray
    original_positions: np.ndarray


class Matches(NamedTuple):
    """The minimum edit distance and overall character span of each matching text-pattern pair."""

    text: np.ndarray
    pattern: np.ndarray
    edits: np.ndarray
    start: np.ndarray
    end: np.ndarray


def fold(texts: Sequence[str]) -> NormalizedTexts:
    """Normalize texts for matching. Every non-empty normalized text ends with a space."""
    codes = np.frombuffer(
        "".join(f"{text} " for text in texts).encode("utf-32-le"), np.int32
    )
    lookup = np.zeros(codes.max(initial=0) + 1, np.uint32)
    lookup[codes] = 1
    alphabet = np.flatnonzero(lookup)
    lookup[alphabet] = [
        ord(c.lower()[0]) if c.isalnum() else _SPACE for c in map(chr, alphabet)
    ]
    codes = lookup.take(codes)
    in_word = codes != _SPACE
    positions = np.flatnonzero(in_word | np.append(False, in_word[:-1]))
    starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
    offsets = np.searchsorted(positions, starts)
    return NormalizedTexts(
        codes[positions], offsets, positions - np.repeat(starts[:-1], np.diff(offsets))
    )


class QGramIndex:
    """A hash index of pattern q-grams. Collisions only produce extra candidates to verify."""

    def __init__(self, patterns: Sequence[str], budget: MatchBudget = MatchBudget()):
        if budget.q * (budget.edits + 1) > budget.window or budget.min_chars < budget.q:
            raise ValueError("with this budget a match need not share any q-gram")
        self.budget = budget
        self.codes, self.offsets, _ = fold(patterns)
        self.lengths = np.maximum(np.diff(self.offsets) - 1, 0)
        self.windows = np.minimum(self.lengths, budget.window)
        scaled_edits = self.windows * budget.edits // budget.window
        self.edits = np.minimum(scaled_edits, self.windows // budget.q - 1)
        self.needed = self.windows + 1 - budget.q * (self.edits + 1)

        counts = np.where(
            self.lengths >= budget.min_chars, self.lengths - budget.q + 1, 0
        )
        self._bits = min(int(counts.sum()).bit_length() + 3, 24)
        pattern_positions = spread(self.offsets[:-1], counts)
        slots = self._slots(self.codes)[pattern_positions]
        order = np.argsort(slots, kind="stable")
        self._places = pattern_positions[order].astype(np.int32)
        self._table = lengths_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._pattern_at = segment_ids(np.diff(self.offsets)).astype(np.int32)

    def search(self, texts: Sequence[str]) -> Matches:
        """Return all matching text-pattern pairs. Spans are positions in the original texts."""
        return search_all([self], texts)

    def alignments(self, normalized: NormalizedTexts) -> np.ndarray:
        """Return one column per matching window: text, pattern, edits, first and last position."""
        slots = self._slots(normalized.codes)
        slot_starts = self._table.take(slots)
        counts = self._table[1:].take(slots) - slot_starts
        hit_positions = np.flatnonzero(counts)
        results = [np.zeros((5, 0), np.int64)]
        for chunk in chunk_slices(counts[hit_positions], _HITS_AT_ONCE):
            lookahead_end = (
                hit_positions[chunk.stop - 1] + self.budget.window + self.budget.edits
            )
            positions = hit_positions[
                chunk.start : np.searchsorted(hit_positions, lookahead_end)
            ]
            pattern_positions = self._places[
                spread(slot_starts[positions], counts[positions])
            ]
            regions = self._filter(
                np.repeat(positions, counts[positions]), pattern_positions, normalized
            )
            for batch in chunk_slices(regions[-1], _ALIGNMENTS_AT_ONCE):
                results.append(self._verify(*regions[:, batch], normalized))
        return np.concatenate(results, axis=1)

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        n_qgrams = max(len(codes) - self.budget.q + 1, 0)
        hashes = np.zeros(n_qgrams, np.uint32)
        for shift in range(self.budget.q):
            hashes += codes[shift : shift + n_qgrams]
            hashes *= _MULTIPLIER
        return (hashes >> (32 - self._bits)).astype(np.intp)

    def _filter(
        self, at: np.ndarray, pattern_positions: np.ndarray, normalized: NormalizedTexts
    ) -> np.ndarray:
        """Find bands with enough hits. Return text, lowest diagonal, first window, window count."""
        step = self.budget.edits + 1
        size = len(self.codes)
        band, band_offset = np.divmod(at - pattern_positions + size + step, step)
        keys = (band * size + pattern_positions) * (2 * step) + band_offset
        # A band is two steps wide, so each hit also lies in the upper half of the previous band.
        keys = np.sort(np.append(keys, keys - size * 2 * step + step))
        # Most hits are spurious, so prefilter on the loosest bound before the per-pattern checks.
        min_hits = int(self.needed[self.lengths >= self.budget.min_chars].min())
        end_keys = keys[min_hits - 1 :]
        first_hit = np.flatnonzero(
            end_keys - keys[: len(end_keys)] < self.budget.window * 2 * step
        )

        flat_index, band_offset = np.divmod(keys[first_hit], 2 * step)
        band, pattern_pos = np.divmod(flat_index, size)
        pattern = self._pattern_at[pattern_pos]
        last_hit = first_hit + self.needed[pattern] - 1
        extent = (
            keys.take(last_hit, mode="clip") // (2 * step) - flat_index + self.budget.q
        )
        min_start = np.maximum(
            pattern_pos + extent - self.windows[pattern], self.offsets[pattern]
        )
        max_start = np.minimum(
            pattern_pos, (self.offsets[:-1] + self.lengths - self.windows)[pattern]
        )
        diagonal = (band - 1) * step - size
        text = (
            np.searchsorted(
                normalized.offsets, pattern_pos + diagonal + band_offset, "right"
            )
            - 1
        )

        is_candidate = (last_hit < len(keys)) & (min_start <= max_start)
        text, diagonal, min_start, max_start = np.stack(
            [text, diagonal, min_start, max_start]
        )[:, is_candidate]
        same_band = (text[1:] == text[:-1]) & (diagonal[1:] == diagonal[:-1])
        min_start[1:] = np.maximum(min_start[1:], (max_start[:-1] + 1) * same_band)
        return np.stack([text, diagonal, min_start, max_start + 1 - min_start])

    def _verify(
        self,
        text: np.ndarray,
        diagonal: np.ndarray,
        min_start: np.ndarray,
        n_windows: np.ndarray,
        normalized: NormalizedTexts,
    ) -> np.ndarray:
        """Align each window in its band. Return text, pattern, edits, first and last position."""
        pattern_pos = spread(min_start, n_windows)
        text = np.repeat(text, n_windows)
        band_start = pattern_pos + np.repeat(diagonal, n_windows)
        pattern = self._pattern_at[pattern_pos]
        window = self.windows[pattern]
        band_width = 2 * (self.budget.edits + 1)
        start = normalized.offsets[text]
        end = normalized.offsets[text + 1] - 1

        row_offsets = np.arange(window.max(initial=0) + band_width)[:, None]
        pattern_codes = self.codes.take(
            pattern_pos + row_offsets[:-band_width], mode="clip"
        )
        text_pos = band_start + row_offsets
        text_codes = normalized.codes.take(text_pos, mode="clip") * (
            (text_pos >= start) & (text_pos < end)
        )
        edits, band_offset = _banded_edit_distance(pattern_codes, text_codes, window)

        last_pos = band_start + window + band_offset - 1
        span = np.clip([last_pos + 1 - window, last_pos], start, end - 1)
        return np.stack([text, pattern, edits, *span])[:, edits <= self.edits[pattern]]


def search_all(indexes: Sequence[QGramIndex], texts: Sequence[str]) -> Matches:
    """Search several indexes of the same patterns and merge the matches per text-pattern pair."""
    normalized = fold(texts)
    alignments = np.concatenate(
        [index.alignments(normalized) for index in indexes], axis=1
    )
    text, pattern, edits, first_pos, last_pos = alignments[
        :, np.lexsort(alignments[1::-1])
    ]
    pair_starts = run_offsets(text, pattern)[:-1]
    return Matches(
        text[pair_starts],
        pattern[pair_starts],
        np.minimum.reduceat(edits, pair_starts),
        normalized.original_positions[np.minimum.reduceat(first_pos, pair_starts)],
        normalized.original_positions[np.maximum.reduceat(last_pos, pair_starts)] + 1,
    )


def _banded_edit_distance(
    pattern_codes: np.ndarray, text_codes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum edit distance and end diagonal for each column's pattern and text.

    The band width is ``len(text_codes) - len(pattern_codes)``. A match may start and end anywhere
    within the band.
    """
    band_width = len(text_codes) - len(pattern_codes)
    costs = np.zeros((band_width, len(lengths)), np.min_scalar_type(len(text_codes)))
    final_costs = costs.copy()
    for row, symbols in enumerate(pattern_codes):
        deletion_costs = costs[1:] + 1
        costs += text_codes[row : row + band_width] != symbols
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for n_inserts in (1 << power for power in range((band_width - 1).bit_length())):
            np.minimum(
                costs[n_inserts:], costs[:-n_inserts] + n_inserts, out=costs[n_inserts:]
            )
        finished_cols = np.flatnonzero(lengths == row + 1)
        final_costs[:, finished_cols] = costs[:, finished_cols]
    return final_costs.min(axis=0), final_costs.argmin(axis=0)
