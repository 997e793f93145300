"""The Burrows-Wheeler transform (BWT), LCP array and inverse suffix array of a string collection.

The construction is column-wise (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction
for next-generation sequencing datasets", 2012). Each iteration prepends one symbol to every
string, which adds one suffix per string. The sorted suffixes are never held in memory: an
iteration scans the previous file sequentially, merges in the new rows, and writes the next file.
The same pass computes the insertion positions for the next iteration.

A row is a packed integer: the low byte holds the symbol preceding its suffix, and the high bits
hold the length of the longest common prefix (LCP) with the previous row's suffix.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.task_files import resolve_filesystem

BLOCK_ROWS = 1 << 18
END = -1

_ALPHABET = np.arange(256, dtype=np.uint8)


class SuffixIndex(NamedTuple):
    """All suffixes of a collection in sorted rows, starting with each string's empty suffix.

    ``bwt`` holds the symbol preceding each row's suffix, or ``END`` if the suffix is a whole string.
    ``lcp`` holds the LCP length with the previous row, which never extends past a string's end.
    ``rows`` is the inverse suffix array: it maps each byte offset to the row of its suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    rows: np.ndarray


class _Insertions(NamedTuple):
    """The insertion row of each string's next suffix, and its LCP with the rows above and below."""

    row: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_index(
    data: np.ndarray,
    offsets: np.ndarray,
    scratch_dir: str,
    block_rows: int = BLOCK_ROWS,
) -> SuffixIndex:
    """Index the strings in ``data`` delimited by ``offsets``. Time grows with the longest string."""
    length_order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[length_order]
    lengths = np.diff(offsets)[length_order]
    max_length = int(lengths.max(initial=0))
    # Start shorter strings later so that all finish together, to avoid recopying completed ones.
    active_counts = np.searchsorted(-lengths, -np.arange(max_length + 2), "right")
    row_type = np.min_scalar_type(max_length << 8 | 0x1FF)

    with closing(_SequentialRowFile(scratch_dir, row_type, block_rows)) as row_file:
        insertions = _Insertions(*np.zeros((3, 0), np.int64))
        for column in range(max_length, -1, -1):
            num_active = active_counts[column]
            new_string_ids = np.arange(len(insertions.row), num_active)
            rows = np.concatenate([insertions.row + num_active, new_string_ids])
            string_ids = np.sort(rows << 32 | np.arange(num_active)) & 0xFFFFFFFF
            lcp_above, lcp_below = (
                np.append(lcp, 0 * new_string_ids)[string_ids] for lcp in insertions[1:]
            )
            symbols = data[starts[string_ids] + column - 1] if column else 0
            new_rows = (lcp_above << 8 | symbols).astype(row_type)
            merged = row_file.rewrite(
                _merge_rows(row_file.read(), rows[string_ids], new_rows, lcp_below)
            )
            next_insertions = np.empty((3, num_active), np.int64)
            next_insertions[:, string_ids] = _compute_next_insertions(
                merged, rows[string_ids]
            )
            insertions = _Insertions(*next_insertions)
        packed_rows = np.concatenate([np.zeros(0, row_type), *row_file.read()])

    bwt = (packed_rows & 0xFF).astype(np.int16)
    bwt[rows] = END
    return SuffixIndex(
        bwt, packed_rows >> 8, _suffix_rows(bwt, starts, active_counts, len(data))
    )


def _merge_rows(
    blocks: Iterable[np.ndarray],
    positions: np.ndarray,
    new_rows: np.ndarray,
    lcp_below: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield blocks of existing rows with ``new_rows`` inserted at the ascending ``positions``."""
    successors = positions - np.arange(len(positions))
    is_adjacent = np.diff(successors, append=-1) != 0
    rows_read = rows_inserted = 0
    for block in blocks:
        in_block = slice(
            rows_inserted, np.searchsorted(successors, rows_read + len(block))
        )
        local_positions = positions[in_block] - rows_read - rows_inserted
        merged = np.empty(len(block) + len(local_positions), block.dtype)
        is_existing = np.ones(len(merged), bool)
        is_existing[local_positions] = False
        merged[is_existing] = block
        merged[local_positions] = new_rows[in_block]
        stale_rows = local_positions[is_adjacent[in_block]] + 1
        merged[stale_rows] = (
            lcp_below[in_block][is_adjacent[in_block]] << 8 | merged[stale_rows] & 0xFF
        )
        yield merged
        rows_read = rows_read + len(block)
        rows_inserted = in_block.stop
    if rows_inserted < len(new_rows):
        yield new_rows[rows_inserted:]


def _compute_next_insertions(
    blocks: Iterable[np.ndarray], inserted_rows: np.ndarray
) -> _Insertions:
    """Compute the insertions for prepending a symbol to each suffix in the sorted ``inserted_rows``.

    The new row is the symbol's rank among all symbols (LF mapping). Its neighbours come from the
    nearest rows with the same symbol, and its LCP with each is the minimum LCP in between plus one.
    """
    rank, lcp_above, lcp_below, inserted_symbols = np.zeros(
        (4, len(inserted_rows)), np.int64
    )
    symbol_counts = np.zeros(len(_ALPHABET), np.int64)
    # Only each symbol's last row is needed from earlier blocks, so prepend those to the next block.
    carryover = np.zeros(0, np.uint16)
    pending_rows = pending_ids = np.zeros(0, np.int64)
    rows_read = 0
    for block in blocks:
        low, high = np.searchsorted(inserted_rows, (rows_read, rows_read + len(block)))
        ids = np.append(pending_ids, np.arange(low, high))
        rows = np.append(
            pending_rows, inserted_rows[low:high] + (len(carryover) - rows_read)
        )
        rows_read += len(block)
        symbol_counts[carryover & 0xFF] -= 1
        packed = np.concatenate([carryover, block, block[:1]])
        lcp = packed >> 8

        run_starts, run_lengths, bounds, query_runs = _runs_by_symbol(
            packed[:-1].astype(np.uint8), rows
        )
        symbol = packed[rows] & 0xFF
        offsets = lengths_to_offsets(run_lengths)
        inserted_symbols[ids], rank[ids] = (
            symbol,
            offsets[query_runs] + (symbol_counts - offsets[bounds[:-1]])[symbol],
        )
        symbol_counts += np.diff(offsets[bounds])

        has_above = query_runs > bounds[symbol]
        has_below = query_runs + 1 < bounds[1:][symbol]
        prev_runs = query_runs - has_above
        endpoints = [
            run_starts[prev_runs] + run_lengths[prev_runs] - 1,
            rows,
            run_starts[query_runs + has_below],
        ]
        # Use reverse row order so that reduceat does not also scan the gaps between ranges.
        range_bounds = np.stack(endpoints, axis=1)[::-1].ravel() + 1
        extended_lcp = np.minimum.reduceat(lcp, range_bounds) + 1
        lcp_above[ids] += extended_lcp[-3::-3] * has_above
        lcp_below[ids] = extended_lcp[-2::-3] * has_below

        last_runs = bounds[1:][np.diff(bounds) > 0] - 1
        last_rows = np.sort(run_starts[last_runs] + run_lengths[last_runs] - 1)
        carryover = (
            np.minimum.reduceat(lcp, np.append(0, last_rows + 1))[:-1] << 8
            | packed[last_rows] & 0xFF
        )
        pending_rows = np.searchsorted(last_rows, rows[~has_below])
        pending_ids = ids[~has_below]
    return _Insertions(
        rank + lengths_to_offsets(symbol_counts)[inserted_symbols], lcp_above, lcp_below
    )


def _runs_by_symbol(
    symbols: np.ndarray, query_rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run-length encode ``symbols`` and sort the runs, since a BWT has far fewer runs than rows.

    Return each run's start and length, the offsets of each symbol's runs, and the run indices of
    the ascending ``query_rows``, which each get their own run. A stable byte sort takes linear time.
    """
    is_query, is_boundary = np.zeros((2, len(symbols) + 1), bool)
    np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
    is_query[query_rows] = is_boundary[query_rows] = is_boundary[query_rows + 1] = (
        is_boundary[[0, -1]]
    ) = True
    run_bounds = np.flatnonzero(is_boundary)
    run_symbols = symbols.take(run_bounds[:-1])
    order = run_symbols.argsort(kind="stable")
    run_starts = run_bounds.take(order)
    symbol_bounds = np.append(
        run_symbols.searchsorted(_ALPHABET, sorter=order), len(order)
    )
    query_runs = np.empty(len(query_rows), np.int64)
    query_runs[symbols[query_rows].argsort(kind="stable")] = np.flatnonzero(
        is_query.take(run_starts)
    )
    return (
        run_starts,
        run_bounds[1:].take(order) - run_starts,
        symbol_bounds,
        query_runs,
    )


def _suffix_rows(
    bwt: np.ndarray, starts: np.ndarray, active_counts: np.ndarray, size: int
) -> np.ndarray:
    """Build the inverse suffix array by following the LF mapping from each empty suffix."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    suffix_rows = np.empty(size, np.int32)
    rows = np.arange(len(starts))
    for column in range(len(active_counts) - 2, 0, -1):
        num_active = active_counts[column]
        rows[:num_active] = lf_mapping[rows[:num_active]]
        suffix_rows[starts[:num_active] + column - 1] = rows[:num_active]
    return suffix_rows


class _SequentialRowFile:
    """A scratch file of packed rows that is only read and written sequentially."""

    def __init__(self, scratch_dir: str, row_type: np.dtype, block_rows: int):
        self._files, root = resolve_filesystem(scratch_dir)
        self._folder = f"{root}/{uuid.uuid4().hex}"
        self._files.create_dir(self._folder)
        self._row_type = row_type
        self._block_rows = block_rows
        self._version = 0
        self._files.open_output_stream(self._path(0)).close()

    def read(self) -> Iterator[np.ndarray]:
        with self._files.open_input_stream(self._path(self._version)) as file:
            while block := file.read(self._block_rows * self._row_type.itemsize):
                yield np.frombuffer(block, self._row_type)

    def rewrite(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Write and yield each block, replacing the current file once ``blocks`` is exhausted."""
        with self._files.open_output_stream(self._path(self._version + 1)) as file:
            for block in blocks:
                file.write(block)
                yield block
        self._files.delete_file(self._path(self._version))
        self._version += 1

    def close(self) -> None:
        self._files.delete_dir(self._folder)

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version}"
