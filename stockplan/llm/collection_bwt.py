"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection, built by column.

Implements the algorithm of Bauer, Cox and Rosone, extended to the LCP array by Cox, Garofalo, Rosone and
Sciortino. Each round inserts one suffix per string, one symbol longer than in the previous round. It sequentially
reads the previous round's file and writes a new one, computing the next insertion positions in the same pass.

Suffixes with different first symbols have no common prefix, so the file is partitioned into blocks by first
symbol. Only one block and the symbol counts of the preceding blocks are held in memory at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from stockplan.llm.arrays import counts_to_offsets, run_starts
from stockplan.task_files import resolve_filesystem

# Byte b maps to symbol b + 1. UTF-8 never uses byte 255, so this frees 0 for the end-of-string sentinel.
END = 0
SYMBOLS = 256
BLOCK_SUFFIXES = 2**18


@contextmanager
def round_folder(parent_uri: str) -> Iterator[tuple[fs.FileSystem, str]]:
    """Create a temporary directory for one task's per-round files and delete it on exit."""
    filesystem, parent_dir = resolve_filesystem(parent_uri)
    temp_dir = f"{parent_dir}/rounds-{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)
    try:
        yield filesystem, temp_dir
    finally:
        filesystem.delete_dir(temp_dir)


class _Suffixes(NamedTuple):
    """The sorted suffixes of one round, each ranked among the suffixes with the same first symbol."""

    strings: np.ndarray
    first_symbols: np.ndarray
    ranks: np.ndarray
    shared_before: np.ndarray
    shared_after: np.ndarray


class CollectionBwt:
    """BWT and LCP array of a collection of UTF-8 strings, with LCP values capped at ``max_lcp`` bytes."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        max_lcp: int,
        filesystem: fs.FileSystem,
        temp_dir: str,
    ):
        self._symbols = np.append(data + np.uint8(1), np.uint8(END))
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        self._depth = max_lcp
        self._lcp_type = np.min_scalar_type(max_lcp + 1)
        self._files, self._folder = filesystem, temp_dir

        final_starts = counts_to_offsets(np.bincount(self._symbols, minlength=SYMBOLS))[
            :-1
        ]
        self._block_symbols = np.append(
            run_starts(final_starts // BLOCK_SUFFIXES), SYMBOLS
        )
        self._block_counts = np.zeros((len(self._block_symbols) - 1, SYMBOLS), np.int64)
        self._long_suffixes: list[tuple[np.ndarray, np.ndarray]] = []
        self._build()

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the BWT and the LCP array, which compares each suffix with its predecessor in sorted order."""
        with self._files.open_input_stream(self._path(0)) as file:
            bwt, lcp = zip(
                *(
                    self._read_block(file, size)
                    for size in self._block_counts.sum(axis=1)
                )
            )
        return np.concatenate(bwt), np.concatenate(lcp)

    def repeats(self) -> np.ndarray:
        """Return a (string, column) boolean mask marking the starts of repeated ``max_lcp``-byte substrings."""
        is_repeated = self.arrays()[1] >= self._depth
        is_repeated[:-1] |= is_repeated[1:].copy()
        mask = np.zeros((len(self._lengths), len(self._long_suffixes)), bool)
        # Undoing the insertions recovers each suffix's string and column, which avoids maintaining a suffix array.
        for column, (string_ids, positions) in enumerate(reversed(self._long_suffixes)):
            mask[string_ids, column] = is_repeated[positions]
            is_repeated = np.delete(is_repeated, positions)
        return mask

    def _build(self) -> None:
        max_length = int(self._lengths.max(initial=0))
        self._files.open_output_stream(self._path(max_length + 1)).close()
        suffixes = self._empty_suffixes(np.arange(0), 0)
        for column in range(max_length, -1, -1):
            empty_suffixes = self._empty_suffixes(
                np.flatnonzero(self._lengths == column), len(suffixes.strings)
            )
            suffixes = self._round(
                column, _Suffixes(*map(np.concatenate, zip(empty_suffixes, suffixes)))
            )
            self._files.delete_file(self._path(column + 1))

    def _empty_suffixes(self, string_ids: np.ndarray, start_rank: int) -> _Suffixes:
        zeros = np.zeros(len(string_ids), self._lcp_type)
        sentinels = np.full(len(string_ids), END, np.uint8)
        return _Suffixes(
            string_ids.astype(np.int32),
            sentinels,
            start_rank + np.arange(len(string_ids)),
            zeros,
            zeros,
        )

    def _round(self, column: int, new: _Suffixes) -> _Suffixes:
        """Insert the suffixes that start at ``column``, and return those that start one byte earlier."""
        bucket_sizes = self._block_counts.sum(axis=0)
        bucket_sizes[END] = len(new.strings)
        symbol_starts = counts_to_offsets(bucket_sizes)
        positions = symbol_starts[new.first_symbols] + new.ranks
        if column + self._depth <= self._lengths.max(initial=0):
            self._long_suffixes.append((new.strings, positions.astype(np.int32)))

        symbols = self._symbols[self._starts[new.strings] + column - 1] * np.uint8(
            column > 0
        )
        ranks, prev_lcp, next_lcp = (
            np.empty_like(positions),
            np.empty_like(new.shared_before),
            np.empty_like(new.shared_after),
        )
        cumulative_counts = np.zeros(SYMBOLS, np.int64)
        with (
            self._files.open_input_stream(self._path(column + 1)) as source,
            self._files.open_output_stream(self._path(column)) as target,
        ):
            for counts, (low, high) in zip(
                self._block_counts, pairwise(symbol_starts[self._block_symbols])
            ):
                span = slice(*np.searchsorted(positions, [low, high]))
                rows = positions[span] - low
                is_old = np.ones(high - low, bool)
                is_old[rows] = False
                bwt, lcp = np.empty(high - low, np.uint8), np.zeros(
                    high - low + 1, self._lcp_type
                )
                bwt[is_old], lcp[:-1][is_old] = self._read_block(
                    source, high - low - len(rows)
                )
                bwt[rows], lcp[rows + 1], lcp[rows] = (
                    symbols[span],
                    new.shared_after[span],
                    new.shared_before[span],
                )
                target.write(bwt)
                target.write(lcp[:-1])

                counts += np.bincount(symbols[span], minlength=SYMBOLS)
                ranks[span], prev_lcp[span], next_lcp[span] = (
                    _same_symbol_ranks_and_lcps(bwt, lcp, is_old, rows, counts)
                )
                ranks[span] += cumulative_counts[symbols[span]]
                cumulative_counts += counts

        prev_lcp = np.minimum(prev_lcp + 1, self._depth) * (ranks > 0)
        next_lcp = np.minimum(next_lcp + 1, self._depth) * (
            ranks < cumulative_counts[symbols] - 1
        )
        order = np.argsort(symbols, kind="stable")
        return _Suffixes(
            *(
                array[order]
                for array in (new.strings, symbols, ranks, prev_lcp, next_lcp)
            )
        )

    def _read_block(self, file, size: int) -> tuple[np.ndarray, np.ndarray]:
        block = np.empty(size * (1 + self._lcp_type.itemsize), np.uint8)
        if file.readinto(block) != len(block):
            raise OSError(f"A round file in {self._folder} is cut short")
        return block[:size], block[size:].view(self._lcp_type)

    def _path(self, column: int) -> str:
        return f"{self._folder}/column-{column}"


def _same_symbol_ranks_and_lcps(
    bwt: np.ndarray,
    lcp: np.ndarray,
    is_old: np.ndarray,
    rows: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each new row's symbol rank within the block and its LCP with the previous and next same-symbol rows."""
    symbols = bwt[rows]
    by_symbol = np.argsort(bwt, kind="stable")
    sorted_positions = np.empty_like(rows)
    sorted_positions[np.argsort(symbols, kind="stable")] = np.flatnonzero(
        ~is_old.take(by_symbol)
    )
    ranks = sorted_positions - counts_to_offsets(counts)[symbols]
    has_prev = ranks > 0
    has_next = ranks < counts[symbols] - 1
    bounds = np.stack(
        [
            by_symbol[sorted_positions - has_prev],
            rows,
            by_symbol[sorted_positions + has_next],
        ],
        axis=1,
    )
    min_lcp = np.minimum.reduceat(lcp, bounds.ravel() + 1)
    return ranks, min_lcp[0::3] * has_prev, min_lcp[1::3] * has_next
