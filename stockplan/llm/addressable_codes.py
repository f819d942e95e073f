"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into bytes. Level 0 stores the least significant byte of every value, level 1 the next byte of
values that need one, and so on. A per-level continuation bitmap marks values with more bytes. A value's position
in the next level is the number of set bits before it, which a rank directory provides in constant time. Values
are first remapped to their frequency rank so that most fit in level 0.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import numpy as np

from stockplan.llm.arrays import downcast_unsigned, counts_to_offsets

# The rank directory stores an absolute rank per superblock and a 16-bit relative rank per 64-bit word.
SUPERBLOCK_WORDS = 1024


def encode(token_ids: np.ndarray) -> dict[str, np.ndarray]:
    """Encode token ids as directly addressable codes and return the backing arrays."""
    frequencies = np.bincount(token_ids)
    by_frequency = np.argsort(-frequencies, kind="stable")
    arrays = {
        "symbols": downcast_unsigned(by_frequency[: np.count_nonzero(frequencies)])
    }
    codes = np.argsort(by_frequency).astype(np.uint32)[token_ids]
    for level in count():
        arrays[f"chunks{level}"] = codes.astype(np.uint8)
        has_next_byte = codes > 0xFF
        if not has_next_byte.any():
            return arrays
        bitmap = np.packbits(
            np.pad(has_next_byte, (0, 64 - len(codes) % 64)), bitorder="little"
        ).view("<u8")
        abs_ranks = counts_to_offsets(np.bitwise_count(bitmap))[:-1]
        superblocks = abs_ranks[::SUPERBLOCK_WORDS]
        rel_ranks = (
            abs_ranks - np.repeat(superblocks, SUPERBLOCK_WORDS)[: len(abs_ranks)]
        )
        arrays |= {
            f"bitmap{level}": bitmap,
            f"superblocks{level}": superblocks,
            f"ranks{level}": rel_ranks.astype("<u2"),
        }
        codes = codes[has_next_byte] >> 8


class AddressableCodes:
    """Random-access decoder for the output of ``encode`` that reads only the data each lookup needs."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = arrays

    def __len__(self) -> int:
        return len(self._arrays["chunks0"])

    def take(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at the given positions, in constant time per value."""
        return self._arrays["symbols"][
            self._codes_at(0, np.asarray(positions, np.int64))
        ]

    def between(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in ``[start, stop)``, which are stored contiguously at every level."""
        return self._arrays["symbols"][self._codes_between(0, start, stop)]

    def _codes_at(self, level: int, positions: np.ndarray) -> np.ndarray:
        codes = self._arrays[f"chunks{level}"][positions].astype(np.uint32)
        if (bitmap := self._arrays.get(f"bitmap{level}")) is not None:
            continued_idx = np.flatnonzero(
                bitmap[positions // 64] >> (positions % 64).astype(np.uint64) & 1
            )
            codes[continued_idx] |= (
                self._codes_at(level + 1, self._rank(level, positions[continued_idx]))
                << 8
            )
        return codes

    def _codes_between(self, level: int, start: int, stop: int) -> np.ndarray:
        codes = self._arrays[f"chunks{level}"][start:stop].astype(np.uint32)
        if (bitmap := self._arrays.get(f"bitmap{level}")) is not None:
            bits = np.unpackbits(
                bitmap.view(np.uint8)[start // 8 : stop // 8 + 1], bitorder="little"
            ).view(bool)
            continued_idx = np.flatnonzero(bits[start % 8 :][: len(codes)])
            codes[continued_idx] |= (
                self._codes_between(
                    level + 1, *self._rank(level, np.array([start, stop]))
                )
                << 8
            )
        return codes

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Count the continuation bits set before each position."""
        bitmap, superblocks, rel_ranks = (
            self._arrays[f"{name}{level}"]
            for name in ("bitmap", "superblocks", "ranks")
        )
        word_idx = positions // 64
        lower_bits = bitmap[word_idx] & (
            (np.uint64(1) << (positions % 64).astype(np.uint64)) - np.uint64(1)
        )
        return (
            superblocks[word_idx // SUPERBLOCK_WORDS]
            + rel_ranks[word_idx]
            + np.bitwise_count(lower_bits)
        )
