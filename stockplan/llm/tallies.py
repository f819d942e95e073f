"""N-gram counts with map-side aggregation and compact serialization for the shuffle.

Most n-grams occur once, so shuffling one row per n-gram would move several times the size of the corpus. Instead,
each task emits per-shard packets whose columns are sorted, split into byte planes and compressed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import zstandard

from stockplan.llm.arrays import extended, downcast_unsigned, run_starts
from stockplan.llm.hash_tables import assign_shards

MAX_BUFFERED_ROWS = 1_500_000


@dataclass(frozen=True)
class NgramCounts:
    """A batch of n-grams as unsigned integer columns: one per word position, plus any number of count columns."""

    words: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.words[0])

    def keys(self) -> np.ndarray:
        """Return the hash of each n-gram."""
        return reduce(extended, self.words, 0)

    def take(self, rows: np.ndarray | slice) -> NgramCounts:
        return NgramCounts(
            [column[rows] for column in self.words],
            [column[rows] for column in self.counts],
        )

    def packed(self) -> bytes:
        columns = [downcast_unsigned(column) for column in (*self.words, *self.counts)]
        header = bytes(
            [len(self.words), len(columns), *(column.itemsize for column in columns)]
        )
        planes = b"".join(
            column.view(np.uint8).reshape(len(self), -1).T.tobytes()
            for column in columns
        )
        stream = zstandard.ZstdCompressor(level=1).compressobj(len(planes))
        # Flush one block per byte plane so each plane is entropy-coded separately.
        blocks = (
            stream.compress(planes[start : start + len(self)])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for start in range(0, len(planes), len(self))
        )
        return b"".join([header, *blocks, stream.flush()])

    @classmethod
    def unpacked(cls, packet: bytes) -> NgramCounts:
        ngram_order = packet[0]
        widths = list(packet[2 : 2 + packet[1]])
        planes = np.frombuffer(
            zstandard.decompress(packet[2 + len(widths) :]), np.uint8
        ).reshape(sum(widths), -1)
        columns = [
            part.T.flatten().view(f"<u{len(part)}")
            for part in np.split(planes, np.cumsum(widths)[:-1])
        ]
        return cls(columns[:ngram_order], columns[ngram_order:])


def merge_counts(batches: Sequence[NgramCounts]) -> NgramCounts:
    """Sum the counts across batches, returning one row per n-gram, sorted by hash key."""
    combined = NgramCounts(
        [np.concatenate(parts) for parts in zip(*(batch.words for batch in batches))],
        [np.concatenate(parts) for parts in zip(*(batch.counts for batch in batches))],
    )
    keys = combined.keys()
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    counts = [
        downcast_unsigned(np.add.reduceat(column[order], starts, dtype=np.uint64))
        for column in combined.counts
    ]
    return NgramCounts([column[order[starts]] for column in combined.words], counts)


def to_shard_packets(
    batches: Iterable[NgramCounts], num_shards: int
) -> Iterator[tuple[int, bytes]]:
    """Aggregate a bounded number of rows at a time, partition them by shard and yield ``(shard, packet)`` pairs."""
    for buffer in _buffer_counts(batches):
        merged = merge_counts(buffer)
        shard_ids = assign_shards(merged.keys(), num_shards)
        order = np.argsort(
            shard_ids.astype(np.uint64) << 32 | merged.words[0].astype(np.uint32)
        )
        for start, stop in pairwise([*run_starts(shard_ids[order]), len(order)]):
            yield int(shard_ids[order[start]]), merged.take(order[start:stop]).packed()


def merge_packets(packets: Iterable[bytes]) -> NgramCounts | None:
    """Sum the counts in one shard's packets. Memory use scales with distinct n-grams rather than input rows."""
    total = None
    for buffer in _buffer_counts(map(NgramCounts.unpacked, packets)):
        total = merge_counts([total, *buffer] if total else buffer)
    return total


def _buffer_counts(batches: Iterable[NgramCounts]) -> Iterator[list[NgramCounts]]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= MAX_BUFFERED_ROWS:
            yield buffer
            buffer, num_rows = [], 0
    if num_rows:
        yield buffer
