"""Vectorized helpers for a task's Arrow batches: chunking, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEBIBYTE = 2**20
# Per-row overhead added to the text size, so that large batches of empty texts are also split.
ROW_BYTES = 64

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEBIBYTE
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with about ``max_bytes`` of ``text`` each, splitting only at row boundaries."""
    for batch in batches:
        starts = counts_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )[:-1]
        for start, stop in pairwise([*run_starts(starts // max_bytes), len(batch)]):
            yield batch.slice(start, stop - start)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, along with their offsets."""
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, strings.offset + len(strings) + 1
    )
    offsets = offsets[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build an Arrow array of ``data_type`` (binary by default). Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type or pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def padded(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a constant prefix and suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(literal, texts.type) for literal in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    hashes = values ^ (values >> 30)
    hashes *= HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


def extended(hashes: np.ndarray | int, items: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more item. The hash of an empty sequence is 0."""
    return mix_hash64(items.astype(np.uint64, copy=False) + GOLDEN_RATIO_64 + hashes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including the end offset, with zero padding."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    windows = sliding_uint64(data)
    hashes = mix_hash64(windows[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    remaining = np.repeat(sizes[long_idx], tail_counts) - tail_offsets
    tails = (
        windows[np.repeat(starts[long_idx], tail_counts) + tail_offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        extended(mix_hash64(tails), tail_offsets), counts_to_offsets(tail_counts)[:-1]
    )
    return extended(hashes, sizes)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, after lowercasing A-Z and splitting on ASCII whitespace."""
    data, offsets = to_byte_buffer(padded(pc.ascii_lower(texts), "", " "))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return hash_spans(data, starts, stops - starts), np.searchsorted(starts, offsets)
