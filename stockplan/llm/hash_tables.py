"""Corpus-scale lookup tables stored as sorted hash arrays, written by tasks and memory-mapped by workers.

Tables are sharded by 64-bit key modulo the shard count. A bucket directory indexed by the leading bits narrows each
lookup to a few entries, so it touches only a couple of pages and those bits need not be stored. Tables are never
collected to the driver or held on the heap, and workers on the same host share the mapped pages.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from stockplan.llm.array_files import read_arrays
from stockplan.llm.arrays import (
    extended,
    downcast_unsigned,
    counts_to_offsets,
    run_starts,
)

KEYS_PER_BUCKET = 8

Shard = Mapping[str, np.ndarray]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each key."""
    return downcast_unsigned(keys % np.uint64(num_shards))


def build_key_arrays(
    keys: np.ndarray, fingerprint_dtype: type = np.uint64
) -> dict[str, np.ndarray]:
    """Build a shard's bucket directory and fingerprints from its sorted, distinct keys.

    32-bit fingerprints use half the space, with a false positive rate below 1 in 10**8.
    """
    bits = max(1, (len(keys) // KEYS_PER_BUCKET).bit_length() - 1)
    buckets, fingerprints = _split_bucket_and_fingerprint(
        keys, bits, np.dtype(fingerprint_dtype)
    )
    return {
        "directory": downcast_unsigned(
            counts_to_offsets(np.bincount(buckets, minlength=2**bits))
        ),
        "fingerprints": fingerprints,
    }


def build_value_arrays(columns: Sequence[np.ndarray]) -> dict[str, np.ndarray]:
    """Dictionary-encode rows of non-negative integers for ``HashTable.values``: distinct rows and a code per entry."""
    encoded = pa.array(reduce(extended, columns, 0)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.int64)
    unique_idx[codes] = np.arange(len(codes))
    return {
        "codes": downcast_unsigned(codes),
        "rows": np.stack(
            [downcast_unsigned(column[unique_idx]) for column in columns], axis=1
        ),
    }


@dataclass
class HashTable:
    """A handle to a table's shard files, which tasks memory-map lazily."""

    uri: str
    shards: int
    files: Mapping[int, str]
    fetched: bool = False
    _mapped: dict[int, Shard] = field(default_factory=dict, repr=False)

    @classmethod
    def share(
        cls,
        spark: SparkSession,
        uri: str,
        num_shards: int,
        shard_files: Mapping[int, str],
    ) -> HashTable:
        """Make written shards available to executors, distributing them with ``addFile`` unless locally mounted."""
        needs_fetch = bool(shard_files) and not uri.startswith("file:")
        if needs_fetch:
            spark.sparkContext.addFile(uri, recursive=True)
        return cls(uri, num_shards, shard_files, needs_fetch)

    def find(self, keys: np.ndarray) -> Iterator[tuple[Shard, np.ndarray, np.ndarray]]:
        """Yield each searched shard's arrays, the indices of the matched ``keys`` and their positions in the shard."""
        shard_ids = assign_shards(keys, self.shards)
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order]
        for start, stop in pairwise([*run_starts(shard_ids), len(keys)]):
            if (shard_id := int(shard_ids[start])) in self.files:
                shard = self._shard(shard_id)
                key_idx = order[start:stop]
                positions, found = _search(shard, keys[key_idx])
                yield shard, key_idx[found], positions[found]

    def values(self, keys: np.ndarray, num_columns: int) -> np.ndarray:
        """Look up the row of ``num_columns`` integers for each key, returning zeros for missing keys."""
        values = np.zeros((len(keys), num_columns), np.int64)
        for shard, key_idx, positions in self.find(keys):
            values[key_idx] = shard["rows"].take(shard["codes"][positions], axis=0)
        return values

    def _shard(self, shard_id: int) -> Shard:
        if shard_id not in self._mapped:
            uri = (
                Path(SparkFiles.get(posixpath.basename(self.uri))).as_uri()
                if self.fetched
                else self.uri
            )
            self._mapped[shard_id] = read_arrays(uri, self.files[shard_id])
        return self._mapped[shard_id]


def _split_bucket_and_fingerprint(
    keys: np.ndarray, bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = (keys << bits) >> (64 - 8 * dtype.itemsize)
    return (keys >> (64 - bits)).astype(np.int64), fingerprints.astype(dtype)


def _search(shard: Shard, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search within each key's bucket. Return the positions and a match mask."""
    directory = shard["directory"]
    fingerprints = shard["fingerprints"]
    buckets, targets = _split_bucket_and_fingerprint(
        keys, (len(directory) - 1).bit_length() - 1, fingerprints.dtype
    )
    positions = directory[buckets].astype(np.int64)
    ends = directory[buckets + 1].astype(np.int64)
    for power in reversed(range(int((ends - positions).max()).bit_length())):
        probes = positions + (1 << power)
        positions = np.where(
            (probes < ends) & (fingerprints.take(probes, mode="clip") <= targets),
            probes,
            positions,
        )
    return positions, (positions < ends) & (
        fingerprints.take(positions, mode="clip") == targets
    )
