"""Exact substring deduplication by suffix sorting (Lee et al., 2021), run over many small collections.

A window is a substring of ``min_bytes`` bytes. Its anchor is its minimizer: the fixed-length substring whose prefix
has the lowest hash. Equal windows have equal anchors, so texts are split into overlapping segments, one per run of
windows with the same anchor. Shuffling by anchor co-locates all occurrences of a window, so no duplicate is missed.

At first, only hashes are shuffled. A segment with a unique anchor contains no duplicate, and identical segments
are reduced to one row with a count. The rest are extracted and grouped into collections, for which
``collection_bwt`` builds the Burrows-Wheeler transform and longest common prefixes. Segments are short, especially
once the anchor is replaced by a short tag, so they need few rounds regardless of text length. If a skewed anchor
has too many distinct segments for one task, its windows are partitioned by their own digests instead.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from stockplan.filesystem import Folder
from stockplan.llm.arrays import (
    GOLDEN_RATIO_64,
    MEBIBYTE,
    chunks,
    sliding_uint64,
    to_byte_buffer,
    concat_ranges,
    run_starts,
)
from stockplan.llm.collection_bwt import CollectionBwt, round_folder
from stockplan.llm.documents import row_key, shuffle_partitions, sanitized_text
from stockplan.operators.keyed import lookup_join
from stockplan.session import stage

MIN_BYTES = 200
COLLECTION_SEGMENTS = 20_000

# Two hashes identify the content of a segment.
SEGMENT_KEYS = ["anchor", "digest"]
# Segment rows are numerous, so they store the two fields of the source row key as flat columns.
ROW_KEY_EXPR = "struct(doc_id, content) AS key"
# This byte never occurs in UTF-8, so a tag can only match another tag.
TAG_MARK = b"\xfe"

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    collection_segments: int = COLLECTION_SEGMENTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    For each row, return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``(start, stop)`` byte offsets,
    and the ``kept`` bytes, which may end mid-character. All occurrences are removed, including those within one
    text and in duplicate rows. Matches never cross texts, and null text is treated as empty. BWT round files are
    written to ``work_dir``, which defaults to each executor's local temporary directory because there are many
    of them and each is read only by the task that wrote it.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    spark = docs.sparkSession
    texts = docs.select(row_key(), sanitized_text())
    worker = _SubstringDedupWorker(
        min_bytes,
        collection_segments,
        Folder(spark, work_dir).uri if work_dir else None,
    )

    candidates = _find_shared_anchor_segments(texts, worker)
    uniform = candidates.filter("is_uniform").selectExpr(
        "doc_id", "content", "offset", "0 AS start", "size AS stop"
    )
    mixed = candidates.filter("NOT is_uniform")
    matches = uniform.union(
        mixed.join(_find_duplicate_spans(mixed, texts, worker), SEGMENT_KEYS).select(
            uniform.columns
        )
    )
    # Pack start and stop into one bigint, which is much faster to collect and sort than a struct.
    spans = F.expr(
        "sort_array(collect_set(shiftleft(bigint(offset + start), 32) + offset + stop)) AS spans"
    )
    spans = stage(
        matches.groupBy("doc_id", "content")
        .agg(spans)
        .selectExpr(ROW_KEY_EXPR, "spans")
    )

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: int, stop: int>>, kept binary"
    return (
        texts.join(spans, "key", "left")
        .select("key.doc_id", "text", "spans")
        .mapInArrow(_remove_spans, schema)
    )


def _find_shared_anchor_segments(
    texts: DataFrame, worker: _SubstringDedupWorker
) -> DataFrame:
    """Return segments whose anchor is not unique. ``is_uniform`` flags anchors whose segments are all identical."""
    schema = "doc_id bigint, content bigint, offset int, size int, anchor_offset int, anchor bigint, digest bigint"
    segments = texts.mapInArrow(worker.places, schema)
    is_uniform = (F.min("digest") == F.max("digest")).alias("is_uniform")
    shared = (
        segments.groupBy("anchor")
        .agg(F.count("*").alias("count"), is_uniform)
        .filter("count > 1")
        .drop("count")
    )
    return stage(segments.join(stage(shared), "anchor"))


def _find_duplicate_spans(
    candidates: DataFrame, texts: DataFrame, worker: _SubstringDedupWorker
) -> DataFrame:
    """Return ``(anchor, digest, start, stop)`` for the duplicate spans of each distinct segment in ``candidates``."""
    example = F.min(
        F.struct("doc_id", "content", "offset", "size", "anchor_offset")
    ).alias("example")
    distinct = stage(
        candidates.groupBy(SEGMENT_KEYS).agg(F.count("*").alias("copies"), example)
    )
    full_spans = distinct.filter("copies > 1").selectExpr(
        *SEGMENT_KEYS, "0 AS start", "example.size AS stop"
    )

    anchor_stats = distinct.groupBy("anchor").agg(
        F.count("*").alias("rivals"), F.min("copies").alias("rarest")
    )
    unresolved = lookup_join(
        distinct, anchor_stats.filter("rivals > 1 AND rarest = 1"), ["anchor"], "inner"
    )
    segments = _fetch_segment_bytes(
        unresolved.select("example.*", *SEGMENT_KEYS, "copies", "rivals"), texts
    )

    is_skewed = F.col("rivals") > worker.collection_segments
    collections = segments.filter(~is_skewed).select(
        *SEGMENT_KEYS, "anchor_offset", "bytes"
    )
    collections = collections.repartition(
        shuffle_partitions(texts.sparkSession), "anchor"
    )
    bwt_spans = collections.sortWithinPartitions("anchor").mapInArrow(
        worker.repeats, full_spans.schema.toNullable()
    )
    return full_spans.union(bwt_spans).union(
        _find_duplicate_windows(segments.filter(is_skewed), worker.min_bytes)
    )


def _fetch_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each segment's source row key with its ``bytes``. Each text is fetched once for all its segments."""
    fields = segments.drop("doc_id", "content")
    by_doc = segments.groupBy("doc_id", "content").agg(
        F.collect_list(F.struct(*fields.columns)).alias("segments")
    )
    by_doc = stage(by_doc.selectExpr(ROW_KEY_EXPR, "segments"))
    sources = (
        texts.join(by_doc, "key").dropDuplicates(["key"]).select("text", "segments")
    )
    return stage(
        sources.mapInArrow(
            _extract_segments, fields.schema.toNullable().add("bytes", "binary")
        )
    )


def _find_duplicate_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    windows = segments.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.length("bytes") - min_bytes))
    )
    digest = F.sha2(F.substring("bytes", F.col("start") + 1, min_bytes), 256)
    windows = windows.withColumn("window", F.unhex(F.substring(digest, 1, 32)))
    duplicates = (
        windows.groupBy("window")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 1")
        .select("window")
    )
    # A segment with multiple copies is removed in full, so its windows would only fan out across its occurrences.
    matches = lookup_join(
        windows.filter("copies = 1"), duplicates, ["window"], "left_semi"
    )
    return matches.select(
        *SEGMENT_KEYS, "start", (F.col("start") + min_bytes).alias("stop")
    )


@dataclass(frozen=True)
class _SubstringDedupWorker:
    """Executor-side ``mapInArrow`` functions that segment texts and find duplicate spans."""

    min_bytes: int
    collection_segments: int
    folder_uri: str | None

    @property
    def anchor_bytes(self) -> int:
        """Anchor length in bytes. Longer anchors produce more segments to shuffle, but shorter ones to sort."""
        return self.min_bytes * 3 // 5

    def places(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the position and hash of each segment and of its anchor."""
        for chunk in chunks(batches, MEBIBYTE // 8):
            data, offsets = to_byte_buffer(chunk["text"])
            minimizers = _minimizer_positions(
                data, self.min_bytes - self.anchor_bytes + 1
            )
            tail_sizes = np.minimum(np.diff(offsets), self.min_bytes - 1)
            minimizers[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = -1
            starts = run_starts(minimizers)
            window_counts = np.diff(starts, append=len(data))
            is_segment = minimizers[starts] >= 0
            starts = starts[is_segment]
            sizes = window_counts[is_segment] + self.min_bytes - 1
            rows = np.searchsorted(offsets, starts, side="right") - 1
            anchor_starts = minimizers[starts]
            yield pa.record_batch(
                {
                    "doc_id": chunk["key"].field("doc_id").take(rows),
                    "content": chunk["key"].field("content").take(rows),
                    "offset": (starts - offsets[rows]).astype(np.int32),
                    "size": sizes.astype(np.int32),
                    "anchor_offset": (anchor_starts - starts).astype(np.int32),
                    "anchor": _hash_byte_slices(
                        data, anchor_starts, anchor_starts + self.anchor_bytes
                    ),
                    "digest": _hash_byte_slices(data, starts, starts + sizes),
                }
            )

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the span covered by each run of duplicate windows. Input segments must be sorted by anchor."""
        for collection in self._collections(batches):
            strings, window_bytes = self._tagged(collection)
            with round_folder(
                self.folder_uri or Path(tempfile.gettempdir()).as_uri()
            ) as temp_location:
                is_duplicate = CollectionBwt(
                    *to_byte_buffer(strings), window_bytes, *temp_location
                ).repeats()
            rows, columns = np.nonzero(
                np.diff(is_duplicate, axis=1, prepend=False, append=False)
            )
            starts = columns[0::2].astype(np.int32)
            stops = (columns[1::2] + self.min_bytes - 1).astype(np.int32)
            segment_keys = collection.select(SEGMENT_KEYS).take(rows[0::2])
            yield pa.record_batch(
                [*segment_keys.columns, starts, stops], [*SEGMENT_KEYS, "start", "stop"]
            )

    def _tagged(self, collection: pa.RecordBatch) -> tuple[pa.Array, int]:
        """Replace each anchor with a short id tag. Return the tagged segments and the resulting window length."""
        anchor_ids = collection["anchor"].dictionary_encode().indices
        id_width = len(str(len(collection)))
        columns = (
            column.to_pylist()
            for column in (collection["bytes"], collection["anchor_offset"], anchor_ids)
        )
        strings = [
            b"%b%b%0*d%b"
            % (
                content[:offset],
                TAG_MARK,
                id_width,
                anchor_id,
                content[offset + self.anchor_bytes :],
            )
            for content, offset, anchor_id in zip(*columns)
        ]
        return (
            pa.array(strings),
            self.min_bytes - self.anchor_bytes + len(TAG_MARK) + id_width,
        )

    def _collections(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of fewer than ``2 * collection_segments`` segments, never splitting an anchor's segments."""
        buffer = None
        for batch in batches:
            buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
            while (group_starts := run_starts(buffer["anchor"].to_numpy()))[
                -1
            ] >= self.collection_segments:
                split_index = group_starts[
                    np.searchsorted(group_starts, self.collection_segments)
                ]
                yield buffer.slice(0, split_index)
                buffer = buffer.slice(split_index)
        if buffer is not None:
            yield buffer


def _minimizer_positions(data: np.ndarray, width: int) -> np.ndarray:
    """For each sliding window of ``width`` positions, return the leftmost position with the lowest 8-byte hash."""
    minima = sliding_uint64(data)[:-1] * GOLDEN_RATIO_64
    # Store the position in the low 32 bits of its hash, so the minimum also gives the argmin.
    minima.view("<u4")[0::2] = np.arange(len(data), dtype=np.uint32)
    scratch, covered = minima.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        np.minimum(minima[:-step], minima[step:], out=scratch[:-step])
        minima, scratch, covered = scratch, minima, covered + step
    return minima.astype(np.int32)


def _iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    return map(data.tobytes().__getitem__, map(slice, starts.tolist(), stops.tolist()))


def _hash_byte_slices(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, _iter_byte_slices(data, starts, stops)),
        np.uint64,
        len(starts),
    ).view(np.int64)


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        data, offsets = to_byte_buffer(chunk["text"])
        segments = pa.RecordBatch.from_struct_array(chunk["segments"].flatten())
        starts = (
            np.repeat(offsets[:-1], chunk["segments"].value_lengths())
            + segments["offset"].to_numpy()
        )
        yield segments.append_column(
            "bytes",
            pa.array(
                _iter_byte_slices(data, starts, starts + segments["size"].to_numpy())
            ),
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, 4 * MEBIBYTE):
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        sizes = [len(text) for text in texts]
        removed = [[] for _ in texts]
        for row in np.flatnonzero(chunk["spans"].is_valid()):
            starts, stops = np.divmod(chunk["spans"][row].values.to_numpy(), 2**32)
            max_stops = np.maximum.accumulate(stops)
            gaps = np.flatnonzero(starts[1:] > max_stops[:-1])
            starts, stops = (
                starts[[0, *gaps + 1]].tolist(),
                max_stops[[*gaps, -1]].tolist(),
            )
            removed[row] = list(zip(starts, stops))
            texts[row] = b"".join(
                texts[row][start:stop]
                for start, stop in zip([0, *stops], [*starts, None])
            )
        columns = {
            "doc_id": chunk["doc_id"],
            "n_bytes": sizes,
            "spans": pa.array(removed, SPANS_TYPE),
            "kept": texts,
        }
        yield pa.record_batch(columns)
