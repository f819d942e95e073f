"""SentencePiece encoding and decoding, with the segmentation lattice built from DataFrame operations.

Texts are split into words between any two bytes that are never adjacent within a piece, so no piece is split.
Each distinct word in the corpus is segmented once: its substrings are exploded and joined to the piece table, the
edges are grouped by word, and a higher-order aggregate runs Viterbi over them. The results are stored in a lexicon
that workers memory-map, so the texts are never shuffled and a frequent word costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.filesystem import Folder
from stockplan.llm.array_files import write_arrays
from stockplan.llm.arrays import (
    MEBIBYTE,
    chunks,
    from_byte_buffer,
    to_byte_buffer,
    list_array,
    downcast_unsigned,
    counts_to_offsets,
    concat_ranges,
    hash_spans,
)
from stockplan.llm.documents import doc_id, sanitized_text
from stockplan.llm.hash_tables import HashTable, build_key_arrays, assign_shards
from stockplan.llm.piece_model import UNKNOWN_PENALTY, PieceModel
from stockplan.session import make_temp_path, stage

# The aggregate copies its state at every character. Longer words, such as a run of one letter, fall back to the
# SentencePiece library's encoder, which produces the same ids.
MAX_WORD_BYTES = 256
WORDS_PER_SHARD = 500_000
# A lattice is about 200 times the size of its word, so tasks are sized by word count rather than by bytes.
WORDS_PER_TASK = 10_000

# Viterbi: best[n] is the last edge of the best path through n characters. Edges are sorted by stop, longest first.
# In a unigram model, an edge replaces the current best if its path has a higher total score.
UNIGRAM_EDGE_EXPR = "struct(stop, start, id, gain)"
UNIGRAM_BEST_PATH_EXPR = """
aggregate(
    edges,
    array(struct(float(0) AS score, 0 AS start, int(NULL) AS id)),
    (best, edge) -> if(
        size(best) = edge.stop OR best[edge.stop].score < best[edge.start].score + edge.gain,
        concat(
            slice(best, 1, edge.stop),
            array(struct(best[edge.start].score + edge.gain AS score, edge.start, edge.id))),
        best))
"""

# In a BPE model, select the longest edge that is compatible with the preceding path (see ``piece_model``).
BPE_EDGE_EXPR = "struct(stop, start, id, mark, start + split AS split, low, high)"
BPE_BEST_PATH_EXPR = """
aggregate(
    edges,
    slice(edges, 1, 1),
    (best, edge) -> if(
        size(best) = edge.stop AND best[edge.split].mark <= edge.high AND best[edge.split].mark >= edge.low,
        concat(best, array(edge)),
        best))
"""

# Backtrack to get the stop positions of the edges on the best path through the whole word, in ascending order.
BACKTRACK_EXPR = """
aggregate(
    sequence(size(best) - 1, 1),
    array(size(best) - 1),
    (stops, stop) -> if(stop = stops[0] AND best[stop].start > 0, concat(array(best[stop].start), stops), stops))
"""


def encode_pieces(
    docs: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the SentencePiece ``ids`` of its full text. Null or empty text has no ids.

    With ``verify``, the ids are decoded in the same pass, and ``round_trip`` reports whether they match the text.
    """
    pieces = model.piece_table()
    splitter = _TextSplitter(model, _joinable_pairs(pieces["piece"].combine_chunks()))
    texts = docs.select(doc_id(), sanitized_text())
    words = stage(
        texts.select("text").mapInArrow(splitter.short_words, "word string").distinct()
    )
    num_words = words.count()
    encoded_words = segment_words(
        words.repartition(1 + num_words // WORDS_PER_TASK, "word"), model, pieces
    )
    lexicon = _write_lexicon(encoded_words, 1 + num_words // WORDS_PER_SHARD)
    decoder = _PieceDecoder(model) if verify else None
    schema = "doc_id bigint, ids array<int>" + ", round_trip boolean" * verify
    return texts.mapInArrow(
        lambda batches: splitter.encode(lexicon, decoder, batches), schema
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of ids to text. A null array is treated as empty; null and out-of-vocabulary ids are skipped.

    The result equals the original text, except for changes made by the model's normalization.
    """
    decoder = _PieceDecoder(model)

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decoder.spell(id_lists.slice(start, 256))
                for start in range(0, len(id_lists), 256)
            ]
        )

    return F.make_valid_utf8(decode_ids(ids).cast("string"))


def segment_words(words: DataFrame, model: PieceModel, pieces: pa.Table) -> DataFrame:
    """Return ``(word, ids)`` for distinct, non-empty, normalized words. ``pieces`` is the model's piece table.

    If the input is partitioned by word, the lattice is built and aggregated without a shuffle.
    """
    spark = words.sparkSession
    max_piece_length = pc.max(pc.utf8_length(pieces["piece"])).as_py()
    substrings = (
        words.selectExpr("word", "explode(sequence(1, length(word))) AS stop")
        .selectExpr(
            "*",
            f"explode(sequence(greatest(0, stop - {max_piece_length}), stop - 1)) AS start",
        )
        .selectExpr("*", "substring(word, start + 1, stop - start) AS piece")
    )
    unknown_gain = (
        0.0 if model.is_bpe else pc.min(pieces["gain"]).as_py() - UNKNOWN_PENALTY
    )
    # The piece table is bounded by the vocabulary size, so it is safe to broadcast.
    edges = (
        substrings.join(F.broadcast(spark.createDataFrame(pieces)), "piece", "left")
        .filter("mark IS NOT NULL OR stop = start + 1")
        .fillna(
            {
                "gain": unknown_gain,
                "mark": -1,
                "split": 0,
                "low": -1,
                "high": len(pieces),
            }
        )
        .selectExpr(
            "word", f"{BPE_EDGE_EXPR if model.is_bpe else UNIGRAM_EDGE_EXPR} AS edge"
        )
    )
    lattices = edges.groupBy("word").agg(
        F.sort_array(F.collect_list("edge")).alias("edges")
    )
    paths = lattices.select(
        "word",
        F.expr(BPE_BEST_PATH_EXPR if model.is_bpe else UNIGRAM_BEST_PATH_EXPR).alias(
            "best"
        ),
    )

    def get_edge_ids(stop: Column) -> Column:
        piece_id = F.col("best")[stop]["id"]
        return F.when(
            piece_id.isNull(), _fallback_ids(F.substring("word", stop, 1), model)
        ).otherwise(F.array(piece_id))

    return paths.select(
        "word",
        F.flatten(F.transform(F.expr(BACKTRACK_EXPR), get_edge_ids)).alias("ids"),
    )


def _fallback_ids(character: Column, model: PieceModel) -> Column:
    if not (byte_ids := model.byte_ids()):
        return F.array(F.lit(model.processor().unk_id()))
    byte_to_id = F.expr(f"array({', '.join(map(str, byte_ids))})")
    hex_bytes = F.regexp_extract_all(F.hex(character), F.lit(".."), 0)
    return F.transform(
        hex_bytes, lambda byte: byte_to_id[F.conv(byte, 16, 10).cast("int")]
    )


def _joinable_pairs(pieces: pa.Array) -> np.ndarray:
    """Return a mask of the byte pairs that can occur within a piece or within a UTF-8 character."""
    data, offsets = to_byte_buffer(pieces)
    joinable = np.arange(2**16) & 0xC0 == 0x80
    joinable[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = True
    return joinable


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _word_keys(words: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def _write_lexicon(encoded_words: DataFrame, num_shards: int) -> HashTable:
    spark = encoded_words.sparkSession
    folder = Folder(spark, make_temp_path(spark, "lexicon"))
    uri = folder.uri

    def hash_and_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _word_keys(batch["word"])
            shard_ids = assign_shards(keys, num_shards).astype(np.int32)
            yield pa.record_batch(
                {"shard": shard_ids, "key": keys.view(np.int64), "ids": batch["ids"]}
            )

    def write_shard(entries: pa.Table) -> pa.Table:
        keys = entries["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        ids = entries["ids"].combine_chunks().take(order)
        values = {
            "offsets": ids.offsets.to_numpy(),
            "ids": downcast_unsigned(ids.values.to_numpy()),
        }
        file = write_arrays(uri, "words", build_key_arrays(keys[order]) | values)
        return pa.table({"shard": entries["shard"][:1], "file": [file]})

    entries = encoded_words.mapInArrow(
        hash_and_shard, "shard int, key bigint, ids array<int>"
    )
    by_shard = entries.repartitionById(num_shards, F.col("shard")).groupBy("shard")
    files = dict(
        stage(by_shard.applyInArrow(write_shard, "shard int, file string")).collect()
    )
    folder.remove_on_exit()
    return HashTable.share(spark, uri, num_shards, files)


class _PieceDecoder:
    """Decodes lists of piece ids to text bytes."""

    def __init__(self, model: PieceModel):
        self._surfaces = pa.array([*model.surfaces(), b""], pa.binary())
        self._dummy_prefix = model.dummy_prefix

    def spell(self, id_lists: pa.Array) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64),
            len(self._surfaces) - 1,
        )
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        texts = from_byte_buffer(
            data,
            offsets[
                counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        if self._dummy_prefix:
            return pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return texts


@dataclass(frozen=True)
class _TextSplitter:
    """Executor-side ``mapInArrow`` functions that split texts into words and encode them."""

    model: PieceModel
    joinable: np.ndarray

    def short_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 4 * MEBIBYTE):
            words = self._words(chunk["text"])[0].unique()
            yield pa.record_batch(
                {
                    "word": words.filter(
                        pc.less_equal(pc.binary_length(words), MAX_WORD_BYTES)
                    )
                }
            )

    def encode(
        self,
        lexicon: HashTable,
        decoder: _PieceDecoder | None,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = self.model.word_processor()
        for chunk in chunks(batches, MEBIBYTE // 2):
            words, doc_offsets = self._words(chunk["text"])
            words = words.dictionary_encode()
            long_indices = np.flatnonzero(
                pc.binary_length(words.dictionary).to_numpy() > MAX_WORD_BYTES
            )
            long_ids = [
                processor.encode(word)
                for word in words.dictionary.take(long_indices).to_pylist()
            ]
            word_indices = [long_indices]
            id_lists = [pa.array(long_ids, pa.list_(pa.int32()))]
            for shard, query_indices, entries in lexicon.find(
                _word_keys(words.dictionary)
            ):
                starts = shard["offsets"][entries]
                sizes = shard["offsets"][entries + 1] - starts
                word_indices.append(query_indices)
                id_lists.append(
                    list_array(
                        shard["ids"][concat_ranges(starts, sizes)].astype(np.int32),
                        counts_to_offsets(sizes),
                    )
                )
            word_indices = np.concatenate(word_indices)
            if len(word_indices) != len(words.dictionary):
                raise RuntimeError(
                    "The documents have changed since their words were collected"
                )
            encoded = pa.concat_arrays(id_lists).take(
                np.argsort(word_indices)[words.indices.to_numpy()]
            )
            ids = _collapse_unknown_runs(
                encoded.values.to_numpy(),
                encoded.offsets.to_numpy()[doc_offsets],
                processor.unk_id(),
            )
            check = (
                {
                    "round_trip": pc.equal(
                        decoder.spell(ids), chunk["text"].cast(pa.binary())
                    )
                }
                if decoder
                else {}
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids} | check)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split the texts. Return a flat array of words and each text's offsets into it."""
        data, offsets = to_byte_buffer(self.model.normalized(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_byte_buffer(data, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )


def _collapse_unknown_runs(
    ids: np.ndarray, offsets: np.ndarray, unk_id: int
) -> pa.ListArray:
    """Return each text's ids, with consecutive unknown ids collapsed into one."""
    unk_positions = np.flatnonzero(ids == unk_id)
    repeats = np.setdiff1d(unk_positions[1:][np.diff(unk_positions) == 1], offsets)
    return list_array(
        np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
    )
