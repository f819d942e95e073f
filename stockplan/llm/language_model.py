"""An unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained in Spark.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-sequence (EOS) token. A
null or empty text produces only the EOS token.

Words are first assigned ids by frequency. The highest-order n-grams are then partitioned by the hash of the full
n-gram, which avoids skew from frequent words or contexts. Each task writes its shard as sorted hash arrays and emits
partial counts for the next lower order: continuation counts for suffixes and successor counts for contexts. The
files store exact counts, and the workers that memory-map them do the interpolation, so training needs no join and
scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stockplan.filesystem import Folder
from stockplan.llm.array_files import write_arrays
from stockplan.llm.arrays import (
    MEBIBYTE,
    chunks,
    extended,
    downcast_unsigned,
    concat_ranges,
    hash_words,
)
from stockplan.llm.documents import doc_id, sanitized_text
from stockplan.llm.hash_tables import HashTable, build_key_arrays, build_value_arrays
from stockplan.llm.tallies import NgramCounts, merge_packets, to_shard_packets
from stockplan.session import make_temp_path, stage

UNKNOWN, BEGIN, FIRST_WORD = range(3)
END_HASH = 0
TOKENS_PER_SHARD = 1_500_000
# Assumed bytes of text per distinct word, used to size vocabulary shards. Prose has several times fewer distinct words.
BYTES_PER_NEW_WORD = 32
# Discounts for counts of 0, 1, 2 and 3+, used when too few n-grams are repeated to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Schema of the rows passed between stages: either a packet of counts for a shard or metadata for a written file.
MESSAGE = pa.schema(
    {
        "shard": pa.int32(),
        "packet": pa.binary(),
        "order": pa.int32(),
        "file": pa.string(),
        "total": pa.int64(),
        "spectrum": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one order. ``spectrum`` holds the counts of counts for 1, 2, 3, 4 and 5+.

    Each table row holds an n-gram's count. Below the highest order this is the continuation count (the number of
    distinct preceding words), followed by the sum of its successors' counts and how many of those are 1, 2 and 3+.
    """

    table: HashTable
    total: int
    spectrum: tuple[int, ...]

    def discounts(self) -> np.ndarray:
        n1, n2, n3, n4, _ = self.spectrum
        if n1 and n2 and n3 and n4:
            scale = n1 / (n1 + 2 * n2)
            estimates = [
                n - (n + 1) * scale * self.spectrum[n] / self.spectrum[n - 1]
                for n in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a ``vocabulary`` of token ids and frequencies, and n-gram ``levels`` from unigrams up."""

    vocabulary: NgramLevel
    levels: Sequence[NgramLevel]

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return the probability of each token, conditioned on its context since the last ``BEGIN``."""
        unigrams = self.levels[0]
        probs = np.full(len(ids), 1 / (sum(self.vocabulary.spectrum) + 1))
        positions, keys = np.arange(len(ids)), 0
        contexts = np.broadcast_to(
            [unigrams.total, *unigrams.spectrum[:2], sum(unigrams.spectrum[2:])],
            (len(ids), 4),
        )
        is_last = np.append(ids[1:] == BEGIN, True)
        for level in self.levels if unigrams.total else ():
            keys = extended(keys, ids[positions])
            rows = level.table.values(keys, 1 if level is self.levels[-1] else 5)
            discounts = level.discounts()
            discounted_counts = rows[:, 0] - discounts[np.minimum(rows[:, 0], 3)]
            probs[positions] = (
                discounted_counts + contexts[:, 1:] @ discounts[1:] * probs[positions]
            ) / contexts[:, 0]
            # The next order only affects the next token where this n-gram was seen as a context in training.
            seen_indices = np.flatnonzero(
                rows[:, 1:2].any(axis=1) & ~is_last[positions]
            )
            positions = positions[seen_indices] + 1
            keys = keys[seen_indices]
            contexts = rows[seen_indices, 1:]
        return probs


def train_language_model(
    docs: DataFrame, order: int = 3, tokens_per_shard: int = TOKENS_PER_SHARD
) -> LanguageModel:
    """Train a model on the full text of every row. Its files stay in the shared directory until the application exits.

    Each task needs about 200 bytes of memory per token in ``tokens_per_shard``. For a large corpus, raise it as far
    as memory allows, because lookups are faster with fewer shards. A model trained on no documents contains only the
    unknown token and assigns every text a probability of 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(sanitized_text())
    model_dir = Folder(spark, make_temp_path(spark, "language-model"))
    uris = [f"{model_dir.uri}/{model_dir.name}-{n}" for n in range(order + 1)]

    def build_level(
        shard_metadata: Sequence[Row], n: int, num_shards: int
    ) -> NgramLevel:
        level_metadata = [row for row in shard_metadata if row.order == n]
        if invalid_shards := [
            row.shard for row in level_metadata if not 0 <= row.shard < num_shards
        ]:
            raise RuntimeError(
                f"order {n} has {num_shards} shards, so the files numbered {invalid_shards} would never be read"
            )
        table = HashTable.share(
            spark, uris[n], num_shards, {row.shard: row.file for row in level_metadata}
        )
        spectrum = tuple(
            sum(row.spectrum[i] for row in level_metadata) for i in range(5)
        )
        return NgramLevel(table, sum(row.total for row in level_metadata), spectrum)

    [text_bytes] = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    vocab_shards = 1 + text_bytes // (BYTES_PER_NEW_WORD * tokens_per_shard)
    word_counts = _repartition_by_shard(
        _map_messages(texts, partial(_count_words, vocab_shards)), vocab_shards
    )
    vocabulary = build_level(
        stage(
            _map_messages(
                word_counts, partial(_write_vocabulary_shard, uris[0], vocab_shards)
            )
        ).collect(),
        0,
        vocab_shards,
    )
    model_dir.remove_on_exit()

    shard_counts = [
        vocab_shards if n <= 1 else 1 + vocabulary.total // tokens_per_shard
        for n in range(order + 1)
    ]
    messages = _map_messages(
        texts, partial(_count_ngrams, vocabulary.table, order, shard_counts[order])
    )
    for n in range(order, 0, -1):
        messages = _map_messages(
            _repartition_by_shard(messages, shard_counts[n]),
            partial(_write_ngram_shard, uris[n], shard_counts[n - 1]),
        )
    shard_metadata = stage(messages).collect()
    return LanguageModel(
        vocabulary,
        [build_level(shard_metadata, n, shard_counts[n]) for n in range(1, order + 1)],
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for every row.

    ``score`` is the model's log10 probability of the text. ``base_score`` is the same for a unigram baseline with
    add-0.5 smoothing. All out-of-vocabulary tokens map to a single unknown token.
    """
    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    scores = docs.select(doc_id(), sanitized_text()).mapInArrow(
        lambda batches: _score_batches(model, batches), schema
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _map_messages(
    rows: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for messages in batched(func(batches), 64):
            yield pa.RecordBatch.from_pylist(messages, MESSAGE)

    return rows.mapInArrow(map_partition, from_arrow_schema(MESSAGE))


def _repartition_by_shard(messages: DataFrame, num_shards: int) -> DataFrame:
    return messages.repartitionById(num_shards, F.col("shard"))


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens, including EOS, along with per-text offsets."""
    hashes, offsets = hash_words(texts)
    return np.insert(hashes, offsets[1:], END_HASH), offsets + np.arange(len(offsets))


def _lookup_tokens(
    vocabulary: HashTable, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id and frequency of every token, along with per-text offsets."""
    hashes, offsets = _hash_tokens(texts)
    tokens = pa.array(hashes).dictionary_encode()
    ids, frequencies = vocabulary.values(extended(0, tokens.dictionary.to_numpy()), 2).T
    return (
        downcast_unsigned(ids)[tokens.indices.to_numpy()],
        frequencies[tokens.indices.to_numpy()],
        offsets,
    )


def _to_shard_messages(
    partial_counts: Iterable[NgramCounts], num_shards: int
) -> Iterator[dict]:
    return (
        {"shard": shard, "packet": packet}
        for shard, packet in to_shard_packets(partial_counts, num_shards)
    )


def _count_words(num_shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def count_chunk(chunk: pa.RecordBatch) -> NgramCounts:
        hashes, counts = np.unique(_hash_tokens(chunk["text"])[0], return_counts=True)
        return NgramCounts([hashes], [downcast_unsigned(counts)])

    return _to_shard_messages(map(count_chunk, chunks(batches)), num_shards)


def _count_ngrams(
    vocabulary: HashTable,
    order: int,
    num_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    def extract_ngrams(chunk: pa.RecordBatch) -> NgramCounts:
        ids, _, offsets = _lookup_tokens(vocabulary, chunk["text"])
        positions = concat_ranges(0, np.diff(offsets))
        words = [
            np.where(positions < lag, BEGIN, np.roll(ids, lag))
            for lag in reversed(range(order))
        ]
        return NgramCounts(words, [np.ones(len(ids), np.uint8)])

    return _to_shard_messages(map(extract_ngrams, chunks(batches)), num_shards)


def _merge_shard_messages(
    batches: Iterator[pa.RecordBatch],
) -> tuple[int | None, NgramCounts | None, list[dict]]:
    """Return this task's shard id, the merged counts from its packets, and the metadata rows to pass downstream."""
    shard, shard_metadata = None, []

    def iter_packets() -> Iterator[bytes]:
        nonlocal shard
        for batch in batches:
            shard_metadata.extend(batch.filter(batch["packet"].is_null()).to_pylist())
            for shard_id, packet in zip(batch["shard"], batch["packet"]):
                # Metadata rows keep the id of the shard that wrote them, so only packets identify this task's shard.
                if packet.is_valid:
                    shard = shard_id.as_py()
                    yield packet.as_py()

    merged_counts = merge_packets(iter_packets())
    return shard, merged_counts, shard_metadata


def _build_shard_metadata(
    shard: int, order: int, file: str, counts: np.ndarray
) -> dict:
    spectrum = np.bincount(np.minimum(counts, 5).astype(np.uint8), minlength=6)[
        1:
    ].tolist()
    return {
        "shard": shard,
        "order": order,
        "file": file,
        "total": int(counts.sum()),
        "spectrum": spectrum,
    }


def _write_vocabulary_shard(
    uri: str, num_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    shard, words, _ = _merge_shard_messages(batches)
    if words:
        [frequencies] = words.counts
        # Assign small ids to frequent words so that the n-grams compress well.
        ranks = np.argsort(np.argsort(frequencies, kind="stable")[::-1])
        values = build_value_arrays(
            [FIRST_WORD + ranks * num_shards + shard, frequencies]
        )
        yield _build_shard_metadata(
            shard,
            0,
            write_arrays(uri, f"{shard:05}", build_key_arrays(words.keys()) | values),
            frequencies,
        )


def _write_ngram_shard(
    uri: str, lower_order_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    shard, ngrams, shard_metadata = _merge_shard_messages(batches)
    yield from shard_metadata
    if ngrams:
        file = write_arrays(
            uri,
            f"{shard:05}",
            build_key_arrays(ngrams.keys(), np.uint32)
            | build_value_arrays(ngrams.counts),
        )
        yield _build_shard_metadata(
            shard, len(ngrams.words), file, ngrams.counts[0][~_is_padding(ngrams)]
        )
        if len(ngrams.words) > 1:
            yield from _to_shard_messages(
                _lower_order_counts(ngrams), lower_order_shards
            )


def _is_padding(ngrams: NgramCounts) -> np.ndarray:
    """Flag n-grams with two leading ``BEGIN`` tokens, which are padded lower-order n-grams at the start of a text."""
    return (
        ngrams.words[1] == BEGIN
        if len(ngrams.words) > 1
        else np.zeros(len(ngrams), bool)
    )


def _lower_order_counts(ngrams: NgramCounts) -> Iterator[NgramCounts]:
    """Yield partial continuation counts for the n-grams' suffixes, then successor counts for their contexts."""
    ngrams = NgramCounts(ngrams.words, ngrams.counts[:1]).take(ngrams.counts[0] > 0)
    [counts], is_padding = ngrams.counts, _is_padding(ngrams)
    zeros = np.zeros(len(ngrams), np.uint8)
    # No token can precede the start of a text, so suffixes there keep their raw counts.
    yield NgramCounts(ngrams.words[1:], [np.where(is_padding, counts, 1), *[zeros] * 4])
    count_indicators = [
        (np.minimum(counts, 3) == count).view(np.uint8) for count in (1, 2, 3)
    ]
    yield NgramCounts(ngrams.words[:-1], [zeros, counts, *count_indicators]).take(
        ~is_padding
    )


def _score_batches(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = model.vocabulary
    smoothed_total = vocabulary.total + 0.5 * (sum(vocabulary.spectrum) + 1)
    for chunk in chunks(batches, 2 * MEBIBYTE):
        ids, frequencies, offsets = _lookup_tokens(vocabulary.table, chunk["text"])
        starts = offsets[:-1]
        ids = np.insert(ids, starts, BEGIN)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": np.add.reduceat(frequencies > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(
                    np.log10((frequencies + 0.5) / smoothed_total), starts
                ),
                "score": np.add.reduceat(
                    np.log10(model.probabilities(ids)[ids != BEGIN]), starts
                ),
            }
        )
