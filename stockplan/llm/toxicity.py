"""Toxicity scoring by the per-word log-likelihood ratio of toxic and non-toxic Kneser-Ney language models.

Each class has an interpolated bigram model. A bigram backs off to the continuation count of its second word, and
a unigram backs off to progressively shorter stems, which handles inflections not seen in training.

The backoff counts are shared: counts discounted from an n-gram in either class are pooled, and both models
distribute their backoff mass according to that pool. The discount is a constant plus a multiple of the other
class's count. Rare n-grams and those common to both classes are therefore equally likely under both models and add
no noise. Only n-grams whose count exceeds the discount differ, and only those are sent to the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockplan.llm.arrays import (
    LOW_BYTE_MASKS,
    chunks,
    sliding_uint64,
    extended,
    to_byte_buffer,
    padded,
    hash_spans,
)
from stockplan.llm.documents import doc_id, sanitized_text
from stockplan.operators.keyed import lookup_join
from stockplan.session import stage

EXAMPLES_PER_CLASS = 10_000
CLASSES = ("toxic", "ordinary")
STEM_BYTES = (8, 7, 6, 5, 4)

BIGRAM_DISCOUNT = 20.0
UNIGRAM_DISCOUNT = 5.0
COMMON_RATIO = 4.0

WORD_BYTE_MASK = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Lookup tables of sorted keys and values, plus the Platt coefficients that map a ratio to log-odds."""

    tables: Mapping[str, tuple[np.ndarray, np.ndarray]]
    slope: float = 0.0
    intercept: float = -np.inf

    def likelihood_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic minus non-toxic log-likelihood, normalized by word count."""
        words, prefixes, prev_words, offsets = _words(texts)
        if not self.tables or not len(words):
            return np.zeros(len(texts))
        # Probabilities are relative to a word's pooled count, which is the same in both classes and cancels out.
        encoded = pa.array(words).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), np.int64)
        unique_idx[vocab_ids] = np.arange(len(words))
        unigram_probs = self._word_chances(words[unique_idx], prefixes[unique_idx])
        ratios = np.log(unigram_probs[:, 0] / unigram_probs[:, 1])[vocab_ids]

        context_idx, backoff_weights = self._look_up("context", prev_words)
        bigram_probs = backoff_weights * unigram_probs[vocab_ids[context_idx]]
        matches, discounted = self._look_up(
            "pair", extended(extended(0, prev_words[context_idx]), words[context_idx])
        )
        bigram_probs[matches] += discounted
        ratios[context_idx] = np.log(bigram_probs[:, 0] / bigram_probs[:, 1])
        counts = np.diff(offsets)
        return np.bincount(
            np.repeat(np.arange(len(texts)), counts), ratios, len(texts)
        ) / np.maximum(counts, 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. A ratio of exactly 0 means no evidence and scores 0."""
        ratios = self.likelihood_ratios(texts)
        return np.where(
            ratios == 0, 0.0, _sigmoid(self.slope * ratios + self.intercept)
        )

    def _word_chances(self, words: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        probs = np.repeat(self.tables["root"][1], len(words), axis=0)
        stems = [
            (f"stem{size}", prefixes & LOW_BYTE_MASKS[size])
            for size in reversed(STEM_BYTES)
        ]
        for table, keys in (*stems, ("word", words)):
            matches, discounted = self._look_up(table, keys)
            probs[matches] = (
                discounted
                + (1 - discounted.sum(axis=1, keepdims=True)) * probs[matches]
            )
        return probs / self.tables["total"][1]

    def _look_up(self, table: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in the table and their per-class values."""
        if table not in self.tables:
            return np.arange(0), np.empty((0, len(CLASSES)))
        sorted_keys, values = self.tables[table]
        positions = np.searchsorted(sorted_keys, keys)
        matches = np.flatnonzero(sorted_keys.take(positions, mode="clip") == keys)
        return matches, values[positions[matches]]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_total: float = np.inf,
) -> ToxicityModel:
    """Train on the full text of up to ``examples_per_class`` documents per class, sampled by ID hash.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Other labels and null IDs are ignored. An ID or text
    with conflicting labels is treated as toxic, and duplicates count once. If either class has no words, every
    score is 0.

    The class with more bigrams is scaled down to match the other's total. ``max_total`` caps both totals, which
    keeps each table below ``2 * max_total / UNIGRAM_DISCOUNT`` rows at the cost of pruning rarer n-grams.
    """
    if not max_total > 0:
        raise ValueError("max_total must be positive")
    examples = _sample_examples(docs, labels, examples_per_class)
    occurrences = examples.mapInArrow(
        _extract_bigrams, "before bigint, word bigint, head bigint, is_toxic boolean"
    )
    counts = F.count_if("is_toxic").alias("toxic"), F.count_if(
        ~F.col("is_toxic")
    ).alias("ordinary")
    bigrams = stage(occurrences.groupBy("before", "word", "head").agg(*counts))
    totals = bigrams.agg(*_class_sums()).first()
    if not all(totals):
        return ToxicityModel({})
    balanced = bigrams.withColumns(
        {
            name: F.col(name) * (min(*totals, max_total) / totals[name])
            for name in CLASSES
        }
    )
    model = ToxicityModel(_build_model_tables(balanced))

    scored = examples.select(
        "is_toxic", "weight", _apply_text_udf(model.likelihood_ratios).alias("ratio")
    ).toArrow()
    return replace(
        model,
        **_fit_platt_scaling(
            *(scored[name].to_numpy() for name in ("ratio", "is_toxic", "weight"))
        ),
    )


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that the ``text`` column is toxic. Text that is null or has no words scores 0."""
    return _apply_text_udf(model.scores)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. A row's score depends only on its text."""
    return docs.where(toxicity_score(model) < threshold)


def _apply_text_udf(score_fn: Callable[[pa.Array], np.ndarray]) -> Column:
    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = chunks([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([score_fn(batch["text"]) for batch in batches]))

    return score_texts(sanitized_text())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample ``(text, is_toxic, weight)`` rows, where the weight is the number of labelled IDs a row represents."""
    valid_labels = labels.where("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        doc_id()
    )
    valid_labels = stage(
        valid_labels.agg((F.max(F.col("toxic").cast("int")) == 1).alias("is_toxic"))
    )
    class_counts = dict(valid_labels.groupBy("is_toxic").count().collect())
    toxic, non_toxic = (
        valid_labels.where(F.col("is_toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        .withColumn(
            "weight", F.lit(max(1.0, class_counts.get(is_toxic, 0) / max_per_class))
        )
        for is_toxic in (True, False)
    )
    labelled = docs.select(doc_id(), sanitized_text()).join(
        F.broadcast(toxic.union(non_toxic)), "doc_id"
    )
    deduped_by_id = labelled.groupBy("doc_id", "is_toxic", "weight").agg(
        F.max("text").alias("text")
    )
    deduped_by_text = deduped_by_id.groupBy("text").agg(
        F.max(F.struct("is_toxic", "weight")).alias("label")
    )
    return stage(deduped_by_text.select("text", "label.*"))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercase alphanumeric words.

    Return the word hashes, 8-byte prefixes, previous-word hashes and per-text offsets.
    """
    data, offsets = to_byte_buffer(padded(pc.utf8_lower(texts), "", " "))
    in_word = WORD_BYTE_MASK[data]
    # Characters with these UTF-8 lead bytes are punctuation, spaces and symbols.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = False
    starts, stops = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    words = hash_spans(data, starts, stops - starts)
    offsets = np.searchsorted(starts, offsets)
    prev_words = np.append(np.uint64(0), words)
    prev_words[offsets] = 0
    return (
        words,
        sliding_uint64(data)[starts] & LOW_BYTE_MASKS[np.minimum(stops - starts, 8)],
        prev_words[:-1],
        offsets,
    )


def _extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct bigrams, so that repetition within a text adds no weight."""
    for chunk in chunks(batches):
        words, prefixes, prev_words, offsets = _words(chunk["text"])
        rows = np.repeat(np.arange(len(chunk)), np.diff(offsets))
        _, indices = np.unique(
            reduce(extended, (rows, prev_words, words), 0), return_index=True
        )
        columns = [
            column[indices].view(np.int64) for column in (prev_words, words, prefixes)
        ]
        yield pa.record_batch(
            [*columns, chunk["is_toxic"].take(rows[indices])],
            ["before", "word", "head", "is_toxic"],
        )


def _class_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in CLASSES]


def _backoff_counts(discount: float) -> dict[str, Column]:
    """Return the portion of each class's count that goes to the shared backoff counts."""
    return {
        name: F.least(F.col(name), discount + COMMON_RATIO * F.least(*CLASSES))
        for name in CLASSES
    }


def _discount_counts(counts: DataFrame, discount: float) -> DataFrame:
    """Discount the counts, add their original sum as ``pooled``, and drop n-grams with no remaining count."""
    discounted = {
        name: F.col(name) - backoff
        for name, backoff in _backoff_counts(discount).items()
    }
    return counts.withColumns(
        discounted | {"pooled": F.col("toxic") + F.col("ordinary")}
    ).where(F.greatest(*CLASSES) > 0)


def _build_model_tables(bigrams: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    def to_entries(
        table: str, df: DataFrame, key: str, value_template: str, context: str = "0L"
    ) -> DataFrame:
        values = (f"{value_template.format(name)} AS {name}" for name in CLASSES)
        return df.selectExpr(
            f"'{table}' AS table", f"{context} AS before", f"{key} AS key", *values
        )

    # With a discount of 1, the backoff counts are continuation counts: the number of distinct preceding words.
    unigrams = stage(
        bigrams.withColumns(_backoff_counts(1.0))
        .groupBy("word", "head")
        .agg(*_class_sums())
    )
    table_dfs = [to_entries("total", unigrams.agg(*_class_sums()), "0L", "{}")]
    level, table, key = unigrams, "word", "word"
    for size in (*STEM_BYTES, 0):
        table_dfs.append(
            to_entries(
                table, _discount_counts(level, UNIGRAM_DISCOUNT), key, "{} / pooled"
            )
        )
        stem = (
            F.col("head")
            .bitwiseAND(int(LOW_BYTE_MASKS.view(np.int64)[size]))
            .alias("head")
        )
        level = (
            level.withColumns(_backoff_counts(UNIGRAM_DISCOUNT))
            .groupBy(stem)
            .agg(*_class_sums())
        )
        table, key = f"stem{size}", "head"
    table_dfs.append(to_entries("root", level, "head", "{} / (toxic + ordinary)"))

    totals = [(1 + F.sum(name)).alias(f"all_{name}") for name in CLASSES]
    backoffs = [
        (1 + F.sum(count)).alias(f"freed_{name}")
        for name, count in _backoff_counts(BIGRAM_DISCOUNT).items()
    ]
    discounted = _discount_counts(bigrams, BIGRAM_DISCOUNT).drop("pooled")
    contexts = lookup_join(
        bigrams.groupBy("before").agg(*totals, *backoffs),
        discounted,
        ["before"],
        "left_semi",
    )
    pooled = unigrams.selectExpr("word", "toxic + ordinary AS pooled")
    discounted = lookup_join(discounted, contexts, ["before"]).join(pooled, "word")
    table_dfs.append(to_entries("context", contexts, "before", "freed_{0} / all_{0}"))
    table_dfs.append(
        to_entries("pair", discounted, "word", "{0} / all_{0} / pooled", "before")
    )

    tables = {}
    for table, rows in (
        reduce(lambda acc, df: acc.union(df), table_dfs)
        .toArrow()
        .to_pandas()
        .groupby("table")
    ):
        prev_words, keys = (
            rows[name].to_numpy().view(np.uint64) for name in ("before", "key")
        )
        keys = extended(extended(0, prev_words), keys) if table == "pair" else keys
        tables[table] = np.sort(keys), rows[list(CLASSES)].to_numpy()[np.argsort(keys)]
    return tables


def _fit_platt_scaling(
    ratios: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> dict[str, float]:
    """Fit the Platt scaling slope and intercept by Newton's method, with targets smoothed away from 0 and 1."""
    num_toxic = is_toxic.sum()
    num_non_toxic = (~is_toxic).sum()
    targets = np.where(
        is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    inputs, coefs = np.stack([ratios, np.ones_like(ratios)], axis=1), np.zeros(2)

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, inputs @ coefs) - targets * (inputs @ coefs))

    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs
        step = np.linalg.pinv(hessian) @ (inputs.T @ (weights * (probs - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return {"slope": float(coefs[0]), "intercept": float(coefs[1])}


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
