import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from stockplan.filesystem import Folder
from stockplan.llm import language_model
from stockplan.llm.array_files import write_arrays
from stockplan.llm.hash_tables import (
    HashTable,
    build_key_arrays,
    assign_shards,
    build_value_arrays,
)
from stockplan.llm.language_model import score_documents, train_language_model
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)

# Both boundary tokens contain a space, so they cannot collide with a real word.
BEGIN, END = "< s>", "< /s>"


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.frequencies = Counter(
            token for text in texts for token in [*split_words(text), END]
        )
        raw_counts = Counter()
        for text in texts:
            tokens = (BEGIN, *split_words(text), END)
            raw_counts.update(
                tokens[start:end]
                for end in range(2, len(tokens) + 1)
                for start in range(max(0, end - order), end)
            )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        adjusted_counts = {
            ngram: (
                n
                if len(ngram) == order or ngram[0] == BEGIN
                else continuation_counts[ngram]
            )
            for ngram, n in raw_counts.items()
        }
        counts_of_counts = Counter(
            (len(ngram), n) for ngram, n in adjusted_counts.items()
        )
        self.own = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for ngram, n in adjusted_counts.items():
            discount = self.discounts(
                [counts_of_counts[len(ngram), count] for count in range(5)]
            )[min(n, 3) - 1]
            self.own[ngram] = n - discount
            self.totals[ngram[:-1]] += n
            self.freed[ngram[:-1]] += discount

    @staticmethod
    def discounts(n):
        estimates = [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            for k in (1, 2, 3)
            if all(n[1:])
        ]
        return estimates if estimates and min(estimates) > 0 else [0.5, 1, 1.5]

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        lower_order_prob = self.chance(ngram[1:])
        total = self.totals[ngram[:-1]]
        return (
            (self.own.get(ngram, 0) + self.freed[ngram[:-1]] * lower_order_prob) / total
            if total
            else lower_order_prob
        )

    def row(self, text):
        tokens = (BEGIN, *split_words(text), END)
        counts = [self.frequencies[token] for token in tokens[1:]]
        base_total = self.frequencies.total() + 0.5 * (len(self.frequencies) + 1)
        score = sum(
            math.log10(self.chance(tokens[max(0, end - self.order) : end]))
            for end in range(2, len(tokens) + 1)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((n + 0.5) / base_total) for n in counts),
            score,
        )


def assert_scores_match_reference(spark, training, order):
    texts = [text for _, text in training] + [
        generate_text(-i, i) + " unheard" for i in range(1, 30)
    ]
    model = train_language_model(
        make_documents_df(spark, training), order, tokens_per_shard=8000
    )
    scores = (
        score_documents(make_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    reference = ReferenceKneserNey([text for _, text in training], order)
    assert (
        len(scores) == len(texts)
        and model.vocabulary.total == reference.frequencies.total()
    )
    for row, text in zip(scores, texts):
        assert row[1:5] == pytest.approx(reference.row(text))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference(spark, order):
    training = [
        (i, generate_text(i % 300, i % 50)) for i in range(400)
    ] + make_edge_case_documents()
    assert_scores_match_reference(spark, training, order)


def test_no_shard_is_lost_when_batch_starts_with_file_metadata(spark, configure):
    # Each of the three bigram shards emits two file metadata rows, then a data row for the only unigram shard.
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    assert_scores_match_reference(
        spark, [(i, generate_text(i, 500)) for i in range(40)], 3
    )


def test_rejects_file_with_out_of_range_shard(spark, monkeypatch):
    monkeypatch.setattr(
        language_model,
        "stage",
        lambda metadata_df: metadata_df.withColumn("shard", metadata_df["shard"] + 1),
    )
    with pytest.raises(RuntimeError, match="never be read"):
        train_language_model(make_documents_df(spark, [(1, "a b a")]))


@pytest.mark.parametrize("training", [[], [(1, None)], [(1, "a b a")]])
def test_handles_empty_or_minimal_training_data(spark, training):
    assert_scores_match_reference(spark, training, 3)


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey([generate_text(seed, 200) for seed in range(20)], 3)
    for context in [
        (BEGIN,),
        (BEGIN, "ba"),
        ("ba", "ko"),
        ("unheard", "ko"),
        ("ba", "unheard"),
    ]:
        assert sum(
            model.chance((*context, token)) for token in [*model.frequencies, "unheard"]
        ) == pytest.approx(1)


def test_scores_edge_case_rows_and_empty_table(spark):
    model = train_language_model(
        make_documents_df(spark, [(1, generate_text(1, 50))]), order=2
    )
    assert score_documents(
        make_documents_df(spark, make_edge_case_documents()), model
    ).filter("score < 0").count() == len(make_edge_case_documents())
    assert score_documents(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("fingerprint", [np.uint32, np.uint64])
def test_hash_table_lookup_from_shared_and_fetched_files(spark, tmp_path, fingerprint):
    keys, missing_keys = np.sort(
        np.random.default_rng(0).integers(0, 2**64, (2, 5000), np.uint64)
    )
    uri, files = Folder(spark, str(tmp_path)).uri, {}
    for shard in range(3):
        shard_keys = keys[assign_shards(keys, 3) == shard]
        files[shard] = write_arrays(
            uri,
            "part",
            build_key_arrays(shard_keys, fingerprint)
            | build_value_arrays([shard_keys % 7 + 1, shard_keys >> 40]),
        )
    table = HashTable.share(spark, uri, 3, files)
    spark.sparkContext.addFile(uri, recursive=True)
    fetched_table = replace(table, fetched=True)
    [executor_values] = (
        spark.sparkContext.parallelize([0], 1)
        .map(lambda _: fetched_table.values(keys, 2))
        .collect()
    )
    assert (
        table.values(keys, 2).tolist()
        == executor_values.tolist()
        == np.stack([keys % 7 + 1, keys >> 40], 1).tolist()
    )
    assert not table.values(missing_keys, 2).any()
