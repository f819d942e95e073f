import random

import numpy as np
import pyarrow as pa
import pytest

from stockplan.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from tests.llm.corpus import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(number):
    """Generate text containing synthetic insults that share a stem and have random suffixes."""
    rng = random.Random(number)
    words = generate_text(number, 60).split()
    for _ in range(3):
        words.insert(
            rng.randrange(60), "Grozz" + "".join(rng.choices("aeioupqvw", k=5)) + "!"
        )
    return " ".join(words)


def example(number):
    """Return a synthetic (text, label) pair. The toxic and benign phrases differ only in word order."""
    if number % 4 == 0:
        return insulting(number), 1
    phrase, label = ("squash you", 1) if number % 4 == 1 else ("you squash", 0)
    return f"{generate_text(number, 40)} {phrase} {generate_text(number + 1, 9)}", label


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark,
        [(doc_id, example(doc_id)[0]) for doc_id in range(800)]
        + make_edge_case_documents(),
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (9001, 1),
        (9005, 0),
        (9007, 0),
        (9007, 0),
        (123456, 1),
    ]
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(800)] + edge_case_labels
    return train_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), examples_per_class=300
    )


def test_detects_unseen_inflections_and_phrases(model):
    texts, labels = zip(*map(example, range(1000, 1400)))
    assert np.mean((model.scores(pa.array(texts)) >= 0.5) == np.array(labels)) >= 0.98


def test_long_text_is_scored_without_truncation(model):
    clean_text = generate_text(1, 20_000)
    toxic_text = " ".join(map(insulting, range(2000, 2400)))
    ratios = model.likelihood_ratios(
        pa.array(
            [clean_text, f"{clean_text} {toxic_text}", f"{toxic_text} {clean_text}"]
        )
    )
    assert ratios[0] < ratios[1] == pytest.approx(ratios[2], abs=1e-3)


def test_rare_phrase_keeps_its_weight_among_millions_of_bigrams(spark):
    # Each class has 2.5 million bigrams. The toxic phrase occurs in 21 documents, one more than its discount.
    filler = " ".join(f"w{i}" for i in range(25_000))
    texts = [
        f"{filler} n{doc_id} {'squash you' if doc_id < 21 else 'hello there'}"
        for doc_id in range(200)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 100)) for doc_id in range(200)], LABEL_SCHEMA
    )
    assert len(train_toxicity(docs, labels).tables["pair"][0]) == 1
    assert "pair" not in train_toxicity(docs, labels, max_total=2_000_000).tables


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    docs = make_documents_df(
        spark,
        [*make_edge_case_documents(), (None, insulting(5000)), (9007, insulting(5001))],
    )
    assert all(
        0 <= score <= 1 for [score] in docs.select(toxicity_score(model)).collect()
    )
    filtered = drop_toxic(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert sort_null_safe(
        filtered.select("doc_id", "text").collect()
    ) == sort_null_safe(make_edge_case_documents())


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_scores_are_zero_when_a_training_class_is_missing(spark, labels):
    docs = make_documents_df(spark, [(1, insulting(1)), (2, None)])
    model = train_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [score for [score] in docs.select(toxicity_score(model)).collect()] == [0, 0]


def test_empty_table(spark, model):
    assert drop_toxic(make_documents_df(spark, []), model).isEmpty()
