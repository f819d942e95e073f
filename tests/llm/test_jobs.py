"""Test the corpus jobs and pipeline on the sample tables against independently computed results."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from stockplan.llm import jobs
from stockplan.llm.inputs import (
    BYTE_TOKENIZER,
    PIECE_MODEL,
    read_corpus_table,
    tokenizer_path,
)
from stockplan.session import stage
from tests.llm.corpus import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_documents,
    split_words,
)
from tests.llm.test_language_model import ReferenceKneserNey
from tests.llm.test_near_dedup import brute_force_near_dedup as near_duplicates
from tests.llm.test_substring_dedup import (
    brute_force_substring_dedup as without_repeats,
)
from tests.support import assert_same_rows, sorted_rows, run_sql, get_reference_sql


@pytest.fixture(scope="module")
def documents(sample_dir):
    return sorted_rows(
        pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )


@pytest.fixture(scope="module")
def labels(sample_dir):
    return dict(
        sorted_rows(pq.read_table(f"{sample_dir}/labels.parquet"), "doc_id", "toxic")
    )


def fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def expected_token_ids(rows):
    tokenizer = SentencePieceProcessor(tokenizer_path(PIECE_MODEL))
    return sort_null_safe(
        (doc_id, tokenizer.encode(text or ""), True) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "job", [jobs.exact_dedup, jobs.nearest_vectors, jobs.near_dedup]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_same_rows(
        job(spark, sample_dir), run_sql(sample_dir, get_reference_sql(job))
    )


def test_source_mix(spark, sample_dir, documents):
    plan_pdf = jobs.source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    assert plan_pdf["size"].tolist() == [
        len(split_words(text)) for _, text in documents
    ]
    sources_pdf = plan_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    weights = [(5, 2, 1)[i % 3] for i in range(len(sources_pdf))]
    assert sources_pdf.target.tolist() == pytest.approx(
        [plan_pdf["size"].sum() * weight / sum(weights) for weight in weights]
    )
    assert ((sources_pdf.taken - sources_pdf.target).abs() < sources_pdf["size"]).all()


def test_sentencepiece_ids(spark, sample_dir, documents):
    assert sort_null_safe(
        jobs.sentencepiece_ids(spark, sample_dir).drop("n_tokens").collect()
    ) == expected_token_ids(documents)


def test_token_files(spark, sample_dir, documents):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for _, text in documents
    ]
    checksums = [
        zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in token_ids))
        for token_ids in encoded_docs
    ]
    expected = zip(
        dict(documents),
        accumulate(map(len, encoded_docs), initial=0),
        map(len, encoded_docs),
        checksums,
    )
    assert sorted_rows(jobs.token_files(spark, sample_dir)) == list(expected)


def test_toxicity_on_held_out_labels(spark, sample_dir, documents, labels):
    scores = jobs.toxicity_scores(spark, sample_dir).orderBy("doc_id").collect()
    assert [row[:2] for row in scores] == [
        (doc_id, fold(doc_id) == 0) for doc_id, _ in documents
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1]
    )


def test_language_model_scores(spark, sample_dir, documents):
    reference = ReferenceKneserNey(
        [text for doc_id, text in documents if fold(doc_id) != 1], 3
    )
    scores = jobs.language_model_scores(spark, sample_dir).orderBy("doc_id").collect()
    for row, (doc_id, text) in zip(scores, documents, strict=True):
        assert (row.doc_id, row.held_out, row.train_tokens) == (
            doc_id,
            fold(doc_id) == 1,
            reference.frequencies.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.row(text)
        )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_substring_dedup(spark, sample_dir, documents):
    assert sorted_rows(jobs.substring_dedup(spark, sample_dir)) == [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in without_repeats(documents, 200)
    ]


def test_each_pipeline_stage_produces_expected_output(spark, sample_dir, labels):
    stage_dfs = [read_corpus_table(spark, sample_dir)]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, non_toxic, exact_deduped, near_deduped, mixed = (
        sorted_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(doc_id) for doc_id, _ in non_toxic)
    assert (
        counts_after[1] <= 0.15 * counts_before[1]
        and counts_after[0] >= 0.98 * counts_before[0]
    )
    assert exact_deduped == sorted(
        {
            tuple(text.split()): (doc_id, text) for doc_id, text in reversed(non_toxic)
        }.values()
    )
    assert list(dict(near_deduped)) == sorted(
        doc_id for doc_id, *_, is_kept in near_duplicates(exact_deduped, 5) if is_kept
    )
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert sort_null_safe(stage_dfs[-1].collect()) == expected_token_ids(mixed)


@pytest.mark.parametrize("rows", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(9005, 0), (9005, 0), (None, 1), (9004, None)], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    # No document is toxic and the only source has a sampling rate of 1, so only duplicates are removed.
    first_row_by_text = {text or "": (doc_id, text) for doc_id, text in reversed(rows)}
    assert sort_null_safe(
        corpus_pipeline.run(spark, str(tmp_path)).collect()
    ) == expected_token_ids(first_row_by_text.values())
