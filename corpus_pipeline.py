"""Corpus pipeline from raw documents to training tokens: filter toxicity, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. Its output is
materialized as Parquet in the shared directory and read back by the next stage, so losing an executor only
recomputes part of one stage. Every stage except the last returns rows of ``docs`` with the schema unchanged,
regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockplan.llm.exact_dedup import drop_exact_duplicates
from stockplan.llm.inputs import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_corpus_table,
    tokenizer_path,
)
from stockplan.llm.mixing import round_robin_weights, mix_sources
from stockplan.llm.near_dedup import drop_near_duplicates
from stockplan.llm.piece_model import PieceModel
from stockplan.llm.pieces import encode_pieces
from stockplan.llm.toxicity import drop_toxic, train_toxicity
from stockplan.session import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (5-word shingles, 80% similarity) and all texts with no words."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to weight source word counts 5, 2, 1 round-robin, null source last."""
    return mix_sources(docs, round_robin_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all rows, including duplicates, as SentencePiece ids with a round-trip check. Null yields no ids."""
    return encode_pieces(
        docs, PieceModel.load(tokenizer_path(PIECE_MODEL)), verify=True
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
