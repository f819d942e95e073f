"""Jobs that run the corpus operators on a directory's ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.llm.exact_dedup import duplicate_groups
from stockplan.llm.inputs import (
    BYTE_TOKENIZER,
    EOS_TOKEN_ID,
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    in_fold,
    read_corpus_table,
    tokenizer_path,
)
from stockplan.llm.language_model import score_documents, train_language_model
from stockplan.llm.licenses import scan_licenses
from stockplan.llm.mixing import round_robin_weights, plan_mix
from stockplan.llm.near_dedup import near_duplicate_groups
from stockplan.llm.piece_model import PieceModel
from stockplan.llm.pieces import encode_pieces
from stockplan.llm.substring_dedup import remove_duplicate_substrings
from stockplan.llm.token_files import read_token_files, write_token_files
from stockplan.llm.toxicity import toxicity_score, train_toxicity
from stockplan.llm.vector_search import top_k
from stockplan.session import make_temp_path


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and report, for each document, which member of its group is kept."""
    return duplicate_groups(read_corpus_table(spark, data_dir))


def nearest_vectors(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each id divisible by ``query_every``.

    Components are first quantized to integers in units of 1/256.
    """

    def quantize(component):
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value))

    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return top_k(
        vectors, vectors.filter(F.col("vec_id") % query_every == 0), k, skip_own_id=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized mix, capped at three epochs."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(docs, round_robin_weights(docs, SOURCE_WEIGHTS)).drop("key")


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Encode each document with a SentencePiece model and verify that its token ids round-trip to the text."""
    model = PieceModel.load(model_file or tokenizer_path(PIECE_MODEL))
    encoded = encode_pieces(read_corpus_table(spark, data_dir), model, verify=True)
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def near_dedup(spark: SparkSession, data_dir: str, *, words: int = 4) -> DataFrame:
    """Group documents into connected components, linking pairs with a shingle Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir), words).drop("key")


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read back each document's offset, token count and checksum."""
    tokens_dir = f"{out_dir}/tokens" if out_dir else make_temp_path(spark, "tokens")
    tokenizer_file = tokenizer_file or tokenizer_path(BYTE_TOKENIZER)
    write_token_files(
        read_corpus_table(spark, data_dir), tokens_dir, tokenizer_file, EOS_TOKEN_ID
    )
    tokens = read_token_files(spark, tokens_dir, packed=True)
    return tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(0)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = docs.select(
        "doc_id", is_held_out.alias("held_out"), toxicity_score(model).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = 3
) -> DataFrame:
    """Score each document with an n-gram model trained on four fifths of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = in_fold(1)
    model = train_language_model(docs.filter(~is_held_out), order)
    train_tokens = F.lit(model.vocabulary.total).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document removal counts and checksums."""
    return remove_duplicate_substrings(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))
