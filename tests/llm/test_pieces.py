import random
import struct
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stockplan.llm.inputs import PIECE_MODEL, tokenizer_path
from stockplan.llm.piece_model import PieceModel
from stockplan.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_documents,
    generate_text,
)

# Serialized protobuf fields that override a model file's fields when appended to it.
UNIGRAM_MODEL_PROTO = bytes([0x12, 2, 0x18, 1])
REMOVE_EXTRA_WHITESPACES_PROTO = bytes([0x1A, 2, 0x20, 1])
USER_DEFINED_PIECE_PROTO = bytes([0x0A, 7, 0x0A, 3]) + b"<x>" + bytes([0x18, 4])


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(PIECE_MODEL))


def make_unigram_model(tmp_path, scores, settings):
    """Build a synthetic unigram model without byte fallback. Scores must be exactly representable as float32."""

    def serialize_piece(text, score, piece_type):
        fields = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(fields)]) + fields

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(text, score, 1) for text, score in scores.items()),
    ]
    (tmp_path / "small.model").write_bytes(b"".join(pieces) + settings)
    return PieceModel.load(str(tmp_path / "small.model"))


def assert_encoding_matches_sentencepiece(spark, rows, model):
    reference = SentencePieceProcessor(model_proto=model.content)
    encoded = encode_pieces(
        make_documents_df(spark, rows), model, verify=True
    ).withColumn("text", decode_pieces("ids", model))
    expected = []
    for doc_id, text in rows:
        decoded = reference.decode(ids := reference.encode(text or ""))
        expected.append((doc_id, ids, decoded == (text or ""), decoded))
    assert sort_null_safe(encoded.collect()) == sort_null_safe(expected)


def test_bpe_merges_match_sentencepiece(spark, model):
    rng = random.Random(0)
    pieces = model.piece_table()["piece"].to_pylist()
    texts = [
        *(
            "".join(rng.choices(pieces[: rng.choice([300, 3000, 32000])], k=30))
            for _ in range(500)
        ),
        *(
            "".join(rng.choices(alphabet, k=60))
            for alphabet in ["ab", "ens ", " \r", "=-", "tion"] * 20
        ),
        *(char * length for char in " a=.*" for length in range(1, 40)),
        "▁a ▁▁ b" + " " * 400 + "c",
    ]
    assert_encoding_matches_sentencepiece(
        spark, [*enumerate(texts), *make_edge_case_documents()], model
    )


def test_unigram_model_maximizes_total_score_and_merges_unknown_characters(
    spark, tmp_path
):
    rng = random.Random(1)
    words = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)}
    scores = {
        piece: -rng.randint(4, 60) / 4
        for word in sorted(words)
        for piece in (word, f"▁{word}", "▁")
    }
    model = make_unigram_model(
        tmp_path, scores, UNIGRAM_MODEL_PROTO + REMOVE_EXTRA_WHITESPACES_PROTO
    )
    texts = ["".join(rng.choices("aaabbbccc  xé", k=50)) for _ in range(200)]
    assert_encoding_matches_sentencepiece(
        spark, [*enumerate(texts), (-1, None), (-2, "   ")], model
    )


def test_decoding_skips_control_and_invalid_ids(spark, model):
    ids = model.processor().encode(generate_text(0, 5))
    df = spark.createDataFrame(
        [([1, *ids, None, -1, 10**6, 2],), (None,), ([],)], "ids array<int>"
    )
    assert sorted(
        text for [text] in df.select(decode_pieces(F.col("ids"), model)).collect()
    ) == ["", "", generate_text(0, 5)]


def test_rejects_model_with_user_defined_pieces(tmp_path):
    (tmp_path / "user.model").write_bytes(
        Path(tokenizer_path(PIECE_MODEL)).read_bytes() + USER_DEFINED_PIECE_PROTO
    )
    with pytest.raises(ValueError, match="ordinary pieces"):
        PieceModel.load(str(tmp_path / "user.model"))


def test_empty_table(spark, model):
    assert encode_pieces(make_documents_df(spark, []), model).isEmpty()
