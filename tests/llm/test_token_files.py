import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stockplan.llm.addressable_codes import AddressableCodes, encode
from stockplan.llm.inputs import BYTE_TOKENIZER, tokenizer_path
from stockplan.llm.token_files import (
    read_manifest,
    read_token_files,
    lookup_tokens,
    write_token_files,
)
from stockplan.llm.tokenizing import BatchTokenizer
from tests.llm.corpus import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_documents,
    generate_text,
)


@pytest.mark.parametrize(
    ("size", "symbols"),
    [(1, 1), (64, 300), (1000, 200), (65_536, 5_000), (300_000, 100_000)],
)
def test_addressable_codes_support_point_and_range_lookups(size, symbols):
    rng = np.random.default_rng(size)
    values = rng.integers(0, symbols, size)
    codes = AddressableCodes(encode(values))
    positions = rng.integers(0, size, 500)
    assert (codes.take(positions) == values[positions]).all()
    for start, stop in [
        (0, size),
        (size, size),
        *np.sort(positions.reshape(-1, 2))[:20],
    ]:
        assert codes.between(start, stop).tolist() == values[start:stop].tolist()


def test_frequent_ids_use_one_byte_regardless_of_value():
    ids = 50_000 - np.minimum(np.random.default_rng(0).zipf(1.3, 500_000), 50_000)
    assert sum(array.nbytes for array in encode(ids).values()) < 1.4 * len(ids)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*"   \n\t \u0085 　\x1ca1.'é日", "'s", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer = BatchTokenizer(Path(tokenizer_path(name)).read_text(encoding="utf-8"))
    # The second batch hits the word cache for some words, and the third for all of them.
    for batch in (texts[:1500], texts, texts[:100]):
        ids, offsets = tokenizer.encode(pa.array(batch))
        expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
            batch, add_special_tokens=False
        )
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            encoding.ids for encoding in expected
        ]


def test_round_trip_sorts_by_doc_id_and_supports_random_access(
    spark, many_blocks, tmp_path
):
    rows = [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(120, 0, -1)
    ] + make_edge_case_documents()
    folder = str(tmp_path)
    write_token_files(
        make_documents_df(spark, rows),
        folder,
        tokenizer_path(BYTE_TOKENIZER),
        2,
        file_text_bytes=2000,
    )
    assert read_manifest(spark, folder).count() > 10

    reference = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    stored = read_token_files(spark, folder).orderBy("start").collect()
    assert sort_null_safe((row.doc_id, row.ids) for row in stored) == sort_null_safe(
        expected
    )
    assert [row.doc_id for row in stored] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None] * 3
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.ids) for row in stored[:-1]),
    ]

    token_stream = [token for row in stored for token in row.ids]
    positions = spark.range(-97, len(token_stream) + 200, 97).toDF("position")
    assert dict(lookup_tokens(positions, folder).collect()) == dict(
        list(enumerate(token_stream))[::97]
    )
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, rows), folder, tokenizer_path(BYTE_TOKENIZER), 2
        )


def test_empty_table(spark, tmp_path):
    write_token_files(
        make_documents_df(spark, []), str(tmp_path), tokenizer_path(BYTE_TOKENIZER), 2
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
