import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from stockplan import session
from stockplan.llm import collection_bwt
from stockplan.llm.arrays import to_byte_buffer
from stockplan.llm.collection_bwt import CollectionBwt, round_folder
from stockplan.llm.substring_dedup import (
    _find_duplicate_windows,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    replace_words,
    make_documents_df,
    sort_null_safe,
    make_edge_case_documents,
    generate_text,
)


def brute_force_substring_dedup(rows, size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - size + 1):
            if counts[text[start : start + size]] > 1:
                duplicate_mask[start : start + size] = b"\1" * size
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@pytest.mark.parametrize("seed", range(12))
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path, monkeypatch, seed):
    monkeypatch.setattr(collection_bwt, "BLOCK_SUFFIXES", [1, 40, 10**6][seed % 3])
    rng = random.Random(seed)
    depth = [3, 6, 300, 2][seed % 4]
    strings = [
        "".join(rng.choices("ab\0é"[: 2 + seed % 3], k=rng.randrange(25))).encode()
        for _ in range(15)
    ]
    with round_folder(tmp_path.as_uri()) as scratch_location:
        index = CollectionBwt(
            *to_byte_buffer(pa.array(strings)), depth, *scratch_location
        )
        (bwt, lcp), repeats = index.arrays(), index.repeats()
    assert not list(tmp_path.iterdir())

    # Ties between equal suffixes follow insertion order, which is longest string first.
    suffixes = sorted(
        (s[offset:], -len(s), row, offset)
        for row, s in enumerate(strings)
        for offset in range(len(s) + 1)
    )
    assert bwt.tolist() == [
        strings[row][offset - 1] + 1 if offset else 0 for *_, row, offset in suffixes
    ]
    prefix_lengths = [
        min(depth, len(os.path.commonprefix([a[0], b[0]])))
        for a, b in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [0, *prefix_lengths]
    counts = Counter(suffix[:depth] for suffix, *_ in suffixes if len(suffix) >= depth)
    assert set(zip(*repeats.nonzero())) == {
        (row, offset)
        for suffix, _, row, offset in suffixes
        if counts[suffix[:depth]] > 1
    }


@pytest.mark.parametrize(
    ("size", "collection_segments"), [(200, 20_000), (200, 10), (17, 3_000)]
)
def test_removed_bytes_match_brute_force(spark, size, collection_segments):
    rng = random.Random(0)
    passage = generate_text(100, 70)
    at_threshold, below_threshold, adjacent = (
        rng.randbytes(size).hex()[:length] for length in (size, size - 1, size)
    )
    texts = [
        *(
            f"{generate_text(i, i)} {passage} {generate_text(i + 50, i % 7)}"
            for i in range(200, 230)
        ),
        *(
            replace_words(generate_text(101, 400), range(start, 400, 61), "x")
            for start in (0, 9, 30)
        ),
        *(
            f"{delimiter}{text}{delimiter}"
            for text in (at_threshold, below_threshold, adjacent)
            for delimiter in "<>"
        ),
        at_threshold + adjacent,
        f"{generate_text(102, 60)} twice in one text {generate_text(102, 60)}",
        "z" * size,
        "abc" * size,
        # These halves would only be removed if a match could cross a document boundary.
        generate_text(103, 200)[: size - 5],
        generate_text(103, 200)[size - 5 : 2 * size - 20],
        generate_text(103, 200),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    cleaned = remove_duplicate_substrings(
        make_documents_df(spark, rows), size, collection_segments=collection_segments
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in cleaned
    ]
    assert sort_null_safe(actual) == sort_null_safe(
        brute_force_substring_dedup(rows, size)
    )


def test_bwt_scratch_files_are_not_written_to_shared_folder(
    spark, configure, monkeypatch, tmp_path
):
    # Only Spark can open this shared folder, so a Python task that wrote to it would fail.
    configure(
        {
            "fs.viewfs.mounttable.far.link./shared": tmp_path.as_uri(),
            "far.folder": "viewfs://far/shared",
        }
    )
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "far.folder")
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 40)} {generate_text(100, 70)} {generate_text(doc_id + 50, 40)}",
        )
        for doc_id in range(5)
    ]
    cleaned = remove_duplicate_substrings(make_documents_df(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in cleaned
    ]
    assert sort_null_safe(actual) == sort_null_safe(
        brute_force_substring_dedup(rows, 200)
    )
    assert {path.name.split("-")[0] for path in tmp_path.iterdir()} == {"stage"}


def test_duplicated_segment_matches_other_segments_but_emits_no_windows(spark):
    rows = [(1, 1, 5000, b"abcdefgh"), (1, 2, 1, b"abcdefXY")]
    segments = spark.createDataFrame(
        rows, "anchor long, digest long, copies long, bytes binary"
    )
    assert sort_null_safe(_find_duplicate_windows(segments, 5).collect()) == [
        (1, 2, 0, 5),
        (1, 2, 1, 6),
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()
