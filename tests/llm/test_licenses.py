import random
import re
import textwrap
from itertools import pairwise

import pytest

from stockplan.llm import licenses
from stockplan.llm.license_templates import (
    APACHE_HEADER,
    HEADINGS,
    MIT,
    LICENSE_TEXTS,
    load_full_texts,
)
from stockplan.llm.licenses import find_license_matches, scan_licenses
from stockplan.session import stage
from tests.llm.corpus import (
    make_documents_df,
    sort_null_safe,
    make_edge_case_documents,
    generate_text,
    uses_python_udf,
)


def bigrams(text):
    return set(pairwise(re.findall(r"\w+", text)))


def dice(a, b):
    return 2 * len(a & b) / (len(a) + len(b))


def test_detects_notices_headers_and_full_license_texts(spark):
    header = textwrap.indent(
        APACHE_HEADER.replace(" at\n", " at https://example.org/LICENSE\n"), "# ", bool
    )
    # The copyright holders and URLs are fictional.
    cases = [
        (f"{generate_text(1, 5000)}\nRELEASED under the MIT licence!", ["MIT"]),
        (f"MIT License\n\nCopyright (c) 2020 Ann Example\n\n{MIT}", ["MIT"]),
        (
            f"# Copyright 2019 Example Ltd\n#\n{header}\n\n{generate_text(2, 900)}",
            ["Apache-2.0"],
        ),
        (LICENSE_TEXTS["BSD-2-Clause"], ["BSD-2-Clause"]),
        (LICENSE_TEXTS["BSD-3-Clause"], ["BSD-3-Clause"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "© 2021 Example. All rights reserved.\r\nLicensed under CC BY 4.0.",
            ["All-Rights-Reserved", "CC-BY-4.0"],
        ),
        ("// SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
        ("They studied at MIT and have a driving license.", []),
        ("This work is licensed under the Example License.", []),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    scanned_df = scan_licenses(
        make_documents_df(spark, rows + rows[:1] + make_edge_case_documents())
    )
    expected = [(doc_id, license_ids) for doc_id, (_, license_ids) in enumerate(cases)]
    expected += expected[:1] + [
        (doc_id, []) for doc_id, _ in make_edge_case_documents()
    ]
    results = scanned_df.collect()
    assert sort_null_safe(
        (row.doc_id, row.licenses) for row in results
    ) == sort_null_safe(expected)
    assert all(
        0.8 <= row.dice <= 1 if row.licenses else row.dice is row.license is None
        for row in results
    )
    assert not uses_python_udf(scanned_df)


def test_detects_licenses_within_lines_and_across_paragraphs(spark):
    multi_paragraph_text = re.sub(
        r"\s(\d\. )", r"\n\n\1", LICENSE_TEXTS["BSD-3-Clause"]
    )
    cases = [
        (f"{multi_paragraph_text}\n\n{generate_text(1, 900)}", ["BSD-3-Clause"]),
        (
            f"{generate_text(2, 900)}\n{MIT}\n{LICENSE_TEXTS['ISC']}\n{generate_text(3, 900)}",
            ["ISC", "MIT"],
        ),
        (
            f"{generate_text(4, 900)}. {' '.join(LICENSE_TEXTS['BSD-2-Clause'].split())} {generate_text(5, 900)}",
            ["BSD-2-Clause"],
        ),
        ("Released under the MIT License. See the docs for details.", ["MIT"]),
        (
            f"{generate_text(6, 50)}. Released under the\nMIT License. {generate_text(7, 50)}",
            ["MIT"],
        ),
        (
            f"Released under the {generate_text(8, 50)}. {generate_text(9, 50)} the MIT License.",
            [],
        ),
        *(
            (f"{generate_text(1, 50)}\n{heading}\n{generate_text(2, 50)}", [name])
            for name, heading in HEADINGS.items()
        ),
        *(
            (f"{generate_text(1, 3000)}\n\n{text}\n\n{generate_text(2, 3000)}", [name])
            for name, text in load_full_texts().items()
        ),
    ]
    assert {"LGPL-3.0", "CC0-1.0"} <= load_full_texts().keys()
    results = scan_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    ).collect()
    expected = [
        (doc_id, license_ids, 1.0 if license_ids else None)
        for doc_id, (_, license_ids) in enumerate(cases)
    ]
    assert sorted((row.doc_id, row.licenses, row.dice) for row in results) == expected


def test_size_filter_does_not_drop_matches(spark):
    rng = random.Random(0)
    lines = [" ".join(rng.choices("abcde", k=rng.randrange(2, 30))) for _ in range(330)]
    templates = [(f"L{i:02}", line) for i, line in enumerate(lines[:30])]
    texts = lines[30:]
    best_matches = [
        min((-dice(bigrams(text), bigrams(line)), name) for name, line in templates)
        for text in texts
    ]
    expected = [
        (doc_id, name, -neg_score)
        for doc_id, (neg_score, name) in enumerate(best_matches)
        if -neg_score >= 0.6
    ]
    matches_df = find_license_matches(
        make_documents_df(spark, enumerate(texts)), templates, 0.6
    ).select("key.doc_id", "license", "dice")
    assert 50 < len(expected) < len(texts)
    assert sorted(map(tuple, matches_df.collect())) == expected


def test_surrounding_text_is_not_staged_per_template(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        licenses, "stage", lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1]
    )
    text = f"{generate_text(1, 3000)}. Released under the MIT License. {generate_text(2, 3000)}"
    templates = [
        ("MIT", "Released under the MIT License"),
        ("Other", "It is released under the MIT License"),
    ]
    assert scan_licenses(
        make_documents_df(spark, [(1, text)]), templates
    ).first().licenses == ["MIT"]
    assert max(df.count() for df in staged_dfs) < 200


def test_run_matches_align_with_sentence_boundaries_at_any_block_offset(spark):
    notice, rows = "free for all to use and share", []
    for num_words in range(20, 60):
        before, after = (
            " ".join(f"{prefix}{i}" for i in range(num_words)) for prefix in "ab"
        )
        texts = (
            f"{before}. {notice}. {after}",
            f"{before} {notice}. {after}",
            f"{before}. {notice} {after}",
        )
        rows += enumerate(texts, start=3 * num_words)
    matches_df = find_license_matches(
        make_documents_df(spark, rows), [("Free", notice)]
    ).select("key.doc_id", "scope", "place", "dice")
    assert sorted(map(tuple, matches_df.collect())) == [
        (3 * num_words, "run", 1, 1.0) for num_words in range(20, 60)
    ]


def test_empty_table_and_invalid_threshold(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="min_dice"):
        scan_licenses(make_documents_df(spark, []), min_dice=0)
