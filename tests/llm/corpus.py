"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SYLLABLES = ["ba", "ko", "mi", "ne", "ru", "sta", "tion", "ö", "ña", "le"]

# Column names used by the operators, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """key row first copies size score kept text_sha256 keep_id group_size place node ids word license
    target weight text_hash spans _block _position _origin""".split()

Document = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering nulls, empty and very long text, duplicate rows and IDs, and special characters."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "x"),
        (9005, generate_text(9005, 40_000)),
        (9006, "a" * 3_000),
        (9007, generate_text(9007, 80)),
        (9007, generate_text(9007, 80)),
        (9008, generate_text(1, 60)),
        (9008, generate_text(2, 60)),
        (None, generate_text(3, 70)),
        (None, generate_text(9007, 80)),
        (None, None),
        (
            -(2**63),
            "  ÄÖ İ ẞ   x　 y\u0085z  日本語の文 🙂🙂 \x00 it's 12345 <|endoftext|> <s>\r\n\n end  ",
        ),
        (2**63 - 1, "One\ttwo  THREE"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, source])`` tuples, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )


def sort_null_safe(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` to handle nulls."""
    return sorted(map(tuple, rows), key=repr)


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
