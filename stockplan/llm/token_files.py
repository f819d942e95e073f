"""Binary storage for a tokenized corpus, with random access to any token without decoding its neighbours.

A corpus is a folder of array files (see ``array_files``). Each stores whole documents: their token ids as directly
addressable codes (see ``addressable_codes``), their ``doc_ids`` and their ``offsets``. The ``manifest`` Parquet
table lists the committed files and their global token offsets. It is written last, so a failed run commits nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockplan.filesystem import Folder
from stockplan.llm.addressable_codes import AddressableCodes, encode
from stockplan.llm.array_files import read_arrays, write_arrays
from stockplan.llm.arrays import (
    MEBIBYTE,
    chunks,
    from_byte_buffer,
    list_array,
    run_starts,
)
from stockplan.llm.documents import doc_id, shuffle_partitions, sanitized_text
from stockplan.llm.tokenizing import BatchTokenizer
from stockplan.operators.sequence import (
    BLOCK_COLUMN,
    POSITION_COLUMN,
    asof_join,
    running_total,
    sort_into_blocks,
)
from stockplan.session import stage

FILE_TEXT_BYTES = 12 * MEBIBYTE
TOKENS_PER_BATCH = 2**19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Tokenize each row's full text, append ``eos_id``, and write the token ids in ``doc_id`` order.

    Null or empty text produces only the EOS token. Null ``doc_id`` values sort last. Rows that share a ``doc_id``
    are all written, ordered by text hash. Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    target = Folder(docs.sparkSession, folder)
    if target.matches("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    uri = target.uri
    # Workers keep broadcast values between tasks, so the tokenizer stored here and its word cache are reused.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, file_text_bytes):
            if "tokenizer" not in broadcast.value:
                broadcast.value["tokenizer"] = BatchTokenizer(
                    broadcast.value["definition"]
                )
            ids, offsets = broadcast.value["tokenizer"].encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_arrays = {
                "doc_ids": chunk["doc_id"].fill_null(0).to_numpy(),
                "unnamed": np.array(chunk["doc_id"].is_null()),
                "offsets": offsets + np.arange(len(offsets)),
            }
            file = write_arrays(
                uri,
                f"tokens-{chunk[BLOCK_COLUMN][0].as_py():05}",
                encode(ids) | doc_arrays,
            )
            entry = {
                "file": [file],
                "n_docs": [len(chunk)],
                "n_tokens": [len(ids)],
                "place": chunk[POSITION_COLUMN][:1],
            }
            yield pa.record_batch(entry)

    ordered = sort_into_blocks(
        docs.select(doc_id(), sanitized_text()),
        [F.asc_nulls_last("doc_id"), F.xxhash64("text")],
    )
    files = stage(
        ordered.mapInArrow(
            write_partition, "file string, n_docs bigint, n_tokens bigint, place bigint"
        )
    )
    manifest = running_total(files, ["place"], "n_tokens", "stop")
    manifest.selectExpr(
        "file", "stop - n_tokens AS start", "n_tokens", "n_docs"
    ).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file, start, n_tokens, n_docs)`` for each file in the corpus."""
    return spark.read.schema(
        "file string, start bigint, n_tokens bigint, n_docs bigint"
    ).parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, and ``ids`` including the EOS token.

    ``ids`` is an array or, with ``packed``, a single binary value of little-endian unsigned 32-bit integers.
    """
    uri = Folder(spark, folder).uri

    def read_file(file: str, start: int) -> Iterator[pa.RecordBatch]:
        arrays = read_arrays(uri, file)
        doc_ids = pa.array(arrays["doc_ids"], mask=arrays["unnamed"])
        for first, last in pairwise(
            [*run_starts(arrays["offsets"][:-1] // TOKENS_PER_BATCH), len(doc_ids)]
        ):
            offsets = arrays["offsets"][first : last + 1]
            ids = (
                AddressableCodes(arrays).between(offsets[0], offsets[-1]).astype("<i4")
            )
            ids = (
                from_byte_buffer(ids, 4 * (offsets - offsets[0]))
                if packed
                else list_array(ids, offsets - offsets[0])
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[first:last],
                    "start": start + offsets[:-1],
                    "ids": ids,
                }
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry["file"], entry["start"])

    files = read_manifest(spark, folder).repartitionByRange(
        shuffle_partitions(spark), "start"
    )
    return files.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return ``(position, token_id)`` for each zero-based ``position``, dropping positions outside the corpus."""
    uri = Folder(positions.sparkSession, folder).uri

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_starts = batch["start"].to_numpy()
            token_positions = batch["position"].to_numpy()
            for first, last in pairwise([*run_starts(file_starts), len(batch)]):
                codes = AddressableCodes(read_arrays(uri, batch["file"][first].as_py()))
                ids = codes.take(
                    token_positions[first:last] - file_starts[first]
                ).astype(np.int32)
                yield pa.record_batch(
                    {"position": token_positions[first:last], "token_id": ids}
                )

    files = read_manifest(positions.sparkSession, folder).selectExpr(
        "0 AS corpus", "start AS position", "*"
    )
    joined = asof_join(
        positions.selectExpr("0 AS corpus", "bigint(position)"),
        files,
        ["corpus"],
        ["position"],
    )
    return joined.filter("position < start + n_tokens").mapInArrow(
        fetch_tokens, "position bigint, token_id int"
    )
