"""Batch tokenization with the ``tokenizers`` library, encoding each distinct word only once."""

from __future__ import annotations

import json
import os
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from stockplan.llm.arrays import (
    MEBIBYTE,
    from_byte_buffer,
    to_byte_buffer,
    list_array,
    counts_to_offsets,
)

# In UTF-8, every whitespace character starts with a byte <= 0x20 or with one of these lead bytes.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
NON_SPACE_BYTE_MASK = np.array(
    [byte > 0x20 and byte not in MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)]
)
WORDS_PER_CALL = 256
# Approximate word cache size per tokenizer. The cache keeps the first words seen, which include the frequent ones.
CACHE_BYTES = 64 * MEBIBYTE


class BatchTokenizer:
    """Produces the same ids as encoding each full text with ``tokenizers`` and ``add_special_tokens=False``.

    A plain byte-level tokenizer always starts a new token at a space followed by non-whitespace, so texts are
    split there and only uncached words are encoded. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, offsets = to_byte_buffer(texts)
        is_boundary = _find_safe_split_points(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        hit_indices = pc.index_in(self._known_words, words)
        is_new = np.ones(len(words), bool)
        is_new[hit_indices.drop_null()] = False
        new_words = words.filter(is_new)
        new_ids = self._encode_words(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(hit_indices.is_valid()), new_ids]
        )
        if (
            sum(
                part.nbytes
                for part in (self._known_words, self._known_ids, new_words, new_ids)
            )
            <= CACHE_BYTES
        ):
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(
            np.argsort(
                np.concatenate([hit_indices.drop_null(), np.flatnonzero(is_new)])
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated groups, then split the ids by word using each token's byte length."""
        data, offsets = to_byte_buffer(words)
        can_concat = _find_safe_split_points(data)[offsets] & (
            np.diff(offsets, append=0) > 1
        )
        can_concat[::WORDS_PER_CALL] = False
        ids, _ = self._encode_each(
            from_byte_buffer(data, offsets[~can_concat], pa.string())
        )
        return list_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded_batches = (
            self._tokenizer.encode_batch_fast(list(batch), add_special_tokens=False)
            for batch in batched(texts.to_pylist(), 64)
        )
        ids = [
            np.array(encoding.ids, np.int32)
            for encoding in chain.from_iterable(encoded_batches)
        ]
        return np.concatenate([np.empty(0, np.int32), *ids]), counts_to_offsets(
            np.array([len(seq) for seq in ids])
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    is_split_point = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_split_point[spaces] = NON_SPACE_BYTE_MASK[data[1:][spaces]]
    return is_split_point


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if this is not a plain byte-level tokenizer."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(char not in model["vocab"] for char in ByteLevel.alphabet())
        or any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added
        )
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])
