"""Load a SentencePiece model file as a piece table that can be joined to a tokenization lattice.

In a unigram model, the best path has the highest total score. A BPE model's scores encode its merge order instead,
so summing them would produce different ids from those the model was trained with. However, BPE merging also has a
Viterbi formulation. Each piece is completed by a final merge of one pair ``(left, right)``. It ends the encoding of a
prefix if and only if it is the longest piece for which the encoding of the prefix without ``right`` still ends in
``left`` when that merge is applied. This holds if the last piece there is ``left``, or extends it to the left only
through later merges. Numbering the pieces depth-first along these left extensions turns the condition into a range
check on ``mark`` values.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from math import inf
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from stockplan.llm.arrays import padded

SPACE_MARK = "▁"
# SentencePiece scores an unknown character this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Protobuf field numbers and enum values used in the model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TYPE = 3
NORMAL = 1
USER_DEFINED = 4
UNUSED = 5
MODEL_TYPE = 3
UNIGRAM = 1
BPE = 2
SPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4

# A piece may extend a path if the path's piece at character offset ``split`` has a mark in ``[low, high]``.
PIECE_TABLE_SCHEMA = pa.schema(
    {"piece": pa.string(), "gain": pa.float32()}
    | dict.fromkeys(["id", "mark", "split", "low", "high"], pa.int32())
)


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Normalized texts and pieces use plain spaces instead of ``SPACE_MARK``."""

    content: bytes
    is_bpe: bool
    dummy_prefix: bool
    keeps_text: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        content = Path(path).read_bytes()
        fields = list(_fields(content))
        trainer_spec = dict(
            _fields(
                b"".join(
                    value for field_number, value in fields if field_number == TRAINER
                )
            )
        )
        normalizer_spec = dict(
            _fields(
                b"".join(
                    value
                    for field_number, value in fields
                    if field_number == NORMALIZER
                )
            )
        )
        piece_types = {
            dict(_fields(value)).get(PIECE_TYPE, NORMAL)
            for field_number, value in fields
            if field_number == PIECES
        }
        model_type = trainer_spec.get(MODEL_TYPE, UNIGRAM)
        if (
            model_type not in (UNIGRAM, BPE)
            or piece_types & {USER_DEFINED, UNUSED}
            or trainer_spec.get(SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                f"{path} must be a unigram or BPE model of ordinary pieces with leading spaces"
            )
        keeps_text = not normalizer_spec.get(CHARACTER_MAP) and not normalizer_spec.get(
            SQUEEZE_SPACES, True
        )
        return cls(
            content,
            model_type == BPE,
            bool(normalizer_spec.get(DUMMY_PREFIX, True)),
            keeps_text,
        )

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def word_processor(self) -> SentencePieceProcessor:
        """Return a SentencePiece processor for text fragments that are already normalized."""
        # Later protobuf fields override earlier ones: disable the character map, dummy prefix and space collapsing.
        overrides = bytes(
            [CHARACTER_MAP << 3 | 2, 0, DUMMY_PREFIX << 3, 0, SQUEEZE_SPACES << 3, 0]
        )
        return SentencePieceProcessor(
            model_proto=self.content
            + bytes([NORMALIZER << 3 | 2, len(overrides)])
            + overrides
        )

    def normalized(self, texts: pa.Array) -> pa.Array:
        if not self.keeps_text:
            texts = pa.array(self.processor().normalize(texts.to_pylist()), pa.string())
        elif self.dummy_prefix:
            texts = pc.if_else(pc.equal(texts, ""), texts, padded(texts, " ", ""))
        return pc.replace_substring(texts, SPACE_MARK, " ")

    def piece_table(self) -> pa.Table:
        """Return a ``PIECE_TABLE_SCHEMA`` table with one row for each piece that can occur in an encoding."""
        processor = self.processor()
        special_checks = processor.is_control, processor.is_unknown, processor.is_byte
        normal_ids = (
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        )
        piece_to_id = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in piece_to_id.items()
        }
        rules = (
            _merge_rules(scores)
            if self.is_bpe
            else {piece: {"gain": score} for piece, score in scores.items()}
        )
        defaults = {"gain": 0.0, "mark": 0, "split": 0, "low": -1, "high": len(rules)}
        rows = [
            defaults | rule | {"piece": piece, "id": piece_to_id.get(piece)}
            for piece, rule in rules.items()
        ]
        return pa.Table.from_pylist(rows, PIECE_TABLE_SCHEMA)

    def byte_ids(self) -> list[int]:
        """Return the byte-fallback ids for unknown characters, or an empty list if the model has no byte fallback."""
        processor = self.processor()
        ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if all(map(processor.is_byte, ids)) else []

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        processor = self.processor()
        fallback_bytes = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids())
        }

        def decode_piece(piece_id: int) -> str:
            is_special = processor.is_control(piece_id) or processor.is_unknown(
                piece_id
            )
            return (
                processor.decode([piece_id])
                if is_special
                else processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            )

        return [
            fallback_bytes.get(piece_id) or decode_piece(piece_id).encode()
            for piece_id in range(len(processor))
        ]


def _merge_rules(scores: dict[str, float]) -> dict[str, dict]:
    """Return the ``mark`` of each character and reachable piece, plus each merged piece's predecessor constraint."""
    merges = {
        piece: merge for piece in scores if (merge := _final_merge(piece, scores))
    }
    left_extensions = defaultdict(list)
    for piece, (split, priority) in sorted(
        merges.items(), key=lambda merge: merge[1][1]
    ):
        left_extensions[piece[split:]].append((priority, piece))

    marks, subtree_max_marks = {}, {}

    def assign_marks(piece: str) -> None:
        marks[piece] = len(marks)
        for _, extension in left_extensions[piece]:
            assign_marks(extension)
        subtree_max_marks[piece] = len(marks) - 1

    for character in sorted(set("".join(scores))):
        assign_marks(character)
    rules = {piece: {"mark": mark} for piece, mark in marks.items()}
    for piece, (split, priority) in merges.items():
        left = piece[:split]
        num_later_merges = bisect_left(
            left_extensions[left], priority, key=itemgetter(0)
        )
        high = (
            subtree_max_marks[left_extensions[left][num_later_merges - 1][1]]
            if num_later_merges
            else marks[left]
        )
        rules[piece] |= {"split": split, "low": marks[left], "high": high}
    return rules


def _final_merge(piece: str, scores: dict[str, float]) -> tuple[int, float] | None:
    """Return the split offset of a piece's final merge and the lowest priority among the merges that build it."""
    parts, split, priority = list(piece), None, inf
    while len(parts) > 1:
        pair_scores = [
            scores.get(left + right, -inf) for left, right in zip(parts, parts[1:])
        ]
        if (best_score := max(pair_scores)) == -inf:
            return None
        index = pair_scores.index(best_score)
        split = len(parts[index])
        priority = min(priority, best_score)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return split and (split, priority)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        [byte] = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
