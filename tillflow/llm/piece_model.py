"""SentencePiece model parsing, and pre-tokenization into words that can be encoded independently."""

from __future__ import annotations

import struct
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillflow.llm.ragged import Ragged
from tillflow.llm.words import Words

NO_MERGE_RANK = 2**31 - 1

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10

# Piece type and model type enum values used in the model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

# Appending this to a model file overrides its normaliser: no mapping, no spaces added or removed.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model. Its ``pieces`` use plain spaces instead of the whitespace marker."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool
    keeps_text: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        content = Path(path).read_bytes()
        model = _parse_protobuf_fields(content)
        entries = [_parse_protobuf_fields(entry) for entry in model[1]]
        trainer, normalizer = (
            _parse_protobuf_fields(b"".join(model[field_number]))
            for field_number in (2, 3)
        )
        kinds = [entry.get(3, [_NORMAL])[-1] for entry in entries]
        model_type = trainer.get(3, [_UNIGRAM])[-1]
        if model_type not in (_UNIGRAM, _BPE) or set(kinds) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "this is no unigram or BPE model, or it has user-defined pieces"
            )
        return cls(
            content,
            pieces=[
                entry[1][-1].decode().replace(_SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", entry.get(2, [bytes(4)])[-1])[0]
                for entry in entries
            ],
            kinds=kinds,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer.get(3, [True])[-1]),
            keeps_text=not any(normalizer[2]) and not normalizer.get(4, [True])[-1],
        )

    @cached_property
    def ids(self) -> dict[str, int]:
        """Piece-to-id mapping for the normal pieces, which are the ones text can match."""
        return {
            piece: idx
            for idx, piece in enumerate(self.pieces)
            if self.kinds[idx] == _NORMAL
        }

    @property
    def unknown_id(self) -> int:
        return self.kinds.index(_UNKNOWN)

    @property
    def unknown_score(self) -> float:
        return min(self.scores[idx] for idx in self.ids.values()) - _UNKNOWN_PENALTY

    @property
    def byte_ids(self) -> dict[str, int]:
        """Byte-fallback piece ids keyed by two-digit hex value; empty if the model has none."""
        return {
            self.pieces[idx][3:5]: idx
            for idx, kind in enumerate(self.kinds)
            if kind == _BYTE
        }

    def table(self) -> pa.Table:
        """Return every ``piece`` that encoding can produce, with its ``id`` and ``score``.

        For BPE all scores are 0. Instead, ``rank`` is the piece's merge order and ``split`` is the
        length of its left part in characters. ``left[n - 1]`` is the rank up to which its first
        ``n`` characters remain a standalone symbol during merging, or 0 if they never form one;
        ``right`` is the same for its last characters.
        """
        rank_by_score = {
            score: rank for rank, score in enumerate(sorted(set(self.scores))[::-1], 1)
        }
        ranks = {
            piece: rank_by_score[self.scores[idx]] for piece, idx in self.ids.items()
        }
        rows = [
            {"piece": piece, "id": idx, "score": self.scores[idx], "rank": ranks[piece]}
            | merge_trace
            for piece, idx in self.ids.items()
            if (merge_trace := _trace_merges(piece, ranks) if self.is_bpe else {})
            is not None
        ]
        int_fields = dict.fromkeys(("id", "rank", "split"), pa.int32())
        list_fields = dict.fromkeys(("left", "right"), pa.list_(pa.int32()))
        schema = pa.schema(
            {"piece": pa.string(), "score": pa.float64()} | int_fields | list_fields
        )
        return pa.Table.from_pylist(rows, schema)

    def words(self, texts: pa.Array) -> Words:
        """Normalise texts and split them between characters that are not adjacent in any piece.

        No piece spans such a boundary, so a word's encoding does not depend on its context.
        """
        text = Ragged.of_binary(self._normalised(texts))
        data = text.values
        is_boundary = np.append((data & 0xC0) != 0x80, True)
        is_boundary[1:-1] &= ~self._joined[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text.offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = (
            Ragged(data, word_offsets)
            .to_binary()
            .view(pa.large_string())
            .dictionary_encode()
        )
        codes = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(word_offsets, text.offsets)
        )
        return Words(codes, encoded.dictionary)

    def ask_library(self, words: list[str]) -> list[list[int]]:
        """Encode already normalised words to ids with the SentencePiece library."""
        processor = SentencePieceProcessor(
            model_proto=self.content + _IDENTITY_NORMALIZER_SPEC
        )
        return processor.encode(words, num_threads=1)

    def spell(self, ids: Ragged) -> pa.Array:
        """Decode rows of ids to UTF-8 bytes. Control pieces are empty; out-of-range ids are unknown."""
        is_valid = (ids.values >= 0) & (ids.values < len(self.pieces))
        valid_ids = ids.holding(
            np.where(is_valid, ids.values, self.unknown_id).astype(np.int32)
        )
        texts = valid_ids.expand(self._spellings).to_binary()
        if not self.adds_space:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        if not self.keeps_text:
            texts = pa.array(self._library.normalize(texts.to_pylist()), pa.string())
        elif self.adds_space:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _joined(self) -> np.ndarray:
        """Boolean lookup table of the byte bigrams that occur in any piece."""
        bigram_mask = np.zeros(1 << 16, bool)
        bigram_mask[
            [a << 8 | b for piece in self.ids for a, b in pairwise(piece.encode())]
        ] = True
        return bigram_mask

    @cached_property
    def _spellings(self) -> Ragged:
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == _BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                {_UNKNOWN: " \N{DOUBLE QUESTION MARK} ", _CONTROL: ""}
                .get(kind, piece)
                .encode()
            )

        return Ragged.of_binary(
            pa.array(map(piece_to_bytes, self.pieces, self.kinds), pa.binary())
        )


def _trace_merges(piece: str, ranks: dict[str, int]) -> dict[str, object] | None:
    """Trace the BPE merges that build a piece from its characters. Return None if it is unreachable."""
    symbols, split, prev_rank = list(piece), None, 0
    left = [0] * (len(piece) - 1) + [NO_MERGE_RANK]
    right = [0] * (len(piece) - 1) + [NO_MERGE_RANK]
    while len(symbols) > 1:
        rank, idx = min(
            (ranks.get(a + b, NO_MERGE_RANK), idx)
            for idx, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == NO_MERGE_RANK:
            return None
        if rank < prev_rank:
            raise ValueError(f"the merges that lead to {piece!r} are out of order")
        if idx == 0:
            left[len(symbols[0]) - 1] = rank
        if idx == len(symbols) - 2:
            right[len(symbols[-1]) - 1] = rank
        split, prev_rank = len(symbols[0]), rank
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    return {"score": 0.0, "split": split, "left": left, "right": right}


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: integers for varints, else raw bytes."""
    fields, offset = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number].append(message[offset : offset + size])
            offset += size
    return fields
