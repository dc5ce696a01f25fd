"""Byte-level BPE using a sentencepiece model built directly from a table of merge ranks.

Each byte maps to one character, and each token becomes a piece whose score is its negative rank.
sentencepiece merges the highest-scoring adjacent pair, leftmost first, which reproduces the merge
order of the ranks. No training or normalisation is performed.
"""

from __future__ import annotations

import struct
from base64 import b64decode
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tierflow.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_flat_bytes,
    split_batches,
)
from tierflow.llm.frames import select_id_and_text
from tierflow.llm.tokenizing import GPT2_PATTERN, SEPARATOR, PreTokenEncoder

# Byte b maps to U+0100 + b. None of these characters has special meaning in sentencepiece.
_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_FROM_PIECE = {character: byte for byte, character in _TO_PIECE.items()}


@dataclass(frozen=True)
class ByteBpe:
    """A serialised sentencepiece model and its pre-tokenisation regex."""

    model: bytes
    pattern: str = GPT2_PATTERN

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = GPT2_PATTERN
    ) -> ByteBpe:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        if max(ranks.values()) >= 1 << 24:
            raise ValueError("Ranks from 2^24 on can't be told apart as 32-bit scores")
        return cls(_serialise_model(ranks), pattern)

    @classmethod
    def load(cls, path: str, pattern: str = GPT2_PATTERN) -> ByteBpe:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls.from_ranks(
            {b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    documents_df: DataFrame, vocabulary: ByteBpe, decode_again: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without special tokens.

    ``decode_again`` adds a ``decoded`` column of round-tripped bytes in the same pass. Null and
    empty texts produce no ids. Null ``doc_id`` values and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in split_batches(batches):
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            if decode_again:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return select_id_and_text(documents_df).mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Return each row's ``doc_id`` and the bytes ``decoded`` from its token ``ids``.

    A null list decodes to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            decoded = codec.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    token_ids_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids")
    return token_ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


class Codec:
    """Per-task encoder and decoder for a BPE vocabulary."""

    def __init__(self, vocabulary: ByteBpe):
        model = SentencePieceProcessor(model_proto=vocabulary.model)
        self._encode = PreTokenEncoder(
            vocabulary.pattern,
            lambda chunks: model.encode(
                list(map(_token_to_piece, chunks)), num_threads=1
            ),
        )
        self._tokens = pa.array(
            map(_piece_to_token, model.id_to_piece(list(range(len(model)))))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._encode(texts)
        return to_list_array(ids.view("<i4"), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._tokens) - 1
        valid_ids = np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
        data, token_offsets = to_flat_bytes(self._tokens.take(valid_ids))
        token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
        return to_binary_array(data, token_offsets[lengths_to_offsets(token_counts)])


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_TO_PIECE)


def _piece_to_token(piece: str) -> bytes:
    if piece.isascii():
        return "\N{REPLACEMENT CHARACTER}".encode()
    return piece.translate(_FROM_PIECE).encode("latin-1")


def _serialise_model(ranks: dict[bytes, int]) -> bytes:
    """Serialise a ``ModelProto`` in which each piece's id equals its rank.

    Unused ranks and tokens that can't occur in text become control pieces, which never match.
    """
    # Field numbers and enum values from sentencepiece's protobuf schema.
    piece, trainer_spec, normalizer_spec = 1, 2, 3
    text, score, piece_type = 1, 2, 3
    normal, unknown, control = 1, 2, 3
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4

    pieces = [
        {text: f"<free{rank}>", piece_type: control}
        for rank in range(max(ranks.values()) + 1)
    ]
    for token, rank in ranks.items():
        token_type = normal if len(token) == 1 or SEPARATOR not in token else control
        pieces[rank] = {
            text: _token_to_piece(token),
            score: -1.0 * rank,
            piece_type: token_type,
        }
    pieces.append({text: "<unk>", piece_type: unknown})
    identity_normalizer = {
        name: "identity",
        add_dummy_prefix: 0,
        remove_extra_whitespaces: 0,
    }
    settings = _encode_message(
        {trainer_spec: {model_type: bpe}, normalizer_spec: identity_normalizer}
    )
    return b"".join(_encode_message({piece: fields}) for fields in pieces) + settings


def _encode_message(fields: dict[int, int | float | str | dict]) -> bytes:
    """Encode fields in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = (
                value.encode() if isinstance(value, str) else _encode_message(value)
            )
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
