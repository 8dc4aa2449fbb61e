"""Byte-level BPE encoding and decoding using a SentencePiece model built directly from a rank table.

SentencePiece operates on characters and merges the adjacent pair with the highest-scoring result. To
reproduce byte-level BPE exactly, each byte is mapped to a unique character, each token becomes a piece
scored by its negative rank, and normalization is disabled. No training is involved.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.workers import (
    WordCache,
    map_slices,
    map_values,
    worker_singleton,
    utf8_bytes,
)

# Standard pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b. No character in this range has a special meaning in SentencePiece.
_BYTE_TO_CHARACTER = {byte: 0x100 + byte for byte in range(256)}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

# Field numbers and enum values from the SentencePiece protobuf schema, grouped by message.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


@dataclass(frozen=True)
class ByteVocabulary:
    """A BPE vocabulary: ``tokens`` ordered by rank (the token id) and a pre-tokenization ``pattern``."""

    tokens: tuple[bytes, ...] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        unique_tokens = set(self.tokens)
        if len(unique_tokens) < len(self.tokens) or b"" in unique_tokens:
            raise ValueError("tokens must be distinct and not empty")
        if any(bytes([byte]) not in unique_tokens for byte in range(256)):
            raise ValueError("every single byte must be a token")
        if regex.compile(self.pattern).groups:
            raise ValueError("the split pattern must not have capturing groups")

    @classmethod
    def from_rank_file(
        cls, content: bytes, pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Parse the ``.tiktoken`` format, which has one base64-encoded token and its rank per line."""
        lines = (line.split() for line in content.splitlines() if line.strip())
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in lines)
        if [rank for rank, _ in ranked] != list(range(len(ranked))):
            raise ValueError("ranks must run from 0 without gaps or repeats")
        return cls(tuple(token for _, token in ranked), pattern)

    def pieces(self) -> list[str]:
        """Return the tokens with each byte mapped to a character."""
        return [_to_piece(token) for token in self.tokens]

    def sentencepiece_model(self) -> bytes:
        """Build a serialized BPE model with ranks as token ids. The required unknown piece comes last."""
        ranked = enumerate(self.pieces())
        pieces = [
            {_PIECE_TEXT: piece.encode(), _PIECE_SCORE: -float(rank)}
            for rank, piece in ranked
        ]
        pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _TYPE_UNKNOWN})
        normalizer = {
            _NORMALIZER_NAME: b"identity",
            _ADD_DUMMY_PREFIX: 0,
            _REMOVE_EXTRA_SPACES: 0,
            _ESCAPE_SPACES: 0,
        }
        settings = {
            _MODEL_TRAINER: {_TRAINER_MODEL_TYPE: _MODEL_TYPE_BPE},
            _MODEL_NORMALIZER: normalizer,
        }
        return b"".join(
            _encode_proto_field(_MODEL_PIECE, piece) for piece in pieces
        ) + _encode_proto_message(settings)


def encode(
    df: DataFrame,
    vocabulary: ByteVocabulary,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Tokenize ``text_column`` into an array of ids in ``ids_column``, replacing that column if it exists.

    Each match of the split pattern is encoded independently, with no special tokens or truncation. Null or
    empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Pairs of equal rank are merged
    leftmost first. Every input row, including duplicates, produces one output row without a shuffle.
    """
    get_encoder = worker_singleton(df.sparkSession, lambda: _build_encoder(vocabulary))
    ids = map_values(
        utf8_bytes(text_column), lambda text: get_encoder()(text), "array<int>"
    )
    return df.withColumn(ids_column, ids)


def decode(
    df: DataFrame,
    vocabulary: ByteVocabulary,
    ids_column: str = "ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Decode the token ids in ``ids_column`` into ``bytes_column``, replacing that column if it exists.

    The output is binary because a token sequence may end in the middle of a character. The result is null
    if the array is null, contains a null, or contains an out-of-vocabulary id.
    """
    get_tokens = worker_singleton(
        df.sparkSession, lambda: pa.array(map(_from_piece, vocabulary.pieces()))
    )
    decoded = map_slices(
        F.col(ids_column),
        lambda id_lists: _decode_token_ids(id_lists, get_tokens()),
        "binary",
    )
    return df.withColumn(bytes_column, decoded)


def _build_encoder(vocabulary: ByteVocabulary) -> Callable[[bytes], np.ndarray]:
    model = sentencepiece.SentencePieceProcessor(
        model_proto=vocabulary.sentencepiece_model()
    )
    pattern = regex.compile(vocabulary.pattern)
    unk_id = len(vocabulary.tokens)

    def encode_pre_tokens(pre_tokens: list[str]) -> Iterator[bytes]:
        pieces = [_to_piece(pre_token.encode()) for pre_token in pre_tokens]
        for piece, merged_ids in zip(pieces, model.encode(pieces, num_threads=1)):
            # A pre-token found in the vocabulary maps to its id, even if no merge sequence produces it.
            piece_id = model.piece_to_id(piece)
            yield array("i", merged_ids if piece_id == unk_id else [piece_id]).tobytes()

    cache = WordCache(encode_pre_tokens)

    def encode_text(text: bytes) -> np.ndarray:
        pre_tokens = pattern.findall(text.decode(errors="replace"), concurrent=False)
        return np.frombuffer(cache.encode_all(pre_tokens), np.intc)

    return encode_text


def _decode_token_ids(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    offsets = np.append(0, id_lists.value_lengths().fill_null(0)).cumsum()
    token_bytes = tokens.take(pc.if_else(in_vocabulary, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
    )


def _to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _from_piece(piece: str) -> bytes:
    return piece.translate(_CHARACTER_TO_BYTE).encode("latin-1")


def _encode_proto_message(fields: dict) -> bytes:
    return b"".join(
        _encode_proto_field(field_number, value)
        for field_number, value in fields.items()
    )


def _encode_proto_field(field_number: int, value: int | float | bytes | dict) -> bytes:
    """Encode a field in the protobuf wire format. The low three bits of the tag hold the wire type."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = _encode_proto_message(value) if isinstance(value, dict) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
