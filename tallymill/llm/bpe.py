"""Byte-level BPE using a SentencePiece model built directly from a ranked vocabulary.

Each byte maps to a distinct character, each piece is scored by its negative rank, and normalisation
is disabled, so SentencePiece applies merges in vocabulary order. Texts are split into pre-tokens
with a regex and each is encoded separately; decoding maps the pieces back to bytes.

Token ids are packed as little-endian uint32, the format that training jobs memory-map. There are no
special tokens. Null or empty text produces no ids, long text is never truncated, and even invalid
UTF-8 round-trips unchanged. Rows are processed independently with no shuffle, so duplicate rows and
empty DataFrames need no special handling.
"""

import codecs
import struct
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallymill.llm.batches import binary_array, flatten_bytes, map_texts, struct_array
from tallymill.llm.rows import text_or_empty

# The pre-tokenization pattern used to train the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4
# Limits for the per-task token id cache: number of entries and pre-token length.
CACHE_ENTRIES, CACHE_TOKEN_LENGTH = 110_000, 40
# Longer texts are pre-tokenized lazily, which is slower but avoids building a list in memory.
LISTED_CHARS = 2**20

# Map bytes to the 256 characters starting at U+0100, none of which is special to SentencePiece.
_BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_TO_BYTES = {ord(char): byte for byte, char in enumerate(_BYTE_ALPHABET)}


def _bytes_to_chars(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _BYTE_ALPHABET)[0]


def _encode_varint(number: int) -> bytes:
    high_bits, low_bits = divmod(number, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_field(number: int, value: int | float | str | bytes) -> bytes:
    """Encode a single field in protobuf wire format."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(number << 3 | 2) + _encode_varint(len(data)) + data


def serialise_model(pieces: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece model in which each piece's id is its rank."""
    # Field numbers and enum values from the SentencePiece protobuf schema.
    piece_entry = 1
    trainer_spec = 2
    normalizer_spec = 3
    text, score, piece_type, unknown = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    entries = [
        _encode_protobuf_field(text, _bytes_to_chars(piece))
        + _encode_protobuf_field(score, -float(rank))
        for rank, piece in enumerate(pieces)
    ]
    # The format requires an unknown piece. It is never used, since every byte has a piece.
    entries.append(
        _encode_protobuf_field(text, "<unk>")
        + _encode_protobuf_field(piece_type, unknown)
    )
    flags = add_dummy_prefix, remove_extra_whitespaces, escape_whitespaces
    normalizer = _encode_protobuf_field(name, "identity") + b"".join(
        _encode_protobuf_field(flag, 0) for flag in flags
    )
    return b"".join(
        [
            *(_encode_protobuf_field(piece_entry, entry) for entry in entries),
            _encode_protobuf_field(
                trainer_spec, _encode_protobuf_field(model_type, bpe)
            ),
            _encode_protobuf_field(normalizer_spec, normalizer),
        ]
    )


class _Codec(dict):
    """Per-task encoder and decoder. As a dict, it caches packed token ids by pre-token."""

    def __init__(self, model: bytes, pattern: str) -> None:
        self._processor = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._pattern = regex.compile(pattern)
        char_pieces = self._processor.id_to_piece(list(range(len(self._processor) - 1)))
        self._ranks = {piece: rank for rank, piece in enumerate(char_pieces)}
        byte_pieces = [
            piece.translate(_TO_BYTES).encode("latin-1") for piece in char_pieces
        ]
        self._pieces = pa.array(byte_pieces, pa.large_binary())

    def __missing__(self, pre_token: str) -> bytes:
        chars = _bytes_to_chars(pre_token.encode(errors="surrogateescape"))
        # A pre-token in the vocabulary becomes one token, even if no merge sequence produces it.
        piece_id = self._ranks.get(chars)
        ids = self._processor.encode(chars) if piece_id is None else [piece_id]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= CACHE_ENTRIES:
            self._forget_latest()
        if len(pre_token) <= CACHE_TOKEN_LENGTH:
            self[pre_token] = packed
        return packed

    def _forget_latest(self) -> None:
        """Evict the newest quarter of the cache, since frequent pre-tokens tend to appear early."""
        for _ in range(len(self) // 4 + 1):
            self.popitem()

    def _encode_one(self, text: str) -> bytes:
        if len(text) <= LISTED_CHARS:
            return b"".join(map(self.__getitem__, self._pattern.findall(text)))
        packed = bytearray()
        for match in self._pattern.finditer(text):
            packed += self[match[0]]
        return bytes(packed)

    def encode(self, texts: pa.Array) -> pa.Array:
        strings = (
            (text or b"").decode(errors="surrogateescape") for text in texts.to_pylist()
        )
        return pa.array(map(self._encode_one, strings), pa.binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        packed, offsets = flatten_bytes(token_ids)
        data, piece_offsets = flatten_bytes(self._pieces.take(packed.view("<u4")))
        return binary_array(data, piece_offsets[offsets // ID_BYTES]).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return struct_array(token_ids=token_ids, decoded=self.decode(token_ids))


class Tokenizer:
    """BPE tokenizer for Spark columns. Broadcasts a model about the size of the vocabulary."""

    def __init__(
        self, spark: SparkSession, pieces: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ) -> None:
        self._model = spark.sparkContext.broadcast((serialise_model(pieces), pattern))

    def _column(
        self, method: Callable, column: Column | str, result_type: str
    ) -> Column:
        model = self._model
        return map_texts(
            column, result_type, lambda: partial(method, _Codec(*model.value)), 2**20
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token ids."""
        return self._column(_Codec.encode, text, "binary")

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed token ids to bytes. An out-of-vocabulary id raises an error."""
        return self._column(_Codec.decode, token_ids, "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of `token_ids` and `decoded` bytes."""
        return self._column(_Codec.round_trip, text, "token_ids binary, decoded binary")


def token_count(token_ids: Column | str) -> Column:
    """Return the number of packed token ids."""
    return (F.octet_length(token_ids) / ID_BYTES).cast("long")


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and the `decoded` bytes."""
    encoded = docs.select("doc_id", tokenizer.round_trip("text").alias("coded"))
    return encoded.select(
        "doc_id", token_count("coded.token_ids").alias("n_tokens"), "coded.*"
    )


def encode_with_roundtrip_check(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens`, `token_ids` and a `round_trips` flag."""
    encoded = docs.select("doc_id", "text", tokenizer.round_trip("text").alias("coded"))
    return encoded.select(
        "doc_id",
        token_count("coded.token_ids").alias("n_tokens"),
        "coded.token_ids",
        (F.col("coded.decoded") == text_or_empty().cast("binary")).alias("round_trips"),
    )
