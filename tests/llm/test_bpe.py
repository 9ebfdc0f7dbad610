"""Tests for the SentencePiece encoder: parity with tiktoken and round-trip decoding."""

import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm import bpe
from tallymill.llm.bpe import Tokenizer, encode_documents
from tallymill.llm.vocabulary import read_pieces
from tests.llm.support import reference_encoding, with_conflicting_columns
from tests.support import assert_rows, values

TEXTS = [
    None,
    "",
    " ",
    "It's   we'LL\t\tgo\r\n\n  home ",
    "<unk> <s> </s> <|endoftext|> ▁ ĀĠ",
    "a\x00b\x1c\x1d \x85\xa0 ᠎﻿ c",
    "Größe, été, ñandú, 日本語のテキスト, Привет, 🙂🙂, é, ﬁ ① ٣",
    "aaaaaaaaaaaaaaaaaaaaaaa ======================= 0000000000000",
    "ab" * 5_000,
    "a long text. " * 100_000,
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark, read_pieces())


def test_token_ids_match_tiktoken_and_round_trip(corpus, tokenizer):
    pieces = read_pieces()
    reference_encoder = reference_encoding()
    rng = random.Random(1)
    random_texts = [
        b"".join(rng.choices(pieces, k=80)).decode(errors="ignore") for _ in range(500)
    ]
    vocab_text = "\n".join(piece.decode(errors="ignore") for piece in pieces)
    docs = [
        *enumerate([*TEXTS, *random_texts, vocab_text]),
        (None, "no id"),
        (None, "no id"),
    ]

    def build_expected_row(doc_id, text):
        ids = reference_encoder.encode_ordinary(text or "")
        return (
            doc_id,
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
            (text or "").encode(),
        )

    encoded_df = encode_documents(with_conflicting_columns(corpus(docs)), tokenizer)
    assert_rows(encoded_df, [build_expected_row(*doc) for doc in docs])


def test_full_cache_stays_bounded_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 8)
    codec = bpe._Codec(bpe.serialise_model(read_pieces()), bpe.SPLIT_PATTERN)
    text = "".join(f" the {i % 150}" for i in range(400))
    ids = reference_encoding().encode_ordinary(text)
    assert codec.encode(pa.array([text.encode()]))[0].as_py() == struct.pack(
        f"<{len(ids)}I", *ids
    )
    assert len(codec) <= 8 and " the" in codec


def test_encode_then_decode_preserves_invalid_utf8(spark, tokenizer):
    # These bytes are intentionally invalid UTF-8.
    docs_df = spark.range(1).select(
        F.lit(b"ok \xff\xfe\xc3").cast("string").alias("text")
    )
    decoded_df = docs_df.select(
        tokenizer.decode(tokenizer.encode("text")).alias("bytes")
    )
    assert values(decoded_df, "bytes") == [b"ok \xff\xfe\xc3"]


def test_empty_table(corpus, tokenizer):
    assert encode_documents(corpus([]), tokenizer).collect() == []


def test_rejects_incomplete_vocabulary(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_pieces(tmp_path / "ranks")
