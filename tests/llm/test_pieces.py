"""Tokens against the sentencepiece library, for merge and unigram models."""

from __future__ import annotations

import struct

import pytest
import sentencepiece
from pyspark.sql import functions as F

from fleetlake.llm.pieces import PieceCodec, decoded, encode_documents, encoded, model_bytes

ODD = [
    "", " ", "  a  b ", "\n\n\t x", "漢字かな 😀 é", "aaaaaaa aaa", "▁x ▁▁", "<s> </s> <0x0A>", "x" * 5000,
    "Ends with a break\n", "\na\n b",
]


def varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)


def field(number: int, value: bytes | int) -> bytes:
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def unigram_model() -> bytes:
    """A small unigram model made up for the test."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("▁", -3.0, 1), ("▁the", -2.0, 1), ("at", -2.5, 1), ("▁c", -3.5, 1)]
    pieces += [(letter, -5.0 - i / 10, 1) for i, letter in enumerate("abcdefghijklmnopqrstuvwxyz")]
    body = b"".join(
        field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + field(3, kind))
        for text, score, kind in pieces
    )
    return body + field(2, field(3, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0))


@pytest.mark.parametrize("make", [model_bytes, unigram_model])
def test_tokens_equal_the_library(make):
    data = make()
    codec, library = PieceCodec(data), sentencepiece.SentencePieceProcessor(model_proto=data)
    texts = ODD if make is model_bytes else ["the cat at the mat", "", " a  cat", "thethe", "cat\nat"]
    tokens, same, back = codec.encode(texts)
    assert [list(memoryview(t).cast("i")) for t in tokens] == library.encode(texts)
    known = [agreed for text, agreed in zip(texts, same, strict=True) if make is model_bytes or "\n" not in text]
    assert all(known)
    if make is model_bytes:
        assert all(back)


def test_columns_round_trip_and_nulls(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD, None])], "doc_id int, text string")
    model = model_bytes()
    found = rows.withColumn("e", encoded(F.col("text"), model)).withColumn("back", decoded(F.col("e.token_ids"), model))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in found.collect():
        assert row.e.parity and row.e.round_trip
        assert row.back == library.decode(row.e.token_ids)
        assert row.back == (row.text or "").replace("▁", " ")  # the marker stands for a space


def test_all_documents_are_encoded_alike(spark, small_tables):
    found = encode_documents(spark, small_tables)
    assert found.count() == spark.read.parquet(f"{small_tables}/documents.parquet").count()
    assert found.where("NOT parity OR NOT round_trip OR n_tokens != size(token_ids)").isEmpty()
