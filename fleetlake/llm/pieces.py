"""Encode and decode text with a SentencePiece model through the tokenizers library.

The model file is parsed here and rebuilt as a ``tokenizers`` pipeline:
normaliser, metaspace marker, unigram scores or merge order, and byte fallback.
No piece contains the marker after another character, so a word's tokens do
not depend on its neighbours: every distinct word of a batch is encoded once,
compared with the tokens of the sentencepiece library, and kept for the next
batches of the worker.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import read_table

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
MODEL_FILE = "piece_bpe_32k.model"
KEPT_WORDS = 500_000
COMPARED_WORDS = 2_000


def wire_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = {1: 8, 5: 4}[kind] if kind != 2 else varint()
        yield tag >> 3, message[at : at + size]
        at += size


class PieceModel:
    """What a SentencePiece model file holds: pieces, scores and text rules."""

    def __init__(self, data: bytes):
        self.pieces: list[str] = []
        self.scores: list[float] = []
        self.kinds: list[int] = []
        trainer: dict = {}
        rules: dict = {}
        for field, value in wire_fields(data):
            if field == 1:
                piece = dict(wire_fields(value))
                self.pieces.append(piece[1].decode())
                self.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                self.kinds.append(piece.get(3, NORMAL))
            elif field == 2:
                trainer = dict(wire_fields(value))
            elif field == 3:
                rules = dict(wire_fields(value))
        if USER_DEFINED in self.kinds:
            raise ValueError("models with user-defined symbols are not supported")
        self.type = trainer.get(3, UNIGRAM)
        if self.type not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.charsmap = rules.get(2, b"")
        self.dummy_prefix = bool(rules.get(3, 1))
        self.squeeze_spaces = bool(rules.get(4, 1))
        self.byte_fallback = BYTE in self.kinds
        self.unknown = self.kinds.index(UNKNOWN)

    def merges(self) -> list[tuple[str, str]]:
        """Every pair of pieces that joins into a piece, best piece first."""
        known = {p: i for i, p in enumerate(self.pieces) if self.kinds[i] == NORMAL}
        found = [
            (-self.scores[i], known[p[:k]], known[p[k:]])
            for p, i in known.items()
            for k in range(1, len(p))
            if p[:k] in known and p[k:] in known
        ]
        return [(self.pieces[a], self.pieces[b]) for _, a, b in sorted(found)]


class PieceCodec:
    """Encoder and decoder rebuilt from a model file's bytes."""

    def __init__(self, data: bytes):
        import sentencepiece
        from tokenizers import Tokenizer, models, normalizers

        self.model = model = PieceModel(data)
        if model.type == BPE:
            core = models.BPE(
                vocab={p: i for i, p in enumerate(model.pieces)},
                merges=model.merges(),
                unk_token=model.pieces[model.unknown],
                fuse_unk=True,
                byte_fallback=model.byte_fallback,
            )
        else:
            core = models.Unigram(
                list(zip(model.pieces, model.scores, strict=True)), model.unknown, model.byte_fallback
            )
        self.backend = Tokenizer(core)
        self.charsmap = normalizers.Precompiled(model.charsmap) if model.charsmap else None
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        whole_words = not any(re.search(f"[^{MARK}]{MARK}", p) for p in model.pieces)
        self.lines = model.byte_fallback and "\n" in self.normalised("a\na")
        stop = "\n" if self.lines else ""
        self.words = re.compile(
            f"{stop or '(?!)'}|{MARK}*[^{MARK}{stop}]+|{MARK}+" if whole_words else "(?s:.+)"
        )
        self.tokens: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.changed: set[str] = set()
        self.bytes = [
            bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else p.replace(MARK, " ").encode()
            for p, k in zip(model.pieces, model.kinds, strict=True)
        ]
        self.bytes[model.unknown] = " \u2047 ".encode()

    def normalised(self, text: str) -> str:
        """The text as the pieces see it, with marks for spaces."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.squeeze_spaces:
            text = re.sub(" +", " ", text).strip(" ")
        if text and self.model.dummy_prefix:
            text = " " + text
        return text.replace(" ", MARK)

    def backend_ids(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.backend.encode_batch_fast(words, add_special_tokens=False)]

    def same_together(self, words: list[str], ids: list[list[int]]) -> bool:
        """Whether the sentencepiece library gives these tokens for one text of all the words."""
        if self.lines:
            start, stop = self.backend_ids([MARK, "\n"])
            text = "".join("\n" + w for w in words).replace(MARK, " ")
            expected = (start if self.model.dummy_prefix else []) + list(chain(*(stop + i for i in ids)))
        else:
            text, expected = "".join(words)[self.model.dummy_prefix :].replace(MARK, " "), list(chain(*ids))
        return self.library.encode(text) == expected

    def learn(self, texts: list[list[str]]) -> None:
        """Encode words not met before, and note those that the libraries encode
        differently and those that decoding does not give back."""
        if len(self.tokens) > KEPT_WORDS:  # frequent words come early, so the first ones are worth keeping
            self.tokens = dict(islice(self.tokens.items(), KEPT_WORDS // 2))
        tokens = self.tokens
        new = list({w for words in texts for w in words if w not in tokens})
        ids = self.backend_ids(new)
        self.changed |= {
            w for w, i in zip(new, ids, strict=True) if self.raw_text(i) != w.replace(MARK, " ").encode()
        }
        for start in range(0, len(new), COMPARED_WORDS):
            some = slice(start, start + COMPARED_WORDS)
            if not self.same_together(new[some], ids[some]):
                pairs = zip(new[some], ids[some], strict=True)
                self.differing |= {w for w, i in pairs if not self.same_together([w], [i])}
        tokens.update((w, array("i", i).tobytes()) for w, i in zip(new, ids, strict=True))

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[bool]]:
        """Each text's tokens as 32-bit integers, whether both libraries
        agree on them, and whether decoding gives the normalised text back.

        A text the libraries disagree on gets the sentencepiece library's tokens.
        """
        words = [self.words.findall(self.normalised(t)) for t in texts]
        self.learn(words)
        get = self.tokens.__getitem__
        tokens = [b"".join(map(get, w)) for w in words]
        same = [not self.differing or self.differing.isdisjoint(w) for w in words]
        back = [not self.changed or self.changed.isdisjoint(w) for w in words]
        for i in (i for i, agreed in enumerate(same) if not agreed):
            tokens[i] = array("i", self.library.encode(texts[i])).tobytes()
        return tokens, same, back

    def raw_text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        """The text of a token sequence; bytes that are not UTF-8 become replacement characters."""
        data = self.raw_text(ids)
        if self.model.dummy_prefix and data.startswith(b" "):
            data = data[1:]
        return data.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(data: bytes) -> PieceCodec:
    """One codec per worker process and model."""
    return PieceCodec(data)


def model_bytes(path: str | None = None) -> bytes:
    """The model file, by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def groups_of(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive rows that together hold about ``most`` characters; a longer text stands alone."""
    start = size = 0
    for i, n in enumerate(lengths):
        if i > start and size + n > most:
            yield start, i
            start, size = i, 0
        size += int(n)
    if start < len(lengths):
        yield start, len(lengths)


def encoded(text: Column, model: bytes) -> Column:
    """A struct per text: ``token_ids``, ``parity`` and ``round_trip``.

    ``parity``: the tokenizers and sentencepiece libraries give the same tokens.
    ``round_trip``: decoding the tokens gives the normalised text back, which is
    the text itself under models that keep it as it is.  Null texts count as empty.
    """

    @F.arrow_udf("struct<token_ids: array<int>, parity: boolean, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = codec(model)
        for batch in batches:
            parts = []
            lengths = pa.compute.binary_length(batch).fill_null(0).to_numpy()
            for start, stop in groups_of(lengths, 4_000_000):
                texts = [t or "" for t in batch[start:stop].to_pylist()]
                tokens, same, back = pieces.encode(texts)
                ids = np.frombuffer(b"".join(tokens), np.int32)
                ends = np.cumsum([0] + [len(t) // 4 for t in tokens])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                parts.append(
                    pa.StructArray.from_arrays(
                        [lists, pa.array(same), pa.array(back)], ["token_ids", "parity", "round_trip"]
                    )
                )
            yield pa.concat_arrays(parts) if parts else pa.array([], encode_type)

    encode_type = pa.struct(
        [("token_ids", pa.list_(pa.int32())), ("parity", pa.bool_()), ("round_trip", pa.bool_())]
    )
    return encode(text)


def decoded(token_ids: Column, model: bytes) -> Column:
    """The text of each token list; null lists give null."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = codec(model)
        for batch in batches:
            yield pa.array([None if x is None else pieces.decode(x) for x in batch.to_pylist()], pa.string())

    return decode(token_ids)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document's whole text, checked against the reference encoder and by decoding."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", encoded(F.col("text"), model_bytes()).alias("e")).select(
        "doc_id", F.size("e.token_ids").alias("n_tokens"), "e.*"
    )
