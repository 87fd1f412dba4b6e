"""SentencePiece encoding and decoding on the tokenizers library.

A model file is a protobuf message.  Its pieces, scores and normaliser are
read from it, and a tokenizer is rebuilt that gives the same ids: spaces
become the marker U+2581, one marker is put before the text, pieces are
merged by score (or chosen by unigram probability), and characters
without a piece fall back to bytes.

No piece has a marker after another character, so nothing merges across
the beginning of a word.  Texts are therefore cut there, new words are
encoded many at a time, in multithreaded batches, their ids are compared
with those of the sentencepiece library (a difference stops the job), and a
bounded cache of each worker keeps them.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders, models

from shelfwise.llm.shingles import text_slices
from shelfwise.llm.tables import read_table, with_fields
from shelfwise.llm.wordcache import PieceCache

MARKER = "▁"
# A word with the blanks before it.
WORD = re.compile(" +[^ ]*")
# Words that are encoded as one text.
WORDS_AT_ONCE = 64
# Bytes of encoded words that a worker keeps.
KEPT_BYTES = 64 << 20
# Field numbers of the model message and its parts.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
MODEL_TYPE, BYTE_FALLBACK = 3, 35
NORMALIZER_NAME, CHARACTER_MAP, DUMMY_PREFIX, REMOVE_BLANKS, ESCAPE_BLANKS = 1, 2, 3, 4, 5
UNKNOWN, USER_DEFINED, BYTE = 2, 4, 6
UNIGRAM, BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protobuf message: whole numbers, or the bytes of other values."""
    at = 0

    def number() -> int:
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
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


def read_model(message: bytes) -> tuple[list[tuple[str, float, int]], int, bool]:
    """``(pieces, model type, byte fallback)`` of a serialised model; a piece is ``(text, score, type)``.

    Models that rewrite characters, drop blanks or have user-defined
    pieces are refused, as their texts can't be decoded exactly.
    """
    parts = list(_fields(message))
    trainer = dict(f for number, part in parts if number == TRAINER for f in _fields(part))
    normalizer = dict(f for number, part in parts if number == NORMALIZER for f in _fields(part))
    pieces = []
    for number, part in parts:
        if number == PIECES:
            piece = dict(_fields(part))
            score = struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0]
            pieces.append((piece[1].decode(), score, piece.get(3, 1)))
    if normalizer.get(CHARACTER_MAP) or normalizer.get(REMOVE_BLANKS, 1) or not (
            normalizer.get(DUMMY_PREFIX, 1) and normalizer.get(ESCAPE_BLANKS, 1)):
        raise ValueError(f"unsupported normaliser {normalizer.get(NORMALIZER_NAME)}")
    if any(kind == USER_DEFINED for _, _, kind in pieces) or any(MARKER in p.lstrip(MARKER) for p, _, _ in pieces):
        raise ValueError("user-defined pieces and pieces across words are not supported")
    return pieces, trainer.get(MODEL_TYPE, UNIGRAM), bool(trainer.get(BYTE_FALLBACK, 0))


def build_tokenizer(message: bytes) -> Tokenizer:
    """The tokenizer of a serialised model, for texts whose blanks are markers already."""
    pieces, kind, fallback = read_model(message)
    unknown = next(i for i, (_, _, t) in enumerate(pieces) if t == UNKNOWN)
    if kind == UNIGRAM:
        model = models.Unigram([(p, s) for p, s, _ in pieces], unknown, fallback)
    elif kind == BPE:
        ids = {p: i for i, (p, _, _) in enumerate(pieces)}
        plain = {p: s for p, s, t in pieces if t == 1}
        merges = [(-score, ids[p[:k]], ids[p[k:]], p[:k], p[k:]) for p, score in plain.items()
                  for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain]
        model = models.BPE(ids, [m[3:] for m in sorted(merges)], unk_token=pieces[unknown][0],
                           fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError(f"unsupported model type {kind}")
    tokenizer = Tokenizer(model)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class Codec:
    """Encodes and decodes texts with a model file."""

    def __init__(self, path: str, kept_bytes: int = KEPT_BYTES):
        with open(path, "rb") as file:
            message = file.read()
        self.tokenizer = build_tokenizer(message)
        self.original = SentencePieceProcessor(model_proto=message)
        self.words = PieceCache(self._encode_words, limit=kept_bytes)
        # What each id stands for; bytes are written like <0x0A>.
        pieces, _, fallback = read_model(message)
        self.pieces = [bytes.fromhex(p[3:5]) if kind == BYTE else p.replace(MARKER, " ").encode() for p, _, kind in pieces]
        self.lengths = np.array([*map(len, self.pieces)])
        # Without byte fallback an id may stand for unknown characters of any length.
        self.at_once = WORDS_AT_ONCE if fallback else 1

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of a blank and each word as 32-bit numbers."""
        # The blanks at the end of a text would merge with those of the next word.
        alone = [i for i, w in enumerate(words) if not w.strip(" ")]
        rest = sorted(set(range(len(words))) - set(alone))
        parts = [[i] for i in alone] + [rest[i:i + self.at_once] for i in range(0, len(rest), self.at_once)]
        texts = [" ".join(words[i] for i in part) for part in parts]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            [MARKER + t.replace(" ", MARKER) for t in texts], add_special_tokens=False)]
        # The library adds the first marker itself, though not to an empty text.
        if any(a != b for t, a, b in zip(texts, found, self.original.encode(texts, num_threads=1)) if t):
            raise ValueError("the rebuilt tokenizer and the sentencepiece library disagree")
        encoded = [b""] * len(words)
        for part, ids in zip(parts, found):
            ids = np.array(ids, np.int32)
            last = [len(ids)]
            if len(part) > 1:
                last = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([1 + len(words[i].encode()) for i in part])) + 1
            first = 0
            for i, end in zip(part, last):
                encoded[i] = ids[first:end].tobytes()
                first = end
        return encoded

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a missing or empty one."""
        cut = [[] if not t else [w[1:] for w in WORD.findall(" " + t)] if t[0] == " " or "  " in t else t.split(" ")
               for t in texts]
        self.words.provide(chain.from_iterable(cut))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in cut]

    def encode(self, text: str | None) -> list[int]:
        return self.encode_all([text])[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the blank that encoding put before it."""
        try:
            return b"".join(map(self.pieces.__getitem__, ids)).decode()[1:]
        except UnicodeDecodeError:
            # Ids that no text gives may hold broken characters; the library replaces those.
            pass
        return self.tokenizer.decode(ids, skip_special_tokens=False)[1:]


@lru_cache(2)
def _codec(name: str, kept_bytes: int = KEPT_BYTES) -> Codec:
    return Codec(SparkFiles.get(name), kept_bytes)


def _shipped(spark: SparkSession, model_path: str) -> str:
    """Send the model file to every worker and return its name there."""
    spark.sparkContext.addFile(model_path)
    return model_path.rstrip("/").rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, model_path: str, verify: bool = False,
                     kept_bytes: int = KEPT_BYTES) -> DataFrame:
    """``docs`` with ``token_ids`` and ``n_tokens`` of each whole text.

    With ``verify`` also ``round_trip``: whether decoding the ids gives the
    text back.  A missing or empty text has no tokens.  Columns of ``docs``
    with these names are replaced; rows are neither dropped nor merged.
    Workers keep up to ``kept_bytes`` of encoded words, also while other
    steps use them; fewer cost some time.
    """
    name = _shipped(docs.sparkSession, model_path)

    @F.arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(name, kept_bytes)
        for part in chain.from_iterable(map(text_slices, columns)):
            texts = part.to_pylist()
            ids = codec.encode_all(texts)
            sizes = np.array([*map(len, ids)], np.int64)
            same = [codec.decode(i.tolist()) == (t or "") for i, t in zip(ids, texts)] if verify else [None] * len(texts)
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(ids)),
                 pa.array(sizes), pa.array(same, pa.bool_())], names=["token_ids", "n_tokens", "round_trip"])

    return with_fields(docs, encode("text"), ["token_ids", "n_tokens"] + ["round_trip"] * verify)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``; missing ids give a missing text."""
    name = _shipped(encoded.sparkSession, model_path)

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else _codec(name).decode(i.tolist()) for i in ids], dtype=object)

    return encoded.withColumn("decoded", decode("token_ids"))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every stored document, and whether decoding them gives its text back."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, default_model(), verify=True).select("doc_id", "n_tokens", "token_ids", "round_trip")
