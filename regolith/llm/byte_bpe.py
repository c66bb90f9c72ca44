"""Byte-level BPE encoding and decoding with the tokenizers library.

A rank file lists byte strings.  The library works on characters, so each byte
stands for one printable character; decoding reverses that table, which also
restores characters whose bytes fall into several tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

#: How the published rank files expect text to be split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one rank file (lines of base64 bytes and a rank)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        letters = byte_characters()
        named = {token: "".join([letters[b] for b in token]) for token in self.ranks}
        merges = []
        for token in sorted(self.ranks, key=self.ranks.get):
            # any neighbours that together make a listed token may merge, at that token's rank
            merges += [(named[token[:k]], named[token[k:]]) for k in range(1, len(token))
                       if token[:k] in self.ranks and token[k:] in self.ranks]
        vocabulary = {named[token]: rank for token, rank in self.ranks.items()}
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        size = max(self.ranks.values()) + 1
        self.bytes_of, self.digits_of = [b""] * size, [str(i) for i in range(size)]
        for token, rank in self.ranks.items():
            self.bytes_of[rank] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_with_offsets(self, texts: list[str]) -> list[tuple[list[int], list[tuple[int, int]]]]:
        """Ids and the characters [start, end) each token touches; tokens inside one character share it."""
        return [(e.ids, e.offsets) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def digits(self, ids: list[int]) -> str:
        """The decimal ids joined by commas."""
        return ",".join(map(self.digits_of.__getitem__, ids))


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The encoder of ``path``, built once per Python worker."""
    return ByteBpe(path)


def _groups(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[list[str]]:
    """The texts (NULL: empty) in lists of about ``most_bytes``, which bounds the encoder's memory."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= most_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``starts``, ``ends`` (character offsets) of every text; NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks)
        for batch in batches:
            done = 0
            for texts in _groups(batch["text"]):
                found = bpe.encode_with_offsets(texts)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(done, len(texts)), pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
                    *[pa.array([[o[k] for o in at] for _, at in found], pa.list_(pa.int32())) for k in (0, 1)],
                ], ["doc_id", "ids", "starts", "ends"])
                done += len(texts)
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, ids array<int>, starts array<int>, ends array<int>")


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``text`` (binary) of every row of ``encoded(doc_id, ids)``; NULL ids give empty bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks)
        for batch in batches:
            texts = [bpe.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.binary())], ["doc_id", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text binary")


def encoding_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Encodes every text, decodes the ids again and returns digests of both.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded bytes), one row per
    document.  NULL and empty texts have no tokens.  Nothing is shuffled.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(ranks)
        for batch in batches:
            n, ids_hash, text_hash = [], [], []
            for texts in _groups(batch["text"]):
                for ids in bpe.encode(texts):
                    n.append(len(ids))
                    ids_hash.append(hashlib.sha256(bpe.digits(ids).encode()).hexdigest())
                    text_hash.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
