"""Packs tokenised documents into training sequences of a fixed length.

Each task keeps a fixed number of open windows.  What a document leaves after
its full sequences goes where it fits best; when it fits nowhere, its head
fills the fullest window, which is then complete.  What the tasks leave open
is packed once more.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regolith.llm.byte_bpe import SPLIT, byte_characters
from regolith.llm.tables import stored

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 64
#: Tasks whose leftovers are packed together.
TASKS_MERGED = 1000
END_ID = 0

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "open_ids binary")


@lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], list[int]]:
    """Ids of a text by the tokenizers file ``path``, without added special tokens.

    A byte-level BPE whose merges stand in the order of their ids is run by
    tiktoken, which gives the same ids several times faster; any other file is
    run by the tokenizers library.
    """
    whole = lru_cache(lambda: Tokenizer.from_file(path))
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
    splitter = spec["pre_tokenizer"] or {}
    merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model.get("merges", [])]
    plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not splitter.get("add_prefix_space") \
        and not spec["normalizer"] and all(t["special"] for t in spec["added_tokens"])
    if model["type"] == "BPE" and plain and merged == sorted(merged):
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special}
        fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

        def encode(text: str) -> list[int]:
            try:
                return fast.encode(text, allowed_special="all")
            except ValueError:  # its splitter gives up on a very long run of white space
                return whole().encode(text, add_special_tokens=False).ids
        return encode
    return lambda text: whole().encode(text, add_special_tokens=False).ids


class Packer:
    """Places pieces into windows; ``rows`` collects the pieces of complete windows."""

    def __init__(self, first_sequence: int, tokens: int, windows: int):
        self.next, self.tokens, self.windows = first_sequence, tokens, windows
        self.open: list[list] = []  # [tokens used, pieces]
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        at = 0
        for doc, start, ids, doc_tokens in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, self.next, at, None))
            at += len(ids)
        self.next += 1

    def add(self, doc: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        while len(ids) >= self.tokens:
            self.close([(doc, start, ids[:self.tokens], doc_tokens)])
            start, ids = start + self.tokens, ids[self.tokens:]
        while len(ids):
            room = self.tokens - len(ids)
            best = max((w for w in self.open if w[0] <= room), key=lambda w: w[0], default=None)
            if best is None and len(self.open) < self.windows:
                best = [0, []]
                self.open.append(best)
            if best is None:  # fits nowhere: its head completes the fullest window
                best = max(self.open, key=lambda w: w[0])
            n = min(len(ids), self.tokens - best[0])
            best[0] += n
            best[1].append((doc, start, ids[:n], doc_tokens))
            start, ids = start + n, ids[n:]
            if best[0] == self.tokens:
                self.close(best[1])
                self.open = [w for w in self.open if w is not best]

    def merge_open(self) -> None:
        """Packs the open windows into each other until at most one is left."""
        pieces = [p for w in sorted(self.open, key=lambda w: -w[0]) for p in w[1]]
        self.open, self.windows = [], 1
        for p in pieces:
            self.add(*p)

    def taken(self) -> pa.RecordBatch:
        names = [c.split(" ")[0] for c in SCHEMA.split(", ")]
        rows, self.rows = self.rows, []
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if n == "open_ids" else pa.int64()) for n, c in zip(names, columns)], names)


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """One row per piece of a document: where it starts there and in its sequence.

    ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens`` (with the closing id 0),
    ``sequence_id``, ``offset``.  Every id lies in one piece.  Every sequence
    is full but for the last of each final task.  NULL and empty texts have
    only the closing id; NULL and repeated doc_ids are packed like any other.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << 32, sequence_tokens, open_windows)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                packer.add(doc, 0, ids, len(ids))
            yield packer.taken()
        packer.merge_open()
        for _, pieces in packer.open:
            packer.rows += [(doc, start, len(ids), None, n, None, None, ids.tobytes()) for doc, start, ids, n in pieces]
        yield packer.taken()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer((1 << 62) + (TaskContext.get().partitionId() << 32), sequence_tokens, open_windows)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], row["start"], np.frombuffer(row["open_ids"], "<u4"), row["doc_tokens"])
            yield packer.taken()
        packer.merge_open()
        for _, pieces in packer.open:
            packer.close(pieces)
        yield packer.taken()

    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    packed = stored(narrow.mapInArrow(pack, SCHEMA).withColumn("task", F.spark_partition_id()), "packed")
    left = packed.where("open_ids is not null")
    tasks = (left.agg(F.max("task")).first()[0] or 0) // TASKS_MERGED + 1
    merged = left.repartition(tasks, "task").drop("task").mapInArrow(merge, SCHEMA)
    return packed.where("open_ids is null").drop("task").union(merged).drop("open_ids")
