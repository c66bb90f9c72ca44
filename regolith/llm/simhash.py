"""Near-copies of documents by SimHash fingerprints.

Fingerprints that differ in few bits are found with covering masks: a family
of bit masks built from a binary code such that any two fingerprints within
the radius are equal under at least one mask.  No linked pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regolith.llm.components import connected_components
from regolith.llm.tables import (WHITE_SPACE, compare_cells, in_cells, merge_labels, numbered, only_rows,
                                 smallest, stored, whole_groups)

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CELL_ROWS = 2048


def fingerprint(words: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of words that are joined by single spaces, as a signed long."""
    if not words:
        return 0
    cuts = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = [0, *(cuts + 1).tolist()]
    ends = [*cuts.tolist(), len(words)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(words[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1:])] or [digest(words, SEED)]
    total, n = np.zeros(64, np.int64), len(hashes)
    packed = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    for at in range(0, n, 65_536):
        total += np.unpackbits(packed[at:at + 65_536], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``row`` (a row number), ``doc_id`` and ``fingerprint`` (long) of every document.

    A-Z are lower-cased, words are runs without white space, and each run of
    ``shingle_words`` words counts as often as it occurs.  A shorter text is
    one shingle; NULL, empty and blank texts get fingerprint 0.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.trim(F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), upper, upper.lower()), WHITE_SPACE, " "))

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(w.as_py(), shingle_words) for w in batch["words"]]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(prints, pa.int64())],
                                             ["row", "doc_id", "fingerprint"])

    narrow = numbered(docs.select("doc_id", "text"), "row").select("row", "doc_id", words.cast("binary").alias("words"))
    return narrow.mapInArrow(hash_batches, "row long, doc_id long, fingerprint long")


def covering_masks(radius: int = MAX_BITS) -> list[int]:
    """Bit masks (signed longs) of which any two values within ``radius`` bits share a masked value.

    Bit i gets a nonzero code word of ``radius + 1`` bits.  A mask exists per
    nonzero vector and keeps the bits whose code word has an odd product with
    it.  ``radius`` differing bits give ``radius`` equations in
    ``radius + 1`` unknowns, so some nonzero vector drops all of them.
    """
    size = 1 << (radius + 1)
    codes = [1 + i % (size - 1) for i in range(64)]
    masks = [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, ["mask", "bits", "cell_a", "cell_b"]):
            value = table["fingerprint"].to_numpy()
            size = np.repeat(np.diff(at), np.diff(at))
            place = np.arange(len(value)) - np.repeat(at[:-1], np.diff(at))
            labels = np.arange(len(value))
            near = np.flatnonzero(place + 1 < size)
            step = 1
            while len(near):
                close = near[np.bitwise_count((value[near] ^ value[near + step]).view(np.uint64)) <= radius]
                labels = merge_labels(labels, close, close + step)
                step += 1
                near = near[place[near] + step < size[near]]
            linked = np.flatnonzero(labels != np.arange(len(value)))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[labels[linked]])], ["a", "b"])
    return compare


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``row``, ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``root`` of every document.

    Documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links, NULL
    only where no document of the component has a doc_id.  ``root`` is the
    component's smallest fingerprint and never NULL.  Copies share one
    fingerprint and are compared once.  A cell of a large bucket returns a
    spanning forest of its links, not all its pairs.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint_classes")
    masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(max_bits)])
    masked = distinct.select("fingerprint", F.posexplode(masks).alias("mask", "kept_bits")) \
        .select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("kept_bits")).alias("bits"))
    cells = in_cells(masked, ["mask", "bits"], "fingerprint", CELL_ROWS)
    links = compare_cells(cells, ["mask", "bits"], _links(max_bits), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    member = distinct.join(roots, "fingerprint", "left") \
        .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = member.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = member.join(named, "root").select("fingerprint", "component_id", "root")
    return prints.join(classes, "fingerprint").select("row", "doc_id", "fingerprint", "component_id", "root")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each component: that with the smallest doc_id.

    ``docs`` is a stored table.  Of rows that share this doc_id, the first stays.
    """
    found = near_copies(docs, shingle_words, max_bits)
    keep = found.groupBy("root").agg(smallest(F.col("doc_id"), F.col("row")).alias("first")) \
        .select(F.col("first.row").alias("row"))
    return only_rows(docs, keep, "row")
