"""Ranked word search for many queries at once.

Queries share words.  Sets of words that several queries share are mined
first; each document's score for such a set is then summed once, and the
scores of the queries are put together from those sums and single words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regolith.llm.tables import stored

#: Queries that are answered in one pass over the documents.
QUERIES = 2_000
#: Scores that a task holds at once.
SCORES = 1 << 22
LAST = (1 << 63) - 1

# terms are runs of letters and digits; every character outside ASCII is part of a term
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, with A-Z in lower case; NULL has none."""
    return (text or b"").translate(_FOLD).split()


class SharedSums:
    """How the sums of several term sets are put together from sums they share.

    ``sets`` hold term numbers below ``n_terms``.  Each set is ordered by how
    many sets have a term, so that common terms are neighbours.  Neighbours
    that two or more sets have are joined to a new node, over and over.
    ``levels`` lists the nodes to add up, those of a level independent of each
    other.
    """

    def __init__(self, sets: list[set[int]], n_terms: int):
        common = Counter(t for s in sets for t in s)
        left = [sorted(s, key=lambda t: (-common[t], t)) for s in sets]
        self.n_nodes, self.levels = n_terms, []
        while True:
            pairs = Counter(p for s in left for p in zip(s, s[1:]))
            node: dict[tuple[int, int], int] = {}
            for s in left:
                i = 0
                while i < len(s) - 1:
                    pair = s[i], s[i + 1]
                    if pairs[pair] > 1 and (i + 2 == len(s) or pairs[pair] >= pairs[pair[1], s[i + 2]]):
                        s[i:i + 2] = [node.setdefault(pair, self.n_nodes + len(node))]
                    i += 1
            if not node:
                break
            self.levels.append((self.n_nodes, *map(np.array, zip(*node))))
            self.n_nodes += len(node)
        self.starts = np.cumsum([0, *map(len, left[:-1])])
        self.parts = np.array([t for s in left for t in s], np.int64)

    def add_up(self, scores: np.ndarray) -> np.ndarray:
        """One row of sums per set; the first rows of ``scores`` hold the terms, the others are filled in."""
        for at, a, b in self.levels:
            np.add(scores[a], scores[b], out=scores[at:at + len(a)])
        return np.add.reduceat(scores[self.parts], self.starts, axis=0)


def _postings(number: dict[bytes, int]) -> Callable:
    """Per document with terms: how many it has, and which of the numbered ones how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, found, counts = [], [], [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = terms(text.as_py())
                if words:
                    tf = Counter(map(number.get, words))
                    tf.pop(None, None)
                    ids.append(doc)
                    sizes.append(len(words))
                    found.append(list(tf.keys()))
                    counts.append(list(tf.values()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])
    return run


def _best(items: list[int | None], sums: SharedSums, weights: np.ndarray, n_docs: int, n_words: int, most: int) -> Callable:
    """The ``most`` best documents of a task for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((len(items), most), np.int64)
        docs = np.full((len(items), most), LAST)
        step = max(1, SCORES // sums.n_nodes)
        for batch in batches:
            for first in range(0, batch.num_rows, step):
                rows = batch.slice(first, step)
                doc = rows["doc_id"].fill_null(LAST).to_numpy(zero_copy_only=False)
                m = 100 - 90 + 90 * rows["n"].to_numpy() * n_docs // n_words
                at = np.repeat(np.arange(len(doc)), rows["terms"].value_lengths().to_numpy())
                term, tf = rows["terms"].flatten().to_numpy(), rows["counts"].flatten().to_numpy()
                scores = np.zeros((sums.n_nodes, len(doc)), np.int64)
                scores[term, at] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[at]))
                found = sums.add_up(scores)
                low, low_doc = top[:, -1:], docs[:, -1:]
                better = (found > low) | (found == low) & (found > 0) & (doc < low_doc)
                for i in np.flatnonzero(better.any(axis=1)):
                    s, d = np.r_[top[i], found[i, better[i]]], np.r_[docs[i], doc[better[i]]]
                    order = np.lexsort((d, -s))[:most]
                    top[i], docs[i] = s[order], d[order]
        item, place = np.nonzero(top)
        yield pa.RecordBatch.from_arrays(
            [pa.array([items[i] for i in item], pa.int64()), pa.array(docs[item, place]), pa.array(top[item, place])],
            ["item_id", "doc_id", "score"])
    return run


def _search(docs: DataFrame, queries: dict[int | None, set[bytes]], most: int) -> DataFrame:
    number = {t: i for i, t in enumerate(sorted(set().union(*queries.values())))}
    postings = stored(docs.mapInArrow(_postings(number), "doc_id long, n long, terms array<int>, counts array<long>"), "postings")
    n_docs, n_words = postings.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = np.zeros(len(number), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = n  # a row per term of the queries
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)
    sums = SharedSums([{number[t] for t in s} for s in queries.values()], len(number))
    return postings.mapInArrow(_best(list(queries), sums, weights, n_docs, n_words, most), "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10, queries: int = QUERIES) -> DataFrame:
    """The ``most`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Both tables have an id and a ``text``.  Every document is scored for every
    item: a rare term counts more, a repeated one less and less, and terms of
    a long document less.  Equal scores rank by doc_id, NULL last; scores of 0
    are left out.  Rows that share an item_id are one item with the terms of
    all; items without terms and an empty table give no rows.  ``queries``
    items are answered in one pass over the documents, more in further passes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    asked = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    passes = max(1, math.ceil(asked.count() / queries))
    found = []
    for k in range(passes):
        sets: dict[int | None, set[bytes]] = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toLocalIterator():
            sets.setdefault(item, set()).update(terms(text))
        sets = {item: s for item, s in sets.items() if s}
        if sets:
            found.append(_search(texts, sets, most))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= most) \
        .select("item_id", "rank", F.nullif("doc_id", F.lit(LAST)).alias("doc_id"), "score")
