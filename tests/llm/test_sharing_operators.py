"""Ranked search, fingerprints and the conversation trie against brute-force versions.

All texts and chat turns here are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from regolith.llm import conversation_trie, fingerprints, lexical_search

WORDS = ["stone", "River", "rain", "étude", "lime", "soil", "a", "of", "basalt", "field", "x-1", "中文", "..."]


def texts(seed: int, n: int) -> list[str | None]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, k=rng.randrange(0, 60))) for _ in range(n)] + [None, "", " .,; ", "lime " * 5000]


# ---------------------------------------------------------------- ranked search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, most):
    counted = [(i, collections.Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_words = len(counted), sum(sum(c.values()) for _, c in counted)
    df = collections.Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, words in items.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // n_words
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if t in c), i is None, i))
        best = sorted((s for s in scores if s[0]), key=lambda s: (s[0], s[1], s[2] or 0))[:most]
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(best)]
    return out


@pytest.mark.parametrize("queries", [2000, 7])
def test_search_finds_the_best_documents_of_every_item(spark, queries):
    docs = [*enumerate(texts(1, 150)), (5, "lime soil"), (5, "lime soil"), (None, "basalt lime soil")]
    rng = random.Random(2)
    asked = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(1, 6)))) for i in range(30)] + [(30, None), (31, "..."), (3, "field"), (32, "unheard")]
    items = collections.defaultdict(set)
    for i, t in asked:
        items[i] |= set(TERM.findall((t or "").translate(LOWER)))
    got = lexical_search.best_documents(
        spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame(asked, "item_id long, text string"), most=4, queries=queries)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(ranked(docs, items, 4), key=str)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "lime")], "item_id long, text string")
    assert lexical_search.best_documents(docs, items).count() == 0
    assert lexical_search.best_documents(items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_shared_sums_add_every_term_once():
    rng = random.Random(3)
    sets = [set(rng.sample(range(12), rng.randrange(1, 9))) for _ in range(60)]
    sums = lexical_search.SharedSums(sets, 12)
    scores = np.zeros((sums.n_nodes, 3), np.int64)
    scores[:12] = np.arange(36).reshape(12, 3) ** 3
    want = [scores[sorted(s)].sum(axis=0) for s in sets]
    assert np.array_equal(sums.add_up(scores), want)
    assert len(sums.parts) < sum(map(len, sets)) / 2  # most terms come in through shared sums


# ---------------------------------------------------------------- fingerprints

def similarity(a: str, b: str) -> float:
    a, b = (collections.Counter(t.lower().split()) for t in (a, b))
    return (a & b).total() / ((a | b).total() or 1)


def test_likeness_estimates_the_shared_part_of_the_words(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    pairs = []
    for k in range(200):
        a = rng.choices(vocabulary, k=rng.randrange(20, 300))
        kept = int(len(a) * k / 200)
        pairs.append((" ".join(a), " ".join(a[:kept] + rng.choices(vocabulary, k=len(a) - kept))))
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("f", fingerprints.fingerprints(F.col("a"), F.col("b"))) \
        .select("a", "b", fingerprints.likeness(F.col("f")[0], F.col("f")[1]).alias("near")).collect()
    error = np.array([r.near - similarity(r.a, r.b) for r in rows])
    assert abs(error.mean()) < 0.01  # 200 pairs x 128 samples
    assert np.sqrt((error ** 2).mean()) < 0.05  # sqrt(0.25 / 128) at most


def test_equal_texts_have_equal_fingerprints(spark):
    all_texts = texts(5, 40) * 2 + [" ".join(f"w{i}" for i in range(30_000))] * 2
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(all_texts)], "doc_id long, text string, fingerprint string").repartition(7)
    got = {r.doc_id: r.fingerprint for r in fingerprints.document_fingerprints(docs).collect()}
    by_words = collections.defaultdict(set)
    for i, t in enumerate(all_texts):
        by_words[tuple(sorted((t or "").lower().split()))].add(got[i])
    assert all(len(prints) == 1 for prints in by_words.values())
    assert len(set(got.values())) == len(by_words)
    assert fingerprints.document_fingerprints(docs.where("doc_id < 0")).count() == 0


# ---------------------------------------------------------------- conversation trie

def trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes, children = collections.defaultdict(list), collections.defaultdict(list)
    for c, turns in conversations.items():
        for k in range(len(turns) + 1):
            nodes[tuple(turns[:k])].append(c)
    totals, rows = {}, []
    for n in sorted(nodes, key=len, reverse=True):
        members, below = nodes[n], [totals[k] for k in children[n]]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
        totals[n] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members) - 1) * words)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(n))
        rows.append((min(members), len(n), min(nodes[n[:-1]]) if n else None, len(members), len(below), *totals[n],
                     hashlib.sha256(ends.encode()).hexdigest()))
        if n:
            children[n[:-1]].append(n)
    return sorted(rows, key=str)


@pytest.mark.parametrize("piece", [10_000, 3])
def test_trie_equals_a_plain_one(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "PIECE", piece)
    rng = random.Random(6)
    turns, plain = [], {}
    for c in range(-3, 90):
        own = [(rng.choice(["user", "assistant"]), rng.choice(["hello there", "soil ?", ""])) for _ in range(rng.randrange(1, 7))]
        own = own if c % 3 else [("user", "hi"), ("assistant", "how can I help")]  # a third are copies
        plain[c] = own
        turns += [(c, k * 5000 if k else None, r or None, t or None, 1) for k, (r, t) in enumerate(own)]
    plain[200] = [("user", "again") for _ in range(75)]
    plain[201] = plain[200][:70] + [("user", "stop")]
    turns += [(c, k, *t, 1) for c in (200, 201) for k, t in enumerate(plain[c])] + [(None, 1, "user", "lost", 1)]
    plain |= {500: [], 501: []}
    rng.shuffle(turns)
    got = conversation_trie.conversation_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, depth int"),
                                              spark.createDataFrame([(500,), (501,), (1,), (None,)], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == trie(plain)


def test_trie_without_conversations(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
