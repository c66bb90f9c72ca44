"""Operators on input that is easy to get wrong: many files, split characters, endless white space, lost segments.

All texts, records and vectors here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regolith.llm import byte_bpe, conversations, embedding_copies, exact_copies, language_id, packing, repeated_passages, warc
from regolith.llm.tables import numbered, stored

DOCS = "doc_id long, text string, lang string, n_chars long"


def test_rows_keep_their_numbers_when_files_are_cut_differently(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 1000).alias("text"))
    docs = stored(docs.repartition(12), "test_docs")
    found = stored(exact_copies.exact_copies(docs).where("kept"), "test_kept")
    before = dict(map(tuple, numbered(docs, "n").select("n", "doc_id").collect()))
    cores = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "64")
        assert dict(map(tuple, numbered(docs, "n").select("n", "doc_id").collect())) == before and len(before) == 3000
        kept = numbered(docs, "row").join(found.select("row"), "row", "left_semi")
        assert {r.doc_id for r in kept.collect()} == set(range(1000))
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism") if cores is None else spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)


def test_packing_of_a_million_spaces(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "b"
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0], "<u4")
    at = 0
    for r in sorted(packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), path).collect(), key=lambda r: r.start):
        assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
        at += r.length
    assert at == len(ids)


def test_digests_of_ids_and_decoded_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.load(path).ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "the", " ", "\n", "é", "中", "🙂", "'s", "12"], k=rng.randrange(90))) for _ in range(200)] + [None, "x " * 30_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.encoding_digests(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = known.encode_ordinary(text or "")
        assert got[i] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_conversations_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    log = {c: [rng.choice("ab") for _ in range(rng.randrange(1, 6))] for c in range(60)} | {99: ["a"] * 800, 98: ["a"] * 799}
    rows = [(c, k, "user", t) for c, turns in log.items() for k, t in enumerate(turns)]
    want = {c for c, t in log.items() if not any(
        u[:len(t)] == t and (len(u) > len(t) or d < c) for d, u in log.items() if d != c)}
    got = conversations.longest_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id for r in got.select("conv_id").collect()} == want


def test_network_gradients_equal_small_differences():
    rng = np.random.default_rng(3)
    layer = language_id.Direction(rng, units=4)
    x, weight = rng.integers(0, 256, (7, 5)), rng.standard_normal((7, 5, 4)).astype(np.float32)
    layer.forward(x, keep=True)
    loss = lambda: float((layer.forward(x).astype(np.float64) * weight).sum())
    for p, grad in zip(layer.p, layer.backward(x, weight)):
        places = np.argwhere(np.abs(grad) > 0.05)[:40]
        assert len(places)
        for i in map(tuple, places):
            kept = p[i]
            p[i] = kept + 0.01
            up = loss()
            p[i] = kept - 0.01
            down = loss()
            p[i] = kept
            assert (up - down) / 0.02 == pytest.approx(grad[i], rel=0.02, abs=0.01)


def test_predictions_replace_columns_of_their_names(spark):
    docs = spark.createDataFrame([(1, "12", "x", 1, True)], "doc_id long, text string, Score string, lang_pred int, has_letter boolean")
    got = language_id.predict(docs, None)
    assert got.columns == ["doc_id", "text", "lang_pred", "score", "lang_bytes"] and tuple(got.first())[2:4] == ("und", 0.0)


def test_records_with_lost_segments_are_incomplete(spark, scratch):
    def record(name, number, data, total=None):
        lines = ["WARC/1.1", f"WARC-Type: {'response' if number == 1 else 'continuation'}", f"WARC-Segment-Number: {number}",
                 f"WARC-Record-ID: <{name}{'' if number == 1 else ':' + str(number)}>", f"Content-Length: {len(data)}"]
        lines += [f"WARC-Segment-Origin-ID: <{name}>"] * (number > 1) + [f"WARC-Segment-Total-Length: {total}"] * (total is not None)
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + data + b"\r\n\r\n"
    records = [record("whole", 3, b"ef", 6), record("whole", 1, b"ab"), record("lost", 1, b"ab"), record("lost", 3, b"ef", 6), record("whole", 2, b"cd"),
               record("wrong", 1, b"ab"), record("wrong", 2, b"cd", 9), record("unended", 1, b"ab"), record("unended", 2, b"cd")]
    for i, part in enumerate((records[:4], records[4:])):  # segments of a record lie in two archives
        with open(os.path.join(scratch, f"{i}.warc"), "wb") as f:
            f.write(b"".join(part))
    got = {r.record_id: (r.complete, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, scratch).collect()}
    assert got == {"<whole>": (True, b"abcdef"), "<lost>": (False, None), "<wrong>": (False, None), "<unended>": (False, None)}


def test_only_split_characters_go_with_a_passage(spark):
    passage = "é" * 40 + "x" * 30
    # © ends with the same byte as é, so the repeated bytes begin inside it; the marks of unreadable characters stood in the text before
    texts = ["first " + passage, "\ufffd start ©" + passage[1:] + " end \ufffd", "nothing repeated here \ufffd", None]
    docs = stored(spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in enumerate(texts)], DOCS), "test_docs")
    got = {r.doc_id: (r.text, r.n_chars) for r in repeated_passages.drop_repeats(docs).collect()}
    cut = "\ufffd start  end \ufffd"
    assert got == {0: (texts[0], 76), 1: (cut, len(cut)), 2: (texts[2], len(texts[2])), 3: (None, 0)}


def test_pairs_near_the_threshold_are_found(spark):
    rng = np.random.default_rng(4)
    n, size = 8000, 64
    a = rng.standard_normal((n, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.standard_normal((n, size))
    side -= (side * a).sum(axis=1, keepdims=True) * a
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = rng.uniform(0.901, 0.93, (n, 1))
    b = cosine * a + np.sqrt(1 - cosine ** 2) * side
    rows = spark.createDataFrame(list(enumerate(np.concatenate([a, b]).tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.component_id for r in embedding_copies.embedding_copies(rows).collect()}
    assert sum(got[i + n] == i for i in range(n)) >= 0.99 * n
    assert collections.Counter(got.values()).most_common(1)[0][1] == 2
