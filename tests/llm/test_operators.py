"""Each operator against a brute-force version, an exact round trip or held-out accuracy.

All texts, pages, vectors and conversations here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from regolith.llm import (byte_bpe, components, conversations, embedding_copies, exact_copies, language_id, licences,
                          packing, repeated_passages, simhash, warc)
from regolith.llm.tables import stored

WORDS = ["stone", "river", "rain", "étude", "lime", "soil", "a", "of", "basalt", "field"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_number string, fingerprint int"


def odd_texts(seed: int, n: int = 120) -> list[tuple]:
    """Made-up texts with copies, near-copies, blanks, NULLs, repeated ids and one long text."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 80))) for _ in range(n)]
    texts += [t.replace(" ", "\n\t", 2) for t in texts[:20]] + [t + " end" for t in texts[:20]] + texts[:10]
    texts += ["", None, " ", "\n", "x", "word " * 30_000, "word " * 30_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (3, "other text"), (None, texts[5]), (None, None)]
    rng.shuffle(rows)
    return [(i, t, "en", "s", len(t or ""), "clash", 1) for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return stored(spark.createDataFrame(odd_texts(1), DOCS).repartition(5, F.lit(1), "n_chars"), "test_docs")


@pytest.fixture(scope="module")
def nothing(spark):
    return stored(spark.createDataFrame([], DOCS), "test_docs")


def least_reachable(n: int, links) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 299), (299, 300)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {299: 299, 300: 299}


@pytest.mark.parametrize("block", [16, 8192])
def test_exact_copies(docs, block):
    rows = docs.collect()
    norm = [re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "") for r in rows]
    ids = collections.defaultdict(list)
    for r, t in zip(rows, norm):
        ids[t].append(r.doc_id)
    want = collections.Counter((r.doc_id, min((i for i in ids[t] if i is not None), default=None), len(ids[t]),
                                hashlib.sha256(t.encode()).hexdigest()) for r, t in zip(rows, norm))
    got = exact_copies.exact_copies(docs, block).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(ids)


def test_frequent_blocks_are_dealt_and_named_alike(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "HOT_ROWS", 10)
    df = stored(spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "same").otherwise(
        F.col("id").cast("string")).alias("text")), "test_docs")
    got = exact_copies.exact_copies(df).where("doc_id % 2 = 0").select("keep_id", "group_size").distinct().collect()
    assert got == [(0, 250)]


def test_covering_masks_miss_no_pair():
    masks = [m & (1 << 64) - 1 for m in simhash.covering_masks(4)]
    rng = random.Random(2)
    for _ in range(3000):
        flipped = sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
        assert any(not flipped & m for m in masks)


def test_simhash_near_copies(docs):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = docs.collect()
    prints = [brute(r.text) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    root = least_reachable(len(rows), links)
    least = {}
    for r, k in zip(rows, root):
        if r.doc_id is not None:
            least[k] = min(r.doc_id, least.get(k, r.doc_id))
    want = collections.Counter((r.doc_id, p, least.get(k)) for r, p, k in zip(rows, prints, root))
    got = simhash.near_copies(docs).collect()
    assert collections.Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == want
    assert simhash.drop_near_copies(docs).count() == len(set(root))


def test_embedding_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_copies, "CELL_ROWS", 8)  # so that buckets are dealt into cells
    rng = np.random.default_rng(3)
    base = rng.standard_normal((12, 16))
    vectors = [(base[i % 12] + rng.standard_normal(16) * 0.12).tolist() for i in range(150)]
    vectors += [vectors[0]] * 9 + [[0.0] * 16, None, [], [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    x = np.array(vectors[:159])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    root = least_reachable(159, zip(*np.nonzero(near)))
    got = {r.vec_id: r for r in embedding_copies.embedding_copies(
        spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"), miss=1e-9).collect()}
    assert [got[i].n_links for i in range(159)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(159)] == root
    assert all(got[i][1:] == (0, i, True) for i in range(159, len(vectors)))


@pytest.mark.parametrize("least", [0, 10_000])
def test_repeated_passages(docs, monkeypatch, least):
    # with 0, names in more than one text in 200 are spread over tasks; with 10,000, none are
    monkeypatch.setattr(repeated_passages, "LEAST_TEXTS", least)
    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, (r.text or "").encode()) for r in docs.collect()]
    first = {}
    for d, t in rows:
        for q in range(len(t) - 49):
            g = t[q:q + 50]
            first[g] = min(d, first.get(g, d))
    want = collections.Counter()
    for d, t in rows:
        gone = np.zeros(len(t), bool)
        for q in range(len(t) - 49):
            if first[t[q:q + 50]] < d:
                gone[q:q + 50] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want[len(t), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    got = repeated_passages.without_repeats(docs, keep_text=False).collect()
    assert collections.Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want


def test_slices_pick_as_the_whole_text_does(monkeypatch):
    text = "".join(random.Random(4).choices("abc ", k=3000)).encode()
    whole = np.concatenate([p for _, _, p in repeated_passages._slices(text)])
    monkeypatch.setattr(repeated_passages, "SLICE", 256)
    assert np.array_equal(np.concatenate([p for _, _, p in repeated_passages._slices(text)]), whole)


def test_alike_positions_of_a_text_share_one_pick(monkeypatch):
    text = ("the same line again\n" * 400 + "".join(random.Random(5).choices("abc ", k=900))).encode()
    monkeypatch.setattr(repeated_passages, "SLICE", 2048)
    padded, kept = bytes(25) + text + bytes(25), 0
    for (_, _, plain), (_, _, shared, at, _) in zip(repeated_passages._slices(text), repeated_passages._shared_slices(text)):
        assert all(padded[p:p + 75] == padded[q:q + 75] for p, q in zip(plain, shared))
        assert np.array_equal(np.unique(shared), at)
        kept += len(at)
    assert kept < 150


def test_byte_bpe_equals_tiktoken_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.load(path)
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(5)
    texts = ["".join(rng.choices(["a", "aa", " ", "\n", "é", "中", "🙂", "'s", "12", "-", "́"], k=60)) for _ in range(2000)]
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids == known.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    encoded = byte_bpe.encode_texts(docs, path)
    back = collections.Counter(bytes(r.text).decode() for r in byte_bpe.decode_texts(encoded, path).collect())
    assert back == collections.Counter(r.text or "" for r in docs.collect())


def test_packing_holds_every_id_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    ids_seen = collections.Counter(r.doc_id for r in docs.collect())
    for row in docs.collect():
        if ids_seen[row.doc_id] == 1:
            ids, at = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4"), 0
            for r in sorted(by_doc[row.doc_id], key=lambda r: r.start):
                assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
                at += r.length
            assert at == len(ids)
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 1024
    assert len(by_sequence) <= sum(r.length for r in got) // 1024 + 1


def test_archives_give_pages_back(spark):
    long, equal = "é<p>" * 20_000, "same page " * 20
    rows = [(5, "u\r\nX: 1", equal), (2, "v", equal), (9, None, equal), (None, "w", equal), (1, "x", "short"), (3, "x", "short"),
            (4, "y", None), (6, "z", long), (7, "q", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"), (8, "z", long)]
    pages = stored(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), "test_pages")
    got = sorted(warc.archived_pages(pages).collect(), key=lambda r: (r.page_id is None, r.page_id))
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in got}
    texts = {p: (h or "").encode() for p, _, h in rows}
    assert all(r.complete and (r.payload_bytes, r.payload_digest) ==
               (len(texts[r.page_id]), hashlib.sha256(texts[r.page_id]).hexdigest()) for r in got)
    assert kinds == {5: ("revisit", 2), 9: ("revisit", 2), None: ("revisit", 2), 8: ("revisit", 6),
                     **{i: ("response", None) for i in (1, 2, 3, 4, 6, 7)}}


def test_broken_framing_is_told():
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    assert warc.payload_of(head + b"3\r\nabc\r\n2;x=1\r\nde\r\n0\r\n\r\n") == b"abcde"
    assert warc.payload_of(head + b"9\r\nabc\r\n0\r\n\r\n") is None and warc.payload_of(head + b"zz") is None


def test_licences_equal_a_comparison_without_pruning(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "licensed under the apache license, version 2", None, "", "MIT",
             licences.TEMPLATES[3][1].replace(" ", "\n"), "This work is licensed under the GNU General Public License, version 3!",
             "Licensed under CC BY-NC 4.0", "the license of the river is under the stone",
             "the mit the mit license under the\nMIT license the MIT. Released under the the MIT License released under the stone"]
    got = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        best = {}
        words = licences.template_words(text or "")
        for name, template in licences.TEMPLATES:
            size = len(licences.template_words(template))
            windows = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
            for part in [*(text or "").splitlines(), text or "", *windows]:
                pairs, other = set(licences.template_pairs(part)), set(licences.template_pairs(template))
                dice = 2 * len(pairs & other) / (len(pairs) + len(other))
                if dice >= 0.8:
                    best[name] = max(dice, best.get(name, 0))
        assert {x.licence: x.dice for x in got[i].licences} == best
        assert got[i].licence == min(best, key=lambda n: (-best[n], n), default=None)


def test_licence_texts_and_headers_are_found_across_lines(spark):
    texts = dict(licences.TEMPLATES)
    header = next(t for name, t in licences.TEMPLATES if name == "GPL-3.0-or-later")
    code = "\n".join(f"x{i} = f(x{i - 1}, {i})" for i in range(300))
    full = ["MIT", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "GFDL-1.3-only", "CC0-1.0",
            "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0"]
    cases = [(name, f"Copyright (c) 2020 Foo Bar\n\n{texts[name]}\n{code}") for name in full]
    cases += [("GPL-3.0-or-later", "# " + "\n# ".join(textwrap.wrap(header, 70)) + "\n" + code),
              ("MIT", "Copyright 2020 Foo Bar. Released under the MIT License."), (None, code)]
    rows = [(i, text) for i, (_, text) in enumerate(cases)]
    got = {r.doc_id: r for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (name, _) in enumerate(cases):
        assert {x.licence: x.dice for x in got[i].licences}.get(name) == (name and 1.0), name


def test_repeated_notices_count_once(spark):
    notice = "\n".join(textwrap.wrap(licences.TEMPLATES[3][1], 70))
    found = licences.find_licences(spark.createDataFrame([(1, "\n".join([notice] * 4))], "doc_id long, text string"))
    assert found.first().licence == "MIT"


def test_only_longest_conversations_stay(spark):
    log = {1: "ab", 2: "abc", 3: "abc", 4: "abd", 5: "b", 6: "abcd", 7: "a"}
    rows = [(c, i, "user" if i % 2 == 0 else "assistant", t) for c, turns in log.items() for i, t in enumerate(turns)]
    rows += [(None, 0, "user", "x"), (8, None, None, None), (6, 0, "user", "a")]
    got = {r.conv_id: r for r in conversations.render_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {4, 5, 6, 8}
    assert got[5].rendered == "<|im_start|>user\nb<|im_end|>\n" and got[6].n_turns == 4


def test_language_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.union(spark.createDataFrame([(-1, None, "en"), (-2, "12 !?", None), (-3, "", "fr")], docs.schema))
    model = language_id.fit(docs, ~language_id.held_out())
    found = language_id.predict(docs, model).drop("text").collect()
    tested = [r for r in found if r.doc_id >= 0 and zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.98 * len(tested) > 0
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id < 0)
    assert all(0 <= r.score <= 1 for r in found)


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda languages, texts, labels: languages)
    label = F.when(F.col("id") < 25, "cy").when(F.col("id") < 28, "typo").otherwise("en")
    docs = spark.range(40_000).select(F.concat(F.lit("text "), "id").alias("text"), label.alias("lang"))
    assert language_id.fit(docs, F.lit(True)) == ["cy", "en"]


def test_copies_of_a_text_are_learned_once(spark, monkeypatch):
    monkeypatch.setattr(language_id, "train", lambda languages, texts, labels: len(texts))
    docs = spark.range(700).select(F.when(F.col("id") < 690, "the same text").otherwise(F.concat(F.lit("text "), "id")).alias("text"),
                                   F.lit("en").alias("lang"))
    assert language_id.fit(docs, F.lit(True)) == 11


def test_empty_tables(spark, nothing):
    tokens = os.environ["TOKENIZER_DIR"]
    for out in (exact_copies.exact_copies(nothing), simhash.near_copies(nothing), repeated_passages.without_repeats(nothing),
                packing.pack_documents(nothing, os.path.join(tokens, "byte_bpe_50k.json")), licences.find_licences(nothing),
                byte_bpe.encoding_digests(nothing, os.path.join(tokens, "byte_bpe_multi_50k.tiktoken")),
                language_id.identified(nothing),
                warc.archived_pages(stored(spark.createDataFrame([], "page_id long, url string, html string"), "test_pages")),
                embedding_copies.embedding_copies(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                conversations.render_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))):
        assert out.count() == 0


def test_stages_keep_columns_and_take_effect(spark, docs):
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        out = stored(stage(spark, docs, ""), "test_stage")
        assert out.dtypes == docs.dtypes and 0 < out.count() < docs.count(), name
