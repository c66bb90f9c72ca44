"""Language of a text from a bidirectional gated recurrent network over its bytes.

The network is small and trained in numpy by backpropagation through time.  It
labels every byte; a document's probabilities are the mean over its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Units per direction, bytes seen on either side of a segment, and bytes labelled per segment.
UNITS, MARGIN, SEGMENT = 8, 16, 256
#: Bound of the training sample: documents per language, and segments of each of them.
SAMPLE_DOCUMENTS, SAMPLE_SEGMENTS = 800, 6
#: A label is learned if it has so many documents, or in small tables this share of the labelled ones; others are taken for errors.
LEAST_DOCUMENTS, LEAST_SHARE = 20, 0.001
TRAIN_BYTES, BATCH, STEPS, RATE = 96, 256, 350, 0.02


class Direction:
    """One gated recurrent layer over byte numbers; rows of ``x`` are time steps, columns are texts.

    Gates are ``(1 + tanh(a)) / 2``.  ``forward`` keeps what ``backward``
    needs only when asked to.
    """

    def __init__(self, rng: np.random.Generator, units: int = UNITS):
        self.p = [(rng.standard_normal(s) * k).astype(np.float32) for s, k in
                  (((256, 3 * units), 0.3), ((units, 2 * units), 0.3), ((units, units), 0.3))]

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        inputs, gates, candidate = self.p
        units = len(candidate)
        steps, texts = x.shape
        h = np.zeros((texts, units), np.float32)
        states = np.empty((steps, texts, units), np.float32)
        a, g = np.empty((texts, 2 * units), np.float32), np.empty((texts, 3 * units), np.float32)
        if keep:
            self.kept = []
        for t in range(steps):
            np.take(inputs, x[t], axis=0, out=g, mode="clip")
            np.matmul(h, gates, out=a)
            a += g[:, :2 * units]
            np.tanh(a, out=a)
            a += 1
            a *= 0.5
            reset = a[:, units:] * h
            new = reset @ candidate
            new += g[:, 2 * units:]
            np.tanh(new, out=new)
            if keep:
                self.kept.append((h, a.copy(), reset, new.copy()))
            new -= h
            new *= a[:, :units]
            h = np.add(h, new, out=states[t])
        return states

    def backward(self, x: np.ndarray, d_states: np.ndarray) -> list[np.ndarray]:
        inputs, gates, candidate = self.p
        units = len(candidate)
        grads = [np.zeros_like(p) for p in self.p]
        d_inputs = np.empty((*x.shape, 3 * units), np.float32)
        dh = np.zeros_like(d_states[0])
        for t in range(len(x) - 1, -1, -1):
            h, a, reset, new = self.kept[t]
            update, r = a[:, :units], a[:, units:]
            dh = dh + d_states[t]
            d_new = dh * update * (1 - new * new)
            d_reset = d_new @ candidate.T
            d_gate = np.concatenate([dh * (new - h), d_reset * h], axis=1) * (2 * a * (1 - a))
            grads[1] += h.T @ d_gate
            grads[2] += reset.T @ d_new
            d_inputs[t, :, :2 * units], d_inputs[t, :, 2 * units:] = d_gate, d_new
            dh = dh * (1 - update) + d_reset * r + d_gate @ gates.T
        hot = np.zeros((256, x.size), np.float32)
        hot[x.ravel(), np.arange(x.size)] = 1
        grads[0] = hot @ d_inputs.reshape(x.size, -1)
        return grads


@dataclass
class Model:
    """Two directions and a softmax layer over the languages."""

    languages: list[str]
    ahead: Direction
    back: Direction
    out: list[np.ndarray]

    def probabilities(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(steps, texts, languages) probabilities with the states of both directions."""
        f, b = self.ahead.forward(x, keep), self.back.forward(x[::-1], keep)[::-1]
        p = f @ self.out[0]
        p += b @ self.out[1]
        p += self.out[2]
        np.exp(p, out=p)
        p /= p.sum(axis=2, keepdims=True)
        return p, f, b


def train(languages: list[str], texts: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> Model:
    """Fits a model to equally long byte rows ``texts``; every byte of a row has the row's label."""
    rng = np.random.default_rng(seed)
    n = len(languages)
    model = Model(languages, Direction(rng), Direction(rng),
                  [(rng.standard_normal((UNITS, n)) * 0.3).astype(np.float32) for _ in range(2)] + [np.zeros(n, np.float32)])
    params = [*model.ahead.p, *model.back.p, *model.out]
    mean, square = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    by_label = [np.flatnonzero(labels == k) for k in range(n)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(r, BATCH // n + 1) for r in by_label])
        x, y = texts[rows].T.astype(np.intp), labels[rows]
        p, f, b = model.probabilities(x, keep=True)
        p[:, np.arange(len(y)), y] -= 1
        p /= p.shape[0] * p.shape[1]
        flat = p.reshape(-1, n)
        grads = [*model.ahead.backward(x, p @ model.out[0].T), *model.back.backward(x[::-1], (p @ model.out[1].T)[::-1]),
                 f.reshape(-1, UNITS).T @ flat, b.reshape(-1, UNITS).T @ flat, flat.sum(axis=0)]
        scale = min(1.0, 1.0 / (1e-9 + float(np.sqrt(sum(float((g * g).sum()) for g in grads)))))
        rate = RATE * (1 - 0.9 * step / steps) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for q, g, m, v in zip(params, grads, mean, square):
            g = g * scale
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            q -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    model.ahead.kept = model.back.kept = None
    return model


def _segments(texts: Iterator[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with MARGIN zeros around each; document, first byte and length of each segment."""
    parts, docs, starts, sizes = [], [], [], []
    at, gap = MARGIN, bytes(MARGIN)
    for d, text in enumerate(texts):
        parts += [gap, text]
        first = np.arange(0, len(text), SEGMENT)
        docs.append(np.full(len(first), d))
        starts.append(first + at)
        sizes.append(np.minimum(SEGMENT, len(text) - first))
        at += len(text) + MARGIN
    data = np.frombuffer(b"".join([*parts, gap]), np.uint8)
    return data, np.concatenate(docs), np.concatenate(starts), np.concatenate(sizes)


def document_probabilities(model: Model, texts: list[bytes], together: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Per text the mean probability of each language, and the number of bytes labelled with each."""
    n = len(model.languages)
    total, labelled = np.zeros((len(texts), n)), np.zeros((len(texts), n), np.int64)
    if not any(texts):
        return total, labelled
    data, docs, starts, sizes = _segments(texts)
    order = np.argsort(-sizes, kind="stable")
    for a in range(0, len(order), together):
        some = order[a:a + together]
        size, steps = sizes[some], int(sizes[some[0]]) + 2 * MARGIN
        step = np.arange(steps)[:, None]
        x = data[np.minimum(starts[some] - MARGIN + step, len(data) - 1)].astype(np.intp)
        x[step >= size + 2 * MARGIN] = 0  # bytes of the next document
        p = model.probabilities(x)[0][MARGIN:-MARGIN]
        real = np.arange(len(p))[:, None] < size
        best = p.argmax(axis=2)
        p *= real[:, :, None]
        np.add.at(total, docs[some], p.sum(axis=0, dtype=np.float64))
        for k in range(n):
            np.add.at(labelled[:, k], docs[some], ((best == k) & real).sum(axis=0))
    return total / np.maximum(1, [[len(t)] for t in texts]), labelled


def fit(docs: DataFrame, may_learn: Column) -> Model | None:
    """Trains on a bounded sample of the rows of ``docs(text, lang)`` where ``may_learn`` holds.

    Of each language, about SAMPLE_DOCUMENTS documents give up to
    SAMPLE_SEGMENTS stretches from anywhere in their text.  Returns None when
    no row has both text and label.
    """
    usable = docs.where(may_learn & F.col("lang").isNotNull() & (F.octet_length("text") > 0)) \
        .select("lang", F.col("text").cast("binary").alias("text"))
    labels = usable.groupBy("lang").count().withColumn("total", F.sum("count").over(Window.partitionBy()))
    counts = {r["lang"]: r["count"] for r in labels.where(
        F.col("count") >= F.least(F.lit(LEAST_DOCUMENTS), LEAST_SHARE * F.col("total"))).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, SAMPLE_DOCUMENTS / n)])
    drawn = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0 < F.coalesce(share[F.col("lang")], F.lit(0.0)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, parts = [], []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py()
                rng = np.random.default_rng(len(text))
                for at in rng.integers(0, max(1, len(text) - TRAIN_BYTES + 1), min(SAMPLE_SEGMENTS, len(text) // TRAIN_BYTES + 1)):
                    langs.append(lang)
                    parts.append(text[at:at + TRAIN_BYTES].ljust(TRAIN_BYTES, b"\0"))
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary())], ["lang", "part"])

    # copies of a text are drawn together and cut alike, so one of each stretch stays
    sample = drawn.mapInArrow(cut, "lang string, part binary").distinct().orderBy("lang", "part").toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return None
    labels = np.array([languages.index(v) for v in sample["lang"].to_pylist()])
    texts = np.frombuffer(b"".join(sample["part"].to_pylist()), np.uint8).reshape(-1, TRAIN_BYTES)
    return train(languages, texts, labels)


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_bytes`` (bytes labelled with each language).

    ``docs`` needs a column ``text``; all its columns return but those with
    the names of the new ones.  Texts that are NULL or hold no letter get
    ``und`` with score 0, as do all without a model.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() not in ("lang_pred", "score", "lang_bytes", "has_letter")])
    schema = docs.schema.simpleString()[7:-1]
    extra = "lang_pred string, score double, lang_bytes map<string,bigint>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = batch["has_letter"].to_pylist()
            texts = [t.as_py().encode() if ok else b"" for t, ok in zip(batch["text"], lettered)]
            names, scores, spread = ["und"] * len(texts), [0.0] * len(texts), [[] for _ in texts]
            if model is not None:
                means, labelled = document_probabilities(model, texts)
                for i in np.flatnonzero(lettered):
                    k = int(means[i].argmax())
                    names[i], scores[i] = model.languages[k], min(1.0, float(means[i, k]))
                    spread[i] = [(model.languages[j], int(labelled[i, j])) for j in np.flatnonzero(labelled[i])]
            yield pa.RecordBatch.from_arrays(
                [*[batch[i] for i in range(batch.num_columns - 1)], pa.array(names), pa.array(scores),
                 pa.array(spread, pa.map_(pa.string(), pa.int64()))],
                [*batch.schema.names[:-1], "lang_pred", "score", "lang_bytes"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("*", letters).mapInArrow(run, f"{schema}, {extra}")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from training: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose language the network recognises with at least ``min_score``; columns as before."""
    columns = docs.columns
    model = fit(docs.select("doc_id", "text", "lang"), ~held_out())
    found = predict(docs.select(F.struct("*").alias("document"), "text"), model)
    return found.where((F.col("lang_pred") != "und") & (F.col("score") >= min_score)) \
        .select(*[F.col("document").getField(c).alias(c) for c in columns])
