"""Short fingerprints of documents that tell how alike two texts are.

Consistent weighted sampling draws one word of a text per sample, in
proportion to how often it occurs.  The draw for a word depends on the word
and its count alone, so two texts agree in a sample with the probability of
their generalised Jaccard similarity: the words they share, with repeats,
divided by the words that either has.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

SAMPLES = 128
#: Words drawn at once, and texts' words compared at once.
ROWS, SLICE = 256, 32_768
ROWS_AT_ONCE = 100
_STEPS = (np.arange(1, SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[None, :]


def _mixed(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _odd(x: np.ndarray, first: int, bits: int) -> np.ndarray:
    """An odd number below 2^bits from ``bits`` bits of ``x``, that is a uniform number times 2^bits."""
    part = x >> np.uint64(first)
    part &= np.uint64((1 << bits) - 1)
    part |= np.uint64(1)
    return part


def _minus_log(x: np.ndarray, bits: int) -> np.ndarray:
    """``-ln(x / 2^bits)``"""
    out = np.log(x.view(np.int64))
    np.subtract(bits * np.log(2), out, out=out)
    return out


def _draws(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A positive number per word and sample; over the words of a text, the smallest one is the sample.

    Per word and sample there are two gamma numbers, ``r`` and ``c``, and a
    uniform ``b``.  A count ``w`` is rounded down to a step ``t = floor(ln w / r + b)``
    and the draw is ``c exp(-r (t - b + 1))``.  ``r`` is the sum of two
    exponential numbers and ``b`` the share of the second, which gives both
    their distribution and makes the draw of a word that occurs once
    ``c exp(-first)``: it needs one logarithm.
    """
    x = _mixed(words[:, None] + _STEPS)
    first = _odd(x, 44, 20).view(np.int64) * 0.5 ** 20  # exp(-first exponential number)
    pair = _odd(x, 0, 22)
    pair *= _odd(x, 22, 22)
    drawn = _minus_log(pair, 44)
    drawn *= first
    again = np.flatnonzero(counts > 1)
    if len(again):
        second = _minus_log(_odd(_mixed(x[again] + np.uint64(1)), 0, 52), 52)
        r = second - np.log(first[again])
        t = np.floor((np.log(counts[again])[:, None] + second) / r)
        drawn[again] *= np.exp(-r * t)
    return drawn.astype(np.float32)


def signatures(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text: four hexadecimal digits per sample.

    Words are runs without white space, with A-Z in lower case.  All texts
    without words, NULL included, have the same fingerprint.
    """
    words, counts, sizes = [], [], []
    for text in texts:
        found = Counter((text or "").encode().lower().split())
        words += map(xxhash.xxh3_64_intdigest, found)
        counts += found.values()
        sizes.append(len(found))
    least = np.full((len(texts), SAMPLES), np.inf, np.float32)
    words, counts, text_of = np.array(words, np.uint64), np.array(counts, np.int64), np.repeat(np.arange(len(texts)), sizes)
    for at in range(0, len(words), SLICE):
        here = slice(at, at + SLICE)
        # words of one text are likely to stand in the next one too, so each word and count is drawn once
        _, chosen, place = np.unique(words[here] + counts[here].view(np.uint64), return_index=True, return_inverse=True)
        drawn = np.concatenate([_draws(words[here][chosen[k:k + ROWS]], counts[here][chosen[k:k + ROWS]]) for k in range(0, len(chosen), ROWS)])
        starts = np.flatnonzero(np.r_[True, text_of[here][1:] != text_of[here][:-1]])
        owner = text_of[here][starts]
        least[owner] = np.minimum(least[owner], np.minimum.reduceat(drawn[place], starts, axis=0))
    # the draw tells the word and its step, so 16 bits of its hash stand for them
    names = (least.view(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return [row.tobytes().hex() for row in names.astype(">u2")]


@F.arrow_udf(ArrayType(StringType()))
def _fingerprints(texts: pa.Array) -> pa.Array:
    found: list[list[str]] = []
    for first in range(0, len(texts), ROWS_AT_ONCE):
        rows = texts.slice(first, ROWS_AT_ONCE).to_pylist()
        place: dict[str | None, int] = {}  # a text that stands in several places is sampled once
        at = [[place.setdefault(t, len(place)) for t in row] for row in rows]
        prints = signatures(list(place))
        found += [[prints[i] for i in row] for row in at]
    return pa.array(found, pa.list_(pa.string()))


def fingerprints(*texts: Column) -> Column:
    """Array of the fingerprints of several text columns of a row."""
    return _fingerprints(F.array(*texts))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated similarity, 0 to 1, of the texts of two fingerprints: the share of equal samples; NULL if one is missing."""
    known = np.array(a.is_valid()) & np.array(b.is_valid())
    left, right = (np.frombuffer("".join(x.filter(pa.array(known)).to_pylist()).encode(), "u4").reshape(-1, SAMPLES) for x in (a, b))
    out = np.zeros(len(known))
    out[known] = (left == right).mean(axis=1)
    return pa.array(out, mask=~known)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every document, computed where the text is read."""
    return docs.select("doc_id", fingerprints(F.col("text"))[0].alias("fingerprint"))
