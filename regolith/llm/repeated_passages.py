"""Removes passages that already stand in an earlier document.

Every string of SPAN bytes that also starts in a document with a smaller
doc_id is removed.  Strings are compared by prefix doubling: positions are
sorted by the name of the HALF bytes that start there, positions whose name is
unique drop out, and for the rest the pair of names at distance HALF tells
SPAN bytes apart.  Two measures keep this near the size of the text:

* The first sort takes only positions whose name is the smallest among the
  HALF + 1 positions inside some string of SPAN bytes.  Equal strings pick the
  same position, so none is missed, and about one byte in thirteen is sorted.
* With each position travels a name of the HALF bytes on either side.  Where
  those agree with an earlier document, all strings that picked the position
  are repeated, and the second sort needs only the others: edges of passages.

Each comparison rests on two 64-bit names, 128 bits in all.

A name that very many documents share, such as part of a licence line, is
spread over tasks by its surroundings, and of positions that also agree in
those, each task sends on only the earliest before the sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from regolith.llm.tables import free_name, numbered, stored

HALF = 25
SPAN = 2 * HALF
#: Bytes of a text handled at once.
SLICE = 1 << 20
LAST = (1 << 63) - 1
#: Names are frequent when more than LEAST_TEXTS texts of a sample, and one in FREQUENT of them, have them; at most FREQUENT_NAMES are.
SAMPLE_TEXTS, LEAST_TEXTS, FREQUENT, FREQUENT_NAMES = 5_000, 10, 200, 10_000
POSITIONS = "name long, around long, doc long, row long, at long"


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def _names(data: np.ndarray) -> np.ndarray:
    """A 64-bit name of the HALF bytes from each position on."""
    x = data.astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | (x[width:] << np.uint64(8 * width))
    n = len(data) - HALF + 1
    name = _mix(x[:n])
    for at in (8, 16, HALF - 8):
        name = _mix(name + x[at:at + n])
    return name


def _smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def _slices(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first position, names, picks) of slices whose SPAN-byte strings together are those of the text.

    ``names[i]`` names the HALF bytes from ``first + i - HALF`` on, with
    zeros outside the text; ``picks[j]`` is the position that the string from
    ``first + j`` on picks.
    """
    padded = np.zeros(len(text) + 2 * HALF, np.uint8)
    padded[HALF:HALF + len(text)] = np.frombuffer(text, np.uint8)
    low = np.uint64(2 * SLICE - 1)
    for first in range(0, len(text) - SPAN + 1, SLICE):
        strings = min(SLICE, len(text) - SPAN + 1 - first)
        names = _names(padded[first:first + strings + SPAN + 2 * HALF - 1])
        inside = names[HALF:HALF + strings + HALF]
        ranked = (inside & ~low) | np.arange(len(inside), dtype=np.uint64)
        yield first, names, (_smallest_in_windows(ranked, HALF + 1) & low).astype(np.int64) + first


def _shared_slices(text: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(first position, names, picks, positions, surroundings) of the slices, alike positions joined.

    Positions of a slice with the same name and the same surroundings meet the
    same fate, so the first of them is picked in place of the others.  A text
    that repeats one line thousands of times then adds one row to the line's
    name.  ``positions`` are those still picked, ``surroundings`` the names of
    the HALF bytes on either side of each.
    """
    for first, names, picks in _slices(text):
        new = np.r_[True, picks[1:] != picks[:-1]]
        at = picks[new]
        i = at - first
        # zeros stand for missing bytes, so the number of real ones is part of the name
        edge = np.minimum(at, HALF) * SPAN + np.minimum(len(text) - at - HALF, HALF)
        name, around = names[i + HALF], _mix(_mix(names[i] + edge.astype(np.uint64)) + names[i + SPAN])
        order = np.argsort(name, kind="stable")
        if (name[order[1:]] == name[order[:-1]]).any():
            order = np.lexsort((around, name))
            name, beside = name[order], around[order]
            leads = np.r_[True, (name[1:] != name[:-1]) | (beside[1:] != beside[:-1])]
            lead = np.empty_like(order)
            lead[order] = order[leads][np.cumsum(leads) - 1]
            picks = at[lead][np.cumsum(new) - 1]
            kept = np.sort(order[leads])
            at, around = at[kept], around[kept]
        yield first, names, picks, at, around


def _sampled(frequent: np.ndarray):
    """The picked positions of each text with their name and the name of their surroundings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[list[np.ndarray]] = [[], [], [], [], []]
        held = 0
        for batch in batches:
            for doc, row, text in zip(batch["doc"].to_pylist(), batch["row"].to_pylist(), batch["text"]):
                for first, names, _, at, around in _shared_slices(text.as_py()):
                    for o, v in zip(out, (names[at - first + HALF], around, np.full(len(at), doc), np.full(len(at), row), at)):
                        o.append(v.view(np.int64))
                    held += len(at)
                if held > 500_000:
                    yield _batch(out, frequent)
                    out, held = [[], [], [], [], []], 0
        if held:
            yield _batch(out, frequent)
    return run


def _batch(columns: list[list[np.ndarray]], frequent: np.ndarray | None = None) -> pa.RecordBatch:
    """Positions as a batch; those with one of the sorted names ``frequent`` (None: all) are spread over tasks.

    Their name is made anew from name and surroundings, so only positions that
    agree in both still meet.  Of these, all but the earliest document's are
    settled here: they are repeated, whatever other tasks hold, and travel on
    under a name of their own.  ``at`` becomes ``~(2 * at + settled)``.
    """
    name, around, doc, row, at = map(np.concatenate, columns)
    if frequent is None:
        i = np.arange(len(name))
    elif len(frequent):
        i = np.flatnonzero(frequent[np.minimum(np.searchsorted(frequent, name), len(frequent) - 1)] == name)
    else:
        i = np.arange(0)
    if len(i):
        joined = _mix(name[i].view(np.uint64) + _mix(around[i].view(np.uint64)))
        order = np.argsort(joined)
        i, joined = i[order], joined[order]
        a, d = around[i], doc[i]
        new = np.r_[True, (joined[1:] != joined[:-1]) | (a[1:] != a[:-1])]
        settled = d > np.minimum.reduceat(d, np.flatnonzero(new))[np.cumsum(new) - 1]
        own = _mix(at[i].view(np.uint64) + _mix(row[i].view(np.uint64)))
        name[i] = np.where(settled, own, joined).view(np.int64)
        around[i] = np.where(settled, row[i], a)
        at[i] = ~(2 * at[i] + settled)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (name, around, doc, row, at)], ["name", "around", "doc", "row", "at"])


def _frequent_names(texts: DataFrame) -> np.ndarray:
    """Sorted names that many texts share, judged by a sample; the result does not depend on them, only the load of tasks."""
    n = texts.count()
    parts = max(1, n // SAMPLE_TEXTS)
    some = texts.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == 0)
    often = some.mapInArrow(_sampled(np.arange(0)), POSITIONS).groupBy("name").count() \
        .where(F.col("count") > max(LEAST_TEXTS, n / parts / FREQUENT)).orderBy(F.desc("count")).limit(FREQUENT_NAMES)
    return np.sort(np.array([r["name"] for r in often.collect()], np.int64))


def _repeats(with_open: bool):
    """Reads positions sorted by (name, around, doc) and returns those that matter, as (row, mark).

    mark is ``2 * at`` where an earlier document has the same name and
    surroundings.  With ``with_open``, it is ``2 * at + 1`` for the first
    document of each surrounding, if another document has the name in other
    surroundings or the position was spread.  Groups of any size pass by: only
    the current group's positions in one document are held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = (None, None)
        run_doc = low = high = 0  # first doc of the current surroundings; least and greatest such doc of the name
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            name, around, doc, row, at = (batch[c].to_numpy() for c in ("name", "around", "doc", "row", "at"))
            new_name = np.r_[name[0] != last[0], name[1:] != name[:-1]]
            new_run = new_name | np.r_[around[0] != last[1], around[1:] != around[:-1]]
            starts = np.flatnonzero(new_run)
            first = np.r_[run_doc, doc[starts]][np.cumsum(new_run)]
            spread = at < 0
            settled, at = spread & (~at % 2 == 1), np.where(spread, ~at >> 1, at)
            repeated = (doc > first) | settled
            rows, marks = [row[repeated]], [2 * at[repeated]]
            if with_open:
                group = np.cumsum(new_name)  # 0: continues the last batch's name
                lows, highs = np.full(group[-1] + 1, LAST), np.full(group[-1] + 1, -LAST)
                lows[0], highs[0] = (low, high) if last[0] is not None else (LAST, -LAST)
                np.minimum.at(lows, group, first)
                np.maximum.at(highs, group, first)
                shared = lows < highs
                if shared[0]:
                    rows += [r for r, _ in waiting]
                    marks += [m for _, m in waiting]
                opens = ~repeated
                now = opens & (shared[group] | spread)
                rows.append(row[now])
                marks.append(2 * at[now] + 1)
                if shared[0] or group[-1]:
                    waiting = []
                if not shared[-1]:
                    later = opens & (group == group[-1]) & ~spread
                    waiting.append((row[later], 2 * at[later] + 1))
                low, high = lows[-1], highs[-1]
            last, run_doc = (name[-1], around[-1]), first[-1]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), pa.array(np.concatenate(marks))], ["row", "mark"])
    return run


def _marks(positions: DataFrame, with_open: bool, column: str) -> DataFrame:
    """Per text row, the marks that ``_repeats`` finds; a text is one row, so its marks fit in one too."""
    by_name = positions.repartition("name").sortWithinPartitions("name", "around", "doc")
    return by_name.mapInArrow(_repeats(with_open), "row long, mark long").groupBy("row") \
        .agg(F.collect_list("mark").alias(column))


def _flags(marks: np.ndarray, size: int) -> np.ndarray:
    flags = np.zeros(size, bool)
    flags[marks >> 1] = True
    return flags


def _undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings whose picked position is shared in other surroundings, as pairs of names."""
    for batch in batches:
        out: list[list[np.ndarray]] = [[], [], [], [], []]
        for doc, row, text, marks in zip(batch["doc"].to_pylist(), batch["row"].to_pylist(), batch["text"], batch["marks"]):
            marks = marks.values.to_numpy()
            marks = marks[marks % 2 == 1]
            if not len(marks):
                continue
            text = text.as_py()
            flags = _flags(marks, len(text))
            for first, names, picks, _, _ in _shared_slices(text):
                i = np.flatnonzero(flags[picks])
                for o, v in zip(out, (names[i + HALF], names[i + SPAN], np.full(len(i), doc), np.full(len(i), row), i + first)):
                    o.append(v.view(np.int64))
        if out[0]:
            yield _batch(out)


def _whole_characters(text: np.ndarray, gone: np.ndarray) -> bytes:
    """UTF-8 ``text`` without the bytes ``gone`` and without what is left of characters that a cut splits."""
    character = np.cumsum((text & 0xC0) != 0x80)
    lost = np.zeros(character[-1] + 1, bool)
    lost[character[gone]] = True
    return text[~lost[character]].tobytes()


def _without(keep_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, marks, strings in zip(batch["text"], batch["marks"], batch["strings"]):
                kept = text = text.as_py()
                size, removed, spans = len(text), 0, 0
                repeated = np.zeros(max(0, size - SPAN + 1), bool)
                if marks.is_valid:
                    found = marks.values.to_numpy()
                    flags = _flags(found[found % 2 == 0], size)
                    for first, _, picks, _, _ in _shared_slices(text):
                        repeated[first:first + len(picks)] = flags[picks]
                if strings.is_valid:
                    repeated[strings.values.to_numpy() >> 1] = True
                if repeated.any():
                    edges = np.zeros(size + 1, np.int32)
                    edges[:len(repeated)] += repeated
                    edges[SPAN:] -= repeated
                    gone = np.cumsum(edges[:-1]) > 0
                    removed = int(gone.sum())
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    read = np.frombuffer(text, np.uint8)
                    text = read[~gone].tobytes()
                    kept = _whole_characters(read, gone) if keep_text else None
                rows.append((size, removed, spans, hashlib.sha256(text).hexdigest(), kept if keep_text else None))
            n, removed, spans, digest, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digest), pa.array(kept, pa.binary()), batch["others"]],
                ["row", "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept", "others"])
    return run


def without_repeats(docs: DataFrame, keep_text: bool = True, carried: Column | None = None) -> DataFrame:
    """What is left of each text of the stored table ``docs`` and how much went.

    ``row``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` (of the remaining bytes), ``kept`` (the remaining bytes
    without characters that a cut splits, NULL without ``keep_text``) and
    ``others``, the column ``carried`` of each document.  Texts are UTF-8 bytes
    and NULL is empty.  Strings are judged on the input, not on what is left.
    A NULL doc_id counts as greater than any other; documents with the same
    doc_id take nothing from each other.
    """
    row = free_name(docs, "row")
    others = F.lit(None).cast("boolean") if carried is None else carried
    texts = numbered(docs, row).select(
        F.col(row).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), others.alias("others"))
    narrow = texts.select("row", "doc", "text")
    marks = stored(_marks(narrow.mapInArrow(_sampled(_frequent_names(narrow)), POSITIONS), True, "marks"), "repeat_marks")
    # both joins take the same columns, so the texts are shuffled once
    strings = _marks(texts.join(marks, "row").mapInArrow(_undecided, POSITIONS), False, "strings")
    joined = texts.join(marks, "row", "left").join(strings, "row", "left").select("row", "doc", "text", "marks", "strings", "others")
    left = joined.mapInArrow(_without(keep_text), StructType([
        *[StructField(c, LongType()) for c in ("row", "doc_id", "n_bytes", "n_removed", "n_spans")],
        StructField("kept_sha256", StringType()), StructField("kept", BinaryType()), joined.schema["others"]]))
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The stored table ``docs`` with repeated passages cut out of ``text`` and ``n_chars`` counted anew.

    A character that is cut in two goes as a whole.  Documents that lose bytes
    and keep nothing but white space are dropped; documents that lose nothing
    stay as they are.
    """
    others = [c for c in docs.columns if c != "text"]
    left = without_repeats(docs, carried=F.struct(F.struct(*others).alias("columns"), F.col("text").isNull().alias("missing")))
    cut, text = F.col("n_removed") > 0, F.col("kept").cast("string")
    columns = {c: F.col("others.columns")[c] for c in others}
    columns["text"] = F.when(cut | ~F.col("others.missing"), text)
    columns["n_chars"] = F.when(cut, F.length(text)).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return left.where(~cut | text.rlike(r"\S")).select(*[columns[c].alias(c) for c in docs.columns])
