"""Groups of vectors that point almost the same way.

Random hyperplanes give each vector a sign per plane.  Vectors that agree on
all signs of a table of planes share a bucket.  Several independent tables
bring a pair at the threshold together with high probability.

Buckets are first searched with sketches, the signs of further planes in 32
bytes.  Only vectors whose sketch is near that of another one in the bucket
travel there as a whole, to be compared by exact cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regolith.llm.components import connected_components
from regolith.llm.tables import compare_cells, in_cells, merge_labels, stored, whole_groups

MIN_COSINE = 0.9
#: Chance that a pair exactly at the threshold shares no bucket, and that its sketches look too different.
MISS, SKETCH_MISS = 0.002, 1e-5
SKETCH_BITS = 256
SKETCH = [f"sketch_{k}" for k in range(SKETCH_BITS // 64)]
BUCKET_ROWS = 2048
#: Sketches and whole vectors that are compared with each other at once.
SKETCH_ROWS, CELL_ROWS = 4096, 1024


def tables_for(rows: int, min_cosine: float = MIN_COSINE, miss: float = MISS) -> tuple[int, int]:
    """(planes per table, tables): buckets of about BUCKET_ROWS unrelated vectors, and the tables this takes."""
    planes = min(62, max(4, round(math.log2(max(rows, 1) / BUCKET_ROWS))))
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(miss) / math.log1p(-together))


def sketch_radius(min_cosine: float = MIN_COSINE, miss: float = SKETCH_MISS) -> int:
    """The most differing bits that sketches of a pair at the threshold have, but for a share ``miss`` of such pairs."""
    p, left = math.acos(min_cosine) / math.pi, 1.0
    for bits in range(SKETCH_BITS):
        left -= math.comb(SKETCH_BITS, bits) * p ** bits * (1 - p) ** (SKETCH_BITS - bits)
        if left < miss:
            return bits
    return SKETCH_BITS


def _near_sketches(radius: int):
    """The rows of a cell whose sketch is within ``radius`` bits of another one, by class and table."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, ["size", "tab", "sign", "cell_a", "cell_b"]):
            parts = [table[c].to_numpy().view(np.uint64) for c in SKETCH]
            near = np.zeros(table.num_rows, bool)
            for first, end in zip(at[:-1], at[1:]):
                for i in range(first, end - 1, 64):
                    rows, others = slice(i, min(i + 64, end)), slice(i, end)
                    bits = sum(np.bitwise_count(p[rows, None] ^ p[None, others]).astype(np.uint16) for p in parts)
                    close = np.triu(bits <= radius, 1)  # each pair once, none with itself
                    near[rows] |= close.any(axis=1)
                    near[others] |= close.any(axis=0)
            yield pa.RecordBatch.from_arrays([table["class"].filter(near).combine_chunks(), table["tab"].filter(near).combine_chunks()],
                                             ["class", "tab"])
    return search


def _signed(planes: int, tables: int):
    """Adds ``signs``, a number per table, and the sketch of each vector."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            sizes = np.diff(batch["embedding"].offsets.to_numpy())
            values = batch["embedding"].flatten().to_numpy().astype(np.float64)
            starts, signs = np.cumsum(sizes) - sizes, np.zeros((batch.num_rows, tables), np.int64)
            sketches = np.zeros((batch.num_rows, len(SKETCH)), np.int64)
            for size in np.unique(sizes).tolist():
                if size not in drawn:
                    drawn[size] = np.random.default_rng(size).standard_normal((size, tables * planes + SKETCH_BITS))
                at = np.flatnonzero(sizes == size)
                vectors = values[starts[at][:, None] + np.arange(size)]
                side = vectors @ drawn[size] > 0
                signs[at] = side[:, SKETCH_BITS:].reshape(len(at), tables, planes) @ weights
                sketches[at] = np.packbits(side[:, :SKETCH_BITS], axis=1).view(np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, signs.size + 1, tables, dtype=np.int32)),
                                             pa.array(signs.ravel()))
            parts = [pa.array(np.ascontiguousarray(part)) for part in sketches.T]
            yield pa.RecordBatch.from_arrays([batch[c] for c in batch.schema.names] + [lists, *parts],
                                             [*batch.schema.names, "signs", *SKETCH])
    return sign


def _links(min_cosine: float):
    """Per cell: (a, NULL, n) for n vectors linked to class a, and (a, b, NULL) for a forest of the links.

    A pair counts in the first table that brings it together, so never twice.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, at in whole_groups(batches, ["size", "tab", "sign", "cell_a", "cell_b"], rows=4_000):
            number, copies, part = (table[c].to_numpy() for c in ("class", "copies", "part"))
            tab, cross = table["tab"].to_numpy(), (table["cell_a"].to_numpy() != table["cell_b"].to_numpy())
            sizes = table["size"].to_numpy()
            values = table["embedding"].combine_chunks().flatten().to_numpy()
            signs = table["signs"].combine_chunks().flatten().to_numpy().reshape(len(number), -1)
            first = np.cumsum(sizes) - sizes
            linked = np.zeros(len(number), np.int64)
            labels = np.arange(len(number))
            for a, b in zip(at[:-1], at[1:]):
                if b - a < 2:
                    continue
                x = values[first[a]:first[a] + (b - a) * sizes[a]].reshape(b - a, -1).astype(np.float64)
                norm = np.sqrt(np.einsum("ij,ij->i", x, x))
                near = np.triu(x @ x.T >= min_cosine * np.outer(norm, norm), 1)
                if cross[a]:
                    near &= part[a:b, None] != part[None, a:b]
                if not near.any():
                    continue
                i, j = np.nonzero(near)
                for earlier in range(tab[a]):
                    new = signs[a + i, earlier] != signs[a + j, earlier]
                    i, j = i[new], j[new]
                linked[a:b] += np.bincount(i, copies[a + j], b - a).astype(np.int64)
                linked[a:b] += np.bincount(j, copies[a + i], b - a).astype(np.int64)
                labels[a:b] = merge_labels(np.arange(b - a), i, j) + a
            some, joined = np.flatnonzero(linked), np.flatnonzero(labels != np.arange(len(number)))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[number[some], number[joined]]),
                pa.array(np.r_[number[some], number[labels[joined]]], mask=np.arange(len(some) + len(joined)) < len(some)),
                pa.array(np.r_[linked[some], linked[joined]], mask=np.arange(len(some) + len(joined)) >= len(some)),
            ], ["a", "b", "n"])
    return compare


def embedding_copies(vectors: DataFrame, min_cosine: float = MIN_COSINE, miss: float = MISS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors(vec_id, embedding)``.

    Vectors link when their cosine in double precision is at least
    ``min_cosine``; a pair exactly at it is missed with probability ``miss``,
    a closer pair far less often.  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest vec_id reachable (itself
    included).  Vectors that are NULL, empty or zero or hold NULL or
    non-finite components link with nothing, nor do vectors of different
    length.  Equal vectors form one class, compared once.
    """
    # single-precision numbers travel as they are and are compared in double precision
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    vector = F.col("embedding").cast(kind)
    narrow = vectors.select("vec_id", vector.alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    # equal vectors have equal hashes, 128 bits in all, which stand for them in joins
    name = [F.xxhash64("embedding").alias("name_a"), F.xxhash64(F.lit(1), "embedding").alias("name_b")]
    classes = stored(narrow.where(usable).groupBy(*name).agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("class", F.monotonically_increasing_id()), "vector_classes")
    planes, tables = tables_for(classes.count(), min_cosine, miss)
    bucket = ["size", "tab", "sign"]
    signed = classes.select("class", "copies", F.size("embedding").alias("size"), "embedding").mapInArrow(
        _signed(planes, tables), f"class long, copies long, size int, embedding {kind}, signs array<long>, "
        + ", ".join(f"{c} long" for c in SKETCH))
    sketches = signed.select("class", "size", *SKETCH, F.posexplode("signs").alias("tab", "sign"))
    near = compare_cells(in_cells(sketches, bucket, "class", SKETCH_ROWS), bucket, _near_sketches(sketch_radius(min_cosine)), "class long, tab int")
    near = stored(near.groupBy("class").agg(F.collect_set("tab").alias("tabs")), "near_sketches")  # at most one entry per table
    rows = signed.drop(*SKETCH).join(near, "class").select(
        "class", "copies", "size", "embedding", "signs", F.explode("tabs").alias("tab")).withColumn("sign", F.get("signs", "tab"))
    found = stored(compare_cells(in_cells(rows, bucket, "class", CELL_ROWS), bucket, _links(min_cosine), "a long, b long, n long"), "vector_links")
    counts = found.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "class")
    member = classes.drop("embedding").join(counts, "class", "left").join(roots, "class", "left") \
        .withColumn("root", F.coalesce("root", "class"))
    least = member.groupBy("root").agg(F.min("least").alias("component"))
    member = member.join(least, "root").select("name_a", "name_b", "component",
                                               (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"))
    named = narrow.select("vec_id", *[F.when(usable, n).alias(f"name_{k}") for k, n in zip("ab", name)])
    return named.join(member, ["name_a", "name_b"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"))
