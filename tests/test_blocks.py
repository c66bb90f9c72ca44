"""Blocked ordered computations equal a single ordered pass (brute force in Python)."""

import random

import pytest
from pyspark.sql import functions as F

from regolith.functions import blocks


def _data(seed, n=400, groups=("a", "b", "c")):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = rnd.choice(groups)
        t = round(rnd.uniform(0, 30), 1)
        v = rnd.choice([None, rnd.uniform(-5, 5)])
        rows.append((g, i, t, v))
    # a hot group holding most rows
    rows += [("hot", n + i, round(rnd.uniform(0, 30), 2), rnd.uniform(0, 1)) for i in range(3 * n)]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("width", [0.5, 3.0, 100.0])
def test_prefix_sum_and_previous_match_brute_force(spark, seed, width):
    rows = _data(seed)
    df = spark.createDataFrame(rows, "g string, i long, t double, v double") \
        .withColumn("blk", F.floor(F.col("t") / width))
    out = blocks.prefix_sum(df, ["g"], ["t", "i"], F.col("v"), "blk", "cum")
    out = blocks.with_previous(out, ["g"], ["t", "i"], "blk", ["t", "v"])
    got = {r.i: (r.cum, r.prev_t, r.prev_v) for r in out.collect()}
    assert len(got) == len(rows)
    by_group = {}
    for r in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        by_group.setdefault(r[0], []).append(r)
    for g, rs in by_group.items():
        total, prev = 0.0, None
        for r in rs:
            total += r[3] or 0.0
            cum, pt, pv = got[r[1]]
            assert cum == pytest.approx(total, rel=1e-9, abs=1e-9)
            assert (pt, pv) == ((None, None) if prev is None else (prev[2], prev[3]))
            prev = r


def test_position_is_a_row_number(spark):
    rows = [("x", i * 3 % 1000) for i in range(1000)] + [("y", 7)]
    df = spark.createDataFrame(rows, "batch string, row_no long").dropDuplicates()
    df = df.withColumn("blk", F.floor(F.col("row_no") / 64))
    got = {(r.batch, r.row_no): r.position for r in blocks.position(df, ["batch"], ["row_no"], "blk", "position").collect()}
    want = {}
    for b in ("x", "y"):
        for p, n in enumerate(sorted({r for bb, r in rows if bb == b}), start=1):
            want[(b, n)] = p
    assert got == want


def test_global_position(spark):
    names = [f"site_{i:03d}" for i in random.Random(3).sample(range(999), 200)]
    df = spark.createDataFrame([(n,) for n in names], "site string").repartition(7)
    got = {r.site: r.pos for r in blocks.global_position(df, ["site"], "pos").collect()}
    assert got == {n: i + 1 for i, n in enumerate(sorted(names))}


@pytest.mark.parametrize("width", [1.0, 7.0])
def test_asof_neighbors_match_brute_force(spark, width):
    rnd = random.Random(5)
    pts = [(g, float(x)) for g in ("a", "b") for x in rnd.sample(range(0, 60), 15)]
    tgs = [(g, rnd.uniform(-5, 65)) for g in ("a", "b", "c") for _ in range(40)] + [("a", pts[0][1])]
    p = spark.createDataFrame([(g, x, x * 10) for g, x in pts], "g string, x double, y double")
    t = spark.createDataFrame(tgs, "g string, x double")
    got = blocks.asof_neighbors(t, p, ["g"], "x", ["y"], width).collect()
    assert len(got) == len(tgs)
    for r in got:
        xs = [x for g, x in pts if g == r.g]
        lo = max([x for x in xs if x <= r.x], default=None)
        hi = min([x for x in xs if x >= r.x], default=None)
        assert (r.below.x if r.below else None) == lo
        assert (r.above.x if r.above else None) == hi
        if r.below:
            assert r.below.y == lo * 10


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_global_position_of_many_rows_with_other_columns(spark, coalesce):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, coalesce)
    try:
        n = 300_000
        df = spark.range(n).select(((F.col("id") * 7919) % n).alias("site"), F.rand(1).alias("x"), F.uuid().alias("y"))
        got = blocks.global_position(df, ["site"], "pos")
        assert got.agg(F.count("*"), F.count_if(F.col("pos") == F.col("site") + 1)).first()[:] == (n, n)
    finally:
        spark.conf.set(key, before)
