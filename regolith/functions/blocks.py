"""Ordered computations over groups that may be very large.

A plain ``Window.partitionBy(run)`` sends a whole run to one task.  One long
run can hold a large share of all lines, so the helpers here cut each group
into *blocks* of a column that grows with the order (a time bucket, a segment
start, a row-number bucket).  Each block is processed by its own window, and
only one summary row per block travels through a second, tiny window that
carries values across block boundaries.  The results equal those of a single
ordered pass over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regolith.session import fresh_dir

UNBOUNDED = Window.unboundedPreceding


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL matches NULL; keeps one copy of each key."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def prefix_sums(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], values: dict[str, Column],
                block: str) -> DataFrame:
    """Adds a column per entry of ``values``: its running sum in ``order`` within ``group``.

    ``block`` must be a column of ``df`` that never decreases along the order
    within a group.  NULL values add nothing.
    """
    w_local = Window.partitionBy(*group, block).orderBy(*_cols(order)).rowsBetween(UNBOUNDED, 0)
    local = df.select("*", *[F.sum(v).over(w_local).alias(f"__local_{out}") for out, v in values.items()])
    totals = df.groupBy(*group, block).agg(*[F.sum(v).alias(f"__total_{out}") for out, v in values.items()])
    w_blocks = Window.partitionBy(*group).orderBy(block).rowsBetween(UNBOUNDED, -1)
    offsets = totals.select(*group, block, *[
        F.coalesce(F.sum(f"__total_{out}").over(w_blocks), F.lit(0)).alias(f"__offset_{out}") for out in values])
    joined = join_null_safe(local, offsets, [*group, block])
    for out in values:
        joined = joined.withColumn(out, F.coalesce(F.col(f"__local_{out}"), F.lit(0)) + F.col(f"__offset_{out}"))
    return joined.drop(*[f"__{kind}_{out}" for out in values for kind in ("local", "offset")])


def prefix_sum(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], value: Column,
               block: str, out: str) -> DataFrame:
    """Running sum of one ``value``; see :func:`prefix_sums`."""
    return prefix_sums(df, group, order, {out: value}, block)


def position(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], block: str, out: str) -> DataFrame:
    """1-based position of each row in ``order`` within ``group`` (a row number)."""
    return prefix_sum(df, group, order, F.lit(1).cast("long"), block, out)


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], block: str,
                  carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<c>`` for each carried column: its value on the previous row.

    The previous row of a block's first row is the last row of the nearest
    earlier block of the same group, so the result equals ``lag`` over the
    whole group.
    """
    w = Window.partitionBy(*group, block).orderBy(*_cols(order))
    lagged = df.select("*", F.row_number().over(w).alias("__rn"),
                       *[F.lag(c).over(w).alias(f"{prefix}{c}") for c in carry])
    last_rows = df.groupBy(*group, block).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("__last"))
    w_blocks = Window.partitionBy(*group).orderBy(block).rowsBetween(UNBOUNDED, -1)
    carried = last_rows.select(*group, block, F.last("__last", ignorenulls=True).over(w_blocks).alias("__carry"))
    joined = join_null_safe(lagged, carried, [*group, block])
    for c in carry:
        joined = joined.withColumn(
            f"{prefix}{c}", F.when(F.col("__rn") == 1, F.col("__carry")[c]).otherwise(F.col(f"{prefix}{c}")))
    return joined.drop("__rn", "__carry")


def asof_neighbors(targets: DataFrame, points: DataFrame, keys: Sequence[str], x: str,
                   payload: Sequence[str], block_width: float) -> DataFrame:
    """For each target row, the nearest point at or below and at or above ``x``.

    Returns the target columns plus struct columns ``below`` and ``above``
    holding ``x`` and the payload of the neighbouring point (NULL when there
    is none).  Points and targets are matched on ``keys``.  At equal ``x`` a
    point counts as both below and above.
    """
    pt_cols = [x, *payload]
    t = targets.withColumn("__kind", F.lit(1))
    p = points.select(*keys, *pt_cols).withColumn("__kind", F.lit(0))
    u = t.unionByName(p, allowMissingColumns=True) \
        .withColumn("__blk", F.floor(F.col(x) / F.lit(float(block_width))))
    is_pt = F.col("__kind") == 0
    pt = F.when(is_pt, F.struct(*[F.col(c) for c in pt_cols]))
    w_up = Window.partitionBy(*keys, "__blk").orderBy(F.col(x).asc(), F.col("__kind").asc()) \
        .rowsBetween(UNBOUNDED, 0)
    w_down = Window.partitionBy(*keys, "__blk").orderBy(F.col(x).desc(), F.col("__kind").asc()) \
        .rowsBetween(UNBOUNDED, 0)
    u = u.withColumn("__below", F.last(pt, ignorenulls=True).over(w_up)) \
        .withColumn("__above", F.last(pt, ignorenulls=True).over(w_down))
    blocks = u.groupBy(*keys, "__blk").agg(
        F.max_by(pt, F.when(is_pt, F.col(x))).alias("__blast"),
        F.min_by(pt, F.when(is_pt, F.col(x))).alias("__bfirst"))
    w_prev = Window.partitionBy(*keys).orderBy(F.col("__blk").asc()).rowsBetween(UNBOUNDED, -1)
    w_next = Window.partitionBy(*keys).orderBy(F.col("__blk").desc()).rowsBetween(UNBOUNDED, -1)
    carry = blocks.select(*keys, "__blk",
                          F.last("__blast", ignorenulls=True).over(w_prev).alias("__prev"),
                          F.last("__bfirst", ignorenulls=True).over(w_next).alias("__next"))
    tgt = u.filter(F.col("__kind") == 1)
    out = join_null_safe(tgt, carry, [*keys, "__blk"], "left")
    out = out.withColumn("below", F.coalesce("__below", "__prev")) \
        .withColumn("above", F.coalesce("__above", "__next"))
    drop = ["__kind", "__blk", "__below", "__above", "__prev", "__next"]
    extra = [c for c in payload if c not in targets.columns]
    return out.drop(*drop, *extra)


def global_position(df: DataFrame, order: Sequence[str], out: str) -> DataFrame:
    """1-based position of each row of ``df`` in ``order`` over the whole table.

    Rows are range-partitioned on the order and stored once with their
    partition number; each partition is then numbered and shifted by the row
    counts of the earlier ones (one small row per partition).  Both steps read
    the stored rows: range bounds come from a sample, so computing the
    partitions twice could place rows differently.  ``order`` should identify
    rows uniquely.
    """
    path = fresh_dir(df.sparkSession, "ordered")
    df.repartitionByRange(*order).withColumn("__pid", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    w = Window.partitionBy("__pid").orderBy(*order)
    local = ranged.withColumn("__lpos", F.row_number().over(w))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w_parts = Window.orderBy("__pid").rowsBetween(UNBOUNDED, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(w_parts), F.lit(0)).alias("__off"))
    joined = local.join(offsets, "__pid")
    return joined.withColumn(out, (F.col("__lpos") + F.col("__off")).cast("long")) \
        .drop("__pid", "__lpos", "__off")
