"""Writers for results, grids, forcing files and manifests.

Outputs are range-partitioned on their read keys before writing, so a long
run or a dense region is spread over many files while each file stays
sorted (tight Parquet min/max statistics for later pruned reads).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_task_per_key(df: DataFrame, keys: Sequence[str], n_tasks: int | None = None) -> DataFrame:
    """Rows of each key in one task, for writers that make one file per key.

    Repartitions on a hash expression with a fixed task count.  A plain
    ``repartition(*keys)`` may be dropped by adaptive execution when the
    input already looks hash-partitioned on the keys, and a skewed upstream
    partition may then be split over several tasks, leaving two files (one
    without the header) for one key.  The task count follows the cores,
    since such writes cost per file rather than per byte.
    """
    n = n_tasks or 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, F.xxhash64(*keys))


def write_sorted(df: DataFrame, path: str, sort_keys: Sequence[str], partition_by: Sequence[str] = (),
                 mode: str = "errorifexists", n_parts: int | None = None, spread: tuple[str, str] | None = None) -> str:
    """Range-partition on ``sort_keys``, sort inside each task, write Parquet.

    ``spread`` names a map column and its key: once sorted, each row becomes
    one per entry, with the key and its ``value``, so whole lines are moved.
    """
    keys = [*partition_by, *sort_keys]
    ranged = df.repartitionByRange(n_parts, *keys) if n_parts else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    if spread:
        ordered = ordered.select(*[c for c in df.columns if c != spread[0]], F.explode(spread[0]).alias(spread[1], "value"))
    w = ordered.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_results(products: dict[str, DataFrame], path: str, sort_keys: Sequence[str] = ("run_dir", "time"),
                  mode: str = "errorifexists", max_concurrent: int = 4,
                  spread: Mapping[str, tuple[str, str]] | None = None) -> dict[str, str]:
    """Store each product under ``<path>/product=<name>``, sorted by run and time.

    Products are independent plans, so up to ``max_concurrent`` of them are
    submitted at once from driver threads: the scheduler then fills idle
    executor slots with the next product's tasks instead of waiting for the
    slowest task of each product in turn.  ``spread`` is that of
    :func:`write_sorted` by product.
    """
    def one(item):
        name, df = item
        keys = [k for k in sort_keys if k in df.columns]
        return name, write_sorted(df, f"{path.rstrip('/')}/product={name}", keys, mode=mode, spread=(spread or {}).get(name))

    items = list(products.items())
    if max_concurrent <= 1 or len(items) <= 1:
        return dict(one(it) for it in items)
    with ThreadPoolExecutor(max_workers=min(max_concurrent, len(items))) as pool:
        return dict(pool.map(one, items))


def curve_position(places: Sequence[F.Column], bits: int = 8) -> F.Column:
    """Where a chunk lies on a space-filling curve: the bits of its ``places`` (0 to 2^bits - 1) in turns.

    Chunks that follow each other on the curve are close in every dimension.
    """
    turns = [F.shiftleft(F.shiftright(place.cast("long"), i).bitwiseAND(F.lit(1)), i * len(places) + k)
             for k, place in enumerate(places) for i in range(bits)]
    return reduce(lambda a, b: a.bitwiseOR(b), turns)


def write_grid(derived: DataFrame, path: str, mode: str = "errorifexists", n_files: int | None = None) -> str:
    """Converted grid partitioned by variable, in chunks of neighbouring cells and years.

    Chunks of 5 years, 0.7 degrees of latitude and 1.4 of longitude follow a
    space-filling curve, so each file covers a compact region and period, and
    a read of one region and period skips the other files by their statistics.
    """
    span = F.lit(256)
    chunk = curve_position([F.pmod(F.floor(F.col("year") / 5), span), F.pmod(F.floor((F.col("lat") + 90) / 180 * 255), span),
                            F.pmod(F.floor(F.pmod("lon", F.lit(360.0)) / 360 * 256), span)])
    keys = ["variable", chunk]
    ranged = derived.repartitionByRange(n_files, *keys) if n_files else derived.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys, "lat", "lon", "level", "year", "month").write.mode(mode).partitionBy("variable").parquet(path)
    return path


def forcing_lines(forcing: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Forcing file lines: header at line 0, then ``time<TAB>value`` with 7 decimals.

    ``forcing`` has ``scenario, site, variable, step, time_yr, value`` and a
    raw ``label`` per series (or ``labels`` supplies it).  Lines follow step
    order; numbers are rounded half away from zero and a missing one is ``NaN``.
    """
    from regolith.functions import blocks

    keys = ["scenario", "site", "variable"]
    body = forcing.select(*keys, "step", "time_yr", "value") \
        .withColumn("__blk", F.floor(F.col("step") / F.lit(4096)))
    body = blocks.position(body, keys, ["step"], "__blk", "line_no")

    def fmt(c):
        # a missing number stays numeric for readers that expect two number columns
        return F.when(c.isNull(), F.lit("NaN")).otherwise(F.format_string("%.7f", F.round(c, 7)))
    lines = body.select(*keys, F.col("line_no").cast("long"),
                        F.concat_ws("\t", fmt(F.col("time_yr")), fmt(F.col("value"))).alias("line"))
    lab = labels if labels is not None else forcing.select(*keys, "label").distinct()
    head = lab.select(*keys, F.lit(0).cast("long").alias("line_no"),
                      F.concat(F.lit("# time(yr)\t"), F.col("label")).alias("line"))
    return head.unionByName(lines)


def write_forcing_files(lines: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """One text file per scenario, site and variable: ``<path>/scenario=../site=../variable=../part-*``."""
    keys = ["scenario", "site", "variable"]
    one_task_per_key(lines, keys).sortWithinPartitions(*keys, "line_no").select(*keys, "line") \
        .write.mode(mode).partitionBy(*keys).text(path)
    return path


def write_manifests(chunks: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Each chunk of a manifest as its own CSV with header; refuses to overwrite by default."""
    one_task_per_key(chunks, ["batch", "label"]).sortWithinPartitions("batch", "label", "row_no") \
        .write.mode(mode).partitionBy("batch", "label").option("header", True).csv(path)
    return path
