"""Row numbers and stored intermediate tables shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regolith.session import fresh_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: When ``join_groups`` takes a key as frequent.
FREQUENT_ROWS, FREQUENT_KEYS = 1_000, 10_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df``, a table read from Parquet files, with a number per row.

    Keys such as doc_id may be NULL or stand on several rows, so rows are told
    apart by this number.  It is made of the file's place among the table's
    files and the row's place in the file, so every reading gives the same
    numbers, however Spark cuts the files.
    """
    file, index = free_name(df, "file"), free_name(df, "index_in_file")
    path = F.col("_metadata.file_path").alias(file)
    files = df.select(path).distinct().select(file, F.row_number().over(Window.orderBy(file)).cast("long").alias(name))
    return df.select("*", path, F.col("_metadata.row_index").alias(index)).join(F.broadcast(files), file) \
        .withColumn(name, F.coalesce(F.shiftleft(name, 40) + F.col(index), F.lit(-1).cast("long"))).drop(file, index)  # never NULL


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    This cuts the lineage: the rows survive the loss of any executor, and
    later steps read them instead of computing them again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_rows(df: DataFrame, rows: DataFrame, row: str) -> DataFrame:
    """The rows of the stored table ``df`` whose number stands in column ``row`` of ``rows``."""
    name = free_name(df, "row_number")
    return numbered(df, name).join(rows.select(F.col(row).alias(name)), name, "left_semi").drop(name)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str | None = None) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``groups`` has per key, both stored tables.

    Rows of a very frequent key are matched where they are, in place of
    meeting in one task: a key is frequent above FREQUENT_ROWS rows and one in
    FREQUENT_KEYS of all, so at most FREQUENT_KEYS rows are broadcast.  ``size``
    names a column of ``groups`` that counts the rows of each key, if it has one.
    """
    most = max(FREQUENT_ROWS, rows.count() / FREQUENT_KEYS)
    counts = groups.select(*keys, F.col(size).alias("count")) if size else rows.groupBy(*keys).count()
    often = F.broadcast(counts.where(F.col("count") > most).select(*keys))
    frequent = rows.join(F.broadcast(groups.join(often, keys, "left_semi")), keys)
    return rows.join(often, keys, "left_anti").join(groups, keys).select(frequent.columns).union(frequent)


def smallest(key: Column, *rest: Column) -> Column:
    """Aggregate: the struct (missing, key, ...) with the smallest key, NULL keys last."""
    return F.min(F.struct(key.isNull().alias("missing"), key.alias("key"), *rest))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union of the sets that hold ``a[i]`` and ``b[i]``; ``labels`` points at each set's smallest member."""
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        if not len(a):
            break
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            higher = labels[labels]
            if np.array_equal(higher, labels):
                break
            labels = higher
    return labels


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str],
                 rows: int = 50_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches regrouped so that no group of equal ``keys`` is cut.

    Yields tables of about ``rows`` rows with the start of each group and the
    table's length at the end.  Memory holds one such table and one group, so
    callers bound the group size.
    """
    held: list[pa.Table] = []
    n = 0

    def starts(t: pa.Table) -> np.ndarray:
        change = np.zeros(t.num_rows, bool)
        change[:1] = True
        for k in keys:
            v = t[k].to_numpy()
            change[1:] |= v[1:] != v[:-1]
        return np.r_[np.flatnonzero(change), t.num_rows]

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.concat_tables(held)
        at = starts(table)
        if len(at) > 2:
            yield table.slice(0, at[-2]), at[:-1]
            held = [table.slice(at[-2])]
            n = held[0].num_rows
    if n:
        table = pa.concat_tables(held)
        yield table, starts(table)


def in_cells(rows: DataFrame, keys: list[str], member: str, most: int) -> DataFrame:
    """Rows repeated so that any two rows of a bucket meet in a cell of at most about ``2 * most`` rows.

    A bucket (rows with equal ``keys``) above ``most`` rows is dealt into
    parts by a hash of ``member``; every pair of parts is a cell.  A row then
    stands once in each cell of its part, never beside every other row.  Adds
    ``cell_a <= cell_b``, the parts of the cell, and ``part``, the row's own.
    """
    large = rows.groupBy(*keys).count().where(F.col("count") > most) \
        .select(*keys, F.ceil(F.col("count") / most).cast("int").alias("parts"))
    dealt = rows.join(large, keys, "left") \
        .withColumn("parts", F.coalesce("parts", F.lit(1))) \
        .withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumn("cell_a", F.least("part", "other")).withColumn("cell_b", F.greatest("part", "other")) \
        .drop("parts", "other")


def compare_cells(cells: DataFrame, keys: list[str], compare: Callable, schema: str) -> DataFrame:
    """Brings the rows of each cell together and runs ``compare`` over the sorted Arrow batches."""
    by = [*keys, "cell_a", "cell_b"]
    return cells.repartition(*by).sortWithinPartitions(*by).mapInArrow(compare, schema)
