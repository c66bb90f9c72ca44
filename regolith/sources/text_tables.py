"""Simulator text tables: one header line, then whitespace-delimited rows.

Flux files (``<run>/flx/[int_]<family>-<species>.txt``) start with ``time``
and one column per flux term; profile snapshots (``<run>/prof/<family>-NNN.txt``)
hold ``z``, ``time`` and one column per variable.  Files are read whole
(``wholetext``), so line order gives ``row_no``; texts stored as a table of
numbered lines are spread over tasks line by line.  Headers stay data, as the
keys of a map, because they differ from run to run; a name repeated in a
header keeps its first column and the k-th repeat becomes ``name#k``.  Cells that do not parse
as numbers (and 'nan') become NULL; rows whose cell count differs from the header's go to
a rejects table instead of shifting columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regolith.sources import sinks

# <root>/<run_dir>/flx|prof/<file>
RUN_TREE_LAYOUT = r"^.*/([^/]+)/(?:flx|prof)/([^/]+)$"
# <root>/run_dir=<run_dir>/file_name=<file>/part-*, as written by write_flux_text
PARTITIONED_LAYOUT = r"^.*/run_dir=([^/]+)/file_name=([^/]+)/[^/]+$"


def decode_path(text: F.Column) -> F.Column:
    """Percent-decoding that keeps '+' (url_decode alone would turn it into a space)."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def unique_header(header: F.Column) -> F.Column:
    """Header names with repeats made unique: the first keeps its name, the k-th becomes ``name#k``.

    A simulator header can name a column twice (``cc`` for two phases); the
    first is the one budgets read, later ones are kept under their own name.
    """
    def rename(name, i):
        seen = F.size(F.filter(F.slice(header, 1, i), lambda other: other == name))
        return F.when(seen == 0, name).otherwise(F.concat(name, F.lit("#"), (seen + 1).cast("string")))
    return F.transform(header, rename)


def read_text_tables(spark: SparkSession, paths: str | list[str], layout: str = RUN_TREE_LAYOUT,
                     partitioned: bool = False) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of every text table under ``paths``.

    ``rows``: ``run_dir, file_name, row_no, header ARRAY<STRING>, cells ARRAY<DOUBLE>``
    with ``row_no`` the 1-based data line; ``rejects``: ragged lines with
    their text.
    """
    raw = spark.read.text(paths, wholetext=True) \
        .select(decode_path(F.col("_metadata.file_path")).alias("path"), "value")
    lines = F.filter(F.split(F.col("value"), "\n"), lambda s: F.trim(s) != "")

    def part(i):
        # partition values are escaped in folder names: match first, then decode
        v = F.regexp_extract("path", layout, i)
        return decode_path(v) if partitioned else v
    f = raw.select(part(1).alias("run_dir"), part(2).alias("file_name"), lines.alias("lines"))
    f = f.select("run_dir", "file_name", F.col("lines")[0].alias("head"),
                 F.posexplode(F.slice("lines", F.lit(2), F.greatest(F.size("lines"), F.lit(0)))).alias("pos", "line"))
    return _parse(f.withColumn("row_no", (F.col("pos") + 1).cast("long")))


def parse_text_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects), as from :func:`read_text_tables`, of texts stored as ``run_dir, file_name, line_no, line``.

    Line 1 of a file is its header; ``row_no`` counts from the line after it.
    A line stored twice counts once and blank lines are skipped.  Lines of a
    file without a header are rejected.
    """
    heads = lines.filter("line_no = 1").groupBy("run_dir", "file_name").agg(F.min("line").alias("head"))
    # repeated lines go first, line by line, so that a very long file is spread over tasks; then each line meets the one header
    body = lines.filter((F.col("line_no") > 1) & F.col("line").rlike(r"\S")).dropDuplicates(["run_dir", "file_name", "line_no"]) \
        .join(heads, ["run_dir", "file_name"], "left")
    return _parse(body.withColumn("row_no", (F.col("line_no") - 1).cast("long")))


def _words(line: F.Column) -> F.Column:
    return F.split(F.regexp_replace(line, r"^\s+|\s+$", ""), r"\s+")


def _parse(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Data lines beside their file's header line ``head`` to rows of numbers, and the lines that do not fit the header."""
    f = lines.select("run_dir", "file_name", "row_no", "line", unique_header(_words(F.col("head"))).alias("header"),
                     _words(F.col("line")).alias("texts"))
    ok = F.coalesce(F.size("texts") == F.size("header"), F.lit(False))
    rows = f.filter(ok).select("run_dir", "file_name", "row_no", "header",
                               F.transform("texts", lambda t: F.nanvl(t.try_cast("double"), F.lit(None))).alias("cells"))
    return rows, f.filter(~ok).select("run_dir", "file_name", "row_no", "line")


def as_flux_rows(rows: DataFrame) -> DataFrame:
    """Text rows of flux files in the ``flux_rows`` layout (``time`` first, then terms)."""
    n = F.size("header")
    return rows.select(
        "run_dir", "file_name", "row_no", F.col("cells")[0].alias("time"),
        F.map_from_arrays(F.slice("header", 2, n - 1), F.slice("cells", 2, n - 1)).alias("terms"))


def as_profile_rows(rows: DataFrame) -> DataFrame:
    """Text rows of profile snapshots in the ``profile_rows`` layout (``z``, ``time``, then variables)."""
    n = F.size("header")
    return rows.select(
        "run_dir", "file_name", "row_no", F.col("cells")[0].alias("depth"), F.col("cells")[1].alias("time"),
        F.map_from_arrays(F.slice("header", 3, n - 2), F.slice("cells", 3, n - 2)).alias("vals"))


def number_text(x: F.Column) -> F.Column:
    """Shortest text that reads back to the same double; NULL is written 'nan'."""
    return F.coalesce(x.cast("string"), F.lit("nan"))


def flux_text_lines(flux_rows: DataFrame) -> DataFrame:
    """Flux lines rendered as text files: a header of ``time`` and the file's terms, then one line per row.

    A file's header is the sorted union of its lines' terms (at most a
    header's width per file); a line stored twice is written once, in
    ``row_no`` order.  Returns ``run_dir, file_name, row_no, line``; the
    header is the first text line of the file's first row, so a file's
    lines are one set of rows (a separate header row could be placed in
    another task than the body and end up in another file).
    """
    d = flux_rows.dropDuplicates(["run_dir", "file_name", "row_no"])
    heads = d.select("run_dir", "file_name", "row_no", F.explode_outer(F.map_keys("terms")).alias("k")) \
        .groupBy("run_dir", "file_name").agg(F.min("row_no").alias("first_row"),
                                             F.array_sort(F.collect_set("k")).alias("header"))
    j = d.join(heads, ["run_dir", "file_name"])
    body = F.concat_ws(
        " ", number_text(F.col("time")),
        F.array_join(F.transform("header", lambda k: number_text(F.try_element_at(F.col("terms"), k))), " "))
    head = F.concat_ws(" ", F.lit("time"), F.array_join("header", " "))
    line = F.when(F.col("row_no") == F.col("first_row"), F.concat_ws("\n", head, body)).otherwise(body)
    return j.select("run_dir", "file_name", "row_no", line.alias("line"))


def write_flux_text(flux_rows: DataFrame, path: str, mode: str = "errorifexists",
                    n_tasks: int | None = None) -> str:
    """One text file per run directory and flux file, lines in file order."""
    lines = flux_text_lines(flux_rows)
    sinks.one_task_per_key(lines, ["run_dir", "file_name"], n_tasks) \
        .sortWithinPartitions("run_dir", "file_name", "row_no") \
        .select("run_dir", "file_name", "line").write.mode(mode).partitionBy("run_dir", "file_name").text(path)
    return path
