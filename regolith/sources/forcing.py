"""Site forcing series stored as text lines.

A forcing file starts with ``# time(yr)`` then a tab or `` / `` and the label
of the variable, for example ``runoff(mm/month)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regolith.sources.text_tables import decode_path

# <root>/scenario=<s>/site=<site>/variable=<v>/part-*, as written by sinks.write_forcing_files
PARTITIONED_FORCING_LAYOUT = r"^.*/scenario=([^/]+)/site=([^/]+)/variable=([^/]+)/[^/]+$"
HEADER_RE = r"^# time\(yr\)(?:\t| / )(.*)$"


def header_label(header: F.Column | None = None) -> F.Column:
    """The raw label after the header's separator; NULL for an unknown header."""
    header = F.col("header") if header is None else header
    return F.when(header.rlike(HEADER_RE), F.regexp_extract(header, HEADER_RE, 1))


def normalise_label(label: F.Column) -> F.Column:
    """Runs of characters other than letters, digits and '_' become '_'; trailing '_' removed."""
    return F.regexp_replace(F.regexp_replace(label, r"[^A-Za-z0-9_]+", "_"), r"_+$", "")


def scan_forcing(forcing_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with normalised labels, rows whose header fits neither dialect)."""
    lab = header_label()
    ok = forcing_rows.filter(lab.isNotNull()).select(
        "scenario", "site", "variable", normalise_label(lab).alias("label"), "step", "time_yr", "value")
    bad = forcing_rows.filter(lab.isNull())
    return ok, bad


def read_forcing_files(spark: SparkSession, paths: str | list[str],
                       layout: str = PARTITIONED_FORCING_LAYOUT, partitioned: bool = True) -> DataFrame:
    """Forcing text files to rows in the ``forcing_rows`` layout.

    ``layout`` is a pattern on the file path whose groups 1-3 give scenario,
    site and variable.  The first line of a file is its header (kept as
    written, either dialect); every further line is ``time value`` split on
    white space, ``step`` counting them from 0.  Files are read whole, so
    line order is kept.  A line that is not two numbers gives NULLs.
    """
    raw = spark.read.text(paths, wholetext=True).select(decode_path(F.col("_metadata.file_path")).alias("path"),
                                                        "value")
    lines = F.filter(F.split(F.col("value"), r"\r?\n"), lambda t: F.trim(t) != "")

    def part(i):
        # a partition value is escaped in the folder name ('/' as %2F): match first, then decode
        v = F.regexp_extract("path", layout, i)
        return decode_path(v) if partitioned else v
    f = raw.select(*[part(i).alias(c) for i, c in enumerate(("scenario", "site", "variable"), start=1)],
                   lines.alias("lines"))
    f = f.select("scenario", "site", "variable", F.col("lines")[0].alias("header"),
                 F.posexplode(F.slice("lines", 2, 1 << 30)).alias("step", "line"))
    cells = F.split(F.trim(F.col("line")), r"\s+")
    return f.select("scenario", "site", "variable", "header", F.col("step").cast("long").alias("step"),
                    F.when(F.size(cells) == 2, cells[0].try_cast("double")).alias("time_yr"),
                    F.when(F.size(cells) == 2, cells[1].try_cast("double")).alias("value"))
