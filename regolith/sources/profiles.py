"""Profile snapshots: one row per depth line of a ``<family>-<NNN>.txt`` file.

Stored input ``profile_rows(run_dir, file_name, row_no, depth, time, vals)``
keeps the variables of a line as a map, because headers differ by family and
may include units in brackets or plain numbers as names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regolith.functions.names import profile_file_fields

SKIPPED_FAMILIES = ("restart", "save")
SKIPPED_PREFIX = "prof_aq-DIC-"
PROFILE_COLUMNS = ("run_dir", "family", "snapshot", "row_no", "depth", "time", "variable", "value")


def parse_profile_lines(profile_rows: DataFrame) -> DataFrame:
    """Adds family, snapshot and a status: 'ok', 'skipped' or 'rejected'."""
    pf = profile_file_fields(F.col("file_name"))
    out = profile_rows.select("*", pf["family"].alias("family"), pf["snapshot"].alias("snapshot"))
    status = (F.when(F.col("family").isNull(), F.lit("rejected"))
              .when(F.col("family").isin(*SKIPPED_FAMILIES) | F.col("file_name").startswith(SKIPPED_PREFIX),
                    F.lit("skipped"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def profile_lines(profile_rows: DataFrame, families: list[str] | None = None) -> DataFrame:
    """Accepted profile lines (map kept), optionally of chosen families."""
    src = profile_rows
    if families is not None:
        cond = None
        for fam in families:
            c = F.col("file_name").startswith(f"{fam}-")
            cond = c if cond is None else cond | c
        src = src.filter(cond)
    p = parse_profile_lines(src).filter(F.col("status") == "ok")
    if families is not None:
        p = p.filter(F.col("family").isin(*families))
    return p.drop("status")


def scan_profiles(profile_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(long profile table, rejected lines).

    One row per accepted line and variable; names are kept as written.
    """
    p = parse_profile_lines(profile_rows)
    long = p.filter(F.col("status") == "ok").select(
        "run_dir", "family", "snapshot", "row_no", "depth", "time",
        F.explode("vals").alias("variable", "value"))
    rejects = p.filter(F.col("status") == "rejected").drop("family", "snapshot", "status")
    return long.select(*PROFILE_COLUMNS), rejects
