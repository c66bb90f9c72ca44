"""Flux lines: one row per data line of a simulator flux file.

Stored input ``flux_rows(run_dir, file_name, row_no, time, terms)`` keeps a
line's cells as a ``MAP<term, value>`` because headers differ between runs.
Two shapes are derived from it:

* *lines*: the map kept, file and directory names parsed.  Budget operators
  read single terms out of the map, so no explode or regroup is needed.
* *long*: one row per line and term, the typed table later jobs share.

A line stored twice is an exact copy, so deduplication keys on
``(run_dir, file_name, row_no)`` alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regolith.functions.names import flux_domain, flux_file_fields, iter_of, start_year_of

LINE_KEY = ("run_dir", "file_name", "row_no")
LONG_COLUMNS = ("run_dir", "domain", "start_year", "iter", "flx_type", "family", "species",
                "row_no", "time", "term", "value")
LONG_DDL = ("run_dir string, domain string, start_year double, iter int, flx_type string, family string, species string, "
            "row_no bigint, time double, term string, value double")
FLUX_ROWS_DDL = "run_dir string, file_name string, row_no bigint, time double, terms map<string,double>"
LINE_COLUMNS = ("run_dir", "file_name", "row_no", "time", "terms")


def flux_file_names(family: str, species: Iterable[str], flx_types: Iterable[str] = ("flx", "int_flx")) -> list[str]:
    """File names holding the given family and species."""
    names = []
    for t in flx_types:
        prefix = "int_" if t == "int_flx" else ""
        names += [f"{prefix}{family}-{s}.txt" for s in species]
    return names


def select_files(flux_rows: DataFrame, family: str, species: Iterable[str] | None = None,
                 flx_types: Iterable[str] = ("flx", "int_flx")) -> DataFrame:
    """Restrict to files of one family (and optionally species) by name.

    Written as ``IN`` / ``STARTSWITH`` on ``file_name`` so the filter is
    pushed into the Parquet scan.
    """
    if is_staged(flux_rows):
        # a staged table partitioned by family: prune whole directories first
        flux_rows = flux_rows.filter(F.col("family") == family)
    if species is not None:
        return flux_rows.filter(F.col("file_name").isin(flux_file_names(family, species, flx_types)))
    cond = None
    for t in flx_types:
        prefix = "int_" if t == "int_flx" else ""
        c = F.col("file_name").startswith(f"{prefix}{family}-")
        cond = c if cond is None else cond | c
    return flux_rows.filter(cond)


def carried(lines: DataFrame) -> list[str]:
    """The column that tells a joined run's lines which segment they come from, where there is one; budgets keep it."""
    return [c for c in ("segment",) if c in lines.columns]


def parse_lines(flux_rows: DataFrame) -> DataFrame:
    """Adds flx_type, family, species, domain, start_year, iter and is_valid."""
    ff = flux_file_fields(F.col("file_name"))
    run = F.col("run_dir")
    out = flux_rows.select(*LINE_COLUMNS, *carried(flux_rows)).select(
        "run_dir", "file_name", "row_no", "time", "terms", *carried(flux_rows),
        flux_domain(run).alias("domain"),
        start_year_of(run).alias("start_year"),
        iter_of(run).alias("iter"),
        ff["flx_type"].alias("flx_type"),
        ff["family"].alias("family"),
        ff["species"].alias("species"),
    )
    return out.withColumn("is_valid", F.col("flx_type").isNotNull() & F.col("domain").isNotNull())


def lines(flux_rows: DataFrame, family: str | None = None, species: Iterable[str] | None = None,
          flx_types: Iterable[str] = ("flx", "int_flx")) -> DataFrame:
    """Valid, parsed lines of the chosen files (duplicates still present).

    Deduplicate at the end of a computation on its output key, after the
    rows have been narrowed, so the shuffle moves as few bytes as possible.
    """
    src = flux_rows if family is None else select_files(flux_rows, family, species, flx_types)
    return parse_lines(src).filter("is_valid").drop("is_valid")


def is_staged(flux_rows: DataFrame) -> bool:
    """Whether the lines come from a staged table (:func:`stage_lines`), which names each line's family and holds it once."""
    return "family" in flux_rows.columns


def each_once(found: DataFrame, keys: Iterable[str], flux_rows: DataFrame) -> DataFrame:
    """One row per ``keys`` of what was computed line by line from ``flux_rows``; staged lines need no shuffle for it."""
    return found if is_staged(flux_rows) else found.dropDuplicates(list(keys))


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per ``(run_dir, file_name, row_no)``."""
    return df.dropDuplicates(list(LINE_KEY))


def term(name: str) -> F.Column:
    """The value of one term of a line; NULL when the header lacks it."""
    return F.try_element_at(F.col("terms"), F.lit(name))


def explode_terms(parsed: DataFrame) -> DataFrame:
    """One row per line and entry of its terms map, in the long layout."""
    return parsed.select(
        "run_dir", "domain", "start_year", "iter", "flx_type", "family", "species", "row_no", "time",
        F.explode("terms").alias("term", "value"), "file_name")


def ingest(flux_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed long table and the rejected lines.

    Returns ``(long, rejects)``.  ``long`` has one row per distinct line and
    term; ``rejects`` holds the lines whose file or directory name fits no
    known pattern, with a reason.
    """
    return long_rows(distinct_lines(flux_rows)), rejected_lines(flux_rows)


def long_rows(flux_rows: DataFrame) -> DataFrame:
    """One row per valid line and term; the lines must be distinct."""
    return explode_terms(parse_lines(flux_rows).filter("is_valid")).select(*LONG_COLUMNS)


def rejected_lines(flux_rows: DataFrame) -> DataFrame:
    """Distinct lines whose file or directory name fits no known pattern, with the name at fault."""
    bad = parse_lines(flux_rows).filter(~F.col("is_valid")).select(
        "run_dir", "file_name", "row_no", "time", "terms",
        F.when(F.col("flx_type").isNull(), F.lit("file_name")).otherwise(F.lit("run_dir")).alias("reason"))
    return bad.dropDuplicates(list(LINE_KEY))


def distinct_sorted(flux_rows: DataFrame) -> DataFrame:
    """Each valid line once, sorted by family, run, file and number.

    The range partitioning puts equal lines into one task, so removing them
    needs no shuffle of its own.
    """
    keys = ["family", *LINE_KEY]
    good = parse_lines(flux_rows).filter("is_valid").select(*LINE_COLUMNS, "family")
    return good.repartitionByRange(*keys).dropDuplicates(keys).sortWithinPartitions(*keys)


def stage_lines(flux_rows: DataFrame, path: str) -> str:
    """Write the distinct valid lines once, partitioned by family and sorted by run and file.

    Jobs that compute several products read this staging instead of the
    raw lines: each product then scans only its family's folder, and names
    are parsed and repeated lines removed once.
    """
    distinct_sorted(flux_rows).write.mode("errorifexists").partitionBy("family").parquet(path)
    return path


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The lines that :func:`stage_lines` wrote, if any."""
    return spark.read.schema(f"{FLUX_ROWS_DDL}, family string").parquet(path)
