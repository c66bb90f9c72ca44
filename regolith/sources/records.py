"""Small text records stored in the file catalogue: parameter files and
species lists.  Each file is split into numbered lines with ``posexplode``;
only windows inside one file (a few dozen lines) are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regolith.functions.names import number, plain_number
from regolith.sources.sinks import one_task_per_key

SECTIONED_FILE = "_calc_inputs.res"
FLAT_FILE = "vars.res"
SPECIES_LIST_FILE = "sld_list.in"


def file_lines(files: DataFrame) -> DataFrame:
    """``path, line_no (1-based), line`` for every line of every file's content."""
    return files.select("path", F.posexplode(F.split(F.col("content"), "\n")).alias("pos", "line")) \
        .select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def param_records(run_files: DataFrame) -> DataFrame:
    """Sectioned and flat parameter records as ``owner, file, line_no, section, key, value``.

    Sectioned: an unindented line ending in ':' names the section; an
    indented ``key: value`` line belongs to the last section above it.
    Flat: '#' lines are banners; other lines are ``key<TAB>value``.  Values
    stay text.
    """
    f = run_files.filter(~F.col("is_dir") & (F.col("path").endswith(f"/{SECTIONED_FILE}")
                                              | F.col("path").endswith(f"/{FLAT_FILE}")))
    ln = file_lines(f).withColumn("file", F.substring_index("path", "/", -1)) \
        .withColumn("owner", F.regexp_replace("path", r"/[^/]*$", ""))
    is_sec_file = F.col("file") == SECTIONED_FILE
    line = F.col("line")
    is_header = is_sec_file & line.rlike(r"^\S.*:\s*$")
    header = F.when(is_header, F.regexp_replace(line, r":\s*$", ""))
    w = Window.partitionBy("path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    ln = ln.withColumn("section", F.when(is_sec_file, F.last(header, ignorenulls=True).over(w)))
    sec_kv = is_sec_file & ~is_header & line.rlike(r"^\s+\S") & line.contains(": ")
    flat_kv = ~is_sec_file & ~line.startswith("#") & line.contains("\t")
    kv = ln.filter(sec_kv | flat_kv)
    key = F.when(is_sec_file, F.trim(F.substring_index(line, ": ", 1))) \
        .otherwise(F.substring_index(line, "\t", 1))
    value = F.when(is_sec_file, F.trim(F.expr("substring(line, instr(line, ': ') + 2)"))) \
        .otherwise(F.expr("substring(line, instr(line, '\\t') + 1)"))
    return kv.select("owner", "file", "line_no", "section", key.alias("key"), value.alias("value"))


def run_settings(manifest_clean: DataFrame) -> DataFrame:
    """Every setting of each manifest row as text: ``batch, row_no, position, key, value``.

    Booleans are ``True`` or ``False``; numbers, also those in text columns,
    are plain decimals.  A NULL has no row, so the simulator's default holds.
    """
    def text(field) -> F.Column:
        c = F.col(field.name)
        if field.dataType.simpleString() == "boolean":
            return F.initcap(c.cast("string"))
        if field.dataType.simpleString() in ("tinyint", "smallint", "int", "bigint"):
            return F.concat(c.cast("string"), F.lit(".0"))
        if field.dataType.simpleString() != "string":
            return plain_number(c.cast("double"))
        return F.coalesce(plain_number(number(c)), c)

    fields = [f for f in manifest_clean.schema.fields if f.name not in ("batch", "row_no")]
    entries = F.array(*[F.struct(F.lit(f.name).alias("key"), text(f).alias("value")) for f in fields])
    return manifest_clean.select("batch", "row_no", F.posexplode(entries).alias("position", "s")) \
        .select("batch", "row_no", "position", "s.*").filter("value is not null")


def write_run_params(manifest_clean: DataFrame, path: str) -> str:
    """One flat parameter file per manifest row below ``path/batch=../row_no=..``; refuses to overwrite."""
    lines = run_settings(manifest_clean).select("batch", "row_no", "position", F.concat("key", F.lit("\t"), "value").alias("line"))
    head = manifest_clean.select("batch", "row_no", F.lit(-1).alias("position"), F.lit("# run settings").alias("line"))
    keys = ["batch", "row_no"]
    one_task_per_key(head.unionByName(lines), keys).sortWithinPartitions(*keys, "position").select(*keys, "line") \
        .write.mode("errorifexists").partitionBy(*keys).text(path)
    return path


def read_run_params(spark: SparkSession, path: str) -> DataFrame:
    """The settings in the files that ``write_run_params`` wrote: ``batch, row_no, key, value``."""
    line = F.col("value")
    return spark.read.schema("value string, batch string, row_no bigint").text(path) \
        .filter(~line.startswith("#") & line.contains("\t")) \
        .select("batch", "row_no", F.substring_index(line, "\t", 1).alias("key"),
                F.expr("substring(value, instr(value, '\\t') + 1)").alias("value"))


def distinct_species(run_files: DataFrame) -> DataFrame:
    """Distinct entries of each species list in first-seen order.

    The first line is a header; tabs are removed and empty entries skipped.
    """
    f = run_files.filter(~F.col("is_dir") & F.col("path").endswith(f"/{SPECIES_LIST_FILE}"))
    ln = file_lines(f).filter(F.col("line_no") > 1) \
        .withColumn("entry", F.regexp_replace("line", "\t", "")).filter(F.col("entry") != "")
    first = ln.groupBy("path", "entry").agg(F.min("line_no").alias("first_line"))
    w = Window.partitionBy("path").orderBy("first_line")
    return first.withColumn("position", F.row_number().over(w).cast("int"))
