"""Batch manifests: one row per CSV line of a run manifest.

Cells come from hand-edited CSVs, so string cells may be padded with spaces
or wrapped in single quotes, and ``NA`` marks an unset value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regolith.functions.names import clean_cell
from regolith.sources.text_tables import unique_header

SCAN_COLUMNS = ("batch", "row_no", "newrun_id", "site", "dustsp", "dustrate", "dustrad", "duration",
                "climatedir", "repeated_id")


def clean_manifest(manifest: DataFrame) -> DataFrame:
    """All columns kept; string cells stripped, unquoted and 'NA' made NULL."""
    cols = []
    for field in manifest.schema.fields:
        if field.dataType.simpleString() == "string":
            cols.append(clean_cell(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return manifest.select(*cols)


def flag_repeated_ids(manifest_clean: DataFrame) -> DataFrame:
    """Adds ``repeated_id``: another row of the batch has the same run id.

    One count per ``(batch, newrun_id)`` joined back, so a large batch is
    not gathered into one window.
    """
    counts = manifest_clean.groupBy("batch", "newrun_id").agg(F.count(F.lit(1)).alias("__n"))
    j = manifest_clean.join(counts, ["batch", "newrun_id"], "left")
    return j.withColumn("repeated_id", F.coalesce(F.col("__n") > 1, F.lit(False))).drop("__n") \
        .select(*manifest_clean.columns, "repeated_id")


def scan_manifests(manifest: DataFrame) -> DataFrame:
    """The cleaned manifest with the repeated-id flag (all columns)."""
    return flag_repeated_ids(clean_manifest(manifest))


# known manifest columns and their types; any other column is kept as text in ``extra``
MANIFEST_COLUMNS = (
    ("newrun_id", "string"), ("site", "string"), ("duration", "double"), ("cec", "double"),
    ("dustsp", "string"), ("dustsp_2nd", "string"), ("dustrate", "double"), ("dustrate_2nd", "double"),
    ("dustrad", "bigint"), ("imix", "bigint"), ("singlerun_seasonality", "boolean"),
    ("add_secondary", "boolean"), ("include_psd_full", "boolean"), ("include_psd_bulk", "boolean"),
    ("spinrun", "string"), ("climatedir", "string"), ("climatefiles", "string"), ("tph", "double"),
    ("max_time", "double"), ("nitrif", "double"), ("dust_ts_fn", "string"),
)
# a comma outside double quotes separates cells
CSV_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_manifest_csv(spark: SparkSession, paths: str | list[str], batch_pattern: str = r"([^/]+)\.csv$") -> DataFrame:
    """Manifest CSV files, each read with its own header, into typed manifest rows.

    Hand-edited manifests differ in their columns and order, so a single
    CSV schema would put cells under the wrong names.  Every file is read
    whole; its first line names its cells.  ``batch`` is group 1 of
    ``batch_pattern`` on the file path (the file name by default; use
    ``r"batch=([^/]+)/"`` for partitioned output).  ``row_no`` is the file's
    ``row_no`` cell where it has one, else the 1-based data line.  Known
    columns are cleaned (padding, single quotes, ``NA``) and typed; a cell
    that does not convert is NULL, and so are the missing cells of a short
    row.  Other columns stay as text in ``extra``.
    """
    # a byte-order mark left by some editors would otherwise become part of the first column's name
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.regexp_replace("value", "^\ufeff", "").alias("value"))
    lines = F.filter(F.split(F.col("value"), r"\r?\n"), lambda t: F.trim(t) != "")

    def cells(text):
        return F.transform(F.split(text, CSV_SPLIT), lambda c: F.regexp_replace(F.trim(c), r'^"(.*)"$', "$1"))
    f = raw.select(F.regexp_extract("path", batch_pattern, 1).alias("batch"), lines.alias("lines")) \
        .select("batch", cells(F.col("lines")[0]).alias("header"),
                F.posexplode(F.slice("lines", 2, 1 << 30)).alias("pos", "line"))
    # a short row leaves its last columns NULL; cells beyond the header have no name and are not kept
    pairs = F.filter(F.arrays_zip(F.col("header"), F.col("texts")), lambda e: e["header"].isNotNull())
    f = f.withColumn("header", unique_header(F.col("header"))).withColumn("texts", cells(F.col("line"))) \
        .select("batch", "pos", F.map_from_entries(pairs).alias("row"))

    def cell(name):
        return clean_cell(F.try_element_at(F.col("row"), F.lit(name)))
    row_no = F.coalesce(cell("row_no").try_cast("bigint"), (F.col("pos") + 1).cast("bigint"))
    known = {name for name, _ in MANIFEST_COLUMNS} | {"row_no", "batch"}
    extra = F.map_filter("row", lambda k, v: ~k.isin(*known) & (k != ""))
    return f.select("batch", row_no.alias("row_no"),
                    *[cell(name).try_cast(dtype).alias(name) for name, dtype in MANIFEST_COLUMNS],
                    extra.alias("extra"))
