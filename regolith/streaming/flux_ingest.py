"""Incremental ingest of flux lines as run directories finish.

New flux files are read as a Structured Streaming file source.  Each
micro-batch is parsed to the long layout and written below
``<target>/bucket=<b>/batch_id=<n>``, where ``b`` is a 256-way hash bucket of
the run directory.  The write replaces only the folders of that batch
(dynamic partition overwrite), so a batch replayed after a failure never
doubles lines.  ``<target>_files`` lists the flux files each batch brought.
Only for files that an earlier batch also brought are earlier lines read,
from those files' buckets, and lines already stored dropped; a batch of new
files reads nothing of the table, however large it is.  The stream's
checkpoint records which files were taken, so a restarted job resumes where
it stopped.  Lines whose file or directory name fits no pattern are kept in
``<target>_rejects`` with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regolith.session import is_directory
from regolith.sources import flux

SERIES_LINE = ["run_dir", "flx_type", "family", "species", "row_no"]
FILES_DDL = "bucket int, run_dir string, file_name string, batch_id int"
N_BUCKETS = 256


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("run_dir"), F.lit(N_BUCKETS)).cast("int")


def _batch_writer(spark: SparkSession, target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        def put(df: DataFrame, path: str, *partitions: str) -> None:
            # a replayed batch replaces what it wrote before, and nothing else
            df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy(*partitions, "batch_id").parquet(path)

        put(flux.rejected_lines(batch), f"{target}_rejects")
        lines = flux.distinct_lines(flux.parse_lines(batch).filter("is_valid")).withColumn("bucket", _bucket()).persist()
        try:
            files = lines.select("bucket", "run_dir", "file_name").distinct()
            put(files, f"{target}_files")
            earlier = spark.read.schema(FILES_DDL).parquet(f"{target}_files").filter(F.col("batch_id") < batch_id)
            again = files.join(earlier, ["run_dir", "file_name"], "left_semi")
            # at most N_BUCKETS small integers: the buckets that hold lines of files delivered before
            touched = sorted(r.bucket for r in again.select("bucket").distinct().collect())
            new = lines
            if touched:
                done = spark.read.schema(f"{flux.LONG_DDL}, bucket int, batch_id int").parquet(target).filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id)) \
                    .select("bucket", *SERIES_LINE).distinct()
                new = lines.join(done, ["bucket", *SERIES_LINE], "left_anti")
            # one writer per bucket (split further only when a bucket is large), so a
            # batch writes about one file per touched bucket instead of one per task and bucket
            long = flux.explode_terms(new).select(*flux.LONG_COLUMNS).withColumn("bucket", _bucket())
            put(long.hint("rebalance", "bucket"), target, "bucket")
        finally:
            lines.unpersist()
    return write


def start_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the streaming ingest of flux files under ``source`` into ``target``.

    Returns the running query; with ``available_now`` it stops by itself
    once every file present at start has been ingested.
    """
    reader = spark.readStream.schema(flux.FLUX_ROWS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, source):
        # a single stored file: watch its folder for files of that name only
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    stream = reader.parquet(source)
    w = stream.writeStream.foreachBatch(_batch_writer(spark, target)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested long flux table, one row per line and term; empty where nothing has arrived."""
    if not is_directory(spark, target):
        return spark.createDataFrame([], flux.LONG_DDL)
    return spark.read.schema(flux.LONG_DDL).parquet(target).select(*flux.LONG_COLUMNS)
