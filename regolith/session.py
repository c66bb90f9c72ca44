"""Spark session and shared work folders.

Jobs that must persist an intermediate table (a parsed flux table, a
quarantine of unparseable lines, a check record) write it below the shared
folder the cluster names in ``spark.checkpoint.dir``.  Each call writes to a
fresh sub-folder so that concurrent or repeated runs never overwrite each
other and nothing ever has to be deleted.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "regolith", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session tuned for ensemble post-processing.

    AQE is on so that shuffle partitions coalesce at run time and skewed
    join partitions (one long run holding a large share of all lines) are
    split.  Without an explicit ``shuffle_partitions`` and with Spark's
    default still in place, shuffles start at four partitions per core.  The
    web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if not shuffle_partitions and not spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        # Spark's default of 200 would give partitions of hundreds of GB on a large
        # ensemble; start from several per core and let adaptive execution coalesce
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set("spark.sql.shuffle.partitions", str(max(200, 4 * cores)))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without one gets a private folder; on a
    cluster a missing setting is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="regolith-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/regolith/{name}/{uuid.uuid4().hex}"


def _state(spark: SparkSession, path: str, folders: bool) -> str:
    """Size and time of a stored file, and of a folder with ``folders``; nothing for other paths."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return ""
    status = fs.getFileStatus(jpath)
    if status.isDirectory() and not folders:
        return ""
    return f"|{fs.getContentSummary(jpath).getLength()}|{status.getModificationTime()}"


def lasting_dir(spark: SparkSession, name: str, source: str, folders: bool = False) -> str:
    """The folder where a job keeps what it derives from ``source``; the same on every call.

    For jobs that continue where an earlier run stopped.  A folder ``source``
    may get further files; a single file that is rewritten is another source,
    and so is a changed folder with ``folders``.
    """
    path = source.rstrip("/")
    digest = hashlib.sha256((path + _state(spark, path, folders)).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/regolith/{name}/{digest}"


def next_version(spark: SparkSession, name: str, source: str) -> str:
    """A new folder for the table that a job derives from ``source``.

    Once the table is written, :func:`current_version` returns it in place of
    earlier ones, which stay for jobs that still read them.
    """
    return f"{lasting_dir(spark, name, source, folders=True)}/{time.time_ns():020d}"


def current_version(spark: SparkSession, name: str, source: str) -> str | None:
    """The folder of the newest completely written table derived from ``source`` as it is now; None if there is none."""
    root = lasting_dir(spark, name, source, folders=True)
    for version in sorted(child_names(spark, root), reverse=True):
        if "_SUCCESS" in child_names(spark, f"{root}/{version}"):
            return f"{root}/{version}"
    return None


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back, so later plans read it once computed and know its size."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing directory, asked through Hadoop."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]
