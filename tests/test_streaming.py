"""The streaming ingest survives restarts and repeated delivery without losing or doubling lines."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from regolith.plans import jobs
from regolith.sources import flux
from regolith.streaming import flux_ingest


def _split_into_files(spark, rows, folder, n_files):
    parts = rows.withColumn("__f", F.pmod(F.xxhash64("run_dir", "file_name"), F.lit(n_files)))
    for i in range(n_files):
        parts.filter(F.col("__f") == i).drop("__f").coalesce(1).write.parquet(os.path.join(folder, f"part_{i:02d}"))


def _collect(spark, folder):
    return sorted(tuple(r) for r in flux_ingest.read_ingested(spark, folder).collect())


def test_restart_and_duplicates_give_the_batch_result(spark, sf001, scratch):
    rows = spark.read.parquet(os.path.join(sf001, "flux_rows.parquet"))
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    staged = os.path.join(scratch, "staged")
    _split_into_files(spark, rows, staged, 4)
    target, ckpt = os.path.join(scratch, "long"), os.path.join(scratch, "ckpt")

    def deliver(name, as_name=None):
        for f in os.listdir(os.path.join(staged, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staged, name, f), os.path.join(src, f"{as_name or name}_{f}"))

    deliver("part_00")
    deliver("part_01")
    flux_ingest.start_ingest(spark, src, target, ckpt, max_files_per_trigger=1).awaitTermination()
    # the job stops; more files arrive, one of them delivered a second time under another name
    deliver("part_02")
    deliver("part_03")
    deliver("part_01", as_name="again")
    flux_ingest.start_ingest(spark, src, target, ckpt, max_files_per_trigger=1).awaitTermination()
    long, _ = flux.ingest(rows)
    want = sorted(tuple(r) for r in long.select(*flux.LONG_COLUMNS).collect())
    assert _collect(spark, target) == want


def test_replayed_batch_replaces_its_own_output(spark, sf001, scratch):
    rows = spark.read.parquet(os.path.join(sf001, "flux_rows.parquet"))
    target = os.path.join(scratch, "long")
    write = flux_ingest._batch_writer(spark, target)
    first = rows.filter(F.pmod(F.xxhash64("run_dir"), F.lit(2)) == 0)
    write(first, 0)
    write(rows, 1)
    write(rows, 1)  # the same batch again, as after a failure before its progress was recorded
    long, _ = flux.ingest(rows)
    want = sorted(tuple(r) for r in long.select(*flux.LONG_COLUMNS).collect())
    assert _collect(spark, target) == want


def test_ingest_job_resumes_and_chunks_refuse_to_overwrite(spark, sf001, scratch):
    out = f"{scratch}/flux"
    first = jobs.incremental_flux_ingest(spark, sf001, out).count()
    assert first > 0
    assert jobs.incremental_flux_ingest(spark, sf001, out).count() == first
    with open(f"{out}_checkpoint/commits/0"):
        assert not os.path.exists(f"{out}_checkpoint/commits/1")  # the second call found nothing new
    assert os.path.isdir(f"{out}_rejects")
    jobs.chunk_manifest(spark, sf001, f"{scratch}/chunks")
    with pytest.raises(AnalysisException):
        jobs.chunk_manifest(spark, sf001, f"{scratch}/chunks")


def test_a_batch_of_new_files_reads_no_earlier_lines(spark, sf001, scratch):
    rows = spark.read.parquet(os.path.join(sf001, "flux_rows.parquet")).limit(2000)
    half = F.pmod(F.xxhash64("run_dir", "file_name"), F.lit(2))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    target = os.path.join(scratch, "long")
    write = flux_ingest._batch_writer(spark, target)
    write(rows.where(half == 0), 0)
    # no Parquet reader can open these any more
    for folder, _, names in os.walk(target):
        for name in names:
            if name.endswith(".parquet"):
                os.chmod(os.path.join(folder, name), 0o600)
                with open(os.path.join(folder, name), "wb") as f:
                    f.write(b"made unreadable for the test")
    write(rows.where(half == 1), 1)
    with pytest.raises(Exception):
        write(rows, 2)  # brings files again, so their stored lines are needed


def test_a_rewritten_file_is_ingested_anew(spark, sf001, scratch):
    rows = spark.read.parquet(os.path.join(sf001, "flux_rows.parquet"))
    for n in (100, 1500):
        rows.limit(n).coalesce(1).write.parquet(os.path.join(scratch, f"written_{n}"))
        written = next(f for f in os.listdir(os.path.join(scratch, f"written_{n}")) if f.endswith(".parquet"))
        os.replace(os.path.join(scratch, f"written_{n}", written), os.path.join(scratch, "flux_rows.parquet"))
        want = flux.ingest(spark.read.parquet(os.path.join(scratch, "flux_rows.parquet")))[0].count()
        assert jobs.incremental_flux_ingest(spark, scratch).count() == want
        assert flux.long_rows(jobs.parsed_flux(spark, scratch)).count() == want


def test_jobs_over_an_empty_flux_table(spark, sf001, scratch):
    for name in ("flux_rows", "profile_rows", "dust_series", "run_manifest", "species_props"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        table = table.limit(0) if name in ("flux_rows", "profile_rows") else table
        table.coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert jobs.ingest_flux_files(spark, scratch).count() == 0
    assert jobs.incremental_flux_ingest(spark, scratch).count() == 0
    assert {r.n_rows for r in jobs.flux_postprocess(spark, scratch).collect()} == {0}
    assert {r.n_rows for r in jobs.write_results(spark, scratch).collect()} == {0}
    assert jobs.batch_results(spark, scratch).count() == 0
