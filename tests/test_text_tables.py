"""Scanning simulator text tables from a run tree, odd lines included."""

import os

import pytest

from regolith.sources import text_tables


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_run_tree_flux_and_profiles(spark, scratch):
    run = "x_1_cc_field_tau15p0"
    _write(scratch, f"{run}/flx/flx_aq-ca.txt",
           "  time   tflx  adv\n0.5 1.0 2.0\n1.0\tnan -3e-2\n1.5 1.0\n2.0 x 4.0\n\n")
    _write(scratch, f"{run}/prof/prof_aq(ads%cec)-001.txt", "z time ca poro[-] 7\n0.1 1.0 2.0 0.3 5\n")
    rows, rejects = text_tables.read_text_tables(spark, os.path.join(scratch, "*", "*", "*.txt"))
    flux = text_tables.as_flux_rows(rows.filter("file_name = 'flx_aq-ca.txt'"))
    got = {r.row_no: (r.time, dict(r.terms)) for r in flux.collect()}
    assert got == {1: (0.5, {"tflx": 1.0, "adv": 2.0}), 2: (1.0, {"tflx": None, "adv": -0.03}),
                   4: (2.0, {"tflx": None, "adv": 4.0})}
    assert [(r.run_dir, r.row_no) for r in rejects.collect()] == [(run, 3)]
    prof = text_tables.as_profile_rows(rows.filter("file_name like 'prof%'")).collect()
    assert len(prof) == 1 and prof[0].file_name == "prof_aq(ads%cec)-001.txt"
    assert (prof[0].depth, prof[0].time, dict(prof[0].vals)) == (0.1, 1.0, {"ca": 2.0, "poro[-]": 0.3, "7": 5.0})


def test_written_flux_text_reads_back_with_shuffled_plans(spark, scratch):
    from helpers import flux as flux_df

    rows = [(f"run{r}_cc_field", f"flx_aq-{s}.txt", k, 0.5 * k, {"adv": float(k), "dif": None if k % 3 else 1.5})
            for r in range(6) for s in ("ca", "mg") for k in range(1, 30)]
    rows.append(("run0_cc_field", "flx_aq-ca.txt", 40, 9.0, {}))  # a line without terms
    rows.append(rows[0])  # a line stored twice is written once
    out = os.path.join(scratch, "text")
    # sort-merge joins and many partitions: each file must still be written by one task
    with_broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text_tables.write_flux_text(flux_df(spark, rows), out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_broadcast)
    for d, _, files in os.walk(out):
        parts = [f for f in files if f.startswith("part-")]
        if parts:
            assert len(parts) == 1, d
            with open(os.path.join(d, parts[0])) as fh:
                assert fh.readline().startswith("time adv dif")
    back, rejects = text_tables.read_text_tables(spark, out, text_tables.PARTITIONED_LAYOUT, partitioned=True)
    got = {(r.run_dir, r.file_name, r.row_no): (r.time, dict(r.terms))
           for r in text_tables.as_flux_rows(back).collect()}
    assert rejects.count() == 0
    assert len(got) == len(rows) - 1
    assert got[("run0_cc_field", "flx_aq-ca.txt", 3)] == (1.5, {"adv": 3.0, "dif": 1.5})
    assert got[("run0_cc_field", "flx_aq-ca.txt", 30)] == (9.0, {"adv": None, "dif": None})


def test_stored_text_lines_parse_like_plain_python(spark, sf001):
    from regolith.plans import jobs

    def number(text):
        try:
            return None if text.lower() == "nan" else float(text)
        except ValueError:
            return None

    texts = {}
    for r in spark.read.parquet(os.path.join(sf001, "flux_text.parquet")).collect():
        texts.setdefault((r.run_dir, r.file_name), {})[r.line_no] = r.line.split()
    want = {}
    for file, lines in texts.items():
        header = lines.pop(1)
        names = [n if header[:i].count(n) == 0 else f"{n}#{header[:i].count(n) + 1}" for i, n in enumerate(header)]
        for no, cells in lines.items():
            if len(cells) == len(names):
                want[(*file, no - 1)] = (number(cells[0]), dict(zip(names[1:], map(number, cells[1:]))))
    got = {(r.run_dir, r.file_name, r.row_no): (r.time, dict(r.terms)) for r in jobs.scan_text_tables(spark, sf001).collect()}
    assert got == want and any("cc#2" in terms for _, terms in want.values())


def test_odd_text_lines(spark):
    lines = [("r", "f", 1, " time\tadv"), ("r", "f", 2, "1.0 2.0"), ("r", "f", 2, "1.0 2.0"), ("r", "f", 3, " \t"), ("r", "f", 4, "2.0"),
             ("r", "f", 5, "3.0 ****"), ("r", "headless", 2, "1.0 2.0")]
    rows, rejects = text_tables.parse_text_lines(spark.createDataFrame(lines, "run_dir string, file_name string, line_no long, line string"))
    assert sorted((r.row_no, r.cells) for r in rows.collect()) == [(1, [1.0, 2.0]), (4, [3.0, None])]
    assert sorted((r.file_name, r.row_no) for r in rejects.collect()) == [("f", 3), ("headless", 1)]


def test_written_flux_lines_scan_back(spark, sf001, scratch):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    few = spark.read.parquet(os.path.join(sf001, "flux_rows.parquet")).where("file_name like '%pco2%'")
    text_tables.write_flux_text(few, os.path.join(scratch, "text"))
    rows, _ = text_tables.read_text_tables(spark, os.path.join(scratch, "text"), text_tables.PARTITIONED_LAYOUT, partitioned=True)
    # text files number lines by position, so stored line numbers are compared by rank
    few = few.dropDuplicates(["run_dir", "file_name", "row_no"]) \
        .withColumn("row_no", F.row_number().over(Window.partitionBy("run_dir", "file_name").orderBy("row_no")))
    flat = lambda df: df.select("run_dir", "file_name", "row_no", "time", F.explode("terms").alias("k", "v")).where("v is not null")
    back = text_tables.as_flux_rows(rows)
    assert back.count() == few.count() and flat(few).subtract(flat(back)).count() == 0 and flat(back).subtract(flat(few)).count() == 0
