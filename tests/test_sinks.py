"""Writers: forcing files round-trip, manifests refuse to overwrite, results stay sorted."""

import os

import pytest
from pyspark.sql import functions as F

from regolith.sources import records, sinks


def test_forcing_lines_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [("sc/1990-2020", "s1", "T_temp", "T(C)", i, i / 12.0, 10.0 + i * 0.123456789) for i in (0, 1, 3)]
        + [("sc/1990-2020", "s2", "q_temp", "runoff(mm/month)", 0, 0.0, -0.00000005)],
        "scenario string, site string, variable string, label string, step long, time_yr double, value double")
    lines = sinks.forcing_lines(rows)
    got = {(r.site, r.line_no): r.line for r in lines.collect()}
    assert got[("s1", 0)] == "# time(yr)\tT(C)"
    assert got[("s1", 3)] == "0.2500000\t10.3703704"
    assert got[("s2", 1)] == "0.0000000\t-0.0000001"
    path = os.path.join(scratch, "files")
    sinks.write_forcing_files(lines, path)
    text = spark.read.text(path).filter(F.col("site") == "s1").collect()
    assert [r.value for r in text] == ["# time(yr)\tT(C)", "0.0000000\t10.0000000", "0.0833333\t10.1234568",
                                       "0.2500000\t10.3703704"]
    for d, _, files in os.walk(path):
        parts = [f for f in files if f.startswith("part-")]
        assert len(parts) <= 1, d
        if parts:
            with open(os.path.join(d, parts[0])) as fh:
                assert fh.readline().startswith("# time(yr)\t")


def test_manifest_chunks_refuse_overwrite(spark, scratch):
    df = spark.createDataFrame([("b", i, f"id_{i}", "_set1of1") for i in range(3)],
                               "batch string, row_no long, newrun_id string, label string")
    path = os.path.join(scratch, "m")
    sinks.write_manifests(df, path)
    back = spark.read.option("header", True).csv(path)
    assert back.count() == 3
    with pytest.raises(Exception):
        sinks.write_manifests(df, path)


def test_manifest_csvs_with_their_own_headers(spark, scratch):
    from regolith.sources import manifests

    # made-up hand-edited manifests: different column orders, padding, quotes, NA, a short row
    with open(os.path.join(scratch, "batch_a.csv"), "w") as fh:
        fh.write("newrun_id,site,dustrate,dustsp,note\n 'r_1' ,site_001, 100.0 ,gbas,first\nr_2,site_002,NA,cc,\n")
    with open(os.path.join(scratch, "batch_b.csv"), "w", encoding="utf-8-sig") as fh:  # with a byte-order mark
        fh.write('dustsp,dustrate,newrun_id,add_secondary,site\n"cc",5e2,r_9,True,site_003\ngbas,1\n')
    got = {(r.batch, r.row_no): r for r in manifests.read_manifest_csv(spark, os.path.join(scratch, "*.csv")).collect()}
    assert sorted(got) == [("batch_a", 1), ("batch_a", 2), ("batch_b", 1), ("batch_b", 2)]
    a1 = got[("batch_a", 1)]
    assert (a1.newrun_id, a1.site, a1.dustrate, a1.dustsp, a1.extra) == ("r_1", "site_001", 100.0, "gbas", {"note": "first"})
    assert got[("batch_a", 2)].dustrate is None and got[("batch_a", 2)].dustsp == "cc"
    b1 = got[("batch_b", 1)]
    assert (b1.newrun_id, b1.dustrate, b1.dustsp, b1.add_secondary, b1.site) == ("r_9", 500.0, "cc", True, "site_003")
    b2 = got[("batch_b", 2)]
    assert (b2.dustsp, b2.dustrate, b2.newrun_id, b2.site) == ("gbas", 1.0, None, None)


def test_design_batch_csv_reads_back(spark, sf001):
    from regolith.plans import jobs
    from regolith.sources import manifests

    stored = jobs.design_batch(spark, sf001)
    # the CSV chunks sit beside the stored table of this run
    root = stored.inputFiles()[0].split("/table/")[0]
    back = manifests.read_manifest_csv(spark, f"{root}/csv/*/*/*.csv", r"batch=([^/]+)/")
    assert back.count() == stored.count()
    assert back.select("newrun_id").subtract(stored.select("newrun_id")).count() == 0


def test_forcing_files_read_back(spark, scratch):
    from regolith.sources import forcing

    rows = spark.createDataFrame(
        [("sc/1990-2020", "s1", "T_temp", "T(C)", i, i / 12.0, 10.0 + i * 0.123456789) for i in range(30)]
        + [("sc/1990-2020", "s2", "q_temp", "runoff(mm/month)", 0, 0.0, -0.25)],
        "scenario string, site string, variable string, label string, step long, time_yr double, value double")
    path = os.path.join(scratch, "forcing")
    sinks.write_forcing_files(sinks.forcing_lines(rows), path)
    back = {(r.scenario, r.site, r.variable, r.step): r for r in forcing.read_forcing_files(spark, path).collect()}
    assert len(back) == 31
    for r in rows.collect():
        b = back[(r.scenario, r.site, r.variable, r.step)]
        assert b.header == f"# time(yr)\t{r.label}"
        assert b.time_yr == pytest.approx(round(r.time_yr, 7), abs=1e-12)
        assert b.value == pytest.approx(round(r.value, 7), abs=1e-12)
    # the other header dialect, in a folder-per-site layout
    os.makedirs(os.path.join(scratch, "plain", "site_9"))
    with open(os.path.join(scratch, "plain", "site_9", "Wet_temp.in"), "w") as fh:
        fh.write("# time(yr) / moisture(mm/m)\n0.0  250.5\n0.0833333 251\n")
    plain = forcing.read_forcing_files(spark, os.path.join(scratch, "plain", "*", "*.in"),
                                       r"^.*/(plain)/([^/]+)/([^/]+)\.in$", partitioned=False)
    ok, bad = forcing.scan_forcing(plain)
    assert bad.count() == 0
    assert [(r.site, r.variable, r.label, r.step, r.value) for r in ok.orderBy("step").collect()] == [
        ("site_9", "Wet_temp", "moisture_mm_m", 0, 250.5), ("site_9", "Wet_temp", "moisture_mm_m", 1, 251.0)]


def test_run_settings_survive_the_parameter_files(spark, scratch):
    m = spark.createDataFrame(
        [("b 1", 7, 100, 2.50, True, "0.10", "CamelCase"), ("b 1", 8, None, 1.25e-5, False, "1e8", ""), ("b 1", 9, None, -1.5e10, None, None, "7x")],
        "batch string, row_no bigint, dustrad bigint, cec double, add_secondary boolean, site string, climatedir string")
    path = records.write_run_params(m, f"{scratch}/params")
    got = {(r.row_no, r.key): r.value for r in records.read_run_params(spark, path).filter("batch = 'b 1'").collect()}
    assert got == {(7, "dustrad"): "100.0", (7, "cec"): "2.5", (7, "add_secondary"): "True", (7, "site"): "0.1",
                   (7, "climatedir"): "CamelCase", (8, "cec"): "0.0000125", (8, "add_secondary"): "False",
                   (8, "site"): "100000000.0", (8, "climatedir"): "", (9, "cec"): "-15000000000.0", (9, "climatedir"): "7x"}
    with pytest.raises(Exception, match="(?i)exist"):
        records.write_run_params(m, path)
