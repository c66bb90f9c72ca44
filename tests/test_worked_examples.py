"""Worked examples of jobs on runs, manifests, downloads, profiles and grids; all rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

import helpers as h
from regolith.operators import balance, climate, design, profiles
from regolith.sources import flux, records

FILES_DDL = "path string, is_dir boolean, bytes bigint, content string"
CELLS_DDL = ("member string, realm string, variable string, units string, year int, month int, lat double, lon double, "
             "level int, level_depth double, value double")
FORCING_DDL = "scenario string, site string, variable string, header string, step bigint, time_yr double, value double"
GOOD, SHORT, LAB, SEGMENT = "a_1_gbas_field_tau15p0", "lab_2_cc_field_tau15p0", "a_1_gbas_lab_tau15p0", "a_9_cc_startyear-2p5_iter-1_field"


def files(spark, *paths):
    """Catalogue rows: a path ending in '/' is a directory, a pair is a file with its text."""
    rows = [(p[:-1], True, 4096, None) if isinstance(p, str) else (p[0], False, len(p[1].encode()), p[1]) for p in paths]
    return spark.createDataFrame(rows, FILES_DDL)


def cells(spark, *rows):
    full = [("m1", "atm", v, "x", y, m, lat, lon, lev, dep, val) for v, y, m, lat, lon, lev, dep, val in rows]
    return spark.createDataFrame(full, CELLS_DDL)


def tuples(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def tree(spark):
    run = "runs/b1/"
    return files(
        spark, run + GOOD + "/", run + GOOD + "/flx/", run + GOOD + "/prof/", (run + GOOD + "/flx/flx_aq-ca.txt", "time"),
        (run + GOOD + "/prof/bsd-001.txt", "z"), (run + GOOD + "/completed.res", ""),
        run + SHORT + "/", run + SHORT + "/flx/", run + SHORT + "/.ipynb_checkpoints/", (run + SHORT + "/flx/x.txt", " \n"),
        (run + SHORT + "/flx/x.txt.save", ""), run + LAB + "/", run + LAB + "/prof/", run + SEGMENT + "/", run + "notes/")


def test_manifest_chunks_of_twenty(spark):
    m = h.manifest(spark, [dict(row_no=10 * i, newrun_id=f"r{i}") for i in range(1, 42)])
    got = {r.row_no: (r.chunk, r.n_chunks, r.label) for r in design.chunk_manifest(m).collect()}
    assert (got[200], got[210], got[410]) == ((1, 3, "_set1of3"), (2, 3, "_set2of3"), (3, 3, "_set3of3"))


def test_parameter_records_and_species_lists(spark):
    f = files(spark, ("r/_calc_inputs.res", "Site:\n  lat: 1.5\n\n  rate: [15. 15.]\nDust:\n  note: a: b\n"),
              ("r/vars.res", "# one\n# two\ncec\t21.1\n"), ("r/sld_list.in", "header\ng\tbas\ncc\ngbas\n\t\n"))
    assert tuples(records.param_records(f), "line_no", "section", "key", "value") == [
        (2, "Site", "lat", "1.5"), (3, None, "cec", "21.1"), (4, "Site", "rate", "[15. 15.]"), (6, "Dust", "note", "a: b")]
    assert tuples(records.distinct_species(f), "position", "first_line", "entry") == [(1, 2, "gbas"), (2, 3, "cc")]


def test_flux_lines_to_long_rows_and_rejects(spark):
    rows = h.flux(spark, [(SEGMENT, "int_flx_aq-ca.txt", 1, 0.5, {"adv": 1.0, "dif": None}), (SEGMENT, "int_flx_aq-ca.txt", 1, 0.5, {"adv": 1.0, "dif": None}),
                          (GOOD, "notes.txt", 1, 0.5, {"adv": 1.0}), ("other", "flx_aq-ca.txt", 1, 0.5, {"adv": 1.0})])
    long, rejects = flux.ingest(rows)
    key = (SEGMENT, "field", 2.5, 1, "int_flx", "flx_aq", "ca", 1, 0.5)
    assert tuples(long, "*") == [(*key, "adv", 1.0), (*key, "dif", None)]
    assert tuples(rejects, "run_dir", "reason") == [(GOOD, "file_name"), ("other", "run_dir")]


def test_design_orders(spark):
    sites = spark.createDataFrame([("s2", 20.0, 6.0), ("s1", 10.0, 7.0)], "site string, cec double, tph double")
    sweep = {r.row_no: r for r in design.default_sweep(sites).collect()}
    assert [(sweep[i].site, sweep[i].dustrate, sweep[i].dustrad) for i in (1, 2, 3, 7, 12)] == [
        ("s1", 100.0, 10), ("s1", 100.0, 100), ("s1", 500.0, 10), ("s2", 100.0, 10), ("s2", 1000.0, 100)]
    assert len(sweep) == 12 and sweep[7].cec == 20.0
    ladder = {r.row_no: r for r in design.design_site_series(sites).collect()}
    assert [(ladder[i].newrun_id, ladder[i].dustrate) for i in (1, 2, 8)] == [
        ("bas_s1_app-1p0", 100.0), ("bas_s2_app-1p0", 100.0), ("bas_s2_app-40p0", 4000.0)]
    controls = {r.row_no: r for r in design.add_control_runs(design.default_sweep(sites)).collect()}
    assert len(controls) == 14 and sorted(i for i in controls if controls[i].is_control) == [1, 8]
    assert (controls[8].site, controls[8].dustrate, controls[8].dustrad, controls[9].dustrate) == ("s2", 0.0, 10, 100.0)


def test_grid_operators(spark):
    grid = cells(spark, ("TS", 2000, 1, 10.0, 20.0, None, None, 280.0), ("TS", 2001, 1, 10.0, 20.0, None, None, 282.0),
                 ("TS", 2021, 1, 10.0, 20.0, None, None, 999.0), ("PRECT", 2000, 1, 10.0, 20.0, None, None, 1.0),
                 ("landfrac", None, None, 10.0, 20.0, None, None, 0.5), ("H2OSOI", 2000, 1, 10.0, 20.0, 2, 0.125, 0.3),
                 ("H2OSOI", 2000, 1, 10.0, 20.0, 3, 0.275, 0.4))
    merged = climate.merge_grid_variables(grid)
    assert tuples(merged.where("year = 2000"), "ts", "prect", "qflx", "landfrac", "area") == [(280.0, 1.0, None, 0.5, None)]
    # both levels are 0.075 m away: the shallower one is taken
    assert tuples(climate.nearest_soil_level(grid), "level", "level_depth") == [(2, 0.125)]
    means = climate.monthly_climatology(climate.grid_derive(grid)).where("variable = 'TS'").first()
    assert (means["mean"], means["n"]) == (pytest.approx(281.0 - 273.15), 2)
    axis = {r.year: r.time_yr for r in climate.forcing_time_axis(grid).where("variable = 'TS'").collect()}
    assert axis[2000] == pytest.approx(120 * 40 / 479)
    assert climate.scan_grid(grid).where("variable = 'PRECT'").count() == 0 and climate.scan_grid(grid).count() == 6


def test_forcing_series(spark):
    rows = [("x_1990-2020", "s1", "T_temp", "h", i, i / 12, float(i)) for i in range(24)] + [("x_1990-2020", "s1", "q_temp", "h", 0, 0.0, 9.0)]
    forcing = spark.createDataFrame(rows, FORCING_DDL)
    assert tuples(climate.merge_forcing(forcing).where("time_yr = 0"), "t_c", "runoff_mm_month", "moisture_mm_m") == [(0.0, 9.0, None)]
    tiled = {r.step: r for r in climate.tile_climatology(forcing).where("variable = 'T_temp'").collect()}
    assert len(tiled) == 1200 and (tiled[0].value, tiled[13].value) == (6.0, 7.0) and tiled[1199].time_yr == pytest.approx(100.0)
    later = climate.rebase_forcing(forcing, [0.0, 1.0]).where("t0 = 1 and variable = 'T_temp'")
    assert later.agg(F.count("*"), F.min("time_yr"), F.min("step")).first() == (12, 0.0, 12)


def test_schedules_fill_in_from_the_manifest(spark):
    m = h.manifest(spark, [dict(row_no=1, newrun_id="r", dustrate=300.0, dustrad=50, dust_ts_fn="s.in")])
    plan = spark.createDataFrame([("s.in", 1, 0.0, 1.0, "cc", " 100 ", "defer"), ("s.in", 2, 1.0, 1.0, "gbas", "1x", "20"), ("t.in", 1, 0.0, 1.0, "cc", "1", "1")],
                                 "schedule_fn string, row_no bigint, yr_start double, duration double, dustsp string, dustrate string, dustrad string")
    assert tuples(design.resolve_schedule(m, plan), "interval", "dustsp", "dustrate", "dustrad", "inherited_rate", "inherited_rad") == [
        (1, "cc", 100.0, 50.0, False, True), (2, "gbas", 300.0, 20.0, True, False)]


def test_unreadable_cells_follow_from_the_balance_of_their_line(spark):
    full = {"dif": -3.0, "adv": 2.0, "cc": -0.5, "tflx": 1.75, "res": 0.25, "cc#2": 9.0}
    rows = [(GOOD, "flx_gas-pco2.txt", i, float(i), full | {k: None}) for i, k in enumerate(full)]
    rows += [(GOOD, "flx_gas-pco2.txt", 8, 8.0, full | {"dif": None, "adv": None}), (GOOD, "flx_gas-pco2.txt", 9, 9.0, full | {"dif": -2.0}),
             (GOOD, "flx_gas-pco2.txt", 10, 10.0, full | {"adv": 3.0})]
    rows = h.flux(spark, rows + rows[:2])
    assert {r.term: r.value for r in balance.missing_terms(rows).collect()} == {k: v for k, v in full.items() if k != "cc#2"}
    (got,) = balance.flux_balance(rows).collect()
    assert tuple(got)[4:] == (9, 2, 5, 1, 0.5, 9.0)
