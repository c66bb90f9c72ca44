"""Hand-computed cases of the budget, CDR, dust, profile and design formulas."""

import pytest
from pyspark.sql import functions as F

import helpers as h
from regolith.operators import  climate, design, profiles, series
from regolith.sources import manifests

RUN = "x_1_cc_field_tau15p0"
BAS = "x_2_gbas_field_tau15p0"


def approx(v, rel=1e-9):
    return pytest.approx(v, rel=rel, abs=1e-12)


def _cdr_rows(spark, run, flx_type="flx"):
    name = "flx_gas-pco2.txt" if flx_type == "flx" else "int_flx_gas-pco2.txt"
    return [(run, name, i + 1, t, {"dif": d, "adv": a}) for i, (t, d, a) in enumerate([(1.0, 10.0, 1.0), (2.0, 8.0, 2.0), (3.0, 7.0, 4.0)])]


def test_dust_application_trapezoid(spark):
    dust = spark.createDataFrame([(RUN, 1, 0.0, 1.0), (RUN, 2, 1.0, 1.0), (RUN, 3, 3.0, 0.0), (RUN, 4, 3.0, None)],
                                 "run_dir string, row_no bigint, time double, relative double")
    m = manifests.clean_manifest(h.manifest(spark, [{"newrun_id": " 'x_1' ", "dustrate": 100.0, "dustrate_2nd": None}]))
    got = {r.row_no: r for r in series.dust_application(dust, m, block_years=1.0).collect()}
    assert [got[i].int_dust1_g_m2 for i in (1, 2, 3, 4)] == [0.0, approx(100.0), approx(200.0), approx(200.0)]
    assert got[2].dust1_g_m2_yr == 100.0 and got[1].int_dust2_g_m2 is None


def test_align_dust_to_flux_by_time(spark):
    dust = spark.createDataFrame([(RUN, 1, 0.0, None, None, 0.0, None), (RUN, 2, 10.0, None, None, 1000.0, None)],
                                 "run_dir string, row_no bigint, time double, dust1_g_m2_yr double, "
                                 "dust2_g_m2_yr double, int_dust1_g_m2 double, int_dust2_g_m2 double")
    rows = h.flux(spark, [(RUN, "int_flx_sld-cc.txt", i, t, {"adv": 1.0}) for i, t in enumerate([-1.0, 1.0, 11.0])])
    got = {r.time: r.int_dust_t_ha for r in series.align_dust_to_flux(dust, rows).collect()}
    assert got[-1.0] is None and got[1.0] == approx(1.0) and got[11.0] == approx(10.0)


def test_depth_running_mean_counts_missing_cells(spark):
    rows = h.profiles(spark, [(RUN, "prof_aq-001.txt", 1, 0.1, 1.0, {"ca": 2.0}),
                              (RUN, "prof_aq-001.txt", 2, 0.2, 1.0, {"ca": None}),
                              (RUN, "prof_aq-001.txt", 3, 0.3, 1.0, {"ca": 4.0})])
    got = [r.core_mean for r in profiles.depth_running_mean(profiles.densify_profiles(rows)).orderBy("depth").collect()]
    assert got == [approx(2.0), approx(1.0), approx(2.0)]


def test_densify_marks_absent_cells(spark):
    rows = h.profiles(spark, [(RUN, "prof_sld-001.txt", 1, 0.1, 1.0, {"cc": 1.0}),
                              (RUN, "prof_sld-002.txt", 1, 0.2, 2.0, {"cc": 2.0})])
    got = {(r.time, r.depth): (r.value, r.present) for r in profiles.densify_profiles(rows).collect()}
    assert got == {(1.0, 0.1): (1.0, True), (1.0, 0.2): (None, False), (2.0, 0.1): (None, False), (2.0, 0.2): (2.0, True)}


def test_latest_profile_ph(spark):
    rows = h.profiles(spark, [(RUN, "prof_aq-001.txt", 1, 0.1, 1.0, {"h": 1e-5}),
                              (RUN, "prof_aq-002.txt", 1, 0.1, 2.0, {"h": 1e-6}),
                              (RUN, "prof_aq-002.txt", 2, 0.2, 2.0, {"h": 0.0})])
    got = {r.depth: r.ph for r in profiles.latest_profile(rows).collect()}
    assert got == {0.1: approx(6.0), 0.2: None}


def test_schedule_intervals_example(spark):
    s = spark.createDataFrame([("s", 1, 0.0, 1.0, "cc", "1", "defer"), ("s", 2, 1.0, 3.0, "cc", "defer", "5")],
                              "schedule_fn string, row_no bigint, yr_start double, duration double, dustsp string, "
                              "dustrate string, dustrad string")
    got = [(r.length, r.mismatch) for r in design.schedule_intervals(s).orderBy("row_no").collect()]
    assert got == [(1.0, False), (14.0, True)]


def test_segment_starts_drop_partial_step(spark):
    m = h.manifest(spark, [{"row_no": 1, "max_time": 7.0}, {"row_no": 2, "max_time": 0.3}, {"row_no": 3, "max_time": 0.0}])
    got = [(r.row_no, r.start_year) for r in design.segment_starts(m, step=2.0).orderBy("row_no", "iter").collect()]
    assert got == [(1, 0.0), (1, 2.0), (1, 4.0)]
    got = [r.iter for r in design.segment_starts(m.filter("row_no = 2"), step=0.1).collect()]
    assert got == [1, 2, 3]


def test_wrap_longitude_examples(spark):
    df = spark.createDataFrame([(0.0,), (180.0,), (269.0,)], "lon double")
    assert [r.w for r in df.select(climate.wrapped_lon().alias("w")).collect()] == [0.0, -180.0, -91.0]


def test_equal_potential_example(spark):
    p = spark.createDataFrame([("r", 0.44), ("z", 0.0)], "rock string, potential double")
    got = {(r.rock, r.target): r.rate_g_m2 for r in design.equal_potential_rates(p, [1.0]).collect()}
    assert got[("r", 1.0)] == approx(227.27) and got[("z", 1.0)] is None


def test_basalt_potential(spark):
    rows = [("gbas", "CaO", "ca", 0.21, 1, 56.077, 2), ("gbas", "MgO", "mg", 0.16, 1, 40.304, 2),
            ("gbas", "Na2O", "na", 0.06, 2, 61.979, 1), ("gbas", "K2O", "k", 0.01, 2, 94.196, 1),
            ("gbas", "SiO2", "si", 0.44, 1, 60.084, 0), ("gbas", "Al2O3", "al", 0.07, 2, 101.961, 0),
            ("gbas", "FeO", "fe", 0.05, 1, 71.844, 2), ("gbas", "FeO", "fe", 0.05, 1, 71.844, 2),
            ("cc", "CaCO3", "ca", 1.0, 1, 100.087, 2)]
    ox = spark.createDataFrame(rows, "rock string, oxide string, cation string, cation_fraction double, "
                                     "cations_per_oxide int, oxide_mass double, charge int")
    got = {r.rock: r for r in design.feedstock_potential(ox).collect()}
    # the repeated FeO row is a copy and counts once
    mass = 0.21 * 56.077 + 0.16 * 40.304 + 0.03 * 61.979 + 0.005 * 94.196 + 0.44 * 60.084 + 0.035 * 101.961 + 0.05 * 71.844
    assert got["gbas"].molar_mass == approx(mass)
    assert got["gbas"].potential == approx(44.009 * (0.21 * 2 + 0.16 * 2 + 0.06 + 0.01) / mass)
    assert not got["gbas"].is_carbonate
    assert got["cc"].potential == pytest.approx(0.440, abs=1e-3) and got["cc"].is_carbonate


def test_manifest_cleaning_and_run_directories(spark):
    m = h.manifest(spark, [{"row_no": 1, "newrun_id": " 'a_1' ", "dustsp": " cc", "duration": 15.0},
                           {"row_no": 2, "newrun_id": "a_1", "dustsp": "NA", "duration": 2.5},
                           {"row_no": 3, "newrun_id": "a_10", "dustsp": "gbas", "duration": 2.25}])
    clean = manifests.scan_manifests(m)
    got = {r.row_no: r for r in clean.collect()}
    assert got[1].newrun_id == "a_1" and got[1].dustsp == "cc" and got[1].climatedir is None
    assert got[1].repeated_id and got[2].repeated_id and not got[3].repeated_id
    dirs = {r.row_no: r for r in design.run_directories(clean).collect()}
    assert dirs[1].field_dir == "a_1_cc_field_tau15p0" and dirs[1].lab_dir == "a_1_cc_lab_tau15p0"
    assert dirs[2].field_dir is None and dirs[3].field_dir == "a_10_gbas_field_tau2p25"


def test_resolve_params_types(spark):
    m = manifests.clean_manifest(h.manifest(spark, [{"row_no": 1, "climatedir": "2."}]))
    got = {r.key: r for r in design.resolve_params(m, {"climatedir": "x", "dustsp": "cc", "flag": "True",
                                                        "dustrate": "0"}).collect()}
    assert got["climatedir"].kind == "number" and got["climatedir"].as_number == 2.0 and got["climatedir"].is_override
    assert got["flag"].kind == "bool" and got["flag"].as_bool is True and not got["flag"].is_override
    assert got["dustsp"].value == "gbas" and got["dustsp"].kind == "text"
    assert got["dustrate"].value == "100.0"


def test_nearest_cell_ties_to_larger(spark):
    sites = spark.createDataFrame([("s1", 15.0, -175.0), ("s2", 90.0, 179.0)], "site string, lat double, lon double")
    cells = spark.createDataFrame([(10.0, 180.0), (20.0, 190.0), (20.0, 359.0)], "lat double, lon double")
    got = {r.site: (r.cell_lat, r.cell_lon, r.has_cell) for r in climate.nearest_cell(sites, cells).collect()}
    assert got["s1"] == (20.0, -170.0, True)
    assert got["s2"] == (20.0, -1.0, True)


def test_grid_floor_and_missing(spark):
    cells = spark.createDataFrame([("QRUNOFF", 2000, 1, -1.0), ("QRUNOFF", 2000, 2, 0.0), ("QRUNOFF", 2000, 3, None),
                                   ("TS", 2000, 1, None), ("TS", 2000, 2, 273.15), ("landfrac", None, None, 1.0)],
                                  "variable string, year int, month int, value double") \
        .select(F.lit("m").alias("member"), "variable", "year", "month", F.lit(0.0).alias("lat"),
                F.lit(0.0).alias("lon"), F.lit(None).cast("int").alias("level"), "value")
    got = {(r.variable, r.month): r.value for r in climate.grid_derive(cells).collect()}
    assert got == {("QRUNOFF", 1): 1e-8, ("QRUNOFF", 2): 0.0, ("QRUNOFF", 3): 1e-8, ("TS", 1): None, ("TS", 2): 0.0}


def test_manifest_booleans_resolve_to_booleans(spark):
    m = spark.createDataFrame([("b", 1, True)], "batch string, row_no bigint, add_secondary boolean")
    row = design.resolve_params(m, {"add_secondary": "False"}).first()
    assert (row.kind, row.as_bool, row.is_override) == ("bool", True, True)


def test_plot_terms_flags(spark):
    rows = h.flux(spark, [(BAS, "flx_aq-ca.txt", 1, 1.0, {"adv": 0.0, "dif": None, "7": 1.0, "cc#2": 1.0, "res": 0.0}),
                          (BAS, "flx_aq-ca.txt", 2, 2.0, {"adv": 0.0, "dif": None, "7": 2.0, "cc#2": 1.0, "res": None}),
                          (BAS, "flx_aq-ca.txt", 2, 2.0, {"adv": 0.0, "dif": None, "7": 2.0, "cc#2": 1.0, "res": None}),
                          (BAS, "flx_aq-ca.txt", 3, 3.0, {"adv": 0.0, "tflx": 0.0})])
    got = {r.term: (r.all_null, r.all_zero, r.number_named, r.repeated, r.plotted)
           for r in series.plot_terms(rows).collect()}
    assert got == {"adv": (False, True, False, False, False), "dif": (True, False, False, False, False),
                   "7": (False, False, True, False, False), "cc#2": (False, False, False, True, False),
                   # a NULL is not a zero, and a term missing from a line is not all zero
                   "res": (False, False, False, False, True), "tflx": (False, False, False, False, True)}


def test_select_series_by_site_and_control(spark):
    m = manifests.clean_manifest(h.manifest(spark, [
        {"row_no": 1, "newrun_id": "a_1", "site": "site_001", "dustrate": 0.0},
        {"row_no": 2, "newrun_id": "a_2", "site": "site_001", "dustrate": 100.0},
        {"row_no": 3, "newrun_id": "a_3", "site": "site_002", "dustrate": 100.0}]))
    lines = [(f"a_{i}_gbas_field_tau15p0", "flx_aq-ca.txt", k, float(k), {"adv": float(i)})
             for i in (1, 2, 3) for k in (1, 2, 3)]
    rows = h.flux(spark, lines + [("a_9_gbas_field_tau15p0", "flx_aq-ca.txt", 2, 2.0, {"adv": 9.0})])

    def runs(**kw):
        out = series.select_series(rows, "flx_aq", ["ca"], "flx", 1.0, 10.0, m, **kw)
        return sorted({r.run_dir.split("_")[1] for r in out.collect()})
    assert runs(sites=["site_001"]) == ["1", "2"]
    assert runs(control=False) == ["2", "3"]
    assert runs(sites=["site_001"], control=True) == ["1"]
    all_runs = series.select_series(rows, "flx_aq", ["ca"], "flx", 1.0, 10.0)
    assert all_runs.count() == 7 and all_runs.filter("time <= 1.0").count() == 0


def test_seasonal_series_on_calendar_months(spark):
    import math
    sites = spark.createDataFrame([("s1", 0.2, 3.0)], "site string, soilmoisture double, qrun double")
    got = {r.step: r.value for r in climate.seasonal_series(sites, n_years=5, calendar=True, phase_day=10.0).collect()}
    mean, amp = 200.0, 60.0
    # mid-month days: January 2000 is 1 + 15.5 - 0.5, February 2000 (a leap year) 32 + 14.5 - 0.5, March 2001 60 + 15.5 - 0.5
    assert got[0] == approx(mean + amp * math.sin(2 * math.pi * (16.0 - 10.0) / 365.0))
    assert got[1] == approx(mean + amp * math.sin(2 * math.pi * (46.0 - 10.0) / 365.0))
    assert got[14] == approx(mean + amp * math.sin(2 * math.pi * (75.0 - 10.0) / 365.0))
    runoff = climate.seasonal_series(sites, n_years=1, column="qrun", mean_scale=1.0).collect()
    assert len(runoff) == 12 and runoff[0].value == approx(3.0)
