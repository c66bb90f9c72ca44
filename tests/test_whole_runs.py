"""Budgets over runs joined from segments, and the comparisons built on them, with hand-worked values."""

import pytest

import helpers as h
from regolith.operators import climate

FIRST, SECOND = "m_1_cc_startyear-0_iter-1_field", "m_1_cc_startyear-2_iter-2_field"


def test_seasonal_water_replaces_runoff_and_moisture_only(spark):
    f = spark.createDataFrame([("s", v, t, t / 4, None if v != "T_temp" else 9.0) for v in ("T_temp", "q_temp", "Wet_temp")
                               for t in (0, 1)], "site string, variable string, step bigint, time_yr double, value double")
    sites = spark.createDataFrame([("s", 0.6, 0.2)], "site string, qrun double, soilmoisture double")
    got = {(r.variable, r.step): r.value for r in climate.with_seasonal_water(f, sites).collect()}
    assert got == {("T_temp", 0): 9.0, ("T_temp", 1): 9.0, ("q_temp", 0): pytest.approx(50.0), ("q_temp", 1): pytest.approx(65.0),
                   ("Wet_temp", 0): pytest.approx(200.0), ("Wet_temp", 1): pytest.approx(260.0)}


def test_site_forcing_has_rows_for_months_without_values(spark):
    cells = spark.createDataFrame(
        [("m", "atm", "TS", "K", None, None, 10.0, 20.0, 2000, 1, 274.15), ("m", "atm", "TS", "K", None, None, 10.0, 20.0, 1995, 2, 280.0)],
        "member string, realm string, variable string, units string, level bigint, level_depth double, lat double, lon double, "
        "year bigint, month bigint, value double")
    sites = spark.createDataFrame([("s", 10.0, 20.0)], "site string, lat double, lon double")
    got = {(r.variable, r.step): r.value for r in climate.site_forcing(cells, sites, n_years=1).collect()}
    assert len(got) == 36
    assert {k: v for k, v in got.items() if v is not None} == {("T_temp", 0): pytest.approx(1.0)}
