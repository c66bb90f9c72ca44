"""Climate grid: seasonal courses, cells with data near a site, missing months, storage in chunks."""

import math
import os
import random

import pyarrow.parquet as pq
import pytest

from regolith.operators import grid
from regolith.sources import sinks

CELLS = "member string, variable string, year int, month int, lat double, lon double, level int, value double"
PIECES = "member string, variable string, piece string, year int, month int, lat double, lon double, value double"
DAYS = [16, 45.5, 75, 105.5, 136, 166.5, 197, 228, 258.5, 289, 319.5, 350]


def test_a_made_up_sine_is_recovered(spark):
    def value(mean, amplitude, phase, month):
        return mean + amplitude * math.sin(2 * math.pi * (DAYS[month - 1] - phase) / 365) + 273.15
    rows = [("m", "TS", y, k, 1.0, 2.0, None, value(10, 4, 300, k)) for y in (2000, 2001) for k in range(1, 13) if (y, k) != (2001, 5)]
    rows += [("m", "TS", 2000, k, 1.0, 3.0, None, 280.15) for k in (1, 4, 9)]  # no season
    rows += [("m", "TS", y, k, 1.0, 4.0, None, 280.15) for y in (2000, 2001) for k in (1, 2)] + [("m", "TS", 2000, 3, 1.0, 4.0, None, None)]
    rows += [("m", "TS", y, k, 1.0, 5.0, None, value(0, 2, 10, k) + (1 if y == 2000 else -1)) for y in (2000, 2001) for k in range(1, 13)]
    got = {r.lon: r for r in grid.seasonal_cycle(spark.createDataFrame(rows, CELLS)).collect()}
    full, flat, short, spread = (got[x] for x in (2.0, 3.0, 4.0, 5.0))
    assert (full.n, full.mean, full.amplitude, full.phase_day) == (23, pytest.approx(10), pytest.approx(4), pytest.approx(300))
    assert full.rmse < 1e-7
    assert (flat.n, flat.mean, flat.amplitude, flat.phase_day, flat.rmse) == (3, pytest.approx(7), 0.0, None, 0.0)
    assert tuple(short)[5:] == (4, None, None, None, None)
    assert (spread.amplitude, spread.phase_day, spread.rmse) == (pytest.approx(2), pytest.approx(10), pytest.approx(1))


def kilometres(a, b):
    (p, q), (r, s) = ([math.radians(x) for x in c] for c in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2))


def test_nearest_cell_with_data_over_date_line_and_poles(spark):
    rng = random.Random(1)
    cells = [(round(rng.uniform(-90, 90), 1), round(rng.uniform(0, 359.9), 1)) for _ in range(150)] + [(10.0, 180.5), (89.5, 100.0)]
    rows = [("m", v, 2000, 1, *c, None, 1.0) for c in cells for v in grid.CELL_VARIABLES]
    rows += [("m", "TS", 2000, 1, 0.0, 0.0, None, 1.0), ("m", "QRUNOFF", 2000, 1, 0.0, 0.0, None, None)]  # an ocean cell
    sites = [(f"s{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)] + [("line", 10.0, 179.9), ("pole", 89.9, -80.0), ("sea", 0.0, 0.0)]
    table = spark.createDataFrame(sites, "site string, lat double, lon double")
    got = {r.site: r for r in grid.nearest_data_cell(table, spark.createDataFrame(rows, CELLS)).collect()}
    wrapped = [(lat, (lon + 180) % 360 - 180) for lat, lon in cells]
    for name, lat, lon in sites:
        best = min(wrapped, key=lambda c: kilometres((lat, lon), c))
        assert (got[name].cell_lat, got[name].cell_lon) == (best[0], pytest.approx(best[1]))
        assert got[name].distance_km == pytest.approx(kilometres((lat, lon), best), abs=1e-6)
    assert (got["line"].cell_lon, got["pole"].cell_lat) == (-179.5, 89.5)
    none = grid.nearest_data_cell(table, spark.createDataFrame([], CELLS)).collect()
    assert len(none) == len(sites) and all(tuple(r)[1:] == (None, None, None) for r in none)


def test_equally_near_cells_give_the_smaller_latitude_and_longitude(spark):
    rows = [("m", v, 2000, 1, lat, lon, None, 1.0) for lat, lon in ((1.0, 0.0), (-1.0, 0.0), (-1.0, 20.0)) for v in grid.CELL_VARIABLES]
    r = grid.nearest_data_cell(spark.createDataFrame([("s", 0.0, 0.0)], "site string, lat double, lon double"), spark.createDataFrame(rows, CELLS)).first()
    assert (r.cell_lat, r.cell_lon) == (-1.0, 0.0)


def test_missing_and_doubled_months(spark):
    def rows(piece, lat, months, value=1.0, variable="TS"):
        return [("m", variable, piece, 2000 + (k - 1) // 12, (k - 1) % 12 + 1, lat, 0.0, value) for k in months]
    table = rows("a", 0.0, range(1, 13)) + rows("b", 0.0, range(12, 25), 2.0) + rows("a", 5.0, [3, 4, 11, 12, 13]) \
        + rows("c", 5.0, [3, 4], None) + rows("c", 5.0, [12]) + rows("w", 0.0, range(1, 25), variable="QRUNOFF") + [("m", "TS", "a", 1990, 13, 0.0, 0.0, 1.0)]
    got = sorted(tuple(r) for r in grid.grid_coverage(spark.createDataFrame(table + table[:3], PIECES)).collect())
    assert got == sorted([
        ("m", "TS", 0.0, 0.0, "double", 2000, 12, 2000, 12, 1, True),
        ("m", "TS", 5.0, 0.0, "missing", 2000, 1, 2000, 2, 2, None), ("m", "TS", 5.0, 0.0, "missing", 2000, 5, 2000, 10, 6, None),
        ("m", "TS", 5.0, 0.0, "missing", 2001, 2, 2001, 12, 11, None), ("m", "TS", 5.0, 0.0, "double", 2000, 3, 2000, 4, 2, True),
        ("m", "TS", 5.0, 0.0, "double", 2000, 12, 2000, 12, 1, False), ("m", "QRUNOFF", 5.0, 0.0, "missing", 2000, 1, 2001, 12, 24, None)])


def test_a_region_and_period_lies_in_few_files(spark, scratch):
    cells = spark.range(40 * 36 * 72).selectExpr(
        "'m' AS member", "'TS' AS variable", "CAST(1980 + id % 40 AS INT) AS year", "1 AS month",
        "CAST(id DIV 40 % 36 * 5 - 87.5 AS DOUBLE) AS lat", "CAST(id DIV 1440 * 5 AS DOUBLE) AS lon", "CAST(NULL AS INT) AS level", "1.0D AS value")
    path = os.path.join(scratch, "grid")
    sinks.write_grid(cells, path, n_files=64)
    back = spark.read.parquet(path)
    assert back.count() == cells.count() and set(back.columns) == set(cells.columns)
    box = {"year": (1990, 1994), "lat": (40.0, 55.0), "lon": (5.0, 20.0)}
    read = files = 0
    for name in os.listdir(os.path.join(path, "variable=TS")):
        if name.endswith(".parquet"):
            meta = pq.ParquetFile(os.path.join(path, "variable=TS", name)).metadata
            columns = {meta.row_group(0).column(i).path_in_schema: meta.row_group(0).column(i).statistics for i in range(meta.num_columns)}
            files += 1
            read += all(columns[c].min <= high and columns[c].max >= low for c, (low, high) in box.items())
    assert files > 50 and read <= 6


def test_every_site_gets_the_course_fitted_to_its_nearest_cell(spark):
    def course(mean, amplitude, k):
        return mean + amplitude * math.sin(2 * math.pi * (DAYS[k - 1] - 100) / 365)
    rows = []
    for k in range(1, 13):
        if k != 6:  # a month without data
            rows += [("m", "TS", 2000, k, 10.0, 350.0, None, course(20, 5, k) + 273.15), ("n", "TS", 2000, k, 10.0, 350.0, None, course(22, 7, k) + 273.15)]
        rows += [("m", "QRUNOFF", 2000, k, 10.0, 350.0, None, course(10, 20, k) / 86400 / 30), ("m", "H2OSOI", 2000, k, 10.0, 350.0, 3, 0.2),
                 ("m", "H2OSOI", 2000, k, 10.0, 350.0, 9, 0.9)]
    cells = spark.createDataFrame(rows, CELLS).selectExpr("*", "CASE level WHEN 3 THEN 0.2D WHEN 9 THEN 5.0D END AS level_depth")
    sites = spark.createDataFrame([("near", 11.0, -9.0), ("far", -50.0, 100.0)], "site string, lat double, lon double")
    got = {(r.site, r.variable, r.step): r.value for r in grid.site_forcing_fitted(cells, sites, n_years=2).collect()}
    assert len(got) == 2 * 3 * 24
    for site in ("near", "far"):
        assert got[site, "T_temp", 5] == pytest.approx(course(21, 6, 6))  # both members' mean, also in the month without data
        assert got[site, "Wet_temp", 17] == pytest.approx(200)
        assert min(v for (s, name, _), v in got.items() if (s, name) == (site, "q_temp")) > 0
