"""Climate grid to site forcing.

The grid is a long table ``(member, realm, variable, units, year, month, lat,
lon, level, level_depth, value)`` in a 365-day calendar.  Unit conversion is
one CASE expression; the site lookup is a nearest-neighbour search on each
axis; climatologies are grouped means; forcing series are generated per
site with ``sequence``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regolith.functions import blocks
from regolith.functions.constants import FORCING_VARIABLES, GRID_CONVERSIONS, GRID_FLOOR, SOIL_MOISTURE_DEPTH
from regolith.session import stored

GRID_KEY = ("member", "variable", "year", "month", "lat", "lon", "level")


def monthly() -> F.Column:
    """Rows of monthly variables (static fields have no year)."""
    return F.col("year").isNotNull()


def converted_value(variable: F.Column | None = None, value: F.Column | None = None,
                    keep_missing: bool = False) -> F.Column:
    """Forcing units: TS in deg C, PRECT and QFLX per year, QRUNOFF per month, H2OSOI per m.

    For floored variables a result that is not ``>= 0`` (NULL and NaN
    included) becomes 1e-8; with ``keep_missing`` a NULL stays NULL.
    """
    variable = F.col("variable") if variable is None else variable
    value = F.col("value") if value is None else value
    expr = F.lit(None).cast("double")
    for name, scale, offset, floored in reversed(GRID_CONVERSIONS):
        v = value * F.lit(scale) + F.lit(offset) if offset else value * F.lit(scale)
        if floored:
            ok = (v >= 0) & ~F.isnan(v)
            v = F.when(ok, v).when(value.isNull() & F.lit(keep_missing), F.lit(None)).otherwise(F.lit(GRID_FLOOR))
        expr = F.when(variable == name, v).otherwise(expr)
    return expr


def grid_derive(cells: DataFrame, keep_missing: bool = False) -> DataFrame:
    """Monthly rows of the converted variables in forcing units."""
    names = [c[0] for c in GRID_CONVERSIONS]
    m = cells.filter(monthly() & F.col("variable").isin(*names))
    return m.select("member", "variable", "year", "month", "lat", "lon", "level",
                    converted_value(keep_missing=keep_missing).alias("value"))


def wrapped_lon(lon: F.Column | None = None) -> F.Column:
    """Longitude 0..360 re-keyed to -180..180 (180 becomes -180)."""
    lon = F.col("lon") if lon is None else lon
    return F.pmod(lon + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def grid_wrap_longitude(cells: DataFrame) -> DataFrame:
    return cells.select("member", "variable", "year", "month", "lat", wrapped_lon().alias("lon_wrapped"),
                        "level", "value")


def merge_grid_variables(cells: DataFrame, variables: Sequence[str] = ("TS", "PRECT", "QFLX"),
                         statics: Sequence[str] = ("landfrac", "area"), realm: str = "atm") -> DataFrame:
    """Atmosphere variables of each cell and month side by side, with static land fields.

    One conditional aggregation replaces a pivot; statics are one row per
    cell, joined on the coordinates.
    """
    mon = cells.filter(monthly() & (F.col("realm") == realm))
    wide = mon.groupBy("member", "year", "month", "lat", "lon").agg(
        *[F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v.lower()) for v in variables])
    st = cells.filter(F.col("year").isNull() & F.col("variable").isin(*statics)).groupBy("lat", "lon").agg(
        *[F.max(F.when(F.col("variable") == s, F.col("value"))).alias(s.lower()) for s in statics])
    return wide.join(st, ["lat", "lon"], "left").select(
        "member", "year", "month", "lat", "lon", *[v.lower() for v in variables], *[s.lower() for s in statics])


def nearest_soil_level(cells: DataFrame, target_depth: float = SOIL_MOISTURE_DEPTH,
                       variable: str = "H2OSOI") -> DataFrame:
    """Per member, the soil level closest to ``target_depth``; a tie goes to the shallower level."""
    lv = cells.filter((F.col("variable") == variable) & F.col("level_depth").isNotNull())
    dist = F.abs(F.col("level_depth") - F.lit(target_depth))
    return lv.groupBy("member").agg(F.min_by(F.struct("level", "level_depth", dist.alias("distance")),
                                             F.struct(dist, F.col("level_depth"))).alias("b")) \
        .select("member", "b.level", "b.level_depth", "b.distance")


def _nearest_on_axis(sites: DataFrame, axis: DataFrame, site_col: str, axis_col: str, width: float) -> DataFrame:
    """Nearest axis value to each site coordinate; ties go to the larger value."""
    pts = axis.select(F.col(axis_col).alias("__x")).distinct().withColumn("v", F.col("__x"))
    tg = sites.select("site", F.col(site_col).alias("__x"))
    nb = blocks.asof_neighbors(tg, pts, [], "__x", ["v"], width)
    lo, hi = F.col("below.v"), F.col("above.v")
    x = F.col("__x")
    pick = (F.when(lo.isNull(), hi).when(hi.isNull(), lo)
            .when(F.abs(x - lo) < F.abs(hi - x), lo).otherwise(hi))
    return nb.select("site", pick.alias("cell"))


def nearest_cell(sites: DataFrame, cells: DataFrame) -> DataFrame:
    """Per site, the nearest grid latitude and wrapped longitude, chosen independently.

    Plain coordinate differences (no wrap-around, no great-circle
    distance).  ``has_cell`` tells whether the grid stores that pair.
    """
    # the grid is read once into its distinct cells; both axes are derived from them
    pairs = stored(cells.select(F.col("lat").alias("cell_lat"), wrapped_lon().alias("cell_lon")).distinct()
                   .withColumn("has_cell", F.lit(True)), "grid_cells")
    lat = _nearest_on_axis(sites, pairs.select(F.col("cell_lat").alias("lat")), "lat", "lat", 10.0) \
        .withColumnRenamed("cell", "cell_lat")
    lon = _nearest_on_axis(sites, pairs.select(F.col("cell_lon").alias("lon")), "lon", "lon", 10.0) \
        .withColumnRenamed("cell", "cell_lon")
    j = sites.select("site").join(lat, "site", "left").join(lon, "site", "left")
    return j.join(pairs, ["cell_lat", "cell_lon"], "left") \
        .select("site", "cell_lat", "cell_lon", F.coalesce("has_cell", F.lit(False)).alias("has_cell"))


def monthly_climatology(derived: DataFrame, first_year: int = 2000, last_year: int = 2020) -> DataFrame:
    """Unweighted mean of each calendar month over a span of years, per cell and variable."""
    d = derived.filter(F.col("year").between(first_year, last_year))
    return d.groupBy("member", "variable", "level", "lat", "lon", "month").agg(
        F.avg("value").alias("mean"), F.count("value").alias("n"))


def climatology_steps(n_years: int) -> F.Column:
    """``0 .. 12 n - 1``, guarded so zero years gives no steps."""
    return F.when(F.lit(n_years) > 0, F.sequence(F.lit(0), F.lit(12 * n_years - 1))) \
        .otherwise(F.array().cast("array<int>"))


def climatology_time(step: F.Column, n_years: int, exact_months: bool = False) -> F.Column:
    """Model time of a tiled step: ``step Y / (n - 1)`` with ``n = 12 Y`` (slightly over 1/12 per step)."""
    if exact_months:
        return step / F.lit(12.0)
    n = 12 * n_years
    return step * F.lit(float(n_years)) / F.lit(float(n - 1))


def tile_monthly_means(means: DataFrame, keys: Sequence[str], n_years: int) -> DataFrame:
    """Repeat per-key monthly means (``month`` 1..12, column ``mean``) for ``n_years`` years.

    Every key gets ``12 n_years`` steps; a month without a mean gives NULL.
    """
    ks = means.select(*keys).distinct()
    steps = ks.select(*keys, F.explode(climatology_steps(n_years)).alias("step"))
    steps = steps.withColumn("month", (F.col("step") % 12 + 1).cast("int"))
    j = steps.join(means.select(*keys, "month", "mean"), [*keys, "month"], "left")
    return j.select(*keys, F.col("step").cast("long").alias("step"),
                    climatology_time(F.col("step"), n_years).alias("time_yr"), F.col("mean").alias("value"))


def tile_climatology(forcing: DataFrame, n_years: int = 100, scenario_suffix: str = "1990-2020") -> DataFrame:
    """Transient forcing series to a climatological series of repeated monthly means."""
    keys = ["scenario", "site", "variable"]
    f = forcing.filter(F.col("scenario").endswith(scenario_suffix))
    means = f.groupBy(*keys, (F.col("step") % 12 + 1).cast("int").alias("month")).agg(F.avg("value").alias("mean"))
    return tile_monthly_means(means, keys, n_years)


def forcing_time_axis(cells: DataFrame, first_year: int = 1990, last_year: int = 2029) -> DataFrame:
    """Model time in years of every monthly value on the transient forcing axis.

    ``i`` counts months from the first year; ``time = i Y / (n - 1)`` with
    ``n`` months in the whole span and ``Y = n / 12``.
    """
    n = (last_year - first_year + 1) * 12
    y = n / 12.0
    i = (F.col("year") - F.lit(first_year)) * 12 + F.col("month") - 1
    return cells.filter(monthly()).select(
        "member", "variable", "level", "lat", "lon", "year", "month",
        (i * F.lit(y) / F.lit(float(n - 1))).alias("time_yr"))


def seasonal_series(sites: DataFrame, n_years: int = 10, amplitude_fraction: float = 0.3,
                    phase_day: float = 0.0, mean_scale: float = 1000.0, calendar: bool = False,
                    start_date: str = "2000-01-01", column: str = "soilmoisture") -> DataFrame:
    """Synthetic sinusoidal forcing per site from its mean (soil moisture by default).

    ``value = mean + amplitude sin(2 pi (day - phase_day) / 365)``.  On model
    time, ``day = (time mod 1) 365`` and ``phase_day`` is the rising zero
    crossing.  With ``calendar``, step ``i`` is the month starting ``i``
    months after ``start_date`` and ``day`` is its mid-month day of year
    (``day_of_year + days_in_month / 2 - 0.5``), so leap years shift it.
    """
    s = sites.select("site", (F.col(column) * F.lit(mean_scale)).alias("mean"),
                     F.explode(climatology_steps(n_years)).alias("step"))
    t = F.col("step") / F.lit(12.0)
    if calendar:
        first = F.add_months(F.to_date(F.lit(start_date)), F.col("step"))
        day = F.dayofyear(first) + F.dayofmonth(F.last_day(first)) / F.lit(2.0) - F.lit(0.5)
    else:
        day = F.pmod(t, F.lit(1.0)) * F.lit(365.0)
    val = F.col("mean") + F.lit(amplitude_fraction) * F.col("mean") * \
        F.sin(F.lit(2.0 * math.pi) * (day - F.lit(phase_day)) / F.lit(365.0))
    return s.select("site", F.col("step").cast("long").alias("step"), t.alias("time_yr"), val.alias("value"))


def site_cell_values(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Monthly forcing values of each site's nearest cell: ``site, variable, year, month, value``.

    Grid values in forcing units; the soil-moisture layer nearest 0.2 m;
    variables renamed to their forcing names; sites whose cell pair is not
    stored are absent.  The two lookup tables are stored first, so Spark knows
    their size when it chooses how to join; the grid meets the sites' cells
    first, so never all of it moves to the few members.
    """
    level = stored(nearest_soil_level(cells).select("member", F.col("level").alias("__lvl")), "soil_levels")
    cell = stored(nearest_cell(sites, cells).filter("has_cell"), "site_cells")
    g = grid_derive(cells.filter(F.col("variable").isin(*[name for name, _ in FORCING_VARIABLES]))) \
        .withColumn("lon", wrapped_lon())
    names = F.create_map(*[x for pair in FORCING_VARIABLES for x in (F.lit(pair[0]), F.lit(pair[1]))])
    j = g.join(cell, (g["lat"] == cell["cell_lat"]) & (g["lon"] == cell["cell_lon"])).join(level, "member", "left") \
        .filter((F.col("variable") != "H2OSOI") | (F.col("level") == F.col("__lvl")))
    return j.select("site", F.element_at(names, F.col("variable")).alias("variable"), "year", "month", "value")


def site_forcing(cells: DataFrame, sites: DataFrame, n_years: int = 100, first_year: int = 2000,
                 last_year: int = 2020) -> DataFrame:
    """Climatological temperature, runoff and moisture forcing per site.

    Each site's nearest-cell values, monthly means over the years, tiled
    for ``n_years`` model years.  A site with a cell has all three variables;
    months without a value in those years are NULL.
    """
    inside = F.when(F.col("year").between(first_year, last_year), F.col("value"))
    means = site_cell_values(cells, sites).groupBy("site", "variable", "month").agg(F.avg(inside).alias("mean"))
    every = means.select("site").distinct() \
        .select("site", F.explode(F.array(*[F.lit(name) for _, name in FORCING_VARIABLES])).alias("variable")) \
        .select("site", "variable", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return tile_monthly_means(every.join(means, ["site", "variable", "month"], "left"), ["site", "variable"], n_years)


def with_seasonal_water(forcing: DataFrame, sites: DataFrame, amplitude_fraction: float = 0.3) -> DataFrame:
    """Site forcing whose runoff and moisture follow a sine over the year around the site's own mean.

    The mean runoff is ``qrun`` (m/yr, here mm/month) and the mean moisture
    ``soilmoisture`` (here mm/m); temperature keeps its value.
    """
    means = sites.select("site", (F.col("qrun") * 1000.0 / 12.0).alias("q"), (F.col("soilmoisture") * 1000.0).alias("wet"))
    mean = F.when(F.col("variable") == "q_temp", F.col("q")).when(F.col("variable") == "Wet_temp", F.col("wet"))
    day = F.pmod(F.col("time_yr"), F.lit(1.0)) * 365.0
    course = mean + F.lit(amplitude_fraction) * mean * F.sin(F.lit(2.0 * math.pi) * day / 365.0)
    value = F.when(F.col("variable") == "T_temp", F.col("value")).otherwise(course)
    return forcing.join(means, "site").select("site", "variable", "step", "time_yr", value.alias("value"))


def site_forcing_transient(cells: DataFrame, sites: DataFrame, first_year: int = 1990,
                           last_year: int = 2029) -> DataFrame:
    """Transient temperature, runoff and moisture forcing per site, month by month.

    ``step`` counts months from January of ``first_year``; ``time_yr = step
    Y / (n - 1)`` with ``n`` the months of the whole span and ``Y = n / 12``,
    as on the forcing time axis.  Values of several ensemble members at one
    month are averaged; months without a value are absent.
    """
    n = (last_year - first_year + 1) * 12
    v = site_cell_values(cells, sites).filter(F.col("year").between(first_year, last_year))
    step = ((F.col("year") - F.lit(first_year)) * 12 + F.col("month") - 1).cast("long")
    g = v.groupBy("site", "variable", step.alias("step")).agg(F.avg("value").alias("value"))
    return g.select("site", "variable", "step",
                    (F.col("step") * F.lit(n / 12.0) / F.lit(float(n - 1))).alias("time_yr"), "value")


def merge_forcing(forcing: DataFrame) -> DataFrame:
    """Temperature, runoff and moisture of a scenario and site side by side on exact time."""
    def pick(v):
        return F.max(F.when(F.col("variable") == v, F.col("value")))
    return forcing.groupBy("scenario", "site", "time_yr").agg(
        pick("T_temp").alias("t_c"), pick("q_temp").alias("runoff_mm_month"), pick("Wet_temp").alias("moisture_mm_m"))


def rebase_forcing(forcing: DataFrame, starts: Sequence[float] = (0.0, 5.0, 10.0)) -> DataFrame:
    """Forcing rows at or after each segment start, with time measured from it."""
    e = forcing.select("*", F.explode(F.array(*[F.lit(float(s)) for s in starts])).alias("t0"))
    e = e.filter(F.col("time_yr") >= F.col("t0"))
    return e.select("scenario", "site", "variable", "t0", "step",
                    (F.col("time_yr") - F.col("t0")).alias("time_yr"), "value")


def scan_grid(cells: DataFrame, variables: Sequence[str] = ("TS", "QRUNOFF", "H2OSOI"),
              statics: Sequence[str] = ("landfrac", "area"), first_year: int = 1990,
              last_year: int = 2029) -> DataFrame:
    """Chosen monthly variables within the years, plus static fields, values unchanged."""
    keep = (F.col("variable").isin(*variables) & F.col("year").between(first_year, last_year)) | \
        F.col("variable").isin(*statics)
    return cells.filter(keep).select(*GRID_KEY, "value")
