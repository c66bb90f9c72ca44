"""The climate grid as data: months that are missing or stored twice, seasonal courses, and the nearest cell with data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regolith.functions.constants import FORCING_VARIABLES, GRID_FLOOR
from regolith.operators.climate import grid_derive, nearest_soil_level, tile_monthly_means, wrapped_lon
from regolith.session import stored

EARTH_RADIUS_KM = 6371.0
#: Distances that differ by less count as equal.
SAME_KM = 1e-6
CELL_VARIABLES = ("TS", "QRUNOFF", "H2OSOI")


def grid_coverage(pieces: DataFrame) -> DataFrame:
    """Runs of months that a cell lacks or that two or more pieces hold, before the pieces are joined.

    Every cell of a member is expected to have each of its variables in every
    month that the member covers.  Months are numbered through, so runs are
    gaps and islands of numbers; a window holds the months of one cell.
    """
    rows = pieces.filter(F.col("month").between(1, 12)).withColumn("m", F.col("year").cast("long") * 12 + F.col("month") - 1)
    cell = ["member", "variable", "lat", "lon"]
    months = rows.groupBy(*cell, "m").agg(
        F.count_distinct("piece").alias("n_pieces"),
        ((F.min("value") != F.max("value")) | (F.count("value").between(1, F.count(F.lit(1)) - 1))).alias("differ"))
    spans = rows.groupBy("member").agg(F.min("m").alias("first"), F.max("m").alias("last"), F.collect_set("variable").alias("variables"))
    expected = rows.select("member", "lat", "lon").distinct().join(spans, "member") \
        .select("member", F.explode("variables").alias("variable"), "lat", "lon", "first", "last")
    # a mark after the last month ends the last gap; a cell without any month has only the mark
    marks = expected.select(*cell, (F.col("last") + 1).alias("m"))
    by_month = Window.partitionBy(*cell).orderBy("m")
    gaps = months.select(*cell, "m").unionByName(marks).withColumn("before", F.lag("m").over(by_month)) \
        .join(expected, cell).select(*cell, F.lit("missing").alias("kind"), (F.coalesce("before", F.col("first") - 1) + 1).alias("from"),
                                     (F.col("m") - 1).alias("to"), F.lit(None).cast("boolean").alias("conflict")).filter(F.col("from") <= F.col("to"))
    island = F.col("m") - F.row_number().over(by_month)
    double = months.filter("n_pieces > 1").withColumn("island", island).groupBy(*cell, "island").agg(
        F.min("m").alias("from"), F.max("m").alias("to"), F.max(F.coalesce("differ", F.lit(False))).alias("conflict")) \
        .select(*cell, F.lit("double").alias("kind"), "from", "to", "conflict")
    year, month = (lambda m: F.floor(F.col(m) / 12).cast("int")), (lambda m: (F.col(m) % 12 + 1).cast("int"))
    return gaps.unionByName(double).select(
        *cell, "kind", year("from").alias("first_year"), month("from").alias("first_month"), year("to").alias("last_year"),
        month("to").alias("last_month"), (F.col("to") - F.col("from") + 1).alias("n_months"), "conflict")


DAYS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def _month_angle() -> Column:
    """The middle of ``month`` in a year of 365 days, as an angle."""
    middles = [sum(DAYS[:k]) + 1 + DAYS[k] / 2 - 0.5 for k in range(12)]
    return F.lit(2 * math.pi / 365) * F.element_at(F.array(*[F.lit(d) for d in middles]), F.col("month"))


def seasonal_cycle(cells: DataFrame) -> DataFrame:
    """Mean, amplitude and phase of the yearly sine that fits each cell's monthly values best.

    All values of a calendar month lie on the same day of the year, so the
    fit follows from twelve counts, means and spreads per cell, which Spark
    merges before the shuffle.  ``phase_day`` is where the curve rises through
    its mean.
    """
    known = cells.filter(F.col("value").isNotNull())
    cell = ["member", "variable", "level", "lat", "lon"]
    monthly = grid_derive(known).groupBy(*cell, "month").agg(
        F.count("value").alias("n"), F.avg("value").alias("y"), F.var_pop("value").alias("spread"), F.max(F.abs("value")).alias("largest"))
    angle = _month_angle()
    point = F.struct(F.col("n").cast("double").alias("n"), "y", "spread", F.sin(angle).alias("s"), F.cos(angle).alias("c"))
    g = monthly.groupBy(*cell).agg(F.collect_list(point).alias("p"), F.sum("n").alias("n"), F.max("largest").alias("largest"))

    def total(f) -> F.Column:
        return F.aggregate("p", F.lit(0.0), lambda done, p: done + p["n"] * f(p))
    for name in ("y", "s", "c"):
        g = g.withColumn(f"mean_{name}", total(lambda p: p[name]) / F.col("n"))
    off = lambda p, name: p[name] - F.col(f"mean_{name}")
    for a, b in ("ss", "cc", "sc", "sy", "cy"):
        g = g.withColumn(a + b, total(lambda p: off(p, a) * off(p, b)))
    det = F.col("ss") * F.col("cc") - F.col("sc") * F.col("sc")
    enough = F.size("p") >= 3
    g = g.withColumn("a", F.when(enough, (F.col("sy") * F.col("cc") - F.col("cy") * F.col("sc")) / det)) \
        .withColumn("b", F.when(enough, (F.col("cy") * F.col("ss") - F.col("sy") * F.col("sc")) / det))
    error = total(lambda p: p["spread"] + F.pow(off(p, "y") - F.col("a") * off(p, "s") - F.col("b") * off(p, "c"), 2))
    floor = lambda x: F.when(x < F.col("largest") * 1e-9, 0.0).otherwise(x)
    g = g.withColumn("amplitude", floor(F.sqrt(F.col("a") * F.col("a") + F.col("b") * F.col("b"))))
    phase = F.pmod(F.atan2(-F.col("b"), F.col("a")) * (365 / (2 * math.pi)), F.lit(365.0))
    return g.select(*cell, "n", (F.col("mean_y") - F.col("a") * F.col("mean_s") - F.col("b") * F.col("mean_c")).alias("mean"), "amplitude",
                    F.when(F.col("amplitude") > 0, F.when(phase < 365.0, phase).otherwise(0.0)).alias("phase_day"),
                    floor(F.sqrt(error / F.col("n"))).alias("rmse"))


def _on_sphere(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Adds the point ``x``, ``y``, ``z`` on the unit sphere."""
    a, b = F.radians(lat), F.radians(lon)
    return df.select("*", (F.cos(a) * F.cos(b)).alias("x"), (F.cos(a) * F.sin(b)).alias("y"), F.sin(a).alias("z"))


def cells_with_data(cells: DataFrame) -> DataFrame:
    """``cell_lat`` and ``cell_lon`` (-180..180) of the cells where every forcing variable has a monthly value."""
    known = cells.filter(F.col("variable").isin(*CELL_VARIABLES) & F.col("year").isNotNull() & F.col("value").isNotNull())
    return known.groupBy(F.col("lat").alias("cell_lat"), wrapped_lon().alias("cell_lon")) \
        .agg(F.count_distinct("variable").alias("n")).filter(F.col("n") == len(CELL_VARIABLES)).drop("n")


def nearest_data_cell(sites: DataFrame, cells: DataFrame) -> DataFrame:
    """The cell with data at the least great-circle distance from each site.

    Sites and cells are points on a sphere, sorted into cubes.  A site looks
    at its own cube and those around it; a cell found no farther than a cube's
    edge is the nearest.  Sites without one look again in cubes of twice the
    size, up to the whole sphere.  Of cells at equal distance, that with the
    smaller latitude, then longitude, is taken.
    """
    grid = stored(_on_sphere(cells_with_data(cells), "cell_lat", "cell_lon"), "data_cells")
    n = grid.count()
    left = _on_sphere(sites.select("site", "lat", "lon"), "lat", "lon").drop("lat", "lon")
    found = []
    edge = min(2.0, 2 * math.sqrt(4 * math.pi / max(n, 1)))  # about two cells of an even grid
    while n:
        cube = lambda c: F.floor(F.col(c) / edge)
        around = F.explode(F.sequence(F.lit(-1), F.lit(1)))
        look = left.select("*", around.alias("dx")).select("*", around.alias("dy")).select("*", around.alias("dz")) \
            .select("site", "x", "y", "z", *[(cube(c) + F.col(f"d{c}")).alias(f"c{c}") for c in "xyz"])
        there = grid.select("cell_lat", "cell_lon", *[F.col(c).alias(f"g{c}") for c in "xyz"], *[cube(c).alias(f"c{c}") for c in "xyz"])
        dot = sum(F.col(c) * F.col(f"g{c}") for c in "xyz")
        cross = [F.col(a) * F.col(f"g{b}") - F.col(b) * F.col(f"g{a}") for a, b in ("xy", "yz", "zx")]
        angle = F.atan2(F.sqrt(sum(c * c for c in cross)), dot)
        near = look.join(there, ["cx", "cy", "cz"]).select("site", "cell_lat", "cell_lon", (angle * EARTH_RADIUS_KM).alias("distance_km"))
        least = near.groupBy("site").agg(F.min("distance_km").alias("least"))
        if edge < 2:
            least = least.filter(F.col("least") + SAME_KM < edge * EARTH_RADIUS_KM)  # the arc is longer than the chord
        best = near.join(least, "site").filter(F.col("distance_km") < F.col("least") + SAME_KM) \
            .groupBy("site").agg(F.min(F.struct("cell_lat", "cell_lon", "distance_km")).alias("c")).select("site", "c.*")
        found.append(stored(best, "nearest_data_cells"))
        left = stored(left.join(found[-1], "site", "left_anti"), "sites_without_cell")
        if edge >= 2 or left.isEmpty():
            break
        edge = min(2.0, 2 * edge)
    out = sites.select("site")
    if not found:
        return out.select("site", *[F.lit(None).cast("double").alias(c) for c in ("cell_lat", "cell_lon", "distance_km")])
    cells_found = found[0]
    for more in found[1:]:
        cells_found = cells_found.union(more)
    return out.join(cells_found, "site", "left")


def site_forcing_fitted(cells: DataFrame, sites: DataFrame, n_years: int = 100) -> DataFrame:
    """Climatological forcing of every site from the seasonal course fitted to its nearest cell with data.

    The smooth course needs no complete months, and no site is left out while
    any cell has data.  Several ensemble members are averaged as curves; soil
    moisture is that of the layer nearest the forcing depth.  Runoff and
    moisture stay above zero.
    """
    names = dict(FORCING_VARIABLES)
    near = stored(nearest_data_cell(sites, cells).filter("cell_lat is not null").drop("distance_km"), "site_data_cells")
    layer = stored(nearest_soil_level(cells).select("member", F.col("level").alias("layer")), "soil_levels")
    cycle = seasonal_cycle(cells.filter(F.col("variable").isin(*names))).join(layer, "member", "left") \
        .filter((F.col("variable") != "H2OSOI") | (F.col("level") == F.col("layer"))) \
        .select("variable", F.col("lat").alias("cell_lat"), wrapped_lon().alias("cell_lon"), "mean", "amplitude",
                (F.coalesce("phase_day", F.lit(0.0)) * (2 * math.pi / 365)).alias("phase"))
    rising, leading = F.col("amplitude") * F.cos("phase"), -F.col("amplitude") * F.sin("phase")
    curves = cycle.join(near, ["cell_lat", "cell_lon"]).groupBy("site", "variable").agg(
        F.avg("mean").alias("m"), F.avg(rising).alias("a"), F.avg(leading).alias("b"))
    monthly = curves.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    value = F.col("m") + F.col("a") * F.sin(_month_angle()) + F.col("b") * F.cos(_month_angle())
    value = F.when(F.col("variable") == "TS", value).otherwise(F.greatest(value, F.lit(GRID_FLOOR)))
    forcing = F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), F.col("variable"))
    return tile_monthly_means(monthly.select("site", forcing.alias("variable"), "month", value.alias("mean")), ["site", "variable"], n_years)
