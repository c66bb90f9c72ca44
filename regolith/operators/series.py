"""Tools over flux series: selection, pruning, unit conversion, de-duplication
of repeated output times, summaries, dust application and as-of alignment.

A *series* is ``(run_dir, flx_type, family, species)``: the lines of one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regolith.functions import blocks
from regolith.functions.constants import ALWAYS_KEPT_TERMS, K_CO2_T_HA, NEAR_ZERO_FLUX, NEGLIGIBLE_FLUX
from regolith.functions.names import flux_file_fields, number
from regolith.session import stored
from regolith.sources import flux

SERIES = ("run_dir", "flx_type", "family", "species")


def units_label(flx_type: F.Column, rate: str = "ton ha-1 yr-1", total: str = "ton ha-1") -> F.Column:
    return F.when(flx_type == "int_flx", F.lit(total)).otherwise(F.lit(rate))


def integral_factor(flx_type: F.Column | None = None, time: F.Column | None = None) -> F.Column:
    """``time`` for running-mean (``int_flx``) lines, 1 for rate lines.

    An ``int_`` file holds the running time-mean, so mean x time is the integral.
    """
    flx_type = F.col("flx_type") if flx_type is None else flx_type
    time = F.col("time") if time is None else time
    return F.when(flx_type == "int_flx", time).otherwise(F.lit(1.0))


def select_series(flux_rows: DataFrame, family: str, species: Sequence[str], flx_type: str,
                  tmin: float, tmax: float, manifest_clean: DataFrame | None = None,
                  sites: Sequence[str] | None = None, control: bool | None = None) -> DataFrame:
    """Lines and terms of chosen series with model time in ``(tmin, tmax]``.

    With ``manifest_clean``, runs can also be chosen by the site of their
    manifest row (``sites``) and by being a control run or not (``control``:
    ``dustrate = 0``); the chosen runs are a small key set semi-joined to the
    lines.
    """
    sel = flux.lines(flux_rows, family, species, [flx_type]) \
        .filter((F.col("time") > tmin) & (F.col("time") <= tmax))
    if sites is not None or control is not None:
        if manifest_clean is None:
            raise ValueError("choosing runs by site or control flag needs the manifest")
        runs = manifest_for_runs(sel, manifest_clean) \
            .join(manifest_clean.select("batch", "row_no", "site").dropDuplicates(["batch", "row_no"]),
                  ["batch", "row_no"], "left")
        if sites is not None:
            runs = runs.filter(F.col("site").isin(*sites))
        if control is not None:
            runs = runs.filter((F.col("dustrate") == 0) == F.lit(control))
        sel = sel.join(runs.select("run_dir"), "run_dir", "left_semi")
    out = flux.explode_terms(sel).select("run_dir", "species", "row_no", "time", "term", "value")
    return out.dropDuplicates(["run_dir", "species", "row_no", "term"])


def term_maxima(parsed_lines: DataFrame) -> DataFrame:
    """Largest absolute non-NULL value per series and term (map-side combined)."""
    return flux.explode_terms(parsed_lines).groupBy(*SERIES, "term") \
        .agg(F.max(F.abs("value")).alias("max_abs"))


def kept_flag(term_col: F.Column, max_abs: F.Column, threshold: float = NEGLIGIBLE_FLUX) -> F.Column:
    return term_col.isin(*ALWAYS_KEPT_TERMS) | F.coalesce(max_abs > F.lit(threshold), F.lit(False))


def prune_terms(flux_rows: DataFrame, threshold: float = NEGLIGIBLE_FLUX) -> DataFrame:
    """Per series and term: the largest magnitude and whether the term is kept.

    Duplicate lines cannot change a maximum, so no deduplication is needed.
    """
    m = term_maxima(flux.lines(flux_rows))
    return m.select(*SERIES, "term", "max_abs", kept_flag(F.col("term"), F.col("max_abs"), threshold).alias("kept"))


def plot_terms(flux_rows: DataFrame) -> DataFrame:
    """Which terms of each series an overview plot shows, and why the others are left out.

    Per series and term: ``all_null`` when no line has a value for it;
    ``all_zero`` when every line of the series holds it and every value is
    exactly 0 (a line without the term, or a NULL, is not zero);
    ``number_named`` when the name reads as a number (a header cell that was
    really data); ``repeated`` for a repeated header name (``cc#2``).
    ``plotted`` when none applies.  Two grouped aggregations (series, then
    series and term), both combined map-side.
    """
    ln = flux.distinct_lines(flux.lines(flux_rows))
    n_series = ln.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_series_lines"))
    per_term = flux.explode_terms(ln).groupBy(*SERIES, "term").agg(
        F.count("value").alias("n_values"), F.count_if(F.col("value") == 0).alias("n_zero"))
    j = per_term.join(n_series, list(SERIES))
    all_null = F.col("n_values") == 0
    all_zero = F.col("n_zero") == F.col("n_series_lines")
    number_named = number(F.col("term")).isNotNull()
    repeated = F.col("term").contains("#")
    return j.select(*SERIES, "term", all_null.alias("all_null"), all_zero.alias("all_zero"),
                    number_named.alias("number_named"), repeated.alias("repeated"),
                    (~(all_null | all_zero | number_named | repeated)).alias("plotted"))


def cumulative_flux(flux_rows: DataFrame) -> DataFrame:
    """Soil CO2 flux terms in t CO2/ha (per year for rates, cumulative for ``int_`` lines)."""
    sel = flux.lines(flux_rows, "flx_gas", ["pco2"])
    out = flux.explode_terms(sel).select(
        "run_dir", "flx_type", "row_no", "time", "term",
        (F.col("value") * F.lit(K_CO2_T_HA) * integral_factor()).alias("value_t_ha"))
    return out.dropDuplicates(["run_dir", "flx_type", "row_no", "term"]) \
        .withColumn("units", units_label(F.col("flx_type")))


def first_per_time(flux_rows: DataFrame) -> DataFrame:
    """The first line (smallest row_no) of each repeated time in every series.

    Lines are dealt out first and then sorted once in each task, which takes
    less memory than hash tables of all lines before and after the shuffle.
    """
    # times are compared as text, since Spark sorts twice by floating-point keys; -0.0 becomes 0.0
    moment = ["run_dir", "file_name", "at"]
    time = F.col("time") + F.lit(0.0)
    sel = flux.lines(flux_rows).select("run_dir", "file_name", time.cast("string").alias("at"), "row_no", time.alias("time")).repartition(*moment)
    name = flux_file_fields(F.col("file_name"))
    # Spark aggregates structs in sorted order, and the distinct count shares that order
    found = sel.groupBy(*moment).agg(F.min(F.struct("row_no", "time")).alias("line"), F.count_distinct("row_no").alias("n_lines"))
    return found.select("run_dir", *[name[c].alias(c) for c in SERIES[1:]], "line.time", "line.row_no", "n_lines")


def _first_lines(lines: DataFrame) -> DataFrame:
    """The terms of the first line of each time in every series, one row per term that has a value."""
    first = lines.groupBy(*SERIES, "time").agg(F.min("row_no").alias("row_no"), F.min_by("terms", "row_no").alias("terms"))
    return first.select(*SERIES, "time", "row_no", F.explode("terms").alias("term", "value")).filter("value is not null")


OVERVIEW_SECTIONS = 47


def overview_curves(flux_rows: DataFrame, sections: int = OVERVIEW_SECTIONS) -> DataFrame:
    """At most four points per section of each curve, for plots on a logarithmic time axis.

    The time span of a series and term is cut into ``sections`` of equal width
    in the logarithm of time.  Each keeps its first and last point and those
    with the smallest and the largest value, so a thinned curve has the ends and
    peaks of the full one.  Running means are plotted as totals.  The lines of
    a series are brought together once; all further steps are grouped
    aggregates of what lies there, and no window holds a series.
    """
    file, curve = ["run_dir", "file_name"], ["run_dir", "file_name", "term"]
    lines = flux.lines(flux_rows).filter("time > 0").select(*file, "time", "row_no", "terms").repartition(*file)
    # one struct, so that both uses below need the same columns and share the moved lines
    first = lines.groupBy(*file, "time").agg(F.min_by(F.struct("row_no", "terms"), "row_no").alias("line"))
    spans = first.select(*file, "time", "line.row_no", F.explode("line.terms").alias("term", "value")).filter("value is not null") \
        .groupBy(*curve).agg(F.struct(F.log(F.min("time")).alias("start"), F.log(F.max("time")).alias("end")).alias("span")) \
        .groupBy(*file).agg(F.map_from_entries(F.collect_list(F.struct("term", "span"))).alias("spans"))
    name = flux_file_fields(F.col("file_name"))
    points = first.join(spans, file).select(*file, "time", "line.row_no", "spans", F.explode("line.terms").alias("term", "value")) \
        .filter("value is not null").select(*curve, "row_no", "time", (F.col("value") * integral_factor(name["flx_type"])).alias("value"),
                                            F.try_element_at("spans", F.col("term")).alias("span")).select("*", "span.*")
    share = (F.log("time") - F.col("start")) / (F.col("end") - F.col("start"))
    section = F.when(F.col("end") > F.col("start"), F.least(F.floor(share * sections), F.lit(sections - 1))).otherwise(0)
    point = F.struct("row_no", "time", "value")
    kept = points.withColumn("section", section).groupBy(*curve, "section").agg(
        F.min_by(point, "time").alias("first"), F.max_by(point, "time").alias("last"),
        F.min_by(point, F.struct("value", "time")).alias("least"), F.max_by(point, F.struct(F.col("value"), -F.col("time"))).alias("most"))
    return kept.select(*curve, F.explode(F.array_distinct(F.array("first", "last", "least", "most"))).alias("p")) \
        .select("run_dir", *[name[c].alias(c) for c in SERIES[1:]], "term", "p.*")


def undisturbed_level(flux_rows: DataFrame, terms: Sequence[str] = ("dif", "adv"), block_years: float = 1.0) -> DataFrame:
    """The level of each run's soil CO2 flux before its first lasting shift, the level after it and the time of the shift.

    The shift is where two constant levels fit a series best.  How well a cut
    fits follows from how many values precede it and their sum, which are
    running sums over time blocks, so a very long run is spread over many tasks.
    Cuts that fit equally well give the earliest.  A series without a shift has one level.
    """
    key = ["run_dir", "term"]
    points = stored(_first_lines(flux.lines(flux_rows, "flx_gas", ["pco2"], ["flx"])).filter(F.col("term").isin(*terms))
                    .select(*key, "time", "value"), "soil_flux_points")
    whole = points.groupBy(*key).agg(F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("spread"),
                                     (F.min("value") < F.max("value")).alias("varies"))
    off = points.join(whole, key).withColumn("off", F.col("value") - F.col("mean")).withColumn("block", F.floor(F.col("time") / block_years))
    summed = blocks.prefix_sums(off.filter("varies"), key, ["time"], {"place": F.lit(1).cast("long"), "sum": F.col("off")}, "block")
    before, total = F.col("sum") - F.col("off"), F.col("n") * F.col("spread")
    # squared deviations left when the series is cut before this value
    left = total - before * before * F.col("n") / (F.col("n_before") * (F.col("n") - F.col("n_before")))
    cuts = summed.withColumn("n_before", F.col("place") - 1).filter("n_before > 0").select(
        *key, "n_before", left.alias("left"), (F.col("mean") + before / F.col("n_before")).alias("level_before"),
        (F.col("mean") - before / (F.col("n") - F.col("n_before"))).alias("level_after"), F.col("time").alias("shift_time"), total.alias("total"))
    cuts = stored(cuts, "flux_cuts")
    # beside the one part in 10^9, rounding errors of the sums count as equal
    bound = F.min("left") * (1 + 1e-9) + F.max("total") * 1e-15
    shift = F.struct("n_before", "level_before", "level_after", "shift_time")
    best = cuts.join(cuts.groupBy(*key).agg(bound.alias("bound")), key).filter("left <= bound").groupBy(*key).agg(F.min(shift).alias("s"))
    level = whole.filter("not varies").select(*key, F.col("n").alias("n_before"), F.col("mean").alias("level_before"))
    return best.select(*key, "s.*").unionByName(level, allowMissingColumns=True)


def series_overview(flux_rows: DataFrame, near_zero: float = NEAR_ZERO_FLUX) -> DataFrame:
    """Time range, counts, maximum and an effectively-zero flag per series and term."""
    long = flux.explode_terms(flux.distinct_lines(flux.lines(flux_rows)))
    agg = long.groupBy(*SERIES, "term").agg(
        F.min("time").alias("t_min"), F.max("time").alias("t_max"),
        F.count(F.lit(1)).alias("n_lines"), F.count("value").alias("n_values"),
        F.max("value").alias("max_value"))
    return agg.withColumn("near_zero", F.when(F.col("max_value").isNotNull(), F.col("max_value") < near_zero))


def manifest_for_runs(run_dirs: DataFrame, manifest_clean: DataFrame) -> DataFrame:
    """The manifest row of each run directory: cleaned newrun_id equal to its base.

    Among repeated ids the row with the smallest row_no wins.  Returns
    ``run_dir`` plus the manifest columns ``batch, row_no, dustrate,
    dustrate_2nd, dustsp, dustsp_2nd``.
    """
    from regolith.functions.names import run_dir_fields

    best = manifest_clean.groupBy("newrun_id").agg(F.min_by(
        F.struct("batch", "row_no", "dustrate", "dustrate_2nd", "dustsp", "dustsp_2nd"),
        F.struct("row_no", "batch")).alias("m"))
    runs = run_dirs.select("run_dir").distinct() \
        .withColumn("base", run_dir_fields(F.col("run_dir"))["base"])
    return runs.join(best, runs["base"] == best["newrun_id"], "left") \
        .select("run_dir", "m.batch", "m.row_no", "m.dustrate", "m.dustrate_2nd", "m.dustsp", "m.dustsp_2nd")


def dust_application(dust_series: DataFrame, manifest_clean: DataFrame, block_years: float = 1.0) -> DataFrame:
    """Applied dust of both feedstock slots and their cumulative trapezoid.

    Rows of a run are ordered by ``(time, row_no)``; a NULL relative value
    counts as 0.  The running integral is computed in time blocks of
    ``block_years`` so a very long run is spread over many tasks.
    """
    rates = manifest_for_runs(dust_series, manifest_clean) \
        .select("run_dir", F.col("dustrate").alias("rate1"), F.col("dustrate_2nd").alias("rate2"))
    d = dust_series.select("run_dir", "row_no", "time", F.coalesce("relative", F.lit(0.0)).alias("rel")) \
        .withColumn("blk", F.floor(F.col("time") / F.lit(block_years)))
    d = blocks.with_previous(d, ["run_dir"], ["time", "row_no"], "blk", ["time", "rel"])
    # trapezoid increment of the relative series; scaled by each slot's rate after summing
    inc = F.when(F.col("prev_time").isNull(), F.lit(0.0)) \
        .otherwise((F.col("rel") + F.col("prev_rel")) / 2.0 * (F.col("time") - F.col("prev_time")))
    d = blocks.prefix_sum(d, ["run_dir"], ["time", "row_no"], inc, "blk", "int_rel")
    d = d.join(rates, "run_dir", "left")
    return d.select(
        "run_dir", "row_no", "time",
        (F.col("rel") * F.col("rate1")).alias("dust1_g_m2_yr"),
        (F.col("rel") * F.col("rate2")).alias("dust2_g_m2_yr"),
        (F.col("int_rel") * F.col("rate1")).alias("int_dust1_g_m2"),
        (F.col("int_rel") * F.col("rate2")).alias("int_dust2_g_m2"))


def interpolate(x: F.Column, below: F.Column, above: F.Column, value: str) -> F.Column:
    """Linear interpolation between two neighbour structs ``(x, value)``.

    An exact match takes that point; no point below gives NULL; no point
    above repeats the last value.
    """
    x0, y0 = below["__x"], below[value]
    x1, y1 = above["__x"], above[value]
    inner = y0 + (y1 - y0) * (x - x0) / (x1 - x0)
    return (F.when(below.isNull(), F.lit(None).cast("double"))
            .when(above.isNull(), y0)
            .when(x1 == x0, y0)
            .otherwise(inner))


def align_dust_slots(dust: DataFrame, flux_rows: DataFrame, block_years: float = 1.0) -> DataFrame:
    """Cumulative dust of both feedstock slots (t/ha) on each run's rock flux times.

    ``dust`` is the output of :func:`dust_application`.  The first dust row
    per time is kept, then each target time takes the linear interpolation
    of its neighbours found by a blocked as-of search: NULL before the first
    dust time, the last value after the last one.
    """
    pts = dust.groupBy("run_dir", "time").agg(
        F.min_by("int_dust1_g_m2", "row_no").alias("y1"), F.min_by("int_dust2_g_m2", "row_no").alias("y2")) \
        .withColumnRenamed("time", "__x")
    sld = flux.lines(flux_rows, "flx_sld", None, ["int_flx"]).select("run_dir", "time").distinct()
    with_pts = sld.join(pts.select("run_dir").distinct(), "run_dir", "left_semi").withColumnRenamed("time", "__x")
    nb = blocks.asof_neighbors(with_pts, pts, ["run_dir"], "__x", ["y1", "y2"], block_years)
    x, lo, hi = F.col("__x"), F.col("below"), F.col("above")
    return nb.select("run_dir", x.alias("time"),
                     (interpolate(x, lo, hi, "y1") / 100.0).alias("int_dust1_t_ha"),
                     (interpolate(x, lo, hi, "y2") / 100.0).alias("int_dust2_t_ha"))


def align_dust_to_flux(dust: DataFrame, flux_rows: DataFrame, block_years: float = 1.0) -> DataFrame:
    """Cumulative dust of the first feedstock slot (t/ha) on each run's rock flux times."""
    return align_dust_slots(dust, flux_rows, block_years) \
        .select("run_dir", "time", F.col("int_dust1_t_ha").alias("int_dust_t_ha"))
