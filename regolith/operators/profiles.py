"""Depth-profile products: dense grids, soil-core means, units, base
saturation and the soil pH profile.

Groups here are one snapshot of one run (a few dozen depths) or one run's
family; ordered windows run only inside a snapshot, never over a whole run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regolith.functions.constants import BASE_CATIONS, PROFILE_PRODUCTS
from regolith.sources.profiles import profile_lines

NO_DEPTH_MEAN = ("bsd", "prof_gas")
PERCENT_CEC_FAMILY = "prof_aq(ads%cec)"


def product_table(spark) -> DataFrame:
    """family -> product and unit, one row per family (the first product named for it)."""
    seen, rows = set(), []
    for product, family, unit, _ in PROFILE_PRODUCTS:
        if family in seen or product == "soil_ph":
            continue
        seen.add(family)
        rows.append((family, product, unit))
    # literal rows built in the JVM: no Python worker is started for a lookup table
    entries = [F.struct(F.lit(f).alias("family"), F.lit(p).alias("product"), F.lit(u).cast("string").alias("unit"))
               for f, p, u in rows]
    return spark.range(1).select(F.inline(F.array(*entries)))


def profile_units(profile_rows: DataFrame) -> DataFrame:
    """Product name and unit of every distinct profile family and variable.

    Bulk-soil (``bsd``) units are the text inside the first ``[...]`` of the
    variable name, else 'NA'.
    """
    spark = profile_rows.sparkSession
    fv = profile_lines(profile_rows).select("family", F.explode(F.map_keys("vals")).alias("variable")).distinct()
    j = fv.join(product_table(spark), "family", "left")
    bracket = F.regexp_extract("variable", r"\[([^\]]*)\]", 1)
    has_bracket = F.col("variable").rlike(r"\[[^\]]*\]")
    units = F.when(F.col("family") == "bsd", F.when(has_bracket, bracket).otherwise(F.lit("NA"))) \
        .otherwise(F.col("unit"))
    return j.select("family", "variable", "product", units.alias("units"))


def densify(lines: DataFrame) -> DataFrame:
    """Every depth x time x variable cell of each (run_dir, family); absent cells NULL.

    The grid is built from the distinct depths, times and variables of the
    group.  It meets the stored lines before either is spread over variables,
    so only whole lines are moved.  When two snapshots share a time, the cell
    of the earlier snapshot wins.
    """
    keys = ["run_dir", "family"]
    place = [*keys, "time", "depth"]
    variables = lines.groupBy(*keys).agg(F.array_distinct(F.flatten(F.collect_set(F.map_keys("vals")))).alias("variables"))
    grid = lines.select(*keys, "depth").distinct().join(lines.select(*keys, "time").distinct(), keys).join(variables, keys)
    stored = lines.select(*place, F.struct("snapshot", "row_no", "vals").alias("line"))
    met = grid.unionByName(stored, allowMissingColumns=True).groupBy(*place).agg(
        F.first("variables", ignorenulls=True).alias("variables"), F.collect_list("line").alias("lines"))
    holding = F.filter("lines", lambda line: F.map_contains_key(line["vals"], F.col("variable")))
    cell = F.array_min(F.transform(holding, lambda line: F.struct(
        line["snapshot"], line["row_no"], F.try_element_at(line["vals"], F.col("variable")).alias("value"))))
    return met.select(*place, "lines", F.explode("variables").alias("variable")).select(*place, "variable", cell.alias("cell")) \
        .select(*place, "variable", "cell.value", F.col("cell").isNotNull().alias("present"))


def densify_profiles(profile_rows: DataFrame) -> DataFrame:
    return densify(profile_lines(profile_rows))


def depth_running_mean(dense: DataFrame) -> DataFrame:
    """Mean from the surface to each depth, as a soil core samples it.

    ``sum of non-NULL values above / number of grid depths above`` so a
    missing cell adds 0 yet counts.  Families ``bsd`` and ``prof_gas`` have no
    depth mean.  The window is one snapshot's column of depths.
    """
    d = dense.filter(~F.col("family").isin(*NO_DEPTH_MEAN))
    w = Window.partitionBy("run_dir", "family", "time", "variable").orderBy("depth") \
        .rowsBetween(Window.unboundedPreceding, 0)
    mean = F.sum(F.coalesce("value", F.lit(0.0))).over(w) / F.count(F.lit(1)).over(w)
    suffix = F.when(F.col("family") == PERCENT_CEC_FAMILY, F.lit("_depmean")).otherwise(F.lit("_coredep"))
    return d.select("run_dir", "family", "time", "depth", "variable",
                    F.concat("variable", suffix).alias("name"), mean.alias("core_mean"))


COMMON_LAYER_M = 0.05
LEAST_OVERLAP_M = 1e-6


def common_depth_profiles(profile_rows: DataFrame, thickness: float = COMMON_LAYER_M) -> DataFrame:
    """Profiles on common layers of ``thickness``, so that runs with different depth layers can be compared.

    A run's layers have their borders halfway between its depths; a value
    holds throughout its layer and counts in each common layer by how far they
    overlap, so a column keeps its total.  ``core_mean`` is the mean from the
    surface down.  Layers are cut once per run and family, not per snapshot.
    """
    lines = profile_lines(profile_rows).filter(~F.col("family").isin(*NO_DEPTH_MEAN) & (F.col("depth") > 0))
    grid, snapshot = ["run_dir", "family"], ["run_dir", "family", "snapshot"]
    down = Window.partitionBy(*grid).orderBy("depth")
    cut = lines.select(*grid, "depth").distinct().withColumn("above", F.lag("depth").over(down)).withColumn("below", F.lead("depth").over(down)) \
        .withColumn("top", F.coalesce((F.col("above") + F.col("depth")) / 2, F.lit(0.0))) \
        .withColumn("bottom", F.coalesce((F.col("below") + F.col("depth")) / 2, 2 * F.col("depth") - F.col("top")))
    # one layer more on either side, as a border may lie a rounding error beside a common one
    reached = F.sequence(F.greatest(F.floor(F.col("top") / thickness), F.lit(1)), F.floor(F.col("bottom") / thickness) + 2)
    shared = cut.select(*grid, "depth", "top", "bottom", F.explode(reached.cast("array<int>")).alias("layer")) \
        .withColumn("overlap", F.least("bottom", F.col("layer") * thickness) - F.greatest("top", (F.col("layer") - 1) * thickness)) \
        .filter(F.col("overlap") >= LEAST_OVERLAP_M).select(*grid, "depth", "layer", "overlap")
    first = lines.groupBy(*snapshot, "depth").agg(F.min_by("vals", "row_no").alias("vals"))
    times = lines.groupBy(*snapshot).agg(F.min("time").alias("time"))
    values = first.select(*snapshot, "depth", F.explode("vals").alias("variable", "value")).filter("value is not null")
    sums = values.join(shared, [*grid, "depth"]).groupBy(*snapshot, "variable", "layer").agg(
        F.sum("overlap").alias("covered_m"), F.sum(F.col("value") * F.col("overlap")).alias("amount"))
    core = Window.partitionBy(*snapshot, "variable").orderBy("layer").rowsBetween(Window.unboundedPreceding, 0)
    return sums.join(times, snapshot).select(
        *snapshot, "variable", "layer", "time", "covered_m", "amount", (F.col("amount") / F.col("covered_m")).alias("mean"),
        (F.sum("amount").over(core) / F.sum("covered_m").over(core)).alias("core_mean"))


def base_saturation(profile_rows: DataFrame) -> DataFrame:
    """Sum of exchangeable ca, mg, k, na as % of exchange capacity per line."""
    p = profile_lines(profile_rows, [PERCENT_CEC_FAMILY])
    vals = [F.try_element_at("vals", F.lit(c)) for c in BASE_CATIONS]
    n = None
    total = None
    for v in vals:
        n = v.isNotNull().cast("int") if n is None else n + v.isNotNull().cast("int")
        c = F.coalesce(v, F.lit(0.0))
        total = c if total is None else total + c
    return p.select("run_dir", "time", "depth", F.when(n > 0, total).alias("base_sat"), n.alias("n_cations"))


def latest_profile(profile_rows: DataFrame, family: str = "prof_aq") -> DataFrame:
    """All depths of each run's profile at its last snapshot time, with pH = -log10(h).

    The last time is one aggregate per run joined back, not a window over
    the run.
    """
    p = profile_lines(profile_rows, [family])
    last = p.groupBy("run_dir").agg(F.max("time").alias("time"))
    j = p.join(last, ["run_dir", "time"])
    h = F.try_element_at("vals", F.lit("h"))
    return j.select("run_dir", "time", "depth", h.alias("h"), F.when(h > 0, -F.log10(h)).alias("ph"))


PRODUCT_NAMES = tuple(p[0] for p in PROFILE_PRODUCTS)
_log = logging.getLogger(__name__)


def families_present(profile_rows: DataFrame) -> set[str]:
    """Which families of the profile products occur in the data."""
    known = sorted({p[1] for p in PROFILE_PRODUCTS})
    return {r.family for r in profile_lines(profile_rows, known).select("family").distinct().collect()}


def has_depth_mean(product: str) -> bool:
    """Whether a profile product has a soil-core depth mean (``<product>_depth_mean``).

    ``soil_ph`` is a last-time profile, so it has none.
    """
    return product != "soil_ph" and any(p[0] == product and p[3] for p in PROFILE_PRODUCTS)


def profile_products(profile_rows: DataFrame, products: Sequence[str] = ("all",),
                     present: set[str] | None = None, with_means: bool = True) -> dict[str, DataFrame]:
    """The chosen profile products of every run, by product name.

    Each product is its family's dense depth x time grid with the unit
    label, plus the soil-core depth mean where the product has one.
    ``adsorbed_percCEC`` adds base saturation; ``soil_ph`` is the aqueous
    profile at the last time with pH.  ``"all"`` selects all sixteen; an
    unknown name is logged and skipped.  With ``present`` (see
    :func:`families_present`), products of absent families are skipped.
    Without ``with_means`` the depth means are left out, for callers that
    derive them from the stored grids (:func:`has_depth_mean`).
    """
    wanted = list(PRODUCT_NAMES) if "all" in products else list(products)
    table = {p[0]: p for p in PROFILE_PRODUCTS}
    out: dict[str, DataFrame] = {}
    for name in wanted:
        if name not in table:
            _log.warning("unknown profile product %r skipped", name)
            continue
        _, family, unit, with_mean = table[name]
        if present is not None and family not in present:
            continue
        if name == "soil_ph":
            out[name] = latest_profile(profile_rows, family)
            continue
        dense = densify(profile_lines(profile_rows, [family]))
        unit_col = (F.when(F.col("variable").rlike(r"\[[^\]]*\]"), F.regexp_extract("variable", r"\[([^\]]*)\]", 1))
                    .otherwise(F.lit("NA")) if unit is None else F.lit(unit))
        out[name] = dense.withColumn("units", unit_col)
        if with_mean and with_means:
            out[f"{name}_depth_mean"] = depth_running_mean(dense)
        if family == PERCENT_CEC_FAMILY:
            out["base_saturation"] = base_saturation(profile_rows)
    return out
