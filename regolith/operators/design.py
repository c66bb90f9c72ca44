"""Experiment design: parameter lists and sites to run manifests.

Sweeps are generated per site row with ``explode`` over the parameter lists
(never a cartesian join of tables), and row numbers follow from mixed-radix
arithmetic on the site's position and each parameter's index, so the order
is fixed without a global sort of the output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regolith.functions import blocks
from regolith.functions.constants import CO2_G_PER_MOL_ROCK
from regolith.functions.names import number, p_text

POTENTIAL_CATIONS = ("ca", "mg", "na", "k")


def _indexed(values: Sequence, dtype: str) -> F.Column:
    return F.array(*[F.struct(F.lit(i).alias("i"), F.lit(v).cast(dtype).alias("v")) for i, v in enumerate(values)])


def site_positions(sites: DataFrame) -> DataFrame:
    """Sites with ``site_idx``, their 0-based position by ascending name."""
    return blocks.global_position(sites, ["site"], "__pos").withColumn("site_idx", F.col("__pos") - 1).drop("__pos")


def design_sweep(sites: DataFrame, params: Mapping[str, tuple[Sequence, str]],
                 constants: Mapping[str, object], site_columns: Sequence[str] = ("cec",)) -> DataFrame:
    """All combinations of each site with the parameter lists.

    ``params`` maps a name to ``(values, spark type)`` in order; the site
    varies slowest, the last parameter fastest.  ``row_no`` is the 1-based
    position.  A constant wins over a site column of the same name.
    """
    s = site_positions(sites)
    sizes = [len(v) for v, _ in params.values()]
    per_site = 1
    for n in sizes:
        per_site *= n
    df = s
    for name, (values, dtype) in params.items():
        df = df.withColumn(f"__{name}", F.explode(_indexed(values, dtype)))
    radix = F.col("site_idx") * F.lit(per_site)
    stride = per_site
    for (name, _), n in zip(params.items(), sizes):
        stride //= n
        radix = radix + F.col(f"__{name}.i") * F.lit(stride)
    cols = [(radix + 1).cast("long").alias("row_no"), F.col("site")]
    cols += [F.col(f"__{name}.v").alias(name) for name in params]
    for name, value in constants.items():
        cols.append(F.lit(value).alias(name))
    cols += [F.col(c) for c in site_columns if c not in constants and c not in params]
    return df.select(*cols)


def default_sweep(sites: DataFrame) -> DataFrame:
    """Sweep of application rates 100, 500, 1000 g/m2/yr and grain sizes 10, 100 um of basalt for 15 years."""
    return design_sweep(sites, {"dustrate": ([100.0, 500.0, 1000.0], "double"), "dustrad": ([10, 100], "bigint")},
                        {"dustsp": "gbas", "duration": 15.0}, ["cec"])


def design_site_series(sites: DataFrame, rates_t_ha: Sequence[float] = (1.0, 5.0, 10.0, 40.0),
                       prefix: str = "bas", clim_tag: str | None = None) -> DataFrame:
    """Rate ladder crossed with the site table, rate slowest, sites by name.

    ``dustrate = round(rate x 100, 2)`` g/m2/yr;
    ``newrun_id = <prefix>_<site>[_<clim_tag>]_app-<rate with one decimal, '.' as 'p'>``.
    """
    s = site_positions(sites)
    n_sites = sites.select(F.count(F.lit(1))).scalar()
    df = s.withColumn("__r", F.explode(_indexed(list(rates_t_ha), "double")))
    row_no = F.col("__r.i") * n_sites + F.col("site_idx") + 1
    rate = F.col("__r.v")
    tag = F.lit(f"_{clim_tag}") if clim_tag else F.lit("")
    rid = F.concat(F.lit(f"{prefix}_"), F.col("site"), tag, F.lit("_app-"),
                   F.translate(F.format_string("%.1f", rate), ".", "p"))
    return df.select(row_no.cast("long").alias("row_no"), "site", rate.alias("rate_t_ha"),
                     F.round(rate * 100.0, 2).alias("dustrate"), rid.alias("newrun_id"), "cec", "tph")


def add_control_runs(design: DataFrame) -> DataFrame:
    """A zero-dust control copy of each site's first row, placed first among that site's rows.

    Rows are renumbered site by site: a site's rows shift down by the number
    of controls placed before them.
    """
    firsts = design.groupBy("site").agg(F.min("row_no").alias("first_row_no"))
    ranked = blocks.global_position(firsts, ["first_row_no"], "site_rank")
    d = design.join(ranked, "site")
    base_cols = [c for c in design.columns if c not in ("row_no", "dustrate")]
    plain = d.select((F.col("row_no") + F.col("site_rank")).alias("row_no"), *base_cols,
                     "dustrate", F.lit(False).alias("is_control"))
    ctrl_src = d.filter(F.col("row_no") == F.col("first_row_no"))
    ctrl = ctrl_src.select((F.col("row_no") + F.col("site_rank") - 1).alias("row_no"), *base_cols,
                           F.lit(0.0).alias("dustrate"), F.lit(True).alias("is_control"))
    return plain.unionByName(ctrl)


def tau_text(duration: F.Column) -> F.Column:
    """Duration as written in directory names: 15.0 -> '15p0', 2.5 -> '2p5'."""
    return p_text(duration)


def run_directories(manifest_clean: DataFrame) -> DataFrame:
    """Field and lab output directory names of each manifest row."""
    tau = tau_text(F.col("duration"))
    base = F.concat(F.col("newrun_id"), F.lit("_"), F.col("dustsp"))
    return manifest_clean.select(
        "batch", "row_no", "newrun_id",
        F.concat(base, F.lit("_field_tau"), tau).alias("field_dir"),
        F.concat(base, F.lit("_lab_tau"), tau).alias("lab_dir"))


def sweep_run_ids(design: DataFrame, prefix: str, climatefiles: F.Column, clim_tag: str | None = None) -> DataFrame:
    """Sweep IDs ``<pref>_<climatefiles>[_<clim_tag>]_app_<dustrate>_psize_<dustrad>``, '.' written 'p'.

    Rates print as decimals rounded to 6 places (floats keep ``p0``),
    grain sizes as integers; a NULL part is skipped.
    """
    rate = p_text(F.round(F.col("dustrate").cast("double"), 6), 6)
    rad = F.col("dustrad").cast("long").cast("string")
    parts = [F.lit(prefix), climatefiles, F.lit(clim_tag) if clim_tag else F.lit(None).cast("string"),
             F.lit("app"), rate, F.lit("psize"), rad]
    return design.withColumn("newrun_id", F.concat_ws("_", *parts))


def duplicate_run_ids(manifest_clean: DataFrame) -> DataFrame:
    """Run ids used on more than one row of a batch."""
    g = manifest_clean.groupBy("batch", "newrun_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("row_no").alias("first_row_no"))
    return g.filter(F.col("n_rows") > 1)


def batch_positions(manifest: DataFrame, block_rows: int = 4096) -> DataFrame:
    """Adds ``position``, the 1-based rank of ``row_no`` within the batch (blocked, skew safe)."""
    m = manifest.withColumn("__blk", F.floor(F.col("row_no") / F.lit(block_rows)))
    return blocks.position(m, ["batch"], ["row_no"], "__blk", "position").drop("__blk")


def chunk_manifest(manifest: DataFrame, max_rows: int = 20) -> DataFrame:
    """Consecutive chunks of at most ``max_rows`` runs per batch, labelled ``_set{i}of{N}``."""
    pos = batch_positions(manifest.select("batch", "row_no"))
    sizes = manifest.groupBy("batch").agg(F.count(F.lit(1)).alias("__n"))
    j = pos.join(sizes, "batch")
    chunk = (F.floor((F.col("position") - 1) / F.lit(max_rows)) + 1).cast("int")
    n_chunks = F.ceil(F.col("__n") / F.lit(float(max_rows))).cast("int")
    return j.select("batch", "row_no", chunk.alias("chunk"), n_chunks.alias("n_chunks"),
                    F.concat(F.lit("_set"), chunk.cast("string"), F.lit("of"), n_chunks.cast("string")).alias("label"))


def pick_runs(manifest: DataFrame, positions: Sequence[int] = (1, 2, 5)) -> DataFrame:
    """Manifest rows at the given 1-based positions within each batch."""
    pos = batch_positions(manifest.select("batch", "row_no", "newrun_id"))
    return pos.filter(F.col("position").isin(*positions)) \
        .select("batch", F.col("position").cast("int").alias("position"), "row_no", "newrun_id")


def feedstock_potential(rock_oxides: DataFrame) -> DataFrame:
    """Molar mass and CO2 removal potential of each rock from its oxide composition.

    ``molar_mass = sum(cation_fraction / cations_per_oxide x oxide_mass)``;
    ``potential = 44.009 sum(fraction x charge over ca, mg, na, k) / molar_mass``,
    halved for carbonates (an oxide ending in CO3).
    """
    ox = rock_oxides.dropDuplicates(["rock", "oxide"])
    g = ox.groupBy("rock").agg(
        F.sum(F.col("cation_fraction") / F.col("cations_per_oxide") * F.col("oxide_mass")).alias("molar_mass"),
        F.sum(F.when(F.col("cation").isin(*POTENTIAL_CATIONS), F.col("cation_fraction") * F.col("charge"))
              .otherwise(F.lit(0.0))).alias("__charge"),
        F.max(F.col("oxide").endswith("CO3")).alias("is_carbonate"))
    pot = F.lit(CO2_G_PER_MOL_ROCK) * F.col("__charge") / F.col("molar_mass")
    pot = F.when(F.col("molar_mass") != 0, F.when(F.col("is_carbonate"), pot / 2.0).otherwise(pot))
    return g.select("rock", "molar_mass", pot.alias("potential"), "is_carbonate")


def equal_potential_rates(potentials: DataFrame, targets: Sequence[float] = (1.0, 5.0, 10.0)) -> DataFrame:
    """Rates (t/ha and g/m2) giving each target CO2 removal potential, rounded half-even to 4 places."""
    e = potentials.select("rock", "potential", F.explode(F.array(*[F.lit(float(t)) for t in targets])).alias("target"))
    rate = F.when((F.col("potential") != 0) & F.col("potential").isNotNull(),
                  F.bround(F.col("target") / F.col("potential"), 4))
    return e.select("rock", "target", rate.alias("rate_t_ha"), (rate * 100.0).alias("rate_g_m2"))


def resolve_schedule(manifest_clean: DataFrame, schedule: DataFrame) -> DataFrame:
    """Each run's application schedule with numeric cells overriding and others inheriting.

    A cell counts as numeric when the trimmed text fully parses as a number;
    ``defer`` or any other text inherits the run's value.
    """
    sch = schedule.dropDuplicates(["schedule_fn", "row_no"])
    m = manifest_clean.filter(F.col("dust_ts_fn").isNotNull()) \
        .select("batch", "row_no", "dust_ts_fn", F.col("dustrate").alias("m_rate"), F.col("dustrad").alias("m_rad"))
    j = m.join(sch.withColumnRenamed("row_no", "interval"), m["dust_ts_fn"] == sch["schedule_fn"])
    rate_cell, rad_cell = number(F.trim("dustrate")), number(F.trim("dustrad"))
    return j.select(
        "batch", "row_no", F.col("interval").cast("long").alias("interval"), "yr_start", "dustsp",
        F.coalesce(rate_cell, F.col("m_rate").cast("double")).alias("dustrate"),
        F.coalesce(rad_cell, F.col("m_rad").cast("double")).alias("dustrad"),
        rate_cell.isNull().alias("inherited_rate"), rad_cell.isNull().alias("inherited_rad"))


def schedule_intervals(schedule: DataFrame, max_time: float = 15.0, tol: float = 1e-9) -> DataFrame:
    """Interval length from the next start (the last ends at ``max_time``) and a mismatch flag."""
    from pyspark.sql import Window

    s = schedule.dropDuplicates(["schedule_fn", "row_no"])
    w = Window.partitionBy("schedule_fn").orderBy("yr_start", "row_no")
    length = F.coalesce(F.lead("yr_start").over(w), F.lit(max_time)) - F.col("yr_start")
    out = s.select("schedule_fn", "row_no", "yr_start", "duration", length.alias("length"))
    return out.select("schedule_fn", "row_no", "yr_start", "length",
                      (F.abs(F.col("length") - F.col("duration")) > F.lit(tol)).alias("mismatch"))


def segment_starts(manifest_clean: DataFrame, step: float = 2.5) -> DataFrame:
    """Segment start years ``0, step, ...`` of multi-year runs; a partial last step is dropped."""
    m = manifest_clean.filter(F.col("max_time").isNotNull() & (F.col("max_time") > 0))
    count = F.floor(F.col("max_time") / F.lit(step) + F.lit(1e-9)).cast("int")
    iters = F.when(count >= 1, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    e = m.select("batch", "row_no", F.explode(iters).alias("iter"))
    return e.select("batch", "row_no", F.col("iter").cast("int"),
                    ((F.col("iter") - 1) * F.lit(step)).alias("start_year"))


# default parameter set of a single run, as text, used where a manifest has no value
DEFAULT_PARAMS = {
    "duration": "15.0", "dustsp": "gbas", "dustsp_2nd": "amnt", "dustrate": "0.0", "dustrate_2nd": "0.0",
    "dustrad": "100", "imix": "1", "cec": "20.0", "tph": "6.0", "nitrif": "0.0", "max_time": "0.0",
    "singlerun_seasonality": "False", "add_secondary": "False", "include_psd_full": "False",
    "include_psd_bulk": "False", "climatedir": "default", "climatefiles": "default",
}


def resolve_params(manifest_clean: DataFrame, defaults: Mapping[str, str] | None = None) -> DataFrame:
    """Every run's parameters: manifest overrides on the defaults, typed.

    ``defaults`` maps each parameter to its default text; manifest columns
    without a default are dropped.  A value ``True``/``False`` in any case is a boolean,
    one that reads as a number (``2.`` included) a number, anything else
    text.  One row per run and parameter: ``batch, row_no, key, value,
    kind, is_override, as_bool, as_number``.  Built by one explode per
    manifest row, with no join.
    """
    defaults = dict(DEFAULT_PARAMS if defaults is None else defaults)
    present = set(manifest_clean.columns)
    entries = []
    for key, default in defaults.items():
        given = F.col(key).cast("string") if key in present else F.lit(None).cast("string")
        entries.append(F.struct(F.lit(key).alias("key"), given.alias("given"), F.lit(default).alias("default")))
    e = manifest_clean.select("batch", "row_no", F.explode(F.array(*entries)).alias("kv"))
    given, default = F.col("kv.given"), F.col("kv.default")
    v = F.coalesce(given, default)
    # a manifest's boolean columns read as true and false, parameter files write True and False
    is_bool = F.lower(v).isin("true", "false")
    is_num = number(v).isNotNull()
    kind = F.when(is_bool, F.lit("bool")).when(is_num, F.lit("number")).otherwise(F.lit("text"))
    return e.select("batch", "row_no", F.col("kv.key").alias("key"), v.alias("value"), kind.alias("kind"),
                    given.isNotNull().alias("is_override"),
                    F.when(is_bool, F.lower(v) == "true").alias("as_bool"),
                    number(v).alias("as_number"))
