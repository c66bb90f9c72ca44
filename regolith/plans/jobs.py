"""Jobs over an ensemble folder: each takes ``(spark, folder)`` and returns a DataFrame.

A job reads the stored tables it needs from ``folder``, calls the operators
and, where its purpose is to leave a table behind (a parsed flux table, a
quarantine, check records, files for the simulator), writes it below the
session's shared checkpoint folder and returns what it wrote.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regolith.functions.names import flux_domain, run_dir_fields, segment_fields
from regolith.operators import balance, budgets, cdr, climate, design, grid, profiles, quality, responses, series, stitch, whole_runs
from regolith.session import current_version, fresh_dir, lasting_dir, next_version, stored
from regolith.sources import catalog, flux, forcing, manifests, records, sinks, text_tables
from regolith.sources import profiles as profile_source
from regolith.sources.tables import read_table, table_path
from regolith.streaming import flux_ingest


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifests.clean_manifest(_t(spark, folder, "run_manifest"))


def _stage(spark: SparkSession, df: DataFrame, name: str, sort_keys: list[str]) -> DataFrame:
    """Write an intermediate table below the checkpoint folder and read it back.

    The blocked ordered helpers read their input more than once, so chaining
    them would re-scan and re-shuffle the source for every use; a stored
    stage cuts that lineage (and survives the loss of executors).
    """
    path = fresh_dir(spark, name)
    sinks.write_sorted(df, path, sort_keys)
    return spark.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- flux ingest

def scan_text_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Flux files stored as raw text lines, parsed to the layout of flux_rows; lines that do not fit their header are kept aside."""
    rows, rejects = text_tables.parse_text_lines(_t(spark, folder, "flux_text"))
    rejects.write.parquet(next_version(spark, "text_rejects", table_path(folder, "flux_text")))
    return text_tables.as_flux_rows(rows)


def ingest_flux_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all flux lines into the table that later jobs share; unparseable names go to a quarantine.

    Lines are stored once each, by family and in order, and returned with a
    row per term.  :func:`parsed_flux` finds them again.
    """
    rows, source = _t(spark, folder, "flux_rows"), table_path(folder, "flux_rows")
    flux.rejected_lines(rows).write.parquet(next_version(spark, "flux_rejects", source))
    return flux.long_rows(flux.read_staged(spark, flux.stage_lines(rows, next_version(spark, "flux_lines", source))))


def parsed_flux(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that :func:`ingest_flux_files` stored, in the layout budgets read; parses them if it never ran on them as they are."""
    source = table_path(folder, "flux_rows")
    if current_version(spark, "flux_lines", source) is None:
        ingest_flux_files(spark, folder)
    return flux.read_staged(spark, current_version(spark, "flux_lines", source))


def incremental_flux_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream the stored flux files into the long table and return it once drained.

    Table and progress stay in ``out``, by default one folder per source, so
    a later call takes only files that have arrived since.  A table of one
    file that has been rewritten is ingested anew.
    """
    source = table_path(folder, "flux_rows")
    target = out or lasting_dir(spark, "flux_stream", source)
    q = flux_ingest.start_ingest(spark, source, target, f"{target}_checkpoint")
    q.awaitTermination()
    return flux_ingest.read_ingested(spark, target)


# ---------------------------------------------------------------- budgets and CDR

def co2_budget(spark: SparkSession, folder: str) -> DataFrame:
    return budgets.co2_budget(_t(spark, folder, "flux_rows"))


def alkalinity_budget(spark: SparkSession, folder: str) -> DataFrame:
    return budgets.alkalinity_budget(_t(spark, folder, "flux_rows"))


def cation_budget(spark: SparkSession, folder: str) -> DataFrame:
    per = budgets.cation_budget(_t(spark, folder, "flux_rows"), _t(spark, folder, "species_props"))
    return per.select(*budgets.CATION_BUDGET_COLUMNS)


def cation_total(spark: SparkSession, folder: str) -> DataFrame:
    per = budgets.cation_budget(_t(spark, folder, "flux_rows"), _t(spark, folder, "species_props"))
    return budgets.cation_total(per)


def cations_present(spark: SparkSession, folder: str) -> DataFrame:
    return budgets.cations_present(_t(spark, folder, "flux_rows"))


def rock_dissolution(spark: SparkSession, folder: str) -> DataFrame:
    """Rock budgets; feedstocks without a molar mass are reported to a side table."""
    rows, props = _t(spark, folder, "flux_rows"), _t(spark, folder, "species_props")
    budgets.unknown_feedstock_report(rows, props).write.mode("errorifexists").parquet(fresh_dir(spark, "unknown_feedstocks"))
    return budgets.rock_dissolution(rows, props)


def rock_dissolution_dust(spark: SparkSession, folder: str) -> DataFrame:
    """Rock budgets with the applied dust of each run's dust file where it has one, rain otherwise."""
    rows = _t(spark, folder, "flux_rows")
    return budgets.rock_dissolution(rows, _t(spark, folder, "species_props"), _applied_dust(spark, folder, rows))


def _applied_dust(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Applied dust of every run on the times of its rock flux file, with the run's feedstocks."""
    manifest = _manifest(spark, folder)
    applied = _stage(spark, series.dust_application(_t(spark, folder, "dust_series"), manifest),
                     "dust_enriched", ["run_dir", "time", "row_no"])
    aligned = _stage(spark, series.align_dust_slots(applied, rows), "dust_aligned", ["run_dir", "time"])
    slots = series.manifest_for_runs(aligned, manifest).select("run_dir", "dustsp", "dustsp_2nd")
    return aligned.join(slots, "run_dir", "left")


def baseline_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    return cdr.baseline_anomaly(_t(spark, folder, "flux_rows"))


def cdr_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return cdr.cdr_estimate(_t(spark, folder, "flux_rows"))


def cdr_estimate_co2sp(spark: SparkSession, folder: str) -> DataFrame:
    return cdr.cdr_estimate_co2sp(_t(spark, folder, "flux_rows"))


def cdr_at_horizon(spark: SparkSession, folder: str) -> DataFrame:
    return cdr.cdr_at_horizon(_t(spark, folder, "flux_rows"))


def cdr_vs_potential(spark: SparkSession, folder: str) -> DataFrame:
    return cdr.cdr_vs_potential(_t(spark, folder, "flux_rows"), _manifest(spark, folder))


def scenario_difference(spark: SparkSession, folder: str) -> DataFrame:
    """CDR under each fertiliser rate minus CDR under the lowest, for otherwise equal runs, those of the sweeps included."""
    rows = _t(spark, folder, "flux_rows").select(*flux.LINE_COLUMNS).unionByName(_t(spark, folder, "sweep_flux").select(*flux.LINE_COLUMNS))
    manifest = _manifest(spark, folder).unionByName(manifests.clean_manifest(_t(spark, folder, "sweep_manifest")), allowMissingColumns=True)
    soil_co2 = rows.filter(F.col("file_name").contains("flx_gas-pco2"))
    lines = _stage(spark, whole_runs.run_lines(soil_co2), "run_lines", ["run_dir", "row_no"])
    runs = series.manifest_for_runs(lines, manifest).select(
        "run_dir", "batch", "row_no", "dustrate", "dustsp", F.col("dustrate_2nd").alias("fert_rate")) \
        .join(manifest.select("batch", "row_no", "site", "dustrad").dropDuplicates(["batch", "row_no"]), ["batch", "row_no"]) \
        .withColumn("domain", run_dir_fields(F.col("run_dir"))["domain"])
    return cdr.scenario_difference(_stage(spark, whole_runs.whole_run_removal(lines), "cdr", ["run_dir", "time"]), runs)


FLUX_PRODUCTS = ("co2", "alkalinity", "cation", "cation_total", "rock")


def flux_postprocess(spark: SparkSession, folder: str, products: tuple[str, ...] = FLUX_PRODUCTS,
                     feedstocks: tuple[str, ...] | None = None, convert_units: bool = True,
                     applied_dust: bool = True) -> DataFrame:
    """Any subset of the flux budgets for all runs, stored as one partitioned result table.

    Every product reads only its family's part of the parsed lines, which
    jobs share.  Without ``convert_units`` the CO2, alkalinity and cation
    products are in g/m2 rather than t/ha (rock budgets stay in t/ha).  Rock
    budgets take the applied dust from each run's dust file where it has one;
    without ``applied_dust`` all take it from the flux file's rain.
    Returns a summary row per product.
    """
    root = fresh_dir(spark, "flux_products")
    return _summaries(spark, root, _store_flux_products(spark, folder, root, products, feedstocks, convert_units, applied_dust))


def _store_flux_products(spark: SparkSession, folder: str, root: str, products: tuple[str, ...],
                         feedstocks: tuple[str, ...] | None = None, convert_units: bool = True,
                         applied_dust: bool = True) -> list[str]:
    """Writes the chosen flux budgets below ``root`` and returns their names."""
    unknown = set(products) - set(FLUX_PRODUCTS)
    if unknown:
        raise ValueError(f"unknown flux products: {sorted(unknown)}")
    if not products:
        return []
    rows = parsed_flux(spark, folder)
    props = _t(spark, folder, "species_props")
    out: dict[str, DataFrame] = {}
    if "co2" in products:
        out["co2"] = budgets.co2_budget(rows, convert_units)
    if "alkalinity" in products:
        out["alkalinity"] = budgets.alkalinity_budget(rows, convert_units)
    if "cation" in products or "cation_total" in products:
        per = budgets.cation_budget(rows, props, convert_units)
        if "cation" in products and "cation_total" in products:
            per = stored(per, "cation_budget")  # computed once for both
        if "cation" in products:
            out["cation"] = per.select(*budgets.CATION_BUDGET_COLUMNS)
        if "cation_total" in products:
            out["cation_total"] = budgets.cation_total(per)
    if "rock" in products:
        rock = budgets.rock_dissolution(rows, props, _applied_dust(spark, folder, rows) if applied_dust else None)
        out["rock"] = rock if feedstocks is None else rock.filter(F.col("feedstock").isin(*feedstocks))
    sinks.write_results(out, root)
    return list(out)


# ---------------------------------------------------------------- series tools

def select_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.select_series(_t(spark, folder, "flux_rows"), "flx_aq", ["ca", "mg"], "flx", 1.0, 10.0)


def prune_terms(spark: SparkSession, folder: str) -> DataFrame:
    return series.prune_terms(_t(spark, folder, "flux_rows"))


def plot_terms(spark: SparkSession, folder: str) -> DataFrame:
    return series.plot_terms(_t(spark, folder, "flux_rows"))


def cumulative_flux(spark: SparkSession, folder: str) -> DataFrame:
    return series.cumulative_flux(_t(spark, folder, "flux_rows"))


def first_per_time(spark: SparkSession, folder: str) -> DataFrame:
    return series.first_per_time(_t(spark, folder, "flux_rows"))


def series_overview(spark: SparkSession, folder: str) -> DataFrame:
    return series.series_overview(_t(spark, folder, "flux_rows"))


def overview_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Flux series thinned for overview plots on a logarithmic time axis."""
    return series.overview_curves(_t(spark, folder, "flux_rows"))


def undisturbed_level(spark: SparkSession, folder: str) -> DataFrame:
    """Level of each run's soil CO2 flux before it shifts, and when it does."""
    return series.undisturbed_level(_t(spark, folder, "flux_rows"))


def flux_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the terms of each flux series balance, and where they do worst."""
    return balance.flux_balance(_t(spark, folder, "flux_rows"))


def missing_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable flux cells whose value follows from the balance of their line."""
    return balance.missing_terms(_t(spark, folder, "flux_rows"))


def dust_application(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched dust table (applied rates and cumulative totals), written for the rock budgets."""
    out = series.dust_application(_t(spark, folder, "dust_series"), _manifest(spark, folder))
    return _stage(spark, out, "dust_enriched", ["run_dir", "time", "row_no"])


def align_dust_to_flux(spark: SparkSession, folder: str) -> DataFrame:
    dust = _stage(spark, series.dust_application(_t(spark, folder, "dust_series"), _manifest(spark, folder)),
                  "dust_enriched", ["run_dir", "time", "row_no"])
    return series.align_dust_to_flux(dust, _t(spark, folder, "flux_rows"))


def stitch_flux(spark: SparkSession, folder: str) -> DataFrame:
    """Stitched composite series, written as a table that replaces the one of an earlier run for readers."""
    out = stitch.stitch_flux(_t(spark, folder, "flux_rows"))
    path = next_version(spark, "flux_composite", table_path(folder, "flux_rows"))
    sinks.write_sorted(out, path, ["base", "domain", "flx_type", "family", "species", "row_no"])
    return spark.read.parquet(path)


def stitched_integrals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-run integrals of the running-mean flux series of segmented runs."""
    return stitch.stitched_integrals(_t(spark, folder, "flux_rows"))


def stitch_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return stitch.stitch_profiles(_t(spark, folder, "profile_rows"))


def _whole_run_budgets(spark: SparkSession, rows: DataFrame, props: DataFrame | None, single: bool,
                       wanted: dict = whole_runs.MEASURES) -> tuple[DataFrame, DataFrame]:
    """The lines of whole runs and the wanted budgets over them, each stored and read back."""
    families = sorted({whole_runs.FAMILIES[product] for product in wanted})
    of_family = reduce(lambda a, b: a | b, [F.col("file_name").contains(f"{family}-") for family in families])
    lines = _stage(spark, whole_runs.run_lines(rows.filter(of_family), single), "run_lines", ["family", "run_dir", "row_no"])
    root = fresh_dir(spark, "whole_run_budgets")
    found = whole_runs.whole_run_budgets(lines, props, wanted)
    sinks.write_results(found, root)
    return lines, spark.read.schema(f"{whole_runs.BUDGET_DDL}, product string").parquet(root)


def composite_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Carbon, alkalinity, cation and rock budgets and removal of multi-year runs over their whole length."""
    seg = segment_fields(F.col("run_dir"))
    _, found = _whole_run_budgets(spark, _t(spark, folder, "flux_rows"), _t(spark, folder, "species_props"), single=False)
    return found.select(
        seg["base"].alias("base"), flux_domain(F.col("run_dir")).alias("domain"), "flx_type", "product", "species",
        "row_no", "time", "measure", "value")


def batch_results(spark: SparkSession, folder: str, wanted: dict = whole_runs.RESULT_MEASURES) -> DataFrame:
    """Every field run's design and what it achieved after 15 years; totals that are not wanted stay NULL."""
    rows = _t(spark, folder, "flux_rows")
    _, found = _whole_run_budgets(spark, rows, _t(spark, folder, "species_props"), single=True, wanted=wanted)
    return whole_runs.batch_results(found, rows, _manifest(spark, folder))


REMOVAL_ONLY = {"removal": ("cdr",)}


def feedstock_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Removal by basalt beside removal by calcite under the same conditions."""
    return whole_runs.feedstock_comparison(batch_results(spark, folder, REMOVAL_ONLY))


def _sweep(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The cleaned manifest of the factorial sweeps and the design, removal and last year of each of their runs."""
    manifest, rows = manifests.clean_manifest(_t(spark, folder, "sweep_manifest")), _t(spark, folder, "sweep_flux")
    lines, found = _whole_run_budgets(spark, rows, None, single=True, wanted=REMOVAL_ONLY)
    results = whole_runs.batch_results(found, rows, manifest).join(whole_runs.last_times(lines), "run", "left")
    return manifest, _stage(spark, results, "sweep_results", ["site", "run"])


def target_removal_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The rock rate that reaches each target removal, judged by the simulated sweep."""
    return responses.target_removal_rates(_sweep(spark, folder)[1])


def counterfactual_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Removal of each sweep run beyond that of the usual liming."""
    return responses.counterfactual_removal(_sweep(spark, folder)[1])


def one_factor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Sweep runs that differ in exactly one setting, with their removal."""
    return responses.one_factor_runs(*_sweep(spark, folder))


# ---------------------------------------------------------------- profiles

def scan_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed long profile table, written with a quarantine of unparseable file names."""
    long, rejects = profile_source.scan_profiles(_t(spark, folder, "profile_rows"))
    path = fresh_dir(spark, "profile_long")
    sinks.write_sorted(long, path, ["run_dir", "family", "snapshot", "row_no"])
    rejects.write.mode("errorifexists").parquet(fresh_dir(spark, "profile_rejects"))
    return spark.read.parquet(path)


def densify_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.densify_profiles(_t(spark, folder, "profile_rows"))


def depth_running_mean(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.depth_running_mean(profiles.densify_profiles(_t(spark, folder, "profile_rows")))


def common_depth_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of all runs on common depth layers, with soil-core means."""
    return profiles.common_depth_profiles(_t(spark, folder, "profile_rows"))


def profile_units(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.profile_units(_t(spark, folder, "profile_rows"))


def base_saturation(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.base_saturation(_t(spark, folder, "profile_rows"))


def latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.latest_profile(_t(spark, folder, "profile_rows"))


def profile_postprocess(spark: SparkSession, folder: str, products: tuple[str, ...] = ("all",)) -> DataFrame:
    """Any of the sixteen profile products of every run, stored per product.

    Returns one summary row per stored product with its row and run counts.
    """
    root = fresh_dir(spark, "profile_products")
    return _summaries(spark, root, _store_profile_products(spark, folder, root, products))


def _store_profile_products(spark: SparkSession, folder: str, root: str, products: tuple[str, ...]) -> list[str]:
    """Writes the chosen profile products below ``root`` and returns their names."""
    rows = _t(spark, folder, "profile_rows")
    base = profiles.profile_products(rows, products, profiles.families_present(rows), with_means=False)
    keys = ("run_dir", "time", "depth")
    sinks.write_results(base, root, keys)
    # depth means read the stored dense grids, so no grid is built twice
    means = {f"{name}_depth_mean": profiles.depth_running_mean(spark.read.schema(base[name].schema).parquet(f"{root}/product={name}"))
             for name in base if profiles.has_depth_mean(name)}
    sinks.write_results(means, root, keys)
    return [*base, *means]


def _summaries(spark: SparkSession, root: str, products: list[str]) -> DataFrame:
    """``product``, ``n_rows`` and ``n_runs`` of each stored product."""
    result = spark.range(0).selectExpr("'' as product", "id as n_rows", "id as n_runs")
    for name in products:
        df = spark.read.schema("run_dir string").parquet(f"{root}/product={name}")
        s = df.groupBy().agg(F.lit(name).alias("product"), F.count(F.lit(1)).alias("n_rows"),
                             F.count_distinct("run_dir").alias("n_runs"))
        result = result.unionByName(s)
    return result


# ---------------------------------------------------------------- climate

def grid_derive(spark: SparkSession, folder: str) -> DataFrame:
    return climate.grid_derive(_t(spark, folder, "climate_cells"))


def grid_wrap_longitude(spark: SparkSession, folder: str) -> DataFrame:
    return climate.grid_wrap_longitude(_t(spark, folder, "climate_cells"))


def merge_grid_variables(spark: SparkSession, folder: str) -> DataFrame:
    return climate.merge_grid_variables(_t(spark, folder, "climate_cells"))


def nearest_soil_level(spark: SparkSession, folder: str) -> DataFrame:
    return climate.nearest_soil_level(_t(spark, folder, "climate_cells"))


def nearest_cell(spark: SparkSession, folder: str) -> DataFrame:
    return climate.nearest_cell(_t(spark, folder, "sites"), _t(spark, folder, "climate_cells"))


def nearest_data_cell(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest grid cell with climate data of every site."""
    return grid.nearest_data_cell(_t(spark, folder, "sites"), _t(spark, folder, "climate_cells"))


def grid_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Months that downloaded climate pieces lack or hold more than once, per cell."""
    return grid.grid_coverage(_t(spark, folder, "climate_pieces"))


def seasonal_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, amplitude and phase of the seasonal course of every grid cell."""
    return grid.seasonal_cycle(_t(spark, folder, "climate_cells"))


def monthly_climatology(spark: SparkSession, folder: str) -> DataFrame:
    return climate.monthly_climatology(climate.grid_derive(_t(spark, folder, "climate_cells")))


def tile_climatology(spark: SparkSession, folder: str) -> DataFrame:
    return climate.tile_climatology(_t(spark, folder, "forcing_rows"))


def forcing_time_axis(spark: SparkSession, folder: str) -> DataFrame:
    return climate.forcing_time_axis(_t(spark, folder, "climate_cells"))


def seasonal_series(spark: SparkSession, folder: str) -> DataFrame:
    return climate.seasonal_series(_t(spark, folder, "sites"))


def site_forcing(spark: SparkSession, folder: str) -> DataFrame:
    """Climatological forcing per site, also written as one forcing file per site and variable."""
    out = climate.site_forcing(_t(spark, folder, "climate_cells"), _t(spark, folder, "sites"))
    path = fresh_dir(spark, "site_forcing")
    sinks.write_sorted(out, path, ["site", "variable", "step"])
    stored = spark.read.parquet(path)
    _write_site_forcing_files(spark, stored, "climatology", "site_forcing_files")
    return stored


# header label of each forcing variable in the simulator's forcing files
FORCING_FILE_LABELS = {"T_temp": "T(C)", "q_temp": "runoff(mm/month)", "Wet_temp": "moisture(mm/m)"}


def _write_site_forcing_files(spark: SparkSession, stored: DataFrame, scenario: str, name: str) -> str:
    lab = F.create_map(*[x for k, v in FORCING_FILE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    f = stored.withColumn("scenario", F.lit(scenario)).withColumn("label", F.element_at(lab, F.col("variable")))
    return sinks.write_forcing_files(sinks.forcing_lines(f), fresh_dir(spark, name))


def site_forcing_transient(spark: SparkSession, folder: str) -> DataFrame:
    """Month-by-month forcing per site over 1990-2029, also written as forcing files."""
    out = climate.site_forcing_transient(_t(spark, folder, "climate_cells"), _t(spark, folder, "sites"))
    path = fresh_dir(spark, "site_forcing_transient")
    sinks.write_sorted(out, path, ["site", "variable", "step"])
    stored = spark.read.parquet(path)
    _write_site_forcing_files(spark, stored, "transient", "site_forcing_transient_files")
    return stored


def site_forcing_seasonal(spark: SparkSession, folder: str) -> DataFrame:
    """Site forcing with a synthetic seasonal course of runoff and moisture, also written as forcing files."""
    sites = _t(spark, folder, "sites")
    out = climate.with_seasonal_water(climate.site_forcing(_t(spark, folder, "climate_cells"), sites), sites)
    stored = _stage(spark, out, "site_forcing_seasonal", ["site", "variable", "step"])
    _write_site_forcing_files(spark, stored, "seasonal", "site_forcing_seasonal_files")
    return stored


def site_forcing_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Forcing of every site from the seasonal course fitted to its nearest cell with data, also written as forcing files."""
    out = grid.site_forcing_fitted(_t(spark, folder, "climate_cells"), _t(spark, folder, "sites"))
    stored = _stage(spark, out, "site_forcing_fitted", ["site", "variable", "step"])
    _write_site_forcing_files(spark, stored, "fitted", "site_forcing_fitted_files")
    return stored


def merge_forcing(spark: SparkSession, folder: str) -> DataFrame:
    return climate.merge_forcing(_t(spark, folder, "forcing_rows"))


def rebase_forcing(spark: SparkSession, folder: str) -> DataFrame:
    return climate.rebase_forcing(_t(spark, folder, "forcing_rows"))


def scan_forcing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed forcing rows with normalised labels; unknown headers are quarantined."""
    ok, bad = forcing.scan_forcing(_t(spark, folder, "forcing_rows"))
    bad.write.mode("errorifexists").parquet(fresh_dir(spark, "forcing_rejects"))
    return ok


def scan_grid(spark: SparkSession, folder: str) -> DataFrame:
    return climate.scan_grid(_t(spark, folder, "climate_cells"))


def write_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The converted grid stored in chunks of neighbouring cells and years; read back."""
    path = fresh_dir(spark, "grid")
    sinks.write_grid(climate.grid_derive(_t(spark, folder, "climate_cells")), path)
    return spark.read.parquet(path)


def write_forcing(spark: SparkSession, folder: str) -> DataFrame:
    """Forcing series rendered as file lines and written as one text file per series."""
    rows = _t(spark, folder, "forcing_rows").withColumn("label", forcing.header_label())
    lines = sinks.forcing_lines(rows)
    path = fresh_dir(spark, "forcing_files")
    stored = fresh_dir(spark, "forcing_lines")
    lines.write.parquet(stored)
    sinks.write_forcing_files(spark.read.parquet(stored), path)
    return spark.read.parquet(stored)


def write_results(spark: SparkSession, folder: str, flux_products: tuple[str, ...] = FLUX_PRODUCTS,
                  profile_products: tuple[str, ...] = ("all",), composites: bool = True, out: str | None = None) -> DataFrame:
    """Flux budgets, profile products and stitched series stored as partitioned files sorted by run and time.

    Each product goes to ``<out>/product=<name>``, by default in a new
    folder; an existing product is never overwritten.  Returns a summary row
    per product.
    """
    root = out or fresh_dir(spark, "results")
    names = _store_flux_products(spark, folder, root, flux_products)
    names += _store_profile_products(spark, folder, root, profile_products)
    if composites:
        stitched = {"flux_composite": stitch.stitched_lines(parsed_flux(spark, folder)),
                    "profile_composite": stitch.stitched_profile_lines(_t(spark, folder, "profile_rows"))}
        names += sinks.write_results({k: v.withColumnRenamed("base", "run_dir") for k, v in stitched.items()}, root,
                                     spread={"flux_composite": ("terms", "term"), "profile_composite": ("vals", "variable")})
    return _summaries(spark, root, names)


# ---------------------------------------------------------------- design

def design_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return design.default_sweep(_t(spark, folder, "sites"))


def design_site_series(spark: SparkSession, folder: str) -> DataFrame:
    return design.design_site_series(_t(spark, folder, "sites"))


def add_control_runs(spark: SparkSession, folder: str) -> DataFrame:
    # the sweep is stored once: the control placement reads it several times
    d = _stage(spark, design.default_sweep(_t(spark, folder, "sites")).select("row_no", "site", "dustrate", "dustrad"),
               "design_sweep", ["row_no"])
    return design.add_control_runs(d).select("row_no", "site", "dustrate", "dustrad", "is_control")


def assign_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    return design.run_directories(_manifest(spark, folder))


def duplicate_run_ids(spark: SparkSession, folder: str) -> DataFrame:
    return design.duplicate_run_ids(_manifest(spark, folder))


def chunk_manifest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Chunk labels of every manifest row; each chunk is written as its own manifest CSV.

    The files go to ``out``, which must not exist yet, by default to a new folder.
    """
    m = _t(spark, folder, "run_manifest")
    chunks = design.chunk_manifest(m)
    full = manifests.clean_manifest(m).join(chunks, ["batch", "row_no"])
    sinks.write_manifests(full.drop("chunk", "n_chunks"), out or fresh_dir(spark, "manifest_chunks"))
    return chunks


def pick_run_dirs(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten run directories of every batch in name order."""
    return quality.pick_run_dirs(_t(spark, folder, "run_files"))


def pick_runs(spark: SparkSession, folder: str) -> DataFrame:
    return design.pick_runs(_t(spark, folder, "run_manifest"))


def feedstock_potential(spark: SparkSession, folder: str) -> DataFrame:
    return design.feedstock_potential(_t(spark, folder, "rock_oxides"))


def equal_potential_rates(spark: SparkSession, folder: str) -> DataFrame:
    return design.equal_potential_rates(design.feedstock_potential(_t(spark, folder, "rock_oxides")))


def resolve_params(spark: SparkSession, folder: str) -> DataFrame:
    return design.resolve_params(_manifest(spark, folder))


def resolve_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return design.resolve_schedule(_manifest(spark, folder), _t(spark, folder, "dust_schedule"))


def schedule_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return design.schedule_intervals(_t(spark, folder, "dust_schedule"))


def segment_starts(spark: SparkSession, folder: str) -> DataFrame:
    return design.segment_starts(_manifest(spark, folder))


def distinct_species(spark: SparkSession, folder: str) -> DataFrame:
    return records.distinct_species(_t(spark, folder, "run_files"))


def design_batch(spark: SparkSession, folder: str, prefix: str = "sweep", max_rows: int = 20) -> DataFrame:
    """Sites and parameter lists to a named, checked and chunked manifest written as CSV files.

    Sweep, control runs, run ids from the site's climate files, a
    duplicate-id check (raises when an id repeats) and chunks.
    """
    sites = _t(spark, folder, "sites")
    d = design.add_control_runs(design.default_sweep(sites))
    d = design.sweep_run_ids(d, prefix, F.col("site")).withColumn("batch", F.lit(prefix))
    chunks = design.chunk_manifest(d.select("batch", "row_no"), max_rows)
    root = fresh_dir(spark, "design_batch")
    d.join(chunks, ["batch", "row_no"]).write.mode("errorifexists").parquet(f"{root}/table")
    stored = spark.read.parquet(f"{root}/table")
    if design.duplicate_run_ids(stored).limit(1).count():
        raise ValueError("the design repeats run ids")
    sinks.write_manifests(stored.drop("chunk", "n_chunks"), f"{root}/csv")
    return stored


# ---------------------------------------------------------------- sources and checks

def run_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.run_catalog(_t(spark, folder, "run_files"))


def scan_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned manifest (all columns written), returned with the main columns."""
    full = manifests.scan_manifests(_t(spark, folder, "run_manifest"))
    path = fresh_dir(spark, "manifest_clean")
    full.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*manifests.SCAN_COLUMNS)


def param_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.param_records(_t(spark, folder, "run_files"))


def write_run_params(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One parameter file per manifest row, for the simulator; returns the settings read back."""
    return records.read_run_params(spark, records.write_run_params(_manifest(spark, folder), out or fresh_dir(spark, "run_params")))


def duration_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duration_check(_t(spark, folder, "run_files"), _t(spark, folder, "flux_rows"))


def empty_file_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.blank_files(_t(spark, folder, "run_files"))


def empty_dir_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.empty_dir_check(_t(spark, folder, "run_files")).select("run_dir", "has_flx", "has_prof", "n_empty")


def run_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run check results, written as a check record table."""
    rep = quality.run_quality_report(_t(spark, folder, "run_files"), _t(spark, folder, "flux_rows"))
    path = fresh_dir(spark, "check_results")
    rep.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def batch_completion(spark: SparkSession, folder: str) -> DataFrame:
    return quality.batch_completion(_manifest(spark, folder), _t(spark, folder, "run_files"))


def match_manifest_runs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.match_manifest_runs(_manifest(spark, folder), _t(spark, folder, "run_files"))


def rerun_manifest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Runs that are missing, unfinished or faulty; each chunk is written as a manifest CSV ready to submit.

    The files go to ``out``, which must not exist yet, by default to a new folder.
    """
    again = quality.rerun_manifest(_manifest(spark, folder), _t(spark, folder, "run_files"), _t(spark, folder, "flux_rows"))
    stored = _stage(spark, again, "rerun_manifest", ["batch", "new_row_no"])
    rows = stored.drop("row_no", "reason", "n_dirs").withColumnRenamed("new_row_no", "row_no")
    sinks.write_manifests(rows, out or fresh_dir(spark, "rerun_manifests"))
    return stored.select("batch", "row_no", "newrun_id", "reason", "n_dirs", "new_row_no", "label")


def verify_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.verify_files(_t(spark, folder, "download_list"), _t(spark, folder, "run_files"))


def unknown_feedstocks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_feedstocks(_manifest(spark, folder), _t(spark, folder, "species_props"))
