"""Plan checks: filters reach the scan, metric jobs stay in the JVM, windows never cover a whole table."""

import re

import helpers
import pytest

from regolith.operators import  climate, design, series
from regolith.plans import jobs
from regolith.sources import flux, manifests

METRIC_JOBS = ["co2_budget", "alkalinity_budget", "cation_budget", "cation_total", "rock_dissolution", "cdr_estimate",
               "cdr_at_horizon", "dust_application", "align_dust_to_flux", "stitch_flux", "depth_running_mean",
               "site_forcing", "base_saturation", "cdr_estimate_co2sp", "plot_terms", "series_overview",
               "profile_units"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", METRIC_JOBS)
def test_no_python_in_metric_jobs(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p
    # a table made from Python objects would start Python workers to decode its rows
    assert "ExistingRDD" not in p


def test_family_filter_is_pushed_to_the_scan(spark, sf001):
    p = jobs.co2_budget(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    physical = plan(jobs.co2_budget(spark, sf001))
    assert "flx_gas-pco2.txt" in physical and "PushedFilters" in physical
    assert "file_name" in p


def test_budget_scan_reads_only_needed_columns(spark, sf001):
    physical = plan(jobs.cations_present(spark, sf001))
    assert "ReadSchema: struct<run_dir:string,file_name:string>" in physical


def unpartitioned_windows(p: str) -> list[str]:
    """Order columns of windows without a partition spec."""
    out = []
    for spec in re.findall(r"windowspecdefinition\(([^,]*)", p):
        if spec.endswith((" ASC NULLS FIRST", " DESC NULLS LAST", " ASC NULLS LAST", " DESC NULLS FIRST")):
            out.append(spec.split("#")[0])
    return out


@pytest.mark.parametrize("build", [
    lambda s, f: series.dust_application(s.read.parquet(f"{f}/dust_series.parquet"),
                                         manifests.clean_manifest(s.read.parquet(f"{f}/run_manifest.parquet"))),
    lambda s, f: design.chunk_manifest(s.read.parquet(f"{f}/run_manifest.parquet")),
    lambda s, f: design.default_sweep(s.read.parquet(f"{f}/sites.parquet")),
    lambda s, f: climate.nearest_cell(s.read.parquet(f"{f}/sites.parquet"), s.read.parquet(f"{f}/climate_cells.parquet")),
])
def test_no_window_spans_a_whole_table(spark, sf001, build):
    # only the per-partition offsets and per-block carries (one row per partition or block) may be unpartitioned
    for order_col in unpartitioned_windows(plan(build(spark, sf001))):
        assert order_col in ("__pid", "__blk"), order_col


def test_site_forcing_never_moves_the_grid_by_member(spark, sf001):
    cells, sites = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("climate_cells", "sites"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(climate.site_cell_values(cells, sites))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scans = re.findall(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: \[([^\n]*)", p)
    grid = [filters for columns, filters in scans if "variable#" in columns]
    assert len(grid) == 1 and "In(variable, [H2OSOI,QRUNOFF,TS])" in grid[0]
    # the operators below the grid's join with the site cells hold its only exchange, by coordinates
    grid_line = next(i for i, line in enumerate(p.splitlines()) if "FileScan" in line and "variable#" in line)
    exchange = next(line for line in reversed(p.splitlines()[:grid_line]) if "Exchange" in line)
    assert "lat#" in exchange and "member#" not in exchange


def test_parsed_lines_are_shuffled_once(spark, sf001):
    p = plan(flux.distinct_sorted(spark.read.parquet(f"{sf001}/flux_rows.parquet")))
    assert p.count("Exchange") == 1


def shuffles(df) -> int:
    return plan(df).count("Exchange hashpartitioning")


def test_overview_curves_move_the_lines_of_a_series_once(spark):
    # both uses of the lines share one shuffle when the plan runs
    found = re.findall(r"Exchange (hashpartitioning\([^)]*\))", re.sub(r"#\d+", "", plan(series.overview_curves(helpers.flux(spark, [])))))
    assert len(set(found)) == 1 and len(found) == 2


def test_repeated_times_are_found_with_one_shuffle_of_narrow_lines(spark):
    assert shuffles(series.first_per_time(helpers.flux(spark, []))) == 1
