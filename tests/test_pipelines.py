"""End-to-end jobs store the same products as the single jobs."""

import pytest
from pyspark.sql import functions as F
from regolith.plans import jobs
from regolith.sources import flux


def test_flux_products_match_single_jobs(spark, sf001):
    summary = {r.product: r.n_rows for r in jobs.flux_postprocess(spark, sf001).collect()}
    assert summary["co2"] == jobs.co2_budget(spark, sf001).count()
    assert summary["alkalinity"] == jobs.alkalinity_budget(spark, sf001).count()
    assert summary["cation"] == jobs.cation_budget(spark, sf001).count()
    assert summary["cation_total"] == jobs.cation_total(spark, sf001).count()
    assert summary["rock"] == jobs.rock_dissolution(spark, sf001).count()


def test_profile_products_skip_unknown_names(spark, sf001):
    from regolith.operators import profiles
    rows = spark.read.parquet(f"{sf001}/profile_rows.parquet")
    out = profiles.profile_products(rows, ["aqueous", "no_such_product", "soil_ph"])
    assert sorted(out) == ["aqueous", "aqueous_depth_mean", "soil_ph"]
    assert out["aqueous"].filter(F.col("units") != "mol/L").count() == 0
    assert out["aqueous_depth_mean"].count() == jobs.depth_running_mean(spark, sf001).filter("family = 'prof_aq'").count()


def test_transient_forcing_averages_to_the_climatology(spark, sf001):
    from regolith.operators import climate
    cells = spark.read.parquet(f"{sf001}/climate_cells.parquet")
    sites = spark.read.parquet(f"{sf001}/sites.parquet")
    tr = climate.site_forcing_transient(cells, sites)
    steps = {(r.site, r.variable, r.step): (r.time_yr, r.value) for r in tr.collect()}
    assert steps, "the stored grid gives no transient forcing"
    # 40 years of months: the last step of the span sits at exactly 40 model years
    assert all(abs(t - s * 40.0 / 479.0) < 1e-12 for (_, _, s), (t, _) in steps.items())
    sums = {}
    for (site, var, step), (_, value) in steps.items():
        year, month = 1990 + step // 12, step % 12 + 1
        if 2000 <= year <= 2020 and value is not None:
            acc = sums.setdefault((site, var, month), [0.0, 0])
            acc[0] += value
            acc[1] += 1
    clim = climate.site_forcing(cells, sites, n_years=1).collect()
    got = {(r.site, r.variable, r.step % 12 + 1): r.value for r in clim}
    assert set(got) >= set(sums)
    for k, (total, n) in sums.items():
        assert got[k] == pytest.approx(total / n, rel=1e-9)


def test_profile_postprocess_stores_the_same_products(spark, sf001):
    from regolith.operators import profiles
    rows = spark.read.parquet(f"{sf001}/profile_rows.parquet")
    direct = profiles.profile_products(rows, ["all"], profiles.families_present(rows))
    summary = {r.product: r.n_rows for r in jobs.profile_postprocess(spark, sf001).collect()}
    assert sorted(summary) == sorted(direct)
    for name, df in direct.items():
        assert summary[name] == df.count(), name


def test_results_hold_the_chosen_products(spark, sf001, scratch):
    out = f"{scratch}/results"
    chosen = jobs.write_results(spark, sf001, ("alkalinity",), ("soil_ph",), composites=False, out=out)
    assert {r["product"]: r.n_rows for r in chosen.collect()} == {
        "alkalinity": jobs.alkalinity_budget(spark, sf001).count(), "soil_ph": jobs.latest_profile(spark, sf001).count()}
    with pytest.raises(Exception, match="(?i)exists"):
        jobs.write_results(spark, sf001, ("alkalinity",), (), composites=False, out=out)
    with pytest.raises(ValueError, match="no_such"):
        jobs.write_results(spark, sf001, ("no_such",))


def test_rock_product_takes_applied_dust(spark, sf001):
    by_dust = jobs.rock_dissolution_dust(spark, sf001)
    assert by_dust.where("dust_source = 'dust'").count() > 0
    summary = jobs.flux_postprocess(spark, sf001, ("rock",)).first()
    assert summary.n_rows == by_dust.count()
