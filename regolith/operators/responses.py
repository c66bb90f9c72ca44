"""How removal responds to the design of a run: rates for a target, the usual liming as yardstick, one setting at a time.

``results`` are the rows of ``whole_runs.batch_results`` with ``last_time``,
the model year in which a run's soil CO2 flux ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from regolith.functions.blocks import join_null_safe
from regolith.functions.constants import CALCITE
from regolith.operators.design import run_directories

YEARS = 15.0
#: A run counts as complete when its output reaches this year.
LEAST_TIME = 14.985
#: t CO2/ha/yr
TARGETS = (0.1, 0.3, 0.5, 1.0, 2.5, 4.0, 5.5, 7.0, 11.0, 17.0, 22.0, 30.0, 50.0)
#: What a farm spreads anyway: calcite in t/ha/yr and its grain size in um.
USUAL_RATE, USUAL_GRAIN = 0.45, 100


def complete_runs(results: DataFrame) -> DataFrame:
    """Runs with a known rate and removal whose output covers the whole time."""
    return results.filter(F.col("rate_t_ha_yr").isNotNull() & F.col("cdr_t_ha").isNotNull() & (F.col("last_time") >= LEAST_TIME))


def pooled(values: Sequence[float], weights: Sequence[float]) -> list[float]:
    """The non-decreasing sequence with the least weighted squared deviations from ``values``.

    A value below its predecessor is pooled with it to their mean, which may
    then be below the pool before, and so on.
    """
    pools: list[list[float]] = []  # [sum of weights, weighted sum, number of values]
    for v, w in zip(values, weights):
        pools.append([w, v * w, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] > pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [total / weight for weight, total, n in pools for _ in range(int(n))]


@F.arrow_udf(ArrayType(DoubleType()))
def never_falling(values: pa.Array, weights: pa.Array) -> pa.Array:
    """:func:`pooled` for a column of value lists and one of weight lists."""
    return pa.array([pooled(v, w) for v, w in zip(values.to_pylist(), weights.to_pylist())], pa.list_(pa.float64()))


CURVE = ("site", "feedstock", "dustrad", "fert_rate")


def target_removal_rates(results: DataFrame, targets: Sequence[float] = TARGETS) -> DataFrame:
    """The rock rate that reaches each target removal, per site, rock, grain size and fertiliser rate.

    The runs of a curve are averaged per rate; a curve that never falls is
    fitted to the means, weighted by their runs, and read backwards.  ``rate_needed``
    is the smallest rate that reaches the target, NULL outside the fitted
    removals.  A curve has one point per simulated rate, so it is small
    however many runs there are.
    """
    points = complete_runs(results).groupBy(*CURVE, "rate_t_ha_yr").agg(
        (F.avg("cdr_t_ha") / YEARS).alias("removal"), F.count("*").cast("double").alias("runs"))
    curves = points.groupBy(*CURVE).agg(F.array_sort(F.collect_list(F.struct("rate_t_ha_yr", "removal", "runs"))).alias("p")) \
        .select(*CURVE, F.col("p.rate_t_ha_yr").alias("rate"), never_falling(F.col("p.removal"), F.col("p.runs")).alias("fit"))
    each = curves.select("*", F.explode(F.array(*[F.lit(float(t)) for t in targets])).alias("target"))
    i = F.array_position(F.transform("fit", lambda f: f >= F.col("target")), F.lit(True)).cast("int")  # 1-based, 0: none
    each = each.withColumn("i", i)
    high, low = F.get("fit", F.col("i") - 1), F.get("fit", F.col("i") - 2)
    rate_high, rate_low = F.get("rate", F.col("i") - 1), F.get("rate", F.col("i") - 2)
    needed = F.when(F.col("i") == 0, None).when(high == F.col("target"), rate_high) \
        .when(F.col("i") > 1, rate_low + (rate_high - rate_low) * (F.col("target") - low) / (high - low))
    return each.select(*CURVE, "target", F.size("fit").cast("long").alias("n_rates"), needed.alias("rate_needed"))


def counterfactual_removal(results: DataFrame, rate: float = USUAL_RATE, dustrad: int = USUAL_GRAIN) -> DataFrame:
    """Removal of each run beyond that of the usual liming at its site and fertiliser rate.

    The usual liming's removal is interpolated between the calcite runs of the
    two neighbouring rates; it is NULL where no such runs enclose the rate.
    """
    runs = complete_runs(results)
    calcite = runs.filter((F.col("feedstock") == CALCITE) & (F.col("dustrad") == dustrad)) \
        .groupBy("site", "fert_rate", F.col("rate_t_ha_yr").alias("rate")).agg(F.avg("cdr_t_ha").alias("cdr"))
    point, x = F.struct("rate", "cdr"), F.lit(float(rate))
    near = calcite.groupBy("site", "fert_rate").agg(F.max_by(point, F.when(F.col("rate") <= x, F.col("rate"))).alias("low"),
                                                    F.min_by(point, F.when(F.col("rate") >= x, F.col("rate"))).alias("high"))
    low, high = F.col("low"), F.col("high")
    usual = F.when(low["rate"] == high["rate"], low["cdr"]) \
        .otherwise(low["cdr"] + (high["cdr"] - low["cdr"]) * (x - low["rate"]) / (high["rate"] - low["rate"]))
    j = join_null_safe(runs.filter("rate_t_ha_yr > 0"), near.select("site", "fert_rate", usual.alias("usual_t_ha")),
                       ["site", "fert_rate"], "left")
    return j.select("run", "site", "feedstock", "dustrad", "rate_t_ha_yr", "fert_rate", "cdr_t_ha", "usual_t_ha",
                    (F.col("cdr_t_ha") - F.col("usual_t_ha")).alias("net_t_ha"))


#: Columns that follow from the site, so they change with it.
SITE_COLUMNS = ("site", "cec", "spinrun", "climatefiles")
ROW_COLUMNS = ("batch", "row_no", "newrun_id")


def one_factor_runs(manifest_clean: DataFrame, results: DataFrame) -> DataFrame:
    """Runs that differ in exactly one setting, with their removal side by side.

    Each run gets one signature per setting: a hash of all its other settings.
    Runs that agree in a signature differ in that setting at most, so they meet
    in one grouping and no pairs of runs are compared.  A run that stands on
    several rows counts once, with its first row.
    """
    columns = [c for c in manifest_clean.columns if c not in ROW_COLUMNS]
    settings = {"site": [c for c in SITE_COLUMNS if c in columns]} | {c: [c] for c in columns if c not in SITE_COLUMNS}
    first = manifest_clean.groupBy("newrun_id").agg(F.min_by(F.struct(*manifest_clean.columns), F.struct("row_no", "batch")).alias("m")).select("m.*")
    numeric = {f.name for f in manifest_clean.schema if f.dataType.typeName() in ("double", "float", "long", "integer", "short", "decimal")}

    def digest(name: str, seed: int) -> F.Column:
        cells = [x for c in settings[name] for x in (F.col(c).isNull(), F.col(c))]  # hashes skip NULL, so it is told apart
        return F.xxhash64(F.lit(seed), F.lit(name), *cells)
    entries = []
    for name in settings:
        entries.append(F.struct(
            F.lit(name).alias("setting"), digest(name, 1).alias("a"), digest(name, 2).alias("b"),
            (F.col(name).cast("double") if name in numeric else F.lit(None).cast("double")).alias("number"),
            (F.lit(None).cast("string") if name in numeric else F.col(name).cast("string")).alias("label")))
    both = lambda k: reduce(lambda x, y: x.bitwiseXOR(y), [digest(name, k) for name in settings])
    e = run_directories(first).select("newrun_id", "field_dir").join(
        first.select("newrun_id", both(1).alias("all_a"), both(2).alias("all_b"), F.explode(F.array(*entries)).alias("s")), "newrun_id")
    e = e.select("newrun_id", "field_dir", "s.*", F.col("all_a").bitwiseXOR(F.col("s.a")).alias("rest_a"),
                 F.col("all_b").bitwiseXOR(F.col("s.b")).alias("rest_b"))
    group = ["setting", "rest_a", "rest_b"]
    own = F.struct("a", "b")
    groups = e.groupBy(*group).agg(F.min("newrun_id").alias("group_run"), F.min(own).alias("least"), F.max(own).alias("most")) \
        .filter("least <> most").select(*group, "group_run")
    cdr = results.select(F.col("run").alias("field_dir"), "cdr_t_ha")
    return e.join(groups, group).join(cdr, "field_dir", "left") \
        .select("setting", "newrun_id", "group_run", "number", "label", "cdr_t_ha")
