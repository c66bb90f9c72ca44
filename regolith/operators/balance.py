"""Mass balance of flux lines: whether what enters a soil column leaves it or stays, and what a missing cell must have been.

The terms of a line add up to its residual ``res``: transport, sources (outward
positive) and the change in storage cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regolith.operators.series import SERIES
from regolith.sources import flux

RESIDUAL = "res"
#: An imbalance beyond this share of the line's largest term is more than rounding.
TOLERANCE = 1e-6


def _signed(name: Column, value: Column) -> Column:
    return F.when(name == RESIDUAL, -value).otherwise(value)


def _entries(pick) -> Column:
    return F.transform(F.map_entries("terms"), lambda e: pick(e["key"], e["value"]))


def _sum(values: Column) -> Column:
    """Sum of the values that are not NULL."""
    return F.aggregate(values, F.lit(0.0), lambda done, v: done + F.coalesce(v, F.lit(0.0)))


def _balanced_lines(flux_rows: DataFrame) -> DataFrame:
    """Distinct lines with ``left_over``, the signed sum of their known terms, and ``n_missing``, the number of the others."""
    # a repeated header name is no term of its own
    lines = flux.distinct_lines(flux.lines(flux_rows)).withColumn("terms", F.map_filter("terms", lambda k, v: ~k.contains("#"))) \
        .filter(F.size("terms") > 0)
    return lines.select(*SERIES, "row_no", "time", "terms", _sum(_entries(_signed)).alias("left_over"),
                        F.size(F.filter(F.map_values("terms"), lambda v: v.isNull())).alias("n_missing"),
                        F.array_max(_entries(lambda k, v: F.abs(v))).alias("largest"))


def flux_balance(flux_rows: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per series, how many lines balance, how many have missing cells, and where the balance is worst.

    ``n_off`` counts complete lines whose terms do not cancel out within
    ``tolerance`` of the largest one; ``worst`` is the greatest such share and
    ``worst_time`` its first time.  ``n_single`` lines miss one cell, which the
    balance gives (:func:`missing_terms`), ``n_several`` more than one.
    """
    lines = _balanced_lines(flux_rows)
    share = F.when(F.col("n_missing") == 0, F.when(F.col("largest") > 0, F.abs("left_over") / F.col("largest")).otherwise(0.0))
    g = lines.withColumn("share", share).groupBy(*SERIES).agg(
        F.count("*").alias("n_lines"), F.count_if(F.col("share") > tolerance).alias("n_off"),
        F.count_if(F.col("n_missing") == 1).alias("n_single"), F.count_if(F.col("n_missing") > 1).alias("n_several"),
        F.max(F.when(F.col("share") > tolerance, F.struct("share", (-F.col("time")).alias("before")))).alias("worst"))
    return g.select(*SERIES, "n_lines", "n_off", "n_single", "n_several", F.col("worst.share").alias("worst"),
                    (-F.col("worst.before")).alias("worst_time"))


def missing_terms(flux_rows: DataFrame) -> DataFrame:
    """The value of each cell that could not be read, where it is the only one of its line: what balances the others."""
    gap = F.filter(F.map_entries("terms"), lambda e: e["value"].isNull())[0]["key"]
    return _balanced_lines(flux_rows).filter("n_missing = 1").withColumn("term", gap) \
        .select(*SERIES, "row_no", "time", "term", (-_signed(F.col("term"), F.col("left_over"))).alias("value"))
