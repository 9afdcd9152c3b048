"""Headline KPI panel per outlet and for all outlets, and the period-over-period comparison."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens import DEFAULT_AS_OF, DEFAULT_END, DEFAULT_START
from outletlens.functions.scalars import div_or

KPI_METRICS = ("sales", "orders", "aov", "ads_spend", "ads_sales", "roas", "rating", "cancels", "mer")


def kpi_panel(facts: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row per outlet with rows in [start, end] plus one all-outlets row (outlet_name null).

    The facts are aggregated once per outlet; the all-outlets row is a global aggregate of those
    per-outlet partial sums, so it always exists (zeros for an empty period); both branches share the
    same shuffle, which Spark reuses instead of scanning twice.
    """
    d = facts.where(F.col("stat_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    g, j = F.col("grab_rating"), F.col("gojek_rating")
    day_rating = F.when((g > 0) & (j > 0), (g + j) / 2).when(g > 0, g).when(j > 0, j)
    sums = ["sales", "orders", "ads_spend", "ads_sales", "cancels"]
    per = d.groupBy("outlet_name").agg(
        F.sum("total_sales").alias("sales"), F.sum("total_orders").alias("orders"),
        F.sum("total_ads_spend").alias("ads_spend"), F.sum("total_ads_sales").alias("ads_sales"),
        F.sum("total_cancelled").alias("cancels"), F.sum(day_rating).alias("_rsum"),
        F.count(day_rating).alias("_rcnt"))
    everyone = per.agg(*[F.sum(c).alias(c) for c in sums], F.sum("_rsum").alias("_rsum"),
                       F.sum("_rcnt").alias("_rcnt")).withColumn("outlet_name", F.lit(None).cast("string"))
    both = per.unionByName(everyone)
    filled = both.select("outlet_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in sums],
                         F.coalesce(F.col("_rsum") / F.when(F.col("_rcnt") > 0, F.col("_rcnt")), F.lit(0.0)).alias("rating"))
    return filled.select("outlet_name", "sales", "orders", div_or("sales", "orders", 0.0).alias("aov"), "ads_spend",
                         "ads_sales", div_or("ads_sales", "ads_spend", 0.0).alias("roas"), "rating", "cancels",
                         div_or("sales", "ads_spend", 0.0).alias("mer"))


def preset_window(preset: str, as_of: str = DEFAULT_AS_OF) -> tuple[_dt.date, _dt.date]:
    """'last_7_days' = as_of − 7 .. as_of; 'this_month' = month start .. as_of; 'last_month' = previous month."""
    a = _dt.date.fromisoformat(as_of)
    if preset == "last_7_days":
        return a - _dt.timedelta(days=7), a
    if preset == "this_month":
        return a.replace(day=1), a
    if preset == "last_month":
        last_end = a.replace(day=1) - _dt.timedelta(days=1)
        return last_end.replace(day=1), last_end
    raise ValueError(f"unknown preset {preset!r}")


def previous_window(start: _dt.date, end: _dt.date) -> tuple[_dt.date, _dt.date]:
    n = (end - start).days + 1
    prev_end = start - _dt.timedelta(days=1)
    return prev_end - _dt.timedelta(days=n - 1), prev_end


def kpi_delta(facts: DataFrame, preset: str = "last_7_days", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each KPI in the preset window against the equally long window just before it."""
    s, e = preset_window(preset, as_of)
    ps, pe = previous_window(s, e)
    cur = kpi_panel(facts, s.isoformat(), e.isoformat())
    prev = kpi_panel(facts, ps.isoformat(), pe.isoformat())
    stack = "stack(9, " + ", ".join(f"'{m}', cast({m} as double)" for m in KPI_METRICS) + ") as (metric, value)"
    cur_l = cur.select("outlet_name", F.expr(stack)).withColumnRenamed("value", "current")
    prev_l = prev.select(F.col("outlet_name").alias("p_name"), F.expr(stack)).select(
        "p_name", F.col("metric").alias("p_metric"), F.col("value").alias("previous"))
    joined = cur_l.join(prev_l, F.col("outlet_name").eqNullSafe(F.col("p_name")) & (F.col("metric") == F.col("p_metric")),
                        "full_outer")
    name = F.when(F.col("metric").isNotNull(), F.col("outlet_name")).otherwise(F.col("p_name"))
    metric = F.coalesce(F.col("metric"), F.col("p_metric"))
    c = F.coalesce(F.col("current"), F.lit(0.0))
    p = F.coalesce(F.col("previous"), F.lit(0.0))
    return joined.select(name.alias("outlet_name"), metric.alias("metric"), c.alias("current"), p.alias("previous"),
                         F.when(p == 0, F.lit(0.0)).otherwise((c - p) / p * 100).alias("delta_pct"))
