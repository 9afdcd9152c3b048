"""Legacy per-channel daily exports (grab_days, gojek_days): repeat collapse and the typed long table.

A grab outlet-day seen more than once keeps the latest ``created_at``; a gojek one keeps the largest
sales, then orders. Collapsing is a window over (outlet_id, stat_date): each key holds a handful of rows, so no partition
grows with an outlet's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.functions.scalars import clock_minutes, div, json_wait_minutes


def _keep_first(df: DataFrame, order: list) -> DataFrame:
    """Keep one row per (outlet_id, stat_date) by ``order``; remaining ties go to the more complete row
    (more non-null fields), then to the smaller values column by column, null being the smallest, so the pick never
    depends on file or partition order."""
    filled = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in df.columns)
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in ("outlet_id", "stat_date")]
    w = Window.partitionBy("outlet_id", "stat_date").orderBy(*order, filled.desc(), *rest)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _between(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    if start:
        df = df.where(F.col("stat_date") >= F.lit(start).cast("date"))
    if end:
        df = df.where(F.col("stat_date") <= F.lit(end).cast("date"))
    return df


def collapse_grab(grab_days: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One grab row per (outlet_id, stat_date): exact repeats once, else the latest created_at."""
    df = _between(grab_days, start, end)
    return _keep_first(df, [F.col("created_at").desc_nulls_last()])


def collapse_gojek(gojek_days: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """One gojek row per (outlet_id, stat_date): exact repeats once, else the largest sales, then orders."""
    df = _between(gojek_days, start, end)
    return _keep_first(df, [F.col("sales").desc_nulls_last(), F.col("orders").desc_nulls_last()])


NORMALISED_COLUMNS = ["outlet_id", "platform", "stat_date", "total_sales", "orders_count", "cancelled_orders",
                      "lost_orders", "ads_spend", "ads_sales", "roas", "impressions", "rating", "accepting_time",
                      "preparation_time", "delivery_time", "driver_waiting_minutes", "offline_minutes"]


def channel_stats_normalise(grab_days: DataFrame, gojek_days: DataFrame, start: str | None = None,
                            end: str | None = None) -> DataFrame:
    """Both channels stacked into one typed long table per (outlet_id, platform, stat_date)."""
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    g = collapse_grab(grab_days, start, end).select(
        "outlet_id", F.lit("grab").alias("platform"), "stat_date",
        F.col("sales").cast("bigint").alias("total_sales"), F.col("orders").cast("bigint").alias("orders_count"),
        F.col("cancelled_orders").cast("bigint").alias("cancelled_orders"), null_l.alias("lost_orders"),
        F.col("ads_spend").cast("bigint").alias("ads_spend"), F.col("ads_sales").cast("bigint").alias("ads_sales"),
        div("ads_sales", "ads_spend").alias("roas"), F.col("impressions").cast("bigint").alias("impressions"),
        F.col("rating").cast("double").alias("rating"), null_d.alias("accepting_time"),
        null_d.alias("preparation_time"), null_d.alias("delivery_time"),
        json_wait_minutes("driver_waiting_time").alias("driver_waiting_minutes"),
        F.col("offline_rate").cast("double").alias("offline_minutes"))
    j = collapse_gojek(gojek_days, start, end).select(
        "outlet_id", F.lit("gojek").alias("platform"), "stat_date",
        F.col("sales").cast("bigint").alias("total_sales"), F.col("orders").cast("bigint").alias("orders_count"),
        F.col("cancelled_orders").cast("bigint").alias("cancelled_orders"),
        F.col("lost_orders").cast("bigint").alias("lost_orders"),
        F.col("ads_spend").cast("bigint").alias("ads_spend"), F.col("ads_sales").cast("bigint").alias("ads_sales"),
        div("ads_sales", "ads_spend").alias("roas"), null_l.alias("impressions"),
        F.col("rating").cast("double").alias("rating"), clock_minutes("accepting_time").alias("accepting_time"),
        clock_minutes("preparation_time").alias("preparation_time"),
        clock_minutes("delivery_time").alias("delivery_time"),
        F.col("driver_waiting").cast("double").alias("driver_waiting_minutes"),
        clock_minutes("close_time").alias("offline_minutes"))
    return g.unionByName(j)
