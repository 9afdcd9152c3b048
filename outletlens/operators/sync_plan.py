"""Incremental-sync planning: per (outlet, channel) watermarks and the 14-day request windows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens import DEFAULT_AS_OF

SOURCES = ("grab", "gojek")
CHUNK_DAYS = 14
FIRST_LOAD_DAYS = 90


def sync_watermarks(stat_store: DataFrame) -> DataFrame:
    return (stat_store.groupBy("outlet_name", "source")
            .agg(F.min("stat_date").alias("first_date"), F.max("stat_date").alias("last_date"),
                 F.count("*").alias("days"))
            .withColumn("next_start", F.date_add("last_date", 1))
            .select("outlet_name", "source", "first_date", "last_date", "days", "next_start"))


def sync_chunk_ranges(outlets: DataFrame, stat_store: DataFrame, as_of: str = DEFAULT_AS_OF,
                      chunk_days: int = CHUNK_DAYS, first_load_days: int = FIRST_LOAD_DAYS) -> DataFrame:
    """Windows of ``chunk_days`` from each active outlet-channel's next day up to the day before ``as_of``."""
    end = _dt.date.fromisoformat(as_of) - _dt.timedelta(days=1)
    spark = outlets.sparkSession
    sources = F.broadcast(spark.createDataFrame([(s,) for s in SOURCES], "source string"))
    roster = outlets.where(F.coalesce(F.col("is_active"), F.lit(True))).select("outlet_name").crossJoin(sources)
    marks = stat_store.groupBy("outlet_name", "source").agg(F.max("stat_date").alias("_last"))
    end_c = F.lit(end).cast("date")
    start = F.coalesce(F.date_add("_last", 1), F.date_sub(end_c, first_load_days))
    plan = (roster.join(marks, ["outlet_name", "source"], "left").withColumn("_start", start)
            .where(F.col("_start") <= end_c)
            .withColumn("_i", F.explode(F.sequence(F.lit(0), F.floor(F.datediff(end_c, "_start") / chunk_days).cast("int")))))
    cs = F.date_add("_start", F.col("_i") * chunk_days)
    return plan.select("outlet_name", "source", (F.col("_i") + 1).cast("int").alias("chunk_no"),
                       cs.alias("chunk_start"), F.least(F.date_add(cs, chunk_days - 1), end_c).alias("chunk_end"))


def sync_backfill_plan(outlets: DataFrame, stored_days: DataFrame, chunk_days: int = CHUNK_DAYS) -> DataFrame:
    """Request windows for the days that active outlets lack between stored ones.

    The watermark only looks forward, so these days would never be fetched again. ``stored_days`` has outlet_name,
    source and stat_date. Each run of missing days is cut into windows of ``chunk_days`` from its first day on.
    """
    active = outlets.where(F.coalesce(F.col("is_active"), F.lit(True))).select("outlet_name").distinct()
    days = (stored_days.where(F.col("source").isin(*SOURCES)).select("outlet_name", "source", "stat_date").distinct()
            .join(active, "outlet_name", "left_semi"))
    order = Window.partitionBy("outlet_name", "source").orderBy("stat_date")  # at most one row a day
    runs = days.select("outlet_name", "source", F.date_add("stat_date", 1).alias("_first"),
                       F.date_sub(F.lead("stat_date").over(order), 1).alias("_last")).where("_last >= _first")
    starts = F.sequence("_first", "_last", F.expr(f"interval {chunk_days} days"))
    windows = runs.select("outlet_name", "source", "_last", F.explode(starts).alias("window_start")).withColumn(
        "window_end", F.least(F.date_add("window_start", chunk_days - 1), F.col("_last")))
    number = F.row_number().over(Window.partitionBy("outlet_name", "source").orderBy("window_start"))
    return windows.select("outlet_name", "source", number.alias("window_no"), "window_start", "window_end",
                          (F.datediff("window_end", "window_start") + 1).alias("days"))
