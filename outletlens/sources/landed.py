"""Landed channel API responses (one row per fetched chunk) flattened into day records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions.scalars import clock_minutes, iso_date

METRICS = ("sales", "orders", "ads_spend", "ads_sales", "cancelled_orders", "lost_orders", "rating",
           "preparation_time", "accepting_time", "delivery_time", "offline_rate")


def landed_records(sync_batches: DataFrame) -> DataFrame:
    """Every record of every batch with its header and ``day`` (null when the record is undated)."""
    rec = sync_batches.select("batch_id", "fetched_at", "outlet_name", "source",
                              F.explode_outer("data").alias("r")).where(F.col("r").isNotNull())
    day = iso_date(F.coalesce(F.col("r.stat_date"), F.col("r.date")))
    return rec.select("batch_id", "fetched_at", "outlet_name", "source", day.alias("day"),
                      *[F.col(f"r.{m}").alias(m) for m in METRICS])


def skipped_counts(records: DataFrame) -> DataFrame:
    """Undated records per batch (they are skipped by every loader)."""
    return records.groupBy("batch_id").agg(F.count(F.when(F.col("day").isNull(), 1)).alias("skipped"))


def payload_flatten(sync_batches: DataFrame) -> DataFrame:
    """One typed row per dated record, header fields carried over; repeats across batches stay."""
    r = landed_records(sync_batches).where(F.col("day").isNotNull())

    def z(c, t="bigint"):
        return F.coalesce(F.col(c).cast(t), F.lit(0).cast(t))

    return r.select(
        "batch_id", "fetched_at", "outlet_name", "source", F.col("day").alias("stat_date"), z("sales").alias("sales"),
        z("orders").alias("orders"), z("ads_spend").alias("ads_spend"), z("ads_sales").alias("ads_sales"),
        z("cancelled_orders").alias("cancelled_orders"), z("lost_orders").alias("lost_orders"),
        z("rating", "double").alias("rating"), z("offline_rate", "double").alias("offline_rate"),
        clock_minutes("preparation_time", keep_seconds=False).alias("prep_time_min"),
        clock_minutes("accepting_time", keep_seconds=False).alias("confirm_time_min"),
        clock_minutes("delivery_time", keep_seconds=False).alias("delivery_time_min"))
