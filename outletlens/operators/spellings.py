"""Outlets that the synced store holds under several spellings of one name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["sales_idr", "orders_total", "ads_spend_idr", "ads_sales_idr", "cancelled_orders", "rating_avg"]


def plain_name(name: str) -> Column:
    """A name in lower case with single blanks only; a no-break blank counts as a blank."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def outlet_name_merge(store: DataFrame, landed: DataFrame, outlets: DataFrame) -> DataFrame:
    """One row per outlet, channel and day of the store, whatever spellings of the outlet's name it holds.

    `landed` has the store's key with landed_at and batch_id for all days that have landed. Where several spellings hold a
    day, the whole row that landed last wins; without any such row, the one updated last. The outlet goes by its name in
    the roster or, if it isn't there, by the smallest spelling.
    """
    key = ["outlet_name", "source", "stat_date"]
    rows = store.select(*key, *METRICS, "updated_at").join(landed.select(*key, "landed_at", "batch_id"), key, "left")
    rows = rows.withColumnRenamed("outlet_name", "spelling").withColumn("plain", plain_name("spelling"))
    day = Window.partitionBy("plain", "source", "stat_date")
    stored_at = F.when(F.col("landed_at").isNull(), F.col("updated_at"))
    best_first = day.orderBy(F.desc_nulls_last("landed_at"), F.desc("batch_id"), F.desc_nulls_last(stored_at), "spelling")
    rows = rows.withColumns({"place": F.row_number().over(best_first), "spellings": F.count(F.lit(1)).over(day).cast("int")})
    roster = outlets.groupBy(plain_name("outlet_name").alias("plain")).agg(
        F.min(F.struct("outlet_id", "outlet_name"))["outlet_name"].alias("known"))
    names = rows.groupBy("plain").agg(F.min("spelling").alias("smallest")).join(roster, "plain", "left").select(
        "plain", F.coalesce("known", "smallest").alias("outlet_name"))
    return rows.where("place = 1").join(names, "plain").select(*key, *METRICS, "spelling", "spellings")
