"""Comparison of the legacy exports with the live stat store, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.functions.scalars import try_double, year_month


def legacy_store_reconcile(normalised: DataFrame, outlets: DataFrame, stat_store: DataFrame) -> DataFrame:
    """Days and sales per outlet name, channel and month on both sides, on the days both have and on those one lacks.

    `normalised` holds the legacy exports (see ``channel_stats_normalise``); rows of an outlet without a name have no
    counterpart in the store and are left out. Sales that are missing count as 0.
    """
    key = ["outlet_name", "source", "stat_date"]
    legacy = (normalised.join(outlets.select("outlet_id", "outlet_name").where("outlet_name IS NOT NULL"), "outlet_id")
              .groupBy("outlet_name", F.col("platform").alias("source"), "stat_date")
              .agg(F.coalesce(F.sum("total_sales"), F.lit(0)).alias("legacy")))
    sales = F.coalesce(F.col("sales_idr").cast("double"), try_double(F.get_json_object("payload", "$.sales")), F.lit(0.0)).cast("bigint")
    store = stat_store.groupBy(*key).agg(F.max(sales).alias("store"))  # copies of a row count once
    both = legacy.join(store, key, "full_outer")
    here, there = F.col("legacy").isNotNull(), F.col("store").isNotNull()

    def total(side: str, when) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(side))), F.lit(0)).cast("bigint")

    months = both.groupBy("outlet_name", "source", year_month("stat_date").alias("month")).agg(
        F.count("legacy").alias("legacy_days"), F.count("store").alias("store_days"), F.count(F.when(here & there, 1)).alias("common_days"),
        total("legacy", there).alias("legacy_sales"), total("store", here).alias("store_sales"),
        total("legacy", ~there).alias("legacy_only_sales"), total("store", ~here).alias("store_only_sales"))
    change = (F.col("store_sales") - F.col("legacy_sales")) / F.when(F.col("legacy_sales") != 0, F.col("legacy_sales")) * 100
    return months.select("outlet_name", "source", "month", "legacy_days", "store_days", "common_days", "legacy_sales", "store_sales",
                         change.alias("diff_pct"), "legacy_only_sales", "store_only_sales")
