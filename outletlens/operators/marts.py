"""Daily marts over the stat store: the long metrics mart, the pivoted facts mart and the
model-ready daily dataset with weather, holiday flag, weekday, lags and 7-row means.

Scale notes: the roster join is an equi-join on the exact outlet name (adaptive execution broadcasts
the roster while it is small, else it is a sort-merge join). The facts mart groups by
(outlet_name, stat_date) – at most two rows per key. All lag and rolling columns share one window
specification, so Spark sorts each outlet's rows once for all of them; an outlet holds at most one
row per calendar day, so no window partition grows with order volume.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens.functions.scalars import digits_clock_minutes, try_double

# Fixed month-day holiday list used by the live mart ('MM-dd').
MART_HOLIDAY_MONTH_DAYS = ("04-01", "06-07", "07-07", "09-15", "03-31", "05-29", "06-08", "09-25", "10-05",
                           "08-17", "06-01", "04-21", "01-01", "02-14", "05-01", "12-25")


def active_store(stat_store: DataFrame, outlets: DataFrame) -> DataFrame:
    """Stat rows joined to the roster by exact name; inactive outlets dropped, unmapped names kept."""
    roster = outlets.select(F.col("outlet_name").alias("_name"), "outlet_id", "is_active")
    joined = stat_store.join(roster, stat_store.outlet_name == roster._name, "left").drop("_name")
    return joined.where(F.coalesce(F.col("is_active"), F.lit(True))).drop("is_active")


def _payload_number(key: str):
    return try_double(F.get_json_object("payload", f"$.{key}"))


def daily_metrics_mart(stat_store: DataFrame, outlets: DataFrame) -> DataFrame:
    """Long mart: each metric from its column, else the payload field, else 0."""
    s = active_store(stat_store, outlets)

    def fill(col, key, typ):
        return F.coalesce(F.col(col).cast("double"), _payload_number(key), F.lit(0.0)).cast(typ)

    def times(col, key):
        return F.coalesce(F.col(col).cast("double"), digits_clock_minutes(F.get_json_object("payload", f"$.{key}")))

    return s.select(
        "outlet_id", "outlet_name", "source", "stat_date",
        fill("sales_idr", "sales", "bigint").alias("sales"), fill("orders_total", "orders", "int").alias("orders"),
        fill("ads_spend_idr", "ads_spend", "bigint").alias("ads_spend"),
        fill("ads_sales_idr", "ads_sales", "bigint").alias("ads_sales"),
        fill("cancelled_orders", "cancelled_orders", "int").alias("cancelled_orders"),
        fill("lost_orders", "lost_orders", "int").alias("lost_orders"),
        fill("rating_avg", "rating", "double").alias("rating"),
        times("prep_time_min", "preparation_time").alias("preparation_time_min"),
        times("delivery_time_min", "delivery_time").alias("delivery_time_min"),
        F.coalesce(F.col("offline_time_min").cast("double"), _payload_number("offline_rate"), F.lit(0.0))
        .alias("offline_min"))


def daily_facts_mart(stat_store: DataFrame, outlets: DataFrame) -> DataFrame:
    """One row per (outlet_name, stat_date) with both channels pivoted into columns."""
    s = active_store(stat_store, outlets)
    is_g = F.col("source") == "grab"
    is_j = F.col("source") == "gojek"

    def ch_sum(col, cond):
        has = F.count(F.when(cond, 1)) > 0
        return F.when(has, F.sum(F.when(cond, F.col(col)))).otherwise(F.lit(0)).cast("bigint")

    def pos_mean(col, cond):
        return F.avg(F.when(cond & (F.col(col) > 0), F.col(col).cast("double")))

    aggs = [F.max("outlet_id").alias("outlet_id")]
    for out, col in [("sales", "sales_idr"), ("orders", "orders_total"), ("ads_spend", "ads_spend_idr"),
                     ("ads_sales", "ads_sales_idr"), ("cancelled", "cancelled_orders")]:
        aggs += [ch_sum(col, is_g).alias(f"grab_{out}"), ch_sum(col, is_j).alias(f"gojek_{out}"),
                 F.sum(col).cast("bigint").alias(f"total_{out}")]
    aggs += [ch_sum("lost_orders", is_j).alias("gojek_lost"),
             pos_mean("rating_avg", is_g).alias("grab_rating"), pos_mean("rating_avg", is_j).alias("gojek_rating"),
             pos_mean("prep_time_min", is_j).alias("gojek_prep_time"),
             pos_mean("confirm_time_min", is_j).alias("gojek_confirm_time"),
             pos_mean("delivery_time_min", is_j).alias("gojek_delivery_time"),
             F.coalesce(F.sum(F.when(is_g, F.col("offline_time_min").cast("double"))), F.lit(0.0)).alias("grab_offline_min"),
             F.count("*").alias("sources_count"), F.max("updated_at").alias("last_updated")]
    m = s.groupBy("outlet_name", "stat_date").agg(*aggs)
    return m.select("outlet_id", "outlet_name", "stat_date", "grab_sales", "gojek_sales", "total_sales", "grab_orders",
                    "gojek_orders", "total_orders", "grab_ads_spend", "gojek_ads_spend", "total_ads_spend",
                    "grab_ads_sales", "gojek_ads_sales", "total_ads_sales", "grab_cancelled", "gojek_cancelled",
                    "total_cancelled", "gojek_lost", "grab_rating", "gojek_rating", "gojek_prep_time",
                    "gojek_confirm_time", "gojek_delivery_time", "grab_offline_min", "sources_count", "last_updated")


def mart_dataset(facts: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Model-ready daily rows of the live mart: weather, month-day holiday flag, weekday, lags, 7-row means."""
    weather = weather_days.select(F.col("outlet_id").alias("_wid"), F.col("weather_date").alias("_wdate"),
                                  "temp", "rain", "wind", "humidity")
    d = facts.select("outlet_id", "outlet_name", "stat_date", "total_sales", "total_orders")
    d = d.join(weather, (d.outlet_id == weather._wid) & (d.stat_date == weather._wdate), "left").drop("_wid", "_wdate")
    w = Window.partitionBy("outlet_name").orderBy("stat_date")
    roll = w.rowsBetween(-6, 0)
    return d.select(
        "outlet_id", "outlet_name", "stat_date", "total_sales", "total_orders", "temp", "rain", "wind", "humidity",
        F.when(F.date_format("stat_date", "MM-dd").isin(*MART_HOLIDAY_MONTH_DAYS), 1).otherwise(0).alias("is_holiday"),
        (F.dayofweek("stat_date") - 1).alias("day_of_week"),
        F.when(F.dayofweek("stat_date").isin(1, 7), 1).otherwise(0).alias("is_weekend"),
        *[F.lag("total_sales", n).over(w).alias(f"total_sales_lag_{n}") for n in (1, 3, 7)],
        *[F.lag("total_orders", n).over(w).alias(f"orders_lag_{n}") for n in (1, 3, 7)],
        F.avg("total_sales").over(roll).alias("total_sales_rolling_7d"),
        F.avg("total_orders").over(roll).alias("orders_rolling_7d"))


#: Rows that the lags and means of a dataset row look back on.
LOOK_BACK = 7


def in_months(months: list[str], date_col: str = "stat_date") -> Column:
    """Whether the day lies in one of the months ('yyyy-MM'), as ranges that skip files and row groups."""
    first = [F.to_date(F.lit(f"{month}-01")) for month in months]
    return reduce(Column.__or__, [F.col(date_col).between(day, F.last_day(day)) for day in first], F.lit(False))


def dependent_months(facts: DataFrame, months: list[str]) -> DataFrame:
    """(ym) of the changed months and of those with dataset rows that look back on them."""
    later = facts.where(F.col("stat_date") >= F.to_date(F.lit(f"{min(months)}-01"))).select("outlet_name", "stat_date")
    look_back = Window.partitionBy("outlet_name").orderBy("stat_date").rowsBetween(-LOOK_BACK, 0)
    touched = later.withColumn("touched", F.max(in_months(months)).over(look_back)).where("touched")
    return touched.select(F.date_format("stat_date", "yyyy-MM").alias("ym")).distinct()
