"""Typed analysis tables loaded by key into versioned tables under an output folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.operators.upsert import assert_unique, insert_ignore, upsert
from outletlens.plans.versioned import VersionedTable
from outletlens.session import run_dir
from outletlens.sources.calendars import holiday_calendar
from outletlens.sources.legacy import channel_stats_normalise
from outletlens.sources.orders import daily_orders_by_channel
from outletlens.sources.roster import outlet_roster_load
from outletlens.sources.tables import read_table


def outlet_roster_load_job(spark, base_dir: str) -> DataFrame:
    return outlet_roster_load(read_table(spark, base_dir, "outlets"))


def _load(spark, root: str, name: str, source: DataFrame, keys: list[str], keep_existing: bool = False) -> DataFrame:
    assert_unique(source, keys, name)
    table = VersionedTable(spark, f"{root}/{name}")
    merged = (insert_ignore if keep_existing else upsert)(table.read(), source, keys)
    table.write(merged, note=f"load {name}")
    return table.read()


def typed_table_load_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert outlets, sales, operations, marketing, weather and holidays; return the sales table."""
    root = out_dir or run_dir(spark, "typed_tables")
    norm = channel_stats_normalise(read_table(spark, base_dir, "grab_days"), read_table(spark, base_dir, "gojek_days"))
    _load(spark, root, "outlets", outlet_roster_load(read_table(spark, base_dir, "outlets")), ["outlet_id"])
    sales = _load(spark, root, "sales",
                  daily_orders_by_channel(read_table(spark, base_dir, "order_log"),
                                          read_table(spark, base_dir, "suspect_orders")),
                  ["outlet_id", "stat_date", "platform"])
    _load(spark, root, "operations",
          norm.select("outlet_id", "stat_date", "platform", "accepting_time", "preparation_time", "delivery_time",
                      "rating", "cancelled_orders", "lost_orders"), ["outlet_id", "stat_date", "platform"])
    _load(spark, root, "marketing",
          norm.select("outlet_id", "stat_date", "platform", "ads_spend", "ads_sales", "roas", "impressions"),
          ["outlet_id", "stat_date", "platform"])
    weather = (read_table(spark, base_dir, "weather_days").dropDuplicates(["outlet_id", "weather_date"])
               .select("outlet_id", "weather_date", "temp", "rain", "wind", "humidity"))
    _load(spark, root, "weather", weather, ["outlet_id", "weather_date"])
    hol = holiday_calendar(read_table(spark, base_dir, "holiday_sources"))
    # one row per (date, holiday_name): the smallest region's row
    hol = (hol.groupBy("date", "holiday_name")
           .agg(F.min_by(F.struct("region", "holiday_type", "is_major_holiday"), F.col("region")).alias("h"))
           .select("date", "holiday_name", "h.region", "h.holiday_type", "h.is_major_holiday"))
    _load(spark, root, "holidays", hol, ["date", "holiday_name"], keep_existing=True)
    return sales.select("outlet_id", "stat_date", "platform", "total_sales", "orders_count")
