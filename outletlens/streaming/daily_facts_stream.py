"""Daily revenue and order counts per outlet maintained from the order feed as a stream.

The order log is read as a file stream with a declared schema (files in arrival order). Event time
is ``ordered_at`` with a one-day watermark: repeated order ids are dropped within the watermark,
fake orders are removed by a stream-static join with the fake-id list, and a one-day tumbling window
per outlet is kept as streaming state. A day leaves the state once no order of it can count any more: it is
then closed and appended to a daily table, which holds each day once. The checkpoint makes a stopped job
resume where it left off.

A micro-batch takes files up to a given size, not a given number: each one costs the same few seconds of planning and
state keeping, however small its files are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.session import read_if_exists, run_dir
from outletlens.sources.orders import daily_order_rollup, fake_ids, order_value
from outletlens.sources.tables import SCHEMAS, read_table, table_glob

LATENESS = "1 day"
BATCH_BYTES = 128 << 20  # of files; a batch's order ids stay in the state until the watermark has passed them
DAILY = "outlet_id long, stat_date date, total_sales long, orders_count long"


def daily_facts_stream(spark: SparkSession, order_source: str, fake_orders: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """The streaming aggregate: one row per outlet and day. Batches are bounded by size unless a number of files is given."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    orders = spark.readStream.schema(SCHEMAS["order_log"]).option(*limit).parquet(order_source)
    # Watermarks need TIMESTAMP: the wall-clock fields are read as UTC, so one-day windows (aligned to the
    # epoch) start at wall-clock midnight whatever the session time zone is.
    o = F.col("ordered_at")
    event_ts = F.make_timestamp(F.year(o), F.month(o), F.dayofmonth(o), F.hour(o), F.minute(o), F.second(o),
                                F.lit("UTC"))
    kept = (orders.where(F.col("outlet_id").isNotNull())
            .withColumn("event_ts", event_ts)
            .withWatermark("event_ts", LATENESS)
            .dropDuplicatesWithinWatermark(["order_id"]))
    fakes = fake_ids(fake_orders).withColumn("_fake", F.lit(True))
    kept = kept.join(fakes, kept.order_id == fakes.fake_id, "left").where(F.col("_fake").isNull())
    return (kept.groupBy(F.window("event_ts", "1 day").alias("w"), "outlet_id")
            .agg(F.coalesce(F.sum(order_value()), F.lit(0)).cast("bigint").alias("total_sales"),
                 F.count("order_id").alias("orders_count"), F.min(F.to_date("ordered_at")).alias("stat_date")))


def current_days(spark: SparkSession, daily_path: str, order_source: str, fake_orders: DataFrame) -> DataFrame:
    """Closed days from the daily table, and the days after them, still open, straight from the orders."""
    closed = read_if_exists(spark, daily_path, DAILY)
    if closed is None:
        closed = spark.createDataFrame([], DAILY)
    last = closed.agg(F.max("stat_date").alias("last")).first()["last"]
    orders = spark.read.schema(SCHEMAS["order_log"]).parquet(order_source)
    first_open = (last + dt.timedelta(days=1)).isoformat() if last else None
    return closed.unionByName(daily_order_rollup(orders, fake_orders, first_open, None).select(*closed.columns))


def run_daily_facts_stream(spark: SparkSession, order_source: str, fake_orders: DataFrame, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available (restartable through the checkpoint) and return all days so far.

    A day is appended to the daily table once, when its watermark has passed; the sink's own log keeps a repeated
    micro-batch from adding it again.
    """
    daily_path = f"{out_dir}/daily_facts"
    query = (daily_facts_stream(spark, order_source, fake_orders, max_files_per_trigger)
             .select("outlet_id", "stat_date", "total_sales", "orders_count")
             .writeStream.outputMode("append").format("parquet").option("path", daily_path)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_days(spark, daily_path, order_source, fake_orders)


def continuous_daily_facts_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "continuous_daily_facts")
    return run_daily_facts_stream(spark, table_glob(base_dir, "order_log"),
                                  read_table(spark, base_dir, "suspect_orders"), out)
