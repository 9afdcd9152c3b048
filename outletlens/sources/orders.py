"""Point-of-sale orders: repeat collapse, fake-order marking and daily rollups.

Scale notes: the order log is the largest table and one outlet may hold a large share of it. Every
rollup groups by (outlet, day[, channel]) so a hot outlet is spread over its days, and partial
(map-side) aggregation shrinks the data before the shuffle. Repeats are collapsed on ``order_id``
(copies share it), which hashes on one long column; the fake list is joined on the same key, so the
anti join reuses that partitioning. The fake list is not assumed small: adaptive execution
broadcasts it only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens import DEFAULT_END, DEFAULT_START
from outletlens.functions.scalars import norm_platform

ORDER_COLUMNS = ["order_id", "ordered_at", "outlet_id", "platform", "unit_price", "quantity", "amount"]


def fake_ids(suspect_orders: DataFrame) -> DataFrame:
    """Suspect order refs that are the exact decimal text of an order id, as distinct ``fake_id`` longs.

    A ref with a blank, a sign or leading zeros is not the text of any id and never matches.
    """
    ref = F.col("order_ref")
    as_id = ref.try_cast("bigint")
    return (suspect_orders.select(as_id.alias("fake_id"), ref)
            .where(F.col("fake_id").isNotNull() & (F.col("fake_id").cast("string") == ref))
            .select("fake_id").distinct())


def ordered_day_between(start: str | None, end: str | None) -> Column:
    """Filter on ordered_at written as a timestamp range so Parquet can skip row groups."""
    cond = F.lit(True)
    if start:
        lo = _dt.date.fromisoformat(start).isoformat() + " 00:00:00"
        cond = cond & (F.col("ordered_at") >= F.lit(lo).cast("timestamp_ntz"))
    if end:
        hi = (_dt.date.fromisoformat(end) + _dt.timedelta(days=1)).isoformat() + " 00:00:00"
        cond = cond & (F.col("ordered_at") < F.lit(hi).cast("timestamp_ntz"))
    return cond


def distinct_orders(order_log: DataFrame, start: str | None = None, end: str | None = None,
                    drop_null_outlet: bool = True) -> DataFrame:
    """One row per order_id (exact repeats collapse), optionally only days in [start, end]."""
    df = order_log.select(*ORDER_COLUMNS)
    if drop_null_outlet:
        df = df.where(F.col("outlet_id").isNotNull())
    if start or end:
        df = df.where(ordered_day_between(start, end))
    return df.dropDuplicates(["order_id"])


def order_value() -> Column:
    """amount if present, else unit_price × quantity (null if either is null)."""
    return F.coalesce(F.col("amount"), F.col("unit_price") * F.col("quantity").cast("bigint"))


def mark_fake_orders(order_log: DataFrame, suspect_orders: DataFrame) -> DataFrame:
    """Every distinct order once, all columns kept (null outlet too), with ``is_fake``."""
    orders = distinct_orders(order_log, drop_null_outlet=False)
    fakes = fake_ids(suspect_orders).withColumn("is_fake", F.lit(True))
    return (orders.join(fakes, orders.order_id == fakes.fake_id, "left")
            .select("order_id", "ordered_at", "outlet_id", "platform", "amount", "quantity",
                    F.coalesce(F.col("is_fake"), F.lit(False)).alias("is_fake")))


def _kept_order_rows(order_log: DataFrame, suspect_orders: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Order rows with a known outlet in the period, fake ids removed, with ``stat_date`` (repeats not yet collapsed)."""
    df = order_log.select(*ORDER_COLUMNS).where(F.col("outlet_id").isNotNull())
    if start or end:
        df = df.where(ordered_day_between(start, end))
    fakes = fake_ids(suspect_orders)
    kept = df.join(fakes, df.order_id == fakes.fake_id, "left_anti")
    return kept.withColumn("stat_date", F.to_date("ordered_at"))


def kept_orders(order_log: DataFrame, suspect_orders: DataFrame) -> DataFrame:
    """Each kept order with a known outlet once: outlet_id, ordered_at, value."""
    kept = _kept_order_rows(order_log, suspect_orders, None, None)
    return (kept.groupBy("order_id").agg(*[F.max(c).alias(n) for n, c in (
        ("outlet_id", "outlet_id"), ("ordered_at", "ordered_at"), ("value", order_value()))]).drop("order_id"))


def _daily(kept: DataFrame, keys: list[str], with_items: bool) -> DataFrame:
    """Collapse repeats and aggregate per ``keys`` with a single shuffle of the order rows.

    Rows are hash-partitioned by (outlet_id, stat_date) once; that partitioning already clusters both the
    per-order collapse (keys + order_id: copies share every column) and the daily aggregate, so Spark adds
    no second exchange. A hot outlet is spread over its days.
    """
    per_order = (kept.repartition("outlet_id", "stat_date")
                 .groupBy(*keys, "order_id")
                 .agg(F.max(order_value()).alias("_value"), F.max("quantity").alias("_qty")))
    aggs = [F.coalesce(F.sum("_value"), F.lit(0)).cast("bigint").alias("total_sales"),
            F.count("order_id").alias("orders_count")]
    if with_items:
        aggs.append(F.coalesce(F.sum("_qty"), F.lit(0)).cast("bigint").alias("items"))
    return per_order.groupBy(*keys).agg(*aggs)


def daily_order_rollup(order_log: DataFrame, suspect_orders: DataFrame, start: str = DEFAULT_START,
                       end: str = DEFAULT_END) -> DataFrame:
    """Daily revenue, distinct orders and items per outlet from kept (non-fake) orders."""
    kept = _kept_order_rows(order_log, suspect_orders, start, end)
    return _daily(kept, ["outlet_id", "stat_date"], with_items=True)


def daily_orders_by_channel(order_log: DataFrame, suspect_orders: DataFrame, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    """Daily revenue and distinct orders per outlet and normalised ordering channel ('' = unknown)."""
    kept = _kept_order_rows(order_log, suspect_orders, start, end).withColumn("platform", norm_platform("platform"))
    return _daily(kept, ["outlet_id", "stat_date", "platform"], with_items=False)


# --- jobs over a table folder ---------------------------------------------------------------------

def daily_order_rollup_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    from outletlens.sources.tables import read_table
    return daily_order_rollup(read_table(spark, base_dir, "order_log"),
                              read_table(spark, base_dir, "suspect_orders"), start, end)


def daily_orders_by_channel_job(spark, base_dir: str, start: str = DEFAULT_START,
                                end: str = DEFAULT_END) -> DataFrame:
    from outletlens.sources.tables import read_table
    return daily_orders_by_channel(read_table(spark, base_dir, "order_log"),
                                   read_table(spark, base_dir, "suspect_orders"), start, end)


def fake_order_exclusion_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write kept and fake orders to two tables and return both, each order once, with ``is_fake``.

    The split is computed once and persisted to a staging table before the two writes, so the
    shuffle is not repeated and each write reads a cut lineage.
    """
    from outletlens.session import run_dir
    from outletlens.sources.tables import read_table
    out = out_dir or run_dir(spark, "fake_order_exclusion")
    marked = mark_fake_orders(read_table(spark, base_dir, "order_log"), read_table(spark, base_dir, "suspect_orders"))
    marked.write.mode("overwrite").parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    staged.where(~F.col("is_fake")).drop("is_fake").write.mode("overwrite").parquet(f"{out}/kept_orders")
    staged.where(F.col("is_fake")).drop("is_fake").write.mode("overwrite").parquet(f"{out}/fake_orders")
    kept = spark.read.parquet(f"{out}/kept_orders").withColumn("is_fake", F.lit(False))
    fake = spark.read.parquet(f"{out}/fake_orders").withColumn("is_fake", F.lit(True))
    return kept.unionByName(fake).select("order_id", "ordered_at", "outlet_id", "platform", "amount", "quantity",
                                         "is_fake")


# Reference SQL (DuckDB, default period) for the daily rollup; used as a test of the Spark plan.
DAILY_ORDER_ROLLUP_SQL = """
WITH o AS (SELECT DISTINCT order_id, ordered_at, outlet_id, platform, unit_price, quantity, amount FROM order_log)
SELECT outlet_id, CAST(ordered_at AS DATE) AS stat_date,
       CAST(COALESCE(SUM(COALESCE(amount, unit_price * quantity)), 0) AS BIGINT) AS total_sales,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS items
FROM o
WHERE outlet_id IS NOT NULL
  AND CAST(ordered_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
  AND CAST(order_id AS VARCHAR) NOT IN (SELECT order_ref FROM suspect_orders)
GROUP BY 1, 2
"""

DAILY_ORDERS_BY_CHANNEL_SQL = """
WITH o AS (SELECT DISTINCT order_id, ordered_at, outlet_id, platform, unit_price, quantity, amount FROM order_log),
k AS (
  SELECT *, COALESCE(CASE WHEN lower(trim(platform)) = 'grabfood' THEN 'grab' ELSE lower(trim(platform)) END, '') AS plat
  FROM o
  WHERE outlet_id IS NOT NULL
    AND CAST(ordered_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
    AND CAST(order_id AS VARCHAR) NOT IN (SELECT order_ref FROM suspect_orders))
SELECT outlet_id, CAST(ordered_at AS DATE) AS stat_date, plat AS platform,
       CAST(COALESCE(SUM(COALESCE(amount, unit_price * quantity)), 0) AS BIGINT) AS total_sales,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count
FROM k GROUP BY 1, 2, 3
"""

FAKE_ORDER_EXCLUSION_SQL = """
WITH o AS (SELECT DISTINCT order_id, ordered_at, outlet_id, platform, unit_price, quantity, amount FROM order_log)
SELECT order_id, ordered_at, outlet_id, platform, amount, quantity,
       CAST(order_id AS VARCHAR) IN (SELECT order_ref FROM suspect_orders) AS is_fake
FROM o
"""
