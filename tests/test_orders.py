import pytest
from pyspark.sql import functions as F

from outletlens.sources import orders
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_order_queries_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches(orders.daily_order_rollup_job(spark, base), orders.DAILY_ORDER_ROLLUP_SQL, base,
                   ["outlet_id", "stat_date"])
    assert_matches(orders.fake_order_exclusion_job(spark, base), orders.FAKE_ORDER_EXCLUSION_SQL, base, ["order_id"])


def test_daily_orders_by_channel_matches_sql_and_sums_to_rollup(spark, sf_mid):
    by_channel = orders.daily_orders_by_channel_job(spark, sf_mid)
    assert_matches(by_channel, orders.DAILY_ORDERS_BY_CHANNEL_SQL, sf_mid, ["outlet_id", "stat_date", "platform"])
    summed = by_channel.groupBy("outlet_id", "stat_date").agg(F.sum("total_sales").alias("s"),
                                                              F.sum("orders_count").alias("n"))
    rollup = orders.daily_order_rollup_job(spark, sf_mid)
    diff = summed.join(rollup, ["outlet_id", "stat_date"], "full_outer").where(
        ~F.col("s").eqNullSafe(F.col("total_sales")) | ~F.col("n").eqNullSafe(F.col("orders_count")))
    assert diff.count() == 0


def test_fake_marking_edge_rows(spark):
    # made-up orders: a repeated row, a null outlet, refs with a blank, a leading zero and a repeat
    log = spark.createDataFrame(
        [(1, "2024-01-01 10:00:00", 7, "Grab", 100, 1, None), (1, "2024-01-01 10:00:00", 7, "Grab", 100, 1, None),
         (2, "2024-01-01 11:00:00", None, None, 50, 2, 90), (3, "2024-01-02 09:00:00", 7, "GrabFood", None, 1, None),
         (12, "2024-01-02 09:30:00", 7, " gojek", 10, None, None)],
        "order_id long, ordered_at string, outlet_id long, platform string, unit_price long, quantity int, amount long",
    ).withColumn("ordered_at", F.col("ordered_at").cast("timestamp_ntz"))
    refs = spark.createDataFrame([("3",), ("3",), (" 12",), ("012",), ("999",)], "order_ref string")
    marked = {r.order_id: r.is_fake for r in orders.mark_fake_orders(log, refs).collect()}
    assert marked == {1: False, 2: False, 3: True, 12: False}
    daily = {(r.outlet_id, str(r.stat_date)): (r.total_sales, r.orders_count, r.items)
             for r in orders.daily_order_rollup(log, refs).collect()}
    # order 1 counted once (value 100 × 1), order 3 is fake, order 12 has no value and no quantity
    assert daily == {(7, "2024-01-01"): (100, 1, 1), (7, "2024-01-02"): (0, 1, 0)}
    chans = {(r.platform, str(r.stat_date)) for r in orders.daily_orders_by_channel(log, refs).collect()}
    assert chans == {("grab", "2024-01-01"), ("gojek", "2024-01-02")}
