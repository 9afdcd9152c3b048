import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from outletlens.sources.orders import daily_order_rollup_job
from outletlens.sources.tables import read_table
from outletlens.streaming.daily_facts_stream import run_daily_facts_stream


def test_stream_totals_within_lateness_bounds(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    orders = read_table(spark, sf_small, "order_log")
    # land the feed in arrival order as four files
    ranked = orders.withColumn("_q", F.ntile(4).over(Window.orderBy("recorded_at", "order_id")))
    for q in range(1, 5):
        ranked.where(F.col("_q") == q).drop("_q").coalesce(1).write.parquet(f"{landing}/part{q}")
    out = str(tmp_path / "out")
    got = run_daily_facts_stream(spark, f"{landing}/part*/*.parquet", read_table(spark, sf_small, "suspect_orders"), out)
    full = daily_order_rollup_job(spark, sf_small, start=None, end=None)
    j = full.join(got.select("outlet_id", "stat_date", F.col("total_sales").alias("s"),
                             F.col("orders_count").alias("n")), ["outlet_id", "stat_date"], "left")
    # every stream value is at most the full value; days without late rows are equal
    assert j.where("s > total_sales OR n > orders_count").count() == 0
    late = (orders.where(F.col("recorded_at") > F.col("ordered_at") + F.expr("interval 24 hours"))
            .select("outlet_id", F.to_date("ordered_at").alias("stat_date")).distinct())
    on_time = j.join(late, ["outlet_id", "stat_date"], "left_anti")
    assert on_time.where("s IS NULL OR s != total_sales OR n != orders_count").count() == 0
    # the daily table holds every closed day once; only the feed's last days are still open
    closed = spark.read.parquet(f"{out}/daily_facts")
    last = closed.agg(F.max("stat_date")).first()[0]
    assert closed.groupBy("outlet_id", "stat_date").count().where("count > 1").isEmpty()
    assert 0 < got.where(F.col("stat_date") > F.lit(last)).select("stat_date").distinct().count() <= 3
    # a restart over the same landing folder adds nothing
    again = run_daily_facts_stream(spark, f"{landing}/part*/*.parquet", read_table(spark, sf_small, "suspect_orders"), out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    assert spark.read.parquet(f"{out}/daily_facts").count() == closed.count()


def test_small_files_share_a_micro_batch(spark, sf_small, tmp_path):
    orders, fakes = read_table(spark, sf_small, "order_log"), read_table(spark, sf_small, "suspect_orders")
    orders.repartitionByRange(12, "recorded_at").write.parquet(str(tmp_path / "landing"))
    got = run_daily_facts_stream(spark, str(tmp_path / "landing"), fakes, str(tmp_path / "out"))
    batches = [name for name in os.listdir(tmp_path / "out/checkpoint/commits") if name.isdigit()]
    assert len(batches) <= 2  # the second only closes days
    full = daily_order_rollup_job(spark, sf_small, start=None, end=None)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, full.select(*got.columns).collect()))
