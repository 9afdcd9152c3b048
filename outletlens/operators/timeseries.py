"""Daily series helpers: calendar days and forward fill without a global (single-partition) window.

A forward fill spreads every observation over the days up to the next one. The next one is looked up within
the calendar year, and for a year's last observation in a table of the first observation of each year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_range(spark, start, end, name: str = "date") -> DataFrame:
    """One row per calendar day in [start, end] (Column or ISO text bounds)."""
    s = F.lit(start).cast("date") if isinstance(start, str) else start
    e = F.lit(end).cast("date") if isinstance(end, str) else end
    return spark.range(1).select(F.explode(F.sequence(s, e, F.expr("interval 1 day"))).alias(name))


def forward_fill_daily(obs: DataFrame, date_col: str = "date", value_col: str = "value") -> DataFrame:
    """Every day from the first to the last observed date with the latest observed value at or before it.

    ``obs`` holds at most one row per date. Output: date_col, value_col, ``observed``.
    """
    o = obs.select(F.col(date_col).alias("_d"), F.col(value_col).alias("_v"), F.year(date_col).alias("_y"))
    years = o.groupBy("_y").agg(F.min("_d").alias("_first"))
    later = years.select("_y", F.lead("_first").over(Window.orderBy("_y")).alias("_next_year"))  # one row per year
    in_year = F.lead("_d").over(Window.partitionBy("_y").orderBy("_d"))
    stretches = o.withColumn("_next", in_year).join(F.broadcast(later), "_y").withColumn(
        "_last", F.coalesce(F.date_sub(F.coalesce("_next", "_next_year"), 1), F.col("_d")))
    return (stretches.select("_d", "_v", F.explode(F.sequence("_d", "_last", F.expr("interval 1 day"))).alias("_day"))
            .select(F.col("_day").alias(date_col), F.col("_v").alias(value_col), (F.col("_day") == F.col("_d")).alias("observed")))
