"""How much of an outlet's bad day the whole market shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens.operators.anomaly import CRITICAL_SHARE, MIN_DAYS

#: Approximate quantiles are off by at most one rank in so many.
ACCURACY = 10_000


def sales_index(daily: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Each outlet-day's sales as a share of the outlet's median, for outlets with enough days and sales."""
    own, sales = Window.partitionBy("outlet_id"), F.col("total_sales").cast("double")
    rows = daily.select("outlet_id", "stat_date", "total_sales", F.median(sales).over(own).alias("median_sales"),
                        F.count(F.lit(1)).over(own).alias("days"))
    return rows.where((F.col("days") >= min_days) & (F.col("median_sales") > 0)).withColumn("index", sales / F.col("median_sales"))


def middle_values(rows: DataFrame) -> DataFrame:
    """(stat_date, n, low, mid, high): a day's number of rows and its index values of rank n // 2, the next and the one after.

    On days with many outlets, two approximate quantiles enclose the middle. Only the values between them are ranked, and
    all that lie below count as one, so no task holds a whole day of a large market.
    """
    around = rows.groupBy("stat_date").agg(
        F.percentile_approx("index", [0.5 - 4 / ACCURACY, 0.5 + 4 / ACCURACY], ACCURACY).alias("around"),
        F.count(F.lit(1)).alias("n"))
    few, index = F.col("n") <= ACCURACY, F.col("index")
    lower = rows.select("stat_date", "index").join(F.broadcast(around), "stat_date")  # a row per calendar day
    counts = lower.where(few | (index <= F.col("around")[1])).groupBy(
        "stat_date", "n", F.when(few | (index >= F.col("around")[0]), index).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy("stat_date").orderBy(F.asc_nulls_first("value")))
    counts = counts.withColumn("upto", upto)
    at = lambda back: F.min(F.when(F.col("upto") >= F.floor(F.col("n") / 2) + back, F.col("value")))
    return counts.groupBy("stat_date", "n").agg(at(0).alias("low"), at(1).alias("mid"), at(2).alias("high"))


def median_of_others() -> Column:
    """The median of a day's index values without the row's own, from the middle values of all.

    Taking a value out moves those above it one rank down; that is all the row's own value changes.
    """
    index, low, mid, high = map(F.col, ("index", "low", "mid", "high"))
    first = F.when(index > low, low).otherwise(mid)
    second = F.when(index > mid, mid).otherwise(high)
    return F.when(F.col("n") > 1, F.when(F.col("n") % 2 == 0, first).otherwise((first + second) / 2))


def critical_day_market_split(rows: DataFrame, share: float = CRITICAL_SHARE) -> DataFrame:
    """Each critical day's loss, parted into what the other outlets lost alike that day and the outlet's own loss.

    `rows` come from `sales_index`. Without any other outlet on that day, the parts are null.
    """
    critical = rows.where(F.col("total_sales") <= F.lit(share) * F.col("median_sales"))
    split = critical.join(F.broadcast(middle_values(rows)), "stat_date").select(  # a row per calendar day
        "outlet_id", "stat_date", "median_sales", (F.col("median_sales") - F.col("total_sales")).alias("loss"),
        (F.col("n") - 1).alias("peers"), median_of_others().alias("market_index"))
    shared = F.least(F.greatest((1 - F.col("market_index")) * F.col("median_sales"), F.lit(0.0)), F.col("loss"))
    split = split.withColumn("market_loss", F.when(F.col("market_index").isNotNull(), shared))
    split = split.withColumn("own_loss", F.col("loss") - F.col("market_loss"))
    scope = F.when(F.col("market_loss") > F.col("own_loss"), "market").when(F.col("own_loss").isNotNull(), "own")
    return split.select("outlet_id", "stat_date", "loss", "peers", "market_index", "market_loss", "own_loss", scope.alias("scope"))
