"""Times when an outlet got no orders although it usually sells then.

One outlet may hold a large part of all orders, so no step gathers an outlet: orders are compared within a day, and days
are linked through their totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEKS = (1, 2, 3, 4)  # earlier weeks that show what is usual
DAY = ["outlet_id", "day"]


def silences(orders: DataFrame, min_hours: float = 1.0) -> DataFrame:
    """(outlet_id, silent_from, silent_until, is_open): times of some length between an outlet's consecutive orders.

    The time from its last order to the latest order of all is open.
    """
    at = F.col("ordered_at")
    days = orders.groupBy(*DAY).agg(F.min(at).alias("first"))
    following = F.lead("first").over(Window.partitionBy("outlet_id").orderBy("day"))
    days = days.select(*DAY, following.alias("next_day"))
    latest = orders.agg(F.max(at).alias("latest"))
    gaps = orders.select(*DAY, at.alias("silent_from"), F.lead(at).over(Window.partitionBy(*DAY).orderBy(at)).alias("next"))
    long_enough = F.col("silent_until") >= F.col("silent_from") + F.make_dt_interval(secs=F.lit(min_hours * 3600))
    known = F.coalesce("next", "next_day")
    return (gaps.join(days, DAY).crossJoin(F.broadcast(latest))  # one row
            .select("outlet_id", "silent_from", F.coalesce(known, F.col("latest")).alias("silent_until"), known.isNull().alias("is_open"))
            .where(long_enough))


def usual_sales(orders: DataFrame, spans: DataFrame) -> DataFrame:
    """The spans with orders and sales, on average, of the same hours in the WEEKS before.

    Both ends of each earlier span are sorted in among the orders of their day; the running totals there, and those of the
    days before, tell how much lies between. Orders at the very ends don't count.
    """
    def end(column: str, week: int, sign: int) -> Column:
        return F.struct((F.col(column) - F.make_dt_interval(F.lit(7 * week))).alias("ordered_at"), F.lit(sign).alias("sign"))

    ends = [end(c, w, s) for w in WEEKS for c, s in (("silent_from", -1), ("silent_until", 1))]
    marks = spans.select("outlet_id", "silent_from", F.explode(F.array(*ends)).alias("end")).select(
        "outlet_id", "silent_from", "end.*", F.to_date("end.ordered_at").alias("day"), F.lit(0).alias("orders"), F.lit(0).cast("long").alias("value"))
    rows = marks.unionByName(orders.select(*DAY, "ordered_at", F.lit(0).alias("sign"), F.lit(1).alias("orders"), "value"), allowMissingColumns=True)
    # at the same instant, the end of a span comes before the orders, and its start after them
    in_day = Window.partitionBy(*DAY).orderBy("ordered_at", F.desc("sign")).rowsBetween(Window.unboundedPreceding, 0)
    before_day = Window.partitionBy("outlet_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*DAY).agg(F.sum("orders").alias("n"), F.sum("value").alias("v")).select(
        *DAY, F.coalesce(F.sum("n").over(before_day), F.lit(0)).alias("orders_before"),
        F.coalesce(F.sum("v").over(before_day), F.lit(0)).alias("value_before"))
    upto = rows.select(*DAY, "silent_from", "sign", F.sum("orders").over(in_day).alias("n"), F.sum("value").over(in_day).alias("v"))
    between = lambda own, before: F.sum(F.col("sign") * (F.col(own) + F.col(before))) / len(WEEKS)
    usual = upto.where("sign <> 0").join(totals, DAY).groupBy("outlet_id", "silent_from").agg(
        between("n", "orders_before").alias("expected_orders"), between("v", "value_before").alias("expected_sales"))
    return spans.join(usual, ["outlet_id", "silent_from"])


def order_silences(orders: DataFrame, min_hours: float = 1.0, min_orders: float = 10.0) -> DataFrame:
    """Silences of at least `min_hours` in which the outlet usually gets `min_orders` or more, with the sales it missed.

    `orders` has one row per order: outlet_id, ordered_at and value (null counts as 0).
    """
    orders = orders.select("outlet_id", "ordered_at", F.to_date("ordered_at").alias("day"), F.coalesce("value", F.lit(0)).cast("long").alias("value"))
    length = (F.col("silent_until") - F.col("silent_from")).cast("interval second").cast("decimal(20,6)")
    found = usual_sales(orders, silences(orders, min_hours)).where(F.col("expected_orders") >= min_orders)
    return found.select("outlet_id", "silent_from", "silent_until", "is_open", (length.cast("double") / 3600).alias("hours"),
                        "expected_orders", "expected_sales")
