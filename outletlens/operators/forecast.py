"""Forecasts of each outlet's daily sales for the days after a cutoff, from what was known at the cutoff.

A forecast is the outlet's recent level, raised or lowered for the weekday and for a holiday. How much of that helps
differs between markets, so the ways to forecast are first tried on the last days before the cutoff, with a profile that
ends before those days. The way that missed least there makes the forecast. Nothing after the cutoff is read, neither
for the profile nor for the choice.

Profiles are one row per outlet: its days are aggregated, and never gathered in one place.
"""

from __future__ import annotations

import datetime as _dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECENT_ROWS, LEAST_ROWS, RECENT_DAYS = 28, 28, 28
WEEKDAY_ROWS = 182          # half a year of days shows an outlet's week
WEEKDAY_PRIOR = 8           # so many average days are added to each weekday, which tempers chance
HOLIDAY_PRIOR = 50          # the same for a holiday, over all outlets
#: A way to forecast: level, and the shares of the weekday's and of the holiday's effect that are applied.
WAYS = tuple(product(("recent_mean", "recent_median"), (0.0, 0.5, 1.0), (0.0, 1.0)))


def outlet_profiles(daily: DataFrame, cutoff: str) -> DataFrame:
    """Per outlet with enough days up to the cutoff: recent_mean, recent_median, usual and by_weekday (seven factors)."""
    known = daily.where(F.col("stat_date") <= F.lit(cutoff).cast("date")).select("outlet_id", "stat_date", F.col("total_sales").cast("double").alias("x"))
    back = F.row_number().over(Window.partitionBy("outlet_id").orderBy(F.desc("stat_date")))
    known = known.withColumn("back", back).where(F.col("back") <= WEEKDAY_ROWS)
    recent = F.when(F.col("back") <= RECENT_ROWS, F.col("x"))
    on = [F.when(F.weekday("stat_date") == d, F.col("x")) for d in range(7)]
    sums = known.groupBy("outlet_id").agg(
        F.avg(recent).alias("recent_mean"), F.median(recent).alias("recent_median"), F.avg("x").alias("usual"),
        F.count("x").alias("rows"), F.max("stat_date").alias("last_day"),
        F.array(*[F.struct(F.coalesce(F.sum(x), F.lit(0.0)).alias("sum"), F.count(x).alias("n")) for x in on]).alias("weekdays"))
    usual = F.col("usual")
    factor = lambda d: F.when(usual > 0, (d["sum"] + WEEKDAY_PRIOR * usual) / ((d["n"] + WEEKDAY_PRIOR) * usual)).otherwise(F.lit(1.0))
    earliest = F.date_sub(F.lit(cutoff).cast("date"), RECENT_DAYS)
    return sums.where((F.col("rows") >= LEAST_ROWS) & (F.col("last_day") > earliest)).select(
        "outlet_id", "recent_mean", "recent_median", "usual", F.transform("weekdays", factor).alias("by_weekday"))


def holiday_factors(daily: DataFrame, profiles: DataFrame, holidays: DataFrame, cutoff: str) -> DataFrame:
    """(holiday_name, by_holiday): sales on a holiday up to the cutoff, as a share of the outlets' usual sales."""
    days = daily.where(F.col("stat_date") <= F.lit(cutoff).cast("date")).join(F.broadcast(holidays), "stat_date")
    share = F.col("total_sales") / F.col("usual")
    return days.join(profiles.where("usual > 0").select("outlet_id", "usual"), "outlet_id").groupBy("holiday_name").agg(
        ((F.sum(share) + HOLIDAY_PRIOR) / (F.count(share) + HOLIDAY_PRIOR)).alias("by_holiday"))


def _forecast(way: tuple[str, float, float]) -> Column:
    level, weekday, holiday = way
    return F.greatest(F.col(level) * (1 + weekday * (F.col("weekday_factor") - 1)) * (1 + holiday * (F.col("by_holiday") - 1)), F.lit(0.0))


def expected_days(daily: DataFrame, holidays: DataFrame, cutoff: str, horizon: int) -> DataFrame:
    """Each profiled outlet with each day of the horizon and what WAYS need to forecast it."""
    profiles = outlet_profiles(daily, cutoff)
    names = holidays.groupBy(F.col("date").alias("stat_date")).agg(F.min("holiday_name").alias("holiday_name"))  # one row a day
    factors = names.join(holiday_factors(daily, profiles, names, cutoff), "holiday_name").select("stat_date", "by_holiday")
    first = F.date_add(F.lit(cutoff).cast("date"), 1)
    days = profiles.withColumn("stat_date", F.explode(F.sequence(first, F.date_add(first, horizon - 1))))
    return (days.join(F.broadcast(factors), "stat_date", "left").withColumn("by_holiday", F.coalesce("by_holiday", F.lit(1.0)))
            .withColumn("weekday_factor", F.element_at("by_weekday", F.weekday("stat_date") + 1)))


def backtest(daily: DataFrame, holidays: DataFrame, cutoff: str, horizon: int) -> list[float]:
    """Sum of what each of WAYS missed over the `horizon` days up to the cutoff, with profiles from before them."""
    before = (_dt.date.fromisoformat(cutoff) - _dt.timedelta(days=horizon)).isoformat()
    known = daily.where(F.col("stat_date") <= F.lit(cutoff).cast("date")).select("outlet_id", "stat_date", "total_sales")
    days = expected_days(known, holidays, before, horizon).join(known, ["outlet_id", "stat_date"])
    missed = [F.coalesce(F.sum(F.abs(_forecast(way) - F.col("total_sales"))), F.lit(0.0)) for way in WAYS]
    return list(days.agg(*[m.alias(f"way_{i}") for i, m in enumerate(missed)]).first())


def sales_forecast(daily: DataFrame, holidays: DataFrame, cutoff: str, horizon: int = 30) -> DataFrame:
    """(outlet_id, stat_date, forecast, actual) for every day of the horizon and outlet with enough recent days.

    `daily` has outlet_id, stat_date and total_sales, one row per outlet and day with orders; `holidays` has date and
    holiday_name. `actual` is null where `daily` has no row.
    """
    missed = backtest(daily, holidays, cutoff, horizon)
    way = WAYS[min(range(len(WAYS)), key=lambda i: (round(missed[i], 3), i))]
    actual = daily.select("outlet_id", "stat_date", F.col("total_sales").alias("actual"))
    return (expected_days(daily, holidays, cutoff, horizon).join(actual, ["outlet_id", "stat_date"], "left")
            .select("outlet_id", "stat_date", _forecast(way).alias("forecast"), "actual"))
