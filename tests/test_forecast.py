"""Forecasts use nothing from after the cutoff, cover the whole horizon and beat the recent mean where weeks have a shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from outletlens.operators.forecast import sales_forecast
from outletlens.plans.anomaly_jobs import daily_rows, sales_forecast_job
from outletlens.sources.calendars import holiday_calendar
from outletlens.sources.tables import read_table

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def daily(spark):
    # made-up sales: weekends sell double, 17 August nothing but a tenth; outlet 3 has closed, outlet 4 is new
    rows, start = [], dt.date(2023, 1, 1)
    for i in range(1000):
        day = start + i * DAY
        sales = (200 if day.weekday() >= 5 else 100) * (0.1 if (day.month, day.day) == (8, 17) else 1)
        rows += [(1, day, int(sales * 10)), (2, day, int(sales))] + [(3, day, 50)] * (i < 800) + [(4, day, 70)] * (i > 940)
    return spark.createDataFrame(rows, "outlet_id long, stat_date date, total_sales long")


@pytest.fixture(scope="module")
def holidays(spark):
    return spark.createDataFrame([(dt.date(y, 8, 17), "Independence") for y in (2023, 2024, 2025)], "date date, holiday_name string")


def test_weekdays_and_holidays_shape_the_forecast(daily, holidays):
    rows = {(r.outlet_id, r.stat_date): r for r in sales_forecast(daily, holidays, "2025-07-31", 20).collect()}
    assert {o for o, _ in rows} == {1, 2} and len(rows) == 40
    assert min(d for _, d in rows) == dt.date(2025, 8, 1)
    missed = sum(abs(r.forecast - r.actual) for r in rows.values())
    plain = sum(abs(r.actual - {1: 1286, 2: 128.6}[r.outlet_id]) for r in rows.values())  # the mean of a week
    assert missed < 0.4 * plain
    assert rows[1, dt.date(2025, 8, 2)].forecast > 1.7 * rows[1, dt.date(2025, 8, 4)].forecast


def test_later_days_change_no_forecast(daily, holidays):
    forecasts = lambda rows: sorted(tuple(r)[:3] for r in sales_forecast(rows, holidays, "2025-07-31").collect())
    changed = daily.where("stat_date <= '2025-07-31' OR outlet_id = 2").withColumn(
        "total_sales", F.when(F.col("stat_date") > "2025-07-31", 10 ** 6).otherwise(F.col("total_sales")))
    assert forecasts(changed) == forecasts(daily)


def test_forecast_is_no_worse_than_the_recent_mean(spark, sf_mid):
    rows = sales_forecast_job(spark, sf_mid).toPandas()
    known = daily_rows(spark, sf_mid, None, "2025-05-31").select("outlet_id", "stat_date", "total_sales").toPandas()
    mean = known.sort_values("stat_date").groupby("outlet_id").tail(28).groupby("outlet_id")["total_sales"].mean()
    assert rows.forecast.notna().all() and (rows.forecast >= 0).all() and (rows.groupby("outlet_id").size() == 30).all()
    sold = rows[rows.actual.notna()]
    assert (sold.forecast - sold.actual).abs().sum() <= 1.1 * (sold.outlet_id.map(mean) - sold.actual).abs().sum()
    assert holiday_calendar(read_table(spark, sf_mid, "holiday_sources")).count() > 0
