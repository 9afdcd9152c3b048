"""Anomaly, critical-day and effect jobs over the daily order rollup and its context columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens import DEFAULT_CUTOFF, DEFAULT_END, DEFAULT_START
from outletlens.operators import anomaly, market
from outletlens.operators.forecast import sales_forecast
from outletlens.operators.silences import order_silences
from outletlens.plans.tables_io import written
from outletlens.sources import calendars
from outletlens.sources.orders import daily_order_rollup, kept_orders
from outletlens.sources.tables import read_table


def daily_rows(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One row per outlet and day with kept orders: the rows of the daily dataset."""
    return daily_order_rollup(read_table(spark, base_dir, "order_log"), read_table(spark, base_dir, "suspect_orders"),
                              start, end)


def daily_context(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The dataset columns the effect analyses need (sales, orders, rain, holiday flag), without the
    lag and channel columns: same rows and values as the full dataset for these columns."""
    daily = daily_rows(spark, base_dir, start, end)
    weather = (read_table(spark, base_dir, "weather_days").dropDuplicates(["outlet_id", "weather_date"])
               .select("outlet_id", F.col("weather_date").alias("stat_date"), "rain"))
    hol = (calendars.holiday_calendar(read_table(spark, base_dir, "holiday_sources"), start, end)
           .select(F.col("date").alias("stat_date")).distinct().withColumn("is_holiday", F.lit(1)))
    return (daily.join(weather.hint("merge"), ["outlet_id", "stat_date"], "left")  # a row per outlet and day: never broadcast
            .join(F.broadcast(hol), "stat_date", "left")
            .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(0))))


def mad_anomalies_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return anomaly.mad_anomalies(daily_rows(spark, base_dir, start, end))


def critical_days_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return anomaly.critical_days(daily_rows(spark, base_dir, start, end))


def critical_day_context_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    ctx = daily_context(spark, base_dir, start, end)
    return anomaly.critical_day_context(anomaly.critical_days(ctx), ctx)


def critical_day_market_split_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Each critical day's loss, parted into the market's and the outlet's own."""
    return market.critical_day_market_split(written(market.sales_index(daily_rows(spark, base_dir, start, end)), "sales_index"))


def order_silences_job(spark, base_dir: str, min_hours: float = 1.0, min_orders: float = 10.0) -> DataFrame:
    """Times without orders in which the outlet usually sells, over the whole order log."""
    orders = kept_orders(read_table(spark, base_dir, "order_log"), read_table(spark, base_dir, "suspect_orders"))
    return order_silences(written(orders, "kept_orders"), min_hours, min_orders)


def sales_drop_summary_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return anomaly.sales_drop_summary(daily_rows(spark, base_dir, start, end))


def holiday_effect_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return anomaly.holiday_effect(daily_context(spark, base_dir, start, end))


def holiday_effect_check_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return anomaly.holiday_effect_check(daily_rows(spark, base_dir, start, end))


def sales_forecast_job(spark, base_dir: str, cutoff: str = DEFAULT_CUTOFF, horizon: int = 30) -> DataFrame:
    """Sales to expect per outlet for the days after the cutoff, beside what was sold since."""
    last = (dt.date.fromisoformat(cutoff) + dt.timedelta(days=horizon)).isoformat()
    holidays = calendars.holiday_calendar(read_table(spark, base_dir, "holiday_sources"), DEFAULT_START, last)
    return sales_forecast(daily_rows(spark, base_dir, None, last), holidays, cutoff, horizon)


def rain_effect_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return anomaly.rain_effect(daily_context(spark, base_dir, start, end))


def half_trend_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return anomaly.half_trend(daily_rows(spark, base_dir, start, end))


def approx_sales_quantiles_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return anomaly.approx_sales_quantiles(daily_rows(spark, base_dir, start, end))


# --- reference SQL (DuckDB, default period) used as tests of the Spark plans ------------------------

DAILY_ROWS_CTE = """
o AS (SELECT DISTINCT order_id, ordered_at, outlet_id, platform, unit_price, quantity, amount FROM order_log),
daily AS (
  SELECT outlet_id, CAST(ordered_at AS DATE) AS stat_date,
         CAST(COALESCE(SUM(COALESCE(amount, unit_price * quantity)), 0) AS BIGINT) AS total_sales,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders_count
  FROM o
  WHERE outlet_id IS NOT NULL AND CAST(ordered_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
    AND CAST(order_id AS VARCHAR) NOT IN (SELECT order_ref FROM suspect_orders)
  GROUP BY 1, 2)
"""

MAD_ANOMALIES_SQL = f"""
WITH {DAILY_ROWS_CTE},
m AS (SELECT outlet_id, median(CAST(total_sales AS DOUBLE)) med FROM daily GROUP BY 1),
d AS (SELECT outlet_id, median(abs(total_sales - med)) mad0 FROM daily JOIN m USING (outlet_id) GROUP BY 1),
s AS (SELECT daily.*, med, CASE WHEN mad0 = 0 THEN 1.0 ELSE mad0 END mad FROM daily JOIN m USING (outlet_id) JOIN d USING (outlet_id))
SELECT outlet_id, stat_date, total_sales, med median_sales, mad, 0.6745 * (total_sales - med) / mad anomaly_score
FROM s WHERE abs(0.6745 * (total_sales - med) / mad) >= 3.5
"""

CRITICAL_DAYS_SQL = f"""
WITH {DAILY_ROWS_CTE},
m AS (SELECT outlet_id, median(CAST(total_sales AS DOUBLE)) med, COUNT(*) n FROM daily GROUP BY 1 HAVING COUNT(*) >= 7),
c AS (SELECT daily.*, med, n FROM daily JOIN m USING (outlet_id) WHERE total_sales <= 0.7 * med),
t AS (SELECT *, greatest(med - total_sales, 0) loss,
        COUNT(*) OVER (PARTITION BY outlet_id) cc,
        SUM(greatest(med - total_sales, 0)) OVER (PARTITION BY outlet_id) tl,
        row_number() OVER (PARTITION BY outlet_id ORDER BY total_sales, stat_date) rk FROM c)
SELECT outlet_id, stat_date, total_sales, med median_sales, 0.7 * med threshold, loss,
  CASE WHEN med = 0 THEN 0.0 ELSE (total_sales - med) / med * 100 END loss_pct, n AS "days", cc critical_count,
  cc * 100.0 / n critical_share_pct, tl total_loss, tl / cc avg_loss, CAST(rk AS INTEGER) rank_in_outlet
FROM t
"""

SALES_DROP_SUMMARY_SQL = f"""
WITH {DAILY_ROWS_CTE},
m AS (SELECT outlet_id, median(CAST(total_sales AS DOUBLE)) med FROM daily GROUP BY 1),
b AS (SELECT daily.*, med, total_sales <= 0.7 * med bad FROM daily JOIN m USING (outlet_id)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY outlet_id ORDER BY total_sales, stat_date) r FROM b WHERE bad)
      WHERE r = 1)
SELECT b.outlet_id, COUNT(*) AS "days", ANY_VALUE(b.med) median_sales, AVG(b.total_sales) mean_sales,
  MIN(b.total_sales) min_sales, MAX(b.total_sales) max_sales, COUNT(CASE WHEN b.bad THEN 1 END) bad_days,
  ANY_VALUE(w.stat_date) worst_date, ANY_VALUE(w.total_sales) worst_sales, ANY_VALUE(w.med - w.total_sales) worst_loss,
  ANY_VALUE(CASE WHEN w.med <> 0 THEN (w.total_sales - w.med) / w.med * 100 END) worst_loss_pct
FROM b LEFT JOIN w ON w.outlet_id = b.outlet_id GROUP BY b.outlet_id
"""

HALF_TREND_SQL = f"""
WITH {DAILY_ROWS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY outlet_id ORDER BY stat_date) rn, COUNT(*) OVER (PARTITION BY outlet_id) n
      FROM daily),
a AS (SELECT outlet_id, ANY_VALUE(n) n, AVG(CASE WHEN rn <= floor(n / 2) THEN total_sales END) fa,
        AVG(CASE WHEN rn > floor(n / 2) THEN total_sales END) sa FROM r GROUP BY 1)
SELECT outlet_id, CAST(n AS BIGINT) n_days, fa first_avg, sa second_avg,
  CASE WHEN fa IS NULL OR fa <= 0 THEN 0.0 ELSE (sa - fa) / fa * 100 END change_pct,
  CASE WHEN (CASE WHEN fa IS NULL OR fa <= 0 THEN 0.0 ELSE (sa - fa) / fa * 100 END) < -10 THEN 'falling'
       WHEN (CASE WHEN fa IS NULL OR fa <= 0 THEN 0.0 ELSE (sa - fa) / fa * 100 END) > 10 THEN 'rising' ELSE 'stable' END label
FROM a
"""

_CONTEXT_CTE = """
w AS (SELECT DISTINCT outlet_id, weather_date, rain FROM weather_days),
h AS (SELECT DISTINCT "date" FROM ({holidays})),
ctx AS (SELECT daily.*, w.rain, CASE WHEN h."date" IS NOT NULL THEN 1 ELSE 0 END is_holiday
        FROM daily LEFT JOIN w ON w.outlet_id = daily.outlet_id AND w.weather_date = daily.stat_date
        LEFT JOIN h ON h."date" = daily.stat_date)
"""


def _context_sql(body):
    from outletlens.plans.dataset_jobs import HOLIDAY_CALENDAR_SQL
    return f"WITH {DAILY_ROWS_CTE}, " + _CONTEXT_CTE.format(holidays=HOLIDAY_CALENDAR_SQL) + body


HOLIDAY_EFFECT_SQL = _context_sql("""
, a AS (SELECT outlet_id, COUNT(CASE WHEN is_holiday = 1 THEN 1 END) holiday_days,
          AVG(CASE WHEN is_holiday = 1 THEN total_sales END) ha, AVG(CASE WHEN is_holiday = 0 THEN total_sales END) na
        FROM ctx GROUP BY 1 HAVING COUNT(CASE WHEN is_holiday = 1 THEN 1 END) > 0),
e AS (SELECT *, CASE WHEN na IS NULL OR na <= 0 THEN 0.0 ELSE (ha - na) / na * 100 END eff FROM a)
SELECT outlet_id, holiday_days, ha holiday_avg, na normal_avg, eff effect_pct,
  CASE WHEN eff < -15 THEN 'hurts' WHEN eff > 15 THEN 'helps' ELSE 'neutral' END label FROM e
""")

RAIN_EFFECT_SQL = _context_sql("""
, a AS (SELECT outlet_id, COUNT(CASE WHEN rain >= 5 THEN 1 END) rainy_days,
          AVG(CASE WHEN rain >= 5 THEN total_sales END) ra, AVG(CASE WHEN rain < 5 THEN total_sales END) da
        FROM ctx GROUP BY 1 HAVING COUNT(CASE WHEN rain >= 5 THEN 1 END) > 0),
e AS (SELECT *, CASE WHEN da IS NULL OR da <= 0 THEN 0.0 ELSE (ra - da) / da * 100 END eff FROM a)
SELECT outlet_id, rainy_days, ra rainy_avg, da dry_avg, eff effect_pct,
  CASE WHEN eff < -10 THEN 'rain_hurts' ELSE 'none' END label FROM e
""")

CRITICAL_DAY_CONTEXT_SQL = _context_sql("""
, m AS (SELECT outlet_id, median(CAST(total_sales AS DOUBLE)) med FROM ctx GROUP BY 1 HAVING COUNT(*) >= 7),
c AS (SELECT ctx.* FROM ctx JOIN m USING (outlet_id) WHERE total_sales <= 0.7 * med)
SELECT outlet_id, stat_date, orders_count orders, CASE WHEN orders_count <> 0 THEN total_sales * 1.0 / orders_count END avg_check,
  CAST(is_holiday AS INTEGER) is_holiday, rain,
  CASE WHEN rain IS NULL THEN 'unknown' WHEN rain >= 10 THEN 'heavy' WHEN rain >= 2 THEN 'rain' ELSE 'dry' END rain_class,
  COUNT(CASE WHEN is_holiday = 1 THEN 1 END) OVER (PARTITION BY outlet_id) * 100.0 / COUNT(*) OVER (PARTITION BY outlet_id) holiday_share_pct,
  COUNT(CASE WHEN rain >= 2 THEN 1 END) OVER (PARTITION BY outlet_id) * 100.0 / COUNT(*) OVER (PARTITION BY outlet_id) rainy_share_pct
FROM c
""")
