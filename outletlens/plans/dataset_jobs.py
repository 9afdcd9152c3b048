"""Jobs that build the calendars, the feature tables and the model-ready daily dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outletlens import DEFAULT_END, DEFAULT_START
from outletlens.operators import features
from outletlens.operators.timeseries import day_range
from outletlens.plans.tables_io import written
from outletlens.sources import calendars
from outletlens.sources.legacy import channel_stats_normalise
from outletlens.sources.orders import daily_order_rollup
from outletlens.sources.tables import read_table


def holiday_calendar_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return calendars.holiday_calendar(read_table(spark, base_dir, "holiday_sources"), start, end)


def visitor_flow_daily_job(spark, base_dir: str) -> DataFrame:
    return calendars.visitor_flow_daily(read_table(spark, base_dir, "visitor_sheets"))


def calendar_features_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return features.calendar_features(day_range(spark, start, end), holiday_calendar_job(spark, base_dir, start, end))


def channel_metric_pivot_job(spark, base_dir: str) -> DataFrame:
    norm = channel_stats_normalise(read_table(spark, base_dir, "grab_days"), read_table(spark, base_dir, "gojek_days"))
    return features.channel_metric_pivot(norm)


def lag_rolling_features_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    daily = daily_order_rollup(read_table(spark, base_dir, "order_log"), read_table(spark, base_dir, "suspect_orders"),
                               start, end)
    return features.lag_rolling_features(daily)


def dataset_build(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The model-ready daily dataset for [start, end]: one row per outlet and day with kept orders.

    The daily sales are written first. Else one task would hold its orders together with all that is sorted to be joined.
    """
    daily = written(daily_order_rollup(read_table(spark, base_dir, "order_log"), read_table(spark, base_dir, "suspect_orders"),
                                       start, end), "dataset_daily_sales")
    norm = channel_stats_normalise(read_table(spark, base_dir, "grab_days"), read_table(spark, base_dir, "gojek_days"),
                                   start, end)
    return features.build_dataset(
        daily, read_table(spark, base_dir, "weather_days"),
        calendars.visitor_flow_daily(read_table(spark, base_dir, "visitor_sheets")),
        calendars.holiday_calendar(read_table(spark, base_dir, "holiday_sources"), start, end),
        features.channel_metric_pivot(norm))


def seasonal_context_job(spark, base_dir: str, year: int = 2024) -> DataFrame:
    return calendars.seasonal_context(visitor_flow_daily_job(spark, base_dir), year)


# --- reference SQL (DuckDB, default period) used as tests of the Spark plans ------------------------

_MONTHS = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(
    ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november",
     "december"], start=1))

HOLIDAY_CALENDAR_SQL = f"""
WITH src AS (SELECT source, date_text, trim(holiday_name) holiday_name, region, lower(trim(holiday_type)) holiday_type,
               year, trim(date_text) t FROM holiday_sources),
tpl AS (SELECT src.*, try_strptime(CAST(y AS VARCHAR) || '-' || t, '%Y-%m-%d')::DATE d
        FROM src CROSS JOIN range(2024, 2026) r(y) WHERE regexp_full_match(t, '\\d{{2}}-\\d{{2}}')),
oth AS (SELECT src.*,
          CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(t, '%Y-%m-%d')::DATE
               WHEN regexp_full_match(t, '(\\d{{1,2}})\\s+([A-Za-z]+)\\s+(\\d{{4}})') THEN
                 try_strptime(regexp_extract(t, '(\\d{{1,2}})\\s+([A-Za-z]+)\\s+(\\d{{4}})', 3) || '-' ||
                   CAST(CASE lower(regexp_extract(t, '(\\d{{1,2}})\\s+([A-Za-z]+)\\s+(\\d{{4}})', 2)) {_MONTHS} END AS VARCHAR)
                   || '-' || regexp_extract(t, '(\\d{{1,2}})\\s+([A-Za-z]+)\\s+(\\d{{4}})', 1), '%Y-%m-%d')::DATE
               WHEN regexp_full_match(t, '(\\d{{1,2}})\\s+([A-Za-z]+)') AND year IS NOT NULL THEN
                 try_strptime(CAST(year AS VARCHAR) || '-' ||
                   CAST(CASE lower(regexp_extract(t, '(\\d{{1,2}})\\s+([A-Za-z]+)', 2)) {_MONTHS} END AS VARCHAR)
                   || '-' || regexp_extract(t, '(\\d{{1,2}})\\s+([A-Za-z]+)', 1), '%Y-%m-%d')::DATE END d
        FROM src WHERE NOT regexp_full_match(t, '\\d{{2}}-\\d{{2}}')),
al AS (SELECT * FROM tpl UNION ALL SELECT * FROM oth),
k AS (SELECT *, row_number() OVER (PARTITION BY d, holiday_name, region ORDER BY source, date_text) r
      FROM al WHERE d BETWEEN DATE '2024-01-01' AND DATE '2025-06-30')
SELECT d AS "date", holiday_name, region, holiday_type,
  (lower(holiday_name) LIKE '%quiet day%' OR lower(holiday_name) LIKE '%feast of breaking%'
   OR lower(holiday_name) LIKE '%winter feast%' OR lower(holiday_name) LIKE '%year opening%') is_major_holiday
FROM k WHERE r = 1
"""

_VISITOR_MONTH = ("CASE WHEN regexp_full_match(lower(trim(month_text)), '\\d{1,2}') AND "
                  "CAST(lower(trim(month_text)) AS INTEGER) BETWEEN 1 AND 12 THEN CAST(lower(trim(month_text)) AS INTEGER) "
                  + " ".join(f"WHEN lower(trim(month_text)) IN ('{m}', '{m[:3]}') THEN {i}" for i, m in enumerate(
                      ["january", "february", "march", "april", "may", "june", "july", "august", "september",
                       "october", "november", "december"], start=1)) + " END")

VISITOR_FLOW_DAILY_SQL = f"""
WITH dated AS (
  SELECT COALESCE(
           CASE WHEN regexp_full_match(date_text, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(date_text, '%Y-%m-%d')::DATE END,
           CASE WHEN year IS NOT NULL AND ({_VISITOR_MONTH}) IS NOT NULL THEN
             try_strptime(CAST(year AS VARCHAR) || '-' || CAST(({_VISITOR_MONTH}) AS VARCHAR) || '-' ||
                          CAST(COALESCE(day, 1) AS VARCHAR), '%Y-%m-%d')::DATE END) d, visitors
  FROM visitor_sheets),
per AS (SELECT d, COALESCE(SUM(visitors), 0.0) v FROM dated WHERE d IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(x AS DATE) d FROM generate_series((SELECT MIN(d) FROM per), (SELECT MAX(d) FROM per), INTERVAL 1 DAY) t(x))
SELECT cal.d AS "date",
  (SELECT v FROM per WHERE per.d <= cal.d ORDER BY per.d DESC LIMIT 1) tourist_flow,
  EXISTS (SELECT 1 FROM per WHERE per.d = cal.d) observed
FROM cal
"""

CALENDAR_FEATURES_SQL = f"""
WITH h AS ({HOLIDAY_CALENDAR_SQL}),
cal AS (SELECT CAST(x AS DATE) d FROM generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) t(x)),
n AS (SELECT "date", MIN(holiday_name) nm FROM h GROUP BY 1)
SELECT d AS "date", CAST(isodow(d) - 1 AS INTEGER) day_of_week, CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END is_weekend,
  CASE WHEN n.nm IS NOT NULL THEN 1 ELSE 0 END is_holiday,
  CASE WHEN strftime(d, '%m-%d') IN ('04-01', '06-07', '07-07', '09-15', '03-31', '05-29', '06-08', '09-25', '10-05',
                                      '08-17', '06-01', '04-21', '01-01', '02-14', '05-01', '12-25') THEN 1 ELSE 0 END is_holiday_md,
  n.nm holiday_name, dayname(d) day_name
FROM cal LEFT JOIN n ON n."date" = cal.d
"""

LAG_ROLLING_FEATURES_SQL = """
WITH o AS (SELECT DISTINCT order_id, ordered_at, outlet_id, platform, unit_price, quantity, amount FROM order_log),
d AS (SELECT outlet_id, CAST(ordered_at AS DATE) stat_date,
        CAST(COALESCE(SUM(COALESCE(amount, unit_price * quantity)), 0) AS BIGINT) total_sales,
        CAST(COUNT(DISTINCT order_id) AS BIGINT) orders_count
      FROM o WHERE outlet_id IS NOT NULL AND CAST(ordered_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'
        AND CAST(order_id AS VARCHAR) NOT IN (SELECT order_ref FROM suspect_orders)
      GROUP BY 1, 2)
SELECT outlet_id, stat_date, total_sales, orders_count,
  lag(total_sales, 1) OVER w total_sales_lag_1, lag(total_sales, 3) OVER w total_sales_lag_3,
  lag(total_sales, 7) OVER w total_sales_lag_7,
  AVG(total_sales) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) total_sales_rolling_mean_7,
  lag(orders_count, 1) OVER w orders_count_lag_1, lag(orders_count, 3) OVER w orders_count_lag_3,
  lag(orders_count, 7) OVER w orders_count_lag_7,
  AVG(orders_count) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) orders_count_rolling_mean_7
FROM d WINDOW w AS (PARTITION BY outlet_id ORDER BY stat_date)
"""

_LEGACY_ALL = """
g AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY outlet_id, stat_date
                                     ORDER BY created_at DESC NULLS LAST, {gt}) AS rn
        FROM grab_days) WHERE rn = 1),
j AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY outlet_id, stat_date
                                     ORDER BY sales DESC NULLS LAST, orders DESC NULLS LAST, {jt}) AS rn
        FROM gojek_days) WHERE rn = 1)
"""


def _clock_sql(c, seconds=True):
    sec = f" + TRY_CAST(split_part(trim({c}), ':', 3) AS DOUBLE) / 60" if seconds else ""
    return (f"CASE WHEN regexp_full_match({c}, '\\s*\\d+:\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim({c}), ':', 1) AS DOUBLE) * 60 "
            f"+ TRY_CAST(split_part(trim({c}), ':', 2) AS DOUBLE){sec} "
            f"WHEN regexp_full_match({c}, '\\s*\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim({c}), ':', 1) AS DOUBLE) * 60 "
            f"+ TRY_CAST(split_part(trim({c}), ':', 2) AS DOUBLE) "
            f"WHEN regexp_full_match({c}, '\\s*-?\\d+(\\.\\d+)?\\s*') THEN TRY_CAST(trim({c}) AS DOUBLE) END")


def _wait_sql(c):
    keys = ["avg", "average", "minutes", "mean"]
    parts = []
    for i, k in enumerate(keys):
        prior = " AND ".join(f"NOT json_exists({c}, '$.{p}')" for p in keys[:i])
        cond = (prior + " AND " if prior else "") + f"json_exists({c}, '$.{k}')"
        parts.append(f"WHEN {cond} THEN TRY_CAST(json_extract_string({c}, '$.{k}') AS DOUBLE)")
    return f"CASE WHEN trim({c}) LIKE '{{%' AND json_valid({c}) THEN (CASE {' '.join(parts)} END) END"


def _channel_normalise_sql():
    from outletlens.plans.channel_jobs import _GOJEK_COLS, _GRAB_COLS, _tie_sql
    legacy = _LEGACY_ALL.format(gt=_tie_sql(_GRAB_COLS), jt=_tie_sql(_GOJEK_COLS))
    return f"""
WITH {legacy}
SELECT outlet_id, 'grab' platform, stat_date, CAST(sales AS BIGINT) total_sales, CAST(orders AS BIGINT) orders_count,
  CAST(cancelled_orders AS BIGINT) cancelled_orders, CAST(NULL AS BIGINT) lost_orders, CAST(ads_spend AS BIGINT) ads_spend,
  CAST(ads_sales AS BIGINT) ads_sales, CASE WHEN ads_spend <> 0 THEN ads_sales * 1.0 / ads_spend END roas,
  CAST(impressions AS BIGINT) impressions, rating, CAST(NULL AS DOUBLE) accepting_time, CAST(NULL AS DOUBLE) preparation_time,
  CAST(NULL AS DOUBLE) delivery_time, {_wait_sql('driver_waiting_time')} driver_waiting_minutes, offline_rate offline_minutes
FROM g
UNION ALL
SELECT outlet_id, 'gojek', stat_date, CAST(sales AS BIGINT), CAST(orders AS BIGINT), CAST(cancelled_orders AS BIGINT),
  CAST(lost_orders AS BIGINT), CAST(ads_spend AS BIGINT), CAST(ads_sales AS BIGINT),
  CASE WHEN ads_spend <> 0 THEN ads_sales * 1.0 / ads_spend END, CAST(NULL AS BIGINT), rating,
  {_clock_sql('accepting_time')}, {_clock_sql('preparation_time')}, {_clock_sql('delivery_time')}, driver_waiting,
  {_clock_sql('close_time')}
FROM j
"""


CHANNEL_STATS_NORMALISE_SQL = _channel_normalise_sql()

CHANNEL_METRIC_PIVOT_SQL = f"""
WITH n AS ({CHANNEL_STATS_NORMALISE_SQL}),
w AS (SELECT outlet_id, stat_date,
  AVG(CASE WHEN platform = 'grab' THEN rating END) ops_rating_grab, AVG(CASE WHEN platform = 'gojek' THEN rating END) ops_rating_gojek,
  AVG(CASE WHEN platform = 'gojek' THEN accepting_time END) ops_accepting_time_gojek,
  AVG(CASE WHEN platform = 'gojek' THEN preparation_time END) ops_preparation_time_gojek,
  AVG(CASE WHEN platform = 'gojek' THEN delivery_time END) ops_delivery_time_gojek,
  AVG(CASE WHEN platform = 'grab' THEN ads_spend END) mkt_ads_spend_grab, AVG(CASE WHEN platform = 'gojek' THEN ads_spend END) mkt_ads_spend_gojek,
  AVG(CASE WHEN platform = 'grab' THEN roas END) mkt_roas_grab, AVG(CASE WHEN platform = 'gojek' THEN roas END) mkt_roas_gojek,
  AVG(CASE WHEN platform = 'grab' THEN impressions END) mkt_impressions_grab,
  AVG(CASE WHEN platform = 'grab' THEN offline_minutes END) outage_offline_minutes_grab,
  AVG(CASE WHEN platform = 'gojek' THEN offline_minutes END) outage_offline_minutes_gojek
  FROM n GROUP BY 1, 2)
SELECT *, COALESCE(mkt_ads_spend_grab, 0) + COALESCE(mkt_ads_spend_gojek, 0) ads_spend_total,
  COALESCE(mkt_impressions_grab, 0.0) impressions_total, ops_accepting_time_gojek accepting_time_mean,
  ops_preparation_time_gojek preparation_time_mean, ops_delivery_time_gojek delivery_time_mean,
  COALESCE(outage_offline_minutes_grab, 0) + COALESCE(outage_offline_minutes_gojek, 0) offline_minutes_sum
FROM w
"""

SEASONAL_CONTEXT_SQL = f"""
WITH f AS ({VISITOR_FLOW_DAILY_SQL}),
m AS (SELECT strftime("date", '%Y-%m') ym, SUM(tourist_flow) visitors, CAST(COUNT(*) AS INTEGER) AS "days"
      FROM f WHERE year("date") = 2024 GROUP BY 1)
SELECT ym, visitors, "days",
  ym = (SELECT ym FROM m ORDER BY visitors DESC, ym LIMIT 1) is_peak,
  ym = (SELECT ym FROM m ORDER BY visitors ASC, ym LIMIT 1) is_low
FROM m
"""
