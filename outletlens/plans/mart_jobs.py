"""Mart, data-quality, KPI and sync-planning jobs over the stat store."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame

from outletlens import DEFAULT_AS_OF, DEFAULT_CUTOFF, DEFAULT_END, DEFAULT_START
from outletlens.operators import kpi, marts, quality, sync_plan
from outletlens.plans.tables_io import write_by_month
from outletlens.session import read_if_exists, run_dir
from outletlens.sources.tables import read_table


def _store(spark, base_dir):
    return read_table(spark, base_dir, "stat_store"), read_table(spark, base_dir, "outlets")


def daily_metrics_mart_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the long daily mart, write it partitioned by month and return the written table."""
    mart = marts.daily_metrics_mart(*_store(spark, base_dir))
    path = f"{out_dir or run_dir(spark, 'daily_metrics_mart')}/daily_metrics"
    write_by_month(mart, path)
    return spark.read.parquet(path).select(*mart.columns)


def daily_facts_mart_job(spark, base_dir: str) -> DataFrame:
    return marts.daily_facts_mart(*_store(spark, base_dir))


def mart_build_job(spark, base_dir: str, out_dir: str | None = None, months: list[str] | None = None) -> DataFrame:
    """Rebuild the facts mart and the daily dataset, write both by month and log the build.

    With ``months`` only those months of the facts are read and rewritten. In the dataset, later months with rows that
    look back on them are rewritten too. Where no mart has been built yet, all months are.
    """
    out = out_dir or run_dir(spark, "mart_build")
    store, outlets = _store(spark, base_dir)
    facts_path, data_path = f"{out}/daily_facts", f"{out}/ml_dataset"
    if read_if_exists(spark, data_path) is None:
        months = None
    facts = marts.daily_facts_mart(store if months is None else store.where(marts.in_months(months)), outlets)
    n_facts = write_by_month(facts, facts_path, months=months)
    facts_written = spark.read.parquet(facts_path).select(*facts.columns)
    dataset = marts.mart_dataset(facts_written, read_table(spark, base_dir, "weather_days"))
    followers = months and [r.ym for r in marts.dependent_months(facts_written, months).collect()]
    n_rows = write_by_month(dataset, data_path, months=followers)
    log = spark.createDataFrame(
        [(_dt.datetime.now(), "daily_facts", n_facts, ",".join(months or [])),
         (_dt.datetime.now(), "ml_dataset", n_rows, ",".join(sorted(followers or [])))],
        "built_at timestamp, table_name string, row_count bigint, months string")
    log.write.mode("append").parquet(f"{out}/build_log")
    return spark.read.parquet(data_path).select(*dataset.columns)


def _metrics(spark, base_dir):
    return marts.daily_metrics_mart(*_store(spark, base_dir))


def channel_gap_flags_job(spark, base_dir: str) -> DataFrame:
    return quality.channel_gap_flags(_metrics(spark, base_dir))


def quality_counts_job(spark, base_dir: str) -> DataFrame:
    return quality.quality_counts(_metrics(spark, base_dir))


def gap_report_job(spark, base_dir: str) -> DataFrame:
    return quality.gap_report(daily_facts_mart_job(spark, base_dir))


def completeness_summary_job(spark, base_dir: str) -> DataFrame:
    return quality.completeness_summary(daily_facts_mart_job(spark, base_dir))


def data_status_job(spark, base_dir: str) -> DataFrame:
    return quality.data_status(read_table(spark, base_dir, "stat_store"))


def outlet_activity_job(spark, base_dir: str) -> DataFrame:
    return quality.outlet_activity(read_table(spark, base_dir, "grab_days"), read_table(spark, base_dir, "gojek_days"),
                                   read_table(spark, base_dir, "outlets"))


def kpi_panel_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return kpi.kpi_panel(daily_facts_mart_job(spark, base_dir), start, end)


def kpi_delta_job(spark, base_dir: str, preset: str = "last_7_days", as_of: str = DEFAULT_CUTOFF) -> DataFrame:
    return kpi.kpi_delta(daily_facts_mart_job(spark, base_dir), preset, as_of)


def sync_watermarks_job(spark, base_dir: str) -> DataFrame:
    return sync_plan.sync_watermarks(read_table(spark, base_dir, "stat_store"))


def sync_chunk_ranges_job(spark, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return sync_plan.sync_chunk_ranges(read_table(spark, base_dir, "outlets"), read_table(spark, base_dir, "stat_store"),
                                       as_of)


# --- reference SQL (DuckDB) used as tests of the Spark plans -----------------------------------------

_ACTIVE = """
s AS (SELECT st.*, o.outlet_id FROM stat_store st LEFT JOIN outlets o ON st.outlet_name = o.outlet_name
      WHERE COALESCE(o.is_active, TRUE))
"""


def _payload_num(key):
    return f"TRY_CAST(json_extract_string(payload, '$.{key}') AS DOUBLE)"


def _payload_clock(key):
    v = f"json_extract_string(payload, '$.{key}')"
    return (f"CASE WHEN regexp_full_match({v}, '\\d+:\\d+:\\d+') THEN "
            f"CAST(split_part({v}, ':', 1) AS DOUBLE) * 60 + CAST(split_part({v}, ':', 2) AS DOUBLE) "
            f"ELSE TRY_CAST({v} AS DOUBLE) END")


DAILY_METRICS_MART_SQL = f"""
WITH {_ACTIVE}
SELECT outlet_id, outlet_name, source, stat_date,
  CAST(COALESCE(CAST(sales_idr AS DOUBLE), {_payload_num('sales')}, 0) AS BIGINT) sales,
  CAST(COALESCE(CAST(orders_total AS DOUBLE), {_payload_num('orders')}, 0) AS INTEGER) orders,
  CAST(COALESCE(CAST(ads_spend_idr AS DOUBLE), {_payload_num('ads_spend')}, 0) AS BIGINT) ads_spend,
  CAST(COALESCE(CAST(ads_sales_idr AS DOUBLE), {_payload_num('ads_sales')}, 0) AS BIGINT) ads_sales,
  CAST(COALESCE(CAST(cancelled_orders AS DOUBLE), {_payload_num('cancelled_orders')}, 0) AS INTEGER) cancelled_orders,
  CAST(COALESCE(CAST(lost_orders AS DOUBLE), {_payload_num('lost_orders')}, 0) AS INTEGER) lost_orders,
  COALESCE(CAST(rating_avg AS DOUBLE), {_payload_num('rating')}, 0) rating,
  COALESCE(CAST(prep_time_min AS DOUBLE), {_payload_clock('preparation_time')}) preparation_time_min,
  COALESCE(CAST(delivery_time_min AS DOUBLE), {_payload_clock('delivery_time')}) delivery_time_min,
  COALESCE(CAST(offline_time_min AS DOUBLE), {_payload_num('offline_rate')}, 0) offline_min
FROM s
"""


def _ch(col, src):
    return (f"CASE WHEN COUNT(CASE WHEN source = '{src}' THEN 1 END) > 0 "
            f"THEN SUM(CASE WHEN source = '{src}' THEN {col} END) ELSE 0 END")


DAILY_FACTS_MART_SQL = f"""
WITH {_ACTIVE}
SELECT MAX(outlet_id) outlet_id, outlet_name, stat_date,
  CAST({_ch('sales_idr', 'grab')} AS BIGINT) grab_sales, CAST({_ch('sales_idr', 'gojek')} AS BIGINT) gojek_sales,
  CAST(SUM(sales_idr) AS BIGINT) total_sales,
  CAST({_ch('orders_total', 'grab')} AS BIGINT) grab_orders, CAST({_ch('orders_total', 'gojek')} AS BIGINT) gojek_orders,
  CAST(SUM(orders_total) AS BIGINT) total_orders,
  CAST({_ch('ads_spend_idr', 'grab')} AS BIGINT) grab_ads_spend, CAST({_ch('ads_spend_idr', 'gojek')} AS BIGINT) gojek_ads_spend,
  CAST(SUM(ads_spend_idr) AS BIGINT) total_ads_spend,
  CAST({_ch('ads_sales_idr', 'grab')} AS BIGINT) grab_ads_sales, CAST({_ch('ads_sales_idr', 'gojek')} AS BIGINT) gojek_ads_sales,
  CAST(SUM(ads_sales_idr) AS BIGINT) total_ads_sales,
  CAST({_ch('cancelled_orders', 'grab')} AS BIGINT) grab_cancelled, CAST({_ch('cancelled_orders', 'gojek')} AS BIGINT) gojek_cancelled,
  CAST(SUM(cancelled_orders) AS BIGINT) total_cancelled,
  CAST({_ch('lost_orders', 'gojek')} AS BIGINT) gojek_lost,
  AVG(CASE WHEN source = 'grab' AND rating_avg > 0 THEN CAST(rating_avg AS DOUBLE) END) grab_rating,
  AVG(CASE WHEN source = 'gojek' AND rating_avg > 0 THEN CAST(rating_avg AS DOUBLE) END) gojek_rating,
  AVG(CASE WHEN source = 'gojek' AND prep_time_min > 0 THEN CAST(prep_time_min AS DOUBLE) END) gojek_prep_time,
  AVG(CASE WHEN source = 'gojek' AND confirm_time_min > 0 THEN CAST(confirm_time_min AS DOUBLE) END) gojek_confirm_time,
  AVG(CASE WHEN source = 'gojek' AND delivery_time_min > 0 THEN CAST(delivery_time_min AS DOUBLE) END) gojek_delivery_time,
  COALESCE(SUM(CASE WHEN source = 'grab' THEN CAST(offline_time_min AS DOUBLE) END), 0) grab_offline_min,
  COUNT(*) sources_count, MAX(updated_at) last_updated
FROM s GROUP BY outlet_name, stat_date
"""

CHANNEL_GAP_FLAGS_SQL = f"""
WITH m AS ({DAILY_METRICS_MART_SQL}),
d AS (SELECT outlet_name, stat_date, SUM(CASE WHEN source = 'grab' THEN sales END) g,
        SUM(CASE WHEN source = 'gojek' THEN sales END) j FROM m GROUP BY 1, 2)
SELECT outlet_name, stat_date, CASE WHEN g IS NULL THEN 'missing_grab' END grab_issue,
  CASE WHEN j IS NULL THEN 'missing_gojek' END gojek_issue, CASE WHEN g = 0 AND j = 0 THEN 'zero_sales' END sales_issue
FROM d WHERE g IS NULL OR j IS NULL OR (g = 0 AND j = 0)
"""

QUALITY_COUNTS_SQL = f"""
WITH m AS ({DAILY_METRICS_MART_SQL}), f AS ({CHANNEL_GAP_FLAGS_SQL})
SELECT m.outlet_name, COUNT(*) total_rows,
  COALESCE((SELECT COUNT(grab_issue) FROM f WHERE f.outlet_name = m.outlet_name), 0) missing_grab_days,
  COALESCE((SELECT COUNT(gojek_issue) FROM f WHERE f.outlet_name = m.outlet_name), 0) missing_gojek_days,
  COALESCE((SELECT COUNT(sales_issue) FROM f WHERE f.outlet_name = m.outlet_name), 0) zero_sales_days,
  MIN(stat_date) first_date, MAX(stat_date) last_date
FROM m GROUP BY m.outlet_name
"""

GAP_REPORT_SQL = f"""
WITH f AS ({DAILY_FACTS_MART_SQL}),
cal AS (SELECT CAST(d AS DATE) d FROM generate_series((SELECT MIN(stat_date) FROM f), (SELECT MAX(stat_date) FROM f),
                                                 INTERVAL 1 DAY) t(d)),
n AS (SELECT DISTINCT outlet_name FROM f),
pairs AS (SELECT n.outlet_name, cal.d,
            CASE WHEN f.outlet_name IS NULL THEN 'missing_completely' WHEN f.sources_count < 2 THEN 'missing_platform'
                 WHEN f.total_sales = 0 THEN 'zero_sales' END issue_type
          FROM n CROSS JOIN cal LEFT JOIN f ON f.outlet_name = n.outlet_name AND f.stat_date = cal.d)
SELECT outlet_name, issue_type, COUNT(*) days_count, MIN(d) first_issue_date, MAX(d) last_issue_date
FROM pairs WHERE issue_type IS NOT NULL GROUP BY 1, 2
"""

COMPLETENESS_SUMMARY_SQL = f"""
WITH f AS ({DAILY_FACTS_MART_SQL})
SELECT COUNT(DISTINCT outlet_name) outlets, COUNT(*) total_days, COUNT(CASE WHEN sources_count < 2 THEN 1 END) incomplete_days,
  COUNT(CASE WHEN total_sales = 0 THEN 1 END) zero_sales_days, MIN(stat_date) first_date, MAX(stat_date) last_date
FROM f
"""

DATA_STATUS_SQL = """
SELECT COUNT(DISTINCT outlet_name) outlets, COUNT(*) row_count, COUNT(CASE WHEN source = 'grab' THEN 1 END) grab_rows,
  COUNT(CASE WHEN source = 'gojek' THEN 1 END) gojek_rows, MIN(stat_date) first_date, MAX(stat_date) last_date,
  MAX(updated_at) last_sync
FROM stat_store
"""

OUTLET_ACTIVITY_SQL = """
WITH g AS (SELECT DISTINCT outlet_id, stat_date FROM grab_days WHERE sales > 0),
j AS (SELECT DISTINCT outlet_id, stat_date FROM gojek_days WHERE sales > 0),
ids AS (SELECT outlet_id FROM g UNION SELECT outlet_id FROM j),
b AS (SELECT outlet_id, stat_date FROM g UNION ALL SELECT outlet_id, stat_date FROM j)
SELECT ids.outlet_id, o.outlet_name,
  (SELECT COUNT(*) FROM g WHERE g.outlet_id = ids.outlet_id) grab_days_count,
  (SELECT COUNT(*) FROM j WHERE j.outlet_id = ids.outlet_id) gojek_days_count,
  (SELECT MIN(stat_date) FROM b WHERE b.outlet_id = ids.outlet_id) first_date,
  (SELECT MAX(stat_date) FROM b WHERE b.outlet_id = ids.outlet_id) last_date
FROM ids LEFT JOIN outlets o ON o.outlet_id = ids.outlet_id
"""

KPI_PANEL_SQL = f"""
WITH f AS ({DAILY_FACTS_MART_SQL}),
d AS (SELECT *, CASE WHEN grab_rating > 0 AND gojek_rating > 0 THEN (grab_rating + gojek_rating) / 2
                     WHEN grab_rating > 0 THEN grab_rating WHEN gojek_rating > 0 THEN gojek_rating END r
      FROM f WHERE stat_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'),
a AS (SELECT outlet_name, COALESCE(SUM(total_sales), 0) sales, COALESCE(SUM(total_orders), 0) orders,
        COALESCE(SUM(total_ads_spend), 0) ads_spend, COALESCE(SUM(total_ads_sales), 0) ads_sales,
        COALESCE(AVG(r), 0) rating, COALESCE(SUM(total_cancelled), 0) cancels FROM d GROUP BY 1
      UNION ALL
      SELECT NULL, COALESCE(SUM(total_sales), 0), COALESCE(SUM(total_orders), 0), COALESCE(SUM(total_ads_spend), 0),
        COALESCE(SUM(total_ads_sales), 0), COALESCE(AVG(r), 0), COALESCE(SUM(total_cancelled), 0) FROM d)
SELECT outlet_name, CAST(sales AS BIGINT) sales, CAST(orders AS BIGINT) orders,
  CASE WHEN orders <> 0 THEN sales * 1.0 / orders ELSE 0 END aov, CAST(ads_spend AS BIGINT) ads_spend,
  CAST(ads_sales AS BIGINT) ads_sales, CASE WHEN ads_spend <> 0 THEN ads_sales * 1.0 / ads_spend ELSE 0 END roas,
  rating, CAST(cancels AS BIGINT) cancels, CASE WHEN ads_spend <> 0 THEN sales * 1.0 / ads_spend ELSE 0 END mer
FROM a
"""

SYNC_WATERMARKS_SQL = """
SELECT outlet_name, source, MIN(stat_date) first_date, MAX(stat_date) last_date, COUNT(*) AS "days",
  CAST(MAX(stat_date) + INTERVAL 1 DAY AS DATE) next_start
FROM stat_store GROUP BY 1, 2
"""

SYNC_CHUNK_RANGES_SQL = """
WITH r AS (SELECT o.outlet_name, s.source FROM outlets o CROSS JOIN (VALUES ('grab'), ('gojek')) s(source)
           WHERE COALESCE(o.is_active, TRUE)),
w AS (SELECT outlet_name, source, MAX(stat_date) last FROM stat_store GROUP BY 1, 2),
st AS (SELECT r.outlet_name, r.source,
          COALESCE(CAST(w.last + INTERVAL 1 DAY AS DATE), CAST(DATE '2025-06-30' - INTERVAL 90 DAY AS DATE)) s
       FROM r LEFT JOIN w USING (outlet_name, source)),
c AS (SELECT outlet_name, source, s, UNNEST(generate_series(0, CAST(floor(date_diff('day', s, DATE '2025-06-30') / 14) AS BIGINT))) i
      FROM st WHERE s <= DATE '2025-06-30')
SELECT outlet_name, source, CAST(i + 1 AS INTEGER) chunk_no, CAST(s + INTERVAL (i * 14) DAY AS DATE) chunk_start,
  least(CAST(s + INTERVAL (i * 14 + 13) DAY AS DATE), DATE '2025-06-30') chunk_end
FROM c
"""

MART_BUILD_SQL = f"""
WITH f AS ({DAILY_FACTS_MART_SQL}),
w AS (SELECT DISTINCT outlet_id, weather_date, temp, rain, wind, humidity FROM weather_days),
d AS (SELECT f.outlet_id, f.outlet_name, f.stat_date, f.total_sales, f.total_orders, w.temp, w.rain, w.wind, w.humidity
      FROM f LEFT JOIN w ON w.outlet_id = f.outlet_id AND w.weather_date = f.stat_date)
SELECT outlet_id, outlet_name, stat_date, total_sales, total_orders, temp, rain, wind, humidity,
  CASE WHEN strftime(stat_date, '%m-%d') IN ('04-01', '06-07', '07-07', '09-15', '03-31', '05-29', '06-08', '09-25',
       '10-05', '08-17', '06-01', '04-21', '01-01', '02-14', '05-01', '12-25') THEN 1 ELSE 0 END is_holiday,
  CAST(dayofweek(stat_date) AS INTEGER) day_of_week, CASE WHEN dayofweek(stat_date) IN (0, 6) THEN 1 ELSE 0 END is_weekend,
  lag(total_sales, 1) OVER win total_sales_lag_1, lag(total_sales, 3) OVER win total_sales_lag_3,
  lag(total_sales, 7) OVER win total_sales_lag_7, lag(total_orders, 1) OVER win orders_lag_1,
  lag(total_orders, 3) OVER win orders_lag_3, lag(total_orders, 7) OVER win orders_lag_7,
  AVG(total_sales) OVER (win ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) total_sales_rolling_7d,
  AVG(total_orders) OVER (win ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) orders_rolling_7d
FROM d WINDOW win AS (PARTITION BY outlet_name ORDER BY stat_date)
"""


def facts_channel_rows_job(spark, base_dir: str) -> DataFrame:
    """The pivoted daily facts back as one row per outlet, channel and day with positive sales (the
    per-channel view the reports read from the live mart)."""
    from outletlens.sources.readers import facts_to_channel_rows
    return facts_to_channel_rows(daily_facts_mart_job(spark, base_dir))


FACTS_CHANNEL_ROWS_SQL = f"""
WITH f AS ({DAILY_FACTS_MART_SQL})
SELECT outlet_id, outlet_name, stat_date, 'grab' AS source, grab_sales sales, grab_orders orders,
  grab_ads_spend ads_spend, grab_ads_sales ads_sales, grab_cancelled cancelled_orders, grab_rating rating
FROM f WHERE grab_sales > 0
UNION ALL
SELECT outlet_id, outlet_name, stat_date, 'gojek', gojek_sales, gojek_orders, gojek_ads_spend, gojek_ads_sales,
  gojek_cancelled, gojek_rating
FROM f WHERE gojek_sales > 0
"""
