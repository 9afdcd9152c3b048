"""Period report jobs over the legacy channel exports (all outlets, one period)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outletlens import DEFAULT_END, DEFAULT_START
from outletlens.operators import channel_reports as cr
from outletlens.operators.ad_response import ads_spend_response
from outletlens.operators.fakes import fake_count_lookup
from outletlens.plans.tables_io import written
from outletlens.sources.legacy import channel_stats_normalise
from outletlens.sources.tables import read_table


def channel_stats_normalise_job(spark, base_dir: str) -> DataFrame:
    return channel_stats_normalise(read_table(spark, base_dir, "grab_days"), read_table(spark, base_dir, "gojek_days"))


def fake_count_lookup_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    return fake_count_lookup(read_table(spark, base_dir, "fake_tallies"), read_table(spark, base_dir, "outlets"),
                             start, end)


def exec_channel_summary_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Exports and fakes are written once, as channels and totals read them several times."""
    g, j = (written(days, "exec_channel_days") for days in cr.legacy_inputs(spark, base_dir, start, end))
    return cr.exec_channel_summary(g, j, written(fake_count_lookup_job(spark, base_dir, start, end), "exec_fake_counts"))


def _legacy(fn, needs_period=False, grab_only=False, gojek_only=False):
    def job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
        g, j = cr.legacy_inputs(spark, base_dir, start, end)
        if grab_only:
            return fn(g)
        if gojek_only:
            return fn(j)
        return fn(g, j, start, end) if needs_period else fn(g, j)
    job.__doc__ = fn.__doc__
    return job


client_mix_job = _legacy(cr.client_mix)
budget_shares_job = _legacy(cr.budget_shares)
weekend_effect_job = _legacy(cr.weekend_effect)
monthly_dynamics_job = _legacy(cr.monthly_dynamics, needs_period=True)
workday_stats_job = _legacy(cr.workday_stats)
best_worst_days_job = _legacy(cr.best_worst_days)
ad_funnel_job = _legacy(cr.ad_funnel, grab_only=True)
monthly_roas_job = _legacy(cr.monthly_roas)
ad_sales_share_job = _legacy(cr.ad_sales_share)
finance_totals_job = _legacy(cr.finance_totals)
cash_waterfall_job = _legacy(cr.cash_waterfall)
monthly_payouts_job = _legacy(cr.monthly_payouts)
rating_distribution_job = _legacy(cr.rating_distribution, gojek_only=True)
operations_summary_job = _legacy(cr.operations_summary)
outage_events_loss_job = _legacy(cr.outage_events_loss, needs_period=True)


def ads_spend_response_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """What one more rupiah of ad spend brings per outlet and channel."""
    days = channel_stats_normalise(read_table(spark, base_dir, "grab_days"), read_table(spark, base_dir, "gojek_days"), start, end)
    return ads_spend_response(days, finance_totals_job(spark, base_dir, start, end))


def weekly_revenue_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    g, j = cr.legacy_inputs(spark, base_dir, start, end)
    return cr.weekly_revenue(g, j, start)


# --- reference SQL (DuckDB, default period) used as tests of the Spark plans ------------------------

_GRAB_COLS = ["created_at", "sales", "orders", "cancelled_orders", "rating", "offline_rate", "ads_spend", "ads_sales",
              "ads_orders", "payouts", "impressions", "unique_impressions_reach", "unique_menu_visits",
              "unique_add_to_carts", "unique_conversion_reach", "new_customers", "repeated_customers",
              "reactivated_customers", "total_customers", "earned_new_customers", "earned_repeated_customers",
              "earned_reactivated_customers", "driver_waiting_time"]
_GOJEK_COLS = ["sales", "orders", "accepted_orders", "cancelled_orders", "lost_orders", "rating", "five_star_ratings",
               "four_star_ratings", "three_star_ratings", "two_star_ratings", "one_star_ratings", "accepting_time",
               "preparation_time", "delivery_time", "close_time", "driver_waiting", "ads_spend", "ads_sales", "payouts",
               "new_client", "active_client", "returned_client"]


def _tie_sql(cols):
    filled = " + ".join(f"(CASE WHEN {c} IS NULL THEN 0 ELSE 1 END)" for c in cols)
    return f"({filled}) DESC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


LEGACY_CTE = f"""
g AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY outlet_id, stat_date
                                     ORDER BY created_at DESC NULLS LAST, {_tie_sql(_GRAB_COLS)}) AS rn
        FROM grab_days WHERE stat_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30') WHERE rn = 1),
j AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY outlet_id, stat_date
                                     ORDER BY sales DESC NULLS LAST, orders DESC NULLS LAST, {_tie_sql(_GOJEK_COLS)}) AS rn
        FROM gojek_days WHERE stat_date BETWEEN DATE '2024-01-01' AND DATE '2025-06-30') WHERE rn = 1)
"""

CLIENT_MIX_SQL = f"""
WITH {LEGACY_CTE},
gs AS (SELECT outlet_id, SUM(COALESCE(new_customers,0)) n, SUM(COALESCE(repeated_customers,0)) r,
              SUM(COALESCE(reactivated_customers,0)) re, SUM(COALESCE(total_customers,0)) t,
              SUM(COALESCE(earned_new_customers,0)) en, SUM(COALESCE(earned_repeated_customers,0)) er,
              SUM(COALESCE(earned_reactivated_customers,0)) ere FROM g GROUP BY 1),
js AS (SELECT outlet_id, SUM(COALESCE(new_client,0)) n, SUM(COALESCE(active_client,0)) a,
              SUM(COALESCE(returned_client,0)) r FROM j GROUP BY 1),
ids AS (SELECT outlet_id FROM gs UNION SELECT outlet_id FROM js)
SELECT ids.outlet_id,
  CAST(COALESCE(gs.n,0) AS BIGINT) grab_new, CAST(COALESCE(gs.r,0) AS BIGINT) grab_repeated,
  CAST(COALESCE(gs.re,0) AS BIGINT) grab_reactivated, CAST(COALESCE(gs.t,0) AS BIGINT) grab_total,
  CAST(COALESCE(gs.en,0) AS BIGINT) grab_earned_new, CAST(COALESCE(gs.er,0) AS BIGINT) grab_earned_repeated,
  CAST(COALESCE(gs.ere,0) AS BIGINT) grab_earned_reactivated, CAST(COALESCE(js.n,0) AS BIGINT) gojek_new,
  CAST(COALESCE(js.a,0) AS BIGINT) gojek_active, CAST(COALESCE(js.r,0) AS BIGINT) gojek_returned,
  CAST(COALESCE(gs.n,0) + COALESCE(js.n,0) AS BIGINT) total_new,
  CAST(COALESCE(gs.t,0) + COALESCE(js.a,0) AS BIGINT) total_unique_upper
FROM ids LEFT JOIN gs USING (outlet_id) LEFT JOIN js USING (outlet_id)
"""

BUDGET_SHARES_SQL = f"""
WITH {LEGACY_CTE},
s AS (SELECT outlet_id, 'grab' p, COALESCE(ads_spend,0) sp, COALESCE(ads_sales,0) sa FROM g
      UNION ALL SELECT outlet_id, 'gojek', COALESCE(ads_spend,0), COALESCE(ads_sales,0) FROM j),
w AS (SELECT outlet_id,
        SUM(CASE WHEN p='grab' THEN sp ELSE 0 END) gsp, SUM(CASE WHEN p='gojek' THEN sp ELSE 0 END) jsp,
        SUM(CASE WHEN p='grab' THEN sa ELSE 0 END) gsa, SUM(CASE WHEN p='gojek' THEN sa ELSE 0 END) jsa FROM s GROUP BY 1)
SELECT outlet_id, CAST(gsp AS BIGINT) grab_ads_spend, CAST(jsp AS BIGINT) gojek_ads_spend,
  CAST(gsp + jsp AS BIGINT) total_ads_spend,
  CASE WHEN gsp + jsp <> 0 THEN gsp * 100.0 / (gsp + jsp) END grab_share_pct,
  CASE WHEN gsp + jsp <> 0 THEN jsp * 100.0 / (gsp + jsp) END gojek_share_pct,
  CASE WHEN gsp <> 0 THEN gsa * 1.0 / gsp END grab_roas, CASE WHEN jsp <> 0 THEN jsa * 1.0 / jsp END gojek_roas,
  CASE WHEN gsp + jsp <> 0 THEN (gsa + jsa) * 1.0 / (gsp + jsp) END total_roas
FROM w
"""

_DAILY = f"""
WITH {LEGACY_CTE},
u AS (SELECT outlet_id, stat_date, 'grab' p, sales, orders FROM g
      UNION ALL SELECT outlet_id, stat_date, 'gojek', sales, orders FROM j),
d AS (SELECT outlet_id, stat_date, SUM(COALESCE(sales,0)) x,
        SUM(CASE WHEN p='grab' THEN COALESCE(sales,0) END) gs, SUM(CASE WHEN p='grab' THEN COALESCE(orders,0) END) go,
        SUM(CASE WHEN p='gojek' THEN COALESCE(sales,0) END) js, SUM(CASE WHEN p='gojek' THEN COALESCE(orders,0) END) jo
      FROM u GROUP BY 1, 2)
"""

WEEKEND_EFFECT_SQL = _DAILY + """
, a AS (SELECT outlet_id, AVG(CASE WHEN isodow(stat_date) >= 6 THEN x END) we, AVG(CASE WHEN isodow(stat_date) < 6 THEN x END) wd
        FROM d GROUP BY 1)
SELECT outlet_id, we weekend_avg, wd weekday_avg,
  CASE WHEN we IS NULL THEN NULL WHEN wd IS NULL OR wd = 0 THEN 0.0 ELSE (we - wd) / wd * 100 END effect_pct FROM a
"""

MONTHLY_DYNAMICS_SQL = _DAILY + """
SELECT outlet_id, strftime(stat_date, '%Y-%m') ym, CAST(SUM(x) AS BIGINT) total_sales,
  CAST(date_diff('day', greatest(date_trunc('month', MIN(stat_date))::DATE, DATE '2024-01-01'),
                 least(last_day(MIN(stat_date)), DATE '2025-06-30')) + 1 AS INTEGER) AS "days",
  SUM(x) * 1.0 / (date_diff('day', greatest(date_trunc('month', MIN(stat_date))::DATE, DATE '2024-01-01'),
                 least(last_day(MIN(stat_date)), DATE '2025-06-30')) + 1) avg_per_day
FROM d GROUP BY 1, 2
"""

WORKDAY_STATS_SQL = _DAILY + """
, a AS (SELECT outlet_id, AVG(x) al, AVG(CASE WHEN isodow(stat_date) < 6 THEN x END) m,
          MIN(CASE WHEN isodow(stat_date) < 6 THEN x END) mn, MAX(CASE WHEN isodow(stat_date) < 6 THEN x END) mx,
          stddev_pop(CASE WHEN isodow(stat_date) < 6 THEN x END) sd, COUNT(CASE WHEN isodow(stat_date) < 6 THEN 1 END) n
        FROM d GROUP BY 1)
SELECT outlet_id, al avg_all_days, CASE WHEN n > 0 THEN m ELSE 0.0 END avg_workdays,
  CASE WHEN n > 0 AND mn <> 0 THEN (mx * 1.0 / mn - 1) * 100 ELSE 0.0 END spread_pct,
  CASE WHEN n > 0 AND m <> 0 THEN sd / m * 100 ELSE 0.0 END cv_pct FROM a
"""

BEST_WORST_DAYS_SQL = _DAILY + """
, r AS (SELECT *, row_number() OVER (PARTITION BY outlet_id ORDER BY x DESC, stat_date) rb,
               row_number() OVER (PARTITION BY outlet_id ORDER BY x ASC, stat_date) rw FROM d)
SELECT outlet_id, 'best' kind, stat_date, CAST(x AS BIGINT) total_sales, CAST(gs AS BIGINT) grab_sales,
       CAST(go AS BIGINT) grab_orders, CAST(js AS BIGINT) gojek_sales, CAST(jo AS BIGINT) gojek_orders FROM r WHERE rb = 1
UNION ALL
SELECT outlet_id, 'worst', stat_date, CAST(x AS BIGINT), CAST(gs AS BIGINT), CAST(go AS BIGINT), CAST(js AS BIGINT),
       CAST(jo AS BIGINT) FROM r WHERE rw = 1
"""

WEEKLY_REVENUE_SQL = f"""
WITH {LEGACY_CTE},
u AS (SELECT outlet_id, stat_date, 'grab' platform, sales, orders FROM g
      UNION ALL SELECT outlet_id, stat_date, 'gojek', sales, orders FROM j)
SELECT outlet_id, platform, CAST(floor(date_diff('day', DATE '2024-01-01', stat_date) / 7) AS INTEGER) week_no,
  (DATE '2024-01-01' + INTERVAL (CAST(floor(date_diff('day', DATE '2024-01-01', stat_date) / 7) AS INTEGER) * 7) DAY)::DATE week_start,
  CAST(SUM(COALESCE(sales,0)) AS BIGINT) sales, CAST(SUM(COALESCE(orders,0)) AS BIGINT) orders,
  CAST(COUNT(DISTINCT stat_date) AS INTEGER) AS "days"
FROM u GROUP BY 1, 2, 3, 4
"""

AD_FUNNEL_SQL = f"""
WITH {LEGACY_CTE},
s AS (SELECT outlet_id, SUM(COALESCE(impressions,0)) imp, SUM(COALESCE(unique_impressions_reach,0)) reach,
        SUM(COALESCE(unique_menu_visits,0)) vis, SUM(COALESCE(unique_add_to_carts,0)) cart,
        SUM(COALESCE(ads_orders,0)) ao0, SUM(COALESCE(unique_conversion_reach,0)) conv,
        SUM(COALESCE(ads_spend,0)) spend, SUM(COALESCE(ads_sales,0)) asales FROM g GROUP BY 1),
t AS (SELECT *, CASE WHEN ao0 = 0 THEN conv ELSE ao0 END ao FROM s),
r AS (SELECT *, CASE WHEN ao <> 0 THEN asales * 1.0 / ao END av, CASE WHEN cart <> 0 THEN ao * 1.0 / cart END c2o FROM t)
SELECT outlet_id, CAST(imp AS BIGINT) impressions, CAST(reach AS BIGINT) unique_reach, CAST(vis AS BIGINT) menu_visits,
  CAST(cart AS BIGINT) add_to_cart, CAST(ao AS BIGINT) ads_orders, CAST(spend AS BIGINT) ads_spend,
  CAST(asales AS BIGINT) ads_sales,
  CASE WHEN imp <> 0 THEN vis * 1.0 / imp END ctr, CASE WHEN vis <> 0 THEN ao * 1.0 / vis END conv_click_to_order,
  c2o conv_cart_to_order, CASE WHEN imp <> 0 THEN ao * 1.0 / imp END show_to_order,
  CASE WHEN vis <> 0 THEN 1 - cart * 1.0 / vis END bounce_rate, CASE WHEN cart <> 0 THEN 1 - ao * 1.0 / cart END abandoned_carts_rate,
  av avg_ads_order_value, CASE WHEN vis <> 0 THEN spend * 1.0 / vis END cpc, CASE WHEN ao <> 0 THEN spend * 1.0 / ao END cpa,
  CASE WHEN av IS NOT NULL THEN 0.1 * greatest(vis - cart, 0) * COALESCE(c2o, 0) * av END uplift_bounce,
  CASE WHEN av IS NOT NULL THEN greatest(cart - ao, 0) * av END uplift_abandoned,
  CASE WHEN av IS NOT NULL THEN 0.1 * greatest(vis - cart, 0) * COALESCE(c2o, 0) * av + greatest(cart - ao, 0) * av END uplift_total
FROM r
"""

MONTHLY_ROAS_SQL = f"""
WITH {LEGACY_CTE},
u AS (SELECT outlet_id, stat_date, 'grab' platform, ads_spend, ads_sales FROM g
      UNION ALL SELECT outlet_id, stat_date, 'gojek', ads_spend, ads_sales FROM j)
SELECT outlet_id, strftime(stat_date, '%Y-%m') ym, platform, CAST(SUM(COALESCE(ads_spend,0)) AS BIGINT) ads_spend,
  CAST(SUM(COALESCE(ads_sales,0)) AS BIGINT) ads_sales,
  CASE WHEN SUM(COALESCE(ads_spend,0)) <> 0 THEN SUM(COALESCE(ads_sales,0)) * 1.0 / SUM(COALESCE(ads_spend,0)) END roas
FROM u GROUP BY 1, 2, 3
"""

_CHANNEL_SUMS = f"""
WITH {LEGACY_CTE},
u AS (SELECT outlet_id, 'grab' platform, sales, payouts, ads_spend, ads_sales, ads_orders FROM g
      UNION ALL SELECT outlet_id, 'gojek', sales, payouts, ads_spend, ads_sales, 0 FROM j),
o AS (SELECT DISTINCT outlet_id FROM u),
p AS (SELECT * FROM (VALUES ('grab'), ('gojek')) t(platform)),
c AS (SELECT o.outlet_id, p.platform, COALESCE(SUM(COALESCE(sales,0)),0) sales, COALESCE(SUM(COALESCE(payouts,0)),0) payouts,
        COALESCE(SUM(COALESCE(ads_spend,0)),0) ads_spend, COALESCE(SUM(COALESCE(ads_sales,0)),0) ads_sales,
        COALESCE(SUM(COALESCE(ads_orders,0)),0) ads_orders
      FROM o CROSS JOIN p LEFT JOIN u ON u.outlet_id = o.outlet_id AND u.platform = p.platform GROUP BY 1, 2),
a AS (SELECT * FROM c UNION ALL
      SELECT outlet_id, 'total', SUM(sales), SUM(payouts), SUM(ads_spend), SUM(ads_sales), SUM(ads_orders) FROM c GROUP BY 1)
"""

FINANCE_TOTALS_SQL = _CHANNEL_SUMS + """
, f AS (SELECT *, sales - payouts - ads_spend commission FROM a)
SELECT outlet_id, platform, CAST(sales AS BIGINT) sales, CAST(payouts AS BIGINT) payouts, CAST(ads_spend AS BIGINT) ads_spend,
  CAST(ads_sales AS BIGINT) ads_sales, CAST(ads_orders AS BIGINT) ads_orders, CAST(commission AS BIGINT) commission,
  CASE WHEN sales <> 0 THEN commission * 1.0 / sales END take_rate,
  CASE WHEN ads_spend <> 0 THEN (ads_sales - CASE WHEN sales <> 0 THEN commission * 1.0 * ads_sales / sales ELSE 0 END) / ads_spend END net_roas,
  CASE WHEN ads_orders <> 0 THEN ads_spend * 1.0 / ads_orders END cpa,
  CASE WHEN ads_orders <> 0 THEN ads_sales * 1.0 / ads_orders END avg_ads_order,
  CASE WHEN ads_orders <> 0 AND sales <> 0 THEN ads_sales * 1.0 / ads_orders * (1 - commission * 1.0 / sales) - ads_spend * 1.0 / ads_orders END contribution_per_ad_order
FROM f
"""

CASH_WATERFALL_SQL = _CHANNEL_SUMS + """
SELECT outlet_id, platform, 1 AS ord, 'sales' step, CAST(sales AS BIGINT) amount FROM a
UNION ALL SELECT outlet_id, platform, 2, 'commission', CAST(sales - payouts - ads_spend AS BIGINT) FROM a
UNION ALL SELECT outlet_id, platform, 3, 'ads_spend', CAST(ads_spend AS BIGINT) FROM a
UNION ALL SELECT outlet_id, platform, 4, 'payouts', CAST(payouts AS BIGINT) FROM a
"""

AD_SALES_SHARE_SQL = _CHANNEL_SUMS + """
SELECT outlet_id, platform, CAST(sales AS BIGINT) sales, CAST(ads_sales AS BIGINT) ads_sales,
  CASE WHEN sales <> 0 THEN ads_sales * 100.0 / sales END ads_share_pct FROM a
"""

MONTHLY_PAYOUTS_SQL = f"""
WITH {LEGACY_CTE},
u AS (SELECT outlet_id, stat_date, 'grab' p, payouts, ads_spend, ads_sales FROM g
      UNION ALL SELECT outlet_id, stat_date, 'gojek', payouts, ads_spend, ads_sales FROM j)
SELECT outlet_id, strftime(stat_date, '%Y-%m') ym, CAST(SUM(COALESCE(payouts,0)) AS BIGINT) payouts,
  CASE WHEN SUM(CASE WHEN p='grab' THEN COALESCE(ads_spend,0) END) <> 0
       THEN SUM(CASE WHEN p='grab' THEN COALESCE(ads_sales,0) END) * 1.0 / SUM(CASE WHEN p='grab' THEN COALESCE(ads_spend,0) END) END roas_grab,
  CASE WHEN SUM(CASE WHEN p='gojek' THEN COALESCE(ads_spend,0) END) <> 0
       THEN SUM(CASE WHEN p='gojek' THEN COALESCE(ads_sales,0) END) * 1.0 / SUM(CASE WHEN p='gojek' THEN COALESCE(ads_spend,0) END) END roas_gojek
FROM u GROUP BY 1, 2
"""

RATING_DISTRIBUTION_SQL = f"""
WITH {LEGACY_CTE},
s AS (SELECT outlet_id, SUM(COALESCE(five_star_ratings,0)) s5, SUM(COALESCE(four_star_ratings,0)) s4,
        SUM(COALESCE(three_star_ratings,0)) s3, SUM(COALESCE(two_star_ratings,0)) s2,
        SUM(COALESCE(one_star_ratings,0)) s1, SUM(COALESCE(orders,0)) o FROM j GROUP BY 1),
t AS (SELECT *, s5 + s4 + s3 + s2 + s1 rated, s1 + s2 neg FROM s)
SELECT outlet_id, CAST(s5 AS BIGINT) stars_5, CAST(s4 AS BIGINT) stars_4, CAST(s3 AS BIGINT) stars_3,
  CAST(s2 AS BIGINT) stars_2, CAST(s1 AS BIGINT) stars_1, CAST(rated AS BIGINT) rated,
  CASE WHEN rated <> 0 THEN (5 * s5 + 4 * s4 + 3 * s3 + 2 * s2 + s1) * 1.0 / rated END satisfaction_index,
  CAST(rated - s5 AS BIGINT) not_5, CASE WHEN rated <> 0 THEN (rated - s5) * 100.0 / rated END not_5_pct,
  CAST(neg AS BIGINT) negative, CASE WHEN rated <> 0 THEN neg * 100.0 / rated END negative_pct,
  CASE WHEN neg <> 0 THEN o * 1.0 / neg END orders_per_negative
FROM t
"""

FAKE_COUNT_LOOKUP_SQL = """
WITH t AS (SELECT lower(platform_text) pt, lower(outlet_text) ot, COALESCE(fake_count, 0) c
           FROM fake_tallies
           WHERE regexp_full_match(tally_date, '\\d{4}-\\d{2}-\\d{2}')
             AND try_strptime(tally_date, '%Y-%m-%d') IS NOT NULL
             AND CAST(try_strptime(tally_date, '%Y-%m-%d') AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-06-30'),
p AS (SELECT * FROM (VALUES ('grab'), ('gojek')) v(platform))
SELECT o.outlet_id, p.platform,
  CAST(COALESCE((SELECT SUM(c) FROM t WHERE contains(t.pt, p.platform) AND contains(t.ot, lower(o.outlet_name))), 0) AS BIGINT) fake_orders
FROM outlets o CROSS JOIN p
"""

OPERATIONS_SUMMARY_SQL = f"""
WITH {LEGACY_CTE},
gw AS (SELECT outlet_id, cancelled_orders, orders,
         CASE WHEN trim(driver_waiting_time) LIKE '{{%' AND json_valid(driver_waiting_time) THEN
           TRY_CAST(COALESCE(
             CASE WHEN json_exists(driver_waiting_time, '$.avg') THEN json_extract_string(driver_waiting_time, '$.avg') END,
             CASE WHEN NOT json_exists(driver_waiting_time, '$.avg') AND json_exists(driver_waiting_time, '$.average') THEN json_extract_string(driver_waiting_time, '$.average') END,
             CASE WHEN NOT json_exists(driver_waiting_time, '$.avg') AND NOT json_exists(driver_waiting_time, '$.average') AND json_exists(driver_waiting_time, '$.minutes') THEN json_extract_string(driver_waiting_time, '$.minutes') END,
             CASE WHEN NOT json_exists(driver_waiting_time, '$.avg') AND NOT json_exists(driver_waiting_time, '$.average') AND NOT json_exists(driver_waiting_time, '$.minutes') AND json_exists(driver_waiting_time, '$.mean') THEN json_extract_string(driver_waiting_time, '$.mean') END) AS DOUBLE) END w
       FROM g),
gs AS (SELECT outlet_id, AVG(CASE WHEN w > 60 THEN w / 60 ELSE w END) wait, SUM(COALESCE(cancelled_orders,0)) c,
         SUM(COALESCE(orders,0)) o FROM gw GROUP BY 1),
jm AS (SELECT *,
   CASE WHEN regexp_full_match(accepting_time, '\\s*\\d+:\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim(accepting_time), ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(trim(accepting_time), ':', 2) AS DOUBLE) + TRY_CAST(split_part(trim(accepting_time), ':', 3) AS DOUBLE) / 60
        WHEN regexp_full_match(accepting_time, '\\s*\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim(accepting_time), ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(trim(accepting_time), ':', 2) AS DOUBLE)
        WHEN regexp_full_match(accepting_time, '\\s*-?\\d+(\\.\\d+)?\\s*') THEN TRY_CAST(trim(accepting_time) AS DOUBLE) END am,
   CASE WHEN regexp_full_match(preparation_time, '\\s*\\d+:\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim(preparation_time), ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(trim(preparation_time), ':', 2) AS DOUBLE) + TRY_CAST(split_part(trim(preparation_time), ':', 3) AS DOUBLE) / 60
        WHEN regexp_full_match(preparation_time, '\\s*\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim(preparation_time), ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(trim(preparation_time), ':', 2) AS DOUBLE)
        WHEN regexp_full_match(preparation_time, '\\s*-?\\d+(\\.\\d+)?\\s*') THEN TRY_CAST(trim(preparation_time) AS DOUBLE) END pm,
   CASE WHEN regexp_full_match(delivery_time, '\\s*\\d+:\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim(delivery_time), ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(trim(delivery_time), ':', 2) AS DOUBLE) + TRY_CAST(split_part(trim(delivery_time), ':', 3) AS DOUBLE) / 60
        WHEN regexp_full_match(delivery_time, '\\s*\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim(delivery_time), ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(trim(delivery_time), ':', 2) AS DOUBLE)
        WHEN regexp_full_match(delivery_time, '\\s*-?\\d+(\\.\\d+)?\\s*') THEN TRY_CAST(trim(delivery_time) AS DOUBLE) END dm
   FROM j),
js AS (SELECT outlet_id, AVG(am) a, AVG(pm) p, AVG(dm) d, AVG(driver_waiting) w, SUM(COALESCE(cancelled_orders,0)) c,
         SUM(COALESCE(lost_orders,0)) l, SUM(COALESCE(orders,0)) o FROM jm GROUP BY 1),
ids AS (SELECT outlet_id FROM gs UNION SELECT outlet_id FROM js)
SELECT ids.outlet_id, gs.wait grab_wait_avg, js.a gojek_accept_avg, js.p gojek_prep_avg, js.d gojek_delivery_avg,
  js.w gojek_wait_avg, CAST(COALESCE(gs.c,0) AS BIGINT) grab_cancelled, CAST(COALESCE(js.c,0) AS BIGINT) gojek_cancelled,
  CAST(COALESCE(js.l,0) AS BIGINT) gojek_lost, CAST(COALESCE(gs.c,0) + COALESCE(js.c,0) AS BIGINT) total_cancelled,
  CASE WHEN COALESCE(gs.o,0) + COALESCE(js.o,0) <> 0 THEN (COALESCE(gs.c,0) + COALESCE(js.c,0)) * 100.0 / (COALESCE(gs.o,0) + COALESCE(js.o,0)) END cancel_rate_pct
FROM ids LEFT JOIN gs USING (outlet_id) LEFT JOIN js USING (outlet_id)
"""

OUTAGE_EVENTS_LOSS_SQL = f"""
WITH {LEGACY_CTE},
cs AS (SELECT outlet_id, 'grab' platform, SUM(COALESCE(sales,0)) s FROM g GROUP BY 1
       UNION ALL SELECT outlet_id, 'gojek', SUM(COALESCE(sales,0)) FROM j GROUP BY 1),
ev AS (SELECT outlet_id, 'grab' platform, stat_date, offline_rate / 60.0 AS "hours" FROM g WHERE offline_rate >= 60
       UNION ALL
       SELECT outlet_id, 'gojek', stat_date,
              (CAST(split_part(trim(close_time), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim(close_time), ':', 2) AS BIGINT) * 60
               + CAST(split_part(trim(close_time), ':', 3) AS BIGINT)) / 3600.0
       FROM j WHERE regexp_full_match(close_time, '\\s*\\d+:\\d+:\\d+\\s*')
         AND CAST(split_part(trim(close_time), ':', 1) AS BIGINT) * 3600 + CAST(split_part(trim(close_time), ':', 2) AS BIGINT) * 60
             + CAST(split_part(trim(close_time), ':', 3) AS BIGINT) >= 3600),
l AS (SELECT ev.*, COALESCE(cs.s, 0) / (547.0 * 24) hourly_revenue, hours * COALESCE(cs.s, 0) / (547.0 * 24) loss
      FROM ev LEFT JOIN cs USING (outlet_id, platform)),
tot AS (SELECT outlet_id, SUM(s) s FROM cs GROUP BY 1)
SELECT l.outlet_id, platform, stat_date, hours, hourly_revenue, loss,
  CASE WHEN tot.s <> 0 THEN SUM(loss) OVER (PARTITION BY l.outlet_id) * 100.0 / tot.s END loss_pct_of_sales
FROM l LEFT JOIN tot USING (outlet_id)
"""

EXEC_CHANNEL_SUMMARY_SQL = f"""
WITH {LEGACY_CTE},
fk AS ({FAKE_COUNT_LOOKUP_SQL}),
c AS (SELECT outlet_id, 'grab' platform, SUM(COALESCE(sales,0)) sales, SUM(COALESCE(orders,0)) orders,
        SUM(COALESCE(cancelled_orders,0)) canc, 0 lost, SUM(COALESCE(ads_spend,0)) sp, SUM(COALESCE(ads_sales,0)) sa,
        AVG(rating) r FROM g GROUP BY 1
      UNION ALL
      SELECT outlet_id, 'gojek', SUM(COALESCE(sales,0)), SUM(COALESCE(orders,0)), SUM(COALESCE(cancelled_orders,0)),
        SUM(COALESCE(lost_orders,0)), SUM(COALESCE(ads_spend,0)), SUM(COALESCE(ads_sales,0)), AVG(rating) FROM j GROUP BY 1),
cf AS (SELECT c.*, COALESCE(fk.fake_orders, 0) fake,
         greatest(orders - canc - lost - COALESCE(fk.fake_orders, 0), 0) succ
       FROM c LEFT JOIN fk USING (outlet_id, platform)),
tot AS (SELECT outlet_id, 'total' platform, SUM(sales) sales, SUM(orders) orders, SUM(canc) canc, SUM(lost) lost,
          SUM(sp) sp, SUM(sa) sa, COALESCE((SELECT SUM(fake_orders) FROM fk WHERE fk.outlet_id = cf.outlet_id), 0) fake, SUM(succ) succ,
          MAX(CASE WHEN platform='grab' THEN r END) rg, MAX(CASE WHEN platform='gojek' THEN r END) rj,
          SUM(CASE WHEN platform='grab' THEN orders END) og, SUM(CASE WHEN platform='gojek' THEN orders END) oj
        FROM cf GROUP BY 1),
al AS (SELECT outlet_id, platform, sales, orders, canc, lost, fake, succ, r, sp, sa FROM cf
       UNION ALL
       SELECT outlet_id, platform, sales, orders, canc, lost, fake, succ,
         CASE WHEN rg IS NOT NULL AND rj IS NOT NULL AND og + oj > 0 THEN (rg * og + rj * oj) / (og + oj) ELSE COALESCE(rg, rj) END,
         sp, sa FROM tot)
SELECT outlet_id, platform, CAST(sales AS BIGINT) sales, CAST(orders AS BIGINT) orders, CAST(canc AS BIGINT) cancelled_orders,
  CAST(lost AS BIGINT) lost_orders, CAST(fake AS BIGINT) fake_orders, CAST(succ AS BIGINT) successful_orders,
  CASE WHEN succ <> 0 THEN sales * 1.0 / succ END aov, r rating_avg, CAST(sp AS BIGINT) ads_spend, CAST(sa AS BIGINT) ads_sales,
  CASE WHEN sp <> 0 THEN sa * 1.0 / sp END roas
FROM al
"""
