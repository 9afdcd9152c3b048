"""Period report blocks computed from the legacy channel exports, for all outlets at once.

Inputs are the collapsed, period-filtered grab and gojek day rows (see ``sources.legacy``). Every
block is a grouped aggregate keyed by outlet (and channel, month or week); per-outlet rows are small,
so after the partial aggregation the shuffles carry one row per key and map task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens import DEFAULT_END, DEFAULT_START
from outletlens.functions.scalars import (clock_minutes, clock_seconds, div, json_wait_minutes, pct, sum0,
                                          year_month)
from outletlens.sources.legacy import collapse_gojek, collapse_grab
from outletlens.sources.tables import read_table

PLATFORMS = ("grab", "gojek")


def legacy_inputs(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END):
    """Collapsed grab and gojek day rows of the period."""
    g = collapse_grab(read_table(spark, base_dir, "grab_days"), start, end)
    j = collapse_gojek(read_table(spark, base_dir, "gojek_days"), start, end)
    return g, j


def _long(g: DataFrame, j: DataFrame, cols: dict[str, tuple]) -> DataFrame:
    """Stack both channels with ``platform``; ``cols`` maps output name → (grab expr, gojek expr)."""
    def side(df, idx, name):
        out = [F.col("outlet_id"), F.lit(name).alias("platform"), F.col("stat_date")]
        for alias, exprs in cols.items():
            e = exprs[idx]
            e = F.lit(None) if e is None else (F.col(e) if isinstance(e, str) else e)
            out.append(e.cast("bigint").alias(alias))
        return df.select(*out)
    return side(g, 0, "grab").unionByName(side(j, 1, "gojek"))


_MONEY = {
    "sales": ("sales", "sales"), "orders": ("orders", "orders"),
    "cancelled_orders": ("cancelled_orders", "cancelled_orders"), "lost_orders": (None, "lost_orders"),
    "ads_spend": ("ads_spend", "ads_spend"), "ads_sales": ("ads_sales", "ads_sales"),
    "payouts": ("payouts", "payouts"), "ads_orders": ("ads_orders", None),
}


def channel_totals(g: DataFrame, j: DataFrame) -> DataFrame:
    """Per (outlet_id, platform) with rows: sums (null as 0) of the money and order columns."""
    long = _long(g, j, _MONEY)
    return long.groupBy("outlet_id", "platform").agg(*[sum0(c).alias(c) for c in _MONEY])


def _with_total(per_channel: DataFrame, sum_cols: list[str]) -> DataFrame:
    total = (per_channel.groupBy("outlet_id")
             .agg(*[F.sum(c).cast("bigint").alias(c) for c in sum_cols])
             .withColumn("platform", F.lit("total")))
    return per_channel.select("outlet_id", "platform", *sum_cols).unionByName(total)


def _all_platform_rows(per_channel: DataFrame, sum_cols: list[str]) -> DataFrame:
    """grab, gojek and total rows for every outlet with rows; a channel without rows has zero sums."""
    outlets = per_channel.select("outlet_id").distinct()
    plats = per_channel.sparkSession.createDataFrame([(p,) for p in PLATFORMS], "platform string")
    grid = outlets.crossJoin(F.broadcast(plats))  # two rows per outlet: a fixed fan-out, not a pair product
    filled = (grid.join(per_channel.select("outlet_id", "platform", *sum_cols), ["outlet_id", "platform"], "left")
              .select("outlet_id", "platform", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                  for c in sum_cols]))
    return _with_total(filled, sum_cols)


# --- executive block ------------------------------------------------------------------------------

def exec_channel_summary(g: DataFrame, j: DataFrame, fakes: DataFrame) -> DataFrame:
    """Per outlet and channel plus total: sums, fakes, successful orders, average check, rating, ROAS.

    ``fakes`` has (outlet_id, platform, fake_orders).
    """
    sums = channel_totals(g, j)
    rating = (g.select("outlet_id", F.lit("grab").alias("platform"), "rating", "orders")
              .unionByName(j.select("outlet_id", F.lit("gojek").alias("platform"), "rating", "orders"))
              .groupBy("outlet_id", "platform").agg(F.avg("rating").alias("rating_avg")))
    ch = (sums.join(rating, ["outlet_id", "platform"], "left")
          .join(fakes, ["outlet_id", "platform"], "left")
          .withColumn("fake_orders", F.coalesce(F.col("fake_orders"), F.lit(0)).cast("bigint"))
          .withColumn("lost_orders", F.when(F.col("platform") == "grab", F.lit(0)).otherwise(F.col("lost_orders"))
                      .cast("bigint"))
          .withColumn("successful_orders",
                      F.greatest(F.col("orders") - F.col("cancelled_orders") - F.col("lost_orders")
                                 - F.col("fake_orders"), F.lit(0)).cast("bigint")))
    sum_cols = ["sales", "orders", "cancelled_orders", "lost_orders", "fake_orders", "successful_orders",
                "ads_spend", "ads_sales"]
    total = (ch.groupBy("outlet_id")
             .agg(*[F.sum(c).cast("bigint").alias(c) for c in sum_cols],
                  F.max(F.when(F.col("platform") == "grab", F.col("rating_avg"))).alias("_rg"),
                  F.max(F.when(F.col("platform") == "gojek", F.col("rating_avg"))).alias("_rj"),
                  F.sum(F.when(F.col("platform") == "grab", F.col("orders"))).alias("_og"),
                  F.sum(F.when(F.col("platform") == "gojek", F.col("orders"))).alias("_oj"))
             .withColumn("rating_avg",
                         F.when(F.col("_rg").isNotNull() & F.col("_rj").isNotNull()
                                & ((F.col("_og") + F.col("_oj")) > 0),
                                (F.col("_rg") * F.col("_og") + F.col("_rj") * F.col("_oj"))
                                / (F.col("_og") + F.col("_oj")))
                         .otherwise(F.coalesce("_rg", "_rj")))
             .withColumn("platform", F.lit("total"))
             .drop("_rg", "_rj", "_og", "_oj", "fake_orders"))
    # a channel without rows still has its tallied fakes
    fakes = fakes.groupBy("outlet_id").agg(F.sum("fake_orders").alias("fake_orders"))
    total = total.join(fakes, "outlet_id", "left").withColumn("fake_orders", F.coalesce("fake_orders", F.lit(0)).cast("bigint"))
    out = ch.select("outlet_id", "platform", *sum_cols, "rating_avg").unionByName(total)
    return out.select("outlet_id", "platform", "sales", "orders", "cancelled_orders", "lost_orders", "fake_orders",
                      "successful_orders", div("sales", "successful_orders").alias("aov"), "rating_avg",
                      "ads_spend", "ads_sales", div("ads_sales", "ads_spend").alias("roas"))


# --- clients, budgets -----------------------------------------------------------------------------

def client_mix(g: DataFrame, j: DataFrame) -> DataFrame:
    gs = g.groupBy("outlet_id").agg(
        sum0("new_customers").alias("grab_new"), sum0("repeated_customers").alias("grab_repeated"),
        sum0("reactivated_customers").alias("grab_reactivated"), sum0("total_customers").alias("grab_total"),
        sum0("earned_new_customers").alias("grab_earned_new"),
        sum0("earned_repeated_customers").alias("grab_earned_repeated"),
        sum0("earned_reactivated_customers").alias("grab_earned_reactivated"))
    js = j.groupBy("outlet_id").agg(sum0("new_client").alias("gojek_new"), sum0("active_client").alias("gojek_active"),
                                    sum0("returned_client").alias("gojek_returned"))
    cols = ["grab_new", "grab_repeated", "grab_reactivated", "grab_total", "grab_earned_new", "grab_earned_repeated",
            "grab_earned_reactivated", "gojek_new", "gojek_active", "gojek_returned"]
    both = gs.join(js, "outlet_id", "full_outer").select(
        "outlet_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return (both.withColumn("total_new", F.col("grab_new") + F.col("gojek_new"))
            .withColumn("total_unique_upper", F.col("grab_total") + F.col("gojek_active")))


def _pivot_channels(per_channel: DataFrame, cols: list[str]) -> DataFrame:
    """(outlet_id, platform, cols…) → one row per outlet with grab_<c>, gojek_<c> (0 when absent)."""
    aggs = []
    for c in cols:
        for p in PLATFORMS:
            aggs.append(F.coalesce(F.sum(F.when(F.col("platform") == p, F.col(c))), F.lit(0)).cast("bigint")
                        .alias(f"{p}_{c}"))
    return per_channel.groupBy("outlet_id").agg(*aggs)


def budget_shares(g: DataFrame, j: DataFrame) -> DataFrame:
    wide = _pivot_channels(channel_totals(g, j), ["ads_spend", "ads_sales"])
    total_spend = F.col("grab_ads_spend") + F.col("gojek_ads_spend")
    return wide.select(
        "outlet_id", "grab_ads_spend", "gojek_ads_spend", total_spend.alias("total_ads_spend"),
        pct("grab_ads_spend", total_spend).alias("grab_share_pct"),
        pct("gojek_ads_spend", total_spend).alias("gojek_share_pct"),
        div("grab_ads_sales", "grab_ads_spend").alias("grab_roas"),
        div("gojek_ads_sales", "gojek_ads_spend").alias("gojek_roas"),
        div(F.col("grab_ads_sales") + F.col("gojek_ads_sales"), total_spend).alias("total_roas"))


# --- sales trends -----------------------------------------------------------------------------------

def daily_sales(g: DataFrame, j: DataFrame) -> DataFrame:
    """Per outlet and day with at least one row: combined sales (null as 0) and channel splits."""
    long = _long(g, j, {"sales": ("sales", "sales"), "orders": ("orders", "orders")})
    return long.groupBy("outlet_id", "stat_date").agg(
        sum0("sales").alias("total_sales"),
        F.sum(F.when(F.col("platform") == "grab", F.coalesce("sales", F.lit(0)))).cast("bigint").alias("grab_sales"),
        F.sum(F.when(F.col("platform") == "grab", F.coalesce("orders", F.lit(0)))).cast("bigint").alias("grab_orders"),
        F.sum(F.when(F.col("platform") == "gojek", F.coalesce("sales", F.lit(0)))).cast("bigint").alias("gojek_sales"),
        F.sum(F.when(F.col("platform") == "gojek", F.coalesce("orders", F.lit(0)))).cast("bigint").alias("gojek_orders"))


def weekend_effect(g: DataFrame, j: DataFrame) -> DataFrame:
    d = daily_sales(g, j).withColumn("_we", F.weekday("stat_date") >= 5)
    agg = d.groupBy("outlet_id").agg(F.avg(F.when(F.col("_we"), F.col("total_sales"))).alias("weekend_avg"),
                                     F.avg(F.when(~F.col("_we"), F.col("total_sales"))).alias("weekday_avg"))
    eff = (F.when(F.col("weekend_avg").isNull(), F.lit(None).cast("double"))
           .when(F.col("weekday_avg").isNull() | (F.col("weekday_avg") == 0), F.lit(0.0))
           .otherwise((F.col("weekend_avg") - F.col("weekday_avg")) / F.col("weekday_avg") * 100))
    return agg.withColumn("effect_pct", eff)


def monthly_dynamics(g: DataFrame, j: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    d = daily_sales(g, j).withColumn("ym", year_month("stat_date"))
    m = d.groupBy("outlet_id", "ym").agg(F.sum("total_sales").cast("bigint").alias("total_sales"),
                                         F.min("stat_date").alias("_any"))
    first = F.trunc("_any", "month")
    lo = F.greatest(first, F.lit(start).cast("date"))
    hi = F.least(F.last_day("_any"), F.lit(end).cast("date"))
    days = (F.datediff(hi, lo) + 1).cast("int")
    return (m.withColumn("days", days)
            .select("outlet_id", "ym", "total_sales", "days", div("total_sales", "days").alias("avg_per_day")))


def workday_stats(g: DataFrame, j: DataFrame) -> DataFrame:
    d = daily_sales(g, j).withColumn("_wd", F.weekday("stat_date") < 5)
    x = F.when(F.col("_wd"), F.col("total_sales").cast("double"))
    agg = d.groupBy("outlet_id").agg(F.avg("total_sales").alias("avg_all_days"), F.avg(x).alias("_mean"),
                                     F.min(x).alias("_min"), F.max(x).alias("_max"),
                                     F.stddev_pop(x).alias("_std"), F.count(x).alias("_n"))
    has = F.col("_n") > 0
    return agg.select(
        "outlet_id", "avg_all_days",
        F.when(has, F.col("_mean")).otherwise(0.0).alias("avg_workdays"),
        F.when(has & (F.col("_min") != 0), (F.col("_max") / F.col("_min") - 1) * 100).otherwise(0.0).alias("spread_pct"),
        F.when(has & (F.col("_mean") != 0), F.col("_std") / F.col("_mean") * 100).otherwise(0.0).alias("cv_pct"))


def best_worst_days(g: DataFrame, j: DataFrame) -> DataFrame:
    d = daily_sales(g, j)
    day = F.struct("stat_date", "total_sales", "grab_sales", "grab_orders", "gojek_sales", "gojek_orders")
    # best: largest sales, earliest date on ties; worst: smallest sales, earliest date on ties
    agg = d.groupBy("outlet_id").agg(
        F.max_by(day, F.struct(F.col("total_sales"), F.negative(F.unix_date("stat_date")))).alias("best"),
        F.min_by(day, F.struct(F.col("total_sales"), F.unix_date("stat_date"))).alias("worst"))
    cols = ["stat_date", "total_sales", "grab_sales", "grab_orders", "gojek_sales", "gojek_orders"]
    best = agg.select("outlet_id", F.lit("best").alias("kind"), *[F.col(f"best.{c}").alias(c) for c in cols])
    worst = agg.select("outlet_id", F.lit("worst").alias("kind"), *[F.col(f"worst.{c}").alias(c) for c in cols])
    return best.unionByName(worst)


def weekly_revenue(g: DataFrame, j: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    long = _long(g, j, {"sales": ("sales", "sales"), "orders": ("orders", "orders")})
    week = F.floor(F.datediff("stat_date", F.lit(start).cast("date")) / 7).cast("int")
    return (long.withColumn("week_no", week)
            .groupBy("outlet_id", "platform", "week_no")
            .agg(sum0("sales").alias("sales"), sum0("orders").alias("orders"),
                 F.countDistinct("stat_date").cast("int").alias("days"))
            .withColumn("week_start", F.date_add(F.lit(start).cast("date"), F.col("week_no") * 7))
            .select("outlet_id", "platform", "week_no", "week_start", "sales", "orders", "days"))


# --- marketing -------------------------------------------------------------------------------------

def ad_funnel(g: DataFrame) -> DataFrame:
    s = g.groupBy("outlet_id").agg(
        sum0("impressions").alias("impressions"), sum0("unique_impressions_reach").alias("unique_reach"),
        sum0("unique_menu_visits").alias("menu_visits"), sum0("unique_add_to_carts").alias("add_to_cart"),
        sum0("ads_orders").alias("_ads_orders"), sum0("unique_conversion_reach").alias("_conv"),
        sum0("ads_spend").alias("ads_spend"), sum0("ads_sales").alias("ads_sales"))
    s = s.withColumn("ads_orders", F.when(F.col("_ads_orders") == 0, F.col("_conv")).otherwise(F.col("_ads_orders")))
    imp, vis, cart, ao = F.col("impressions"), F.col("menu_visits"), F.col("add_to_cart"), F.col("ads_orders")
    avg = div("ads_sales", "ads_orders")
    c2o = div(ao, cart)
    up_b = F.lit(0.1) * F.greatest(vis - cart, F.lit(0)) * F.coalesce(c2o, F.lit(0.0)) * avg
    up_a = F.greatest(cart - ao, F.lit(0)) * avg
    return s.select(
        "outlet_id", "impressions", "unique_reach", "menu_visits", "add_to_cart", "ads_orders", "ads_spend",
        "ads_sales", div(vis, imp).alias("ctr"), div(ao, vis).alias("conv_click_to_order"),
        c2o.alias("conv_cart_to_order"), div(ao, imp).alias("show_to_order"),
        (F.lit(1.0) - div(cart, vis)).alias("bounce_rate"), (F.lit(1.0) - c2o).alias("abandoned_carts_rate"),
        avg.alias("avg_ads_order_value"), div("ads_spend", vis).alias("cpc"), div("ads_spend", ao).alias("cpa"),
        up_b.alias("uplift_bounce"), up_a.alias("uplift_abandoned"), (up_b + up_a).alias("uplift_total"))


def _monthly_channel(g: DataFrame, j: DataFrame, cols: dict) -> DataFrame:
    long = _long(g, j, cols).withColumn("ym", year_month("stat_date"))
    return long.groupBy("outlet_id", "ym", "platform").agg(*[sum0(c).alias(c) for c in cols])


def monthly_roas(g: DataFrame, j: DataFrame) -> DataFrame:
    m = _monthly_channel(g, j, {"ads_spend": ("ads_spend", "ads_spend"), "ads_sales": ("ads_sales", "ads_sales")})
    return m.select("outlet_id", "ym", "platform", "ads_spend", "ads_sales", div("ads_sales", "ads_spend").alias("roas"))


def ad_sales_share(g: DataFrame, j: DataFrame) -> DataFrame:
    rows = _all_platform_rows(channel_totals(g, j), ["sales", "ads_sales"])
    return rows.select("outlet_id", "platform", "sales", "ads_sales", pct("ads_sales", "sales").alias("ads_share_pct"))


# --- finance ---------------------------------------------------------------------------------------

def finance_totals(g: DataFrame, j: DataFrame) -> DataFrame:
    per = channel_totals(g, j)
    rows = _all_platform_rows(per, ["sales", "payouts", "ads_spend", "ads_sales", "ads_orders"])
    # ads orders are a grab metric: gojek shows 0, the total shows grab's value
    rows = rows.withColumn("ads_orders", F.when(F.col("platform") == "gojek", F.lit(0)).otherwise(F.col("ads_orders"))
                           .cast("bigint"))
    commission = (F.col("sales") - F.col("payouts") - F.col("ads_spend")).cast("bigint")
    rows = rows.withColumn("commission", commission)
    take = div("commission", "sales")
    comm_part = F.when(F.col("sales") != 0,
                           F.col("commission").cast("double") * F.col("ads_sales") / F.col("sales")).otherwise(0.0)
    cpa = div("ads_spend", "ads_orders")
    avg_ad = div("ads_sales", "ads_orders")
    return rows.select(
        "outlet_id", "platform", "sales", "payouts", "ads_spend", "ads_sales", "ads_orders", "commission",
        take.alias("take_rate"), div(F.col("ads_sales") - comm_part, F.col("ads_spend")).alias("net_roas"),
        cpa.alias("cpa"), avg_ad.alias("avg_ads_order"), (avg_ad * (F.lit(1.0) - take) - cpa).alias("contribution_per_ad_order"))


def cash_waterfall(g: DataFrame, j: DataFrame) -> DataFrame:
    f = finance_totals(g, j)
    steps = "stack(4, 1, 'sales', sales, 2, 'commission', commission, 3, 'ads_spend', ads_spend, 4, 'payouts', payouts)"
    return f.select("outlet_id", "platform", F.expr(f"{steps} as (ord, step, amount)")).select(
        "outlet_id", "platform", F.col("ord").cast("int"), "step", F.col("amount").cast("bigint"))


def monthly_payouts(g: DataFrame, j: DataFrame) -> DataFrame:
    m = _monthly_channel(g, j, {"payouts": ("payouts", "payouts"), "ads_spend": ("ads_spend", "ads_spend"),
                                "ads_sales": ("ads_sales", "ads_sales")})
    def roas(p):
        spend = F.sum(F.when(F.col("platform") == p, F.col("ads_spend")))
        sales = F.sum(F.when(F.col("platform") == p, F.col("ads_sales")))
        return F.when(spend != 0, sales / spend)
    return m.groupBy("outlet_id", "ym").agg(F.sum("payouts").cast("bigint").alias("payouts"),
                                            roas("grab").alias("roas_grab"), roas("gojek").alias("roas_gojek"))


# --- quality ---------------------------------------------------------------------------------------

_STARS = [(5, "five_star_ratings"), (4, "four_star_ratings"), (3, "three_star_ratings"), (2, "two_star_ratings"),
          (1, "one_star_ratings")]


def rating_distribution(j: DataFrame) -> DataFrame:
    s = j.groupBy("outlet_id").agg(*[sum0(c).alias(f"stars_{k}") for k, c in _STARS], sum0("orders").alias("_orders"))
    rated = sum(F.col(f"stars_{k}") for k, _ in _STARS)
    s = s.withColumn("rated", rated.cast("bigint"))
    idx = div(sum(F.col(f"stars_{k}") * k for k, _ in _STARS), "rated")
    s = (s.withColumn("not_5", (F.col("rated") - F.col("stars_5")).cast("bigint"))
         .withColumn("negative", (F.col("stars_1") + F.col("stars_2")).cast("bigint")))
    return s.select("outlet_id", "stars_5", "stars_4", "stars_3", "stars_2", "stars_1", "rated",
                    idx.alias("satisfaction_index"), "not_5", pct("not_5", "rated").alias("not_5_pct"), "negative",
                    pct("negative", "rated").alias("negative_pct"), div("_orders", "negative").alias("orders_per_negative"))


# --- operations ------------------------------------------------------------------------------------

def operations_summary(g: DataFrame, j: DataFrame) -> DataFrame:
    gs = g.groupBy("outlet_id").agg(
        F.avg(json_wait_minutes("driver_waiting_time", seconds_above=60)).alias("grab_wait_avg"),
        sum0("cancelled_orders").alias("grab_cancelled"), sum0("orders").alias("_go"))
    js = j.groupBy("outlet_id").agg(
        F.avg(clock_minutes("accepting_time")).alias("gojek_accept_avg"),
        F.avg(clock_minutes("preparation_time")).alias("gojek_prep_avg"),
        F.avg(clock_minutes("delivery_time")).alias("gojek_delivery_avg"),
        F.avg("driver_waiting").alias("gojek_wait_avg"),
        sum0("cancelled_orders").alias("gojek_cancelled"), sum0("lost_orders").alias("gojek_lost"),
        sum0("orders").alias("_jo"))
    b = gs.join(js, "outlet_id", "full_outer")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    total = z("grab_cancelled") + z("gojek_cancelled")
    return b.select("outlet_id", "grab_wait_avg", "gojek_accept_avg", "gojek_prep_avg", "gojek_delivery_avg",
                    "gojek_wait_avg", z("grab_cancelled").alias("grab_cancelled"),
                    z("gojek_cancelled").alias("gojek_cancelled"), z("gojek_lost").alias("gojek_lost"),
                    total.alias("total_cancelled"), pct(total, z("_go") + z("_jo")).alias("cancel_rate_pct"))


def outage_events_loss(g: DataFrame, j: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    period_hours = ((_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1) * 24
    sales = channel_totals(g, j).select("outlet_id", "platform", "sales")
    ge = (g.where(F.col("offline_rate") >= 60)
          .select("outlet_id", F.lit("grab").alias("platform"), "stat_date", (F.col("offline_rate") / 60).alias("hours")))
    secs = clock_seconds("close_time")
    je = (j.where(secs >= 3600)
          .select("outlet_id", F.lit("gojek").alias("platform"), "stat_date", (secs / 3600.0).alias("hours")))
    ev = (ge.unionByName(je).join(sales, ["outlet_id", "platform"], "left")
          .withColumn("hourly_revenue", F.coalesce(F.col("sales"), F.lit(0)) / F.lit(float(period_hours)))
          .withColumn("loss", F.col("hours") * F.col("hourly_revenue")))
    outlet_sales = sales.groupBy("outlet_id").agg(F.sum("sales").alias("_all_sales"))
    w = Window.partitionBy("outlet_id")
    return (ev.join(outlet_sales, "outlet_id", "left")
            .withColumn("loss_pct_of_sales", pct(F.sum("loss").over(w), "_all_sales"))
            .select("outlet_id", "platform", "stat_date", "hours", "hourly_revenue", "loss", "loss_pct_of_sales"))
