"""Report rendering: every section is a DataFrame of text lines (outlet_id, section, ord, line) built
from the report blocks; a report is the lines of one outlet in (section, ord) order joined by
newlines. Lines per outlet are bounded by the report layout, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions.text import fmt_hms, fmt_idr, fmt_num, fmt_pct, fmt_rate


def lines(df: DataFrame, section: int, items: list) -> DataFrame:
    """One line per item for every row of ``df`` (which has outlet_id); ``items`` are (ord, Column)."""
    arr = F.array(*[F.struct(F.lit(o).alias("ord"), c.alias("line")) for o, c in items])
    return df.select("outlet_id", F.lit(section).alias("section"), F.explode(arr).alias("l")).select(
        "outlet_id", "section", F.col("l.ord").alias("ord"), F.col("l.line").alias("line"))


def heading(outlets: DataFrame, section: int, title: str) -> DataFrame:
    return outlets.select("outlet_id", F.lit(section).alias("section"), F.lit(0).alias("ord"),
                          F.lit(f"{section}. {title}").alias("line"))


def render(all_lines: DataFrame, key: str = "outlet_id") -> DataFrame:
    """(key, report_text): the lines of each key in section and line order."""
    return (all_lines.groupBy(key)
            .agg(F.sort_array(F.collect_list(F.struct("section", "ord", "line"))).alias("_l"))
            .select(key, F.array_join(F.transform("_l", lambda x: x["line"]), "\n").alias("report_text")))


# --- section builders -------------------------------------------------------------------------------

def exec_lines(exec_summary: DataFrame, section: int = 1) -> DataFrame:
    t = exec_summary.where(F.col("platform") == "total")
    ch = exec_summary.where(F.col("platform") != "total")
    head = lines(t, section, [
        (1, F.concat(F.lit("Revenue: "), fmt_idr("sales"))),
        (2, F.concat(F.lit("Orders: "), fmt_num("orders"), F.lit(", successful "), fmt_num("successful_orders"),
                     F.lit(" (cancelled "), fmt_num("cancelled_orders"), F.lit(", lost "), fmt_num("lost_orders"),
                     F.lit(", fake "), fmt_num("fake_orders"), F.lit(")"))),
        (3, F.concat(F.lit("Average check: "), fmt_idr("aov"), F.lit("; rating "), fmt_rate("rating_avg"))),
        (4, F.concat(F.lit("Ad spend: "), fmt_idr("ads_spend"), F.lit(", ad sales "), fmt_idr("ads_sales"),
                     F.lit(", ROAS "), fmt_rate("roas"))),
    ])
    per = (ch.select("outlet_id", F.lit(section).alias("section"),
                     F.when(F.col("platform") == "grab", 10).otherwise(11).alias("ord"),
                     F.concat(F.upper("platform"), F.lit(": "), fmt_idr("sales"), F.lit(", "), fmt_num("orders"),
                              F.lit(" orders, check "), fmt_idr("aov"), F.lit(", rating "), fmt_rate("rating_avg"),
                              F.lit(", ROAS "), fmt_rate("roas")).alias("line")))
    return head.unionByName(per)


def trend_lines(weekend: DataFrame, workday: DataFrame, best_worst: DataFrame, monthly: DataFrame,
                section: int = 2) -> DataFrame:
    w = lines(weekend, section, [(1, F.concat(F.lit("Weekend vs weekdays: "), fmt_idr("weekend_avg"), F.lit(" vs "),
                                             fmt_idr("weekday_avg"), F.lit(" per day ("), fmt_pct("effect_pct"),
                                             F.lit(")")))])
    wd = lines(workday, section, [(2, F.concat(F.lit("Weekday level: "), fmt_idr("avg_workdays"), F.lit(", spread "),
                                              fmt_pct("spread_pct"), F.lit(", variation "), fmt_pct("cv_pct"),
                                              F.lit("; all days "), fmt_idr("avg_all_days")))])
    bw = best_worst.select("outlet_id", F.lit(section).alias("section"),
                           F.when(F.col("kind") == "best", 3).otherwise(4).alias("ord"),
                           F.concat(F.initcap("kind"), F.lit(" day: "), F.col("stat_date").cast("string"), F.lit(" "),
                                    fmt_idr("total_sales"), F.lit(" (grab "), fmt_idr("grab_sales"), F.lit(", gojek "),
                                    fmt_idr("gojek_sales"), F.lit(")")).alias("line"))
    mo = monthly.select("outlet_id", F.lit(section).alias("section"),
                        (F.lit(100) + F.regexp_replace("ym", "-", "").cast("int") % 100000).alias("ord"),
                        F.concat(F.col("ym"), F.lit(": "), fmt_idr("total_sales"), F.lit(" over "),
                                 F.col("days").cast("string"), F.lit(" days, "), fmt_idr("avg_per_day"),
                                 F.lit(" per day")).alias("line"))
    return w.unionByName(wd).unionByName(bw).unionByName(mo)


def client_lines(clients: DataFrame, section: int = 3) -> DataFrame:
    return lines(clients, section, [
        (1, F.concat(F.lit("GRAB customers: new "), fmt_num("grab_new"), F.lit(", repeat "), fmt_num("grab_repeated"),
                     F.lit(", reactivated "), fmt_num("grab_reactivated"))),
        (2, F.concat(F.lit("GRAB revenue by type: new "), fmt_idr("grab_earned_new"), F.lit(", repeat "),
                     fmt_idr("grab_earned_repeated"), F.lit(", reactivated "), fmt_idr("grab_earned_reactivated"))),
        (3, F.concat(F.lit("GOJEK clients: new "), fmt_num("gojek_new"), F.lit(", active "), fmt_num("gojek_active"),
                     F.lit(", returned "), fmt_num("gojek_returned"))),
        (4, F.concat(F.lit("Unique customers (upper bound): "), fmt_num("total_unique_upper"))),
    ])


def marketing_lines(funnel: DataFrame, budgets: DataFrame, monthly_roas: DataFrame, section: int = 4) -> DataFrame:
    f = lines(funnel, section, [
        (1, F.concat(F.lit("Funnel (GRAB): impressions "), fmt_num("impressions"), F.lit(" → visits "),
                     fmt_num("menu_visits"), F.lit(" → carts "), fmt_num("add_to_cart"), F.lit(" → ad orders "),
                     fmt_num("ads_orders"))),
        (2, F.concat(F.lit("CTR "), fmt_pct(F.col("ctr") * 100), F.lit(", click→order "),
                     fmt_pct(F.col("conv_click_to_order") * 100), F.lit(", cart→order "),
                     fmt_pct(F.col("conv_cart_to_order") * 100), F.lit(", bounce "), fmt_pct(F.col("bounce_rate") * 100),
                     F.lit(", abandoned carts "), fmt_pct(F.col("abandoned_carts_rate") * 100))),
        (3, F.concat(F.lit("CPC "), fmt_idr("cpc"), F.lit(", CPA "), fmt_idr("cpa"), F.lit(", average ad order "),
                     fmt_idr("avg_ads_order_value"))),
        (4, F.concat(F.lit("Uplift: fewer bounces "), fmt_idr("uplift_bounce"), F.lit(", no abandoned carts "),
                     fmt_idr("uplift_abandoned"), F.lit(", total "), fmt_idr("uplift_total"))),
    ])
    b = lines(budgets, section, [
        (5, F.concat(F.lit("Ad budget: grab "), fmt_idr("grab_ads_spend"), F.lit(" ("), fmt_pct("grab_share_pct"),
                     F.lit("), gojek "), fmt_idr("gojek_ads_spend"), F.lit(" ("), fmt_pct("gojek_share_pct"),
                     F.lit("); ROAS grab "), fmt_rate("grab_roas"), F.lit(", gojek "), fmt_rate("gojek_roas"),
                     F.lit(", total "), fmt_rate("total_roas")))])
    m = (monthly_roas.groupBy("outlet_id", "ym")
         .agg(F.max(F.when(F.col("platform") == "grab", F.col("roas"))).alias("rg"),
              F.max(F.when(F.col("platform") == "gojek", F.col("roas"))).alias("rj"))
         .select("outlet_id", F.lit(section).alias("section"),
                 (F.lit(100) + F.regexp_replace("ym", "-", "").cast("int") % 100000).alias("ord"),
                 F.concat(F.lit("ROAS "), F.col("ym"), F.lit(": grab "), fmt_rate("rg"), F.lit(", gojek "),
                          fmt_rate("rj")).alias("line")))
    return f.unionByName(b).unionByName(m)


def finance_lines(finance: DataFrame, section: int = 5) -> DataFrame:
    return finance.select(
        "outlet_id", F.lit(section).alias("section"),
        F.when(F.col("platform") == "total", 1).when(F.col("platform") == "grab", 2).otherwise(3).alias("ord"),
        F.concat(F.upper("platform"), F.lit(": sales "), fmt_idr("sales"), F.lit(" − commission "), fmt_idr("commission"),
                 F.lit(" − ads "), fmt_idr("ads_spend"), F.lit(" = payouts "), fmt_idr("payouts"), F.lit("; take rate "),
                 fmt_pct(F.col("take_rate") * 100), F.lit(", net ROAS "), fmt_rate("net_roas")).alias("line"))


def operations_lines(ops: DataFrame, outages: DataFrame, section: int = 6) -> DataFrame:
    o = lines(ops, section, [
        (1, F.concat(F.lit("Driver wait: grab "), fmt_hms("grab_wait_avg"), F.lit(", gojek "), fmt_hms("gojek_wait_avg"))),
        (2, F.concat(F.lit("GOJEK times: accept "), fmt_hms("gojek_accept_avg"), F.lit(", prepare "),
                     fmt_hms("gojek_prep_avg"), F.lit(", deliver "), fmt_hms("gojek_delivery_avg"))),
        (3, F.concat(F.lit("Cancelled: "), fmt_num("total_cancelled"), F.lit(" ("), fmt_pct("cancel_rate_pct"),
                     F.lit("), lost (gojek) "), fmt_num("gojek_lost"))),
    ])
    summary = outages.groupBy("outlet_id").agg(F.count("*").alias("n"), F.sum("hours").alias("h"),
                                               F.sum("loss").alias("loss"), F.first("loss_pct_of_sales").alias("p"))
    s = lines(summary, section, [(4, F.concat(F.lit("Outages of an hour or more: "), fmt_num("n"), F.lit(" ("),
                                             fmt_num("h", 1), F.lit(" h), estimated loss "), fmt_idr("loss"),
                                             F.lit(" ("), fmt_pct("p", 2), F.lit(" of sales)")))])
    return o.unionByName(s)


def quality_lines(ratings: DataFrame, fakes: DataFrame, section: int = 7) -> DataFrame:
    r = lines(ratings, section, [
        (1, F.concat(F.lit("Ratings (GOJEK): 5★ "), fmt_num("stars_5"), F.lit(", 4★ "), fmt_num("stars_4"),
                     F.lit(", 3★ "), fmt_num("stars_3"), F.lit(", 2★ "), fmt_num("stars_2"), F.lit(", 1★ "),
                     fmt_num("stars_1"))),
        (2, F.concat(F.lit("Satisfaction index "), fmt_rate("satisfaction_index"), F.lit("; not five stars "),
                     fmt_num("not_5"), F.lit(" ("), fmt_pct("not_5_pct"), F.lit("), negative "), fmt_num("negative"),
                     F.lit(" ("), fmt_pct("negative_pct"), F.lit("), orders per negative "),
                     fmt_rate("orders_per_negative", 1))),
    ])
    f = (fakes.groupBy("outlet_id").agg(F.sum("fake_orders").alias("f"))
         .select("outlet_id", F.lit(section).alias("section"), F.lit(3).alias("ord"),
                 F.concat(F.lit("Fake orders tallied: "), fmt_num("f")).alias("line")))
    return r.unionByName(f)


CRITICAL_BLOCKS = ("KEY NUMBERS", "REAL CAUSES", "EXTERNAL FACTORS", "CONCRETE ACTIONS", "FINANCIAL RESULT")


def critical_lines(critical: DataFrame, context: DataFrame, negative: DataFrame, recovery: DataFrame,
                   section: int = 8) -> DataFrame:
    """Critical-days section: summary numbers, every critical day with context, causes and actions."""
    summ = critical.groupBy("outlet_id").agg(
        F.first("critical_count").alias("n"), F.first("days").alias("days"), F.first("median_sales").alias("med"),
        F.first("total_loss").alias("loss"), F.first("critical_share_pct").alias("share"))
    head = lines(summ, section, [
        (1, F.lit(f"{CRITICAL_BLOCKS[0]}:")),
        (2, F.concat(F.lit("Critical days found: "), F.col("n").cast("string"), F.lit(" of "),
                     F.col("days").cast("string"), F.lit(" ("), fmt_pct("share"), F.lit(")"))),
        (3, F.concat(F.lit("Median sales: "), fmt_idr("med"))),
        (4, F.concat(F.lit("Total losses: "), fmt_idr("loss"))),
    ])
    top = critical.join(context.hint("merge"), ["outlet_id", "stat_date"], "left")
    causes = (negative.where(F.col("sign") == "negative")
              .groupBy("outlet_id", "stat_date")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "feature"))),
                                            lambda s: s["feature"]), ", ").alias("causes")))
    rec = (recovery.groupBy("outlet_id", "stat_date")
           .agg(F.first("total_potential").alias("pot"), F.first("recovery_pct").alias("rp")))
    days = top.join(causes.hint("merge"), ["outlet_id", "stat_date"], "left").join(rec.hint("merge"), ["outlet_id", "stat_date"], "left")
    base = F.lit(100) + F.col("rank_in_outlet") * 10
    detail = days.select("outlet_id", F.lit(section).alias("section"), F.explode(F.array(
        F.struct(base.alias("ord"), F.concat(F.lit("🔴 "), F.col("stat_date").cast("string"), F.lit(": "),
                                             fmt_idr("total_sales"), F.lit(" vs median "), fmt_idr("median_sales"),
                                             F.lit(", loss "), fmt_idr("loss")).alias("line")),
        F.struct((base + 1).alias("ord"), F.concat(F.lit(f"   {CRITICAL_BLOCKS[1]}: "),
                                                   F.coalesce("causes", F.lit("no single factor above the limits")))
                 .alias("line")),
        F.struct((base + 2).alias("ord"), F.concat(F.lit(f"   {CRITICAL_BLOCKS[2]}: rain "), F.coalesce("rain_class", F.lit("unknown")),
                                                   F.lit(", holiday "), F.when(F.col("is_holiday") == 1, "yes").otherwise("no"),
                                                   F.lit(", orders "), fmt_num("orders"), F.lit(", check "),
                                                   fmt_idr("avg_check")).alias("line")),
        F.struct((base + 3).alias("ord"), F.concat(F.lit(f"   {CRITICAL_BLOCKS[3]}: potential effect "), fmt_idr("pot"),
                                                   F.lit(" ("), fmt_pct("rp"), F.lit(" of the loss)")).alias("line")),
    )).alias("l")).select("outlet_id", "section", F.col("l.ord").alias("ord"), F.col("l.line").alias("line"))
    tail = lines(summ, section, [(1_000_000, F.concat(F.lit(f"{CRITICAL_BLOCKS[4]}: losses "), fmt_idr("loss"),
                                               F.lit(" over "), F.col("n").cast("string"), F.lit(" critical days")))])
    return head.unionByName(detail).unionByName(tail)


def recommendation_lines(outlets: DataFrame, top_k: DataFrame, categories: DataFrame, actions: DataFrame,
                         readable: DataFrame, section: int = 9) -> DataFrame:
    """Global factors, category shares and actions, repeated for every outlet's report."""
    tk = (top_k.join(readable, "feature", "left")
          .select((F.col("rank") + 10).alias("ord"),
                  F.concat(F.col("rank").cast("string"), F.lit(". "), F.coalesce("readable", "feature"), F.lit(" — "),
                           fmt_pct("impact_percent", 2)).alias("line")))
    cats = categories.select((F.lit(50) + F.when(F.col("category") == "Operations", 0)
                              .when(F.col("category") == "Marketing", 1).when(F.col("category") == "External", 2)
                              .when(F.col("category") == "Quality", 3).otherwise(4)).alias("ord"),
                             F.concat(F.col("category"), F.lit(": "), fmt_pct("share_pct")).alias("line"))
    acts = actions.select((F.lit(80) + F.col("ord")).alias("ord"), F.concat(F.lit("Action: "), F.col("action_code"))
                          .alias("line"))
    glob = tk.unionByName(cats).unionByName(acts)
    # a fixed-size block (≤ k + 5 + 5 lines) attached to every outlet
    return outlets.select("outlet_id").crossJoin(F.broadcast(glob)).select(
        "outlet_id", F.lit(section).alias("section"), "ord", "line")
