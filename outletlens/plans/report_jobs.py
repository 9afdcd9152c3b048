"""Report jobs: section line tables and rendered text reports for every outlet of one period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens import DEFAULT_END, DEFAULT_START
from outletlens.models import factors
from outletlens.operators import anomaly, channel_reports as cr, report_text as rt
from outletlens.operators.saved_reports import report_text_metrics
from outletlens.plans import model_jobs
from outletlens.plans.channel_jobs import fake_count_lookup_job
from outletlens.plans.dataset_jobs import seasonal_context_job
from outletlens.plans.tables_io import written
from outletlens.sources.tables import read_table


def _legacy(spark, base_dir, start, end):
    """The collapsed exports of the period, written once: the blocks of a report read them over and over."""
    g, j = cr.legacy_inputs(spark, base_dir, start, end)
    return written(g, "report_grab_days"), written(j, "report_gojek_days")


def _fakes(spark, base_dir, start, end):
    return written(fake_count_lookup_job(spark, base_dir, start, end), "report_fake_counts")


def _trends(g, j, start, end):
    return rt.trend_lines(cr.weekend_effect(g, j), cr.workday_stats(g, j), cr.best_worst_days(g, j),
                          cr.monthly_dynamics(g, j, start, end))


def _quality(spark, base_dir, g, j, fakes):
    """Quality lines of the outlets with rows in the period; others have no report."""
    return rt.quality_lines(cr.rating_distribution(j), fakes.join(_outlets(spark, base_dir, g, j), "outlet_id", "left_semi"), 7)


def _marketing(g, j, section=4):
    return rt.marketing_lines(cr.ad_funnel(g), cr.budget_shares(g, j), cr.monthly_roas(g, j), section)


def _outlets(spark, base_dir, g, j):
    return g.select("outlet_id").unionByName(j.select("outlet_id")).distinct()


def _with_headings(outlets: DataFrame, body: DataFrame, titles: dict[int, str]) -> DataFrame:
    out = body
    for sec, title in titles.items():
        out = out.unionByName(rt.heading(outlets, sec, title))
    return out


def marketing_report_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                         year: int = 2024) -> DataFrame:
    """Marketing section lines per outlet, with the year's tourist-season context."""
    g, j = _legacy(spark, base_dir, start, end)
    body = _marketing(g, j, 4)
    season = seasonal_context_job(spark, base_dir, year)
    peak = season.agg(F.max_by("ym", F.col("is_peak").cast("int")).alias("peak"),
                      F.max_by("ym", F.col("is_low").cast("int")).alias("low"))
    ctx = (_outlets(spark, base_dir, g, j).crossJoin(peak)  # one-row frame
           .select("outlet_id", F.lit(4).alias("section"), F.lit(900).alias("ord"),
                   F.concat(F.lit(f"Tourist season {year}: peak "), F.coalesce("peak", F.lit("—")), F.lit(", low "),
                            F.coalesce("low", F.lit("—"))).alias("line")))
    return _with_headings(_outlets(spark, base_dir, g, j), body.unionByName(ctx), {4: "MARKETING"})


def finance_report_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    g, j = _legacy(spark, base_dir, start, end)
    body = rt.finance_lines(cr.finance_totals(g, j), 5)
    monthly = cr.monthly_payouts(g, j).select(
        "outlet_id", F.lit(5).alias("section"), (F.lit(100) + F.regexp_replace("ym", "-", "").cast("int") % 100000)
        .alias("ord"), F.concat(F.lit("Payouts "), F.col("ym"), F.lit(": "), rt.fmt_idr("payouts"),
                                F.lit(", ROAS grab "), rt.fmt_rate("roas_grab"), F.lit(", gojek "),
                                rt.fmt_rate("roas_gojek")).alias("line"))
    return _with_headings(_outlets(spark, base_dir, g, j), body.unionByName(monthly), {5: "FINANCE"})


def quality_report_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    g, j = _legacy(spark, base_dir, start, end)
    body = _quality(spark, base_dir, g, j, _fakes(spark, base_dir, start, end))
    return _with_headings(_outlets(spark, base_dir, g, j), body, {7: "SERVICE QUALITY"})


def operations_report_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    g, j = _legacy(spark, base_dir, start, end)
    body = rt.operations_lines(cr.operations_summary(g, j), cr.outage_events_loss(g, j, start, end), 6)
    return _with_headings(_outlets(spark, base_dir, g, j), body, {6: "OPERATIONS"})


def _basic_lines(spark, base_dir, start, end):
    g, j = _legacy(spark, base_dir, start, end)
    fakes = _fakes(spark, base_dir, start, end)
    body = (rt.exec_lines(cr.exec_channel_summary(g, j, fakes), 1)
            .unionByName(_trends(g, j, start, end))
            .unionByName(rt.client_lines(cr.client_mix(g, j), 3))
            .unionByName(_marketing(g, j, 4))
            .unionByName(rt.finance_lines(cr.finance_totals(g, j), 5)))
    titles = {1: "EXECUTIVE SUMMARY", 2: "SALES TRENDS", 3: "CUSTOMERS", 4: "MARKETING", 5: "FINANCE"}
    return _with_headings(_outlets(spark, base_dir, g, j), body, titles), g, j, fakes


def basic_report_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Executive, trend, customer, marketing and finance blocks rendered per outlet."""
    body, *_ = _basic_lines(spark, base_dir, start, end)
    return rt.render(body).select("outlet_id", F.lit(start).cast("date").alias("period_start"),
                                  F.lit(end).cast("date").alias("period_end"), "report_text")


def _critical_lines(spark, bundle, stored: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END):
    dataset = stored.where(F.col("stat_date").between(start, end))
    crit = anomaly.critical_days(dataset)
    context = anomaly.critical_day_context(crit, dataset)
    att = model_jobs.attribution_table(spark, bundle, stored)
    neg = factors.negative_factor_days(att, crit)
    rec = factors.recovery_potential(neg, crit)
    return rt.critical_lines(crit, context, neg, rec, 8), crit


def critical_days_report_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Critical-days section lines per outlet: numbers, context, causes and the recovery plan."""
    body, crit = _critical_lines(spark, *model_jobs._stored(spark, base_dir), start, end)
    return _with_headings(crit.select("outlet_id").distinct(), body, {8: "🚨 CRITICAL DAYS"})


def _recommendation_lines(spark, bundle, stored: DataFrame, outlets, start: str = DEFAULT_START, end: str = DEFAULT_END):
    """Recommendations from the factors of the period's critical days."""
    attribution = model_jobs.attribution_table(spark, bundle, stored)
    imp = factors.factor_importance_groups(attribution.where(F.col("stat_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    top = factors.factor_top_k(imp)
    cats = factors.category_contribution(imp)
    acts = factors.action_rules(cats)
    readable = factors.readable_features(imp.select("feature"))
    return rt.recommendation_lines(outlets, top, cats, acts, readable, 9)


def recommendations_job(spark, base_dir: str) -> DataFrame:
    """Recommendation section lines (top factors with readable names, category shares, actions)."""
    bundle, stored = model_jobs._stored(spark, base_dir)
    outlets = stored.select("outlet_id").distinct()
    return _with_headings(outlets, _recommendation_lines(spark, bundle, stored, outlets), {9: "RECOMMENDATIONS"})


def _version_lines(spark, bundle, outlets):
    """The model data version line (fingerprint, rows, dates, champion) under every report banner."""
    from outletlens.functions.text import version_banner
    fp = spark.read.parquet(f"{bundle.root}/fingerprint").withColumn("champion", F.lit(bundle.champion))
    return (outlets.crossJoin(F.broadcast(version_banner(fp)))  # a single line per outlet
            .select("outlet_id", F.lit(0).alias("section"), F.lit(1).alias("ord"), "line"))


def full_report_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """The nine-section text report of every outlet for the period."""
    basic, g, j, fakes = _basic_lines(spark, base_dir, start, end)
    ops = rt.operations_lines(cr.operations_summary(g, j), cr.outage_events_loss(g, j, start, end), 6)
    quality = _quality(spark, base_dir, g, j, fakes)
    bundle, stored = model_jobs._stored(spark, base_dir)
    crit, _ = _critical_lines(spark, bundle, stored, start, end)
    outlets = _outlets(spark, base_dir, g, j)
    recs = _recommendation_lines(spark, bundle, stored, outlets, start, end)
    titles = {6: "OPERATIONS", 7: "SERVICE QUALITY", 8: "🚨 CRITICAL DAYS", 9: "RECOMMENDATIONS"}
    body = _with_headings(outlets, ops.unionByName(quality).unionByName(crit).unionByName(recs), titles)
    names = read_table(spark, base_dir, "outlets").select("outlet_id", "outlet_name")
    banner = (outlets.join(names, "outlet_id", "left")
              .select("outlet_id", F.lit(0).alias("section"), F.lit(0).alias("ord"),
                      F.concat(F.lit("REPORT "), F.coalesce("outlet_name", F.col("outlet_id").cast("string")),
                               F.lit(f" {start}..{end}")).alias("line")))
    version = _version_lines(spark, bundle, outlets)
    return rt.render(basic.unionByName(body).unionByName(banner).unionByName(version)).select(
        "outlet_id", F.lit(start).cast("date").alias("period_start"), F.lit(end).cast("date").alias("period_end"),
        "report_text")


def holiday_page_extract_job(spark, base_dir: str) -> DataFrame:
    """Dated local events announced on downloaded pages."""
    from outletlens.sources.pages import holiday_page_extract
    return holiday_page_extract(read_table(spark, base_dir, "holiday_pages"))


def short_report_job(spark, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Four sections per outlet from the daily dataset: summary with the model's expectation and main factors, weekend
    effect, best and worst days, anomalous days by the robust (MAD) score."""
    from outletlens.plans.anomaly_jobs import daily_context
    from outletlens.sources.calendars import visitor_flow_daily
    d = daily_context(spark, base_dir, start, end)
    flow = visitor_flow_daily(read_table(spark, base_dir, "visitor_sheets")).select(
        F.col("date").alias("stat_date"), "tourist_flow")
    d = written(d.join(F.broadcast(flow), "stat_date", "left"), "report_days")  # every section reads the days again
    x = F.col("total_sales")
    summary = d.groupBy("outlet_id").agg(F.sum(x).alias("sales"), F.sum("orders_count").alias("orders"),
                                         F.count("*").alias("days"), F.avg("tourist_flow").alias("flow"),
                                         F.avg(F.when(F.weekday("stat_date") >= 5, x)).alias("we"),
                                         F.avg(F.when(F.weekday("stat_date") < 5, x)).alias("wd"))
    s1 = rt.lines(summary, 1, [
        (1, F.concat(F.lit("Sales: "), rt.fmt_idr("sales"), F.lit(" over "), F.col("days").cast("string"),
                     F.lit(" days, "), rt.fmt_num("orders"), F.lit(" orders, average order "),
                     rt.fmt_idr(F.col("sales") / F.when(F.col("orders") != 0, F.col("orders"))))),
        (2, F.concat(F.lit("Average daily tourist arrivals: "), rt.fmt_num("flow"))),
    ])
    bundle, stored = model_jobs._stored(spark, base_dir)
    predicted = model_jobs.daily_sales_summary_job(spark, base_dir, start, end, bundle)
    s1 = s1.unionByName(rt.lines(predicted, 1, [(3, F.concat(F.lit("Sales expected by the model: "), rt.fmt_idr("predicted_sales")))]))
    top = factors.factor_top_k(factors.factor_importance_groups(model_jobs.attribution_table(spark, bundle, stored)), 5)
    named = top.join(factors.readable_features(top.select("feature")), "feature").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "readable"))), lambda x: x["readable"]), ", ").alias("names"))
    s1 = s1.unionByName(d.select("outlet_id").distinct().crossJoin(F.broadcast(named)).select(  # one line for all outlets
        "outlet_id", F.lit(1).alias("section"), F.lit(4).alias("ord"), F.concat(F.lit("Main factors: "), F.col("names")).alias("line")))
    s2 = rt.lines(summary, 2, [(1, F.concat(F.lit("Weekend "), rt.fmt_idr("we"), F.lit(" vs weekdays "), rt.fmt_idr("wd"),
                                            F.lit(" ("), rt.fmt_pct((F.col("we") - F.col("wd")) / F.col("wd") * 100),
                                            F.lit(")")))])
    day = F.struct("stat_date", "total_sales")
    bw = d.groupBy("outlet_id").agg(F.max_by(day, F.struct(x, F.negative(F.unix_date("stat_date")))).alias("b"),
                                    F.min_by(day, F.struct(x, F.unix_date("stat_date"))).alias("w"))
    s3 = rt.lines(bw, 3, [(1, F.concat(F.lit("Best day "), F.col("b.stat_date").cast("string"), F.lit(": "),
                                       rt.fmt_idr("b.total_sales"))),
                          (2, F.concat(F.lit("Worst day "), F.col("w.stat_date").cast("string"), F.lit(": "),
                                       rt.fmt_idr("w.total_sales")))])
    anomalies = anomaly.mad_anomalies(d)
    ranked = anomalies.withColumn("_r", F.row_number().over(
        Window.partitionBy("outlet_id").orderBy(F.abs("anomaly_score").desc(), "stat_date")))
    s4 = (ranked
          .select("outlet_id", F.lit(4).alias("section"), F.col("_r").cast("int").alias("ord"),
                  F.concat(F.col("stat_date").cast("string"), F.lit(": "), rt.fmt_idr("total_sales"), F.lit(", score "),
                           rt.fmt_rate("anomaly_score")).alias("line")))
    outlets = d.select("outlet_id").distinct()
    titles = {1: "SUMMARY", 2: "WEEKEND EFFECT", 3: "BEST AND WORST DAYS", 4: "ANOMALOUS DAYS"}
    body = _with_headings(outlets, s1.unionByName(s2).unionByName(s3).unionByName(s4), titles)
    return rt.render(body).select("outlet_id", F.lit(start).cast("date").alias("period_start"),
                                  F.lit(end).cast("date").alias("period_end"), "report_text")


def report_text_metrics_job(spark, base_dir: str) -> DataFrame:
    """The figures of every stored report's critical-days section, with its problems."""
    return report_text_metrics(read_table(spark, base_dir, "saved_reports"))
