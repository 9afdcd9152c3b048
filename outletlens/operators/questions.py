"""Analyst questions: parse free text into outlet, period, timeframe and analysis type, and answer
sales-drop questions with the outlet's numbers for that period.

Outlet matching is a substring join keyed by pieces of the names (see ``text_match``), never a cross product
of questions and outlets. Answers are worked out once per outlet and period, however many questions ask for them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens import DEFAULT_AS_OF
from outletlens.functions.text import fmt_idr_short
from outletlens.operators.text_match import contains_join

# Words that mark a question about the recent past ("last", "latest").
RECENT_WORDS = ("последние", "последний")
# Month stems in calendar order; the first month (in this order) with a stem in the text wins.
MONTH_STEMS = (
    ("январ", "янв"), ("феврал", "фев"), ("мар",), ("апрел", "апр"), ("май", "мая", "мае"), ("июн",), ("июл",),
    ("авг",), ("сентябр", "сен"), ("октябр", "окт"), ("ноябр", "ноя"), ("декабр", "дек"),
)
# Keyword groups of the analysis type, checked in this order.
ANALYSIS_WORDS = (
    ("sales_drop", ("падают", "упали", "снижение", "падение")),
    ("sales_growth", ("растут", "выросли", "увеличение", "рост")),
    ("trend_analysis", ("тренд", "динамика", "изменение")),
)
DEFAULT_YEAR = 2025
RECENT_DAYS = 90
BLAMED_CAUSES = 3


def _any(q: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | q.contains(w)
    return cond


def question_intent(questions: DataFrame, outlets: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    a = _dt.date.fromisoformat(as_of)
    q = F.lower(F.col("question_text"))
    base = questions.select("question_id", "question_text", q.alias("q"))

    # outlet: the longest roster name contained in the text, ties to the smaller id
    matches = contains_join(base.select("question_id", "q"), "q", outlets.select("outlet_id", "outlet_name"),
                            "outlet_name")
    best = (matches.groupBy("question_id")
            .agg(F.min_by(F.struct("outlet_id", "outlet_name"),
                          F.struct(F.negative(F.length("outlet_name")), F.col("outlet_id"))).alias("o"))
            .select("question_id", F.col("o.outlet_id").alias("outlet_id"), F.col("o.outlet_name").alias("outlet_name")))

    recent = _any(F.col("q"), RECENT_WORDS)
    n_months = F.regexp_extract("q", r"(\d+)\s*месяц", 1)
    month_start = F.lit(a.replace(day=1)).cast("date")
    recent_start = F.when(n_months != "", F.date_sub(month_start, n_months.try_cast("int") * 30)) \
        .otherwise(F.lit(a - _dt.timedelta(days=RECENT_DAYS)).cast("date"))
    month = F.lit(None).cast("int")
    for i, stems in reversed(list(enumerate(MONTH_STEMS, start=1))):
        month = F.when(_any(F.col("q"), stems), F.lit(i)).otherwise(month)
    year_txt = F.regexp_extract("q", r"(202[3-9])", 1)
    year = F.when(year_txt != "", year_txt.try_cast("int")).otherwise(F.lit(DEFAULT_YEAR))
    month_first = F.make_date(year, month, F.lit(1))
    iso = F.regexp_extract("q", r"(\d{4}-\d{2}-\d{2})", 1)
    iso_day = F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
    start = (F.when(month.isNotNull(), month_first)
             .when(recent, recent_start)
             .when(iso_day.isNotNull(), F.trunc(iso_day, "month")))
    end = (F.when(month.isNotNull(), F.last_day(month_first))
           .when(recent, F.lit(a).cast("date"))
           .when(iso_day.isNotNull(), F.last_day(iso_day)))
    kind = F.lit("sales_drop")
    for name, words in reversed(ANALYSIS_WORDS):
        kind = F.when(_any(F.col("q"), words), F.lit(name)).otherwise(kind)
    parsed = base.select("question_id", start.alias("period_start"), end.alias("period_end"),
                         F.when(recent, "recent").otherwise("specific").alias("timeframe"), kind.alias("analysis_type"))
    return (parsed.join(best, "question_id", "left")
            .select("question_id", "outlet_id", "outlet_name", "period_start", "period_end", "timeframe",
                    "analysis_type"))


def explain_drop(intent: DataFrame, dataset: DataFrame, causes: DataFrame | None = None, share: float = 0.70) -> DataFrame:
    """Per question: the outlet's sales summary over the question's period, worst day, half-period trend,
    holiday and rain effects, and a short answer text. Questions without outlet or period get no numbers.

    Questions about the same outlet and period share one calculation. ``causes`` (see ``critical_day_causes``) adds what
    the sales model blames for the worst day.
    """
    d = dataset.select("outlet_id", "stat_date", "total_sales", "orders_count", "is_holiday", "rain")
    period = ["outlet_id", "period_start", "period_end"]
    asked = intent.where(F.col("outlet_id").isNotNull() & F.col("period_start").isNotNull()).select(*period).distinct()
    rows = asked.join(d, "outlet_id").where(F.col("stat_date").between(F.col("period_start"), F.col("period_end")))
    w = Window.partitionBy(*period)
    wo = w.orderBy("stat_date")
    x = F.col("total_sales")
    rows = (rows.withColumn("_med", F.median(x.cast("double")).over(w))
            .withColumn("_rn", F.row_number().over(wo)).withColumn("_n", F.count("*").over(w)))
    bad = x <= F.lit(share) * F.col("_med")
    first_half = F.col("_rn") <= F.floor(F.col("_n") / 2)
    agg = rows.groupBy(*period).agg(
        F.count("*").alias("days"), F.first("_med").alias("median_sales"), F.avg(x).alias("mean_sales"),
        F.min(x).alias("min_sales"), F.max(x).alias("max_sales"), F.count(F.when(bad, 1)).alias("bad_days"),
        F.min_by(F.struct("stat_date", "total_sales", "orders_count", "rain", "is_holiday"),
                 F.when(bad, F.struct(x, F.unix_date("stat_date")))).alias("worst"),
        F.avg(F.when(first_half, x)).alias("first_avg"), F.avg(F.when(~first_half, x)).alias("second_avg"),
        F.avg(F.when(F.col("is_holiday") == 1, x)).alias("holiday_avg"),
        F.avg(F.when(F.col("is_holiday") == 0, x)).alias("normal_avg"),
        F.avg(F.when(F.col("rain") >= 5, x)).alias("rainy_avg"), F.avg(F.when(F.col("rain") < 5, x)).alias("dry_avg"))

    def change(a, b):
        return F.when(F.col(b).isNull() | (F.col(b) <= 0), F.lit(0.0)).otherwise((F.col(a) - F.col(b)) / F.col(b) * 100)

    out = (intent.join(agg, period, "left")
           .withColumn("trend_pct", change("second_avg", "first_avg"))
           .withColumn("holiday_effect_pct", change("holiday_avg", "normal_avg"))
           .withColumn("rain_effect_pct", change("rainy_avg", "dry_avg"))
           .withColumn("worst_date", F.col("worst.stat_date"))
           .withColumn("worst_sales", F.col("worst.total_sales"))
           .withColumn("worst_loss", F.col("median_sales") - F.col("worst.total_sales")))
    blamed = F.lit(None).cast("string")
    if causes is not None:
        worst = causes.where((F.col("rank") <= BLAMED_CAUSES) & (F.col("phi") < 0)).groupBy(
            "outlet_id", F.col("stat_date").alias("worst_date")).agg(F.sort_array(F.collect_list(F.struct("rank", "cause"))).alias("blamed"))
        out = out.join(worst.hint("merge"), ["outlet_id", "worst_date"], "left")  # a row per critical day: never broadcast
        blamed = F.array_join(F.transform("blamed", lambda c: F.replace(c["cause"], F.lit("_"), F.lit(" "))), ", ")
    trend = (F.when(F.col("trend_pct") < -10, "sales are falling").when(F.col("trend_pct") > 10, "sales are rising")
             .otherwise("sales are stable"))
    reasons = F.concat_ws("; ", F.concat(F.lit("on the worst day, above all "), blamed),
                         F.when(F.col("worst.rain") >= 10, F.lit("heavy rain on the worst day")),
                         F.when(F.col("worst.is_holiday") == 1, F.lit("the worst day was a holiday")),
                         F.when(F.col("rain_effect_pct") < -10, F.lit("rainy days sell less")),
                         F.when(F.col("holiday_effect_pct") < -15, F.lit("holidays sell less")))
    answer = F.when(F.col("days").isNull(), F.lit("No sales data for this outlet and period.")).otherwise(
        F.format_string("%s, %s..%s: median %s per day over %d days, %d bad days; worst day %s (%s, "
                        "%s below median); %s (%.1f%%). Causes: %s.",
                        F.col("outlet_name"), F.col("period_start").cast("string"), F.col("period_end").cast("string"),
                        fmt_idr_short("median_sales"), F.col("days"), F.col("bad_days"),
                        F.coalesce(F.col("worst_date").cast("string"), F.lit("none")),
                        fmt_idr_short("worst_sales"), fmt_idr_short("worst_loss"),
                        trend, F.col("trend_pct"),
                        F.when(reasons == "", F.lit("none found")).otherwise(reasons)))
    return out.select("question_id", "outlet_id", "outlet_name", "period_start", "period_end", "analysis_type",
                      F.coalesce("days", F.lit(0)).alias("days"), "median_sales", "mean_sales", "min_sales",
                      "max_sales", F.coalesce("bad_days", F.lit(0)).alias("bad_days"), "worst_date", "worst_sales",
                      "worst_loss", "trend_pct", "holiday_effect_pct", "rain_effect_pct", answer.alias("answer"))
