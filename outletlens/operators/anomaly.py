"""Robust anomaly and drop analysis of daily outlet sales, for all outlets at once.

Per-outlet statistics (exact medians, counts, means) are window aggregates partitioned by outlet:
every outlet holds at most one row per calendar day, so a partition never grows with order volume,
and consecutive windows on the same key share one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.functions.scalars import div

CRITICAL_SHARE = 0.70
MIN_DAYS = 7
MAD_SCALE = 0.6745
MAD_CUTOFF = 3.5


def _per_outlet():
    return Window.partitionBy("outlet_id")


def mad_anomalies(daily: DataFrame, cutoff: float = MAD_CUTOFF) -> DataFrame:
    """Outlet-days with |0.6745 × (x − median) / MAD| ≥ cutoff (MAD of 0 replaced by 1)."""
    w = _per_outlet()
    x = F.col("total_sales").cast("double")
    d = (daily.select("outlet_id", "stat_date", "total_sales")
         .withColumn("median_sales", F.median(x).over(w))
         .withColumn("_dev", F.abs(x - F.col("median_sales")))
         .withColumn("_mad", F.median("_dev").over(w))
         .withColumn("mad", F.when(F.col("_mad") == 0, F.lit(1.0)).otherwise(F.col("_mad")))
         .withColumn("anomaly_score", F.lit(MAD_SCALE) * (x - F.col("median_sales")) / F.col("mad")))
    return (d.where(F.abs("anomaly_score") >= cutoff)
            .select("outlet_id", "stat_date", "total_sales", "median_sales", "mad", "anomaly_score"))


def critical_days(daily: DataFrame, share: float = CRITICAL_SHARE, min_days: int = MIN_DAYS) -> DataFrame:
    """Days at or below ``share`` × the outlet's median, with loss and per-outlet totals."""
    w = _per_outlet()
    x = F.col("total_sales").cast("double")
    d = (daily.select("outlet_id", "stat_date", "total_sales")
         .withColumn("median_sales", F.median(x).over(w))
         .withColumn("days", F.count("*").over(w))
         .where(F.col("days") >= min_days)
         .withColumn("threshold", F.lit(share) * F.col("median_sales"))
         .where(x <= F.col("threshold"))
         .withColumn("loss", F.greatest(F.col("median_sales") - x, F.lit(0.0)))
         .withColumn("loss_pct", F.when(F.col("median_sales") == 0, F.lit(0.0))
                     .otherwise((x - F.col("median_sales")) / F.col("median_sales") * 100)))
    wr = Window.partitionBy("outlet_id").orderBy("total_sales", "stat_date")
    d = (d.withColumn("critical_count", F.count("*").over(w))
         .withColumn("total_loss", F.sum("loss").over(w))
         .withColumn("rank_in_outlet", F.row_number().over(wr)))
    return d.select("outlet_id", "stat_date", "total_sales", "median_sales", "threshold", "loss", "loss_pct", "days",
                    "critical_count", (F.col("critical_count") / F.col("days") * 100).alias("critical_share_pct"),
                    "total_loss", (F.col("total_loss") / F.col("critical_count")).alias("avg_loss"), "rank_in_outlet")


def critical_day_context(critical: DataFrame, dataset: DataFrame) -> DataFrame:
    """Each critical day with orders, average check, holiday flag and rain class, plus per-outlet shares."""
    ctx = dataset.select("outlet_id", "stat_date", "orders_count", "is_holiday", "rain", "total_sales")
    d = critical.select("outlet_id", "stat_date").join(ctx.hint("merge"), ["outlet_id", "stat_date"], "inner")  # never broadcast all days
    rain = F.col("rain")
    rain_class = (F.when(rain.isNull(), "unknown").when(rain >= 10, "heavy").when(rain >= 2, "rain").otherwise("dry"))
    w = _per_outlet()
    n = F.count("*").over(w)
    return d.select(
        "outlet_id", "stat_date", F.col("orders_count").cast("bigint").alias("orders"),
        div("total_sales", "orders_count").alias("avg_check"), F.col("is_holiday").cast("int").alias("is_holiday"),
        "rain", rain_class.alias("rain_class"),
        (F.count(F.when(F.col("is_holiday") == 1, 1)).over(w) / n * 100).alias("holiday_share_pct"),
        (F.count(F.when(rain >= 2, 1)).over(w) / n * 100).alias("rainy_share_pct"))


def sales_drop_summary(daily: DataFrame, share: float = CRITICAL_SHARE) -> DataFrame:
    """Per outlet: median, mean, range, bad days (≤ share × median) and the worst bad day."""
    w = _per_outlet()
    x = F.col("total_sales")
    d = daily.select("outlet_id", "stat_date", "total_sales").withColumn("_med", F.median(x.cast("double")).over(w))
    bad = x <= F.lit(share) * F.col("_med")
    worst = F.min_by(F.struct("stat_date", "total_sales"),
                     F.when(bad, F.struct(x, F.unix_date("stat_date"))))
    agg = d.groupBy("outlet_id").agg(
        F.count("*").alias("days"), F.first("_med").alias("median_sales"), F.avg(x).alias("mean_sales"),
        F.min(x).alias("min_sales"), F.max(x).alias("max_sales"), F.count(F.when(bad, 1)).alias("bad_days"),
        worst.alias("_w"))
    ws = F.col("_w.total_sales")
    has = F.col("bad_days") > 0
    return agg.select(
        "outlet_id", "days", "median_sales", "mean_sales", "min_sales", "max_sales", "bad_days",
        F.when(has, F.col("_w.stat_date")).alias("worst_date"), F.when(has, ws).alias("worst_sales"),
        F.when(has, F.col("median_sales") - ws).alias("worst_loss"),
        F.when(has & (F.col("median_sales") != 0),
               (ws - F.col("median_sales")) / F.col("median_sales") * 100).alias("worst_loss_pct"))


def _effect(avg_on, avg_off):
    return (F.when(avg_off.isNull() | (avg_off <= 0), F.lit(0.0)).otherwise((avg_on - avg_off) / avg_off * 100))


def holiday_effect(dataset: DataFrame, threshold: float = 15.0) -> DataFrame:
    x = F.col("total_sales")
    agg = dataset.groupBy("outlet_id").agg(
        F.count(F.when(F.col("is_holiday") == 1, 1)).alias("holiday_days"),
        F.avg(F.when(F.col("is_holiday") == 1, x)).alias("holiday_avg"),
        F.avg(F.when(F.col("is_holiday") == 0, x)).alias("normal_avg"))
    eff = _effect(F.col("holiday_avg"), F.col("normal_avg"))
    return (agg.where(F.col("holiday_days") > 0).withColumn("effect_pct", eff)
            .withColumn("label", F.when(F.col("effect_pct") < -threshold, "hurts")
                        .when(F.col("effect_pct") > threshold, "helps").otherwise("neutral")))


def rain_effect(dataset: DataFrame, rain_mm: float = 5.0, threshold: float = 10.0) -> DataFrame:
    x, r = F.col("total_sales"), F.col("rain")
    agg = dataset.groupBy("outlet_id").agg(
        F.count(F.when(r >= rain_mm, 1)).alias("rainy_days"), F.avg(F.when(r >= rain_mm, x)).alias("rainy_avg"),
        F.avg(F.when(r < rain_mm, x)).alias("dry_avg"))
    return (agg.where(F.col("rainy_days") > 0).withColumn("effect_pct", _effect(F.col("rainy_avg"), F.col("dry_avg")))
            .withColumn("label", F.when(F.col("effect_pct") < -threshold, "rain_hurts").otherwise("none")))


def half_trend(daily: DataFrame, threshold: float = 10.0) -> DataFrame:
    w = Window.partitionBy("outlet_id").orderBy("stat_date")
    d = (daily.select("outlet_id", "stat_date", "total_sales")
         .withColumn("_rn", F.row_number().over(w)).withColumn("_n", F.count("*").over(_per_outlet())))
    first = F.col("_rn") <= F.floor(F.col("_n") / 2)
    agg = d.groupBy("outlet_id").agg(F.first("_n").alias("n_days"),
                                     F.avg(F.when(first, F.col("total_sales"))).alias("first_avg"),
                                     F.avg(F.when(~first, F.col("total_sales"))).alias("second_avg"))
    fa = F.col("first_avg")
    change = F.when(fa.isNull() | (fa <= 0), F.lit(0.0)).otherwise((F.col("second_avg") - fa) / fa * 100)
    return (agg.withColumn("change_pct", change)
            .withColumn("label", F.when(F.col("change_pct") < -threshold, "falling")
                        .when(F.col("change_pct") > threshold, "rising").otherwise("stable"))
            .select("outlet_id", F.col("n_days").cast("bigint"), "first_avg", "second_avg", "change_pct", "label"))


def approx_sales_quantiles(daily: DataFrame, accuracy: int = 10000, share: float = CRITICAL_SHARE) -> DataFrame:
    """p10, p50, p90 per outlet from mergeable quantile sketches (one partial sketch per map task)."""
    q = F.percentile_approx("total_sales", [0.1, 0.5, 0.9], accuracy)
    agg = daily.groupBy("outlet_id").agg(F.count("*").alias("days"), q.alias("_q"))
    return agg.select("outlet_id", "days", F.col("_q")[0].cast("bigint").alias("p10"),
                      F.col("_q")[1].cast("bigint").alias("p50"), F.col("_q")[2].cast("bigint").alias("p90"),
                      (F.lit(share) * F.col("_q")[1]).alias("critical_threshold"))


#: Change of sales in percent that each fixed holiday brings, from .. to, by month and day.
EXPECTED_HOLIDAY_EFFECTS = {
    "muslim": {"04-01": (-50, -30), "06-07": (-35, -20), "07-07": (-20, -10), "09-15": (-25, -15)},
    "balinese": {"03-31": (-100, -80), "05-29": (-30, -20), "06-08": (-25, -15), "09-25": (-30, -20), "10-05": (-25, -15)},
    "indonesian": {"08-17": (-25, -15), "06-01": (-15, -10), "04-21": (-5, 0)},
    "international": {"01-01": (15, 25), "12-25": (-5, 10), "02-14": (10, 20), "05-01": (5, 15)},
}


def holiday_effect_check(daily: DataFrame) -> DataFrame:
    """Sales of each outlet on each fixed holiday against its other days, and whether the change is as expected."""
    expected = [(day, kind, *bounds) for kind, days in EXPECTED_HOLIDAY_EFFECTS.items() for day, bounds in days.items()]
    expected = daily.sparkSession.createDataFrame(expected, "month_day string, holiday_type string, expected_low int, expected_high int")
    rows = daily.select("outlet_id", "stat_date", "total_sales", F.date_format("stat_date", "MM-dd").alias("month_day")).join(
        F.broadcast(expected), "month_day", "left")
    normal = rows.where("holiday_type IS NULL").groupBy("outlet_id").agg(F.avg("total_sales").alias("normal_sales"))
    rows = rows.where("holiday_type IS NOT NULL").join(normal, "outlet_id", "left")
    usual = F.when(F.col("normal_sales") != 0, F.col("normal_sales"))
    rows = rows.withColumn("effect_pct", (F.col("total_sales") - usual) / usual * 100)
    verdict = (F.when(F.col("effect_pct") < F.col("expected_low"), "below").when(F.col("effect_pct") > F.col("expected_high"), "above")
               .when(F.col("effect_pct").isNotNull(), "within"))
    return rows.select("outlet_id", "stat_date", "holiday_type", "expected_low", "expected_high", "total_sales", "normal_sales",
                       "effect_pct", verdict.alias("verdict"))
