"""Feature tables: channel metric pivot, calendar features, lags and rolling means, and the
model-ready daily dataset (one row per outlet and day with orders).

All lag and rolling columns of the dataset are produced over a single window specification
(partition by outlet, order by day), so Spark sorts each outlet's days once. Lags and windows count
rows, not calendar days: a day without orders is skipped over. The day-keyed side tables (tourist
flow, holiday flags) hold one row per calendar day and are broadcast; weather and channel metrics
are keyed by (outlet, day) and joined as equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.functions.scalars import mean_of, sum_of
from outletlens.operators.marts import MART_HOLIDAY_MONTH_DAYS

PIVOT_COLUMNS = [
    ("ops_rating_grab", "rating", "grab"), ("ops_rating_gojek", "rating", "gojek"),
    ("ops_accepting_time_gojek", "accepting_time", "gojek"), ("ops_preparation_time_gojek", "preparation_time", "gojek"),
    ("ops_delivery_time_gojek", "delivery_time", "gojek"), ("mkt_ads_spend_grab", "ads_spend", "grab"),
    ("mkt_ads_spend_gojek", "ads_spend", "gojek"), ("mkt_roas_grab", "roas", "grab"), ("mkt_roas_gojek", "roas", "gojek"),
    ("mkt_impressions_grab", "impressions", "grab"), ("outage_offline_minutes_grab", "offline_minutes", "grab"),
    ("outage_offline_minutes_gojek", "offline_minutes", "gojek"),
]


def channel_metric_pivot(normalised: DataFrame) -> DataFrame:
    """Wide row per (outlet_id, stat_date): per-channel means of ops, marketing and outage metrics."""
    aggs = [F.avg(F.when(F.col("platform") == p, F.col(m).cast("double"))).alias(name) for name, m, p in PIVOT_COLUMNS]
    wide = normalised.groupBy("outlet_id", "stat_date").agg(*aggs)
    return wide.select(
        "outlet_id", "stat_date", *[c for c, _, _ in PIVOT_COLUMNS],
        sum_of("mkt_ads_spend_grab", "mkt_ads_spend_gojek").alias("ads_spend_total"),
        sum_of("mkt_impressions_grab").alias("impressions_total"),
        mean_of("ops_accepting_time_gojek").alias("accepting_time_mean"),
        mean_of("ops_preparation_time_gojek").alias("preparation_time_mean"),
        mean_of("ops_delivery_time_gojek").alias("delivery_time_mean"),
        sum_of("outage_offline_minutes_grab", "outage_offline_minutes_gojek").alias("offline_minutes_sum"))


def add_lags_and_means(df: DataFrame, key: str, order: str, lag_spec: dict[str, list[int]],
                       mean_cols: list[str], window: int = 7, mean_suffix: str = "rolling_mean_7") -> DataFrame:
    """V_lag_N (N rows earlier) and V_<suffix> (mean of non-null V over this and up to window−1 earlier rows)."""
    w = Window.partitionBy(key).orderBy(order)
    roll = w.rowsBetween(-(window - 1), 0)
    cols = [F.col(c) for c in df.columns]
    cols += [F.lag(c, n).over(w).alias(f"{c}_lag_{n}") for c, lags in lag_spec.items() for n in lags]
    cols += [F.avg(c).over(roll).alias(f"{c}_{mean_suffix}") for c in mean_cols]
    return df.select(*cols)


def lag_rolling_features(daily: DataFrame) -> DataFrame:
    """1-, 3-, 7-row lags and 7-row rolling means of daily sales and orders per outlet."""
    d = daily.select("outlet_id", "stat_date", "total_sales", "orders_count")
    out = add_lags_and_means(d, "outlet_id", "stat_date",
                             {"total_sales": [1, 3, 7], "orders_count": [1, 3, 7]}, ["total_sales", "orders_count"])
    return out.select("outlet_id", "stat_date", "total_sales", "orders_count", "total_sales_lag_1",
                      "total_sales_lag_3", "total_sales_lag_7", "total_sales_rolling_mean_7", "orders_count_lag_1",
                      "orders_count_lag_3", "orders_count_lag_7", "orders_count_rolling_mean_7")


def calendar_features(days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per day: weekday (Mon 0), weekend, holiday flags, smallest holiday name and English day name."""
    names = holidays.groupBy("date").agg(F.min("holiday_name").alias("holiday_name"))
    d = days.join(F.broadcast(names), "date", "left")
    return d.select(
        "date", F.weekday("date").alias("day_of_week"),
        F.when(F.weekday("date") >= 5, 1).otherwise(0).alias("is_weekend"),
        F.when(F.col("holiday_name").isNotNull(), 1).otherwise(0).alias("is_holiday"),
        F.when(F.date_format("date", "MM-dd").isin(*MART_HOLIDAY_MONTH_DAYS), 1).otherwise(0).alias("is_holiday_md"),
        "holiday_name", F.date_format("date", "EEEE").alias("day_name"))


EXOGENOUS = ["temp", "rain", "wind", "humidity", "tourist_flow"]


def build_dataset(daily: DataFrame, weather_days: DataFrame, flow: DataFrame, holidays: DataFrame,
                  pivot: DataFrame) -> DataFrame:
    """Model-ready rows: daily orders + weather + tourist flow + holiday flag + channel metrics +
    weekday features + lags (1, 3, 7 for sales and orders; 1..7 for exogenous series) + 7-row means."""
    weather = (weather_days.dropDuplicates(["outlet_id", "weather_date"])
               .select("outlet_id", F.col("weather_date").alias("stat_date"), "temp", "rain", "wind", "humidity"))
    flow_d = flow.select(F.col("date").alias("stat_date"), "tourist_flow")
    hol = holidays.select(F.col("date").alias("stat_date")).distinct().withColumn("is_holiday", F.lit(1))
    d = (daily.select("outlet_id", "stat_date", "total_sales", "orders_count")
         .join(weather.hint("merge"), ["outlet_id", "stat_date"], "left")  # a row per outlet and day: never broadcast
         .join(F.broadcast(flow_d), "stat_date", "left")
         .join(F.broadcast(hol), "stat_date", "left")
         .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(0)))
         .join(pivot, ["outlet_id", "stat_date"], "left")
         .withColumn("day_of_week", F.weekday("stat_date"))
         .withColumn("is_weekend", F.when(F.weekday("stat_date") >= 5, 1).otherwise(0)))
    base_cols = ["outlet_id", "stat_date", "total_sales", "orders_count", *EXOGENOUS, "is_holiday",
                 *[c for c, _, _ in PIVOT_COLUMNS], "ads_spend_total", "impressions_total", "accepting_time_mean",
                 "preparation_time_mean", "delivery_time_mean", "offline_minutes_sum", "day_of_week", "is_weekend"]
    d = d.select(*base_cols)
    lags = {"total_sales": [1, 3, 7], "orders_count": [1, 3, 7], **{c: list(range(1, 8)) for c in EXOGENOUS}}
    return add_lags_and_means(d, "outlet_id", "stat_date", lags, ["total_sales", "orders_count", *EXOGENOUS])


# Columns of the dataset that are identifiers or the target rather than model inputs.
NON_FEATURES = ("total_sales", "stat_date")
