"""Factor reports over an attribution table (outlet_id, stat_date, feature, phi): global importance,
top-k, category shares, recommended actions, per-day negative and positive factors, recovery
potential and deviations of a day's feature values from the outlet's period mean.

Spark takes a few columns of a wide table for a small table. Tables with a row per outlet and day are therefore merged by
hint, never broadcast through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Feature names that describe the target itself and are left out of factor rankings.
EXCLUDED_PATTERNS = (r"^orders_count(?!.*conversion)", r"^total_sales")
EXCLUDED_NAMES = ("outlet_id",)
CATEGORIES = ("Marketing", "Operations", "External", "Quality", "Other")
EXTERNAL_NAMES = ("temp", "rain", "wind", "humidity", "tourist_flow", "is_holiday", "day_of_week", "is_weekend")
EXTERNAL_PARTS = ("temp_", "rain_", "wind_", "humidity_", "tourist_flow_")
# Standing actions that every recommendation list ends with.
STANDING_ACTIONS = ("weather_promos", "plan_for_holidays", "rating_care")
# Share of the loss a factor can plausibly recover, by factor class.
RECOVERY_RATES = {"budget": 0.8, "time": 0.6, "rating": 0.7, "other": 0.5}


def factor_importance_groups(attribution: DataFrame) -> DataFrame:
    return attribution.groupBy("feature").agg(F.avg(F.abs("phi")).alias("importance"),
                                              F.count("*").alias("row_count"))


def _is_excluded(name: Column) -> Column:
    cond = F.lit(False)
    for pat in EXCLUDED_PATTERNS:
        cond = cond | name.rlike(pat)
    for n in EXCLUDED_NAMES:
        cond = cond | (name == n)
    return cond


def _remaining(importance: DataFrame) -> DataFrame:
    """Importance rows without excluded features, or all rows when nothing would remain."""
    flagged = importance.withColumn("_ex", _is_excluded(F.col("feature")))
    w = Window.partitionBy(F.lit(1))  # one row per feature: a table as small as the feature list
    return (flagged.withColumn("_keep_any", F.max(~F.col("_ex")).over(w))
            .where(~F.col("_ex") | ~F.col("_keep_any")).drop("_ex", "_keep_any"))


def factor_top_k(importance: DataFrame, k: int = 10) -> DataFrame:
    rem = _remaining(importance)
    w_all = Window.partitionBy(F.lit(1))
    w_rank = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    total = F.sum("importance").over(w_all)
    ranked = (rem.withColumn("_total", F.when(total == 0, F.lit(1.0)).otherwise(total))
              .withColumn("rank", F.row_number().over(w_rank)))
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "feature", F.col("importance").alias("impact"),
        F.round(F.lit(100.0) * F.col("importance") / F.col("_total"), 2).alias("impact_percent"))


def feature_category(feature: Column) -> Column:
    n = F.lower(feature)

    def has(*parts):
        c = F.lit(False)
        for p in parts:
            c = c | n.contains(p)
        return c
    return (F.when(n.startswith("mkt_") | has("ads_spend", "impressions", "roas"), "Marketing")
            .when(n.startswith("ops_") | has("accepting_time", "preparation_time", "delivery_time", "outage_", "offline_"),
                  "Operations")
            .when(n.isin(*EXTERNAL_NAMES) | has(*EXTERNAL_PARTS), "External")
            .when(has("rating"), "Quality")
            .otherwise("Other"))


def category_contribution(importance: DataFrame) -> DataFrame:
    rem = _remaining(importance).withColumn("category", feature_category(F.col("feature")))
    per = rem.groupBy("category").agg(F.sum("importance").alias("importance"))
    total = F.sum("importance").over(Window.partitionBy(F.lit(1)))
    return per.select("category", "importance",
                      F.round(F.lit(100.0) * F.col("importance") / F.when(total == 0, 1.0).otherwise(total), 1)
                      .alias("share_pct"))


def action_rules(categories: DataFrame, ops_share: float = 30.0, mkt_share: float = 20.0) -> DataFrame:
    """Ordered action codes from the category shares plus the standing actions."""
    shares = categories.agg(
        F.coalesce(F.max(F.when(F.col("category") == "Operations", F.col("share_pct"))), F.lit(0.0)).alias("ops"),
        F.coalesce(F.max(F.when(F.col("category") == "Marketing", F.col("share_pct"))), F.lit(0.0)).alias("mkt"))
    codes = F.array_compact(F.array(
        F.when(F.col("ops") >= ops_share, F.lit("cut_service_times")),
        F.when(F.col("mkt") >= mkt_share, F.lit("rebalance_ad_budget")),
        *[F.lit(a) for a in STANDING_ACTIONS]))
    return shares.select(F.posexplode(codes).alias("pos", "action_code")).select(
        (F.col("pos") + 1).cast("int").alias("ord"), "action_code")


def negative_factor_days(attribution: DataFrame, critical: DataFrame, min_share: float = 0.02,
                         min_amount: float = 100000.0, n_negative: int = 5, n_positive: int = 3) -> DataFrame:
    a = attribution.join(critical.select("outlet_id", "stat_date", "loss").hint("merge"), ["outlet_id", "stat_date"])
    mag = F.abs("phi")
    sign = (F.when((F.col("phi") < 0) & (mag >= F.lit(min_share) * F.col("loss")) & (mag >= min_amount), "negative")
            .when(F.col("phi") > 0, "positive"))
    a = a.withColumn("sign", sign).where(F.col("sign").isNotNull())
    w = Window.partitionBy("outlet_id", "stat_date", "sign").orderBy(mag.desc(), F.col("feature"))
    ranked = a.withColumn("rank", F.row_number().over(w))
    keep = ((F.col("sign") == "negative") & (F.col("rank") <= n_negative)) | \
        ((F.col("sign") == "positive") & (F.col("rank") <= n_positive))
    return ranked.where(keep).select(
        "outlet_id", "stat_date", "sign", F.col("rank").cast("int"), "feature", "phi",
        F.when(F.col("loss") != 0, mag / F.col("loss") * 100).alias("contribution_pct"))


#: Words that name one cause wherever they stand in a feature's name; the first one found counts.
CAUSE_WORDS = ("preparation_time", "accepting_time", "delivery_time", "ads_spend", "roas", "impressions", "offline_minutes", "rating")


def feature_cause(feature: Column) -> Column:
    """The cause that a feature measures: its lags and means are the days before, its channels are one."""
    earlier = r"^(.*?)_(lag_\d+|rolling_mean_7)$"
    cause = F.when(feature.rlike(earlier), F.concat(F.regexp_extract(feature, earlier, 1), F.lit("_previous_days")))
    for word in CAUSE_WORDS:
        cause = cause.when(feature.contains(word), F.lit(word))
    return cause.otherwise(feature)


def critical_day_causes(attribution: DataFrame, critical: DataFrame) -> DataFrame:
    """Each critical day's causes with their exact share of its loss, the worst first.

    A cause adds up all of its features, so that a factor measured on several days or channels counts once.
    """
    causes = (attribution.where(~_is_excluded(F.col("feature"))).withColumn("cause", feature_cause(F.col("feature")))
              .groupBy("outlet_id", "stat_date", "cause").agg(F.sum("phi").alias("phi")))
    loss = F.when(F.col("loss") != 0, F.col("loss"))
    rank = F.row_number().over(Window.partitionBy("outlet_id", "stat_date").orderBy("phi", "cause"))
    return causes.join(critical.select("outlet_id", "stat_date", "loss").hint("merge"), ["outlet_id", "stat_date"]).select(
        "outlet_id", "stat_date", "cause", "phi", (-F.col("phi") / loss * 100).alias("loss_share_pct"), rank.alias("rank"))


def recovery_potential(negative: DataFrame, critical: DataFrame, top: int = 3) -> DataFrame:
    n = negative.where((F.col("sign") == "negative") & (F.col("rank") <= top))
    f = F.col("feature")
    cls = (F.when(f.contains("ads_spend"), "budget").when(f.contains("_time"), "time")
           .when(f.contains("rating"), "rating").otherwise("other"))
    rate = F.lit(None).cast("double")
    for name, r in RECOVERY_RATES.items():
        rate = F.when(F.col("factor_class") == name, F.lit(r)).otherwise(rate)
    d = (n.withColumn("factor_class", cls).withColumn("potential", rate * F.abs("phi"))
         .withColumn("priority", F.when(F.col("contribution_pct") >= 15, "red")
                     .when(F.col("contribution_pct") >= 7, "yellow").otherwise("green"))
         .join(critical.select("outlet_id", "stat_date", "loss").hint("merge"), ["outlet_id", "stat_date"]))
    w = Window.partitionBy("outlet_id", "stat_date")
    d = d.withColumn("total_potential", F.sum("potential").over(w))
    return d.select("outlet_id", "stat_date", "rank", "feature", "factor_class", "potential", "priority",
                    "total_potential",
                    F.when(F.col("loss") == 0, F.lit(0.0)).otherwise(F.col("total_potential") / F.col("loss") * 100)
                    .alias("recovery_pct"))


def factor_deviation(attribution: DataFrame, dataset: DataFrame, numeric_features: list[str]) -> DataFrame:
    """Day value vs the outlet's period mean for every attributed numeric feature, with its role.

    A day's values stay side by side in one row, and so do an outlet's means: there are far more days than attributed ones.
    Spark takes an array to be as small as one value, so the days are merged, never broadcast.
    """
    values = [F.col(c).cast("double") for c in numeric_features]
    days = dataset.select("outlet_id", "stat_date", F.array(*values).alias("values")).hint("merge")
    means = dataset.groupBy("outlet_id").agg(F.array(*map(F.avg, values)).alias("means"))
    place = F.array_position(F.array(*map(F.lit, numeric_features)), F.col("feature")).cast("int") - 1
    d = (attribution.withColumn("place", place).where("place >= 0").join(days, ["outlet_id", "stat_date"])
         .select("outlet_id", "stat_date", "feature", "phi", "place", F.get("values", F.col("place")).alias("day_value"))
         .join(means, "outlet_id", "left").withColumn("period_mean", F.get("means", F.col("place"))))
    dev = F.when((F.col("period_mean") != 0) & F.col("day_value").isNotNull(),
                 (F.col("day_value") - F.col("period_mean")) / F.abs("period_mean") * 100)
    role = F.when(F.col("phi") < 0, "cause").when(F.col("phi") > 0, "softener").otherwise("neutral")
    return d.select("outlet_id", "stat_date", "feature", "day_value", "period_mean", dev.alias("deviation_pct"),
                    role.alias("role"))


# Readable names of the base features; suffixes (channel, lag, rolling mean) are described by rule.
READABLE_BASE = {
    "outlet_id": "Outlet", "orders_count": "Orders", "total_sales": "Sales", "temp": "Temperature",
    "rain": "Rain", "wind": "Wind", "humidity": "Humidity", "tourist_flow": "Tourist arrivals",
    "is_holiday": "Holiday", "day_of_week": "Day of week", "is_weekend": "Weekend",
    "ops_rating": "Rating", "ops_accepting_time": "Order accepting time", "ops_preparation_time": "Preparation time",
    "ops_delivery_time": "Delivery time", "mkt_ads_spend": "Ad spend", "mkt_roas": "Ad return (ROAS)",
    "mkt_impressions": "Ad impressions", "outage_offline_minutes": "Time offline", "ads_spend_total": "Total ad spend",
    "impressions_total": "Total ad impressions", "accepting_time_mean": "Accepting time (both channels)",
    "preparation_time_mean": "Preparation time (both channels)", "delivery_time_mean": "Delivery time (both channels)",
    "offline_minutes_sum": "Time offline (both channels)",
}


def readable_features(features: DataFrame) -> DataFrame:
    """(feature, readable): base name from the table above plus channel, lag and rolling-mean suffixes."""
    f = F.col("feature")
    lag = F.regexp_extract(f, r"_lag_(\d+)$", 1)
    rolling = f.endswith("_rolling_mean_7")
    stem = F.regexp_replace(F.regexp_replace(f, r"_lag_\d+$", ""), r"_rolling_mean_7$", "")
    channel = F.regexp_extract(stem, r"_(grab|gojek)$", 1)
    base = F.regexp_replace(stem, r"_(grab|gojek)$", "")
    mapping = F.create_map(*[x for k, v in READABLE_BASE.items() for x in (F.lit(k), F.lit(v))])
    name = F.coalesce(F.element_at(mapping, base), base)
    name = F.when(channel != "", F.concat(name, F.lit(" ("), channel, F.lit(")"))).otherwise(name)
    name = (F.when(lag != "", F.concat(name, F.lit(", "), lag, F.lit(" days before")))
            .when(rolling, F.concat(name, F.lit(", 7-day mean"))).otherwise(name))
    return features.select("feature", name.alias("readable"))
