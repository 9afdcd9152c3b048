"""Data-quality views: missing channels, zero-sales days, calendar gaps, completeness and freshness.

The gap report never crosses outlets with calendar days: missing days are derived from the gaps
between an outlet's consecutive present days (one sorted pass per outlet) plus the stretches before
its first and after its last day, so the work grows with stored rows, not with outlets × days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def channel_gap_flags(metrics_mart: DataFrame) -> DataFrame:
    """Outlet-days where a channel is missing or both channels sold nothing."""
    d = metrics_mart.groupBy("outlet_name", "stat_date").agg(
        F.sum(F.when(F.col("source") == "grab", F.col("sales"))).alias("_g"),
        F.sum(F.when(F.col("source") == "gojek", F.col("sales"))).alias("_j"))
    flags = d.select(
        "outlet_name", "stat_date",
        F.when(F.col("_g").isNull(), F.lit("missing_grab")).alias("grab_issue"),
        F.when(F.col("_j").isNull(), F.lit("missing_gojek")).alias("gojek_issue"),
        F.when((F.col("_g") == 0) & (F.col("_j") == 0), F.lit("zero_sales")).alias("sales_issue"))
    return flags.where(F.col("grab_issue").isNotNull() | F.col("gojek_issue").isNotNull()
                       | F.col("sales_issue").isNotNull())


def quality_counts(metrics_mart: DataFrame) -> DataFrame:
    """Per outlet: stored rows, days with a missing channel, zero-sales days, first and last date."""
    flags = channel_gap_flags(metrics_mart).groupBy("outlet_name").agg(
        F.count("grab_issue").alias("missing_grab_days"), F.count("gojek_issue").alias("missing_gojek_days"),
        F.count("sales_issue").alias("zero_sales_days"))
    base = metrics_mart.groupBy("outlet_name").agg(F.count("*").alias("total_rows"), F.min("stat_date").alias("first_date"),
                                                   F.max("stat_date").alias("last_date"))
    out = base.join(flags, "outlet_name", "left")
    return out.select("outlet_name", "total_rows",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("missing_grab_days", "missing_gojek_days", "zero_sales_days")],
                      "first_date", "last_date")


def gap_report(facts: DataFrame) -> DataFrame:
    """Per outlet and issue over the whole calendar range of the facts: day count, first and last day."""
    bounds = facts.agg(F.min("stat_date").alias("cal_lo"), F.max("stat_date").alias("cal_hi"))
    days = facts.select("outlet_name", "stat_date", "sources_count", "total_sales")
    issue = (F.when(F.col("sources_count") < 2, F.lit("missing_platform"))
             .when(F.col("total_sales") == 0, F.lit("zero_sales")))
    present = (days.withColumn("issue_type", issue).where(F.col("issue_type").isNotNull())
               .groupBy("outlet_name", "issue_type")
               .agg(F.count("*").alias("days_count"), F.min("stat_date").alias("first_issue_date"),
                    F.max("stat_date").alias("last_issue_date")))
    # Missing stretches: between consecutive present days, before the first and after the last.
    w = Window.partitionBy("outlet_name").orderBy("stat_date")
    one_per_day = facts.select("outlet_name", "stat_date").distinct()
    nxt = one_per_day.withColumn("_next", F.lead("stat_date").over(w))
    inner = (nxt.where(F.datediff("_next", "stat_date") > 1)
             .select("outlet_name", F.date_add("stat_date", 1).alias("gap_lo"), F.date_sub("_next", 1).alias("gap_hi")))
    span = one_per_day.groupBy("outlet_name").agg(F.min("stat_date").alias("_first"), F.max("stat_date").alias("_last"))
    span = span.crossJoin(bounds)  # one-row frame of bounds: a broadcast of a single row
    head = span.where(F.col("_first") > F.col("cal_lo")).select(
        "outlet_name", F.col("cal_lo").alias("gap_lo"), F.date_sub("_first", 1).alias("gap_hi"))
    tail = span.where(F.col("_last") < F.col("cal_hi")).select(
        "outlet_name", F.date_add("_last", 1).alias("gap_lo"), F.col("cal_hi").alias("gap_hi"))
    gaps = inner.unionByName(head).unionByName(tail)
    missing = (gaps.groupBy("outlet_name")
               .agg(F.sum(F.datediff("gap_hi", "gap_lo") + 1).cast("bigint").alias("days_count"),
                    F.min("gap_lo").alias("first_issue_date"), F.max("gap_hi").alias("last_issue_date"))
               .withColumn("issue_type", F.lit("missing_completely")))
    return present.unionByName(missing).select("outlet_name", "issue_type", "days_count", "first_issue_date",
                                               "last_issue_date")


def completeness_summary(facts: DataFrame) -> DataFrame:
    return facts.agg(F.countDistinct("outlet_name").alias("outlets"), F.count("*").alias("total_days"),
                     F.count(F.when(F.col("sources_count") < 2, 1)).alias("incomplete_days"),
                     F.count(F.when(F.col("total_sales") == 0, 1)).alias("zero_sales_days"),
                     F.min("stat_date").alias("first_date"), F.max("stat_date").alias("last_date"))


def data_status(stat_store: DataFrame) -> DataFrame:
    return stat_store.agg(F.countDistinct("outlet_name").alias("outlets"), F.count("*").alias("row_count"),
                          F.count(F.when(F.col("source") == "grab", 1)).alias("grab_rows"),
                          F.count(F.when(F.col("source") == "gojek", 1)).alias("gojek_rows"),
                          F.min("stat_date").alias("first_date"), F.max("stat_date").alias("last_date"),
                          F.max("updated_at").alias("last_sync"))


def outlet_activity(grab_days: DataFrame, gojek_days: DataFrame, outlets: DataFrame) -> DataFrame:
    """Outlets with positive sales in the legacy exports: first and last day, day counts per channel.

    Each channel is reduced to distinct (outlet, day) first, so repeats never multiply counts.
    """
    def days(df, plat):
        return df.where(F.col("sales") > 0).select("outlet_id", "stat_date").distinct().withColumn("platform", F.lit(plat))
    both = days(grab_days, "grab").unionByName(days(gojek_days, "gojek"))
    agg = both.groupBy("outlet_id").agg(
        F.count(F.when(F.col("platform") == "grab", 1)).alias("grab_days_count"),
        F.count(F.when(F.col("platform") == "gojek", 1)).alias("gojek_days_count"),
        F.min("stat_date").alias("first_date"), F.max("stat_date").alias("last_date"))
    names = outlets.select("outlet_id", "outlet_name")
    return agg.join(names, "outlet_id", "left").select("outlet_id", "outlet_name", "grab_days_count",
                                                       "gojek_days_count", "first_date", "last_date")
