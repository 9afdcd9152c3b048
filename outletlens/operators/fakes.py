"""Fake-order counts from the hand-kept tally sheet, matched to outlets by free-text name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens import DEFAULT_END, DEFAULT_START
from outletlens.functions.scalars import iso_date
from outletlens.operators.text_match import contains_join

PLATFORMS = ("grab", "gojek")


def fake_count_lookup(fake_tallies: DataFrame, outlets: DataFrame, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Per outlet and channel: sum of tallied fake orders whose text names the outlet and channel.

    A tally counts when its lower-cased platform text contains the channel word, its lower-cased
    outlet text contains the lower-cased outlet name, and its date is a valid ISO day in the period.
    """
    day = iso_date("tally_date")
    tallies = (fake_tallies.select("tally_id", "outlet_text", F.lower("platform_text").alias("_plat"),
                                   F.coalesce(F.col("fake_count"), F.lit(0)).alias("_cnt"), day.alias("_day"))
               .where(F.col("_day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    roster = outlets.select("outlet_id", "outlet_name")
    matched = contains_join(tallies, "outlet_text", roster, "outlet_name")
    spark = outlets.sparkSession
    plats = F.broadcast(spark.createDataFrame([(p,) for p in PLATFORMS], "platform string"))
    counted = (matched.crossJoin(plats).where(F.col("_plat").contains(F.col("platform")))
               .groupBy("outlet_id", "platform").agg(F.sum("_cnt").cast("bigint").alias("fake_orders")))
    grid = roster.select("outlet_id").crossJoin(plats)  # each outlet × the two channels
    return (grid.join(counted, ["outlet_id", "platform"], "left")
            .select("outlet_id", "platform", F.coalesce("fake_orders", F.lit(0)).cast("bigint").alias("fake_orders")))
