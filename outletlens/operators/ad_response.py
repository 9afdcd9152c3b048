"""What one more rupiah of ad spend brings, per outlet and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions.scalars import div


def ads_spend_response(days: DataFrame, take_rates: DataFrame) -> DataFrame:
    """Slope of daily sales on daily ad spend, its standard error and what is left of it after commission.

    `days` has outlet_id, platform, stat_date, total_sales and ads_spend; days that lack one of the two don't count.
    `take_rates` has outlet_id, platform and take_rate. Spend and sales are compared within the same weekday only, so that
    busy weekdays don't pass for an effect of ads. Each weekday is reduced to its moments where the rows lie.
    """
    x, y = F.col("ads_spend").cast("double"), F.col("total_sales").cast("double")
    days = days.where("total_sales IS NOT NULL AND ads_spend IS NOT NULL")
    weekdays = days.groupBy("outlet_id", "platform", F.weekday("stat_date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_sales").alias("sales"), F.sum("ads_spend").alias("spend"),
        F.var_pop(x).alias("xx"), F.var_pop(y).alias("yy"), F.covar_pop(x, y).alias("xy"),
        (F.min("ads_spend") < F.max("ads_spend")).alias("differs"))
    total = lambda moment: F.sum(F.col("n") * F.col(moment)).alias(moment)
    fits = weekdays.groupBy("outlet_id", "platform").agg(
        F.sum("n").alias("days"), F.count(F.lit(1)).alias("weekdays"), F.sum("sales").alias("sales"),
        F.sum("spend").alias("spend"), total("xx"), total("yy"), total("xy"), F.max("differs").alias("differs"))
    fits = fits.withColumn("marginal_return", F.when(F.col("differs"), F.col("xy") / F.col("xx")))
    freedom = F.col("days") - F.col("weekdays") - 1
    missed = F.greatest(F.col("yy") - F.col("marginal_return") * F.col("xy"), F.lit(0.0))
    error = F.when((freedom >= 1) & F.col("differs"), F.sqrt(missed / (freedom * F.col("xx"))))
    return fits.join(take_rates.select("outlet_id", "platform", "take_rate"), ["outlet_id", "platform"], "left").select(
        "outlet_id", "platform", "days", "marginal_return", error.alias("std_error"),
        div("sales", "spend").alias("average_return"),
        (F.col("marginal_return") * (1 - F.col("take_rate")) - 1).alias("net_return"))
