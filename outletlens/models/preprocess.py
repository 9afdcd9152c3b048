"""Preprocessing fitted on training rows: exact medians for numeric features, category lists for text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from outletlens.operators.features import NON_FEATURES


def feature_columns(dataset: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature names: every column but the target and the date."""
    numeric, categorical = [], []
    for f in dataset.schema.fields:
        if f.name in NON_FEATURES:
            continue
        (numeric if isinstance(f.dataType, T.NumericType) else categorical).append(f.name)
    return numeric, categorical


#: Approximate quantiles are off by at most one rank in so many.
ACCURACY = 10_000


def exact_medians(values: DataFrame) -> DataFrame:
    """(feature, fill_value): the exact median of each feature's values (feature, v), null if it has none.

    Two approximate quantiles enclose the middle. Only the values between them are ranked one by one; all that lie below
    are a single count. So no task holds more than a few in ACCURACY of a feature's values.
    """
    around = values.groupBy("feature").agg(
        F.percentile_approx("v", [0.5 - 2 / ACCURACY, 0.5 + 2 / ACCURACY], ACCURACY).alias("around"), F.count("v").alias("n"))
    lower = values.join(F.broadcast(around), "feature").where(F.col("v") <= F.col("around")[1])  # a row per feature
    counts = lower.groupBy("feature", "n", F.when(F.col("v") >= F.col("around")[0], F.col("v")).alias("v")).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("upto", F.sum("rows").over(Window.partitionBy("feature").orderBy(F.asc_nulls_first("v"))))
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("v")))
    medians = counts.groupBy("feature").agg(((at(F.ceil(F.col("n") / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2).alias("fill_value"))
    return around.select("feature").join(medians, "feature", "left")


def feature_preprocess(train: DataFrame) -> DataFrame:
    """One row per feature: kind, fill value (exact median), categories and the most frequent value.

    Features are unpivoted to long (feature, value) rows and reduced per feature, so the work is
    spread over features and rows rather than one pass per column.
    """
    numeric, categorical = feature_columns(train)
    rows = []
    if numeric:
        long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
                                                for c in numeric])).alias("kv")).select("kv.*")
        num = exact_medians(long).select(
            "feature", F.lit("numeric").alias("kind"), "fill_value", F.lit(None).cast("array<string>").alias("categories"),
            F.lit(None).cast("string").alias("most_frequent"))
        rows.append(num)
    if categorical:
        long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("v"))
                                                for c in categorical])).alias("kv")).select("kv.*")
        freq = long.where(F.col("v").isNotNull()).groupBy("feature", "v").count()
        cat = freq.groupBy("feature").agg(
            F.sort_array(F.collect_list("v")).alias("categories"),
            F.min_by("v", F.struct(F.negative("count"), F.col("v"))).alias("most_frequent"))
        rows.append(cat.select("feature", F.lit("categorical").alias("kind"), F.lit(None).cast("double").alias("fill_value"),
                               "categories", "most_frequent"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
