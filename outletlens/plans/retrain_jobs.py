"""Retraining of the sales model after a large sync, with the new model used only if it predicts the newest days better."""

from __future__ import annotations

import json

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.models.preprocess import feature_preprocess
from outletlens.models.training import GBT_PARAMS, ModelBundle, training_rows
from outletlens.operators import marts
from outletlens.plans.month_store import MonthStore
from outletlens.plans.sync_jobs import incremental_sync_job
from outletlens.plans.sync_state import RETRAIN_THRESHOLD
from outletlens.plans.tables_io import write_sorted
from outletlens.session import run_dir
from outletlens.sources.tables import read_table

TEST_DAYS = 14
#: What is known before a day begins; its orders and the rolling means hold the day itself.
FEATURES = ["temp", "rain", "wind", "humidity", "is_holiday", "day_of_week", "is_weekend",
            *[f"{name}_lag_{n}" for name in ("total_sales", "orders") for n in (1, 3, 7)]]
RESULT = "model string, train_rows long, last_train_date date, test_rows long, mae double, in_use boolean"


def live_dataset(store: DataFrame, outlets: DataFrame, weather_days: DataFrame, path: str) -> DataFrame:
    """The daily dataset of a store's days with sales and orders, written in order of outlet and day."""
    rows = marts.mart_dataset(marts.daily_facts_mart(store, outlets), weather_days)
    write_sorted(rows.where("total_sales > 0 AND total_orders > 0"), path, ["outlet_name", "stat_date"])
    return store.sparkSession.read.parquet(path)


def fit_and_test(name: str, train: DataFrame, test: DataFrame, root: str) -> tuple:
    """Fit and save one model; returns (model, train_rows, last_train_date, test_rows, mae), mae null without any rows."""
    size = train.agg(F.count(F.lit(1)).alias("n"), F.max("stat_date").alias("last")).first()
    if not size.n:
        return name, 0, None, test.count(), None
    fill = {r.feature: r.fill_value for r in feature_preprocess(train.select(*FEATURES)).collect()}  # one row per feature
    bundle = ModelBundle(root, FEATURES, fill)
    bundle.models[name] = GBTRegressor(featuresCol="features", labelCol="label", **GBT_PARAMS).fit(training_rows(bundle, train))
    bundle.models[name].write().overwrite().save(f"{root}/{name}")
    missed = bundle.predict(test, name).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(F.col("prediction") - F.col("total_sales"))).alias("mae")).first()
    return name, size.n, size.last, missed.n, missed.mae


def live_model_retrain_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, threshold: int = RETRAIN_THRESHOLD) -> DataFrame:
    """Sync all landed chunks and, if that changed enough, compare a new model with one from the data before.

    Both models are tested on the last days of the synced data, and neither is trained on these. The folder then holds the
    datasets, both models, and in `model_in_use` the name, features and errors of the better one; the retrain jobs are
    marked as done. Without a pending job nothing is trained and the result is empty.
    """
    out = out_dir or run_dir(spark, "live_model_retrain")
    incremental_sync_job(spark, base_dir, out, threshold)
    jobs = spark.read.parquet(f"{out}/ml_jobs").where("status = 'pending'").collect()  # at most one row per sync
    if not jobs:
        return spark.createDataFrame([], RESULT)
    outlets, weather = read_table(spark, base_dir, "outlets"), read_table(spark, base_dir, "weather_days")
    new = live_dataset(MonthStore(spark, f"{out}/stat_store").read(), outlets, weather, f"{out}/dataset")
    old = live_dataset(read_table(spark, base_dir, "stat_store"), outlets, weather, f"{out}/dataset_before")
    first_test_day = F.date_sub(F.lit(new.agg(F.max("stat_date")).first()[0]), TEST_DAYS - 1)
    test, before = new.where(F.col("stat_date") >= first_test_day), F.col("stat_date") < first_test_day
    tried = [fit_and_test(name, rows.where(before), test, f"{out}/models") for name, rows in (("current", old), ("candidate", new))]
    best = min(tried, key=lambda row: float("inf") if row[-1] is None else row[-1])[0]  # the first, if they are equal
    result = spark.createDataFrame([(*row, row[0] == best) for row in tried], RESULT)
    about = {"model": best, "features": FEATURES, "mae": {row[0]: row[-1] for row in tried}}
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/model_in_use")
    for job in jobs:
        done = spark.createDataFrame([job]).withColumn("status", F.lit("done")).drop("run")
        done.write.mode("overwrite").parquet(f"{out}/ml_jobs/run={job.run}")
    return result
