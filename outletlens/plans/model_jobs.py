"""Model jobs: split, preprocessing, training, scoring, attribution and the factor reports.

Fitted models and the attribution table are stored under a folder keyed by the dataset fingerprint
(see ``models.training``), so every job over the same data reuses one fit and one attribution run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens import DEFAULT_END, DEFAULT_START
from outletlens.models import factors
from outletlens.models.attribution import factor_attribution
from outletlens.models.fingerprint import dataset_fingerprint
from outletlens.models.preprocess import feature_columns, feature_preprocess
from outletlens.models.split import ordered_split
from outletlens.models.training import background_sample, input_fingerprint, stored_dataset, train_or_load
from outletlens.session import read_if_exists, work_dir
from outletlens.operators.anomaly import critical_days
from outletlens.plans.dataset_jobs import dataset_build
from outletlens.sources.tables import read_table


# Tables the daily dataset is built from; their contents key the stored models and dataset.
DATASET_INPUTS = ["order_log", "suspect_orders", "weather_days", "holiday_sources", "visitor_sheets", "grab_days",
                  "gojek_days"]
#: Part of the key of stored datasets and models; raise it with every change of the code that builds them.
DATASET_VERSION = 2


def _input_key(spark, base_dir):
    """Names the contents of the input tables. It takes a pass over all of them, so a job asks for it once."""
    return input_fingerprint(spark, base_dir, DATASET_INPUTS, [DEFAULT_START, DEFAULT_END, DATASET_VERSION])


def _dataset(spark, base_dir, key: str | None = None):
    """The daily dataset, built once per input content and read back from the shared folder after that."""
    key = key or _input_key(spark, base_dir)
    path = f"{work_dir(spark)}/datasets/in-{key}"
    # the completion mark is written last; without it a build was stopped and is repeated
    if read_if_exists(spark, f"{path}/_SUCCESS", fmt="text") is None:
        dataset_build(spark, base_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def model_bundle(spark, base_dir: str):
    """The fitted models for the folder's dataset (fitted once, then found by the input fingerprint)."""
    key = _input_key(spark, base_dir)
    return train_or_load(spark, lambda: _dataset(spark, base_dir, key), root=f"{work_dir(spark)}/models/in-{key}")


def _stored(spark, base_dir):
    """(bundle, dataset) with the dataset read back from the model folder instead of rebuilt."""
    bundle = model_bundle(spark, base_dir)
    return bundle, stored_dataset(spark, bundle).drop("part")


def _train_rows(dataset: DataFrame) -> DataFrame:
    split = ordered_split(dataset).where(F.col("part") == "train").select("outlet_id", "stat_date")
    return dataset.join(split.hint("merge"), ["outlet_id", "stat_date"], "left_semi")


def ordered_split_job(spark, base_dir: str) -> DataFrame:
    return ordered_split(_dataset(spark, base_dir))


def feature_preprocess_job(spark, base_dir: str) -> DataFrame:
    return feature_preprocess(_train_rows(_dataset(spark, base_dir)))


def model_training_job(spark, base_dir: str) -> DataFrame:
    """Fit (or reuse) both models; returns one metrics row per model with the champion flag."""
    return model_bundle(spark, base_dir).metrics


def dataset_fingerprint_job(spark, base_dir: str) -> DataFrame:
    return dataset_fingerprint(_dataset(spark, base_dir))


def background_sample_job(spark, base_dir: str) -> DataFrame:
    """The row keys of the background sample; the sample with its feature values is stored beside the
    fitted models for attribution."""
    return background_sample(_train_rows(_dataset(spark, base_dir))).select("outlet_id", "stat_date")


def _scored(spark, base_dir: str, start: str | None, end: str | None, bundle=None) -> DataFrame:
    """The dataset rows in [start, end] with their predictions; without a bound, from the first or to the last order.

    Days that the models were fitted on are read back as stored with them. For any other period the rows are built, with
    the days before it that the models know, so that lags and rolling means do not depend on where the period starts.
    """
    day = F.to_date("ordered_at")
    first, last = read_table(spark, base_dir, "order_log").agg(F.min(day).cast("string"), F.max(day).cast("string")).first()
    start, end = start or first or DEFAULT_START, end or last or DEFAULT_END
    bundle = bundle or model_bundle(spark, base_dir)
    known = DEFAULT_START <= start and end <= DEFAULT_END
    rows = stored_dataset(spark, bundle).drop("part") if known else dataset_build(spark, base_dir, min(start, DEFAULT_START), end)
    return bundle.predict(rows.where(F.col("stat_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))


def batch_scoring_job(spark, base_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return _scored(spark, base_dir, start, end).select("outlet_id", "stat_date", "total_sales", F.col("prediction").cast("double"))


def daily_sales_summary_job(spark, base_dir: str, start: str | None = None, end: str | None = None, bundle=None) -> DataFrame:
    scored = _scored(spark, base_dir, start, end, bundle)
    agg = scored.groupBy("outlet_id").agg(F.count("*").alias("days"),
                                          F.sum("total_sales").cast("bigint").alias("total_sales"),
                                          F.sum("orders_count").cast("bigint").alias("orders"),
                                          F.sum("prediction").alias("predicted_sales"))
    return agg.select("outlet_id", "days", "total_sales", "orders",
                      F.when(F.col("orders") != 0, F.col("total_sales") / F.col("orders")).alias("aov"),
                      "predicted_sales")


def attribution_table(spark, bundle, dataset: DataFrame) -> DataFrame:
    """The attribution of every critical day, computed once per dataset and stored with the models."""
    path = f"{bundle.root}/attribution_exact"
    if read_if_exists(spark, f"{path}/_SUCCESS", fmt="text") is not None:
        return spark.read.parquet(path)
    crit = critical_days(dataset).select("outlet_id", "stat_date")
    rows = dataset.join(crit.hint("merge"), ["outlet_id", "stat_date"], "left_semi")
    background = spark.read.parquet(f"{bundle.root}/background")
    factor_attribution(bundle, rows, background).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def factor_attribution_job(spark, base_dir: str) -> DataFrame:
    return attribution_table(spark, *_stored(spark, base_dir))


def factor_importance_groups_job(spark, base_dir: str) -> DataFrame:
    return factors.factor_importance_groups(factor_attribution_job(spark, base_dir))


def factor_top_k_job(spark, base_dir: str, k: int = 10) -> DataFrame:
    return factors.factor_top_k(factor_importance_groups_job(spark, base_dir), k)


def category_contribution_job(spark, base_dir: str) -> DataFrame:
    return factors.category_contribution(factor_importance_groups_job(spark, base_dir))


def action_rules_job(spark, base_dir: str) -> DataFrame:
    return factors.action_rules(category_contribution_job(spark, base_dir))


def negative_factor_days_job(spark, base_dir: str) -> DataFrame:
    bundle, dataset = _stored(spark, base_dir)
    return factors.negative_factor_days(attribution_table(spark, bundle, dataset), critical_days(dataset))


def critical_day_causes_job(spark, base_dir: str) -> DataFrame:
    bundle, dataset = _stored(spark, base_dir)
    return factors.critical_day_causes(attribution_table(spark, bundle, dataset), critical_days(dataset))


def recovery_potential_job(spark, base_dir: str) -> DataFrame:
    bundle, dataset = _stored(spark, base_dir)
    crit = critical_days(dataset)
    return factors.recovery_potential(factors.negative_factor_days(attribution_table(spark, bundle, dataset), crit), crit)


def factor_deviation_job(spark, base_dir: str) -> DataFrame:
    bundle, dataset = _stored(spark, base_dir)
    numeric, _ = feature_columns(dataset)
    return factors.factor_deviation(attribution_table(spark, bundle, dataset), dataset, numeric)
