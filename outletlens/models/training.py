"""Training of the two sales models, their metrics and champion, saved under a folder keyed by the
dataset fingerprint so that scoring and attribution reuse the fitted models instead of refitting.

Model settings are smaller than a desktop setup would use (fewer trees, bounded depth) so that a fit
stays in minutes on a laptop-sized cluster; they are parameters.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (GBTRegressionModel, GBTRegressor, RandomForestRegressionModel,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.models.fingerprint import dataset_fingerprint
from outletlens.models.preprocess import feature_columns, feature_preprocess
from outletlens.models.split import ordered_split
from outletlens.session import work_dir

# Boosted trees: rounds, learning rate, depth (≈ 63 leaves), row and feature sampling, seed.
GBT_PARAMS = {"maxIter": 40, "stepSize": 0.1, "maxDepth": 6, "subsamplingRate": 0.8,
              "featureSubsetStrategy": "0.8", "seed": 42}
# Random forest: trees, depth bound, at least 2 rows per leaf, all features per split, seed.
RF_PARAMS = {"numTrees": 50, "maxDepth": 10, "minInstancesPerNode": 2, "featureSubsetStrategy": "all", "seed": 42,
             "maxMemoryInMB": 128}
MODELS = ("boosted_trees", "random_forest")
BACKGROUND_SIZE = 500
SEED = 42


@dataclass
class ModelBundle:
    root: str
    features: list[str]
    fill: dict[str, float]
    models: dict = field(default_factory=dict)
    metrics: DataFrame | None = None
    champion: str = "boosted_trees"

    def assemble(self, df: DataFrame) -> DataFrame:
        """``df`` plus a ``features`` vector of the filled feature values (original columns untouched)."""
        vals = [F.coalesce(F.col(c).cast("double"),
                           F.lit(self.fill.get(c) if self.fill.get(c) is not None else 0.0)).alias(f"_f{i}")
                for i, c in enumerate(self.features)]
        tmp = [f"_f{i}" for i in range(len(self.features))]
        withf = df.select("*", *vals)
        return VectorAssembler(inputCols=tmp, outputCol="features").transform(withf).drop(*tmp)

    def predict(self, df: DataFrame, model: str | None = None) -> DataFrame:
        m = self.models[model or self.champion]
        return m.transform(self.assemble(df)).drop("features")


_CACHE: dict[str, ModelBundle] = {}


def _with_split(dataset: DataFrame) -> DataFrame:
    """The dataset with each day's part. Spark takes the parts of all days for a small table: never broadcast them."""
    return dataset.join(ordered_split(dataset).hint("merge"), ["outlet_id", "stat_date"])


def background_sample(train: DataFrame, size: int = BACKGROUND_SIZE, seed: int = SEED) -> DataFrame:
    """min(size, rows) distinct rows drawn uniformly without replacement, reproducibly for a seed.

    Every row gets a seeded hash of its key; the ``size`` smallest hashes win. Spark runs this as a
    distributed top-k (each task keeps ``size`` rows), so no task sees more than its own input.
    """
    return (train.withColumn("_r", F.xxhash64("outlet_id", "stat_date", F.lit(seed)))
            .orderBy("_r", "outlet_id", "stat_date").limit(size).drop("_r"))


def _load(spark: SparkSession, root: str) -> ModelBundle | None:
    try:
        meta = json.loads(spark.read.text(f"{root}/features.json", wholetext=True).first()[0])
        metrics = spark.read.parquet(f"{root}/metrics")
    except Exception:
        return None
    bundle = ModelBundle(root, meta["features"], meta["fill"], champion=meta["champion"])
    bundle.models = {"boosted_trees": GBTRegressionModel.load(f"{root}/boosted_trees"),
                     "random_forest": RandomForestRegressionModel.load(f"{root}/random_forest")}
    bundle.metrics = metrics
    return bundle


def _settings_key() -> str:
    return hashlib.sha1(json.dumps([GBT_PARAMS, RF_PARAMS], sort_keys=True).encode()).hexdigest()[:8]


def train_or_load(spark: SparkSession, dataset, root: str | None = None) -> ModelBundle:
    """The fitted models for a dataset, fitting and saving them under ``root`` if they are not there yet.

    ``dataset`` is a DataFrame or a function returning one (called only when a fit is needed). Without
    ``root`` the folder is keyed by the dataset's content fingerprint and the model settings.
    """
    if root is None:
        ds = dataset() if callable(dataset) else dataset
        fp = dataset_fingerprint(ds).first()
        root = f"{work_dir(spark)}/models/{fp.fingerprint & 0xFFFFFFFFFFFF:012x}-{_settings_key()}"
    if root in _CACHE:
        return _CACHE[root]
    bundle = _load(spark, root)
    if bundle is None:
        bundle = _train(spark, dataset() if callable(dataset) else dataset, root)
    _CACHE[root] = bundle
    return bundle


def input_fingerprint(spark: SparkSession, base_dir: str, tables: list[str], params=None) -> str:
    """A key for everything a derived table depends on: the contents of the input tables (an
    order-independent hash per table, computed in one pass with partial aggregation), the parameters
    and the model settings."""
    from functools import reduce

    from outletlens.sources.tables import read_table
    parts = []
    for t in tables:
        df = read_table(spark, base_dir, t)
        parts.append(df.select(F.lit(t).alias("t"), F.xxhash64(*[F.col(c) for c in df.columns]).alias("_h")))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    # sums of 22 bits fit into a long for two trillion rows, and take far less time than decimals
    sums = [F.sum(F.shiftrightunsigned("_h", at).bitwiseAND(F.lit(0x3FFFFF))) for at in (0, 22, 44)]
    material = sorted(map(tuple, union.groupBy("t").agg(F.count("*"), *sums).collect()))  # one row per input table
    return hashlib.sha1(json.dumps([material, params, _settings_key()], default=str).encode()).hexdigest()[:16]


def stored_dataset(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    """The dataset the models were fitted on, read back from the model folder (with its split part)."""
    return spark.read.parquet(f"{bundle.root}/split_dataset")


def training_rows(bundle: ModelBundle, train: DataFrame) -> DataFrame:
    """(features, label) of every row, in no more partitions than there are cores.

    Each partition sends statistics of all nodes of a level, whatever its size, so more of them only shuffle more.
    """
    rows = bundle.assemble(train).select("features", F.col("total_sales").cast("double").alias("label"))
    return rows.coalesce(train.sparkSession.sparkContext.defaultParallelism)


def _train(spark: SparkSession, dataset: DataFrame, root: str) -> ModelBundle:
    # the split dataset is written once: every later step reads a short lineage
    _with_split(dataset).write.mode("overwrite").parquet(f"{root}/split_dataset")
    data = spark.read.parquet(f"{root}/split_dataset")
    fp = dataset_fingerprint(data.drop("part")).first()
    train = data.where(F.col("part") == "train").drop("part")
    valid = data.where(F.col("part") == "valid").drop("part")
    prep = feature_preprocess(train).collect()  # one row per feature
    numeric, _ = feature_columns(dataset)
    fill = {r.feature: r.fill_value for r in prep if r.kind == "numeric"}
    bundle = ModelBundle(root, numeric, fill)
    train_v = training_rows(bundle, train).persist()
    est = {"boosted_trees": GBTRegressor(featuresCol="features", labelCol="label", **GBT_PARAMS),
           "random_forest": RandomForestRegressor(featuresCol="features", labelCol="label", **RF_PARAMS)}
    for name in MODELS:
        bundle.models[name] = est[name].fit(train_v)
        bundle.models[name].write().overwrite().save(f"{root}/{name}")
    train_v.unpersist()
    n_train, n_valid = train.count(), valid.count()
    rows = []
    for name in MODELS:
        scored = bundle.predict(valid, name)
        m = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("total_sales"))).alias("mae"),
                       F.sum((F.col("prediction") - F.col("total_sales")) ** 2).alias("sse"),
                       F.var_pop("total_sales").alias("var"), F.count("*").alias("n")).first()
        sst = (m["var"] or 0.0) * (m["n"] or 0)
        rows.append((name, n_train, n_valid, m["mae"], (1 - m["sse"] / sst) if sst else None))
    best = min(rows, key=lambda r: (float("inf") if r[3] is None else r[3], MODELS.index(r[0])))[0]
    bundle.champion = best
    metrics = spark.createDataFrame(
        [(n, a, b, mae, r2, n == best) for n, a, b, mae, r2 in rows],
        "model string, n_train long, n_valid long, mae double, r2 double, is_champion boolean")
    metrics.write.mode("overwrite").parquet(f"{root}/metrics")
    dataset_fingerprint(dataset).write.mode("overwrite").parquet(f"{root}/fingerprint")
    background_sample(train).write.mode("overwrite").parquet(f"{root}/background")
    meta = {"features": numeric, "fill": fill, "champion": best, "fingerprint": fp.fingerprint}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{root}/features.json")
    bundle.metrics = spark.read.parquet(f"{root}/metrics")
    return bundle
