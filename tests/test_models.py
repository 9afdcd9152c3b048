import math
from datetime import date

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from outletlens.models import attribution, factors
from outletlens.models.attribution import factor_attribution
from outletlens.models.fingerprint import dataset_fingerprint
from outletlens.models.split import global_positions, ordered_split
from outletlens.models.training import ModelBundle, training_rows


def test_ordered_split_is_a_prefix(spark):
    rows = [(o, d) for o in (3, 1, 7, 100, 250) for d in range(1, 1 + o % 9 + 3)]
    df = spark.createDataFrame(rows, "outlet_id long, day int").withColumn(
        "stat_date", F.expr("date_add(date'2024-01-01', day)")).withColumn("total_sales", F.lit(1))
    split = ordered_split(df).collect()
    order = sorted(split, key=lambda r: (r.outlet_id, r.stat_date))
    n = len(order)
    assert [r.part for r in order] == ["train"] * int(0.9 * n) + ["valid"] * (n - int(0.9 * n))


def test_global_positions_are_dense(spark):
    rows = [(o, d) for o in range(0, 5000, 37) for d in range(o % 5 + 1)]
    df = spark.createDataFrame(rows, "g long, d int")
    pos = sorted((r.g, r.d, r._pos) for r in global_positions(df, "g", "d", buckets=7).collect())
    assert [p for _, _, p in pos] == list(range(1, len(rows) + 1))


def test_fingerprint_ignores_order_and_sees_changes(spark):
    a = spark.createDataFrame([(1, "2024-01-01", 5), (2, "2024-01-02", 6), (2, "2024-01-02", 6)],
                              "k long, stat_date string, v long")
    b = a.orderBy(F.desc("k")).repartition(3)
    c = a.withColumn("v", F.when(F.col("k") == 1, 7).otherwise(F.col("v")))
    fa, fb, fc = (dataset_fingerprint(x).first().fingerprint for x in (a, b, c))
    assert fa == fb and fa != fc


def test_factor_rules(spark):
    imp = spark.createDataFrame([("orders_count", 9.0), ("orders_count_conversion", 1.0), ("total_sales_lag_1", 5.0),
                                 ("outlet_id", 4.0), ("mkt_roas_grab", 3.0), ("ops_rating_gojek", 2.0),
                                 ("rain_lag_2", 2.0), ("ops_delivery_time_gojek", 1.0)], "feature string, importance double")
    top = [(r.rank, r.feature, r.impact_percent) for r in factors.factor_top_k(imp, 3).collect()]
    assert top == [(1, "mkt_roas_grab", 33.33), (2, "ops_rating_gojek", 22.22), (3, "rain_lag_2", 22.22)]
    cats = {r.category: r.share_pct for r in factors.category_contribution(imp).collect()}
    assert cats == {"Marketing": 33.3, "Operations": 33.3, "External": 22.2, "Other": 11.1}
    acts = [r.action_code for r in factors.action_rules(factors.category_contribution(imp)).orderBy("ord").collect()]
    assert acts == ["cut_service_times", "rebalance_ad_budget", "weather_promos", "plan_for_holidays", "rating_care"]


def test_negative_factors_and_recovery(spark):
    # made-up attribution values for one critical day
    att = spark.createDataFrame([(1, "2024-01-01", f, p) for f, p in [
        ("mkt_ads_spend_grab", -300000.0), ("ops_delivery_time_gojek", -200000.0), ("ops_rating_grab", -150000.0),
        ("temp", -50000.0), ("rain", 40000.0), ("humidity", -120000.0)]], "outlet_id long, stat_date string, feature string, phi double")
    crit = spark.createDataFrame([(1, "2024-01-01", 1000000.0)], "outlet_id long, stat_date string, loss double")
    neg = factors.negative_factor_days(att, crit)
    rows = {(r.sign, r.rank): r.feature for r in neg.collect()}
    assert rows == {("negative", 1): "mkt_ads_spend_grab", ("negative", 2): "ops_delivery_time_gojek",
                    ("negative", 3): "ops_rating_grab", ("negative", 4): "humidity", ("positive", 1): "rain"}
    rec = {r.rank: (r.factor_class, r.potential, r.priority) for r in factors.recovery_potential(neg, crit).collect()}
    assert rec[1] == ("budget", pytest.approx(240000.0), "red")
    assert rec[2] == ("time", pytest.approx(120000.0), "red")
    assert rec[3] == ("rating", pytest.approx(105000.0), "red")


def test_critical_days_are_merged_not_broadcast(spark):
    # made-up rows; tables so small are broadcast unless a hint says otherwise
    att = spark.createDataFrame([(1, "2024-01-01", "rain", -300000.0)], "outlet_id long, stat_date string, feature string, phi double")
    crit = spark.createDataFrame([(1, "2024-01-01", 1000000.0)], "outlet_id long, stat_date string, loss double")
    negative = factors.negative_factor_days(att, crit)
    for report in (negative, factors.critical_day_causes(att, crit), factors.recovery_potential(negative, crit)):
        assert "Broadcast" not in report._jdf.queryExecution().executedPlan().toString() and report.count() == 1


def test_deviations_from_the_outlets_mean(spark):
    # made-up values of two outlets
    days = spark.createDataFrame([(1, "2024-01-01", 10, 1.0), (1, "2024-01-02", 30, None), (1, "2024-01-03", None, None), (2, "2024-01-01", 0, 5.0)],
                                 "outlet_id long, stat_date string, rain int, temp double")
    att = spark.createDataFrame([(1, "2024-01-01", "rain", -2.0), (1, "2024-01-02", "temp", 3.0), (2, "2024-01-01", "rain", 0.0), (2, "2024-01-01", "other", 1.0)],
                                "outlet_id long, stat_date string, feature string, phi double")
    got = factors.factor_deviation(att, days, ["outlet_id", "rain", "temp"])
    assert {(r.outlet_id, r.stat_date, r.feature): tuple(r[3:]) for r in got.collect()} == {
        (1, "2024-01-01", "rain"): (10.0, 20.0, -50.0, "cause"), (1, "2024-01-02", "temp"): (None, 1.0, None, "softener"),
        (2, "2024-01-01", "rain"): (0.0, 0.0, None, "neutral")}
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "SortMergeJoin [outlet_id" in plan  # neither a row per day and feature nor a broadcast of all days


def test_dataset_rows_are_the_daily_rollup(spark, sf_small):
    from outletlens.plans.dataset_jobs import dataset_build
    from outletlens.sources.orders import daily_order_rollup_job
    ds = dataset_build(spark, sf_small)
    daily = daily_order_rollup_job(spark, sf_small)
    assert ds.count() == daily.count()
    keys = {(r.outlet_id, r.stat_date) for r in ds.select("outlet_id", "stat_date").collect()}
    assert keys == {(r.outlet_id, r.stat_date) for r in daily.select("outlet_id", "stat_date").collect()}
    assert len(ds.columns) == len(set(ds.columns))


def test_split_and_preprocess_match_pandas(spark, sf_mid):
    from outletlens.models.preprocess import feature_preprocess
    from outletlens.plans.dataset_jobs import dataset_build
    ds = dataset_build(spark, sf_mid)
    pdf = ds.toPandas().sort_values(["outlet_id", "stat_date"]).reset_index(drop=True)
    n = len(pdf)
    cut = int(0.9 * n)
    split = {(r.outlet_id, r.stat_date): r.part for r in ordered_split(ds).collect()}
    assert [split[(o, d)] for o, d in zip(pdf.outlet_id, pdf.stat_date)] == ["train"] * cut + ["valid"] * (n - cut)
    train = ds.join(ordered_split(ds).where("part = 'train'").drop("part"), ["outlet_id", "stat_date"], "left_semi")
    got = {r.feature: r for r in feature_preprocess(train).collect()}
    tp = pdf.iloc[:cut]
    assert set(got) == set(c for c in pdf.columns if c not in ("total_sales", "stat_date"))
    for col, row in got.items():
        assert row.kind == "numeric"
        want = tp[col].astype(float).median()
        if want != want:
            assert row.fill_value is None
        else:
            assert row.fill_value == pytest.approx(want, rel=1e-12, abs=1e-9), col


def test_attribution_equals_shapley_values_over_the_whole_background(spark, tmp_path):
    # made-up sales of four features, and a background of more rows than features
    draw = np.random.default_rng(5)
    names = ["a", "b", "c", "d"]
    x = np.round(draw.normal(size=(300, 4)), 2)
    days = spark.createDataFrame([(i, date(2024, 1, 1), *map(float, r), float(10 * r[0] * r[1] + 5 * r[2])) for i, r in enumerate(x)],
                                 "outlet_id long, stat_date date, a double, b double, c double, d double, label double")
    bundle = ModelBundle(str(tmp_path), names, {})
    fitted = {"boosted_trees": GBTRegressor(labelCol="label", maxIter=4, maxDepth=4, seed=1),
              "random_forest": RandomForestRegressor(labelCol="label", numTrees=3, maxDepth=5, seed=1)}
    background, rows = x[:60], x[290:]
    for name, estimator in fitted.items():
        bundle.champion, model = name, estimator.fit(bundle.assemble(days))
        bundle.models[name] = model
        model.save(f"{tmp_path}/{name}")
        mixed = [(i, s, Vectors.dense(np.where([s >> j & 1 for j in range(4)], r, b)))
                 for i, r in enumerate(rows) for s in range(16) for b in background]
        game = model.transform(spark.createDataFrame(mixed, ["i", "s", "features"]))
        v = {(r.i, r.s): r.v for r in game.groupBy("i", "s").agg(F.avg("prediction").alias("v")).collect()}
        expected = {(290 + i, names[j]): sum(
            math.factorial(s.bit_count()) * math.factorial(3 - s.bit_count()) / 24 * (v[i, s | 1 << j] - v[i, s])
            for s in range(16) if not s >> j & 1) for i in range(10) for j in range(4)}
        got = factor_attribution(bundle, days.where("outlet_id >= 290"), days.where("outlet_id < 60")).collect()
        assert {(r.outlet_id, r.feature): r.phi for r in got} == pytest.approx(expected, abs=1e-9)


def test_attribution_is_dealt_out_by_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(attribution, "ROWS_AT_ONCE", 4)
    # made-up sales of one feature, all in one partition
    days = spark.range(10).selectExpr("id AS outlet_id", "date'2024-01-01' AS stat_date", "double(id) AS a", "double(id % 3) AS label").coalesce(1)
    bundle = ModelBundle(str(tmp_path), ["a"], {})
    bundle.models[bundle.champion] = GBTRegressor(labelCol="label", maxIter=2, maxDepth=2, seed=1).fit(bundle.assemble(days))
    bundle.models[bundle.champion].save(f"{tmp_path}/{bundle.champion}")
    got = factor_attribution(bundle, days, days)
    assert got.count() == 10 and got.rdd.getNumPartitions() == 3


def test_training_rows_come_in_no_more_partitions_than_cores(spark):
    days = spark.range(100).selectExpr("double(id) AS a", "id AS total_sales").repartition(40)
    rows = training_rows(ModelBundle("", ["a"], {}), days)
    assert rows.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism < 40 and rows.count() == 100


def test_rows_alike_in_a_branch_are_one_row_there(monkeypatch):
    # made-up tree of three leaves, and a thousand rows that it tells apart into three kinds
    nodes = {0: (0.0, 1, 2, 0, 0.5), 1: (2.0, -1, -1, -1, 0.0), 2: (0.0, 3, 4, 1, 0.5), 3: (4.0, -1, -1, -1, 0.0), 4: (8.0, -1, -1, -1, 0.0)}
    seen, told_apart = [], attribution.told_apart
    monkeypatch.setattr(attribution, "told_apart", lambda failed, width: seen.append(len(failed)) or told_apart(failed, width))
    rows = np.random.default_rng(3).random((1000, 2))
    trees = [(nodes, 1.0, attribution.counted(nodes, np.zeros((1, 2))))]
    phi = attribution.shapley_values(trees, rows)
    assert phi.sum(1) == pytest.approx(np.where(rows[:, 0] <= 0.5, 0, np.where(rows[:, 1] <= 0.5, 2, 6)))
    assert max(seen) <= 4
