import pytest
from pyspark.sql import functions as F

from outletlens.plans import dataset_jobs
from outletlens.plans import model_jobs as mj
from outletlens.plans import report_jobs
from outletlens.sources.tables import read_table


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    bundle, dataset = mj._stored(spark, sf_small)
    return bundle, dataset


def test_one_champion_and_scoring_reproduces_its_mae(spark, sf_small, fitted):
    bundle, dataset = fitted
    metrics = {r.model: r for r in mj.model_training_job(spark, sf_small).collect()}
    assert sum(r.is_champion for r in metrics.values()) == 1
    champ = next(r for r in metrics.values() if r.is_champion)
    scored = mj.batch_scoring_job(spark, sf_small)
    assert scored.where(F.col("prediction").isNull()).count() == 0
    valid = mj.ordered_split_job(spark, sf_small).where("part = 'valid'")
    mae = scored.join(valid, ["outlet_id", "stat_date"]).agg(
        F.avg(F.abs(F.col("prediction") - F.col("total_sales")))).first()[0]
    assert mae == pytest.approx(champ.mae, rel=1e-9)
    again = mj.batch_scoring_job(spark, sf_small)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))


def test_days_outside_the_fitted_period_are_scored(spark, sf_small, fitted, monkeypatch):
    # made-up dates: the same orders two years later, scored by the models of the given ones
    later = lambda s, base, name: read_table(s, base, name) if name != "order_log" else read_table(s, base, name).withColumn(
        "ordered_at", F.expr("ordered_at + interval 24 months"))
    monkeypatch.setattr(mj, "model_bundle", lambda *_: fitted[0])
    monkeypatch.setattr(mj, "read_table", later)
    monkeypatch.setattr(dataset_jobs, "read_table", later)
    days = mj.batch_scoring_job(spark, sf_small).agg(F.count("prediction"), F.min("stat_date").cast("string")).first()
    assert days[0] > 0 and days[1] >= "2026"
    summed = mj.daily_sales_summary_job(spark, sf_small, "2026-01-01", "2027-12-31").agg(F.sum("days")).first()[0]
    assert summed == days[0]


def test_attribution_laws(spark, sf_small, fitted):
    bundle, dataset = fitted
    att = mj.factor_attribution_job(spark, sf_small)
    background = spark.read.parquet(f"{bundle.root}/background")
    mean_b = bundle.predict(background).agg(F.avg("prediction")).first()[0]
    fx = bundle.predict(dataset.join(att.select("outlet_id", "stat_date").distinct(), ["outlet_id", "stat_date"]))
    sums = att.groupBy("outlet_id", "stat_date").agg(F.sum("phi").alias("s")).join(
        fx.select("outlet_id", "stat_date", "prediction"), ["outlet_id", "stat_date"])
    bad = sums.where(F.abs(F.col("s") - (F.col("prediction") - F.lit(mean_b))) > 0.01 * F.abs("prediction") + 1)
    assert sums.count() > 0 and bad.count() == 0
    # a feature that is constant over the background and equal on the day gets phi 0
    const = [c for c in bundle.features if background.select(c).distinct().count() == 1]
    for c in const:
        v = background.select(c).first()[0]
        same = dataset.where(F.col(c).eqNullSafe(F.lit(v))).select("outlet_id", "stat_date")
        rows = att.where(F.col("feature") == c).join(same, ["outlet_id", "stat_date"]).collect()
        assert all(abs(r.phi) <= 1e-6 for r in rows), c


def test_background_sample_is_reproducible_and_from_train(spark, sf_small):
    a = sorted(map(tuple, mj.background_sample_job(spark, sf_small).collect()))
    b = sorted(map(tuple, mj.background_sample_job(spark, sf_small).collect()))
    train = {(r.outlet_id, r.stat_date) for r in mj.ordered_split_job(spark, sf_small).where("part = 'train'").collect()}
    assert a == b and len(a) == len(set(a)) == min(500, len(train)) and set(a) <= train


def test_a_report_passes_over_the_input_tables_once_to_find_its_models(spark, sf_small, fitted, monkeypatch):
    keys, find = [], mj.input_fingerprint
    monkeypatch.setattr(mj, "input_fingerprint", lambda *a: keys.append(find(*a)) or keys[-1])
    report_jobs.critical_days_report_job(spark, sf_small)
    assert len(keys) == 1 and fitted[0].root.endswith(keys[0])


def test_days_known_to_the_models_are_scored_as_stored(spark, sf_small, fitted):
    scored = mj.batch_scoring_job(spark, sf_small)
    assert all("/split_dataset/" in path for path in scored.inputFiles())
    assert scored.count() == fitted[1].count()


def test_the_short_report_rolls_up_the_orders_once(spark, sf_small, fitted):
    report = report_jobs.short_report_job(spark, sf_small)
    assert report.inputFiles() and not [path for path in report.inputFiles() if "order_log" in path]


def test_daily_sales_are_written_before_the_dataset_is_joined(spark, sf_small):
    files = dataset_jobs.dataset_build(spark, sf_small).inputFiles()
    assert [path for path in files if "weather_days" in path] and not [path for path in files if "order_log" in path]
