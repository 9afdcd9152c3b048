"""A large sync leads to one comparison of models on days that neither was trained on; a small one to none."""

import datetime as dt
import json

from outletlens.plans.retrain_jobs import live_model_retrain_job


def test_the_better_model_is_used_and_the_job_is_done(spark, sf_small, tmp_path):
    out = str(tmp_path / "state")
    rows = {r.model: r for r in live_model_retrain_job(spark, sf_small, out).collect()}
    data = {name: spark.read.parquet(f"{out}/{folder}").toPandas() for name, folder in (("candidate", "dataset"), ("current", "dataset_before"))}
    last = data["candidate"].stat_date.max()
    test = data["candidate"][data["candidate"].stat_date > last - dt.timedelta(days=14)]
    assert rows.keys() == data.keys() and sum(r.in_use for r in rows.values()) == 1
    for name, row in rows.items():
        train = data[name][data[name].stat_date <= last - dt.timedelta(days=14)]
        assert (row.train_rows, row.last_train_date, row.test_rows) == (len(train), train.stat_date.max(), len(test))
        assert row.mae < (test.total_sales - train.total_sales.mean()).abs().mean()
    best = min(("current", "candidate"), key=lambda name: rows[name].mae)
    assert rows[best].in_use and json.loads(spark.read.text(f"{out}/model_in_use").first().value)["model"] == best
    assert {r.status for r in spark.read.parquet(f"{out}/ml_jobs").collect()} == {"done"}
    assert live_model_retrain_job(spark, sf_small, out).isEmpty()  # nothing new has landed


def test_a_small_sync_trains_nothing(spark, sf_small):
    assert live_model_retrain_job(spark, sf_small, threshold=10 ** 9).isEmpty()
