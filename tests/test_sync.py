import os
import tempfile

import pytest
from pyspark.sql import functions as F

from outletlens.operators import sync_merge
from outletlens.plans import sync_jobs as sj
from outletlens.plans.load_jobs import outlet_roster_load_job
from outletlens.sources.tables import read_table
from outletlens.streaming.sync_stream import run_sync_stream, sync_stream_upsert_job
from tests.oracle import assert_matches

KEY = ["outlet_name", "source", "stat_date"]
CASES = [
    (sj.payload_flatten_job, sj.PAYLOAD_FLATTEN_SQL, ["batch_id", "stat_date"]),
    (sj.upsert_change_counts_job, sj.UPSERT_CHANGE_COUNTS_SQL, ["outlet_name", "source"]),
    (sj.mart_refresh_months_job, sj.MART_REFRESH_MONTHS_SQL, ["ym"]),
    (sj.incremental_sync_job, sj.INCREMENTAL_SYNC_SQL, KEY),
    (outlet_roster_load_job, sj.OUTLET_ROSTER_LOAD_SQL, ["outlet_id"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[str(i) for i in range(len(CASES))])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_sync_query_matches_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), sql, base, keys, rel=1e-9, abs_tol=1e-6)


def test_merge_is_idempotent(spark, sf_mid):
    store = read_table(spark, sf_mid, "stat_store")
    batches = read_table(spark, sf_mid, "sync_batches")
    once = sync_merge.merge_landed(store, batches).drop("action")
    twice = sync_merge.merge_landed(once, batches)
    counts = {r.action: r["count"] for r in twice.groupBy("action").count().collect()}
    assert set(counts) <= {"unchanged", "kept"}
    assert sync_merge.upsert_change_counts(once, batches).where("inserted + updated > 0").count() == 0


def test_stream_ends_in_batch_state(spark, sf_mid):
    out = tempfile.mkdtemp(prefix="sync-stream-")
    landing = tempfile.mkdtemp(prefix="landing-")
    batches = read_table(spark, sf_mid, "sync_batches")
    # land the chunks as three files so the stream sees three micro-batches in batch_id order
    ids = sorted(r.batch_id for r in batches.select("batch_id").collect())
    cuts = [ids[len(ids) // 3], ids[2 * len(ids) // 3]]
    for i, (lo, hi) in enumerate([(None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)]):
        part = batches
        if lo is not None:
            part = part.where(F.col("batch_id") >= lo)
        if hi is not None:
            part = part.where(F.col("batch_id") < hi)
        part.coalesce(1).write.parquet(f"{landing}/part{i}")
    store = read_table(spark, sf_mid, "stat_store")
    outlets = read_table(spark, sf_mid, "outlets")
    streamed = run_sync_stream(spark, f"{landing}/part*/*.parquet", store, outlets, out)
    batch = sj.incremental_sync_job(spark, sf_mid)
    cols = ["sales_idr", "orders_total", "rating_avg", "prep_time_min"]
    diff = streamed.join(batch.select(*KEY, *[F.col(c).alias("b_" + c) for c in cols]), KEY, "full_outer")
    bad = diff.where(" OR ".join(f"NOT ({c} <=> b_{c})" for c in cols))
    assert bad.count() == 0
    # a restart from the checkpoint finds nothing new and changes nothing
    again = run_sync_stream(spark, f"{landing}/part*/*.parquet", store, outlets, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, streamed.collect()))


def test_sync_job_rerun_skips_committed_chunks(spark, sf_small, tmp_path):
    out = str(tmp_path / "sync")
    first = {(r.outlet_name, r.source, r.stat_date): r for r in sj.incremental_sync_job(spark, sf_small, out).collect()}
    second = {(r.outlet_name, r.source, r.stat_date): r for r in sj.incremental_sync_job(spark, sf_small, out).collect()}
    assert set(first) == set(second)
    assert all(r.action == "kept" for r in second.values())
    cols = ["sales_idr", "orders_total", "rating_avg", "prep_time_min", "offline_time_min"]
    assert all(tuple(first[k][c] for c in cols) == tuple(second[k][c] for c in cols) for k in first)
    jobs = spark.read.parquet(f"{out}/ml_jobs").count()
    assert jobs <= 1


def test_legacy_migration_inserts_missing_keys_once(spark, sf_small, tmp_path):
    out = str(tmp_path / "mig")
    first = sj.legacy_stats_migration_job(spark, sf_small, out)
    store_keys = {(r.outlet_name, r.source, r.stat_date) for r in read_table(spark, sf_small, "stat_store").collect()}
    new_keys = [(r.outlet_name, r.source, r.stat_date) for r in first.collect()]
    assert len(new_keys) == len(set(new_keys)) and not (set(new_keys) & store_keys)
    assert all(r.payload_keys == sum(v is not None for v in (r.sales_idr, r.orders_total, r.ads_spend_idr, r.ads_sales_idr,
                                                              r.cancelled_orders, r.lost_orders, r.rating_avg))
               for r in first.collect())
    second = sj.legacy_stats_migration_job(spark, sf_small, out)
    assert second.count() == 0


def test_small_landed_files_share_a_micro_batch(spark, sf_small, tmp_path):
    tables, out = str(tmp_path / "tables"), str(tmp_path / "out")
    for name, files in (("sync_batches", 5), ("stat_store", 1), ("outlets", 1)):
        read_table(spark, sf_small, name).repartition(files).write.parquet(f"{tables}/{name}.parquet")
    got = sync_stream_upsert_job(spark, tables, out)
    assert [name for name in os.listdir(f"{out}/checkpoint/commits") if name.isdigit()] == ["0"]
    cols = [*KEY, "sales_idr", "orders_total"]
    batch = sj.incremental_sync_job(spark, sf_small)
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, batch.select(cols).collect()), key=str)
    assert {r.changes for r in got.select("changes").distinct().collect()} == {0, 1}
