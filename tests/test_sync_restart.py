"""A sync that is stopped after any of its writes and started again ends like one that was never stopped."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from outletlens.plans.sync_jobs import incremental_sync
from outletlens.plans.sync_state import SyncState
from outletlens.sources.tables import SCHEMAS

KEY = ["outlet_name", "source", "stat_date"]


class Stopped(Exception):
    pass


def chunk(number, outlet, days, sales):
    # made-up landed chunk: one record per day with the same sales
    names = SCHEMAS["sync_batches"]["data"].dataType.elementType.names
    record = dict.fromkeys(names) | {"sales": sales, "orders": 2}
    data = [tuple((record | {"stat_date": day}).values()) for day in days]
    return (number, dt.datetime(2025, 6, 20, number), outlet, "grab", "2025-05-28_2025-06-10", data)


def tables(spark):
    known = dict.fromkeys(SCHEMAS["stat_store"].names)
    row = lambda outlet, day, sales: tuple((known | {
        "outlet_name": outlet, "source": "grab", "stat_date": dt.date.fromisoformat(day), "payload": f'{{"sales":{sales},"orders":2}}',
        "row_hash": "", "sales_idr": sales, "orders_total": 2}).values())
    store = spark.createDataFrame([row("a", "2025-04-30", 5), row("a", "2025-05-30", 10), row("a", "2025-05-31", 20)], SCHEMAS["stat_store"])
    batches = spark.createDataFrame([chunk(1, "a", ["2025-05-30", "2025-05-31", "2025-06-01", None], 10), chunk(2, "new", ["2025-06-02"], 7)],
                                    SCHEMAS["sync_batches"])
    outlets = spark.createDataFrame([(1, "a", True)], "outlet_id long, outlet_name string, is_active boolean")
    return batches, store, outlets


def outcome(spark, out, result):
    facts = spark.read.parquet(f"{out}/daily_facts").select("outlet_name", "stat_date", "total_sales")
    state = SyncState(spark, out, *tables(spark)[1:])
    jobs = spark.read.parquet(f"{out}/ml_jobs").select("job_type", "changed_rows")
    chunks = spark.read.parquet(f"{out}/merged_chunks").select("batch_id", "skipped")
    rows = [result.select(*KEY, "sales_idr", "action"), facts, state.roster().select("outlet_name"), jobs, chunks,
            state.store().select(*KEY, "sales_idr", "changes")]
    return [sorted(map(tuple, x.collect())) for x in rows]


def test_a_stop_after_any_write_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    args, writes, stop_after = tables(spark), [], [None]
    write = DataFrameWriter.parquet

    def counted(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        writes.append(path)
        if len(writes) == stop_after[0]:
            raise Stopped

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    clean = outcome(spark, str(tmp_path / "clean"), incremental_sync(spark, *args, str(tmp_path / "clean"), threshold=3))
    assert clean[0] == [("a", "grab", dt.date(2025, 4, 30), 5, "kept"), ("a", "grab", dt.date(2025, 5, 30), 10, "unchanged"),
                        ("a", "grab", dt.date(2025, 5, 31), 10, "update"), ("a", "grab", dt.date(2025, 6, 1), 10, "insert"),
                        ("new", "grab", dt.date(2025, 6, 2), 7, "insert")]
    assert clean[2:5] == [[("a",), ("new",)], [("retrain", 3)], [(1, 1), (2, 0)]]
    count = len(writes)
    assert count >= 10
    for n in range(1, count):  # the last write notes that all is done
        out = str(tmp_path / f"stopped{n}")
        writes.clear()
        stop_after[0] = n
        with pytest.raises(Stopped):
            incremental_sync(spark, *args, out, threshold=3)
        stop_after[0] = None
        assert outcome(spark, out, incremental_sync(spark, *args, out, threshold=3)) == clean, f"stopped after write {n}"


def test_a_chunk_fetched_earlier_but_landed_later_changes_nothing(spark, tmp_path):
    batches, store, outlets = tables(spark)
    out = str(tmp_path / "late")
    incremental_sync(spark, batches, store, outlets, out)
    late = spark.createDataFrame([(9, dt.datetime(2025, 6, 1), *chunk(9, "a", ["2025-05-31", "2025-06-03"], 99)[2:])], SCHEMAS["sync_batches"])
    after = {(r.outlet_name, str(r.stat_date)): (r.sales_idr, r.action) for r in incremental_sync(
        spark, batches.unionByName(late), store, outlets, out).where(F.col("stat_date") >= "2025-05-31").collect()}
    assert after == {("a", "2025-05-31"): (10, "unchanged"), ("a", "2025-06-01"): (10, "kept"), ("a", "2025-06-03"): (99, "insert"),
                     ("new", "2025-06-02"): (7, "kept")}
