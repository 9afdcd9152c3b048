"""Incremental sync of landed API chunks into the stat store, and the jobs around it.

The batch sync keeps its state under an output folder (see ``sync_state``): the stat store by month, the roster in
versions, the merged chunks, the daily facts of changed months and a job table that receives retrain signals.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.operators import marts, sync_merge, sync_plan
from outletlens.operators.reconcile import legacy_store_reconcile
from outletlens.operators.spellings import outlet_name_merge
from outletlens.plans.month_store import MonthStore
from outletlens.plans.sync_state import RETRAIN_THRESHOLD, SyncState
from outletlens.plans.tables_io import write_by_month
from outletlens.plans.versioned import VersionedTable
from outletlens.session import run_dir
from outletlens.sources import landed
from outletlens.sources.legacy import channel_stats_normalise, collapse_gojek, collapse_grab
from outletlens.sources.tables import read_table


def payload_flatten_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed day records of all landed chunks; the per-batch skip counts are written beside them."""
    batches = read_table(spark, base_dir, "sync_batches")
    out = out_dir or run_dir(spark, "payload_flatten")
    landed.skipped_counts(landed.landed_records(batches)).write.mode("overwrite").parquet(f"{out}/skipped_per_batch")
    return landed.payload_flatten(batches)


def incremental_sync(spark, batches: DataFrame, store: DataFrame, outlets: DataFrame, out: str,
                     threshold: int = RETRAIN_THRESHOLD) -> DataFrame:
    """Merge every landed chunk not merged yet into the state in ``out``; returns the store with each key's action.

    Only the months that landed records fall in are recomputed and rewritten; keys of other months are 'kept'. A run
    that an earlier call left unfinished is finished first; if no newer chunks have landed, its actions are returned.
    """
    state = SyncState(spark, out, store, outlets, threshold)
    months = []
    for run in state.unfinished():
        months = state.apply(run, batches)
    batches = batches.join(state.committed(), "batch_id", "left_anti")
    if not months or not batches.isEmpty():
        months = state.apply(f"{datetime.now():%Y%m%dT%H%M%S%f}", batches)
    action = F.when(F.col("ym").isin(months), F.col("action")).otherwise(F.lit("kept"))
    return state.store().withColumn("action", action).select(*sync_merge.SYNC_RESULT_COLUMNS)


def incremental_sync_job(spark, base_dir: str, out_dir: str | None = None,
                         threshold: int = RETRAIN_THRESHOLD) -> DataFrame:
    """Merge every uncommitted landed chunk into the stat store, with all that follows from it."""
    return incremental_sync(spark, read_table(spark, base_dir, "sync_batches"), read_table(spark, base_dir, "stat_store"),
                            read_table(spark, base_dir, "outlets"), out_dir or run_dir(spark, "incremental_sync"), threshold)


def outlet_name_merge_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sync all landed chunks, then write the store with one row per outlet, channel and day for all spellings of a name."""
    out = out_dir or run_dir(spark, "outlet_name_merge")
    incremental_sync_job(spark, base_dir, out)
    winners = sync_merge.winning_records(landed.landed_records(read_table(spark, base_dir, "sync_batches")))
    merged = outlet_name_merge(MonthStore(spark, f"{out}/stat_store").read(), winners, read_table(spark, base_dir, "outlets"))
    write_by_month(merged, f"{out}/merged_names")
    return spark.read.parquet(f"{out}/merged_names").select(*merged.columns)


def _merged(spark, base_dir):
    return sync_merge.merge_landed(read_table(spark, base_dir, "stat_store"), read_table(spark, base_dir, "sync_batches"))


def sync_backfill_plan_job(spark, base_dir: str) -> DataFrame:
    """Request windows for the days that no sync will have stored once all landed chunks are merged."""
    landed_days = landed.landed_records(read_table(spark, base_dir, "sync_batches")).where("day IS NOT NULL").select(
        "outlet_name", "source", F.col("day").alias("stat_date"))
    stored = read_table(spark, base_dir, "stat_store").select(*sync_merge.KEY).unionByName(landed_days)
    return sync_plan.sync_backfill_plan(read_table(spark, base_dir, "outlets"), stored)


def legacy_store_reconcile_job(spark, base_dir: str) -> DataFrame:
    """How far the legacy exports and the stat store agree, before the store replaces them."""
    normalised = channel_stats_normalise(read_table(spark, base_dir, "grab_days"), read_table(spark, base_dir, "gojek_days"))
    return legacy_store_reconcile(normalised, read_table(spark, base_dir, "outlets"), read_table(spark, base_dir, "stat_store"))


def upsert_change_counts_job(spark, base_dir: str) -> DataFrame:
    return sync_merge.upsert_change_counts(read_table(spark, base_dir, "stat_store"),
                                           read_table(spark, base_dir, "sync_batches"))


def mart_refresh_months_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Months to rebuild after the merge; the daily facts of exactly those months are rewritten."""
    merged = _merged(spark, base_dir)
    out = out_dir or run_dir(spark, "mart_refresh")
    months_df = sync_merge.refresh_months(merged)
    months = [r.ym for r in months_df.select("ym").collect()]
    if months:
        facts = marts.daily_facts_mart(merged.select(*sync_merge.STORE_COLUMNS), read_table(spark, base_dir, "outlets"))
        write_by_month(facts, f"{out}/daily_facts", months=months)
    return months_df


def retrain_signal_job(spark, base_dir: str, out_dir: str | None = None, threshold: int = RETRAIN_THRESHOLD) -> DataFrame:
    """Append the retrain job row (if any) to the job table and return it."""
    out = out_dir or run_dir(spark, "retrain_signal")
    signal = sync_merge.retrain_signal(_merged(spark, base_dir), threshold)
    signal.write.mode("append").parquet(f"{out}/ml_jobs")
    return spark.read.parquet(f"{out}/ml_jobs")


def outlet_auto_register_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append unseen names to the roster table and return the roster after registration."""
    out = out_dir or run_dir(spark, "outlet_auto_register")
    outlets = read_table(spark, base_dir, "outlets")
    reg = sync_merge.outlet_auto_register(outlets, read_table(spark, base_dir, "stat_store"),
                                          read_table(spark, base_dir, "sync_batches"))
    table = VersionedTable(spark, f"{out}/outlets")
    table.write(reg)
    return table.read().select("outlet_id", "outlet_name", "is_active", "is_new")


def sync_state_columns(df: DataFrame) -> DataFrame:
    return df.select(*sync_merge.SYNC_RESULT_COLUMNS)


# --- legacy exports → stat store ------------------------------------------------------------------

_LEGACY_FIELDS = ["sales_idr", "orders_total", "ads_spend_idr", "ads_sales_idr", "cancelled_orders", "lost_orders",
                  "rating_avg"]


def legacy_store_rows(grab_days: DataFrame, gojek_days: DataFrame, outlets: DataFrame) -> DataFrame:
    """Collapsed legacy day rows as stat-store rows keyed by (outlet_name, source, stat_date)."""
    names = outlets.select("outlet_id", "outlet_name")

    def side(df, source, lost):
        return df.select("outlet_id", F.lit(source).alias("source"), "stat_date",
                         F.col("sales").cast("bigint").alias("sales_idr"), F.col("orders").cast("int").alias("orders_total"),
                         F.col("ads_spend").cast("bigint").alias("ads_spend_idr"),
                         F.col("ads_sales").cast("bigint").alias("ads_sales_idr"),
                         F.col("cancelled_orders").cast("int").alias("cancelled_orders"),
                         lost.cast("int").alias("lost_orders"), F.col("rating").cast("double").alias("rating_avg"))
    rows = (side(collapse_grab(grab_days), "grab", F.lit(None))
            .unionByName(side(collapse_gojek(gojek_days), "gojek", F.col("lost_orders"))))
    rows = rows.join(names, "outlet_id", "inner").drop("outlet_id")
    payload_keys = sum(F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in _LEGACY_FIELDS)
    payload = F.to_json(F.struct(
        F.col("ads_sales_idr").alias("ads_sales"), F.col("ads_spend_idr").alias("ads_spend"),
        F.col("cancelled_orders").alias("cancelled_orders"), F.col("lost_orders").alias("lost_orders"),
        F.col("orders_total").alias("orders"), F.col("rating_avg").alias("rating"), F.col("sales_idr").alias("sales"),
        F.date_format("stat_date", "yyyy-MM-dd").alias("stat_date")))
    return (rows.withColumn("payload", payload).withColumn("row_hash", F.sha2("payload", 256))
            .withColumn("payload_keys", payload_keys.cast("int")))


def legacy_stats_migration_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Insert legacy day rows whose key the store lacks; returns the inserted rows.

    New keys are appended to the month-partitioned store (no existing file is rewritten); a second run
    finds every key present and inserts nothing.
    """
    out = out_dir or run_dir(spark, "legacy_migration")
    table = MonthStore(spark, f"{out}/stat_store")
    current = table.initialise(sync_merge.store_rows(read_table(spark, base_dir, "stat_store"))
                               .withColumn("action", F.lit("kept")))
    rows = legacy_store_rows(read_table(spark, base_dir, "grab_days"), read_table(spark, base_dir, "gojek_days"),
                             read_table(spark, base_dir, "outlets"))
    new = rows.join(current.select(*sync_merge.KEY), sync_merge.KEY, "left_anti")
    staged = f"{out}/inserted/{uuid.uuid4().hex[:12]}"
    new.write.mode("overwrite").parquet(staged)
    inserted = spark.read.parquet(staged)
    additions = inserted.select(*sync_merge.KEY, "payload", "row_hash", *_LEGACY_FIELDS,
                                *[F.lit(None).cast("double").alias(c) for c in
                                  ("prep_time_min", "confirm_time_min", "delivery_time_min", "offline_time_min")],
                                F.current_timestamp().cast("timestamp_ntz").alias("updated_at"))
    table.append(sync_merge.store_rows(additions).withColumn("action", F.lit("insert")))
    return inserted.select(*sync_merge.KEY, *_LEGACY_FIELDS, "payload_keys")


# --- reference SQL (DuckDB) used as tests of the Spark plans -----------------------------------------

def _clock(c, seconds):
    sec = f" + TRY_CAST(split_part(trim({c}), ':', 3) AS DOUBLE) / 60" if seconds else ""
    return (f"CASE WHEN regexp_full_match({c}, '\\s*\\d+:\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim({c}), ':', 1) AS DOUBLE) * 60 "
            f"+ TRY_CAST(split_part(trim({c}), ':', 2) AS DOUBLE){sec} "
            f"WHEN regexp_full_match({c}, '\\s*\\d+:\\d+\\s*') THEN TRY_CAST(split_part(trim({c}), ':', 1) AS DOUBLE) * 60 "
            f"+ TRY_CAST(split_part(trim({c}), ':', 2) AS DOUBLE) "
            f"WHEN regexp_full_match({c}, '\\s*-?\\d+(\\.\\d+)?\\s*') THEN TRY_CAST(trim({c}) AS DOUBLE) END")


_NUMERIC = ["sales", "orders", "ads_spend", "ads_sales", "cancelled_orders", "lost_orders", "rating", "offline_rate"]
_TIMES = ["preparation_time", "accepting_time", "delivery_time"]

LANDED_CTE = """
rec AS (SELECT batch_id, fetched_at, outlet_name, source, UNNEST(data) r FROM sync_batches),
landed AS (SELECT batch_id, fetched_at, outlet_name, source,
             CASE WHEN regexp_full_match(COALESCE(r.stat_date, r.date), '\\d{4}-\\d{2}-\\d{2}')
                  THEN try_strptime(COALESCE(r.stat_date, r.date), '%Y-%m-%d')::DATE END AS stat_date, r.*
           FROM rec WHERE r IS NOT NULL)
"""

_DIFFERS = " OR ".join(
    [f"TRY_CAST(json_extract_string(s.payload, '$.{m}') AS DOUBLE) IS DISTINCT FROM CAST(w.r_{m} AS DOUBLE)" for m in _NUMERIC]
    + [f"({_clock(f'json_extract_string(s.payload, {chr(39)}$.{m}{chr(39)})', True)}) IS DISTINCT FROM ({_clock(f'w.r_{m}', True)})"
       for m in _TIMES])

_R = ", ".join(f"{m} AS r_{m}" for m in _NUMERIC + _TIMES)

MERGE_CTE = "WITH " + LANDED_CTE + f""",
w AS (SELECT * EXCLUDE (rn) FROM (
        SELECT outlet_name, source, stat_date AS day, {_R},
               row_number() OVER (PARTITION BY outlet_name, source, stat_date ORDER BY fetched_at DESC, batch_id DESC) rn
        FROM landed WHERE stat_date IS NOT NULL) WHERE rn = 1),
plan AS (SELECT COALESCE(s.outlet_name, w.outlet_name) k_name, COALESCE(s.source, w.source) k_source,
           COALESCE(s.stat_date, w.day) k_date, s.* EXCLUDE (outlet_name, source, stat_date),
           w.* EXCLUDE (outlet_name, source, day),
           CASE WHEN s.outlet_name IS NULL THEN 'insert' WHEN w.outlet_name IS NULL THEN 'kept'
                WHEN {_DIFFERS} THEN 'update' ELSE 'unchanged' END action
         FROM stat_store s FULL OUTER JOIN w ON s.outlet_name = w.outlet_name AND s.source = w.source AND s.stat_date = w.day)
"""

_NEW = "action IN ('insert', 'update')"

INCREMENTAL_SYNC_SQL = MERGE_CTE + f"""
SELECT k_name outlet_name, k_source source, k_date stat_date,
  CASE WHEN {_NEW} THEN CAST(COALESCE(r_sales, 0) AS BIGINT) ELSE sales_idr END sales_idr,
  CASE WHEN {_NEW} THEN CAST(COALESCE(r_orders, 0) AS INTEGER) ELSE orders_total END orders_total,
  CASE WHEN {_NEW} THEN CAST(COALESCE(r_ads_spend, 0) AS BIGINT) ELSE ads_spend_idr END ads_spend_idr,
  CASE WHEN {_NEW} THEN CAST(COALESCE(r_ads_sales, 0) AS BIGINT) ELSE ads_sales_idr END ads_sales_idr,
  CASE WHEN {_NEW} THEN CAST(COALESCE(r_cancelled_orders, 0) AS INTEGER) ELSE cancelled_orders END cancelled_orders,
  CASE WHEN {_NEW} THEN CAST(COALESCE(r_lost_orders, 0) AS INTEGER) ELSE lost_orders END lost_orders,
  CASE WHEN {_NEW} THEN COALESCE(r_rating, 0) ELSE CAST(rating_avg AS DOUBLE) END rating_avg,
  CASE WHEN {_NEW} THEN {_clock('r_preparation_time', False)} ELSE CAST(prep_time_min AS DOUBLE) END prep_time_min,
  CASE WHEN {_NEW} THEN {_clock('r_accepting_time', False)} ELSE CAST(confirm_time_min AS DOUBLE) END confirm_time_min,
  CASE WHEN {_NEW} THEN {_clock('r_delivery_time', False)} ELSE CAST(delivery_time_min AS DOUBLE) END delivery_time_min,
  CASE WHEN {_NEW} THEN r_offline_rate ELSE CAST(offline_time_min AS DOUBLE) END offline_time_min,
  action
FROM plan
"""

UPSERT_CHANGE_COUNTS_SQL = MERGE_CTE + """,
c AS (SELECT k_name outlet_name, k_source source, COUNT(CASE WHEN action = 'insert' THEN 1 END) inserted,
          COUNT(CASE WHEN action = 'update' THEN 1 END) updated, COUNT(CASE WHEN action = 'unchanged' THEN 1 END) unchanged
        FROM plan WHERE action <> 'kept' GROUP BY 1, 2),
sk AS (SELECT outlet_name, source, COUNT(CASE WHEN stat_date IS NULL THEN 1 END) skipped FROM landed GROUP BY 1, 2)
SELECT c.outlet_name, c.source, inserted, updated, unchanged, COALESCE(skipped, 0) skipped, inserted + updated changed
FROM c LEFT JOIN sk USING (outlet_name, source)
"""

MART_REFRESH_MONTHS_SQL = MERGE_CTE + """
SELECT strftime(k_date, '%Y-%m') ym, COUNT(*) changed_rows, COUNT(DISTINCT k_name) outlets
FROM plan WHERE action IN ('insert', 'update') GROUP BY 1
"""

PAYLOAD_FLATTEN_SQL = "WITH " + LANDED_CTE + f"""
SELECT batch_id, fetched_at, outlet_name, source, stat_date, CAST(COALESCE(sales, 0) AS BIGINT) sales,
  CAST(COALESCE(orders, 0) AS BIGINT) orders, CAST(COALESCE(ads_spend, 0) AS BIGINT) ads_spend,
  CAST(COALESCE(ads_sales, 0) AS BIGINT) ads_sales, CAST(COALESCE(cancelled_orders, 0) AS BIGINT) cancelled_orders,
  CAST(COALESCE(lost_orders, 0) AS BIGINT) lost_orders, COALESCE(rating, 0) rating, COALESCE(offline_rate, 0) offline_rate,
  {_clock('preparation_time', False)} prep_time_min, {_clock('accepting_time', False)} confirm_time_min,
  {_clock('delivery_time', False)} delivery_time_min
FROM landed WHERE stat_date IS NOT NULL
"""

OUTLET_ROSTER_LOAD_SQL = """
SELECT outlet_id, outlet_name, COALESCE(is_active, TRUE) is_active, latitude, longitude,
  latitude IS NOT NULL AND longitude IS NOT NULL has_geo, lower(trim(location_type)) location_type
FROM outlets WHERE outlet_id IS NOT NULL
"""
