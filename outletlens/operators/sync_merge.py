"""Idempotent, hash-guarded merge of landed day records into the stat store.

The merge is a key-wise full outer join of the store with the winning landed record per key
(outlet_name, source, stat_date): both sides are shuffled on the same key once. Each key ends as
'insert', 'update', 'unchanged' or 'kept'. Re-running the merge on its own output changes nothing,
because an applied record compares equal to the payload it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.functions.scalars import clock_minutes, try_double
from outletlens.sources.landed import METRICS, landed_records

KEY = ["outlet_name", "source", "stat_date"]
TIME_METRICS = ("preparation_time", "accepting_time", "delivery_time")
STORE_COLUMNS = ["outlet_name", "source", "stat_date", "payload", "row_hash", "sales_idr", "orders_total",
                 "ads_spend_idr", "ads_sales_idr", "cancelled_orders", "lost_orders", "rating_avg", "prep_time_min",
                 "confirm_time_min", "delivery_time_min", "offline_time_min", "updated_at"]


STORE_TYPES = {"sales_idr": "bigint", "orders_total": "int", "ads_spend_idr": "bigint", "ads_sales_idr": "bigint",
               "cancelled_orders": "int", "lost_orders": "int", "rating_avg": "double", "prep_time_min": "double",
               "confirm_time_min": "double", "delivery_time_min": "double", "offline_time_min": "double",
               "updated_at": "timestamp_ntz"}


def store_rows(store: DataFrame) -> DataFrame:
    """Store columns with the types the merge writes (so old and rewritten partitions agree)."""
    return store.select(*[F.col(c).cast(STORE_TYPES[c]).alias(c) if c in STORE_TYPES else F.col(c)
                          for c in STORE_COLUMNS])


def winning_records(records: DataFrame) -> DataFrame:
    """Latest fetch (then larger batch_id) per key among dated records; metrics prefixed ``r_``."""
    dated = records.where(F.col("day").isNotNull()).withColumnRenamed("day", "stat_date")
    rec = F.struct(*[F.col(m) for m in METRICS], F.col("batch_id"), F.col("fetched_at"))
    win = dated.groupBy(*KEY).agg(F.max_by(rec, F.struct("fetched_at", "batch_id")).alias("w"))
    return win.select(*KEY, *[F.col(f"w.{m}").alias(f"r_{m}") for m in METRICS], F.col("w.batch_id").alias("batch_id"),
                      F.col("w.fetched_at").alias("landed_at"))


def _payload_value(metric: str) -> Column:
    raw = F.get_json_object("payload", f"$.{metric}")
    return clock_minutes(raw) if metric in TIME_METRICS else try_double(raw)


def _record_value(metric: str) -> Column:
    c = F.col(f"r_{metric}")
    return clock_minutes(c) if metric in TIME_METRICS else c.cast("double")


def record_payload(prefix: str = "r_") -> Column:
    """The record as JSON text with keys in sorted order (null fields omitted)."""
    fields = sorted((*METRICS, "stat_date"))
    return F.to_json(F.struct(*[F.date_format("stat_date", "yyyy-MM-dd").alias(f) if f == "stat_date"
                                else F.col(f"{prefix}{f}").alias(f) for f in fields]))


def merge_plan(store: DataFrame, winners: DataFrame) -> DataFrame:
    """Store ⟗ winners on the key with the action per key and the record's comparison result.

    A store with a column ``fetched_at`` keeps values that were fetched later than the landed ones.
    """
    known_at = F.col("fetched_at") if "fetched_at" in store.columns else F.lit(None)
    s = store.select(*STORE_COLUMNS, known_at.cast("timestamp_ntz").alias("fetched_at")).withColumn("_in_store", F.lit(True))
    w = winners.withColumn("_landed", F.lit(True))
    j = s.join(w, KEY, "full_outer")
    differs = F.lit(False)
    for m in METRICS:
        differs = differs | ~_payload_value(m).eqNullSafe(_record_value(m))
    action = (F.when(F.col("_in_store").isNull(), "insert")
              .when(F.col("_landed").isNull(), "kept")
              .when(F.col("fetched_at") > F.col("landed_at"), "unchanged")
              .when(differs, "update").otherwise("unchanged"))
    return j.withColumn("action", action)


def apply_merge(plan: DataFrame, now: Column | None = None) -> DataFrame:
    """Final store rows (with ``action``): inserted and updated keys take the winning record."""
    now = now if now is not None else F.current_timestamp().cast("timestamp_ntz")
    new = F.col("action").isin("insert", "update")

    def pick(new_value: Column, old: str) -> Column:
        return F.when(new, new_value).otherwise(F.col(old))

    def z(m, t):
        return F.coalesce(F.col(f"r_{m}").cast(t), F.lit(0).cast(t))

    def minutes(m):
        return clock_minutes(f"r_{m}", keep_seconds=False)

    payload = record_payload()
    return plan.select(
        *KEY, pick(payload, "payload").alias("payload"), pick(F.sha2(payload, 256), "row_hash").alias("row_hash"),
        pick(z("sales", "bigint"), "sales_idr").cast("bigint").alias("sales_idr"),
        pick(z("orders", "int"), "orders_total").cast("int").alias("orders_total"),
        pick(z("ads_spend", "bigint"), "ads_spend_idr").cast("bigint").alias("ads_spend_idr"),
        pick(z("ads_sales", "bigint"), "ads_sales_idr").cast("bigint").alias("ads_sales_idr"),
        pick(z("cancelled_orders", "int"), "cancelled_orders").cast("int").alias("cancelled_orders"),
        pick(z("lost_orders", "int"), "lost_orders").cast("int").alias("lost_orders"),
        pick(z("rating", "double"), "rating_avg").cast("double").alias("rating_avg"),
        pick(minutes("preparation_time"), "prep_time_min").cast("double").alias("prep_time_min"),
        pick(minutes("accepting_time"), "confirm_time_min").cast("double").alias("confirm_time_min"),
        pick(minutes("delivery_time"), "delivery_time_min").cast("double").alias("delivery_time_min"),
        pick(F.col("r_offline_rate").cast("double"), "offline_time_min").cast("double").alias("offline_time_min"),
        pick(now, "updated_at").alias("updated_at"),
        F.greatest("fetched_at", "landed_at").alias("fetched_at"), "action")


SYNC_RESULT_COLUMNS = ["outlet_name", "source", "stat_date", "sales_idr", "orders_total", "ads_spend_idr",
                       "ads_sales_idr", "cancelled_orders", "lost_orders", "rating_avg", "prep_time_min",
                       "confirm_time_min", "delivery_time_min", "offline_time_min", "action"]


def merge_landed(store: DataFrame, sync_batches: DataFrame) -> DataFrame:
    """The store after merging every landed chunk, one row per key with its action."""
    return apply_merge(merge_plan(store, winning_records(landed_records(sync_batches))))


def upsert_change_counts(store: DataFrame, sync_batches: DataFrame) -> DataFrame:
    """Per (outlet_name, source) with a dated landed record: inserted / updated / unchanged keys and skips."""
    records = landed_records(sync_batches)
    plan = merge_plan(store, winning_records(records)).where(F.col("_landed"))
    counts = plan.groupBy("outlet_name", "source").agg(
        F.count(F.when(F.col("action") == "insert", 1)).alias("inserted"),
        F.count(F.when(F.col("action") == "update", 1)).alias("updated"),
        F.count(F.when(F.col("action") == "unchanged", 1)).alias("unchanged"))
    skipped = records.groupBy("outlet_name", "source").agg(F.count(F.when(F.col("day").isNull(), 1)).alias("skipped"))
    out = counts.join(skipped, ["outlet_name", "source"], "left")
    return out.select("outlet_name", "source", "inserted", "updated", "unchanged",
                      F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
                      (F.col("inserted") + F.col("updated")).alias("changed"))


def refresh_months(merged: DataFrame) -> DataFrame:
    """Months holding inserted or updated keys, with their counts and distinct outlet names."""
    ch = merged.where(F.col("action").isin("insert", "update"))
    return (ch.groupBy(F.date_format("stat_date", "yyyy-MM").alias("ym"))
            .agg(F.count("*").alias("changed_rows"), F.countDistinct("outlet_name").alias("outlets")))


def retrain_signal(merged: DataFrame, threshold: int = 30) -> DataFrame:
    """Exactly one pending retrain job row when at least ``threshold`` keys changed, else no row."""
    changed = merged.agg(F.count(F.when(F.col("action").isin("insert", "update"), 1)).alias("changed_rows"))
    return (changed.where(F.col("changed_rows") >= threshold)
            .select(F.lit("retrain").alias("job_type"), F.lit("pending").alias("status"), "changed_rows",
                    F.format_string("%d stat rows changed by the sync (threshold %d)", F.col("changed_rows"),
                                    F.lit(threshold)).alias("reason"),
                    F.current_timestamp().alias("created_at")))


def outlet_auto_register(outlets: DataFrame, *name_sources: DataFrame) -> DataFrame:
    """Roster plus every unseen exact name from the given frames (column ``outlet_name``) with a new id.

    New ids start above the roster's largest id and come from a distributed unique id, so no single
    task numbers the new names; callers persist the result before reusing the ids.
    """
    roster = outlets.select("outlet_id", "outlet_name", "is_active")
    names = None
    for df in name_sources:
        n = df.select("outlet_name").where(F.col("outlet_name").isNotNull())
        names = n if names is None else names.unionByName(n)
    new = names.distinct().join(roster.select("outlet_name"), "outlet_name", "left_anti")
    top = outlets.agg(F.coalesce(F.max("outlet_id"), F.lit(0)).alias("_top"))
    new = (new.crossJoin(top)
           .select((F.col("_top") + 1 + F.monotonically_increasing_id()).alias("outlet_id"), "outlet_name",
                   F.lit(True).alias("is_active"), F.lit(True).alias("is_new")))
    return roster.withColumn("is_new", F.lit(False)).unionByName(new)
