"""Landed API chunks applied to the stat store as a stream of micro-batches.

Each micro-batch is one run of the sync state (see ``plans.sync_state``): merged like a batch sync, with only the months
its records fall in rewritten, the daily facts of changed months rebuilt, and a retrain job row if enough rows changed.
The journal knows a micro-batch by its number. One that Spark replays after it was finished changes nothing, and one
that was stopped half-way is finished from its plan, so ``changes`` counts every micro-batch once.

A micro-batch takes files up to a given size: each one rewrites whole months, however few records it brings for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.plans.sync_state import SyncState
from outletlens.session import run_dir
from outletlens.sources.tables import SCHEMAS, read_table, table_glob

BATCH_BYTES = 128 << 20  # of landed files
STREAM_RESULT_COLUMNS = ["outlet_name", "source", "stat_date", "sales_idr", "orders_total", "rating_avg",
                         "prep_time_min", "changes"]


def run_sync_stream(spark: SparkSession, landing: str, initial_store: DataFrame, outlets: DataFrame, out_dir: str,
                    max_files_per_trigger: int | None = 1) -> DataFrame:
    """Apply every landed file not yet processed (restartable) and return the final store.

    A micro-batch takes so many files or, with None, files of up to BATCH_BYTES.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    stream = spark.readStream.schema(SCHEMAS["sync_batches"]).option(*limit).parquet(landing)
    state = SyncState(spark, out_dir, initial_store, outlets)
    query = (stream.writeStream
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .foreachBatch(lambda batch, number: state.apply(f"batch-{number:09d}", batch) and None)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return state.store().select(*[F.col(c).cast("double") if c in ("rating_avg", "prep_time_min") else F.col(c)
                          for c in STREAM_RESULT_COLUMNS])


def sync_stream_upsert_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "sync_stream")
    return run_sync_stream(spark, table_glob(base_dir, "sync_batches"), read_table(spark, base_dir, "stat_store"),
                           read_table(spark, base_dir, "outlets"), out, max_files_per_trigger=None)
