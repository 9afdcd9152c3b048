"""The synced state of one folder, and a journal that lets a stopped sync finish its work.

A sync run merges landed chunks into the stat store; the roster, the daily facts and the retrain jobs follow from that.
None of these writes can be atomic together, so a run is planned first: the months that it changes are written, whole
and merged, to a folder of their own, together with a line per chunk. Only then is the run noted in the journal. All
that follows reads this plan and replaces what an earlier try may have left, so it can be repeated after a stop at any
point; the changed keys are never worked out a second time from a store that holds them already.

The store keeps the time of the fetch that each key's values come from. A chunk fetched earlier than that, but landed
later, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.operators import marts, sync_merge
from outletlens.plans.month_store import MonthStore, landed_months
from outletlens.plans.tables_io import write_by_month
from outletlens.plans.versioned import VersionedTable
from outletlens.session import read_if_exists
from outletlens.sources import landed

RETRAIN_THRESHOLD = 30
JOURNAL = "run string, plan string, months array<string>, step string"
CHUNKS = "batch_id long, outlet_name string, skipped long"


class SyncState:
    def __init__(self, spark: SparkSession, root: str, store: DataFrame, outlets: DataFrame,
                 threshold: int = RETRAIN_THRESHOLD) -> None:
        """`store` and `outlets` are the tables to start from; a folder that has a state of its own goes on from that."""
        self.spark, self.root, self.threshold = spark, root.rstrip("/"), threshold
        self.table = MonthStore(spark, f"{self.root}/stat_store")
        self.roster_versions = VersionedTable(spark, f"{self.root}/outlets")
        self.first_roster = outlets.select("outlet_id", "outlet_name", "is_active")
        if not self._noted("step = 'loaded'"):
            self.table.load(sync_merge.store_rows(store).withColumns(
                {"fetched_at": F.lit(None).cast("timestamp_ntz"), "action": F.lit("kept"), "changes": F.lit(0)}))
            self._note("", "", [], "loaded")

    def store(self) -> DataFrame:
        return self.table.read()

    def roster(self) -> DataFrame:
        latest = self.roster_versions.read()
        return self.first_roster if latest is None else latest

    def committed(self) -> DataFrame:
        """(batch_id) of the chunks that finished runs have merged."""
        chunks = read_if_exists(self.spark, f"{self.root}/merged_chunks", CHUNKS)
        return self.spark.createDataFrame([], "batch_id long") if chunks is None else chunks.select("batch_id")

    def unfinished(self) -> list[str]:
        """Runs that were planned but stopped before their end, the first planned first; at most one unless runs overlap."""
        journal = read_if_exists(self.spark, f"{self.root}/journal", JOURNAL)
        if journal is None:
            return []
        open_ = journal.where("step <> 'loaded'").groupBy("run").agg(F.max(F.col("step") == "done").alias("done")).where("NOT done")
        return [r.run for r in open_.orderBy("run").collect()]

    def apply(self, run: str, batches: DataFrame) -> list[str]:
        """Merge the chunks as one run, or finish that run if it was planned before; returns the months it changed.

        A run that has been finished changes nothing.
        """
        noted = self._noted(F.col("run") == run)
        if not noted:
            noted = [self._plan(run, batches)]
        months = list(noted[0].months)
        if all(r.step != "done" for r in noted):
            self._follow(run, noted[0].plan, months)
            self._note(run, noted[0].plan, months, "done")
        return months

    def _noted(self, which) -> list:
        journal = read_if_exists(self.spark, f"{self.root}/journal", JOURNAL)
        return [] if journal is None else journal.where(which).limit(2).collect()

    def _note(self, run: str, plan: str, months: list[str], step: str):
        row = self.spark.createDataFrame([(run, plan, months, step)], JOURNAL)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/journal")
        return row.first()

    def _plan(self, run: str, batches: DataFrame):
        plan = f"{self.root}/plans/{uuid.uuid4().hex[:12]}"
        records = landed.landed_records(batches)
        (batches.select("batch_id", "outlet_name").join(landed.skipped_counts(records), "batch_id", "left")
         .select("batch_id", "outlet_name", F.coalesce("skipped", F.lit(0)).alias("skipped")).write.parquet(f"{plan}/chunks"))
        months = sorted(landed_months(records))
        if months:
            before = self.store().where(F.col("ym").isin(months))
            merged = sync_merge.merge_landed(before, batches)
            times = before.select(*sync_merge.KEY, F.col("changes").alias("_before"))
            changed = F.col("action").isin("insert", "update").cast("int")
            merged = merged.join(times, sync_merge.KEY, "left").withColumn("changes", F.coalesce("_before", F.lit(0)) + changed)
            self.table.stage(merged.drop("_before"), f"{plan}/store")
        return self._note(run, plan, months, "planned")

    def _follow(self, run: str, plan: str, months: list[str]) -> None:
        """Everything that a plan brings about; each step gives the same result however often it is repeated."""
        chunks = self.spark.read.schema(CHUNKS).parquet(f"{plan}/chunks")
        if months:
            self.table.replace(f"{plan}/store")
        known = self.roster()
        registered = sync_merge.outlet_auto_register(known, self.store(), chunks)
        if not registered.where("is_new").isEmpty():
            self.roster_versions.write(registered.drop("is_new"), note="names from the merged store")
        if months:
            merged = self.spark.read.parquet(f"{plan}/store")
            refresh = [r.ym for r in sync_merge.refresh_months(merged).select("ym").collect()]
            if refresh:
                facts = marts.daily_facts_mart(merged.where(F.col("ym").isin(refresh)), self.roster())
                write_by_month(facts, f"{self.root}/daily_facts", months=refresh)
            sync_merge.retrain_signal(merged, self.threshold).write.mode("overwrite").parquet(f"{self.root}/ml_jobs/run={run}")
        chunks.write.mode("overwrite").parquet(f"{self.root}/merged_chunks/run={run}")
