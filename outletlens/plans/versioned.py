"""A table kept as numbered immutable versions plus a commit log (Parquet has no in-place MERGE).

Each write goes to a new version folder; the version becomes current only when its commit row is
appended to the log, so a job stopped half-way leaves the previous version current and a restart
redoes only uncommitted work. Readers never see a folder that is being written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.session import read_if_exists

LOG_SCHEMA = "version long, committed_at timestamp, note string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.log_path, LOG_SCHEMA)

    def current_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row.v is None else int(row.v)

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(f"{self.root}/v{v:06d}")

    def write(self, df: DataFrame, note: str = "", partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns the version number."""
        v = (self.current_version() or 0) + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/v{v:06d}")
        self.spark.createDataFrame([(v, _dt.datetime.now(), note)], LOG_SCHEMA) \
            .write.mode("append").parquet(self.log_path)
        return v
