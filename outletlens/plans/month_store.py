"""The stat store kept as a month-partitioned table that a merge rewrites only where it changes.

A merge of landed chunks touches a few recent months; only those partitions are recomputed and
replaced (dynamic partition overwrite from a staged copy, never reading and overwriting the same files
in one job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.functions.scalars import year_month
from outletlens.session import read_if_exists


class MonthStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/table"

    def read(self) -> DataFrame | None:
        return read_if_exists(self.spark, self.path)

    def initialise(self, rows: DataFrame) -> DataFrame:
        """Create the table from ``rows`` if it does not exist yet; returns the table."""
        current = self.read()
        if current is None:
            self.load(rows)
            current = self.read()
        return current

    def append(self, rows: DataFrame) -> None:
        """Add rows whose keys the table lacks (new files only; existing files are not rewritten)."""
        rows.withColumn("ym", year_month("stat_date")).write.mode("append").partitionBy("ym").parquet(self.path)

    def load(self, rows: DataFrame) -> None:
        """Write ``rows`` as the table; a load that was stopped can be repeated."""
        rows.withColumn("ym", year_month("stat_date")).write.mode("overwrite").partitionBy("ym").parquet(self.path)

    def stage(self, rows: DataFrame, path: str) -> None:
        """Write rows that hold some months whole, as ``replace`` takes them."""
        rows.withColumn("ym", year_month("stat_date")).write.partitionBy("ym").parquet(path)

    def replace(self, staged: str) -> None:
        """Replace the staged months; the staged copy stays, so that a stopped replacement can be repeated."""
        (self.spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ym").parquet(self.path))


def landed_months(records: DataFrame) -> list[str]:
    """Months of the dated landed records (a merge can only change these)."""
    return [r.ym for r in records.where(F.col("day").isNotNull()).select(year_month("day").alias("ym"))
            .distinct().collect()]
