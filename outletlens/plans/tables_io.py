"""Month-partitioned table writes that replace only the months being written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.session import run_dir


def write_by_month(df: DataFrame, path: str, date_col: str = "stat_date", months: list[str] | None = None) -> int:
    """Write ``df`` partitioned by 'yyyy-MM' of ``date_col``; only the written months are replaced.

    With ``months`` given, only rows of those months are written. Returns the number of rows written
    (counted on the written table, not by re-running the plan).
    """
    out = df.withColumn("ym", F.date_format(date_col, "yyyy-MM"))
    if months is not None:
        out = out.where(F.col("ym").isin(list(months)))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ym").parquet(path))
    written = df.sparkSession.read.parquet(path)
    if months is not None:
        written = written.where(F.col("ym").isin(list(months)))
    return written.count()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared work folder and read back, for results that several steps read."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_months(spark, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def write_sorted(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` globally ordered by ``keys``: range-partitioned on the keys (sampled bounds, so no task
    receives everything) and sorted inside each partition; files read in name order are in key order."""
    out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)
