"""Small helpers the text operators share: staged tables and running totals over huge groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.session import run_dir

#: ASCII white space, which parts words: tab, line feed, vertical tab, form feed, carriage return (and the blank).
ASCII_BREAKS = "\t\n\x0b\x0c\r"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write a result to a new folder under the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and a table used twice is computed once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str,
                  blocks: int) -> DataFrame:
    """Add `out`: the sum of `value` over the rows of the same keys that come before this one.

    Rows of a key are dealt into `blocks` hashed blocks, summed per block first, and only then added up row by row
    inside a block. No task ever sorts more than one block, however many rows a key has. The order is by block, then
    by `order`; the keys must not be null.
    """
    block, at_block = "_block", "_before_block"
    rows = rows.withColumn("_value", value.cast("long")).withColumn(
        block, F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    sums = rows.groupBy(*keys, block).agg(F.sum("_value").alias("_sum"))
    by_key = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, block, F.coalesce(F.sum("_sum").over(by_key), F.lit(0)).alias(at_block))
    in_block = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(sums, [*keys, block])
            .withColumn(out, F.col(at_block) + F.sum("_value").over(in_block) - F.col("_value"))
            .drop("_value", block, at_block))
