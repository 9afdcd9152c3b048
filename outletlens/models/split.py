"""Ordered train/validation split without a global (single-partition) window.

Rows are ordered by (outlet_id, stat_date) and the first floor(0.9 × n) train. Every row's global
position is: rows of all outlets with a smaller id + its position inside its outlet. The per-outlet
offsets come from a two-level prefix sum: outlets fall into at most ``buckets`` id ranges, bucket
totals (a table of ``buckets`` rows) are prefix-summed, and outlets are prefix-summed inside their
bucket. No step puts all rows, or all outlets, into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAIN_SHARE = 0.9


def global_positions(df: DataFrame, group: str, order: str, buckets: int = 256) -> DataFrame:
    """``df`` with ``_pos`` (1-based position in (group, order) order) and ``_n`` (total rows)."""
    counts = df.groupBy(group).agg(F.count("*").alias("_cnt"))
    lim = counts.agg(F.min(group).alias("_lo"), F.max(group).alias("_hi"), F.sum("_cnt").alias("_n"))
    span = (F.col("_hi") - F.col("_lo") + 1).cast("double")
    counts = counts.crossJoin(F.broadcast(lim)).withColumn(
        "_b", F.floor((F.col(group) - F.col("_lo")).cast("double") * buckets / span).cast("int"))
    totals = counts.groupBy("_b").agg(F.sum("_cnt").alias("_bcnt"))
    # prefix over bucket totals: at most ``buckets`` rows
    bw = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bcnt").over(bw), F.lit(0)).alias("_boff"))
    ow = Window.partitionBy("_b").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    outlet_off = (counts.join(F.broadcast(offsets), "_b")
                  .select(group, "_n", (F.col("_boff") + F.coalesce(F.sum("_cnt").over(ow), F.lit(0))).alias("_off")))
    rw = Window.partitionBy(group).orderBy(order)
    return (df.join(outlet_off, group)
            .withColumn("_pos", F.col("_off") + F.row_number().over(rw)).drop("_off"))


def ordered_split(dataset: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """(outlet_id, stat_date, part): 'train' for the first floor(share × n) rows, else 'valid'."""
    d = dataset.where(F.col("total_sales").isNotNull()).select("outlet_id", "stat_date")
    pos = global_positions(d, "outlet_id", "stat_date")
    return pos.select("outlet_id", "stat_date",
                      F.when(F.col("_pos") <= F.floor(F.col("_n") * share), "train").otherwise("valid").alias("part"))
