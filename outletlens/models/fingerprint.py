"""Order-independent 64-bit fingerprint of a table's contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_fingerprint(df: DataFrame, date_col: str = "stat_date") -> DataFrame:
    """row_count, n_columns, first/last date and a fingerprint of all values of all rows.

    Each row hashes to 64 bits; the low and high 32-bit halves are summed separately (no overflow,
    independent of order and partitioning, repeated rows counted) and the two sums plus the row count
    are hashed again.
    """
    h = F.xxhash64(*[x for c in df.columns for x in (F.col(c).isNull(), F.col(c))])  # nulls leave a hash as it was
    lo = F.col("_h").bitwiseAND(F.lit(0xFFFFFFFF))
    hi = F.shiftrightunsigned(F.col("_h"), 32)
    agg = df.select(h.alias("_h"), F.col(date_col).alias("_d")).agg(
        F.count("*").alias("row_count"), F.min("_d").alias("first_date"), F.max("_d").alias("last_date"),
        F.coalesce(F.sum(lo.cast("decimal(38,0)")), F.lit(0)).alias("_lo"), F.coalesce(F.sum(hi.cast("decimal(38,0)")), F.lit(0)).alias("_hi"))
    return agg.select("row_count", F.lit(len(df.columns)).cast("int").alias("n_columns"), "first_date", "last_date",
                      F.xxhash64("_lo", "_hi", "row_count").alias("fingerprint"))
