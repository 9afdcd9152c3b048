"""Display formatting as Columns: money with space-grouped thousands, percents, rates, H:MM:SS."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def fmt_idr(c) -> Column:
    """12 345 678 IDR (rounded to whole rupiah), or a dash for null."""
    v = _c(c)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(
        F.concat(F.translate(F.format_number(F.round(v.cast("double"), 0), 0), ",", " "), F.lit(" IDR")))


def fmt_idr_short(c) -> Column:
    """1.2M IDR, 35K IDR or 900 IDR, or a dash for null."""
    v = _c(c).cast("double")
    return (F.when(v.isNull(), F.lit(DASH)).when(F.abs(v) >= 999_500, F.format_string("%.1fM IDR", v / 1e6))
            .when(F.abs(v) >= 1000, F.format_string("%.0fK IDR", v / 1e3)).otherwise(F.format_string("%.0f IDR", v)))


def fmt_num(c, digits: int = 0) -> Column:
    v = _c(c)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.translate(F.format_number(v.cast("double"), digits), ",", " "))


def fmt_pct(c, digits: int = 1) -> Column:
    v = _c(c)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.concat(F.format_string(f"%.{digits}f", v.cast("double")),
                                                              F.lit("%")))


def fmt_rate(c, digits: int = 2) -> Column:
    v = _c(c)
    return F.when(v.isNull(), F.lit(DASH)).otherwise(F.format_string(f"%.{digits}f", v.cast("double")))


def fmt_hms(minutes) -> Column:
    """Minutes as H:MM:SS, rounded to whole seconds first (so 60 seconds carry into the minute)."""
    m = _c(minutes)
    s = F.round(F.greatest(m.cast("double"), F.lit(0.0)) * 60).cast("bigint")
    return F.when(m.isNull(), F.lit(DASH)).otherwise(
        F.format_string("%d:%02d:%02d", (s / 3600).cast("bigint"), ((s % 3600) / 60).cast("bigint"), s % 60))


def version_banner(metrics: "DataFrame") -> "DataFrame":
    """One line naming the model data version: fingerprint (10 hex digits), rows, date range, champion."""
    return metrics.select(F.concat(
        F.lit("Data version "), F.substring(F.lower(F.hex("fingerprint")), 1, 10), F.lit(": "),
        F.translate(F.format_number("row_count", 0), ",", " "), F.lit(" rows, "), F.col("first_date").cast("string"), F.lit(".."),
        F.col("last_date").cast("string"), F.lit(", champion "), F.col("champion")).alias("line"))
