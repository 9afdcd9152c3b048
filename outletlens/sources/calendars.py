"""Reference calendars built from the tables: holidays merged from three sources and the daily
tourist-arrival series. Both are bounded by the calendar (one row per day or holiday), not by data
volume, which is why later joins may broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens import DEFAULT_END, DEFAULT_START
from outletlens.functions.scalars import MONTH_NAMES, iso_date, make_date_safe, month_number
from outletlens.operators.timeseries import forward_fill_daily

# Names that mark a major holiday (matched case-insensitively as substrings).
MAJOR_HOLIDAY_WORDS = ("Quiet Day", "Feast of Breaking", "Winter Feast", "Year Opening")

_MD = r"^(\d{2})-(\d{2})$"
_DMY = r"^(\d{1,2})\s+([A-Za-z]+)\s+(\d{4})$"
_DM = r"^(\d{1,2})\s+([A-Za-z]+)$"


def _full_month(text):
    t = F.lower(text)
    out = F.lit(None).cast("int")
    for i, name in enumerate(MONTH_NAMES, start=1):
        out = F.when(t == name, F.lit(i)).otherwise(out)
    return out


def holiday_calendar(holiday_sources: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                     major_words=MAJOR_HOLIDAY_WORDS) -> DataFrame:
    """One dated row per distinct (date, holiday_name, region) inside [start, end]."""
    t = F.trim(F.col("date_text"))
    y0, y1 = int(start[:4]), int(end[:4])
    src = holiday_sources.select("source", "date_text", F.trim("holiday_name").alias("holiday_name"), "region",
                                 F.lower(F.trim("holiday_type")).alias("holiday_type"), "year", t.alias("_t"))
    templates = (src.where(F.col("_t").rlike(_MD))
                 .withColumn("_y", F.explode(F.sequence(F.lit(y0), F.lit(y1))))
                 .withColumn("date", make_date_safe("_y", F.regexp_extract("_t", _MD, 1), F.regexp_extract("_t", _MD, 2)))
                 .drop("_y"))
    dmy_month = _full_month(F.regexp_extract("_t", _DMY, 2))
    dm_month = _full_month(F.regexp_extract("_t", _DM, 2))
    dated = src.where(~F.col("_t").rlike(_MD)).withColumn(
        "date",
        F.when(F.col("_t").rlike(r"^\d{4}-\d{2}-\d{2}$"), iso_date("_t"))
        .when(F.col("_t").rlike(_DMY) & dmy_month.isNotNull(),
              make_date_safe(F.regexp_extract("_t", _DMY, 3), dmy_month, F.regexp_extract("_t", _DMY, 1)))
        .when(F.col("_t").rlike(_DM) & dm_month.isNotNull() & F.col("year").isNotNull(),
              make_date_safe(F.col("year"), dm_month, F.regexp_extract("_t", _DM, 1))))
    rows = (templates.unionByName(dated)
            .where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    merged = rows.groupBy("date", "holiday_name", "region").agg(
        F.min_by("holiday_type", F.struct("source", "date_text")).alias("holiday_type"))
    name = F.lower(F.col("holiday_name"))
    major = F.lit(False)
    for word in major_words:
        major = major | name.contains(word.lower())
    return merged.select("date", "holiday_name", "region", "holiday_type", major.alias("is_major_holiday"))


def visitor_rows_dated(visitor_sheets: DataFrame) -> DataFrame:
    """Sheet rows with a resolved date: ISO date text, else year + month text + day (null day → 1)."""
    ym = make_date_safe(F.col("year"), month_number("month_text"), F.coalesce(F.col("day"), F.lit(1)))
    date = F.coalesce(iso_date("date_text"), F.when(F.col("year").isNotNull(), ym))
    return visitor_sheets.withColumn("date", date).where(F.col("date").isNotNull())


def visitor_flow_daily(visitor_sheets: DataFrame) -> DataFrame:
    """One row per day from the first to the last dated observation, gaps filled with the last value."""
    per_date = (visitor_rows_dated(visitor_sheets).groupBy("date")
                .agg(F.coalesce(F.sum("visitors"), F.lit(0.0)).alias("tourist_flow")))
    return forward_fill_daily(per_date, "date", "tourist_flow")


def seasonal_context(flow_daily: DataFrame, year: int = 2024) -> DataFrame:
    """Monthly tourist arrivals of one year with the peak and the low month (ties to the earlier month)."""
    from pyspark.sql import Window
    m = (flow_daily.where(F.year("date") == year)
         .groupBy(F.date_format("date", "yyyy-MM").alias("ym"))
         .agg(F.sum("tourist_flow").alias("visitors"), F.count("*").cast("int").alias("days")))
    w = Window.partitionBy(F.lit(year))  # at most twelve rows
    peak = F.min_by("ym", F.struct(F.negative("visitors"), F.col("ym"))).over(w)
    low = F.min_by("ym", F.struct(F.col("visitors"), F.col("ym"))).over(w)
    return m.select("ym", "visitors", "days", (F.col("ym") == peak).alias("is_peak"), (F.col("ym") == low).alias("is_low"))
