"""Figures read back from stored period reports, and what is wrong with a report's section on critical days.

The reports are plain text. A section starts with a line 'N. TITLE' and ends where the next one starts, so a block's name
that another section mentions doesn't count. Amounts are grouped by blanks of either kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks that explain each critical day, as their headings name them.
DAY_BLOCKS = ("КЛЮЧЕВЫЕ ЦИФРЫ", "РЕАЛЬНЫЕ ПРИЧИНЫ", "ВНЕШНИЕ ФАКТОРЫ", "КОНКРЕТНЫЕ РЕКОМЕНДАЦИИ", "ФИНАНСОВЫЙ ИТОГ")
SECTION = r"(?ms)^8\. .*?(?=^\d+\. |\z)"
FOUND = r"Найдено критических дней[^:\n]*: (\d+) из (\d+)"
AMOUNT = "([0-9   ]*[0-9])[   ]*IDR"
MOST_CRITICAL_PCT, LEAST_BLOCKS_PCT, MOST_LONG_LINES, LONG_LINE = 50, 80, 2, 200
LEAST_CHARS, MOST_CHARS = 3_000, 50_000


def _number(text: Column, pattern: str, group: int = 1) -> Column:
    """The number that the pattern finds first, or null."""
    return F.regexp_replace(F.regexp_extract(text, pattern, group), "[^0-9]", "").try_cast("bigint")


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("int")


def report_text_metrics(reports: DataFrame) -> DataFrame:
    """One row per stored report: its critical days, amounts, explained days and blocks, and a list of its problems.

    Figures that a report doesn't give are null. Reports without critical days need no blocks.
    """
    section = F.regexp_extract("report_text", SECTION, 0)
    blocks = F.filter(F.array(*[F.lit(b) for b in DAY_BLOCKS]), lambda b: F.regexp_like(section, F.concat(F.lit("(?m)^### .*"), b)))
    effects = F.transform(F.regexp_extract_all(section, F.lit("Потенциальный эффект:\\** " + AMOUNT), F.lit(1)),
                          lambda x: F.regexp_replace(x, "[^0-9]", "").try_cast("bigint"))
    rows = reports.select(
        "report_id", "outlet_id", F.split("period", "_")[0].try_cast("date").alias("period_start"),
        F.split("period", "_")[1].try_cast("date").alias("period_end"), F.length("report_text").alias("report_chars"),
        (section != "").alias("has_section"), _number(section, FOUND).cast("int").alias("critical_days"),
        _number(section, FOUND, 2).cast("int").alias("total_days"), _number(section, "Медианные продажи: " + AMOUNT).alias("median_sales"),
        _number(section, "Порог критичности: " + AMOUNT).alias("threshold"),
        _number(section, "Общие потери от критических дней: " + AMOUNT).alias("total_losses"),
        _count(section, r"(?m)^🔴 \d{4}-\d{2}-\d{2}").alias("explained_days"), blocks.alias("blocks"),
        F.size(effects).alias("effects"), F.aggregate(effects, F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0))).alias("effects_total"),
        _count(section, rf"[^\n]{{{LONG_LINE},}}").alias("long_lines"))
    share = F.col("critical_days") * 100 / F.when(F.col("total_days") > 0, F.col("total_days"))
    covered = F.size("blocks") * 100 / len(DAY_BLOCKS)
    some = F.col("critical_days") > 0
    problems = {
        "no section": ~F.col("has_section"), "no figures": F.col("has_section") & F.col("critical_days").isNull(),
        "too many critical days": F.col("critical_pct") > MOST_CRITICAL_PCT, "days not explained": F.col("explained_days") < F.col("critical_days"),
        "blocks missing": some & (F.col("blocks_pct") < LEAST_BLOCKS_PCT), "no effects": some & (F.col("effects") == 0),
        "long lines": F.col("long_lines") > MOST_LONG_LINES, "length": ~F.col("report_chars").between(LEAST_CHARS, MOST_CHARS)}
    return (rows.withColumn("critical_pct", share).withColumn("blocks_pct", covered)
            .withColumn("problems", F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in problems.items()])))
            .withColumn("passes", F.size("problems") == 0))
