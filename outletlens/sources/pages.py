"""Holidays announced on downloaded web pages: every dated table row or list item is one entry.

An entry is read in the same way wherever it stands: the date is found in its text, and what is left, without weekday
names and separators, is the name. Dates without a year belong to the year of the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.functions.scalars import make_date_safe

#: Month words by number: Russian genitive, nominative and short forms, English full and short forms.
MONTH_WORDS = {
    1: "января январь янв january jan", 2: "февраля февраль фев february feb", 3: "марта март мар march mar",
    4: "апреля апрель апр april apr", 5: "мая май may", 6: "июня июнь июн june jun", 7: "июля июль июл july jul",
    8: "августа август авг august aug", 9: "сентября сентябрь сен september sep", 10: "октября октябрь окт october oct",
    11: "ноября ноябрь ноя november nov", 12: "декабря декабрь дек december dec",
}
WEEKDAYS = ("понедельник", "вторник", "среда", "четверг", "пятница", "суббота", "воскресенье",
            "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
ENTITIES = {"&nbsp;": " ", "&laquo;": "«", "&raquo;": "»", "&mdash;": "—", "&ndash;": "–", "&quot;": '"', "&#39;": "'",
            "&lt;": "<", "&gt;": ">", "&amp;": "&"}

_MONTH = "|".join(word for words in MONTH_WORDS.values() for word in words.split())
_DATE = (r"(?iu)(?<![\d-])(?:(?<iso>\d{4}-\d{2}-\d{2})|(?<day>\d{1,2})\s+(?<month>" + _MONTH + r")(?![\p{L}])(?:\s+(?<year>\d{4}))?"
         r"|(?<short>\d{2}-\d{2}))(?![\d-])")
_HIDDEN = r"(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>"
_ENTRY = r"(?is)<(tr|li)\b[^>]*>(.*?)</\1>"
_EDGES = " \t\n-–—:,;.()"


def holiday_page_extract(pages: DataFrame, region: str = "local") -> DataFrame:
    """(page_id, date, holiday_name, region) of each entry with a valid date and a name, once per page.

    `pages` has page_id, year and html; null pages have no entries.
    """
    entries = pages.select("page_id", "year", F.explode(F.regexp_extract_all(
        F.regexp_replace("html", _HIDDEN, ""), F.lit(_ENTRY), 2)).alias("text"))
    text = F.regexp_replace(F.regexp_replace("text", r"(?i)</t[dh]\s*>", "\n"), r"<[^>]*>", "")
    for entity, sign in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(sign))
    part = lambda group: F.nullif(F.regexp_extract("text", _DATE, group), F.lit(""))  # 1 iso, 2 day, 3 month, 4 year, 5 short
    months = F.create_map(*[F.lit(x) for number, words in MONTH_WORDS.items() for word in words.split() for x in (word, number)])
    found = entries.select("page_id", "year", text.alias("text")).withColumn("date", F.coalesce(
        F.try_to_date(part(1), "yyyy-MM-dd"),
        make_date_safe(F.coalesce(part(4).try_cast("int"), F.col("year")), months[F.lower(part(3))], part(2).try_cast("int")),
        make_date_safe(F.col("year"), F.substring(part(5), 1, 2).try_cast("int"), F.substring(part(5), 4, 2).try_cast("int"))))
    parts = F.transform(F.split(F.regexp_replace("text", _DATE, "\n"), "\n"), lambda p: F.btrim(p, F.lit(_EDGES)))
    named = F.array_join(F.filter(parts, lambda p: (p != "") & ~F.lower(p).isin(*WEEKDAYS)), " ")
    return (found.where(F.col("date").isNotNull())
            .select("page_id", "date", F.regexp_replace(named, r"\s+", " ").alias("holiday_name"), F.lit(region).alias("region"))
            .where("holiday_name <> ''").distinct())
