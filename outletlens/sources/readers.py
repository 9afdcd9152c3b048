"""Readers for loosely shaped inputs: CSV exports, spreadsheet-like rows, tables whose columns or
names vary between sources. Column and table resolution happens at plan time on the schema or the
catalog; no data passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_headers(df: DataFrame) -> DataFrame:
    """Column names trimmed and lower-cased."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def first_column(df: DataFrame, candidates: list[str], dtype: str | None = None) -> Column:
    """The first candidate column that exists (case-insensitive), else a typed null."""
    lower = {c.lower(): c for c in df.columns}
    for cand in candidates:
        if cand.lower() in lower:
            col = F.col(f"`{lower[cand.lower()]}`")
            return col.try_cast(dtype) if dtype else col
    return F.lit(None).cast(dtype or "string")


def resolve_columns(df: DataFrame, spec: dict[str, tuple[list[str], str]]) -> DataFrame:
    """Project ``df`` onto canonical columns: ``spec`` maps name → (candidate names, type)."""
    return df.select(*[first_column(df, cands, dtype).alias(name) for name, (cands, dtype) in spec.items()])


def first_table(spark: SparkSession, names: list[str]) -> str | None:
    """The first of ``names`` that the catalog knows, else None."""
    for name in names:
        if spark.catalog.tableExists(name):
            return name
    return None


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, date_columns: list[str] = (),
             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """CSV with a header and a declared schema; short rows are padded with nulls (permissive mode) and the
    named text columns are parsed to dates (unparseable text becomes null)."""
    df = (spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(path))
    for c in date_columns:
        df = df.withColumn(c, F.try_to_date(F.col(c).cast("string"), date_format))
    return df


def sheet_id_from_url(url: Column) -> Column:
    """The document id of a spreadsheet link (…/d/<id>/…), or null."""
    ident = F.regexp_extract(url, r"/d/([a-zA-Z0-9-_]+)", 1)
    return F.when(ident != "", ident)


def facts_to_channel_rows(facts: DataFrame) -> DataFrame:
    """The pivoted daily facts back as one row per outlet, channel and day with sales above zero."""
    rows = []
    for ch in ("grab", "gojek"):
        rows.append(facts.select(
            "outlet_id", "outlet_name", "stat_date", F.lit(ch).alias("source"), F.col(f"{ch}_sales").alias("sales"),
            F.col(f"{ch}_orders").alias("orders"), F.col(f"{ch}_ads_spend").alias("ads_spend"),
            F.col(f"{ch}_ads_sales").alias("ads_sales"), F.col(f"{ch}_cancelled").alias("cancelled_orders"),
            F.col(f"{ch}_rating").alias("rating")).where(F.col("sales") > 0))
    return rows[0].unionByName(rows[1])
