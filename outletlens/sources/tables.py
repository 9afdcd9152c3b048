"""Declared schemas of the input tables and a reader that projects only the needed columns.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reading with a declared schema keeps
batch and stream readers identical and lets Catalyst prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_DATE, _TS, _F = T.DateType(), T.TimestampNTZType(), T.FloatType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SYNC_RECORD = _schema(
    ("stat_date", _S), ("date", _S), ("sales", _L), ("orders", _L), ("ads_spend", _L), ("ads_sales", _L),
    ("cancelled_orders", _L), ("lost_orders", _L), ("rating", _D), ("preparation_time", _S),
    ("accepting_time", _S), ("delivery_time", _S), ("offline_rate", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "outlets": _schema(("outlet_id", _L), ("outlet_name", _S), ("is_active", _B), ("created_at", _TS),
                       ("latitude", _D), ("longitude", _D), ("location_type", _S)),
    "stat_store": _schema(("outlet_name", _S), ("source", _S), ("stat_date", _DATE), ("payload", _S),
                          ("row_hash", _S), ("sales_idr", _L), ("orders_total", _I), ("ads_spend_idr", _L),
                          ("ads_sales_idr", _L), ("cancelled_orders", _I), ("lost_orders", _I),
                          ("rating_avg", _F), ("prep_time_min", _F), ("confirm_time_min", _F),
                          ("delivery_time_min", _F), ("offline_time_min", _F), ("updated_at", _TS)),
    "sync_batches": _schema(("batch_id", _L), ("fetched_at", _TS), ("outlet_name", _S), ("source", _S),
                            ("period", _S), ("data", T.ArrayType(SYNC_RECORD, True))),
    "grab_days": _schema(("outlet_id", _L), ("stat_date", _DATE), ("created_at", _TS), ("sales", _L),
                         ("orders", _I), ("cancelled_orders", _I), ("rating", _D), ("offline_rate", _D),
                         ("ads_spend", _L), ("ads_sales", _L), ("ads_orders", _I), ("payouts", _L),
                         ("impressions", _I), ("unique_impressions_reach", _I), ("unique_menu_visits", _I),
                         ("unique_add_to_carts", _I), ("unique_conversion_reach", _I), ("new_customers", _I),
                         ("repeated_customers", _I), ("reactivated_customers", _I), ("total_customers", _I),
                         ("earned_new_customers", _L), ("earned_repeated_customers", _L),
                         ("earned_reactivated_customers", _L), ("driver_waiting_time", _S)),
    "gojek_days": _schema(("outlet_id", _L), ("stat_date", _DATE), ("sales", _L), ("orders", _I),
                          ("accepted_orders", _I), ("cancelled_orders", _I), ("lost_orders", _I), ("rating", _D),
                          ("five_star_ratings", _I), ("four_star_ratings", _I), ("three_star_ratings", _I),
                          ("two_star_ratings", _I), ("one_star_ratings", _I), ("accepting_time", _S),
                          ("preparation_time", _S), ("delivery_time", _S), ("close_time", _S),
                          ("driver_waiting", _D), ("ads_spend", _L), ("ads_sales", _L), ("payouts", _L),
                          ("new_client", _I), ("active_client", _I), ("returned_client", _I)),
    "order_log": _schema(("order_id", _L), ("ordered_at", _TS), ("recorded_at", _TS), ("outlet_id", _L),
                         ("platform", _S), ("unit_price", _L), ("quantity", _I), ("amount", _L)),
    "suspect_orders": _schema(("order_ref", _S), ("listed_on", _DATE)),
    "fake_tallies": _schema(("tally_id", _L), ("outlet_text", _S), ("tally_date", _S), ("platform_text", _S),
                            ("fake_count", _I)),
    "weather_days": _schema(("outlet_id", _L), ("weather_date", _DATE), ("temp", _D), ("rain", _D),
                            ("wind", _D), ("humidity", _D), ("fetched_at", _TS)),
    "visitor_sheets": _schema(("sheet_name", _S), ("row_no", _I), ("date_text", _S), ("year", _I),
                              ("month_text", _S), ("day", _I), ("visitors", _D)),
    "holiday_sources": _schema(("source", _S), ("date_text", _S), ("holiday_name", _S), ("region", _S),
                               ("holiday_type", _S), ("year", _I)),
    "questions": _schema(("question_id", _L), ("asked_at", _TS), ("question_text", _S)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "saved_reports": _schema(("report_id", _L), ("outlet_id", _L), ("period", _S), ("report_text", _S)),
    "holiday_pages": _schema(("page_id", _L), ("url", _S), ("year", _I), ("html", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_glob(base_dir: str, name: str) -> str:
    """Glob of a table's landed files (``<name>*.parquet``), the source path for file streams."""
    return f"{base_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table with its declared schema, projected to ``columns`` when given."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, base).order_log``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
