import datetime as dt

import pytest
from pyspark.sql import functions as F

from outletlens.functions import scalars as S
from outletlens.functions.text import fmt_hms, fmt_idr, fmt_pct
from outletlens.plans.tables_io import write_sorted
from outletlens.sources import readers


def test_clock_and_wait_parsing(spark):
    # made-up duration and wait texts, including junk
    df = spark.createDataFrame([("00:27:44", '{"avg": 5.5}'), ("01:02", '{"average": 70, "avg": null}'),
                                (" 3.5 ", '{"minutes": "9"}'), ("n/a", "12"), ("", '{"mean": 61}'), (None, '{"x": 1}')],
                               "t string, w string")
    out = df.select(S.clock_minutes("t").alias("m"), S.clock_minutes("t", keep_seconds=False).alias("m0"),
                    S.json_wait_minutes("w").alias("w"), S.json_wait_minutes("w", seconds_above=60).alias("ws")).collect()
    assert [r.m for r in out] == [pytest.approx(27 + 44 / 60), 62.0, 3.5, None, None, None]
    assert [r.m0 for r in out][:2] == [27.0, 62.0]
    assert [r.w for r in out] == [5.5, None, 9.0, None, 61.0, None]
    assert out[4].ws == pytest.approx(61 / 60)


def test_dates_months_and_periods(spark):
    df = spark.createDataFrame([("2024-02-29", "Feb"), ("2025-02-29", "13"), ("2024-1-01", " august ")], "d string, m string")
    out = df.select(S.iso_date("d").alias("d"), S.month_number("m").alias("m")).collect()
    assert [r.d for r in out] == [dt.date(2024, 2, 29), None, None]
    assert [r.m for r in out] == [2, None, 8]
    assert S.parse_period("2025-04-01_2025-05-31") == ("2025-04-01", "2025-05-31")
    b = spark.range(1).select(S.period_bounds(F.lit("2025-04-01_2025-05-31")).alias("p")).first().p
    assert (b.start, b.end) == (dt.date(2025, 4, 1), dt.date(2025, 5, 31))


def test_display_formats(spark):
    r = spark.range(1).select(fmt_idr(F.lit(222953.5)).alias("a"), fmt_idr(F.lit(None)).alias("b"),
                              fmt_pct(F.lit(6.0158)).alias("c"), fmt_hms(F.lit(86.9999)).alias("d")).first()
    assert (r.a, r.b, r.c, r.d) == ("222 954 IDR", "—", "6.0%", "1:27:00")


def test_column_and_table_resolution(spark):
    df = spark.createDataFrame([(1, "2024-01-01", 5.0)], "`Restaurant_ID` long, ` Date ` string, amount double")
    df = readers.normalise_headers(df)
    out = readers.resolve_columns(df, {"outlet_id": (["outlet_id", "restaurant_id"], "bigint"),
                                       "day": (["stat_date", "date"], "date"), "qty": (["quantity"], "int")}).first()
    assert (out.outlet_id, out.day, out.qty) == (1, dt.date(2024, 1, 1), None)
    assert readers.first_table(spark, ["no_such_table_here"]) is None
    url = spark.range(1).select(readers.sheet_id_from_url(F.lit("https://host/spreadsheets/d/AbC-12_x/edit"))).first()[0]
    assert url == "AbC-12_x"


def test_csv_and_sorted_write(spark, tmp_path):
    p = tmp_path / "in.csv"
    # made-up export with an unparseable date and a short row
    p.write_text("outlet_id,date,amount\n2,2024-01-02,5\n1,bad,7\n3\n")
    df = readers.read_csv(spark, str(p), "outlet_id long, date string, amount long", ["date"])
    rows = sorted(map(tuple, df.collect()), key=lambda r: r[0])
    assert rows == [(1, None, 7), (2, dt.date(2024, 1, 2), 5), (3, None, None)]
    write_sorted(df, str(tmp_path / "out"), ["outlet_id"], fmt="csv")
    back = spark.read.option("header", True).csv(str(tmp_path / "out")).collect()
    assert sorted(int(r.outlet_id) for r in back) == [1, 2, 3]
