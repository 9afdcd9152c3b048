"""Backfill windows, the comparison of both stores, causes of critical days and the check of holiday effects."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from outletlens.models.factors import critical_day_causes
from outletlens.operators.anomaly import holiday_effect_check
from outletlens.operators.channel_reports import exec_channel_summary
from outletlens.operators.reconcile import legacy_store_reconcile
from outletlens.operators.sync_plan import sync_backfill_plan
from outletlens.plans import mart_jobs, sync_jobs
from outletlens.sources.legacy import channel_stats_normalise, collapse_gojek, collapse_grab
from outletlens.sources.tables import SCHEMAS, read_table

DAY = dt.timedelta(days=1)


def filled(schema, **values):
    return tuple((dict.fromkeys(SCHEMAS[schema].names) | values).values())


def test_every_hole_lies_in_one_window(spark):
    first, present = dt.date(2025, 1, 1), {0, 1, 3, 20, 21, 50, 79, 80}
    days = [("a", "grab", first + n * DAY) for n in present] + [("a", "grab", first), ("a", "gojek", first), ("b", "grab", first),
                                                                ("b", "grab", first + 9 * DAY), ("c", "grab", first), ("c", "grab", first + 5 * DAY)]
    outlets = spark.createDataFrame([("a", None), ("b", False)], "outlet_name string, is_active boolean")
    got = sync_backfill_plan(outlets, spark.createDataFrame(days, "outlet_name string, source string, stat_date date")).orderBy("window_no").collect()
    assert {(r.outlet_name, r.source) for r in got} == {("a", "grab")}
    assert [r.window_no for r in got] == list(range(1, len(got) + 1))
    assert [r.days for r in got] == [1, 14, 2, 14, 14, 14, 14]
    covered = [r.window_start + n * DAY for r in got for n in range(r.days)]
    assert covered == [first + n * DAY for n in range(80) if n not in present]
    assert all(r.window_end == r.window_start + (r.days - 1) * DAY for r in got)


def test_both_sides_add_up_to_all_their_sales(spark, sf_mid):
    rows = sync_jobs.legacy_store_reconcile_job(spark, sf_mid)
    sums = rows.agg(F.sum(F.col("legacy_sales") + F.col("legacy_only_sales")), F.sum("legacy_days"), F.sum("store_days")).first()
    legacy = channel_stats_normalise(read_table(spark, sf_mid, "grab_days"), read_table(spark, sf_mid, "gojek_days")).join(
        read_table(spark, sf_mid, "outlets"), "outlet_id", "left_semi")
    assert tuple(sums) == (*legacy.agg(F.sum("total_sales"), F.count("*")).first(), read_table(spark, sf_mid, "stat_store").count())


def test_reconciled_month(spark):
    day = lambda n: dt.date(2025, 3, n)
    legacy = spark.createDataFrame([(1, "grab", day(1), 100), (1, "grab", day(2), 50), (1, "grab", day(3), None), (2, "grab", day(1), 9)],
                                   "outlet_id long, platform string, stat_date date, total_sales long")
    store = spark.createDataFrame([("a", "grab", day(1), None, json.dumps({"sales": 110})), ("a", "grab", day(3), 5, "{}"), ("a", "grab", day(4), 7, "{}"),
                                   ("a", "gojek", day(4), None, "broken")],
                                  "outlet_name string, source string, stat_date date, sales_idr long, payload string")
    outlets = spark.createDataFrame([(1, "a"), (2, None)], "outlet_id long, outlet_name string")
    got = {r.source: tuple(r)[2:] for r in legacy_store_reconcile(legacy, outlets, store).collect()}
    assert got == {"grab": ("2025-03", 3, 3, 2, 100, 115, 15.0, 50, 7), "gojek": ("2025-03", 0, 1, 0, 0, 0, None, 0, 0)}


def test_lags_and_channels_of_a_factor_are_one_cause(spark):
    day = dt.date(2025, 1, 5)
    phi = {"rain": -10.0, "rain_lag_1": -20.0, "rain_lag_7": 5.0, "rain_rolling_mean_7": -1.0, "mkt_ads_spend_grab": -3.0, "ads_spend_total": -4.0,
           "ops_rating_gojek": 2.0, "total_sales_lag_1": -99.0, "orders_count": -99.0, "outlet_id": -99.0}
    rows = spark.createDataFrame([(1, day, f, p) for f, p in phi.items()], "outlet_id long, stat_date date, feature string, phi double")
    critical = spark.createDataFrame([(1, day, 200.0)], "outlet_id long, stat_date date, loss double")
    got = [tuple(r)[2:] for r in critical_day_causes(rows, critical).orderBy("rank").collect()]
    assert got == [("rain_previous_days", -16.0, 8.0, 1), ("rain", -10.0, 5.0, 2), ("ads_spend", -7.0, pytest.approx(3.5), 3), ("rating", 2.0, -1.0, 4)]


def test_holiday_verdicts(spark):
    rows = [(1, "2025-01-10", 100), (1, "2025-01-11", 300), (1, "2025-01-01", 240), (1, "2025-08-17", 100), (1, "2025-05-01", 230),
            (2, "2025-12-25", 50), (3, "2025-01-12", 0), (3, "2025-02-14", 9)]
    daily = spark.createDataFrame(rows, "outlet_id long, stat_date string, total_sales long").withColumn("stat_date", F.to_date("stat_date"))
    got = {(r.outlet_id, str(r.stat_date)): (r.holiday_type, r.normal_sales, r.effect_pct, r.verdict) for r in holiday_effect_check(daily).collect()}
    assert got == {(1, "2025-01-01"): ("international", 200.0, pytest.approx(20), "within"), (1, "2025-08-17"): ("indonesian", 200.0, -50.0, "below"),
                   (1, "2025-05-01"): ("international", 200.0, pytest.approx(15), "within"), (2, "2025-12-25"): ("international", None, None, None),
                   (3, "2025-02-14"): ("international", 0.0, None, None)}
    above = holiday_effect_check(daily.withColumn("total_sales", F.col("total_sales") * F.when(F.col("stat_date") == "2025-05-01", 2).otherwise(1)))
    assert above.where("stat_date = '2025-05-01'").first().verdict == "above"


def test_ties_between_repeated_export_rows(spark):
    day, at = dt.date(2025, 1, 1), dt.datetime(2025, 1, 2)
    row = lambda **v: filled("grab_days", outlet_id=1, stat_date=day, **v)
    grab = lambda *rows: collapse_grab(spark.createDataFrame(list(rows), SCHEMAS["grab_days"])).first()
    # the fuller row wins before larger sales, then the smaller value, null being the smallest
    assert grab(row(created_at=at, sales=90), row(created_at=at, sales=10, orders=1)).sales == 10
    assert grab(row(created_at=at, sales=90), row(created_at=at, sales=10)).sales == 10
    assert grab(row(created_at=at, sales=90), row(created_at=at, orders=1)).sales is None
    assert grab(row(sales=1, orders=1), row(created_at=at)).created_at == at
    gojek = [filled("gojek_days", outlet_id=1, stat_date=day, sales=5, orders=o, rating=r) for o, r in ((None, 4.0), (1, None), (1, 3.0), (1, 2.0))]
    assert collapse_gojek(spark.createDataFrame(gojek, SCHEMAS["gojek_days"])).first().rating == 2.0


def test_total_counts_the_fakes_of_a_channel_without_rows(spark):
    # made-up figures: 1973 orders, 2 cancelled and 270 fakes leave 1701 successful ones
    grab = spark.createDataFrame([filled("grab_days", outlet_id=1, stat_date=dt.date(2025, 1, 1), orders=1973, cancelled_orders=2, sales=1701)], SCHEMAS["grab_days"])
    gojek = spark.createDataFrame([], SCHEMAS["gojek_days"])
    fakes = spark.createDataFrame([(1, "grab", 270), (1, "gojek", 4), (2, "grab", 5)], "outlet_id long, platform string, fake_orders long")
    got = {r.platform: (r.fake_orders, r.successful_orders, r.aov) for r in exec_channel_summary(grab, gojek, fakes).collect()}
    assert got == {"grab": (270, 1701, 1.0), "total": (274, 1701, 1.0)}


def test_kpis_are_compared_on_the_last_stored_days(spark, sf_small):
    rows = mart_jobs.kpi_delta_job(spark, sf_small).collect()
    assert len(rows) % 9 == 0 and any(r.current > 0 and r.previous > 0 for r in rows)


def test_rebuilt_month_equals_a_full_build(spark, tmp_path):
    # made-up store: a row every third day, so that rows of July look back on May
    days = [dt.date(2025, 4, 1) + 3 * n * DAY for n in range(40)]

    def folder(name, factor):
        rows = [filled("stat_store", outlet_name=o, source="grab", stat_date=d, payload="{}", row_hash="", sales_idr=n * (factor if d.month == 5 else 1),
                       orders_total=n) for o in "ab" for n, d in enumerate(days, 1) if o == "a" or n % 5 == 0]
        for table, content in (("stat_store", rows), ("outlets", [filled("outlets", outlet_id=1, outlet_name="a")]), ("weather_days", [])):
            spark.createDataFrame(content, SCHEMAS[table]).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return f"{tmp_path}/{name}"

    before, after, out = folder("before", 1), folder("after", 1000), f"{tmp_path}/marts"
    built = lambda df: sorted(map(str, df.collect()))
    full = built(mart_jobs.mart_build_job(spark, after))
    assert built(mart_jobs.mart_build_job(spark, before, out, ["2025-05"])) == built(mart_jobs.mart_build_job(spark, before))
    assert built(mart_jobs.mart_build_job(spark, after, out, ["2025-05"])) == full
    rewritten = {r.months for r in spark.read.parquet(f"{out}/build_log").where("table_name = 'ml_dataset'").collect()}
    assert rewritten == {"", "2025-05,2025-06,2025-07"}
