import datetime as dt

import pytest

from outletlens.operators.timeseries import forward_fill_daily
from outletlens.plans import dataset_jobs as dj
from outletlens.sources.calendars import holiday_calendar, visitor_flow_daily
from tests.oracle import assert_matches

CASES = [
    (dj.holiday_calendar_job, dj.HOLIDAY_CALENDAR_SQL, ["date", "holiday_name", "region"]),
    (dj.visitor_flow_daily_job, dj.VISITOR_FLOW_DAILY_SQL, ["date"]),
    (dj.calendar_features_job, dj.CALENDAR_FEATURES_SQL, ["date"]),
    (dj.lag_rolling_features_job, dj.LAG_ROLLING_FEATURES_SQL, ["outlet_id", "stat_date"]),
    (dj.channel_metric_pivot_job, dj.CHANNEL_METRIC_PIVOT_SQL, ["outlet_id", "stat_date"]),
    (dj.seasonal_context_job, dj.SEASONAL_CONTEXT_SQL, ["ym"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[str(i) for i in range(len(CASES))])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_calendar_feature_query_matches_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), sql, base, keys, rel=1e-9, abs_tol=1e-6)


def test_channel_stats_normalise_matches_sql(spark, sf_mid, odd_dir):
    from outletlens.plans.channel_jobs import channel_stats_normalise_job
    for base in (sf_mid, odd_dir):
        assert_matches(channel_stats_normalise_job(spark, base), dj.CHANNEL_STATS_NORMALISE_SQL, base,
                       ["outlet_id", "platform", "stat_date"])


def test_holiday_text_forms(spark):
    # made-up holiday rows covering every accepted and rejected date shape
    rows = [("recurring_template", "02-29", " Leap Night ", "r", " Observance ", None),
            ("year_list", "2024-05-01", "Workers Day", "r", "National", 2024),
            ("scraped_page", "17 August 2024", "Founding Day", "r", "national", 2024),
            ("scraped_page", "11 april", "Feast of Breaking II", "r", "Religious", 2025),
            ("scraped_page", "11 april", "No Year", "r", "x", None),
            ("scraped_page", "31 February 2025", "Misprint", "r", "x", 2025),
            ("scraped_page", "TBA", "Unknown", "r", "x", 2025),
            ("scraped_page", "1 May 2024", "Workers Day", "r", "Zeta ", 2024)]
    src = spark.createDataFrame(rows, "source string, date_text string, holiday_name string, region string, "
                                      "holiday_type string, year int")
    got = {(str(r.date), r.holiday_name): (r.holiday_type, r.is_major_holiday)
           for r in holiday_calendar(src, "2024-01-01", "2025-12-31").collect()}
    assert got == {("2024-02-29", "Leap Night"): ("observance", False),
                   ("2024-05-01", "Workers Day"): ("zeta", False),
                   ("2024-08-17", "Founding Day"): ("national", False),
                   ("2025-04-11", "Feast of Breaking II"): ("religious", True)}


def test_forward_fill_crosses_years(spark):
    obs = spark.createDataFrame([(dt.date(2023, 12, 30), 5.0), (dt.date(2024, 1, 3), 7.0)], "date date, value double")
    out = {r.date: (r.value, r.observed) for r in forward_fill_daily(obs).collect()}
    assert out[dt.date(2023, 12, 31)] == (5.0, False)
    assert out[dt.date(2024, 1, 1)] == (5.0, False)
    assert out[dt.date(2024, 1, 3)] == (7.0, True)
    assert len(out) == 5


def test_visitor_month_forms(spark):
    # made-up sheet rows: month as number, name, short name, local spelling and junk
    rows = [("s", 1, None, 2024, "01", 5, 10.0), ("s", 2, None, 2024, "March", None, 1.0),
            ("s", 3, None, 2024, "apr", 2, None), ("s", 4, None, 2024, "Mei", 1, 99.0),
            ("s", 5, "2024-01-05", None, None, None, 3.0), ("s", 6, "junk", None, None, None, 4.0)]
    df = spark.createDataFrame(rows, "sheet_name string, row_no int, date_text string, year int, month_text string, "
                                     "day int, visitors double")
    out = {str(r.date): (r.tourist_flow, r.observed) for r in visitor_flow_daily(df).collect()}
    assert out["2024-01-05"] == (13.0, True)
    assert out["2024-03-01"] == (1.0, True)
    assert out["2024-04-02"] == (0.0, True)
    assert out["2024-03-15"] == (1.0, False)
    assert max(out) == "2024-04-02"
