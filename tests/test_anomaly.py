import math

import pytest
from pyspark.sql import functions as F

from outletlens.operators import anomaly
from outletlens.plans import anomaly_jobs as aj
from tests.oracle import assert_matches, duck

CASES = [
    (aj.mad_anomalies_job, aj.MAD_ANOMALIES_SQL, ["outlet_id", "stat_date"]),
    (aj.critical_days_job, aj.CRITICAL_DAYS_SQL, ["outlet_id", "stat_date"]),
    (aj.sales_drop_summary_job, aj.SALES_DROP_SUMMARY_SQL, ["outlet_id"]),
    (aj.half_trend_job, aj.HALF_TREND_SQL, ["outlet_id"]),
    (aj.holiday_effect_job, aj.HOLIDAY_EFFECT_SQL, ["outlet_id"]),
    (aj.rain_effect_job, aj.RAIN_EFFECT_SQL, ["outlet_id"]),
    (aj.critical_day_context_job, aj.CRITICAL_DAY_CONTEXT_SQL, ["outlet_id", "stat_date"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[str(i) for i in range(len(CASES))])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_anomaly_query_matches_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), sql, base, keys, rel=1e-9, abs_tol=1e-6)


def test_approx_quantiles_within_rank_bound(spark, sf_mid):
    got = {r.outlet_id: r for r in aj.approx_sales_quantiles_job(spark, sf_mid).collect()}
    values = duck(f"WITH {aj.DAILY_ROWS_CTE} SELECT outlet_id, total_sales FROM daily", sf_mid)
    for outlet, grp in values.groupby("outlet_id"):
        xs = sorted(grp.total_sales.tolist())
        n = len(xs)
        row = got[outlet]
        assert row.days == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
        assert row.critical_threshold == pytest.approx(0.7 * row.p50)


def test_critical_days_edge_rows(spark):
    # made-up days: one outlet with fewer than 7 days, one with a zero-sales median tie
    rows = [(1, f"2024-01-{d:02d}", s) for d, s in zip(range(1, 7), [10, 20, 30, 40, 50, 60])]
    rows += [(2, f"2024-01-{d:02d}", s) for d, s in zip(range(1, 9), [100, 100, 20, 20, 100, 100, 100, 100])]
    df = spark.createDataFrame(rows, "outlet_id long, stat_date string, total_sales long").withColumn(
        "stat_date", F.to_date("stat_date"))
    out = anomaly.critical_days(df).orderBy("rank_in_outlet").collect()
    assert [r.outlet_id for r in out] == [2, 2]
    assert [str(r.stat_date) for r in out] == ["2024-01-03", "2024-01-04"]  # equal sales: earlier date first
    assert out[0].median_sales == 100.0 and out[0].critical_count == 2 and out[0].days == 8
    assert out[0].total_loss == 160.0 and out[0].avg_loss == 80.0


def test_mad_of_zero_becomes_one(spark):
    # made-up series: constant sales with one outlier, so the MAD is 0
    rows = [(1, f"2024-02-{d:02d}", 100) for d in range(1, 10)] + [(1, "2024-02-10", 110)]
    df = spark.createDataFrame(rows, "outlet_id long, stat_date string, total_sales long").withColumn(
        "stat_date", F.to_date("stat_date"))
    out = anomaly.mad_anomalies(df).collect()
    assert len(out) == 1 and out[0].mad == 1.0 and out[0].anomaly_score == pytest.approx(6.745)


def test_context_merges_all_days_instead_of_broadcasting_them(spark):
    # made-up rows; tables so small are broadcast unless a hint says otherwise
    days = spark.createDataFrame([(1, "2024-01-01", 2, 1, 12.0, 50), (1, "2024-01-02", 4, 0, 0.0, 200)],
                                 "outlet_id long, stat_date string, orders_count long, is_holiday int, rain double, total_sales long")
    context = anomaly.critical_day_context(days.where("total_sales < 100").select("outlet_id", "stat_date"), days)
    assert "Broadcast" not in context._jdf.queryExecution().executedPlan().toString()
    assert [(r.stat_date, r.avg_check, r.rain_class) for r in context.collect()] == [("2024-01-01", 25.0, "heavy")]
