import pytest

from outletlens.plans import channel_jobs as cj
from tests.oracle import assert_matches

CASES = [
    (cj.client_mix_job, cj.CLIENT_MIX_SQL, ["outlet_id"]),
    (cj.budget_shares_job, cj.BUDGET_SHARES_SQL, ["outlet_id"]),
    (cj.weekend_effect_job, cj.WEEKEND_EFFECT_SQL, ["outlet_id"]),
    (cj.monthly_dynamics_job, cj.MONTHLY_DYNAMICS_SQL, ["outlet_id", "ym"]),
    (cj.workday_stats_job, cj.WORKDAY_STATS_SQL, ["outlet_id"]),
    (cj.best_worst_days_job, cj.BEST_WORST_DAYS_SQL, ["outlet_id", "kind"]),
    (cj.weekly_revenue_job, cj.WEEKLY_REVENUE_SQL, ["outlet_id", "platform", "week_no"]),
    (cj.ad_funnel_job, cj.AD_FUNNEL_SQL, ["outlet_id"]),
    (cj.monthly_roas_job, cj.MONTHLY_ROAS_SQL, ["outlet_id", "ym", "platform"]),
    (cj.finance_totals_job, cj.FINANCE_TOTALS_SQL, ["outlet_id", "platform"]),
    (cj.cash_waterfall_job, cj.CASH_WATERFALL_SQL, ["outlet_id", "platform", "step"]),
    (cj.ad_sales_share_job, cj.AD_SALES_SHARE_SQL, ["outlet_id", "platform"]),
    (cj.monthly_payouts_job, cj.MONTHLY_PAYOUTS_SQL, ["outlet_id", "ym"]),
    (cj.rating_distribution_job, cj.RATING_DISTRIBUTION_SQL, ["outlet_id"]),
    (cj.fake_count_lookup_job, cj.FAKE_COUNT_LOOKUP_SQL, ["outlet_id", "platform"]),
    (cj.operations_summary_job, cj.OPERATIONS_SUMMARY_SQL, ["outlet_id"]),
    (cj.outage_events_loss_job, cj.OUTAGE_EVENTS_LOSS_SQL, ["outlet_id", "platform", "stat_date"]),
    (cj.exec_channel_summary_job, cj.EXEC_CHANNEL_SUMMARY_SQL, ["outlet_id", "platform"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[1].split("AS")[0][:0] + str(i) for i, c in enumerate(CASES)])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_channel_report_matches_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), sql, base, keys, rel=1e-9, abs_tol=1e-6)


def test_executive_block_reads_its_exports_once(spark, sf_small):
    assert not [f for f in cj.exec_channel_summary_job(spark, sf_small).inputFiles() if "sf0.001" in f]
