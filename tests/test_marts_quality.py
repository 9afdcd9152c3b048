import pytest

from outletlens.plans import mart_jobs as mj
from tests.oracle import assert_matches

CASES = [
    (mj.daily_metrics_mart_job, mj.DAILY_METRICS_MART_SQL, ["outlet_name", "source", "stat_date"]),
    (mj.daily_facts_mart_job, mj.DAILY_FACTS_MART_SQL, ["outlet_name", "stat_date"]),
    (mj.channel_gap_flags_job, mj.CHANNEL_GAP_FLAGS_SQL, ["outlet_name", "stat_date"]),
    (mj.quality_counts_job, mj.QUALITY_COUNTS_SQL, ["outlet_name"]),
    (mj.gap_report_job, mj.GAP_REPORT_SQL, ["outlet_name", "issue_type"]),
    (mj.completeness_summary_job, mj.COMPLETENESS_SUMMARY_SQL, []),
    (mj.data_status_job, mj.DATA_STATUS_SQL, []),
    (mj.outlet_activity_job, mj.OUTLET_ACTIVITY_SQL, ["outlet_id"]),
    (mj.kpi_panel_job, mj.KPI_PANEL_SQL, ["outlet_name"]),
    (mj.sync_watermarks_job, mj.SYNC_WATERMARKS_SQL, ["outlet_name", "source"]),
    (mj.sync_chunk_ranges_job, mj.SYNC_CHUNK_RANGES_SQL, ["outlet_name", "source", "chunk_no"]),
    (mj.mart_build_job, mj.MART_BUILD_SQL, ["outlet_name", "stat_date"]),
    (mj.facts_channel_rows_job, mj.FACTS_CHANNEL_ROWS_SQL, ["outlet_name", "source", "stat_date"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[str(i) for i in range(len(CASES))])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_mart_query_matches_sql(spark, request, folder, job, sql, keys):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), sql, base, keys, rel=1e-6, abs_tol=1e-6)
