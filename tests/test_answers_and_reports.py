"""Drop answers, medians and figures of stored reports against values worked out by hand."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from outletlens.functions.text import fmt_idr_short
from outletlens.models import preprocess
from outletlens.operators.questions import explain_drop
from outletlens.operators.saved_reports import report_text_metrics
from outletlens.plans import report_jobs
from outletlens.sources.tables import SCHEMAS


def test_questions_about_one_period_share_their_answer(spark):
    day = lambda n: dt.date(2025, 3, n)
    sales = [100, 100, 10, 100, 50, 60]
    rows = [(1, day(n), s, 2, int(n == 3), 12.0 if n == 3 else 0.0) for n, s in enumerate(sales, 1)] + [(2, day(1), 7, 1, 0, None)]
    dataset = spark.createDataFrame(rows, "outlet_id long, stat_date date, total_sales long, orders_count long, is_holiday int, rain double")
    asked = [(1, 1, "a", day(1), day(31), "sales_drop"), (2, 1, "a", day(1), day(31), "trend_analysis"), (3, 1, "a", day(4), day(5), "sales_drop"),
             (4, 2, "b", dt.date(2024, 1, 1), dt.date(2024, 1, 31), "sales_drop"), (5, None, None, day(1), day(2), "sales_drop")]
    intent = spark.createDataFrame(asked, "question_id long, outlet_id long, outlet_name string, period_start date, period_end date, analysis_type string")
    causes = spark.createDataFrame([(1, day(3), "ads_spend", -50.0, 1), (1, day(3), "rain", -20.0, 2), (1, day(3), "roas", 5.0, 3)],
                                   "outlet_id long, stat_date date, cause string, phi double, rank int")
    got = {r.question_id: r for r in explain_drop(intent, dataset, causes).collect()}
    assert len(got) == 5 and got[1].answer == got[2].answer
    one = got[1]
    assert (one.days, one.median_sales, one.mean_sales, one.min_sales, one.max_sales, one.bad_days) == (6, 80.0, 70.0, 10, 100, 2)
    assert (one.worst_date, one.worst_sales, one.worst_loss) == (day(3), 10, 70.0)
    assert one.trend_pct == pytest.approx(0.0) and one.holiday_effect_pct == pytest.approx(-100 * 72 / 82) == one.rain_effect_pct
    assert "above all ads spend, rain;" in one.answer and "heavy rain on the worst day" in one.answer
    assert (got[3].days, got[3].median_sales, got[3].worst_date) == (2, 75.0, day(5))
    assert got[4].days == got[5].days == 0 and got[4].answer == "No sales data for this outlet and period."


def test_short_money_form(spark):
    amounts = [(None,), (0,), (999,), (1000,), (35_499,), (999_499,), (999_500,), (1_250_000,), (-2_000_000,)]
    got = [r[0] for r in spark.createDataFrame(amounts, "v long").coalesce(1).select(fmt_idr_short("v")).collect()]
    assert got == ["—", "0 IDR", "999 IDR", "1K IDR", "35K IDR", "999K IDR", "1.0M IDR", "1.3M IDR", "-2.0M IDR"]


def test_medians_are_exact(spark, monkeypatch):
    draw = random.Random(1)
    values = {"even": [float(draw.randint(0, 10 ** 6)) for _ in range(5000)], "odd": [draw.gauss(0, 1) for _ in range(4999)], "one": [3.0], "two": [1.0, 2.0],
              "same": [5.0] * 800 + [6.0] * 799, "half": [0.0] * 500 + [1.0] * 500}
    rows = [(f, v) for f, vs in values.items() for v in vs] + [("odd", None), ("none", None)]
    table = spark.createDataFrame(rows, "feature string, v double").repartition(5)
    for accuracy in (10_000, 100):
        monkeypatch.setattr(preprocess, "ACCURACY", accuracy)
        got = {r.feature: r.fill_value for r in preprocess.exact_medians(table).collect()}
        assert got == {f: pytest.approx(statistics.median(vs)) for f, vs in values.items()} | {"none": None}


# made-up reports in the stored format
DAY = """🔴 2025-04-0{n}
### 📊 **КЛЮЧЕВЫЕ ЦИФРЫ**
- **Продажи:** 6 038 782 IDR (медиана: 22 998 043 IDR)
### 🔍 **РЕАЛЬНЫЕ ПРИЧИНЫ**
### 🌍 **ВНЕШНИЕ ФАКТОРЫ**
### 🎯 **КОНКРЕТНЫЕ РЕКОМЕНДАЦИИ**
- **Потенциальный эффект:** 353 085 IDR
- **Потенциальный эффект:** 1 000 IDR
### 💰 **ФИНАНСОВЫЙ ИТОГ**
"""
HEAD = """8. 🚨 КРИТИЧЕСКИЕ ДНИ
📊 Найдено критических дней (падение ≥30%): {n} из 14 (14.3%)
📈 Медианные продажи: 22 998 043 IDR
📉 Порог критичности: 16 098 630 IDR
"""
LOSS = "💸 Общие потери от критических дней: 205 603 245 IDR\n"
FILL = "7. КАЧЕСТВО\n" + "Показатель держится около обычного уровня.\n" * 80
NEXT = "9. 🎯 РЕКОМЕНДАЦИИ\n• КЛЮЧЕВЫЕ ЦИФРЫ смотрите выше\n### ФИНАНСОВЫЙ ИТОГ\n🔴 2025-04-09\n"


def test_figures_and_faults_of_stored_reports(spark):
    texts = {1: FILL + HEAD.format(n=2) + LOSS + DAY.format(n=1) + DAY.format(n=2) + NEXT,
             2: FILL + HEAD.format(n=2) + LOSS + DAY.format(n=1).split("### 🌍")[0] + NEXT,
             3: FILL + HEAD.format(n=0) + NEXT, 4: FILL + NEXT, 5: FILL + "8. 🚨 КРИТИЧЕСКИЕ ДНИ\nНет данных за выбранный период.\n",
             6: HEAD.format(n=9) + LOSS + "x" * 250 + "\n", 7: None}
    rows = [(i, 10, "2025-04-01_2025-04-14", t) for i, t in texts.items()]
    got = {r.report_id: r for r in report_text_metrics(spark.createDataFrame(rows, SCHEMAS["saved_reports"])).collect()}
    one = got[1]
    assert (one.critical_days, one.total_days, one.median_sales, one.threshold, one.total_losses) == (2, 14, 22998043, 16098630, 205603245)
    assert (one.explained_days, one.effects, one.effects_total, one.blocks_pct, one.long_lines) == (2, 4, 708170, 100.0, 0)
    assert (one.period_start, one.period_end) == (dt.date(2025, 4, 1), dt.date(2025, 4, 14)) and one.passes and one.problems == []
    assert got[2].problems == ["days not explained", "blocks missing", "no effects"] and got[2].blocks == ["КЛЮЧЕВЫЕ ЦИФРЫ", "РЕАЛЬНЫЕ ПРИЧИНЫ"]
    assert got[3].passes and got[3].total_losses is None and got[3].critical_days == 0
    assert got[4].problems == ["no section"] and got[5].problems == ["no figures"]
    assert got[6].problems == ["too many critical days", "days not explained", "blocks missing", "no effects", "length"] and got[6].long_lines == 1
    assert len(got) == 7


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    """Made-up exports of one outlet on two days, with fakes tallied for it and for an outlet without any rows."""
    base, day = str(tmp_path_factory.mktemp("exports")), lambda n: dt.date(2025, 4, n)
    row = lambda table, **v: tuple((dict.fromkeys(SCHEMAS[table].names) | v).values())
    tables = {
        "grab_days": [row("grab_days", outlet_id=1, stat_date=day(n), sales=1000 * n, orders=10, cancelled_orders=1, ads_spend=100, ads_sales=500,
                          payouts=700 * n, offline_rate=60.0 * n, rating=4.5) for n in (1, 2)],
        "gojek_days": [row("gojek_days", outlet_id=1, stat_date=day(1), sales=2000, orders=20, cancelled_orders=2, lost_orders=3, ads_spend=0, ads_sales=0,
                           payouts=1500, five_star_ratings=6, four_star_ratings=2, three_star_ratings=1, two_star_ratings=0, one_star_ratings=1,
                           preparation_time="00:10:30", accepting_time="00:01:00", delivery_time="00:20:00", rating=4.0)],
        "outlets": [row("outlets", outlet_id=1, outlet_name="Kedai Satu"), row("outlets", outlet_id=2, outlet_name="Warung Dua")],
        "fake_tallies": [(1, "kedai satu", "2025-04-01", "Grab", 4), (2, "warung dua", "2025-04-01", "Grab", 9)]}
    for name, content in tables.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_section_lines_of_the_two_days(spark, two_days):
    def lines(job):
        return [r.line for r in job(spark, two_days, "2025-04-01", "2025-04-30").orderBy("outlet_id", "section", "ord").collect()]

    assert lines(report_jobs.quality_report_job) == [  # (6*5 + 2*4 + 3 + 1) / 10 stars; the outlet without rows has no lines
        "7. SERVICE QUALITY", "Ratings (GOJEK): 5★ 6, 4★ 2, 3★ 1, 2★ 0, 1★ 1",
        "Satisfaction index 4.20; not five stars 4 (40.0%), negative 1 (10.0%), orders per negative 20.0", "Fake orders tallied: 4"]
    assert set(lines(report_jobs.finance_report_job)) == {  # commission = sales - ads - payouts; ad sales less their commission per ad rupiah
        "5. FINANCE", "TOTAL: sales 5 000 IDR − commission 1 200 IDR − ads 200 IDR = payouts 3 600 IDR; take rate 24.0%, net ROAS 3.80",
        "GRAB: sales 3 000 IDR − commission 700 IDR − ads 200 IDR = payouts 2 100 IDR; take rate 23.3%, net ROAS 3.83",
        "GOJEK: sales 2 000 IDR − commission 500 IDR − ads 0 IDR = payouts 1 500 IDR; take rate 25.0%, net ROAS —",
        "Payouts 2025-04: 3 600 IDR, ROAS grab 5.00, gojek —"}
    assert lines(report_jobs.operations_report_job)[1:4] == [
        "Driver wait: grab —, gojek —", "GOJEK times: accept 0:01:00, prepare 0:10:30, deliver 0:20:00", "Cancelled: 4 (10.0%), lost (gojek) 3"]


def test_basic_report_of_the_two_days(spark, two_days):
    (report,) = report_jobs.basic_report_job(spark, two_days, "2025-04-01", "2025-04-30").collect()
    lines = report.report_text.split("\n")
    assert [x for x in lines if x[1:3] == ". "] == ["1. EXECUTIVE SUMMARY", "2. SALES TRENDS", "3. CUSTOMERS", "4. MARKETING", "5. FINANCE"]
    for line in ("Revenue: 5 000 IDR", "Orders: 40, successful 29 (cancelled 4, lost 3, fake 4)", "Average check: 172 IDR; rating 4.25",
                 "Weekend vs weekdays: — vs 2 500 IDR per day (—)", "Best day: 2025-04-01 3 000 IDR (grab 1 000 IDR, gojek 2 000 IDR)",
                 "2025-04: 5 000 IDR over 30 days, 167 IDR per day", "ROAS 2025-04: grab 5.00, gojek —"):
        assert line in lines, line


def test_blocks_of_a_report_read_the_exports_once(spark, two_days):
    report = report_jobs.basic_report_job(spark, two_days, "2025-04-01", "2025-04-30")
    assert not [f for f in report.inputFiles() if f.startswith(f"file://{two_days}")]  # only what was written once
