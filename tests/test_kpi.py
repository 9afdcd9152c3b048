import datetime as dt

import pytest
from pyspark.sql import functions as F

from outletlens.operators.kpi import kpi_delta, kpi_panel, preset_window, previous_window


def _facts(spark, rows):
    # made-up daily facts: (outlet, day, sales, orders, ads spend, ads sales, cancels, grab rating, gojek rating)
    return spark.createDataFrame(rows, "outlet_name string, stat_date string, total_sales long, total_orders long, "
                                       "total_ads_spend long, total_ads_sales long, total_cancelled long, "
                                       "grab_rating double, gojek_rating double").withColumn("stat_date", F.to_date("stat_date"))


def test_preset_windows():
    assert preset_window("last_7_days", "2025-07-01") == (dt.date(2025, 6, 24), dt.date(2025, 7, 1))
    assert preset_window("this_month", "2025-07-15") == (dt.date(2025, 7, 1), dt.date(2025, 7, 15))
    assert preset_window("last_month", "2025-03-10") == (dt.date(2025, 2, 1), dt.date(2025, 2, 28))
    assert previous_window(dt.date(2025, 2, 1), dt.date(2025, 2, 28)) == (dt.date(2025, 1, 4), dt.date(2025, 1, 31))


def test_panel_and_delta(spark):
    facts = _facts(spark, [("a", "2025-06-10", 100, 4, 10, 50, 1, 4.0, 5.0), ("a", "2025-06-11", 50, 1, 0, 0, 0, 0.0, 4.5),
                           ("b", "2025-06-10", 30, 0, 0, 0, 0, None, None), ("a", "2025-05-20", 75, 3, 5, 10, 2, 4.2, None)])
    panel = {r.outlet_name: r for r in kpi_panel(facts, "2025-06-01", "2025-06-30").collect()}
    assert panel["a"].sales == 150 and panel["a"].aov == pytest.approx(30.0) and panel["a"].roas == pytest.approx(5.0)
    assert panel["a"].rating == pytest.approx((4.5 + 4.5) / 2) and panel["a"].mer == pytest.approx(15.0)
    assert panel["b"].aov == 0.0 and panel["b"].rating == 0.0
    assert panel[None].sales == 180 and panel[None].rating == pytest.approx(4.5)
    delta = {(r.outlet_name, r.metric): r for r in kpi_delta(facts, "last_month", "2025-07-01").collect()}
    assert delta[("a", "sales")].current == 150 and delta[("a", "sales")].previous == 75
    assert delta[("a", "sales")].delta_pct == pytest.approx(100.0)
    assert delta[("b", "sales")].previous == 0 and delta[("b", "sales")].delta_pct == 0.0
    assert len({k[0] for k in delta}) == 3 and len(delta) == 27
