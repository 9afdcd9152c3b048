"""Ad response, market split, order silences and merged spellings against plain Python over the same rows."""

import datetime as dt
import re
from collections import defaultdict
from statistics import mean, median

import pytest

from outletlens.operators import market
from outletlens.operators.ad_response import ads_spend_response
from outletlens.operators.silences import order_silences
from outletlens.operators.spellings import outlet_name_merge
from outletlens.plans import anomaly_jobs, channel_jobs, sync_jobs
from outletlens.sources.orders import kept_orders
from outletlens.sources.tables import read_table
from oracle import same

DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_ad_response_is_the_slope_within_weekdays(spark, folder):
    got = {(r.outlet_id, r.platform): r for r in channel_jobs.ads_spend_response_job(spark, folder).collect()}
    rates = {(r.outlet_id, r.platform): r.take_rate for r in channel_jobs.finance_totals_job(spark, folder).collect()}
    groups = defaultdict(lambda: defaultdict(list))
    for r in channel_jobs.channel_stats_normalise_job(spark, folder).where("stat_date BETWEEN '2024-01-01' AND '2025-06-30'").collect():
        if r.total_sales is not None and r.ads_spend is not None:
            groups[r.outlet_id, r.platform][r.stat_date.weekday()].append((r.ads_spend, r.total_sales))
    assert got.keys() == groups.keys()
    for key, weekdays in groups.items():
        pairs = [(x - mean(a for a, _ in w), y - mean(b for _, b in w)) for w in weekdays.values() for x, y in w]
        xx, freedom, r = sum(x * x for x, _ in pairs), len(pairs) - len(weekdays) - 1, got[key]
        assert r.days == len(pairs)
        if all(len({x for x, _ in w}) == 1 for w in weekdays.values()):
            assert r.marginal_return is r.std_error is r.net_return is None
            continue
        slope = sum(x * y for x, y in pairs) / xx
        assert r.marginal_return == pytest.approx(slope, rel=1e-7)
        if freedom < 1:
            assert r.std_error is None
        else:
            assert r.std_error == pytest.approx((sum((y - slope * x) ** 2 for x, y in pairs) / (freedom * xx)) ** 0.5, rel=1e-6, abs=1e-6)
        assert (r.net_return is None) == (rates[key] is None)
        assert r.net_return is None or r.net_return == pytest.approx(slope * (1 - rates[key]) - 1, rel=1e-7, abs=1e-7)


def test_ad_response_by_hand(spark):
    # made-up Mondays: each rupiah more brings three
    days = spark.createDataFrame([(1, "grab", dt.date(2025, 1, 6) + 7 * i * DAY, 100 + 3 * i, i) for i in range(4)]
                                 + [(1, "gojek", dt.date(2025, 1, 6), 5, 0)], "outlet_id long, platform string, stat_date date, total_sales long, ads_spend long")
    rates = spark.createDataFrame([(1, "grab", 0.5)], "outlet_id long, platform string, take_rate double")
    rows = {r.platform: tuple(r)[2:] for r in ads_spend_response(days, rates).collect()}
    assert rows["grab"] == pytest.approx((4, 3.0, 0.0, 418 / 6, 0.5))
    assert rows["gojek"] == (1, None, None, None, None)


def alike(a, b):
    return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b, strict=True))


def plain_split(daily):
    by_outlet, days = defaultdict(list), defaultdict(dict)
    for outlet, day, sales in daily:
        by_outlet[outlet].append(sales)
    middle = {o: median(s) for o, s in by_outlet.items() if len(s) >= 7 and median(s) > 0}
    for outlet, day, sales in daily:
        if outlet in middle:
            days[day][outlet] = sales / middle[outlet]
    out = {}
    for outlet, day, sales in daily:
        if outlet in middle and sales <= 0.7 * middle[outlet]:
            others, loss = [x for o, x in days[day].items() if o != outlet], middle[outlet] - sales
            index = median(others) if others else None
            shared = None if index is None else min(max((1 - index) * middle[outlet], 0), loss)
            out[outlet, day] = (loss, len(others), index, shared, None if index is None else loss - shared,
                                None if index is None else "market" if shared > loss - shared else "own")
    return out


def assert_split(rows, daily):
    want = plain_split([tuple(r) for r in daily.select("outlet_id", "stat_date", "total_sales").collect()])
    got = {(r.outlet_id, r.stat_date): tuple(r)[2:] for r in rows.collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert alike(got[key], values), (key, got[key], values)
    return want


def test_market_split_takes_the_median_of_the_others(spark, folder):
    assert_split(anomaly_jobs.critical_day_market_split_job(spark, folder), anomaly_jobs.daily_rows(spark, folder))


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_market_split_ranks_only_the_middle_of_large_days(spark, monkeypatch, accuracy):
    # made-up sales of 1 to 90 outlets a day with many ties; with a low accuracy, days count as large
    monkeypatch.setattr(market, "ACCURACY", accuracy)
    rows = [(o, dt.date(2025, 1, 1) + d * DAY, 10 * (1 + (o * 7 + d * d) % 12)) for d in range(40) for o in range(1 + (d * 13) % 90)]
    daily = spark.createDataFrame(rows, "outlet_id long, stat_date date, total_sales long")
    assert len(assert_split(market.critical_day_market_split(market.sales_index(daily)), daily)) > 50


def plain_silences(orders, min_orders):
    by_outlet, latest = defaultdict(list), max((t for _, t, _ in orders), default=None)
    for outlet, at, value in orders:
        by_outlet[outlet].append((at, value or 0))
    out = {}
    for outlet, own in by_outlet.items():
        own.sort()
        ends = [t for t, _ in own] + [latest]
        for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
            if b - a >= HOUR:
                usual = [v for w in (1, 2, 3, 4) for t, v in own if a - 7 * w * DAY < t < b - 7 * w * DAY]
                if len(usual) / 4 >= min_orders:
                    out[outlet, a] = (b, i == len(own) - 1, (b - a) / HOUR, len(usual) / 4, sum(usual) / 4)
    return out


def test_silences_where_orders_usually_come(spark, folder):
    orders = kept_orders(read_table(spark, folder, "order_log"), read_table(spark, folder, "suspect_orders"))
    few = orders.where("outlet_id % 3 = 1 AND ordered_at >= '2025-04-01'")  # keeps the plain version fast
    got = {(r.outlet_id, r.silent_from): tuple(r)[2:] for r in order_silences(few, min_orders=3).collect()}
    want = plain_silences([tuple(r) for r in few.select("outlet_id", "ordered_at", "value").collect()], 3)
    assert got.keys() == want.keys() and all(alike(got[k], want[k]) for k in want)


def test_silences_by_hand(spark):
    # made-up shop with an order every half hour that falls silent for nine days, then for good; the other one sells on
    start = dt.datetime(2025, 3, 1)
    orders = [(1, start + i * HOUR / 2, 10) for i in range(48 * 50) if not 48 * 30 < i < 48 * 39] + [(2, start + 50 * DAY + 6 * HOUR, None)]
    rows = order_silences(spark.createDataFrame(orders, "outlet_id long, ordered_at timestamp_ntz, value long"), min_orders=9).orderBy("silent_from").collect()
    assert [(r.outlet_id, r.silent_from, r.silent_until, r.is_open, r.hours) for r in rows] == [
        (1, start + 30 * DAY, start + 39 * DAY, False, 216.0), (1, start + 50 * DAY - HOUR / 2, start + 50 * DAY + 6 * HOUR, True, 6.5)]
    # one of the four weeks before lies partly in the first silence, and one before the second lies wholly in it
    assert [(r.expected_orders, r.expected_sales) for r in rows] == [((3 * 431 + 336) / 4, 10 * (3 * 431 + 336) / 4), (3 * 12 / 4, 90.0)]


def test_spellings_of_a_name_share_their_days(spark):
    day, at = dt.date(2025, 5, 1), dt.datetime(2025, 5, 2)
    metrics = "sales_idr long, orders_total int, ads_spend_idr long, ads_sales_idr long, cancelled_orders int, rating_avg double"
    row = lambda name, sales, updated, stat=day: (name, "grab", stat, sales, 1, 0, 0, 0, 4.5, updated)
    store = spark.createDataFrame([  # made-up spellings
        row("Warung A", 1, at), row("warung  a ", 2, at + DAY), row("WARUNG A", 3, None),
        row("Warung A", 4, at + DAY, day + DAY), row("WARUNG A", 5, at, day + DAY),
        row("b  b", 6, None), row("B b", 7, None), row("c", 8, at)], f"outlet_name string, source string, stat_date date, {metrics}, updated_at timestamp_ntz")
    landed = spark.createDataFrame([("WARUNG A", "grab", day + DAY, at, 1)], "outlet_name string, source string, stat_date date, landed_at timestamp_ntz, batch_id long")
    outlets = spark.createDataFrame([(9, "WARUNG A"), (3, "Warung A")], "outlet_id long, outlet_name string")
    merged = outlet_name_merge(store, landed, outlets)
    assert sorted((r.outlet_name, r.stat_date, r.sales_idr, r.spelling, r.spellings) for r in merged.collect()) == [
        ("B b", day, 7, "B b", 2), ("Warung A", day, 2, "warung  a ", 3), ("Warung A", day + DAY, 5, "WARUNG A", 2), ("c", day, 8, "c", 1)]


def test_merged_names_lose_no_day(spark, sf_small):
    merged = sync_jobs.outlet_name_merge_job(spark, sf_small).collect()
    store = sync_jobs.incremental_sync_job(spark, sf_small).collect()
    plain = lambda name: re.sub(r"\s+", " ", name.lower()).strip()
    days = defaultdict(dict)
    for r in store:
        days[plain(r.outlet_name), r.source, r.stat_date][r.outlet_name] = r
    assert {(plain(r.outlet_name), r.source, r.stat_date): r.spellings for r in merged} == {k: len(v) for k, v in days.items()}
    assert len(merged) == len(days) <= len(store)
    for r in merged:
        own = days[plain(r.outlet_name), r.source, r.stat_date][r.spelling]
        assert (r.sales_idr, r.orders_total, r.rating_avg) == (own.sales_idr, own.orders_total, own.rating_avg)
