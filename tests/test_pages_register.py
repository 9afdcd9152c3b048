from outletlens.operators.sync_merge import outlet_auto_register
from outletlens.operators.timeseries import forward_fill_daily
from outletlens.sources.pages import holiday_page_extract


def test_holiday_page_extract_tables_and_lists(spark):
    # made-up pages: a table, a list, and one without entries
    table = ("<table><tr><th>Date</th><th>Name</th></tr><tr><td>12 May 2025</td><td><b>Galungan</b></td></tr>"
             "<tr><td>Charter Day</td><td>2025-06-01</td><td> </td></tr><tr><td>7&nbsp;мая</td><td>среда</td><td>A &amp; B</td></tr>"
             "<tr><td>31 February 2025</td><td>Misprint</td></tr><tr><td colspan=3>May 2025</td></tr></table>")
    items = ("<!-- <li>1 May: hidden</li> --><UL><LI>17 августа — Founding Day</LI><li>no date here</li>"
             "<li>Winter Feast, 12-25</li><li>2024-02-29: День 100 Барабанов</li></UL>")
    pages = spark.createDataFrame([(1, 2025, table), (2, 2023, items), (3, 2025, "<p>nothing</p>"), (4, 2025, None)],
                                  "page_id long, year int, html string")
    got = {(r.page_id, str(r.date), r.holiday_name) for r in holiday_page_extract(pages).collect()}
    assert got == {(1, "2025-05-12", "Galungan"), (1, "2025-06-01", "Charter Day"), (1, "2025-05-07", "A & B"),
                   (2, "2023-08-17", "Founding Day"), (2, "2023-12-25", "Winter Feast"), (2, "2024-02-29", "День 100 Барабанов")}


def test_fill_spans_a_year_without_observations(spark):
    obs = spark.createDataFrame([("2022-12-30", 1.0), ("2024-01-02", 5.0)], "d string, v double")
    rows = forward_fill_daily(obs.selectExpr("cast(d as date) d", "v"), "d", "v").orderBy("d").collect()
    assert len(rows) == 369 and [r.v for r in rows] == [1.0] * 368 + [5.0] and sum(r.observed for r in rows) == 2


def test_auto_register_new_names_only(spark):
    roster = spark.createDataFrame([(5, "A", None), (9, "B", True)], "outlet_id long, outlet_name string, is_active boolean")
    seen = spark.createDataFrame([("A",), ("A ",), ("a",), (None,), ("C",), ("C",)], "outlet_name string")
    out = outlet_auto_register(roster, seen).collect()
    new = [r for r in out if r.is_new]
    assert sorted(r.outlet_name for r in new) == ["A ", "C", "a"]
    ids = [r.outlet_id for r in out]
    assert len(set(ids)) == len(ids) and all(r.outlet_id > 9 and r.is_active for r in new)
    again = outlet_auto_register(spark.createDataFrame([(r.outlet_id, r.outlet_name, r.is_active) for r in out],
                                                       "outlet_id long, outlet_name string, is_active boolean"), seen)
    assert again.where("is_new").count() == 0
