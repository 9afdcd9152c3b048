import datetime as dt

from pyspark.sql import functions as F

from outletlens.operators.questions import question_intent
from outletlens.operators.text_match import contains_join
from outletlens.operators.upsert import DuplicateKeyError, assert_unique, insert_ignore, upsert
from outletlens.plans.load_jobs import typed_table_load_job
from outletlens.sources.orders import daily_orders_by_channel_job


def test_question_intent_rules(spark):
    outlets = spark.createDataFrame([(1, "Kedai Besar Alun Alun 1"), (10, "Kedai Besar Alun Alun 10"),
                                     (7, "Kopi Melati")], "outlet_id long, outlet_name string")
    # made-up analyst questions
    qs = spark.createDataFrame([
        (1, "Почему упали продажи у KEDAI BESAR ALUN ALUN 10 в октябре 2024?"),
        (2, "Какая динамика у kopi melati за последние 4 месяца?"),
        (3, "Покажи тренд kopi melati за последние месяцы"),
        (4, "Kopi Melati: продажи растут после 2024-06-23?"),
        (5, "Рост в феврале и марте у кого-то"),
        (6, "какой-то вопрос"),
    ], "question_id long, question_text string").withColumn("asked_at", F.current_timestamp())
    got = {r.question_id: r for r in question_intent(qs, outlets, "2025-07-01").collect()}
    assert got[1].outlet_id == 10 and got[1].analysis_type == "sales_drop"
    assert (got[1].period_start, got[1].period_end) == (dt.date(2024, 10, 1), dt.date(2024, 10, 31))
    assert got[2].timeframe == "recent" and got[2].analysis_type == "trend_analysis"
    assert (got[2].period_start, got[2].period_end) == (dt.date(2025, 3, 3), dt.date(2025, 7, 1))
    assert (got[3].period_start, got[3].period_end) == (dt.date(2025, 4, 2), dt.date(2025, 7, 1))
    assert got[4].analysis_type == "sales_growth"
    assert (got[4].period_start, got[4].period_end) == (dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    assert got[5].outlet_id is None and got[5].period_start == dt.date(2025, 2, 1)
    assert got[6].period_start is None and got[6].analysis_type == "sales_drop"


def test_contains_join_matches_brute_force(spark):
    # made-up texts and names, including a null text and an empty name
    texts = spark.createDataFrame([(1, "Big KOPI melati corner"), (2, "ab"), (3, None), (4, "xyz abc abc")],
                                  "tid long, text string")
    names = spark.createDataFrame([(1, "kopi melati"), (2, "abc"), (3, "a"), (4, ""), (5, "corner shop")],
                                  "nid long, name string")
    got = {(r.tid, r.nid) for r in contains_join(texts, "text", names, "name", k=3).collect()}
    want = {(t, n) for t, tx in [(1, "Big KOPI melati corner"), (2, "ab"), (4, "xyz abc abc")]
            for n, nm in [(1, "kopi melati"), (2, "abc"), (3, "a"), (5, "corner shop")] if nm in tx.lower()}
    assert got == want


def test_contains_join_finds_names_anywhere_in_long_texts(spark):
    # made-up texts of several blocks with a name at every possible place of a block's edge, one text twice
    name, filler = "warung melati 7", "kopi "
    texts = [(i, (filler * 200)[:at] + name.upper() + filler * 30) for i, at in enumerate(range(230, 290))]
    texts = spark.createDataFrame([*texts, texts[0], (99, filler * 200)], "tid long, text string")
    names = spark.createDataFrame([(1, name), (2, "pi k"), (3, "warung melati 8")], "nid long, name string")
    got = sorted((r.tid, r.nid) for r in contains_join(texts, "text", names, "name").collect())
    assert got == sorted([(i, n) for i in range(60) for n in (1, 2)] + [(99, 2)])


def test_contains_join_never_broadcasts_pieces(spark, tmp_path):
    # read from files, texts and names look small enough to broadcast; their pieces are not
    spark.createDataFrame([(1, "kedai melati"), (2, "kopi")], "tid long, text string").write.parquet(f"{tmp_path}/t")
    spark.createDataFrame([(1, "kedai melati raya"), (2, "kopi")], "nid long, name string").write.parquet(f"{tmp_path}/n")
    pairs = contains_join(spark.read.parquet(f"{tmp_path}/t"), "text", spark.read.parquet(f"{tmp_path}/n"), "name")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert [(r.tid, r.nid) for r in pairs.collect()] == [(2, 2)]


def test_upsert_and_insert_ignore(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    s = spark.createDataFrame([(2, "B"), (3, "C")], "k long, v string")
    assert sorted(map(tuple, upsert(t, s, ["k"]).collect())) == [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(map(tuple, insert_ignore(t, s, ["k"]).collect())) == [(1, "a"), (2, "b"), (3, "C")]
    try:
        assert_unique(s.unionByName(s), ["k"])
        raised = False
    except DuplicateKeyError:
        raised = True
    assert raised


def test_typed_load_equals_channel_rollup_and_is_idempotent(spark, sf_small, tmp_path):
    out = str(tmp_path / "typed")
    first = typed_table_load_job(spark, sf_small, out)
    second = typed_table_load_job(spark, sf_small, out)
    want = daily_orders_by_channel_job(spark, sf_small)
    rows = sorted(map(tuple, first.collect()))
    assert rows == sorted(map(tuple, want.select(*first.columns).collect()))
    assert rows == sorted(map(tuple, second.collect()))
