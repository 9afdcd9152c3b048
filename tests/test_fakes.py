from outletlens.operators.fakes import fake_count_lookup


def test_fake_tally_matching_rules(spark):
    outlets = spark.createDataFrame([(1, "Kedai Besar"), (2, "Kedai Besar Alun"), (3, "Kopi")],
                                    "outlet_id long, outlet_name string")
    # made-up tally sheet rows covering name, channel and date variants
    tallies = spark.createDataFrame([
        (1, "KEDAI BESAR ALUN (promo)", "2024-05-01", "GRAB food", 5),
        (2, "kedai besar", "2024-05-02", "gojek/gofood", 7),
        (3, "Kedai", "2024-05-03", "Grab", 100),
        (4, "kopi corner", "22.07.2024", "grab", 50),
        (5, "kopi corner", "2024-05-04", "both", 60),
        (6, None, "2024-05-05", "grab", 70),
        (7, "kopi corner", "2023-12-31", "grab", 80),
        (8, "kopi", "2024-05-06", "GoJek ", None),
    ], "tally_id long, outlet_text string, tally_date string, platform_text string, fake_count int")
    got = {(r.outlet_id, r.platform): r.fake_orders for r in fake_count_lookup(tallies, outlets, "2024-01-01", "2025-06-30").collect()}
    assert got == {(1, "grab"): 5, (1, "gojek"): 7, (2, "grab"): 5, (2, "gojek"): 0, (3, "grab"): 0, (3, "gojek"): 0}


def test_pieces_of_tally_texts_are_never_broadcast(spark, tmp_path):
    # made-up rows, read from files: these are small, but not what the matching makes of them
    spark.createDataFrame([(1, "Kedai Besar Alun")], "outlet_id long, outlet_name string").write.parquet(f"{tmp_path}/outlets")
    spark.createDataFrame([(1, "kedai besar alun 2", "2024-05-01", "grab", 5)],
                          "tally_id long, outlet_text string, tally_date string, platform_text string, fake_count int").write.parquet(f"{tmp_path}/tallies")
    counts = fake_count_lookup(spark.read.parquet(f"{tmp_path}/tallies"), spark.read.parquet(f"{tmp_path}/outlets"))
    joins = [line for line in counts._jdf.queryExecution().executedPlan().toString().splitlines() if "_key" in line and "Join" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert {(r.platform, r.fake_orders) for r in counts.collect()} == {("grab", 5), ("gojek", 0)}
