"""Each operator against a plain version of itself, on small made-up rows with odd cases among them."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from outletlens.llm import (near_duplicates, nearest, packing, page_text, personal_data, quality_rules, repeated_passages,
                            segmentation, sharding, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, chunk string, fp string"
WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, a shared passage, copies, near copies, repeated rows, nulls, blanks and one long text."""
    draw = random.Random(3)
    prose = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    passage, base = prose(60), prose(300)
    texts = [prose(80) for _ in range(20)] + [f"{prose(30)}\n{passage}\t{prose(25)}" for _ in range(6)]
    texts += [base, base, base + " tail", None, "", " \n ", "one", "same " * 90, prose(30_000), "ä " * 60]
    found = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], None, "x", None) for i, t in enumerate(texts)]
    return found + [found[0], (None, "no id " + prose(60), "en", "a", 1, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeats_match_a_count_of_all_windows(docs, rows, empty):
    counts = Counter(tuple(w[i:i + 35]) for _, t, *_ in rows for w in [split(t)] for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words = split(text)
        gone = {j for i in range(len(words) - 34) if counts[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)] += 1
    got = repeated_passages.remove_repeats(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(split(r.text))) for r in got.collect()) == expected
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_golay_keys_meet_for_every_pair_within_three_bits(spark):
    draw = np.random.default_rng(1)
    a = draw.integers(-2**63, 2**63 - 1, 600)
    b = np.array([int(x) ^ sum(1 << int(k) for k in draw.choice(63, n, replace=False)) for x, n in zip(a, draw.integers(1, 5, 600), strict=True)])
    both = np.unique(np.concatenate([a, b]))
    expected = {(int(x), int(y)) for i, x in enumerate(both) for y in both[i + 1:] if (int(x) ^ int(y)).bit_count() <= 3}
    got = near_duplicates.near_pairs(spark.createDataFrame([(int(x),) for x in both], "fp long"))
    assert {(r.a, r.b) for r in got.collect()} == expected


def test_near_copies_share_the_first_id(docs, empty):
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got[27] == 26 and got[29] == got[30] == got[31] == 29 and got[5] == 5
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_near_pairs_never_broadcast_their_keys(spark, tmp_path):
    spark.range(100).selectExpr("id * 7919 AS fp").write.parquet(f"{tmp_path}/prints")  # a small file, but 8 to 100 keys a row
    plan = near_duplicates.near_pairs(spark.read.parquet(f"{tmp_path}/prints"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_one_row_of_each_group_of_copies_keeps_its_text(spark):
    draw = random.Random(8)
    twice, nameless, mixed, other = (" ".join(draw.choice(WORDS) for _ in range(90)) for _ in range(4))
    rows = [(1, twice), (1, twice), (None, nameless), (None, nameless), (None, mixed), (7, mixed), (5, mixed), (1, other)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    left = corpus_pipeline.cut_repeats(spark, kept, "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, twice), (None, nameless), (5, mixed), (1, other)])


def test_columns_of_any_name_pass_the_near_copy_stage(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, 8), (2, "a b c", 5, 6)], "doc_id long, text string, _row int, number int")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.schema == docs.schema and [tuple(r) for r in kept.collect()] == [(1, "a b c", 7, 8)]


def test_quality_rules_lose_few_good_documents(spark, empty):
    draw = random.Random(5)
    good = [" ".join(draw.choice(WORDS) + ("#" if draw.random() < 0.02 else "") for _ in range(120)) for _ in range(500)]
    bad = [" ".join(draw.choice(WORDS) + "##" for _ in range(120)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + bad)] + [(None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 500)) for i in range(550)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()}
    assert len(kept & set(range(500))) >= 490 and not kept & set(range(500, 550)) and None not in kept
    assert kept == {r.doc_id for r in quality_rules.quality_verdicts(docs, labels).where("kept").collect()}
    assert quality_rules.keep_good(empty, labels).count() == 0


def test_binomial_tail_is_exact(spark):
    from pyspark.sql import functions as F
    for k, n, p in ((0, 50, 0.02), (3, 400, 0.02), (700, 40_000, 0.02)):
        exact = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1) + j * math.log(p)
                                   + (n - j) * math.log1p(-p)) for j in range(k + 1))
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(float(k)), F.lit(float(n)), p).alias("x")).first().x
        assert got == pytest.approx(exact, rel=1e-8)


def test_pieces_rebuild_every_document(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(docs, path).toPandas()
    assert got["length"].sum() == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t, *_ in rows)
    for doc_id, text, *_ in (r for r in rows if r[0]):  # the first document is there twice
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(got[got["doc_id"] == doc_id].sort_values("start")["ids"]) == ids.tobytes()
    ends = got.sort_values(["sequence_id", "offset"])
    place = ends["sequence_id"] * packing.SEQUENCE_TOKENS + ends["offset"]
    assert (place == ends["length"].cumsum() - ends["length"]).all()
    assert packing.pack(empty, path).count() == 0


def test_sequences_hold_the_wanted_shares(spark, monkeypatch):
    monkeypatch.setattr(packing, "OWN_QUEUES", 1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sizes = {"large": 900, "small": 150, "middle": 300}  # made-up sources; only the first is among the largest
    source = {i: s for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))}
    docs = spark.createDataFrame([(i, "the market opens at noon " * 20, s) for i, s in source.items()], "doc_id long, text string, source string")
    got = packing.pack(docs, path, shares={"large": 0.5, "small": 0.3, "middle": 0.2, "missing": 0.4}).toPandas()
    tokens = got.assign(source=got["doc_id"].map(source)).pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
    whole = int(tokens["small"].sum() / (0.3 * packing.SEQUENCE_TOKENS)) - 1  # sequences until the small source runs dry
    assert whole > 5
    for name, share in (("large", 0.5), ("small", 0.3), ("middle", 0.2)):
        assert (tokens[name][:whole] - share * packing.SEQUENCE_TOKENS).abs().max() <= packing.PACKET_TOKENS
    assert got["length"].sum() == docs.count() * got["doc_tokens"].iloc[0]


def test_shards_are_even_and_keep_groups_whole(spark):
    draw = random.Random(2)
    data = [(i, draw.randint(9, 900), i % 700) for i in range(2000)]
    schema = "doc_id long, size long, group long"
    got = sharding.assign_shards(spark.createDataFrame(data, schema), shards=24).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 2000 and len(sizes) == 24 and sizes.max() < 1.02 * sizes.mean()
    assert (got.groupby("group")["shard"].nunique() == 1).all()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    few = sharding.assign_shards(spark.createDataFrame(data, schema), capacity=50_000).toPandas()
    assert few["shard"].nunique() <= 1 + math.ceil(1.02 * few["size"].sum() / 50_000) and few.groupby("shard")["size"].sum().max() <= 50_000
    assert sharding.assign_shards(spark.createDataFrame([], schema), shards=24).count() == 0


@pytest.mark.parametrize(("text", "kind", "found"), [
    # made-up identifiers
    ("write jane (at) mail dot example dot org now", "email", "jane (at) mail dot example dot org"),
    ("ask аnn@mаil.org", "email", "аnn@mаil.org"),
    ("ring plus one five five five two three four five six seven eight", "phone", "plus one five five five two three four five six seven eight"),
    ("card 4111 1111 1111 1111.", "card", "4111 1111 1111 1111"), ("at 10.0.0.255 or 10.0.0.256", "ip", "10.0.0.255")])
def test_identifiers_are_found_in_the_source(text, kind, found):
    assert [(k, text[a:b]) for k, a, b, _ in personal_data.find_spans(text)] == [(kind, found)]


@pytest.mark.parametrize(("text", "redacted"), [
    # made-up identifiers
    ("ask jоhn.smith@mail.com now", "ask [EMAIL] now"), ("ask jane@mail.example [dot] org now", "ask [EMAIL] now"),
    ("host one zero dot zero dot zero dot one is up", "host [IP] is up"), ("host 10 dot 0 dot zero dot one is up", "host [IP] is up"),
    ("ring +49 one seven one 2345678 now", "ring [PHONE] now"), ("ring plus 49 171 234 five 678 now", "ring [PHONE] now"),
    ("one, two@mail.com and one 10.0.0.1", "one, [EMAIL] and one [IP]")])
def test_partly_disguised_identifiers_go_whole(text, redacted):
    assert personal_data.redact(text, personal_data.find_spans(text)) == redacted


def test_texts_without_identifiers_stay(docs):
    assert personal_data.find_spans(None) == [] == personal_data.find_spans("meet at the red dot on one or two maps")
    assert docs.where(~personal_data.redacted("text").eqNullSafe(docs["text"])).count() == 0


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(3000, 8)).astype(np.float32)
    x[100:900] = x[100]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [1.0])]
    vectors = spark.createDataFrame([*data, (2999, [-9.0] * 8), (2998, None)], "vec_id long, embedding array<float>")
    x[2999] = -9  # of rows that repeat an id, the smallest vector counts
    got = nearest.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).toPandas().groupby("query_id")["vec_id"].agg(list)
    assert len(got) == 150
    hits = 0
    for q, ids in got.items():
        scores = x.astype(float) @ x[q].astype(float)
        hits += len(set(ids) & set([i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]))
    assert hits >= 0.9 * 20 * len(got)
    assert nearest.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_lists_within_reach_hold_the_neighbours_and_others_are_skipped():
    draw = np.random.default_rng(9)  # made-up vectors in 400 loose clusters
    x = (draw.normal(size=(400, 24))[draw.integers(0, 400, 60_000)] + draw.normal(size=(60_000, 24)) * 0.3).astype(np.float32)
    longest = float(np.linalg.norm(x, axis=1).max())
    index = nearest.ListIndex.fit(x[:nearest.SAMPLE_VECTORS], longest, 1 + len(x) // nearest.LIST_VECTORS)
    reach = index.reaching_ratio(x[:nearest.SAMPLE_VECTORS].astype(float), 20)
    lifted = nearest.lift(x, longest)
    row, lists, place = index.lists(lifted[:60], reach)
    reached = set(zip(row.tolist(), lists.tolist(), strict=True))
    assert len(index.centroids) > 300 and len(reached) < 0.3 * 60 * len(index.centroids)
    own = np.concatenate([np.argmin(nearest.distances(lifted[i:i + 2000], index.centroids), axis=1) for i in range(0, 60_000, 2000)])
    best = np.argsort(-(x[:60].astype(float) @ x.T), axis=1)[:, :20]
    assert np.mean([(i, own[j]) in reached for i in range(60) for j in best[i]]) >= 0.9
    assert all(np.array_equal(np.sort(place[row == i]), np.arange((row == i).sum())) for i in range(60))
    # no number caps the lists within the ratio
    row, lists, _ = index.lists(lifted[:40], 1.6)
    far = np.sqrt(nearest.distances(lifted[:40], index.centroids))
    assert set(zip(row.tolist(), lists.tolist(), strict=True)) == set(
        map(tuple, np.argwhere(far <= 1.6 * np.maximum(far.min(1, keepdims=True), index.usual)).tolist()))


def test_main_text_of_pages(spark):
    page = lambda i: (f"<html><title>t</title><div class='menu'>Home</div><div id=body><h2>Head {i}</h2><p>A &amp; <b>b</b>\n {i}<p>more {i}</div>"
                      "<div class=comments><p>nice</div><form>send</form></html>")
    pages = spark.createDataFrame([(i, f"http://www.h.org/{i}", page(i)) for i in range(5)] + [(9, None, None), (10, "::", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.with_main_text(pages).collect()}
    assert got == {i: f"Head {i}\n\nA & b {i}\n\nmore {i}" for i in range(5)} | {9: "", 10: ""}
    wrapper = page_text.align(page_text.signature(page_text.blocks("<main><p>a</p><p>b</p></main>")),
                              page_text.signature(page_text.blocks("<nav>x</nav><main><p>c</p></main>")))
    assert [(t, optional) for t, optional, *_ in wrapper] == [("!nav", True), ("main/p+", False)]


@pytest.mark.parametrize("around", [
    "<body class='has-sidebar'>{}</body>", "<body class=comments-open><article class='post has-header'>{}</article></body>",
    "<body><form id=f><main>{}</main></form></body>", "<body><form id=f>{}</form></body>",
    "<body><p>Skip to text</p><div class='page has-sidebar'>{}</div></body>",
    "<body><p>Skip to text</p><article>{}</article></body>"])
def test_only_changing_text_is_main_text(spark, around):
    # made-up pages of one host, with a notice that no name gives away
    page = lambda i: around.format(f"<h1>Head {i}</h1><p class=hint>We moved.</p><p>Text {i}</p><div class=comments><p>nice {i}</p></div>")
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", page(i)) for i in range(6)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.with_main_text(pages).collect()} == {i: f"Head {i}\n\nText {i}" for i in range(6)}
    assert "Text 1" in page_text.main_text(page(1).replace("Text 1", "Text 1 " * 40), None)  # a host of one page


def test_fixed_headings_and_quotations_within_the_text_stay(spark):
    # made-up pages: two headings and a saying are the same on all of them, as are a notice and the heading above it
    page = lambda i: (f"<body><h2>The Daily</h2><article><h1>Head {i}</h1><p class=hint>We moved.</p><h2>Summary</h2><p>Text {i}</p><blockquote><p>Well begun is "
                      f"half done.</p></blockquote><p>More {i}</p><h3>Join us</h3><p class=office>Write to the office.</p><h3>Replies</h3><div class=comments>"
                      f"<p>nice {i}</p></div></article></body>")
    pages = spark.createDataFrame([(i, f"http://h.org/{i}", page(i)) for i in range(6)], "page_id long, url string, html string")
    assert {r.page_id: r.text.split("\n\n") for r in page_text.with_main_text(pages).collect()} == {
        i: [f"Head {i}", "Summary", f"Text {i}", "Well begun is half done.", f"More {i}"] for i in range(6)}


def test_segmentations_are_distinct_and_decode():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        table = segmentation.PieceTable(f.read())
    for text in ("", " two  blanks\n", "hello world é漢🙂"):
        got = segmentation.sample_segmentations(text, 4, table, random.Random(1))
        assert len({tuple(ids) for ids, _, _ in got}) == len(got) and all(segmentation.decode(ids, table) == text for ids, _, _ in got)
    usual = tuple(table.model.encode("hello world"))  # the model's own segmentation is one of the lattice's
    assert usual in {tuple(ids) for ids, _, _ in segmentation.sample_segmentations("hello world", 3000, table, random.Random(3))}
    draw, total = random.Random(2), 0.0
    for _ in range(4000):  # chance over inclusion, summed over a sample, has the mean one
        total += sum(math.exp(p) / q for _, p, q in segmentation.sample_segmentations("the", 2, table, draw))
    assert total / 4000 == pytest.approx(1, abs=0.05)


def test_toxic_words_raise_the_score(spark, empty):
    import pandas as pd
    draw = random.Random(6)
    prose = lambda: [draw.choice(("river", "garden", "window", "paper", "market", "yellow")) + draw.choice("abcdefg") for _ in range(60)]
    rude = lambda: " ".join([*prose(), "grumblefoot", *prose(), "snarkwaddle"])  # made-up insults
    sample = pd.DataFrame([(rude() if i % 3 == 0 else " ".join(prose()), int(i % 3 == 0), i % 4 == 0) for i in range(300)],
                          columns=["text", "toxic", "calibrate"])
    model = toxicity.fit(spark.createDataFrame(sample))
    late = " ".join(w for _ in range(60) for w in prose())  # what tells the classes apart comes after 25,000 characters
    long_ones = pd.DataFrame([(f"{late} {'mufflebrain' if i % 2 else ''}", i % 2, i % 4 > 1) for i in range(200)], columns=sample.columns)
    assert b"mufflebrain" in toxicity.fit(spark.createDataFrame(long_ones)).toxic
    rows = spark.createDataFrame([(1, rude()), (2, " ".join(prose())), (3, None), (None, "")], "doc_id long, text string")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(rows, model).collect()}
    assert got[1] > 0.5 > max(got[2], got[3], got[None])
    assert toxicity.toxicity_scores(empty, model).count() == 0
