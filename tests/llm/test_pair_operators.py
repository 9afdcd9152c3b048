"""Operators on pairs against plain versions that compare everything, on small made-up rows with odd cases among them."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from outletlens.llm import hard_negatives, sketch_duplicates, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups_of(ids, links):
    """Smallest id reachable from each id."""
    name = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: three families of near copies of very different sizes, a common phrase, short and empty texts."""
    draw, words = random.Random(5), [f"w{i}" for i in range(900)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    texts, phrase = [], prose(12)
    for size, members in ((400, 40), (90, 12), (25, 9)):
        base = prose(size)
        for _ in range(members):
            changed = list(base)
            for _ in range(draw.randint(0, size // 14)):
                changed[draw.randrange(size)] = draw.choice(words)
            texts.append(" ".join(changed))
    texts += [" ".join(prose(60) + phrase + prose(draw.randint(1, 60))) for _ in range(25)]
    texts += ["", None, " \t ", "one", "One", "one two", "ONE two", "one two one two", "two one", "É é", "é é", " ".join(prose(30_000))]
    return [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[0], "x", 1), (None, "nobody's own words", None, 1), (3, texts[3], "x", 1)]


@pytest.mark.parametrize("short", [32, 3])
def test_groups_of_near_copies_match_a_comparison_of_all_pairs(spark, copies, monkeypatch, short):
    monkeypatch.setattr(sketch_duplicates, "SHORT_LIST", short)
    monkeypatch.setattr(sketch_duplicates, "BLOCK_NODES", 15)
    sets = {}
    for i, text, *_ in copies:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else set(words)
    named = {i: s for i, s in sets.items() if i is not None}
    links = [(a, b) for a in named for b in named if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = groups_of(named, links)
    assert len(set(expected.values())) < len(expected) - 40
    docs = spark.createDataFrame(copies, "doc_id long, text string, sketch string, node int").repartition(3)
    got = sketch_duplicates.sketch_duplicate_groups(docs).collect()
    assert len(got) == len(copies)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(sets[i]), expected[i]) for i in named}
    assert sorted((r.n_shingles, r.component_id) for r in got if r.doc_id is None) == sorted(
        [(len(sets[0]), expected[0]), (2, None)], key=lambda x: x[0])
    assert sketch_duplicates.sketch_duplicate_groups(docs.limit(0)).count() == 0


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_position_index_finds_all_words_one_letter_apart():
    draw = random.Random(2)
    words = sorted({"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(700)})
    index = spelling.PositionIndex(words)
    for word in [*words[::3], "a", "zzzz", "abababab"]:
        assert sorted(index.near(word)) == [w for w in words if one_letter_apart(word, w)], word


def test_spelling_groups_match_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_WORDS", 20)  # several slices for the commonest ends
    draw = random.Random(4)
    words = ["".join(draw.choice("abÉ") for _ in range(draw.randint(3, 8))) for _ in range(250)]
    texts = [" ".join(words[int(250 * draw.random() ** 4)] for _ in range(60)) for _ in range(250)]
    texts += [None, "", "123 _", "Ünïque-words,don't", "aaaaa" * 5000, "×÷×÷× " * 5]
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_letter_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert any(form.get(x) for x in form.values())
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, word int").repartition(3)
    got = spelling.spelling_groups(docs)
    assert {tuple(r) for r in got.select("word", "n", "n_near", "form", "form_n", "root").collect()} == {
        (w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}
    assert spelling.spelling_groups(docs.limit(0)).count() == 0


def plain_hard_negatives(rows, anchors):
    whole = {i: np.floor(np.array(v, float) * 256).astype(int) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    for a in anchors:
        score = {i: int(whole[i] @ whole[a]) for i in whole if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if label[i] == label[a]][:5]:
            fit = [i for i in ranked if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            yield from ((a, p, r, i, score[p], score[i]) for r, i in enumerate(fit[:3], 1))


def test_hard_negatives_match_a_comparison_of_all_vectors(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 150)  # several blocks and trees
    monkeypatch.setattr(hard_negatives, "TREE_ANCHORS", 12)
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(9, 8))
    vectors = (centres[draw.integers(0, 9, 700)] + draw.normal(size=(700, 8)) * 0.15).astype(np.float32)
    vectors[300:330] = vectors[300]  # copies, so that scores tie
    vectors[5] = 0
    rows = [(i, v.tolist(), int(x)) for i, (v, x) in enumerate(zip(vectors, draw.integers(0, 3, 700) ** 2 // 2, strict=True))]
    odd = [(701, None, 1), (702, [1.0, None] * 4, 1), (703, [float("nan")] * 8, 1), (704, [float("inf")] * 8, 2), (705, [1.0] * 8, None),
           (706, [], 1), (707, [1.0], 1), (None, [1.0] * 8, 1), (708, [1e30] * 8, 1), rows[0]]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "vec_id long, embedding array<float>, label int, vector double").repartition(4)
    got = hard_negatives.hard_negatives(table, table.where("vec_id % 7 = 0"))
    expected = sorted(plain_hard_negatives(rows, range(0, 700, 7)))
    assert len(expected) > 500
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0


def test_bounds_along_the_tree_spare_far_candidates():
    import pandas as pd

    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 16)) * 100
    vectors = np.floor(centres[np.arange(600) % 6] + draw.normal(size=(600, 16)) * 2)
    order, parent, edge = hard_negatives.spanning_tree(vectors[:60])
    assert sorted(order) == list(range(60)) and all(p < i for i, p in enumerate(parent))
    assert np.allclose(edge[1:], np.linalg.norm(vectors[order[1:]] - vectors[order[parent[1:]]], axis=1))
    scored = []

    class Counting(hard_negatives.Candidates):
        def score(self, at, anchor, rows):
            scored.append(len(rows))
            super().score(at, anchor, rows)

    tree = pd.DataFrame({"vec_id": order, "label": 0, "vector": list(vectors[order]), "at": range(60), "parent": parent, "edge": edge})
    block = pd.DataFrame({"vec_id": range(600), "label": np.arange(600) % 2, "vector": list(vectors)})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hard_negatives, "Candidates", Counting)
        hard_negatives.best_positives(tree, block)
    assert sum(scored) < 0.5 * 60 * 300  # half of the rows have the label


def test_near_copies_are_found_without_a_table_that_passes_through_the_driver(spark, monkeypatch):
    from outletlens.llm import common, components, near_duplicates
    plans = []

    def staged(df, job):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return common.stage(df, job)

    monkeypatch.setattr(components, "stage", staged)
    monkeypatch.setattr(near_duplicates, "stage", staged)
    # made-up texts; tables so small are broadcast unless a hint says otherwise
    docs = spark.createDataFrame([(i, f"one two three four five six {i // 2}") for i in range(8)], "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(docs)
    plans.append(groups._jdf.queryExecution().executedPlan().toString())
    assert groups.count() == 8 and len(plans) > 4 and not [plan for plan in plans if "BroadcastHashJoin" in plan]
