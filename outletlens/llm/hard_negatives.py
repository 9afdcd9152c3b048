"""Hard negatives for contrastive training: for an anchor and a vector of its own label, the best ones of other labels.

Scores are integer inner products. Anchors near each other form a group, and a group its minimum spanning tree. From
anchor to anchor along the tree a candidate's score can change by no more than the length of the edge times the
candidate's norm. So a score taken at one anchor bounds those at its children, and only candidates whose bounds reach into
the window that is asked for are scored there. The bounds only save work: all results are exact.

All rows are candidates, in blocks. Each group of anchors meets each block once for the positives and once for the
negatives, and sends back the few best rows of that block. A label that holds many rows is spread over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.llm.common import stage

POSITIVES, NEGATIVES = 5, 3
LOWEST, HIGHEST = 50, 95     # percent of the positive's score between which a negative is hard
STEPS = 256                  # integer steps that a component of 1 is cut into
LONGEST = 2 ** 26            # rounded vectors below this length have scores that doubles hold exactly
BLOCK_VECTORS, TREE_ANCHORS = 4096, 256
MAX_CENTRES = 4096

WHOLE = "vec_id long, label long, vector array<double>"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector): rounded vectors of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    good = good.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), rounded.alias("vector"))
    return good.where(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x) < float(LONGEST) ** 2)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, parent, edge): rows from the root on, the position of each one's parent in that order, and its distance."""
    n = len(vectors)
    order, parent, edge = np.zeros(n, int), np.full(n, -1), np.zeros(n)
    nearest, link, left = np.full(n, np.inf), np.zeros(n, int), np.ones(n, bool)
    for at in range(n):
        new = int(np.argmin(np.where(left, nearest, np.inf))) if at else 0
        order[at], left[new] = new, False
        if at:
            parent[at], edge[at] = link[new], nearest[new]
        away = np.sqrt(((vectors - vectors[new]) ** 2).sum(1))
        closer = left & (away < nearest)
        nearest[closer], link[closer] = away[closer], at
    return order, parent, edge


class Candidates:
    """A block of vectors, and bounds of their scores at each anchor of a tree visited so far."""

    def __init__(self, rows: pd.DataFrame, anchors: int) -> None:
        rows = rows.sort_values("vec_id")
        self.ids, self.labels, self.vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])
        self.norms = np.sqrt((self.vectors ** 2).sum(1))
        self.low, self.high = np.empty((anchors, len(rows))), np.empty((anchors, len(rows)))

    def visit(self, at: int, parent: int, edge: float) -> tuple[np.ndarray, np.ndarray]:
        """Bounds at a child of a visited anchor; a little wider than exact, so that rounding loses nothing."""
        if parent < 0:
            self.low[at], self.high[at] = -np.inf, np.inf
        else:
            slack = edge * self.norms * (1 + 1e-9) + 1
            self.low[at], self.high[at] = self.low[parent] - slack, self.high[parent] + slack
        return self.low[at], self.high[at]

    def score(self, at: int, anchor: np.ndarray, rows: np.ndarray) -> None:
        self.low[at, rows] = self.high[at, rows] = self.vectors[rows] @ anchor


def first_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k largest scores, the largest first, ties in order."""
    if len(scores) > k:
        enough = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return enough[np.argsort(-scores[enough], kind="stable")][:k]
    return np.argsort(-scores, kind="stable")


def grouped_anchors(anchors: DataFrame) -> DataFrame:
    """Anchors with their tree: (tree, at, parent, edge) beside each row; trees join anchors near the same centre.

    Centres are a sample of at most MAX_CENTRES anchors. A centre near very many anchors gets several trees.
    """
    count = anchors.count()
    centres = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(MAX_CENTRES, 1 + count // TREE_ANCHORS)).toPandas()
    centres = np.stack(centres["vector"]) if count else np.zeros((1, 1))

    def centred(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                away = (centres ** 2).sum(1) - 2 * np.stack(batch["vector"]) @ centres.T
                yield batch.assign(centre=np.argmin(away, axis=1))

    def planted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        order, parent, edge = spanning_tree(np.stack(rows["vector"]))
        return rows.iloc[order].assign(at=np.arange(len(rows)), parent=parent, edge=edge)

    rows = stage(anchors.mapInPandas(centred, WHOLE + ", centre int"), "anchors_by_centre")
    trees = rows.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / (2 * TREE_ANCHORS)).alias("trees"))
    rows = rows.join(F.broadcast(trees), "centre")  # a row for each centre
    rows = rows.withColumn("tree", F.col("centre") * F.lit(1 << 32) + F.pmod(F.xxhash64("vec_id"), F.col("trees")))
    return stage(rows.select("vec_id", "label", "vector", "tree").groupBy("tree").applyInPandas(
        planted, WHOLE + ", tree long, at int, parent int, edge double"), "anchor_trees")


def best_positives(tree: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """For each anchor, the POSITIVES best other rows of its label in this block."""
    out = []
    if len(tree) and len(block):
        rows = Candidates(block, len(tree))
        for anchor in tree.sort_values("at").itertuples():
            low, high = rows.visit(anchor.at, anchor.parent, anchor.edge)
            own = np.flatnonzero((rows.labels == anchor.label) & (rows.ids != anchor.vec_id))
            if anchor.parent < 0:
                rows.score(anchor.at, anchor.vector, np.arange(len(rows.ids)))
            elif len(own):
                least = np.partition(low[own], -POSITIVES)[-POSITIVES] if len(own) > POSITIVES else -np.inf
                own = own[high[own] >= least]  # the others have POSITIVES better ones for sure
                rows.score(anchor.at, anchor.vector, own)
            best = own[first_best(low[own], POSITIVES)]
            out.append(pd.DataFrame({"anchor_id": anchor.vec_id, "positive_id": rows.ids[best], "positive_score": low[best].astype(np.int64)}))
    return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []})


def best_negatives(tree: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
    """For each anchor and positive, the NEGATIVES best rows of other labels in this block within the positive's window."""
    out = []
    if len(tree) and len(block):
        rows = Candidates(block, len(tree))
        for anchor in tree.sort_values("at").itertuples():
            low, high = rows.visit(anchor.at, anchor.parent, anchor.edge)
            if anchor.parent < 0:
                rows.score(anchor.at, anchor.vector, np.arange(len(rows.ids)))
            if anchor.positives is None:
                continue
            positive = np.array([p["positive_score"] for p in anchor.positives], np.int64)
            bottom, top = -(-LOWEST * positive // 100), HIGHEST * positive // 100
            near = np.flatnonzero((rows.labels != anchor.label) & (high >= bottom.min()) & (low <= top.max()))
            if anchor.parent >= 0:
                rows.score(anchor.at, anchor.vector, near)
            scores = low[near]
            for p, least, most in zip(anchor.positives, bottom, top, strict=True):
                inside = near[(scores >= least) & (scores <= most)]
                best = inside[first_best(low[inside], NEGATIVES)]
                out.append((anchor.vec_id, p["positive_id"], p["positive_score"], rows.ids[best], low[best].astype(np.int64)))
    found = pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return found.explode(["negative_id", "negative_score"]).dropna()


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), exact for all anchors.

    `vectors` has vec_id, label and embedding; `anchors` names rows of it by vec_id. An anchor's positives are its
    POSITIVES best other rows of the same label. Each gets the NEGATIVES best rows of other labels whose score is between
    LOWEST and HIGHEST percent of its own; there are none if its score is below zero. Ties go to the smaller vec_id.

    Rows without vec_id or label take no part, nor do vectors that are null, empty, not finite, of another length than the
    most, or longer than LONGEST. Of rows that repeat a vec_id, the one with the smallest label and vector counts.
    """
    good = usable(vectors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.*")
    good = stage(good, "rounded_vectors")
    length = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    good = good.where(F.size("vector") == (length["n"] if length else 0))
    blocks = 1 + good.count() // BLOCK_VECTORS
    trees = grouped_anchors(good.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"))
    # every tree meets every block of candidates
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    meetings = trees.select(F.col("tree").alias("met")).distinct().select("met", every_block.alias("part"))
    candidates = good.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).join(meetings, "part")

    def meet(anchors: DataFrame, compare, schema: str) -> DataFrame:
        return anchors.select("*", every_block.alias("block")).groupBy("tree", "block").cogroup(
            candidates.groupBy("met", "part")).applyInPandas(compare, schema)

    def best(found: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    positives = best(meet(trees, best_positives, "anchor_id long, positive_id long, positive_score long"),
                     ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    positives = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(stage(trees.join(positives, "vec_id", "left"), "anchors_with_positives"), best_negatives,
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
