"""Nearest neighbours by largest inner product, through balanced posting lists.

A balanced tree of splits over a sample of the vectors gives the centroids of the lists. Every vector joins the list of
its nearest centroid, and those of centroids nearly as close, so that vectors at a boundary are found from either side.
There are so few centroids that a vector is compared with all of them at once. A query reads all lists whose centroid is within a fixed ratio of its nearest one, however many they are.

Inner products become distances by one more component, which brings all vectors to the same length. Equal vectors are
indexed once, with as many of their smallest ids as a result can name; that loses nothing and keeps copies apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outletlens.llm.common import stage

SAMPLE_VECTORS = 20_000  # for the centroids only; every vector is indexed
MAX_LISTS = 4096
LIST_VECTORS = 200
GROUP_VECTORS = 20_000   # vectors compared in one task; longer lists are dealt out
ROWS_AT_ONCE, QUERIES_AT_ONCE, ROWS_OUT = 512, 64, 16_384  # bound the memory of a task, not the result
STORE_RATIO, STORE_LISTS = 1.1, 4
FOUND_SHARE, TRIED_VECTORS = 0.97, 500  # of the neighbours of so many sampled vectors, this share must be within reach
FIRST_LISTS = 4


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(-1)[..., None] + (b * b).sum(-1) - 2 * (a @ np.swapaxes(b, -1, -2)), 0)


@dataclass(frozen=True)
class ListIndex:
    """Centroids of the lists; at most MAX_LISTS, so they can be sent to every task."""

    longest: float         # length that all vectors are brought to
    centroids: np.ndarray
    usual: float           # distance of a vector to its nearest centroid; a vector in a dense spot has neighbours beyond it

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, lists: int) -> ListIndex:
        sample = lift(sample, longest)
        parts = [np.arange(len(sample))]
        while len(parts) < lists and max(map(len, parts)) > 1:
            largest = parts.pop(int(np.argmax([len(p) for p in parts])))
            centred = sample[largest] - sample[largest].mean(0)
            axis = centred[np.argmax((centred ** 2).sum(1))]
            for _ in range(5):  # towards the direction in which the part is widest
                axis = centred.T @ (centred @ axis)
                axis /= np.linalg.norm(axis) or 1
            order, half = np.argsort(centred @ axis, kind="stable"), len(largest) // 2
            parts += [largest[order[:half]], largest[order[half:]]]
        centroids = np.array([sample[p].mean(0) for p in parts])
        usual = np.median(np.sqrt(distances(sample[:TRIED_VECTORS], centroids).min(1)))
        return cls(longest, centroids.astype(np.float32), float(usual))

    def lists(self, vectors: np.ndarray, ratio: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, list, place) of every vector with the lists within `ratio` of its nearest centroid: all, or the `most` nearest.

        `place` counts a vector's lists from 0, the nearest first. A vector nearer to its centroid than `usual` is taken
        to be at that distance.
        """
        far = np.sqrt(distances(vectors, self.centroids))
        ids = np.argsort(far, axis=1, kind="stable")[:, :most]
        far = np.take_along_axis(far, ids, 1)
        row, place = np.nonzero(far <= ratio * np.maximum(far[:, :1], self.usual))
        return row, ids[row, place], place

    def reaching_ratio(self, sample: np.ndarray, k: int) -> float:
        """The smallest ratio at which sampled vectors reach FOUND_SHARE of their k nearest in the sample.

        All vectors lie closer together than a sample of them, so their neighbours are within reach more often.
        """
        lifted, needed = lift(sample, self.longest), []
        own = np.concatenate([np.argmin(distances(lifted[i:i + 2048], self.centroids), axis=1) for i in range(0, len(lifted), 2048)])
        for at in range(0, len(sample), max(1, len(sample) // TRIED_VECTORS)):
            scores = sample @ sample[at]
            scores[at] = -np.inf
            near = np.argpartition(-scores, k)[:k] if len(sample) > k + 1 else np.flatnonzero(np.isfinite(scores))
            far = np.sqrt(distances(lifted[at:at + 1], self.centroids)[0])
            needed += (far[own[near]] / max(far.min(), self.usual, 1e-9)).tolist()
        return float(np.quantile(needed, FOUND_SHARE)) * (1 + 1e-6) if needed else 1.0


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component that brings every vector to the length `longest`."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors.astype(float) ** 2).sum(1), 0))
    return np.hstack([vectors, rest[:, None]]).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of vectors that are whole, finite and not zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~bad & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found of each query, itself left out, ties to the smaller id.

    `queries` are rows of `vectors`. Vectors that are null, zero, not finite or of another length than the most take no
    part. Of rows that repeat an id, the one with the smallest vector counts.
    """
    good = usable(vectors)
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 0
    good = good.where(F.size("embedding") == length).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = stage(good.withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
                     .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                     .withColumn("vector", F.element_at("ids", 1)), "distinct_vectors")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    n, longest = distinct.agg(F.count(F.lit(1)), F.max(norm)).first()
    sample = distinct.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    sample = np.stack(sample["embedding"]) if n else np.zeros((1, max(length, 1)))
    index = ListIndex.fit(sample, longest or 1.0, min(MAX_LISTS, 1 + n // LIST_VECTORS))
    reach = index.reaching_ratio(sample.astype(float), k) if n else 1.0
    index = distinct.sparkSession.sparkContext.broadcast(index)

    def listed(ratio: float, most: int | None, own: str):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for whole in batches:
                for start in range(0, len(whole), ROWS_AT_ONCE):
                    batch = whole[start:start + ROWS_AT_ONCE]
                    lifted = lift(np.stack(batch["embedding"]), index.value.longest)
                    row, lists, place = index.value.lists(lifted, ratio, most)
                    for at in range(0, len(row), ROWS_OUT):
                        part = row[at:at + ROWS_OUT]
                        yield pd.DataFrame({"list": lists[at:at + ROWS_OUT], "place": place[at:at + ROWS_OUT], own: batch[own].to_numpy()[part],
                                            "embedding": batch["embedding"].to_numpy()[part]})
        return run

    asked = good.join(queries.select("vec_id").distinct(), "vec_id").select(F.col("vec_id").alias("query_id"), "embedding")
    asked = stage(asked.join(distinct.select("embedding", "vector"), "embedding").select("query_id", "vector"), "queries")
    probing = distinct.join(asked.select("vector").distinct(), "vector", "left_semi").select(
        F.col("vector").alias("query"), "embedding")
    stored = stage(distinct.select("vector", "embedding").mapInPandas(
        listed(STORE_RATIO, STORE_LISTS, "vector"), "list int, place int, vector long, embedding array<float>").drop("place"), "posting_lists")
    sizes = [(r["list"], 1 + r["count"] // GROUP_VECTORS) for r in stored.groupBy("list").count().collect()]  # <= MAX_LISTS
    groups = lambda: F.broadcast(distinct.sparkSession.createDataFrame(sizes, "list int, groups int"))
    stored = stored.join(groups(), "list").withColumn("group", F.pmod(F.xxhash64("vector"), F.col("groups")).cast("int"))
    probing = stage(probing.mapInPandas(listed(reach, None, "query"), "list int, place int, query long, embedding array<float>")
                    .join(groups(), "list").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))), "probed_lists")

    def compare(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(candidates) and len(wanted):
            candidates = candidates.sort_values("vector")
            names, base = candidates["vector"].to_numpy(), np.stack(candidates["embedding"]).astype(float)
            for start in range(0, len(wanted), QUERIES_AT_ONCE):
                part = wanted[start:start + QUERIES_AT_ONCE]
                scores = np.einsum("qd,vd->qv", np.stack(part["embedding"]).astype(float), base)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
                found = pd.DataFrame({"query": np.repeat(part["query"].to_numpy(), best.shape[1]), "vector": names[best].ravel(),
                                      "score": np.take_along_axis(scores, best, 1).ravel()})
                out.append(found[found["score"] >= np.repeat(part["least"].to_numpy(), best.shape[1])])
        return pd.concat(out) if out else pd.DataFrame({"query": [], "vector": [], "score": []})

    def search(probing: DataFrame) -> DataFrame:
        found = stored.groupBy("list", "group").cogroup(probing.groupBy("list", "group")).applyInPandas(
            compare, "query long, vector long, score double")
        return found.groupBy("query", "vector").agg(F.max("score").alias("score"))

    first = stage(search(probing.where(F.col("place") < FIRST_LISTS).withColumn("least", F.lit(float("-inf")))), "first_found")
    ranked = first.withColumn("at", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"))))
    least = ranked.where(F.col("at") == k + 1).select("query", F.col("score").alias("least"))
    rest = probing.where(F.col("place") >= FIRST_LISTS).join(least, "query", "left").fillna(float("-inf"), ["least"])
    found = first.unionByName(search(rest)).groupBy("query", "vector").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vector")
    found = found.withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1)
    ids = found.join(distinct.select("vector", "ids"), "vector").select("query", "score", F.explode("ids").alias("vec_id"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ids = ids.withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= k + 1)
    answers = ids.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("at", "vec_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (asked.join(answers, F.col("vector") == F.col("query")).select("query_id", F.posexplode(others).alias("pos", "x"))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "x.vec_id", "x.score"))
