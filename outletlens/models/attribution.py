"""Exact interventional Shapley attribution of the champion model's prediction for chosen rows.

The game of a row x is v(S) = mean over all background rows b of f(x on S, b elsewhere), one player per source feature.
f is a weighted sum of trees and a tree the sum of its leaves, so phi is the sum of the values of one-leaf games. A row
matters to a leaf only through which conditions on the way there it meets, one per feature. A mixed row reaches the leaf
if S holds the features whose condition b fails (u of them) and none whose condition x fails (v of them). In this game
each of the u features earns (u - 1)! v! / (u + v)! of the leaf's value, and each of the v loses u! (v - 1)! / (u + v)!.

Background rows are counted once per leaf and pattern of failed conditions, so the work is rows x leaves, whatever the
size of the background. Rows walk down a tree together: each node adds what they fail there, so a leaf costs a few passes
over the rows, however deep it lies. Rows that meet the same conditions of a branch are one row from there on.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from math import ceil, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outletlens.models.training import ModelBundle

ROWS_AT_ONCE = 32768  # most rows of a task; they walk down the trees together
FEWEST_ROWS = 1024  # with fewer rows to each, more tasks would only walk the same trees again
BRANCH_CONDITIONS = 20  # rows are told apart by so many conditions at most, each a bit of a key
TABLE_BITS = 12  # patterns of so many conditions are told apart by a table, longer ones by sorting


def _filled_array(bundle: ModelBundle, df: DataFrame) -> DataFrame:
    vals = [F.coalesce(F.col(c).cast("double"), F.lit(bundle.fill.get(c) if bundle.fill.get(c) is not None else 0.0))
            for c in bundle.features]
    return df.select("*", F.array(*vals).alias("_arr"))


def walk(nodes: dict, columns: np.ndarray, begin: tuple, ends: Collection[int]) -> Iterator[tuple[int, tuple, np.ndarray]]:
    """(node, features on the way, conditions that each row fails, as bits) of every node in `ends`, always in the same order.

    `nodes` by id: (prediction, left child, right child, feature, threshold); leaves have no children. `columns` has the
    rows' values by feature. All conditions on one feature count as one. `begin` is a node in the form of the results.
    """
    todo = [begin]
    while todo:
        at, way, failed = todo.pop()
        if at in ends:
            yield at, way, failed
            continue
        _, left, right, feature, threshold = nodes[at]
        way = way if feature in way else (*way, feature)
        goes_left, bit = columns[feature] <= threshold, way.index(feature)
        todo.append((left, way, failed | (~goes_left).astype(np.int64) << bit))
        todo.append((right, way, failed | goes_left.astype(np.int64) << bit))


def top(columns: np.ndarray) -> tuple[int, tuple, np.ndarray]:
    """Where all rows begin their walk."""
    return 0, (), np.zeros(columns.shape[1], np.int64)


def branches(nodes: dict) -> tuple[set[int], dict[int, set]]:
    """The leaves, and the conditions (feature, threshold) in each of the largest branches that have few enough of them."""
    below, order = {}, [0]
    for at in order:  # parents come before their children
        order += nodes[at][1:3] if nodes[at][1] >= 0 else ()
    for at in reversed(order):
        _, left, right, *condition = nodes[at]
        below[at] = {tuple(condition)} | below[left] | below[right] if left >= 0 else set()
    small = {at for at in order if len(below[at]) <= BRANCH_CONDITIONS}
    inside = {child for at in small for child in nodes[at][1:3]}
    return {at for at in order if nodes[at][1] < 0}, {at: below[at] for at in small - inside}


def shares(width: int) -> tuple[np.ndarray, np.ndarray]:
    """What each of u features earns and each of v loses, by [v, u]."""
    gain, loss = np.zeros((width + 1, width + 1)), np.zeros((width + 1, width + 1))
    for u in range(width + 1):
        for v in range(width + 1 - u):
            if u:
                gain[v, u] = factorial(u - 1) * factorial(v) / factorial(u + v)
            if v:
                loss[v, u] = factorial(u) * factorial(v - 1) / factorial(u + v)
    return gain, loss


def counted(nodes: dict, background: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By leaf, the patterns of failed conditions in the background, and the share of rows with each."""
    found = {}
    for at, _, failed in walk(nodes, background.T, top(background.T), branches(nodes)[0]):
        patterns, counts = np.unique(failed, return_counts=True)
        found[at] = patterns, counts / len(background)
    return found


def told_apart(patterns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct patterns of `width` bits, and the place of each row's pattern among them."""
    if width > TABLE_BITS:
        return np.unique(patterns, return_inverse=True)
    place = np.zeros(1 << width, np.int64)
    place[patterns] = 1
    distinct = np.flatnonzero(place)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[patterns]


def shapley_values(trees: list[tuple[dict, float, dict]], rows: np.ndarray) -> np.ndarray:
    """phi of every row and feature, from the trees with their weights and background counts."""
    columns = np.ascontiguousarray(rows.T)
    phi, known = np.zeros(columns.shape), {}
    for nodes, weight, background in trees:
        ends, starts = branches(nodes)
        for start, way, failed in walk(nodes, columns, top(columns), starts):
            key = failed
            for feature, threshold in starts[start]:
                key = key << 1 | (columns[feature] <= threshold)
            _, first, alike = np.unique(key, return_index=True, return_inverse=True)
            earned = branch_values(nodes, walk(nodes, columns[:, first], (start, way, failed[first]), ends), background, known)
            for feature, values in earned.items():
                phi[feature] += (weight * values)[alike]
    return phi.T


def branch_values(nodes: dict, reached: Iterator[tuple[int, tuple, np.ndarray]], background: dict, known: dict) -> dict[int, np.ndarray]:
    """By feature, what the rows earn at the leaves of a branch; `known` keeps the shares by number of conditions."""
    phi = {}
    for at, features, failed in reached:
        (theirs, share), width = background[at], len(features)
        gain, loss = known.get(width) or known.setdefault(width, shares(width))
        mine, which = told_apart(failed, width)
        own, v = mine[:, None] >> np.arange(width) & 1, np.bitwise_count(mine)
        u, bits = np.bitwise_count(theirs), theirs[:, None] >> np.arange(width) & 1
        apart = np.where(mine[:, None] & theirs, 0.0, share)  # no mixed row passes what both fail
        part = (gain[:, u][v] * apart) @ bits.astype(float) - np.einsum("ij,ij->i", loss[:, u][v], apart)[:, None] * own
        part *= nodes[at][0]
        for i in np.flatnonzero(part.any(0)):
            phi[features[i]] = phi.get(features[i], 0) + part[:, i][which]
    return phi


def model_trees(spark: SparkSession, bundle: ModelBundle, background: np.ndarray) -> list[tuple[dict, float, dict]]:
    """The trees of the champion as stored with the bundle, with their weights and background counts."""
    model = bundle.models[bundle.champion]
    weights = np.array(model.treeWeights)
    if bundle.champion == "random_forest":  # a forest takes the mean of its trees
        weights = weights / weights.sum()
    stored = spark.read.parquet(f"{bundle.root}/{bundle.champion}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas()
    trees = []
    for tree, found in stored.groupby("treeID"):
        columns = (found[c].tolist() for c in ("prediction", "leftChild", "rightChild", "featureIndex", "threshold"))
        nodes = dict(zip(found["id"].tolist(), zip(*columns, strict=True), strict=True))
        trees.append((nodes, weights[tree], counted(nodes, background)))
    return trees


def factor_attribution(bundle: ModelBundle, rows: DataFrame, background: DataFrame) -> DataFrame:
    """(outlet_id, stat_date, feature, phi) for every row of ``rows`` and every feature."""
    sample = np.array([r[0] for r in _filled_array(bundle, background).select("_arr").collect()])  # a bounded sample
    trees = rows.sparkSession.sparkContext.broadcast(model_trees(rows.sparkSession, bundle, sample))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [batch for batch in batches if len(batch)]  # no more than ROWS_AT_ONCE rows
        if found:
            phi = shapley_values(trees.value, np.concatenate([np.stack(batch["_arr"]) for batch in found]))
            yield pd.concat(found, ignore_index=True)[["outlet_id", "stat_date"]].assign(phi=list(phi))

    # The rows are few bytes but much work: dealt out by their number, not by their size, they keep all cores busy.
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, ceil(count / ROWS_AT_ONCE), min(cores, ceil(count / FEWEST_ROWS)))
    found = _filled_array(bundle, rows).select("outlet_id", "stat_date", "_arr").repartition(tasks).mapInPandas(
        run, "outlet_id long, stat_date date, phi array<double>")
    names = F.array(*map(F.lit, bundle.features))
    return found.select("outlet_id", "stat_date", F.posexplode("phi").alias("j", "phi")).select(
        "outlet_id", "stat_date", F.get(names, F.col("j")).alias("feature"), "phi")
