"""Shards of nearly equal size from groups of rows that must stay together, by best-fit-decreasing bin packing.

Groups, largest first, each enter the shard with the least room that still holds them; a balanced tree keeps the
shards by their room. Groups of one size are interchangeable, so the packing needs only a histogram of group sizes:
it is planned once for (size, how many groups), and Spark then deals the groups of each size out by their rank.
Sizes keep their leading 12 bits and are rounded up beyond, so the histogram stays below 2,048 rows for each doubling
of size, whatever the number of groups; the rounding costs a shard at most 1 part in 2,048.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.llm.common import running_total, stage

EXACT_BITS = 12
ROWS_PER_BLOCK = 200_000


class RoomTree:
    """A treap of (room, shard): a search tree by key and a heap by random priority, so balanced on average."""

    def __init__(self) -> None:
        self.root, self._random = None, random.Random(0)

    def insert(self, key: tuple[int, int]) -> None:
        left, right = self._split(self.root, key)
        self.root = self._merge(self._merge(left, [key, self._random.random(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the entry with the least room of at least `size`."""
        left, right = self._split(self.root, (size, -1))
        if right is None:
            self.root = left
            return None
        node = right
        while node[2]:
            node = node[2]
        _, rest = self._split(right, (node[0][0], node[0][1] + 1))
        self.root = self._merge(left, rest)
        return node[0]

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            left, right = self._split(node[3], key)
            return [node[0], node[1], node[2], left], right
        left, right = self._split(node[2], key)
        return left, [node[0], node[1], right, node[3]]

    def _merge(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return [a[0], a[1], a[2], self._merge(a[3], b)]
        return [b[0], b[1], self._merge(a, b[2]), b[3]]


def best_fit(sizes: list[tuple[int, int]], capacity: int, limit: int | None = None) -> list[tuple] | None:
    """Place `count` groups of each `size` (largest first): rows (size, first rank, end rank, shard).

    Opens as many shards as needed; None if that takes more than `limit`. A group above the capacity gets a shard.
    """
    tree, opened, plan = RoomTree(), 0, []
    for size, count in sizes:
        rank = 0
        while rank < count:
            room, shard = tree.take_tightest(size) or (max(capacity, size), opened)
            if shard == opened:
                opened += 1
                if limit is not None and opened > limit:
                    return None
            fits = min(count - rank, room // size)
            plan.append((size, rank, rank + fits, shard))
            tree.insert((room - fits * size, shard))
            rank += fits
    return plan


def near_equal(sizes: list[tuple[int, int]], shards: int) -> list[tuple]:
    """Placement into `shards` shards: the capacity grows from an equal share until best fit needs no more.

    A group larger than an equal share of what is left fills a shard alone; the others share the remaining shards.
    """
    plan, sizes, used = [], sorted(sizes, reverse=True), 0
    total = sum(s * n for s, n in sizes)
    while sizes and shards - used > 1 and sizes[0][0] * (shards - used) >= total:
        (size, count), at = sizes[0], next((end for s, _, end, _ in reversed(plan) if s == sizes[0][0]), 0)
        plan.append((size, at, at + 1, used))
        total, used = total - size, used + 1
        sizes = ([(size, count - 1)] if count > 1 else []) + sizes[1:]
    first_rank = {size: end for size, _, end, _ in plan}
    share = -(-total // (shards - used)) if total else 1
    slack = 0
    while (rest := best_fit(sizes, share + slack, shards - used)) is None:
        slack = max(1, share // 10_000, 2 * slack)  # ends: best fit succeeds once the slack is the largest size
    return plan + [(s, a + first_rank.get(s, 0), b + first_rank.get(s, 0), shard + used) for s, a, b, shard in rest]


def size_class(size: Column) -> Column:
    """The size with its leading bits kept, rounded up."""
    step = F.call_function("shiftleft", F.lit(1).cast("long"), F.greatest(F.lit(0), F.length(F.bin(size)) - EXACT_BITS))
    return (F.ceil(size / step) * step).cast("long")


def assign_shards(rows: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Add `shard` and `slot` (gapless from 0 in each shard) to rows (doc_id, size, group, ...).

    Give either `shards`, for that many of nearly equal size, or `capacity`, for as few as best fit needs. Rows of
    equal `group` share a shard. `size` is positive; `group` is not null. An empty table gives an empty result.
    """
    rows = stage(rows, "shard_rows")
    groups = stage(rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("members"))
                   .withColumn("size_class", size_class(F.col("bytes"))), "shard_groups")
    histogram = groups.groupBy("size_class").agg(F.count(F.lit(1)).alias("n"), F.sum("members").alias("m")).collect()
    blocks = 1 + sum(r["m"] for r in histogram) // ROWS_PER_BLOCK
    sizes = sorted(((r["size_class"], r["n"]) for r in histogram), reverse=True)
    plan = near_equal(sizes, shards) if shards else best_fit(sizes, capacity)
    plan = rows.sparkSession.createDataFrame(plan, "size_class long, first long, until long, shard int")
    placed = (running_total(groups, ["size_class"], ["group"], F.lit(1), "rank", blocks)
              .join(F.broadcast(plan), "size_class").where("first <= rank and rank < until").select("group", "shard"))
    return running_total(rows.join(placed, "group"), ["shard"], ["doc_id"], F.lit(1), "slot", blocks)
