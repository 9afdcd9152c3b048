"""Near-duplicate documents by the share of word pairs they have in common, found through bottom-k sketches.

One hash function turns the distinct word pairs of a text into numbers; the smallest of them are its sketch. The
smallest numbers of two texts together are a random sample of all their pairs, so the part of that sample which both
sketches hold estimates how alike the texts are. The work is done in these steps:

* Texts with equal sets of word pairs are one node from the start.
* Inverted lists name the nodes that hold a sketch value. A node stands only in the lists of its rarest values: two
  texts alike enough share so many values that one of those must be among them. Phrases found everywhere, and texts like
  no other, therefore cost nothing.
* Every member of a list is compared with its most typical one, whose values most others hold too. That links a large
  group of copies with their common source without listing the group's pairs.
* The sketches of a pair give an estimate; pairs that can still be alike are confirmed on the whole sets.
* Members of a list that are still in different groups are compared with each other. A short list names those pairs. The
  members of longer lists come together under their typical member, in blocks, and only those outside the largest group
  are compared with all others, on the whole sets. So copies that are linked already cost nothing more.

The estimate strays from the true value by chance. Pairs are passed on down to SPREAD standard deviations below the limit,
so that fewer than one in a hundred million true links is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outletlens.llm.common import stage
from outletlens.llm.components import connected_components

SKETCH_VALUES = 64
PERCENT_ALIKE = 80
SPREAD = 6.0
SHORT_LIST = 32
BLOCK_NODES = 1000    # compared with as many others in one task
WORDS_KEPT = 1 << 20  # hashes of words that a task remembers


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_pairs(text: str | None) -> np.ndarray:
    """Sorted 63-bit hashes of the distinct pairs of neighbouring words (A-Z lower-cased, split at ASCII white space).

    A single word stands for itself; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashed = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    if len(words) > 1:
        hashed = _mixed(hashed[:-1]) + hashed[1:]
    return np.unique(_mixed(hashed) >> np.uint64(1)).view(np.int64)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_shingles, set_hash, sketch) of every row; null texts count as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [word_pairs(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "n_shingles": [len(s) for s in sets],
                                "set_hash": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "sketch": [s[:SKETCH_VALUES].copy() for s in sets]})

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        run, "doc_id long, text_hash long, n_shingles long, set_hash binary, sketch array<long>")


def least_shared(held: Column, percent: int = PERCENT_ALIKE) -> Column:
    """Values that the sketch of a text, with `held` values, has in common with any sketch of a text alike."""
    p = percent / 100
    sampled = max(1, math.floor(SKETCH_VALUES * p - SPREAD * math.sqrt(SKETCH_VALUES * p * (1 - p))))
    return F.least(F.ceil(held * percent / 100), F.lit(sampled))


def postings(nodes: DataFrame, percent: int = PERCENT_ALIKE) -> DataFrame:
    """(value, node, n_shingles, typical): the inverted lists of the rarest values of each node, without lists of one.

    `typical` grows with the number of nodes that hold the values of this one.
    """
    values = nodes.select("node", "n_shingles", F.size("sketch").alias("held"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    held = values.join(shared, "value").groupBy("node", "n_shingles", "held").agg(
        F.sort_array(F.collect_list(F.struct("nodes", "value"))).alias("shared"))  # at most SKETCH_VALUES
    # values held by this node alone are its rarest; they need no list, but take their places among the rarest
    places = F.greatest(F.size("shared") - least_shared(F.col("held"), percent) + 1, F.lit(0)).cast("int")
    typical = F.aggregate("shared", F.lit(0.0), lambda total, s: total + F.log2(s["nodes"]))
    return held.select("node", "n_shingles", typical.alias("typical"), F.explode(F.slice("shared", F.lit(1), places)).alias("s")).select(
        "s.value", "node", "n_shingles", "typical")


def _same_size(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def with_hubs(lists: DataFrame) -> DataFrame:
    """Each list's members with its length (`members`) and its most typical member (`hub`, `hub_shingles`)."""
    hubs = lists.groupBy("value").agg(F.count(F.lit(1)).alias("members"), F.max(F.struct("typical", "node", "n_shingles")).alias("hub"))
    return lists.drop("typical").join(hubs.select("value", "members", F.col("hub.node").alias("hub"),
                                                  F.col("hub.n_shingles").alias("hub_shingles")), "value")


def pairs_with_hubs(lists: DataFrame, percent: int = PERCENT_ALIKE) -> DataFrame:
    """(a, b), a < b: each member of a list with the list's hub."""
    return (lists.where("node <> hub").where(_same_size(F.col("n_shingles"), F.col("hub_shingles"), percent))
            .select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct())


def pairs_in_short_lists(lists: DataFrame, percent: int = PERCENT_ALIKE) -> DataFrame:
    """(a, b), a < b: members of one short list that are in different groups so far."""
    short = lists.where(F.col("members") <= SHORT_LIST).select("value", "node", "n_shingles", "component")
    x, y = short.alias("x"), short.alias("y")
    return (x.join(y, (F.col("x.value") == F.col("y.value")) & (F.col("x.node") < F.col("y.node"))
                   & (F.col("x.component") != F.col("y.component"))
                   & _same_size(F.col("x.n_shingles"), F.col("y.n_shingles"), percent))
            .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())


def links_in_long_lists(lists: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int = PERCENT_ALIKE) -> DataFrame:
    """(a, b): a link between any two groups so far that have members alike in one long list."""
    crowds = stage(lists.where(F.col("members") > SHORT_LIST).select("hub", "node", "component").distinct(), "crowds")
    groups = crowds.groupBy("hub", "component").agg(F.count(F.lit(1)).alias("nodes"))
    groups = groups.groupBy("hub").agg(F.sum("nodes").alias("nodes"), F.max(F.struct("nodes", "component")).alias("most"))
    groups = groups.where(F.col("nodes") > F.col("most.nodes")).select(
        "hub", F.col("most.component").alias("largest"), F.ceil(F.col("nodes") / BLOCK_NODES).cast("int").alias("blocks"))
    crowds = crowds.join(groups, "hub").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    crowds = stage(crowds.join(texts_of(crowds.select("node").distinct(), nodes, docs), "node"), "mixed_crowds")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    known = crowds.select("hub", "block", other.alias("other"), "node", "component", "text")
    asked = crowds.where("component <> largest").select(
        F.col("hub").alias("of"), other.alias("with"), F.col("block").alias("own"), F.col("node").alias("a"), F.col("component").alias("group"),
        F.col("text").alias("asked"))

    def compare(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(known) and len(asked):
            sets = [word_pairs(text) for text in known["text"]]
            sizes, values = np.array([len(s) for s in sets]), np.concatenate(sets)
            values, places = np.unique(values, return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            names, groups = known["node"].to_numpy(), known["component"].to_numpy()
            for a, group, text in zip(asked["a"], asked["group"], asked["asked"], strict=True):
                own = word_pairs(text)
                common = np.add.reduceat(np.isin(values, own, assume_unique=True)[places], starts, dtype=np.int64)
                alike = np.flatnonzero((100 * common >= percent * (sizes + len(own) - common)) & (groups != group))
                found += [(a, names[alike[i]]) for i in np.unique(groups[alike], return_index=True)[1]]
        return pd.DataFrame(found, columns=["a", "b"])

    return known.groupBy("hub", "block", "other").cogroup(asked.groupBy("of", "with", "own")).applyInPandas(compare, "a long, b long")


def likely(pairs: DataFrame, nodes: DataFrame, percent: int = PERCENT_ALIKE) -> DataFrame:
    """The pairs whose sketches leave open that the texts are alike."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("sketch").alias("of_" + name))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, SKETCH_VALUES)
    shared = F.size(F.array_intersect(F.array_intersect("of_a", "of_b"), union))
    return both.where(shared >= least_shared(F.size(union), percent)).select("a", "b")


def texts_of(needed: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) of the nodes needed: the text of one of the documents with that set."""
    keyed = docs.select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"), "text")
    samples = nodes.join(needed, "node").select("node", F.coalesce("sample.doc_id", F.lit(0)).alias("id"), "sample.text_hash")
    return samples.join(keyed, ["id", "text_hash"]).select("node", "text").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int = PERCENT_ALIKE) -> DataFrame:
    """The pairs whose whole sets are alike: 100 * common >= percent * all."""
    texts = stage(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs), "texts_to_compare")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first = None, np.zeros(0)
        for batch in batches:
            alike = np.zeros(len(batch), bool)
            for i, (a, text_a, text_b) in enumerate(zip(batch["a"], batch["text_a"], batch["text_b"], strict=True)):
                if a != last:
                    last, first = a, word_pairs(text_a)
                second = word_pairs(text_b)
                common = len(np.intersect1d(first, second, assume_unique=True))
                alike[i] = 100 * common >= percent * (len(first) + len(second) - common)
            yield batch.loc[alike, ["a", "b"]]

    side = lambda name: texts.select(F.col("node").alias(name), F.col("text").alias("text_" + name))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInPandas(run, "a long, b long")


def sketch_duplicate_groups(docs: DataFrame, percent: int = PERCENT_ALIKE) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row: its number of word pairs and the smallest doc_id reachable.

    Two documents are linked if at least `percent` of all their distinct word pairs are common to both. A text without
    words is linked with nothing, so it stands for itself. Rows without doc_id are compared like all others, but name a
    group only by the doc_id of another row; if there is none, the group has no name (null). Rows that repeat a doc_id
    are rows of their own.
    """
    rows = stage(sketches(docs), "sketches")
    nodes = stage(rows.where("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_hash")).alias("sample"),
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct_sets")
    lists = stage(with_hubs(stage(postings(nodes, percent), "inverted_lists")), "lists_with_hubs")
    tried = stage(pairs_with_hubs(lists, percent), "pairs_with_hubs")
    links = stage(confirmed(stage(likely(tried, nodes, percent), "likely_pairs"), nodes, docs, percent), "links")
    lists = lists.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lists = stage(lists, "grouped_lists")
    rest = pairs_in_short_lists(lists, percent).join(tried, ["a", "b"], "left_anti")
    more = confirmed(stage(likely(rest, nodes, percent), "likely_pairs"), nodes, docs, percent)
    groups = connected_components(links.unionByName(more).unionByName(links_in_long_lists(lists, nodes, docs, percent)))
    named = nodes.select("set_hash", "node", "first_id").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("set_hash", "component_id")
    worded = F.col("n_shingles") > 0
    return (rows.join(named, "set_hash", "left")
            .select("doc_id", "n_shingles", F.when(worded, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
