"""Substring ("name occurs in text") joins without a cross product.

A name can only occur in a text if every piece of the name occurs there. Each name is keyed by its
rarest k-character piece (piece frequencies are counted over all names with one aggregation; names
shorter than k are keyed by themselves), and each text emits its pieces of the lengths that keys have.
An equi-join on the pieces yields candidate pairs, and the exact ``contains`` test runs only on them.
Because the key is the name's rarest piece, names that share a common prefix or word ("rumah makan …")
do not all become candidates of every text: the candidates per text are bounded by how often the
rarest pieces of the names it contains occur, not by the number of names. Work grows with the lengths of
texts and names, never with names × texts, and no text travels with its pieces, only its hash.

Pieces take many times the room of the texts and names they come from. Spark's estimates don't know that, so
the joins are hinted to sort and merge; otherwise they would be broadcast as if they were small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_LEN = 12
BLOCK = 256  # characters of a text that are cut up at a time: finding a position takes time in proportion to it


def _name_keys(names: DataFrame, k: int) -> DataFrame:
    """(_n, _key) for each of the distinct names ``_n``."""
    short = names.where(F.length("_n") <= k).withColumn("_key", F.col("_n"))
    pieces = (names.where(F.length("_n") > k)
              .withColumn("_pos", F.explode(F.sequence(F.lit(1), F.length("_n") - k + 1)))
              .withColumn("_piece", F.expr(f"substring(_n, _pos, {k})")))
    freq = pieces.groupBy("_piece").agg(F.count("*").alias("_freq"))
    best = (pieces.join(freq.hint("merge"), "_piece")
            .groupBy("_n").agg(F.min_by("_piece", F.struct("_freq", "_pos")).alias("_key")))
    return short.unionByName(best)


def _text_pieces(texts: DataFrame, lengths: DataFrame, k: int) -> DataFrame:
    """(_id, _key): the pieces of each text ``_t`` that have one of the lengths ``_len`` (up to k)."""
    blocks = texts.select("_id", "_t", F.explode(F.sequence(F.lit(1), F.length("_t"), F.lit(BLOCK))).alias("_at")).select(
        "_id", F.expr(f"substring(_t, _at, {BLOCK + k - 1})").alias("_block"))
    fitting = blocks.join(F.broadcast(lengths), F.length("_block") >= F.col("_len"))  # at most k lengths
    pieces = F.expr(f"transform(sequence(1, least({BLOCK}, length(_block) - _len + 1)), p -> substring(_block, p, _len))")
    return fitting.select("_id", F.explode(F.array_distinct(pieces)).alias("_key"))


def contains_join(texts: DataFrame, text_col: str, names: DataFrame, name_col: str,
                  k: int = PIECE_LEN) -> DataFrame:
    """Pairs (text row, name row) where lower(name) occurs in lower(text), each pair once.

    Columns of both sides are kept; the two matched columns must have different names. Null or empty
    names and texts never match.
    """
    t = texts.withColumn("_t", F.lower(F.col(text_col))).where(F.length("_t") > 0).withColumn("_id", F.xxhash64("_t"))
    n = names.withColumn("_n", F.lower(F.col(name_col))).where(F.length("_n") > 0)
    distinct_names = n.select("_n").distinct()
    lengths = n.select(F.least(F.length("_n"), F.lit(k)).alias("_len")).distinct()
    candidates = (_text_pieces(t, lengths, k).join(_name_keys(distinct_names, k).hint("merge"), "_key")
                  .select("_id", "_n").distinct())
    pairs = t.join(candidates.hint("merge"), "_id").where(F.col("_t").contains(F.col("_n"))).drop("_t", "_id")
    return pairs.join(n.hint("merge"), "_n").drop("_n").dropDuplicates()
