"""Groups spelling variants: words that differ by one letter, each with the commoner word it is likely a variant of.

Words one letter apart agree in their first two letters or in their last two, if they have five letters or more. So the
vocabulary is sliced twice, by either end, and a word is only compared with slices that share an end with it.

A slice is an index of bit sets: for each position and letter, the set of the slice's words that have this letter there.
A word is read letter by letter against all words of a slice at once. Four sets are carried along: words equal so far,
and words with one error so far, which is a replaced letter, a letter more or a letter less. The last two go on reading
one position further or nearer. Python's integers serve as the sets, so one operation treats all words of a slice.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.common import stage

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIN_LETTERS, MIN_COUNT, TIMES_COMMONER = 5, 3, 2
END_LETTERS = 2
SLICE_WORDS = 1 << 14
COUNTED_AT_ONCE = 1 << 18  # different words counted before they are passed on
COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


class PositionIndex:
    """Bit sets over a list of words, by position and letter."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        at, ends = defaultdict(list), defaultdict(list)
        for i, word in enumerate(words):
            ends[len(word)].append(i)
            for p, letter in enumerate(word):
                at[p, letter].append(i)
        self.at, self.ends = ({key: self._bits(ids) for key, ids in sets.items()} for sets in (at, ends))

    @staticmethod
    def _bits(ids: list[int]) -> int:
        out = bytearray(ids[-1] // 8 + 1)
        for i in ids:
            out[i >> 3] |= 1 << (i & 7)
        return int.from_bytes(out, "little")

    def near(self, word: str) -> Iterator[str]:
        """Words that differ from this one by exactly one letter inserted, deleted or replaced."""
        at, ends, n = self.at.get, self.ends.get, len(word)
        equal, replaced, longer, shorter = ends(n, 0) | ends(n + 1, 0) | ends(n - 1, 0), 0, 0, 0
        for i, letter in enumerate(word):
            here = at((i, letter), 0)
            longer = (longer | equal) & at((i + 1, letter), 0)
            shorter = shorter & at((i - 1, letter), 0) | equal
            replaced = replaced & here | equal & ~here
            equal &= here
        found = replaced & ends(n, 0) | (longer | equal) & ends(n + 1, 0) | shorter & ends(n - 1, 0)
        while found:
            bit = found & -found
            yield self.words[bit.bit_length() - 1]
            found ^= bit


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts: runs of Latin letters with A-Z lower-cased, each with its number of occurrences."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(WORD.findall((text.as_py() or "").translate(LOWER)))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, COUNTS)
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())}, COUNTS)

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): every ordered pair of distinct words of five letters or more that are one letter apart."""
    ends = F.array(F.concat(F.lit("^"), F.substring("word", 1, END_LETTERS)), F.concat(F.lit("$"), F.expr(f"right(word, {END_LETTERS})")))
    ended = words.select("word", F.explode(ends).alias("end"))
    slices = ended.groupBy("end").agg(F.ceil(F.count(F.lit(1)) / SLICE_WORDS).cast("int").alias("slices"))
    ended = ended.join(slices, "end").withColumn("own", F.pmod(F.xxhash64("word"), F.col("slices")).cast("int"))
    # each slice meets each slice of the same end, so that no task holds more than two of them
    indexed = ended.select("end", "own", "word", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other"))
    asked = indexed.select(F.col("end").alias("at"), F.col("other").alias("met"), F.col("own").alias("by"), F.col("word").alias("asked"))

    def compare(known: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        index = PositionIndex(known["word"].tolist())
        pairs = [(word, near) for word in asked["asked"] for near in index.near(word)]
        return pd.DataFrame(pairs, columns=["word", "near"])

    return indexed.groupBy("end", "own", "other").cogroup(asked.groupBy("at", "met", "by")).applyInPandas(
        compare, "word string, near string").distinct()


def spelling_groups(docs: DataFrame) -> DataFrame:
    """(word, n, n_near, form, form_n, root) of every word with MIN_LETTERS letters and MIN_COUNT occurrences or more.

    `form` is the commonest word one letter away (ties: the first in code-point order) if it is at least TIMES_COMMONER
    times as common, else null. `root` follows the forms to the last one. Null texts hold no words.
    """
    words = stage(word_counts(docs).where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT)), "vocabulary")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    forms = words.join(best, "word", "left").withColumn("best_n", -F.col("best.less"))
    commoner = F.col("best_n") >= TIMES_COMMONER * F.col("n")
    forms = stage(forms.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(commoner, F.col("best.near")).alias("form"),
                               F.when(commoner, F.col("best_n")).alias("form_n")), "word_forms")
    # counts at least double from form to form, so chains are short; each round doubles the steps taken
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = stage(roots, "word_roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
