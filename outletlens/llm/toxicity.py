"""Toxic text by compression distance: text compresses better with a dictionary of its own kind.

Two zstandard dictionaries share the common words of the labelled sample; the toxic one also holds the word pieces
that set toxic texts apart. A window of a few words that gets shorter with the toxic dictionary speaks for toxicity.
A logistic curve, fitted on labelled texts that did not shape the dictionaries, turns the largest savings of a text
into a score; 0.5 is the threshold.

The model is fitted on a bounded sample (SAMPLE_ROWS texts of each class). Fitting and scoring read every text whole,
window by window, where it lies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.common import stage

SAMPLE_ROWS = 3000
PIECE = 6              # characters of the pieces compared between the classes
COMMON_WORDS, COMMON_BYTES = 4000, 6000
WINDOW_WORDS, STRIDE_WORDS = 4, 3
LEVEL = 6
NOT_LETTERS = re.compile(r"[^a-zÀ-￿]+")


def plain_words(text: str | None) -> list[str]:
    """Lower-cased words of letters only."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).split()


def pieces(words: list[str]) -> set[str]:
    return {w[i:i + PIECE] for w in {f" {v} " for v in words} for i in range(len(w) - PIECE + 1)}


def counts(texts: DataFrame, parts: Callable[[list[str]], Iterable[str]]) -> DataFrame:
    """(part, toxic, ordinary): how often each part stands in the texts of either class; texts are counted where they lie."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, found in ((1, Counter()), (0, Counter())):
                for text in batch["text"][batch["toxic"] == label]:
                    found.update(parts(plain_words(text)))
                yield pd.DataFrame({"part": pd.Series(list(found), dtype=object), "toxic": [n * label for n in found.values()],
                                    "ordinary": [n * (1 - label) for n in found.values()]})

    found = texts.select("text", "toxic").mapInPandas(run, "part string, toxic long, ordinary long")
    return found.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def telling_pieces(texts: DataFrame, toxic: int, ordinary: int) -> list[str]:
    """Stretches of words made of pieces that are far more frequent in toxic texts, the most frequent first.

    `toxic` and `ordinary` are the numbers of texts. Only pieces that pass the test reach the driver.
    """
    n, m = toxic, max(1, ordinary)
    a, b = F.col("toxic") / n, F.col("ordinary") / m
    spread = F.sqrt((F.col("toxic") + F.col("ordinary") + 1) / (n + m) * (1 / n + 1 / m))
    telling = counts(texts, pieces).where((F.col("toxic") >= 4) & ((a - b) / spread > 6) & (a > 8 * (b + 0.5 / m)))
    strong = {r.part for r in telling.collect()}

    def runs(words: list[str]) -> Iterator[str]:
        for word in (f" {w} " for w in words):
            hits = [i for i in range(len(word) - PIECE + 1) if word[i:i + PIECE] in strong]
            if hits:
                yield word[hits[0]:hits[-1] + PIECE]

    chosen, seen = [], set()
    for run in counts(texts.where("toxic = 1"), runs).orderBy(F.desc("toxic"), "part").toLocalIterator():
        own = {run.part[i:i + PIECE] for i in range(len(run.part) - PIECE + 1)} & strong
        if not own <= seen:
            seen |= own
            chosen.append(run.part)
    return chosen


@dataclass(frozen=True)
class ToxicityModel:
    ordinary: bytes             # dictionary contents
    toxic: bytes
    weights: tuple[float, ...]  # constant, largest saving, three largest savings together

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        raw = zstandard.DICT_TYPE_RAWCONTENT
        return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d, dict_type=raw),
                                         write_content_size=False, write_checksum=False, write_dict_id=False)
                for d in (self.ordinary, self.toxic)]


def savings(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> tuple[int, int]:
    """Bytes that the toxic dictionary saves over the ordinary one: in the best window, and in the best three."""
    words = [f"{w} ".encode() for w in plain_words(text)]
    if not words:
        return 0, 0
    ends = np.cumsum([0, *map(len, words)])
    starts = np.arange(0, max(1, len(words) - WINDOW_WORDS + STRIDE_WORDS), STRIDE_WORDS)
    starts = starts[starts < len(words)]
    begin, stop = ends[starts], ends[np.minimum(starts + WINDOW_WORDS, len(words))]
    segments = np.stack([begin, stop - begin], axis=1).astype("<u8").tobytes()
    sizes = [np.array([len(part) for part in c.multi_compress_to_buffer(
        zstandard.BufferWithSegments(b"".join(words), segments), threads=0)]) for c in compressors]
    best = np.sort(sizes[0] - sizes[1])[::-1]
    return int(best[0]), int(best[:3].sum())


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def with_savings(texts: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """The named columns of each row, and `best` and `three`: the savings in its whole text."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = model.compressors()
        for batch in batches:
            found = np.array([savings(t, compressors) for t in batch["text"]], np.int64).reshape(-1, 2)
            yield batch[columns].assign(best=found[:, 0], three=found[:, 1])

    schema = ", ".join(f"`{n}` {t}" for n, t in texts.select(*columns).dtypes)
    return texts.select(*columns, "text").mapInPandas(run, f"{schema}, best long, three long")


def features(rows: pd.DataFrame) -> np.ndarray:
    return np.stack([np.ones(len(rows)), rows["best"], rows["three"]], axis=1).astype(float)


def fit(sample: DataFrame) -> ToxicityModel:
    """Fit on rows (text, toxic, calibrate); rows marked `calibrate` only set the curve, the others the dictionaries.

    Texts are read whole, and by Spark's tasks; the driver gets counts, the telling pieces and two numbers a text.
    """
    shaping = sample.where("NOT calibrate")
    sizes = {r.toxic: r["count"] for r in shaping.groupBy("toxic").count().collect()}
    common = counts(shaping.where("toxic = 0"), iter).orderBy(F.desc("ordinary"), "part").limit(COMMON_WORDS)
    base, size = [], 0
    for word in (r.part for r in common.collect()):
        size += len(word.encode()) + 1
        if size > COMMON_BYTES:
            break
        base.append(word)
    ordinary = (" " + " ".join(reversed(base)) + " ").encode()
    telling = telling_pieces(shaping, sizes[1], sizes.get(0, 0)) if sizes.get(1) else []
    model = ToxicityModel(ordinary, "".join(reversed(telling)).encode() + ordinary, ())
    held = with_savings(sample.where("calibrate"), model, ["toxic"]).toPandas()
    x, y, weights = features(held), held["toxic"].to_numpy(float), np.zeros(3)
    for _ in range(30):  # Newton's method with a small penalty, so it has a solution for any sample
        p = logistic(x, weights)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        weights += np.linalg.solve(curve, x.T @ (y - p) - 0.01 * weights)
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most `rows` labelled texts of each class, chosen by a hash of doc_id; a quarter is for calibration."""
    order = F.xxhash64("doc_id")
    few = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(order, "doc_id").limit(rows)
           for label in (0, 1)]
    few = F.broadcast(few[0].unionByName(few[1]))  # at most twice `rows` ids
    return stage(docs.select("doc_id", "text").join(few, "doc_id").select(
        "text", F.col("toxic").cast("int").alias("toxic"), (F.pmod(order, F.lit(4)) == 0).alias("calibrate")), "labelled_sample")


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row from its whole text; null and empty texts get the score of no saving."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": logistic(features(batch), np.array(model.weights))})

    return with_savings(docs, model, ["doc_id"]).mapInPandas(run, "doc_id long, score double")
