"""Sampled segmentations of texts into SentencePiece pieces, drawn without replacement.

All segmentations of a text form a lattice. Adding Gumbel noise to their log-probabilities and taking the k largest
draws k distinct ones without replacement. The search never lists the lattice: it keeps disjoint parts of it, each with
the noise of its best member, and always opens the most promising part. Opening a part draws that best member and splits
the rest by the first word in which they differ from it. Each result comes with its chance of being among the k.

Models trained by pair merging have ranks in place of log-probabilities; they are read as frequencies by Zipf's law.
"""

from __future__ import annotations

import heapq
import math
import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}?[^{SPACE}]+|{SPACE}")
BYTE_LOG_PROB = -16.0
SMOOTHING = 0.2  # power of the probabilities; small values make rare segmentations likelier
CACHED_WORDS = 100_000
RESULT = "array<struct<ids:array<int>,log_prob:double,inclusion:double>>"


class Lattice:
    """All segmentations of one word: for each place, the pieces that end there with their running chances."""

    def __init__(self, word: str, pieces: PieceTable) -> None:
        total, self.ends = [0.0], [([], [])]
        for end in range(1, len(word) + 1):
            into = [(start, (i,), p) for start in range(max(0, end - pieces.longest), end)
                    if (found := pieces.known.get(word[start:end])) for i, p in [found]]
            if not any(start == end - 1 for start, _, _ in into):
                raw = word[end - 1].encode()
                into.append((end - 1, tuple(pieces.byte[b] for b in raw), BYTE_LOG_PROB * len(raw)))
            into = [(start, ids, SMOOTHING * p) for start, ids, p in into]
            weights = [total[start] + p for start, _, p in into]
            top = max(weights)
            mass = [math.exp(w - top) for w in weights]
            total.append(top + math.log(sum(mass)))
            running, chances = 0.0, []
            for m in mass:
                running += m / sum(mass)
                chances.append(running)
            self.ends.append((into, chances))
        self.length, self.total = len(word), total[-1]

    def draw(self, chance: random.Random) -> tuple[tuple[int, ...], float]:
        """A segmentation and its log-probability among those of the word."""
        end, ids, score = self.length, [], -self.total
        while end:
            into, chances = self.ends[end]
            start, piece, p = into[min(bisect_left(chances, chance.random()), len(into) - 1)] if len(into) > 1 else into[0]
            ids.append(piece)
            end, score = start, score + p
        return tuple(i for piece in reversed(ids) for i in piece), min(score, 0.0)


class PieceTable:
    """Pieces of a model with log-probabilities, and lattices of the words met lately."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(self.model.get_piece_size()) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        scores = {i: self.model.get_score(i) for i in ids}
        ranked = max(scores.values(), default=0) <= 0 and all(s == int(s) for s in scores.values())
        self.known = {self.model.id_to_piece(i): (i, -math.log(2 - s) if ranked else s) for i, s in scores.items()}
        self.byte = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in self.known.items()}
        self.raw |= {i: bytes([b]) for b, i in enumerate(self.byte)}
        self.longest = max(map(len, self.known))
        self.start = SPACE if self.model.encode("a", out_type=str)[0].startswith(SPACE) else ""  # put before every text
        self._lattices: dict[str, Lattice] = {}

    def lattice(self, word: str) -> Lattice:
        if word not in self._lattices:
            if len(self._lattices) >= CACHED_WORDS:
                self._lattices.clear()
            self._lattices[word] = Lattice(word, self)
        return self._lattices[word]


def below(bound: float, location: float, chance: random.Random) -> float:
    """A Gumbel number around `location` given that it is at most `bound`."""
    own = location - math.log(-math.log(chance.random() or 1e-300))
    low = min(bound, own)
    return low - math.log(math.exp(low - bound) + math.exp(low - own))


def sample_segmentations(text: str, k: int, table: PieceTable, chance: random.Random) -> list[tuple]:
    """Up to k distinct segmentations (ids, log-probability, chance of inclusion), in the order drawn."""
    lattices = [table.lattice(w) for w in WORD.findall(table.start + text.replace(" ", SPACE))] if text else []
    first = below(math.inf, 0.0, chance)
    # A part: -noise of its best member, words it shares with an earlier draw, that draw, segmentations barred next.
    parts, drawn, number = [(-first, 0, 0, [], frozenset())], [], 1
    while parts and len(drawn) <= k:
        noise, _, shared, base, barred = heapq.heappop(parts)
        if len(drawn) == k:
            drawn.append((None, None, -noise))
            break
        path = base[:shared]
        for at in range(shared, len(lattices)):
            word = lattices[at].draw(chance)
            while at == shared and word[0] in barred:
                word = lattices[at].draw(chance)
            path.append(word)
        drawn.append((path, sum(p for _, p in path), -noise))
        before = sum(p for _, p in path[:shared])
        for at in range(shared, len(lattices)):
            out = {path[at][0]: path[at][1]} | (dict(barred) if at == shared else {})
            rest = 1 - sum(math.exp(p) for p in out.values())
            if rest > 1e-12:
                heapq.heappush(parts, (-below(-noise, before + math.log(rest), chance), number, at, path, out))
                number += 1
            before += path[at][1]
    limit = drawn.pop()[2] if len(drawn) > k else -math.inf
    return [([i for ids, _ in path for i in ids], score, -math.expm1(-math.exp(min(700.0, score - limit))))
            for path, score, _ in drawn]


def with_segmentations(rows: DataFrame, keys: list[str], model_path: str, k: int = 3, text: str = "text") -> DataFrame:
    """The keys of each row and `samples`: up to k distinct segmentations of its whole text.

    Noise is seeded by the keys, so a row gets the same samples in every run. Null and empty texts have one, the empty
    segmentation. Decoding any of them gives the text back.
    """
    with open(model_path, "rb") as f:
        model = rows.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = PieceTable(model.value)
        for batch in batches:
            seeds = batch[keys].astype(str).agg("|".join, axis=1) if len(batch) else []
            out = batch[keys].copy()
            out["samples"] = [[{"ids": ids, "log_prob": p, "inclusion": q} for ids, p, q in sample_segmentations(
                t or "", k, table, random.Random(xxhash.xxh64_intdigest(s)))] for t, s in zip(batch[text], seeds, strict=True)]
            yield out

    chosen = rows.select(*keys, F.col(text))
    schema = ", ".join(f"`{n}` {t}" for n, t in rows.select(*keys).dtypes)
    return chosen.mapInPandas(run, f"{schema}, samples {RESULT}")


def decode(ids: list[int], table: PieceTable) -> str:
    """The text of a segmentation."""
    data = b"".join(table.raw[i] for i in ids)
    return data.decode(errors="replace")[len(table.start):]


def with_decoded(rows: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """All columns of the rows and `decoded`, the text that the ids stand for; null where there are no ids."""
    with open(model_path, "rb") as f:
        model = rows.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = PieceTable(model.value)
        for batch in batches:
            yield pd.Series([None if own is None else decode(own, table) for own in batch], dtype=object)

    return rows.withColumn("decoded", texts(ids))
