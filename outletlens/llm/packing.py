"""Packing tokenised documents into fixed-length sequences whose mixture of sources follows set proportions.

Documents queue up by source. A deficit round-robin serves the queues: in every round, which is one sequence long, a
source earns its share of the tokens as credit and sends whole packets while its credit lasts; what is left over is
carried to the next round. The stream of packets is cut into sequences, so only the last one needs padding.

The credit of a source before any round is a closed formula, so no task has to wait for an earlier one: a running
total gives each document its place in its queue, and from that place the rounds, sequences and offsets of its pieces
follow directly. The deficits are thus carried across sequences and across partitions alike.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outletlens.llm.common import running_total, stage

SEQUENCE_TOKENS = 4096
PACKET_TOKENS = 256
BLOCK_TOKENS = 4_000_000
OWN_QUEUES = 1000  # so many of the largest sources, and all with a wanted share, have queues of their own
SHARED_QUEUES = 24  # for the other sources
CACHED_WORDS = 600_000


class WordTokenizer:
    """Token ids of texts for a BPE tokenizer with word ends, which drops white space; distinct words are remembered.

    Words of ASCII and accented Latin letters are encoded by their byte ranks, several times faster than through the
    tokenizer's own normaliser; all other words go through the tokenizer itself.
    """

    PLAIN = re.compile("[\x01-\x1b -\x7fÀ-ɏ]+")  # patterns differ on whether 1C to 1F are white space
    PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
    END, WORD_END = "\0", "</w>"

    def __init__(self, path: str) -> None:
        self._tokenizer, self._codes = Tokenizer.from_file(path), {}
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that vocabularies write as themselves
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t.content for t in self._tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(byte_of.get, t.removesuffix(self.WORD_END))) + b"\0" * t.endswith(self.WORD_END): i
                 for t, i in self._tokenizer.get_vocab().items() if t not in special}
        self._bytes = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(ranks.values()) + 1, bool)
        self._ends[[i for t, i in ranks.items() if t.endswith(b"\0") and len(t) > 1]] = True
        self._special = tuple(special)
        self._clear()

    def _clear(self) -> None:
        self._codes.clear()
        self._starts, self._lengths = np.zeros(CACHED_WORDS, np.int64), np.zeros(CACHED_WORDS, np.int64)
        self._ids, self._used = np.zeros(4 * CACHED_WORDS, np.uint32), 0

    def _learn(self, words: list[bytes]) -> None:
        text = b" ".join(words).decode()
        if not self.PLAIN.fullmatch(text) or any(s in text for s in self._special):
            is_plain = [self.PLAIN.fullmatch(t) is not None and not any(s in t for s in self._special)
                        for t in text.split(" ")]
            other = [w for w, easy in zip(words, is_plain, strict=True) if not easy]
            coded = [e.ids for e in self._tokenizer.encode_batch([w.decode() for w in other], add_special_tokens=False)]
            self._remember(other, np.array([i for ids in coded for i in ids], np.uint32), np.array(list(map(len, coded))))
            words = [w for w, easy in zip(words, is_plain, strict=True) if easy]
            text = b" ".join(words).decode()
        if words:
            marked = self.PARTS.sub("\\g<0>\0", text.lower())
            parts = np.cumsum([w.count(self.END) for w in marked.split(" ")])
            ids = np.array(self._bytes.encode_ordinary(marked.replace(" ", "")), np.uint32)
            ends = np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1])[parts]
            self._remember(words, ids, np.diff(ends, prepend=0))

    def _remember(self, words: list[bytes], ids: np.ndarray, lengths: np.ndarray) -> None:
        while self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        first = len(self._codes)
        self._ids[self._used:self._used + len(ids)] = ids
        self._starts[first:first + len(words)] = self._used + np.cumsum(lengths) - lengths
        self._lengths[first:first + len(words)] = lengths
        self._codes.update(zip(words, range(first, first + len(words)), strict=True))
        self._used += len(ids)

    def encode(self, text: str) -> np.ndarray:
        words, out = text.encode().split(), []
        for start in range(0, len(words), CACHED_WORDS // 4):
            part = words[start:start + CACHED_WORDS // 4]
            codes = np.fromiter(map(self._codes.get, part, repeat(-1)), np.int64, len(part))
            if len(unknown := np.flatnonzero(codes < 0)):
                new = {part[i] for i in unknown}
                if len(self._codes) + len(new) > CACHED_WORDS:
                    self._clear()
                    new, unknown = set(part), np.arange(len(part))
                self._learn(list(new))
                codes[unknown] = [self._codes[part[i]] for i in unknown]
            lengths = self._lengths[codes]
            before = np.cumsum(lengths) - lengths
            out.append(self._ids[np.repeat(self._starts[codes] - before, lengths) + np.arange(lengths.sum())])
        return np.concatenate(out) if out else np.zeros(0, np.uint32)


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, source, tokens, ids): the ids of each text and `end_id`, compressed. A null text has only `end_id`.

    The tokenizer file is read once here and sent along, as executors may not see it.
    """
    with open(tokenizer_path, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with tempfile.NamedTemporaryFile(suffix=".json") as copy:
            copy.write(file.value)
            copy.flush()
            tokenizer = WordTokenizer(copy.name)
        for batch in batches:
            ids = [np.append(tokenizer.encode(t or ""), np.uint32(end_id)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "tokens": list(map(len, ids)),
                                "ids": [squeeze(i) for i in ids]})

    rows = docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("source"))
    return rows.mapInPandas(run, "doc_id long, source string, tokens long, ids binary")


def squeeze(ids: np.ndarray) -> bytes:
    """Ids as compressed bytes, sorted by significance: the upper ones are nearly all zero."""
    return zstandard.ZstdCompressor(level=1).compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unsqueeze(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def scaled(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """floor(a * b / c) and whether it is exact, for results below 2**50 whose product may exceed 64 bits."""
    with np.errstate(over="ignore"):
        q = (a.astype(np.float64) * b / c).astype(np.int64)
        rest = a * b - q * c  # small, so right even where the products wrap around
        return q + rest // c, rest % c == 0


@dataclass(frozen=True)
class Schedule:
    """When each queue sends which tokens. Arrays by phase and queue; a phase ends when a queue runs dry."""

    sent: np.ndarray    # tokens of each queue sent before each phase, with the totals last
    rounds: np.ndarray  # length of each phase in rounds

    @classmethod
    def plan(cls, totals: np.ndarray, shares: np.ndarray | None, round_tokens: int) -> Schedule:
        """`shares` are the wanted proportions; without them, those of the corpus, which need one phase only."""
        sent, rounds = [np.zeros_like(totals)], []
        while (left := totals - sent[-1]).any():
            rate = np.where(left > 0, left if shares is None else shares, 0).astype(float)
            rate *= round_tokens / rate.sum()
            length = int(np.ceil(np.min(left[left > 0] / rate[left > 0])))
            sent.append(sent[-1] + np.where(length * rate >= left - 0.5, left, np.floor(length * rate)).astype(np.int64))
            rounds.append(max(1, length))
        return cls(np.array(sent), np.array(rounds, np.int64))

    def phase(self, k: int) -> Phase:
        amounts = self.sent[k + 1] - self.sent[k]
        offsets = (PACKET_TOKENS * ((np.arange(len(amounts)) * 0.6180339887) % 1)).astype(np.int64)
        return Phase(amounts, int(self.rounds[k]), offsets, int(self.sent[k].sum()))


@dataclass(frozen=True)
class Phase:
    amounts: np.ndarray  # tokens that each queue sends in this phase
    rounds: int
    offsets: np.ndarray  # first credit, spread out so that queues don't all send in the same round
    start: int           # place in the stream

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Tokens sent before each of the given rounds, one column for each queue."""
        credit, _ = scaled(rounds[:, None], self.amounts[None, :], np.int64(self.rounds))
        packets = (credit + self.offsets) // PACKET_TOKENS * PACKET_TOKENS
        return np.where(rounds[:, None] >= self.rounds, self.amounts, np.minimum(packets, self.amounts))

    def round_of(self, packet: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """The round in which a queue's packet is sent: the first after which its credit covers it."""
        needed = (packet + 1) * PACKET_TOKENS - self.offsets[queue]
        after, exact = scaled(needed, np.full_like(needed, self.rounds), self.amounts[queue])
        return np.minimum(after + ~exact, self.rounds) - 1


def cut(queue: np.ndarray, start: np.ndarray, tokens: np.ndarray, schedule: Schedule, length: int) -> pd.DataFrame:
    """Pieces (row, start, length, place) of documents that lie at `start` in their queues; place: in the stream."""
    found = []
    for k in range(len(schedule.rounds)):
        phase = schedule.phase(k)
        low = np.maximum(start, schedule.sent[k][queue]) - schedule.sent[k][queue]
        high = np.minimum(start + tokens, schedule.sent[k + 1][queue]) - schedule.sent[k][queue]
        rows = np.flatnonzero(low < high)
        first, last = low[rows] // PACKET_TOKENS, (high[rows] - 1) // PACKET_TOKENS
        count = last - first + 1
        row = np.repeat(rows, count)
        packet = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        begin, end = np.maximum(packet * PACKET_TOKENS, low[row]), np.minimum((packet + 1) * PACKET_TOKENS, high[row])
        rounds, which = np.unique(phase.round_of(packet, queue[row]), return_inverse=True)
        before, after = phase.sent(rounds), phase.sent(rounds + 1)
        ahead = np.cumsum(after - before, axis=1) - (after - before)  # tokens of earlier queues in the same round
        place = (phase.start + before.sum(1)[which] + ahead[which, queue[row]] + begin - before[which, queue[row]])
        found.append(pd.DataFrame({"row": row, "start": begin + schedule.sent[k][queue[row]] - start[row],
                                   "length": end - begin, "place": place}))
    pieces = pd.concat(found) if found else pd.DataFrame(columns=["row", "start", "length", "place"], dtype=np.int64)
    inside = np.minimum(pieces["length"], length - pieces["place"] % length)  # a sequence ends within the packet
    rest = pieces.assign(start=pieces["start"] + inside, length=pieces["length"] - inside, place=pieces["place"] + inside)
    pieces = pd.concat([pieces.assign(length=inside), rest[rest["length"] > 0]]).sort_values(["row", "start"])
    ends = pieces[["start", "place"]].add(pieces["length"], axis=0).shift()
    new = ((pieces["row"] != pieces["row"].shift()) | (pieces["place"] != ends["place"]) | (pieces["start"] != ends["start"])
           | (pieces["place"] % length == 0))
    return pieces.groupby(new.cumsum().to_numpy()).agg(
        row=("row", "first"), start=("start", "first"), length=("length", "sum"), place=("place", "first"))


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, shares: dict[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """All documents as pieces: doc_id, start, length, ids (little-endian 32-bit), doc_tokens, sequence_id, offset.

    Every id of every row lies in exactly one piece. `shares` maps sources to wanted proportions (others count as the
    smallest of them); sources that run dry leave their share to the rest. Rows need not be distinct; a null source counts
    as an empty one, and an empty table gives an empty result.
    """
    rows = stage(tokenised(docs, tokenizer_path, end_id), "token_ids")
    sizes = rows.groupBy("source").agg(F.sum("tokens").alias("n"))
    own = [r["source"] for r in sizes.orderBy(F.desc("n"), "source").limit(OWN_QUEUES).collect()]
    own += sorted(set(shares or ()) - set(own))
    numbers = F.broadcast(docs.sparkSession.createDataFrame(list(zip(own, range(len(own)), strict=True)), "source string, own int"))
    queue = F.coalesce("own", len(own) + F.pmod(F.hash("source"), F.lit(SHARED_QUEUES))).cast("int")
    totals = np.zeros(len(own) + SHARED_QUEUES, np.int64)
    for r in sizes.join(numbers, "source", "left").groupBy(queue.alias("q")).agg(F.sum("n").alias("n")).collect():
        totals[r["q"]] = r["n"]
    wanted = shares and np.array([shares.get(s, min(shares.values())) for s in own] + [min(shares.values())] * SHARED_QUEUES)
    schedule = Schedule.plan(totals, wanted, sequence_tokens)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole[at:at + 256]
                pieces = cut(*(batch[c].to_numpy(np.int64) for c in ("queue", "queue_start", "tokens")), schedule,
                             sequence_tokens)
                ids = [unsqueeze(i) for i in batch["ids"]]
                row = pieces["row"].to_numpy(np.int64)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].array[row], "start": pieces["start"], "length": pieces["length"],
                    "ids": [ids[r][s:s + n].tobytes() for r, s, n in zip(row, pieces["start"], pieces["length"], strict=True)],
                    "doc_tokens": batch["tokens"].array[row], "sequence_id": pieces["place"] // sequence_tokens,
                    "offset": pieces["place"] % sequence_tokens})

    placed = running_total(rows.join(numbers, "source", "left").withColumn("queue", queue).drop("source", "own"), ["queue"], ["doc_id"], F.col("tokens"),
                           "queue_start", 1 + int(totals.sum()) // BLOCK_TOKENS)
    return placed.select("doc_id", "queue", "queue_start", "tokens", "ids").mapInPandas(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
