"""Removal of passages that occur more than once in a corpus, found through fixed-block anchors.

A passage of `window` words that occurs twice holds, in each document, one whole reference block: one of the
non-overlapping blocks of (window + 1) / 2 words that a document is parted into. So the reference blocks alone form
the index, and every rolling block of every text probes it. Around each hit the match is extended: the windows that
hold the hit are compared over the whole corpus, and runs of repeated windows are the maximal repeats.

Texts travel in chunks of some megabytes, compressed with all their columns, and blocks as arrays of hashes, so a word
costs five bytes of shuffle. A block that occurs often within a chunk leaves it once only, which keeps passages that
are shared by very many documents from piling up in one task. Chunks grow with the corpus: with a corpus of
hundreds of terabytes raise CHUNK_BYTES and BUCKET_WORDS alike.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.common import stage

WINDOW_WORDS = 35
CHUNK_BYTES = 4_000_000
BUCKET_WORDS = 4_000_000
BREAKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(7)
BYTE_VALUES = np.where(BREAKS, 0, _random.integers(1, 2**63, 256, dtype=np.uint64))
PLACE_VALUES = _random.integers(1, 2**63, 1024, dtype=np.uint64) | np.uint64(1)
STEP = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
INVERSE = np.uint64(pow(int(STEP), -1, 2**64))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a chunk of texts as one stream: where each starts, in which text, and hashes of runs of words."""

    def __init__(self, texts: list[str | None]) -> None:
        pieces = [(t or "").encode() for t in texts]
        data = np.frombuffer(b" ".join(pieces) + b" ", np.uint8)
        self.text_starts = np.cumsum([0] + [len(p) + 1 for p in pieces])
        blank = BREAKS[data]
        self.starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
        self.first = np.searchsorted(self.starts, self.text_starts)  # first word of each text, and the end
        if len(self.starts):
            lengths = np.diff(self.starts, append=len(data))
            place = np.arange(self.starts[0], len(data)) - np.repeat(self.starts, lengths)
            values = BYTE_VALUES[data[self.starts[0]:]] * PLACE_VALUES[place % 1024]
            values += BYTE_VALUES[data[self.starts[0]:]] * (place // 1024).astype(np.uint64)
            self.hashes = mixed(np.add.reduceat(values, self.starts - self.starts[0]))
        else:
            self.hashes = np.zeros(0, np.uint64)
        self.in_text = np.arange(len(self.starts)) - np.repeat(self.first[:-1], np.diff(self.first))
        self.left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))

    def runs(self, length: int) -> np.ndarray:
        """Hash of the `length` words from each word on; the last ones of the chunk are cut short."""
        n = len(self.hashes)
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, STEP)]), dtype=np.uint64)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * powers[:n], dtype=np.uint64)])
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, INVERSE)]), dtype=np.uint64)[:n]
        return mixed((sums[np.minimum(np.arange(n) + length, n)] - sums[:n]) * back)


def chunked(docs: DataFrame) -> DataFrame:
    """(chunk, rows): the rows with all their columns, packed into compressed chunks of about CHUNK_BYTES of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            sink, table = pa.BufferOutputStream(), pa.Table.from_batches(held)
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(table.combine_chunks())
            return pa.RecordBatch.from_pydict({"chunk": pa.array([secrets.randbits(62)]),
                                               "rows": pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(batch):
                done = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, done + CHUNK_BYTES - size)))
                held.append(batch.slice(at, end - at))
                size += int(sizes[min(end, len(batch)) - 1] - done)
                at = end
                if size >= CHUNK_BYTES or at < len(batch):
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return docs.mapInArrow(run, "chunk long, rows binary")


def opened(rows: bytes) -> pa.Table:
    return pa.ipc.open_stream(rows).read_all()


def packed(values: np.ndarray) -> bytes:
    """Ascending positions as differences, by significance of their bytes, so that compression takes the zeros out."""
    return np.diff(values, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel(), dtype=np.int64)


PROBES = "bucket int, chunk long, at binary, hashes binary"


def probes(chunk: int, at: np.ndarray, hashes: np.ndarray, is_reference: np.ndarray, buckets: int,
           width: str) -> pa.Table:
    """Rows for the tasks that compare hashes. Lowest bit of a hash: it stands for a reference.

    Hashes that repeat within the chunk are hits already (a row without hashes); one of each goes on.
    """
    order = np.argsort(hashes, kind="stable")
    at, hashes, is_reference = at[order], hashes[order], is_reference[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)]
    group = np.flatnonzero(new)
    counts = np.diff(group, append=len(hashes))
    repeated = np.sort(at[np.repeat(counts > 1, counts)])
    any_reference = np.maximum.reduceat(is_reference, group) if len(group) else is_reference
    at, hashes = at[group], hashes[group]
    bucket = ((hashes >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64)
    value = (hashes & ~np.uint64(1) | any_reference.astype(np.uint64)).astype(width)
    order = np.lexsort((at, bucket))
    bucket, at, value = bucket[order], at[order], value[order]
    filled, edges = np.unique(bucket, return_index=True)
    edges = np.append(edges, len(bucket))
    parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return pa.table({"bucket": pa.array([*filled, chunk % buckets], pa.int32()),
                     "chunk": pa.array([chunk] * (len(filled) + 1), pa.int64()),
                     "at": pa.array([*(packed(at[p]) for p in parts), packed(repeated)], pa.binary()),
                     "hashes": pa.array([*(value[p].tobytes() for p in parts), None], pa.binary())})


def matches(sent: DataFrame, width: str) -> DataFrame:
    """(chunk, at): positions whose hash equals that of a reference elsewhere."""
    def run(rows: pa.Table) -> pa.Table:
        chunks, at, hashes = (rows[c].to_pylist() for c in ("chunk", "at", "hashes"))
        probing = [i for i, h in enumerate(hashes) if h is not None]
        out = [(c, a) for c, a, h in zip(chunks, at, hashes, strict=True) if h is None]
        if probing:
            value = np.concatenate([np.frombuffer(hashes[i], width) for i in probing])
            reference = (value & 1).astype(np.int64)
            order = np.argsort(value >> 1, kind="stable")
            key = (value >> 1)[order]
            group = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            references = np.repeat(np.add.reduceat(reference[order], group), np.diff(group, append=len(key)))
            hit = np.zeros(len(value), bool)
            hit[order] = references > reference[order]
            ends = np.cumsum([len(hashes[i]) // np.dtype(width).itemsize for i in probing])
            for i, own in zip(probing, np.split(hit, ends[:-1]), strict=True):
                if own.any():
                    out.append((chunks[i], packed(unpacked(at[i])[own])))
        return pa.table({"chunk": pa.array([c for c, _ in out], pa.int64()), "at": pa.array([a for _, a in out], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(run, "chunk long, at binary")


def with_hits(chunks: DataFrame, hits: DataFrame, act: Callable[[int, pa.Table, np.ndarray], pa.Table],
              schema: str) -> DataFrame:
    """Apply `act` to each chunk's number, rows and sorted hit positions."""
    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        at = [unpacked(a) for a in found["at"].to_pylist()]
        return act(chunk["chunk"][0].as_py(), opened(chunk["rows"][0].as_py()),
                   np.sort(np.concatenate(at)) if at else np.zeros(0, np.int64))

    return chunks.groupBy("chunk").cogroup(hits.groupBy("chunk")).applyInArrow(run, schema)


def covered(starts: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Which of n positions lie from `before` ahead of a start up to, but not including, `after` behind it."""
    change = np.bincount(np.maximum(starts - before, 0), minlength=n + 1)[:n + 1]
    change = change - np.bincount(np.minimum(starts + after, n), minlength=n + 1)[:n + 1]
    return np.cumsum(change)[:n] > 0


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of `docs` with all columns, `text` without words inside repeated windows, and n_words, n_removed.

    A window of words counts as repeated if it also starts at any other place of the corpus, the same text included;
    all its occurrences go. White space around kept words stays as it was. Null texts stay null. Columns named n_words
    or n_removed are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    spark, block = docs.sparkSession, (window + 1) // 2
    chunks = stage(chunked(docs), "text_chunks")
    words = chunks.count() * CHUNK_BYTES // 6
    buckets = max(words // BUCKET_WORDS + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch["chunk"].to_pylist(), batch["rows"], strict=True):
                w = Words(opened(rows.as_py())["text"].to_pylist())
                at = np.flatnonzero((w.left >= block) & (w.left + w.in_text >= window))
                yield from probes(chunk, at, w.runs(block)[at], w.in_text[at] % block == 0, buckets, "<u4").to_batches()

    def extend(chunk: int, rows: pa.Table, hits: np.ndarray) -> pa.Table:
        w = Words(rows["text"].to_pylist())
        near = covered(hits, window - block, 1, len(w.starts))
        at = np.flatnonzero(near & (w.left >= window))
        return probes(chunk, at, w.runs(window)[at], np.ones(len(at), bool), buckets, "<u8")

    def remove(chunk: int, rows: pa.Table, repeats: np.ndarray) -> pa.Table:
        texts = rows["text"].to_pylist()
        w = Words(texts)
        gone = covered(repeats, 0, window, len(w.starts))
        counts = np.diff(w.first)
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[w.first])
        for i in np.flatnonzero(removed):
            data, own = texts[i].encode(), slice(w.first[i], w.first[i + 1])
            starts = np.append(w.starts[own] - w.text_starts[i], len(data))
            change = np.flatnonzero(np.diff(gone[own], prepend=True, append=True))  # kept runs: from, until, from, ...
            kept = [data[starts[a]:starts[b]] for a, b in zip(change[::2], change[1::2], strict=True)]
            texts[i] = b"".join(kept).decode()
        rows = rows.set_column(rows.column_names.index("text"), "text", pa.array(texts, rows.schema.field("text").type))
        return rows.append_column("n_words", pa.array(counts, pa.int64())).append_column("n_removed", pa.array(removed, pa.int64()))

    hits = matches(chunks.mapInArrow(anchors, PROBES), "<u4")
    repeats = matches(with_hits(chunks, hits, extend, PROBES), "<u8")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return with_hits(chunks, repeats, remove, schema)
