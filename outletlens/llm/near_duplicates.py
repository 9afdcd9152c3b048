"""Near-duplicate documents by SimHash fingerprints, found through a fuzzy hash built on the Golay code.

A fingerprint of 64 bits summarises the word triples of a text; texts that differ little have fingerprints that
differ in few bits. To find all pairs of fingerprints within three bits without comparing all of them, a fingerprint
is parted into three segments. Every 23-bit word lies within three bits of exactly one codeword of the binary Golay
code, so a segment has the index of that codeword as a fuzzy hash; all codewords within four bits of a segment (one,
or six) are the hashes that a copy with one wrong bit can have. Three wrong bits fall on three segments so that

* one segment is whole and another has at most one wrong bit: key (whole segment, codeword of the other), or
* each segment has exactly one: key (codewords of two segments, one whole half of the third).

Each key holds 33 bits or more, so chance meetings stay rare however many texts there are. Pairs that meet under a
key are verified by their bit distance. Copies share one fingerprint and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.common import stage
from outletlens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GOLAY_POLYNOMIAL = 0b110001110101  # generates the [23, 12] code; its multiples are the codewords
CHUNK = 1 << 16  # shingles hashed at once, which bounds memory for very long texts


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text (A-Z lower-cased, split at ASCII white space); 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    count, ones = max(1, len(words) - words_per_shingle + 1), np.zeros(64, np.int64)
    if not words:
        return 0
    for start in range(0, count, CHUNK):
        shingles = (b" ".join(words[i:i + words_per_shingle]) for i in range(start, min(count, start + CHUNK)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial; 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY_POLYNOMIAL << (bit - 11))
    return words


def _error_patterns() -> np.ndarray:
    """Row s: all patterns of up to four bits with remainder s, the lightest first, padded with that one."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table = [[] for _ in range(2048)]
    for pattern, s in zip(patterns.tolist(), _syndrome(patterns).tolist(), strict=True):
        table[s].append(pattern)
    return np.array([row + row[:1] * (6 - len(row)) for row in table])


PATTERNS = _error_patterns()


def codewords(segment: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within four bits of each segment, the nearest first; six columns."""
    return (segment[:, None] ^ PATTERNS[_syndrome(segment)]) >> 11


def fuzzy_keys(prints: np.ndarray, probe: bool) -> tuple[np.ndarray, np.ndarray]:
    """(row number, key) of each fingerprint: its own keys, or those that a near copy may have stored."""
    prints = prints.astype(np.uint64)
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    codes = [codewords(p)[:, :6 if probe else 1] for p in parts]
    keys = []
    for family, (whole, near) in enumerate((a, b) for a in range(3) for b in range(3) if a != b):
        keys.append((family << 34 | parts[whole] << 12)[:, None] | codes[near])
    first, second = (codes[0] << 12)[:, :, None] | codes[1][:, None, :], parts[2]
    both = first.reshape(len(prints), -1) << 11
    keys.append(6 << 35 | both | (second & 0x3FF)[:, None])
    keys.append(7 << 35 | both | (second >> 10)[:, None])
    keys = np.concatenate(keys, axis=1)
    rows = np.repeat(np.arange(len(prints)), keys.shape[1])
    keys = keys.ravel()
    if probe:  # a segment near one codeword only has its key six times
        order = np.lexsort((keys, rows))
        rows, keys = rows[order], keys[order]
        new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])]) if len(rows) else []
        rows, keys = rows[new], keys[new]
    return rows, keys


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fp) of every row; null texts count as empty."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": np.fromiter(
                (fingerprint(t) for t in batch["text"]), np.int64, len(batch))})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fp long")


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b), a < b: all pairs of the distinct fingerprints `fp` that differ in at most `max_bits` (up to 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys guarantee pairs of up to three differing bits")

    def keyed(probe: bool) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                values = batch["fp"].to_numpy(np.int64)
                for start in range(0, len(values), 4096):
                    own = values[start:start + 4096]
                    rows, keys = fuzzy_keys(own, probe)
                    yield pd.DataFrame({"key": keys, "b" if probe else "a": own[rows]})
        return prints.select("fp").mapInPandas(run, f"key long, {'b' if probe else 'a'} long")

    # Spark takes the keys to be as small as the fingerprints, though there are up to a hundred for each: never broadcast them
    return (keyed(False).hint("merge").join(keyed(True), "key")
            .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) of every row: its fingerprint and the smallest doc_id reachable over near pairs.

    Texts without words share fingerprint 0 and so one group. Rows with a null doc_id get a fingerprint and the group
    of the rows like them, but never name one unless no other row can.
    """
    prints = stage(fingerprints(docs), "fingerprints")
    nodes = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = connected_components(near_pairs(nodes, max_bits))
    # Each of these tables has a row per fingerprint or document: merged, none of them passes through the driver.
    linked = nodes.join(groups.hint("merge"), F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(names.hint("merge"), "component").select("fp", "component_id")
    return prints.join(named.hint("merge"), "fp").select("doc_id", "fp", "component_id")
