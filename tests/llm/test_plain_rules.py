"""Counts, spans, fingerprints and token ids of random texts against the plain rules they follow."""

import os
import random
import re
from collections import Counter

import xxhash
from tokenizers import Tokenizer

from outletlens.llm import near_duplicates, packing, personal_data, quality_rules

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def random_texts(alphabet, count, longest, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randint(0, longest))) for _ in range(count)]


def luhn_sum(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled)


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_identifiers_follow_their_patterns():
    # made-up texts, dense in signs that identifiers are made of
    texts = random_texts("a1.@-", 4000, 25, 1) + random_texts("0123456789  -", 4000, 60, 2) + random_texts("+12() .-x", 4000, 40, 3)
    texts += random_texts("012.", 4000, 30, 4) + random_texts(["4111 1111 1111 1111", "+49 30 1234567", "a@b.c", "10.0.0.1", " ", "é", "7", ","], 2000, 8, 5)
    seen = Counter()
    for text in texts:
        expected = {(kind, *m.span()) for kind, rule in RULES.items() for m in re.finditer(rule, text) if passes(kind, m[0])}
        assert set(personal_data.identifiers(text)) == expected, text
        seen.update(kind for kind, *_ in expected)
    assert min(seen[kind] for kind in RULES) > 50


def test_quality_measures_match_plain_counts(spark):
    texts = random_texts(["a", "b", "cé", "#", "A|", " ", " ", "\n", "\t", "\r\n", "\x0b", "\xa0"], 300, 120, 6) + [None, "", "a b c " * 400]
    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        counts = Counter(triples)
        covered = {k for j, t in enumerate(triples) if counts[t] > 1 for k in range(j, j + 3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                       len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))
    rows = quality_rules.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


def test_fingerprints_follow_the_majority_of_shingles():
    for text in [*random_texts(["a", "B", "É", "c", " ", " ", "\n", "\xa0", "\x1c"], 300, 60, 7), "", "one", "Two words"]:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert near_duplicates.fingerprint(text) % 2 ** 64 == expected, text


def test_token_ids_equal_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, fast = Tokenizer.from_file(path), packing.WordTokenizer(path)
    letters = [chr(c) for c in [*range(1, 0x250), 0x300, 0x2028, 0x3000, 0x4E2D, 0x1F642]]
    texts = random_texts(letters, 1500, 40, 8) + random_texts([*"abtsre'' 12_-.", "</w>", "İ", "don't", "<|endoftext|>", "é", "é"], 1500, 40, 9)
    for text in texts:
        assert fast.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
