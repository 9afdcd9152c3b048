"""Personal data in free text: e-mail and IP addresses, payment cards and phone numbers, also when disguised.

Plain identifiers are found in the text as it stands. Disguised ones ("jane (at) mail dot org", "five five five ...",
Cyrillic letters in an address) are found in a normalised copy: small transducers rewrite look-alike characters,
spelled digits and spelled signs, and keep for every rewritten piece where it came from. Spans found in the copy are
mapped back to the source, so all spans are offsets (in code points, end exclusive) into the original text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,plain:boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТУХаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
                      "ABESIJKMHOPCTYXaesijopcyxdqwABEZHIKMNOPTYXoa", strict=True))
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9", "dot": ".", "plus": "+"}
_DIGIT = "(?:zero|oh|one|two|three|four|five|six|seven|eight|nine)"
#: Spelled digits, alone or in a row, perhaps with spelled dots between them and a leading plus; not the name in an address.
SPELLED = (rf"\bplus\s+(?=[0-9])|(?:\bplus\s+)?\b{_DIGIT}\b(?:(?:\s*[,-]\s*|\s+)(?:dot\s+)?{_DIGIT}\b)*"
           r"(?![A-Za-z0-9._%+-]{0,64}@)")
#: A sign in brackets, or as a bare word where an address follows.
AT = r"\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*)[a-z0-9])"
DOT = r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9])"
REWRITES = re.compile(f"(?P<spelled>{SPELLED})|(?P<at>{AT})|(?P<dot>{DOT})", re.IGNORECASE)
WORD = re.compile("|".join(DIGITS), re.IGNORECASE)
#: Every rewrite needs one of these in the lower-cased text; most texts have none and are left alone.
HINT = re.compile(rf"\sdot\s|[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]|\b{_DIGIT}[\s,.-]+(?:{_DIGIT}\b|[0-9])|[0-9][\s,.-]+{_DIGIT}\b"
                  r"|\bplus\s+[0-9]")
DOTTED = re.compile(r"[0-9]\.[0-9]")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of plain identifiers; leftmost and non-overlapping within a kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text) if DOTTED.search(text) else ():
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _plain_character(c: str) -> str:
    """The ASCII character that c imitates, or c: full-width forms, other digits, look-alike letters."""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    if "！" <= c <= "～":
        return chr(ord(c) - 0xFEE0)
    digit = unicodedata.decimal(c, None)
    return c if digit is None else str(digit)


def normalise(text: str) -> tuple[str, list[int], list[tuple[int, int]]] | None:
    """The rewritten text, where its pieces start and the source span of each; None if nothing changes."""
    plain = text
    if not text.isascii():
        table = {ord(c): p for c in set(text) if ord(c) > 127 and (p := _plain_character(c)) != c}
        plain = text.translate(table) if table else text
    out, there, here, length, last = [], [], [], 0, 0

    def put(piece: str, source: int, end: int) -> None:
        nonlocal length
        if piece:
            there.append(length)
            here.append((source, end))
            out.append(piece)
            length += len(piece)

    if HINT.search(plain.lower()):
        for m in REWRITES.finditer(plain):
            put(plain[last:m.start()], last, m.start())
            if m["spelled"]:
                for word in WORD.finditer(plain, *m.span()):
                    put(DIGITS[word[0].lower()], *word.span())
            else:
                put("@" if m["at"] else ".", *m.span())
            last = m.end()
    if not last and plain is text:
        return None
    put(plain[last:], last, len(text))
    there.append(length)
    return "".join(out), there, here


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, plain) by start, then kind. Disguised finds inside a plain one of their kind are left out."""
    if not text:
        return []
    spans = [(*s, True) for s in identifiers(text)]
    if changed := normalise(text):
        copy, there, here = changed
        taken = {kind: [(s, e) for k, s, e, _ in spans if k == kind] for kind in KINDS}  # ascending, without overlaps
        for kind, start, end in identifiers(copy):
            first, last = bisect_right(there, start) - 1, bisect_right(there, end - 1) - 1
            source = here[first][0] + start - there[first]
            stop = here[last][1] if end == there[last + 1] else here[last][0] + end - there[last]
            before = bisect_right(taken[kind], source, key=lambda s: s[0])
            if not before or taken[kind][before - 1][1] < stop:
                spans.append((kind, source, stop, False))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None, spans: list[tuple[str, int, int, bool]]) -> str | None:
    """The text with each span replaced by its kind, as [EMAIL]; overlapping spans become one."""
    if not spans:
        return text
    out, last = [], 0
    for kind, start, end, _ in spans:
        if start >= last:
            out += [text[last:start], f"[{kind.upper()}]"]
        last = max(last, end)
    return "".join(out) + text[last:]


def with_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row; null and empty texts have none."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": [
                [dict(zip(("kind", "start", "end", "plain"), s, strict=True)) for s in find_spans(t)]
                for t in batch["text"]]})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, spans {SPANS}")


@F.pandas_udf(StringType())
def redacted(text: pd.Series) -> pd.Series:
    """Each text without its personal data; null stays null."""
    return pd.Series([redact(t, find_spans(t)) for t in text], dtype=object)


def joined(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
