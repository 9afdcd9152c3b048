"""The main text of web pages, with page templates inferred from the pages of each host.

A page is read as a stream of block tags and text slots. A wrapper is a regular expression without unions over such
tokens: parts may be optional or repeated, and slots stand for text. The wrapper of a host starts as one page and is
aligned with the next: equal tokens match, a stretch that only one side has becomes optional, adjacent copies of a
stretch become one repeated group. Slots whose text is the same on every page are furniture of the host; the main text
is what changes, with the fixed headings and quotations inside it. Names such as "sidebar" only suggest furniture: they often stand on an element around the whole page,
so they count from the least marked text that changes. Hosts with too few pages to align are read by tags alone.

Aligning is associative enough to be done in steps: pages of one shape are merged where they are read, shapes within
salted groups of a host, and the few results per host. A host with a third of all pages is thus never one group.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outletlens.llm.common import stage

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|iframe|svg|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|$)"
                   r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.DOTALL | re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
SINGLE = frozenset("br hr img input link meta base col area source wbr".split())
CLOSED_BY_NEXT = frozenset("p li dt dd tr td th option".split())  # their end tags may be missing
ASIDE_TAGS = frozenset("nav header footer aside button dialog menu".split())
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav\w*|"
                         r"newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsored|subscribe|"
                         r"widget)(?:$|[\s_-])", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
CLASSES = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
MAIN_TAGS = frozenset(("article", "main"))
WHOLE_TAGS = MAIN_TAGS | {"html", "body"}  # never furniture, nor is what holds them
WITHIN = re.compile(r"/(?:h[1-6]|dt|th|caption)(?:\.[^/]*)?$|/blockquote(?:[./]|$)")  # may be fixed and still belong to the text
ASIDE = 1000  # marks of a text inside an ASIDE_TAGS element; a name or a form around it is one mark
ALIGNED_PAGES = 4  # a host with fewer has no constant slots
LONGEST_REPEAT = 12  # tokens of a repeated group
SALTS = 16


def blocks(page: str | None) -> list[tuple[str, str, int]]:
    """(path, text, marks) of each text block: the elements around it, and how many of them look like furniture."""
    page, last = page or "", 0
    out: list[tuple[str, str, list[list]]] = []
    parts: list[str] = []
    stack: list[list] = []  # [tag, tag with its classes, marks]

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append(("/".join(e[1] for e in stack), text, stack.copy()))

    for m in TOKEN.finditer(page):
        parts.append(page[last:m.start()])
        last = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        flush()
        if m[2]:
            if any(e[0] == tag for e in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in SINGLE:
            if tag in CLOSED_BY_NEXT:
                while stack and stack[-1][0] in CLOSED_BY_NEXT and (stack[-1][0] == tag or tag in ("tr", "li", "p")):
                    stack.pop()
            if tag in WHOLE_TAGS:
                for element in stack:
                    element[2] = 0
                stack.append([tag, tag, 0])
                continue
            names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4]))
            classes = {c for found in CLASSES.findall(m[4]) for c in "".join(found).split() if re.fullmatch("[A-Za-z_-]+", c)}
            in_main = any(e[0] in MAIN_TAGS for e in stack)
            aside = tag in ASIDE_TAGS and not (tag == "header" and in_main)
            stack.append([tag, ".".join([tag, *sorted(classes)]), ASIDE if aside else int(tag == "form" or bool(ASIDE_NAMES.search(names)))])
    parts.append(page[last:])
    flush()
    return [(path, text, min(sum(e[2] for e in around), ASIDE)) for path, text, around in out]


def folded(tokens: list[str]) -> list[str]:
    """The tokens with adjacent copies of a stretch written once, as (stretch)+."""
    out: list[str] = []
    for token in tokens:
        out.append(token)
        for size in range(1, min(LONGEST_REPEAT, len(out) // 2) + 1):
            if [t.removesuffix("+") for t in out[-size:]] == [t.removesuffix("+") for t in out[-2 * size:-size]]:
                del out[-size:]
                out[-size:] = [t.removesuffix("+") + "+" for t in out[-size:]]
                break
    return out


def align(wrapper: list[list], page: list[list]) -> list[list]:
    """The wrapper that also matches the page. Items: [token, optional, text hash or None for a slot, characters, pages]."""
    key = lambda items: [t.removesuffix("+") for t, *_ in items]
    out = []
    for what, a, b, c, d in SequenceMatcher(None, key(wrapper), key(page), autojunk=False).get_opcodes():
        if what == "equal":
            for x, y in zip(wrapper[a:b], page[c:d], strict=True):
                token = x[0] if x[0].endswith("+") else y[0]
                out.append([token, x[1] or y[1], x[2] if x[2] == y[2] else None, x[3] + y[3], x[4] + y[4]])
        else:
            out += [[t, True, *rest] for t, _, *rest in wrapper[a:b] + page[c:d]]
    return out


def token(path: str, marks: int) -> str:
    return ("!" if marks >= ASIDE else "~" * marks) + path


def slots(found: list[tuple[str, str, int]]) -> dict[str, tuple[str, int]]:
    """Hash and length of all text of a page under each token."""
    texts: dict[str, list[str]] = {}
    for path, text, marks in found:
        texts.setdefault(token(path, marks), []).append(text)
    return {t: (xxhash.xxh32_hexdigest("\n".join(own)), sum(map(len, own))) for t, own in texts.items()}


def signature(found: list[tuple[str, str, int]]) -> list[list]:
    """A page as a wrapper of its own: its text blocks by path, repeats folded."""
    own = slots(found)
    return [[t, False, *own[t.removesuffix("+")], 1] for t in folded([token(path, marks) for path, _, marks in found])]


def least_marks(texts: list[tuple[int, int]]) -> int:
    """The fewest marks that leave a tenth of the text, from (marks, characters): less is a date or a link beside it."""
    total, left = sum(size for _, size in texts), 0
    for marks, size in sorted(texts):
        left += size
        if 10 * left >= total:
            return marks
    return 0


def reading(wrapper: list[list]) -> dict | None:
    """How to read the pages of a host, None if they are too few to align.

    `constant`: text hash of each slot that never changes; `marks`: the fewest marks of much text that changes; `main`: the
    elements with the main text, which are article and main if text changes there, else that with most changing text.
    """
    if max((pages for *_, pages in wrapper), default=0) < ALIGNED_PAGES:
        return None
    hashes: dict[str, set] = {}
    pages: dict[str, int] = {}
    for t, _, constant, _, n in wrapper:
        t = t.removesuffix("+")
        hashes.setdefault(t, set()).add(constant)
        pages[t] = pages.get(t, 0) + n
    constant = {t: h for t, (h, *more) in hashes.items() if h and not more and pages[t] >= ALIGNED_PAGES}
    changing = [(t.removesuffix("+"), size) for t, _, _, size, _ in wrapper if t[0] != "!" and t.removesuffix("+") not in constant]
    fewest = least_marks([(t.count("~"), size) for t, size in changing])
    mass: dict[str, int] = {}
    inside = set()
    for t, size in changing:
        if t.count("~") <= fewest:
            tags = t.lstrip("~").split("/")
            at = next((i for i, tag in enumerate(tags) if tag in MAIN_TAGS), None)
            place = "/".join(tags[:-1] if at is None else tags[:at + 1])
            mass[place] = mass.get(place, 0) + size
            if at is not None:
                inside.add(place)
    return {"constant": constant, "marks": fewest, "main": sorted(inside) or [max(sorted(mass), key=mass.get)] if mass else []}


def main_text(page: str | None, host: dict | None) -> str:
    """The changing blocks of the host's main elements in page order, with what is fixed but leads on to one of them.

    Pages without these elements, or of a host without a reading, give article, main or else all but furniture.
    """
    every = blocks(page)
    found = [b for b in every if b[2] < ASIDE]
    if host:
        own = slots(found)
        found = [b for b in found if host["constant"].get(t := token(b[0], b[2])) != own[t][0]] or found
    fewest = max(min((marks for *_, marks in found), default=0), host["marks"]) if host else least_marks([(m, len(t)) for _, t, m in found])
    left = [b for b in found if b[2] <= fewest]
    places = tuple(f"{place}/" for place in host["main"]) if host else ()
    for wanted in ((lambda p: f"{p}/".startswith(places)), (lambda p: any(f"/{t}/" in f"/{p}/" for t in MAIN_TAGS)), (lambda p: True)):
        if any(wanted(p) for p, *_ in left):
            chosen = {id(b) for b in left if wanted(b[0])}
            first = next(i for i, b in enumerate(every) if id(b) in chosen)
            for i in range(len(every) - 2, first, -1):
                path, _, marks = every[i]
                if marks <= fewest and id(every[i + 1]) in chosen and WITHIN.search(f"/{path}") and wanted(path):
                    chosen.add(id(every[i]))
            return "\n\n".join(b[1] for b in every if id(b) in chosen)
    return ""


def with_host(pages: DataFrame) -> DataFrame:
    """Add `host` of the url, without www; empty if there is none."""
    name = F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    return pages.withColumn("host", F.regexp_replace(name, r"^www\.", ""))


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper): the template of each host, as JSON, from rows (host, html)."""
    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shapes: dict[tuple, list[list]] = {}
            for host, page in zip(batch["host"], batch["html"], strict=True):
                own = signature(blocks(page))
                key = (host, *(t for t, *_ in own))
                shapes[key] = align(shapes[key], own) if key in shapes else own
            yield pd.DataFrame({"host": [k[0] for k in shapes], "salt": [xxhash.xxh32_intdigest("\n".join(k)) % SALTS for k in shapes],
                                "wrapper": [json.dumps(w) for w in shapes.values()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged: list[list] | None = None
        for other in sorted(set(rows["wrapper"]), key=lambda w: (len(w), w)):
            merged = json.loads(other) if merged is None else align(merged, json.loads(other))
        return pd.DataFrame({"host": rows["host"][:1], "salt": 0, "wrapper": json.dumps(merged)})

    schema = "host string, salt long, wrapper string"
    shapes = pages.select("host", "html").mapInPandas(local, schema)
    return shapes.groupBy("host", "salt").applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema)


def with_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row: the main text of the whole page, by the wrapper of its host.

    Blocks are parted by an empty line; white space inside a block is one space. Null and empty pages give an empty
    text; pages without a readable url share one wrapper.
    """
    def elements(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"host": batch["host"], "reading": [json.dumps(reading(json.loads(w))) for w in batch["wrapper"]]})

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hosts = {r: json.loads(r) for r in batch["reading"].unique()}
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [main_text(h, hosts[r]) for h, r in zip(batch["html"], batch["reading"], strict=True)]})

    pages = with_host(pages.select("page_id", "url", "html"))
    found = stage(wrappers(pages).mapInPandas(elements, "host string, reading string"), "page_wrappers")
    rows = pages.join(found, "host", "left")
    return rows.select("page_id", "url", "html", "reading").mapInPandas(extract, "page_id long, url string, text string")
