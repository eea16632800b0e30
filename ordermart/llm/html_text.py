"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive and tags negative, each by the
element it stands in or names; one linear scan finds the contiguous region with the largest
sum. The scores are log odds learned from pages that label their own content, by an
``<article>`` or ``<main>`` element, and are counted over all such pages.

The region is then widened to the smallest element that holds all its text, or to the
``<article>`` or ``<main>`` around it, and its blocks are written out: scripts, styles, forms, navigation, asides, notices, adverts and reader comments
inside are left out, references decoded, white space within a block made one space.

An element whose name or ``<form>`` tag marks it as such a part is none if it wraps the page.

Defined cases: a null or empty page has no text; tags may be unclosed; a page without words
in blocks gives ''; repeated rows are extracted each; without labelled pages, words score 1
and tags -2.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.common import read_table, record_batch, stored

#: A comment, an element whose inside is no markup, a declaration, or a tag. Nothing is tried
#: twice, so before a ``>`` every tag is found in one pass.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTENT = ("article", "main")
ASIDE = frozenset("head title nav footer aside button dialog menu".split())
#: Parts of class, id and role values that name page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|comment-?list|cookies?|consent|disqus|footer|masthead|menu|nav|navbar|"
    r"navigation|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Features with a score of their own; rarer tags share the score of ``RARE``.
OWN_SCORES = 1000
RARE = "rare tag"
#: HTML's white space; a no-break space is text.
GAP = re.compile(r"[ \t\n\r\f]+")
#: Elements that a new one of the same kind closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())


class Element:
    """An element; ``block`` is the nearest block around it or itself, ``content`` whether it is in labelled content."""

    __slots__ = ("parent", "name", "furniture", "maybe", "start", "end", "block", "content")

    def __init__(self, parent: Element | None, name: str, furniture: bool, maybe: bool, start: int):
        self.parent, self.name, self.furniture, self.maybe, self.start, self.end = parent, name, furniture, maybe, start, -1
        self.block = self if name in BLOCKS or parent is None else parent.block
        self.content = name in CONTENT or parent is not None and parent.content


def never_ends(found: re.Match) -> bool:
    """Whether the match is a comment or an element without markup that takes up the rest of the page."""
    if found[1]:
        return found[0].rpartition("</")[2].strip(" \t\n\r\f>").lower() != found[1].lower()
    return found[0].startswith("<!--") and not found[0].endswith("-->")


def parse(page: str) -> tuple[list[tuple[str, Element, str]], list[Element]]:
    """The page as items ``(kind, element, text)``: kind ``text``, or the name of a tag, ``/name`` for an end."""
    root = Element(None, "", False, False, 0)
    items, elements, here, at = [], [root], root, 0
    open_names: Counter[str] = Counter()

    def close(element: Element) -> Element:
        nonlocal here
        while here is not element:
            here.end = len(items)
            open_names[here.name] -= 1
            here = here.parent
        element.end = len(items)
        open_names[element.name] -= 1
        return element.parent

    last = page.rfind(">") + 1  # no tag begins after it, a comment may
    comment = page.find("<!--", last)
    found = None
    for found in MARKUP.finditer(page, 0, last):
        if found.start() > at:
            items.append(("text", here, page[at : found.start()]))
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            if open_names[name]:
                open_ = here
                while open_.name != name:
                    open_ = open_.parent
                items.append(("/" + name, open_.parent, ""))
                here = close(open_)
            continue
        if name in SELF_CLOSING or name in BLOCKS:
            old = here.block
            if old.parent and old.name == (name if name in SELF_CLOSING else "p") or old.name == "p" and name in BLOCKS:
                here = close(old)
        items.append((name, here, ""))
        if name not in VOID and not found[4].endswith("/"):
            named = " ".join(a or b or c for a, b, c in NAMES.findall(found[4])) if found[4] else ""
            header = name == "header" and not here.content
            maybe = name == "form" or name not in (*CONTENT, "body", "html") and bool(named) and bool(FURNITURE.search(named))
            here = Element(here, name, here.furniture or name in ASIDE or header, maybe, len(items))
            elements.append(here)
            open_names[name] += 1
    tail = "" if at == last and found and never_ends(found) else page[at : comment if comment >= 0 else None]
    if tail:
        items.append(("text", here, tail))
    close(root)
    settle_furniture(items, elements)
    return items, elements


def settle_furniture(items: list[tuple[str, Element, str]], elements: list[Element]) -> None:
    """Make furniture of the elements that may be, and of all inside them, except for page wrappers.

    A wrapper holds most of the page's words, or its ``<main>``; reader comments longer than
    the ``<article>`` before them are no wrapper.
    """
    if not any(e.maybe for e in elements):
        return
    words = [0]
    for kind, element, text in items:
        words.append(words[-1] + (len(text.split()) if kind == "text" and not element.furniture else 0))
    first = next((e for e in elements if e.name in CONTENT and not e.furniture), None)
    for e in elements[1:]:
        wraps = first is None or e.start <= first.start and first.end <= e.end
        most = 2 * (words[e.end] - words[e.start]) > words[-1] or first is not None and first.name == "main"
        e.furniture = e.furniture or e.parent.furniture or e.maybe and not (wraps and most)


def feature(kind: str, element: Element) -> str:
    """What an item's score depends on: a word's block element, or the tag's name."""
    if kind != "text":
        return kind.lstrip("/")
    block = element.block
    return "word in " + ("furniture" if block.furniture else block.name)


def learned_scores(pages: DataFrame) -> dict[str, float]:
    """Log odds of each feature inside against outside the labelled content, over all pages that label it."""
    out = pa.schema([("feature", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for page in batch["html"].to_pylist():
                items, elements = parse(page)
                if any(e.name in CONTENT for e in elements):
                    for kind, element, text in items:
                        n = len(text.split()) if kind == "text" else 1
                        counts[element.content][feature(kind, element)] += n
        names = sorted(counts[0] | counts[1])
        yield record_batch(out, names, [counts[1][n] for n in names], [counts[0][n] for n in names])

    labelled = pages.select("html").where(F.lower("html").rlike("<(article|main)[ >]"))
    counted = labelled.mapInArrow(task, "feature string, inside long, outside long").groupBy("feature")
    rows = stored(counted.agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")), "tag-counts")
    # Names of any length may come; words' elements are few and always keep their own score.
    common = rows.where(F.length("feature") < 40).orderBy(~F.col("feature").startswith("word in "), F.desc(F.col("inside") + F.col("outside")), "feature")
    found = {name: (inside, outside) for name, inside, outside in common.limit(OWN_SCORES).collect()}
    every = rows.agg(F.sum("inside"), F.sum("outside")).first()
    rare = tuple((n or 0) - sum(own) for n, own in zip(every, zip(*found.values()) if found else ((), ())))
    if any(rare):
        found[RARE] = rare
    return {name: math.log((inside + 1) / (outside + 1)) for name, (inside, outside) in found.items()}


def best_region(scores: list[float]) -> tuple[int, int]:
    """The first of the shortest runs with the largest sum, as a half-open range."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The page's main text, one line for each block."""
    items, elements = parse(page or "")
    own = []
    for kind, element, text in items:
        learned = scores.get(feature(kind, element), None if kind == "text" else scores.get(RARE))
        if kind == "text":
            own.append(len(text.split()) * (min(learned, -0.1) if element.furniture and learned is not None else -1.0 if element.furniture else max(learned or 1.0, 0.1)))
        else:
            own.append(min(-0.1, learned if learned is not None else -2.0))
    a, b = best_region(own)
    if a == b:
        return ""
    worded = [i for i in range(a, b) if items[i][0] == "text" and not items[i][1].furniture and items[i][2].split()]
    holding = [e for e in elements if e.start <= worded[0] and worded[-1] < e.end]
    marked = [e for e in holding if e.name in CONTENT]
    whole = marked[-1] if marked else max((e for e in holding if e.name in BLOCKS - {"p"} or not e.parent), key=lambda e: e.start)
    blocks, current = [], []
    for kind, element, text in items[whole.start : whole.end]:
        if kind == "text":
            if not element.furniture:
                current.append(text)
        elif kind == "br":
            current.append(" ")
        elif kind.lstrip("/") in BLOCKS:
            blocks.append("".join(current))
            current = []
    blocks.append("".join(current))
    lines = (GAP.sub(" ", html.unescape(b)).strip(" ") for b in blocks)
    return "\n".join(line for line in lines if line)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its number of code points."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    scores = learned_scores(pages)
    out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, scores) for page in batch["html"].to_pylist()]
            yield record_batch(out, batch["page_id"].to_pylist(), batch["url"].to_pylist(), texts, list(map(len, texts)))

    return pages.mapInArrow(task, "page_id long, url string, text string, n_chars long")
