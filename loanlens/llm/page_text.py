"""The main text of web pages as the highest-scoring stretch of a page.

Words score positive, words of links and tags negative.  One linear scan finds the
stretch with the highest sum.  It then grows to the whole ``article`` elements that it
touches and to paragraphs beside its own, so that links neither cut the text in two nor
go missing at its edges.  The weights of words by the elements around them come from
pages whose main text is known, and place the stretch.  Menus, adverts and the like,
known by their own tag, class, id or role, are left out and neither end the stretch nor
extend it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.page_titles import beginning, page_title

#: Attributes as they should be, whose quoted values may hold any character, or else anything up to the next bracket.
ATTRIBUTES = r"""(?:[^<>"'=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?=>)|(?:"[^"<]*+"|'[^'<]*+'|[^<>])*+"""
TAG = re.compile(rf"""<(?:(!--)|(/?)([a-zA-Z][^\s/<>"'=]*+)({ATTRIBUTES})>|[!?/][^<>]*+>)""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: Elements whose content is not text.
RAW = {"script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that belong to no main text.
BESIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "noscript", "template", "svg", "object", "canvas", "audio", "video"}
#: Words of class, id and role names that mark such elements.
BESIDE_NAMES = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscribe|"
    r"comments?|commentlist|disqus|respond|replies|reply|discussion|sidebars?|widgets?|menus?|nav\w*|breadcrumbs?|pagination|pager|toolbar|"
    r"header|masthead|footer|complementary|contentinfo|search|login|signup|share|sharing|social|related|recommended|form)(?=$|[_-])",
    re.I,
)
#: Names that tell what the page around has or does, such as ``has-sidebar`` or ``comments-open``.
STATE_NAMES = re.compile(r"^(?:has|no|not|with|without|is|show|hide)[_-]|[_-](?:open|opened|closed?|enabled|disabled|fixed|sticky|visible|layout|on|off)$", re.I)
#: Elements that run inside a line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
WORD_SCORE, OUTSIDE_SCORE, LINK_SCORE, TAG_SCORE = 1.0, -0.5, -0.5, -0.1


@dataclass(eq=False, slots=True)
class Element:
    """An element of a page; ``key`` names its weight.

    ``apart`` holds for elements beside the main text by their tag or because they are
    hidden, ``named`` for those that only a class, id or role places there.  ``leads``
    marks the elements around the first heading, ``main`` or ``article``.  ``settle`` fills in
    the last five.
    """

    tag: str
    parent: Element | None = None
    key: str = ""
    apart: bool = False
    named: bool = False
    in_article: bool = False
    leads: bool = False
    has_article: bool = False
    words: int = 0
    beside: bool = False
    score: float = WORD_SCORE
    article: Element | None = None
    block: Element | None = None

    def around(self) -> Iterator[Element]:
        """The element and all that hold it."""
        e: Element | None = self
        while e:
            yield e
            e = e.parent


class Run(NamedTuple):
    """A text between tags, its element, whether a block begins, and the number of tags before."""

    text: str
    element: Element
    block: bool
    tags: int


def element(tag: str, attributes: str, parent: Element) -> Element:
    """The element that a tag opens.  Inside articles elements have weights of their own, for lists and links there are no menus."""
    names = " ".join(m.group(1).strip("\"'") for m in NAMES.finditer(attributes)).lower() if "=" in attributes else ""
    named = tag not in ("body", "html", "main", "article") and any(BESIDE_NAMES.search(n) and not STATE_NAMES.search(n) for n in names.split())
    in_article = parent.in_article or parent.tag in ("article", "main")
    key = ("article " if in_article else "") + (f"{tag}.{names}" if names else tag)
    return Element(tag, parent, key, parent.apart or tag in BESIDE or bool(attributes and HIDDEN.search(attributes)), named, in_article)


def runs(html: str) -> tuple[list[Run], list[Element]]:
    """The texts and the elements of a page in order, every element after the one that holds it."""
    at, tags, block = 0, 0, True
    open_ = [Element("")]
    parts, elements, names = [], open_[:], Counter()
    while True:
        m = TAG.search(html, at)
        text = html[at : m.start() if m else len(html)]
        if text:
            parts.append(Run(text, open_[-1], block, tags))
            tags, block = 0, False
        if not m:
            return parts, elements
        at = m.end()
        if m.group(1):
            end = html.find("-->", m.start() + 2)
            at = len(html) if end < 0 else end + 3
            continue
        if not m.group(3):
            continue
        tag = m.group(3).lower()
        tags += 1
        if tag == "br":
            parts.append(Run(" ", open_[-1], False, 0))
            continue
        block |= tag not in INLINE
        if m.group(2):
            while names[tag]:
                closed = open_.pop().tag
                names[closed] -= 1
                if closed == tag:
                    break
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^<>]*+>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not m.group(4).endswith("/"):
            if tag in ("p", "li", "tr", "td", "th", "option", "dt", "dd") and open_[-1].tag == tag:
                names[open_.pop().tag] -= 1
            elements.append(element(tag, m.group(4), open_[-1]))
            open_.append(elements[-1])
            names[tag] += 1


def settle(parts: list[Run], elements: list[Element], weights: dict[str, float]) -> None:
    """Decides for every element whether it is beside the main text, what its words score and which article holds it.

    Words score the lowest weight of the elements around them; links without a weight are
    menus except in articles.  A name that marks menus and the like does not count for an
    element around the first heading, ``main`` or ``article`` that also has over half of the
    words outside other named elements: it is a frame of the whole page.
    """
    for part in parts:
        part.element.words += len(part.text.split())
    for e in reversed(elements[1:]):
        e.parent.words += e.words
        e.parent.has_article |= e.has_article or e.tag == "article"
    first = next((e for e in elements if e.tag in ("h1", "main", "article") and not e.apart), elements[0])
    for e in first.around():
        e.leads = True
    # Words of the outermost elements that are beside by their tag, or by a name that is no frame's.
    left_out, out = 0, set()
    for e in elements[1:]:
        if e.parent in out:
            out.add(e)
        elif e.apart or e.named and not e.leads:
            out.add(e)
            left_out += e.words
    total = elements[0].words - left_out
    for e in elements[1:]:
        up = e.parent
        e.beside = up.beside or e.apart or e.named and not (e.leads and 2 * e.words > total)
        e.score = min(up.score, weights.get(e.key, LINK_SCORE if e.tag == "a" and not e.in_article else WORD_SCORE))
        e.article = up.article or (e if e.tag == "article" or e.tag == "main" and not e.has_article else None)
        e.block = up.block if e.tag in INLINE else e


def best_stretch(parts: list[Run]) -> tuple[int, int]:
    """Begin and end of the contiguous texts with the highest sum of word and tag scores."""
    best = total = 0.0
    begin, span = 0, (0, 0)
    for i, part in enumerate(parts):
        beside = part.element.beside
        total += 0 if beside else TAG_SCORE * part.tags
        if total <= 0:
            total, begin = 0.0, i
        total += 0 if beside else part.element.score * len(part.text.split())
        if total > best:
            best, span = total, (begin, i + 1)
    return span


def paragraph_kind(e: Element) -> tuple[Element | None, str]:
    """The element that holds the block of ``e``, and the block's key: the same for paragraphs that stand beside each other."""
    return (e.block.parent.block, e.block.key) if e.block else (None, "")


def whole(parts: list[Run], begin: int, end: int) -> tuple[int, int]:
    """The stretch from ``begin`` to ``end``, grown to whole articles, to paragraphs like its own beside them, and to whole blocks."""
    texts = [(i, part.element) for i, part in enumerate(parts) if not part.element.beside and part.text.strip()]
    inside = [e for i, e in texts if begin <= i < end]
    articles = {e.article for e in inside} - {None}
    kinds = {paragraph_kind(e) for e in inside if e.score > 0}
    for i, e in texts:
        if e.article in articles or e.score > 0 and paragraph_kind(e) in kinds:
            begin, end = min(begin, i), max(end, i + 1)
    while 0 < begin < end and not parts[begin].block:
        begin -= 1
    while begin < end < len(parts) and not parts[end].block:
        end += 1
    return begin, end


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, joined by one space; empty if there are none.

    Inside the stretch only elements beside the main text are left out.
    """
    parts, elements = runs(html or "")
    settle(parts, elements, weights)
    blocks: list[list[str]] = [[]]
    new = False
    for part in parts[slice(*whole(parts, *best_stretch(parts)))]:
        new |= part.block
        if not part.element.beside:
            if new:
                blocks.append([])
            new = False
            blocks[-1].append(part.text)
    return " ".join(filter(None, (" ".join(unescape("".join(b)).split()) for b in blocks)))


def element_weights(labelled: list[tuple[str, str]]) -> dict[str, float]:
    """Word weights by element, from pages and their known main texts.

    An element in which most words are main text keeps the full weight, others less,
    down to that of a link.  Texts of under three words prove nothing, nor do those of
    menus and the like, which are left out anyway.
    """
    inside, outside = Counter(), Counter()
    for html, known in labelled:
        known = " ".join(known.split())
        parts, elements = runs(html)
        settle(parts, elements, {})
        for part in parts:
            words = unescape(part.text).split()
            if len(words) >= 3 and not part.element.beside:
                for key in {e.key for e in part.element.around()} - {"", "html", "body"}:
                    (inside if " ".join(words) in known else outside)[key] += len(words)
    share = {key: (inside[key] + 1) / (inside[key] + outside[key] + 1) for key in inside | outside}
    return {key: WORD_SCORE if s >= 0.5 else OUTSIDE_SCORE * (1 - 2 * s) for key, s in share.items()}


def labelled_pages(pages: DataFrame, documents: DataFrame, most: int = 300, chars: int = 60, max_chars: int = 200_000) -> list[tuple[str, str]]:
    """At most ``most`` pages, chosen by a hash of their id, with the documents that begin like their titles.

    Pages and documents are whole; those of over ``max_chars`` characters are not in the sample.
    """
    some = pages.where(F.length("html") <= max_chars).orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    some = some.select("page_id", "html", beginning(page_title(F.col("html")), chars).alias("begin")).where("begin != ''")
    texts = documents.where(F.length("text") <= max_chars).select(beginning(F.col("text"), chars).alias("begin"), "text")
    # The hint is safe: ``some`` has at most ``most`` rows of bounded length.
    found = texts.join(F.broadcast(some.select("begin").distinct()), "begin").groupBy("begin").agg(F.max("text").alias("text"))
    rows = some.join(found, "begin").select("page_id", "html", "text").collect()
    return [(r.html, r.text) for r in sorted(rows, key=lambda r: (r.page_id, r.html))]


def page_texts(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The pages' columns ``page_id`` and ``url`` with ``text`` and ``n_chars``.

    Null and empty pages give an empty text, repeated rows a row each, an empty table an
    empty one.  Further columns of ``pages`` are not returned, whatever their names.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [main_text(html, weights) for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {key}, url string, text string, n_chars bigint")


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return page_texts(pages, element_weights(labelled_pages(pages, spark.read.parquet(f"{tables_dir}/documents.parquet"))))
