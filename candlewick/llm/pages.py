"""Main text of web pages without what their sites repeat on every page.

Each page is parsed into elements, and every subtree gets a hash of its markup
and text. Spark counts per host around how many different texts a subtree
stands: copies of an article share their subtrees as well, but not with other
articles. Subtrees around many texts are the template of the host and are
removed, together with parts whose tag or class says that they are no article
text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.sources.storage import run_dir, write_table

# Quotes only count after an equals sign; a tag or comment that nothing closes goes to the end of the page. No part is ever read twice.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# The end of a tag without content; in <a href=/> the slash is the address.
CLOSED = re.compile(r"""(?:^|["'\s]|(?:^|\s)[^\s=]+)/$""")

# Elements whose content is text up to their own end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
# Elements that never hold article text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "template", "dialog", "menu", "object", "canvas", *RAW}
# Names in a class, id or role with the same meaning, alone or with words of the second list: site-header is one, share-price isn't.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer",
    "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "respond", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "widget"}
NEUTRAL_NAMES = {
    "area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "global", "icons", "inner", "item", "items", "left",
    "link", "links", "list", "main", "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that don't begin a new block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
    "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
MAIN = {"article", "main"}
# Elements that are part of a sentence, list or table, or head a section. Articles share many of them by chance.
PARTS = {"caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tbody", "td", "tfoot", "th", "thead", "tr", *INLINE}

# Elements that hold the article's own words, which other articles may use as well.
PROSE = {"blockquote", "figure", "p", "pre", *PARTS}

#: Around so many texts of a host a subtree is always template, however large the host.
MANY_TEXTS = 1000


@dataclass(eq=False)
class Element:
    tag: str
    attributes: str = ""
    children: list[Element | str] = field(default_factory=list)
    #: Characters of text in it, of those in articles and of those in links; elements that are an aside by their tag don't count.
    n_text: int = 0
    n_article: int = 0
    n_link: int = 0
    #: Whether it holds the page's article or most of its text.
    wraps: bool = False
    #: Hash of the subtree, once ``find_marks`` has run.
    mark: int = 0

    @cached_property
    def aside(self) -> bool:
        if self.tag in ASIDE:
            return True
        if not self.attributes or self.wraps or self.tag in MAIN or self.tag in ("html", "body"):
            return False
        found = set()
        for name in " ".join("".join(n) for n in NAMES.findall(self.attributes)).lower().split():
            words = {w for w in re.split(r"[^a-z]+", name) if w}
            if not words - ASIDE_NAMES - NEUTRAL_NAMES:
                found |= words & ASIDE_NAMES
        # A menu can be that of a restaurant; one of the site consists of links.
        return bool(found - {"menu"}) or "menu" in found and 2 * self.n_link >= self.n_text


def elements(top: Element) -> list[Element]:
    """An element and all in it; each comes before those inside it. Pages can be nested deeper than Python can call."""
    found, todo = [], [top]
    while todo:
        found.append(todo.pop())
        todo += [c for c in found[-1].children if isinstance(c, Element)]
    return found


def parse(html: str) -> Element:
    """Tree of a page; unclosed elements end with their parent, stray end tags are ignored."""
    root = Element("html")
    # Open elements, each with the place of the open paragraph that a block inside it would end, and how many there are of each tag.
    path, opened, at = [(root, 0)], Counter(), 0

    def close(size: int) -> None:
        while len(path) > size:
            opened[path.pop()[0].tag] -= 1

    while found := MARKUP.search(html, at):
        if found.start() > at:
            path[-1][0].children.append(html[at:found.start()])
        at = found.end()
        if not (tag := (found["tag"] or "").lower()):
            continue
        if found["end"]:
            if opened[tag]:
                while path[-1][0].tag != tag:
                    close(len(path) - 1)
                close(len(path) - 1)
            continue
        if tag not in INLINE and path[-1][1]:
            close(path[-1][1])
        elif tag == path[-1][0].tag == "li":
            close(len(path) - 1)
        element = Element(tag, found["rest"].strip())
        path[-1][0].children.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
            element.children.append(html[at:end.start() if end else len(html)])
            at = end.end() if end else len(html)
        elif tag not in VOID and not CLOSED.search(element.attributes[-100:]):
            opened[tag] += 1
            path.append((element, len(path) if tag == "p" else path[-1][1] if tag in INLINE else 0))
    path[-1][0].children.append(html[at:])
    return find_wrappers(root)


def find_wrappers(page: Element) -> Element:
    """The page, with the elements marked that no class or id makes an aside: a name like has-sidebar can be that of the whole layout."""
    for element in reversed(elements(page)):
        for child in element.children:
            if isinstance(child, str):
                element.n_text += len(child.strip())
            elif child.tag not in ASIDE:
                element.n_text += child.n_text
                element.n_article += child.n_article
                element.n_link += child.n_link
        if element.tag in MAIN:
            element.n_article = element.n_text
        if element.tag == "a":
            element.n_link = element.n_text
    path = [page]
    while path:
        for child in path.pop().children:
            if isinstance(child, Element) and (2 * child.n_text > page.n_text or 2 * child.n_article >= page.n_article > 0):
                child.wraps = True
                path.append(child)
    return page


def find_marks(page: Element) -> None:
    """Gives every element the hash of its markup and text."""
    for element in reversed(elements(page)):
        h = blake2b(f"{element.tag}{element.attributes}".encode("utf-8", "replace"), digest_size=8)
        for child in element.children:
            h.update(child.mark.to_bytes(8, "big", signed=True) if isinstance(child, Element) else child.encode("utf-8", "replace"))
        element.mark = int.from_bytes(h.digest(), "big", signed=True)


def _mains(page: Element) -> list[Element]:
    """The outermost articles, in page order."""
    found, todo = [], [page]
    while todo:
        if (element := todo.pop()).tag in MAIN:
            found.append(element)
        else:
            todo += [c for c in reversed(element.children) if isinstance(c, Element) and not c.aside]
    return found


def subtrees(top: Element, article: bool) -> set[tuple[int, bool]]:
    """Marks of the subtrees that may be template, each with whether it is one of PARTS; in an article PROSE never is."""
    found, todo = set(), [top]
    while todo:
        inside = [c for c in todo.pop().children if isinstance(c, Element) and not c.aside]
        found |= {(c.mark, c.tag in PARTS) for c in inside if not article or c.tag not in PROSE}
        todo += inside
    return found


def blocks(top: Element, template: set[int], article: bool = False) -> list[str]:
    """Texts of the blocks in page order, without those of the template."""
    out, run, todo = [], [], [None, *reversed(top.children)]  # None ends a block
    while todo:
        if isinstance(part := todo.pop(), str):
            run.append(part)
            continue
        dropped = part is not None and (part.aside or part.mark in template and not (article and part.tag in PROSE))
        if part is None or dropped or part.tag not in INLINE:
            if text := " ".join(unescape("".join(run)).split()):
                out.append(text)
            run.clear()
        elif part.tag == "br":
            run.append(" ")
        if part is not None and not dropped:
            todo += [*([] if part.tag in INLINE else [None]), *reversed(part.children)]
    return out


def page_subtrees(html: str) -> tuple[bool, int, set[tuple[int, bool]]]:
    """Whether a page has an article, a hash of its text, and its subtrees that may be template."""
    page = parse(html)
    find_marks(page)
    mains = _mains(page)
    text = "\n".join(b for e in mains or [page] for b in blocks(e, set()))
    found = set().union(*(subtrees(e, bool(mains)) for e in mains or [page]))
    return bool(mains), int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True), found


def main_text(html: str, template: set[int]) -> str:
    page = parse(html)
    if template:
        find_marks(page)
    if not (mains := _mains(page)):
        return "\n\n".join(blocks(page, template))
    whole = "\n\n".join(b for m in mains for b in blocks(m, set()))
    left = "\n\n".join(b for m in mains for b in blocks(m, template, True)) if template else whole
    # Copies with small changes share most of their paragraphs around different texts; those are no template.
    return left if 2 * len(left) >= len(whole) else whole


def main_texts(pages: DataFrame, least_pages: int = 5, least_share: float = 0.3, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Article text of every page.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. A subtree belongs to
    the template of a host if it stands in at least ``least_pages`` different
    texts, and in as many as the square root of their number or MANY_TEXTS.
    Single parts of sentences, lists and tables need ``least_share`` of the texts.
    In articles neither they nor whole paragraphs are ever template. Texts of pages with and without an article are
    counted apart. An article keeps its template if that is more than half of
    it. Blocks are joined by an empty line. A null html is an empty page with an
    empty text; pages without a url share one host.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for h, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                article, body, marks = page_subtrees(html.as_py() or "")
                # The row without a subtree counts the text itself.
                found += [{"host": h, "article": article, "subtree": m, "part": part, "body": body} for m, part in [(None, False), *marks]]
            yield pa.RecordBatch.from_pylist(found, pa.schema([("host", pa.string()), ("article", pa.bool_()), ("subtree", pa.int64()), ("part", pa.bool_()), ("body", pa.int64())]))

    seen = rows.select("host", "html").mapInArrow(occurrences, "host string, article boolean, subtree long, part boolean, body long")
    folder = run_dir(pages.sparkSession, "page_subtrees")
    write_table(seen.groupBy("host", "article", "subtree", "part").agg(F.countDistinct("body").alias("n")).where(F.col("n") >= least_pages), folder)
    counts = pages.sparkSession.read.parquet(folder)
    sizes = counts.where("subtree is null").select("host", "article", F.col("n").alias("texts"))
    enough = F.when(F.col("part"), least_share * F.col("texts")).otherwise(F.least(F.sqrt("texts"), F.lit(float(MANY_TEXTS))))
    found = counts.where("subtree is not null").join(sizes, ["host", "article"]).where(F.col("n") >= enough).groupBy("host").agg(F.collect_set("subtree").alias("template"))
    # As a table its size is known, so Spark sends a small one to every task, and otherwise splits the pages of a large host.
    folder = run_dir(pages.sparkSession, "page_templates")
    write_table(found, folder)
    templates = pages.sparkSession.read.parquet(folder)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", set(t.as_py() or ())) for page, t in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return rows.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
