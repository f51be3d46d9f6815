"""Main text of web pages by tag-path ratios.

A page is read as blocks of text, each with the path of tags from the root to
it. Per path, text length and punctuation per block are summed up: articles
have long, punctuated blocks on one path, menus many short ones. Both ratios
are smoothed over neighbouring blocks, multiplied, and held against a threshold
that follows from their spread on the page. Paths above it are content, and so
is the rest of their container, such as headings and lists between paragraphs.
Where most content stands directly in the body, which holds the menus too, only
what lies between its first and last block is added, and headings just before.

Parts that declare themselves no content (navigation, forms, comments, adverts
and the like, by tag, role, class or id) take no part. Names such as has-sidebar
also mark wrappers of whole pages, and a form may enclose one: marked parts with
nearly all text are read, and so is an article inside a marked part if the page
has none elsewhere. Null and empty pages have
an empty text, and so has a page without content. Unclosed and misnested tags
are closed as browsers do in the common cases.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from zwatch.sources.tables import read_table

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements nested deeper than this count as standing side by side.
MAX_DEPTH = 100
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup, up to their end tag.
RAW = set("script style textarea title noscript template iframe svg math".split())
#: Elements that run on within a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var".split())
#: Elements that never hold an article's text.
ASIDE = set("nav footer aside button select dialog menu head".split())
#: Elements that a new one of the same kind closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Words in a class, id or role that mark a part as no content.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus\w*|"
    r"footer|login|masthead|menu|modal|navbar|navigation|nav|newsletter|notices?|pagination|popup|promo\w*|related|"
    r"replies|respond|search|share|sharing|sidebar|signup|site-header|social|sponsor\w*|subscribe|toolbar|widgets?)"
    r"(?:$|[\s_-])", re.I)
#: Names of parts that hold readers' texts, which may be longer than the article.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus\w*|replies|respond)(?:$|\s|[_-](?!open|closed|enabled))", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

#: Weights of a block's neighbours, from two before to two after.
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
#: A path is content from this share of the page's mean plus deviation.
THRESHOLD = 0.25
#: A marked part is a wrapper if it has most of the text, and so many times the text outside all marked parts.
WRAPPER = 5


class Block(NamedTuple):
    path: tuple[str, ...]
    #: A number for each element of the path, to tell equal paths apart.
    places: tuple[int, ...]
    text: str
    #: Numbers of the marked parts around the outermost article, and of those inside it or without one.
    outside: tuple[int, ...]
    marks: tuple[int, ...]
    in_article: bool


class Element(NamedTuple):
    name: str
    hidden: bool = False
    outside: tuple[int, ...] = ()
    marks: tuple[int, ...] = ()
    in_article: bool = False
    path: tuple[str, ...] = ()
    places: tuple[int, ...] = ()


def page_blocks(page: str, comments: set[int]) -> Iterator[Block]:
    """Every block outside navigation and the like, in page order; adds the numbers of marked parts for comments."""
    stack: list[Element] = []
    n_marks = 0
    parts: list[str] = []
    around = Element("")
    # No tag ends after the last bracket.
    at, last, n_elements = 0, page.rfind(">") + 1, 0

    def block():
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        return [Block(around.path, around.places, text, *around[2:5])] if text else []

    while at <= len(page):
        token = TOKEN.search(page, at, last)
        text = page[at:token.start()] if token else page[at:].partition("<!--")[0]
        if text and not (stack and stack[-1].hidden):
            if not parts:
                around = stack[-1] if stack else Element("")
            parts.append(text)
        if not token:
            break
        at, (closing, name, attributes) = token.end(), token.groups()
        if at == last and token[0].startswith("<!--") and not token[0].endswith("-->"):
            at = len(page)
        name = (name or "").lower()
        if name in ("br", "td", "th"):
            parts.append(" ")
        elif name and name not in INLINE:
            yield from block()
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].name == name), None)
            if depth is not None:
                del stack[depth:]
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name and name not in VOID and not attributes.endswith("/"):
            ends = SIBLINGS.get(name, set() if name in INLINE else {"p"})
            for i in range(len(stack) - 1, -1, -1) if ends else ():
                if stack[i].name in ends:
                    del stack[i:]
                    break
                if stack[i].name not in INLINE and stack[i].name != "p":
                    break
            names = " ".join("".join(m) for m in NAMES.findall(attributes)) if attributes else ""
            _, hidden, outside, marks, in_article, path, places = stack[-1] if stack else Element("")
            hidden = hidden or name in ASIDE or name == "header" and not any(x.name in ("article", "main") for x in stack)
            marked = bool(MARKED.search(names))
            if name == "main" or name == "article" and not marked:
                if not in_article:
                    outside, marks, in_article = marks, (), True
            elif name == "form" or marked and name not in ("html", "body", "article"):
                n_marks += 1
                marks += (n_marks,)
                if COMMENTS.search(names):
                    comments.add(n_marks)
            if name not in INLINE and name != "form":
                n_elements += 1
                path, places = (*path, name), (*places, n_elements)
            if len(stack) == MAX_DEPTH:
                stack.pop()
                path, places = path[:-2] + path[-1:], places[:-2] + places[-1:]
            stack.append(Element(name, hidden, outside, marks, in_article, path, places))
    yield from block()


def text_blocks(page: str) -> list[Block]:
    """Every block that isn't marked as no content, in page order."""
    comments: set[int] = set()
    blocks = list(page_blocks(page, comments))
    total = sum(len(b.text) for b in blocks)
    held: Counter[int] = Counter()
    for b in blocks:
        for mark in b.outside + b.marks:
            held[mark] += len(b.text)
    wrappers: set[int] = set()

    def free() -> int:
        return sum(len(b.text) for b in blocks if wrappers.issuperset(b.outside + b.marks))

    for mark in sorted(held):
        most = held[mark] == total if mark in comments else 2 * held[mark] > total
        if most and WRAPPER * free() <= held[mark]:
            wrappers.add(mark)
    articles: Counter[tuple[int, ...]] = Counter()
    for b in blocks:
        if b.in_article and wrappers.issuperset(b.marks):
            if wrappers.issuperset(b.outside):
                articles[()] += len(b.text)
            elif comments.isdisjoint(b.outside):
                articles[b.outside] += len(b.text)
    around = max(articles, key=articles.__getitem__, default=()) if held and not articles[()] else ()
    if 2 * articles[around] <= free():
        around = ()
    return [b for b in blocks if wrappers.issuperset(b.marks)
            and (wrappers.issuperset(b.outside) or b.outside == around)]


def main_text(page: str) -> str:
    """The content blocks of a page, joined by line feeds."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    paths = defaultdict(lambda: [0, 0, 0])
    for path, _, text, *_ in blocks:
        for i, x in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            paths[path][i] += x
    ratios = np.array([(paths[p][1] / paths[p][0], (1 + paths[p][2]) / paths[p][0]) for p, *_ in blocks])
    weight = np.convolve(np.ones(len(blocks)), SMOOTHING, "full")[2:-2]
    smooth = [np.convolve(r, SMOOTHING, "full")[2:-2] / weight for r in ratios.T]
    fused = np.sqrt(smooth[0] * smooth[1])
    scores = defaultdict(list)
    for (path, *_), score in zip(blocks, fused):
        scores[path].append(score)
    least = THRESHOLD * (fused.mean() + fused.std())
    content = {path for path, values in scores.items() if math.fsum(values) / len(values) >= least}
    # Elements that hold content; others with the same path may hold menus.
    holders = {b.places[-2] for b in blocks if b.path in content and len(b.path) > 3}
    direct = [i for i, (path, *_) in enumerate(blocks) if path in content and len(path) <= 3]
    first, last = (direct[0], direct[-1]) if direct else (0, -1)
    if 2 * sum(len(blocks[i].text) for i in direct) <= sum(len(b.text) for b in blocks if b.path in content):
        first, last = 0, -1
    while 0 < first <= last and HEADINGS.intersection(blocks[first - 1].path[-1:]):
        first -= 1
    return "\n".join(b.text for i, b in enumerate(blocks) if b.path in content or first <= i <= last
                     or not holders.isdisjoint(b.places[2:-1]))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of pages (page_id, url, html)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def run_extract_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder."""
    return extract_text(read_table(spark, folder, "pages"))
