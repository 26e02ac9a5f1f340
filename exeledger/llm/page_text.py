"""The main text of web pages, by two passes of rules over their blocks.

A page is cut into blocks at block-level tags. First, containers that name their role (menus,
footers, adverts, articles) decide their blocks, unless they wrap most of the page, and of the rest
those with enough text tell by their share of links and of function words. Then blocks too short or unclear
to tell take the label of the nearest decided neighbour. Names come first because notices and comments read
like articles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

EXTRACTED = "page_id long, url string, text string, n_chars long"

#: Elements without readable text.
HIDDEN = "script|style|template|noscript|iframe|object|svg|math|canvas|textarea|title|select"
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option"
    " p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Of these, the ones that hold other blocks and so can carry a role.
CONTAINERS = BLOCKS - frozenset("br hr p h1 h2 h3 h4 h5 h6 html body".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head menu nav".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Words in a class, id or role that name a part around the article.
BOILERPLATE_NAMES = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo\w*|related|replies|"
    r"respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])",
    re.I,
)
#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux avec ce dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der die ein eine ist mit nicht sich und von zu im für "
    "al como con del el es las lo los más no para por se su una y".split()
)
#: How a line about rights begins, which stands below an article.
RIGHTS = re.compile(r"©|\(c\) |copyright\b", re.I)
LETTERS = re.compile(r"[^\W\d_]+")
LONG_BLOCK = 70
MIN_FUNCTION_WORDS = 0.15
MAX_LINKS = 0.5

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>|<[/!?]?[a-z][^>]*>|<[!?][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


class Block(NamedTuple):
    text: str
    linked: int
    role: bool | None  # part of an article, of what surrounds it, or unknown


class Container:
    """An element that holds blocks, and how much text stands in it, in all and in articles."""

    def __init__(self, name: str, attributes: str, outer: Container | None):
        self.name, self.outer = name, outer
        named = any(BOILERPLATE_NAMES.search(value) for value in _NAMES.findall(attributes))
        self.around = named or name in BOILERPLATE_TAGS
        self.article = name in ARTICLE_TAGS and not named
        self.in_article = self.article or outer is not None and outer.in_article
        self.chars = self.article_chars = 0
        self.role: bool | None = None


def blocks(html: str) -> Iterator[Block]:
    """Blocks with text in page order, white space within them as single spaces."""
    containers: list[Container] = []
    found: list[tuple[str, int, Container | None]] = []
    inner: Container | None = None
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked = link_depth = at = 0

    def end_block() -> None:
        if text := " ".join("".join(parts).split()):
            found.append((text, linked, inner))

    for tag in _MARKUP.finditer(html):
        if tag.start() > at:
            parts.append(unescape(html[at : tag.start()]))
            linked += len(parts[-1]) if link_depth else 0
        at = tag.end()
        closing, name, attributes = tag[2], (tag[3] or "").lower(), tag[4]
        if name == "a":
            link_depth = 0 if closing else 1
        if name not in BLOCKS:
            continue
        end_block()
        parts, linked = [], 0
        if name == "body":
            inner = None
            open_names.clear()
        elif name in CONTAINERS and not closing:
            inner = Container(name, attributes, inner)
            containers.append(inner)
            open_names[name] += 1
        elif closing and open_names[name]:
            ended = ""
            while ended != name:
                ended, inner = inner.name, inner.outer
                open_names[ended] -= 1
    parts.append(unescape(html[at:]))
    end_block()
    _give_roles(containers, found)
    for text, linked, container in found:
        yield Block(text, linked, container.role if container else None)


def _give_roles(containers: list[Container], found: list[tuple[str, int, Container | None]]) -> None:
    """Decide which containers, listed from the outside in, are an article or stand around one.

    A part around the article stays one all the way down; a header inside an article belongs to it.
    What holds most of the page's text, and of its articles' text, only wraps the page and has no role
    of its own. An article inside a part around it counts if the page has no other.
    """
    for text, _, container in found:
        if container:
            container.chars += len(text)
            container.article_chars += len(text) * container.in_article
    articles = sum(c.article_chars for c in containers)
    for c in reversed(containers):
        if c.outer:
            c.outer.chars += c.chars
            c.outer.article_chars += c.article_chars
    total = sum(len(text) for text, _, _ in found)
    for inside in (False, True):
        for c in containers:
            outer = c.outer.role if c.outer else None
            wrapper = 2 * c.chars > total and 2 * c.article_chars >= articles
            if (c.around or c.name == "header" and not outer) and not wrapper:
                c.role = False
            elif outer is False and not (inside and c.article):
                c.role = False
            else:
                c.role = True if c.article else outer
        if any(c.role and c.chars for c in containers):
            return


def judged(block: Block) -> bool | None:
    """Main text or not, as far as the block alone tells."""
    if block.role is not None:
        return block.role
    if block.linked > MAX_LINKS * len(block.text) or RIGHTS.match(block.text):
        return False
    if len(block.text) < LONG_BLOCK:
        return None
    words = LETTERS.findall(block.text.lower())
    return True if sum(w in FUNCTION_WORDS for w in words) >= MIN_FUNCTION_WORDS * len(words) else None


def main_text(html: str | None) -> str:
    """The blocks of the article joined by spaces, empty if there is none."""
    found = list(blocks(html or ""))
    labels = [judged(b) for b in found]
    if not any(labels):
        # Nothing is surely text: what isn't surely something else is.
        return " ".join(b.text for b, label in zip(found, labels) if label is None)
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, after = [], 0
    for i, block in enumerate(found):
        while after < len(decided) and decided[after] < i:
            after += 1
        near = [labels[n] for n in _nearest(decided, after, i)]
        # Between text and something else at equal distance, a short block counts as text.
        if any(near):
            kept.append(block.text)
    return " ".join(kept)


def _nearest(decided: list[int], after: int, i: int) -> list[int]:
    around = decided[max(0, after - 1) : after + 1]
    least = min(abs(n - i) for n in around)
    return [n for n in around if abs(n - i) == least]


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    A null or empty page, or one without main text, has an empty text. Rows are independent.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch["html"].map(main_text, na_action=None)
            yield batch[["page_id", "url"]].assign(text=text, n_chars=text.str.len().astype("int64"))

    return pages.select("page_id", "url", "html").mapInPandas(extract, EXTRACTED)
