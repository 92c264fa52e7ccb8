"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block becomes one line. The text lengths of
neighbouring lines are summed over a sliding window: the sum surges where the
main text begins and dives where it ends, and the lines between are kept.
Lines in elements that mark themselves as something else (menus, adverts,
comments and so on) count as empty, unless they hold most of the page's text.

The longest stretch of such text is the main block. If it lies in a marked
article, articles are kept whole, with their short lines, and nothing else is;
if it lies outside, articles are only teasers and are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# Characters in a window from which it counts as main text.
SURGE = 80
# Characters from which an element that holds most of a page's text is its body, not a sidebar or advert.
BODY = 400

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|noscript|template|textarea|select|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?>[^>"']+|"[^"]*"|'[^']*')*)(?:>|\Z)
      | <[a-z!?/][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that flow within a line.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt s samp "
                    "small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_ASIDE = frozenset("nav footer aside form menu dialog button head".split())
# Whole names in an element's class, id or role that mark it as something other than main text.
_ASIDE_MARKS = frozenset("ad ads ad-banner ad-slot advert advertisement adverts alert banner breadcrumb breadcrumbs comment comment-list "
                         "comments comments-area consent cookie cookie-banner cookie-notice cookies disqus disqus_thread footer menu modal nav "
                         "navbar navigation newsletter notice notices popup promo related related-posts replies share sharing sidebar signup "
                         "site-footer site-header site-nav social social-links sponsor sponsored subscribe toolbar".split())
# Marks of an article that only announces another page.
_TEASER_MARKS = frozenset("card preview teaser".split())


def _is_marked(name: str, rest: str, in_article: bool) -> bool:
    if not rest or name in ("html", "body", "main"):
        return False
    names = {w for groups in _MARKS.findall(rest) for w in "".join(groups).lower().split()}
    return bool(names & _ASIDE_MARKS) or ("header" in names and not in_article) or (name == "article" and bool(names & _TEASER_MARKS))


def page_lines(html: str, trusted: frozenset[int] = frozenset()) -> list[tuple[str, int, int]]:
    """The text of each block, the number of the article it lies in or 0, and what keeps it from being main text.

    That is 0 for nothing, -1 for the kind of its element, or the place in the
    page of the outermost element whose name marks it as something else; the
    marks of ``trusted`` elements don't count. Outside an article a line that
    holds only links can't be main text either.
    """
    lines: list[tuple[str, int, int]] = []
    parts: list[str] = []
    open_elements: list[tuple[str, int, int]] = []
    names: Counter = Counter()
    article = articles = aside = 0
    plain = False

    def end_line() -> None:
        nonlocal plain
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            lines.append((text, article, aside or (0 if article or plain else -1)))
        parts.clear()
        plain = False

    def add(text: str) -> None:
        nonlocal plain
        if text:
            parts.append(text)
            plain = plain or not (names["a"] or text.isspace())

    at = 0
    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        if not token["name"]:
            continue
        name = token["name"].lower()
        if name == "br":
            parts.append(" ")
        elif name not in _INLINE:
            end_line()
        if token["end"]:
            if names[name]:
                while True:
                    last, was_article, was_aside = open_elements.pop()
                    names[last] -= 1
                    if (was_article, was_aside) != (article, aside):
                        end_line()
                        article, aside = was_article, was_aside
                    if last == name:
                        break
        elif name not in _VOID:
            if name not in _INLINE and open_elements and open_elements[-1][0] == "p":
                last, was_article, was_aside = open_elements.pop()  # a block ends an open paragraph
                names[last] -= 1
                article, aside = was_article, was_aside
            open_elements.append((name, article, aside))
            names[name] += 1
            if name in _ARTICLE and not article:
                articles += 1
            kind = 0 if name == "main" else aside
            if name in _ASIDE or (name == "header" and not article):
                kind = kind or -1
            elif not kind and token.start() + 1 not in trusted and _is_marked(name, token["rest"], article):
                kind = token.start() + 1
            inner = (article or (articles if name in _ARTICLE else 0), kind)
            if inner != (article, aside):
                end_line()
                article, aside = inner
    add(html[at:])
    end_line()
    return lines


def _loud(length: np.ndarray) -> np.ndarray:
    """Lines between a surge and a dive of the text."""
    sums = np.convolve(length, np.ones(WINDOW, int))    # sums[i] covers the lines up to i
    return np.convolve(sums >= min(SURGE, sums.max()), np.ones(WINDOW, int), "valid") > 0


def main_text(html: str | None) -> str:
    """The lines between surges and dives of the text, joined by line feeds."""
    lines, trusted = page_lines(html or ""), frozenset()
    while True:
        # An element that holds most of the text is no sidebar, whatever its name.
        sizes: Counter = Counter()
        for text, _, aside in lines:
            sizes[aside] += len(text)
        total = sum(size for aside, size in sizes.items() if aside >= 0)
        large = [aside for aside, size in sizes.items() if aside > 0 and size >= BODY and 2 * size > total]
        if not large:
            break
        trusted |= {*large}
        lines = page_lines(html or "", trusted)
    length = np.array([0 if aside else len(text) for text, _, aside in lines])
    if not length.any():
        return ""
    article = np.array([number for _, number, _ in lines])
    loud = _loud(length)
    keep = loud & (length > 0)
    if article.any():
        stretch = np.cumsum(~loud)
        sizes = Counter()
        for number, at, n in zip(article[keep].tolist(), stretch[keep].tolist(), length[keep].tolist(), strict=True):
            sizes[number, at] += n
        number, _ = max(sizes, key=lambda k: (sizes[k], k[0] > 0))
        if number:
            keep = (article > 0) & (length > 0)
        else:
            length[article > 0] = 0
            keep = _loud(length) & (length > 0)
    return "\n".join(text for (text, _, _), kept in zip(lines, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. A null or empty page, or one
    without main text, has an empty text. Repeated rows and null ids and
    addresses are kept as they are, and other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).alias("html"))
            .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long"))
