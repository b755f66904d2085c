"""Extract the main text of web pages by the distribution of text over their lines.

Markup is stripped first: each block element gives a line, and elements that never hold the article
(scripts, menus and the like) give none. Forms and elements labelled as adverts, reader comments,
sidebars and so on are left out too, unless they wrap the page, which shows by what is inside them
(the page's title, say) and not by their size; then only the labelled elements in them go.

Tags that only lay out the page leave gaps between stretches of lines. Text lengths without links are
summed over a sliding window of lines. The main text starts at the first stretch where the sum surges
and ends after the last, so menus before it and footers after it stay out. Short stretches in between
stay in unless they are mostly links, and so does the title before it.

Each article element has a surge and a dive of its own, so a short article beside a long one stays in.
Text around articles must surge by itself.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_LINES = 3
#: The sum surges where it has this share of the page's highest, or so many characters.
SURGE_SHARE = 0.2
SURGE_CHARS = 86

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"<]*+"|'[^'<]*+'|[^>])*+)>""", re.S)
LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is no markup: it ends at the closing tag, whatever stands before.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Elements that hold no article text.
APART = {"head", "nav", "footer", "aside", "menu", "dialog", "button", "select", "svg", "template", "object", "video", "audio", "canvas"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that begin a line in a stretch of text; all others but the inline ones leave a gap.
FLOW = {"blockquote", "br", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "ol", "p", "pre", "ul"}
ARTICLE = {"article", "main"}
#: Words in a class, id or role that mark an element as no part of the article.
APART_LABELS = {
    "ad", "ads", "adsense", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "login", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "promotion", "recommended", "related", "replies", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}

COMMENT_LABELS = {"comment", "comments", "disqus", "replies"}
#: Words before a label that make it a trait of the element, as in "has-sidebar".
TRAIT = re.compile(r"\b(?:has|no|with|without)[-_ ][\w-]*")
#: Words that mark lists of other articles.
LISTING_LABELS = {"promo", "promotion", "recommended", "related", "sponsor", "sponsored", "widget"}
#: What shows that a labelled element of a kind wraps the page: elements inside it, or a block of comments.
WRAPPED = {
    "comments": frozenset(),
    "listing": frozenset({"h1", "main"}),
    "form": frozenset({"h1", "main", "article", "comments", "nav", "header", "footer", "aside"}),
    "other": frozenset({"h1", "main", "article", "comments"}),
}


def _label_kind(name: str, attributes: str, in_article: bool) -> str | None:
    """The kind of a labelled element, as in ``WRAPPED``; None if it has no such label."""
    if name in ("main", "html", "body"):
        return None
    labels = " ".join(m[1] or m[2] or m[3] or "" for m in LABEL.finditer(attributes))
    words = set(re.split(r"[^a-z]+", TRAIT.sub("", re.sub("([a-z])([A-Z])", r"\1 \2", labels).lower()))) if labels else set()
    if not COMMENT_LABELS.isdisjoint(words):
        return "comments"
    if name == "article":
        return None if words.isdisjoint(("related", "promo")) else "listing"
    if name == "form":
        return "form"
    if not LISTING_LABELS.isdisjoint(words):
        return "listing"
    apart = not APART_LABELS.isdisjoint(words) or name not in INLINE and "header" in words and not in_article
    return "other" if apart else None


class Line(NamedTuple):
    text: str
    unlinked: int  # characters outside links
    stretch: int
    is_title: bool
    article: int  # number of the outermost article around it, or 0
    labelled: int  # the innermost labelled element around it, or -1


@dataclass
class Labelled:
    around: int  # the next labelled element around it, or -1
    kind: str
    wraps: bool = False


def _lines(html: str) -> tuple[list[Line], list[Labelled]]:
    """Text lines of the page, and its labelled elements from the outside in."""
    lines: list[Line] = []
    line: list[str] = []
    unlinked = stretch = 0
    in_link = is_title = False
    depth = articles = 0  # articles that are open, and outermost ones so far
    at = 0
    apart, nested = "", 0  # the element that is being left out, and how often its name is open in it
    labelled: list[Labelled] = []
    opened: Counter[str] = Counter()
    inside: list[tuple[str, int, int]] = []  # name, how often it was open before, and place of the labelled elements that are open
    places: dict[tuple[str, int], int] = {}

    def close(name: str) -> bool:
        """Whether the element was a labelled one; those left open in it end with it."""
        opened[name] = max(0, opened[name] - 1)
        start = places.get((name, opened[name]))
        if start is None:
            return False
        end_line()
        for other, level, _ in inside[start:]:
            del places[other, level]
        del inside[start:]
        return True

    def end_line() -> None:
        nonlocal unlinked, in_link
        if text := " ".join(unescape("".join(line)).split()):
            lines.append(Line(text, min(unlinked, len(text)), stretch, is_title, articles if depth else 0, inside[-1][2] if inside else -1))
        line.clear()
        unlinked, in_link = 0, False

    def holds(what: str) -> None:
        for _, _, i in inside:
            labelled[i].wraps |= what in WRAPPED[labelled[i].kind]

    def add(text: str) -> None:
        nonlocal unlinked
        line.append(text)
        if not in_link:
            unlinked += len(text.strip())

    while tag := TAG.search(html, at):
        if not apart:
            add(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), tag[1] == "/"
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if apart:
            if name == apart:
                nested += -1 if closing else 1
                if not nested:
                    apart = ""
            continue
        opens = not closing and name not in VOID and not tag[3].endswith("/")
        if opens and (name in APART or name == "header" and not depth):
            end_line()
            holds(name)
            apart, nested = name, 1
            continue
        if name == "a":
            in_link = not closing and "href" in tag[3].lower()
        if name not in INLINE:
            end_line()
            stretch += name not in FLOW
            is_title = name == "h1" and not closing
            if opened["p"] and name not in VOID:  # any block ends a paragraph
                close("p")
                if name == "p" and closing:
                    continue
        was_labelled = closing and close(name)
        kind = _label_kind(name, tag[3], depth > 0) if opens else None
        if opens and name not in INLINE:
            holds("comments" if kind == "comments" else name if kind is None else "")
        if kind is not None:
            end_line()
            labelled.append(Labelled(inside[-1][2] if inside else -1, kind))
            places[name, opened[name]] = len(inside)
            inside.append((name, opened[name], len(labelled) - 1))
        opened[name] += opens
        if name in ARTICLE and not was_labelled and kind is None:
            articles += not closing and not depth
            depth = max(0, depth + (-1 if closing else 1))
    if not apart:
        add(html[at:])
    end_line()
    return lines, labelled


def _without_labelled(lines: list[Line], labelled: list[Labelled]) -> list[Line]:
    """The lines outside labelled elements that do not wrap the page."""
    left_out: list[bool] = []
    for element in labelled:
        left_out.append(element.around >= 0 and left_out[element.around] or not element.wraps)
    return [line for line in lines if line.labelled < 0 or not left_out[line.labelled]]


def _densest(lines: list[Line]) -> int:
    """The highest sum over a window of the lines."""
    return max(sum(line.unlinked for line in lines[i : i + WINDOW_LINES]) for i in range(len(lines)))


def _between_surge_and_dive(lines: list[Line]) -> list[Line]:
    stretches = [list(s) for _, s in groupby(lines, lambda line: line.stretch)]
    sums = [_densest(s) for s in stretches]
    surge = min(SURGE_CHARS, SURGE_SHARE * max(sums, default=0))
    dense = [i for i, n in enumerate(sums) if n and n >= surge]
    if not dense:
        return []
    titles = [i for i in range(dense[0]) if any(line.is_title and line.unlinked for line in stretches[i])]
    first, last = max(titles, default=dense[0]), dense[-1]
    kept = [
        line for s in stretches[first : last + 1]
        if 2 * sum(line.unlinked for line in s) >= sum(len(line.text) for line in s) for line in s
    ]
    while kept and not kept[0].unlinked:
        kept.pop(0)
    while kept and not kept[-1].unlinked:
        kept.pop()
    return kept


def main_text(html: str) -> str:
    """The article of one page, its blocks joined by single spaces; empty if there is none."""
    lines = _without_labelled(*_lines(html))
    has_articles = any(line.article for line in lines)
    kept = []
    for article, part in groupby(lines, lambda line: line.article):
        part = list(part)
        if article or not has_articles or _densest(part) >= SURGE_CHARS:
            kept += _between_surge_and_dive(part)
    return " ".join(line.text for line in kept)


def main_text_column(html: Column) -> Column:
    """:func:`main_text` of a column; null html gives an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return extract(F.coalesce(html, F.lit("")))
