"""Linear-time reader of HTML pages, and the visible text of pages with unusual markup.

:func:`tokens` walks a page once.  It is always in one of a few states (text,
tag, comment, raw text of a script or style element) and never goes back, so a
damaged page costs no more than a sound one.  What a page leaves open runs to
its end, as in a browser.

Most pages have plain markup; ``functions.html`` reads those with expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_SPACE = " \t\n\r\f"
HIDDEN = frozenset(["script", "style", "template"])
PREFORMATTED = frozenset(["pre", "textarea"])

_MARKUP_START = re.compile(r"<(?=[A-Za-z/!?])")
_TAG_NAME = re.compile(r"[^\s/>]*")
# Up to the end of a tag, or over one attribute value: quotes only count after "=".
_IN_TAG = re.compile(r"""[^>=]*+(?:>|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+)|\Z)""")
_COMMENT_END = re.compile(r"--!?>|\Z")
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE) for name in ("script", "style")}


def _tag_end(html: str, at: int) -> int:
    """Place after the ``>`` that ends a tag, or -1 if the page ends first."""
    while at < len(html):
        at = _IN_TAG.match(html, at).end()
        if html[at - 1] == ">":
            return at
    return -1


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, value, attributes)`` in page order; attributes are the unread rest of a tag, else empty.

    Kinds are ``text`` (references decoded), ``raw`` (inside script and style),
    ``start`` and ``end`` (name of the tag in lower case), ``empty`` (a start tag
    that closes itself) and ``other`` (comments, declarations).
    """
    at = 0
    while at < len(html):
        found = _MARKUP_START.search(html, at)
        start = found.start() if found else len(html)
        if start > at:
            yield "text", unescape(html[at:start]), ""
        if not found:
            return
        closing = html.startswith("/", start + 1)
        name_start = start + 1 + closing
        if html.startswith("<!--", start):
            # A comment may end right after it starts: <!--> and <!--->.
            end = _COMMENT_END.search(html, start + 2)
            yield "other", html[start + 4:end.start()], ""
            at = end.end()
        elif not html[name_start:name_start + 1].isalpha() or not html[name_start:name_start + 1].isascii():
            end = html.find(">", start)
            at = len(html) if end < 0 else end + 1
            yield "other", html[start + 2:at - 1], ""
        else:
            name = _TAG_NAME.match(html, name_start)
            at = _tag_end(html, name.end())
            if at < 0:
                return
            tag = name[0].lower()
            kind = "end" if closing else "empty" if html[at - 2] == "/" else "start"
            yield kind, tag, html[name.end():at - 1]
            if not closing and tag in _RAW_END:
                end = _RAW_END[tag].search(html, at).start()
                if end > at:
                    yield "raw", html[at:end], ""
                at = end


def text_node(text: str, preformatted: bool) -> str:
    """A text node as it counts: white space alone becomes one line feed or space."""
    if preformatted or text.strip(ASCII_SPACE):
        return text
    return "\n" if "\n" in text else " "


def visible_text(html: str) -> str:
    """Text nodes outside script, style and template elements, joined without separator."""
    texts: list[str] = []
    opened: Counter[str] = Counter()
    for kind, value, _ in tokens(html):
        if kind == "text" and not opened["template"]:
            texts.append(text_node(value, any(opened[name] for name in PREFORMATTED)))
        elif kind in ("start", "empty"):
            opened[value] += 1
        elif kind == "end" and opened[value]:
            opened[value] -= 1
    return "".join(texts)


def parsed_text(html: Column) -> Column:
    """Visible text by the page reader; NULL stays NULL and costs nothing."""

    @F.pandas_udf("string")
    def parse(pages: pd.Series) -> pd.Series:
        return pages.map(visible_text, na_action="ignore")

    return parse(html)
