"""Element walk for the third extractor: text of single-string div, p and span elements.

This is the one step that needs a real HTML tree, so it runs in Python inside an
Arrow-batched pandas UDF, in linear time whatever a page holds.  It only receives pages on which the two regular-expression extractors found
nothing; every other page is passed as NULL and costs nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platewatch.functions.markup import PREFORMATTED, text_node, tokens

# Elements that never have content, so they are never left open.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr", "basefont", "bgsound", "frame", "keygen",
    "menuitem", "spacer",
])
# Element names the extractor looks at, and the prefix a plate starts with.
ELEMENT_NAMES = frozenset(["div", "p", "span"])
PLATE_HINT = re.compile(r"[A-Z]{2,3}\s*[0-9]")
MAX_ELEMENTS = 50


class _Element:
    """An element with its text nodes (``str``), elements and other nodes (``None``) in order."""

    __slots__ = ("name", "children", "single")

    def __init__(self, name: str):
        self.name = name
        self.children: list[str | _Element | None] = []
        # The element's one string, reached through a chain of single children.
        self.single: str | None = None


def _elements(markup: str) -> list[_Element]:
    """All elements in page order, each with ``single`` worked out."""
    root = _Element("")
    elements, opened, names = [], [root], Counter()
    for kind, value, _ in tokens(markup):
        if kind in ("start", "empty"):
            element = _Element(value)
            elements.append(element)
            opened[-1].children.append(element)
            if kind == "start" and value not in VOID_ELEMENTS:
                opened.append(element)
                names[value] += 1
        elif kind == "end":
            # A tag that closes nothing is skipped; others close what stands open inside.
            while names[value]:
                closed = opened.pop().name
                names[closed] -= 1
                if closed == value:
                    break
        else:
            preformatted = any(names[name] for name in PREFORMATTED)
            opened[-1].children.append(None if kind == "other" else text_node(value, preformatted))
    # Children come after their parents, so going backwards finds their strings first.
    for element in reversed(elements):
        if len(element.children) == 1:
            child = element.children[0]
            element.single = child.single if isinstance(child, _Element) else child
    return elements


def element_texts(markup: str | None, limit: int = MAX_ELEMENTS) -> list[str]:
    """Texts of the first ``limit`` div/p/span elements whose single string holds a plate prefix."""
    found = (e.single for e in _elements(markup or "")
             if e.name in ELEMENT_NAMES and e.single is not None and PLATE_HINT.search(e.single))
    return list(islice(found, limit))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _element_texts_udf(markup: pd.Series) -> pd.Series:
    return markup.map(lambda m: element_texts(m) if isinstance(m, str) else [])


def element_texts_col(markup) -> Column:
    """Column of element texts (array<string>); NULL input gives an empty array."""
    col = F.col(markup) if isinstance(markup, str) else markup
    return _element_texts_udf(col)
