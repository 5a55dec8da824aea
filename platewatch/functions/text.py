"""Whitespace handling that matches Python's notion of Unicode whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.config import WS_CHARS, WS_CLASS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode whitespace (``str.strip()``)."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def collapse_ws(c) -> Column:
    """Strip, then turn every inner whitespace run into one space."""
    return F.regexp_replace(strip_ws(c), f"{WS_CLASS}+", " ")


def remove_ws(c) -> Column:
    """Delete every whitespace character."""
    return F.regexp_replace(_col(c), f"{WS_CLASS}+", "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside array lambdas Catalyst does not share repeated subexpressions, so
    a stripped string used five times would be stripped five times; binding
    it to a lambda variable evaluates it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
