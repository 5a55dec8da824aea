"""Author handling: splitting a comment body and classifying author names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.config import AUTHOR_CUT, COMMENT_CUT, WS_CLASS
from platewatch.functions.text import let, strip_ws

# Author names that stand for "no name given".
ANONYMOUS_NAMES = ["Anonymous", "Anonim"]


def split_author_struct(body, mode: str = "space") -> Column:
    """struct<author_name, comment_text> of a comment body, as the extractors split it.

    ``space``: the stripped body is cut at its first U+0020; author is the part
    before it and the comment the unchanged rest.  Without a space both are the
    body.  ``whitespace``: the body is split on whitespace runs; the author is
    the first token (``Anonymous`` if there is none) and the comment the other
    tokens joined by single spaces.  Author and comment are then cut to 255 and
    1,000 characters.  A NULL body gives NULL for both.
    """
    col = F.col(body) if isinstance(body, str) else body

    def cut(author: Column, comment: Column) -> Column:
        return F.struct(F.substring(author, 1, AUTHOR_CUT).alias("author_name"),
                        F.substring(comment, 1, COMMENT_CUT).alias("comment_text"))

    if mode == "space":
        def parts(s: Column) -> Column:
            at = F.instr(s, " ")
            return cut(F.when(at > 0, F.substring_index(s, " ", 1)).otherwise(s),
                       F.when(at > 0, F.substring(s, at + 1, 1 << 30)).otherwise(s))
        return let(strip_ws(col), parts)
    if mode == "whitespace":
        def parts(words: Column) -> Column:
            at = F.instr(words, " ")
            return cut(F.when(words == "", F.lit("Anonymous"))
                       .when(at > 0, F.substring_index(words, " ", 1)).otherwise(words),
                       F.when(at > 0, F.substring(words, at + 1, 1 << 30)).otherwise(F.lit("")))
        return let(F.regexp_replace(strip_ws(col), f"{WS_CLASS}+", " "), parts)
    raise ValueError(f"unknown split mode {mode!r}")


def split_author(body, mode: str = "space") -> tuple[Column, Column]:
    """(author_name, comment_text) columns; see :func:`split_author_struct`."""
    parts = split_author_struct(body, mode)
    return parts["author_name"], parts["comment_text"]


def author_type(name) -> Column:
    """Class of an author name; the first rule that holds wins.

    ``Anonymous`` for exactly "Anonymous" or "Anonim"; ``Short Name/Initials``
    for three characters or fewer; ``Full Name`` for two capitalised ASCII words
    joined by one space; ``Other`` otherwise.
    """
    col = F.col(name) if isinstance(name, str) else name
    return (F.when(col.isin(*ANONYMOUS_NAMES), F.lit("Anonymous"))
            .when(F.length(col) <= 3, F.lit("Short Name/Initials"))
            .when(col.rlike("^[A-Z][a-z]+ [A-Z][a-z]+\\z"), F.lit("Full Name"))
            .otherwise(F.lit("Other")))


AUTHOR_TYPE_SQL = (
    "CASE WHEN {a} IN ('Anonymous', 'Anonim') THEN 'Anonymous' "
    "WHEN length({a}) <= 3 THEN 'Short Name/Initials' "
    "WHEN regexp_full_match({a}, '[A-Z][a-z]+ [A-Z][a-z]+') THEN 'Full Name' "
    "ELSE 'Other' END"
)


def author_type_sql(name_sql: str) -> str:
    """SQL text (DuckDB) of :func:`author_type`."""
    return AUTHOR_TYPE_SQL.format(a=name_sql)
