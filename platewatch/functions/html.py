"""Visible text of an HTML page, computed in the JVM with regular expressions.

The rules follow how an HTML parser reads a page and joins its text nodes:

* the doctype, comments, processing instructions and the content of
  ``script``, ``style`` and ``template`` elements are dropped;
* every tag is removed and the remaining text nodes are joined with no
  separator, so words in neighbouring tags fuse (``<i>jan</i>hi`` -> ``janhi``);
* a text node made only of ASCII whitespace becomes one newline if it held a
  newline, else one space (other text keeps its whitespace);
* character references (named, decimal, hex) are decoded exactly once at the
  end, so ``&amp;lt;p&amp;gt;`` gives ``&lt;p&gt;``.

Unclosed tags and ``</p>`` inside a script string never fail a row; an
unterminated tag, script, style, template or comment runs to the end of the page.

Only pages of plain markup are read this way.  All others (damaged tags,
preformatted text, references outside HTML 4) go to the reader in
``functions.markup``, which takes linear time whatever a page holds.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.markup import parsed_text

# Private-use character marking where markup stood, so that whitespace-only
# text nodes can be recognised after the markup is gone.  Pages that hold it
# themselves go to the parser.
_MARK = "\uE000"

_COMMENT = "(?s)<!--.*?(?:--!?>|\\z)"
_RAW_TEXT = "(?is)<(script|style|template)\\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\\1(?:[\\s/][^>]*)?>|\\z)"
_DECLARATION = "<[!?][^>]*>"
_TAG = "</?[A-Za-z](?:[^>\"']|\"[^\"]*\"|'[^']*')*+>"
# All markup in one left-to-right pass: whichever construct starts first wins,
# so "<!--" inside a script string stays script content, and a tag inside a
# comment stays comment, as an HTML parser reads them.
_MARKUP = "|".join([_COMMENT, _RAW_TEXT.replace("(?is)", "(?is:") + ")", _DECLARATION, _TAG])
_NODE_WITH_NEWLINE = f"(?<=^|{_MARK})[ \\t\\r\\f]*\\n[ \\t\\n\\r\\f]*(?={_MARK}|\\z)"
_NODE_OF_SPACES = f"(?<=^|{_MARK})[ \\t\\r\\f]+(?={_MARK}|\\z)"

# References that decode_entities reads: HTML 4 names and plain character numbers.
_PLAIN_REFERENCE = ("(?:" + "|".join(sorted({*name2codepoint, "apos"})) +
                    "|#0*(?:3[2-9]|[4-9][0-9]|1[01][0-9]|12[0-6]|1[6-9][0-9]|[2-9][0-9]{2}|[1-9][0-9]{3})"
                    "|#[xX]0*(?:[2-6][0-9a-fA-F]|7[0-9a-eA-E]|[a-fA-F][0-9a-fA-F]|[1-9a-fA-F][0-9a-fA-F]{2}"
                    "|[1-9a-cA-C][0-9a-fA-F]{3}));")
_PLAIN_ATTRIBUTE = "\\s++[^\\s\"'<>=/]++(?:=(?:\"[^\"]*+\"|'[^']*+'|[^\\s\"'<>=]++))?+"
# A whole page that the expressions above read rightly.  Every group is
# possessive: one pass over the page, without recursion and without going back.
_PLAIN_PAGE = "\\A(?:" + "|".join([
    f"[^<&{_MARK}]++",
    f"&(?:{_PLAIN_REFERENCE}|(?![A-Za-z#]))",
    "<!--(?:[^-]++|-(?!-))++-->",
    "<![A-Za-z][^>]*+>",
    f"<script(?:{_PLAIN_ATTRIBUTE})*+>(?:[^<]++|<(?!/script))*+</script>",
    f"<style(?:{_PLAIN_ATTRIBUTE})*+>(?:[^<]++|<(?!/style))*+</style>",
    f"<(?!(?i:pre|textarea|template|script|style)\\b)[A-Za-z][A-Za-z0-9]*+(?:{_PLAIN_ATTRIBUTE})*+\\s*+/?+>",
    "</[A-Za-z][A-Za-z0-9]*+\\s*+>",
    "<(?![A-Za-z/!?])",
]) + ")*+\\z"


def html_to_text(html) -> Column:
    """Visible text of an HTML string column; NULL stays NULL."""
    col = F.col(html) if isinstance(html, str) else html
    plain = col.rlike(_PLAIN_PAGE)
    s = F.regexp_replace(col, _MARKUP, _MARK)
    s = F.regexp_replace(s, _NODE_WITH_NEWLINE, "\n")
    s = F.regexp_replace(s, _NODE_OF_SPACES, " ")
    s = F.regexp_replace(s, _MARK, "")
    return F.coalesce(parsed_text(F.when(~plain, col)), F.when(plain, decode_entities(s)))


def decode_entities(text) -> Column:
    """Decode HTML character references once (HTML 4 names, decimal and hex).

    ``&apos;`` is not an HTML 4 name, so it is replaced first; no other
    reference can produce the text ``&apos;``.
    """
    col = F.col(text) if isinstance(text, str) else text
    pre = F.replace(col, F.lit("&apos;"), F.lit("'"))
    return F.call_function("reflect", F.lit("org.apache.commons.text.StringEscapeUtils"),
                           F.lit("unescapeHtml4"), pre)
