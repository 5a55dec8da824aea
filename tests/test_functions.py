"""Hand-worked cases for the column functions: regions, dates, authors, rounding, HTML."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from platewatch.functions.authors import author_type, split_author
from platewatch.functions.dates import parse_report_date
from platewatch.functions.html import html_to_text
from platewatch.functions.numeric import percent_round, ratio_round
from platewatch.functions.plates import normalized_plate, region_code
from platewatch.operators.elements import element_texts


def _one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_region_code_rules(spark):
    cases = {"WA 1234": "WA", "WA1234": "WA", "WA-123": "WA", "  wa 55a \t": "WA",
             "WWL 1234": "WWL", "ABCD 12": "ABC", "W 123": "W", "W0 ABC": "W", "WŁ 123": "W",
             "123 AB": "UNK", "ŁD 123": "UNK", "": "UNK", "UNK 12": "UNK", None: None}
    got = _one_col(spark, list(cases), region_code)
    assert got == list(cases.values())


def test_normalized_plate(spark):
    got = _one_col(spark, ["wa 12-34", "WA 1234", "Wa  1234 "], normalized_plate)
    assert got == ["WA1234", "WA1234", "WA1234"]


def test_parse_dates_layouts(spark):
    t = dt.datetime(2024, 1, 5, 10, 0, 0)
    d = dt.datetime(2024, 1, 5)
    cases = {"2024-01-05 10:00:00": t, "05.01.2024 10:00:00": t, "05-01-2024 10:00:00": t,
             "05/01/2024 10:00:00": t, "2024-01-05": d, "05.01.2024": d, "05-01-2024": d,
             "05/01/2024": d, "5.1.2024": d, "2024-01-05   \n 10:00:00": t,
             "2024-02-30": None, "0000-01-05": None, "2024/01/05": None, "05.01.24": None,
             "2024-01-05 10:00": None, "2024-01-05T10:00:00": None,
             "2024-01-05 10:00:60": None, "2024-01-05 24:00:00": None, None: None}
    assert _one_col(spark, list(cases), parse_report_date) == list(cases.values())


def test_parse_dates_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Warsaw")
        got = _one_col(spark, ["2024-03-31 02:30:00"], parse_report_date)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 31, 2, 30)]


def _split(spark, bodies, mode):
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    a, c = split_author(F.col("b"), mode)
    return [(r[0], r[1]) for r in df.select(a, c).collect()]


def test_split_author_space_mode(spark):
    got = _split(spark, ["jan blocks the lane", "jan", " jan  two  gaps ", "", None,
                         "x" * 300 + " " + "y" * 1200], "space")
    assert got[:5] == [("jan", "blocks the lane"), ("jan", "jan"), ("jan", " two  gaps"),
                       ("", ""), (None, None)]
    assert len(got[5][0]) == 255 and len(got[5][1]) == 1000


def test_split_author_whitespace_mode(spark):
    got = _split(spark, ["jan  two \t gaps", "jan", "", "  \n "], "whitespace")
    assert got == [("jan", "two gaps"), ("jan", ""), ("Anonymous", ""), ("Anonymous", "")]


def test_author_type(spark):
    names = ["Anonim", "Anonymous", "JK", "", "Jan Nowak", "Łukasz Żak", "anonymous", "Anonim ",
             "Jan Nowak\n"]
    got = _one_col(spark, names, author_type)
    assert got == ["Anonymous", "Anonymous", "Short Name/Initials", "Short Name/Initials",
                   "Full Name", "Other", "Other", "Other", "Other"]


def test_ratio_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (1, 8), (-1, 8), (5, 0), (6, 11)], "a long, b long")
    got = [r[0] for r in df.select(ratio_round("a", "b", 2)).collect()]
    assert got == [1.01, 0.13, -0.13, None, 0.55]
    pct = [r[0] for r in df.select(percent_round("a", "b")).collect()]
    assert pct[0] == 100.5 and pct[4] == 54.55


def test_html_to_text_rules(spark):
    pages = ["<b>WA 1234</b>&nbsp;&middot; x <i>jan</i>hi there",
             "<script>var a='</p>';</script><!-- KR 2 --><p>ok</p>\n  \n<p>x</p>  <p>y</p>",
             "&amp;lt;p&amp;gt; &apos;", "<!DOCTYPE html>\n<title>T</title><pre>  </pre>", None,
             "<div><p>unclosed <span>tags"]
    got = _one_col(spark, pages, html_to_text)
    assert got == ["WA 1234 · x janhi there", "ok\nx y", "&lt;p&gt; '", "\nT  ", None,
                   "unclosed tags"]


def test_html_to_text_of_unusual_markup(spark):
    pages = {"<p>&lstrok;&aogon;&eogon;&cacute;&period; a &middot b &#8222;c&#x201D; &#150;</p>": "łąęć. a · b „c” –",
             "<pre> \n  <b>x</b>  </pre>  <i>y</i>": " \n  x   y",
             "<p title=it's>a</p> <p class=\"k\" title=it's>b</p>": "a b",
             "<script>var a;</script x><p>seen</p>": "seen",
             "a\ue000b<![x[ y ]]>": "a\ue000b",
             "<template><p>no &period;</p></template>&period;": ".",
             "<a href='?a=1&b=2'>q & a</a>": "q & a"}
    assert _one_col(spark, list(pages), html_to_text) == list(pages.values())


# Made-up damaged pages of about a megabyte, with the visible text a browser would show.
DAMAGED = {
    "tags that never end": ("<p>x</p>" + "<b " * 350_000, "x"),
    "attributes": ("<p " + " ".join(f'a{i}="1"' for i in range(20_000)) + ">x</p>", "x"),
    "nested elements": ("<div>" * 100_000 + "x" + "</div>" * 100_000, "x"),
    "quotes left open": ("x" + "<a b=\"y' " * 100_000, "x"),
    "end tags that close nothing": ("<div>" * 50_000 + "x" + "</b>" * 200_000, "x"),
    "comment left open": ("x" + "<!-- " * 200_000, "x"),
    "scripts left open": ("x" + "<script>" * 100_000, "x"),
    "white space": ("<p>x" + " " * 1_000_000 + "y</p>", "x" + " " * 1_000_000 + "y"),
}


def test_damaged_pages_take_linear_time(spark):
    start = time.monotonic()
    assert _one_col(spark, [page for page, _ in DAMAGED.values()], html_to_text) == [text for _, text in DAMAGED.values()]
    for page, _ in DAMAGED.values():
        assert element_texts(page) == []
    assert time.monotonic() - start < 60


def test_elements_of_damaged_markup():
    assert element_texts("<div><p>WA 123<b></div><span>KR 5") == ["KR 5"]
    assert element_texts("</p><div><div>WA 123</b></div></div>") == ["WA 123"] * 2
    assert element_texts("<div>" * 60_000 + "WA 123") == ["WA 123"] * 50
