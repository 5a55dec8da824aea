"""Extraction rules on hand-written pages, and a brute-force check on the test tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platewatch.operators import extract as X
from platewatch.schemas import LANDED_PAGES
from platewatch.sources.tables import read_reports

T = "2024-01-05 10:00:00"
TS = dt.datetime(2024, 1, 5, 10, 0, 0)


def _pages(spark, bodies):
    rows = [(i + 1, f"u{i}", b, "run", dt.datetime(2025, 5, 1, 0, 0, i), 200) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED_PAGES)


def _extract(spark, body):
    rows = X.extract_reports(_pages(spark, [body])).orderBy("ordinal").collect()
    return [(r.strategy, r.license_plate, r.author_name, r.comment_text) for r in rows]


CASES = [
    (f"WA 1234 · {T} jan blocks the lane", [(1, "WA 1234", "jan", "blocks the lane")]),
    (f"WA1234•{T} jan", [(1, "WA1234", "jan", "jan")]),
    (f"WA 1234 · {T} jan  two  gaps", [(1, "WA 1234", "jan", " two  gaps")]),
    (f"WA 1234 · {T}\nKR 55 · {T} ola hi", [(1, "WA 1234", "KR", f"55 · {T} ola hi")]),
    (f"WPI 12A3 · {T} jan hi", [(1, "A3", "jan", "hi")]),
    (f"ABCDE 12 · {T} jan hi", [(1, "BCDE 12", "jan", "hi")]),
    (f"<b>WA 1234</b>&nbsp;&middot; {T} <i>jan</i>hi there", [(1, "WA 1234", "janhi", "there")]),
    (f"WA 1234 · {T} jan hi\nKR 55 {T} ola yo", [(1, "WA 1234", "jan", "hi")]),
    (f"WA 1234 KR 55 seen {T} jan  two  gaps",
     [(2, "WA 1234", "jan", "two gaps"), (2, "KR 55", "jan", "two gaps")]),
    (f"WA 1234 {T}\njan hi", [(2, "WA 1234", "Anonymous", "")]),
    ("WA 1234" + "." * 181 + f"{T} jan hi", [(2, "WA 1234", "jan", "hi")]),
    ("WA 1234" + "." * 182 + f"{T} jan hi", []),
    (f"&lt;p&gt;{T} jan saw WA 1234&lt;/p&gt;", [(3, "WA 1234", "jan", "saw WA 1234")]),
    (f"<p>{T} jan saw WA 1234</p>", []),
    (f"AB {T} jan hi", []),
    ("WA 1234 · 2024-02-30 10:00:00 jan hi", []),
    (f"<script>WA 1 · {T} a b</script><!-- KR 2 · {T} a b -->", []),
]


@pytest.mark.parametrize("body,expected", CASES)
def test_extraction_cases(spark, body, expected):
    assert _extract(spark, body) == expected


def test_long_author_and_comment_are_cut(spark):
    rows = _extract(spark, f"WA 1234 · {T} " + "a" * 300 + " " + "b" * 1200)
    assert len(rows[0][2]) == 255 and len(rows[0][3]) == 1000


def test_elements_from_raw_html(spark):
    df = X.extract_elements(_pages(spark, [f"<div><p>{T} jan saw WA 1234</p></div>"]), markup="html")
    got = [(r.license_plate, r.author_name, r.comment_text) for r in df.collect()]
    # The wrapper with a single child matches as well as the child.
    assert got == [("WA 1234", "jan", "saw WA 1234")] * 2


def test_identical_rows_count_once_and_broken_pages_do_not_fail(spark):
    body = f"WA 1234 · {T} jan hi"
    pages = _pages(spark, [body, "<div><p <<< unclosed", None])
    dup = pages.unionByName(pages.limit(1))
    got = X.extract_reports(dup).collect()
    assert len(got) == 1 and got[0].report_date == TS


def test_rendered_reports_are_read_back(spark, sf_dir):
    """Stored reports written into pages, one comment per line, come back as the same rows."""
    plain = read_reports(spark, sf_dir).where(
        F.col("license_plate").rlike("^[A-Z]{2,3} [0-9]{4,5}$") & F.col("comment_text").rlike(r"^\w+( \w+)+$"))
    known = [(r.license_plate, r.report_date, f"user{r.id}", r.comment_text) for r in plain.orderBy("id").limit(400).collect()]
    bodies = ["\n".join(f"<p>{plate} &middot; {when} <b>{author}</b> {comment}</p>" for plate, when, author, comment in known[i:i + 20])
              for i in range(0, len(known), 20)]
    rows = X.extract_reports(_pages(spark, bodies)).orderBy("page_num", "ordinal").collect()
    assert len(known) > 50
    assert [(r.license_plate, r.report_date, r.author_name, r.comment_text) for r in rows] == known
