"""Page sources: whole-file HTML pages, range gaps, and arbitrary text that must never fail."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.operators.extract import extract_reports, page_text
from platewatch.schemas import LANDED_PAGES
from platewatch.sources.pages import missing_in_range, read_page_files

T = "2024-01-05 10:00:00"


def test_read_page_files_and_gaps(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    (folder / "page-1.html").write_text(f"<div><b>WA 1234</b> &middot; {T} jan hi</div>", encoding="utf-8")
    (folder / "page-3.html").write_text("<p>no comments</p>", encoding="utf-8")
    pages = read_page_files(spark, str(folder), run_id="files")
    got = sorted((r.page_num, r.url) for r in pages.collect())
    assert got == [(1, "https://plates.example/komentarze"), (3, "https://plates.example/komentarze?p=3")]
    rows = extract_reports(pages).collect()
    assert [(r.page_num, r.license_plate, r.author_name) for r in rows] == [(1, "WA 1234", "jan")]
    gaps = sorted(r.page_num for r in missing_in_range(spark, pages, 1, 4).collect())
    assert gaps == [2, 4]


# Page fragments mixing markup, entities, timestamps and plates; a page is a
# random sequence of them (content made up for the test).
FRAGMENTS = list("<>/&;#pdivspan!- \n\t·•WAKR0123456789:.abc\"'=") + [
    "&lt;", "&middot;", "<p>", "</p>", "<script>", "<!--", "-->", T, "WA 1234", "\u00a0", "😡", "\x00"]
markup = st.lists(st.sampled_from(FRAGMENTS), max_size=200).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(markup, min_size=1, max_size=30))
def test_arbitrary_pages_never_fail(spark, bodies):
    rows = [(i + 1, "u", b, "r", None, 200) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, LANDED_PAGES)
    texts = page_text(df).collect()
    assert len(texts) == len(bodies)
    found = extract_reports(df).collect()
    assert all(r.report_date is not None for r in found)


def test_scan_pages_at_both_formats(spark, sf_dir, tmp_path):
    from platewatch.sources.pages import scan_pages_at
    some = scan_pages_at(spark, f"{sf_dir}/landed_pages.parquet", start=3, end=7).collect()
    assert some and all(3 <= r.page_num <= 7 for r in some)
    folder = tmp_path / "html"
    folder.mkdir()
    for n in (1, 2, 5):
        (folder / f"{n}.html").write_text("<p>x</p>", encoding="utf-8")
    got = sorted(r.page_num for r in scan_pages_at(spark, str(folder), "html", start=2).collect())
    assert got == [2, 5]
