"""Crawl accounting on pages with known comments, and against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from platewatch.operators import crawl
from platewatch.schemas import CRAWL_RUNS, LANDED_PAGES
from platewatch.sources.tables import read_pages, read_runs
from tests.conftest import canonical, duck


def test_page_audit_of_known_pages(spark):
    line = "WA 1234 · 2024-01-05 10:00:00 jan hi"
    at = [dt.datetime(2025, 5, 1, 0, 0, i) for i in range(9)]
    pages = spark.createDataFrame([
        (1, "u", f"{line}\n{line} there", "a", at[0], 200),
        (2, "u", None, "a", at[1], 500), (2, "u", f"WA 1234 seen {line[10:]}", "a", at[2], 200),
        (6, "u", "nothing here", "a", at[3], 200), (6, "u", "nothing here", "a", at[3], 200),
        (1, "u", line, "b", at[4], 200)], LANDED_PAGES)
    runs = spark.createDataFrame([("a", 1, 2, at[0], at[5], False), ("a2", 6, 5, at[0], at[5], True), ("b", 1, 1, at[0], None, False)],
                                 CRAWL_RUNS)
    # Fetches, failed fetches, extractor, rows found, saved and rejected, empty-page warning.
    assert canonical(crawl.page_audit(runs, pages).collect()) == canonical([
        ("a", 1, 1, 0, 1, 2, 2, 0, False), ("a", 2, 1, 1, 2, 1, 1, 0, False), ("b", 1, 1, 0, 1, 1, 1, 0, False)])
    late = spark.createDataFrame([("a", 6, 7, at[0], at[5], False)], CRAWL_RUNS)
    assert canonical(crawl.page_audit(late, pages).collect()) == canonical([
        ("a", 6, 1, 0, None, 0, 0, 0, True), ("a", 7, 0, 0, None, 0, 0, 0, False)])


def test_run_summary_laws(spark, sf_dir):
    runs, pages = read_runs(spark, sf_dir), read_pages(spark, sf_dir)
    audit = crawl.page_audit(runs, pages)
    summary = {r.run_id: r for r in crawl.run_summary(runs, pages, audit).collect()}
    assert set(summary) == {r.run_id for r in runs.collect()}
    for r in summary.values():
        if r.end_page < r.start_page:
            assert r.progress_pct is None and r.processed_pages == 0
        else:
            assert 0 <= r.processed_pages <= r.end_page - r.start_page + 1
    mix = crawl.strategy_mix_by_run(audit).collect()
    for m in mix:
        assert m.pages_strategy_1 + m.pages_strategy_2 + m.pages_strategy_3 + m.pages_empty == m.pages_fetched


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_missing_and_refetch_match_sql(spark, data_root, which):
    tables = f"{data_root}/{which}"
    runs, pages = read_runs(spark, tables), read_pages(spark, tables)
    con = duck(tables)
    assert canonical(crawl.missing_pages(runs, pages).collect()) == \
        canonical(con.execute(crawl.MISSING_PAGES_SQL).fetchall())
    got = {r.page_num: (r.url, r.failed_attempts) for r in crawl.refetch_list(runs, pages).collect()}
    exp = {r[0]: (r[1], r[2]) for r in con.execute(crawl.REFETCH_LIST_SQL).fetchall()}
    assert got == exp


def test_reject_summary_and_page_ranges_on_known_rows(spark):
    rows = [("a", 2, 0, "W2", "bad"), ("a", 1, 1, "W1", "bad"), ("a", 1, 0, "W0", "bad"), ("a", 1, 2, "W3", None), ("b", 1, 0, "W4", "worse")]
    frame = spark.createDataFrame(rows, "run_id string, page_num long, ordinal int, license_plate string, reject_reason string")
    got = crawl.reject_summary(frame.selectExpr("*", "CAST(NULL AS timestamp) AS fetched_at"))
    assert {tuple(r) for r in got.collect()} == {("a", "bad", 3, 2, "W0"), ("b", "worse", 1, 1, "W4")}
    runs = spark.createDataFrame([("a", 5, 4), ("b", 7, 7), ("c", 1, 250_000)], "run_id string, start_page long, end_page long")
    counts = crawl.run_pages(runs).groupBy("run_id").agg({"page_num": "sum", "*": "count"}).collect()
    assert {(r[0], r["sum(page_num)"], r["count(1)"]) for r in counts} == {("b", 7, 1), ("c", 250_000 * 250_001 // 2, 250_000)}
