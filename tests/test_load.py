"""The scheduled load, its commits and its ids, on the sample tables and on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from platewatch.operators.ingest import candidates
from platewatch.operators.load import load_new_reports
from platewatch.schemas import REPORT_KEY
from platewatch.sources import store
from platewatch.sources.commits import TableSet, publish, published, reserve_ids
from platewatch.sources.tables import read_pages, read_reports, table_path


@pytest.fixture
def tables(spark, odd_dir, tmp_path):
    stored = {name: table_path(odd_dir, name) for name in ("plate_reports", "regional_statistics")}
    return TableSet(spark, str(tmp_path / "tables")).commit({}, stored)


def test_a_load_adds_each_missing_report_once(spark, odd_dir, tables):
    pages, before = read_pages(spark, odd_dir), read_reports(spark, odd_dir)
    result = {r.region_code: r for r in load_new_reports(pages, tables).collect()}
    after = TableSet(spark, tables.root)
    reports = after.read("plate_reports")
    known = {tuple(r) for r in before.select(*REPORT_KEY).collect()}
    wanted = {tuple(r) for r in candidates(pages).where("reject_reason IS NULL").select(*REPORT_KEY).collect()} - known
    assert reports.count() == before.count() + len(wanted) > before.count()
    assert {tuple(r) for r in reports.select(*REPORT_KEY).collect()} == known | wanted
    assert reports.select("id").distinct().count() == reports.count()
    counts = {r.region_code: r["count"] for r in before.groupBy("region_code").count().collect()}
    assert sum(r.added_reports for r in result.values()) == len(wanted)
    assert all(r.report_count - r.added_reports == counts.get(code, 0) for code, r in result.items() if code in counts or r.added_reports)
    rejected = candidates(pages).where("reject_reason IS NOT NULL").count()
    assert (after.read("quarantine").count() if rejected else 0) == rejected

    again = {r.region_code: r for r in load_new_reports(pages, after).collect()}
    assert {code: (0, r.report_count) for code, r in result.items()} == {code: (r.added_reports, r.report_count) for code, r in again.items()}
    newest = TableSet(spark, tables.root)
    assert newest.read("plate_reports").count() == reports.count()
    assert (newest.read("quarantine").count() if rejected else 0) == rejected


def test_a_run_that_dies_leaves_the_old_state(spark, odd_dir, tables, monkeypatch):
    before = tables.read("plate_reports").count()

    def killed(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(TableSet, "commit", killed)
    with pytest.raises(KeyboardInterrupt):
        load_new_reports(read_pages(spark, odd_dir), tables)
    monkeypatch.undo()
    state = TableSet(spark, tables.root)
    assert (state.version, state.read("plate_reports").count(), state.read("quarantine")) == (1, before, None)
    assert load_new_reports(read_pages(spark, odd_dir), state).agg(F.sum("added_reports")).first()[0] > 0


def test_only_one_of_two_runs_commits(spark, tables):
    other = TableSet(spark, tables.root)
    tables.commit({"quarantine": "a"}, {})
    with pytest.raises(RuntimeError):
        other.commit({"quarantine": "b"}, {})
    assert TableSet(spark, tables.root).folders["quarantine"] == ["a"]
    assert not [name for name in published(spark, tables.commits) if not name.isdigit()]


def test_interleaved_runs_get_different_ids(spark, odd_dir, tmp_path):
    path = str(tmp_path / "reports")
    first, second = store.reserved_ids(spark, path), store.reserved_ids(spark, path)
    assert (first(10), second(5), first(0), first(3)) == (0, 10, 15, 15)
    assert reserve_ids(spark, path, 2, least=100) == 100
    assert publish(spark, f"{path}/_notes", "x", "1") and not publish(spark, f"{path}/_notes", "x", "2")
    reports = read_reports(spark, odd_dir)
    rows, _ = store.append_reports(reports, path, "A", "2025-07-01 00:00:00")
    assert rows.agg(F.min("id")).first()[0] == 102
    store.append_reports(reports, path, "B", "2025-07-01 00:00:00")
    ids = spark.read.parquet(path).select("id")
    assert ids.distinct().count() == ids.count()
