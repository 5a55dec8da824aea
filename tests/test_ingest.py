"""Ingestion and the Parquet sinks: read-back, re-runs, resumes and split independence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from platewatch.cli import main
from platewatch.operators.ingest import debug_run, ingest_page_range, ingest_pages, page_yields
from platewatch.schemas import LANDED_PAGES
from platewatch.sources import store
from platewatch.sources.tables import read_pages, read_reports

KEY = ["run_id", "page_num", "fetched_at", "ordinal"]
FIELDS = ["strategy", "license_plate", "region_code", "report_date", "author_name", "comment_text",
          "reject_reason"]


def test_ingest_writes_accepted_and_quarantine_and_reruns_replace(spark, sf_dir, tmp_path):
    pages = read_pages(spark, sf_dir)
    reports_path, quarantine_path = str(tmp_path / "reports"), str(tmp_path / "quarantine")
    out = ingest_pages(pages, reports_path, quarantine_path, loaded_at="2025-07-01 00:00:00")
    rows = out.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert len({tuple(r[k] for k in KEY) for r in rows}) == len(rows)
    assert len({r.created_at for r in rows}) == 1
    accepted = [r for r in rows if r.reject_reason is None]
    stored = spark.read.parquet(reports_path)
    assert stored.count() == len(accepted)
    assert set(stored.select("id").toPandas()["id"]) == {r.id for r in accepted}
    if store.path_exists(spark, quarantine_path):
        assert spark.read.parquet(quarantine_path).count() == len(rows) - len(accepted)
    ingest_pages(pages, reports_path, quarantine_path, loaded_at="2025-07-02 00:00:00").count()
    assert spark.read.parquet(reports_path).count() == len(accepted)


def test_ingest_does_not_depend_on_input_split(spark, odd_dir):
    pages = read_pages(spark, odd_dir)
    one = ingest_pages(pages, loaded_at="2025-07-01 00:00:00").select(*KEY, *FIELDS)
    many = ingest_pages(pages.repartition(5), loaded_at="2025-07-01 00:00:00").select(*KEY, *FIELDS)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_per_fetch_found_equals_saved_plus_rejected(spark, odd_dir):
    out = ingest_pages(read_pages(spark, odd_dir), loaded_at="2025-07-01 00:00:00")
    per_fetch = out.groupBy("run_id", "page_num", "fetched_at").agg(
        F.count(F.lit(1)).alias("found"), F.count_if(F.col("reject_reason").isNull()).alias("saved"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    assert per_fetch.where(F.col("found") != F.col("saved") + F.col("rejected")).count() == 0


def test_append_reports_replaces_only_its_run(spark, sf_dir, tmp_path):
    path = str(tmp_path / "table")
    reports = read_reports(spark, sf_dir)
    a_rows, n_a = store.append_reports(reports, path, "A", "2025-07-01 00:00:00")
    assert n_a == reports.count() and a_rows.count() == n_a
    b_rows, n_b = store.append_reports(reports.limit(10), path, "B", "2025-07-02 00:00:00")
    a_again, n_a2 = store.append_reports(reports.where(F.col("region_code") == "WA"), path, "A",
                                         "2025-07-03 00:00:00")
    table = spark.read.parquet(path)
    assert table.where(F.col("run_id") == "A").count() == n_a2
    assert table.where(F.col("run_id") == "B").count() == n_b == 10
    ids = table.select("id").toPandas()["id"]
    assert ids.is_unique
    _, n_empty = store.append_reports(reports.limit(0), path, "C", "2025-07-04 00:00:00")
    assert n_empty == 0 and not store.path_exists(spark, f"{path}/run_id=C")


def test_write_reports_by_month_round_trip(spark, sf_dir, tmp_path):
    reports = read_reports(spark, sf_dir)
    back = store.write_reports_by_month(reports, str(tmp_path / "by_month"))
    assert back.drop("report_month").exceptAll(reports).count() == 0
    assert reports.exceptAll(back.drop("report_month")).count() == 0
    assert back.where(F.col("report_month") != F.trunc(F.to_date("report_date"), "month")).count() == 0


def test_page_range_resume_never_doubles(spark, sf_dir, tmp_path):
    pages = read_pages(spark, sf_dir)
    rp, qp = str(tmp_path / "r"), str(tmp_path / "q")
    full = ingest_page_range(pages, 1, 40, "run1", rp, qp).select("page_num", "ordinal", *FIELDS)
    expected = full.collect()
    ingest_page_range(pages, 1, 20, "run1", rp, qp).count()
    resumed = ingest_page_range(pages, 15, 40, "run1", rp, qp)
    got = resumed.select("page_num", "ordinal", *FIELDS).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert resumed.select("id").distinct().count() == resumed.count()


def test_debug_run_takes_newest_copy(spark, sf_dir):
    rows = debug_run(read_pages(spark, sf_dir), 1, 3).collect()
    assert {r.page_num for r in rows} <= {1, 2, 3}
    assert debug_run(read_pages(spark, sf_dir), 5, 4).count() == 0


def test_ids_are_the_same_on_a_rerun(spark, odd_dir):
    pages = read_pages(spark, odd_dir)
    a = ingest_pages(pages, loaded_at="2025-07-01 00:00:00").select("id", *KEY).collect()
    b = ingest_pages(pages, loaded_at="2025-07-01 00:00:00").select("id", *KEY).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def _landed(spark, bodies):
    rows = [(i + 1, "u", body, "run", dt.datetime(2025, 5, 1, 0, 0, i), 200) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, LANDED_PAGES)


def test_a_rerun_leaves_exactly_the_new_rows(spark, tmp_path):
    """Months, comments and rejects that the second run lacks are gone after it."""
    may, june = "WA 1234 · 2024-05-05 10:00:00 jan hi", "WA 1234 · 2024-06-05 10:00:00 jan hi"
    rejected = "WA" + " " * 30 + "1234 · 2024-05-05 10:00:00 jan hi"
    for case, again in enumerate(([june], [rejected], ["no comments"])):
        reports, quarantine = str(tmp_path / f"reports{case}"), str(tmp_path / f"quarantine{case}")
        ranged = str(tmp_path / f"range{case}"), str(tmp_path / f"rejects{case}")
        for bodies in ([f"{may}\n{june}\n{rejected}"], again):
            pages = _landed(spark, bodies)
            expected = ingest_pages(pages, reports, quarantine)
            stored = ingest_page_range(pages, 1, 1, "run", *ranged)
        accepted = expected.where("reject_reason IS NULL").count()
        assert spark.read.parquet(reports).count() == accepted
        assert spark.read.parquet(quarantine).count() == expected.count() - accepted
        assert stored.count() == expected.count() == (0 if again == ["no comments"] else 1)


def test_page_yields_include_pages_without_rows(spark):
    landed = spark.createDataFrame([(1, "x"), (6, "x"), (6, "x"), (7, "x"), (8, None), (9, "x")], "page_num long, html string")
    rows = spark.createDataFrame([(1, 1, None), (1, 1, "bad"), (7, 2, "bad"), (9, 1, None)],
                                 "page_num long, strategy int, reject_reason string")
    got = {tuple(r) for r in page_yields(landed, rows).collect()}
    assert got == {(1, 1, 2, 1, 1, False), (6, None, 0, 0, 0, True), (7, 2, 1, 0, 1, True), (9, 1, 1, 1, 0, False)}


def test_command_line_writes_reports_and_yields(spark, sf_dir, tmp_path):
    out = {name: str(tmp_path / name) for name in ("reports", "quarantine", "yields")}
    main(["--tables", sf_dir, "--start", "1", "--end", "3", "--run-id", "a:b",
          *[part for name, path in out.items() for part in (f"--{name}", path)]])
    assert spark.read.parquet(out["yields"]).where("found = saved + rejected").count() > 0
