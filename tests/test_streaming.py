"""Streaming jobs against their batch counterparts, across micro-batches and restarts.

Inputs are the test tables cut into several files that land in two waves;
the stream is stopped after the first wave and restarted from its
checkpoint for the second.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewatch.operators import crawl
from platewatch.operators.ingest import ingest_pages
from platewatch.plans.regions import region_share
from platewatch.schemas import PLATE_REPORTS
from platewatch.sources.tables import read_pages, read_reports, read_runs
from platewatch.streaming import jobs as sj
from platewatch.streaming.batches import read_batches
from platewatch.streaming.sources import read_stream
from tests.conftest import canonical


def _land(table_file: str, folder: str, parts: int, first_wave: int, sort_col: str | None):
    """Cut a table into ``parts`` files; the first ``first_wave`` land now, the rest later."""
    df = pq.read_table(table_file).to_pandas()
    if sort_col:
        df = df.sort_values(sort_col)
    chunks = [df.iloc[i::parts] if not sort_col else df.iloc[len(df) * i // parts: len(df) * (i + 1) // parts]
              for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    schema = pq.read_schema(table_file)

    def write(i):
        pq.write_table(pa.Table.from_pandas(chunks[i], schema=schema, preserve_index=False),
                       os.path.join(folder, f"part-{i:03d}.parquet"))

    for i in range(first_wave):
        write(i)
    return lambda: [write(i) for i in range(first_wave, parts)]


def _two_waves(spark, start_query, table, folder, rest):
    q = start_query(read_stream(spark, folder, table, max_files=1))
    q.awaitTermination()
    rest()
    q = start_query(read_stream(spark, folder, table, max_files=2))
    q.awaitTermination()


def _report_files(spark, folder, batches):
    """One file per batch, read in this order."""
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i}.parquet")
        os.makedirs(folder, exist_ok=True)
        table = spark.createDataFrame(rows, PLATE_REPORTS).toArrow()
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture()
def landed_reports(sf_dir, tmp_path):
    folder = str(tmp_path / "reports_landing")
    rest = _land(f"{sf_dir}/plate_reports.parquet", folder, 6, 3, "id")
    return folder, rest


def test_region_counts_stream_equals_batch(spark, sf_dir, tmp_path, landed_reports):
    folder, rest = landed_reports
    snap, ck = str(tmp_path / "snap"), str(tmp_path / "ck")
    _two_waves(spark, lambda s: sj.stream_region_counts(s, snap, ck), "plate_reports", folder, rest)
    got = spark.read.parquet(snap).collect()
    expected = region_share(read_reports(spark, sf_dir)).select("region_code", "report_count").collect()
    assert canonical(got) == canonical(expected)


def test_repeat_plate_alerts_equal_brute_force(spark, sf_dir, tmp_path, landed_reports):
    folder, rest = landed_reports
    out, ck = str(tmp_path / "alerts"), str(tmp_path / "ck")
    _two_waves(spark, lambda s: sj.stream_repeat_plate_alerts(s, out, ck), "plate_reports", folder, rest)
    got = read_batches(spark, out).drop("batch_id").collect()
    pdf = pd.read_parquet(f"{sf_dir}/plate_reports.parquet").sort_values("id")
    third = pdf.groupby("license_plate").nth(2)
    expected = [(r.license_plate, r.id, r.region_code, r.report_date.to_pydatetime(), 2)
                for r in third.itertuples()]
    assert canonical(got) == canonical(expected)


def test_hourly_load_within_allowed_error(spark, sf_dir, tmp_path, landed_reports):
    folder, rest = landed_reports
    out, ck = str(tmp_path / "hours"), str(tmp_path / "ck")
    _two_waves(spark, lambda s: sj.stream_hourly_load(s, out, ck), "plate_reports", folder, rest)
    got = {r.window_start: r.report_count for r in sj.hourly_load_result(spark, out, ck).collect()}
    pdf = pd.read_parquet(f"{sf_dir}/plate_reports.parquet").sort_values("id")
    pdf = pdf[pdf.created_at.notna()]
    hour = pdf.created_at.dt.floor("h")
    in_time = pdf.created_at >= pdf.created_at.cummax() - pd.Timedelta(hours=1)
    exact, least = hour.value_counts(), hour[in_time].value_counts()
    assert set(least.index.to_pydatetime()) <= set(got) <= set(exact.index.to_pydatetime())
    for start, n in got.items():
        assert least.get(pd.Timestamp(start), 0) <= n <= exact[pd.Timestamp(start)]


def test_hours_open_at_the_end_come_from_state(spark, tmp_path):
    at = dt.datetime(2025, 1, 1, 10)
    rows = [(1, "WA 1", "WA", at), (2, "WA 2", "WA", at), (3, "KR 1", "KR", at), (4, "KR 2", "KR", at + dt.timedelta(hours=5))]
    out, ck = str(tmp_path / "hours"), str(tmp_path / "ck")
    _report_files(spark, str(tmp_path / "in"), [[(*r[:3], at, "x", "a", r[3])] for r in rows])
    sj.stream_hourly_load(read_stream(spark, str(tmp_path / "in"), "plate_reports", max_files=1), out, ck).awaitTermination()
    got = {tuple(r) for r in sj.hourly_load_result(spark, out, ck).collect()}
    assert got == {(at, 3, 2), (at + dt.timedelta(hours=5), 1, 1)}


def test_mistyped_year_closes_no_day(spark, tmp_path):
    day = dt.datetime(2025, 1, 1, 12)
    loaded = dt.datetime(2025, 1, 20)
    dates = [day, day.replace(year=2052), day + dt.timedelta(days=1), day + dt.timedelta(days=9)]
    created = [day, day, loaded, loaded]
    out, ck = str(tmp_path / "days"), str(tmp_path / "ck")
    _report_files(spark, str(tmp_path / "in"), [[(i, f"WA {i}", "WA", d, "x", "a", c)] for i, (d, c) in enumerate(zip(dates, created))])
    sj.stream_daily_reports_event_time(read_stream(spark, str(tmp_path / "in"), "plate_reports", max_files=1), out, ck).awaitTermination()
    got = {(r.report_day.day, r.report_count, r.misdated_count) for r in read_batches(spark, out).collect()}
    assert got == {(1, 1, 1), (2, 1, 0)}


def test_ingest_stream_equals_batch(spark, sf_dir, tmp_path):
    folder = str(tmp_path / "pages_landing")
    rest = _land(f"{sf_dir}/landed_pages.parquet", folder, 4, 2, None)
    rp, qp, ck = str(tmp_path / "r"), str(tmp_path / "q"), str(tmp_path / "ck")
    _two_waves(spark, lambda s: sj.ingest_pages_stream(s, rp, qp, ck), "landed_pages", folder, rest)
    got = sj.read_ingested(spark, rp, qp)
    cols = ["run_id", "page_num", "fetched_at", "ordinal", "strategy", "license_plate", "region_code",
            "report_date", "author_name", "comment_text", "reject_reason"]
    expected = ingest_pages(read_pages(spark, sf_dir), loaded_at="2025-07-01 00:00:00")
    assert canonical(got.select(*cols).collect()) == canonical(expected.select(*cols).collect())
    assert got.select("id").distinct().count() == got.count()


def test_run_progress_stream_equals_run_summary(spark, sf_dir, tmp_path):
    folder = str(tmp_path / "pages_landing")
    rest = _land(f"{sf_dir}/landed_pages.parquet", folder, 4, 2, None)
    runs = read_runs(spark, sf_dir)
    state, snap, ck = str(tmp_path / "state"), str(tmp_path / "snap"), str(tmp_path / "ck")
    _two_waves(spark, lambda s: sj.stream_run_progress(s, runs, state, snap, ck), "landed_pages",
                folder, rest)
    got = spark.read.parquet(snap).collect()
    expected = crawl.run_summary(runs, read_pages(spark, sf_dir)).collect()
    assert canonical(got) == canonical(expected)
