"""Sketches, sampling, graph clusters, comment mining and forecasts.

These have no SQL statement of their result, so each is checked against
brute force, its error bound, a law, or held-out accuracy.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from platewatch.operators import forecast, graph, sketches
from platewatch.schemas import PLATE_REPORTS
from platewatch.sources.tables import read_reports
from tests.conftest import canonical


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    reports = read_reports(spark, sf_dir)
    pdf = reports.toPandas()
    exact = pdf.groupby("region_code").license_plate.nunique()
    for r in sketches.approx_unique_plates_by_region(reports).collect():
        assert abs(r.unique_plates_estimate - exact[r.region_code]) <= 0.05 * exact[r.region_code]
    daily = pdf.groupby(pdf.report_date.dt.date).license_plate.nunique()
    for r in sketches.approx_daily_unique_plates(reports).collect():
        assert abs(r.unique_plates_estimate - daily[r.report_day]) <= 0.05 * daily[r.report_day]


def test_top_plates_bounds(spark, sf_dir):
    reports = read_reports(spark, sf_dir)
    pdf = reports.toPandas()
    counts = pdf.license_plate.value_counts()
    n = len(pdf)
    got = {r.license_plate: r.estimated_count for r in sketches.approx_top_plates(reports).collect()}
    assert set(counts[counts >= 0.01 * n].index) <= set(got)
    for plate, est in got.items():
        assert counts[plate] >= 0.005 * n and abs(est - counts[plate]) <= 0.001 * n


def test_lag_quantiles_rank_bounds(spark, sf_dir):
    reports = read_reports(spark, sf_dir)
    pdf = reports.toPandas().dropna(subset=["created_at", "report_date"])
    lags = ((pdf.created_at - pdf.report_date).dt.total_seconds() / 3600.0)
    lags = lags[lags >= 0]
    for r in sketches.approx_report_lag_quantiles(reports).collect():
        assert (lags <= r.lag_hours).sum() >= (r.q - 0.01) * len(lags)
        assert (lags < r.lag_hours).sum() <= (r.q + 0.01) * len(lags)


def test_sample_sizes_and_determinism(spark, sf_dir):
    reports = read_reports(spark, sf_dir)
    sizes = reports.groupBy("region_code").count().toPandas().set_index("region_code")["count"]
    a = sketches.sample_reports_by_region(reports, k=20, seed=3).collect()
    b = sketches.sample_reports_by_region(reports, k=20, seed=3).collect()
    assert canonical(a) == canonical(b)
    got = pd.Series([r.region_code for r in a]).value_counts()
    for region, n in sizes.items():
        assert got.get(region, 0) == min(20, n)
    ids = {r.id: r.region_code for r in reports.select("id", "region_code").collect()}
    assert all(ids[r.id] == r.region_code for r in a) and len({r.id for r in a}) == len(a)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_reporting_clusters_brute_force(spark, odd_dir):
    reports = read_reports(spark, odd_dir)
    pdf = reports.toPandas()
    named = pdf[pdf.author_name.notna() & ~pdf.author_name.isin(["Anonymous", "Anonim"])]
    edges = [("1" + a, "0" + p) for a, p in zip(named.author_name, named.license_plate)]
    find = _union_find(edges)
    nodes = {"0" + p for p in pdf.license_plate} | {"1" + a for a in named.author_name}
    comp = {}
    for v in nodes:
        comp.setdefault(find(v), []).append(v)
    expected = []
    for members in comp.values():
        plates = sorted(m for m in members if m[0] == "0")
        authors = [m for m in members if m[0] == "1"]
        for p in plates:
            expected.append((p[1:], plates[0][1:], len(plates), len(authors)))
    got = graph.reporting_clusters(reports).collect()
    assert canonical(got) == canonical(expected)


def _with_comments(spark, texts):
    rows = [(i, f"WA {i}", "WA", dt.datetime(2024, 1, 1), t, "a", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, PLATE_REPORTS)


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, sf_dir):
    reports = read_reports(spark, sf_dir)
    as_of = "2025-06-01 00:00:00"
    fc = forecast.daily_reports_forecast(reports, as_of=as_of, horizon_days=14).toPandas()
    pdf = reports.toPandas()
    held = pdf[(pdf.report_date >= "2025-06-01") & (pdf.report_date < "2025-06-15")]
    actual = held.groupby([held.region_code, held.report_date.dt.date]).size()
    hist = pdf[(pdf.report_date >= "2025-04-06") & (pdf.report_date < "2025-06-01")]
    flat = hist.groupby("region_code").size() / 56.0
    err_fc = err_flat = 0.0
    for r in fc.itertuples():
        a = actual.get((r.region_code, r.forecast_day), 0)
        err_fc += abs(r.forecast_reports - a)
        err_flat += abs(flat.get(r.region_code, 0.0) - a)
    assert len(fc) > 0 and err_fc <= err_flat * 1.05
    assert (fc.low <= fc.forecast_reports).all() and (fc.forecast_reports <= fc.high).all()
