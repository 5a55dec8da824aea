"""Report analytics against SQL statements of their results (DuckDB) and hand-worked edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from platewatch import jobs
from platewatch.operators import figures, streets
from platewatch.plans import authors, overview, plates, regions, timeline
from platewatch.schemas import PLATE_REPORTS
from tests.conftest import canonical, duck

CASES = [
    (jobs.region_share_job, regions.REGION_SHARE_SQL),
    (jobs.region_profile_job, regions.REGION_PROFILE_SQL),
    (jobs.top_regions_job, regions.TOP_REGIONS_SQL),
    (jobs.regions_above_average_job, regions.REGIONS_ABOVE_AVERAGE_SQL),
    (jobs.region_detail_job, regions.REGION_DETAIL_SQL),
    (jobs.monthly_region_trend_job, timeline.MONTHLY_REGION_TREND_SQL),
    (jobs.daily_activity_job, timeline.DAILY_ACTIVITY_SQL),
    (jobs.hourly_distribution_job, timeline.HOURLY_DISTRIBUTION_SQL),
    (jobs.weekday_hour_matrix_job, timeline.WEEKDAY_HOUR_MATRIX_SQL),
    (jobs.monthly_totals_job, timeline.MONTHLY_TOTALS_SQL),
    (jobs.yearly_region_change_job, timeline.YEARLY_REGION_CHANGE_SQL),
    (jobs.monthly_region_rank_job, timeline.MONTHLY_REGION_RANK_SQL),
    (jobs.new_plates_by_month_job, timeline.NEW_PLATES_BY_MONTH_SQL),
    (jobs.report_spike_days_job, timeline.REPORT_SPIKE_DAYS_SQL),
    (jobs.author_breakdown_job, authors.AUTHOR_BREAKDOWN_SQL),
    (jobs.author_type_by_region_job, authors.AUTHOR_TYPE_BY_REGION_SQL),
    (jobs.author_activity_job, authors.AUTHOR_ACTIVITY_SQL),
    (jobs.author_plate_repeats_job, authors.AUTHOR_PLATE_REPEATS_SQL),
    (jobs.repeat_plates_job, plates.REPEAT_PLATES_SQL),
    (jobs.plate_summary_job, plates.PLATE_SUMMARY_SQL),
    (jobs.plate_report_count_distribution_job, plates.PLATE_REPORT_COUNT_DISTRIBUTION_SQL),
    (jobs.plate_recurrence_job, plates.PLATE_RECURRENCE_SQL),
    (jobs.plate_report_bursts_job, plates.PLATE_REPORT_BURSTS_SQL),
    (jobs.region_monthly_share_job, timeline.REGION_MONTHLY_SHARE_SQL),
    (jobs.recent_repeat_offenders_job, plates.RECENT_REPEAT_OFFENDERS_SQL),
    (jobs.plate_first_seen_region_job, plates.PLATE_FIRST_SEEN_REGION_SQL),
    (jobs.author_burst_campaigns_job, authors.AUTHOR_BURST_CAMPAIGNS_SQL),
    (jobs.street_hotspots_job, streets.STREET_HOTSPOTS_SQL),
    (jobs.update_report_figures_job, figures.REPORT_FIGURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql_statement(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    got = job(spark, tables).collect()
    expected = duck(tables).execute(sql).fetchall()
    assert canonical(got) == canonical(expected)


def _reports(spark, rows):
    full = [(i, p, r, d, c, a, None) for i, (p, r, d, c, a) in enumerate(rows)]
    return spark.createDataFrame(full, PLATE_REPORTS)


T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def test_region_profile_share_over_kept_regions(spark):
    rows = [(f"WA {i}", "WA", T0, "x", "a") for i in range(6)] + \
           [(f"KR {i}", "KR", T0, "x", "a") for i in range(5)] + \
           [(f"PO {i}", "PO", T0, "x", "a") for i in range(4)]
    got = {r.region_code: r.percentage_of_total for r in regions.region_profile(_reports(spark, rows)).collect()}
    assert got == {"WA": 54.55, "KR": 45.45}


def test_region_profile_mean_rounds_half_up(spark):
    rows = [(f"WA {i}", "WA", T0, "x", "a") for i in range(200)] + [("WA 0", "WA", T0, "x", "a")]
    got = regions.region_profile(_reports(spark, rows)).collect()[0]
    assert got.avg_reports_per_plate == 1.01


def test_regions_above_average_strict(spark):
    rows = [("WA 1", "WA", T0, "", "a")] * 3 + [("KR 1", "KR", T0, "", "a")] * 2 + [("PO 1", "PO", T0, "", "a")]
    got = regions.regions_above_average(_reports(spark, rows)).collect()
    assert [(r.region_code, r.average_count, r.bad_behavior_coefficient) for r in got] == [("WA", 2.0, 1.5)]


def test_top_regions_thresholds_and_ties(spark):
    rows = [("A 1", "AA", T0, "", "a")] * 1001 + [("B 1", "BB", T0, "", "a")] * 1000 + \
           [("C 1", "CC", T0, "", "a")] * 51 + [("D 1", "DD", T0, "", "a")] * 50 + \
           [("E 1", "EE", T0, "", "a")] * 50
    got = regions.top_regions(_reports(spark, rows), n=4).collect()
    assert [(r.region_code, r.behavior_level) for r in got] == [
        ("AA", "EXTREME BAD BEHAVIOR"), ("BB", "HIGH BAD BEHAVIOR"),
        ("CC", "LOW BAD BEHAVIOR"), ("DD", "SPORADIC BAD BEHAVIOR")]


def test_region_detail_whole_day_spans(spark):
    start = dt.datetime(2024, 1, 1, 23, 0)
    rows = [("WA 1", "WA", start + dt.timedelta(hours=26 * i / 9), "x" * 51, "a") for i in range(10)]
    got = regions.region_detail(_reports(spark, rows)).collect()[0]
    assert got.reporting_period_days == 1 and got.detailed_reports == 10


def test_cutoffs_are_inclusive(spark):
    as_of = "2024-01-29 12:00:00"
    at_month = dt.datetime(2023, 1, 29)
    at_day = dt.datetime(2023, 12, 30)
    at_24h = dt.datetime(2024, 1, 28, 12)
    sec = dt.timedelta(seconds=1)
    rows = [(f"WA {i}", "WA", d, "", "a") for i, d in
            enumerate([at_month, at_month - sec, at_day, at_day - sec, at_24h, at_24h - sec])]
    df = _reports(spark, rows)
    trend = timeline.monthly_region_trend(df, as_of=as_of, min_reports=1).collect()
    assert sum(r.report_count for r in trend) == 5
    daily = timeline.daily_activity(df, as_of=as_of).collect()
    assert sum(r.daily_reports for r in daily) == 3
    dash = {r.metric: r.value for r in overview.dashboard(df, as_of=as_of).collect()}
    assert dash["Reports Last 24h"] == "1"


def test_empty_table(spark):
    df = _reports(spark, [])
    assert regions.region_share(df).count() == 0
    dash = overview.dashboard(df).collect()
    assert [(r.metric, r.value) for r in dash] == [
        ("Total Reports", "0"), ("Unique License Plates", "0"), ("Active Regions", "0"),
        ("Reports Last 24h", "0")]
    assert [r["count"] for r in overview.data_quality(df).collect()] == [0] * 5


def test_author_breakdown_classes(spark):
    rows = [("WA 1", "WA", T0, "abc", a) for a in ["Anonim", "JK", "Jan Nowak", "Łukasz Żak", "anonymous"]]
    got = {r.author_type: r.report_count for r in authors.author_breakdown(_reports(spark, rows)).collect()}
    assert got == {"Anonymous": 1, "Short Name/Initials": 1, "Full Name": 1, "Other": 2}


def test_bursts_and_recurrence_on_hot_plate(spark):
    base = dt.datetime(2024, 1, 1)
    times = [base, base + dt.timedelta(hours=24), base + dt.timedelta(hours=49),
             base + dt.timedelta(hours=49), base + dt.timedelta(days=40)]
    rows = [("WE 70707", "WE", t, "", a) for t, a in zip(times, ["a", "b", "a", None, "c"])]
    bursts = plates.plate_report_bursts(_reports(spark, rows)).collect()
    assert [(b.burst_start, b.reports, b.authors) for b in bursts] == [
        (base, 2, 2), (base + dt.timedelta(hours=49), 2, 1)]
    rec = plates.plate_recurrence(_reports(spark, rows)).collect()
    assert [(r.new_plates, r.recurring) for r in rec] == [(1, 1)]


def test_dashboard_and_quality_of_known_reports(spark):
    def day(text):
        return dt.datetime.fromisoformat(text)

    rows = [(1, "WA 1", "WA", day("2025-06-30 12:00:00")), (2, "WA 1", "WA", day("2025-06-29 23:59:59")),
            (3, "KR 2", "KR", day("2019-12-31 00:00:00")), (4, "9X", "UNK", day("2052-01-01 00:00:00"))]
    reports = spark.createDataFrame(rows, "id long, license_plate string, region_code string, report_date timestamp_ntz")
    figures = {r.metric: (r.value, r.period) for r in overview.dashboard(reports).collect()}
    assert figures == {"Total Reports": ("4", "All time"), "Unique License Plates": ("3", "All time"),
                       "Active Regions": ("3", "All time"), "Reports Last 24h": ("2", "Last 24 hours"),
                       "Most Active Region": ("WA", "2 reports")}
    assert sorted(r[1] for r in overview.data_quality(reports).collect()) == [0, 0, 1, 1, 1]
