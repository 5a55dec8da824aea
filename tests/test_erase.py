"""Erasure of vehicles, and quick access to one vehicle, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from platewatch.operators.erase import erase_mentions, erase_vehicles, normalized
from platewatch.operators.extract import extract_reports
from platewatch.schemas import LANDED_PAGES, PLATE_REPORTS, REGIONAL_STATISTICS
from platewatch.sources.commits import TableSet
from platewatch.sources.lookup import reports_of_vehicle, write_by_vehicle
from platewatch.sources.tables import read_reports
from tests.conftest import canonical

T0 = dt.datetime(2025, 3, 1, 12)
STORED = [("WE 70707", "WE", "x", "Jan"), ("we-707 07", "WE", None, None), ("WA 1", "WA", "za we 70707, WE70707A i 1WE70707", "WE 70707"),
          ("WA 1", "WA", None, None), ("WA 1", "WA", "[erased]", "[ERASED]"), ("WE 7070", "WEX", "We--7 0707!", "a")]
PAGES = [
    '<div><a href="/WE70707"><b>WE 70707</b></a> &middot; <i>2025-01-01 10:00:00</i> jan zly</div>\n'
    '<div><b>WA 2</b> &middot; <i>2025-01-01 11:00:00</i> ola jak WE&nbsp;70707 tam</div>\n',
    "<li><b>WE 70707</b><br>\n<em>2025-01-01 10:00:00</em> jan zly</li>\n<li><b>WA 3</b><br>\n<em>2025-01-01 12:00:00</em> ola dobry</li>\n",
    # The plate is part of a longer number, which the extractors cut.
    "<p>WE 707071 &middot; 2025-01-01 10:00:00 jan zly</p>\n",
    "<p>nothing here</p>", None,
]


def tables(spark, root):
    rows = [(i, p, r, T0, c, a, T0) for i, (p, r, c, a) in enumerate(STORED)]
    frames = {"plate_reports": spark.createDataFrame(rows, PLATE_REPORTS), "report_feed": spark.createDataFrame(rows[::2], PLATE_REPORTS),
              "landed_pages": spark.createDataFrame([(i, "u", h, "r", T0, 200) for i, h in enumerate(PAGES)], LANDED_PAGES),
              "regional_statistics": spark.createDataFrame([("WE", 2, T0), ("WA", 9, T0), ("KR", 4, T0)], REGIONAL_STATISTICS)}
    state = TableSet(spark, str(root))
    return state.commit({}, {name: state.write(name, frame) for name, frame in frames.items()})


def test_every_trace_of_a_vehicle_goes(spark, tmp_path):
    state = tables(spark, tmp_path / "t")
    found = erase_vehicles(state, ["we 7070-7"])
    rows = {(r.source, r.id): (r.license_plate, r.comment_text, r.author_name) for r in found.collect()}
    kept = {2: ("WA 1", "za [erased], WE70707A i 1WE70707", "[erased]"), 3: ("WA 1", None, None), 4: ("WA 1", "[erased]", "[ERASED]"),
            5: ("WE 7070", "[erased]!", "a")}
    assert rows == {("plate_reports", i): row for i, row in kept.items()} | {("report_feed", i): kept[i] for i in (2, 4)}

    state = TableSet(spark, state.root)
    stats = {r.region_code: r.report_count for r in state.read("regional_statistics").collect()}
    assert stats == {"WA": 3, "WEX": 1, "KR": 4}
    pages = state.read("landed_pages")
    assert pages.count() == len(PAGES) and pages.where("html IS NULL").count() == 1
    reports = {(r.page_num, r.license_plate, r.author_name, r.comment_text) for r in extract_reports(pages).collect()}
    assert reports == {(0, "WA 2", "ola", "jak [erased] tam"), (1, "WA 3", "ola", "dobry")}

    again = erase_vehicles(state, ["WE70707"])
    assert canonical(again.collect()) == canonical(found.collect())


def test_an_empty_list_changes_no_report(spark, tmp_path):
    state = tables(spark, tmp_path / "t")
    assert canonical(erase_vehicles(state, []).drop("source").collect()) == canonical(
        state.read("plate_reports").unionByName(state.read("report_feed")).collect())


def test_the_longest_of_several_mentions_counts(spark):
    text = spark.createDataFrame([("AB 1 2, ab-1; AB12 erased",)], "text string")
    for plates, expected in ((["AB1", "ab 12"], "[erased], [erased]; [erased] erased"), (["AB1"], "[erased] 2, [erased]; AB12 erased")):
        once = text.select(erase_mentions(F.col("text"), normalized(plates)).alias("text"))
        assert once.first()[0] == expected
        # A plate that reads like the replacement itself changes nothing twice.
        more = once.select(erase_mentions(F.col("text"), ["ERASED"]).alias("text"))
        assert more.first()[0] == more.select(erase_mentions(F.col("text"), ["ERASED"])).first()[0] == expected.replace(" erased", " [erased]")


def test_a_lookup_skips_other_vehicles(spark, sf_dir, tmp_path):
    path, reports = str(tmp_path / "by_vehicle"), read_reports(spark, sf_dir)
    write_by_vehicle(reports, path, row_group_bytes=1 << 16)
    for plate, pattern in (("wx-49960", "(?i)^ *wx[\\s-]*49960 *$"), ("WE 70707", "(?i)^ *we[\\s-]*70707 *$")):
        found = reports_of_vehicle(spark, path, plate)
        assert canonical(found.collect()) == canonical(reports.where(F.col("license_plate").rlike(pattern)).collect())
    found = reports_of_vehicle(spark, path, "wx-49960")
    plan = found._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    read = plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    assert 0 < read < reports.count() / 4
