"""Pseudonyms, risk, tone, bursts and streets on made-up rows and against plain versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import itertools
import random

import pytest
from pyspark.sql import functions as F

from platewatch import jobs
from platewatch.operators.figures import add_batch, report_figures
from platewatch.operators.risk import plate_repeat_risk
from platewatch.operators.sharing import share_reports
from platewatch.operators.streets import street_hotspots
from platewatch.operators.tone import comment_tone
from platewatch.plans.authors import author_burst_campaigns, linked_authors
from platewatch.schemas import PLATE_REPORTS
from platewatch.sources.tables import read_reports

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def reports(spark, rows):
    """Rows of plate, region, minutes after T0, comment and author."""
    return spark.createDataFrame([(i, p, r, T0 + dt.timedelta(minutes=m), c, a, T0) for i, (p, r, m, c, a) in enumerate(rows)],
                                 PLATE_REPORTS)


def test_pseudonyms_are_keyed_and_stable(spark):
    # Made-up secrets, one of them longer than a block of the hash.
    rows = [("WA 123", "WA", 0, "WA 123 i KR12AB, ABCD 5 wa 1", "Jan"), ("wa-123", "WA", 1, None, None), ("KR 5", "KR", 2, "", "WA123"),
            ("WA 124", "WA", 3, "GDA\n77", "Jan")]
    found = {}
    for secret in ("one", "two" * 40):
        got = found[secret] = share_reports(reports(spark, rows), secret).orderBy("id").collect()
        assert got[0].vehicle == hmac.new(secret.encode(), b"vehicle:WA123", hashlib.sha256).hexdigest()
        assert got[0].author == hmac.new(secret.encode(), b"author:Jan", hashlib.sha256).hexdigest()
        assert got[0].vehicle == got[1].vehicle and len({r.vehicle for r in got} | {r.author for r in got}) == 6
        assert [r.author is None for r in got] == [False, True, False, False]
        assert [r.comment_text for r in got] == ["[plate] i [plate], A[plate] wa 1", None, "", "[plate]"]
    assert not {r.vehicle for r in found["one"]} & {r.vehicle for r in found["two" * 40]}
    alone = share_reports(reports(spark, rows[3:]), "one").first()
    assert (alone.vehicle, alone.author) == (found["one"][3].vehicle, found["one"][3].author)
    with pytest.raises(ValueError):
        share_reports(reports(spark, rows), "")


def test_a_shared_copy_holds_no_plate_or_secret(spark, sf_dir):
    shared = jobs.share_reports_job(spark, sf_dir, secret="made up for this test")
    stored = read_reports(spark, sf_dir)
    assert shared.columns == ["id", "vehicle", "region_code", "report_date", "comment_text", "author"]
    assert shared.count() == stored.count()
    assert shared.select("vehicle").distinct().count() == stored.select(
        F.regexp_replace(F.upper("license_plate"), "[\\s-]+", "")).distinct().count()


def rank_quality(scores: list[tuple[float, bool]]) -> float:
    """Share of (again, not again) pairs in the right order; equal scores count half."""
    right, below, total = 0.0, 0, sum(not again for _, again in scores)
    for score in sorted({s for s, _ in scores}):
        here = [again for s, again in scores if s == score]
        right += sum(here) * (below + (len(here) - sum(here)) / 2)
        below += len(here) - sum(here)
    return right / (total * (len(scores) - total))


def test_risk_ranks_plates_at_least_as_well_as_counts(spark, sf_dir):
    stored = read_reports(spark, sf_dir)
    known = stored.where("report_date < TIMESTAMP_NTZ '2025-06-01'").groupBy("license_plate").count()
    later = (stored.where("report_date >= TIMESTAMP_NTZ '2025-06-01' AND report_date < TIMESTAMP_NTZ '2025-07-01'")
             .select("license_plate", F.lit(True).alias("again")).distinct())
    rows = plate_repeat_risk(stored).join(known, "license_plate").join(later, "license_plate", "left").fillna(False).collect()
    assert len(rows) == known.count() and all(0 <= r.risk <= 1 for r in rows)
    assert rank_quality([(r.risk, r.again) for r in rows]) >= rank_quality([(r["count"], r.again) for r in rows]) - 0.01


def test_risk_reads_nothing_from_later(spark):
    rows = [(f"WA {i % 40}", "WA", i * i * 7 % 120_000, None, None) for i in range(300)]
    past = reports(spark, [r for r in rows if r[2] < 90 * 1440])
    as_of = T0 + dt.timedelta(days=90)
    later = reports(spark, rows).where(F.col("report_date") >= F.lit(as_of).cast("timestamp_ntz"))
    expected = {r.license_plate: pytest.approx(r.risk, abs=1e-6) for r in plate_repeat_risk(past, str(as_of)).collect()}
    assert {r.license_plate: r.risk for r in plate_repeat_risk(past.union(later), str(as_of)).collect()} == expected
    assert plate_repeat_risk(past.limit(0), str(as_of)).count() == 0
    assert plate_repeat_risk(reports(spark, rows[:1]), str(as_of)).first().risk > 0


# Comments in the manner of the site, judged by hand.
JUDGED = {
    "przepuścił pieszych, dzięki! ul. Polna 205": "praise", "kulturalny kierowca, pozdrawiam": "praise", "kierowca przepuścił": "praise",
    "ochlapał ludzi na przystanku": "complaint", "głośny tłumik o trzeciej w nocy ok. 10:33": "complaint",
    "wyrzucił śmieci przez okno": "complaint", "agresywny, wysiadł i krzyczał": "complaint", "wysiadł i krzyczał": "complaint",
    "wymusił pierwszeństwo": "complaint", "pierwszeństwo": "complaint", "ul. Polna 205": "neutral", "": "neutral",
}


def test_tone_spreads_from_seed_words(spark, sf_dir):
    judged = reports(spark, [("WA 1", "WA", i, text, None) for i, text in enumerate(JUDGED)]).withColumn("id", -1 - F.col("id"))
    found = {r.id: r for r in comment_tone(read_reports(spark, sf_dir).unionByName(judged)).where("id < 0").collect()}
    right = [found[-1 - i].tone == tone for i, tone in enumerate(JUDGED.values())]
    # The seed words alone decide six of the twelve.
    assert sum(right) >= 10, {text: found[-1 - i] for i, text in enumerate(JUDGED) if not right[i]}


def test_bursts_end_after_a_gap_of_exactly_one_hour(spark):
    rows = [("WA 1", "WA", 0, "a", "Jan"), ("WA 1", "WA", 0, "b", "Jan"), ("WA 1", "WA", 59, "c", "Jan"), ("WA 1", "WA", 119, "d", "Jan"),
            ("WA 1", "WA", 119, "d", "Jan"), ("WA 1", "WA", 500, "e", "Jan"), ("WA 1", "WA", 501, "e", "Jan"), ("wa 1", "WA", 1, "a", "Jan"),
            ("WA 1", "WA", 0, "a", None), ("WA 1", "WA", 1, "a", None), ("WA 1", "WA", 0, "a", "Anonim"), ("WA 1", "WA", 1, "a", "Anonim")]
    got = author_burst_campaigns(reports(spark, rows)).orderBy("burst_start").collect()
    assert [((r.burst_start - T0).seconds // 60, (r.burst_end - T0).seconds // 60, r.reports, r.total_reports) for r in got] == [
        (0, 59, 3, 6), (500, 501, 2, 6)]


def test_streets_are_read_from_comments(spark):
    rows = [("WA 1", "WA", 0, "na Ul.3 Maja i UL.  Jana  Pawła II, ul. 3  Maja", None), ("WA 2", "WA", 60, "ul. 3 Maja", None),
            ("WA 2", "WA", 61, "Rondo ONZ ul. polna bul. Polna al. Łąkowa-Górna x", None), ("WA 2", "WA", 1, None, None)]
    got = {(r.street, r.report_count, r.vehicles, r.peak_hour) for r in street_hotspots(reports(spark, rows)).collect()}
    assert got == {("ul. 3 maja", 2, 2, 12), ("ul. jana pawła ii", 1, 1, 12), ("rondo onz", 1, 1, 13), ("al. łąkowa-górna", 1, 1, 13)}


def test_figures_stay_exact_over_batches(spark, tmp_path):
    path = str(tmp_path / "figures")
    rows = [(f"WA {i * i % 37}", ("WA", "KR")[i % 3 == 0], i * 9000, None, None) for i in range(200)]
    batches = {"a": rows[:90], "b": rows[90:91], "c": rows[80:], "a again": []}
    for name, batch in batches.items():
        add_batch(reports(spark, batch), path, name)
    add_batch(reports(spark, rows[80:]), path, "c")
    expected = {}
    for plate, region, minutes, *_ in rows[:90] + rows[90:91] + rows[80:]:
        moment = T0 + dt.timedelta(minutes=minutes)
        for key in ((r, p) for r in (region, None) for p in (f"{moment:%Y-%m}", f"{moment:%Y}", "all")):
            expected.setdefault(key, []).append((plate, moment))
    got = {(r.region_code, r.period): r[2:] for r in report_figures(spark, path).collect()}
    assert got == {key: (len(found), len({p for p, _ in found}), min(m for _, m in found), max(m for _, m in found))
                   for key, found in expected.items()}


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_linked_authors_equal_all_pairs(spark, min_shared):
    # Made-up reports: low numbers are common, so some vehicles are reported by nearly everybody.
    draw = random.Random(5)
    rows = [(f"{draw.choice(['WA', 'wa-'])} {int(draw.paretovariate(0.6)) % 40}", "WA", i, None,
             draw.choice(["Anonim", " ANONYMOUS ", None, "Jan", "jan", *"abcdefghijklmnop"])) for i in range(400)]
    vehicles: dict[str, set] = {}
    for plate, _, _, _, author in rows:
        if author and author.strip().lower() not in ("anonim", "anonymous"):
            vehicles.setdefault(author, set()).add(plate.upper().replace("-", "").replace(" ", ""))
    expected = {(a, b, len(x & y), len(x), len(y), len(x & y) / len(x | y))
                for (a, x), (b, y) in itertools.combinations(sorted(vehicles.items()), 2) if len(x & y) >= min_shared}
    assert {tuple(r) for r in linked_authors(reports(spark, rows), min_shared).collect()} == expected
    assert expected
