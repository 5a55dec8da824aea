"""Report-table maintenance and quality jobs against brute force and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from platewatch.sources.tables import read_reports

KEY = ["license_plate", "region_code", "report_date", "comment_text", "author_name"]


def _levenshtein_is_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_and_author_variants(spark, sf_dir):
    from platewatch.plans.authors import author_name_variants
    from platewatch.plans.plates import plate_spelling_variants
    reports = read_reports(spark, sf_dir)
    pdf = reports.toPandas()
    for r in plate_spelling_variants(reports).collect():
        assert len(r.spellings) >= 2 and r.spellings == sorted(r.spellings)
        assert r.report_count == int(pdf.license_plate.isin(r.spellings).sum())
    names = author_name_variants(reports).collect()
    for r in names:
        assert all(" ".join(s.split()).lower() == r.normalized_author for s in r.spellings)


def test_plate_region_conflicts_brute_force(spark, sf_dir):
    from platewatch.plans.plates import plate_region_conflicts
    reports = read_reports(spark, sf_dir)
    pdf = reports.toPandas()
    pdf["n"] = pdf.license_plate.str.upper().str.replace(r"[\s-]+", "", regex=True)
    codes = pdf.groupby("n").region_code.apply(lambda s: sorted(set(s)))
    expected = {k: v for k, v in codes.items() if len(v) >= 2}
    got = {r.normalized_plate: r.region_codes for r in plate_region_conflicts(reports).collect()}
    assert got == expected


def test_each_reject_reason_on_known_rows(spark):
    from platewatch.operators.validate import validate_reports
    day = dt.datetime(2025, 1, 1)
    good = ("WA 1234", "WA", day, "x", "a")
    cases = [(good, None), ((None, None, None, "x", "a"), "null_plate"), (("WA 1", None, None, "x", "a"), "null_region"),
             (("WA 1", "WA", None, "x", "a"), "null_date"), (("W" * 21, "W" * 11, day, "x", "a"), "plate_too_long"),
             (("W" * 20, "W" * 11, day, "x", "a"), "region_too_long"), (("W" * 20, "W" * 10, day, "x", "a" * 256), "author_too_long"),
             (("WA 1", "WA", day, "x\0", "a" * 255), "nul_character"), (("WA 1", "WA", day, None, None), None)]
    rows = [(i, *row, None) for i, (row, _) in enumerate(cases)]
    frame = spark.createDataFrame(rows, "id long, license_plate string, region_code string, report_date timestamp_ntz, "
                                        "comment_text string, author_name string, created_at timestamp_ntz")
    assert {r.id: r.reject_reason for r in validate_reports(frame).collect()} == {i: reason for i, (_, reason) in enumerate(cases)}
