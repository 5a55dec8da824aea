"""Physical-plan checks: pushdown, pruning, single scans and the one Python step."""

from __future__ import annotations

from platewatch.operators.extract import extract_reports
from platewatch.plans import overview, regions
from platewatch.sources.reports import scan_reports
from platewatch.sources.tables import read_pages, read_reports


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_report_filters_reach_the_scan(spark, sf_dir):
    df = scan_reports(read_reports(spark, sf_dir), plate="WA 12345", since="2025-01-01 00:00:00",
                      until="2025-02-01 00:00:00")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(license_plate), IsNotNull(report_date), EqualTo(license_plate" in plan
    assert "GreaterThanOrEqual(report_date" in plan and "LessThan(report_date" in plan


def test_aggregates_read_only_their_columns(spark, sf_dir):
    plan = _plan(regions.region_share(read_reports(spark, sf_dir)))
    assert "ReadSchema: struct<region_code:string>" in plan
    assert "HashAggregate" in plan


def test_data_quality_scans_once(spark, sf_dir):
    plan = _plan(overview.data_quality(read_reports(spark, sf_dir)))
    assert plan.count("FileScan parquet") == 1


def test_python_only_parses_unusual_markup_and_elements(spark, sf_dir):
    plan = _plan(extract_reports(read_pages(spark, sf_dir)))
    assert plan.count("ArrowEvalPython") == 2
    assert "BatchEvalPython" not in plan
