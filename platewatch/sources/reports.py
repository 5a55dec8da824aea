"""Scans over the stored report table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.dates import ntz_literal

REPORT_COLUMNS = ["id", "license_plate", "region_code", "report_date", "comment_text",
                  "author_name", "created_at"]


def scan_reports(reports: DataFrame, plate: str | None = None, region: str | None = None,
                 since=None, until=None) -> DataFrame:
    """Stored reports, optionally by exact plate, exact region and report-time range.

    ``since`` is inclusive and ``until`` exclusive.  Each given argument is a
    plain predicate, so it is pushed to the Parquet scan; on a table written
    partitioned by ``report_month`` a matching month predicate prunes folders.
    """
    cond = F.lit(True)
    if plate is not None:
        cond = cond & (F.col("license_plate") == F.lit(plate))
    if region is not None:
        cond = cond & (F.col("region_code") == F.lit(region))
    if since is not None:
        cond = cond & (F.col("report_date") >= ntz_literal(since))
    if until is not None:
        cond = cond & (F.col("report_date") < ntz_literal(until))
    if "report_month" in reports.columns:
        if since is not None:
            cond = cond & (F.col("report_month") >= F.trunc(F.to_date(ntz_literal(since)), "month"))
        if until is not None:
            cond = cond & (F.col("report_month") <= F.trunc(F.to_date(ntz_literal(until)), "month"))
    return reports.where(cond)


SCAN_REPORTS_SQL = "SELECT id, license_plate, region_code, report_date, comment_text, author_name, created_at FROM plate_reports"


def reports_loaded_since(reports: DataFrame, since) -> DataFrame:
    """Reports with ``created_at`` strictly after ``since``; NULL load times never match."""
    return reports.where(F.col("created_at") > ntz_literal(since)).select(*REPORT_COLUMNS)
