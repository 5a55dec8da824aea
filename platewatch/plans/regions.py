"""Regional rankings and profiles of the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.numeric import percent_round, percent_round_sql, ratio_round, ratio_round_sql

# A window over all grouped rows.  It only ever sees one row per region, and a
# plate prefix of one to three letters A-Z gives at most 18,278 regions.
def _all() -> Window:
    """A window over all (already grouped) rows."""
    return Window.partitionBy()


def region_counts(reports: DataFrame) -> DataFrame:
    """Rows per region_code (partial aggregation before the shuffle)."""
    return reports.groupBy("region_code").agg(F.count(F.lit(1)).alias("report_count"))


def region_share(reports: DataFrame) -> DataFrame:
    """Reports per region and their share of all reports, largest first."""
    counts = region_counts(reports)
    total = F.sum("report_count").over(_all())
    return (counts
            .select("region_code", "report_count",
                    percent_round("report_count", total).alias("percentage_of_total"))
            .orderBy(F.desc("report_count"), F.asc("region_code")))


REGION_SHARE_SQL = f"""
SELECT region_code, count(*) AS report_count,
       {percent_round_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage_of_total
FROM plate_reports GROUP BY region_code
ORDER BY report_count DESC, region_code
"""


def region_profile(reports: DataFrame, min_reports: int = 5) -> DataFrame:
    """Per region with at least ``min_reports`` rows: counts, plates, share among them, span."""
    grouped = (reports.groupBy("region_code")
               .agg(F.count(F.lit(1)).alias("report_count"),
                    F.countDistinct("license_plate").alias("unique_plates"),
                    F.min("report_date").alias("first_report"),
                    F.max("report_date").alias("last_report"))
               .where(F.col("report_count") >= min_reports))
    total = F.sum("report_count").over(_all())
    return (grouped.select(
        "region_code", "report_count", "unique_plates",
        ratio_round("report_count", "unique_plates", 2).alias("avg_reports_per_plate"),
        percent_round("report_count", total).alias("percentage_of_total"),
        "first_report", "last_report")
        .orderBy(F.desc("report_count"), F.asc("region_code")))


REGION_PROFILE_SQL = f"""
WITH g AS (
  SELECT region_code, count(*) AS report_count, count(DISTINCT license_plate) AS unique_plates,
         min(report_date) AS first_report, max(report_date) AS last_report
  FROM plate_reports GROUP BY region_code HAVING count(*) >= 5)
SELECT region_code, report_count, unique_plates,
       {ratio_round_sql('report_count', 'unique_plates', 2)} AS avg_reports_per_plate,
       {percent_round_sql('report_count', 'sum(report_count) OVER ()')} AS percentage_of_total,
       first_report, last_report
FROM g ORDER BY report_count DESC, region_code
"""

# Behaviour levels: a count strictly above the bound gets the label.
BEHAVIOR_LEVELS = [(1000, "EXTREME BAD BEHAVIOR"), (500, "HIGH BAD BEHAVIOR"),
                   (200, "MEDIUM BAD BEHAVIOR"), (50, "LOW BAD BEHAVIOR")]
LOWEST_LEVEL = "SPORADIC BAD BEHAVIOR"


def behavior_level(count_col) -> F.Column:
    col = F.col(count_col) if isinstance(count_col, str) else count_col
    expr = None
    for bound, label in BEHAVIOR_LEVELS:
        expr = F.when(col > bound, label) if expr is None else expr.when(col > bound, label)
    return expr.otherwise(LOWEST_LEVEL)


def top_regions(reports: DataFrame, n: int = 20) -> DataFrame:
    """The n regions with most reports, their share of all reports and a behaviour level."""
    counts = region_counts(reports)
    ranked = counts.select("region_code", "report_count",
                           percent_round("report_count", F.sum("report_count").over(_all()))
                           .alias("percentage_of_total"))
    return (ranked.orderBy(F.desc("report_count"), F.asc("region_code")).limit(n)
            .select("region_code", "report_count", "percentage_of_total",
                    behavior_level("report_count").alias("behavior_level")))


TOP_REGIONS_SQL = f"""
SELECT region_code, count(*) AS report_count,
       {percent_round_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage_of_total,
       CASE WHEN count(*) > 1000 THEN 'EXTREME BAD BEHAVIOR'
            WHEN count(*) > 500 THEN 'HIGH BAD BEHAVIOR'
            WHEN count(*) > 200 THEN 'MEDIUM BAD BEHAVIOR'
            WHEN count(*) > 50 THEN 'LOW BAD BEHAVIOR'
            ELSE 'SPORADIC BAD BEHAVIOR' END AS behavior_level
FROM plate_reports GROUP BY region_code
ORDER BY report_count DESC, region_code LIMIT 20
"""


def regions_above_average(reports: DataFrame) -> DataFrame:
    """Regions strictly above the mean count per region, with the mean and their ratio to it.

    The test ``count > total / regions`` is done exactly as
    ``count * regions > total``; the mean comes from a window over the grouped
    rows instead of a cross join, so the table is scanned once.
    """
    counts = region_counts(reports)
    total = F.sum("report_count").over(_all())
    regions = F.count(F.lit(1)).over(_all())
    with_stats = counts.select("region_code", "report_count",
                               total.alias("_total"), regions.alias("_regions"))
    return (with_stats
            .where(F.col("report_count") * F.col("_regions") > F.col("_total"))
            .select("region_code", "report_count",
                    (F.col("_total") / F.col("_regions")).alias("average_count"),
                    ratio_round(F.col("report_count") * F.col("_regions"), F.col("_total"), 2)
                    .alias("bad_behavior_coefficient"))
            .orderBy(F.desc("bad_behavior_coefficient"), F.asc("region_code")))


REGIONS_ABOVE_AVERAGE_SQL = f"""
WITH g AS (SELECT region_code, count(*) AS report_count FROM plate_reports GROUP BY region_code),
s AS (SELECT sum(report_count) AS total, count(*) AS regions FROM g)
SELECT region_code, report_count, total / regions AS average_count,
       {ratio_round_sql('report_count * regions', 'total', 2)} AS bad_behavior_coefficient
FROM g, s WHERE report_count * regions > total
ORDER BY bad_behavior_coefficient DESC, region_code
"""


def region_detail(reports: DataFrame, min_reports: int = 10, detail_len: int = 50) -> DataFrame:
    """Per region with enough rows: totals, vehicles, comment length and detail, reporting span."""
    length = F.length("comment_text")
    grouped = (reports.groupBy("region_code")
               .agg(F.count(F.lit(1)).alias("total_reports"),
                    F.countDistinct("license_plate").alias("unique_vehicles"),
                    F.sum(length).alias("_len_sum"),
                    F.count("comment_text").alias("_len_n"),
                    F.count_if(length > detail_len).alias("detailed_reports"),
                    F.min("report_date").alias("first_report"),
                    F.max("report_date").alias("latest_report"))
               .where(F.col("total_reports") >= min_reports))
    # Whole 24-hour spans: the day field of the NTZ difference, which no
    # session time zone or daylight-saving change can shift.
    span_days = F.extract(F.lit("DAY"), F.col("latest_report") - F.col("first_report"))
    return (grouped.select(
        "region_code", "total_reports", "unique_vehicles",
        ratio_round("_len_sum", "_len_n", 1).alias("avg_comment_length"),
        "detailed_reports", "first_report", "latest_report",
        span_days.cast("long").alias("reporting_period_days"))
        .orderBy(F.desc("total_reports"), F.asc("region_code")))


REGION_DETAIL_SQL = f"""
SELECT region_code, count(*) AS total_reports,
       count(DISTINCT license_plate) AS unique_vehicles,
       {ratio_round_sql('sum(length(comment_text))', 'count(comment_text)', 1)} AS avg_comment_length,
       count(*) FILTER (WHERE length(comment_text) > 50) AS detailed_reports,
       min(report_date) AS first_report, max(report_date) AS latest_report,
       CAST(date_diff('second', min(report_date), max(report_date)) // 86400 AS BIGINT) AS reporting_period_days
FROM plate_reports GROUP BY region_code HAVING count(*) >= 10
ORDER BY total_reports DESC, region_code
"""
