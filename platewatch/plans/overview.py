"""Headline dashboard and data-quality counts of the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.config import DEFAULT_AS_OF, DEFAULT_OLDEST
from platewatch.functions.dates import ntz_literal


def dashboard(reports: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Five headline figures as (metric, value, period) text rows.

    One aggregate per region (rows and rows of the last 24 hours) yields the
    total, the active regions, the recent count and the busiest region (ties
    to the smallest code); distinct plates come from one grouping by plate.
    No row is expanded for the two distinct counts.  An empty table gives the
    four totals as '0' and no busiest-region row.
    """
    since = ntz_literal(as_of) - F.expr("INTERVAL 24 HOURS")
    per_region = (reports.groupBy("region_code")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("report_date") >= since).alias("recent")))
    plates = (reports.where(F.col("license_plate").isNotNull()).select("license_plate").distinct()
              .agg(F.count(F.lit(1)).alias("plates")))
    totals = (per_region.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                             F.count("region_code").alias("regions"),
                             F.coalesce(F.sum("recent"), F.lit(0)).alias("last24"))
              .crossJoin(plates))  # both sides are single rows
    stacked = totals.select(F.expr(
        "stack(4, 'Total Reports', CAST(total AS STRING), 'All time',"
        " 'Unique License Plates', CAST(plates AS STRING), 'All time',"
        " 'Active Regions', CAST(regions AS STRING), 'All time',"
        " 'Reports Last 24h', CAST(last24 AS STRING), 'Last 24 hours')"
        " AS (metric, value, period)"))
    busiest = (per_region.where(F.col("region_code").isNotNull())
               .orderBy(F.desc("n"), F.asc("region_code")).limit(1)
               .select(F.lit("Most Active Region").alias("metric"),
                       F.col("region_code").alias("value"),
                       F.concat(F.col("n").cast("string"), F.lit(" reports")).alias("period")))
    return stacked.unionByName(busiest)


def data_quality(reports: DataFrame, as_of=DEFAULT_AS_OF, oldest=DEFAULT_OLDEST) -> DataFrame:
    """Five data-quality counts from a single scan; a row may count in several checks."""
    counts = reports.agg(
        F.count_if(F.col("license_plate").isNull()).alias("c1"),
        F.count_if(F.col("region_code").isNull()).alias("c2"),
        F.count_if(F.col("report_date") > ntz_literal(as_of)).alias("c3"),
        F.count_if(F.col("report_date") < ntz_literal(oldest)).alias("c4"),
        F.count_if(F.col("region_code") == "UNK").alias("c5"))
    return counts.select(F.expr(
        "stack(5, 'Null license plates', c1, 'Null region codes', c2, 'Future dates', c3,"
        " 'Very old dates (before 2020)', c4, 'Unknown region codes', c5) AS (check_type, count)"))
