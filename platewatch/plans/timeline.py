"""Time series of the report table: months, days, hours, years and spikes.

All bucketing is done on the wall-clock TIMESTAMP_NTZ value, so no result
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.config import DEFAULT_AS_OF
from platewatch.functions.dates import ntz_literal
from platewatch.functions.numeric import percent_round, percent_round_sql

def _all() -> Window:
    """A window over all (already grouped) rows."""
    return Window.partitionBy()


def month_start(ts_col) -> F.Column:
    """First day of the calendar month of a timestamp, as a DATE."""
    col = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.trunc(F.to_date(col), "month")


def monthly_region_trend(reports: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12,
                         min_reports: int = 10) -> DataFrame:
    """Monthly counts per region from midnight ``months`` months before as_of (no upper bound)."""
    cutoff = F.add_months(F.to_date(ntz_literal(as_of)), -months).cast("timestamp_ntz")
    recent = reports.where(F.col("report_date") >= cutoff)
    return (recent.groupBy(month_start("report_date").cast("timestamp_ntz").alias("month_period"),
                           "region_code")
            .agg(F.count(F.lit(1)).alias("report_count"))
            .where(F.col("report_count") >= min_reports)
            .orderBy(F.desc("month_period"), F.desc("report_count"), F.asc("region_code")))


MONTHLY_REGION_TREND_SQL = """
SELECT CAST(date_trunc('month', report_date) AS TIMESTAMP) AS month_period, region_code,
       count(*) AS report_count
FROM plate_reports
WHERE report_date >= CAST(CAST(TIMESTAMP '2025-07-01 00:00:00' AS DATE) - INTERVAL 12 MONTH AS TIMESTAMP)
GROUP BY 1, 2 HAVING count(*) >= 10
ORDER BY month_period DESC, report_count DESC, region_code
"""


def daily_activity(reports: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per calendar day from midnight ``days`` days before as_of: reports, regions, plates."""
    cutoff = F.date_sub(F.to_date(ntz_literal(as_of)), days).cast("timestamp_ntz")
    recent = reports.where(F.col("report_date") >= cutoff)
    return (recent.groupBy(F.to_date("report_date").alias("report_day"))
            .agg(F.count(F.lit(1)).alias("daily_reports"),
                 F.countDistinct("region_code").alias("regions_active"),
                 F.countDistinct("license_plate").alias("unique_plates"))
            .orderBy(F.desc("report_day")))


DAILY_ACTIVITY_SQL = """
SELECT CAST(report_date AS DATE) AS report_day, count(*) AS daily_reports,
       count(DISTINCT region_code) AS regions_active, count(DISTINCT license_plate) AS unique_plates
FROM plate_reports
WHERE report_date >= CAST(CAST(TIMESTAMP '2025-07-01 00:00:00' AS DATE) - INTERVAL 30 DAY AS TIMESTAMP)
GROUP BY 1 ORDER BY report_day DESC
"""


def hourly_distribution(reports: DataFrame) -> DataFrame:
    """Reports per hour of the day of their report time, with each hour's share."""
    counts = (reports.groupBy(F.hour("report_date").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("report_count")))
    return (counts.select("hour_of_day", "report_count",
                          percent_round("report_count", F.sum("report_count").over(_all()))
                          .alias("percentage"))
            .orderBy("hour_of_day"))


HOURLY_DISTRIBUTION_SQL = f"""
SELECT CAST(hour(report_date) AS INTEGER) AS hour_of_day, count(*) AS report_count,
       {percent_round_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM plate_reports GROUP BY 1 ORDER BY 1
"""


def weekday_hour_matrix(reports: DataFrame) -> DataFrame:
    """Reports by ISO weekday (1 = Monday) and hour of their report time."""
    weekday = ((F.dayofweek("report_date") + 5) % 7 + 1).alias("weekday")
    counts = (reports.groupBy(weekday, F.hour("report_date").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("report_count")))
    return (counts.select("weekday", "hour_of_day", "report_count",
                          percent_round("report_count", F.sum("report_count").over(_all()))
                          .alias("percentage"))
            .orderBy("weekday", "hour_of_day"))


WEEKDAY_HOUR_MATRIX_SQL = f"""
SELECT CAST(isodow(report_date) AS INTEGER) AS weekday, CAST(hour(report_date) AS INTEGER) AS hour_of_day,
       count(*) AS report_count,
       {percent_round_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage
FROM plate_reports GROUP BY 1, 2 ORDER BY 1, 2
"""


def monthly_totals(reports: DataFrame) -> DataFrame:
    """National monthly series: reports, distinct plates and active regions."""
    return (reports.groupBy(month_start("report_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.countDistinct("license_plate").alias("unique_plates"),
                 F.countDistinct("region_code").alias("regions_active"))
            .orderBy("month_start"))


MONTHLY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, count(*) AS reports,
       count(DISTINCT license_plate) AS unique_plates, count(DISTINCT region_code) AS regions_active
FROM plate_reports GROUP BY 1 ORDER BY 1
"""


def yearly_region_change(reports: DataFrame) -> DataFrame:
    """Reports per region and year with the change against the region's previous year."""
    counts = (reports.groupBy("region_code", F.year("report_date").alias("report_year"))
              .agg(F.count(F.lit(1)).alias("report_count")))
    prev = counts.select("region_code", (F.col("report_year") + 1).alias("report_year"),
                         F.col("report_count").alias("previous_count"))
    joined = counts.join(prev, ["region_code", "report_year"], "left")
    change = percent_round(F.col("report_count") - F.col("previous_count"), F.col("previous_count"))
    return (joined.select("region_code", "report_year", "report_count", "previous_count",
                          F.when(F.col("previous_count").isNotNull(), change).alias("change_pct"))
            .orderBy("region_code", "report_year"))


YEARLY_REGION_CHANGE_SQL = f"""
WITH c AS (SELECT region_code, CAST(year(report_date) AS INTEGER) AS report_year, count(*) AS report_count
           FROM plate_reports GROUP BY 1, 2)
SELECT c.region_code, c.report_year, c.report_count, p.report_count AS previous_count,
       {percent_round_sql('c.report_count - p.report_count', 'p.report_count')} AS change_pct
FROM c LEFT JOIN c p ON p.region_code = c.region_code AND p.report_year = c.report_year - 1
ORDER BY 1, 2
"""


def monthly_region_rank(reports: DataFrame, n: int = 3) -> DataFrame:
    """Per calendar month the regions ranked by count (ties share a rank), ranks up to n."""
    counts = (reports.groupBy(month_start("report_date").alias("month_start"), "region_code")
              .agg(F.count(F.lit(1)).alias("report_count")))
    w = Window.partitionBy("month_start").orderBy(F.desc("report_count"))
    return (counts.withColumn("region_rank", F.rank().over(w))
            .where(F.col("region_rank") <= n)
            .orderBy("month_start", "region_rank", "region_code"))


MONTHLY_REGION_RANK_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, region_code,
                  count(*) AS report_count FROM plate_reports GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_start ORDER BY report_count DESC) AS INTEGER) AS region_rank FROM c)
SELECT * FROM r WHERE region_rank <= 3 ORDER BY month_start, region_rank, region_code
"""


def new_plates_by_month(reports: DataFrame) -> DataFrame:
    """Per month: plates first reported then, the running total of plates, and all reports."""
    firsts = (reports.groupBy("license_plate").agg(F.min("report_date").alias("_first"))
              .groupBy(month_start("_first").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("new_plates")))
    monthly = (reports.groupBy(month_start("report_date").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("reports")))
    # One row per month: the running total is a window over a few hundred rows.
    running = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return (firsts.join(monthly, "month_start", "left")
            .select("month_start", "new_plates",
                    F.sum("new_plates").over(running).alias("cumulative_plates"),
                    F.coalesce("reports", F.lit(0)).alias("reports"))
            .orderBy("month_start"))


NEW_PLATES_BY_MONTH_SQL = """
WITH f AS (SELECT CAST(date_trunc('month', min(report_date)) AS DATE) AS month_start
           FROM plate_reports GROUP BY license_plate),
n AS (SELECT month_start, count(*) AS new_plates FROM f GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, count(*) AS reports
      FROM plate_reports GROUP BY 1)
SELECT n.month_start, n.new_plates,
       CAST(sum(n.new_plates) OVER (ORDER BY n.month_start) AS BIGINT) AS cumulative_plates,
       m.reports
FROM n JOIN m USING (month_start) ORDER BY 1
"""


def report_spike_days(reports: DataFrame, window: int = 28, min_reports: int = 10) -> DataFrame:
    """Region-days far above the region's previous ``window`` days (mean + 3 sd).

    Counts are first reduced to one row per (region, day); the 28-day baseline
    is then a range window over those rows, partitioned by region, so a busy
    region contributes one row per day, never its raw reports.  Missing days
    count as zero: the sums of counts and squares over the range are divided by
    the full window length.
    """
    daily = (reports.groupBy("region_code", F.to_date("report_date").alias("report_day"))
             .agg(F.count(F.lit(1)).alias("report_count")))
    day_num = F.unix_date("report_day")
    w = (Window.partitionBy("region_code").orderBy(day_num)
         .rangeBetween(-window, -1))
    s1 = F.coalesce(F.sum("report_count").over(w), F.lit(0)).cast("double")
    s2 = F.coalesce(F.sum(F.col("report_count") * F.col("report_count")).over(w), F.lit(0)).cast("double")
    stats = daily.select("region_code", "report_day", "report_count",
                         (s1 / window).alias("baseline_mean"),
                         (s2 / window).alias("_m2"))
    sd = F.sqrt(F.greatest(F.col("_m2") - F.col("baseline_mean") * F.col("baseline_mean"), F.lit(0.0)))
    return (stats.select("region_code", "report_day", "report_count", "baseline_mean",
                         sd.alias("baseline_sd"))
            .where((F.col("report_count") >= min_reports) &
                   (F.col("report_count") > F.col("baseline_mean") + 3 * F.col("baseline_sd")))
            .orderBy("report_day", "region_code"))


REPORT_SPIKE_DAYS_SQL = """
WITH d AS (SELECT region_code, CAST(report_date AS DATE) AS report_day, count(*) AS report_count
           FROM plate_reports GROUP BY 1, 2),
b AS (SELECT x.region_code, x.report_day, x.report_count,
             coalesce(sum(y.report_count), 0) / 28.0 AS baseline_mean,
             coalesce(sum(y.report_count * y.report_count), 0) / 28.0 AS m2
      FROM d x LEFT JOIN d y ON y.region_code = x.region_code
           AND y.report_day >= x.report_day - 28 AND y.report_day <= x.report_day - 1
      GROUP BY 1, 2, 3)
SELECT region_code, report_day, report_count, baseline_mean,
       sqrt(greatest(m2 - baseline_mean * baseline_mean, 0)) AS baseline_sd
FROM b WHERE report_count >= 10 AND report_count > baseline_mean + 3 * sqrt(greatest(m2 - baseline_mean * baseline_mean, 0))
ORDER BY report_day, region_code
"""


def region_monthly_share(reports: DataFrame) -> DataFrame:
    """Each region's share of the national reports of every calendar month.

    The window is partitioned by month over per-(month, region) counts, so it
    sees at most one row per region and month.
    """
    counts = (reports.groupBy(month_start("report_date").alias("month_start"), "region_code")
              .agg(F.count(F.lit(1)).alias("report_count")))
    month_total = F.sum("report_count").over(Window.partitionBy("month_start"))
    return (counts.select("month_start", "region_code", "report_count",
                          percent_round("report_count", month_total).alias("share_of_month"))
            .orderBy("month_start", F.desc("report_count"), "region_code"))


REGION_MONTHLY_SHARE_SQL = f"""
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, region_code, count(*) AS report_count,
       {percent_round_sql('count(*)', 'sum(count(*)) OVER (PARTITION BY CAST(date_trunc(' + "'month'" + ', report_date) AS DATE))')} AS share_of_month
FROM plate_reports GROUP BY 1, 2
"""
