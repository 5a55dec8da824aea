"""Per-plate reports: repeats, summaries, recurrence and bursts.

One plate (a company car, a well-known offender) can carry a large share of
all reports.  Counts, minima and maxima are therefore combined map-side
before any shuffle, distinct counts are grouped on (plate, value) pairs that
spread the hot plate over many tasks, and the two order-dependent reports
(recurrence and bursts) never sort one plate's raw rows in one task: both
work on per-(plate, time bucket) summaries, whose number per plate is
bounded by the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.dates import ntz_epoch_seconds
from platewatch.functions.numeric import percent_round, percent_round_sql
from platewatch.functions.plates import normalized_plate
from platewatch.session import materialize

def _all() -> Window:
    """A window over all (already grouped) rows."""
    return Window.partitionBy()


def repeat_plates(reports: DataFrame, n: int = 50) -> DataFrame:
    """The n most reported (plate, region) pairs seen more than once."""
    grouped = (reports.groupBy("license_plate", "region_code")
               .agg(F.count(F.lit(1)).alias("report_count"),
                    F.min("report_date").alias("first_report"),
                    F.max("report_date").alias("last_report"),
                    F.countDistinct(F.to_date("report_date")).alias("days_reported"))
               .where(F.col("report_count") > 1))
    return (grouped.orderBy(F.desc("report_count"), F.desc("last_report"),
                            F.asc("license_plate"), F.asc("region_code"))
            .limit(n))


REPEAT_PLATES_SQL = """
SELECT license_plate, region_code, count(*) AS report_count, min(report_date) AS first_report,
       max(report_date) AS last_report, count(DISTINCT CAST(report_date AS DATE)) AS days_reported
FROM plate_reports GROUP BY 1, 2 HAVING count(*) > 1
ORDER BY report_count DESC, last_report DESC, license_plate, region_code LIMIT 50
"""


def plate_summary(reports: DataFrame) -> DataFrame:
    """One row per stored plate spelling: reports, regions, authors, first/last, days."""
    return (reports.groupBy("license_plate")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.array_sort(F.collect_set("region_code")).alias("region_codes"),
                 F.countDistinct("author_name").alias("distinct_authors"),
                 F.min("report_date").alias("first_report"),
                 F.max("report_date").alias("last_report"),
                 F.countDistinct(F.to_date("report_date")).alias("days_reported")))


PLATE_SUMMARY_SQL = """
SELECT license_plate, count(*) AS report_count, list_sort(list_distinct(list(region_code))) AS region_codes,
       count(DISTINCT author_name) AS distinct_authors, min(report_date) AS first_report,
       max(report_date) AS last_report, count(DISTINCT CAST(report_date AS DATE)) AS days_reported
FROM plate_reports GROUP BY 1
"""


def plate_report_count_distribution(reports: DataFrame) -> DataFrame:
    """How many plates were reported exactly k times, for every k that occurs."""
    per_plate = reports.groupBy("license_plate").agg(F.count(F.lit(1)).alias("k"))
    dist = per_plate.groupBy(F.col("k").alias("reports_per_plate")).agg(F.count(F.lit(1)).alias("plates"))
    return (dist.select("reports_per_plate", "plates",
                        percent_round("plates", F.sum("plates").over(_all())).alias("share_of_plates"))
            .orderBy("reports_per_plate"))


PLATE_REPORT_COUNT_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT license_plate, count(*) AS k FROM plate_reports GROUP BY 1)
SELECT k AS reports_per_plate, count(*) AS plates,
       {percent_round_sql('count(*)', 'sum(count(*)) OVER ()')} AS share_of_plates
FROM p GROUP BY 1 ORDER BY 1
"""


def plate_spelling_variants(reports: DataFrame) -> DataFrame:
    """Plates stored under several spellings differing only in case, spaces or hyphens."""
    per_spelling = (reports.groupBy(normalized_plate("license_plate").alias("normalized_plate"),
                                    "license_plate")
                    .agg(F.count(F.lit(1)).alias("n")))
    return (per_spelling.groupBy("normalized_plate")
            .agg(F.array_sort(F.collect_list("license_plate")).alias("spellings"),
                 F.sum("n").alias("report_count"))
            .where(F.size("spellings") >= 2)
            .orderBy(F.desc("report_count"), "normalized_plate"))


def plate_recurrence(reports: DataFrame, days: int = 30) -> DataFrame:
    """Per month of a plate's first report: new plates and those reported again within days.

    Reports are reduced to one row per (plate, calendar day) with the day's
    first and last time.  A plate recurs when its first day holds a later
    report (less than a day, so within the window for days >= 1) or its
    second reported day starts within ``days`` x 24 hours of the first
    report.  Only the first two day rows of each plate are ranked, by a
    window over day rows whose number per plate is bounded by the time span.
    """
    daily = (reports.groupBy("license_plate", F.to_date("report_date").alias("_day"))
             .agg(F.min("report_date").alias("_min"), F.max("report_date").alias("_max")))
    ranked = (daily.withColumn("_r", F.row_number().over(
        Window.partitionBy("license_plate").orderBy("_day"))).where(F.col("_r") <= 2))
    per_plate = (ranked.groupBy("license_plate")
                 .agg(F.max(F.when(F.col("_r") == 1, F.col("_min"))).alias("first"),
                      F.max(F.when(F.col("_r") == 1, F.col("_max"))).alias("_first_day_last"),
                      F.max(F.when(F.col("_r") == 2, F.col("_min"))).alias("_second")))
    horizon = F.col("first") + F.make_dt_interval(F.lit(days))
    recurs = F.lit(days >= 1) & ((F.col("_first_day_last") > F.col("first")) |
                                 F.coalesce(F.col("_second") <= horizon, F.lit(False)))
    monthly = (per_plate.groupBy(F.trunc(F.to_date("first"), "month").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("new_plates"), F.count_if(recurs).alias("recurring")))
    return (monthly.select("month_start", "new_plates", "recurring",
                           percent_round("recurring", "new_plates").alias("recurrence_pct"))
            .orderBy("month_start"))


PLATE_RECURRENCE_SQL = f"""
WITH f AS (SELECT license_plate, min(report_date) AS first FROM plate_reports GROUP BY 1),
r AS (SELECT f.license_plate, f.first,
             bool_or(p.report_date > f.first AND p.report_date <= f.first + INTERVAL 30 DAY) AS recurs
      FROM f JOIN plate_reports p USING (license_plate) GROUP BY 1, 2)
SELECT CAST(date_trunc('month', first) AS DATE) AS month_start, count(*) AS new_plates,
       count(*) FILTER (WHERE recurs) AS recurring,
       {percent_round_sql('count(*) FILTER (WHERE recurs)', 'count(*)')} AS recurrence_pct
FROM r GROUP BY 1 ORDER BY 1
"""


def plate_report_bursts(reports: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Bursts of each plate's reports separated by quiet gaps longer than ``gap_hours``.

    Time is cut into buckets of exactly ``gap_hours``; two reports in one
    bucket are less than a gap apart, so a burst can only start at the first
    report of a bucket.  Reports are therefore first reduced to one row per
    (plate, bucket) - first and last time, row count - with a partial
    aggregate, and the order-dependent scan is a window over those bucket
    rows, whose number per plate is bounded by the time span, not by how
    often the plate is reported.
    """
    gap_seconds = gap_hours * 3600
    gap = F.make_dt_interval(F.lit(0), F.lit(gap_hours))
    bucket = F.floor(ntz_epoch_seconds("report_date") / F.lit(gap_seconds))
    keyed = reports.withColumn("_bucket", bucket)
    buckets = (keyed.groupBy("license_plate", "_bucket")
               .agg(F.min("report_date").alias("_first"), F.max("report_date").alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    by_time = Window.partitionBy("license_plate").orderBy("_bucket")
    prev_last = F.lag("_last").over(by_time)
    starts = buckets.withColumn("_is_start", prev_last.isNull() | (F.col("_first") > prev_last + gap))
    running = Window.partitionBy("license_plate").orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, 0)
    assigned = materialize(starts.withColumn(
        "burst_start", F.max(F.when(F.col("_is_start"), F.col("_first"))).over(running)))
    sizes = (assigned.groupBy("license_plate", "burst_start")
             .agg(F.max("_last").alias("burst_end"), F.sum("_n").alias("reports"))
             .where(F.col("reports") >= 2))
    authors = (keyed.where(F.col("author_name").isNotNull())
               .select("license_plate", "_bucket", "author_name").distinct()
               .join(assigned.select("license_plate", "_bucket", "burst_start"),
                     ["license_plate", "_bucket"])
               .groupBy("license_plate", "burst_start")
               .agg(F.countDistinct("author_name").alias("authors")))
    return (sizes.join(authors, ["license_plate", "burst_start"], "left")
            .select("license_plate", "burst_start", "burst_end", F.col("reports").cast("long"),
                    F.coalesce("authors", F.lit(0)).cast("long").alias("authors"))
            .orderBy("license_plate", "burst_start"))


PLATE_REPORT_BURSTS_SQL = """
WITH o AS (SELECT license_plate, report_date, author_name,
                  lag(report_date) OVER (PARTITION BY license_plate ORDER BY report_date) AS prev
           FROM plate_reports),
s AS (SELECT *, CASE WHEN prev IS NULL OR report_date > prev + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS st FROM o),
b AS (SELECT *, max(CASE WHEN st = 1 THEN report_date END)
                 OVER (PARTITION BY license_plate ORDER BY report_date
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst_start FROM s)
SELECT license_plate, burst_start, max(report_date) AS burst_end, count(*) AS reports,
       count(DISTINCT author_name) AS authors
FROM b GROUP BY 1, 2 HAVING count(*) >= 2 ORDER BY 1, 2
"""


def plate_region_conflicts(reports: DataFrame) -> DataFrame:
    """Normalised plates stored under more than one region code.

    A plate's region is fixed by its prefix, so one vehicle filed under two
    codes points at a mistyped plate or a wrongly entered region.  Per
    normalised plate: the distinct stored codes (sorted), the code derived
    from the plate, and its report count.
    """
    from platewatch.functions.plates import region_code as derived_region
    per_code = (reports.groupBy(normalized_plate("license_plate").alias("normalized_plate"), "region_code")
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_code.groupBy("normalized_plate")
            .agg(F.array_sort(F.collect_list("region_code")).alias("region_codes"),
                 F.sum("n").alias("report_count"))
            .where(F.size("region_codes") >= 2)
            .select("normalized_plate", "region_codes",
                    derived_region(F.col("normalized_plate")).alias("derived_region"), "report_count"))


def recent_repeat_offenders(reports: DataFrame, as_of=None, days: int = 30, min_reports: int = 3) -> DataFrame:
    """Plates reported at least ``min_reports`` times in the ``days`` days before as_of.

    A watch list for current problems rather than all-time totals: per plate
    (as stored), reports in the window, distinct named authors, regions, and
    the last report time.  The window runs from midnight ``days`` days before
    as_of's date up to as_of.
    """
    from platewatch.config import DEFAULT_AS_OF
    from platewatch.functions.dates import ntz_literal
    as_of = as_of or DEFAULT_AS_OF
    start = F.date_sub(F.to_date(ntz_literal(as_of)), days).cast("timestamp_ntz")
    recent = reports.where((F.col("report_date") >= start) & (F.col("report_date") <= ntz_literal(as_of)))
    return (recent.groupBy("license_plate")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.countDistinct("author_name").alias("distinct_authors"),
                 F.array_sort(F.collect_set("region_code")).alias("region_codes"),
                 F.max("report_date").alias("last_report"))
            .where(F.col("report_count") >= min_reports)
            .orderBy(F.desc("report_count"), F.desc("last_report"), "license_plate"))


RECENT_REPEAT_OFFENDERS_SQL = """
SELECT license_plate, count(*) AS report_count, count(DISTINCT author_name) AS distinct_authors,
       list_sort(list_distinct(list(region_code))) AS region_codes, max(report_date) AS last_report
FROM plate_reports
WHERE report_date >= CAST(CAST(TIMESTAMP '2025-07-01 00:00:00' AS DATE) - INTERVAL 30 DAY AS TIMESTAMP)
  AND report_date <= TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1 HAVING count(*) >= 3
"""


def plate_first_seen_region(reports: DataFrame) -> DataFrame:
    """Per stored plate: region and time of its first report, and the other regions of its later ones.

    The first report is the one with the least ``report_date``, then ``id``.  Every
    report of another region is a later one, so counts per plate and region are
    all that is needed.
    """
    first = F.struct("report_date", "id")
    per_region = reports.groupBy("license_plate", "region_code").agg(F.count("*").alias("n"), F.min(first).alias("first"))
    # A plate has few regions, so the list is short.
    regions = F.array_sort(F.collect_list(F.struct("first", "region_code", "n")))
    later = F.filter("regions", lambda r: r["region_code"] != F.col("regions")[0]["region_code"])
    return (per_region.groupBy("license_plate").agg(regions.alias("regions"))
            .select("license_plate", F.col("regions")[0]["region_code"].alias("first_region"),
                    F.col("regions")[0]["first"]["report_date"].alias("first_report"),
                    F.array_sort(F.transform(later, lambda r: r["region_code"])).alias("later_regions"),
                    F.aggregate(later, F.lit(0).cast("long"), lambda total, r: total + r["n"]).alias("moved_reports")))


PLATE_FIRST_SEEN_REGION_SQL = """
WITH f AS (SELECT license_plate, arg_min(region_code, (report_date, id)) AS first_region, min(report_date) AS first_report
           FROM plate_reports GROUP BY 1)
SELECT license_plate, first_region, first_report,
       coalesce(list_sort(list(DISTINCT region_code) FILTER (region_code <> first_region)), []) AS later_regions,
       count(*) FILTER (region_code <> first_region) AS moved_reports
FROM plate_reports JOIN f USING (license_plate) GROUP BY 1, 2, 3
"""
