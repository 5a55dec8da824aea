"""Author breakdowns of the report table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.authors import ANONYMOUS_NAMES, author_type, author_type_sql
from platewatch.functions.numeric import percent_round, percent_round_sql, ratio_round, ratio_round_sql
from platewatch.functions.plates import normalized_plate
from platewatch.functions.text import collapse_ws, strip_ws
from platewatch.plans.ids import with_dense_ids
from platewatch.plans.skew import join_per_key
from platewatch.schemas import REPORT_KEY
from platewatch.session import materialize


def _all() -> Window:
    """A window over all (already grouped) rows."""
    return Window.partitionBy()


def author_breakdown(reports: DataFrame) -> DataFrame:
    """Named-author reports by author type: count, share and mean comment length."""
    named = reports.where(F.col("author_name").isNotNull())
    grouped = (named.groupBy(author_type("author_name").alias("author_type"))
               .agg(F.count(F.lit(1)).alias("report_count"),
                    F.sum(F.length("comment_text")).alias("_len_sum"),
                    F.count("comment_text").alias("_len_n")))
    return (grouped.select("author_type", "report_count",
                           percent_round("report_count", F.sum("report_count").over(_all()))
                           .alias("percentage"),
                           ratio_round("_len_sum", "_len_n", 1).alias("avg_comment_length"))
            .orderBy(F.desc("report_count"), F.asc("author_type")))


AUTHOR_BREAKDOWN_SQL = f"""
SELECT {author_type_sql('author_name')} AS author_type, count(*) AS report_count,
       {percent_round_sql('count(*)', 'sum(count(*)) OVER ()')} AS percentage,
       {ratio_round_sql('sum(length(comment_text))', 'count(comment_text)', 1)} AS avg_comment_length
FROM plate_reports WHERE author_name IS NOT NULL GROUP BY 1
ORDER BY report_count DESC, author_type
"""


def author_type_by_region(reports: DataFrame) -> DataFrame:
    """Author types per region with each type's share of the region's named-author reports."""
    named = reports.where(F.col("author_name").isNotNull())
    counts = (named.groupBy("region_code", author_type("author_name").alias("author_type"))
              .agg(F.count(F.lit(1)).alias("report_count")))
    region_total = F.sum("report_count").over(Window.partitionBy("region_code"))
    return (counts.select("region_code", "author_type", "report_count",
                          percent_round("report_count", region_total).alias("percentage"))
            .orderBy("region_code", F.desc("report_count"), "author_type"))


AUTHOR_TYPE_BY_REGION_SQL = f"""
SELECT region_code, {author_type_sql('author_name')} AS author_type, count(*) AS report_count,
       {percent_round_sql('count(*)', 'sum(count(*)) OVER (PARTITION BY region_code)')} AS percentage
FROM plate_reports WHERE author_name IS NOT NULL GROUP BY 1, 2
ORDER BY region_code, report_count DESC, author_type
"""


def author_activity(reports: DataFrame) -> DataFrame:
    """Per named author: reports, distinct plates and regions, first and last report."""
    return (reports.where(F.col("author_name").isNotNull())
            .groupBy("author_name")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.countDistinct("license_plate").alias("distinct_plates"),
                 F.countDistinct("region_code").alias("distinct_regions"),
                 F.min("report_date").alias("first_report"),
                 F.max("report_date").alias("last_report"))
            .orderBy(F.desc("report_count"), F.asc("author_name")))


AUTHOR_ACTIVITY_SQL = """
SELECT author_name, count(*) AS report_count, count(DISTINCT license_plate) AS distinct_plates,
       count(DISTINCT region_code) AS distinct_regions, min(report_date) AS first_report,
       max(report_date) AS last_report
FROM plate_reports WHERE author_name IS NOT NULL GROUP BY 1
ORDER BY report_count DESC, author_name
"""


def author_plate_repeats(reports: DataFrame, min_reports: int = 3) -> DataFrame:
    """Named authors (not anonymous) who reported the same plate at least min_reports times."""
    named = reports.where(F.col("author_name").isNotNull() &
                          ~F.col("author_name").isin(*ANONYMOUS_NAMES))
    return (named.groupBy("author_name", "license_plate")
            .agg(F.count(F.lit(1)).alias("report_count"),
                 F.min("report_date").alias("first_report"),
                 F.max("report_date").alias("last_report"),
                 F.countDistinct(F.to_date("report_date")).alias("days_reported"))
            .where(F.col("report_count") >= min_reports)
            .orderBy(F.desc("report_count"), "author_name", "license_plate"))


AUTHOR_PLATE_REPEATS_SQL = """
SELECT author_name, license_plate, count(*) AS report_count, min(report_date) AS first_report,
       max(report_date) AS last_report, count(DISTINCT CAST(report_date AS DATE)) AS days_reported
FROM plate_reports WHERE author_name IS NOT NULL AND author_name NOT IN ('Anonymous', 'Anonim')
GROUP BY 1, 2 HAVING count(*) >= 3
ORDER BY report_count DESC, author_name, license_plate
"""


def author_name_variants(reports: DataFrame) -> DataFrame:
    """Author names written several ways that differ only in case or spacing."""
    named = reports.where(F.col("author_name").isNotNull())
    normalized = F.lower(collapse_ws("author_name"))
    per_spelling = (named.groupBy(normalized.alias("normalized_author"), "author_name")
                    .agg(F.count(F.lit(1)).alias("n")))
    # Spellings per normalised name are distinct stored values, a handful per name.
    return (per_spelling.groupBy("normalized_author")
            .agg(F.array_sort(F.collect_list("author_name")).alias("spellings"),
                 F.sum("n").alias("report_count"))
            .where(F.size("spellings") >= 2)
            .orderBy(F.desc("report_count"), "normalized_author"))


def author_burst_campaigns(reports: DataFrame, gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Bursts of at least two reports by one named author on one plate.

    Equal reports count once, whatever table they come from.  A burst ends where
    the next report follows after ``gap`` or more.  ``total_reports`` counts all
    reports by the author on the plate.
    """
    named = reports.where(F.col("author_name").isNotNull() & ~F.col("author_name").isin(*ANONYMOUS_NAMES))
    # A session window goes on when the next report follows after exactly its gap.
    less_than_gap = f"{gap // dt.timedelta(microseconds=1) - 1} microseconds"
    together = Window.partitionBy("author_name", "license_plate")
    return (named.select(*REPORT_KEY).distinct()
            .groupBy("author_name", "license_plate", F.session_window("report_date", less_than_gap))
            .agg(F.min("report_date").alias("burst_start"), F.max("report_date").alias("burst_end"), F.count("*").alias("reports"))
            .withColumn("total_reports", F.sum("reports").over(together)).where(F.col("reports") >= 2)
            .select("author_name", "license_plate", "burst_start", "burst_end", "reports", "total_reports"))


AUTHOR_BURST_CAMPAIGNS_SQL = """
WITH r AS (SELECT license_plate, region_code, report_date, comment_text, author_name FROM plate_reports
           UNION SELECT license_plate, region_code, report_date, comment_text, author_name FROM report_feed),
n AS (SELECT *, lag(report_date) OVER w AS before FROM r
      WHERE author_name IS NOT NULL AND author_name NOT IN ('Anonymous', 'Anonim')
      WINDOW w AS (PARTITION BY author_name, license_plate ORDER BY report_date)),
b AS (SELECT *, count(*) FILTER (before IS NULL OR report_date - before >= INTERVAL 1 HOUR)
                OVER (PARTITION BY author_name, license_plate ORDER BY report_date) AS burst FROM n),
g AS (SELECT author_name, license_plate, burst, min(report_date) AS burst_start, max(report_date) AS burst_end, count(*) AS reports
      FROM b GROUP BY 1, 2, 3),
t AS (SELECT *, sum(reports) OVER (PARTITION BY author_name, license_plate) AS total_reports FROM g)
SELECT author_name, license_plate, burst_start, burst_end, reports, total_reports FROM t WHERE reports >= 2
"""


def linked_authors(reports: DataFrame, min_shared: int = 3) -> DataFrame:
    """Pairs of author names that both reported at least ``min_shared`` of the same vehicles.

    Two such authors also share a vehicle that is not among the ``min_shared - 1``
    most widely reported ones of either.  Only those vehicles bring authors
    together, so a vehicle that everybody reports makes no pairs of its own.  What
    a pair shares is counted as the two meet, without listing all vehicles of
    either, so authors with long lists cost no more.  Repeated reports change
    nothing.  Anonymous names, in any case, are left out; all others count as stored.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    anonymous = [name.lower() for name in ANONYMOUS_NAMES]
    seen = materialize(
        reports.where(F.col("author_name").isNotNull() & ~F.lower(strip_ws("author_name")).isin(anonymous))
        .select(F.col("author_name").alias("author"), normalized_plate("license_plate").alias("vehicle"))
        .where(F.col("vehicle").isNotNull()).distinct())
    active = seen.groupBy("author").agg(F.count("*").alias("vehicles")).where(F.col("vehicles") >= min_shared)
    fame = seen.groupBy("vehicle").agg(F.count("*").alias("authors"))
    known = materialize(join_per_key(seen.join(active, "author"), fame, ["vehicle"], "authors"))
    # Spark keeps the leading rows of each author before it shuffles them.
    rank = F.row_number().over(Window.partitionBy("author").orderBy(F.desc("authors"), "vehicle"))
    famous = (known.withColumn("rank", rank).where(F.col("rank") < min_shared)
              .groupBy("author").agg(F.collect_list("vehicle").alias("famous")))
    people, _ = with_dense_ids(active.join(famous, "author", "left")
                               .withColumn("famous", F.coalesce("famous", F.array().cast("array<string>"))), id_col="person")
    known = (known.where("authors > 1").select("author", "vehicle").join(people, "author")
             .select("vehicle", F.struct("person", "famous").alias("two"), F.array_contains("famous", F.col("vehicle")).alias("is_famous")))
    # A vehicle counts here unless it is among the most reported ones of both; those few travel with the authors.
    met = (known.where(~F.col("is_famous")).select("vehicle", F.col("two").alias("one")).join(known, "vehicle")
           .where("is_famous or one.person < two.person")
           .select(F.least("one.person", "two.person").alias("one"), F.greatest("one.person", "two.person").alias("two"),
                   F.size(F.array_intersect("one.famous", "two.famous")).alias("both_famous")))
    shared = (met.groupBy("one", "two").agg((F.count("*") + F.max("both_famous")).alias("shared_vehicles"))
              .where(F.col("shared_vehicles") >= min_shared))
    one, two = (people.select(F.col("person").alias(side), F.struct("author", "vehicles").alias(f"_{side}")) for side in ("one", "two"))
    return (shared.join(one, "one").join(two, "two")
            .select(F.least("_one", "_two").alias("a"), F.greatest("_one", "_two").alias("b"), "shared_vehicles")
            .select(F.col("a.author").alias("author_a"), F.col("b.author").alias("author_b"), "shared_vehicles",
                    F.col("a.vehicles").alias("vehicles_a"), F.col("b.vehicles").alias("vehicles_b"),
                    (F.col("shared_vehicles") / (F.col("a.vehicles") + F.col("b.vehicles") - F.col("shared_vehicles"))).alias("overlap")))


LINKED_AUTHORS_SQL = """
WITH r AS (SELECT author_name, license_plate FROM plate_reports UNION ALL SELECT author_name, license_plate FROM report_feed),
s AS (SELECT DISTINCT author_name AS author, regexp_replace(upper(license_plate), '[\\s\\p{Z}-]+', '', 'g') AS vehicle FROM r
      WHERE license_plate IS NOT NULL AND lower(regexp_replace(author_name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) NOT IN ('anonymous', 'anonim')),
n AS (SELECT author, count(*) AS vehicles FROM s GROUP BY 1),
p AS (SELECT a.author AS author_a, b.author AS author_b, count(*) AS shared_vehicles
      FROM s a JOIN s b ON a.vehicle = b.vehicle AND a.author < b.author GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT author_a, author_b, shared_vehicles, x.vehicles AS vehicles_a, y.vehicles AS vehicles_b,
       shared_vehicles / (x.vehicles + y.vehicles - shared_vehicles) AS overlap
FROM p JOIN n x ON x.author = author_a JOIN n y ON y.author = author_b
"""
