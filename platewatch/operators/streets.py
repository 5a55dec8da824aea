"""Streets that comments name, and when most is reported there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.config import WS_CLASS as WS
from platewatch.functions.text import collapse_ws

# Kind of street, an optional number, and the capitalised words of its name.
KIND = "(?i:ul\\.|al\\.|pl\\.|rondo)"
WORD = "\\p{Lu}[\\p{L}-]*+"
STREET = f"(?<!\\p{{L}}){KIND}{WS}*+(?:[0-9]++{WS}++)?{WORD}(?:{WS}++{WORD})*+"


def streets_named(comment: str) -> Column:
    """The different streets that a comment names, in lower case with single spaces."""
    spaced = F.transform(F.regexp_extract_all(F.col(comment), F.lit(STREET), 0),
                         lambda s: F.lower(collapse_ws(F.regexp_replace(s, f"^({KIND})", "$1 "))))
    return F.array_distinct(spaced)


def street_hotspots(reports: DataFrame) -> DataFrame:
    """Per region and street: reports that name it, their plates, and the hour with most of them.

    A report counts once for each street it names; of several busiest hours the
    earliest is given.
    """
    hours = F.array(*[F.count_if(F.col("hour") == hour) for hour in range(24)])
    return (reports.select("region_code", "license_plate", F.hour("report_date").alias("hour"),
                           F.explode(streets_named("comment_text")).alias("street"))
            .groupBy("region_code", "street")
            .agg(F.count("*").alias("report_count"), F.count_distinct("license_plate").alias("vehicles"), hours.alias("hours"))
            .select("region_code", "street", "report_count", "vehicles",
                    (F.array_position("hours", F.array_max("hours")) - 1).cast("int").alias("peak_hour")))


STREET_HOTSPOTS_SQL = """
WITH named AS (
  SELECT id, region_code, license_plate, hour(report_date) AS hour,
         unnest(list_distinct(list_transform(
           regexp_extract_all(' ' || comment_text, '[^\\p{L}]((?i:ul\\.|al\\.|pl\\.|rondo)\\s*(?:[0-9]+\\s+)?\\p{Lu}[\\p{L}-]*(?:\\s+\\p{Lu}[\\p{L}-]*)*)', 1),
           lambda s: lower(regexp_replace(regexp_replace(s, '^((?i:ul\\.|al\\.|pl\\.|rondo))', '\\1 '), '\\s+', ' ', 'g'))))) AS street
  FROM plate_reports),
by_hour AS (SELECT region_code, street, hour, count(*) AS n FROM named GROUP BY ALL),
peaks AS (SELECT region_code, street, arg_max(hour, n * 24 - hour) AS peak_hour FROM by_hour GROUP BY ALL)
SELECT region_code, street, count(*) AS report_count, count(DISTINCT license_plate) AS vehicles, any_value(peak_hour) AS peak_hour
FROM named JOIN peaks USING (region_code, street) GROUP BY region_code, street
"""
