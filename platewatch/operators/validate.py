"""Constraint checks of the report table, applied per row so bad rows are set aside.

A row that breaks a constraint is kept with the first reason that applies
instead of failing the whole load; accepted rows pass on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.config import MAX_AUTHOR_LEN, MAX_PLATE_LEN, MAX_REGION_LEN

# Reasons in the order they are checked; the first that applies is reported.
REJECT_REASONS = ["null_plate", "null_region", "null_date", "plate_too_long",
                  "region_too_long", "author_too_long", "nul_character"]


def _has_nul(c: Column) -> Column:
    return F.coalesce(F.instr(c, "\u0000") > 0, F.lit(False))


def reject_reason(plate: Column, region: Column, date: Column, author: Column,
                  comment: Column) -> Column:
    """First constraint a row breaks, or NULL when it may be stored.

    Lengths count Unicode characters and include spaces; nothing is trimmed.
    The comment has no length limit.
    """
    return (F.when(plate.isNull(), F.lit("null_plate"))
            .when(region.isNull(), F.lit("null_region"))
            .when(date.isNull(), F.lit("null_date"))
            .when(F.length(plate) > MAX_PLATE_LEN, F.lit("plate_too_long"))
            .when(F.length(region) > MAX_REGION_LEN, F.lit("region_too_long"))
            .when(F.coalesce(F.length(author) > MAX_AUTHOR_LEN, F.lit(False)), F.lit("author_too_long"))
            .when(_has_nul(plate) | _has_nul(region) | _has_nul(author) | _has_nul(comment),
                  F.lit("nul_character")))


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Input rows plus ``reject_reason`` (NULL for rows that pass)."""
    return df.withColumn("reject_reason", reject_reason(
        F.col("license_plate"), F.col("region_code"), F.col("report_date"),
        F.col("author_name"), F.col("comment_text")))


def validate_reports(reports: DataFrame) -> DataFrame:
    """``id, reject_reason`` for every input row."""
    return with_reject_reason(reports).select("id", "reject_reason")


VALIDATE_REPORTS_SQL = """
SELECT id, CASE WHEN license_plate IS NULL THEN 'null_plate'
  WHEN region_code IS NULL THEN 'null_region'
  WHEN report_date IS NULL THEN 'null_date'
  WHEN length(license_plate) > 20 THEN 'plate_too_long'
  WHEN length(region_code) > 10 THEN 'region_too_long'
  WHEN length(author_name) > 255 THEN 'author_too_long'
  WHEN contains(license_plate, chr(0)) OR contains(region_code, chr(0))
       OR coalesce(contains(author_name, chr(0)), false) OR coalesce(contains(comment_text, chr(0)), false)
       THEN 'nul_character' END AS reject_reason
FROM plate_reports
"""


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) halves of a validated DataFrame."""
    checked = df if "reject_reason" in df.columns else with_reject_reason(df)
    return (checked.where(F.col("reject_reason").isNull()),
            checked.where(F.col("reject_reason").isNotNull()))
