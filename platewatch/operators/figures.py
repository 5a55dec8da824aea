"""Figures per region and period that grow with each batch of reports.

Every plate gets a number once.  A batch stores, per region and month, its report
count and a bitmap of the plates it names.  Bitmaps of several batches, months or
regions are merged by OR, so distinct plates stay exact without reading a report
twice.  Plates are numbered in order, which keeps those of a region together and
their bitmaps few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.plans.ids import with_dense_ids
from platewatch.session import materialize
from platewatch.sources.store import read_table_if_exists, reserved_ids


def numbered_plates(plates: DataFrame, path: str) -> DataFrame:
    """All plates with their numbers, after those of ``plates`` that had none have got one."""
    known = read_table_if_exists(plates.sparkSession, path)
    new = plates if known is None else plates.join(known, "license_plate", "left_anti")
    numbered, count = with_dense_ids(new.repartitionByRange("license_plate"), base=reserved_ids(plates.sparkSession, path),
                                     order_by=["license_plate"])
    if count or known is None:
        numbered.select("license_plate", "id").write.mode("append").parquet(path)
    return plates.sparkSession.read.parquet(path)


def add_batch(reports: DataFrame, path: str, batch: str) -> None:
    """Add newly loaded reports to the figures at ``path``; a batch of the same name is replaced."""
    # Counts per plate and month come first, so a much-reported plate is a few rows in the join.
    seen = materialize(reports.groupBy("region_code", F.trunc(F.to_date("report_date"), "month").alias("month"), "license_plate")
                       .agg(F.count("*").alias("reports"), F.min("report_date").alias("first"), F.max("report_date").alias("last")))
    numbers = numbered_plates(seen.select("license_plate").distinct(), f"{path}/plates")
    (seen.join(numbers, "license_plate").groupBy("region_code", "month", F.bitmap_bucket_number("id").alias("bucket"))
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("plates"), F.sum("reports").alias("reports"),
          F.min("first").alias("first"), F.max("last").alias("last"))
     .write.mode("overwrite").parquet(f"{path}/cells/batch={batch}"))


def report_figures(spark: SparkSession, path: str) -> DataFrame:
    """Reports, unique plates and first and last report per region and period, from all batches.

    ``period`` is a month, a year or ``all``; ``region_code`` is NULL for all regions
    together.  Reports without a region only count there.
    """
    periods = F.array(F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all"))
    cells = spark.read.parquet(f"{path}/cells").withColumn("period", F.explode(periods))
    everywhere = cells.withColumn("region_code", F.lit(None).cast("string"))
    return (cells.where("region_code IS NOT NULL").unionByName(everywhere).groupBy("region_code", "period", "bucket")
            .agg(F.bitmap_count(F.bitmap_or_agg("plates")).alias("plates"), F.sum("reports").alias("reports"),
                 F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("region_code", "period")
            .agg(F.sum("reports").alias("report_count"), F.sum("plates").alias("unique_plates"),
                 F.min("first").alias("first_report"), F.max("last").alias("last_report")))


REPORT_FIGURES_SQL = """
WITH p AS (SELECT *, unnest([strftime(report_date, '%Y-%m'), strftime(report_date, '%Y'), 'all']) AS period FROM plate_reports)
SELECT region_code, period, count(*) AS report_count, count(DISTINCT license_plate) AS unique_plates,
       min(report_date) AS first_report, max(report_date) AS last_report
FROM p GROUP BY GROUPING SETS ((region_code, period), (period))
"""
