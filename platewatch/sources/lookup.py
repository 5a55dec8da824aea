"""The report table laid out for quick access to one vehicle or region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.plates import normalized_plate
from platewatch.sources.reports import REPORT_COLUMNS

# Small row groups, so that a lookup reads little beside the wanted rows.
ROW_GROUP_BYTES = 16 << 20
FILTERED_COLUMNS = ("vehicle", "license_plate", "region_code")


def write_by_vehicle(reports: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write ``reports`` clustered by vehicle (the normalised plate), replacing ``path``.

    Files and row groups hold neighbouring vehicles, and as plates start with their
    region's letters, also few regions.  Each row group has a Bloom filter for plate
    and region, so Spark skips those that lack the wanted one.  Rows are split by
    vehicle and time: a vehicle with very many reports fills several files.
    """
    writer = (reports.select(normalized_plate("license_plate").alias("vehicle"), *REPORT_COLUMNS)
              .repartitionByRange("vehicle", "report_date", "id")
              .sortWithinPartitions("vehicle", "report_date", "id")
              .write.mode("overwrite").option("parquet.block.size", row_group_bytes))
    for column in FILTERED_COLUMNS:
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(path)


def reports_of_vehicle(spark: SparkSession, path: str, plate: str) -> DataFrame:
    """All reports on one vehicle, however its plate is spelled, from a table of :func:`write_by_vehicle`."""
    vehicle = spark.range(1).select(normalized_plate(F.lit(plate))).first()[0]
    return spark.read.parquet(path).where(F.col("vehicle") == vehicle).select(*REPORT_COLUMNS)
