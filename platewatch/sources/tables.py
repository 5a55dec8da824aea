"""Reading the four tables of the plate-report domain with their fixed schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from platewatch import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables.

    A table is either ``<name>.parquet`` (a file or a folder of part files) or
    a plain folder called ``<name>``.
    """
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if tables_dir.startswith(("file:", "/")) and not os.path.exists(candidate.replace("file:", "")):
        plain = os.path.join(tables_dir, name)
        if os.path.exists(plain.replace("file:", "")):
            return plain
    return candidate


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the domain tables with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plate_reports")


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_feed")


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_pages")


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "crawl_runs")


def read_regional_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regional_statistics")
