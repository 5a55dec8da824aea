"""File-stream readers for the domain tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from platewatch import schemas
from platewatch.sources.tables import table_path


def read_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` found at ``path``.

    ``path`` is a folder that receives files over time; a single Parquet file
    is streamed from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path.replace("file:", "")
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, name), name, max_files)
