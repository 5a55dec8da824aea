"""Idempotent per-batch writes for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.sources.store import path_exists

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``batch_id=<n>``, replacing an earlier attempt."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"))


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of all written batches (only those with a smaller id when ``before`` is given)."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df


def publish(df: DataFrame, path: str) -> None:
    """Replace a published snapshot table (checkpointed first when it read its own path)."""
    df.write.mode("overwrite").parquet(path)
