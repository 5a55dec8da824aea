"""Partition helpers for CPU-heavy steps."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when a scan produced fewer partitions than cores.

    Parsing a page costs far more CPU than moving it, so a table stored as one
    large row group (one scan partition) would otherwise be parsed by a single
    task.  A large table already scans into many partitions and is left as it is.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
