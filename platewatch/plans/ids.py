"""Dense, unique row ids for appended rows.

Rows are first written to the shared checkpoint folder so that their
partitions are fixed; each partition's row count (one small row per
partition) then gives it an offset, and a row's id is ``base + offset +
its position in the partition``.  Recomputing a lost partition gives the
same ids, because the checkpointed partitions never change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.session import materialize


def with_dense_ids(df: DataFrame, base: int | Callable[[int], int] = 0, id_col: str = "id",
                   order_by: list[str] | None = None) -> tuple[DataFrame, int]:
    """(df with ``id_col`` = base, base+1, ..., row count) after a reliable checkpoint.

    ``base`` may be a function that reserves as many ids as it is told and returns
    the first.

    With ``order_by`` each partition is sorted on those columns first.  Which
    partition a row lands in is already fixed by the scan splits or the hash
    shuffle before it, so the same input always gets the same ids (a replayed
    stream batch or a retried run writes identical rows) without another
    shuffle.
    """
    spark = df.sparkSession
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    fixed = materialize(df)
    tagged = fixed.select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mono"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(row["n"] for row in sizes)
    first = base(total) if callable(base) else base
    offsets, running = [], first
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["n"]
    offs = spark.createDataFrame(offsets or [(0, first)], "_pid int, _offset long")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    with_ids = (tagged.join(F.broadcast(offs), "_pid")
                .withColumn(id_col, F.col("_offset") + local)
                .drop("_pid", "_mono", "_offset"))
    cols = [id_col] + [c for c in df.columns if c != id_col]
    return with_ids.select(*cols), total
