"""Parquet sinks of the report table and its quarantine.

Layout: ``<table>/run_id=<run>/report_month=<yyyy-MM-01>/part-*.parquet``.
Partitioning by run makes a re-run replace exactly its own rows, and the
month partition lets time-bounded reads prune folders.  All replacing is done
by Spark's own partition overwrite; the library never deletes files itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.functions.dates import ntz_literal
from platewatch.operators.validate import with_reject_reason
from platewatch.plans.ids import with_dense_ids
from platewatch.schemas import REPORT_KEY
from platewatch.session import materialize
from platewatch.sources.commits import published, reserve_ids


def path_exists(spark: SparkSession, path: str | None) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    if not path:
        return False
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_table_if_exists(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The table at ``path``; None if there is none, or only bookkeeping files of a run that wrote nothing."""
    if not path_exists(spark, path) or not published(spark, path):
        return None
    return spark.read.parquet(path)


def reserved_ids(spark: SparkSession, path: str, also: str | None = None) -> Callable[[int], int]:
    """Reserves ids for new rows of the table at ``path``, above all stored ones; parallel runs get different ids."""
    return lambda count: reserve_ids(spark, path, count, next_id(spark, path, also))


def next_id(spark: SparkSession, path: str | None, also: str | None = None) -> int:
    """One more than the largest id stored under ``path`` (and ``also``), else 0."""
    best = -1
    for p in (path, also):
        df = read_table_if_exists(spark, p)
        if df is not None and "id" in df.columns:
            top = df.agg(F.max("id")).first()[0]
            if top is not None:
                best = max(best, int(top))
    return best + 1


def with_report_month(df: DataFrame) -> DataFrame:
    return df.withColumn("report_month", F.trunc(F.to_date("report_date"), "month"))


def write_runs(df: DataFrame, path: str, run_ids: list[str]) -> None:
    """Store ``df`` as all rows of the given runs; a run without rows loses those it had."""
    written = {row[0] for row in df.select("run_id").distinct().collect()}
    if written:
        (with_report_month(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(path))
    for run_id in set(run_ids) - written:
        if path_exists(df.sparkSession, run_folder(path, run_id)):
            overwrite_run(df.limit(0), path, run_id)


def run_folder(path: str, run_id: str) -> str:
    """The folder of a run, with special characters escaped as ``partitionBy`` writes them."""
    escaped = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", run_id)
    return f"{path.rstrip('/')}/run_id={escaped}"


def overwrite_run(df: DataFrame, path: str, run_id: str) -> None:
    """Replace everything stored for ``run_id`` by ``df`` (a static overwrite of its folder)."""
    body = with_report_month(df.drop("run_id")) if "report_month" not in df.columns else df.drop("run_id")
    body.write.mode("overwrite").parquet(run_folder(path, run_id))


def replace_pages(new_rows: DataFrame, path: str, run_id: str, start: int, end: int) -> None:
    """Store ``new_rows`` for the run, replacing the run's earlier rows of pages start..end.

    The run's other pages are carried over.  The merged rows are checkpointed
    before the run's folder is overwritten, since they were read from it.
    """
    spark = new_rows.sparkSession
    folder = run_folder(path, run_id)
    existing = read_table_if_exists(spark, folder)
    merged = new_rows.drop("run_id")
    if existing is not None:
        keep = existing.where(~F.col("page_num").between(start, end)).drop("report_month")
        merged = keep.unionByName(merged.select(*keep.columns), allowMissingColumns=False)
        merged = materialize(merged)
    elif new_rows.isEmpty():
        return
    with_report_month(merged).write.mode("overwrite").parquet(folder)


def read_run_rows(spark: SparkSession, reports_path: str, quarantine_path: str,
                  run_id: str) -> DataFrame:
    """Rows stored for ``run_id``: accepted (reject_reason NULL) and quarantined."""
    cols = ["id", "run_id", "page_num", "ordinal", "strategy", "license_plate", "region_code",
            "report_date", "author_name", "comment_text", "reject_reason", "created_at"]
    parts = []
    acc = read_table_if_exists(spark, run_folder(reports_path, run_id))
    if acc is not None:
        parts.append(acc.withColumn("run_id", F.lit(run_id))
                     .withColumn("reject_reason", F.lit(None).cast("string")).select(*cols))
    rej = read_table_if_exists(spark, run_folder(quarantine_path, run_id))
    if rej is not None:
        parts.append(rej.withColumn("run_id", F.lit(run_id)).select(*cols))
    if not parts:
        schema = ("id long, run_id string, page_num long, ordinal int, strategy int, "
                  "license_plate string, region_code string, report_date timestamp_ntz, "
                  "author_name string, comment_text string, reject_reason string, "
                  "created_at timestamp_ntz")
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def append_reports(batch: DataFrame, path: str, run_id: str, loaded_at) -> tuple[DataFrame, int]:
    """Append one run's valid rows to the report table; returns (the run's rows, rows written).

    Rows failing validation are left out; repeated rows are kept.  Each written
    row gets a new id above every id already stored, the run id, ``created_at =
    loaded_at`` and its report month.  Writing the same run again replaces the
    run's folder; other runs are untouched; an empty batch writes nothing.
    """
    spark = batch.sparkSession
    valid = with_reject_reason(batch).where(F.col("reject_reason").isNull())
    rows = valid.select(*REPORT_KEY)
    with_ids, total = with_dense_ids(rows, base=reserved_ids(spark, path))
    if total:
        out = (with_ids.select("id", F.lit(run_id).alias("run_id"), "license_plate", "region_code",
                               "report_date", "comment_text", "author_name",
                               ntz_literal(loaded_at).alias("created_at")))
        overwrite_run(out, path, run_id)
    return read_run(spark, path, run_id), total


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    cols = ["id", "run_id", "license_plate", "region_code", "report_date", "comment_text",
            "author_name", "created_at", "report_month"]
    df = read_table_if_exists(spark, run_folder(path, run_id))
    if df is None:
        return spark.createDataFrame([], "id long, run_id string, license_plate string, "
                                         "region_code string, report_date timestamp_ntz, "
                                         "comment_text string, author_name string, "
                                         "created_at timestamp_ntz, report_month date")
    return df.withColumn("run_id", F.lit(run_id)).select(*cols)


# Upper bound on rows per written file (about 0.5-1 GB of report rows), so a
# month held by one task at large scale is still split into several files.
MAX_RECORDS_PER_FILE = 10_000_000


def write_reports_by_month(reports: DataFrame, path: str) -> DataFrame:
    """Rewrite the report table partitioned by report month and read it back.

    Rows are range-partitioned on (report_month, id) before the write, so each
    task holds whole months in id order and each month ends up in few files
    however many tasks the scan had.  The folder is overwritten on re-run.
    """
    months = with_report_month(reports)
    spark = reports.sparkSession
    shuffle_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = months.repartitionByRange(max(shuffle_parts, 1), "report_month", "id")
    (laid_out.sortWithinPartitions("report_month", "id").write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy("report_month").parquet(path))
    cols = [c for c in reports.columns] + ["report_month"]
    return spark.read.parquet(path).select(*cols)


def write_reports_jdbc(reports: DataFrame, url: str, table: str, properties: dict) -> None:
    """Append report rows to a relational table (for example PostgreSQL) over JDBC.

    Rows should have passed validation first, so no insert fails on a column
    limit; ``properties`` carries the user, password and driver class.  Spark
    writes one batch per partition, not one statement per row.
    """
    reports.write.jdbc(url=url, table=table, mode="append", properties=properties)
