"""Ingestion: landed pages to validated report rows, written to the report table.

The chain is one lazy plan - page text, extraction, region code, validation -
with no shuffle until identical landed rows are collapsed on the small
candidate rows.  The result is checkpointed once; ids are assigned from it and
both sinks (accepted rows to the report table, rejects to the quarantine)
read the checkpoint instead of extracting twice.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.functions.dates import ntz_literal
from platewatch.functions.plates import region_code
from platewatch.operators.extract import extract_reports
from platewatch.operators.validate import reject_reason
from platewatch.plans.ids import with_dense_ids
from platewatch.schemas import INGEST_COLUMNS
from platewatch.sources.pages import latest_page_versions
from platewatch.sources import store


def now_ntz() -> str:
    """The current UTC wall-clock time as text, used as one run's load time."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def candidates(pages: DataFrame) -> DataFrame:
    """Extracted rows with ``region_code`` and ``reject_reason`` (NULL when accepted)."""
    rows = extract_reports(pages).withColumn("region_code", region_code(F.col("license_plate")))
    return rows.withColumn("reject_reason", reject_reason(
        F.col("license_plate"), F.col("region_code"), F.col("report_date"),
        F.col("author_name"), F.col("comment_text")))


def ingest_pages(pages: DataFrame, reports_path: str | None = None,
                 quarantine_path: str | None = None, loaded_at=None,
                 id_base: int | None = None, yields_path: str | None = None) -> DataFrame:
    """Turn landed pages into report rows, accepted and rejected, and store them.

    Every landed row with html is a fetch; identical rows count once.  Output
    has one row per candidate with a unique ``id`` and one ``created_at`` for
    the run.  When paths are given, accepted rows are written to the report
    table and rejected rows to the quarantine, both partitioned by run;
    re-running replaces all rows of the runs in ``pages``.  ``yields_path``
    likewise receives what each page gave (see :func:`page_yields`).
    """
    loaded_at = loaded_at or now_ntz()
    rows = candidates(pages).withColumn("created_at", ntz_literal(loaded_at))
    if id_base is None:
        id_base = store.reserved_ids(rows.sparkSession, reports_path) if reports_path else 0
    with_ids, _ = with_dense_ids(rows, base=id_base,
                                     order_by=["run_id", "page_num", "fetched_at", "ordinal"])
    result = with_ids.select(*INGEST_COLUMNS)
    if yields_path:
        (page_yields(pages, result, ["run_id", "page_num"]).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(yields_path))
    if reports_path or quarantine_path:
        # One row per crawl run, so the list is short.
        run_ids = [row[0] for row in pages.select("run_id").distinct().collect()]
        if reports_path:
            accepted = result.where(F.col("reject_reason").isNull())
            store.write_runs(accepted.drop("reject_reason"), reports_path, run_ids)
        if quarantine_path:
            store.write_runs(result.where(F.col("reject_reason").isNotNull()), quarantine_path, run_ids)
    return result


def debug_run(pages: DataFrame, start: int = 1, end: int = 1) -> DataFrame:
    """Candidates of the newest copy of each page in [start, end]; writes nothing."""
    in_range = pages.where((F.col("page_num") >= start) & (F.col("page_num") <= end))
    latest = latest_page_versions(in_range)
    return candidates(latest).select("page_num", "ordinal", "strategy", "license_plate",
                                     "region_code", "report_date", "author_name",
                                     "comment_text", "reject_reason")


def ingest_page_range(pages: DataFrame, start: int, end: int, run_id: str,
                      reports_path: str, quarantine_path: str, loaded_at=None,
                      yields_path: str | None = None) -> DataFrame:
    """Ingest the newest copy of each page in [start, end] under one run id.

    The run's rows are stored per page (partition ``page_num`` under the run),
    so re-running the range, or resuming it from any page inside it, replaces
    the rows of exactly the pages it covers; other pages and runs are kept.
    ``yields_path`` receives what each page of the range gave (see
    :func:`page_yields`), one folder per run and range.
    Returns the rows stored under ``run_id`` after the job.
    """
    loaded_at = loaded_at or now_ntz()
    spark = pages.sparkSession
    if end >= start:
        in_range = pages.where((F.col("page_num") >= start) & (F.col("page_num") <= end))
        latest = latest_page_versions(in_range).withColumn("run_id", F.lit(run_id))
        rows = candidates(latest).withColumn("created_at", ntz_literal(loaded_at))
        with_ids, _ = with_dense_ids(rows, base=store.reserved_ids(spark, reports_path, quarantine_path), order_by=["page_num", "ordinal"])
        out = with_ids.select("id", "run_id", "page_num", "ordinal", "strategy", "license_plate",
                              "region_code", "report_date", "author_name", "comment_text",
                              "reject_reason", "created_at")
        store.replace_pages(out.where(F.col("reject_reason").isNull()).drop("reject_reason"),
                            reports_path, run_id, start, end)
        store.replace_pages(out.where(F.col("reject_reason").isNotNull()),
                            quarantine_path, run_id, start, end)
        if yields_path:
            (page_yields(in_range, out).write.mode("overwrite")
             .parquet(f"{store.run_folder(yields_path, run_id)}/range={start}-{end}"))
    return store.read_run_rows(spark, reports_path, quarantine_path, run_id)


def page_yields(pages: DataFrame, rows: DataFrame, keys: Sequence[str] = ("page_num",)) -> DataFrame:
    """Rows found, saved and rejected per landed page, pages without any included.

    ``rows`` are the candidates found in ``pages``; ``keys`` may add ``run_id``.
    A page past the first five that saved nothing has ``empty_warning``.
    """
    landed = pages.where(F.col("html").isNotNull()).select(*keys).distinct()
    counts = (rows.groupBy(*keys)
              .agg(F.min("strategy").alias("strategy"), F.count(F.lit(1)).alias("found"),
                   F.count_if(F.col("reject_reason").isNull()).alias("saved")))
    found, saved = F.coalesce("found", F.lit(0)), F.coalesce("saved", F.lit(0))
    return (landed.join(counts, list(keys), "left")
            .select(*keys, "strategy", found.alias("found"), saved.alias("saved"),
                    (found - saved).alias("rejected"),
                    ((saved == 0) & (F.col("page_num") > 5)).alias("empty_warning")))


__all__ = ["candidates", "ingest_pages", "ingest_page_range", "page_yields", "debug_run"]
