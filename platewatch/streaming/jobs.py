"""Streaming jobs: ingestion, running counts, hourly load, dedupe, alerts, run progress."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from platewatch.functions.dates import instant_as_ntz, ntz_as_instant
from platewatch.operators import crawl
from platewatch.operators.ingest import candidates, now_ntz
from platewatch.plans.ids import with_dense_ids
from platewatch.schemas import INGEST_COLUMNS, REPORT_KEY
from platewatch.streaming.batches import BATCH_COL, publish, read_batches, write_batch
from platewatch.session import materialize

# Ids of rows written by batch n lie in [(n + 1) << 40, (n + 2) << 40).
_BATCH_ID_SHIFT = 40


def _run(stream_writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Ingestion -----------------------------------------------------------------

def ingest_pages_stream(pages_stream: DataFrame, reports_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest landed pages as they arrive.

    Pages are extracted and validated as they stream in, as in
    :func:`platewatch.operators.ingest.ingest_pages`; candidates of identical
    landed rows are then dropped across batches by Spark's streaming
    deduplication, so its shuffle and state hold candidate rows and no HTML.
    No late-data cutoff applies.  Accepted rows go to ``reports_path`` and
    rejects to ``quarantine_path``, both under ``batch_id=<n>`` so a replayed
    batch replaces its own output.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("created_at", F.lit(now_ntz()).cast("timestamp_ntz"))
        base = (batch_id + 1) << _BATCH_ID_SHIFT
        with_ids, total = with_dense_ids(rows, base=base,
                                         order_by=["run_id", "page_num", "fetched_at", "ordinal"])
        if not total:
            return
        out = with_ids.select(*INGEST_COLUMNS)
        write_batch(out.where(F.col("reject_reason").isNull()), reports_path, batch_id)
        write_batch(out.where(F.col("reject_reason").isNotNull()), quarantine_path, batch_id)

    return _run(candidates(pages_stream).writeStream.foreachBatch(process), checkpoint, available_now)


def read_ingested(spark: SparkSession, reports_path: str, quarantine_path: str) -> DataFrame:
    """All rows written by :func:`ingest_pages_stream`, accepted and rejected."""
    parts = [df for df in (read_batches(spark, reports_path), read_batches(spark, quarantine_path))
             if df is not None]
    if not parts:
        raise ValueError("nothing has been ingested yet")
    out = parts[0].select(*INGEST_COLUMNS)
    for p in parts[1:]:
        out = out.unionByName(p.select(*INGEST_COLUMNS))
    return out


# Running region counts ------------------------------------------------------

def stream_region_counts(reports_stream: DataFrame, snapshot_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running report count per region; the full table is published after each batch.

    The count is a streaming aggregation in complete mode: its state lives in
    the checkpoint, so a restart continues without loss or double counting.
    """
    counts = reports_stream.groupBy("region_code").agg(F.count(F.lit(1)).alias("report_count"))

    def process(batch: DataFrame, batch_id: int) -> None:
        publish(batch, snapshot_path)

    return _run(counts.writeStream.outputMode("complete").foreachBatch(process), checkpoint,
                available_now)


# Hourly load -----------------------------------------------------------------

def stream_hourly_load(reports_stream: DataFrame, out_path: str, checkpoint: str,
                       lateness: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Reports per clock hour of ``created_at``, each hour emitted once when it closes.

    A watermark of ``lateness`` behind the newest load time closes an hour;
    rows arriving after their hour closed are dropped.  Distinct regions are
    exact: (hour, region) cells are counted in the stream, and a closed hour's
    cells (all emitted in the same batch) are summed in ``foreachBatch``.
    """
    rows = (reports_stream.where(F.col("created_at").isNotNull())
            .withColumn("_t", ntz_as_instant("created_at"))
            .withWatermark("_t", lateness))
    cells = rows.groupBy(F.window("_t", "1 hour"), "region_code").agg(F.count(F.lit(1)).alias("n"))

    def process(batch: DataFrame, batch_id: int) -> None:
        hours = (batch.groupBy(instant_as_ntz(F.col("window.start")).alias("window_start"))
                 .agg(F.sum("n").alias("report_count"), F.count(F.lit(1)).alias("regions")))
        write_batch(hours, out_path, batch_id)

    return _run(cells.writeStream.outputMode("append").foreachBatch(process), checkpoint,
                available_now)


def hourly_load_result(spark: SparkSession, out_path: str, checkpoint: str | None = None) -> DataFrame:
    """Emitted hours, plus - when the input is finished - the hours still open at its end.

    A finite input never moves the watermark past its last hours.  Given the
    finished stream's ``checkpoint``, those hours are closed with the counts
    that its state holds, without reading the input again.
    """
    emitted = read_batches(spark, out_path)
    if emitted is None:
        return spark.createDataFrame([], "window_start timestamp_ntz, report_count long, regions long")
    emitted = emitted.select("window_start", "report_count", "regions")
    if checkpoint is None:
        return emitted
    cells = spark.read.format("statestore").load(checkpoint)
    still_open = (cells.groupBy(instant_as_ntz(F.col("key.window.start")).alias("window_start"))
                  .agg(F.sum("value.count").alias("report_count"), F.count(F.lit(1)).alias("regions")))
    return emitted.unionByName(still_open)


# Daily counts by report time ------------------------------------------------

def stream_daily_reports_event_time(reports_stream: DataFrame, out_path: str, checkpoint: str,
                                    lateness: str = "2 days",
                                    available_now: bool = True) -> StreamingQuery:
    """Reports per region and calendar day of ``report_date``, emitted once a day closes.

    The watermark trails the newest report time by ``lateness``; rows for a
    day that has already closed are dropped, as a dashboard fed by this
    stream cannot revise a published day.  A report dated later than it was
    loaded is a mistyped date: it is counted as ``misdated_count`` on the day
    it was loaded, and so cannot close days that are still to come.
    """
    rows = (reports_stream.withColumn("_misdated", F.coalesce(F.col("report_date") > F.col("created_at"), F.lit(False)))
            .withColumn("_t", ntz_as_instant(F.least("report_date", "created_at")))
            .withWatermark("_t", lateness))
    cells = rows.groupBy(F.window("_t", "1 day"), "region_code").agg(
        F.count_if(~F.col("_misdated")).alias("report_count"), F.count_if("_misdated").alias("misdated_count"))

    def process(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.to_date(instant_as_ntz(F.col("window.start"))).alias("report_day"),
                           "region_code", "report_count", "misdated_count")
        write_batch(out, out_path, batch_id)

    return _run(cells.writeStream.outputMode("append").foreachBatch(process), checkpoint,
                available_now)


# Dedupe ----------------------------------------------------------------------

def stream_dedupe_reports(reports_stream: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Pass on only the first copy (least id) of each report, however far apart copies arrive.

    The state store keeps one row per distinct report with the times of the
    first and the latest batch that held it.  Both are the same only in the
    batch that brings a report for the first time, and only then is it passed
    on.  Rows are written under the batch id, so a replayed batch replaces
    its own output.
    """
    first = reports_stream.withColumn("_batch", F.current_timestamp()).groupBy(*REPORT_KEY).agg(
        F.min_by("created_at", "id").alias("created_at"), F.min("id").alias("id"),
        F.min("_batch").alias("first_batch"), F.max("_batch").alias("latest_batch"))

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("first_batch = latest_batch").select("id", *REPORT_KEY, "created_at")
        write_batch(fresh, out_path, batch_id)

    return _run(first.writeStream.outputMode("update").foreachBatch(process), checkpoint, available_now)


# Repeat-plate alerts ---------------------------------------------------------

# Groups of plates that share an entry of the state store.  A running stream keeps its number.
PLATE_GROUPS = 1 << 13


def stream_repeat_plate_alerts(reports_stream: DataFrame, out_path: str, checkpoint: str, threshold: int = 3,
                               available_now: bool = True) -> StreamingQuery:
    """One alert per plate when its ``threshold``-th report arrives (in id order).

    The state store keeps one number per plate: how many of its reports have
    arrived, counted up to the threshold.  Plates are dealt to ``PLATE_GROUPS``
    groups, each handled in one call, so a batch makes no call per plate and reads
    the numbers of only those groups that it has reports for.
    """
    def alerts(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        arrived = dict(zip(*state.get)) if state.exists else {}
        first = None
        for part in parts:
            rows = part if first is None else pd.concat([first, part])
            first = rows.sort_values("id").groupby("license_plate", dropna=False).head(threshold)
        reached = []
        for plate in first["license_plate"]:
            arrived[plate] = arrived.get(plate, 0) + 1
            reached.append(arrived[plate] == threshold)
        state.update((list(arrived), [min(n, threshold) for n in arrived.values()]))
        if any(reached):
            yield (first[reached].rename(columns={"id": "alert_id"}).assign(reports_before=threshold - 1)
                   [["license_plate", "alert_id", "region_code", "report_date", "reports_before"]])

    group = F.pmod(F.xxhash64("license_plate"), F.lit(PLATE_GROUPS)).alias("plate_group")
    found = (reports_stream.select(group, "license_plate", "id", "region_code", "report_date").groupBy("plate_group")
             .applyInPandasWithState(alerts, "license_plate string, alert_id long, region_code string, "
                                     "report_date timestamp_ntz, reports_before long",
                                     "plates array<string>, arrived array<long>", "append", GroupStateTimeout.NoTimeout))
    return _run(found.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: write_batch(batch, out_path, batch_id)), checkpoint, available_now)


# Run progress -----------------------------------------------------------------

def stream_run_progress(pages_stream: DataFrame, runs: DataFrame, state_path: str,
                        snapshot_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per-run closing counts over the pages landed so far, republished after each batch.

    Each batch adds its distinct fetches - yields of successful ones, failed
    ones, and page numbers seen - to a per-batch state table; the summary is
    then recomputed over the small fetch rows of all batches (identical rows
    from different batches count once) and published.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        yields = crawl.fetch_yields(batch).withColumn("kind", F.lit("ok"))
        failed = (crawl.failed_fetches(batch)
                  .select(*crawl.FETCH_KEY, F.lit(None).cast("long").alias("fetch_hash"),
                          F.lit(None).cast("int").alias("strategy"), F.lit(None).cast("long").alias("found"),
                          F.lit(None).cast("long").alias("saved"), F.lit("failed").alias("kind"),
                          "url", "http_status"))
        fresh = yields.withColumn("url", F.lit(None).cast("string")) \
            .withColumn("http_status", F.lit(None).cast("int")).unionByName(failed)
        write_batch(materialize(fresh), state_path, batch_id)
        state = read_batches(spark, state_path, before=batch_id + 1).drop(BATCH_COL).distinct()
        ok = state.where(F.col("kind") == "ok")
        bad = state.where(F.col("kind") == "failed")
        audit = crawl.page_audit_from(runs, ok, bad)
        highest = state.groupBy("run_id").agg(F.max("page_num").alias("highest"))
        summary = materialize(crawl.run_summary_from(runs, audit, highest))
        publish(summary, snapshot_path)

    return _run(pages_stream.writeStream.foreachBatch(process), checkpoint, available_now)


__all__ = ["ingest_pages_stream", "read_ingested", "stream_region_counts", "stream_hourly_load",
           "hourly_load_result", "stream_daily_reports_event_time", "stream_dedupe_reports",
           "stream_repeat_plate_alerts", "stream_run_progress"]
