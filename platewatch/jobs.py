"""Ready-to-run jobs: each reads the tables under ``tables_dir`` and returns a DataFrame.

These are the entry points a scheduler (or ``spark-submit``) calls.  Every job
reads whole tables through :mod:`platewatch.sources.tables` and hands them to
the DataFrame functions of the library with their default parameters.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.plans import authors, overview, plates, regions, timeline
from platewatch.session import scratch_path
from platewatch.sources.pages import latest_page_versions, scan_pages
from platewatch.sources.reports import reports_loaded_since, scan_reports
from platewatch.sources.tables import read_feed, read_pages, read_regional_statistics, read_reports, read_runs, table_path


# Regional reports -----------------------------------------------------------

def region_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_share(read_reports(spark, tables_dir))


def region_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_profile(read_reports(spark, tables_dir))


def top_regions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.top_regions(read_reports(spark, tables_dir))


def regions_above_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.regions_above_average(read_reports(spark, tables_dir))


def region_detail_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regions.region_detail(read_reports(spark, tables_dir))


# Time series ----------------------------------------------------------------

def monthly_region_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.monthly_region_trend(read_reports(spark, tables_dir))


def daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.daily_activity(read_reports(spark, tables_dir))


def hourly_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.hourly_distribution(read_reports(spark, tables_dir))


def weekday_hour_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.weekday_hour_matrix(read_reports(spark, tables_dir))


def monthly_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.monthly_totals(read_reports(spark, tables_dir))


def yearly_region_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.yearly_region_change(read_reports(spark, tables_dir))


def monthly_region_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.monthly_region_rank(read_reports(spark, tables_dir))


def new_plates_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.new_plates_by_month(read_reports(spark, tables_dir))


def report_spike_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.report_spike_days(read_reports(spark, tables_dir))


# Overview -------------------------------------------------------------------

def dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.dashboard(read_reports(spark, tables_dir))


def data_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overview.data_quality(read_reports(spark, tables_dir))


# Authors --------------------------------------------------------------------

def author_breakdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.author_breakdown(read_reports(spark, tables_dir))


def author_type_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.author_type_by_region(read_reports(spark, tables_dir))


def author_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.author_activity(read_reports(spark, tables_dir))


def author_plate_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.author_plate_repeats(read_reports(spark, tables_dir))


def author_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.author_name_variants(read_reports(spark, tables_dir))


# Plates ---------------------------------------------------------------------

def repeat_plates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.repeat_plates(read_reports(spark, tables_dir))


def plate_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_summary(read_reports(spark, tables_dir))


def plate_report_count_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_report_count_distribution(read_reports(spark, tables_dir))


def plate_spelling_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_spelling_variants(read_reports(spark, tables_dir))


def plate_recurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_recurrence(read_reports(spark, tables_dir))


def plate_report_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_report_bursts(read_reports(spark, tables_dir))


# Pages and extraction -------------------------------------------------------

def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.extract import page_text
    return page_text(read_pages(spark, tables_dir)).select("page_num", "run_id", "fetched_at", "text")


def extract_delimited_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.extract import extract_delimited
    return extract_delimited(read_pages(spark, tables_dir))


def extract_proximity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.extract import extract_proximity
    return extract_proximity(read_pages(spark, tables_dir))


def extract_elements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.extract import extract_elements
    return extract_elements(read_pages(spark, tables_dir), markup="text")


def extract_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.extract import extract_reports
    return extract_reports(read_pages(spark, tables_dir))


def scan_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_pages(read_pages(spark, tables_dir))


def latest_page_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_page_versions(read_pages(spark, tables_dir))


def debug_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.ingest import debug_run
    return debug_run(read_pages(spark, tables_dir), start=1, end=1)


# Ingestion ------------------------------------------------------------------

def ingest_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.ingest import ingest_pages
    return ingest_pages(read_pages(spark, tables_dir),
                        reports_path=scratch_path(spark, "reports"),
                        quarantine_path=scratch_path(spark, "quarantine"),
                        yields_path=scratch_path(spark, "yields"))


def ingest_page_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.ingest import ingest_page_range
    pages = read_pages(spark, tables_dir)
    return ingest_page_range(pages, start=1, end=2**62, run_id="range-run",
                             reports_path=scratch_path(spark, "reports"),
                             quarantine_path=scratch_path(spark, "quarantine"),
                             yields_path=scratch_path(spark, "yields"))


# Crawl accounting -----------------------------------------------------------

def page_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.crawl import page_audit
    return page_audit(read_runs(spark, tables_dir), read_pages(spark, tables_dir))


def run_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.crawl import run_summary
    return run_summary(read_runs(spark, tables_dir), read_pages(spark, tables_dir))


def missing_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.crawl import missing_pages
    return missing_pages(read_runs(spark, tables_dir), read_pages(spark, tables_dir))


def refetch_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.crawl import refetch_list
    return refetch_list(read_runs(spark, tables_dir), read_pages(spark, tables_dir))


def reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.crawl import reject_summary
    from platewatch.operators.ingest import candidates
    return reject_summary(candidates(read_pages(spark, tables_dir)))


def strategy_mix_by_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.crawl import page_audit, strategy_mix_by_run
    return strategy_mix_by_run(page_audit(read_runs(spark, tables_dir), read_pages(spark, tables_dir)))


# Report table scans, validation and sinks -----------------------------------

def scan_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_reports(read_reports(spark, tables_dir))


def reports_loaded_since_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_loaded_since(read_reports(spark, tables_dir), since="2025-06-01 00:00:00")


def validate_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.validate import validate_reports
    return validate_reports(read_reports(spark, tables_dir))


def region_code_of_plate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import region_code_of_plate
    return region_code_of_plate(read_reports(spark, tables_dir))


def split_author_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import split_author_of_comments
    return split_author_of_comments(read_reports(spark, tables_dir), mode="space")


def split_author_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import split_author_of_comments
    return split_author_of_comments(read_reports(spark, tables_dir), mode="whitespace")


def append_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.sources.store import append_reports
    rows, _ = append_reports(read_reports(spark, tables_dir), scratch_path(spark, "reports"),
                             run_id="append-run", loaded_at="2025-07-01 00:00:00")
    return rows


def write_reports_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.sources.store import write_reports_by_month
    return write_reports_by_month(read_reports(spark, tables_dir), scratch_path(spark, "by-month"))


# Report-table maintenance and data quality ----------------------------------

def region_code_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import region_code_audit
    return region_code_audit(read_reports(spark, tables_dir))


def duplicate_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import duplicate_reports
    return duplicate_reports(read_reports(spark, tables_dir))


def dedupe_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import write_curated
    return write_curated(read_reports(spark, tables_dir), scratch_path(spark, "curated"))


def upsert_curated_reports_job(spark: SparkSession, tables_dir: str,
                               cutoff: str = "2025-06-15 00:00:00") -> DataFrame:
    from pyspark.sql import functions as F

    from platewatch.functions.dates import ntz_literal
    from platewatch.operators.quality import upsert_curated_reports, write_curated
    reports = read_reports(spark, tables_dir)
    early = reports.where(F.col("created_at") < ntz_literal(cutoff))
    batch = reports.where(~(F.col("created_at") < ntz_literal(cutoff)) | F.col("created_at").isNull())
    path = scratch_path(spark, "curated")
    write_curated(early, path)
    return upsert_curated_reports(path, batch)


def flag_suspect_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import flag_suspect_reports
    flagged = flag_suspect_reports(read_reports(spark, tables_dir))
    path = scratch_path(spark, "review")
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repeated_comments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import repeated_comments
    return repeated_comments(read_reports(spark, tables_dir))


def stale_regional_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import stale_regional_statistics
    return stale_regional_statistics(read_reports(spark, tables_dir),
                                     read_regional_statistics(spark, tables_dir))


def refresh_regional_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import refresh_regional_statistics, write_regional_statistics
    fresh = refresh_regional_statistics(read_reports(spark, tables_dir),
                                        read_regional_statistics(spark, tables_dir))
    return write_regional_statistics(fresh, scratch_path(spark, "regional-statistics"))


def plate_typo_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.quality import plate_typo_pairs
    return plate_typo_pairs(read_reports(spark, tables_dir))


def plate_summary_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-plate summary as a table bucketed by plate and read it back."""
    summary = plates.plate_summary(read_reports(spark, tables_dir))
    path = scratch_path(spark, "plate-summary")
    summary.repartition("license_plate").sortWithinPartitions("license_plate") \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Streaming ------------------------------------------------------------------
# Each job runs its stream over the table's files with trigger(availableNow),
# checkpointing under the shared checkpoint folder, and returns what the
# stream wrote.

def ingest_pages_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.streaming import jobs as sj
    from platewatch.streaming.sources import stream_table
    rp, qp = scratch_path(spark, "stream-reports"), scratch_path(spark, "stream-quarantine")
    q = sj.ingest_pages_stream(stream_table(spark, tables_dir, "landed_pages"), rp, qp,
                               scratch_path(spark, "stream-ckpt"))
    q.awaitTermination()
    return sj.read_ingested(spark, rp, qp)


def stream_region_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.streaming import jobs as sj
    from platewatch.streaming.sources import stream_table
    out = scratch_path(spark, "region-counts")
    sj.stream_region_counts(stream_table(spark, tables_dir, "plate_reports"), out,
                            scratch_path(spark, "stream-ckpt")).awaitTermination()
    return spark.read.parquet(out)


def stream_hourly_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.streaming import jobs as sj
    from platewatch.streaming.sources import stream_table
    out, checkpoint = scratch_path(spark, "hourly-load"), scratch_path(spark, "stream-ckpt")
    sj.stream_hourly_load(stream_table(spark, tables_dir, "plate_reports"), out, checkpoint).awaitTermination()
    return sj.hourly_load_result(spark, out, checkpoint)


def stream_daily_reports_event_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.streaming import jobs as sj
    from platewatch.streaming.batches import read_batches
    from platewatch.streaming.sources import stream_table
    out = scratch_path(spark, "daily-event-time")
    sj.stream_daily_reports_event_time(stream_table(spark, tables_dir, "plate_reports"), out,
                                       scratch_path(spark, "stream-ckpt")).awaitTermination()
    emitted = read_batches(spark, out)
    if emitted is None:
        return spark.createDataFrame([], "report_day date, region_code string, report_count long, misdated_count long")
    return emitted.select("report_day", "region_code", "report_count", "misdated_count")


def stream_dedupe_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.streaming import jobs as sj
    from platewatch.streaming.batches import read_batches
    from platewatch.streaming.sources import stream_table
    out = scratch_path(spark, "dedupe-out")
    sj.stream_dedupe_reports(stream_table(spark, tables_dir, "plate_reports"), out,
                             scratch_path(spark, "stream-ckpt")).awaitTermination()
    return read_batches(spark, out).select("id", "license_plate", "region_code", "report_date",
                                           "comment_text", "author_name", "created_at")


def stream_repeat_plate_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.streaming import jobs as sj
    from platewatch.streaming.batches import read_batches
    from platewatch.streaming.sources import stream_table
    out = scratch_path(spark, "alerts")
    sj.stream_repeat_plate_alerts(stream_table(spark, tables_dir, "plate_reports"), out,
                                  scratch_path(spark, "stream-ckpt")).awaitTermination()
    return read_batches(spark, out).select("license_plate", "alert_id", "region_code", "report_date",
                                           "reports_before")


def stream_run_progress_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.streaming import jobs as sj
    from platewatch.streaming.sources import stream_table
    state, snap = scratch_path(spark, "progress-state"), scratch_path(spark, "progress")
    sj.stream_run_progress(stream_table(spark, tables_dir, "landed_pages"), read_runs(spark, tables_dir),
                           state, snap, scratch_path(spark, "stream-ckpt")).awaitTermination()
    return spark.read.parquet(snap)


# Sketches, graphs, text and forecasts ----------------------------------------

def approx_unique_plates_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.sketches import approx_unique_plates_by_region
    return approx_unique_plates_by_region(read_reports(spark, tables_dir))


def approx_daily_unique_plates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.sketches import approx_daily_unique_plates
    return approx_daily_unique_plates(read_reports(spark, tables_dir))


def approx_top_plates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.sketches import approx_top_plates
    return approx_top_plates(read_reports(spark, tables_dir))


def approx_report_lag_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.sketches import approx_report_lag_quantiles
    return approx_report_lag_quantiles(read_reports(spark, tables_dir))


def sample_reports_by_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.sketches import sample_reports_by_region
    return sample_reports_by_region(read_reports(spark, tables_dir))


def reporting_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.graph import reporting_clusters
    return reporting_clusters(read_reports(spark, tables_dir))


def comment_word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.comments import comment_word_counts
    return comment_word_counts(read_reports(spark, tables_dir))


def comment_near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.comments import comment_near_duplicates
    return comment_near_duplicates(read_reports(spark, tables_dir))


def comment_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.comments import comment_topics
    return comment_topics(read_reports(spark, tables_dir))


def daily_reports_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.forecast import daily_reports_forecast
    return daily_reports_forecast(read_reports(spark, tables_dir))


# Further reports on the report table ------------------------------------------

def region_monthly_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.region_monthly_share(read_reports(spark, tables_dir))


def plate_region_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_region_conflicts(read_reports(spark, tables_dir))


def recent_repeat_offenders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.recent_repeat_offenders(read_reports(spark, tables_dir))


# Vehicles, authors and places seen more closely --------------------------------

def plate_first_seen_region_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plates.plate_first_seen_region(read_reports(spark, tables_dir))


def author_burst_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return authors.author_burst_campaigns(read_reports(spark, tables_dir).unionByName(read_feed(spark, tables_dir)))


def street_hotspots_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.streets import street_hotspots
    return street_hotspots(read_reports(spark, tables_dir))


def plate_repeat_risk_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-01 00:00:00") -> DataFrame:
    from platewatch.operators.risk import plate_repeat_risk
    return plate_repeat_risk(read_reports(spark, tables_dir), as_of)


def comment_tone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from platewatch.operators.tone import comment_tone
    return comment_tone(read_reports(spark, tables_dir))


def share_reports_job(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Write a shareable copy of the report table.

    Without ``secret`` the one in the environment variable SHARING_SECRET is used,
    else a new one that nobody keeps: that copy can't be matched with any other.
    """
    from platewatch.operators.sharing import share_reports
    secret = secret or os.environ.get("SHARING_SECRET") or secrets.token_hex(32)
    path = scratch_path(spark, "shared-reports")
    share_reports(read_reports(spark, tables_dir), secret).write.parquet(path)
    return spark.read.parquet(path)


def linked_authors_job(spark: SparkSession, tables_dir: str, min_shared: int = 3) -> DataFrame:
    return authors.linked_authors(read_reports(spark, tables_dir).unionByName(read_feed(spark, tables_dir)), min_shared)


def erase_vehicles_job(spark: SparkSession, tables_dir: str, plates: Sequence[str] = ("WE 70707",)) -> DataFrame:
    """Erase vehicles from a set of tables that starts with the stored ones, which stay as they are."""
    from platewatch.operators.erase import erase_vehicles
    from platewatch.sources.commits import TableSet
    stored = {name: table_path(tables_dir, name)
              for name in ("plate_reports", "report_feed", "landed_pages", "regional_statistics")}
    return erase_vehicles(TableSet(spark, scratch_path(spark, "tables")).commit({}, stored), plates)


def load_new_reports_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """Load all landed pages into a set of tables that starts with the stored ones."""
    from platewatch.operators.load import load_new_reports
    from platewatch.sources.commits import TableSet
    stored = {name: table_path(tables_dir, name) for name in ("plate_reports", "regional_statistics")}
    return load_new_reports(read_pages(spark, tables_dir), TableSet(spark, scratch_path(spark, "tables")).commit({}, stored), as_of)


def update_report_figures_job(spark: SparkSession, tables_dir: str, cutoff: str = "2025-06-15 00:00:00") -> DataFrame:
    """Store figures of the reports loaded before ``cutoff``, then add all others as a new batch."""
    from platewatch.functions.dates import ntz_literal
    from platewatch.operators.figures import add_batch, report_figures
    reports, path = read_reports(spark, tables_dir), scratch_path(spark, "figures")
    early = F.coalesce(F.col("created_at") < ntz_literal(cutoff), F.lit(False))
    add_batch(reports.where(early), path, "first")
    add_batch(reports.where(~early), path, "second")
    return report_figures(spark, path)
