"""Explicit schemas of the tables the jobs read and write (nothing is inferred)."""

from pyspark.sql import types as T

LANDED_PAGES = T.StructType([
    T.StructField("page_num", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("start_page", T.LongType()),
    T.StructField("end_page", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("debug", T.BooleanType()),
])

PLATE_REPORTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("license_plate", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("report_date", T.TimestampNTZType()),
    T.StructField("comment_text", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

REGIONAL_STATISTICS = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("report_count", T.LongType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

TABLES = {
    "landed_pages": LANDED_PAGES,
    "crawl_runs": CRAWL_RUNS,
    "plate_reports": PLATE_REPORTS,
    "report_feed": PLATE_REPORTS,
    "regional_statistics": REGIONAL_STATISTICS,
}

# Business columns of a report: two rows equal in all five are the same report.
REPORT_KEY = ["license_plate", "region_code", "report_date", "comment_text", "author_name"]

# Output of the extractors and of ingestion.
CANDIDATE_COLUMNS = ["run_id", "page_num", "fetched_at", "ordinal", "license_plate",
                     "report_date", "author_name", "comment_text"]
INGEST_COLUMNS = ["id", "run_id", "page_num", "fetched_at", "ordinal", "strategy",
                  "license_plate", "region_code", "report_date", "author_name",
                  "comment_text", "reject_reason", "created_at"]
