"""Scans over landed comment pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewatch.config import DEFAULT_BASE_URL

PAGE_COLUMNS = ["page_num", "url", "html", "run_id", "fetched_at", "http_status"]


def scan_pages(pages: DataFrame, start: int = 1, end: int | None = None) -> DataFrame:
    """Landed rows with ``start <= page_num <= end`` (no upper bound when end is None).

    The range is a plain predicate on ``page_num``, so it reaches the Parquet
    scan as a pushed filter.  Failed fetches and repeated rows are kept.
    """
    cond = F.col("page_num") >= F.lit(start)
    if end is not None:
        cond = cond & (F.col("page_num") <= F.lit(end))
    return pages.where(cond).select(*PAGE_COLUMNS)


def latest_page_versions(pages: DataFrame) -> DataFrame:
    """Newest successfully landed copy of each page number.

    Greatest ``fetched_at`` wins, ties go to the greater ``run_id`` and then to
    the greater html; identical rows are one.  The maximum of a struct is a
    partial aggregate, so each map task forwards at most one copy per page.
    """
    best = (pages.where(F.col("html").isNotNull())
            .groupBy("page_num")
            .agg(F.max(F.struct("fetched_at", "run_id", "html", "url", "http_status")).alias("b")))
    return best.select("page_num", "b.url", "b.html", "b.run_id", "b.fetched_at", "b.http_status")


LATEST_PAGE_VERSIONS_SQL = """
SELECT page_num, url, html, run_id, fetched_at, http_status FROM (
  SELECT *, row_number() OVER (PARTITION BY page_num ORDER BY fetched_at DESC, run_id DESC, html DESC) AS rn
  FROM landed_pages WHERE html IS NOT NULL) WHERE rn = 1
"""

SCAN_PAGES_SQL = "SELECT page_num, url, html, run_id, fetched_at, http_status FROM landed_pages WHERE page_num >= 1"


def read_page_files(spark: SparkSession, path: str, run_id: str,
                    base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Landed pages stored as one HTML file per page (``...<number>.html``).

    Each file is read whole; its page number is the last run of digits in the
    file name and its URL follows the site's rule (page 1 is the bare address,
    page N adds ``?p=N``).  ``fetched_at`` is the file's modification time.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        "value", "_metadata.file_name", "_metadata.file_modification_time")
    num = F.regexp_extract("file_name", "([0-9]+)[^0-9]*$", 1).cast("long")
    url = F.when(num == 1, F.lit(base_url)).otherwise(F.concat(F.lit(base_url + "?p="), num.cast("string")))
    return files.select(num.alias("page_num"), url.alias("url"), F.col("value").alias("html"),
                        F.lit(run_id).alias("run_id"),
                        F.col("file_modification_time").alias("fetched_at"),
                        F.lit(200).cast("int").alias("http_status"))


def missing_in_range(spark: SparkSession, pages: DataFrame, start: int, end: int,
                     base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Page numbers in [start, end] with no landed copy holding html, and their URLs."""
    wanted = spark.range(start, end + 1).select(F.col("id").alias("page_num"))
    landed = pages.where(F.col("html").isNotNull()).select("page_num").distinct()
    gaps = wanted.join(landed, "page_num", "left_anti")
    url = F.when(F.col("page_num") == 1, F.lit(base_url)).otherwise(
        F.concat(F.lit(base_url + "?p="), F.col("page_num").cast("string")))
    return gaps.select("page_num", url.alias("url"))


def scan_pages_at(spark: SparkSession, path: str, format: str = "parquet", start: int = 1,
                  end: int | None = None, run_id: str = "files") -> DataFrame:
    """Landed pages at ``path`` in [start, end]: a Parquet table or a folder of HTML files."""
    if format == "parquet":
        from platewatch.schemas import LANDED_PAGES
        pages = spark.read.schema(LANDED_PAGES).parquet(path)
    elif format == "html":
        pages = read_page_files(spark, path, run_id=run_id)
    else:
        raise ValueError("format must be 'parquet' or 'html'")
    return scan_pages(pages, start, end)
