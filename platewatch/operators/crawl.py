"""Crawl accounting: per-page audit, run summaries, missing pages and re-fetch lists.

Page numbers of a run's range are generated with ``sequence`` + ``explode``
in blocks.  Landed rows are
reduced to small per-fetch rows - key, status, content hash, chosen extractor
and candidate counts - before any join, so no page's HTML is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.config import DEFAULT_BASE_URL
from platewatch.functions.numeric import percent_round
from platewatch.functions.plates import region_code
from platewatch.operators.extract import FETCH_KEY, extract_per_fetch
from platewatch.operators.validate import reject_reason

# Page numbers expanded from one row.
PAGE_BLOCK = 100_000


def run_pages(runs: DataFrame) -> DataFrame:
    """One row per run and page number of its range; an empty range gives none.

    Ranges are cut into blocks that are dealt out before they are expanded, so
    one long run is spread over all tasks.
    """
    ranges = runs.where(F.col("end_page") >= F.col("start_page"))
    blocks = ranges.select("run_id", "end_page", F.explode(F.sequence(
        F.col("start_page").cast("long"), F.col("end_page").cast("long"), F.lit(PAGE_BLOCK))).alias("first"))
    last = F.least(F.col("first") + PAGE_BLOCK - 1, "end_page")
    return (blocks.repartition("run_id", "first")
            .select("run_id", F.explode(F.sequence(F.col("first"), last.cast("long"))).alias("page_num")))


def page_url(page_num, base_url: str = DEFAULT_BASE_URL):
    col = F.col(page_num) if isinstance(page_num, str) else page_num
    return F.when(col == 1, F.lit(base_url)).otherwise(
        F.concat(F.lit(base_url + "?p="), col.cast("string")))


def fetch_yields(pages: DataFrame) -> DataFrame:
    """One row per distinct successful fetch: strategy, candidates found and saved."""
    per_fetch = extract_per_fetch(pages)

    def saved(r):
        return reject_reason(r["license_plate"], region_code(r["license_plate"]),
                             r["report_date"], r["author_name"], r["comment_text"]).isNull()

    yields = per_fetch.select(*FETCH_KEY, "fetch_hash", "strategy",
                              F.size("rows").cast("long").alias("found"),
                              F.size(F.filter("rows", saved)).cast("long").alias("saved"))
    return yields.dropDuplicates([*FETCH_KEY, "fetch_hash"])


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Distinct landed rows whose fetch failed (NULL html)."""
    return (pages.where(F.col("html").isNull())
            .select(*FETCH_KEY, "url", "http_status").distinct())


def page_audit(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run and page number in its range: fetches, extractor, rows found/saved/rejected."""
    return page_audit_from(runs, fetch_yields(pages), failed_fetches(pages))


def page_audit_from(runs: DataFrame, yields: DataFrame, failed: DataFrame) -> DataFrame:
    """:func:`page_audit` from per-fetch yields and failed fetches (both already distinct)."""
    ok = (yields.groupBy("run_id", "page_num")
          .agg(F.count(F.lit(1)).alias("fetches"),
               F.sum("found").alias("found"), F.sum("saved").alias("saved"),
               F.max_by("strategy", F.struct("fetched_at", "fetch_hash")).alias("strategy")))
    bad = failed.groupBy("run_id", "page_num").agg(F.count(F.lit(1)).alias("failed_fetches"))
    grid = run_pages(runs)
    joined = (grid.join(ok, ["run_id", "page_num"], "left")
              .join(bad, ["run_id", "page_num"], "left"))
    fetches = F.coalesce("fetches", F.lit(0)).cast("long")
    found = F.coalesce("found", F.lit(0)).cast("long")
    saved = F.coalesce("saved", F.lit(0)).cast("long")
    return joined.select(
        "run_id", "page_num", fetches.alias("fetches"),
        F.coalesce("failed_fetches", F.lit(0)).cast("long").alias("failed_fetches"),
        F.col("strategy").cast("int").alias("strategy"), found.alias("found"),
        saved.alias("saved"), (found - saved).alias("rejected"),
        ((fetches > 0) & (saved == 0) & (F.col("page_num") > 5)).alias("empty_warning"))


def run_summary(runs: DataFrame, pages: DataFrame, audit: DataFrame | None = None) -> DataFrame:
    """Per run: processed pages, saved records, errors and progress.

    For an interrupted run, page numbers above the highest one it landed were
    never attempted and count nowhere.  Errors are attempted pages that were
    not processed plus rejected rows; dropped impossible dates are not errors.
    """
    audit = audit if audit is not None else page_audit(runs, pages)
    highest = pages.groupBy("run_id").agg(F.max("page_num").alias("highest"))
    return run_summary_from(runs, audit, highest)


def run_summary_from(runs: DataFrame, audit: DataFrame, highest: DataFrame) -> DataFrame:
    """:func:`run_summary` from a page audit and each run's highest landed page number."""
    info = runs.join(highest, "run_id", "left")
    attempted_limit = F.when(F.col("finished_at").isNull(),
                             F.coalesce(F.col("highest"), F.col("start_page") - 1)) \
        .otherwise(F.col("end_page"))
    a = audit.join(info.select("run_id", attempted_limit.alias("_limit")), "run_id")
    per_run = (a.groupBy("run_id")
               .agg(F.count_if(F.col("fetches") > 0).alias("processed_pages"),
                    F.sum("saved").alias("total_records"),
                    F.count_if((F.col("fetches") == 0) & (F.col("page_num") <= F.col("_limit")))
                    .alias("_unprocessed"),
                    F.sum("rejected").alias("_rejected")))
    out = info.join(per_run, "run_id", "left")
    processed = F.coalesce("processed_pages", F.lit(0)).cast("long")
    span = F.col("end_page") - F.col("start_page") + 1
    return out.select(
        "run_id", "start_page", "end_page", F.col("finished_at").isNull().alias("interrupted"),
        processed.alias("processed_pages"),
        F.coalesce("total_records", F.lit(0)).cast("long").alias("total_records"),
        (F.coalesce("_unprocessed", F.lit(0)) + F.coalesce("_rejected", F.lit(0))).cast("long")
        .alias("error_count"),
        F.when(span > 0, percent_round(processed, span)).alias("progress_pct"))


def missing_pages(runs: DataFrame, pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Per run, page numbers of its range it never landed with html: 'failed' or 'missing'."""
    status = (pages.groupBy("run_id", "page_num")
              .agg(F.count_if(F.col("html").isNotNull()).alias("ok"),
                   F.count(F.lit(1)).alias("any")))
    grid = run_pages(runs).join(status, ["run_id", "page_num"], "left")
    return (grid.where(F.coalesce("ok", F.lit(0)) == 0)
            .select("run_id", "page_num", page_url("page_num", base_url).alias("url"),
                    F.when(F.coalesce("any", F.lit(0)) > 0, "failed").otherwise("missing").alias("reason")))


MISSING_PAGES_SQL = """
WITH g AS (SELECT run_id, unnest(range(start_page, end_page + 1)) AS page_num FROM crawl_runs WHERE end_page >= start_page),
s AS (SELECT run_id, page_num, count(*) FILTER (WHERE html IS NOT NULL) AS ok, count(*) AS n FROM landed_pages GROUP BY 1, 2)
SELECT g.run_id, g.page_num,
       CASE WHEN g.page_num = 1 THEN 'https://plates.example/komentarze' ELSE 'https://plates.example/komentarze?p=' || g.page_num END AS url,
       CASE WHEN coalesce(s.n, 0) > 0 THEN 'failed' ELSE 'missing' END AS reason
FROM g LEFT JOIN s USING (run_id, page_num) WHERE coalesce(s.ok, 0) = 0
"""


def refetch_list(runs: DataFrame, pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Page numbers of any run's range that never landed with html in any run."""
    wanted = run_pages(runs).select("page_num").distinct()
    # Pages with any successful copy are dropped below, so only failed rows
    # (html NULL) are ever counted and no page content needs hashing.
    landed = (pages.select("page_num", "run_id", "fetched_at", "url", "http_status",
                           F.col("html").isNull().alias("failed"))
              .distinct()
              .groupBy("page_num")
              .agg(F.count_if(~F.col("failed")).alias("ok"),
                   F.count(F.lit(1)).alias("attempts"),
                   F.max_by("http_status", F.struct("fetched_at", "run_id")).alias("last_status")))
    joined = wanted.join(landed, "page_num", "left")
    return (joined.where(F.coalesce("ok", F.lit(0)) == 0)
            .select("page_num", page_url("page_num", base_url).alias("url"),
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("failed_attempts"),
                    F.col("last_status").cast("int").alias("last_status")))


REFETCH_LIST_SQL = """
WITH w AS (SELECT DISTINCT unnest(range(start_page, end_page + 1)) AS page_num FROM crawl_runs WHERE end_page >= start_page),
d AS (SELECT DISTINCT * FROM landed_pages),
s AS (SELECT page_num, count(*) FILTER (WHERE html IS NOT NULL) AS ok, count(*) AS attempts,
             arg_max(http_status, fetched_at) AS last_status FROM d GROUP BY 1)
SELECT w.page_num,
       CASE WHEN w.page_num = 1 THEN 'https://plates.example/komentarze' ELSE 'https://plates.example/komentarze?p=' || w.page_num END AS url,
       coalesce(s.attempts, 0) AS failed_attempts, s.last_status
FROM w LEFT JOIN s USING (page_num) WHERE coalesce(s.ok, 0) = 0
"""


def reject_summary(ingested: DataFrame) -> DataFrame:
    """Per run and reject reason: rows set aside, pages, and the first example plate."""
    rejected = ingested.where(F.col("reject_reason").isNotNull())
    return (rejected.groupBy("run_id", "reject_reason")
            .agg(F.count(F.lit(1)).alias("rejected"),
                 F.countDistinct("page_num").alias("pages"),
                 F.min_by("license_plate", F.struct("page_num", "fetched_at", "ordinal"))
                 .alias("example_plate")))


def strategy_mix_by_run(audit: DataFrame) -> DataFrame:
    """Per run: fetched pages handled by each extractor, and empty ones."""
    fetched = audit.where(F.col("fetches") > 0)
    per_run = (fetched.groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("pages_fetched"),
                    F.count_if(F.col("strategy") == 1).alias("pages_strategy_1"),
                    F.count_if(F.col("strategy") == 2).alias("pages_strategy_2"),
                    F.count_if(F.col("strategy") == 3).alias("pages_strategy_3"),
                    F.count_if(F.col("strategy").isNull()).alias("pages_empty")))
    return per_run.withColumn("empty_pct", percent_round("pages_empty", "pages_fetched"))
