"""Extraction of report candidates from landed comment pages.

A page is reduced to its visible text (:func:`page_text`); three extractors
then look for reports in it, and :func:`extract_reports` keeps, per fetch, the
rows of the first extractor that finds any:

1. *delimited* - ``PLATE · yyyy-MM-dd HH:mm:ss author comment`` records;
2. *proximity* - every plate paired with the first timestamp in the next 200
   characters, body up to the end of that line;
3. *elements* - single-string ``div``/``p``/``span`` elements holding both a
   plate and a timestamp.

Extractors 1 and 2 are JVM regular expressions over the page text
(``regexp_extract_all`` once per page, then small anchored matches per hit);
only extractor 3 needs an HTML tree and runs in Python, on pages the other two
left empty.  Every step is narrow: no shuffle happens until identical landed
rows are collapsed on the (small) candidate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.config import WS_CLASS
from platewatch.functions.authors import split_author_struct
from platewatch.functions.html import html_to_text
from platewatch.functions.text import let, strip_ws
from platewatch.operators.elements import element_texts_col
from platewatch.plans.partitioning import spread_for_cpu

WS = WS_CLASS
# Timestamp the extractors accept: zero-padded yyyy-MM-dd, whitespace, HH:mm:ss.
DATE = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{WS}+[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
# Plates: capital letters, optional whitespace, 1-5 digits, any capitals.
PLATE_DELIMITED = f"[A-Z]{{1,4}}{WS}*[0-9]{{1,5}}[A-Z]*"
PLATE = f"[A-Z]{{2,3}}{WS}*[0-9]{{1,5}}[A-Z]*"
# A delimited record: plate, middle dot or bullet, timestamp, rest of the line.
RECORD = f"({PLATE_DELIMITED}){WS}*[\\u00B7\\u2022]{WS}*({DATE}){WS}*([^\\n]+)"
# Proximity: look-ahead window after a plate (200 to find the timestamp, 500 of body).
DATE_WINDOW = 200
BODY_WINDOW = 500
PLATE_WITH_CONTEXT = f"(?=({PLATE}[\\s\\S]{{0,{DATE_WINDOW + BODY_WINDOW}}})){PLATE}"

CANDIDATE_FIELDS = ["license_plate", "report_date", "author_name", "comment_text"]
FETCH_KEY = ["run_id", "page_num", "fetched_at"]


def parse_extracted_timestamp(s: Column) -> Column:
    """Timestamp of an extracted ``yyyy-MM-dd<ws>HH:mm:ss`` string; NULL if impossible."""
    year = F.substring(s, 1, 4).cast("int")
    month = F.substring(s, 6, 2).cast("int")
    day = F.substring(s, 9, 2).cast("int")
    hour = F.substring(s, -8, 2).cast("int")
    minute = F.substring(s, -5, 2).cast("int")
    second = F.substring(s, -2, 2).cast("int")
    ok = (year >= 1) & month.between(1, 12) & day.between(1, 31) & (hour <= 23) & \
        (minute <= 59) & (second <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute,
                                               second.cast("decimal(16,6)")))


def page_text(pages: DataFrame) -> DataFrame:
    """Input rows plus ``text``, the page's visible text (NULL html gives NULL)."""
    return pages.withColumn("text", html_to_text(F.col("html")))


def _row(plate: Column, date_str: Column, body: Column, mode: str) -> Column:
    return let(split_author_struct(body, mode), lambda sa: F.struct(
        plate.alias("license_plate"), parse_extracted_timestamp(date_str).alias("report_date"),
        sa["author_name"].alias("author_name"), sa["comment_text"].alias("comment_text")))


def _kept(rows: Column) -> Column:
    return F.filter(rows, lambda r: r["report_date"].isNotNull())


def delimited_rows(text: Column) -> Column:
    """array<struct> of extractor 1's rows with a real date, in page order."""
    anchored = "^" + RECORD
    hits = F.regexp_extract_all(text, F.lit(RECORD), 0)
    rows = F.transform(hits, lambda m: _row(F.regexp_extract(m, anchored, 1),
                                            F.regexp_extract(m, anchored, 2),
                                            F.regexp_extract(m, anchored, 3), "space"))
    return _kept(rows)


def proximity_rows(text: Column) -> Column:
    """array<struct> of extractor 2's rows with a real date, in page order."""
    hits = F.regexp_extract_all(text, F.lit(PLATE_WITH_CONTEXT), 1)
    date_in_window = f"^([\\s\\S]*?)({DATE})"

    def with_date(plate: Column, after: Column, lead: Column, date_str: Column) -> Column:
        body_start = F.length(lead) + F.length(date_str) + 1
        body = F.substring_index(F.substring(after, body_start, BODY_WINDOW), "\n", 1)
        return F.when(date_str != "", _row(plate, date_str, body, "whitespace"))

    def one(h: Column) -> Column:
        # Each intermediate is bound once (see functions.text.let).
        return let(F.regexp_extract(h, "^" + PLATE, 0), lambda plate: let(
            F.substring(h, F.length(plate) + 1, DATE_WINDOW + BODY_WINDOW), lambda after: let(
                F.substring(after, 1, DATE_WINDOW), lambda window: let(
                    F.regexp_extract(window, date_in_window, 1), lambda lead: let(
                        F.regexp_extract(window, date_in_window, 2),
                        lambda date_str: with_date(plate, after, lead, date_str))))))

    return _kept(F.filter(F.transform(hits, one), lambda r: r.isNotNull()))


_ELEMENT_FIRST_DATE = f"^([\\s\\S]*?)({DATE})"


def element_rows(texts: Column) -> Column:
    """array<struct> of extractor 3's rows from element texts (array<string>)."""
    def found(s: Column, plate: Column, lead: Column, date_str: Column) -> Column:
        body = F.substring(s, F.length(lead) + F.length(date_str) + 1, 1 << 30)
        return F.when((plate != "") & (date_str != ""), _row(plate, date_str, body, "whitespace"))

    def one(t: Column) -> Column:
        return let(strip_ws(t), lambda s: let(
            F.regexp_extract(s, PLATE, 0), lambda plate: let(
                F.regexp_extract(s, _ELEMENT_FIRST_DATE, 1), lambda lead: let(
                    F.regexp_extract(s, _ELEMENT_FIRST_DATE, 2),
                    lambda date_str: found(s, plate, lead, date_str)))))

    return _kept(F.filter(F.transform(texts, one), lambda r: r.isNotNull()))


def fetches(pages: DataFrame) -> DataFrame:
    """Landed rows with html, reduced to their key, a content hash and their text.

    Identical landed rows are not collapsed here (that would shuffle whole
    pages); they yield identical candidates, collapsed later on small rows.
    """
    return (spread_for_cpu(pages.where(F.col("html").isNotNull()))
            .select(*FETCH_KEY,
                    F.xxhash64("url", "html", "http_status").alias("fetch_hash"),
                    "html", html_to_text(F.col("html")).alias("text")))


def _explode(per_fetch: DataFrame, rows_col: str, extra: list[str]) -> DataFrame:
    # The outer generator keeps Catalyst from inferring a "non-empty array"
    # filter and pushing a copy of the whole extraction below the generator.
    exploded = per_fetch.select(*FETCH_KEY, "fetch_hash", *extra,
                                F.posexplode_outer(rows_col).alias("ordinal", "r"))
    out = (exploded.where(F.col("ordinal").isNotNull())
           .select(*FETCH_KEY, "fetch_hash", F.col("ordinal").cast("int"), *extra,
                   *[F.col("r")[f].alias(f) for f in CANDIDATE_FIELDS]))
    # Identical landed rows gave identical candidates: keep one copy (a
    # key-only hash aggregate over the small candidate rows).
    return out.distinct().drop("fetch_hash")


def _select_candidates(df: DataFrame, extra: list[str]) -> DataFrame:
    return df.select(*FETCH_KEY, "ordinal", *extra, *CANDIDATE_FIELDS)


def extract_delimited(pages: DataFrame) -> DataFrame:
    per_fetch = fetches(pages).select(*FETCH_KEY, "fetch_hash", delimited_rows(F.col("text")).alias("rows"))
    return _select_candidates(_explode(per_fetch, "rows", []), [])


def extract_proximity(pages: DataFrame) -> DataFrame:
    per_fetch = fetches(pages).select(*FETCH_KEY, "fetch_hash", proximity_rows(F.col("text")).alias("rows"))
    return _select_candidates(_explode(per_fetch, "rows", []), [])


def may_hold_elements(markup: Column) -> Column:
    """Whether the element walk could find a row: an element tag, and a timestamp or a reference that may hide one."""
    return markup.rlike("(?i)<(?:div|p|span)[\\s/>]") & (markup.rlike(DATE) | markup.contains("&"))


def extract_elements(pages: DataFrame, markup: str = "text") -> DataFrame:
    """Extractor 3 on every fetch; ``markup='html'`` walks the raw HTML instead of the text."""
    if markup not in ("text", "html"):
        raise ValueError("markup must be 'text' or 'html'")
    source = F.col("text") if markup == "text" else F.col("html")
    source = F.when(may_hold_elements(source), source)
    per_fetch = fetches(pages).select(*FETCH_KEY, "fetch_hash",
                                      element_rows(element_texts_col(source)).alias("rows"))
    return _select_candidates(_explode(per_fetch, "rows", []), [])


def extract_per_fetch(pages: DataFrame) -> DataFrame:
    """One row per landed row with html: key, hash and the chosen rows and strategy.

    The element walk gets the page text only when both regex extractors came
    back empty, so the Python worker sees NULL for every other page.
    """
    first = fetches(pages).select(*FETCH_KEY, "fetch_hash", "text",
                                  delimited_rows(F.col("text")).alias("r1"))
    # CASE evaluates its branch lazily: extractor 2 only runs where 1 found nothing.
    base = first.withColumn("r2", F.when(F.size("r1") == 0, proximity_rows(F.col("text")))
                            .otherwise(F.array().cast(first.schema["r1"].dataType)))
    needs_elements = (F.size("r1") == 0) & (F.size("r2") == 0) & may_hold_elements(F.col("text"))
    with3 = base.withColumn("r3", element_rows(element_texts_col(F.when(needs_elements, F.col("text")))))
    rows = (F.when(F.size("r1") > 0, F.col("r1"))
            .when(F.size("r2") > 0, F.col("r2")).otherwise(F.col("r3")))
    strategy = (F.when(F.size("r1") > 0, F.lit(1)).when(F.size("r2") > 0, F.lit(2))
                .when(F.size("r3") > 0, F.lit(3)))
    return with3.select(*FETCH_KEY, "fetch_hash", rows.alias("rows"), strategy.alias("strategy"))


def extract_reports(pages: DataFrame) -> DataFrame:
    """Per landed fetch, the rows of the first extractor that finds any, with its number."""
    per_fetch = extract_per_fetch(pages)
    out = _explode(per_fetch, "rows", ["strategy"])
    return out.select(*FETCH_KEY, "ordinal", *CANDIDATE_FIELDS, "strategy")


__all__ = ["page_text", "extract_delimited", "extract_proximity", "extract_elements",
           "extract_reports", "extract_per_fetch"]
