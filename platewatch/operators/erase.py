"""Erasure of vehicles from all stored tables when their owners ask for it."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.config import DEFAULT_AS_OF, WS_CLASS
from platewatch.functions.html import html_to_text
from platewatch.functions.plates import normalized_plate
from platewatch.operators.elements import element_texts_col
from platewatch.operators.extract import delimited_rows, element_rows, may_hold_elements, proximity_rows
from platewatch.operators.quality import refresh_regional_statistics
from platewatch.sources.commits import TableSet
from platewatch.sources.reports import REPORT_COLUMNS

ERASED = "[erased]"
REPORT_TABLES = ("plate_reports", "report_feed")

_GAP = f"(?:{WS_CLASS}|-)*+"
# In a page, tags and references to spaces or hyphens may also stand inside a plate.
_GAP_IN_PAGE = f"(?:{WS_CLASS}|-|<[^<>]*+>|&(?:nbsp|shy|#0*(?:32|45|160)|#[xX]0*(?:20|2[dD]|[aA]0));)*+"


def normalized(plates: Sequence[str]) -> list[str]:
    """The plates as ``functions.plates.normalized_plate`` writes them, each once."""
    return sorted({re.sub(r"[\s-]+", "", plate.upper()) for plate in plates})


def erase_mentions(text: Column, vehicles: Sequence[str], gap: str = _GAP) -> Column:
    """``text`` with every mention of a vehicle replaced by ``[erased]``.

    A mention is the plate in any case, with any white space or hyphens between its
    characters and no letter or digit next to it.  The leftmost counts, then the longest.
    """
    spelled = [gap.join(f"\\x{{{ord(c):X}}}" for c in vehicle)
               for vehicle in sorted(vehicles, key=len, reverse=True) if vehicle]
    if not spelled:
        return text
    # An earlier replacement is matched first and so stays as it is, whatever the plates.
    mention = f"\\[erased\\]|(?iu)(?<![\\p{{L}}\\p{{Nd}}])(?:{'|'.join(spelled)})(?![\\p{{L}}\\p{{Nd}}])"
    return F.regexp_replace(text, mention, ERASED)


def on_vehicles(vehicles: Sequence[str], plate="license_plate") -> Column:
    return F.coalesce(normalized_plate(plate).isin(list(vehicles)), F.lit(False))


def erase_from_reports(reports: DataFrame, vehicles: Sequence[str]) -> DataFrame:
    """``reports`` without those on the vehicles, and without mentions of them in the others."""
    return reports.where(~on_vehicles(vehicles)).withColumns(
        {c: erase_mentions(F.col(c), vehicles) for c in ("comment_text", "author_name")})


def erase_from_pages(pages: DataFrame, vehicles: Sequence[str]) -> DataFrame:
    """Landed pages in which no extractor finds a report on the vehicles.

    Without its plate a comment is no report, and all other reports of the page stay.
    If a page hides a plate so well that an extractor still finds it, the page is emptied.
    """
    cleaned = pages.withColumn("html", erase_mentions(F.col("html"), vehicles, _GAP_IN_PAGE))
    text = F.col("_text")
    elements = element_rows(element_texts_col(F.when(may_hold_elements(text), text)))
    found = F.concat(*[F.coalesce(F.transform(rows, lambda r: r["license_plate"]), F.array().cast("array<string>"))
                       for rows in (delimited_rows(text), proximity_rows(text), elements)])
    left = F.exists("_found", lambda plate: on_vehicles(vehicles, plate))
    return (cleaned.withColumn("_text", html_to_text("html")).withColumn("_found", found)
            .withColumn("html", F.when(F.col("html").isNotNull() & left, "").otherwise(F.col("html")))
            .select(*pages.columns))


def erase_vehicles(tables: TableSet, plates: Sequence[str], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Remove every trace of the vehicles from a set of tables, in one step.

    Reports on them are deleted from ``plate_reports``, ``report_feed`` and the
    quarantine, mentions in other reports become ``[erased]``, landed pages are
    cleared so that no later load brings a report back, and the regional statistics
    are counted anew.  How the plates are spelled doesn't matter; a second run
    changes no report, and an empty list none at all.

    Nobody reads the replaced folders any more, but they still hold the old rows:
    delete them by the rules of your storage.  Returns the remaining reports with
    the table they are in as ``source``.
    """
    vehicles = normalized(plates)
    old = tables.read("plate_reports")
    replaced = {name: tables.write(name, erase_from_reports(tables.read(name), vehicles))
                for name in (*REPORT_TABLES, "quarantine") if name in tables.folders}
    if "landed_pages" in tables.folders:
        replaced["landed_pages"] = tables.write("landed_pages", erase_from_pages(tables.read("landed_pages"), vehicles))
    # A region that only had reports on these vehicles has no statistics any more.
    touched = old.where(on_vehicles(vehicles)).select("region_code").distinct()
    other_regions = tables.read("regional_statistics").join(touched, "region_code", "left_anti")
    remaining = tables.spark.read.parquet(replaced["plate_reports"])
    replaced["regional_statistics"] = tables.write(
        "regional_statistics", refresh_regional_statistics(remaining, other_regions, as_of))
    state = tables.commit({}, replaced)
    first, second = (state.read(name).select(F.lit(name).alias("source"), *REPORT_COLUMNS) for name in REPORT_TABLES)
    return first.unionByName(second)
