"""The scheduled load: from landed pages to new reports and fresh regional figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.config import DEFAULT_AS_OF
from platewatch.functions.dates import ntz_literal
from platewatch.operators.ingest import candidates
from platewatch.operators.quality import refresh_regional_statistics
from platewatch.plans.ids import with_dense_ids
from platewatch.schemas import REPORT_KEY
from platewatch.session import materialize
from platewatch.sources.commits import TableSet, reserve_ids
from platewatch.sources.reports import REPORT_COLUMNS

# A rejected row is known by its place on the page as fetched.
REJECT_KEY = ["run_id", "page_num", "fetched_at", "ordinal"]


def load_new_reports(pages: DataFrame, tables: TableSet, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add the comments that the report table lacks, then refresh the regional statistics.

    ``tables`` holds ``plate_reports``, ``regional_statistics`` and ``quarantine``.
    Reports equal in all business columns are the same, so each is added once,
    however many pages show it, and a second run adds none.  Rejected rows go to the
    quarantine with their reason, also once.  The three tables change in one step.

    Returns, per region, ``added_reports`` and the refreshed statistics.
    """
    found = materialize(candidates(pages))
    stored, kept_aside = tables.read("plate_reports"), tables.read("quarantine")
    accepted = found.where("reject_reason IS NULL").select(*REPORT_KEY).distinct()
    fresh = accepted if stored is None else accepted.subtract(stored.select(*REPORT_KEY))
    with_ids, count = with_dense_ids(fresh, order_by=REPORT_KEY, base=lambda count: reserve_ids(
        tables.spark, f"{tables.root}/plate_reports", count,
        0 if stored is None else (stored.agg(F.max("id")).first()[0] or 0) + 1))
    new = with_ids.withColumn("created_at", ntz_literal(as_of)).select(*REPORT_COLUMNS)
    added, replaced = {}, {}
    if count:
        added["plate_reports"] = tables.write("plate_reports", new)

    rejects = found.where("reject_reason IS NOT NULL").withColumn("created_at", ntz_literal(as_of))
    if kept_aside is not None:
        rejects = rejects.join(kept_aside.select(*REJECT_KEY), REJECT_KEY, "left_anti")
    if not rejects.isEmpty():
        added["quarantine"] = tables.write("quarantine", rejects)

    everything = new if stored is None else stored.select(*REPORT_COLUMNS).unionByName(new)
    old = tables.read("regional_statistics")
    if old is None:
        old = everything.limit(0).select("region_code", F.lit(0).cast("long").alias("report_count"), F.col("created_at").alias("last_updated"))
    replaced["regional_statistics"] = tables.write("regional_statistics", refresh_regional_statistics(everything, old, as_of))
    state = tables.commit(added, replaced)
    per_region = new.groupBy("region_code").agg(F.count("*").alias("added_reports"))
    return (state.read("regional_statistics").join(per_region, "region_code", "left").fillna(0, ["added_reports"])
            .select("region_code", "added_reports", "report_count", "last_updated"))
