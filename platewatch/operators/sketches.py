"""Approximate and sampled reports: distinct counts, heavy hitters, lag quantiles, samples.

These trade exactness for cost where the consumer allows it: theta
sketches merge map-side into one small state per group, quantiles come from
mergeable summaries, and heavy hitters are found with a frequent-items
summary before only the candidates are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewatch.functions.dates import ntz_epoch_seconds
from platewatch.session import materialize

# Theta sketches hold up to 2^14 values exactly and err by about 0.8% beyond.
THETA_LOG_ENTRIES = 14
# Rank accuracy of the quantile summaries (1 / accuracy relative rank error).
QUANTILE_ACCURACY = 10000


def _distinct_estimate(reports: DataFrame, key, key_name: str, rows_name: str) -> DataFrame:
    """Row count and distinct plates per key, from one sketch per key merged map-side."""
    sketch = F.theta_sketch_agg("license_plate", THETA_LOG_ENTRIES)
    return (reports.groupBy(key.alias(key_name))
            .agg(F.count(F.lit(1)).alias(rows_name),
                 F.theta_sketch_estimate(sketch).cast("double").alias("unique_plates_estimate")))


def approx_unique_plates_by_region(reports: DataFrame) -> DataFrame:
    """Rows and estimated distinct plates per region (within 5%)."""
    return _distinct_estimate(reports, F.col("region_code"), "region_code", "report_count")


def approx_daily_unique_plates(reports: DataFrame) -> DataFrame:
    """Rows and estimated distinct plates per calendar day (within 5%)."""
    return _distinct_estimate(reports, F.to_date("report_date"), "report_day", "reports")


def approx_top_plates(reports: DataFrame, share: float = 0.01) -> DataFrame:
    """Plates holding at least ``share`` of all rows, with their counts.

    A frequent-items summary (bounded to about 1 / support entries) names the
    candidates; only those are then counted, against a broadcast of at most
    that many plates, so the full per-plate count is never shuffled.
    """
    plates = reports.select("license_plate")
    total = plates.count()
    if total == 0:
        return reports.sparkSession.createDataFrame([], "license_plate string, estimated_count double")
    found = plates.stat.freqItems(["license_plate"], support=max(share / 2, 1e-4)).first()[0]
    spark = reports.sparkSession
    cands = spark.createDataFrame([(p,) for p in found if p is not None], "license_plate string")
    counts = (plates.join(F.broadcast(cands), "license_plate")
              .groupBy("license_plate").agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") >= F.lit(share * total))
            .select("license_plate", F.col("n").cast("double").alias("estimated_count")))


def approx_report_lag_quantiles(reports: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile of hours between report time and load time."""
    lag = ((ntz_epoch_seconds("created_at") - ntz_epoch_seconds("report_date")) / 3600.0)
    rows = reports.where(F.col("created_at").isNotNull() & F.col("report_date").isNotNull() &
                         (F.col("created_at") >= F.col("report_date"))).select(lag.alias("lag"))
    qs = rows.agg(F.percentile_approx("lag", list(quantiles), QUANTILE_ACCURACY).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "lag_hours")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("q"),
        F.col("lag_hours").cast("double"))


def sample_reports_by_region(reports: DataFrame, k: int = 100, seed: int = 17) -> DataFrame:
    """Exactly min(k, n) rows per region, uniformly at random; the same seed gives the same rows.

    Each row gets a pseudo-random 63-bit key from (id, seed); the sample is the
    k smallest keys per region.  Rather than sorting a whole region, rows are
    first filtered map-side against a per-region cut that keeps about 3k rows
    in expectation (the table of cuts has one row per region), and the rare
    region left with fewer than min(k, n) rows is redone with a wider cut.
    """
    keyed = reports.select("id", "region_code",
                           F.abs(F.xxhash64("id", F.lit(seed)) % F.lit(2 ** 62)).alias("_h"))
    sizes = keyed.groupBy("region_code").agg(F.count(F.lit(1)).alias("n"))
    factor = 3.0
    chosen = None
    pending = sizes
    while True:
        cuts = pending.select("region_code", "n", F.least(F.lit(2.0 ** 62),
                              F.lit(factor * k * 2.0 ** 62) / F.col("n")).alias("_cut"))
        cand = keyed.join(F.broadcast(cuts), "region_code").where(F.col("_h") < F.col("_cut"))
        w = F.row_number().over(Window.partitionBy("region_code").orderBy("_h", "id"))
        ranked = cand.withColumn("_r", w).where(F.col("_r") <= k)
        got = ranked.groupBy("region_code", "n").agg(F.count(F.lit(1)).alias("got"))
        done = got.where(F.col("got") >= F.least(F.col("n"), F.lit(k))).select("region_code")
        part = ranked.join(done, "region_code", "left_semi").select("id", "region_code")
        part = materialize(part)
        chosen = part if chosen is None else chosen.unionByName(part)
        pending = materialize(pending.join(done, "region_code", "left_anti"))
        if pending.limit(1).count() == 0:
            return chosen
        factor *= 4
