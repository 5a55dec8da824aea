"""Daily report-count forecasts per region.

The model is a seasonal average: the forecast for a future day is the mean
count of the same weekday over the last ``weeks`` weeks of history (days
without reports count as zero), with a band of one standard deviation.  All
work is on per-(region, day) counts, so a busy region adds rows per day, not
per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewatch.config import DEFAULT_AS_OF
from platewatch.functions.dates import ntz_literal


def daily_reports_forecast(reports: DataFrame, as_of=DEFAULT_AS_OF, horizon_days: int = 14,
                           weeks: int = 8) -> DataFrame:
    """Forecast of daily reports per region for the ``horizon_days`` days after as_of's date.

    Columns: region_code, forecast_day, weekday (1 = Monday), forecast_reports,
    low and high (forecast minus / plus one standard deviation, not below 0).
    """
    end = F.to_date(ntz_literal(as_of))
    start = F.date_sub(end, weeks * 7)
    history = (reports.where((F.col("report_date") >= start.cast("timestamp_ntz")) &
                             (F.col("report_date") < end.cast("timestamp_ntz")))
               .groupBy("region_code", F.to_date("report_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("n")))
    iso = lambda d: (F.dayofweek(d) + 5) % 7 + 1
    by_weekday = (history.groupBy("region_code", iso(F.col("day")).alias("weekday"))
                  .agg(F.sum("n").alias("s"), F.sum(F.col("n") * F.col("n")).alias("s2")))
    mean = F.col("s") / weeks
    sd = F.sqrt(F.greatest(F.col("s2") / weeks - mean * mean, F.lit(0.0)))
    stats = by_weekday.select("region_code", "weekday", mean.alias("m"), sd.alias("sd"))
    regions = history.select("region_code").distinct()
    days = regions.select("region_code", F.explode(F.sequence(F.date_add(end, 0),
                                                              F.date_add(end, horizon_days - 1))).alias("forecast_day"))
    days = days.withColumn("weekday", iso(F.col("forecast_day")))
    out = days.join(stats, ["region_code", "weekday"], "left")
    m = F.coalesce("m", F.lit(0.0))
    s = F.coalesce("sd", F.lit(0.0))
    return out.select("region_code", "forecast_day", "weekday", m.alias("forecast_reports"),
                      F.greatest(m - s, F.lit(0.0)).alias("low"), (m + s).alias("high"))
