"""How likely each known plate is to be reported again within thirty days.

A logistic regression learns from an earlier cut-off: plates known thirty days
before ``as_of``, and whether they were reported in the thirty days that
followed.  It is then applied to the plates as they stand at ``as_of``.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.functions.dates import ntz_epoch_seconds, ntz_literal
from platewatch.session import materialize

DEFAULT_RISK_DATE = "2025-06-01 00:00:00"
HORIZON_DAYS = 30
# Reports are also counted over these last stretches of days.
RECENT_DAYS = (7, 30, 90, 365)
FEATURES = ["reports", *(f"last_{days}" for days in RECENT_DAYS), "since_last", "rate"]


def days_before(moment: Column) -> Column:
    """Days from a row's ``report_date`` to ``moment``."""
    return (ntz_epoch_seconds(moment) - ntz_epoch_seconds("report_date")) / 86400


def plate_history(reports: DataFrame, moment: Column) -> DataFrame:
    """``license_plate`` and the :data:`FEATURES` of every plate reported before ``moment``."""
    age = days_before(moment)
    recent = [F.count_if(F.col("age") <= days).alias(f"last_{days}") for days in RECENT_DAYS]
    found = (reports.where(F.col("report_date") < moment).select("license_plate", age.alias("age")).groupBy("license_plate")
             .agg(F.count("*").alias("reports"), *recent, F.min("age").alias("since_last"), F.max("age").alias("known_for")))
    rate = F.col("reports") / (F.col("known_for") + HORIZON_DAYS)
    return found.select("license_plate", *[F.log1p(F.col(c).cast("double")).alias(c) for c in FEATURES if c != "rate"],
                        F.log(rate).alias("rate"))


def plate_repeat_risk(reports: DataFrame, as_of=DEFAULT_RISK_DATE) -> DataFrame:
    """``license_plate, risk`` for every plate reported before ``as_of``.

    ``risk`` (0 to 1) is greater for plates likelier to be reported in the thirty
    days from ``as_of``.  Rows from ``as_of`` on are never read.  Where the earlier
    cut-off has no plates of both kinds to learn from, the risk follows the number
    of reports alone.
    """
    now = ntz_literal(as_of)
    earlier = now - F.make_dt_interval(days=F.lit(HORIZON_DAYS))
    known = reports.where(F.col("report_date") < now).select("license_plate", "report_date")
    again = known.where(F.col("report_date") >= earlier).select("license_plate").distinct().withColumn("label", F.lit(1.0))
    training = materialize(plate_history(known, earlier).join(again, "license_plate", "left").fillna(0.0, ["label"]))
    plates = plate_history(known, now)
    if training.select("label").distinct().count() < 2:
        return plates.select("license_plate", (1 - F.exp(-F.col("reports") / 10)).alias("risk"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors.transform(training))
    return (model.transform(vectors.transform(plates))
            .select("license_plate", F.element_at(vector_to_array("probability"), 2).alias("risk")))
