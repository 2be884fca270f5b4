"""Estimate the final trips of days whose counts are still arriving.

What a line usually brings on a weekday is its mean over the four weeks before, as published at
the time of the estimate.  A province's day is then what has been published, plus what the lines
still awaited usually bring, at the day's pace: how the lines published so far, in all provinces,
compare with their own usual values.  A holiday or a strike shows in that pace.  How much weight
each part gets is learned from earlier days.  Lines are followed by
name within their province, since the spelling of companies and places changes from day to day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.clean import dated_revisions, latest_number
from ridelake.operators.names import with_folds
from ridelake.operators.runs import moment

WEEKS = 4
# Days this old count as complete when the model is trained.
SETTLED_DAYS = 14
PARTS = ["published", "awaited_at_pace"]


def arrival_panel(raw: DataFrame, start: dt.date, end: dt.date, delay_days: int) -> DataFrame:
    """One row per day up to ``end`` and province with what was known ``delay_days`` after the day.

    From ``start`` on, every province that had any row published by then has a row each day.
    ``settled`` is the day's total as known when the first estimate is made, for training, and
    ``final`` the total after all releases, for measuring errors only.  Usage is read once for its
    provinces and once for its counts, and all points in time come from one shuffle by line.
    """
    published = F.col("published_at")
    lags = [7 * week for week in range(WEEKS + 1)]
    first = moment(dt.datetime.combine(start + dt.timedelta(days=delay_days), dt.time()))
    seen = {f"after_{lag}": published < F.date_add("fecha", lag + delay_days).cast("timestamp_ntz") for lag in lags}
    seen |= {"settled": published < first, "final": F.lit(True)}
    revisions, key = dated_revisions(raw, ["provincia", "linea"])
    names = raw.select("provincia")
    revisions = with_folds(revisions, {"province": "provincia"}, names=names).where("province IS NOT NULL")
    # One shuffle by line serves both groupings: what they hand on is larger than the rows they start from.
    latest = revisions.repartition("province", "linea").groupBy("province", *key).agg(*[F.max(F.when(when, F.col("revision"))).alias(c) for c, when in seen.items()])
    counts = latest.select("province", "linea", "fecha", *[latest_number(c).alias(c) for c in seen])
    # A count takes part in the estimate of its own day and of the same weekday in the next weeks.
    uses = F.array(*[F.struct(F.date_add("fecha", lag).alias("fecha"), F.lit(lag).alias("lag"), F.col(f"after_{lag}").alias("trips"),
                              *[F.when(F.lit(lag == 0), F.col(c)).alias(c) for c in ("settled", "final")]) for lag in lags])
    now = F.col("lag") == 0
    lines = counts.select("province", "linea", F.inline(uses)).where(F.col("fecha") <= F.lit(end)).groupBy("province", "linea", "fecha").agg(
        F.sum(F.when(now, F.col("trips"))).alias("published"), (F.sum(F.when(~now, F.col("trips"))) / WEEKS).alias("usual"),
        F.sum(F.when(F.col("lag") == 7, F.col("trips"))).alias("week_before"), F.sum("settled").alias("settled"), F.sum("final").alias("final"))
    awaited = F.col("published").isNull()
    totals = lines.groupBy("province", "fecha").agg(
        *[F.sum(c).alias(c) for c in ("published", "week_before", "settled", "final")],
        F.sum(F.when(awaited, F.col("usual"))).alias("awaited"), F.sum(F.when(~awaited, F.col("usual"))).alias("expected"))

    arrivals = with_folds(raw.groupBy("provincia").agg(F.min("published_at").alias("first")), {"province": "provincia"}, names=names)
    arrived = arrivals.where("province IS NOT NULL").groupBy("province").agg(F.min("first").alias("first"))
    wanted = arrived.select("province", "first", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("fecha")).where(
        F.col("first") < F.date_add("fecha", delay_days).cast("timestamp_ntz")).select("province", "fecha", F.lit(True).alias("wanted"))
    panel = totals.join(wanted, ["province", "fecha"], "full")
    numbers = ["published", "week_before", "settled", "final", "awaited", "expected"]
    panel = panel.select("province", "fecha", F.coalesce("wanted", F.lit(False)).alias("wanted"),
                         *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])
    day = Window.partitionBy("fecha")
    usual = F.sum("expected").over(day)
    pace = F.when(usual > 0, F.sum("published").over(day) / usual).otherwise(1.0)
    return panel.withColumn("awaited_at_pace", F.col("awaited") * pace)


def fit_nowcast(panel: DataFrame, start: dt.date) -> LinearRegressionModel | None:
    """Learn the weight of each part from the days before ``start``; None if there are none to learn from."""
    oldest = panel.agg(F.min("fecha")).first()[0]
    if oldest is None:
        return None
    usual = F.col("awaited") + F.col("expected")
    known = panel.where(F.col("fecha").between(F.lit(oldest + dt.timedelta(weeks=WEEKS)), F.lit(start - dt.timedelta(days=SETTLED_DAYS)))
                        & (usual > 0))
    if known.isEmpty():
        return None
    # Errors grow with a province's size; without weights the largest would decide alone.
    known = VectorAssembler(inputCols=PARTS, outputCol="features").transform(known.withColumn("weight", 1 / (1 + usual)))
    return LinearRegression(labelCol="settled", weightCol="weight", fitIntercept=False, regParam=1e-6).fit(known)


def estimate(panel: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add ``estimate``: never null, and without a model the published and the awaited trips as they are."""
    if model is None:
        return panel.withColumn("estimate", (F.col("published") + F.col("awaited_at_pace")).cast("double"))
    scored = model.transform(VectorAssembler(inputCols=PARTS, outputCol="features").transform(panel))
    return scored.withColumn("estimate", F.greatest(F.lit(0.0), "prediction")).drop("features", "prediction")
