"""What changed in the enriched rows between two run times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.dates import parse_day
from ridelake.operators.sizing import bounded_broadcast
from ridelake.schemas import MEASURES, USAGE_KEY


def moment(time: dt.datetime) -> Column:
    """A time without a zone, as releases and archive records carry it."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_count(seen: Column) -> Column:
    """Aggregate: the latest published count among the rows that ``seen`` marks, as a struct; null without any.

    Of rows published at one time a final value wins, then the larger count.
    """
    final = F.coalesce(F.col("dato_preliminar") == "NO", F.lit(False))
    return F.max(F.when(seen, F.struct("published_at", final.alias("final"), "cantidad")))


def run_changes(raw: DataFrame, weather_before: DataFrame, weather_after: DataFrame,
                before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Every usage key that a run at ``after`` has, with the values of both runs and its ``change``:
    ``added``, ``changed`` or ``unchanged``.

    A run sees the usage rows published before its time.  The weather tables hold the days of each
    place (``provincia``, ``municipio``, ``fecha`` and measures) as the runs saw them.  Usage is read
    and shuffled once for both runs.
    """
    if before > after:
        raise ValueError(f"the run of {before} does not precede that of {after}")
    published = F.col("published_at")
    keys = raw.where(published < moment(after)).groupBy(*USAGE_KEY).agg(
        latest_count(published < moment(before)).alias("old"), latest_count(F.lit(True)).alias("new"))
    keys = keys.withColumn("fecha", parse_day("dia_transporte"))
    place_day = ["provincia", "municipio", "fecha"]
    for weather, suffix in ((weather_before, "before"), (weather_after, "after")):
        seen = weather.select(*place_day, *[F.col(m).alias(f"{m}_{suffix}") for m in MEASURES])
        keys = keys.join(bounded_broadcast(seen), place_day, "left")
    known = F.col("old").isNotNull()
    values = ["cantidad", *MEASURES]
    both = keys.select(
        *USAGE_KEY, known.alias("known"), F.col("old.cantidad").alias("cantidad_before"), F.col("new.cantidad").alias("cantidad_after"),
        *[c for m in MEASURES for c in (F.when(known, F.col(f"{m}_before")).alias(f"{m}_before"), F.col(f"{m}_after"))])
    same = F.struct(*[F.col(f"{v}_before").alias(v) for v in values]).eqNullSafe(F.struct(*[F.col(f"{v}_after").alias(v) for v in values]))
    change = F.when(~F.col("known"), "added").when(same, "unchanged").otherwise("changed")
    return both.select(*USAGE_KEY, change.alias("change"), *[f"{v}_{run}" for v in values for run in ("before", "after")])
