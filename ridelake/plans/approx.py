"""Sketch-based summaries that stay cheap at any volume.

Distinct counts use HyperLogLog++ and quantiles the Greenwald-Khanna summary,
both merged map-side, so each group costs a fixed-size sketch rather than
its rows.  The top lines need no sketch: totals per line (a few thousand
keys) are aggregated partially before the shuffle and ranked with a bounded
top-k, which is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.dates import month_start, parse_day
from ridelake.operators.analytics import line_days, with_province
from ridelake.operators.clean import current_usage
from ridelake.sources.tables import Inputs

# Relative standard deviation of the distinct-count sketch: 1% keeps every
# group well inside a 5% error while the sketch stays a few kilobytes.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_lines(usage_raw: DataFrame) -> DataFrame:
    rows = usage_raw.withColumn("fecha", parse_day("dia_transporte")).where(F.col("fecha").isNotNull())
    rows = with_province(rows, names=usage_raw.select("provincia"))
    return rows.groupBy("province", month_start("fecha").alias("month")).agg(
        F.approx_count_distinct("linea", DISTINCT_RSD).cast("double").alias("lines_est"))


def approx_trip_quantiles(usage_raw: DataFrame) -> DataFrame:
    daily = line_days(current_usage(usage_raw, ["tipo_transporte", "linea"]), by=["tipo_transporte"]).where(F.col("trips").isNotNull())
    q = F.percentile_approx("trips", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = daily.groupBy("tipo_transporte").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("tipo_transporte", "n", *[F.get("q", i).cast("bigint").alias(c)
                                              for i, c in enumerate(["p50", "p90", "p99"])])


def approx_top_lines(usage_raw: DataFrame, k: int = 20) -> DataFrame:
    totals = current_usage(usage_raw, ["linea"]).groupBy("linea").agg(F.sum("cantidad").alias("trips"))
    top = totals.where(F.col("trips").isNotNull()).orderBy(F.col("trips").desc(), F.col("linea")).limit(k)
    return top.select("linea", F.col("trips").cast("double").alias("trips_est"))


def approx_distinct_lines_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_lines(Inputs(spark, root).usage_raw)


def approx_trip_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_trip_quantiles(Inputs(spark, root).usage_raw)


def approx_top_lines_query(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_lines(Inputs(spark, root).usage_raw)
