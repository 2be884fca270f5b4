"""Demand models over line-days.

Both models work on daily line totals with the line's weather and the
holiday flag.  They are multiplicative: trips = baseline x exp(effects), with
the baseline the line's same-weekday mean, so effects read as percentages.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.operators.analytics import holiday_days
from ridelake.operators.clean import current_usage
from ridelake.operators.joins import PLACE_KEY, weather_join, with_place_key
from ridelake.operators.names import with_folds


def line_day_features(raw: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per (linea, fecha) of current usage with y = summed trips (null sums dropped),
    the mean weather of its places, transport type, region and holiday flag.

    Usage is shuffled once by day and place, which serves its revisions and the weather, and then by
    line, one row for each of a line's days and places.  That also serves windows over a line's days.
    """
    named = with_place_key(with_folds(raw, {"region": "provincia"}))
    cur = current_usage(named, ["linea", "tipo_transporte", "region", *PLACE_KEY], together=["fecha", *PLACE_KEY])
    places = cur.groupBy("linea", "fecha", *PLACE_KEY).agg(
        F.sum("cantidad").alias("y"), F.count(F.lit(1)).alias("rows"),
        F.min("tipo_transporte").alias("tipo_transporte"), F.min("region").alias("region"))
    by_line = weather_join(places, weather).repartition("linea")

    def mean(measure: str) -> F.Column:  # each usage row counts once
        rows = F.when(F.col(measure).isNotNull(), F.col("rows"))
        return (F.sum(F.col(measure) * rows) / F.sum(rows)).alias(measure)

    g = by_line.groupBy("linea", "fecha").agg(
        F.sum("y").alias("y"), mean("precip"), mean("tmax"), mean("viento"),
        F.min("tipo_transporte").alias("tipo_transporte"), F.min("region").alias("region"),
    ).where(F.col("y").isNotNull())
    hd = holiday_days(holidays)
    g = g.join(hd, g["fecha"] == hd["__hday"], "left")
    return g.withColumn("holiday", F.col("__hday").isNotNull().cast("double")).drop("__hday").withColumn(
        "dow", F.dayofweek("fecha"))


def with_baseline(days: DataFrame, train_end: dt.date) -> DataFrame:
    """Add ``baseline``: the line's mean over training days with the same weekday, else its mean over
    all training days, else 0.

    Both means are windows over a line's days, so ``days`` is computed and shuffled once.
    """
    # Days without a line have no baseline.
    known = F.when((F.col("fecha") < F.lit(train_end)) & F.col("linea").isNotNull(), F.col("y"))
    by_line, by_dow = Window.partitionBy("linea"), Window.partitionBy("linea", "dow")
    out = days.withColumn("__bl", F.avg(known).over(by_line)).withColumn("__bd", F.avg(known).over(by_dow))
    return out.withColumn("baseline", F.coalesce("__bd", "__bl", F.lit(0.0))).drop("__bd", "__bl")


# Weather bands of the forecast model (lower edges): precipitation in mm and
# maximum temperature in degrees.
PRECIP_BANDS = [0.0, 1.0, 5.0, 15.0]
HEAT_BANDS = [30.0, 35.0]


def forecast_features(df: DataFrame) -> DataFrame:
    cols = {"f_holiday": F.col("holiday"),
            "f_holiday_weekend": F.col("holiday") * F.col("dow").isin(1, 7).cast("double"),
            "f_precip_null": F.col("precip").isNull().cast("double"),
            "f_tmax_null": F.col("tmax").isNull().cast("double")}
    for lo, hi in zip(PRECIP_BANDS[1:], PRECIP_BANDS[2:] + [math.inf]):
        cols[f"f_rain_{int(lo)}"] = ((F.col("precip") >= lo) & (F.col("precip") < hi)).cast("double")
    cols["f_drizzle"] = ((F.col("precip") > 0) & (F.col("precip") < 1.0)).cast("double")
    for lo, hi in zip(HEAT_BANDS, HEAT_BANDS[1:] + [math.inf]):
        cols[f"f_heat_{int(lo)}"] = ((F.col("tmax") >= lo) & (F.col("tmax") < hi)).cast("double")
    cols = {k: F.coalesce(v, F.lit(0.0)) for k, v in cols.items()}
    return df.withColumns(cols)


FEATURES = ["f_holiday", "f_holiday_weekend", "f_precip_null", "f_tmax_null", "f_rain_1", "f_rain_5",
            "f_rain_15", "f_drizzle", "f_heat_30", "f_heat_35"]


def fit_forecast(days: DataFrame, train_end: dt.date, model_path: str | None = None):
    """Fit log(y / baseline) on holiday and weather bands with Spark ML linear
    regression over the training days; returns (model, scored rows)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = forecast_features(with_baseline(days, train_end))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    train = rows.where((F.col("fecha") < F.lit(train_end)) & (F.col("y") > 0) & (F.col("baseline") > 0))
    train = train.withColumn("label", F.log(F.col("y") / F.col("baseline")))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4,
                             elasticNetParam=0.0).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(rows).withColumn(
        "predicted", F.when(F.col("baseline") > 0, F.col("baseline") * F.exp("prediction")).otherwise(0.0))
    return model, scored


def mean_absolute_errors(scored: DataFrame, train_end: dt.date) -> dict[str, float]:
    split = F.when(F.col("fecha") < F.lit(train_end), "train").otherwise("test")
    g = scored.groupBy(split.alias("split")).agg(
        F.avg(F.abs(F.col("predicted") - F.col("y"))).alias("model"),
        F.avg(F.abs(F.col("baseline") - F.col("y"))).alias("baseline"),
    ).collect()
    return {f"{r.split}_{k}": r[k] for r in g for k in ("model", "baseline")}


# Sensitivity regressors: rain day, heat day, wind speed (per 10 km/h), and a
# holiday control.
SENSITIVITY_TERMS = ["rain", "heat", "wind10", "holiday"]


def weather_sensitivity(days: DataFrame, min_days: int = 30) -> DataFrame:
    """Per transport type and region, least squares of log(y / baseline) on
    rain (precip >= 1 mm), heat (tmax >= 30), wind and holidays.

    Each group contributes its normal-equation sums (X'X, X'y) from one
    grouped aggregation; only those small matrices, one per group, reach the
    driver, where each system is solved.  Effects are reported as percentage
    changes in trips; a group of fewer than ``min_days`` days has null effects.
    """
    base = with_baseline(days, dt.date.max).where((F.col("y") > 0) & (F.col("baseline") > 0))
    x = {
        "one": F.lit(1.0),
        "rain": (F.col("precip") >= 1.0).cast("double"),
        "heat": (F.col("tmax") >= 30.0).cast("double"),
        "wind10": F.col("viento") / 10.0,
        "holiday": F.col("holiday"),
    }
    rows = base.where(F.col("precip").isNotNull() & F.col("tmax").isNotNull() & F.col("viento").isNotNull())
    rows = rows.select("tipo_transporte", "region", F.log(F.col("y") / F.col("baseline")).alias("t"),
                       *[v.alias(k) for k, v in x.items()])
    names = list(x)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("t") * F.col("t")).alias("tt")]
    for i, a in enumerate(names):
        aggs.append(F.sum(F.col(a) * F.col("t")).alias(f"xt_{a}"))
        for b in names[i:]:
            aggs.append(F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}"))
    stats = rows.groupBy("tipo_transporte", "region").agg(*aggs).collect()
    out = []
    for r in stats:
        if r["n"] < min_days:
            out.append((r["tipo_transporte"], r["region"], int(r["n"]), *[None] * (len(SENSITIVITY_TERMS) + 1)))
            continue
        k = len(names)
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        for i, a in enumerate(names):
            xty[i] = r[f"xt_{a}"]
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = r[f"xx_{a}_{names[j]}"]
        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        sse = r["tt"] - 2 * beta @ xty + beta @ xtx @ beta
        sst = r["tt"] - xty[0] ** 2 / r["n"]
        out.append((r["tipo_transporte"], r["region"], int(r["n"]),
                    *[float(math.expm1(beta[names.index(t)])) for t in SENSITIVITY_TERMS],
                    float(1 - sse / sst) if sst > 0 else None))
    schema = ("tipo_transporte string, region string, days bigint, rain_effect double, heat_effect double, "
              "wind_effect_per_10kmh double, holiday_effect double, r2 double")
    return days.sparkSession.createDataFrame(out, schema)


