"""Demand forecast, nowcast and weather sensitivity over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import sql_reference as sql
from ridelake.config import work_dir
from ridelake.operators import models as M
from ridelake.operators.nowcast import arrival_panel, estimate, fit_nowcast
from ridelake.operators.sizing import released
from ridelake.operators.weather import decode_weather
from ridelake.sources.tables import Inputs

FORECAST_START = dt.date(2024, 12, 1)
FORECAST_END = dt.date(2025, 1, 1)


def _days(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    return M.line_day_features(src.usage_raw, decode_weather(src.weather_responses), src.holidays)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast December's daily trips per line from a model trained on the
    days before; saves the model and prints its errors beside the baseline's."""
    days = _days(spark, root).persist()
    base = work_dir(spark, "forecast")
    _, scored = M.fit_forecast(days, FORECAST_START, f"{base}/model")
    out = scored.where((F.col("fecha") >= F.lit(FORECAST_START)) & (F.col("fecha") < F.lit(FORECAST_END)))
    out = out.select("linea", "fecha", F.col("predicted").cast("double"), "y", "baseline")
    out.write.mode("overwrite").parquet(f"{base}/december")
    errors = M.mean_absolute_errors(scored.where(F.col("fecha") < F.lit(FORECAST_END)), FORECAST_START)
    print("mean absolute error: " + ", ".join(f"{k}={v:.1f}" for k, v in sorted(errors.items())))
    return spark.read.parquet(f"{base}/december").select("linea", "fecha", "predicted")


def nowcast(raw: DataFrame, start: dt.date, end: dt.date, delay_days: int) -> DataFrame:
    """Estimate each province's final trips ``delay_days`` after the day, from what is published by then.

    The model is trained on what was known at the first estimate, and saved.  Its mean absolute
    error is printed beside that of repeating the day a week before.
    """
    spark = raw.sparkSession
    base = work_dir(spark, "nowcast")
    with released():
        arrival_panel(raw, start, end, delay_days).write.parquet(f"{base}/panel")
    panel = spark.read.parquet(f"{base}/panel")
    model = fit_nowcast(panel, start)
    if model:
        model.save(f"{base}/model")
    scored = estimate(panel.where("wanted"), model)
    errors = scored.agg(*[F.avg(F.abs(F.col(c) - F.col("final"))).alias(c) for c in ("estimate", "week_before")]).first()
    print(f"mean absolute error: estimate={errors['estimate']}, week before={errors['week_before']}")
    return scored.select("fecha", "province", F.col("published").cast("long").alias("published"), "estimate")


def ridership_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Final trips of each province and day of the second half of 2024, three days after the day."""
    return nowcast(Inputs(spark, root).usage_raw, dt.date(2024, 7, 1), dt.date(2024, 12, 31), delay_days=3)


def weather_sensitivity_model(spark: SparkSession, root: str) -> DataFrame:
    return M.weather_sensitivity(_days(spark, root))


_NAMED_USAGE = f"""usage AS (
  SELECT *, {sql.ufold('provincia')} AS province, {sql.parse_day('dia_transporte')} AS day FROM usage_raw)"""

# What is published and what is final of each day and province, and the trips known of the day a week before.
NOWCAST_KNOWN_SQL = f"""WITH {_NAMED_USAGE},
wanted AS (
  SELECT province, d::DATE AS fecha FROM (
    SELECT province, min(published_at) AS first, unnest(generate_series(DATE '2024-07-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS d
    FROM usage WHERE province IS NOT NULL GROUP BY province) WHERE first < d + INTERVAL 3 DAY),
known AS (
  SELECT w.province, w.fecha, u.day, u.cantidad FROM wanted w JOIN usage u
    ON u.province = w.province AND u.day IN (w.fecha, w.fecha - 7) AND u.published_at < w.fecha + INTERVAL 3 DAY
  QUALIFY row_number() OVER (
    PARTITION BY w.fecha, dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio
    ORDER BY published_at DESC, coalesce(dato_preliminar = 'NO', false) DESC, cantidad DESC NULLS LAST) = 1),
latest AS (
  SELECT * FROM usage QUALIFY row_number() OVER (
    PARTITION BY dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio
    ORDER BY published_at DESC NULLS LAST, coalesce(dato_preliminar = 'NO', false) DESC, cantidad DESC NULLS LAST) = 1),
final AS (SELECT province, day AS fecha, sum(cantidad) AS final FROM latest GROUP BY ALL)
SELECT w.fecha, w.province, coalesce(sum(k.cantidad) FILTER (k.day = w.fecha), 0)::BIGINT AS published,
       coalesce(sum(k.cantidad) FILTER (k.day < w.fecha), 0)::BIGINT AS week_before, coalesce(any_value(final), 0)::BIGINT AS final
FROM wanted w LEFT JOIN known k USING (province, fecha) LEFT JOIN final f USING (province, fecha) GROUP BY ALL"""
