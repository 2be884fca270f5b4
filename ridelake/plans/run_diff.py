"""Trace published results to revised inputs: the enriched rows that two runs do not share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake import sql_reference as sql
from ridelake.config import work_dir
from ridelake.operators.archive import archive_days, archive_join
from ridelake.operators.geocode import distinct_places, place_matches
from ridelake.operators.lookup import DEFAULT_TIMEZONE, one_per_place
from ridelake.operators.runs import moment, run_changes
from ridelake.operators.sizing import released
from ridelake.sources.tables import Inputs

CHANGES = ["added", "changed", "unchanged"]


def enriched_run_diff(spark: SparkSession, root: str, before: dt.datetime = dt.datetime(2025, 1, 15),
                      after: dt.datetime = dt.datetime(2025, 5, 1), start: dt.date = dt.date(2024, 1, 1),
                      end: dt.date = dt.date(2024, 12, 31), timezone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Write every row added or changed between the runs of two times and print how many keys are
    added, changed and unchanged.  Both runs take the weather of ``start`` to ``end``."""
    src = Inputs(spark, root)
    path = f"{work_dir(spark, 'run-diff')}/rows"
    with released():
        places = one_per_place(place_matches(distinct_places(src.usage_raw), src.gazetteer_pages).select(
            "provincia", "municipio", "id", "lat", "lon"))
        weather = [archive_join(places, archive_days(src.weather_archive.where(F.col("loaded_at") < moment(time)), start, end,
                                                     timezone, places)) for time in (before, after)]
        counts = Observation("changes")
        rows = run_changes(src.usage_raw, *weather, before, after).observe(
            counts, *[F.count_if(F.col("change") == c).alias(c) for c in CHANGES])
        rows.where(F.col("change") != "unchanged").write.parquet(path)
    print(f"keys between the runs of {before} and {after}: " + ", ".join(f"{counts.get[c]} {c}" for c in CHANGES))
    return spark.read.parquet(path)


def _run_sql(name: str, time: str) -> str:
    """The enriched rows of the run at ``time``."""
    return f"""
usage_{name} AS (
  SELECT * FROM usage_raw WHERE published_at < TIMESTAMP '{time}'
  QUALIFY row_number() OVER (
    PARTITION BY dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio
    ORDER BY published_at DESC, coalesce(dato_preliminar = 'NO', false) DESC, cantidad DESC NULLS LAST) = 1),
days_{name} AS (
  SELECT lat, lon, {sql.parse_day('fecha')} AS fecha, temperature_2m_max AS tmax, temperature_2m_min AS tmin,
         precipitation_sum AS precip, windspeed_10m_max AS viento
  FROM weather_archive
  WHERE timezone = '{DEFAULT_TIMEZONE}' AND year({sql.parse_day('fecha')}) = 2024 AND loaded_at < TIMESTAMP '{time}'
  QUALIFY row_number() OVER (PARTITION BY lat, lon, fecha ORDER BY loaded_at DESC, record_id DESC) = 1),
run_{name} AS (
  SELECT u.*, tmax, tmin, precip, viento,
         concat_ws('|', coalesce(dia_transporte, '~'), coalesce(nombre_empresa, '~'), coalesce(linea, '~'),
                   coalesce(tipo_transporte, '~'), coalesce(provincia, '~'), coalesce(municipio, '~')) AS key
  FROM usage_{name} u LEFT JOIN named n ON {sql.ufold('u.provincia')} = n.pk AND {sql.ufold('u.municipio')} = n.mk
  LEFT JOIN days_{name} d ON n.lat = d.lat AND n.lon = d.lon AND {sql.parse_day('u.dia_transporte')} = d.fecha)"""


ENRICHED_RUN_DIFF_SQL = f"""WITH named AS (
  SELECT centroide_lat AS lat, centroide_lon AS lon, {sql.ufold('provincia_nombre')} AS pk, {sql.ufold('nombre')} AS mk
  FROM (SELECT unnest(municipios, recursive := true) FROM gazetteer_pages)
  WHERE centroide_lat IS NOT NULL AND centroide_lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pk, mk ORDER BY id) = 1),
{_run_sql('before', '2025-01-15 00:00:00')}, {_run_sql('after', '2025-05-01 00:00:00')}
SELECT a.dia_transporte, a.nombre_empresa, a.linea, a.tipo_transporte, a.provincia, a.municipio,
       CASE WHEN b.key IS NULL THEN 'added' ELSE 'changed' END AS change,
       b.cantidad AS cantidad_before, a.cantidad AS cantidad_after, b.tmax AS tmax_before, a.tmax AS tmax_after,
       b.tmin AS tmin_before, a.tmin AS tmin_after, b.precip AS precip_before, a.precip AS precip_after,
       b.viento AS viento_before, a.viento AS viento_after
FROM run_after a LEFT JOIN run_before b USING (key)
WHERE b.key IS NULL OR a.cantidad IS DISTINCT FROM b.cantidad OR a.tmax IS DISTINCT FROM b.tmax
   OR a.tmin IS DISTINCT FROM b.tmin OR a.precip IS DISTINCT FROM b.precip OR a.viento IS DISTINCT FROM b.viento"""
