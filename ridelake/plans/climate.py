"""Jobs on the whole weather archive: complete series, and ridership beside normal weather."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake import sql_reference as sql
from ridelake.config import ensure_checkpoint_dir, work_dir
from ridelake.operators.archive import archive_days
from ridelake.operators.clean import current_usage
from ridelake.operators.climate import fill_gaps, with_normals
from ridelake.operators.geocode import distinct_places, place_matches
from ridelake.operators.lookup import DEFAULT_TIMEZONE, one_per_place
from ridelake.operators.sizing import released
from ridelake.plans.lookup import ARCHIVE_YEAR
from ridelake.sources.tables import Inputs


def weather_gap_fill(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 1, 1),
                     end: dt.date = dt.date(2024, 12, 31), timezone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Write a weather table without gaps: every archived point has every day of the range."""
    archive = Inputs(spark, root).weather_archive
    path = f"{work_dir(spark, 'complete-weather')}/weather"
    with released():
        points = archive.where(F.col("timezone") == timezone)
        fill_gaps(archive_days(archive, start, end, timezone), points, start, end).write.parquet(path)
    return spark.read.parquet(path)


def climate_normal_panel(spark: SparkSession, root: str, first_year: int = 2019, last_year: int = 2023,
                         timezone: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Each place's daily trips beside the day's weather and what is normal there in that month."""
    src = Inputs(spark, root)
    ensure_checkpoint_dir(spark)
    places = one_per_place(place_matches(distinct_places(src.usage_raw), src.gazetteer_pages).select(
        "provincia", "municipio", "id", "lat", "lon"))
    days = archive_days(src.weather_archive, dt.date.min, dt.date.max, timezone, places).checkpoint()
    panel = current_usage(src.usage_raw, ["provincia", "municipio"]).groupBy("provincia", "municipio", "fecha").agg(F.sum("cantidad").alias("trips"))
    return with_normals(panel, places, days, first_year, last_year)


WEATHER_GAP_FILL_SQL = f"""WITH {ARCHIVE_YEAR},
points AS (SELECT DISTINCT lat, lon FROM weather_archive WHERE timezone = '{DEFAULT_TIMEZONE}'),
series AS (
  SELECT lat, lon, day::DATE AS fecha, tmax, tmin, precip, viento
  FROM (SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day FROM points) p
  LEFT JOIN archive_year a USING (lat, lon) WHERE a.fecha = p.day
  UNION ALL
  SELECT lat, lon, day::DATE, NULL, NULL, NULL, NULL
  FROM (SELECT *, unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS day FROM points) p
  WHERE NOT EXISTS (SELECT 1 FROM archive_year a WHERE a.lat = p.lat AND a.lon = p.lon AND a.fecha = p.day)),
distances AS (
  SELECT a.lat, a.lon, b.lat AS near_lat, b.lon AS near_lon, asin(least(1, sqrt(
      power(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin(radians(b.lon - a.lon) / 2), 2)))) AS angle
  FROM points a, points b),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY angle, near_lat, near_lon) AS place FROM distances),
gaps AS (SELECT * FROM series WHERE tmax IS NULL OR tmin IS NULL OR precip IS NULL OR viento IS NULL),
donated AS (
  SELECT g.lat, g.lon, g.fecha,
         arg_min(s.tmax, place) FILTER (s.tmax IS NOT NULL) AS tmax, arg_min(s.tmin, place) FILTER (s.tmin IS NOT NULL) AS tmin,
         arg_min(s.precip, place) FILTER (s.precip IS NOT NULL) AS precip, arg_min(s.viento, place) FILTER (s.viento IS NOT NULL) AS viento
  FROM gaps g JOIN ranked r ON g.lat = r.lat AND g.lon = r.lon
  JOIN series s ON s.lat = r.near_lat AND s.lon = r.near_lon AND s.fecha = g.fecha GROUP BY ALL)
SELECT s.lat, s.lon, s.fecha, coalesce(s.tmax, d.tmax) AS tmax, coalesce(s.tmin, d.tmin) AS tmin,
       coalesce(s.precip, d.precip) AS precip, coalesce(s.viento, d.viento) AS viento,
       (s.tmax IS NOT NULL)::INTEGER + (s.tmin IS NOT NULL)::INTEGER + (s.precip IS NOT NULL)::INTEGER
       + (s.viento IS NOT NULL)::INTEGER AS own
FROM series s LEFT JOIN donated d USING (lat, lon, fecha)"""

CLIMATE_NORMAL_PANEL_SQL = sql.with_ctes(sql.CURRENT_USAGE) + f""",
named AS (
  SELECT centroide_lat AS lat, centroide_lon AS lon, {sql.ufold('provincia_nombre')} AS pk, {sql.ufold('nombre')} AS mk
  FROM (SELECT unnest(municipios, recursive := true) FROM gazetteer_pages)
  WHERE centroide_lat IS NOT NULL AND centroide_lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pk, mk ORDER BY id) = 1),
days AS (
  SELECT lat, lon, {sql.parse_day('fecha')} AS fecha, temperature_2m_max AS tmax, temperature_2m_min AS tmin,
         precipitation_sum AS precip, windspeed_10m_max AS viento
  FROM weather_archive WHERE timezone = '{DEFAULT_TIMEZONE}'
  QUALIFY row_number() OVER (PARTITION BY lat, lon, fecha ORDER BY loaded_at DESC, record_id DESC) = 1),
normals AS (
  SELECT lat, lon, month(fecha) AS month, avg(tmax) AS tmax, avg(tmin) AS tmin, avg(precip) AS precip, avg(viento) AS viento
  FROM days WHERE year(fecha) BETWEEN 2019 AND 2023 GROUP BY ALL),
panel AS (SELECT provincia, municipio, fecha, sum(trips)::BIGINT AS trips FROM current_usage GROUP BY ALL)
SELECT p.provincia, p.municipio, p.fecha, trips, d.tmax, d.tmin, d.precip, d.viento,
       m.tmax AS tmax_normal, m.tmin AS tmin_normal, m.precip AS precip_normal, m.viento AS viento_normal
FROM panel p LEFT JOIN named n ON {sql.ufold('p.provincia')} = n.pk AND {sql.ufold('p.municipio')} = n.mk
LEFT JOIN days d ON n.lat = d.lat AND n.lon = d.lon AND p.fecha = d.fecha
LEFT JOIN normals m ON n.lat = m.lat AND n.lon = m.lon AND month(p.fecha) = m.month"""
