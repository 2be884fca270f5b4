"""The whole enrichment for a chosen weather range and time zone, from the landed archive."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ridelake import sql_reference as sql
from ridelake.config import work_dir
from ridelake.operators.archive import archive_days, archive_join
from ridelake.operators.clean import usage_extract
from ridelake.operators.geocode import distinct_places, place_matches
from ridelake.operators.joins import ENRICHED_COLUMNS, holiday_join
from ridelake.operators.lookup import DEFAULT_TIMEZONE, one_per_place
from ridelake.operators.sizing import bounded_broadcast, released
from ridelake.plans.lookup import ARCHIVE_YEAR
from ridelake.schemas import MEASURES
from ridelake.sources.tables import Inputs


@dataclass
class RangeRun:
    """The written enriched table, the usage rows that found weather, and where each table lies."""

    enriched: DataFrame
    matches: int
    tables: dict[str, str]


def run_range(spark: SparkSession, root: str, out_root: str, start: dt.date, end: dt.date,
              timezone: str = DEFAULT_TIMEZONE) -> RangeRun:
    """Enrich all usage with the archived weather of ``start`` to ``end``, both included.

    The range limits the weather only: usage rows of other days stay, without measures.  Each
    place takes the weather at its own coordinates.  Usage is read once for its distinct places
    and once for the result, without a shuffle.
    """
    src = Inputs(spark, root)
    tables = {"places": f"{out_root}/places_with_coords", "weather": f"{out_root}/weather_{end.year}",
              "enriched": f"{out_root}/enriched"}
    with released():
        places = one_per_place(place_matches(distinct_places(src.usage_raw), src.gazetteer_pages).select(
            "provincia", "municipio", "id", "lat", "lon"))
        places.write.mode("overwrite").parquet(tables["places"])
        places = spark.read.parquet(tables["places"])
        days = archive_days(src.weather_archive, start, end, timezone, places)
        archive_join(places, days).write.mode("overwrite").parquet(tables["weather"])

        weather = spark.read.parquet(tables["weather"]).select("provincia", "municipio", "fecha", *MEASURES, F.lit(1).alias("found"))
        matches = Observation("rows_with_weather")
        usage = usage_extract(src.usage_raw).join(bounded_broadcast(weather), ["provincia", "municipio", "fecha"], "left")
        usage = usage.observe(matches, F.count("found").alias("rows"))
        holiday_join(usage, src.holidays).select(*ENRICHED_COLUMNS).write.mode("overwrite").parquet(tables["enriched"])
    print(f"usage rows with weather from {start} to {end}: {matches.get['rows']}")
    return RangeRun(spark.read.parquet(tables["enriched"]), matches.get["rows"], tables)


def range_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment with the weather of 2024."""
    return run_range(spark, root, work_dir(spark, "range"), dt.date(2024, 1, 1), dt.date(2024, 12, 31)).enriched


RANGE_ENRICHMENT_SQL = sql.with_ctes(sql.CLEAN_USAGE, sql.HOLIDAY_DAYS, ARCHIVE_YEAR) + f""",
named AS (
  SELECT centroide_lat AS lat, centroide_lon AS lon, {sql.ufold('provincia_nombre')} AS pk, {sql.ufold('nombre')} AS mk
  FROM (SELECT unnest(municipios, recursive := true) FROM gazetteer_pages)
  WHERE centroide_lat IS NOT NULL AND centroide_lon IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY pk, mk ORDER BY id) = 1)
SELECT u.fecha, empresa, linea, tipo_transporte, provincia, municipio, cantidad, tmax, tmin, precip, viento,
       CAST(h.fecha IS NOT NULL AS INTEGER) AS is_feriado, h.tipo AS tipo_feriado, h.nombre AS nombre_feriado
FROM clean_usage u LEFT JOIN named n ON {sql.ufold('u.provincia')} = n.pk AND {sql.ufold('u.municipio')} = n.mk
LEFT JOIN archive_year a ON n.lat = a.lat AND n.lon = a.lon AND u.fecha = a.fecha
LEFT JOIN holiday_days h ON u.fecha = h.fecha"""
