"""The annual enrichment job.

Raw ridership, landed weather responses and the holiday calendar become one
enriched row per usage row.  Phase one derives the small dimensions (clean
holidays, geocoded places, decoded weather) and writes them; phase two scans
usage once, probes the two broadcast dimensions and writes the enriched table
with no shuffle of the fact table, counting the weather matches in the same
pass.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.config import work_dir
from ridelake.operators.clean import holidays_extract, usage_extract
from ridelake.operators.diagnostics import sample_keys
from ridelake.operators.geocode import geocode_places
from ridelake.operators.joins import enrich_counting_matches
from ridelake.operators.weather import decode_weather, failed_requests
from ridelake import sql_reference as sql
from ridelake.sources.tables import Inputs


@dataclass
class AnnualRun:
    enriched: DataFrame
    matches: int
    samples: DataFrame
    tables: dict[str, str] = field(default_factory=dict)


def run_annual(spark: SparkSession, root: str, out_root: str, run_date: str | None = None,
               fold: str = "sql") -> AnnualRun:
    """Run the whole annual job over the tables under ``root``, writing every
    intermediate and the enriched table below ``out_root``."""
    run_date = run_date or dt.date.today().isoformat()
    src = Inputs(spark, root)
    paths = {
        "usage": f"{out_root}/usage_clean",
        "holidays": f"{out_root}/holidays",
        "places": f"{out_root}/places_with_coords",
        "weather": f"{out_root}/weather",
        "weather_failed": f"{out_root}/weather_failed",
        "enriched": f"{out_root}/enriched_{run_date}",
    }
    usage_extract(src.usage_raw).write.mode("overwrite").parquet(paths["usage"])
    holidays_extract(src.holidays).write.mode("overwrite").parquet(paths["holidays"])
    geocode_places(src.usage_raw, src.gazetteer_pages).write.mode("overwrite").parquet(paths["places"])
    decode_weather(src.weather_responses).write.mode("overwrite").parquet(paths["weather"])
    failed_requests(src.weather_responses).write.mode("overwrite").parquet(paths["weather_failed"])

    usage = spark.read.parquet(paths["usage"])
    weather = spark.read.parquet(paths["weather"])
    holidays = src.holidays
    enriched, observed = enrich_counting_matches(usage, weather, holidays, fold=fold)
    enriched.write.mode("overwrite").parquet(paths["enriched"])

    matches = observed.get["matches"]
    print(f"usage rows matched to weather: {matches}")
    samples = sample_keys(src.usage_raw, src.weather_responses)
    for side in ("weather", "usage"):
        print(f"sample {side} keys:")
        for r in samples.where(F.col("side") == side).collect():
            print(f"  {r['provincia']!r}, {r['municipio']!r}")
    return AnnualRun(spark.read.parquet(paths["enriched"]), matches, samples, paths)


def annual_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The annual job over ``root``; returns the written enriched table."""
    return run_annual(spark, root, work_dir(spark, "annual")).enriched


ENRICHED_ROWS_SQL = sql.with_ctes(sql.CLEAN_USAGE, sql.WEATHER_ROWS, sql.BEST_WEATHER, sql.HOLIDAY_DAYS) + f"""
SELECT u.fecha, u.empresa, u.linea, u.tipo_transporte, u.provincia, u.municipio, u.cantidad,
       w.tmax, w.tmin, w.precip, w.viento,
       CAST(CASE WHEN h.fecha IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_feriado,
       h.tipo AS tipo_feriado, h.nombre AS nombre_feriado
FROM clean_usage u
LEFT JOIN best_weather w
  ON u.fecha = w.fecha AND {sql.sqlfold('u.provincia')} = w.pk AND {sql.sqlfold('u.municipio')} = w.mk
LEFT JOIN holiday_days h ON u.fecha = h.fecha
"""
