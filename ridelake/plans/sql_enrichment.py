"""The annual enrichment as Spark SQL.

Teams that keep their transformations in SQL get the same enriched rows as the
DataFrame job: the SQL place-name fold is registered as a temporary SQL
function and used in the join condition.  Spark inlines a SQL function, so the
condition stays an equi-join on folded keys and the weather side can still be
broadcast; the broadcast hint is only given after a count proves the weather
dimension small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.config import BROADCAST_MAX_ROWS
from ridelake.operators.clean import holiday_calendar, usage_extract
from ridelake.operators.weather import decode_weather
from ridelake.sources.tables import Inputs

# Letters the SQL fold maps before trimming outer space separators and
# lower-casing (Ñ is the only capital it handles).
FOLD_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION normalize_text(text_val STRING)
RETURNS STRING
RETURN lower(regexp_replace(translate(text_val, 'áéíóúüñÑ', 'aeiouunn'), '^\\p{Zs}+|\\p{Zs}+\\z', ''))
"""

# One weather row per day and folded place: several spellings folding alike
# keep the smallest (provincia, municipio, request_id), so trips are counted once.
BEST_WEATHER = """
SELECT fecha AS w_fecha, pk AS w_pk, mk AS w_mk,
       w.tmax AS tmax, w.tmin AS tmin, w.precip AS precip, w.viento AS viento
FROM (
  SELECT fecha, normalize_text(provincia) AS pk, normalize_text(municipio) AS mk,
         min(struct(provincia, municipio, request_id, tmax, tmin, precip, viento)) AS w
  FROM ridelake_weather_rows
  GROUP BY fecha, normalize_text(provincia), normalize_text(municipio)
)
WHERE fecha IS NOT NULL AND pk IS NOT NULL AND mk IS NOT NULL
"""

ENRICH = """
SELECT {hint} u.fecha, u.empresa, u.linea, u.tipo_transporte, u.provincia, u.municipio, u.cantidad,
       w.tmax, w.tmin, w.precip, w.viento,
       CAST(CASE WHEN h.fecha IS NOT NULL THEN 1 ELSE 0 END AS INT) AS is_feriado,
       h.tipo AS tipo_feriado, h.nombre AS nombre_feriado
FROM ridelake_clean_usage u
LEFT JOIN ridelake_best_weather w
  ON u.fecha = w.w_fecha
 AND normalize_text(u.provincia) = w.w_pk
 AND normalize_text(u.municipio) = w.w_mk
LEFT JOIN ridelake_holiday_days h ON u.fecha = h.fecha
"""


def enrich_sql(spark: SparkSession, usage: DataFrame, weather_rows: DataFrame, holidays: DataFrame,
               max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Clean usage + decoded weather rows + raw holidays -> the enriched table, in SQL."""
    spark.sql(FOLD_FUNCTION)
    usage.createOrReplaceTempView("ridelake_clean_usage")
    weather_rows.createOrReplaceTempView("ridelake_weather_rows")
    best = spark.sql(BEST_WEATHER).persist()
    best.createOrReplaceTempView("ridelake_best_weather")
    days = holiday_calendar(holidays).persist()
    days.createOrReplaceTempView("ridelake_holiday_days")
    small = [alias for alias, df in (("w", best), ("h", days)) if df.count() <= max_broadcast_rows]
    hint = f"/*+ BROADCAST({', '.join(small)}) */" if small else ""
    return spark.sql(ENRICH.format(hint=hint))


def enrichment_sql(spark: SparkSession, root: str) -> DataFrame:
    """The annual enrichment over the landed tables under ``root``, in SQL."""
    src = Inputs(spark, root)
    return enrich_sql(spark, usage_extract(src.usage_raw), decode_weather(src.weather_responses), src.holidays)
