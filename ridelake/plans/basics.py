"""Single-step jobs: cleaning, decoding, geocoding, the joins and diagnostics.

Each takes the folder of landed tables and returns a DataFrame; jobs whose
result is a stored table write it below the session's checkpoint folder and
return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake import sql_reference as sql
from ridelake.config import work_dir
from ridelake.operators import diagnostics as D
from ridelake.operators.clean import USAGE_COLUMNS
from ridelake.operators.clean import holidays_extract as extract_holidays
from ridelake.operators.clean import usage_extract as extract_usage
from ridelake.operators.gazetteer import harvest, read_pages
from ridelake.operators.geocode import distinct_places as places_of
from ridelake.operators.geocode import geocode_places as geocode
from ridelake.operators.geocode import unmatched_places as unmatched
from ridelake.operators.joins import holiday_join as join_holidays
from ridelake.operators.joins import weather_join as join_weather
from ridelake.operators.joins import weather_match_count as match_count
from ridelake.operators.weather import decode_weather, failed_requests, first_day
from ridelake.schemas import MEASURES
from ridelake.sources.tables import Inputs


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def usage_extract(spark: SparkSession, root: str) -> DataFrame:
    """Clean usage, written as the clean usage table."""
    out = extract_usage(Inputs(spark, root).usage_raw)
    return _written(spark, out, f"{work_dir(spark, 'usage_extract')}/usage_clean")


def holidays_extract(spark: SparkSession, root: str) -> DataFrame:
    return extract_holidays(Inputs(spark, root).holidays)


def gazetteer_harvest(spark: SparkSession, root: str) -> DataFrame:
    """Flat folded gazetteer, written; prints the service total beside the
    entries read."""
    pages = Inputs(spark, root).gazetteer_pages
    _, report = read_pages(pages)
    r = report.first()
    print(f"gazetteer: service total {r['total']}, entries read {r['entries_read']}")
    return _written(spark, harvest(pages), f"{work_dir(spark, 'gazetteer')}/gazetteer")


def geocode_places(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    out = geocode(src.usage_raw, src.gazetteer_pages)
    return _written(spark, out, f"{work_dir(spark, 'geocode')}/places_with_coords")


def geocode_places_folded(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    return geocode(src.usage_raw, src.gazetteer_pages, folded_names=True)


def weather_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded weather, written; failed requests are written beside it."""
    responses = Inputs(spark, root).weather_responses
    base = work_dir(spark, "weather")
    failed_requests(responses).write.mode("overwrite").parquet(f"{base}/weather_failed")
    return _written(spark, decode_weather(responses), f"{base}/weather")


def unmatched_places(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    return unmatched(src.usage_raw, src.gazetteer_pages)


def weather_first_day(spark: SparkSession, root: str) -> DataFrame:
    return first_day(Inputs(spark, root).weather_responses)


def _usage_and_weather(spark: SparkSession, root: str):
    src = Inputs(spark, root)
    return extract_usage(src.usage_raw), decode_weather(src.weather_responses), src


def weather_join(spark: SparkSession, root: str) -> DataFrame:
    usage, weather, _ = _usage_and_weather(spark, root)
    return join_weather(usage, weather)


def weather_join_all_matches(spark: SparkSession, root: str) -> DataFrame:
    usage, weather, _ = _usage_and_weather(spark, root)
    return join_weather(usage, weather, dedupe=False)


def holiday_join(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    out = join_holidays(extract_usage(src.usage_raw), src.holidays)
    return out.select(*USAGE_COLUMNS, "is_feriado", "tipo_feriado", "nombre_feriado")


def distinct_places(spark: SparkSession, root: str) -> DataFrame:
    return places_of(Inputs(spark, root).usage_raw)


def weather_match_count(spark: SparkSession, root: str) -> DataFrame:
    usage, weather, _ = _usage_and_weather(spark, root)
    return match_count(usage, weather)


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    return D.describe_measures(decode_weather(Inputs(spark, root).weather_responses))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    return D.table_profile(Inputs(spark, root).usage_raw)


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return D.preview_rows(extract_usage(Inputs(spark, root).usage_raw))


def sample_keys(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    return D.sample_keys(src.usage_raw, src.weather_responses)


# --- reference SQL ---------------------------------------------------------

_GAZETTEER = """
gazetteer AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY nombre NULLS FIRST, provincia_id NULLS FIRST,
           provincia_nombre NULLS FIRST, centroide_lat NULLS FIRST, centroide_lon NULLS FIRST) AS rn
    FROM (SELECT unnest(municipios, recursive := true) FROM gazetteer_pages)
  ) WHERE rn = 1
)"""

USAGE_EXTRACT_SQL = sql.with_ctes(sql.CLEAN_USAGE) + "\nSELECT * FROM clean_usage"

HOLIDAYS_EXTRACT_SQL = f"SELECT {sql.parse_day('fecha')} AS fecha, tipo, nombre FROM holidays"

GAZETTEER_HARVEST_SQL = f"""
WITH headers AS (
  SELECT inicio, max(total) AS total, max(coalesce(len(municipios), 0)) AS n FROM gazetteer_pages GROUP BY inicio
),
ordered AS (
  SELECT *, coalesce(sum(n) OVER (ORDER BY inicio ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS read_before,
         coalesce(min(n) OVER (ORDER BY inicio ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS min_before,
         first(total) OVER (ORDER BY inicio) AS service_total
  FROM headers
),
kept AS (SELECT inicio FROM ordered WHERE min_before > 0 AND n > 0 AND read_before < service_total),
entries AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY nombre NULLS FIRST, provincia_id NULLS FIRST,
           provincia_nombre NULLS FIRST, centroide_lat NULLS FIRST, centroide_lon NULLS FIRST) AS rn
    FROM (SELECT unnest(municipios, recursive := true) FROM gazetteer_pages WHERE inicio IN (SELECT inicio FROM kept))
  ) WHERE rn = 1
)
SELECT id, {sql.ufold('provincia_nombre')} AS provincia, {sql.ufold('nombre')} AS municipio,
       centroide_lat AS lat, centroide_lon AS lon
FROM entries"""

_GEOCODED = sql.with_ctes(_GAZETTEER) + f""",
places AS (SELECT DISTINCT provincia, municipio FROM usage_raw),
matched AS (
  SELECT p.provincia, p.municipio, g.centroide_lat AS lat, g.centroide_lon AS lon
  FROM places p JOIN gazetteer g
    ON {sql.ufold('p.provincia')} = {sql.ufold('g.provincia_nombre')} AND {sql.ufold('p.municipio')} = {sql.ufold('g.nombre')}
  WHERE g.centroide_lat IS NOT NULL AND g.centroide_lon IS NOT NULL
)"""

GEOCODE_PLACES_SQL = _GEOCODED + """
SELECT provincia, municipio, lat, lon FROM matched
WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"""

GEOCODE_PLACES_FOLDED_SQL = _GEOCODED + f"""
SELECT {sql.ufold('provincia')} AS provincia, {sql.ufold('municipio')} AS municipio, lat, lon FROM matched
WHERE provincia IS NOT NULL AND municipio IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"""

UNMATCHED_PLACES_SQL = _GEOCODED + """
SELECT p.provincia, p.municipio FROM places p
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.provincia = p.provincia AND m.municipio = p.municipio)"""

WEATHER_DECODE_SQL = sql.with_ctes(sql.WEATHER_ROWS) + "\nSELECT * FROM weather_rows"

WEATHER_FIRST_DAY_SQL = f"""
WITH distinct_responses AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM weather_responses) WHERE rn = 1
)
SELECT request_id, provincia, municipio, lat, lon, {sql.parse_day('body.daily.time[1]')} AS fecha,
       body.daily.temperature_2m_max[1] AS tmax, body.daily.temperature_2m_min[1] AS tmin,
       body.daily.precipitation_sum[1] AS precip, body.daily.windspeed_10m_max[1] AS viento
FROM distinct_responses
WHERE status = 200 AND coalesce(len(body.daily.time), 0) > 0 AND coalesce(len(body.daily.temperature_2m_max), 0) > 0
  AND coalesce(len(body.daily.temperature_2m_min), 0) > 0 AND coalesce(len(body.daily.precipitation_sum), 0) > 0
  AND coalesce(len(body.daily.windspeed_10m_max), 0) > 0"""

WEATHER_JOIN_SQL = sql.with_ctes(sql.CLEAN_USAGE, sql.WEATHER_ROWS, sql.BEST_WEATHER) + f"""
SELECT u.*, w.tmax, w.tmin, w.precip, w.viento
FROM clean_usage u LEFT JOIN best_weather w
  ON u.fecha = w.fecha AND {sql.sqlfold('u.provincia')} = w.pk AND {sql.sqlfold('u.municipio')} = w.mk"""

WEATHER_JOIN_ALL_MATCHES_SQL = sql.with_ctes(sql.CLEAN_USAGE, sql.WEATHER_ROWS) + f"""
SELECT u.*, w.tmax, w.tmin, w.precip, w.viento
FROM clean_usage u LEFT JOIN weather_rows w
  ON u.fecha = w.fecha AND {sql.sqlfold('u.provincia')} = {sql.sqlfold('w.provincia')}
 AND {sql.sqlfold('u.municipio')} = {sql.sqlfold('w.municipio')}"""

HOLIDAY_JOIN_SQL = sql.with_ctes(sql.CLEAN_USAGE, sql.HOLIDAY_DAYS) + """
SELECT u.*, CAST(CASE WHEN h.fecha IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_feriado,
       h.tipo AS tipo_feriado, h.nombre AS nombre_feriado
FROM clean_usage u LEFT JOIN holiday_days h ON u.fecha = h.fecha"""

DISTINCT_PLACES_SQL = "SELECT DISTINCT provincia, municipio FROM usage_raw"

WEATHER_MATCH_COUNT_SQL = sql.with_ctes(sql.CLEAN_USAGE, sql.WEATHER_ROWS) + f"""
SELECT count(*)::BIGINT AS matches FROM clean_usage u JOIN weather_rows w
  ON u.fecha = w.fecha AND {sql.sqlfold('u.provincia')} = {sql.sqlfold('w.provincia')}
 AND {sql.sqlfold('u.municipio')} = {sql.sqlfold('w.municipio')}"""

DESCRIBE_MEASURES_SQL = sql.with_ctes(sql.WEATHER_ROWS) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS measure, count({m})::BIGINT AS n, avg({m}) AS mean, stddev_samp({m}) AS std,
       min({m}) AS min, quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50,
       quantile_cont({m}, 0.75) AS q75, max({m}) AS max FROM weather_rows"""
    for m in MEASURES
)

_USAGE_RAW_TYPES = [
    ("dia_transporte", "string"), ("nombre_empresa", "string"), ("linea", "string"), ("amba", "string"),
    ("tipo_transporte", "string"), ("jurisdiccion", "string"), ("provincia", "string"), ("municipio", "string"),
    ("cantidad", "bigint"), ("dato_preliminar", "string"), ("source_file", "string"),
    ("published_at", "timestamp_ntz"),
]

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i + 1}::INTEGER AS position, '{c}' AS column_name, '{t}' AS data_type,
       count(*)::BIGINT AS row_count, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM usage_raw"""
    for i, (c, t) in enumerate(_USAGE_RAW_TYPES)
)
