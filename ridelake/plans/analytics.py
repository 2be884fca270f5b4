"""Ridership analyses over the landed tables.

Each function reads the tables under ``root``, derives current usage (the
latest revision of every day, line and place) and runs one analysis.  The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables;
the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake import sql_reference as sql
from ridelake.operators import analytics as A
from ridelake.operators.clean import current_usage, value_history
from ridelake.operators.joins import weather_join
from ridelake.operators.weather import decode_weather
from ridelake.schemas import USAGE_KEY
from ridelake.sources.tables import Inputs


def _current(spark: SparkSession, root: str, *columns: str):
    src = Inputs(spark, root)
    raw = src.usage_raw
    return src, raw, current_usage(raw, list(columns) or USAGE_KEY)


def _current_with_weather(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    src, _, cur = _current(spark, root, "provincia", "municipio", *columns)
    return weather_join(cur, decode_weather(src.weather_responses))


def line_service_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of days on which a line stopped reporting, between its first and last report."""
    return A.service_gaps(Inputs(spark, root).usage_raw)


LINE_SERVICE_GAPS_SQL = sql.with_ctes(sql.CLEAN_USAGE) + """,
days AS (SELECT DISTINCT linea, fecha FROM clean_usage WHERE linea IS NOT NULL AND fecha IS NOT NULL),
steps AS (SELECT linea, fecha, lead(fecha) OVER (PARTITION BY linea ORDER BY fecha) AS following FROM days)
SELECT linea, (fecha + 1)::DATE AS gap_start, (following - 1)::DATE AS gap_end, (following - fecha - 1)::INTEGER AS days
FROM steps WHERE following > fecha + 1"""


def daily_trips_by_province(spark: SparkSession, root: str) -> DataFrame:
    _, raw, cur = _current(spark, root, "provincia", "linea")
    return A.daily_trips_by_province(cur, names=raw.select("provincia")).select(
        "fecha", "province", "trips", "lines", "rows")


def monthly_trips_by_line(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_trips_by_line(_current(spark, root, "linea")[2]).select(
        "linea", "month", "trips", "active_days", "avg_daily")


def holiday_effect_by_line(spark: SparkSession, root: str) -> DataFrame:
    src, _, cur = _current(spark, root, "linea")
    return A.holiday_effect_by_line(cur, src.holidays).select("linea", "holiday_avg", "workday_avg", "ratio")


def rain_effect_by_place(spark: SparkSession, root: str) -> DataFrame:
    return A.rain_effect_by_place(_current_with_weather(spark, root)).select(
        "provincia", "municipio", "wet_avg", "dry_avg", "wet_rows", "dry_rows")


def temperature_band_trips(spark: SparkSession, root: str) -> DataFrame:
    return A.temperature_band_trips(_current_with_weather(spark, root, "tipo_transporte")).select(
        "tipo_transporte", "band", "rows", "trips", "avg_trips")


def top_lines_by_province(spark: SparkSession, root: str) -> DataFrame:
    _, raw, cur = _current(spark, root, "provincia", "linea")
    return A.top_lines_by_province(cur, names=raw.select("provincia"))


def weekday_profile_by_type(spark: SparkSession, root: str) -> DataFrame:
    return A.weekday_profile_by_type(_current(spark, root, "tipo_transporte", "linea")[2])


def line_rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    return A.line_rolling_7day(_current(spark, root, "linea")[2])


def line_day_over_day(spark: SparkSession, root: str) -> DataFrame:
    return A.line_day_over_day(_current(spark, root, "linea")[2]).select(
        "linea", "fecha", "trips", "prev_fecha", "prev_trips", "change", "pct")


def operator_share_by_province(spark: SparkSession, root: str) -> DataFrame:
    _, raw, cur = _current(spark, root, "provincia", "nombre_empresa", "linea")
    return A.operator_share_by_province(cur, names=raw.select("provincia"))


def trip_outlier_days(spark: SparkSession, root: str) -> DataFrame:
    return A.trip_outlier_days(_current(spark, root, "linea")[2])


def monthly_climate_by_place(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_climate_by_place(decode_weather(Inputs(spark, root).weather_responses)).select(
        "provincia", "municipio", "month", "days", "tmax_avg", "tmin_avg", "precip_total", "wind_max")


def daily_place_panel(spark: SparkSession, root: str) -> DataFrame:
    src, _, cur = _current(spark, root, "provincia", "municipio", "linea")
    return A.daily_place_panel(cur, decode_weather(src.weather_responses), src.holidays)


def ridership_rollup(spark: SparkSession, root: str) -> DataFrame:
    _, raw, cur = _current(spark, root, "provincia", "tipo_transporte")
    return A.ridership_rollup(cur, names=raw.select("provincia"))


def monthly_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_type_pivot(_current(spark, root, "tipo_transporte")[2])


_CU = sql.with_ctes(sql.CURRENT_USAGE)
_CUW = sql.with_ctes(sql.CURRENT_USAGE, sql.WEATHER_ROWS, sql.BEST_WEATHER) + f""",
current_weather AS (
  SELECT c.*, w.tmax, w.tmin, w.precip, w.viento FROM current_usage c
  LEFT JOIN best_weather w ON c.fecha = w.fecha AND {sql.sqlfold('c.provincia')} = w.pk
                          AND {sql.sqlfold('c.municipio')} = w.mk
)"""

DAILY_TRIPS_BY_PROVINCE_SQL = _CU + f"""
SELECT fecha, {sql.ufold('provincia')} AS province, sum(trips)::BIGINT AS trips,
       count(DISTINCT linea)::BIGINT AS lines, count(*)::BIGINT AS rows
FROM current_usage GROUP BY 1, 2"""

MONTHLY_TRIPS_BY_LINE_SQL = _CU + """
SELECT linea, date_trunc('month', fecha)::DATE AS month, sum(trips)::BIGINT AS trips,
       count(DISTINCT fecha)::BIGINT AS active_days, sum(trips) / count(DISTINCT fecha) AS avg_daily
FROM current_usage GROUP BY 1, 2"""

HOLIDAY_EFFECT_BY_LINE_SQL = sql.with_ctes(sql.CURRENT_USAGE, sql.HOLIDAY_DAYS) + """,
daily AS (
  SELECT linea, fecha, sum(trips) AS trips FROM current_usage
  WHERE isodow(fecha) BETWEEN 1 AND 5 GROUP BY 1, 2
),
flagged AS (
  SELECT d.*, d.fecha IN (SELECT fecha FROM holiday_days) AS is_h FROM daily d
),
g AS (
  SELECT linea, avg(CASE WHEN is_h THEN trips END) AS holiday_avg,
         avg(CASE WHEN NOT is_h THEN trips END) AS workday_avg
  FROM flagged GROUP BY 1
)
SELECT linea, holiday_avg, workday_avg,
       CASE WHEN workday_avg <> 0 THEN holiday_avg / workday_avg END AS ratio FROM g"""

RAIN_EFFECT_BY_PLACE_SQL = _CUW + """
SELECT provincia, municipio,
       avg(CASE WHEN precip >= 1.0 THEN trips END) AS wet_avg,
       avg(CASE WHEN precip = 0 THEN trips END) AS dry_avg,
       count(CASE WHEN precip >= 1.0 THEN 1 END)::BIGINT AS wet_rows,
       count(CASE WHEN precip = 0 THEN 1 END)::BIGINT AS dry_rows
FROM current_weather WHERE precip >= 1.0 OR precip = 0 GROUP BY 1, 2"""

TEMPERATURE_BAND_TRIPS_SQL = _CUW + """
SELECT tipo_transporte, CAST(floor(tmax / 5) * 5 AS INTEGER) AS band, count(*)::BIGINT AS rows,
       sum(trips)::BIGINT AS trips, avg(trips) AS avg_trips
FROM current_weather GROUP BY 1, 2"""

TOP_LINES_BY_PROVINCE_SQL = _CU + f""",
totals AS (
  SELECT {sql.ufold('provincia')} AS province, linea, sum(trips)::BIGINT AS trips
  FROM current_usage WHERE provincia IS NOT NULL GROUP BY 1, 2
)
SELECT province, rank::INTEGER AS rank, linea, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY trips DESC NULLS LAST, linea ASC NULLS LAST) AS rank
  FROM totals) WHERE rank <= 10"""

WEEKDAY_PROFILE_BY_TYPE_SQL = _CU + """,
daily AS (SELECT tipo_transporte, linea, fecha, sum(trips) AS trips FROM current_usage GROUP BY 1, 2, 3)
SELECT tipo_transporte, isodow(fecha)::INTEGER AS weekday, count(*)::BIGINT AS line_days, avg(trips) AS avg_trips
FROM daily GROUP BY 1, 2"""

LINE_ROLLING_7DAY_SQL = _CU + """,
daily AS (SELECT linea, fecha, sum(trips)::BIGINT AS trips FROM current_usage GROUP BY 1, 2)
SELECT linea, fecha, trips,
       sum(trips) OVER w::BIGINT AS trips_7d, (count(*) OVER w)::INTEGER AS days_7d
FROM daily WINDOW w AS (PARTITION BY linea ORDER BY fecha RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

LINE_DAY_OVER_DAY_SQL = _CU + """,
daily AS (SELECT linea, fecha, sum(trips)::BIGINT AS trips FROM current_usage GROUP BY 1, 2),
lagged AS (
  SELECT linea, fecha, trips, lag(fecha) OVER w AS prev_fecha, lag(trips) OVER w AS prev_trips
  FROM daily WINDOW w AS (PARTITION BY linea ORDER BY fecha)
)
SELECT linea, fecha, trips, prev_fecha, prev_trips, trips - prev_trips AS change,
       CASE WHEN prev_trips <> 0 THEN (trips - prev_trips) / prev_trips END AS pct
FROM lagged"""

OPERATOR_SHARE_BY_PROVINCE_SQL = _CU + f""",
rows AS (
  SELECT {sql.ufold('provincia')} AS province, upper({sql.pystrip('nombre_empresa')}) AS empresa, linea, trips
  FROM current_usage
),
g AS (
  SELECT province, empresa, sum(trips)::BIGINT AS trips, count(DISTINCT linea)::BIGINT AS lines
  FROM rows WHERE province IS NOT NULL AND empresa IS NOT NULL GROUP BY 1, 2
)
SELECT province, empresa, trips,
       CASE WHEN sum(trips) OVER (PARTITION BY province) <> 0
            THEN trips / sum(trips) OVER (PARTITION BY province) END AS share, lines
FROM g"""

TRIP_OUTLIER_DAYS_SQL = _CU + """,
daily AS (SELECT linea, fecha, sum(trips)::BIGINT AS trips FROM current_usage GROUP BY 1, 2 HAVING sum(trips) IS NOT NULL),
stats AS (
  SELECT *, count(*) OVER (PARTITION BY linea) AS n, avg(trips) OVER (PARTITION BY linea) AS mean,
         stddev_samp(trips) OVER (PARTITION BY linea) AS std FROM daily
)
SELECT linea, fecha, trips, mean, std, (trips - mean) / std AS z FROM stats
WHERE n >= 30 AND std > 0 AND abs(trips - mean) > 3 * std"""

MONTHLY_CLIMATE_BY_PLACE_SQL = sql.with_ctes(sql.WEATHER_ROWS) + """,
days AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY provincia, municipio, fecha ORDER BY request_id) AS rn
                 FROM weather_rows) WHERE rn = 1
)
SELECT provincia, municipio, date_trunc('month', fecha)::DATE AS month, count(*)::BIGINT AS days,
       avg(tmax) AS tmax_avg, avg(tmin) AS tmin_avg, sum(precip) AS precip_total, max(viento) AS wind_max
FROM days GROUP BY 1, 2, 3"""

DAILY_PLACE_PANEL_SQL = sql.with_ctes(sql.CURRENT_USAGE, sql.WEATHER_ROWS, sql.BEST_WEATHER, sql.HOLIDAY_DAYS) + f""",
g AS (
  SELECT provincia, municipio, fecha, sum(trips)::BIGINT AS trips, count(DISTINCT linea)::BIGINT AS lines
  FROM current_usage GROUP BY 1, 2, 3
)
SELECT g.provincia, g.municipio, g.fecha, g.trips, g.lines, w.tmax, w.tmin, w.precip, w.viento,
       CAST(CASE WHEN g.fecha IN (SELECT fecha FROM holiday_days) THEN 1 ELSE 0 END AS INTEGER) AS is_feriado
FROM g LEFT JOIN best_weather w
  ON g.fecha = w.fecha AND {sql.sqlfold('g.provincia')} = w.pk AND {sql.sqlfold('g.municipio')} = w.mk"""

RIDERSHIP_ROLLUP_SQL = _CU + f""",
rows AS (SELECT {sql.ufold('provincia')} AS province, tipo_transporte, trips FROM current_usage)
SELECT CAST(CASE grouping(province, tipo_transporte) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       province, tipo_transporte, sum(trips)::BIGINT AS trips, count(*)::BIGINT AS rows
FROM rows GROUP BY ROLLUP (province, tipo_transporte)"""

MONTHLY_TYPE_PIVOT_SQL = _CU + f""",
rows AS (SELECT date_trunc('month', fecha)::DATE AS month, upper({sql.pystrip('tipo_transporte')}) AS kind, trips
         FROM current_usage)
SELECT month,
       coalesce(sum(CASE WHEN kind = 'COLECTIVO' THEN trips END), 0)::BIGINT AS colectivo,
       coalesce(sum(CASE WHEN kind = 'TREN' THEN trips END), 0)::BIGINT AS tren,
       coalesce(sum(CASE WHEN kind = 'SUBTE' THEN trips END), 0)::BIGINT AS subte,
       coalesce(sum(CASE WHEN kind = 'LANCHA' THEN trips END), 0)::BIGINT AS lancha,
       coalesce(sum(CASE WHEN kind = 'TRANVIA' THEN trips END), 0)::BIGINT AS tranvia,
       coalesce(sum(CASE WHEN kind IS NULL OR kind NOT IN ('COLECTIVO', 'TREN', 'SUBTE', 'LANCHA', 'TRANVIA')
                         THEN trips END), 0)::BIGINT AS other
FROM rows GROUP BY 1"""



def line_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Weekly and yearly profile of each line's daily trips, for capacity planning."""
    return A.line_seasonality(_current(spark, root, "linea")[2])


LINE_SEASONALITY_SQL = _CU + """,
daily AS (SELECT linea, fecha, sum(trips) AS trips FROM current_usage GROUP BY 1, 2 HAVING sum(trips) IS NOT NULL),
means AS (SELECT linea, avg(trips) AS mean FROM daily GROUP BY 1),
places AS (
  SELECT linea, trips, 'week' AS cycle, isodow(fecha)::INTEGER AS position FROM daily
  UNION ALL SELECT linea, trips, 'year', month(fecha)::INTEGER FROM daily
)
SELECT p.linea, cycle, position, count(*)::BIGINT AS days, avg(trips) AS avg_trips,
       avg(trips) / nullif(any_value(mean), 0) AS seasonal_index
FROM places p JOIN means m ON p.linea IS NOT DISTINCT FROM m.linea GROUP BY 1, 2, 3"""


def demand_deviation_causes(spark: SparkSession, root: str) -> DataFrame:
    """Peaks and drops of each place against neighbouring weeks, with the day's holiday and weather."""
    return A.demand_deviations(daily_place_panel(spark, root))


DEMAND_DEVIATION_CAUSES_SQL = f"""WITH panel AS ({DAILY_PLACE_PANEL_SQL}),
compared AS (
  SELECT p.provincia, p.municipio, p.fecha, avg(o.trips) AS expected
  FROM panel p JOIN panel o ON p.provincia IS NOT DISTINCT FROM o.provincia
    AND p.municipio IS NOT DISTINCT FROM o.municipio AND abs(p.fecha - o.fecha) IN (7, 14, 21, 28) AND o.is_feriado = 0
  GROUP BY 1, 2, 3
)
SELECT p.provincia, p.municipio, p.fecha, p.trips, expected, p.trips / nullif(expected, 0) - 1 AS deviation,
       is_feriado, tmax, tmin, precip, viento
FROM panel p LEFT JOIN compared c ON p.provincia IS NOT DISTINCT FROM c.provincia
  AND p.municipio IS NOT DISTINCT FROM c.municipio AND p.fecha = c.fecha"""


def usage_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published trip count with its period, so that analyses can be repeated as of a past date."""
    return value_history(Inputs(spark, root).usage_raw)


USAGE_VALUE_HISTORY_SQL = """WITH versions AS (
  SELECT * FROM usage_raw
  QUALIFY row_number() OVER (
    PARTITION BY dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio, published_at
    ORDER BY CASE dato_preliminar WHEN 'NO' THEN 0 WHEN 'SI' THEN 1 ELSE 2 END, cantidad DESC NULLS LAST) = 1
),
numbered AS (
  SELECT *, row_number() OVER releases AS n, lag(cantidad) OVER releases AS cantidad_before,
         lag(dato_preliminar) OVER releases AS status_before
  FROM versions WINDOW releases AS (
    PARTITION BY dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio ORDER BY published_at)
)
SELECT dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio, cantidad, dato_preliminar,
       published_at AS valid_from, lead(published_at) OVER (
         PARTITION BY dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio
         ORDER BY published_at) AS valid_to
FROM numbered
WHERE n = 1 OR cantidad IS DISTINCT FROM cantidad_before OR dato_preliminar IS DISTINCT FROM status_before"""
