"""Building blocks of the DuckDB statements that state, independently of
Spark, what several queries return.  The tests run those statements over the
same Parquet tables (registered as views under their table names) and compare
the multisets of rows.
"""

from __future__ import annotations


def sqlfold(x: str) -> str:
    """The SQL fold: map áéíóúüñÑ, trim outer Zs spaces, lower-case."""
    return rf"lower(regexp_replace(translate({x}, 'áéíóúüñÑ', 'aeiouunn'), '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g'))"


def spanishfold(x: str) -> str:
    """Strip Python white space, lower-case, map áéíóúüñ."""
    return f"translate(lower({pystrip(x)}), 'áéíóúüñ', 'aeiouun')"


def parse_day(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


CLEAN_USAGE = f"""
clean_usage AS (
  SELECT {parse_day('dia_transporte')} AS fecha, nombre_empresa AS empresa, linea,
         tipo_transporte, provincia, municipio, cantidad
  FROM usage_raw
)"""

WEATHER_ROWS = f"""
distinct_responses AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM weather_responses) WHERE rn = 1
),
sized AS (
  SELECT *, least(coalesce(len(body.daily.time), 0), coalesce(len(body.daily.temperature_2m_max), 0),
                  coalesce(len(body.daily.temperature_2m_min), 0), coalesce(len(body.daily.precipitation_sum), 0),
                  coalesce(len(body.daily.windspeed_10m_max), 0)) AS n
  FROM distinct_responses WHERE status = 200 AND body.daily IS NOT NULL
),
indexed AS (
  SELECT *, unnest(generate_series(1, n)) AS i FROM sized WHERE n > 0
),
weather_rows AS (
  SELECT request_id, provincia, municipio, lat, lon,
         {parse_day('body.daily.time[i]')} AS fecha,
         body.daily.temperature_2m_max[i] AS tmax, body.daily.temperature_2m_min[i] AS tmin,
         body.daily.precipitation_sum[i] AS precip, body.daily.windspeed_10m_max[i] AS viento
  FROM indexed
)"""

BEST_WEATHER = f"""
best_weather AS (
  SELECT fecha, pk, mk, tmax, tmin, precip, viento FROM (
    SELECT *, {sqlfold('provincia')} AS pk, {sqlfold('municipio')} AS mk,
           row_number() OVER (PARTITION BY fecha, {sqlfold('provincia')}, {sqlfold('municipio')}
                              ORDER BY provincia, municipio, request_id) AS rn
    FROM weather_rows
    WHERE fecha IS NOT NULL AND {sqlfold('provincia')} IS NOT NULL AND {sqlfold('municipio')} IS NOT NULL
  ) WHERE rn = 1
)"""

HOLIDAY_DAYS = f"""
holiday_days AS (
  SELECT DISTINCT {parse_day('fecha')} AS fecha, tipo, nombre FROM holidays
  WHERE {parse_day('fecha')} IS NOT NULL
)"""

CURRENT_USAGE = f"""
current_usage AS (
  SELECT *, {parse_day('dia_transporte')} AS fecha, cantidad AS trips FROM (
    SELECT *, row_number() OVER (
      PARTITION BY dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio
      ORDER BY published_at DESC NULLS LAST, coalesce(dato_preliminar = 'NO', false) DESC,
               cantidad DESC NULLS LAST) AS rn
    FROM usage_raw
  ) WHERE rn = 1 AND {parse_day('dia_transporte')} IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def ufold(x: str) -> str:
    """The Unicode fold.  DuckDB's strip_accents removes the marks of decomposed
    letters like NFKD does; it leaves compatibility characters (º, ², ﬁ) alone,
    which the unit tests cover on the Spark side instead."""
    space = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"
    return f"lower({nfkd_strip(f"regexp_replace({x}, '^{space}+|{space}+$', '', 'g')")})"


def nfkd_strip(x: str) -> str:
    """NFKD then drop marks, for the characters these tables hold: accents via
    strip_accents, and the no-break space, whose compatibility form is a space."""
    return f"strip_accents(replace({x}, chr(160), ' '))"


def pystrip(x: str) -> str:
    space = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"
    return f"regexp_replace({x}, '^{space}+|{space}+$', '', 'g')"
