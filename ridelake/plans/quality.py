"""Quality reports over the landed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ridelake import sql_reference as sql
from ridelake.config import work_dir
from ridelake.operators import quality as Q
from ridelake.operators.clean import current_usage, usage_extract
from ridelake.operators.gazetteer import duplicate_names
from ridelake.operators.names import with_folds
from ridelake.operators.profiles import ReleaseProfiles
from ridelake.operators.sizing import bounded_broadcast
from ridelake.operators.statistics import column_statistics as exact_statistics
from ridelake.operators.weather import decode_weather
from ridelake.sources.tables import Inputs


def usage_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failing-row counts per check; rows failing the date or count checks are
    written to a quarantine table."""
    src = Inputs(spark, root)
    Q.quarantine(src.usage_raw).write.mode("overwrite").parquet(f"{work_dir(spark, 'quality')}/quarantine")
    return Q.quality_report(src.usage_raw, src.gazetteer_pages)


def column_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Exact statistics of every numeric column of the two largest raw tables."""
    reports = []
    for name in ("usage_raw", "weather_archive"):
        table = getattr(Inputs(spark, root), name)
        numeric = [f.name for f in table.schema if isinstance(f.dataType, NumericType)]
        reports.append(exact_statistics(table, numeric).select(F.lit(name).alias("table_name"), "*"))
    return reports[0].union(reports[1])


def release_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Store a profile of each release and show, for each, the state of all data up to it."""
    profiles = ReleaseProfiles(spark, work_dir(spark, "profiles"))
    profiles.add(Inputs(spark, root).usage_raw)
    return profiles.running()


def usage_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_rows(Inputs(spark, root).usage_raw)


def preliminary_revisions(spark: SparkSession, root: str) -> DataFrame:
    return Q.preliminary_revisions(Inputs(spark, root).usage_raw)


def holiday_date_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.holiday_date_conflicts(Inputs(spark, root).holidays)


def gazetteer_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_names(Inputs(spark, root).gazetteer_pages).select("provincia", "municipio", "entries", "ids")


def weather_response_errors(spark: SparkSession, root: str) -> DataFrame:
    return Q.weather_response_errors(Inputs(spark, root).weather_responses)


def weather_coverage_by_place(spark: SparkSession, root: str) -> DataFrame:
    responses = Inputs(spark, root).weather_responses
    return Q.weather_coverage(responses, decode_weather(responses))


def _weather_keys(weather: DataFrame, fold: str) -> DataFrame:
    keyed = with_folds(weather, {"__pk": "provincia", "__mk": "municipio"}, fold=fold)
    return keyed.select(F.col("fecha").alias("__wf"), "__pk", "__mk").where(
        F.col("__wf").isNotNull() & F.col("__pk").isNotNull() & F.col("__mk").isNotNull()
    ).distinct()


def _flag_matched(place_days: DataFrame, weather: DataFrame, fold: str, names: DataFrame | None = None) -> DataFrame:
    """Add ``__matched``: whether some weather row shares the day and folded names."""
    keys = bounded_broadcast(_weather_keys(weather, fold).withColumn("__hit", F.lit(True)))
    pd_ = with_folds(place_days, {"__upk": "provincia", "__umk": "municipio"}, fold=fold, names=names)
    cond = (pd_["fecha"] == keys["__wf"]) & (pd_["__upk"] == keys["__pk"]) & (pd_["__umk"] == keys["__mk"])
    j = pd_.join(keys, cond, "left")
    return j.withColumn("__matched", F.coalesce(F.col("__hit"), F.lit(False))).drop(
        "__wf", "__pk", "__mk", "__hit", "__upk", "__umk")


def unmatched_trip_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each place's current rows and trips that find no weather.

    Usage is first reduced to place-days (the match depends on nothing else),
    so the weather probe runs on a few rows per place and day.
    """
    src = Inputs(spark, root)
    cur = current_usage(src.usage_raw, ["provincia", "municipio"])
    days = cur.groupBy("provincia", "municipio", "fecha").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("cantidad").alias("trips"))
    flagged = _flag_matched(days, decode_weather(src.weather_responses), "sql")
    return Q.unmatched_trip_share(flagged)


def place_name_folds(spark: SparkSession, root: str) -> DataFrame:
    src = Inputs(spark, root)
    names = reduce(DataFrame.unionAll, [
        src.usage_raw.select("provincia"), src.usage_raw.select("municipio"),
        src.weather_responses.select("provincia"), src.weather_responses.select("municipio"),
    ])
    return Q.place_name_folds(names)


def fold_match_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Usage rows and trips that find weather under each fold.

    Usage is reduced to (day, raw place) counts once; each fold then probes
    its own broadcast set of weather keys.
    """
    src = Inputs(spark, root)
    usage = usage_extract(src.usage_raw)
    days = usage.groupBy("provincia", "municipio", "fecha").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("cantidad").alias("trips"))
    days = days.persist()
    weather = decode_weather(src.weather_responses)
    names = src.usage_raw.select("provincia").unionAll(src.usage_raw.select("municipio"))
    outs = []
    for fold in ("unicode", "spanish", "sql"):
        f = _flag_matched(days, weather, fold, names=names).where(F.col("__matched"))
        outs.append(f.agg(
            F.lit(fold).alias("fold"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("matched_rows"),
            F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("matched_trips"),
        ))
    return reduce(DataFrame.unionAll, outs)


# --- reference SQL ---------------------------------------------------------

_ROW_CHECKS = {
    "bad_date": f"{sql.parse_day('dia_transporte')} IS NULL",
    "null_place": "provincia IS NULL OR municipio IS NULL",
    "placeholder_place": f"coalesce(upper({sql.pystrip('municipio')}) IN ('SN', 'SD'), false)",
    "null_cantidad": "cantidad IS NULL",
    "negative_cantidad": "coalesce(cantidad < 0, false)",
    "zero_cantidad": "coalesce(cantidad = 0, false)",
}

_GAZ = """
gazetteer AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn
                 FROM (SELECT unnest(municipios, recursive := true) FROM gazetteer_pages)) WHERE rn = 1
)"""

USAGE_QUALITY_REPORT_SQL = sql.with_ctes(_GAZ) + f""",
matched AS (
  SELECT DISTINCT u.provincia, u.municipio FROM (SELECT DISTINCT provincia, municipio FROM usage_raw) u
  JOIN gazetteer g ON {sql.ufold('u.provincia')} = {sql.ufold('g.provincia_nombre')}
   AND {sql.ufold('u.municipio')} = {sql.ufold('g.nombre')}
  WHERE g.centroide_lat IS NOT NULL AND g.centroide_lon IS NOT NULL
),
flags AS (
  SELECT *, provincia IS NOT NULL AND municipio IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM matched m WHERE m.provincia = r.provincia AND m.municipio = r.municipio) AS unmatched
  FROM usage_raw r
)
""" + "\nUNION ALL\n".join(
    [f"SELECT '{k}' AS \"check\", count(*) FILTER (WHERE {v})::BIGINT AS rows FROM flags" for k, v in _ROW_CHECKS.items()]
    + ["SELECT 'repeated_row', (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM usage_raw)))::BIGINT FROM usage_raw",
       "SELECT 'unmatched_place', count(*) FILTER (WHERE unmatched)::BIGINT FROM flags"]
)

USAGE_DUPLICATE_ROWS_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM usage_raw GROUP BY ALL HAVING count(*) >= 2"""

PRELIMINARY_REVISIONS_SQL = """
WITH g AS (
  SELECT dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio,
         arg_max({'c': cantidad}, (published_at, coalesce(cantidad, -9223372036854775808)))
           FILTER (WHERE dato_preliminar = 'SI').c AS preliminary,
         max(published_at) FILTER (WHERE dato_preliminar = 'SI') AS si_at,
         min(published_at) FILTER (WHERE dato_preliminar = 'SI') AS first_si,
         arg_max({'c': cantidad}, (published_at, coalesce(cantidad, -9223372036854775808)))
           FILTER (WHERE dato_preliminar = 'NO').c AS final,
         max(published_at) FILTER (WHERE dato_preliminar = 'NO') AS no_at,
         count(*) FILTER (WHERE dato_preliminar = 'SI') AS n_si, count(*) FILTER (WHERE dato_preliminar = 'NO') AS n_no
  FROM usage_raw GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT dia_transporte, nombre_empresa, linea, tipo_transporte, provincia, municipio, preliminary, final,
       final - preliminary AS change,
       CAST(trunc((epoch_us(no_at) - epoch_us(si_at)) / 86400000000.0) AS INTEGER) AS days_late
FROM g WHERE n_si > 0 AND n_no > 0 AND no_at > first_si"""

HOLIDAY_DATE_CONFLICTS_SQL = """
SELECT fecha, count(*)::BIGINT AS rows, count(DISTINCT (tipo, nombre))::BIGINT AS holidays
FROM holidays GROUP BY fecha HAVING count(*) >= 2"""

GAZETTEER_DUPLICATE_NAMES_SQL = sql.with_ctes(_GAZ) + f"""
SELECT {sql.ufold('provincia_nombre')} AS provincia, {sql.ufold('nombre')} AS municipio,
       count(DISTINCT id)::BIGINT AS entries, list_sort(list(DISTINCT id)) AS ids
FROM gazetteer WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT id) >= 2"""

WEATHER_RESPONSE_ERRORS_SQL = """
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM weather_responses) WHERE rn = 1
),
c AS (
  SELECT request_id, provincia, municipio, lat, lon, status, error,
    CASE WHEN status IS NULL OR status <> 200 OR body IS NULL THEN 'failed'
         WHEN body.daily IS NULL THEN 'no_daily'
         WHEN coalesce(len(body.daily.time), 0) = 0 THEN 'empty'
         WHEN body.daily.temperature_2m_max IS NULL OR len(body.daily.temperature_2m_max) <> len(body.daily.time)
           OR body.daily.temperature_2m_min IS NULL OR len(body.daily.temperature_2m_min) <> len(body.daily.time)
           OR body.daily.precipitation_sum IS NULL OR len(body.daily.precipitation_sum) <> len(body.daily.time)
           OR body.daily.windspeed_10m_max IS NULL OR len(body.daily.windspeed_10m_max) <> len(body.daily.time)
         THEN 'ragged' END AS problem,
    CAST(least(coalesce(len(body.daily.time), 0), coalesce(len(body.daily.temperature_2m_max), 0),
          coalesce(len(body.daily.temperature_2m_min), 0), coalesce(len(body.daily.precipitation_sum), 0),
          coalesce(len(body.daily.windspeed_10m_max), 0)) AS INTEGER) AS days
  FROM r
)
SELECT request_id, provincia, municipio, status, error, problem, days,
       EXISTS (SELECT 1 FROM c g WHERE g.problem IS NULL AND g.provincia IS NOT DISTINCT FROM c.provincia
               AND g.municipio IS NOT DISTINCT FROM c.municipio AND g.lat IS NOT DISTINCT FROM c.lat
               AND g.lon IS NOT DISTINCT FROM c.lon) AS recovered
FROM c WHERE problem IS NOT NULL"""

WEATHER_COVERAGE_BY_PLACE_SQL = sql.with_ctes(sql.WEATHER_ROWS) + """,
places AS (SELECT DISTINCT provincia, municipio FROM weather_responses),
cov AS (
  SELECT provincia, municipio, count(DISTINCT fecha) AS days,
         count(DISTINCT CASE WHEN tmax IS NOT NULL AND tmin IS NOT NULL AND precip IS NOT NULL AND viento IS NOT NULL
                             THEN fecha END) AS full_days
  FROM weather_rows GROUP BY 1, 2
)
SELECT p.provincia, p.municipio, coalesce(c.days, 0)::BIGINT AS days, coalesce(c.full_days, 0)::BIGINT AS full_days,
       (366 - coalesce(c.full_days, 0))::BIGINT AS missing_days
FROM places p LEFT JOIN cov c ON p.provincia IS NOT DISTINCT FROM c.provincia AND p.municipio IS NOT DISTINCT FROM c.municipio"""

UNMATCHED_TRIP_SHARE_SQL = sql.with_ctes(sql.CURRENT_USAGE, sql.WEATHER_ROWS) + f""",
keys AS (
  SELECT DISTINCT fecha, {sql.sqlfold('provincia')} AS pk, {sql.sqlfold('municipio')} AS mk FROM weather_rows
  WHERE fecha IS NOT NULL AND provincia IS NOT NULL AND municipio IS NOT NULL
),
flagged AS (
  SELECT c.*, k.fecha IS NOT NULL AS matched FROM current_usage c
  LEFT JOIN keys k ON c.fecha = k.fecha AND {sql.sqlfold('c.provincia')} = k.pk AND {sql.sqlfold('c.municipio')} = k.mk
)
SELECT provincia, municipio, count(*)::BIGINT AS rows, sum(trips)::BIGINT AS trips,
       count(*) FILTER (WHERE NOT matched)::BIGINT AS rows_without,
       coalesce(sum(trips) FILTER (WHERE NOT matched), 0)::BIGINT AS trips_without,
       CASE WHEN sum(trips) <> 0 THEN coalesce(sum(trips) FILTER (WHERE NOT matched), 0) / sum(trips) END AS share_without
FROM flagged GROUP BY 1, 2"""

PLACE_NAME_FOLDS_SQL = f"""
WITH names AS (
  SELECT provincia AS raw FROM usage_raw UNION SELECT municipio FROM usage_raw
  UNION SELECT provincia FROM weather_responses UNION SELECT municipio FROM weather_responses
)
SELECT raw, {sql.nfkd_strip('raw')} AS stripped, {sql.ufold('raw')} AS fold_unicode,
       {sql.spanishfold('raw')} AS fold_spanish, {sql.sqlfold('raw')} AS fold_sql
FROM names WHERE raw IS NOT NULL"""

FOLD_MATCH_COMPARISON_SQL = sql.with_ctes(sql.CLEAN_USAGE, sql.WEATHER_ROWS) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS fold, count(*)::BIGINT AS matched_rows, coalesce(sum(cantidad), 0)::BIGINT AS matched_trips
FROM clean_usage u WHERE EXISTS (
  SELECT 1 FROM weather_rows w WHERE w.fecha = u.fecha AND {f('w.provincia')} = {f('u.provincia')}
  AND {f('w.municipio')} = {f('u.municipio')})"""
    for name, f in (("unicode", sql.ufold), ("spanish", sql.spanishfold), ("sql", sql.sqlfold))
)

COLUMN_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std,
    min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50,
    quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM {table}"""
    for table, columns in {
        "usage_raw": ["cantidad"],
        "weather_archive": ["record_id", "lat", "lon", "temperature_2m_max", "temperature_2m_min", "precipitation_sum",
                            "windspeed_10m_max"]}.items() for c in columns)
