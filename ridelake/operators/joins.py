"""The enrichment joins: weather by day and place, holidays by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridelake.operators.clean import holiday_calendar
from ridelake.operators.names import with_folds
from ridelake.operators.sizing import bounded_broadcast
from ridelake.schemas import MEASURES


PLACE_KEY = ["__pk", "__mk"]


def with_place_key(df: DataFrame, fold: str = "sql", names: DataFrame | None = None) -> DataFrame:
    """Add ``PLACE_KEY``, the folded names of the row's place."""
    return with_folds(df, {"__pk": "provincia", "__mk": "municipio"}, fold=fold, names=names)


def weather_by_key(weather: DataFrame, fold: str = "sql", with_rows: bool = False) -> DataFrame:
    """One weather row per (fecha, folded provincia, folded municipio): when
    several spellings or requests fold alike, the smallest (provincia,
    municipio, request_id) wins, so usage trips are never double-counted.

    ``with_rows`` adds ``__wrows``, the number of weather rows behind the key,
    from which the literal join's match count follows without a second join.
    """
    keyed = with_place_key(weather, fold).where(
        F.col("fecha").isNotNull() & F.col("__pk").isNotNull() & F.col("__mk").isNotNull()
    )
    best = F.min(F.struct("provincia", "municipio", "request_id", *MEASURES)).alias("w")
    rows = [F.count(F.lit(1)).alias("__wrows")] if with_rows else []
    return keyed.groupBy("fecha", "__pk", "__mk").agg(best, *rows).select(
        F.col("fecha").alias("__wfecha"), F.col("__pk").alias("__wpk"), F.col("__mk").alias("__wmk"),
        *[F.col(f"w.{m}").alias(m) for m in MEASURES], *[F.col("__wrows")] * with_rows,
    )


def weather_all_rows(weather: DataFrame, fold: str = "sql") -> DataFrame:
    keyed = with_place_key(weather, fold).where(
        F.col("fecha").isNotNull() & F.col("__pk").isNotNull() & F.col("__mk").isNotNull()
    )
    return keyed.select(
        F.col("fecha").alias("__wfecha"), F.col("__pk").alias("__wpk"), F.col("__mk").alias("__wmk"),
        *MEASURES,
    )


def prepare_weather(weather: DataFrame, fold: str = "sql", dedupe: bool = True) -> DataFrame:
    """The weather dimension keyed for :func:`weather_join`, size-checked for
    broadcast; build it once when joining several usage batches."""
    w = weather_by_key(weather, fold) if dedupe else weather_all_rows(weather, fold)
    return bounded_broadcast(w)


def weather_join(usage: DataFrame, weather: DataFrame | None = None, fold: str = "sql", dedupe: bool = True,
                 how: str = "left", prepared: DataFrame | None = None) -> DataFrame:
    """Add the four measures of the usage row's place and day.

    With ``dedupe`` (default) each usage row appears once; ``dedupe=False`` is
    the literal join, repeating a usage row per matching weather row.  The
    weather side (places x days, growing far slower than usage) is broadcast
    after a size check, so the fact table is never shuffled.  Null days or
    names match nothing.  Usage that has the place key already is joined by it.
    """
    w = prepared if prepared is not None else prepare_weather(weather, fold, dedupe)
    u = usage if set(PLACE_KEY) <= set(usage.columns) else with_place_key(usage, fold)
    cond = (u["fecha"] == w["__wfecha"]) & (u["__pk"] == w["__wpk"]) & (u["__mk"] == w["__wmk"])
    out = u.join(w, cond, how)
    return out.drop("__pk", "__mk", "__wfecha", "__wpk", "__wmk")


def holiday_join(usage: DataFrame, holidays: DataFrame) -> DataFrame:
    """Flag each usage row with its day's holiday, adding type and name.

    A day with several distinct holidays repeats the row once per holiday;
    ``is_feriado`` is 0, never null, when nothing matched.
    """
    cal = bounded_broadcast(holiday_calendar(holidays).select(
        F.col("fecha").alias("__hfecha"),
        F.col("tipo").alias("tipo_feriado"),
        F.col("nombre").alias("nombre_feriado"),
    ))
    out = usage.join(cal, usage["fecha"] == cal["__hfecha"], "left")
    return out.withColumn("is_feriado", F.col("__hfecha").isNotNull().cast("int")).drop("__hfecha")


ENRICHED_COLUMNS = [
    "fecha", "empresa", "linea", "tipo_transporte", "provincia", "municipio", "cantidad",
    *MEASURES, "is_feriado", "tipo_feriado", "nombre_feriado",
]


def enrich(usage: DataFrame, weather: DataFrame | None, holidays: DataFrame, fold: str = "sql",
           prepared: DataFrame | None = None) -> DataFrame:
    """Clean usage + decoded weather + holiday calendar -> the 14-column
    enriched table, one row per usage row (per holiday on multi-holiday days)."""
    joined = weather_join(usage, weather, fold=fold, prepared=prepared)
    return holiday_join(joined, holidays).select(*ENRICHED_COLUMNS)


def enrich_counting_matches(usage: DataFrame, weather: DataFrame, holidays: DataFrame,
                            fold: str = "sql") -> tuple[DataFrame, Observation]:
    """:func:`enrich`, also counting the rows of the inner join of usage and all
    weather rows (:func:`weather_match_count`) in the same pass.

    The count is an observed metric of the weather join, read from the
    returned :class:`Observation` once an action (the write) has run, so the
    fact table is scanned once for both.
    """
    w = bounded_broadcast(weather_by_key(weather, fold, with_rows=True))
    joined = weather_join(usage, fold=fold, prepared=w)
    matches = Observation("weather_matches")
    joined = joined.observe(matches, F.coalesce(F.sum("__wrows"), F.lit(0)).cast("bigint").alias("matches"))
    return holiday_join(joined.drop("__wrows"), holidays).select(*ENRICHED_COLUMNS), matches


def weather_match_count(usage: DataFrame, weather: DataFrame, fold: str = "sql") -> DataFrame:
    """Rows of the inner join of usage and (all) weather rows on day and folded
    names: the check that the enrichment matched.  Null measures still count."""
    w = weather_all_rows(weather, fold).groupBy("__wfecha", "__wpk", "__wmk").agg(F.count("*").alias("__c"))
    w = bounded_broadcast(w)
    u = with_place_key(usage.select("fecha", "provincia", "municipio"), fold)
    cond = (u["fecha"] == w["__wfecha"]) & (u["__pk"] == w["__wpk"]) & (u["__mk"] == w["__wmk"])
    return u.join(w, cond, "inner").agg(F.coalesce(F.sum("__c"), F.lit(0)).cast("bigint").alias("matches"))
