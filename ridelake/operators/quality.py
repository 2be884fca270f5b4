"""Data-quality checks on raw releases and landed responses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.dates import parse_day
from ridelake.functions.text import fold_spanish, fold_sql, strip_space
from ridelake.operators.geocode import unmatched_places
from ridelake.operators.names import name_map
from ridelake.operators.sizing import bounded_broadcast
from ridelake.operators.weather import _arrays, decoded_days, distinct_responses
from ridelake.schemas import USAGE_KEY

PLACEHOLDERS = ["SN", "SD"]


def _row_checks() -> dict[str, F.Column]:
    muni = F.upper(strip_space("municipio"))
    return {
        "bad_date": parse_day("dia_transporte").isNull(),
        "null_place": F.col("provincia").isNull() | F.col("municipio").isNull(),
        "placeholder_place": F.coalesce(muni.isin(*PLACEHOLDERS), F.lit(False)),
        "null_cantidad": F.col("cantidad").isNull(),
        "negative_cantidad": F.coalesce(F.col("cantidad") < 0, F.lit(False)),
        "zero_cantidad": F.coalesce(F.col("cantidad") == 0, F.lit(False)),
    }


def identical_groups(raw: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in every column (null equal to null), with sizes.

    Only a hash of each row is shuffled; whole rows are compared just where a hash occurs again.
    """
    row = F.xxhash64(*raw.columns)
    again = raw.groupBy(row.alias("__row")).count().where("count > 1").select("__row")
    suspects = raw.withColumn("__row", row).join(bounded_broadcast(again), "__row", "left_semi")
    return suspects.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def quality_report(raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Rows failing each check, all checks listed.

    The checks that look at one row are counted in a single pass without a shuffle, which also
    probes the set of unmatched places.  Repeats count the copies beyond the first.
    """
    bad = unmatched_places(raw, pages).where(F.col("provincia").isNotNull() & F.col("municipio").isNotNull())
    bad = bounded_broadcast(bad.select("provincia", "municipio", F.lit(True).alias("__unmatched")))
    checks = {**_row_checks(), "unmatched_place": F.coalesce("__unmatched", F.lit(False))}
    counts = raw.join(bad, ["provincia", "municipio"], "left").agg(*[F.count_if(c).alias(name) for name, c in checks.items()])
    repeats = identical_groups(raw).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("rows"))
    return counts.unpivot([], list(checks), "check", "rows").union(repeats.select(F.lit("repeated_row"), "rows"))


def quarantine(raw: DataFrame, checks: tuple[str, ...] = ("bad_date", "null_cantidad")) -> DataFrame:
    """Rows failing any of ``checks``, each with the list of checks it fails."""
    conds = _row_checks()
    failed = F.filter(
        F.array(*[F.when(conds[c], F.lit(c)) for c in checks]), lambda x: x.isNotNull()
    )
    return raw.withColumn("failed_checks", failed).where(F.size("failed_checks") > 0)


def duplicate_rows(raw: DataFrame) -> DataFrame:
    return identical_groups(raw)


def preliminary_revisions(raw: DataFrame) -> DataFrame:
    """Provisional counts against the final count published later, per key."""
    si = F.col("dato_preliminar") == "SI"
    no = F.col("dato_preliminar") == "NO"
    rev = F.struct(F.col("published_at").alias("p"), F.col("cantidad").alias("c"))
    g = raw.groupBy(*USAGE_KEY).agg(
        F.max(F.when(si, rev)).alias("__si"),
        F.max(F.when(no, rev)).alias("__no"),
        F.min(F.when(si, F.col("published_at"))).alias("__first_si"),
    )
    g = g.where(F.col("__si").isNotNull() & F.col("__no").isNotNull() & (F.col("__no.p") > F.col("__first_si")))
    seconds = F.unix_micros(F.col("__no.p").cast("timestamp")) - F.unix_micros(F.col("__si.p").cast("timestamp"))
    return g.select(
        *USAGE_KEY,
        F.col("__si.c").alias("preliminary"),
        F.col("__no.c").alias("final"),
        (F.col("__no.c") - F.col("__si.c")).alias("change"),
        (seconds / F.lit(86_400_000_000)).cast("int").alias("days_late"),
    )


def holiday_date_conflicts(holidays: DataFrame) -> DataFrame:
    g = holidays.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct("tipo", "nombre")).alias("holidays"),
    )
    return g.where(F.col("rows") >= 2)


def response_problems(responses: DataFrame) -> DataFrame:
    """Each distinct request classified: failed, no_daily, empty, ragged, or null."""
    r = distinct_responses(responses)
    arrays = _arrays()
    t = F.coalesce(F.size(arrays["time"]), F.lit(0))
    ragged = reduce(lambda a, b: a | b, [
        arrays[m].isNull() | (F.size(arrays[m]) != F.size(arrays["time"])) for m in ("tmax", "tmin", "precip", "viento")
    ])
    problem = (
        F.when(F.col("status").isNull() | (F.col("status") != 200) | F.col("body").isNull(), "failed")
        .when(F.col("body.daily").isNull(), "no_daily")
        .when(t == 0, "empty")
        .when(ragged, "ragged")
    )
    return r.select(
        "request_id", "provincia", "municipio", "lat", "lon", "status", "error",
        problem.alias("problem"),
        decoded_days().cast("int").alias("days"),
    )


def weather_response_errors(responses: DataFrame) -> DataFrame:
    probs = response_problems(responses)
    good = bounded_broadcast(probs.where(F.col("problem").isNull()).select(
        F.col("provincia").alias("__p"), F.col("municipio").alias("__m"),
        F.col("lat").alias("__la"), F.col("lon").alias("__lo"),
    ).distinct())
    bad = probs.where(F.col("problem").isNotNull())
    cond = (bad["provincia"].eqNullSafe(good["__p"]) & bad["municipio"].eqNullSafe(good["__m"])
            & bad["lat"].eqNullSafe(good["__la"]) & bad["lon"].eqNullSafe(good["__lo"]))
    j = bad.join(good, cond, "left")
    return j.select(
        "request_id", "provincia", "municipio", "status", "error", "problem", "days",
        F.col("__p").isNotNull().alias("recovered"),
    )


def weather_coverage(responses: DataFrame, weather: DataFrame, days_in_year: int = 366) -> DataFrame:
    places = responses.select("provincia", "municipio").distinct()
    full = F.col("tmax").isNotNull() & F.col("tmin").isNotNull() & F.col("precip").isNotNull() & F.col("viento").isNotNull()
    cov = weather.groupBy(F.col("provincia").alias("__p"), F.col("municipio").alias("__m")).agg(
        F.countDistinct("fecha").alias("days"),
        F.countDistinct(F.when(full, F.col("fecha"))).alias("full_days"),
    )
    j = places.join(cov, places["provincia"].eqNullSafe(cov["__p"]) & places["municipio"].eqNullSafe(cov["__m"]), "left")
    return j.select(
        "provincia", "municipio",
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.coalesce("full_days", F.lit(0)).cast("bigint").alias("full_days"),
        (F.lit(days_in_year) - F.coalesce("full_days", F.lit(0))).cast("bigint").alias("missing_days"),
    )


def unmatched_trip_share(cur_weather_flag: DataFrame) -> DataFrame:
    """Per raw place: rows and trips, and those that got no weather row."""
    miss = ~F.col("__matched")
    g = cur_weather_flag.groupBy("provincia", "municipio").agg(
        F.sum("rows").alias("rows"),
        F.sum("trips").alias("trips"),
        F.sum(F.when(miss, F.col("rows")).otherwise(0)).alias("rows_without"),
        F.sum(F.when(miss, F.col("trips"))).alias("trips_without"),
    )
    share = F.when(F.col("trips") != 0, F.coalesce(F.col("trips_without"), F.lit(0)) / F.col("trips"))
    return g.select("provincia", "municipio", F.col("rows").cast("bigint"), F.col("trips").cast("bigint"),
                    F.col("rows_without").cast("bigint"),
                    F.coalesce(F.col("trips_without"), F.lit(0)).cast("bigint").alias("trips_without"),
                    share.alias("share_without"))


def place_name_folds(names: DataFrame) -> DataFrame:
    """raw, stripped, and the three folds for each distinct non-null name."""
    stripped = name_map(names, "stripped").withColumnRenamed("folded", "stripped")
    uni = name_map(names, "unicode").withColumnRenamed("folded", "fold_unicode")
    out = stripped.join(uni, "raw")
    return out.select("raw", "stripped", "fold_unicode",
                      fold_spanish(F.col("raw")).alias("fold_spanish"),
                      fold_sql(F.col("raw")).alias("fold_sql"))
