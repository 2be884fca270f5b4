"""Ridership analyses over current usage.

Each function takes the *current usage* table (latest revision per usage key,
dated rows only; see :func:`ridelake.operators.clean.current_usage`) and
aggregates before anything else, so windows and joins run on line-days or
place-days, never on raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.dates import month_start, parse_day
from ridelake.functions.text import strip_space
from ridelake.operators.clean import holiday_calendar
from ridelake.operators.joins import weather_join
from ridelake.operators.names import with_folds
from ridelake.operators.sizing import bounded_broadcast
from ridelake.schemas import MEASURES

TRANSPORT_TYPES = ["COLECTIVO", "TREN", "SUBTE", "LANCHA", "TRANVIA"]


def with_province(cur: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Add ``province``: provincia Unicode-folded, so spellings merge.

    ``names`` (one column of raw province strings, e.g. straight from the raw
    scan) spares re-running the current-usage aggregation to find them.
    """
    return with_folds(cur, {"province": "provincia"}, names=names)


def company(c: str = "nombre_empresa") -> F.Column:
    """Operator company with outer white space stripped and upper-cased."""
    return F.upper(strip_space(c))


def line_days(cur: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Daily trips per line (and ``by``): sum of trips, null when all are null."""
    by = by or []
    return cur.groupBy(*by, "linea", "fecha").agg(F.sum("cantidad").alias("trips"))


def holiday_days(holidays: DataFrame) -> DataFrame:
    return bounded_broadcast(holiday_calendar(holidays).select(F.col("fecha").alias("__hday")).distinct())


def daily_trips_by_province(cur: DataFrame, names: DataFrame | None = None) -> DataFrame:
    return with_province(cur, names).groupBy("fecha", "province").agg(
        F.sum("cantidad").alias("trips"),
        F.countDistinct("linea").alias("lines"),
        F.count(F.lit(1)).alias("rows"),
    )


def monthly_trips_by_line(cur: DataFrame) -> DataFrame:
    g = cur.groupBy("linea", month_start("fecha").alias("month")).agg(
        F.sum("cantidad").alias("trips"),
        F.countDistinct("fecha").alias("active_days"),
    )
    return g.withColumn("avg_daily", F.col("trips") / F.col("active_days"))


def holiday_effect_by_line(cur: DataFrame, holidays: DataFrame) -> DataFrame:
    """Mean daily trips on weekday holidays against other weekdays, per line."""
    daily = line_days(cur).where(F.dayofweek("fecha").between(2, 6))
    hd = holiday_days(holidays)
    daily = daily.join(hd, daily["fecha"] == hd["__hday"], "left")
    is_h = F.col("__hday").isNotNull()
    g = daily.groupBy("linea").agg(
        F.avg(F.when(is_h, F.col("trips"))).alias("holiday_avg"),
        F.avg(F.when(~is_h, F.col("trips"))).alias("workday_avg"),
    )
    ratio = F.when(F.col("workday_avg") != 0, F.col("holiday_avg") / F.col("workday_avg"))
    return g.withColumn("ratio", ratio)


def rain_effect_by_place(cur_weather: DataFrame) -> DataFrame:
    """Mean trips per current row on wet (precip >= 1) against dry (0) days."""
    wet = F.col("precip") >= 1.0
    dry = F.col("precip") == 0.0
    g = cur_weather.where(wet | dry).groupBy("provincia", "municipio").agg(
        F.avg(F.when(wet, F.col("cantidad"))).alias("wet_avg"),
        F.avg(F.when(dry, F.col("cantidad"))).alias("dry_avg"),
        F.count(F.when(wet, 1)).alias("wet_rows"),
        F.count(F.when(dry, 1)).alias("dry_rows"),
    )
    return g


def temperature_band_trips(cur_weather: DataFrame, width: int = 5) -> DataFrame:
    band = (F.floor(F.col("tmax") / width) * width).cast("int")
    return cur_weather.groupBy("tipo_transporte", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("cantidad").alias("trips"),
        F.avg("cantidad").alias("avg_trips"),
    )


def top_lines_by_province(cur: DataFrame, names: DataFrame | None = None, k: int = 10) -> DataFrame:
    totals = with_province(cur, names).where(F.col("province").isNotNull()).groupBy("province", "linea").agg(
        F.sum("cantidad").alias("trips")
    )
    w = Window.partitionBy("province").orderBy(F.col("trips").desc_nulls_last(), F.col("linea").asc_nulls_last())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("province", F.col("rank").cast("int"), "linea", "trips")


def weekday_profile_by_type(cur: DataFrame) -> DataFrame:
    daily = line_days(cur, by=["tipo_transporte"])
    return daily.groupBy("tipo_transporte", F.dayofweek("fecha").alias("__dow")).agg(
        F.count(F.lit(1)).alias("line_days"),
        F.avg("trips").alias("avg_trips"),
    ).select(
        "tipo_transporte",
        (((F.col("__dow") + 5) % 7) + 1).cast("int").alias("weekday"),
        "line_days", "avg_trips",
    )


def line_rolling_7day(cur: DataFrame, days: int = 7) -> DataFrame:
    """Each line-day's trips and its trailing calendar-window total.

    Windows run per line over at most one row per day, so a hot line costs
    a year of rows, not its raw rows.
    """
    daily = line_days(cur).withColumn("__d", F.unix_date("fecha"))
    w = Window.partitionBy("linea").orderBy("__d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "linea", "fecha", "trips",
        F.sum("trips").over(w).alias("trips_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


def line_day_over_day(cur: DataFrame) -> DataFrame:
    daily = line_days(cur)
    w = Window.partitionBy("linea").orderBy("fecha")
    out = daily.select(
        "linea", "fecha", "trips",
        F.lag("fecha").over(w).alias("prev_fecha"),
        F.lag("trips").over(w).alias("prev_trips"),
    )
    change = F.col("trips") - F.col("prev_trips")
    return out.withColumn("change", change).withColumn(
        "pct", F.when(F.col("prev_trips") != 0, F.col("change") / F.col("prev_trips"))
    )


def operator_share_by_province(cur: DataFrame, names: DataFrame | None = None) -> DataFrame:
    rows = with_province(cur, names).withColumn("empresa", company()).where(
        F.col("province").isNotNull() & F.col("empresa").isNotNull()
    )
    g = rows.groupBy("province", "empresa").agg(
        F.sum("cantidad").alias("trips"), F.countDistinct("linea").alias("lines")
    )
    total = F.sum("trips").over(Window.partitionBy("province"))
    share = F.when(total != 0, F.col("trips") / total)
    return g.select("province", "empresa", "trips", share.alias("share"), "lines")


def trip_outlier_days(cur: DataFrame, min_days: int = 30, z: float = 3.0) -> DataFrame:
    daily = line_days(cur).where(F.col("trips").isNotNull())
    w = Window.partitionBy("linea")
    stats = daily.select(
        "linea", "fecha", "trips",
        F.count(F.lit(1)).over(w).alias("__n"),
        F.avg("trips").over(w).alias("mean"),
        F.stddev_samp("trips").over(w).alias("std"),
    )
    out = stats.where(
        (F.col("__n") >= min_days) & (F.col("std") > 0)
        & (F.abs(F.col("trips") - F.col("mean")) > z * F.col("std"))
    )
    return out.select("linea", "fecha", "trips", "mean", "std",
                      ((F.col("trips") - F.col("mean")) / F.col("std")).alias("z"))


def monthly_climate_by_place(weather: DataFrame) -> DataFrame:
    """Monthly climate per weather place, one row per place-day first (the
    smallest request wins when a place was fetched more than once)."""
    best = F.min(F.struct("request_id", *MEASURES)).alias("w")
    days = weather.groupBy("provincia", "municipio", "fecha").agg(best).select(
        "provincia", "municipio", "fecha", *[F.col(f"w.{m}").alias(m) for m in MEASURES]
    )
    return days.groupBy("provincia", "municipio", month_start("fecha").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("tmax").alias("tmax_avg"),
        F.avg("tmin").alias("tmin_avg"),
        F.sum("precip").alias("precip_total"),
        F.max("viento").alias("wind_max"),
    )


def daily_place_panel(cur: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per raw place and day: trips, lines, that day's weather and the
    holiday flag.  Usage is aggregated to place-days before the joins."""
    g = cur.groupBy("provincia", "municipio", "fecha").agg(
        F.sum("cantidad").alias("trips"), F.countDistinct("linea").alias("lines")
    )
    g = weather_join(g, weather)
    hd = holiday_days(holidays)
    g = g.join(hd, g["fecha"] == hd["__hday"], "left")
    return g.select(
        "provincia", "municipio", "fecha", "trips", "lines", *MEASURES,
        F.col("__hday").isNotNull().cast("int").alias("is_feriado"),
    )


def ridership_rollup(cur: DataFrame, names: DataFrame | None = None) -> DataFrame:
    g = with_province(cur, names).rollup("province", "tipo_transporte").agg(
        F.sum("cantidad").alias("trips"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping_id().alias("__gid"),
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2).cast("int")
    return g.select(level.alias("level"), "province", "tipo_transporte", "trips", "rows")


def monthly_type_pivot(cur: DataFrame) -> DataFrame:
    kind = F.upper(strip_space("tipo_transporte"))
    sums = [
        F.coalesce(F.sum(F.when(kind == t, F.col("cantidad"))), F.lit(0)).cast("bigint").alias(t.lower())
        for t in TRANSPORT_TYPES
    ]
    other = F.coalesce(
        F.sum(F.when(kind.isNull() | ~kind.isin(*TRANSPORT_TYPES), F.col("cantidad"))), F.lit(0)
    ).cast("bigint").alias("other")
    return cur.groupBy(month_start("fecha").alias("month")).agg(*sums, other)


def service_gaps(raw: DataFrame) -> DataFrame:
    """(linea, gap_start, gap_end, days): the longest runs of days without any row of a line.

    Rows are cut to distinct line-days first, so the window holds at most one row
    per calendar day of a line.
    """
    days = raw.select("linea", parse_day("dia_transporte").alias("fecha")).dropna().distinct()
    following = F.lead("fecha").over(Window.partitionBy("linea").orderBy("fecha"))
    return days.withColumn("following", following).where(F.datediff("following", "fecha") > 1).select(
        "linea", F.date_add("fecha", 1).alias("gap_start"), F.date_sub("following", 1).alias("gap_end"),
        (F.datediff("following", "fecha") - 1).alias("days"))


def line_seasonality(cur: DataFrame) -> DataFrame:
    """Mean daily trips of each line by weekday and by month, beside the line's overall mean.

    ``cycle`` is ``week`` (positions 1, Monday, to 7) or ``year`` (months 1 to 12).
    """
    cycles = F.array(
        F.struct(F.lit("week").alias("cycle"), (F.weekday("fecha") + 1).alias("position")),
        F.struct(F.lit("year").alias("cycle"), F.month("fecha").alias("position")))
    days = line_days(cur).where("trips IS NOT NULL").select("linea", "trips", F.inline(cycles))
    g = days.groupBy("linea", "cycle", "position").agg(
        F.count(F.lit(1)).alias("days"), F.sum("trips").alias("trips"))
    whole = Window.partitionBy("linea", "cycle")  # at most twelve rows
    average, overall = F.col("trips") / F.col("days"), F.sum("trips").over(whole) / F.sum("days").over(whole)
    return g.select("linea", "cycle", "position", "days", average.alias("avg_trips"),
                    F.when(overall != 0, average / overall).alias("seasonal_index"))


def demand_deviations(panel: DataFrame, weeks: int = 4) -> DataFrame:
    """Each place-day's trips against the same weekday of the ``weeks`` before and after.

    Holidays and days without a count are left out of ``expected``; absent days do
    not count as zero.
    """
    day = F.datediff("fecha", F.lit("1970-01-01").cast("date"))
    # Days of one weekday lie whole weeks apart, so the range holds exactly the days to compare.
    around = (Window.partitionBy("provincia", "municipio", F.weekday("fecha")).orderBy(day)
              .rangeBetween(-7 * weeks, 7 * weeks))
    usual = F.when(F.col("is_feriado") == 0, F.col("trips"))
    others = F.count(usual).over(around) - usual.isNotNull().cast("int")
    total = F.sum(usual).over(around) - F.coalesce(usual, F.lit(0))
    expected = F.when(others > 0, total / others)
    return panel.withColumn("expected", expected).select(
        "provincia", "municipio", "fecha", "trips", "expected",
        F.when(F.col("expected") != 0, F.col("trips") / F.col("expected") - 1).alias("deviation"),
        "is_feriado", *MEASURES)
